"""Test benchmark contamination detection against brute-force n-gram matching."""

import hashlib
from collections import defaultdict

import pytest

from cartlake.llm import queries
from cartlake.llm.decontamination import (
    ContaminationConfig,
    detect_contamination,
    decontaminate,
)
from cartlake.llm.tables import read_table
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, split_words

ITEM = generate_text("item", 40).split()
ITEMS = [
    (2, " ".join(ITEM)),
    (10, " ".join(ITEM[5:25])),
    (3, "Short, ITEM!"),
    (3, "same id"),
    (None, "item without id"),
    (4, "echo " * 30),
    (5, ""),
    (6, None),
]
ROWS = [
    (
        1,
        f"{generate_text(1, 7)} {', '.join(ITEM[3:30]).upper()}\n{generate_text(2, 9)}",
    ),
    (2, " ".join(ITEM[:12])),
    (3, " ".join(ITEM[12:24])),
    (4, f"short item {generate_text(4, 38)}"),
    (5, f"short item {generate_text(5, 39)}"),
    (6, "same id; short item; same id; item without id"),
    (7, "echo " * 100),
    (8, " ".join(ITEM[20:] + ITEM[:20])),
    (None, " ".join(ITEM)),
    (9009, " ".join(ITEM)),
    *EDGE_CASE_ROWS,
]


def brute_force_contamination(rows, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - 12, bool(words))):
            ngram_index[tuple(words[start : start + 13])].add(item_id)
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, text in rows:
        words = split_words(text)
        hit_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + size])):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        sorted_ids = sorted(map(str, matched_ids - {None}))
        yield doc_id, len(words), len(hit_positions), sorted_ids, bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def test_query_matches_brute_force(spark, corpus_dir, corpus_rows):
    items = read_table(spark, corpus_dir, "benchmark").collect()
    expected = [
        (
            doc_id,
            num_words,
            num_matched,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            is_contaminated,
        )
        for doc_id, num_words, num_matched, ids, is_contaminated in brute_force_contamination(
            corpus_rows, items
        )
    ]
    assert_same_rows(queries.benchmark_contamination(spark, corpus_dir), expected)


@pytest.mark.parametrize(
    "rule",
    [ContaminationConfig(), ContaminationConfig(block_bytes=200)],
    ids=["whole", "in blocks"],
)
def test_handles_short_overlapping_and_edge_case_items(fragmented, rule):
    docs_df = documents(fragmented, ROWS)
    benchmark_df = make_benchmark_df(fragmented, ITEMS)
    expected = list(brute_force_contamination(ROWS, ITEMS))
    assert_same_rows(
        detect_contamination(docs_df, benchmark_df, rule).drop("matches"), expected
    )
    clean_df = decontaminate(docs_df, benchmark_df, rule)
    assert clean_df.columns == docs_df.columns
    expected_clean = [
        row for row, result in zip(ROWS, expected, strict=True) if not result[-1]
    ]
    assert_same_rows(clean_df.select("doc_id", "text"), expected_clean)


def test_matches_report_item_and_document_offsets(spark):
    text = " ".join(["before", *ITEM[3:30], "between", *ITEM[26:]])
    (row,) = detect_contamination(
        documents(spark, [(1, text)]), make_benchmark_df(spark, ITEMS)
    ).collect()
    assert list(map(tuple, row.matches)) == [("2", 3, 1, 28), ("2", 26, 29, 43)]


def test_handles_empty_tables(spark):
    result_df = detect_contamination(
        documents(spark, ROWS), make_benchmark_df(spark, [])
    )
    assert_same_rows(result_df.drop("matches"), brute_force_contamination(ROWS, []))
    assert (
        detect_contamination(
            documents(spark, []), make_benchmark_df(spark, ITEMS)
        ).collect()
        == []
    )
