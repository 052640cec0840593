"""Test exact substring deduplication against brute-force substring counting."""

import hashlib
import re
from collections import Counter

import pytest

from cartlake.llm import queries, repeats
from cartlake.llm.repeats import find_repeats, remove_repeats
from tests.compare import assert_same_rows, to_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, replace_words, generate_text


def brute_force_repeats(rows, min_length):
    """Yield each row's ID, size in bytes, maximal removed spans and remaining bytes."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[i : i + min_length] for text in texts for i in range(len(text))
    )
    for (doc_id, _), text in zip(rows, texts, strict=True):
        removal_mask = bytearray(len(text))
        for i in range(len(text) - min_length + 1):
            if counts[text[i : i + min_length]] > 1:
                removal_mask[i : i + min_length] = b"x" * min_length
        remaining = bytes(
            byte
            for byte, is_removed in zip(text, removal_mask, strict=True)
            if not is_removed
        )
        yield doc_id, len(text), [
            run.span() for run in re.finditer(b"x+", removal_mask)
        ], remaining


def brute_force_passages(rows):
    """Yield each row's maximal spans of 200-byte repeats with at least 400 bytes or over 50 words."""
    for (_, text), (_, _, spans, _) in zip(
        rows, brute_force_repeats(rows, 200), strict=True
    ):
        yield [
            (start, end)
            for start, end in spans
            if end - start >= 400 or len(text.encode()[start:end].split()) > 50
        ]


def assert_matches_brute_force(spark, rows, min_length, **options):
    result_rows = find_repeats(documents(spark, rows), min_length, **options).collect()
    actual = [
        (r.doc_id, r.n_bytes, list(map(tuple, r.repeats)), bytes(r.kept))
        for r in result_rows
    ]
    assert_same_rows(actual, brute_force_repeats(rows, min_length))


def test_query_matches_brute_force(spark, corpus_dir, corpus_rows):
    passage_byte_counts = [
        sum(end - start for start, end in spans)
        for spans in brute_force_passages(corpus_rows)
    ]
    reference_rows = brute_force_repeats(corpus_rows, 400)
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
            n_passage_bytes,
        )
        for (doc_id, size, spans, remaining), n_passage_bytes in zip(
            reference_rows, passage_byte_counts, strict=True
        )
    ]
    assert_same_rows(queries.repeated_passages(spark, corpus_dir), expected)


def test_passage_of_short_words_is_reported_but_not_removed(spark, tmp_path):
    passage, short_passage = (
        " ".join(f"{count}w{n:02}" for n in range(count)) for count in (51, 50)
    )
    rows = [
        (1, f"<{passage}>"),
        (2, f"[{passage}]"),
        (3, f"<{short_passage}>"),
        (4, f"[{short_passage}]"),
    ]
    rows += [(5, generate_text("alone", 200)), (6, None)]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    report_df = queries.repeated_passages(spark, str(tmp_path))
    expected = [(1, 0, 305), (2, 0, 305), (3, 0, 0), (4, 0, 0), (5, 0, 0), (6, 0, 0)]
    assert_same_rows(
        report_df.select("doc_id", "n_removed", "n_passage_bytes"), expected
    )


def test_repeats_match_brute_force_with_passages_enabled(fragmented):
    text = generate_text("passage", 500, ("ka", "lo", "mi", "ne"))
    rows = [
        (1, f"é{text}"),
        (2, f"<{text[:300]}> <{text[250:650]}> <{text[600:850]}> <{text[800:1300]}>"),
        (2, f"[{text[1400:1799]}] [{text[2000:2400]}]"),
        (3, f"{generate_text('inner', 90)} | {generate_text('inner', 90)}"),
        (4, "b" * 400),
        (5, "c" * 401),
        *EDGE_CASE_ROWS,
    ]
    actual = [
        (
            r.doc_id,
            r.n_bytes,
            [*map(tuple, r.repeats)],
            bytes(r.kept),
            [*map(tuple, r.passages)],
        )
        for r in find_repeats(documents(fragmented, rows), with_passages=True).collect()
    ]
    expected = zip(
        brute_force_repeats(rows, 400), brute_force_passages(rows), strict=True
    )
    assert_same_rows(actual, [(*row, passages) for row, passages in expected])


def test_handles_boundary_lengths_periodic_text_and_edge_cases(fragmented):
    passage = generate_text("passage", 200, ("ka", "lo", "mi", "ne"))
    rows = [
        (1, f"<{passage[:400]}>"),
        (2, f"[{passage[:400]}]"),
        (3, f"<{passage[500:899]}>"),
        (4, f"[{passage[500:899]}]"),
        (5, "b" * 400),
        (6, "c" * 401),
        (7, "xyz" * 134),
        (8, "uvw" * 135),
        (13, "De " * 9000),
        (9, generate_text("first half", 40)),
        (10, generate_text("second half", 40)),
        (11, generate_text("first half", 40) + generate_text("second half", 40)),
        (12, f"{generate_text('inner', 90)} | {generate_text('inner', 90)}"),
    ]
    assert_matches_brute_force(fragmented, rows + EDGE_CASE_ROWS, 400)


@pytest.mark.parametrize("length", [1, 7, 60])
def test_custom_minimum_repeat_length(spark, length):
    rows = [(n, replace_words(generate_text(n % 3, 60), n, 2 * n)) for n in range(20)]
    assert_matches_brute_force(spark, rows, length)


def test_passage_shared_by_all_documents_is_repartitioned_into_small_shards(
    spark, monkeypatch
):
    max_shard_sizes = []
    original_map_groups = repeats.map_groups

    def spy_map_groups(snippets_df, *args):
        sizes_df = (
            snippets_df.selectExpr("key_id", "length(bytes) AS size")
            .groupBy("key_id")
            .sum("size")
        )
        max_shard_sizes.append(max((size for _, size in sizes_df.collect()), default=0))
        return original_map_groups(snippets_df, *args)

    monkeypatch.setattr(repeats, "map_groups", spy_map_groups)
    rows = [
        (
            n,
            f"{generate_text(n, 30)} {generate_text('common', 25)} {generate_text(-n - 1000, 30)}",
        )
        for n in range(150)
    ]
    assert_matches_brute_force(spark, rows, 100, shard_bytes=2000)
    assert len(max_shard_sizes) == 3 and max(max_shard_sizes) <= 2000


def test_removal_preserves_character_boundaries_and_schema(spark):
    shared = "0123456789"
    rows = [
        (1, f"aé{shared}éb"),
        (2, f"cĩ{shared}èd"),
        (3, f" {shared}\n"),
        (4, None),
        (5, ""),
    ]
    df = documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    result_df = remove_repeats(df, 10)
    assert result_df.dtypes == df.dtypes
    expected = [(1, "ab", 2), (2, "cd", 2), (4, None, None), (5, "", 0)]
    assert_same_rows(result_df.select("doc_id", "text", "n_chars"), expected)


def test_empty_input_returns_no_rows(spark):
    assert to_sorted_rows(find_repeats(documents(spark, []))) == []


def test_empty_input_returns_no_passages(spark):
    assert to_sorted_rows(find_repeats(documents(spark, []), with_passages=True)) == []
