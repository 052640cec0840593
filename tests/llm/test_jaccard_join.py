"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import pytest

from cartlake.llm import jaccard_join as joining
from cartlake.llm import queries
from cartlake.llm.jaccard_join import (
    JaccardJoinConfig,
    drop_near_duplicates,
    jaccard_join,
)
from cartlake.llm.lsh_forest import LSHForest
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    brute_force_components,
    generate_text,
    split_words,
)

BASE_TEXT = generate_text("base", 200)
NUMBERED_WORDS = [f"w{n}" for n in range(54)]
ROWS = [
    *[(n, replace_words(BASE_TEXT, *range(10, 10 + 30 * n, 10))) for n in range(6)],
    (10, BASE_TEXT.replace(" ", ", ").replace("k", "K")),
    (20, " ".join(NUMBERED_WORDS)),
    (21, " ".join(NUMBERED_WORDS[:44])),
    (22, " ".join(NUMBERED_WORDS[11:])),
    (30, "two words"),
    (31, "Two  words!"),
    (32, "two words more"),
    (None, BASE_TEXT),
    *EDGE_CASE_ROWS,
]


def brute_force_jaccard_components(rows, shingle_words=5, threshold=0.8):
    texts = [text or "" for _, text in rows]
    shingles = [
        {
            tuple(words[i : i + shingle_words])
            for i in range(max(len(words) - shingle_words + 1, bool(words)))
        }
        for words in map(split_words, texts)
    ]

    def is_linked(left, right):
        similarity = len(shingles[left] & shingles[right]) / max(
            len(shingles[left] | shingles[right]), 1
        )
        return texts[left] == texts[right] or similarity >= threshold

    return brute_force_components([doc_id for doc_id, _ in rows], is_linked)


def test_query_matches_brute_force(spark, corpus_dir, corpus_rows):
    assert_same_rows(
        queries.near_duplicate_classes(spark, corpus_dir),
        brute_force_jaccard_components(corpus_rows),
    )


def test_handles_transitive_links_exact_threshold_and_edge_cases(fragmented):
    assert_same_rows(
        jaccard_join(documents(fragmented, ROWS)), brute_force_jaccard_components(ROWS)
    )


def test_tiling_large_groups_preserves_all_links(spark):
    rows = [
        (n, replace_words(BASE_TEXT, n, 7 * n % 200, 11 * n % 200)) for n in range(90)
    ]
    rows += [(100 + n, BASE_TEXT) for n in range(60)]
    rows += [
        (200 + n, f"{generate_text('passage', 60)} {generate_text(n, 5 + n % 20)}")
        for n in range(60)
    ]
    result_df = jaccard_join(
        documents(spark, rows), JaccardJoinConfig(block_bytes=40_000, crowded_texts=10)
    )
    assert_same_rows(result_df, brute_force_jaccard_components(rows))


@pytest.mark.parametrize(
    ("text_of", "links"),
    [
        pytest.param(
            lambda n: f"{generate_text('passage', 75)} {generate_text(n, 25)}",
            0,
            id="shared passage",
        ),
        pytest.param(
            lambda n: f"{replace_words(BASE_TEXT, n % 200)} {n}", 599, id="near copies"
        ),
    ],
)
def test_skewed_buckets_need_few_comparisons(spark, monkeypatch, text_of, links):
    tile_row_counts = []
    original_map_groups = joining.map_groups

    def spy_map_groups(tiles_df, *args):
        tile_row_counts.append(tiles_df.count())
        return original_map_groups(tiles_df, *args)

    monkeypatch.setattr(joining, "map_groups", spy_map_groups)
    rows = [(n, text_of(n)) for n in range(600)]
    result_df = jaccard_join(
        documents(spark, rows), JaccardJoinConfig(block_bytes=40_000, crowded_texts=10)
    )
    assert {row.n_links for row in result_df.collect()} == {links} and tile_row_counts[
        0
    ] < 600


def test_custom_shingle_size_and_threshold(spark):
    result_df = jaccard_join(
        documents(spark, ROWS), JaccardJoinConfig(shingle_words=2, threshold=0.5)
    )
    assert_same_rows(result_df, brute_force_jaccard_components(ROWS, 2, 0.5))


def test_deduplication_keeps_one_document_per_component(spark):
    rows = [
        (3, BASE_TEXT),
        (2, replace_words(BASE_TEXT, 9)),
        (2, replace_words(BASE_TEXT, 9)),
        (2, replace_words(BASE_TEXT, 50)),
    ]
    rows += [
        (2, "another text"),
        (None, BASE_TEXT),
        (None, "no id"),
        (7, None),
        (8, ""),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, rows))
    assert deduplicated_df.columns == documents(spark, []).columns
    assert_same_rows(deduplicated_df.select("doc_id"), [(2,), (2,), (None,), (7,)])


@pytest.mark.parametrize("target", [0.9, JaccardJoinConfig().target_recall])
def test_meets_target_recall_for_pairs_at_threshold(spark, target):
    word_lists = [[f"t{pair}w{word}" for word in range(54)] for pair in range(400)]
    rows = list(
        enumerate(" ".join(words[:size]) for words in word_lists for size in (54, 44))
    )
    assert brute_force_jaccard_components(rows[:3]) == [(0, 0, 1), (1, 0, 1), (2, 2, 0)]
    result_df = jaccard_join(
        documents(spark, rows), JaccardJoinConfig(target_recall=target)
    )
    assert result_df.where("n_links = 1").count() / len(rows) >= target


def test_low_similarity_or_missed_links_reduce_prefix_depth(spark):
    def get_prefix_depth(similarity, matched, forest=LSHForest()):
        links_df = spark.range(200).selectExpr(
            "id AS probe",
            f"double({similarity}) AS similarity",
            f"{matched} AS matched",
        )
        return forest.depth_for(links_df, 0.8, 0.999)

    assert (
        get_prefix_depth(0.97, 10),
        get_prefix_depth(0.8, 10),
        get_prefix_depth(0.97, 4),
    ) == (10, 7, 4)
    with pytest.raises(ValueError, match="cannot reach"):
        get_prefix_depth(0.8, 10, LSHForest(trees=2))


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, [])).collect() == []
