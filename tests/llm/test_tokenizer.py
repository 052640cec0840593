"""Test per-word encoding and prefix token counts against full-text encoding by ``tokenizers``."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cartlake.llm import queries
from cartlake.llm.prefix_counts import (
    PrefixCounter,
    token_count,
    truncated,
    with_prefix_counts,
)
from cartlake.llm.tokenizer import Encoder, WordCache, vocabulary_path
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents

_EDGE_CASE_FRAGMENTS = [
    *("the", "THE", "ing", "aaaa", "J", "e"),
    *("é", "É", "ß", "İ", "Σ", "Å", "ª", "×", "漢", "🙂", "1", "²"),
    *(" ", "  ", "\n", "\r\n", "\x0b", "\x1c", "\x85", "\xa0", " ", "\u200b", "\x00"),
    *("'", "'s", "'re", "'LL", "'ve", "r", "l", ".", "!!", "<", "=", "|", "</w>"),
    *(
        "\u030c",
        "\u0301",
        "\u0323",
        "\u0338",
        "\u1100",
        "\u1161",
        "\u11a8",
        "\u0b47",
        "\u0b3e",
    ),
    *("<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "<|endoftext|"),
]
_UNICODE_COMPOSITION_FRAGMENTS = [
    *(
        "e\u0301",
        "S\u0301",
        "=\u0338",
        "\u1100\u1161\u11a8",
        "a\u0301\u0323",
        "か\u3099",
    ),
    *("'", "'r", "'re\u0301", "'s\u0301", "!", "1", "\xa0", "international"),
]
TEXTS = st.lists(
    st.lists(
        st.sampled_from(_EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=12
    ).map("".join)
)


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(vocabulary)


@pytest.fixture(scope="module")
def counter(encoder):
    return PrefixCounter(encoder)


@settings(deadline=None, database=None, max_examples=400)
@given(texts=TEXTS)
def test_cached_word_encoding_matches_full_text_encoding(encoder, library_ids, texts):
    encoded = encoder.encode(pa.array(texts, pa.string()), 7)
    assert [ids.tolist() for ids in encoded] == [
        [*library_ids(text), 7] for text in texts
    ]


@settings(deadline=None, database=None, max_examples=400)
@given(texts=TEXTS)
def test_prefix_counts_match_reference_tokenizer(counter, library_ids, texts):
    for text, counts in zip(
        texts, counter.counts(pa.array(texts, pa.string())), strict=True
    ):
        assert counts.tolist() == [
            len(library_ids(text[: n + 1])) for n in range(len(text))
        ]


@settings(deadline=None, database=None, max_examples=400)
@given(
    runs=st.lists(
        st.tuples(st.sampled_from(_UNICODE_COMPOSITION_FRAGMENTS), st.integers(1, 25)),
        max_size=6,
    )
)
def test_prefix_counts_handle_unicode_composition_in_long_runs(
    counter, library_ids, runs
):
    text = "".join(fragment * repetitions for fragment, repetitions in runs)
    (counts,) = counter.counts(pa.array([text]))
    assert counts.tolist() == [
        len(library_ids(text[: n + 1])) for n in range(len(text))
    ]


def test_prefix_counts_handle_long_word_with_decomposed_characters(
    counter, library_ids
):
    text = "re\u0301sume\u0301" * 10_000
    (counts,) = counter.counts(pa.array([text]))
    for length in (2, 40_002, 40_003, len(text) - 1, len(text)):
        assert counts[length - 1] == len(library_ids(text[:length]))


def test_prefix_counts_handle_concatenated_vocabulary_tokens(
    counter, encoder, library_ids
):
    tokens = sorted(
        token.removesuffix("</w>") for token in encoder.tokenizer.get_vocab()
    )[::40]
    texts = [
        first + second for first, second in zip(tokens, reversed(tokens), strict=True)
    ]
    for text, counts in zip(texts, counter.counts(pa.array(texts)), strict=True):
        assert counts.tolist() == [
            len(library_ids(text[: n + 1])) for n in range(len(text))
        ]


def test_byte_level_bpe_falls_back_to_full_text_encoding():
    path = vocabulary_path(name="byte_bpe_50k.json")
    (ids,) = Encoder(path).encode(pa.array(["Two  Spaces\n"]), 0)
    assert ids.tolist() == [*Tokenizer.from_file(path).encode("Two  Spaces\n").ids, 0]
    with pytest.raises(ValueError, match="word ends"):
        PrefixCounter(Encoder(path))


def test_full_cache_evicts_all_but_latest_words():
    cache_misses = []

    def repeat_words(words):
        cache_misses.extend(words.to_pylist())
        return pa.array([2 * word for word in words.to_pylist()], pa.binary())

    cache = WordCache(repeat_words, np.uint8, capacity=30)
    for words in ([b"a", b"b", b"a"], [b"b", b"c"], [b"c", b"a"]):
        result = cache.concatenated(pa.array(words), np.array([0, len(words)]))
        assert result.values.tobytes() == b"".join(2 * word for word in words)
    assert cache_misses == ["a", "b", "c", "a"]


def test_token_count_query_matches_reference_tokenizer(
    spark, corpus_dir, corpus_rows, library_ids
):
    sizes = [
        (doc_id, len(text.encode()), len(library_ids(text)))
        for doc_id, text in corpus_rows
    ]
    assert_same_rows(
        queries.token_counts(spark, corpus_dir),
        [(*row, row[2] > 2048) for row in sizes],
    )


def test_token_counts_handle_edge_cases_and_empty_input(
    fragmented, vocabulary, library_ids
):
    counts_df = with_prefix_counts(documents(fragmented, EDGE_CASE_ROWS), vocabulary)
    expected = [
        (doc_id, len(library_ids(text)), len(library_ids(text and text[:9])))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        counts_df.select("doc_id", token_count(), token_count(9)), expected
    )
    assert with_prefix_counts(documents(fragmented, []), vocabulary).collect() == []


def test_invalid_utf8_bytes_count_as_replacement_characters(
    spark, vocabulary, library_ids
):
    # Synthetic text containing an invalid UTF-8 byte.
    malformed_df = spark.sql("SELECT string(x'6162FF63') AS text")
    counts_df = with_prefix_counts(malformed_df, vocabulary).select(token_count())
    assert_same_rows(counts_df, [(len(library_ids("ab\ufffdc")),)])


def test_truncation_returns_longest_prefix_within_token_budget(
    spark, vocabulary, library_ids
):
    text = "An unbelievable international misunderstanding"
    prefixes = [text[:n] for n in range(len(text) + 1)]
    counts = [len(library_ids(prefix)) for prefix in prefixes]
    assert counts != sorted(counts)
    counts_df = with_prefix_counts(documents(spark, [(1, text)]), vocabulary)
    truncated_texts = counts_df.select(*map(truncated, range(7))).first()
    assert list(truncated_texts) == [
        max(p for p in prefixes if counts[len(p)] <= n) for n in range(7)
    ]
