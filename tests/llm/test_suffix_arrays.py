"""Test prefix doubling and prefix-free parsing against naive suffix sorting."""

from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from cartlake.llm.prefix_free import (
    HASH_STRIDE,
    PrefixFreeParse,
    find_repeat_starts,
    rolling_hashes,
)
from cartlake.llm.ragged import Ragged
from cartlake.llm.suffixes import sort_suffixes
from tests.llm.corpus import generate_text

_PARTS = st.sampled_from(
    [b"a", b"b", b"\x00", b"\xff", b"abab", b"aaaaaaaaaaa", b"banana bandana"]
)
REPETITIVE_TEXTS = st.lists(st.lists(_PARTS, max_size=14).map(b"".join), max_size=6)


def list_suffixes(texts):
    return [text[start:] for text in texts for start in range(len(text))]


@settings(deadline=None, database=None)
@given(REPETITIVE_TEXTS)
def test_rank_equals_number_of_smaller_suffixes(texts):
    suffixes = list_suffixes(texts)
    suffix_array, ranks = sort_suffixes(Ragged.from_lists(texts, np.uint8))
    assert [suffixes[i] for i in suffix_array] == sorted(suffixes)
    assert ranks.tolist() == list(map(sorted(suffixes).index, suffixes))


@settings(deadline=None, database=None, max_examples=300)
@given(REPETITIVE_TEXTS, st.integers(1, 5), st.integers(1, 6), st.integers(1, 12))
def test_prefix_free_suffix_array_matches_naive_sort(
    texts, window_size, trigger_interval, min_length
):
    suffixes = list_suffixes(texts)
    suffix_array = PrefixFreeParse(
        Ragged.from_lists(texts, np.uint8), window_size, trigger_interval
    ).suffix_array(min_length)
    assert [suffixes[i] for i in suffix_array] == sorted(
        suffix for suffix in suffixes if len(suffix) >= min_length
    )


@settings(deadline=None, database=None, max_examples=300)
@given(REPETITIVE_TEXTS, st.integers(1, 30))
def test_repeat_starts_match_brute_force(texts, length):
    substrings = [suffix[:length] for suffix in list_suffixes(texts)]
    counts = Counter(substring for substring in substrings if len(substring) == length)
    repeat_starts = find_repeat_starts(
        Ragged.from_lists(texts, np.uint8), length, np.ones(len(texts))
    )
    assert repeat_starts.tolist() == [
        i for i, substring in enumerate(substrings) if counts[substring] > 1
    ]


def test_duplicate_texts_grow_parse_but_not_dictionary():
    text = generate_text("copies", 500).encode()
    single, duplicated = (
        PrefixFreeParse(Ragged.from_lists([text] * n, np.uint8)) for n in (1, 50)
    )
    assert duplicated.dictionary == single.dictionary
    assert (
        len(duplicated.parse.values)
        == 50 * len(single.parse.values)
        < len(duplicated.texts.values) / 10
    )


def test_rolling_hash_is_position_independent():
    pattern = np.frombuffer(b"seven b", np.uint8)
    hashes = rolling_hashes(np.tile(pattern, HASH_STRIDE // 2), 100)
    assert np.array_equal(hashes[7:], hashes[:-7]) and len(set(hashes[:7])) == 7
