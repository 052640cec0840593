"""Build suffix arrays for repetitive text using prefix-free parsing.

Follows Boucher et al., "Prefix-free parsing for building big BWTs" (2019). A trigger is a window
whose rolling hash is divisible by the modulus, and a phrase spans one trigger through the next.
Phrase suffixes longer than a trigger form a prefix-free set, so text suffixes can be ordered by
their phrase suffixes, with ties broken by the following phrases. Only the distinct phrases and the
short sequence of phrase IDs need to be suffix-sorted.
"""

from functools import cache

import numpy as np
import pyarrow.compute as pc

from cartlake.llm.ragged import Ragged, sliding_uint64, gather_slices, mix64
from cartlake.llm.suffixes import sort_suffixes

TRIGGER_BYTES = 6
TRIGGER_MODULUS = 32
HASH_STRIDE = 1 << 16
_HASH_BASE = 0xD6E8FEB86659FD93


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit Karp-Rabin hash for every full window of ``width`` bytes."""
    hashes = np.zeros(max(len(data) - width + 1, 0), np.uint64)
    powers, inverse_powers = _powers(HASH_STRIDE + width)
    for start in range(0, len(hashes), HASH_STRIDE):
        chunk = data[start : start + HASH_STRIDE + width - 1]
        prefix_sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(chunk * powers[: len(chunk)], out=prefix_sums[1:])
        window_hashes = prefix_sums[width:] - prefix_sums[:-width]
        window_hashes *= inverse_powers[: len(window_hashes)]
        hashes[start : start + HASH_STRIDE] = mix64(window_hashes)
    return hashes


class PrefixFreeParse:
    """Texts encoded as a sorted phrase ``dictionary`` and a ``parse`` of phrase IDs per text."""

    def __init__(
        self, texts: Ragged, width: int = TRIGGER_BYTES, modulus: int = TRIGGER_MODULUS
    ):
        self.texts = texts
        triggers = np.flatnonzero(
            rolling_hashes(texts.values, width) % np.uint64(modulus) == 0
        )
        triggers = triggers[triggers + width <= texts.ends[texts.row_of(triggers)]]
        self._starts = np.union1d(triggers, texts.starts[texts.lengths > 0])
        text_ends = texts.ends[texts.row_of(self._starts)]
        next_starts = np.append(self._starts, len(texts.values))[1:]
        self._is_last = next_starts == text_ends
        lengths = np.minimum(next_starts + width, text_ends) - self._starts
        phrases = (
            gather_slices(texts.values, self._starts, lengths)
            .to_binary()
            .dictionary_encode()
        )
        order = pc.sort_indices(phrases.dictionary).to_numpy()
        self.dictionary = phrases.dictionary.take(order)
        phrase_ids = np.argsort(order)[phrases.indices.to_numpy()]
        self.parse = Ragged(phrase_ids, np.searchsorted(self._starts, texts.offsets))

    def suffix_array(self, min_length: int = 1) -> np.ndarray:
        """Return the suffix array, restricted to suffixes of at least ``min_length`` bytes."""
        positions = self.texts.windows(min_length).values
        counts = np.diff(
            np.searchsorted(positions, self._starts), append=len(positions)
        )
        parse_idx = np.repeat(np.arange(len(counts)), counts)

        used_ids = np.unique(self.parse.values[counts > 0])
        phrases = Ragged.from_binary(self.dictionary.take(used_ids))
        _, dictionary_ranks = sort_suffixes(phrases)
        shift = (
            phrases.offsets[np.searchsorted(used_ids, self.parse.values)] - self._starts
        )
        phrase_suffix_ranks = dictionary_ranks[positions + shift[parse_idx]]

        _, parse_ranks = sort_suffixes(self.parse)
        next_parse_ranks = np.where(self._is_last, 0, np.roll(parse_ranks, -1) + 1)[
            parse_idx
        ]
        return positions[
            np.argsort(phrase_suffix_ranks * (len(counts) + 1) + next_parse_ranks)
        ]


def find_repeat_starts(texts: Ragged, length: int, copies: np.ndarray) -> np.ndarray:
    """Return the starts of repeated ``length``-byte substrings, counting each text ``copies`` times."""
    suffix_array = PrefixFreeParse(texts).suffix_array(length)
    previous = np.full(len(texts.values), -1)
    previous[suffix_array[1:]] = suffix_array[:-1]
    suffixes = np.flatnonzero(previous >= 0)
    is_boundary = np.ones(len(texts.values), bool)
    is_boundary[suffixes] = (
        _common_prefix_lengths(texts, suffixes, previous[suffixes], length) < length
    )
    interval_ids = np.cumsum(is_boundary[suffix_array])
    occurrences = np.bincount(interval_ids, texts.per_value(copies)[suffix_array])
    return np.sort(suffix_array[occurrences[interval_ids] > 1])


def _common_prefix_lengths(
    texts: Ragged, left: np.ndarray, right: np.ndarray, threshold: int
) -> np.ndarray:
    """Return longest common prefix (LCP) lengths for suffix pairs ordered by position.

    A pair one byte after a matching pair has an LCP one byte shorter, so few pairs are compared.
    Lengths below ``threshold`` are exact. A comparison stops once all dependent pairs reach it.
    """
    data = texts.values
    ends = texts.per_value(texts.ends)
    limits = np.minimum(ends[left] - left, ends[right] - right)
    needs_comparison = np.ones(len(left), bool)
    needs_comparison[1:] = (np.diff(left) != 1) | (np.diff(right) != 1)
    needs_comparison[1:] |= ((data[left] != data[right]) | (limits == 1))[:-1]
    run_starts = np.flatnonzero(needs_comparison)
    run_lengths = np.diff(run_starts, append=len(left))
    run_limits = np.minimum(limits[run_starts], threshold + run_lengths - 1)
    lcp = _match_lengths(data, left[run_starts], right[run_starts], run_limits)
    return np.repeat(left[run_starts] + lcp, run_lengths) - left


def _match_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    words = sliding_uint64(data)
    lengths = np.zeros_like(left)
    active = np.arange(len(left))
    offset = 0
    while len(active):
        difference = words[left[active] + offset] ^ words[right[active] + offset]
        equal_bits = np.bitwise_count(~difference & (difference - np.uint64(1)))
        lengths[active] += equal_bits // 8
        offset += 8
        active = active[(difference == 0) & (offset < limits[active])]
    return np.minimum(lengths, limits)


@cache
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    bases = _HASH_BASE, pow(_HASH_BASE, -1, 1 << 64)
    return tuple(np.cumprod(np.full(count, base, np.uint64)) for base in bases)
