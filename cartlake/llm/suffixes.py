"""Suffix array construction for a single shard using prefix doubling."""

import math

import numpy as np

from cartlake.llm.ragged import Ragged, run_start_mask


def sort_suffixes(
    rows: Ragged, depth: float = math.inf
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and suffix ranks for rows of non-negative symbols.

    Suffixes end at row boundaries. A suffix's rank is the number of smaller suffixes, so equal
    suffixes share a rank. Suffixes with the same first ``depth`` symbols may remain tied.
    """
    count = len(rows.values)
    suffix_lengths = rows.per_value(rows.ends) - np.arange(count)
    keys, prefix_len = _pack_leading_symbols(rows.values, suffix_lengths)
    suffix_array = np.arange(count)
    ranks = np.zeros(count, np.int64)
    tied = np.arange(count)
    while len(tied):
        sort_order = np.argsort(keys)
        suffixes = suffix_array[tied] = suffix_array[tied[sort_order]]
        is_run_start = run_start_mask(keys[sort_order])
        ranks[suffixes] = np.maximum.accumulate(tied * is_run_start)
        if prefix_len >= depth:
            break
        is_unique = is_run_start & np.append(is_run_start[1:], True)
        tied = tied[~is_unique]
        tied = tied[suffix_lengths[suffix_array[tied]] >= prefix_len]
        suffixes = suffix_array[tied]
        next_ranks = ranks.take(suffixes + prefix_len, mode="clip") + 1
        keys = ranks[suffixes] * (count + 1) + next_ranks * (
            suffix_lengths[suffixes] > prefix_len
        )
        prefix_len *= 2
    return suffix_array, ranks


def _pack_leading_symbols(
    symbols: np.ndarray, suffix_lengths: np.ndarray
) -> tuple[np.ndarray, int]:
    """Pack each suffix's leading symbols into an int64 sort key.

    Return the keys and the number of symbols that fit in one key.
    """
    digits = symbols.astype(np.int64) + 1
    bits = int(digits.max(initial=1)).bit_length()
    keys = digits.copy()
    for offset in range(1, 63 // bits):
        keys <<= bits
        keys[:-offset] |= digits[offset:] * (suffix_lengths[:-offset] > offset)
    return keys, 63 // bits
