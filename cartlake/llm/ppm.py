"""Byte-level prediction by partial matching (PPM) with escape method C, exclusions and static counts.

An n-gram is a byte and its preceding context, packed into an integer with the oldest byte lowest.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartlake.llm.ragged import Ragged, sliding_uint64

MAX_ORDER = 6
# Start-of-text padding byte. It never occurs in UTF-8.
START = b"\xff"


def extract_grams(texts: pa.Array, order: int) -> Ragged:
    """Return one n-gram per byte of each text: that byte and the preceding ``order`` bytes."""
    padded = pc.binary_join_element_wise(START * order, texts.cast(pa.binary()), b"")
    data = Ragged.from_binary(padded)
    grams = sliding_uint64(data.values)[: len(data.values) - order].view(np.int64)
    grams = grams[data.values[order:] != START[0]] & ((1 << 8 * (order + 1)) - 1)
    return Ragged.from_lengths(grams, np.maximum(data.lengths - order, 0))


@dataclass(frozen=True)
class _Table:
    """Numeric lookup table with sorted keys. Missing keys return zeros."""

    keys: np.ndarray
    numbers: np.ndarray

    @classmethod
    def summing(cls, keys: np.ndarray, *columns: np.ndarray) -> "_Table":
        unique_keys, group_ids = np.unique(keys, return_inverse=True)
        sums = [
            np.bincount(group_ids, column, len(unique_keys) + 1) for column in columns
        ]
        return cls(np.append(unique_keys, np.iinfo(np.int64).max), np.array(sums))

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self.keys, keys)
        return self.numbers.take(indices, axis=1) * (self.keys[indices] == keys)


class ContextTree:
    """Next-byte counts for one language, for contexts of every length up to ``order``.

    Each level has two sorted tables. One holds n-gram counts. The other holds each context's total
    count, its number of distinct next bytes, and those bytes' total in the next shorter context.

    ``depths`` gives the context length of each n-gram and defaults to ``order``. An n-gram is
    counted at that depth and at all lower ones.
    """

    def __init__(
        self,
        grams: np.ndarray,
        counts: np.ndarray,
        order: int,
        depths: np.ndarray | None = None,
    ):
        self.order, self._levels = order, []
        depths = np.full(len(grams), order) if depths is None else depths
        level = _Table.summing(grams[depths == order], counts[depths == order])
        for depth in range(order, -1, -1):
            keys = level.keys[:-1]
            totals = level.numbers[0, :-1]
            at_parent_depth = depths == depth - 1
            parent_level = _Table.summing(
                np.append(keys >> 8, grams[at_parent_depth]),
                np.append(totals, counts[at_parent_depth]),
            )
            contexts = _Table.summing(
                _context(keys, depth),
                totals,
                np.ones_like(totals),
                parent_level[keys >> 8][0],
            )
            self._levels.append((depth, level, contexts))
            level = parent_level

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the arithmetic code length, in bits, of each n-gram's last byte.

        If the byte is unseen in a context, the model escapes to the next shorter one and excludes
        the bytes seen in the longer one. The final fallback is uniform over the remaining bytes.
        """
        bits = np.zeros(len(grams))
        pending = np.arange(len(grams))
        excluded_total, n_excluded = np.zeros((2, len(grams)))
        for depth, counts, contexts in self._levels:
            (count,) = counts[grams]
            total, n_distinct, parent_total = contexts[_context(grams, depth)]
            escape = n_distinct - n_excluded
            # Escaping costs no bits if the context is unknown or all its bytes are excluded.
            denominator = np.maximum(total - excluded_total + escape, 1)
            bits[pending] += np.log2(
                denominator / np.where(count > 0, count, np.maximum(escape, 1))
            )
            unseen = np.flatnonzero(count == 0)
            pending = pending[unseen]
            grams = grams[unseen] >> 8
            excluded_total = parent_total[unseen]
            n_excluded = n_distinct[unseen]
        bits[pending] += np.log2(256 - n_excluded)
        return bits


def _context(grams: np.ndarray, depth: int) -> np.ndarray:
    return grams & ((1 << 8 * depth) - 1)
