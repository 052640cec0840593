"""Simple-8b encoding (Anh and Moffat, "Index compression using 64-bit words", 2010), with escapes.

The top four bits of a word select the layout of the other 60. A slot of all ones is an escape: its
value is the next entry in a separate array, so one outlier need not widen the adjacent slots.
Blocks are word-aligned and record their word and escape offsets, so they decode independently.
"""

from dataclasses import dataclass

import numpy as np

BLOCK = 1024
# Slots per word and bits per slot, indexed by selector.
SLOTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
_ESCAPES = np.maximum((1 << BITS) - 1, 1).astype(np.uint64)
_SELECTOR_SHIFT = np.uint64(60)


@dataclass(frozen=True)
class EncodedBlocks:
    """Encoded values. Each row of ``index`` holds a block's value, word and escape offsets.

    The final row holds the totals.
    """

    words: np.ndarray
    escapes: np.ndarray
    index: np.ndarray

    def __len__(self) -> int:
        return int(self.index[-1, 0])

    def decode(self, start: int, end: int) -> np.ndarray:
        """Decode the values in ``[start, end)``, reading only the blocks that contain them."""
        lower = self.index[start // BLOCK]
        upper = self.index[-(-end // BLOCK)]
        words = self.words[lower[1] : upper[1]]
        selectors = (words >> _SELECTOR_SHIFT).astype(np.uint8)
        word_starts = np.cumsum(SLOTS[selectors]) - SLOTS[selectors]
        values = np.zeros(upper[0] - lower[0], np.uint64)
        escaped = np.zeros(len(values), bool)
        for selector in np.flatnonzero(np.bincount(selectors, minlength=16) * BITS):
            word_indices = np.flatnonzero(selectors == selector)
            packed = words[word_indices]
            starts = word_starts[word_indices]
            for slot in range(SLOTS[selector]):
                value = packed & _ESCAPES[selector]
                values[slot:][starts], escaped[slot:][starts] = (
                    value,
                    value == _ESCAPES[selector],
                )
                packed >>= np.uint64(BITS[selector])
        values[escaped] = self.escapes[lower[2] : upper[2]]
        return values[start - lower[0] : end - lower[0]]


def encode(values: np.ndarray) -> EncodedBlocks:
    """Encode unsigned integers in batches of 1,024 blocks. Escapes keep the input dtype."""
    stride = 1024 * BLOCK
    parts = [
        _encode_blocks(values[i : i + stride])
        for i in range(0, len(values) or 1, stride)
    ]
    sizes = [
        np.zeros((1, 3), np.int64),
        *(np.diff(part.index, axis=0) for part in parts),
    ]
    return EncodedBlocks(
        np.concatenate([part.words for part in parts]),
        np.concatenate([part.escapes for part in parts]),
        np.concatenate(sizes).cumsum(axis=0),
    )


def _encode_blocks(values: np.ndarray) -> EncodedBlocks:
    bounds = np.append(np.arange(0, len(values), BLOCK), len(values))
    densest = _densest_selectors(values)
    word_starts = _find_word_starts(densest, bounds)
    selectors = densest[word_starts]
    words = selectors.astype(np.uint64) << _SELECTOR_SHIFT
    for selector in np.flatnonzero(np.bincount(selectors, minlength=16) * BITS):
        word_indices = np.flatnonzero(selectors == selector)
        packed = words[word_indices]
        starts = word_starts[word_indices]
        for slot in range(SLOTS[selector]):
            value = np.minimum(values[slot:][starts], _ESCAPES[selector])
            packed |= value << np.uint64(slot * BITS[selector])
        words[word_indices] = packed
    escaped = np.flatnonzero(values >= np.repeat(_ESCAPES[selectors], SLOTS[selectors]))
    index = [
        bounds,
        np.searchsorted(word_starts, bounds),
        np.searchsorted(escaped, bounds),
    ]
    return EncodedBlocks(words, values[escaped], np.column_stack(index))


def _densest_selectors(values: np.ndarray) -> np.ndarray:
    """Return the selector with the most slots for a word starting at each value.

    The word must fill all its slots from the same block and use at most one escape.
    """
    count = len(values)
    remaining_in_block = np.resize(np.arange(BLOCK, 0, -1, dtype=np.int16), count)
    remaining_in_block[count - count % BLOCK :] -= BLOCK - count % BLOCK
    densest = np.full(count, len(SLOTS) - 1, np.uint8)
    for selector in reversed(range(len(SLOTS) - 1)):
        needs_escape = (values >= int(_ESCAPES[selector])).view(np.uint8)
        n_escapes = needs_escape.copy()
        for slot in range(1, SLOTS[selector]):
            n_escapes[:-slot] += needs_escape[slot:]
        fits = (n_escapes <= int(BITS[selector] > 0)) & (
            remaining_in_block >= int(SLOTS[selector])
        )
        # Values that fit a selector also fit every selector with fewer slots.
        if not fits.any():
            break
        densest -= fits
    return densest


def _find_word_starts(selectors: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the index of each word's first value, scanning all blocks in lockstep."""
    is_word_start = np.zeros(len(selectors), bool)
    positions, ends = bounds[:-1], bounds[1:]
    while len(positions):
        is_word_start[positions] = True
        positions = positions + SLOTS[selectors[positions]]
        positions, ends = positions[positions < ends], ends[positions < ends]
    return np.flatnonzero(is_word_start)
