"""Word tokenization and shingling for batches of texts.

A word is a run of ASCII letters, digits and non-ASCII characters. Only A-Z is lowercased.
"""

import numpy as np
import pyarrow as pa
import xxhash

from cartlake.llm.ragged import Ragged, run_start_mask, concat_ranges, mix64

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_IS_WORD_BYTE = bytes(code not in _SEPARATORS for code in range(256))
_LOWER_CASE = bytes(range(256)).lower()


def dictionary_encode_words(texts: pa.Array) -> tuple[Ragged, pa.BinaryArray]:
    """Return each text's words as vocabulary indices, along with the batch vocabulary."""
    text_bytes = Ragged.from_binary(texts)
    buffer = text_bytes.values.tobytes()
    in_word = np.frombuffer(buffer.translate(_IS_WORD_BYTE), bool)
    mid_word = np.zeros(len(buffer) + 1, bool)
    mid_word[1:-1] = in_word[1:] & in_word[:-1]
    mid_word[text_bytes.offsets] = False
    starts = np.flatnonzero(in_word & ~mid_word[:-1])
    ends = np.flatnonzero(in_word & ~mid_word[1:])
    word_bytes = np.frombuffer(buffer.translate(_LOWER_CASE, _SEPARATORS), np.uint8)
    words = (
        Ragged.from_lengths(word_bytes, ends - starts + 1)
        .to_binary()
        .dictionary_encode()
    )
    return (
        Ragged(words.indices.to_numpy(), np.searchsorted(starts, text_bytes.offsets)),
        words.dictionary,
    )


def shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes.

    A text with fewer than ``width`` words yields one shingle, or none if it has no words.
    """
    words, vocabulary = dictionary_encode_words(texts)
    starts = words.starts + width * np.arange(len(words))
    padded = np.zeros(len(words.values) + width * (len(words) + 1), np.uint64)
    padded[concat_ranges(starts, words.lengths)] = _hash_values(vocabulary)[
        words.values
    ]
    hashes = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        hashes = mix64(hashes + padded[offset : offset + len(hashes)])
    counts = np.maximum(words.lengths - width + 1, words.lengths > 0)
    shingles = Ragged.from_lengths(hashes[concat_ranges(starts, counts)], counts)
    for row in shingles:
        row.sort()
    return shingles.where(
        run_start_mask(shingles.values, shingles.per_value(np.arange(len(shingles))))
    )


def min_hashes(sets: Ragged, num_perm: int) -> np.ndarray:
    """Return MinHash signatures: one row per set, with one 32-bit minimum per permutation."""
    multipliers = (
        mix64(mix64(np.arange(1, num_perm + 1, dtype=np.uint64))) | 1
    ).astype(np.uint32)
    values = sets.values.astype(np.uint32)
    non_empty = sets.lengths > 0
    starts = sets.starts[non_empty]
    permuted = np.empty_like(values)
    signatures = np.zeros((num_perm, len(sets)), np.uint32)
    for row, multiplier in zip(signatures, multipliers, strict=True):
        row[non_empty] = np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), starts
        )
    return signatures.T


def _hash_values(values: pa.BinaryArray) -> np.ndarray:
    digests = map(xxhash.xxh3_64_intdigest, values.to_numpy(zero_copy_only=False))
    return np.fromiter(digests, np.uint64, len(values))
