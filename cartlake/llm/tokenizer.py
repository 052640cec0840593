"""Tokenize texts with a ``tokenizers`` vocabulary file, caching the token ids of each word.

Words recur heavily in a corpus, and the library spends most of its time re-encoding them. An
uncased tokenizer that drops whitespace gives a word the same ids regardless of context, so each
worker can cache them. Other tokenizers fall back to encoding whole texts.
"""

import json
import os
import re
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cartlake.llm.execution import MEGABYTE
from cartlake.llm.ragged import Ragged, chunk_bounds

DEFAULT_VOCABULARY = "word_bpe_49k.json"
CACHE_BYTES = 48 * MEGABYTE
ID_DTYPE = np.dtype("<u4")
_CALL_BYTES = 4096

# The uncased word tokenizer pipeline for which ``split_words`` does not change any token ids.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")


def vocabulary_path(folder: str | None = None, name: str = DEFAULT_VOCABULARY) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """A broadcastable tokenizer. Each worker builds its own lookup tables lazily."""

    def __init__(self, path: str):
        self.definition = Path(path).read_text("utf-8")
        config = json.loads(self.definition)
        added_tokens = config["added_tokens"]
        model = config["model"]
        self.special_strings = [token["content"] for token in added_tokens]
        self.word_end = model.get("end_of_word_suffix")
        self.is_wordwise = bool(
            self.word_end
            and not model["dropout"]
            and (config["normalizer"] or {}).get("normalizers") == _NORMALIZERS
            and (config["pre_tokenizer"] or {}).get("pretokenizers") == _PRE_TOKENIZERS
            and not any(
                token["normalized"] or token["single_word"] for token in added_tokens
            )
        )

    @cached_property
    def tokenizer(self) -> Tokenizer:
        # Disable the library's parallelism, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array, end_id: int) -> Ragged:
        """Tokenize each text and append ``end_id``, adding no other special tokens."""
        if self.is_wordwise:
            ids = self._known_words.concatenated(*self.split_words(texts))
        else:
            ids = self._encode_each(texts)
        return Ragged.from_lengths(
            np.insert(ids.values, ids.ends, end_id), ids.lengths + 1
        )

    def split_words(self, texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
        """Split texts at guaranteed token boundaries; return the words and each text's word offset.

        Splits occur before whitespace and after ASCII letters and digits, and drop no characters.
        ASCII letters are lowercased, except before a possible combining mark or in a special token.
        """
        data = Ragged.from_binary(texts)
        original = data.values
        lowercased = original.tobytes().lower()
        normalized = np.frombuffer(
            bytearray(lowercased.translate(_WHITESPACE_TO_SPACE)), np.uint8
        )
        # Combining marks begin at U+0300, whose first UTF-8 byte is 0xCC.
        before_marks = np.flatnonzero(original[1:] >= 0xCC)
        is_letter = normalized - ord("a") < 26
        is_digit = normalized - ord("0") < 10
        is_boundary = np.append(normalized == ord(" "), True)
        is_boundary[1:-1] |= (
            (is_letter | is_digit)[:-1] & ~is_letter[1:] & (normalized[1:] < 128)
        )
        normalized[before_marks] = original[before_marks]
        for special_token in self.special_strings:
            for match in re.finditer(
                re.escape(special_token.encode().lower()), lowercased
            ):
                start, end = match.span()
                normalized[start:end], is_boundary[start + 1 : end] = (
                    original[start:end],
                    False,
                )
        is_boundary[data.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return Ragged(normalized, boundaries).to_binary(), np.searchsorted(
            boundaries, data.offsets
        )

    @cached_property
    def _known_words(self) -> "WordCache":
        return WordCache(self._encode_words, ID_DTYPE)

    @cached_property
    def _ends_word(self) -> np.ndarray:
        vocabulary = self.tokenizer.get_vocab()
        mask = np.zeros(max(vocabulary.values()) + 1, bool)
        mask[list(vocabulary.values())] = [
            token.endswith(self.word_end) for token in vocabulary
        ]
        return mask

    def _encode_words(self, words: pa.Array) -> pa.BinaryArray:
        """Encode words. Latin-letter words are one pre-token each, so they can share a call."""
        is_latin = pc.match_substring_regex(words, "^ [a-zÀ-ÖØ-öø-ÿ]+$")
        latin_words = Ragged.from_binary(words.filter(is_latin))
        ends = [end for _, end in chunk_bounds(latin_words.offsets, _CALL_BYTES)]
        chunks = Ragged(latin_words.values, latin_words.offsets[[0, *ends]]).to_binary()
        ids = self._encode_each(chunks.cast(pa.string())).values
        latin_ids = Ragged(ids, np.append(0, np.flatnonzero(self._ends_word[ids]) + 1))
        all_ids = latin_ids.followed_by(
            self._encode_each(words.filter(pc.invert(is_latin)))
        )
        return all_ids.to_binary().take(
            np.argsort(pc.array_sort_indices(is_latin, "descending"))
        )

    def _encode_each(self, texts: pa.Array) -> Ragged:
        ids = []
        for start, end in chunk_bounds(Ragged.from_binary(texts).offsets, _CALL_BYTES):
            batch = texts[start:end].to_numpy(zero_copy_only=False).tolist()
            encodings = self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids += [
                np.array(encoding.ids, ID_DTYPE).tobytes() for encoding in encodings
            ]
        return Ragged.from_binary(pa.array(ids, pa.binary()), ID_DTYPE)


class WordCache:
    """A size-bounded cache of per-word ``compute`` results, backed by Arrow arrays."""

    def __init__(
        self,
        compute: Callable[[pa.Array], pa.Array],
        dtype: np.dtype,
        capacity: int = CACHE_BYTES,
    ):
        self._compute = compute
        self._dtype = dtype
        self._capacity = capacity
        self._words = self._results = pa.array([], pa.binary())

    def concatenated(self, words: pa.BinaryArray, text_offsets: np.ndarray) -> Ragged:
        """Return one row per text, concatenating the results for its words."""
        words = words.dictionary_encode()
        results = self._results_of(words.dictionary).take(words.indices)
        word_results = Ragged.from_binary(results, self._dtype)
        return Ragged(word_results.values, word_results.offsets[text_offsets])

    def _results_of(self, distinct_words: pa.BinaryArray) -> pa.BinaryArray:
        # Look up cached words in the batch so the hash table is built on the smaller side.
        batch_indices = pc.index_in(self._words, distinct_words)
        slots = np.full(len(distinct_words), -1)
        slots[batch_indices.drop_null().to_numpy()] = np.flatnonzero(
            batch_indices.is_valid()
        )
        misses = distinct_words.filter(slots < 0)
        slots[slots < 0] = len(self._words) + np.arange(len(misses))
        self._results = pa.concat_arrays(
            [self._results, self._compute(misses.cast(pa.string()))]
        )
        self._words = pa.concat_arrays([self._words, misses])
        results = self._results.take(slots)
        if self._words.nbytes + self._results.nbytes > self._capacity:
            self._words, self._results = distinct_words, results
        return results
