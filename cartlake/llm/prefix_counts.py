"""Compute the exact token count of every prefix of a text using dynamic programming.

Truncating a text can change its last tokens, so prefix counts cannot be derived from the offsets of
the full encoding and are not even monotonic. However, a token sequence is a valid byte-pair encoding
(BPE) if and only if every adjacent pair is. Of the tokens ending at a position, only one can
therefore follow the last token of the prefix before it, and the count is that prefix's plus one.

Persist the result of ``with_prefix_counts`` once. The column functions in this module can then
handle truncation and token budgets without a tokenizer.
"""

import json
import math
import re
from bisect import bisect_left
from collections.abc import Callable
from functools import cached_property, lru_cache
from itertools import accumulate
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, coalesce, get, least, lit, transform, when

from cartlake.llm.execution import MEGABYTE, make_text_udf
from cartlake.llm.ragged import Ragged
from cartlake.llm.tokenizer import Encoder, WordCache

# When one of these is truncated to two characters, the apostrophe and letter are separate tokens.
_LONG_CONTRACTIONS = ("'re", "'ve", "'ll")


def with_prefix_counts(documents: DataFrame, vocab_path: str) -> DataFrame:
    """Add ``prefix_counts``, whose n-th entry is the token count of the text's first n characters.

    ``vocab_path`` must point to an uncased BPE tokenizer with an end-of-word suffix. No special
    tokens are added, and one that appears in the text counts as a single token. Null text gives an
    empty array. An existing ``prefix_counts`` column is replaced.
    """
    counter = documents.sparkSession.sparkContext.broadcast(
        PrefixCounter(Encoder(vocab_path))
    )
    counts_udf = make_text_udf(
        lambda texts: counter.value.counts(texts).to_lists(), "array<int>", 4 * MEGABYTE
    )
    return documents.withColumn("prefix_counts", counts_udf("text"))


def token_count(n_chars: Column | int | None = None) -> Column:
    """Return the token count of the first ``n_chars`` characters, or of the full text by default."""
    size = F.size("prefix_counts")
    length = size if n_chars is None else least(lit(n_chars), size).cast("int")
    return coalesce(get("prefix_counts", length - 1), lit(0)).cast("long")


def characters_within(budget: Column | int) -> Column:
    """Return the length of the longest prefix that encodes to at most ``budget`` tokens."""
    valid_lengths = transform(
        "prefix_counts", lambda count, index: when(count <= budget, index + 1)
    )
    return coalesce(array_max(valid_lengths), lit(0))


def truncated(budget: Column | int) -> Column:
    """Return the longest prefix of the text that encodes to at most ``budget`` tokens."""
    return F.left("text", characters_within(budget))


class PrefixCounter:
    """Computes prefix token counts by combining those of words and pieces (pre-tokens)."""

    def __init__(self, encoder: Encoder):
        if not encoder.is_wordwise:
            raise ValueError(
                "Prefix counts need an uncased byte-pair tokenizer with word ends."
            )
        self._encoder = encoder
        longest_first = sorted(encoder.special_strings, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")

    def counts(self, texts: pa.Array) -> Ragged:
        deltas = self._known_words.concatenated(*self._encoder.split_words(texts))
        totals = np.zeros(len(deltas.values) + 1, np.int32)
        np.cumsum(deltas.values, out=totals[1:])
        return Ragged(
            totals[1:] - deltas.per_value(totals[deltas.starts]), deltas.offsets
        )

    @cached_property
    def _known_words(self) -> WordCache:
        return WordCache(self._steps, np.int16)

    @cached_property
    def _pairs(self) -> "BytePairs":
        return BytePairs(json.loads(self._encoder.tokenizer.to_str())["model"])

    def _steps(self, words: pa.Array) -> pa.BinaryArray:
        """Return the token count delta for each character of each word."""
        words = words.to_numpy(zero_copy_only=False)
        counts = Ragged.from_lists(map(self._word_counts, words), np.int64)
        deltas = np.diff(counts.values, prepend=0)
        deltas[counts.starts] = counts.values[counts.starts]
        return Ragged(
            pa.array(deltas).cast(pa.int16()).to_numpy(), counts.offsets
        ).to_binary()

    def _word_counts(self, word: str) -> list[int]:
        """Return a word's prefix counts, treating incomplete special tokens as plain text."""
        counts = [0]
        for match in self._special.finditer(word):
            base_count, plain_text = counts[-1], word[len(counts) - 1 : match.end() - 1]
            counts += [
                base_count + count for count in self._ordinary_counts(plain_text)
            ]
            counts.append(counts[match.start()] + 1)
        tail_counts = self._ordinary_counts(word[len(counts) - 1 :])
        return counts[1:] + [counts[-1] + count for count in tail_counts]

    def _ordinary_counts(self, text: str) -> list[int]:
        """Return prefix counts for plain text, recounting prefixes lost to Unicode composition."""
        normalize = self._encoder.tokenizer.normalizer.normalize_str
        lowered = text.lower()
        if text.isascii() or (len(lowered) == len(text) and normalize(text) == lowered):
            return self._normal_counts(lowered)[1:]
        graphemes = regex.findall(r"\X", text)
        normalized = "".join(map(normalize, graphemes))
        table = self._normal_counts(normalized)
        counts = []
        offset = 0
        recount = self._recounter(normalized, table)
        for grapheme in graphemes:
            for prefix in map(normalize, accumulate(grapheme)):
                in_table = normalized.startswith(prefix, offset)
                counts.append(
                    table[offset + len(prefix)] if in_table else recount(offset, prefix)
                )
            offset += len(prefix)
        return counts

    def _recounter(
        self, normalized: str, counts: list[int]
    ) -> Callable[[int, str], int]:
        """Build a constant-time token counter for a prefix of ``normalized`` plus a new suffix.

        The suffix can only affect the adjacent piece and an apostrophe just before that piece.
        """
        pieces = [("", (0, 0)), *self._pieces(normalized)]
        starts = [start for _, (start, _) in pieces]
        byte_offsets = [0, *accumulate(map(len, map(str.encode, normalized)))]
        get_table = lru_cache(1)(lambda index: self._pairs.table(pieces[index][0]))

        def recount(length: int, suffix: str) -> int:
            index = max(bisect_left(starts, length) - 1, 0)
            start, end = pieces[index][1]
            if end < length:
                start = length
            elif length - start > len(_LONG_CONTRACTIONS[0]):
                # This is a run of one character class, so two characters suffice to find its end.
                split = length - 2
                (tail, _), *remaining = self._pieces(normalized[split:length] + suffix)
                run_table = self._pairs.resumed(
                    get_table(index), byte_offsets[split] - byte_offsets[start], tail
                )
                tables = [
                    run_table,
                    *(self._pairs.table(piece) for piece, _ in remaining),
                ]
                return counts[start] + sum(table.ending[-1] for table in tables)
            elif index and pieces[index - 1][0] == "'":
                start = starts[index - 1]
            return (
                counts[start]
                + self._normal_counts(normalized[start:length] + suffix)[-1]
            )

        return recount

    def _pieces(self, normalized: str) -> list[tuple[str, tuple[int, int]]]:
        return self._encoder.tokenizer.pre_tokenizer.pre_tokenize_str(normalized)

    def _normal_counts(self, normalized: str) -> list[int]:
        """Return token counts for all prefixes of normalized text, starting with the empty one."""
        counts = [0]
        for piece, (start, end) in self._pieces(normalized):
            base_count, piece_counts = counts[-1], self._pairs.table(piece).ending
            if piece in _LONG_CONTRACTIONS:
                piece_counts[2] = 2
            counts += [base_count] * (start + 1 - len(counts))
            if len(piece) == end - start:
                counts += [base_count + count for count in piece_counts[1:]]
            else:
                byte_offsets = accumulate(
                    map(len, map(str.encode, normalized[start:end]))
                )
                counts += [base_count + piece_counts[offset] for offset in byte_offsets]
        return counts + [counts[-1]] * (len(normalized) + 1 - len(counts))


class PieceTable(NamedTuple):
    """Dynamic programming table for a piece, indexed by prefix length in bytes from 0.

    ``last`` and ``going_on`` hold the last token and the token count if the word continues.
    ``ending`` holds the token count if the word ends there.
    """

    piece: str
    last: list[int | None]
    going_on: list[int]
    ending: list[int]


_WORD_START_TABLE = PieceTable("", [None], [0], [0])


class BytePairs:
    """Merge rules of a BPE model. Pieces are represented with one character per byte."""

    def __init__(self, model: dict):
        vocab = model["vocab"]
        eow_suffix = model["end_of_word_suffix"]
        self._rank_of_pair, self._origins = {}, {}
        tokens = {token for token in vocab if len(token.removesuffix(eow_suffix)) == 1}
        for rank, (left, right) in enumerate(model["merges"]):
            pair = vocab[left], vocab[right]
            if left in tokens and right in tokens and self._stay_apart(*pair):
                tokens.add(left + right)
                self._origins[vocab[left + right]] = rank, *pair
            self._rank_of_pair[pair] = rank

        self._tokens = ahocorasick.Automaton()
        for text in {token.removesuffix(eow_suffix) for token in tokens}:
            forms = text, text + eow_suffix
            inner_id, final_id = (
                vocab[form] if form in tokens else None for form in forms
            )
            self._tokens.add_word(text, (len(text), inner_id, final_id))
        self._tokens.make_automaton()
        self._longest = max(map(len, self._tokens.keys()))
        self._can_follow = lru_cache(1 << 18)(self._stay_apart)

    def resumed(self, table: PieceTable, length: int, tail: str) -> PieceTable:
        """Return the trailing table entries for a piece's first ``length`` bytes plus ``tail``."""
        start = max(length - self._longest, 0)
        piece, *columns = table
        columns = (column[start : length + 1] for column in columns)
        return self.table(tail, PieceTable(piece[start:length], *columns))

    def table(
        self, piece: str, prefix_table: PieceTable = _WORD_START_TABLE
    ) -> PieceTable:
        """Return ``prefix_table`` extended with the bytes of ``piece``."""
        zeros = [0] * len(piece)
        can_follow = self._can_follow
        piece = prefix_table.piece + piece
        last_ids = prefix_table.last + zeros
        inner_counts = prefix_table.going_on + zeros
        final_counts = prefix_table.ending + zeros
        for end, (length, inner_id, final_id) in self._tokens.iter(piece):
            end += 1
            start = end - length
            if (
                inner_id is not None
                and not inner_counts[end]
                and can_follow(last_ids[start], inner_id)
            ):
                last_ids[end], inner_counts[end] = inner_id, inner_counts[start] + 1
            if (
                final_id is not None
                and not final_counts[end]
                and can_follow(last_ids[start], final_id)
            ):
                final_counts[end] = inner_counts[start] + 1
        return PieceTable(piece, last_ids, inner_counts, final_counts)

    def _stay_apart(self, left: int | None, right: int) -> bool:
        """Undo both tokens' merges, latest first, and check that no cross-boundary merge precedes them."""
        rank_limit = math.inf
        while self._rank_of_pair.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_tail = self._origins.get(left, (-1, None, None))
            right_rank, right_head, _ = self._origins.get(right, (-1, None, None))
            if left_rank > right_rank:
                left, rank_limit = left_tail, left_rank
            elif right_rank >= 0:
                # Merges of equal rank are applied left to right.
                right, rank_limit = right_head, right_rank + 1
            else:
                return True
        return False
