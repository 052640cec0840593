"""Detect benchmark contamination using suffix arrays built from the training documents.

Each task sorts the word suffixes of its documents in shards of a few megabytes, then looks up
every suffix of every benchmark item by binary search. No training text is shuffled. A benchmark
too large for one broadcast is searched block by block.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from cartlake.llm import spans
from cartlake.llm.execution import (
    MEGABYTE,
    ROW_KEY,
    row_key,
    materialize_and_free_shuffles,
    make_text_udf,
    row_as_struct,
)
from cartlake.llm.ragged import concat_ranges, run_bounds
from cartlake.llm.suffixes import sort_suffixes
from cartlake.llm.words import dictionary_encode_words

SHARD_BYTES = 2 * MEGABYTE
_ITEM_OVERHEAD_BYTES = 32
_MATCH_RESULT_SCHEMA = (
    "n_words long, item_ids array<string>, "
    "matches array<struct<item_id: string, item_start: long, start: long, end: long>>"
)


@dataclass(frozen=True)
class ContaminationConfig:
    """Contamination thresholds and the size limit for each benchmark broadcast.

    A window is ``window`` consecutive words of an item, or all words of a shorter item. A document
    is contaminated if matching windows cover at least ``1 / one_in`` of its words.
    """

    window: int = 13
    one_in: int = 20
    block_bytes: int = 16 * MEGABYTE


def detect_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Report each document's overlap with a benchmark that has ``item_id`` and ``text`` columns.

    ``matches`` lists the longest exact matches as word offsets: ``start`` to ``end`` in the
    document, and ``item_start`` in the item. ``n_hit`` counts the words they cover, and
    ``item_ids`` lists, as sorted strings, every item with a matching window in the document.

    Null or empty text has no words and is never contaminated. Items without words are ignored and
    item IDs are deduplicated. An item with a null ID counts toward ``n_hit`` but is omitted from
    ``item_ids``.
    """
    report = _build_report(documents.select("doc_id", "text"), benchmark, config)
    return report.select("document.doc_id", *report.drop("document").columns)


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Filter out contaminated documents, preserving all input columns."""
    return (
        _build_report(documents, benchmark, config)
        .where(~col("contaminated"))
        .select("document.*")
    )


class BenchmarkBlock:
    """A block of benchmark items, tokenized into words."""

    def __init__(self, table: pa.Table, window_size: int):
        self.ids = table["item_id"].combine_chunks()
        self.words, self.vocabulary = dictionary_encode_words(
            table["text"].combine_chunks()
        )
        self.windows = np.minimum(self.words.lengths, window_size)


class SuffixArrayShard:
    """A shard of training texts with a word-level suffix array, sorted to ``depth`` words."""

    def __init__(self, texts: pa.Array, depth: int):
        self.words, self.vocabulary = dictionary_encode_words(texts)
        self.order, _ = sort_suffixes(self.words, depth)
        self._ends = self.words.per_value(self.words.ends)

    def findings(self, block: BenchmarkBlock) -> pa.StructArray:
        """Return the word count, matched item IDs and longest matches for each text."""
        match_lengths, item_positions = np.zeros((2, len(self.order)), np.int64)
        window_intervals = [np.zeros((0, 3), np.int64)]
        for depth, suffixes, low, high in self._search(block):
            item_indices = block.words.row_of(suffixes)
            window_intervals.append(
                np.column_stack([item_indices, low, high])[
                    block.windows[item_indices] == depth
                ]
            )
            match_indices = np.flatnonzero(block.windows[item_indices] <= depth)
            match_indices = match_indices[
                np.unique(low[match_indices], return_index=True)[1]
            ]
            sizes = high[match_indices] - low[match_indices]
            positions = self.order[concat_ranges(low[match_indices], sizes)]
            match_lengths[positions], item_positions[positions] = depth, np.repeat(
                suffixes[match_indices], sizes
            )
        item_ids = self._items_per_text(
            block, np.unique(np.concatenate(window_intervals), axis=0)
        )
        matches = self._longest_matches(block, match_lengths, item_positions)
        return pa.StructArray.from_arrays(
            [self.words.lengths, item_ids, matches], ["n_words", "item_ids", "matches"]
        )

    def _search(
        self, block: BenchmarkBlock
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the matching item suffixes and their suffix array intervals at each word depth."""
        shard_word_ids = pc.index_in(block.vocabulary, self.vocabulary).fill_null(
            len(self.vocabulary)
        )
        query_words = shard_word_ids.to_numpy()[block.words.values]
        ends = block.words.per_value(block.words.ends)
        suffixes = np.arange(len(query_words))
        low = np.zeros_like(suffixes)
        high = np.full_like(suffixes, len(self.order))
        depth = 0
        while len(suffixes):
            word_ids = query_words[suffixes + depth]
            low = self._first_not_below(word_ids, depth, low, high)
            high = self._first_not_below(word_ids + 1, depth, low, high)
            depth += 1
            has_match = low < high
            yield depth, suffixes[has_match], low[has_match], high[has_match]
            can_extend = has_match & (suffixes + depth < ends[suffixes])
            suffixes = suffixes[can_extend]
            low = low[can_extend]
            high = high[can_extend]

    def _first_not_below(
        self, word_ids: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Run a vectorized lower-bound binary search, comparing each suffix's word at ``depth``."""
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            mid = (low[active] + high[active]) // 2
            suffixes = self.order[mid]
            is_less = (
                self.words.values.take(suffixes + depth, mode="clip") < word_ids[active]
            )
            is_less |= suffixes + depth >= self._ends[suffixes]
            low[active[is_less]] = mid[is_less] + 1
            high[active[~is_less]] = mid[~is_less]
            active = active[low[active] < high[active]]
        return low

    def _items_per_text(
        self, block: BenchmarkBlock, window_intervals: np.ndarray
    ) -> pa.ListArray:
        """Return the matched item IDs for each text.

        An item's intervals are disjoint, so processing one item at a time bounds memory usage.
        """
        item_indices, low, high = window_intervals.T
        item_ids_by_text = [[] for _ in range(len(self.words))]
        for start, end in pairwise(run_bounds(item_indices)):
            positions = self.order[
                concat_ranges(low[start:end], high[start:end] - low[start:end])
            ]
            item_id = block.ids[item_indices[start]].as_py()
            for text_index in np.unique(self.words.row_of(positions)).tolist():
                item_ids_by_text[text_index].append(item_id)
        return pa.array(item_ids_by_text, pa.list_(pa.string()))

    def _longest_matches(
        self,
        block: BenchmarkBlock,
        match_lengths: np.ndarray,
        item_positions: np.ndarray,
    ) -> pa.ListArray:
        """Return the longest match at each position, excluding matches contained in another."""
        starts = np.flatnonzero(match_lengths)
        running_max_end = np.maximum.accumulate(starts + match_lengths[starts])
        starts = starts[np.diff(running_max_end, prepend=0) > 0]
        item_indices = block.words.row_of(item_positions[starts])
        relative_starts = starts - self.words.starts[self.words.row_of(starts)]
        matches = {
            "item_id": block.ids.take(item_indices),
            "item_start": item_positions[starts] - block.words.starts[item_indices],
            "start": relative_starts,
            "end": relative_starts + match_lengths[starts],
        }
        offsets = np.searchsorted(starts, self.words.offsets)
        return pa.ListArray.from_arrays(
            offsets, pa.record_batch(matches).to_struct_array()
        )


def _build_report(
    documents: DataFrame, benchmark: DataFrame, config: ContaminationConfig
) -> DataFrame:
    n_hit = col("n_hit")
    return (
        _find_matches(documents, benchmark, config)
        .select(
            "document",
            "n_words",
            spans.total_length(spans.merge_spans(col("matches"))).alias("n_hit"),
            sort_array(array_distinct(array_compact("item_ids"))).alias("item_ids"),
            "matches",
        )
        .withColumn(
            "contaminated", (n_hit > 0) & (n_hit * config.one_in >= col("n_words"))
        )
    )


def _find_matches(
    documents: DataFrame, benchmark: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Search the last benchmark block inline, then join the sparse matches from other blocks."""
    *other_blocks, last_block = _split_benchmark(benchmark, config.block_bytes)
    block_matches = [
        materialize_and_free_shuffles(
            documents.select(
                *row_key(), _make_search_udf(block, config)("text").alias("found")
            )
            .where(size("found.matches") > 0)
            .distinct()
        )
        for block in other_blocks
    ]
    results = documents.select(
        row_as_struct(),
        *row_key(),
        _make_search_udf(last_block, config)("text").alias("found"),
    ).select("document", *ROW_KEY, "found.*")
    if not block_matches:
        return results
    other_matches = reduce(DataFrame.union, block_matches)
    other_matches = other_matches.groupBy(ROW_KEY).agg(
        collect_list("found").alias("more")
    )
    return results.join(other_matches, ROW_KEY, "left").withColumns(
        {
            name: coalesce(concat(name, flatten(f"more.{name}")), name)
            for name in ("item_ids", "matches")
        }
    )


def _make_search_udf(
    block: DataFrame, config: ContaminationConfig
) -> Callable[[str], Column]:
    table = block.toArrow().sort_by([("item_id", "ascending"), ("text", "ascending")])
    broadcast_block = block.sparkSession.sparkContext.broadcast(
        BenchmarkBlock(table, config.window)
    )

    def search(texts: pa.Array) -> pa.Array:
        items = broadcast_block.value
        return SuffixArrayShard(texts, items.words.lengths.max(initial=0)).findings(
            items
        )

    return make_text_udf(search, _MATCH_RESULT_SCHEMA, SHARD_BYTES)


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Hash-partition the benchmark into blocks no larger than ``block_bytes`` plus one item."""
    items = benchmark.select(col("item_id").cast("string"), "text").distinct()
    item_bytes = octet_length(concat_ws("", "item_id", "text")) + _ITEM_OVERHEAD_BYTES
    n_blocks = 1
    while True:
        block_id = pmod(xxhash64("item_id", "text"), lit(n_blocks))
        block_sizes = items.groupBy(block_id).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("size")
        )
        max_size = block_sizes.agg(F.max("size")).first()[0] or 0
        if max_size <= block_bytes:
            return [items.where(block_id == i) for i in range(n_blocks)]
        n_blocks = n_blocks * max_size // block_bytes + 1
