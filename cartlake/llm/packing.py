"""Pack documents into context windows with a given source mixture.

Each source is a token queue, scheduled by deficit round-robin. In every round a queue is credited
with its share of one window and emits as many whole tokens as its credit covers; the remainder is
its deficit, which carries over. The emitted token stream is split into windows.

The deficits after any number of rounds depend only on the shares and the queue lengths, so each
partition can resume the schedule exactly where the previous one ends, without waiting for it.
"""

import math
from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_repeat,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from cartlake.llm.execution import (
    BATCH_BYTES,
    MEGABYTE,
    Batches,
    map_batches,
    sanitize_text,
    rebatch_by_bytes,
    materialize_and_free_shuffles,
    with_global_offset,
)
from cartlake.llm.ragged import Ragged, run_start_mask, concat_ranges
from cartlake.llm.tokenizer import ID_DTYPE, Encoder

WINDOW = 2048
NATURAL_QUEUES = 256
# Credit uses fixed-point integers so that every task computes the same schedule.
CREDIT_PER_TOKEN = 1 << 16

_QUEUED_DOCUMENT_SCHEMA = (
    "doc_id long, source string, queue int, start long, doc_tokens long, ids binary"
)
_PIECE_SCHEMA = (
    "doc_id long, source string, start long, length long, doc_tokens long, "
    "sequence_id long, offset long, ids binary"
)


def pack_documents(
    documents: DataFrame,
    vocab_path: str,
    end_id: int,
    window_size: int = WINDOW,
    weights: Mapping[str | None, float] | None = None,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` and split them into pieces that fill numbered windows.

    A piece is ``length`` token IDs from ``start`` in its document, placed at ``offset`` in window
    ``sequence_id``. ``ids`` stores them as little-endian 32-bit integers. Every token is packed
    exactly once, and only the last window can be partially filled.

    ``weights`` maps sources to proportions; the ``None`` key covers all other sources combined,
    including null. When a source is exhausted, its share is redistributed among the rest. Without
    weights, each window follows the corpus distribution, with dedicated queues for the top 256
    sources by document count.

    Each queue is ordered by ``doc_id``, nulls first. Null text encodes to just ``end_id``, and
    rows are not deduplicated.
    """
    sources = (
        _get_top_sources(documents)
        if weights is None
        else sorted(set(weights) - {None})
    )
    queued_df = _build_source_queues(documents, sources, vocab_path, end_id)
    tokens_by_queue = dict(queued_df.groupBy("queue").sum("doc_tokens").collect())
    totals = [tokens_by_queue.get(queue, 0) for queue in range(len(sources) + 1)]
    shares = (
        totals
        if weights is None
        else [weights.get(name, 0) for name in (None, *sources)]
    )
    schedule = documents.sparkSession.sparkContext.broadcast(
        DeficitRoundRobinSchedule(totals, shares, window_size)
    )
    return map_batches(
        with_global_offset(queued_df, "doc_tokens"),
        partial(_split_into_pieces, schedule),
        _PIECE_SCHEMA,
    )


def assemble_windows(
    pieces: DataFrame, pad_id: int, window_size: int = WINDOW
) -> DataFrame:
    """Return one row per window, with its padded ``ids`` and their provenance in ``pieces``.

    A window whose length is a power of two is not padded.
    """
    piece_fields = ["offset", "length", "doc_id", "source", "start"]
    windows_df = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct(*piece_fields, "ids"))).alias("pieces"),
    )
    pad_length = when(bit_count("n_tokens") == 1, 0).otherwise(
        window_size - col("n_tokens")
    )
    padding = array_repeat(lit(pad_id.to_bytes(4, "little")), pad_length.cast("int"))
    ids = unhex(array_join(transform(concat("pieces.ids", padding), F.hex), ""))
    return windows_df.select(
        "sequence_id",
        "n_tokens",
        ids.alias("ids"),
        transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


class DeficitRoundRobinSchedule:
    """Deficit round-robin schedule for queues of known length, precomputed as a table of phases.

    A phase ends when a queue is exhausted. Within it, each queue gets a fixed quantum per round.
    """

    def __init__(
        self, totals: Sequence[int], shares: Sequence[float], window_size: int
    ):
        self.window = window_size
        self.totals = np.array(totals, np.int64)
        shares = np.array(shares, float)
        if not np.all(np.isfinite(shares) & ((shares > 0) | (self.totals == 0))):
            raise ValueError(
                "Every source needs a positive weight, its own or that under None."
            )
        self.queue_starts = np.cumsum(self.totals) - self.totals
        required_credit = self.totals * CREDIT_PER_TOKEN
        first_rounds = [0]
        credits = [np.zeros_like(required_credit)]
        quanta = []
        while (active := credits[-1] < required_credit).any():
            proportions = shares * active / math.fsum(shares[active])
            quantum = np.ceil(proportions * window_size * CREDIT_PER_TOKEN).astype(
                np.int64
            )
            n_rounds = _ceil_div(
                (required_credit - credits[-1])[active], quantum[active]
            ).min()
            first_rounds.append(first_rounds[-1] + n_rounds)
            credits.append(credits[-1] + n_rounds * quantum)
            quanta.append(quantum)
        self._first_turns = np.array(first_rounds)
        self._credits = np.array(credits).T
        self._quanta = np.array([*quanta, np.zeros_like(required_credit)]).T

    def sent(self, queue: int | np.ndarray, round_idx: np.ndarray) -> np.ndarray:
        """Return the number of tokens a queue has emitted before the given round."""
        phase = np.searchsorted(self._first_turns, round_idx, side="right") - 1
        accrued = (round_idx - self._first_turns[phase]) * self._quanta[queue, phase]
        credit = self._credits[queue, phase] + accrued
        return np.minimum(credit // CREDIT_PER_TOKEN, self.totals[queue])

    def turn_of(self, queue: np.ndarray, token_idx: np.ndarray) -> np.ndarray:
        """Return the round in which each queue emits the token at ``token_idx``."""
        required_credit = (token_idx + 1) * CREDIT_PER_TOKEN
        phase = np.zeros_like(token_idx)
        for q in np.unique(queue):
            phase[queue == q] = (
                np.searchsorted(self._credits[q], required_credit[queue == q]) - 1
            )
        n_rounds = _ceil_div(
            required_credit - self._credits[queue, phase], self._quanta[queue, phase]
        )
        return self._first_turns[phase] + n_rounds - 1

    def place_of(
        self, queue: np.ndarray, token_idx: np.ndarray, round_idx: np.ndarray
    ) -> np.ndarray:
        """Return each token's position in the interleaved output of all queues."""
        position = token_idx.copy()
        for other in np.flatnonzero(self.totals):
            position += self.sent(other, round_idx + (other < queue)) * (other != queue)
        return position

    def cuts(
        self, queue: np.ndarray, start: np.ndarray, size: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split queue ranges and return each piece's input row, first token and output position."""
        first_round = self.turn_of(queue, start)
        last_round = self.turn_of(queue, start + size - 1)
        # A queue with a tiny share emits nothing in most rounds, so enumerate its tokens instead.
        counts = np.minimum(last_round - first_round + 1, size)
        row = np.repeat(np.arange(len(size)), counts)
        step = concat_ranges(np.zeros_like(counts), counts)
        round_starts = np.maximum(
            self.sent(queue[row], first_round[row] + step), start[row]
        )
        token_idx = np.where((counts == size)[row], start[row] + step, round_starts)
        round_idx = self.turn_of(queue[row], token_idx)
        is_run_start = run_start_mask(row, round_idx)
        row = row[is_run_start]
        token_idx = token_idx[is_run_start]
        round_idx = round_idx[is_run_start]
        position = self.place_of(queue[row], token_idx, round_idx)

        # The tokens a queue emits in one round can cross a window boundary.
        length = (
            np.minimum(self.sent(queue[row], round_idx + 1), (start + size)[row])
            - token_idx
        )
        counts = (position + length - 1) // self.window - position // self.window + 1
        run_idx = np.repeat(np.arange(len(row)), counts)
        piece_positions = np.maximum(
            concat_ranges(position // self.window, counts) * self.window,
            position[run_idx],
        )
        return (
            row[run_idx],
            token_idx[run_idx] + piece_positions - position[run_idx],
            piece_positions,
        )


def _ceil_div(amount: np.ndarray, divisor: np.ndarray) -> np.ndarray:
    return -(-amount // divisor)


def _source_column() -> Column:
    return col("source").cast("string").alias("source")


def _get_top_sources(documents: DataFrame) -> list[str]:
    counts_df = documents.select(_source_column()).dropna().groupBy("source").count()
    top_sources_df = counts_df.orderBy(desc("count"), "source").limit(NATURAL_QUEUES)
    return sorted(row.source for row in top_sources_df.collect())


def _build_source_queues(
    documents: DataFrame, sources: list[str], vocab_path: str, end_id: int
) -> DataFrame:
    """Tokenize documents in queue order. Range partitioning splits up large sources."""
    encoder = documents.sparkSession.sparkContext.broadcast(Encoder(vocab_path))
    queue = array_position(lit(sources).cast("array<string>"), col("source"))
    sort_keys = ["queue", "doc_id", xxhash64("source", "text")]
    sorted_df = (
        documents.select(
            col("doc_id").cast("long"),
            _source_column(),
            sanitize_text("text").alias("text"),
        )
        .withColumn("queue", coalesce(queue, lit(0)).cast("int"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    encoded_df = map_batches(
        sorted_df, partial(_encode_batches, encoder, end_id), _QUEUED_DOCUMENT_SCHEMA
    )
    return materialize_and_free_shuffles(
        encoded_df.withColumn("part", spark_partition_id())
    )


def _encode_batches(encoder: Broadcast, end_id: int, batches: Batches) -> Batches:
    token_offset = 0
    for batch in rebatch_by_bytes(batches, "text", BATCH_BYTES):
        ids = encoder.value.encode(batch["text"], end_id)
        downcast_ids = ids.values.astype(
            "<u2" if ids.values.max() < 1 << 16 else ID_DTYPE
        )
        yield pa.record_batch(
            {name: batch[name] for name in ("doc_id", "source", "queue")}
            | {
                "start": token_offset + ids.starts,
                "doc_tokens": ids.lengths,
                "ids": Ragged(downcast_ids, ids.offsets).to_binary(),
            }
        )
        token_offset += len(ids.values)


def _split_into_pieces(shared: Broadcast, batches: Batches) -> Batches:
    schedule = shared.value
    for batch in rebatch_by_bytes(batches, "ids", 2 * MEGABYTE):
        queue = batch["queue"].to_numpy()
        doc_tokens = batch["doc_tokens"].to_numpy()
        queue_offset = batch["start"].to_numpy() - schedule.queue_starts[queue]
        row, token_idx, position = schedule.cuts(queue, queue_offset, doc_tokens)
        start = token_idx - queue_offset[row]
        stored_ids = zip(
            Ragged.from_binary(batch["ids"]), doc_tokens.tolist(), strict=True
        )
        id_arrays = [data.view(f"<u{len(data) // count}") for data, count in stored_ids]
        ids = Ragged.from_lengths(np.concatenate(id_arrays, dtype=ID_DTYPE), doc_tokens)
        pieces = Ragged(ids.values, np.append(ids.starts[row] + start, len(ids.values)))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row),
                "source": batch["source"].take(row),
                "start": start,
                "length": pieces.lengths,
                "doc_tokens": doc_tokens[row],
                "sequence_id": position // schedule.window,
                "offset": position % schedule.window,
                "ids": pieces.to_binary(),
            }
        )
