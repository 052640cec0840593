"""Exact substring deduplication using suffix arrays built with prefix-free parsing.

Two suffixes match only if their first ``length`` bytes are equal. They then also share an anchor:
the minimum rolling hash (minimizer) within those bytes. The suffix array can therefore be sharded:

1. Split texts into overlapping snippets, one for each run of suffixes with the same anchor.
2. Drop snippets whose anchor occurs only once, since they cannot repeat. Deduplicate the rest,
   recording the number of copies. Up to this point only hashes are shuffled.
3. Group snippets by anchor. Each shard is highly repetitive, which makes prefix-free parsing
   efficient, and adjacent entries in its suffix array identify the repeats.
4. Repartition skewed anchors, which have too many snippets for one shard, by a longer anchor. The
   longest covers the whole string, whose copies all deduplicate to one, so shard size does not grow
   with the corpus.

Snippets are considered equal if both their anchors and their 64-bit content hashes match.
"""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    first,
    flatten,
    isnotnull,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from cartlake.llm import spans
from cartlake.llm.execution import (
    MEGABYTE,
    ROW_KEY,
    Batches,
    map_batches,
    map_groups,
    rebatch_by_bytes,
    row_key,
    materialize_and_free_shuffles,
    text_or_empty,
    row_as_struct,
)
from cartlake.llm.prefix_free import HASH_STRIDE, find_repeat_starts, rolling_hashes
from cartlake.llm.ragged import Ragged, run_start_mask, run_bounds

MIN_REPEAT_BYTES = 400
PASSAGE_WORDS = 50
# Lower bound on the size in bytes of 50 words of prose.
MIN_PASSAGE_BYTES = 200
SHARD_BYTES = 2 * MEGABYTE
_PERIODIC_BYTES = 8192
_SNIPPET_KEY = ["anchor", "digest"]
_SNIPPET_LOCATION_SCHEMA = (
    "key_id long, key_hash long, copies long, start int, size int, "
    "anchor long, anchor_count long, digest long"
)
_SNIPPET_SCHEMA = (
    "key_id long, key_hash long, copies long, crowded boolean, bytes binary"
)
_SPAN_SCHEMA = "key_id long, key_hash long, start long, end long"
_RUN_SCHEMA = (
    "key_id long, text_hash long, copies long, start long, end long, "
    "is_passage boolean, bytes binary"
)


def is_passage(repeat: bytes) -> bool:
    """Return whether a repeated span meets the byte or word threshold for a passage."""
    return len(repeat) >= MIN_REPEAT_BYTES or len(repeat.split()) > PASSAGE_WORDS


def find_repeats(
    documents: DataFrame,
    length: int = MIN_REPEAT_BYTES,
    shard_bytes: int = SHARD_BYTES,
    with_passages: bool = False,
) -> DataFrame:
    """Return each document's ``repeats`` (maximal UTF-8 byte spans) and remaining bytes (``kept``).

    A byte is repeated if it lies in a window of ``length`` bytes that also occurs elsewhere, in the
    same document or another. All occurrences count, including the first and overlapping ones.
    Duplicate rows count as repeats of each other. Null text is treated as empty.

    A repeat of more than 50 words can be shorter than ``length`` bytes, so ``with_passages`` adds a
    ``passages`` column: the maximal spans that are covered by repeats of ``min(length, 200)`` bytes
    and satisfy ``is_passage``. Passages do not affect ``kept``.
    """
    search = _find_repeats_and_passages if with_passages else _find_text_repeats
    spans_df = search(_to_keyed_texts(documents), length, shard_bytes)
    span_columns = spans_df.drop(*ROW_KEY).columns
    annotated = _attach_spans(documents.select("doc_id", "text"), spans_df).select(
        "document.*", *span_columns
    )
    return annotated.select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        *span_columns,
        _make_span_remover(b"".join, "binary")(text_or_empty(), "repeats").alias(
            "kept"
        ),
    )


def remove_repeats(
    documents: DataFrame,
    length: int = MIN_REPEAT_BYTES,
    should_remove: Callable[[bytes], bool] = bool,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove the repeated spans (see ``find_repeats``) that satisfy ``should_remove``.

    All spans are removed by default. Characters split by a span boundary are removed entirely, and
    documents reduced to whitespace are dropped. Other texts, including nulls, are unchanged.
    ``n_chars`` is updated if present.
    """

    def decode_and_join(parts: list[bytes]) -> str:
        return "".join(part.decode(errors="ignore") for part in parts)

    cleaned_text = col("rest")
    text = col("document.text")
    affected_text = when(size("repeats") > 0, text).otherwise("")
    is_changed = (size("repeats") > 0) & (cleaned_text != text)
    updated_doc = col("document").withField("text", cleaned_text)
    if n_chars_type := dict(documents.dtypes).get("n_chars"):
        updated_doc = updated_doc.withField(
            "n_chars", F.length(cleaned_text).cast(n_chars_type)
        )
    return (
        _attach_spans(
            documents,
            _find_text_repeats(_to_keyed_texts(documents), length, shard_bytes),
        )
        .withColumn(
            "rest",
            _make_span_remover(decode_and_join, "string", should_remove)(
                affected_text, "repeats"
            ),
        )
        .where(~is_changed | cleaned_text.rlike(r"\S"))
        .select(
            when(is_changed, updated_doc).otherwise(col("document")).alias("document")
        )
        .select("document.*")
    )


def _to_keyed_texts(documents: DataFrame) -> DataFrame:
    content = col("text").cast("binary").alias("bytes")
    return documents.select(*row_key(), lit(1).cast("long").alias("copies"), content)


def _attach_spans(documents: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Left-join each row, as a ``document`` struct, to its span arrays (empty if unmatched)."""
    arrays = [
        coalesce(name, array()).alias(name) for name in spans_df.drop(*ROW_KEY).columns
    ]
    keyed = documents.select(row_as_struct(), *row_key())
    return keyed.join(spans_df, ROW_KEY, "left").select("document", *arrays)


def _find_text_repeats(texts: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    """Return the ``repeats`` of each keyed text, omitting texts that have none."""
    if length < 1:
        raise ValueError("A repeat has at least one byte.")
    anchor_widths = sorted({max(length // 4, 1), length - length // 10, length})
    return materialize_and_free_shuffles(
        _find_repeated_spans(texts, length, anchor_widths, shard_bytes)
        .groupBy(ROW_KEY)
        .agg(collect_set(struct("start", "end")).alias("repeats"))
        .withColumn("repeats", spans.merge_spans(col("repeats")))
    )


def _find_repeats_and_passages(
    texts: DataFrame, length: int, shard_bytes: int
) -> DataFrame:
    """Return the ``repeats`` and ``passages`` of keyed texts.

    Every occurrence of a long repeat lies within a run of short repeats, so the second pass only
    searches those runs.
    """

    def to_text_offsets(span: Column) -> Column:
        return struct(
            *((col("start") + span[name]).alias(name) for name in ("start", "end"))
        )

    short_repeats = _find_text_repeats(
        texts, min(length, MIN_PASSAGE_BYTES), shard_bytes
    )
    runs = map_batches(texts.join(short_repeats, ROW_KEY), _extract_runs, _RUN_SCHEMA)
    runs = materialize_and_free_shuffles(runs.withColumn("key_hash", xxhash64("bytes")))
    long_repeats = _find_text_repeats(
        runs.select(*ROW_KEY, "copies", "bytes"), length, shard_bytes
    )
    repeats = flatten(collect_set(transform("repeats", to_text_offsets)))
    passages = collect_set(when(col("is_passage"), struct("start", "end")))
    return materialize_and_free_shuffles(
        runs.join(long_repeats, ROW_KEY, "left")
        .groupBy("key_id", col("text_hash").alias("key_hash"))
        .agg(
            sort_array(repeats).alias("repeats"), sort_array(passages).alias("passages")
        )
    )


def _extract_runs(batches: Batches) -> Batches:
    """Explode ``repeats`` into one row per span, with its bytes and offsets in the source text."""
    for batch in rebatch_by_bytes(batches, "bytes", 2 * MEGABYTE):
        texts = Ragged.from_binary(batch["bytes"])
        runs = batch["repeats"].flatten()
        row = np.repeat(
            np.arange(len(batch)), batch["repeats"].value_lengths().to_numpy()
        )
        starts = runs.field("start").to_numpy()
        ends = runs.field("end").to_numpy()
        contents = _slices(texts, texts.starts[row] + starts, texts.starts[row] + ends)
        yield pa.record_batch(
            {
                "key_id": batch["key_id"].take(row),
                "text_hash": batch["key_hash"].take(row),
                "copies": batch["copies"].take(row),
                "start": starts,
                "end": ends,
                "is_passage": pa.array(map(is_passage, contents), pa.bool_()),
                "bytes": pa.array(contents, pa.binary()),
            }
        )


def _find_repeated_spans(
    texts: DataFrame, length: int, anchor_widths: Sequence[int], shard_bytes: int
) -> DataFrame:
    """Return spans covering the repeats in keyed ``bytes``, counting each row ``copies`` times."""
    width, *longer_widths = anchor_widths
    locations = materialize_and_free_shuffles(
        map_batches(
            texts,
            partial(_split_into_snippets, length, width),
            _SNIPPET_LOCATION_SCHEMA,
        )
    )
    occurrences = col("copies") * col("anchor_count")
    repeated_anchors = (
        locations.groupBy("anchor")
        .agg(F.sum(occurrences).alias("total"))
        .where("total > 1")
    )
    locations = materialize_and_free_shuffles(
        locations.join(
            materialize_and_free_shuffles(repeated_anchors.select("anchor")),
            "anchor",
            "left_semi",
        )
    )

    deduplicated = _deduplicate_snippets(
        locations, shard_bytes if longer_widths else None
    )
    snippets = materialize_and_free_shuffles(
        map_batches(
            texts.drop("copies").join(deduplicated, ROW_KEY),
            _extract_snippets,
            _SNIPPET_SCHEMA,
        )
    )
    skewed = snippets.where("crowded").drop("crowded")
    spans_df = map_groups(
        snippets.where("NOT crowded"),
        ["key_id"],
        "bytes",
        partial(_search, length),
        _SPAN_SCHEMA,
    )
    if longer_widths and skewed.count():
        spans_df = spans_df.union(
            _find_repeated_spans(skewed, length, longer_widths, shard_bytes)
        )
    return locations.join(
        materialize_and_free_shuffles(spans_df.toDF(*_SNIPPET_KEY, "first", "last")),
        _SNIPPET_KEY,
    ).select(
        *ROW_KEY,
        (col("start") + col("first")).alias("start"),
        (col("start") + col("last")).alias("end"),
    )


def _deduplicate_snippets(locations: DataFrame, shard_bytes: int | None) -> DataFrame:
    """Keep one occurrence of each snippet and collect them by source text into ``wanted``."""
    location_columns = [*ROW_KEY, "start", "size"]
    distinct = materialize_and_free_shuffles(
        locations.groupBy(_SNIPPET_KEY).agg(
            F.sum("copies").alias("copies"),
            *(first(name).alias(name) for name in location_columns),
        )
    )
    is_skewed = lit(False) if shard_bytes is None else F.sum("size") > shard_bytes
    skewed_anchors = materialize_and_free_shuffles(
        distinct.groupBy("anchor").agg(is_skewed.alias("crowded")).where("crowded")
    )
    return (
        distinct.join(skewed_anchors, "anchor", "left")
        .withColumn("crowded", isnotnull("crowded"))
        .withColumn(
            "snippet", struct(*_SNIPPET_KEY, "copies", "crowded", "start", "size")
        )
        .groupBy(ROW_KEY)
        .agg(collect_list("snippet").alias("wanted"))
    )


def _split_into_snippets(length: int, width: int, batches: Batches) -> Batches:
    for batch in rebatch_by_bytes(batches, "bytes", 2 * MEGABYTE):
        texts = Ragged.from_binary(batch["bytes"])
        changes, anchors = _find_minimizer_changes(texts.values, length, width)
        starts = np.union1d(changes, texts.starts[texts.lengths >= length])
        starts = starts[starts + length <= texts.ends[texts.row_of(starts)]]
        row, anchors = (
            texts.row_of(starts),
            anchors[np.searchsorted(changes, starts, "right") - 1],
        )
        # In periodic text consecutive anchors share a hash, so merge their snippets up to a limit.
        runs = run_bounds(row, anchors, (starts - texts.starts[row]) // _PERIODIC_BYTES)
        starts, row, anchors = starts[runs[:-1]], row[runs[:-1]], anchors[runs[:-1]]
        next_starts = np.append(starts, len(texts.values))[1:]
        ends = np.minimum(next_starts + length - 1, texts.ends[row])
        digests = list(map(xxhash.xxh3_64_intdigest, _slices(texts, starts, ends)))
        yield pa.record_batch(
            {name: batch[name].take(row) for name in (*ROW_KEY, "copies")}
            | {
                "start": (starts - texts.starts[row]).astype(np.int32),
                "size": (ends - starts).astype(np.int32),
                "anchor": anchors.view(np.int64),
                "anchor_count": np.diff(runs),
                "digest": np.array(digests, np.uint64).view(np.int64),
            }
        )


def _slices(texts: Ragged, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    content = texts.values.tobytes()
    return [
        content[start:end]
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
    ]


def _find_minimizer_changes(
    data: np.ndarray, length: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets at which the minimizer changes position, and its hash at each.

    The minimizer is the smallest hash of ``width`` bytes within a window of ``length`` bytes.
    """
    changes = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    hashes_per_window = length - width + 1
    # Replace each hash's low bits with its position, so the minimum also gives the argmin.
    position_mask = np.uint64(2 ** (HASH_STRIDE + length).bit_length() - 1)
    for start in range(0, len(data) - length + 1, HASH_STRIDE):
        hashes = rolling_hashes(data[start : start + HASH_STRIDE + length - 1], width)
        minima = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
        window_size = 1
        while step := min(window_size, hashes_per_window - window_size):
            minima = np.minimum(minima[:-step], minima[step:])
            window_size = window_size + step
        run_starts = np.flatnonzero(run_start_mask(minima))
        changes.append(start + run_starts)
        anchors.append(hashes[minima[run_starts] & position_mask])
    return np.concatenate(changes), np.concatenate(anchors)


def _extract_snippets(batches: Batches) -> Batches:
    """Explode ``wanted`` into one row per snippet with its bytes, keyed by anchor and digest."""
    for batch in rebatch_by_bytes(batches, "bytes", 2 * MEGABYTE):
        texts = Ragged.from_binary(batch["bytes"])
        locations = batch["wanted"].flatten()
        text_starts = np.repeat(
            texts.starts, batch["wanted"].value_lengths().to_numpy()
        )
        starts = text_starts + locations.field("start").to_numpy()
        snippets = _slices(texts, starts, starts + locations.field("size").to_numpy())
        yield pa.record_batch(
            {
                "key_id": locations.field("anchor"),
                "key_hash": locations.field("digest"),
                "copies": locations.field("copies"),
                "crowded": locations.field("crowded"),
                "bytes": pa.array(snippets, pa.binary()),
            }
        )


def _search(length: int, shard: pa.RecordBatch) -> Batches:
    snippets = Ragged.from_binary(shard["bytes"])
    starts = find_repeat_starts(snippets, length, shard["copies"].to_numpy())
    row = snippets.row_of(starts)
    runs = run_bounds(row, starts - np.arange(len(starts)))
    relative_starts = starts - snippets.starts[row]
    yield pa.record_batch(
        {name: shard[name].take(row[runs[:-1]]) for name in ROW_KEY}
        | {
            "start": relative_starts[runs[:-1]],
            "end": relative_starts[runs[1:] - 1] + length,
        }
    )


def _make_span_remover(
    join_parts: Callable[[list[bytes]], bytes | str],
    kind: str,
    should_remove: Callable[[bytes], bool] = bool,
) -> Callable[..., Column]:
    """Build a UDF that removes spans from a text and concatenates the remaining parts."""

    def split_around_spans(text: bytes, repeats: list[dict]) -> list[bytes]:
        removed = [
            span for span in repeats if should_remove(text[span["start"] : span["end"]])
        ]
        starts = [0, *(span["end"] for span in removed)]
        ends = [*(span["start"] for span in removed), len(text)]
        return [text[start:end] for start, end in zip(starts, ends, strict=True)]

    def remove_spans(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        contents = (text.tobytes() for text in Ragged.from_binary(texts))
        return pa.array(
            list(
                map(join_parts, map(split_around_spans, contents, repeats.to_pylist()))
            ),
            kind,
        )

    return arrow_udf(remove_spans, kind).asNondeterministic()
