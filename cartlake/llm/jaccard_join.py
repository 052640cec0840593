"""Self-join documents on the Jaccard similarity of their word shingles.

Identical texts are deduplicated into one node. An LSH forest generates candidates, with the prefix
length chosen to meet the target recall, and every link is then verified on the full shingle sets.

Near-duplicates collide in most trees, so shuffling texts by bucket would replicate them many times.
Instead, overlapping buckets share a group id (``home``), groups are split into blocks, and a text
is sent once to each block pair (tile) in which it has a candidate. Most texts go to a single tile.

Before an oversized bucket is tiled, ``crowds`` removes the texts that are guaranteed to have no
link in it and the pairs that are guaranteed to be linked.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    flatten,
    greatest,
    inline,
    isnull,
    least,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from cartlake.llm import crowds
from cartlake.llm.execution import (
    MEGABYTE,
    Batches,
    group_bounds,
    map_groups,
    sanitize_text,
    materialize_and_free_shuffles,
    make_text_udf,
    text_or_empty,
    row_as_struct,
)
from cartlake.llm.links import TILE_REPORT_SCHEMA, build_tile_report, with_components
from cartlake.llm.lsh_forest import LSHForest, longest_shared_prefix
from cartlake.llm.ragged import Ragged
from cartlake.llm.training import bounded_sample
from cartlake.llm.words import shingle_sets

_TILE_KEY = ["low", "high"]
_SKETCH_SCHEMA = "labels binary, probe long, similarity double, matched long"
# Added to the size of every text to bound the number of texts per block.
_TEXT_OVERHEAD_BYTES = 2048
_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Configuration for linking texts whose Jaccard similarity is at least ``threshold``.

    Each shingle has ``shingle_words`` words. Recall is estimated from at most ``probes`` documents
    of up to ``probe_bytes`` each, which are compared with every document by brute force. A block
    holds about ``block_bytes`` of text, and a bucket with more than ``crowded_texts`` texts is
    treated as oversized. Neither of these two limits affects recall.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    target_recall: float = 0.99999
    forest: LSHForest = LSHForest()
    probes: int = 256
    probe_bytes: int = 1 << 15
    block_bytes: int = 3 * MEGABYTE
    crowded_texts: int = 5000


def jaccard_join(
    documents: DataFrame, settings: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Return each document's ``n_links`` and ``class_id``, the minimum id in its component.

    Texts are tokenized by ``cartlake.llm.words``; a text shorter than a shingle forms one shingle.
    Identical texts, including duplicate rows, are always linked. Null text is treated as empty, and
    a text without words links only to its exact duplicates. ``class_id`` is null if all ids in the
    component are null.
    """
    doc_digests, components = _cluster_documents(documents, settings)
    return doc_digests.join(components, "digest").select(
        "doc_id", "class_id", "n_links"
    )


def drop_near_duplicates(
    documents: DataFrame, settings: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Keep exactly one document per component, the one with the minimum id, with all its columns."""
    _, components = _cluster_documents(documents, settings)
    return _get_representative_documents(
        documents, components.where("leads"), []
    ).select("document.*")


def find_similar_pairs(
    sets: Ragged, is_left: np.ndarray, is_right: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices and exact similarity of left-right pairs that meet the threshold.

    Self-pairs are excluded. Intersection sizes are computed by multiplying incidence matrices over
    the shingles present on both sides.
    """
    sizes = sets.lengths
    rows = sets.per_value(np.arange(len(sets)))
    shingle_ids = pa.array(sets.values).dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(shingle_ids) > 1
    for side_mask in (is_left, is_right):
        is_shared &= (
            np.bincount(shingle_ids[side_mask[rows]], minlength=len(is_shared)) > 0
        )
    rows = rows[is_shared[shingle_ids]]
    columns = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
    is_candidate = (
        np.bincount(rows, minlength=len(sets)) / np.maximum(sizes, 1) >= threshold
    )
    left_rows = np.flatnonzero(is_candidate & is_left)
    right_rows = np.flatnonzero(is_candidate & is_right)

    intersections = np.zeros((len(left_rows), len(right_rows)))
    n_shared = np.count_nonzero(is_shared)
    chunk_size = max(_MATRIX_CELLS // len(sets), 1)
    for start in range(0, n_shared if intersections.size else 0, chunk_size):
        incidence = np.zeros((len(sets), min(chunk_size, n_shared - start)), np.float32)
        in_chunk = (columns >= start) & (columns < start + chunk_size)
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        intersections += incidence[left_rows] @ incidence[right_rows].T
    similarity = intersections / (
        sizes[left_rows, None] + sizes[right_rows] - intersections
    )
    left, right = np.nonzero(
        (similarity >= threshold) & (left_rows[:, None] != right_rows)
    )
    return left_rows[left], right_rows[right], similarity[left, right]


def _text_digest() -> Column:
    return unhex(sha2(text_or_empty(), 256)).alias("digest")


def _cluster_documents(
    documents: DataFrame, settings: JaccardJoinConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the id and text digest of each row, and the component of each distinct text."""
    documents = documents.select("doc_id", "text")
    sketches = materialize_and_free_shuffles(_compute_sketches(documents, settings))
    nodes = materialize_and_free_shuffles(
        sketches.groupBy("digest", "weight", "labels")
        .agg(count("*").alias("copies"), F.min("doc_id").alias("first_id"))
        .withColumn("node", monotonically_increasing_id())
    )
    forest = settings.forest
    known_links = sketches.where(col("probe").isNotNull())
    depth = forest.depth_for(known_links, settings.threshold, settings.target_recall)
    leaves = materialize_and_free_shuffles(
        forest.buckets(nodes.where(length("labels") > 0), depth)
    )
    nodes = nodes.drop("labels")

    leaves, cliques = _prune_dense_buckets(documents, nodes, leaves, settings)
    tiles = _replicate_to_tiles(
        documents,
        _assign_candidate_blocks(nodes, leaves, cliques, settings.block_bytes),
    )
    reports = map_groups(
        tiles,
        _TILE_KEY,
        "text",
        partial(_verify_candidates, settings),
        TILE_REPORT_SCHEMA,
    )
    return sketches.select("doc_id", "digest"), with_components(
        nodes, reports.union(cliques)
    )


def _compute_sketches(documents: DataFrame, settings: JaccardJoinConfig) -> DataFrame:
    """Compute each row's LSH labels and, by brute force, its lowest-similarity link to a probe."""
    short_documents = documents.where(octet_length("text") <= settings.probe_bytes)
    probes = (
        bounded_sample(short_documents, settings.probes, "doc_id")
        .toArrow()["text"]
        .combine_chunks()
    )
    probe_sets = shingle_sets(probes.unique(), settings.shingle_words)
    sc = documents.sparkSession.sparkContext
    broadcast_probes = sc.broadcast((probe_sets, settings.forest.labels(probe_sets)))
    sketch_udf = make_text_udf(
        lambda texts: _sketch_batch(settings, *broadcast_probes.value, texts),
        _SKETCH_SCHEMA,
        MEGABYTE,
    )
    weight = (octet_length(text_or_empty()) + _TEXT_OVERHEAD_BYTES).alias("weight")
    sketches = documents.select(
        "doc_id", _text_digest(), weight, sketch_udf("text").alias("sketch")
    )
    return sketches.select("doc_id", "digest", "weight", "sketch.*")


def _sketch_batch(
    settings: JaccardJoinConfig,
    probe_sets: Ragged,
    probe_labels: np.ndarray,
    texts: pa.Array,
) -> pa.StructArray:
    sets = shingle_sets(texts, settings.shingle_words)
    labels = settings.forest.labels(sets)
    has_words = sets.lengths > 0
    is_text = np.arange(len(sets) + len(probe_sets)) < len(sets)
    combined_sets = sets.followed_by(probe_sets)
    text_rows, probe_rows, similarity = find_similar_pairs(
        combined_sets, is_text, ~is_text, settings.threshold
    )
    least_similar = np.argsort(similarity, kind="stable")[
        : np.count_nonzero(similarity < 1)
    ]
    least_similar = least_similar[
        np.unique(text_rows[least_similar], return_index=True)[1]
    ]
    text_rows = text_rows[least_similar]
    probe_rows = probe_rows[least_similar] - len(sets)
    similarity = similarity[least_similar]
    link_indices = np.full(len(sets), -1)
    link_indices[text_rows] = np.arange(len(text_rows))
    prefix_lengths = longest_shared_prefix(labels[text_rows], probe_labels[probe_rows])
    links = pa.record_batch(
        {"probe": probe_rows, "similarity": similarity, "matched": prefix_lengths}
    )
    packed_labels = Ragged.from_lengths(
        labels[has_words].ravel(), has_words * labels[0].size
    )
    links = links.take(pa.array(link_indices, mask=link_indices < 0))
    return links.add_column(0, "labels", packed_labels.to_binary()).to_struct_array()


def _prune_dense_buckets(
    documents: DataFrame,
    nodes: DataFrame,
    leaves: DataFrame,
    settings: JaccardJoinConfig,
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate leaves, with their bucket's minimum node as ``home``, and the cliques."""
    buckets = leaves.groupBy("bucket").agg(
        F.min("node").alias("home"), count("*").alias("size")
    )
    buckets = materialize_and_free_shuffles(buckets.where("size > 1"))
    is_dense = col("size") > settings.crowded_texts
    leaves = leaves.join(buckets, "bucket")
    if not buckets.where(is_dense).count():
        return leaves, nodes.selectExpr(
            "node", "copies AS links", "node AS root"
        ).limit(0)

    def compute_shingles(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, settings.shingle_words)
        return Ragged(sets.values.view(np.int64), sets.offsets).to_lists()

    node_groups = (
        leaves.where(is_dense).groupBy("node").agg(F.min("home").alias("home"))
    )
    dense_documents = _get_representative_documents(
        documents, nodes.join(node_groups, "node"), ["node", "home", "copies"]
    )
    shingles = make_text_udf(compute_shingles, "array<long>", MEGABYTE)("document.text")
    sets = materialize_and_free_shuffles(
        dense_documents.select("node", "home", "copies", shingles.alias("shingles"))
    )
    isolated_nodes = materialize_and_free_shuffles(
        crowds.find_isolated_nodes(sets, settings.threshold).withColumn(
            "alone", lit(True)
        )
    )
    candidate_leaves = leaves.join(isolated_nodes, "node", "left").where(
        ~is_dense | isnull("alone")
    )
    return candidate_leaves, materialize_and_free_shuffles(
        crowds.find_cliques(sets, settings.threshold)
    )


def _assign_candidate_blocks(
    nodes: DataFrame, leaves: DataFrame, cliques: DataFrame, block_bytes: int
) -> DataFrame:
    """Return each node that has candidates, with its ``block`` and its candidates' groups.

    Each clique forms its own group with a negative ``home`` and is not compared with itself. Inputs
    to joins on ``bucket`` or ``home`` are materialized first so that Spark can split skewed keys.
    """
    buckets = collect_set("bucket").alias("buckets")
    members = materialize_and_free_shuffles(
        leaves.groupBy("node").agg(F.min("home").alias("home"), buckets)
    )
    members = materialize_and_free_shuffles(
        _aggregate_via_buckets(members, F.min("home"), F.min("seen").alias("home"))
        .join(nodes, "node")
        .join(cliques, "node", "left")
        .withColumn("home", coalesce(-1 - col("root"), "home"))
    )
    n_blocks = ceil(F.sum("weight") / block_bytes).alias("parts")
    members = materialize_and_free_shuffles(
        members.join(
            materialize_and_free_shuffles(members.groupBy("home").agg(n_blocks)), "home"
        )
    )

    bucket_groups = collect_set(struct("home", "parts"))
    candidate_groups = array_distinct(flatten(collect_set("seen"))).alias("partners")
    group_id = col("home")
    block_index = pmod(xxhash64("digest"), "parts")
    return members.join(
        _aggregate_via_buckets(members, bucket_groups, candidate_groups), "node"
    ).withColumns(
        {
            "block": xxhash64(group_id, block_index),
            "partners": F.filter(
                "partners", lambda other: (group_id >= 0) | (other["home"] != group_id)
            ),
        }
    )


def _replicate_to_tiles(
    documents: DataFrame, block_assignments: DataFrame
) -> DataFrame:
    """Replicate each assigned text once for every block of its candidate groups."""
    candidate_block = xxhash64("home", "part")
    return (
        _get_representative_documents(
            documents, block_assignments, ["node", "copies", "block", "partners"]
        )
        .select("*", inline("partners"))
        .withColumn("part", explode(sequence(lit(0), col("parts") - 1)))
        .withColumns(
            {
                "low": least("block", candidate_block),
                "high": greatest("block", candidate_block),
            }
        )
        .select(
            *_TILE_KEY,
            "block",
            "node",
            "copies",
            sanitize_text("document.text").alias("text")
        )
    )


def _aggregate_via_buckets(
    members: DataFrame, bucket_agg: Column, node_agg: Column
) -> DataFrame:
    """Aggregate each bucket's members into ``seen``, then aggregate over each node's buckets."""
    leaves = members.withColumn("bucket", explode("buckets"))
    bucket_values = materialize_and_free_shuffles(
        leaves.groupBy("bucket").agg(bucket_agg.alias("seen"))
    )
    joined = leaves.select("node", "bucket").join(bucket_values, "bucket")
    return joined.groupBy("node").agg(node_agg, collect_list("bucket").alias("buckets"))


def _get_representative_documents(
    documents: DataFrame, nodes: DataFrame, columns: list[str]
) -> DataFrame:
    """Return each node's ``columns`` and one ``document`` matching its text and ``first_id``."""

    def build_join_key(id_column: str) -> Column:
        # Including the id avoids skew from duplicate texts. The id may be null.
        return concat("digest", concat_ws("", id_column).cast("binary")).alias("key")

    keyed_documents = documents.select(
        row_as_struct(), "doc_id", _text_digest()
    ).select(build_join_key("doc_id"), "document")
    return keyed_documents.join(
        nodes.select(build_join_key("first_id"), *columns), "key"
    ).dropDuplicates(["key"])


def _verify_candidates(settings: JaccardJoinConfig, tiles: pa.RecordBatch) -> Batches:
    sets = shingle_sets(tiles["text"], settings.shingle_words)
    is_left, is_right = (
        tiles["block"].to_numpy() == tiles[side].to_numpy() for side in _TILE_KEY
    )
    pairs = []
    for start, end in pairwise(group_bounds(tiles, _TILE_KEY)):
        side_masks = is_left[start:end], is_right[start:end]
        left, right, _ = find_similar_pairs(
            sets.between(start, end), *side_masks, settings.threshold
        )
        pairs.append(np.array([left, right]) + start)
    left, right = np.concatenate(pairs, axis=1)
    # A block self-join yields each pair in both orders, so keep only one.
    dedup_mask = (left < right) | ~is_right[left]
    yield build_tile_report(
        tiles["node"].to_numpy(),
        tiles["copies"].to_numpy(),
        left[dedup_mask],
        right[dedup_mask],
    )
