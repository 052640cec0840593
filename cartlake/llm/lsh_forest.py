"""A MinHash LSH forest (Bawa, Condie and Ganesan, "LSH Forest", 2005) over shingle sets.

Each text has one label of MinHash digits per tree. A tree is stored as its sorted labels, so every
prefix is a contiguous range. Texts with Jaccard similarity s share a k-digit prefix in a given tree
with probability s ** k, so a shorter prefix increases recall at the cost of more candidates.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    explode,
    least,
    lit,
    lpad,
    posexplode,
    sequence,
    substring,
    unhex,
    xxhash64,
)

from cartlake.llm.execution import Batches, map_batches
from cartlake.llm.ragged import Ragged
from cartlake.llm.words import min_hashes

_DIGIT_DTYPE = np.dtype("<u2")


@dataclass(frozen=True)
class LSHForest:
    """An LSH forest defined by its number of ``trees`` and MinHash ``digits`` per label."""

    trees: int = 32
    digits: int = 10

    def labels(self, sets: Ragged) -> np.ndarray:
        """Return the MinHash digits as an array of shape (sets, trees, digits)."""
        digits = min_hashes(sets, self.trees * self.digits).astype(
            _DIGIT_DTYPE, order="C"
        )
        return digits.reshape(len(sets), self.trees, self.digits)

    def recall[Number: (float, Column)](self, similarity: Number, depth: int) -> Number:
        """Return the probability that a pair shares a ``depth``-digit prefix in at least one tree."""
        return 1 - (1 - similarity**depth) ** self.trees

    def depth_for(
        self, known_links: DataFrame, threshold: float, target_recall: float
    ) -> int:
        """Return the maximum prefix length that meets the target recall on brute-force links.

        Each link has a ``probe``, a ``similarity`` and a ``matched`` prefix length. Recall is the
        lower of the observed and expected match rates, with all probes weighted equally. One extra
        link exactly at the threshold is assumed, to account for pairs the probes did not cover.
        """
        depths = explode(sequence(lit(1), lit(self.digits))).alias("depth")
        recall_per_probe = (
            known_links.select("*", depths)
            .groupBy("depth", "probe")
            .agg(
                avg((col("matched") >= col("depth")).cast("int")).alias("matched"),
                avg(self.recall(col("similarity"), col("depth"))).alias("expected"),
            )
        )
        totals = recall_per_probe.groupBy("depth").agg(
            least(F.sum("matched"), F.sum("expected")), count("*")
        )
        totals_by_depth = {
            depth: (recall_sum, n_probes)
            for depth, recall_sum, n_probes in totals.collect()
        }
        for depth in range(self.digits, 0, -1):
            recall_sum, n_probes = totals_by_depth.get(depth, (0, 0))
            if (recall_sum + self.recall(threshold, depth)) / (
                n_probes + 1
            ) >= target_recall:
                return depth
        raise ValueError(
            f"{self.trees} trees cannot reach a recall of {target_recall}; use more."
        )

    def buckets(self, nodes: DataFrame, depth: int) -> DataFrame:
        """Return ``node`` and ``bucket`` for each label whose ``depth``-digit prefix may be shared.

        Labels are range-partitioned and sorted, so even a heavily skewed prefix can be split.
        """
        label_bytes = _DIGIT_DTYPE.itemsize * self.digits
        labels = array(
            *(
                substring("labels", 1 + label_bytes * n, label_bytes)
                for n in range(self.trees)
            )
        )
        tree_digit = unhex(lpad(F.hex("tree"), 2 * _DIGIT_DTYPE.itemsize, "0"))
        prefix = substring("label", 1, _DIGIT_DTYPE.itemsize * (1 + depth))
        sorted_leaves = (
            nodes.select("node", posexplode(labels).alias("tree", "label"))
            .select("node", concat(tree_digit, "label").alias("label"))
            .repartitionByRange("label", "node")
            .sortWithinPartitions("label")
            .select("node", xxhash64(prefix).alias("bucket"))
        )
        return map_batches(
            sorted_leaves, _drop_singleton_leaves, "node long, bucket long"
        )


def longest_shared_prefix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the length of the longest common label prefix in any tree for each pair of sets."""
    return np.logical_and.accumulate(left == right, axis=-1).sum(axis=-1).max(axis=-1)


def _drop_singleton_leaves(batches: Batches) -> Batches:
    """Drop leaves in singleton buckets, keeping boundary rows since a bucket may span batches."""
    for batch in filter(len, batches):
        buckets = batch["bucket"].to_numpy()
        same_bucket = np.concatenate([[True], buckets[1:] == buckets[:-1], [True]])
        yield batch.filter(same_bucket[:-1] | same_bucket[1:])
