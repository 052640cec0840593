"""Use shingle frequencies to skip most pairwise comparisons in oversized buckets.

A bucket becomes oversized when many documents share a passage or are near-duplicates of one
document. Comparing all pairs would take quadratic time. Both similarity bounds used here are exact
and only require counting the shingles once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, size

from cartlake.llm.execution import materialize_and_free_shuffles


def find_isolated_nodes(shingle_sets: DataFrame, threshold: float) -> DataFrame:
    """Return each ``node`` with too many exclusive ``shingles`` to match any other node."""
    shingle_count = size("shingles").alias("total")
    return (
        shingle_sets.select("node", shingle_count, explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(
            count("*").alias("texts"),
            *(F.min(name).alias(name) for name in ("node", "total"))
        )
        .where("texts = 1")
        .groupBy("node", "total")
        .agg(count("*").alias("own"))
        .where((col("total") - col("own")) / col("total") < threshold)
        .select("node")
    )


def find_cliques(shingle_sets: DataFrame, threshold: float) -> DataFrame:
    """Return the nodes in each ``home`` guaranteed to form a clique, in the tile result schema.

    Take the p shingles present in a majority of the documents in a ``home``. If a document is
    missing a of them and has b extra shingles, two documents have a Jaccard similarity of at least
    (p - a - a') / (p + b + b'). This meets the threshold t if both satisfy a + t b < p (1 - t) / 2.
    """
    shingles = shingle_sets.select("node", "home", explode("shingles").alias("shingle"))
    majority_shingles = materialize_and_free_shuffles(
        shingles.groupBy("home", "shingle")
        .agg(count("*").alias("texts"))
        .join(
            materialize_and_free_shuffles(shingle_sets.groupBy("home").count()), "home"
        )
        .where(2 * col("texts") > col("count"))
        .select("home", "shingle")
    )
    overlap_counts = (
        shingles.join(majority_shingles, ["home", "shingle"], "left_semi")
        .groupBy("node")
        .count()
    )
    n_missing = col("usual") - col("count")
    n_extra = col("total") - col("count")
    members = materialize_and_free_shuffles(
        shingle_sets.select("node", "home", "copies", size("shingles").alias("total"))
        .join(overlap_counts, "node")
        .join(
            materialize_and_free_shuffles(
                majority_shingles.groupBy("home").agg(count("*").alias("usual"))
            ),
            "home",
        )
        .where(
            n_missing + threshold * n_extra < col("usual") * (1 - threshold) / 2 - 1e-9
        )
    )
    clique_totals = members.groupBy("home").agg(
        F.sum("copies").alias("all"), F.min("node").alias("root")
    )
    return members.join(materialize_and_free_shuffles(clique_totals), "home").select(
        "node", (col("all") - col("copies")).alias("links"), "root"
    )
