"""Bounded training samples and probability calibration of raw scores."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    exp,
    explode,
    lit,
    posexplode,
    sort_array,
    xxhash64,
)

from cartlake.llm.execution import (
    MEGABYTE,
    materialize_and_free_shuffles,
    make_text_udf,
    text_or_empty,
)
from cartlake.llm.words import min_hashes, shingle_sets

_NUM_MIN_HASHES = 4


def bounded_sample(df: DataFrame, size: int, *key_cols: str) -> DataFrame:
    """Sample at most ``size`` rows by hashing ``key_cols``, independently of partitioning."""
    sample_key = xxhash64(*key_cols, lit("sample")) / 2.0**64 + 0.5
    # Pre-filter so that each partition does not contribute ``size`` rows to the global limit.
    return (
        df.where(sample_key <= 2 * size / max(df.count(), 1))
        .orderBy(sample_key)
        .limit(size)
    )


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label_col: str, size: int
) -> DataFrame:
    """Sample the ``text`` and ``label`` of at most ``size`` documents, dropping near-duplicates.

    Duplicates would otherwise count as independent evidence for the terms they contain. Labels
    other than 0 and 1 are ignored, and conflicting labels resolve to 1.
    """
    valid_labels = materialize_and_free_shuffles(
        labels.where(col(label_col).cast("double").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(col(label_col).cast("int")).alias("label"))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
    )
    sample = materialize_and_free_shuffles(
        documents.select("doc_id", text_or_empty().alias("text"))
        .join(broadcast(bounded_sample(valid_labels, size, "doc_id")), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )
    duplicate_ids = broadcast(
        materialize_and_free_shuffles(_find_near_duplicates(sample))
    )
    return sample.join(duplicate_ids, "doc_id", "left_anti")


@dataclass(frozen=True)
class Calibration:
    """A logistic mapping from raw scores to the probability of the positive class."""

    slopes: tuple[float, ...]
    intercept: float

    @classmethod
    def fit(cls, labels: np.ndarray, *scores: np.ndarray) -> "Calibration":
        """Fit by Platt scaling. Smoothed targets keep the weights finite on separable data."""
        if not len(labels):
            return cls((0.0,) * len(scores), 0.0)
        num_pos = np.sum(labels == 1)
        num_neg = np.sum(labels == 0)
        targets = np.where(
            labels == 1, (num_pos + 1) / (num_pos + 2), 1 / (num_neg + 2)
        )
        raw_scores = np.column_stack(scores)
        means = raw_scores.mean(axis=0)
        stds = np.maximum(raw_scores.std(axis=0), 1e-3)
        features = np.column_stack([(raw_scores - means) / stds, np.ones(len(labels))])

        def log_loss(weights: np.ndarray) -> float:
            return np.sum(
                np.logaddexp(0, features @ weights) - targets * (features @ weights)
            )

        weights, ridge = np.zeros(len(scores) + 1), 1e-6 * np.eye(len(scores) + 1)
        for _ in range(50):
            probabilities = 0.5 + 0.5 * np.tanh(features @ weights / 2)
            hessian = (
                features.T * probabilities * (1 - probabilities)
            ) @ features + ridge
            step = np.linalg.solve(hessian, features.T @ (probabilities - targets))
            while log_loss(weights - step) > log_loss(weights) + 1e-9:
                step /= 2
            weights -= step
        slopes = weights[:-1] / stds
        return cls(tuple(slopes.tolist()), float(weights[-1] - slopes @ means))

    def probability(self, *scores: Column) -> Column:
        terms = (
            score * slope for score, slope in zip(scores, self.slopes, strict=True)
        )
        return 1 / (1 + exp(-sum(terms, self.intercept)))


def _find_near_duplicates(sample: DataFrame) -> DataFrame:
    """Return IDs of documents sharing a MinHash value with a same-label document of lower ID."""

    def compute_signatures(texts: pa.Array) -> pa.Array:
        return pa.array(min_hashes(shingle_sets(texts, 5), _NUM_MIN_HASHES).tolist())

    hash_values = posexplode(
        make_text_udf(compute_signatures, "array<long>", MEGABYTE)("text")
    )
    return (
        sample.select("doc_id", "label", hash_values)
        .groupBy("label", "pos", "col")
        .agg(sort_array(collect_list("doc_id")).alias("ids"))
        .select(explode(F.slice("ids", 2, F.size("ids"))).alias("doc_id"))
    )
