"""Identify a text's language as the one whose model encodes it in the fewest bits."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    floor,
    lit,
    log2,
    pmod,
    shiftright,
    xxhash64,
)

from cartlake.llm.execution import (
    MEGABYTE,
    Batches,
    map_batches,
    sanitize_text,
    rebatch_by_bytes,
    materialize_and_free_shuffles,
    make_text_udf,
)
from cartlake.llm.ppm import MAX_ORDER, ContextTree, extract_grams
from cartlake.session import broadcast_if_small

ORDER = 4
MODEL_GRAMS = 1_000_000
UNDETERMINED = "und"
_PREDICTION_SCHEMA = "lang_pred string, score double, bits double"


@dataclass(frozen=True)
class LanguageModel:
    trees: Mapping[str, ContextTree]
    order: int

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return code lengths in bits, shaped (languages, texts), scoring each distinct n-gram once."""
        grams = extract_grams(texts, self.order)
        encoded = pa.array(grams.values).dictionary_encode()
        unique_grams, gram_indices = np.unique(
            encoded.dictionary.to_numpy(), return_inverse=True
        )
        gram_indices = gram_indices[encoded.indices.to_numpy()]
        has_grams = grams.lengths > 0
        bits = np.zeros((len(self.trees), len(grams)))
        for row, tree in zip(bits, self.trees.values(), strict=True):
            row[has_grams] = np.add.reduceat(
                tree.code_lengths(unique_grams)[gram_indices], grams.starts[has_grams]
            )
        return bits

    def verdicts(self, texts: pa.Array) -> pa.StructArray:
        if not self.trees:
            return pa.array(
                [{"lang_pred": UNDETERMINED, "score": 0.0, "bits": 0.0}] * len(texts)
            )
        bits = self.code_lengths(texts)
        has_letter = pc.match_substring_regex(texts, r"\p{L}")
        min_bits = bits.min(axis=0)
        best_lang = pa.array(list(self.trees)).take(bits.argmin(axis=0))
        predictions = {
            "lang_pred": pc.if_else(has_letter, best_lang, UNDETERMINED),
            "score": pc.if_else(
                has_letter, 1 / np.exp2(min_bits - bits).sum(axis=0), 0.0
            ),
            "bits": min_bits,
        }
        return pa.record_batch(predictions).to_struct_array()


def fit_languages(
    documents: DataFrame, order: int = ORDER, model_grams: int = MODEL_GRAMS
) -> LanguageModel:
    """Fit one context tree per language from the n-gram counts of documents that have a ``lang``.

    The model holds at most ``model_grams`` n-grams, split evenly across languages, which bounds the
    data collected and broadcast. If a language exceeds its budget, its rare n-grams back off by
    dropping their oldest bytes until they fit, so they still count toward the shorter contexts.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 0 to {MAX_ORDER}.")
    text = sanitize_text("text").alias("text")
    examples = documents.select(col("lang").cast("string"), text).dropna()
    counts = materialize_and_free_shuffles(
        map_batches(
            examples, partial(_count_grams, order), "lang string, gram long, count long"
        )
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
    )
    pruned_counts = _prune_grams(counts, order, model_grams).toArrow()
    trees = {}
    for lang in sorted(pruned_counts["lang"].unique().to_pylist()):
        lang_counts = pruned_counts.filter(pc.equal(pruned_counts["lang"], lang))
        grams, totals, depths = (
            lang_counts[name].to_numpy() for name in ("gram", "count", "depth")
        )
        trees[lang] = ContextTree(grams, totals, order, depths)
    return LanguageModel(trees, order)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each document's ``lang_pred``, posterior ``score`` and code length in ``bits``.

    Ties are broken by language name in ascending order. The prediction is ``und`` with a score of 0
    if the text is null or contains no letters, or if the model has no languages.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    predict_udf = make_text_udf(
        lambda texts: broadcast_model.value.verdicts(texts),
        _PREDICTION_SCHEMA,
        2 * MEGABYTE,
    )
    predictions = documents.select("doc_id", predict_udf("text").alias("verdict"))
    return predictions.select("doc_id", "verdict.*")


def _count_grams(order: int, batches: Batches) -> Batches:
    for batch in batches:
        for lang in batch["lang"].unique():
            for lang_batch in rebatch_by_bytes(
                [batch.filter(pc.equal(batch["lang"], lang))], "text", 2 * MEGABYTE
            ):
                grams, counts = pc.value_counts(
                    extract_grams(lang_batch["text"], order).values
                ).flatten()
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(grams)),
                        "gram": grams,
                        "count": counts,
                    }
                )


def _prune_grams(counts: DataFrame, order: int, max_grams: int) -> DataFrame:
    """Prune the counts to at most ``max_grams`` n-grams, each with its remaining context ``depth``.

    No counts are lost if a language's budget is at least ``2 ** order`` times its distinct bytes.
    """
    lang_budget = max_grams // max(counts.select("lang").distinct().count(), 1)
    retained = []
    for depth in range(order, -1, -1):
        flagged = _flag_grams_within_budget(counts, lang_budget >> (order - depth))
        retained.append(
            flagged.where("fits").select(*counts.columns, lit(depth).alias("depth"))
        )
        rare_grams = flagged.where("NOT fits").withColumn("gram", shiftright("gram", 8))
        counts = materialize_and_free_shuffles(
            rare_grams.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
        )
        if counts.isEmpty():
            break
    return reduce(DataFrame.union, retained)


def _flag_grams_within_budget(counts: DataFrame, budget: int) -> DataFrame:
    """Flag all of a language's n-grams if they fit, else the most frequent up to half the ``budget``.

    The cutoff is computed from a histogram of the counts to avoid sorting the n-grams.
    """
    # Break ties by hash so that the cutoff can fall between n-grams with similar counts.
    level = floor(16 * log2("count")) * 256 + pmod(xxhash64("gram"), lit(256))
    ranked = counts.withColumn("level", level)
    lang_window = Window.partitionBy("lang")
    cumulative_count = F.sum("count").over(lang_window.orderBy(desc("level")))
    cutoffs = (
        ranked.groupBy("lang", "level")
        .count()
        .withColumn(
            "fits",
            (F.sum("count").over(lang_window) <= budget)
            | (2 * cumulative_count <= budget),
        )
        .where("fits")
        .groupBy("lang")
        .agg(F.min("level").alias("cut"))
    )
    within_budget = coalesce(col("level") >= col("cut"), lit(False))
    return ranked.join(broadcast_if_small(cutoffs), "lang", "left").withColumn(
        "fits", within_budget
    )
