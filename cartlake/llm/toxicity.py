"""Toxicity scoring with a weighted lexicon and Aho-Corasick matching on normalized text."""

import math
from collections import Counter
from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    concat,
    desc,
    explode,
    expr,
    lit,
    rtrim,
    sqrt,
    substring,
    when,
)

from cartlake.llm.execution import (
    MEGABYTE,
    materialize_and_free_shuffles,
    make_text_udf,
)
from cartlake.llm.folding import normalize_text, expand_leet_variants
from cartlake.llm.training import Calibration, labelled_sample

THRESHOLD = 0.5
SAMPLE_DOCUMENTS = 30_000
MAX_TERMS = 50_000
# Benign phrases that contain a word often used as an insult.
ALLOWLIST_PHRASES = (
    "class clown",
    "clown fish",
    "dumb terminal",
    "garbage collect*",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pond scum",
    "soap scum",
    "trash bag",
    "trash can",
)
# Smoothing added to the word count, so a single match does not flag a very short text.
LENGTH_PADDING = 50

_STEM_LENGTHS = range(3, 9)
_MIN_DOCUMENTS = 2
_MIN_RATIO = 4
_WILSON_Z = 2.5


@dataclass(frozen=True)
class Lexicon:
    """Weighted words and phrases, plus allowlisted phrases within which matches are ignored.

    An entry ending in ``*`` is a stem and matches any word with that prefix.
    """

    weights: Mapping[str, float]
    exceptions: Collection[str] = ALLOWLIST_PHRASES

    def density(self, text: str) -> float:
        """Return the total match weight divided by the smoothed word count."""
        normalized = normalize_text(text)
        return math.fsum(self._counted(normalized)) / (
            normalized.count(" ") - 1 + LENGTH_PADDING
        )

    def density_of(self, text_col: str) -> Column:
        lexicon_bc = SparkSession.active().sparkContext.broadcast(self)

        def compute_densities(texts: pa.Array) -> pa.Array:
            return pa.array(
                [lexicon_bc.value.density(text.as_py()) for text in texts], pa.float64()
            )

        return make_text_udf(compute_densities, "double")(text_col)

    def _counted(self, normalized: str) -> Iterator[float]:
        """Yield the weight of each match not nested in another. Allowlisted phrases weigh 0."""
        matches = {
            (end - length, -end, weight)
            for variant in (expand_leet_variants(normalized) if self.weights else ())
            for end, (length, weight) in self._automaton.iter(variant)
        }
        max_end = -1
        for _, negated_end, weight in sorted(matches):
            if -negated_end > max_end:
                max_end = -negated_end
                yield weight

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for entry, weight in {
            **self.weights,
            **dict.fromkeys(self.exceptions, 0.0),
        }.items():
            pattern = (
                normalize_text(entry).rstrip()
                if entry.endswith("*")
                else normalize_text(entry)
            )
            if not pattern.strip():
                raise ValueError(f"The entry {entry!r} holds no word.")
            automaton.add_word(
                min(expand_leet_variants(pattern)), (len(pattern), weight)
            )
        automaton.make_automaton()
        return automaton


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    calibration: Calibration

    def score(self, text_col: str) -> Column:
        # The square root stops extreme densities from flattening the calibration curve.
        return self.calibration.probability(sqrt(self.lexicon.density_of(text_col)))


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    seed_lexicon: Lexicon = Lexicon({}),
    sample_size: int = SAMPLE_DOCUMENTS,
) -> ToxicityModel:
    """Fit a model that extends ``seed_lexicon``, using documents with a ``toxic`` label of 0 or 1.

    Samples at most ``sample_size`` documents and learns at most ``MAX_TERMS`` words and stems.
    Without labels, every text scores 1/3.
    """
    sample = labelled_sample(documents, labels, "toxic", sample_size)
    lexicon = Lexicon(
        {**_learn_weights(sample), **seed_lexicon.weights}, seed_lexicon.exceptions
    )
    scored = sample.select(sqrt(lexicon.density_of("text")), "label").toArrow()
    # Always include the empty text as an extra negative example.
    scores, targets = (np.append(column.to_numpy(), 0) for column in scored.columns)
    return ToxicityModel(lexicon, Calibration.fit(targets, scores))


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each document's toxicity probability (``score``) and 0/1 class (``predicted``).

    Null or empty text gets the same score as any text with no matches.
    """
    scored = documents.select("doc_id", model.score("text").alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that score below the threshold, preserving all columns."""
    return documents.where(model.score("text") < threshold)


def _learn_weights(sample: DataFrame) -> dict[str, float]:
    """Greedily select terms by descending odds, excluding counts covered by earlier selections."""
    word_counts = materialize_and_free_shuffles(_word_counts(sample))
    total_toxic, total_clean = word_counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not (total_toxic and total_clean):
        return {}
    prior_odds = total_toxic / total_clean
    candidates = (
        _term_counts(word_counts)
        .withColumn("odds", _wilson_lower_odds(col("toxic"), col("clean")))
        .where(col("odds") >= _MIN_RATIO * prior_odds)
        .orderBy(desc("odds"), desc(F.length(rtrim("term", lit("*")))), "term")
        .limit(MAX_TERMS)
    )
    weights = {}
    covered_toxic = Counter()
    covered_clean = Counter()
    for term, num_toxic, num_clean, _ in candidates.collect():
        stems = [
            f"{term[:size]}*" for size in _STEM_LENGTHS if size <= len(term.rstrip("*"))
        ]
        num_toxic = num_toxic - covered_toxic[term]
        num_clean = num_clean - covered_clean[term]
        if num_toxic and not any(stem in weights for stem in stems):
            odds_ratio = _wilson_lower_odds(num_toxic, num_clean) / prior_odds
            if odds_ratio >= _MIN_RATIO:
                weights[term] = math.log(odds_ratio)
                covered_toxic.update(dict.fromkeys(stems, num_toxic))
                covered_clean.update(dict.fromkeys(stems, num_clean))
    return weights


def _word_counts(sample: DataFrame) -> DataFrame:
    """Count toxic and clean documents per normalized word, with a hashed bitset of toxic ones."""

    def extract_distinct_words(texts: pa.Array) -> pa.Array:
        words = [
            list(set(min(expand_leet_variants(normalize_text(text.as_py()))).split()))
            for text in texts
        ]
        return pa.array(words, pa.list_(pa.string()))

    words = make_text_udf(extract_distinct_words, "array<string>", MEGABYTE)("text")
    doc_bit = expr("shiftleft(bigint(label), int(pmod(xxhash64(doc_id), 64)))")
    return (
        sample.select("label", doc_bit.alias("bit"), explode(words).alias("word"))
        .groupBy("word")
        .agg(
            F.sum("label").alias("toxic"),
            F.sum(1 - col("label")).alias("clean"),
            bit_or("bit").alias("documents"),
        )
    )


def _term_counts(word_counts: DataFrame) -> DataFrame:
    """Aggregate counts by word and stem, keeping terms seen in multiple toxic documents."""
    stems = [
        when(F.length("word") >= size, concat(substring("word", 1, size), lit("*")))
        for size in _STEM_LENGTHS
    ]
    return (
        word_counts.withColumn("term", explode(array("word", *stems)))
        .dropna()
        .groupBy("term")
        .agg(
            F.sum("toxic").alias("toxic"),
            F.sum("clean").alias("clean"),
            bit_or("documents").alias("documents"),
        )
        .where(bit_count("documents") >= _MIN_DOCUMENTS)
        .drop("documents")
    )


def _wilson_lower_odds[Number: (int, Column)](
    num_toxic: Number, num_clean: Number
) -> float | Column:
    """Return the odds that a term is toxic, using the lower bound of the Wilson score interval."""
    total = num_toxic + num_clean
    z_squared = _WILSON_Z**2
    margin = _WILSON_Z * (num_toxic * num_clean / total + z_squared / 4) ** 0.5
    lower_bound = (num_toxic + z_squared / 2 - margin) / (total + z_squared)
    return lower_bound / (1 - lower_bound)
