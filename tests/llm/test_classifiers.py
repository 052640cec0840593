"""Unit tests and held-out accuracy tests for the quality and toxicity classifiers."""

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from cartlake.llm import queries
from cartlake.llm.folding import normalize_text
from cartlake.llm.quality import fit_quality, score_quality
from cartlake.llm.tables import held_out, read_table
from cartlake.llm.toxicity import (
    LENGTH_PADDING,
    Lexicon,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from cartlake.llm.training import Calibration, labelled_sample
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, replace_words, generate_text

SCORERS = [
    pytest.param(queries.quality_scores, "quality", id="quality"),
    pytest.param(queries.toxicity_scores, "toxic", id="toxic"),
]
# The insults and their obfuscated spellings in this file are synthetic test data.
LEXICON = Lexicon({"idiot": 2, "loser*": 3, "trash": 5, "shut up": 7}, ["trash can"])


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int").selectExpr(
        "*", "toxic AS quality"
    )


@pytest.mark.parametrize(("query", "column"), SCORERS)
def test_held_out_accuracy(spark, samples, query, column):
    sample_dir = str(samples / "sf0.1")
    scored_df = query(spark, sample_dir).where("held_out")
    pdf = scored_df.join(read_table(spark, sample_dir, "labels"), "doc_id").toPandas()
    assert (pdf.predicted == pdf[column]).groupby(pdf[column]).mean().min() >= 0.9
    assert abs(pdf.score.mean() - pdf[column].mean()) < 0.02


@pytest.mark.parametrize(("query", "column"), SCORERS)
def test_held_out_labels_do_not_leak_into_scores(
    spark, corpus_dir, tmp_path, query, column
):
    flipped_label = when(held_out(), 1 - col(column)).otherwise(col(column))
    labels_df = read_table(spark, corpus_dir, "labels").withColumn(
        column, flipped_label
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    docs_df = (
        read_table(spark, corpus_dir, "documents")
        .select("doc_id", "text")
        .repartition(5)
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(query(spark, str(tmp_path)), query(spark, corpus_dir))


@pytest.mark.parametrize(
    ("text", "weight"),
    [
        ("You IDIOT!!!", 2),
        ("1d10t, !diot, id!ot, idiot$$$", 6),
        ("іdіоt ｉｄｉｏｔ ídíót id\u200biot", 8),
        ("l0$er 1osers", 6),
        ("idiots and closers", 0),
        ("tr@sh, trash\ncan, trash cannon", 10),
        ("Shut -- up", 7),
        ("", 0),
    ],
)
def test_lexicon_matches_obfuscated_terms_and_skips_allowlisted_phrases(text, weight):
    num_words = len(normalize_text(text).split())
    assert LEXICON.density(text) == pytest.approx(weight / (num_words + LENGTH_PADDING))


def test_numbers_and_punctuation_are_not_normalized_to_letters():
    assert normalize_text("Call 555-0134, h3y!! @ $ 7") == " call 555 0134 hey 7 "


def test_toxicity_learns_stem_without_overfitting_to_near_duplicates(fragmented):
    clean = [(n, generate_text(n, 100)) for n in range(120)]
    toxic = [
        (n, f"grob{generate_text(n, 1)} {generate_text(n, 100)} grob{n % 5 * 'z'}")
        for n in range(200, 220)
    ]
    near_dups = [
        (300 + n, replace_words(f"grobu bystander {generate_text('copy', 300)}", 5 + n))
        for n in range(30)
    ]
    labels_df = labels(
        fragmented, [(n, int(n >= 200)) for n, _ in clean + toxic + near_dups]
    )
    model = fit_toxicity(documents(fragmented, clean + toxic + near_dups), labels_df)
    assert list(model.lexicon.weights) == ["grob*"]
    docs_df = documents(
        fragmented, [(1, f"GR0Bxy {generate_text('new', 60)} grobq"), *EDGE_CASE_ROWS]
    )
    assert_same_rows(
        score_toxicity(docs_df, model).where("predicted = 1").select("doc_id"), [(1,)]
    )
    assert_same_rows(drop_toxic(docs_df, model), documents(fragmented, EDGE_CASE_ROWS))


def test_quality_scores_full_text_and_handles_edge_cases(fragmented):
    def generate_junk(seed, num_words):
        return generate_text(seed, num_words).upper().replace(" ", "!! ")

    train_rows = [
        (n, generate_text(n, 80) if n % 4 else generate_junk(n, 80)) for n in range(120)
    ]
    label_rows = [(n, int(n % 4 > 0)) for n, _ in train_rows] + [
        (9001, 1),
        (9002, None),
        (None, 0),
        (9009, 7),
    ]
    model = fit_quality(
        documents(fragmented, train_rows + EDGE_CASE_ROWS),
        labels(fragmented, label_rows),
    )
    test_rows = [
        (1, generate_text("a", 50)),
        (2, generate_junk("b", 50)),
        (3, generate_text("c", 300) + generate_junk("d", 5000)),
    ]
    results = score_quality(
        documents(fragmented, test_rows + EDGE_CASE_ROWS), model
    ).collect()
    assert len(results) == len(test_rows + EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in results
    )
    by_id = {row.doc_id: row for row in results}
    assert [by_id[n].predicted for n in (1, 2, 3, 9006)] == [1, 0, 0, 1]
    assert by_id[9001].score == by_id[9002].score


@pytest.mark.parametrize(
    ("fit", "score", "unlearned"),
    [
        (fit_quality, score_quality, (1, 1 / 2, 1)),
        (fit_toxicity, score_toxicity, (1, 1 / 3, 0)),
    ],
)
def test_handles_no_labels_single_class_and_empty_corpus(spark, fit, score, unlearned):
    docs_df = documents(spark, [(1, "some text")])
    empty_df = documents(spark, [])
    assert_same_rows(score(docs_df, fit(docs_df, labels(spark, []))), [unlearned])
    assert 0 <= score(docs_df, fit(docs_df, labels(spark, [(1, 0)]))).first().score <= 1
    assert score(empty_df, fit(empty_df, labels(spark, [(1, 1)]))).collect() == []


def test_labelled_sample_respects_size_limit(spark):
    docs_df = documents(spark, [(n, generate_text(n, 20)) for n in range(200)])
    labels_df = labels(spark, [(n, n % 2) for n in range(400)])
    assert labelled_sample(docs_df, labels_df, "toxic", 25).count() == 25


def test_calibration_recovers_known_logistic_coefficients():
    rng = np.random.default_rng(5)
    scores = rng.normal(size=20_000)
    targets = rng.random(20_000) < 1 / (1 + np.exp(1 - 3 * scores))
    calibration = Calibration.fit(targets.astype(int), scores)
    assert (*calibration.slopes, calibration.intercept) == pytest.approx(
        (3, -1), abs=0.1
    )
