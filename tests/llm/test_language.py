"""Test context trees against a reference PPM coder, and language identification on held-out data."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import avg, expr

from cartlake.llm import queries
from cartlake.llm.language import LanguageModel, fit_languages, identify_languages
from cartlake.llm.ppm import START, ContextTree, extract_grams
from cartlake.llm.tables import read_table
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text

TEXTS = st.lists(st.text("abcé ", max_size=25), min_size=1, max_size=4)
SYLLABLES_BY_LANGUAGE = {
    "soft": ("la", "mi", "no", "ué"),
    "hard": ("krz", "pft", "sch", "tz"),
}


def reference_code_length(train_texts, text, order):
    counts_by_context = defaultdict(Counter)
    for train_bytes in (
        START * order + train_text.encode() for train_text in train_texts
    ):
        for i in range(order, len(train_bytes)):
            for depth in range(order + 1):
                counts_by_context[train_bytes[i - depth : i]][train_bytes[i]] += 1
    bits, data = 0, START * order + text.encode()
    for i in range(order, len(data)):
        excluded = set()
        for depth in range(order, -1, -1):
            counts = {
                b: n
                for b, n in counts_by_context[data[i - depth : i]].items()
                if b not in excluded
            }
            if counts:
                bits += math.log2(
                    (sum(counts.values()) + len(counts))
                    / counts.get(data[i], len(counts))
                )
            if data[i] in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def build_context_tree(train_texts, order):
    grams = extract_grams(pa.array(train_texts), order).values
    return ContextTree(*np.unique(grams, return_counts=True), order)


@settings(deadline=None, database=None)
@given(TEXTS, TEXTS, st.integers(0, 6))
def test_code_lengths_match_reference_coder(train_texts, texts, order):
    (bits,) = LanguageModel(
        {"one": build_context_tree(train_texts, order)}, order
    ).code_lengths(pa.array(texts))
    assert bits.tolist() == pytest.approx(
        [reference_code_length(train_texts, t, order) for t in texts]
    )


@pytest.mark.parametrize("context", [b"abra", b"cada", b"zzra", b"zzzz"])
def test_byte_probabilities_sum_to_one(context):
    grams = int.from_bytes(context, "little") + (np.arange(256) << 32)
    assert np.exp2(
        -build_context_tree(["abracadabra rat"], 4).code_lengths(grams)
    ).sum() == pytest.approx(1)


def test_held_out_accuracy(spark, corpus_dir):
    predictions_df = queries.document_languages(spark, corpus_dir).where("held_out")
    labeled_df = predictions_df.join(
        read_table(spark, corpus_dir, "documents"), "doc_id"
    )
    assert labeled_df.agg(avg(expr("int(lang = lang_pred)"))).first()[0] >= 0.95


@pytest.mark.parametrize("model_grams", [1_000_000, 100])
def test_full_and_pruned_models_handle_edge_cases(fragmented, model_grams):
    langs = ["soft"] * 30 + ["hard"]
    train_rows = [
        (n, generate_text(n, 80, SYLLABLES_BY_LANGUAGE[lang]))
        for n, lang in enumerate(langs)
    ]
    train_df = documents(
        fragmented, [*train_rows, (40, "zzz"), (41, None)], lang=[*langs, None, "mute"]
    )
    model = fit_languages(train_df, model_grams=model_grams)
    assert list(model.trees) == ["hard", "soft"]
    test_rows = [
        (1, generate_text("a", 6, SYLLABLES_BY_LANGUAGE["hard"])),
        (2, generate_text("b", 6, SYLLABLES_BY_LANGUAGE["soft"])),
        (3, "12 €"),
    ]
    predictions = identify_languages(
        documents(fragmented, test_rows + EDGE_CASE_ROWS), model
    ).collect()
    assert len(predictions) == len(test_rows + EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in predictions
    )
    lang_by_doc = {row.doc_id: row.lang_pred for row in predictions}
    assert [lang_by_doc[n] for n in (1, 2, 3, 9001, 9002, 9004)] == [
        "hard",
        "soft",
        *["und"] * 4,
    ]


def test_pruned_model_preserves_unigram_counts(spark):
    texts = [
        *(
            generate_text(
                n, 80, SYLLABLES_BY_LANGUAGE["soft"] + SYLLABLES_BY_LANGUAGE["hard"]
            )
            for n in range(30)
        ),
        "a rare q",
    ]
    train_df = documents(spark, list(enumerate(texts)), lang=["one"] * len(texts))
    pruned_tree = fit_languages(train_df, model_grams=400).trees["one"]
    full_tree = build_context_tree(texts, 4)
    grams = np.unique(extract_grams(pa.array(texts), 4).values)
    assert len(grams) > 400
    assert not np.allclose(
        pruned_tree.code_lengths(grams), full_tree.code_lengths(grams)
    )
    # For an unseen context, the model backs off to corpus-wide byte counts.
    all_byte_grams = np.arange(256) << 32
    assert pruned_tree.code_lengths(all_byte_grams) == pytest.approx(
        full_tree.code_lengths(all_byte_grams)
    )
    for context in np.unique(grams & 0xFFFFFFFF):
        assert np.exp2(
            -pruned_tree.code_lengths(all_byte_grams + context)
        ).sum() == pytest.approx(1)


def test_handles_ties_and_empty_inputs(spark):
    tied_model = fit_languages(
        documents(spark, [(1, "same"), (2, "same")], lang=["b", "a"])
    )
    test_df = documents(spark, [(1, "same")])
    assert_same_rows(
        identify_languages(test_df, tied_model).drop("bits"), [(1, "a", 0.5)]
    )
    assert identify_languages(documents(spark, []), tied_model).collect() == []
    empty_model = fit_languages(documents(spark, [], lang=[]))
    assert_same_rows(identify_languages(test_df, empty_model), [(1, "und", 0.0, 0.0)])
