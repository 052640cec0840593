"""Test that Simple-8b encoding and token files round-trip losslessly."""

import shutil
import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from cartlake.llm import queries, simple8b, token_files
from cartlake.llm.token_files import TokenFile, read_token_files, write_token_files
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text

RUNS = st.lists(st.tuples(st.integers(0, 64), st.integers(1, 700)), max_size=8)


@settings(deadline=None, database=None)
@given(RUNS, st.floats(0, 1), st.floats(0, 1))
def test_arbitrary_values_and_slices_round_trip(runs, fraction_a, fraction_b):
    rng = np.random.default_rng(0)
    parts = [
        rng.integers(0, 2**bits, count, dtype=np.uint64)
        for bits, count in [(0, 0), *runs]
    ]
    values = np.concatenate(parts)
    blocks = simple8b.encode(values)
    assert np.array_equal(blocks.decode(0, len(blocks)), values)
    start, end = sorted(
        int(fraction * len(values)) for fraction in (fraction_a, fraction_b)
    )
    assert np.array_equal(blocks.decode(start, end), values[start:end])


def test_outlier_is_escaped_without_increasing_bit_width():
    values = np.array([5] * 7 + [40_000] + [5] * 12, np.uint16)
    blocks = simple8b.encode(values)
    assert blocks.words.tolist() == [(4 << 60) | int("5" * 12 + "7" + "5" * 7, 8)]
    assert blocks.escapes.tolist() == [40_000]


def test_encoder_chooses_densest_selector():
    for selector, (slots, bits) in enumerate(
        zip(simple8b.SLOTS, simple8b.BITS, strict=True)
    ):
        (word,) = simple8b.encode(np.full(slots, max(2**bits - 2, 0), np.uint64)).words
        assert word >> 60 == selector


def test_input_larger_than_one_batch_round_trips():
    values = np.random.default_rng(1).zipf(1.3, 1_100_000).astype(np.uint16)
    assert np.array_equal(simple8b.encode(values).decode(0, len(values)), values)


def test_query_matches_reference_tokenizer(spark, corpus_dir, corpus_rows, library_ids):
    ids_by_doc = {
        doc_id: [*library_ids(text), 2] for doc_id, text in sorted(corpus_rows)
    }
    offsets = dict(
        zip(
            ids_by_doc,
            accumulate(map(len, ids_by_doc.values()), initial=0),
            strict=False,
        )
    )
    expected = [
        (n, offsets[n], len(ids_by_doc[n]), zlib.crc32(np.array(ids_by_doc[n], "<u4")))
        for n in ids_by_doc
    ]
    assert_same_rows(queries.stored_tokens(spark, corpus_dir), expected)


def test_edge_cases_round_trip_across_multiple_files(
    fragmented, tmp_path, vocabulary, library_ids
):
    rows = EDGE_CASE_ROWS + [(n, generate_text(n, 50)) for n in range(60)]
    output_dir = tmp_path / "a folder"
    write_token_files(
        documents(fragmented, rows), str(output_dir), vocabulary, 70_000, file_ids=500
    )
    result_rows = sorted(
        read_token_files(fragmented, str(output_dir)).collect(),
        key=lambda row: row.start,
    )
    actual = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in result_rows
    ]
    assert_same_rows(
        actual, [(doc_id, [*library_ids(text), 70_000]) for doc_id, text in rows]
    )
    sorted_doc_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in result_rows] == [None, None, *sorted_doc_ids]
    assert [row.start for row in result_rows] == [
        0,
        *accumulate(row.n_tokens for row in result_rows[:-1]),
    ]
    assert len(list(output_dir.glob("*.s8b"))) > 8


def test_task_retry_after_partial_write_creates_no_duplicates(
    spark, tmp_path, vocabulary, monkeypatch
):
    def fail_first_attempt(*args):
        for manifest_row in token_files._write_partition(*args):
            yield manifest_row
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("made-up loss of a task")

    monkeypatch.setattr(token_files, "_write_partition", fail_first_attempt)
    df = documents(spark, [(n, generate_text(n, 50)) for n in range(30)])
    write_token_files(df, str(tmp_path), vocabulary, 2, file_ids=500)
    result_rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert [row.doc_id for row in result_rows] == list(range(30))


def test_reads_only_complete_files_listed_in_manifest(spark, tmp_path, vocabulary):
    df = documents(spark, [(1, "one text")])
    output_dir = tmp_path / "tokens"
    write_token_files(df, str(output_dir), vocabulary, 2)
    with pytest.raises(FileExistsError):
        write_token_files(df, str(output_dir), vocabulary, 2)
    (file_path,) = output_dir.glob("*.s8b")
    assert TokenFile.parse(np.memmap(file_path, mode="r")).doc_ids.to_pylist() == [1]
    with pytest.raises(ValueError, match="whole"):
        TokenFile.parse(file_path.read_bytes()[:-8])
    shutil.copy(file_path, output_dir / "stray.s8b")
    assert read_token_files(spark, str(output_dir)).count() == 1
    shutil.copytree(output_dir / "manifest", tmp_path / "partial" / "manifest")
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, str(tmp_path / "partial"))


def test_empty_input_round_trips(spark, tmp_path, vocabulary):
    write_token_files(documents(spark, []), str(tmp_path), vocabulary, 2)
    assert read_token_files(spark, str(tmp_path)).collect() == []
