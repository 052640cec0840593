"""Test sequence packing against a sequential round-robin reference and by reassembling documents."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartlake.llm import packing, queries
from cartlake.llm.packing import (
    CREDIT_PER_TOKEN,
    DeficitRoundRobinSchedule,
    assemble_windows,
    pack_documents,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text


def simulate_round_robin(queue_sizes, weights, window_size):
    """Yield ``(queue, index within queue)`` for each token in deficit round-robin order."""
    deficits, emitted = Counter(), Counter()
    while active_queues := [
        queue for queue, size in enumerate(queue_sizes) if emitted[queue] < size
    ]:
        for queue in active_queues:
            proportion = weights[queue] / sum(weights[other] for other in active_queues)
            deficits[queue] += int(np.ceil(proportion * window_size * CREDIT_PER_TOKEN))
            while (
                deficits[queue] >= CREDIT_PER_TOKEN
                and emitted[queue] < queue_sizes[queue]
            ):
                yield queue, emitted[queue]
                deficits[queue] -= CREDIT_PER_TOKEN
                emitted[queue] += 1


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 90), st.integers(1, 200)), min_size=1),
    st.integers(1, 40),
)
def test_token_positions_match_sequential_schedule(queues, window_size):
    queue_sizes, weights = zip(*queues, strict=True)
    queue_ids, token_indices = (
        np.array(list(simulate_round_robin(queue_sizes, weights, window_size)), int)
        .reshape(-1, 2)
        .T
    )
    schedule = DeficitRoundRobinSchedule(queue_sizes, weights, window_size)
    positions = schedule.place_of(
        queue_ids, token_indices, schedule.turn_of(queue_ids, token_indices)
    )
    assert positions.tolist() == list(range(sum(queue_sizes)))


def assert_contiguous(pieces, window_size):
    position = 0
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (piece.sequence_id, piece.offset) == divmod(position, window_size)
        assert 0 < piece.length <= window_size - piece.offset
        position += piece.length


def test_query_packs_every_token_exactly_once(
    spark, corpus_dir, corpus_rows, library_ids
):
    pieces = queries.packed_pieces(spark, corpus_dir).orderBy("start").collect()
    ids_by_doc = {doc_id: [*library_ids(text), 1] for doc_id, text in corpus_rows}
    packed_counts = Counter()
    assert_contiguous(pieces, 2048)
    for piece in pieces:
        token_ids = np.array(ids_by_doc[piece.doc_id], "<u4")
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }


def test_windows_match_mixture_weights_until_a_source_is_exhausted(
    fragmented, vocabulary
):
    weights = {"web": 0.55, "books": 0.3, None: 0.15}
    sources = ["web", "web", "web", "books", "books", "rare", None] * 20
    df = documents(
        fragmented, [(n, generate_text(n, 60)) for n in range(140)], source=sources
    )
    pieces = pack_documents(df, vocabulary, 1, 256, weights).collect()
    counts_by_window = defaultdict(Counter)
    assert_contiguous(pieces, 256)
    for piece in pieces:
        queue = piece.source if piece.source in weights else None
        counts_by_window[piece.sequence_id][queue] += piece.length
    mixed_window_ids = range(
        max(
            window_id for window_id, counts in counts_by_window.items() if counts["web"]
        )
        - 1
    )
    assert len(mixed_window_ids) > 40
    for source, weight in weights.items():
        errors = [
            counts_by_window[window_id][source] - weight * 256
            for window_id in mixed_window_ids
        ]
        assert max(map(abs, errors)) < 3 and abs(sum(errors)) < 3


def test_handles_edge_cases_and_more_sources_than_queues(
    fragmented, vocabulary, library_ids, monkeypatch
):
    monkeypatch.setattr(packing, "NATURAL_QUEUES", 3)
    sources = [
        None if n % 7 == 0 else f"source {n % 6}" for n in range(len(EDGE_CASE_ROWS))
    ]
    pieces_df = pack_documents(
        documents(fragmented, EDGE_CASE_ROWS, source=sources), vocabulary, 70_000, 500
    )
    assert_contiguous(pieces_df.collect(), 500)
    windows = [
        np.frombuffer(row.ids, "<u4")
        for row in assemble_windows(pieces_df, 80_000, 500).collect()
    ]
    assert {len(window) for window in windows} == {500}
    expected = Counter(
        token_id
        for _, text in EDGE_CASE_ROWS
        for token_id in [*library_ids(text), 70_000]
    )
    expected[80_000] = -expected.total() % 500
    assert Counter(np.concatenate(windows).tolist()) == expected


def test_last_window_with_power_of_two_length_is_not_padded(
    spark, vocabulary, library_ids
):
    pieces_df = pack_documents(
        documents(spark, [(1, "one two three")], source=["a"]), vocabulary, 1
    )
    token_ids = np.frombuffer(assemble_windows(pieces_df, 0).first().ids, "<u4")
    assert token_ids.tolist() == [*library_ids("one two three"), 1]


def test_rejects_source_without_weight(spark, vocabulary):
    with pytest.raises(ValueError, match="positive weight"):
        pack_documents(
            documents(spark, [(1, "text")], source=["other"]),
            vocabulary,
            1,
            weights={"web": 1},
        )


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        pack_documents(documents(spark, [], source=[]), vocabulary, 1).collect() == []
    )
