"""Tests that sequence packing preserves every document and pads no more than best fit requires."""

from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwise.llm import packing
from shelfwise.llm.packing import PackingSettings, best_fit_decreasing, pack_documents
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


@settings(deadline=None)
@given(window=st.integers(1, 70), data=st.data())
def test_segment_tree_best_fit_matches_linear_scan(window, data):
    lengths = data.draw(st.lists(st.integers(1, window), max_size=80))
    fill_levels = []
    for length in sorted(lengths, reverse=True):
        candidates = [level for level in fill_levels if level + length <= window]
        if candidates:
            fill_levels.remove(max(candidates))
        fill_levels.append(max(candidates, default=0) + length)

    windows = best_fit_decreasing(np.array(lengths, np.int64), window)
    assert sorted(piece for pieces in windows for piece in pieces) == list(
        range(len(lengths))
    )
    assert sorted(
        sum(lengths[piece] for piece in pieces) for pieces in windows
    ) == sorted(fill_levels)


def validate_and_unpack(sequences, settings):
    """Validate sequence layouts and return a Counter of ``(doc_id, start, ids, doc_tokens)``."""
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    piece_counts = Counter()
    for sequence in sequences:
        token_ids = np.frombuffer(sequence.input_ids, "<u4").tolist()
        offset = 0
        for piece in sequence.pieces:
            assert piece.offset == offset
            offset += piece.length
            piece_tokens = tuple(token_ids[piece.offset : offset])
            piece_counts[piece.doc_id, piece.start, piece_tokens, piece.doc_tokens] += 1
        assert offset == sequence.n_tokens
        assert token_ids[offset:] == [settings.pad_id] * (settings.window - offset)
    return piece_counts


def test_edge_case_and_duplicate_rows_round_trip(
    spark, vocabulary, tokenize, monkeypatch
):
    texts = [
        *EDGE_CASE_TEXTS,
        "a" + " a" * 62,
        *(generate_text(n, n % 50) for n in range(300)),
        generate_text(0, 9000),
    ]
    rows = [*enumerate(texts), (None, "no id"), *[(-1, "again and again")] * 200]
    settings = PackingSettings(window=64, end_id=1, pad_id=7, pool_bytes=30_000)
    expected = Counter()
    for doc_id, text in rows:
        token_ids = (*tokenize(text), 1)
        expected.update(
            (doc_id, n, token_ids[n : n + 64], len(token_ids))
            for n in range(0, len(token_ids), 64)
        )

    monkeypatch.setattr(packing, "_MAX_TASKS", 3)
    docs = with_conflicting_columns(
        documents(spark, rows), "task", "pieces", "sequence_id"
    )
    sequences = pack_documents(docs, vocabulary, settings).collect()
    assert validate_and_unpack(sequences, settings) == expected
    assert sum(sequence.n_tokens for sequence in sequences) > 0.98 * 64 * len(sequences)

    repartitioned_result = pack_documents(
        documents(spark, rows[::-1]).repartition(5), vocabulary, settings
    )
    assert sorted(repartitioned_result.collect()) == sorted(sequences)


def test_padding_can_be_disabled_for_power_of_two_lengths():
    settings = PackingSettings(window=16, pad_powers_of_two=False)
    assert [settings.padded_length(n) for n in (1, 3, 8, 12, 16)] == [1, 16, 8, 16, 16]


def test_empty_input_returns_no_sequences(spark, vocabulary):
    assert pack_documents(documents(spark, []), vocabulary).collect() == []
