"""Tests for the multi-pattern search, checked against a brute-force scan of every position."""

import random
import re

import pyarrow as pa
import pytest

from shelfwise.llm import decontamination
from shelfwise.llm.decontamination import drop_contaminated, find_contamination
from shelfwise.llm.texts import ALPHANUMERIC, TokenizedTexts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import get_final_plan, rows_of


def make_benchmark(spark, rows):
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


def tokenize_words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(text, items, window):
    words = tokenize_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize_words(item)
        length = min(window, len(item))
        ngrams = {tuple(item[n : n + length]) for n in range(len(item) - length + 1)}
        for start in range(len(words) - length + 1 if length else 0):
            if tuple(words[start : start + length]) in ngrams:
                matched_positions.update(range(start, start + length))
                matched_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


@pytest.mark.parametrize("window, block_bytes", [(10, 1 << 20), (4, 6000)])
def test_hits_match_brute_force_for_single_and_multiple_blocks(
    spark, window, block_bytes
):
    rng = random.Random(window)

    def generate_repetitive_text(num_words):
        return " ".join(rng.choices(["a", "B", "é", "a-b"], k=num_words))

    leaked_text = generate_text("item", 40)
    items = [
        *((n, generate_repetitive_text(n)) for n in range(3, 15)),
        *[
            (100, leaked_text),
            (100, leaked_text),
            (20, leaked_text),
            (21, "One"),
            (22, ""),
            (23, None),
        ],
        (None, "without an id"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_repetitive_text(n) for n in range(0, 400, 7)),
        f"{generate_text(1, 20_000)} {leaked_text.upper().replace(' ', ', ')}",
        *[leaked_text[:50], leaked_text[50:100], leaked_text, "it comes without an id"],
    ]
    docs = with_conflicting_columns(
        documents(spark, enumerate(texts)), "passages", "item_ids", "n_hit"
    )
    actual = by_id(
        find_contamination(docs, make_benchmark(spark, items), window, block_bytes)
    )
    for doc_id, text in enumerate(texts):
        row = actual[doc_id]
        assert (row.n_words, row.n_hit, row.item_ids) == brute_force_contamination(
            text, items, window
        )
        assert sum(passage.n_words for passage in row.passages) == row.n_hit
        for word_offset, num_words, start, end in row.passages:
            assert (
                tokenize_words(text[start:end])
                == tokenize_words(text)[word_offset : word_offset + num_words]
            )


def test_shift_table_skips_most_positions(spark, monkeypatch):
    windows = decontamination.benchmark_windows(
        make_benchmark(spark, [(1, generate_text("item", 500))])
    )
    phrases = windows.selectExpr("phrase", "array(item_id) AS item_ids").toArrow()
    tables = decontamination.build_search_tables(phrases, 10)
    words = TokenizedTexts(pa.array([generate_text("text", 50_000)]), ALPHANUMERIC)
    hashed_indices, original_hashes = [], words.hashes
    monkeypatch.setattr(
        words,
        "hashes",
        lambda indices: hashed_indices.extend(indices) or original_hashes(indices),
    )
    assert len(decontamination.find_candidate_ends(words, tables)) < 0.02 * len(words)
    assert len(hashed_indices) < 0.5 * len(words)


def test_drop_contaminated_preserves_clean_rows_without_shuffle(spark):
    rows = [(1, "clean"), (1, "clean"), (2, "the secret answer"), (None, None)]
    docs = with_conflicting_columns(documents(spark, rows), "n_hit", "passages")
    clean_docs = drop_contaminated(docs, make_benchmark(spark, [(1, "Secret answer!")]))
    assert rows_of(clean_docs) == rows_of(docs.filter("NOT doc_id <=> 2"))
    assert "Exchange" not in get_final_plan(clean_docs)


def test_handles_empty_benchmark_or_documents(spark):
    result = find_contamination(
        documents(spark, [(1, "two words")]), make_benchmark(spark, [])
    )
    assert rows_of(result.select("n_words", "n_hit", "item_ids")) == [(2, 0, [])]
    assert (
        find_contamination(
            documents(spark, []), make_benchmark(spark, [(1, "a")])
        ).collect()
        == []
    )
