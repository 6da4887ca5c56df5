"""Tests for exact deduplication, covering both the broadcast and shuffle paths."""

import hashlib
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwise.llm.exact_dedup import (
    drop_copies,
    find_copies,
    find_heavy_hitters,
    misra_gries,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    NO_COALESCE_CONFIG,
    documents,
    max_partition_size,
    with_conflicting_columns,
)
from tests.support import get_final_plan, rows_of, session_settings

TEXTS = [
    *["hot"] * 100,
    *EDGE_CASE_TEXTS * 2,
    "Hot",
    "hot ",
    *(f"text {n // 2}" for n in range(180)),
]
ROWS = [
    *enumerate(TEXTS),
    (99, "hot"),
    (5, "hot"),
    (None, "hot"),
    (None, "alone"),
    (120, "text 3"),
]


@settings(deadline=None)
@given(
    batches=st.lists(st.lists(st.integers(0, 12), max_size=40)),
    counters=st.integers(1, 6),
)
def test_misra_gries_respects_size_and_error_bounds(batches, counters):
    columns = [
        pa.array([bytes([value]) for value in batch], pa.binary()) for batch in batches
    ]
    exact_counts = Counter(
        digest for column in columns for digest in column.to_pylist()
    )
    summary = misra_gries(
        (pa.record_batch({"digest": column}) for column in columns), counters
    )
    estimated_counts = {
        row["digest"]: row["count"] for batch in summary for row in batch.to_pylist()
    }
    assert len(estimated_counts) <= counters
    for digest, count in exact_counts.items():
        assert (
            count - exact_counts.total() / (counters + 1)
            <= estimated_counts.get(digest, 0)
            <= count
        )


@pytest.mark.parametrize("counters", [1, 4, None])
def test_find_copies_annotates_all_rows_and_keeps_one_per_group(spark, counters):
    expected, seen = Counter(), set()
    for doc_id, text in ROWS:
        group_ids = [
            other_id
            for other_id, other_text in ROWS
            if (other_text or "") == (text or "")
        ]
        keep_id = max(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        digest = hashlib.sha256((text or "").encode()).digest()
        is_kept = doc_id == keep_id and digest not in seen
        seen.update([digest] * is_kept)
        expected[doc_id, keep_id, len(group_ids), is_kept, digest] += 1

    docs = with_conflicting_columns(
        documents(spark, ROWS), "digest", "kept", "heavy_id"
    ).repartition(5)
    assert Counter(map(tuple, find_copies(docs, counters).collect())) == expected


def test_only_verified_heavy_hitters_are_broadcast(spark):
    digests = documents(spark, ROWS).selectExpr(
        "doc_id", "binary(coalesce(text, '')) AS digest"
    )
    assert find_heavy_hitters(digests.repartition(7), counters=8).collect() == [
        (b"hot", 99, 103)
    ]


@pytest.mark.parametrize("doc_id", [7, None])
def test_identical_rows_are_spread_across_partitions(spark, doc_id):
    rows = [
        (doc_id, "hot") if n % 3 == 0 else (n, f"text {n}") for n in range(10, 3010)
    ]
    docs = documents(spark, rows).repartition(8)
    with session_settings(spark, NO_COALESCE_CONFIG):
        duplicates = find_copies(docs).filter("group_size = 1000")
        assert max_partition_size(duplicates) < 700
    assert rows_of(duplicates.groupBy("keep_id", "kept").count()) == [
        (doc_id, False, 999),
        (doc_id, True, 1),
    ]
    assert re.search("WindowGroupLimit.*Partial", get_final_plan(drop_copies(docs)))


def test_drop_copies_preserves_other_columns(spark):
    rows = [(1, "a"), (3, "a"), (3, "a"), (2, None), (0, ""), (None, "b")]
    docs = with_conflicting_columns(
        documents(spark, rows), "digest", "rank", "heavy_size"
    )
    deduplicated = drop_copies(docs)
    assert deduplicated.columns == docs.columns
    assert rows_of(deduplicated) == [
        (*row, *["mine"] * 5) for row in [(None, "b"), (2, None), (3, "a")]
    ]


@pytest.mark.parametrize("operator", [find_copies, drop_copies])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(documents(spark, [])).collect() == []
