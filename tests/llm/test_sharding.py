"""Tests for consistent hashing with bounded loads, which must balance shards despite key skew."""

from bisect import bisect_left
from collections import Counter, defaultdict

import pytest

from shelfwise.llm.sharding import assign_shards, build_hash_ring, write_shards
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import get_final_plan, rows_of


def count_rows_per_shard(placements):
    """Assert that each shard's slots are contiguous and return the row count per shard."""
    slots_by_shard = defaultdict(list)
    for row in placements:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return {shard: len(slots) for shard, slots in slots_by_shard.items()}


def numbers(spark, count):
    return spark.range(count).selectExpr("id AS doc_id", "xxhash64(id) AS position")


def test_assignment_skips_only_full_shards_on_hash_ring(spark):
    ring = sorted(
        (row.point, row.shard) for row in build_hash_ring(spark, range(5), 3).collect()
    )
    placements = assign_shards(
        numbers(spark, 1000), 5, slack=0.1, virtual_nodes=3
    ).collect()
    loads = count_rows_per_shard(placements)
    assert max(loads.values()) == 220 and sum(loads.values()) == 1000
    for row in placements:
        start = bisect_left(ring, (row.position,))
        clockwise = [shard for _, shard in ring[start:] + ring[:start]]
        assert all(
            loads[shard] == 220 for shard in clockwise[: clockwise.index(row.shard)]
        )


def test_adding_shard_causes_limited_rebalancing(spark):
    before, after = (
        assign_shards(numbers(spark, 9001), shards).collect() for shards in (8, 9)
    )
    assert set(count_rows_per_shard(before).values()) == {1125, 1126}
    assert set(count_rows_per_shard(after).values()) == {1000, 1001}
    moved_count = sum(
        old.shard != new.shard for old, new in zip(sorted(before), sorted(after))
    )
    assert moved_count < 1.4 * 1000


def test_hot_key_overflows_while_small_groups_stay_colocated(spark, location):
    texts = [*["hot"] * 200, *EDGE_CASE_TEXTS * 2, *(f"single {n}" for n in range(385))]
    rows = [*enumerate(texts), (0, "hot"), (None, "no id"), (None, "no id")]
    docs = with_conflicting_columns(
        documents(spark, rows), "position", "number", "_part", "SLOT"
    )
    result = assign_shards(docs, 4, key="text")
    assert "Python" not in get_final_plan(result)
    placements = result.collect()
    assert count_rows_per_shard(placements) == dict.fromkeys(range(4), 150)
    assert Counter(row[:7] for row in placements) == Counter(
        (*row, *["mine"] * 5) for row in rows
    )
    shards_per_key = Counter(
        text for text, _ in {(row.text, row.shard) for row in placements}
    )
    assert [
        text for text, shard_count in shards_per_key.items() if shard_count > 1
    ] == ["hot"]

    write_shards(result, location)
    columns = ["doc_id", "shard", "slot"]
    assert rows_of(spark.read.parquet(location).select(columns)) == rows_of(
        result.select(columns)
    )


@pytest.mark.parametrize("count", [0, 2])
def test_fewer_rows_than_shards(spark, count):
    assert (
        list(
            count_rows_per_shard(
                assign_shards(numbers(spark, count), 8).collect()
            ).values()
        )
        == [1] * count
    )
