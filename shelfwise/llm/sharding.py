"""Sharding by consistent hashing with bounded loads (Mirrokni et al., 2018), in pure Spark SQL.

Each shard owns many virtual nodes on a 64-bit hash ring, and a row maps to the first node at or
after its key's hash. A shard accepts rows up to its capacity; overflow moves clockwise to the next
shard with spare capacity. No shard exceeds its capacity regardless of key skew, and a new shard
takes roughly its share of the rows while few other rows move.

Rows are assigned in bulk passes. Each pass fills at least one shard, and usually half of the open
ones. Only the overflow rows enter the next pass.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.joins import skew_join
from shelfwise.operators.ranking import with_global_row_number
from shelfwise.runtime import materialize

VIRTUAL_NODES = 512
_LOWEST, _HIGHEST = -(1 << 63), (1 << 63) - 1


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    key: str | Column = "doc_id",
    slack: float = 0.0,
    virtual_nodes: int = VIRTUAL_NODES,
) -> DataFrame:
    """Add a zero-based ``shard`` and a contiguous, zero-based ``slot`` within it to ``docs``.

    A shard holds at most ``1 + slack`` times the mean row count, rounded up; with zero slack, shard
    sizes differ by at most one. Rows with the same ``key`` are co-located and larger groups are
    assigned first. A group is split only if a shard reaches capacity partway through it.

    Null is treated as a regular key. Ties are broken by ``doc_id``, and duplicate rows each get a
    slot. Existing ``shard`` and ``slot`` columns are replaced, and empty input returns an empty
    DataFrame. All columns are carried through every pass, so drop large ones that can be joined
    back later.
    """
    if num_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "shards and virtual_nodes must be positive, and slack not negative"
        )
    keyed = materialize(
        docs.select(
            "doc_id", F.xxhash64(key).alias("position"), F.struct("*").alias("row")
        )
    )
    group_priorities = keyed.groupBy("position").agg(
        (-F.count("*")).alias("precedence")
    )
    unassigned = skew_join(keyed, group_priorities, ["position"]).withColumn(
        "lot", F.xxhash64("position")
    )

    capacities = _shard_capacities(keyed.count(), num_shards, slack)
    loads, assignments = [0] * num_shards, []
    while True:
        open_shards = [
            shard for shard in range(num_shards) if loads[shard] < capacities[shard]
        ]
        candidates = _assign_ring_successor(unassigned, open_shards, virtual_nodes)
        ranked = with_global_row_number(
            candidates, ["shard", "precedence", "lot", "doc_id"], "number"
        )
        counts = dict(ranked.groupBy("shard").count().collect())
        incoming_counts = [counts.get(shard, 0) for shard in range(num_shards)]

        slot_offsets = [
            load - preceding - 1
            for load, preceding in zip(loads, accumulate(incoming_counts, initial=0))
        ]
        ranked = ranked.withColumn(
            "slot", F.col("number") + _lookup_by_shard(slot_offsets)
        )
        within_capacity = F.col("slot") < _lookup_by_shard(capacities)
        assignments.append(
            ranked.filter(within_capacity).select("row", "shard", "slot")
        )
        unassigned = ranked.filter(~within_capacity).drop("shard", "number", "slot")

        uncapped_loads = [
            load + incoming for load, incoming in zip(loads, incoming_counts)
        ]
        loads = list(map(min, uncapped_loads, capacities))
        if loads == uncapped_loads:
            break
    row = (
        F.col("row").withField("shard", F.col("shard")).withField("slot", F.col("slot"))
    )
    return reduce(DataFrame.union, assignments).select(row.alias("row")).select("row.*")


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write ``assign_shards`` output to the new directory ``path``, partitioned by shard.

    Multiple tasks can write to one shard, and each file holds one ascending range of slots.
    """
    assigned.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def build_hash_ring(
    spark: SparkSession, shard_ids: Sequence[int], virtual_nodes: int
) -> DataFrame:
    """Return ``(shard, point)`` per virtual node. A shard's points don't depend on other shards."""
    shard_ids_expr = f"CAST(array({', '.join(map(str, shard_ids))}) AS array<int>)"
    nodes = spark.range(virtual_nodes, numPartitions=1)
    return nodes.selectExpr("id", f"explode({shard_ids_expr}) AS shard").selectExpr(
        "shard", "xxhash64('ring', shard, id) AS point"
    )


def _assign_ring_successor(
    df: DataFrame, shard_ids: Sequence[int], virtual_nodes: int
) -> DataFrame:
    """Add the ``shard`` that owns the first ring point at or after each row's position.

    The ring is bucketed into about as many equal-width cells as it has points, which turns the range
    lookup into an equi-join. The broadcast side has at most three rows per point at any data size.
    """
    points = build_hash_ring(df.sparkSession, shard_ids, virtual_nodes)
    wraparound_point = points.selectExpr("min_by(shard, point)", f"{_HIGHEST}L")
    low_expr = (
        f"coalesce(lag(point) OVER (ORDER BY point, shard) + 1, {_LOWEST}L) AS low"
    )
    cell_bits = 64 - max(1, (len(shard_ids) * virtual_nodes).bit_length())
    cells_expr = (
        f"sequence(shiftright(low, {cell_bits}), shiftright(point, {cell_bits}))"
    )
    ranges = (
        points.union(wraparound_point)
        .selectExpr("*", low_expr)
        .selectExpr("*", f"explode({cells_expr}) AS cell")
    )
    join_condition = (
        f"shiftright(position, {cell_bits}) = cell AND position BETWEEN low AND point"
    )
    return df.join(F.broadcast(ranges), F.expr(join_condition)).drop(
        "cell", "low", "point"
    )


def _shard_capacities(num_rows: int, num_shards: int, slack: float) -> list[int]:
    base_capacity, remainder = divmod(
        num_rows + math.ceil(num_rows * slack), num_shards
    )
    return [base_capacity + (shard < remainder) for shard in range(num_shards)]


def _lookup_by_shard(values: Sequence[int]) -> Column:
    return F.expr(f"array({', '.join(f'{value}L' for value in values)})[shard]")
