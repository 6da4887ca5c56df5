"""Rank rows and convert between ranked rows and nested lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.runtime import materialize
from shelfwise.sources.tables import cluster_by


def top_k(
    df: DataFrame, keys: Sequence[str], order: str, k: int, rank: str = "rank"
) -> DataFrame:
    """Return the first ``k`` rows per key by the SQL sort ``order``, with a 1-based ``rank``.

    Spark also applies the limit on the map side, so each task shuffles at most ``k`` rows per key,
    regardless of skew.
    """
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {order}"
    return df.selectExpr("*", f"row_number() OVER ({window}) AS {rank}").filter(
        f"{rank} <= {k}"
    )


def first_per_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by the SQL sort ``order``."""
    return top_k(df, keys, order, 1, rank="_rank").drop("_rank")


def with_global_row_number(
    df: DataFrame, order: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number by ascending ``order`` columns, without a single-partition window.

    Rows are sorted across partitions and materialized so that their positions are stable.
    Per-partition counts then give the offsets that convert local positions to global row numbers.
    """
    indexed = materialize(
        cluster_by(df, *order).selectExpr(
            "*",
            "spark_partition_id() AS _part",
            "monotonically_increasing_id() AS _place",
        )
    )
    partition_stats = (
        indexed.groupBy("_part").agg(F.max("_place"), F.count("*")).collect()
    )
    offsets = [0] * (
        max((partition_id for partition_id, _, _ in partition_stats), default=0) + 1
    )
    total_rows = 0
    for partition_id, max_row_id, row_count in sorted(partition_stats):
        total_rows += row_count
        offsets[partition_id] = total_rows - max_row_id
    offset_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[_part]"
    return indexed.selectExpr(
        "* EXCEPT (_part, _place)", f"_place + {offset_expr} AS {output_col}"
    )


def collect_sorted(item: str, order: str) -> str:
    """Return a SQL aggregate that collects ``item``, sorted by ascending ``order`` expressions."""
    return f"transform(sort_array(collect_list(struct({order}, {item} AS item))), x -> x.item)"


def collect_recs(
    ranked: DataFrame,
    keys: Sequence[str],
    fields: str = "product_id, score",
    order: str = "rank",
) -> DataFrame:
    """Collect ``fields`` into one ``recs`` array per key, sorted by ascending ``order``."""
    recs_expr = collect_sorted(f"struct({fields})", order)
    return ranked.groupBy(*keys).agg(F.expr(f"{recs_expr} AS recs"))


def flatten(lists: DataFrame) -> DataFrame:
    """Explode ``recs`` into rows ranked from 1. An empty list yields rank 0 and null fields."""
    return lists.selectExpr(
        "* EXCEPT (recs)", "posexplode_outer(recs) AS (_index, _entry)"
    ).selectExpr(
        "* EXCEPT (_index, _entry)", "coalesce(_index + 1, 0) AS rank", "_entry.*"
    )
