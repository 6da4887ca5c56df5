"""Approximate statistics computed from fixed-size, mergeable sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.statistics import with_year_month

ALL_MONTHS = 0

# Per-partition sketches are pre-aggregated into this many groups before the final merge, so the
# final task's input stays bounded regardless of the number of input partitions.
_MERGE_GROUPS = 256


def approx_popular_products(ratings: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Estimate which products account for at least ``min_share`` of all ratings.

    A frequent-items sketch with ``m`` counters has a maximum error of ``3.5 / m`` of the row count.
    The sketch is sized for an error of ``min_share / 4`` and filtered at ``0.75 * min_share``, so
    every product at or above ``min_share`` is returned and none below ``min_share / 2``.
    """
    num_counters = math.ceil(3.5 / (min_share / 4))
    max_results = math.ceil(2 / min_share)
    agg_exprs = (
        F.expr(f"approx_top_k_accumulate(product_id, {num_counters}) AS summary"),
        F.expr("count(*) AS rating_count"),
    )
    grouped = ratings.groupBy(
        F.expr(f"spark_partition_id() % {_MERGE_GROUPS} AS merge_group")
    )
    # Spark cannot combine zero sketches, so always include an empty one to handle empty input.
    sketches = (
        grouped.agg(*agg_exprs)
        .drop("merge_group")
        .union(ratings.limit(0).agg(*agg_exprs))
    )
    merge_expr = f"approx_top_k_combine(summary, {num_counters})"
    return (
        sketches.agg(
            F.expr(f"approx_top_k_estimate({merge_expr}, {max_results}) AS frequent"),
            F.expr("sum(rating_count) AS total_ratings"),
        )
        .selectExpr(
            "inline(frequent) AS (product_id, estimated_count)", "total_ratings"
        )
        .filter(f"estimated_count >= {0.75 * min_share} * total_ratings")
    )


def approx_distinct_raters(
    ratings: DataFrame, time_zone: str = "UTC", precision_bits: int = 13
) -> DataFrame:
    """Estimate distinct users per product, both monthly and overall (month ``ALL_MONTHS``).

    The overall estimate is the union of the monthly HyperLogLog sketches, so a user who rates in
    several months counts once. The standard error is about ``1 / sqrt(2 ** precision_bits)``.
    """
    monthly = (
        with_year_month(ratings.filter("ts IS NOT NULL"), time_zone)
        .groupBy("product_id", "year_month")
        .agg(
            F.expr("count(*) AS rating_count"),
            F.expr(f"hll_sketch_agg(user_id, {precision_bits}) AS raters"),
        )
    )
    overall = monthly.groupBy("product_id").agg(
        F.expr(f"{ALL_MONTHS} AS year_month"),
        F.expr("sum(rating_count) AS rating_count"),
        F.expr("hll_union_agg(raters) AS raters"),
    )
    return monthly.unionByName(overall).selectExpr(
        "product_id",
        "year_month",
        "rating_count",
        "hll_sketch_estimate(raters) AS estimated_users",
    )
