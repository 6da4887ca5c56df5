"""Non-personalised product rankings: most rated, most rated per month and highest rated.

Ratings are first reduced to additive totals with map-side aggregation, so popular products do not
cause skew. Existing and new totals can be summed, which lets incremental and streaming jobs update
the rankings without rescanning historical ratings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import numbers, times
from shelfwise.operators import catalog
from shelfwise.operators.ranking import with_global_row_number, top_k
from shelfwise.runtime import materialize
from shelfwise.settings import LIST_LENGTH

_MOST_RATED_FIRST = "rating_count DESC, product_id"


def with_year_month(ratings: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Add a ``year_month`` column in the given time zone; it is null when ``ts`` is null."""
    return ratings.selectExpr("*", f"{times.year_month('ts', time_zone)} AS year_month")


def register_views(ratings: DataFrame, time_zone: str = "UTC") -> None:
    """Register the ratings as the temp views ``ratings`` and ``ratings_by_month``."""
    ratings.createOrReplaceTempView("ratings")
    with_year_month(ratings, time_zone).createOrReplaceTempView("ratings_by_month")


def totals_by(ratings: DataFrame, *keys: str) -> DataFrame:
    """Aggregate the rating count and the count and sum of finite scores by ``keys``."""
    finite_score = numbers.finite_or_null("score")
    return ratings.groupBy(*keys).agg(
        F.expr("count(*) AS rating_count"),
        F.expr(f"count({finite_score}) AS score_count"),
        F.expr(f"sum({finite_score}) AS score_sum"),
    )


def monthly_totals(ratings: DataFrame, time_zone: str = "UTC") -> DataFrame:
    return totals_by(with_year_month(ratings, time_zone), "product_id", "year_month")


def sum_totals(totals: DataFrame, *keys: str) -> DataFrame:
    """Sum pre-aggregated totals by ``keys``."""
    measures = ("rating_count", "score_count", "score_sum")
    return totals.groupBy(*keys).agg(
        *(F.expr(f"sum({name}) AS {name}") for name in measures)
    )


def product_statistics(totals: DataFrame) -> DataFrame:
    """Return ``rating_count`` and ``avg_score`` (null if no score is finite) per product."""
    return sum_totals(totals, "product_id").selectExpr(
        "product_id", "rating_count", "try_divide(score_sum, score_count) AS avg_score"
    )


def popular_products(totals: DataFrame, descending: bool = False) -> DataFrame:
    """Return products sorted by rating count, ascending unless ``descending`` is set."""
    count_order = F.desc("rating_count") if descending else F.asc("rating_count")
    return (
        product_statistics(totals).drop("avg_score").orderBy(count_order, "product_id")
    )


def monthly_popular_products(totals: DataFrame) -> DataFrame:
    """Return monthly rating counts sorted by month and then by count, both descending."""
    return totals.select("product_id", "rating_count", "year_month").orderBy(
        F.desc("year_month"), F.desc("rating_count"), "product_id"
    )


def average_scores(totals: DataFrame) -> DataFrame:
    """Return products sorted by descending average score, with no minimum rating count."""
    averages = product_statistics(totals).drop("rating_count")
    return averages.orderBy(F.desc("avg_score"), "product_id")


def monthly_overview(monthly: DataFrame, overall: DataFrame) -> DataFrame:
    """Join each product's monthly counts with its ``overall`` count and average score."""
    monthly_counts = monthly.selectExpr(
        "product_id", "year_month", "rating_count AS month_count"
    )
    return monthly_counts.join(overall, "product_id")


def rating_counts(ratings: DataFrame, key: str = "product_id") -> DataFrame:
    """Count ratings by ``key``."""
    return ratings.groupBy(key).agg(F.expr("count(*) AS rating_count"))


def top_products(ratings: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Return the ``k`` most rated products with a 1-based rank."""
    top_counts = (
        rating_counts(ratings).orderBy(F.desc("rating_count"), "product_id").limit(k)
    )
    return top_counts.selectExpr(
        "*", f"row_number() OVER (ORDER BY {_MOST_RATED_FIRST}) AS rank"
    )


def top_products_per_group(
    counts: DataFrame, key: str, k: int = LIST_LENGTH
) -> DataFrame:
    """Return the top ``k`` products by ``rating_count`` per ``key``, breaking ties by lowest id."""
    return top_k(counts, [key], _MOST_RATED_FIRST, k)


def monthly_top_products(
    ratings: DataFrame, time_zone: str = "UTC", k: int = LIST_LENGTH
) -> DataFrame:
    """Return the ``k`` most rated products per month in the given time zone."""
    counts = monthly_totals(ratings.filter("ts IS NOT NULL"), time_zone)
    return top_products_per_group(counts, "year_month", k).select(
        "year_month", "rank", "product_id", "rating_count"
    )


def category_top_products(
    ratings: DataFrame, products: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return the ``k`` most rated products per catalog category."""
    product_stats = product_statistics(totals_by(ratings, "product_id"))
    stats_with_category = catalog.product_categories(products).join(
        product_stats, "product_id"
    )
    return top_products_per_group(stats_with_category, "category", k).select(
        "category", "rank", "product_id", "rating_count", "avg_score"
    )


def product_leaderboard(ratings: DataFrame, products: DataFrame) -> DataFrame:
    """Rank all rated products by popularity and by average score, and add catalog details."""
    stats = materialize(
        product_statistics(totals_by(ratings, "product_id"))
    ).selectExpr(
        "*",
        "-rating_count AS by_count",
        f"coalesce(-{numbers.round_for_ranking('avg_score')}, double('nan')) AS by_score",
    )
    stats = with_global_row_number(stats, ["by_count", "product_id"], "popularity_rank")
    stats = with_global_row_number(stats, ["by_score", "product_id"], "score_rank")
    return catalog.with_product_details(stats.drop("by_count", "by_score"), products)
