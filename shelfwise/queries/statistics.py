"""Non-personalized product rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise import schemas
from shelfwise.operators import sketches, statistics
from shelfwise.plans import workflows
from shelfwise.plans.statistics import (
    apply_rating_batch,
    read_overview,
    rebuild_statistics,
)
from shelfwise.queries import sql_parts as sql
from shelfwise.queries.shop import ShopDataset
from shelfwise.runtime import create_scratch_folder

SHOP_ZONE = "Asia/Shanghai"


def popular_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products sorted by rating count, ascending."""
    totals = statistics.totals_by(ShopDataset(spark, data_dir).ratings(), "product_id")
    return statistics.popular_products(totals)


POPULAR_PRODUCTS_SQL = (
    "SELECT product_id, count(*) AS rating_count FROM ratings GROUP BY ALL"
)


def monthly_popular_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rating counts per UTC month and product, sorted by month then count, both descending."""
    totals = statistics.monthly_totals(ShopDataset(spark, data_dir).ratings())
    return statistics.monthly_popular_products(totals)


MONTHLY_POPULAR_PRODUCTS_SQL = f"""
    SELECT product_id, count(*) AS rating_count, {sql.year_month("ts")} AS year_month
    FROM ratings GROUP BY ALL"""


def average_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products sorted by mean score, descending, ignoring non-finite scores."""
    totals = statistics.totals_by(ShopDataset(spark, data_dir).ratings(), "product_id")
    return statistics.average_scores(totals)


AVERAGE_SCORES_SQL = """
    SELECT product_id, avg(score) FILTER (isfinite(score)) AS avg_score FROM ratings GROUP BY ALL"""


def sql_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each month's share of a product's ratings with Spark SQL over the two rating views."""
    statistics.register_views(ShopDataset(spark, data_dir).ratings())
    return spark.sql("""
        SELECT product_id, year_month, month_count, month_count / rating_count AS month_share
        FROM (SELECT product_id, year_month, count(*) AS month_count
              FROM ratings_by_month GROUP BY ALL)
        JOIN (SELECT product_id, count(*) AS rating_count FROM ratings GROUP BY ALL)
        USING (product_id)""")


MONTH_SHARES_SQL = f"""
    SELECT product_id, year_month, month_count, month_count / rating_count AS month_share
    FROM ({sql.monthly_overview("ratings")})"""


def statistics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three rankings and return their union, labelled by the ``statistic`` column."""
    published = rebuild_statistics(
        ShopDataset(spark, data_dir).ratings(), create_scratch_folder(spark)
    )
    popular, monthly, average = (
        published.read(table).selectExpr(f"'{statistic}' AS statistic", "*")
        for statistic, table in (
            ("popular", schemas.POPULAR_PRODUCTS),
            ("monthly", schemas.MONTHLY_POPULAR_PRODUCTS),
            ("average", schemas.AVERAGE_SCORES),
        )
    )
    return (
        popular.unionByName(monthly, allowMissingColumns=True)
        .unionByName(average, allowMissingColumns=True)
        .select("statistic", "product_id", "year_month", "rating_count", "avg_score")
    )


RANKINGS_SQL = f"""
    SELECT statistic, product_id, year_month, rating_count, avg_score FROM (
        SELECT 'popular' AS statistic, * FROM ({POPULAR_PRODUCTS_SQL})
        UNION ALL BY NAME SELECT 'monthly' AS statistic, * FROM ({MONTHLY_POPULAR_PRODUCTS_SQL})
        UNION ALL BY NAME SELECT 'average' AS statistic, * FROM ({AVERAGE_SCORES_SQL}))"""


def files_to_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three rankings from the raw rating file, joined into one row per product and month."""
    rating_lines = ShopDataset(spark, data_dir).read(schemas.RATING_LINES)
    return read_overview(
        workflows.files_to_statistics(rating_lines, create_scratch_folder(spark))
    )


FILE_STATISTICS_SQL = f"WITH {sql.LOADED_RATINGS} {sql.monthly_overview('loaded')}"


def statistics_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build statistics from stored ratings, then apply the rating events as an incremental batch."""
    shop = ShopDataset(spark, data_dir)
    output_dir = create_scratch_folder(spark)
    rebuild_statistics(shop.ratings(), output_dir)
    return read_overview(
        apply_rating_batch(shop.events(), output_dir, schemas.RATING_MESSAGES.name)
    )


REFRESHED_STATISTICS_SQL = f"""
    WITH {sql.EVENTS}, all_ratings AS (SELECT * FROM ratings UNION ALL BY NAME SELECT * FROM events)
    {sql.monthly_overview("all_ratings")}"""


def product_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all rated products by popularity and by mean score, and join catalog details."""
    shop = ShopDataset(spark, data_dir)
    return statistics.product_leaderboard(shop.ratings(), shop.products())


PRODUCT_LEADERBOARD_SQL = f"""
    WITH {sql.CATALOG}, {sql.PRODUCT_STATISTICS}
    SELECT product_id, rating_count, avg_score, popularity_rank,
           row_number() OVER (ORDER BY round(avg_score, 9) DESC NULLS LAST, product_id)
               AS score_rank,
           name, image_url
    FROM product_statistics LEFT JOIN catalog USING (product_id)"""


def monthly_top_products(
    spark: SparkSession, data_dir: str, zone: str = SHOP_ZONE
) -> DataFrame:
    """Return the 20 most rated products per month in time zone ``zone`` (the shop's by default)."""
    return statistics.monthly_top_products(ShopDataset(spark, data_dir).ratings(), zone)


MONTHLY_TOP_PRODUCTS_SQL = f"""
    SELECT year_month, row_number() OVER (
               PARTITION BY year_month ORDER BY rating_count DESC, product_id)::INTEGER AS rank,
           product_id, rating_count
    FROM (SELECT strftime(timezone('{SHOP_ZONE}', to_timestamp(ts)), '%Y%m')::INTEGER AS year_month,
                 product_id, count(*) AS rating_count
          FROM ratings WHERE ts IS NOT NULL GROUP BY ALL)
    QUALIFY rank <= 20"""


def category_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most rated products per catalog category."""
    shop = ShopDataset(spark, data_dir)
    return statistics.category_top_products(shop.ratings(), shop.products())


CATEGORY_TOP_PRODUCTS_SQL = f"""
    WITH {sql.CATALOG}, {sql.PRODUCT_STATISTICS}
    SELECT category, row_number() OVER (
               PARTITION BY category ORDER BY popularity_rank)::INTEGER AS rank,
           product_id, rating_count, avg_score
    FROM (SELECT DISTINCT product_id, {sql.trim("piece")} AS category
          FROM (SELECT product_id, unnest(string_split(categories, '|')) AS piece FROM catalog))
    JOIN product_statistics USING (product_id)
    WHERE category <> '' QUALIFY rank <= 20"""


def approx_popular_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heavy hitters (products with at least 0.1% of all ratings) and their estimated counts."""
    return sketches.approx_popular_products(ShopDataset(spark, data_dir).ratings())


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct raters per product and month; month 0 holds the all-time estimate."""
    return sketches.approx_distinct_raters(ShopDataset(spark, data_dir).ratings())
