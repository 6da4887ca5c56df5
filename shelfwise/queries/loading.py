"""Queries that read, validate and store the raw inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise import schemas
from shelfwise.operators import coverage, parsing, serving
from shelfwise.plans import layouts, loading
from shelfwise.queries import sql_parts as sql
from shelfwise.queries.shop import ShopDataset
from shelfwise.runtime import create_scratch_folder
from shelfwise.sources import versions
from shelfwise.sources.published import open_table


def load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid lines of the catalog file into product rows."""
    return ShopDataset(spark, data_dir).products().drop("line_id")


LOAD_PRODUCTS_SQL = f"""
    WITH {sql.PRODUCTS} SELECT product_id, name, image_url, categories, tags FROM products"""


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid lines of the rating file into rating rows."""
    return parsing.load_ratings(ShopDataset(spark, data_dir).read(schemas.RATING_LINES))


LOAD_RATINGS_SQL = f"WITH {sql.LOADED_RATINGS} SELECT * FROM loaded"


def parse_rating_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid messages from the rating topic into typed events."""
    return ShopDataset(spark, data_dir).events()


RATING_EVENTS_SQL = f"WITH {sql.EVENTS} SELECT * EXCLUDE (arrived_at) FROM events"


def extract_rating_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract payloads from the stored application log to backfill events the relay missed."""
    messages = parsing.extract_rating_logs(
        ShopDataset(spark, data_dir).read(schemas.APP_LOGS)
    )
    return messages.selectExpr("message_id AS log_id", "payload")


RATING_LOGS_SQL = (
    f"SELECT log_id, payload FROM ({sql.LOG_PAYLOADS}) WHERE payload <> ''"
)


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the nested similarity lists using their declared schema."""
    return ShopDataset(spark, data_dir).similarity_lists()


STORED_SIMILARITY_LISTS_SQL = "SELECT product_id, recs FROM similarity_lists"


def overwrite_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored ratings to a table, overwrite it from the rating file and read it back."""
    location = create_scratch_folder(spark)
    for ratings in (
        ShopDataset(spark, data_dir).ratings(),
        load_ratings(spark, data_dir),
    ):
        versions.overwrite_table(ratings, location, schemas.RATINGS)
    return open_table(spark, location, schemas.RATINGS)


def write_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored ratings clustered by user and read them back."""
    version = layouts.publish_sorted_by_user(
        ShopDataset(spark, data_dir).ratings(), create_scratch_folder(spark)
    )
    return version.read(schemas.RATINGS)


STORED_RATINGS_SQL = "SELECT user_id, product_id, score, ts FROM ratings"


def loader_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the product and rating files and union the two tables, tagged by ``table_name``."""
    dataset = ShopDataset(spark, data_dir)
    version = loading.load_files(
        dataset.read(schemas.PRODUCT_LINES),
        dataset.read(schemas.RATING_LINES),
        create_scratch_folder(spark),
    )
    products, ratings = (
        version.read(table).selectExpr(f"'{table.name}' AS table_name", "*")
        for table in (schemas.PRODUCTS, schemas.RATINGS)
    )
    return products.drop("line_id").unionByName(ratings, allowMissingColumns=True)


LOADED_TABLES_SQL = f"""
    SELECT 'products' AS table_name, * FROM ({LOAD_PRODUCTS_SQL})
    UNION ALL BY NAME
    SELECT 'ratings' AS table_name, * FROM ({LOAD_RATINGS_SQL})"""


def strict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an all-or-nothing load and return each file's line counts and publish status."""
    dataset = ShopDataset(spark, data_dir)
    return loading.load_strictly(
        dataset.read(schemas.PRODUCT_LINES),
        dataset.read(schemas.RATING_LINES),
        create_scratch_folder(spark),
    )


STRICT_LOAD_SQL = f"""
    SELECT *, sum(malformed_lines) OVER () = 0 AS published FROM (
        SELECT 'product_lines' AS source, count(*) AS total_lines, count(reason) AS malformed_lines,
               min(line_id) FILTER (reason IS NOT NULL) AS first_bad_line_id
        FROM ({sql.PARSED_PRODUCT_LINES})
        UNION ALL
        SELECT 'rating_lines', count(*), count(reason), min(line_id) FILTER (reason IS NOT NULL)
        FROM ({sql.PARSED_RATING_LINES}))"""


def malformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantined records from both files and the rating topic, with rejection reasons."""
    dataset = ShopDataset(spark, data_dir)
    sources = (schemas.PRODUCT_LINES, schemas.RATING_LINES, schemas.RATING_MESSAGES)
    version = loading.quarantine_records(
        *map(dataset.read, sources), create_scratch_folder(spark)
    )
    return version.read(schemas.QUARANTINE).select(*schemas.QUARANTINE.columns)


MALFORMED_RECORDS_SQL = f"""
    SELECT * FROM (
        SELECT 'product_lines' AS source, line_id AS record_id, reason, line AS raw
        FROM ({sql.PARSED_PRODUCT_LINES})
        UNION ALL SELECT 'rating_lines', line_id, reason, line FROM ({sql.PARSED_RATING_LINES})
        UNION ALL SELECT 'rating_messages', message_id, reason, payload
        FROM ({sql.PARSED_MESSAGES}))
    WHERE reason IS NOT NULL"""


def merge_rating_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the rating file into the stored ratings, inserting only new, deduplicated rows."""
    dataset = ShopDataset(spark, data_dir)
    return loading.merge_rating_file(
        dataset.read(schemas.RATING_LINES),
        create_scratch_folder(spark),
        initial=dataset.ratings(),
    )


MERGED_RATINGS_SQL = f"""
    WITH {sql.LOADED_RATINGS}
    SELECT *, 'stored' AS origin FROM ratings
    UNION ALL
    SELECT *, 'file' FROM (SELECT * FROM loaded EXCEPT SELECT * FROM ratings)"""


def ratings_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ratings partitioned by UTC month and read them back."""
    return layouts.publish_partitioned_by_month(
        ShopDataset(spark, data_dir).ratings(), create_scratch_folder(spark)
    )


RATINGS_BY_MONTH_SQL = f"SELECT *, {sql.year_month('ts')} AS year_month FROM ratings"


def lookup_rated_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the products already rated by each user with an event, using the clustered table."""
    active_users = serving.known_users(ShopDataset(spark, data_dir).events())
    return serving.rated_products(active_users, write_clustered(spark, data_dir))


RATED_PRODUCTS_SQL = f"""
    WITH {sql.EVENTS}
    SELECT user_id, coalesce(rating_count, 0) AS rating_count,
           coalesce(rated_products, []) AS rated_products
    FROM (SELECT DISTINCT user_id FROM events)
    LEFT JOIN (SELECT user_id, count(*) AS rating_count,
                      list_sort(list(DISTINCT product_id)) AS rated_products
               FROM ratings GROUP BY user_id) USING (user_id)"""


def distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users and products with ratings, and whether each is in the stored model."""
    dataset = ShopDataset(spark, data_dir)
    return coverage.id_coverage(dataset.ratings(), dataset.model())


DISTINCT_IDS_SQL = """
    SELECT 'user' AS kind, user_id AS id, count(*) AS rating_count,
           user_id IN (SELECT user_id FROM user_factors) AS has_vector
    FROM ratings GROUP BY user_id
    UNION ALL
    SELECT 'product', product_id, count(*), product_id IN (SELECT product_id FROM product_factors)
    FROM ratings GROUP BY product_id"""


def product_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each product's catalog lines, ratings, messages and neighbours."""
    dataset = ShopDataset(spark, data_dir)
    return coverage.product_coverage(
        dataset.products(),
        dataset.ratings(),
        dataset.events(),
        dataset.similarity_lists(),
    )


PRODUCT_COVERAGE_SQL = f"""
    WITH {sql.PRODUCTS}, {sql.EVENTS}, {sql.EDGES}
    SELECT id AS product_id,
           (SELECT count(*) FROM products WHERE product_id = id) AS catalog_lines,
           (SELECT count(*) FROM ratings WHERE product_id = id) AS rating_count,
           (SELECT count(*) FROM events WHERE product_id = id) AS message_count,
           (SELECT count(*) FROM edges WHERE product_id = id AND similar_id <> product_id)
               AS neighbour_count
    FROM (SELECT product_id AS id FROM products UNION SELECT product_id FROM ratings
          UNION SELECT product_id FROM events UNION SELECT product_id FROM similarity_lists)"""
