"""Queries that compute, audit and refresh product similarity lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise import schemas
from shelfwise.operators import approximate, groups, similarity
from shelfwise.plans import offline
from shelfwise.queries import sql_parts as sql
from shelfwise.queries.shop import ShopDataset
from shelfwise.runtime import create_scratch_folder


def _read_product_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return ShopDataset(spark, data_dir).read(schemas.PRODUCT_FACTORS)


def similar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ordered product pairs with cosine similarity above 0.6 in the stored model."""
    return similarity.similar_pairs(_read_product_factors(spark, data_dir))


def product_recs_from_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the similarity lists table from the stored model and return one row per entry."""
    published = offline.publish_similarities(
        similar_pairs(spark, data_dir), create_scratch_folder(spark)
    )
    return published.read(schemas.SIMILARITY_LISTS).selectExpr(
        "product_id", "inline(recs) AS (similar_id, similarity)"
    )


SIMILAR_PAIRS_SQL = f"WITH {sql.COSINES} SELECT * FROM cosines WHERE similarity > 0.6"


def product_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a sorted list of similar products for each product, using the stored model."""
    return similarity.similarity_lists(similar_pairs(spark, data_dir))


PRODUCT_RECS_SQL = f"""
    SELECT product_id, list(struct_pack(product_id := similar_id, score := similarity)
                            ORDER BY similarity DESC, similar_id) AS recs
    FROM ({SIMILAR_PAIRS_SQL}) GROUP BY product_id"""


def approx_product_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find similar product pairs without an all-pairs comparison; a few may be missed."""
    return approximate.approx_similar_pairs(_read_product_factors(spark, data_dir))


def nearest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's 20 nearest neighbours by cosine similarity, with no threshold."""
    factors = _read_product_factors(spark, data_dir)
    return similarity.nearest_products(factors, among=factors)


NEAREST_PRODUCTS_SQL = f"""
    WITH {sql.COSINES}
    SELECT product_id, row_number() OVER (PARTITION BY product_id
               ORDER BY round(similarity, 9) DESC, similar_id)::INTEGER AS rank,
           similar_id, similarity
    FROM cosines QUALIFY rank <= 20"""


def cosine_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count product pairs in cosine similarity buckets of width 0.05, for threshold tuning."""
    return similarity.cosine_histogram(_read_product_factors(spark, data_dir))


COSINE_HISTOGRAM_SQL = f"""
    WITH {sql.COSINES}
    SELECT *, (sum(pair_count) OVER (ORDER BY bucket DESC))::BIGINT AS pairs_at_or_above
    FROM (SELECT least(19, greatest(-20, floor(round(20 * similarity, 9))))::INTEGER AS bucket,
                 count(*) AS pair_count
          FROM cosines WHERE product_id < similar_id GROUP BY ALL)"""


def product_pair_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each edge's stored similarity and the cosine recomputed from the stored model."""
    shop = ShopDataset(spark, data_dir)
    rescored = similarity.product_pair_cosine(
        shop.edges(), shop.read(schemas.PRODUCT_FACTORS)
    )
    return rescored.select("product_id", "similar_id", "similarity", "cosine")


PRODUCT_PAIR_COSINE_SQL = f"""
    WITH {sql.EDGES}, {sql.COSINES}
    SELECT edges.*, cosines.similarity AS cosine
    FROM edges LEFT JOIN cosines USING (product_id, similar_id)
    WHERE product_id <> similar_id
      AND product_id IN (SELECT product_id FROM product_factors)
      AND similar_id IN (SELECT product_id FROM product_factors)"""


def similarity_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the stored similarity lists into the product-to-product lookup used for scoring."""
    return ShopDataset(spark, data_dir).edges()


SIMILARITY_EDGES_SQL = f"WITH {sql.EDGES} SELECT * FROM edges"


def similarity_lists_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues in each stored similarity list.

    Reports incomplete and duplicate entries, self-loops, similarities at or below the threshold,
    missing reverse edges and asymmetric scores.
    """
    return similarity.audit_lists(ShopDataset(spark, data_dir).similarity_lists())


SIMILARITY_LISTS_AUDIT_SQL = f"""
    WITH {sql.EDGES},
    sizes AS (
        SELECT product_id, len(recs) AS entry_count,
               len([x FOR x IN recs IF x.product_id IS NOT NULL AND isfinite(x.score)]) AS complete
        FROM similarity_lists)
    SELECT s.product_id, entry_count, entry_count - complete AS incomplete,
           complete - count(e.similar_id) AS repeated,
           count(*) FILTER (e.similar_id = e.product_id) AS self_edges,
           count(*) FILTER (e.similarity <= 0.6) AS weak_edges,
           count(*) FILTER (e.similar_id <> e.product_id AND back.similarity IS NULL)
               AS one_way_edges,
           count(*) FILTER (abs(e.similarity - back.similarity) > 1e-9) AS unequal_edges
    FROM sizes s LEFT JOIN edges e ON e.product_id = s.product_id
    LEFT JOIN edges back ON back.product_id = e.similar_id AND back.similar_id = e.product_id
    GROUP BY s.product_id, entry_count, complete"""


def similarity_refresh_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges added, removed or rescored by refreshing the lists from the stored model."""
    shop = ShopDataset(spark, data_dir)
    refreshed = offline.refresh_similarities(
        shop.similarity_lists(),
        shop.read(schemas.PRODUCT_FACTORS),
        create_scratch_folder(spark),
    )
    return refreshed.read(schemas.SIMILARITY_CHANGES)


SIMILARITY_CHANGES_SQL = f"""
    SELECT product_id, similar_id,
           CASE WHEN o.similarity IS NULL THEN 'added'
                WHEN n.similarity IS NULL THEN 'removed' ELSE 'rescored' END AS change_type,
           o.similarity AS old_similarity, n.similarity AS new_similarity
    FROM ({SIMILARITY_EDGES_SQL}) o FULL JOIN ({SIMILAR_PAIRS_SQL}) n USING (product_id, similar_id)
    WHERE coalesce(abs(o.similarity - n.similarity) > 1e-9, true)"""


def similar_product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of products linked by stored similarities above 0.6."""
    return groups.similar_product_groups(
        ShopDataset(spark, data_dir).similarity_lists()
    )


SIMILAR_PRODUCT_GROUPS_SQL = f"""
    WITH RECURSIVE {sql.EDGES},
    links AS (
        SELECT product_id AS a, similar_id AS b FROM edges WHERE similarity > 0.6
        UNION SELECT similar_id, product_id FROM edges WHERE similarity > 0.6),
    nodes AS (SELECT product_id FROM similarity_lists UNION SELECT similar_id FROM edges),
    reached AS (
        SELECT product_id, product_id AS origin FROM nodes
        UNION
        SELECT b, origin FROM reached JOIN links ON a = product_id WHERE origin < b)
    SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
    FROM (SELECT product_id, min(origin) AS group_id FROM reached GROUP BY product_id)"""
