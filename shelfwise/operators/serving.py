"""Build the recommendations served to the storefront from stored lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators import catalog, history, scoring
from shelfwise.operators.joins import skew_join
from shelfwise.operators.model import FactorModel
from shelfwise.operators.neighbours import Neighbours
from shelfwise.operators.ranking import flatten, collect_recs
from shelfwise.operators.recommend import rated_pairs, user_recs, user_top_k
from shelfwise.operators.statistics import top_products, rating_counts
from shelfwise.runtime import materialize
from shelfwise.settings import ListSettings, ScoringSettings
from shelfwise.sources.keyed import LookupKeys

_DISPLAY_COLUMNS = "product_id, score, name, image_url"


def served_lists(
    live_recs: DataFrame,
    model: FactorModel,
    ratings: DataFrame,
    products: DataFrame,
    settings: ListSettings = ListSettings(),
) -> DataFrame:
    """Return each known user's first non-empty list and its ``source``: live, model or popular."""
    nonempty_live_recs = live_recs.filter("size(recs) > 0").selectExpr(
        "user_id", "'live' AS source", "recs"
    )
    fallback_factors = model.user_factors.join(
        nonempty_live_recs.select("user_id"), "user_id", "left_anti"
    )
    model_recs = user_top_k(
        FactorModel(fallback_factors, model.product_factors), settings
    )
    entries = flatten(nonempty_live_recs).unionByName(
        model_recs.selectExpr("*", "'model' AS source")
    )
    personalized_recs = collect_recs(
        catalog.with_product_details(entries, products),
        ["user_id", "source"],
        _DISPLAY_COLUMNS,
    )

    popular_products = top_products(ratings, settings.list_length).selectExpr(
        "product_id", "CAST(rating_count AS double) AS score", "rank"
    )
    popular_recs = collect_recs(
        catalog.with_product_details(popular_products, products), [], _DISPLAY_COLUMNS
    ).scalar()
    return (
        known_users(ratings, model.user_factors, live_recs)
        .join(personalized_recs, "user_id", "left")
        .fillna({"source": "popular"})
        .withColumn("recs", F.coalesce("recs", popular_recs))
        .filter("size(recs) > 0")
    )


def product_exposure(
    live_recs: DataFrame,
    model: FactorModel,
    ratings: DataFrame,
    settings: ListSettings = ListSettings(),
) -> DataFrame:
    """Count the users each known product reaches through model and real-time recommendations.

    ``unrated_users`` counts the reached users who have not rated the product. Lists are exploded
    only for counting, and only the few ratings of recommended products are deduplicated.
    """
    ids_expr = "recs.product_id"
    empty_array = "CAST(array() AS array<bigint>)"
    model_recs = user_recs(model, settings).selectExpr(
        "user_id", f"{ids_expr} model", f"{empty_array} live"
    )
    recommended = materialize(
        model_recs.union(live_recs.selectExpr("user_id", empty_array, ids_expr))
        .repartition("user_id")
        .groupBy("user_id")
        .agg(
            *(
                F.array_distinct(F.flatten(F.collect_list(source))).alias(source)
                for source in ("model", "live")
            )
        )
    ).selectExpr("*", "array_union(model, live) AS reached")
    is_recommended = "array_contains(reached, product_id)"
    rated = rated_pairs(
        skew_join(
            ratings,
            recommended.select("user_id", "reached"),
            ["user_id"],
            "left_semi",
            is_recommended,
        )
    )
    unpivot_expr = (
        "stack(3, 'model', model, 'live', live, 'reached', reached) AS (kind, ids)"
    )
    exposure_counts = (
        recommended.selectExpr(unpivot_expr)
        .selectExpr("kind", "explode(ids) AS product_id")
        .filter("product_id IS NOT NULL")
        .union(rated.selectExpr("'rated'", "product_id"))
        .groupBy("product_id")
        .agg(
            F.expr("count_if(kind = 'model') AS model_users"),
            F.expr("count_if(kind = 'live') AS live_users"),
            F.expr("count_if(kind = 'reached') AS reached_users"),
            F.expr(
                "count_if(kind = 'reached') - count_if(kind = 'rated') AS unrated_users"
            ),
        )
    )
    model_products = model.product_factors.select("product_id")
    known_products = rating_counts(ratings).join(model_products, "product_id", "full")
    return known_products.join(exposure_counts, "product_id", "full").fillna(0)


def known_users(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Return the distinct ``user_id`` values across the given DataFrames."""
    users = first.select("user_id")
    for df in others:
        users = users.union(df.select("user_id"))
    return users.distinct()


def prune_lists(recs: DataFrame, ratings: DataFrame, products: DataFrame) -> DataFrame:
    """Remove products that are already rated or missing from the catalog from each user's list."""
    entries = flatten(recs.select("user_id", "recs"))
    in_catalog = skew_join(
        entries, products.select("product_id").distinct(), ["product_id"], "left_semi"
    )
    unrated = in_catalog.join(
        scoring.rated_by(recs, ratings), ["user_id", "product_id"], "left_anti"
    )
    return (
        recs.drop("recs")
        .join(collect_recs(unrated, ["user_id"]), "user_id", "left")
        .selectExpr("* EXCEPT (recs)", "coalesce(recs, array()) AS recs")
    )


def backfill_lists(
    recs: DataFrame,
    ratings: DataFrame,
    neighbours: Neighbours,
    settings: ScoringSettings = ScoringSettings(),
) -> DataFrame:
    """Build lists from the latest stored ratings for users whose list is missing or empty."""
    served_users = recs.filter("size(recs) > 0").select("user_id")
    unserved_ratings = skew_join(ratings, served_users, ["user_id"], "left_anti")
    recent_ratings = materialize(
        history.recent_ratings(unserved_ratings, settings.history_size)
    )
    rated = scoring.rated_by(recent_ratings, ratings)
    return scoring.lists_from_histories(recent_ratings, neighbours, rated, settings)


def rated_products(users: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return ``rating_count`` and sorted ``rated_products`` for each of the distinct ``users``.

    Duplicate ratings are aggregated per product first, so the catalog size bounds the array length.
    """
    users = materialize(users)
    user_summaries = (
        LookupKeys(users)
        .rows_of(ratings)
        .groupBy("user_id", "product_id")
        .agg(F.expr("count(*) AS rating_count"))
        .groupBy("user_id")
        .agg(
            F.expr("sum(rating_count) AS rating_count"),
            F.expr("sort_array(collect_list(product_id)) AS rated_products"),
        )
    )
    return users.join(user_summaries, "user_id", "left").selectExpr(
        "user_id",
        "coalesce(rating_count, 0) AS rating_count",
        "coalesce(rated_products, array()) AS rated_products",
    )
