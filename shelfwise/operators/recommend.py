"""Exact top-k personalised recommendations, based on the factor model or on popularity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators import matching, strips, tiles
from shelfwise.operators.joins import skew_join
from shelfwise.operators.model import FactorModel
from shelfwise.operators.ranking import with_global_row_number, top_k
from shelfwise.operators.statistics import rating_counts
from shelfwise.runtime import spread
from shelfwise.schemas import RECS
from shelfwise.settings import LIST_LENGTH, ListSettings


def rated_pairs(ratings: DataFrame) -> DataFrame:
    """Return the distinct, non-null ``(user_id, product_id)`` pairs, regardless of score or time.

    Each downstream join would otherwise infer its own null filters. Applying both here gives all
    consumers the same plan, so they reuse one scan and shuffle.
    """
    pairs = ratings.select("user_id", "product_id")
    return pairs.filter("user_id IS NOT NULL AND product_id IS NOT NULL").distinct()


def user_top_k(
    model: FactorModel,
    settings: ListSettings = ListSettings(),
    excluded_ratings: DataFrame | None = None,
    block_vectors: int = tiles.BLOCK_VECTORS,
) -> DataFrame:
    """Return each user's top predicted products as ``(user_id, rank, product_id, score)``.

    Pairs in ``excluded_ratings`` are removed before the top-k limit is applied. Ties go to the
    smaller product id, and users with no prediction above the threshold are omitted.
    """
    sides = (model.user_factors, "user_id"), (model.product_factors, "product_id")
    return _top_k_predictions(*sides, settings, excluded_ratings, block_vectors)


def product_top_users(
    model: FactorModel,
    settings: ListSettings = ListSettings(),
    excluded_ratings: DataFrame | None = None,
    block_vectors: int = tiles.BLOCK_VECTORS,
) -> DataFrame:
    """Return each product's top users, like ``user_top_k`` with users and products swapped."""
    sides = (model.product_factors, "product_id"), (model.user_factors, "user_id")
    return _top_k_predictions(*sides, settings, excluded_ratings, block_vectors)


def _top_k_predictions(
    queries: tuple[DataFrame, str],
    targets: tuple[DataFrame, str],
    settings: ListSettings,
    excluded_ratings: DataFrame | None,
    block_vectors: int,
) -> DataFrame:
    (_, query_key), (_, target_key) = queries, targets
    excluded_pairs = None
    if excluded_ratings is not None:
        excluded_pairs = excluded_ratings.selectExpr(
            f"{query_key} AS query_id", f"{target_key} AS target_id"
        )
    sides = matching.as_vectors(*queries), matching.as_vectors(*targets)
    k = settings.list_length
    threshold = settings.min_prediction
    top_matches = strips.best_targets(
        *sides, k, threshold, excluded_pairs, block_vectors
    )
    return top_matches.selectExpr(
        f"query_id AS {query_key}", "rank", f"target_id AS {target_key}", "score"
    )


def user_recs(model: FactorModel, settings: ListSettings = ListSettings()) -> DataFrame:
    """Return one ranked recommendation list per user. Already rated products are not excluded."""
    lists = strips.best_lists(
        matching.as_vectors(model.user_factors, "user_id"),
        matching.as_vectors(model.product_factors, "product_id"),
        settings.list_length,
        settings.min_prediction,
    )
    return lists.selectExpr("query_id AS user_id", f"CAST(recs AS {RECS}) AS recs")


def summarise_user_predictions(
    model: FactorModel, settings: ListSettings = ListSettings()
) -> DataFrame:
    """Score every user-product pair and summarise the predictions per user.

    ``positive_count`` is the number of products eligible for the user's recommendation list.
    """
    tiling = tiles.build_cross_tiles(
        matching.as_vectors(model.user_factors, "user_id"),
        matching.as_vectors(model.product_factors, "product_id"),
    )
    return matching.dot_product_ranges(tiling, settings.min_prediction).toDF(
        "user_id", "product_count", "positive_count", "min_prediction", "max_prediction"
    )


def recommend_popular_unrated(
    users: DataFrame, ratings: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return the ``k`` most rated products that each of the distinct ``users`` has not yet rated.

    For a user who rated ``n`` products, the results lie within the top ``n + k`` by popularity.
    That range is scanned in pages of 64 positions, each with a bitmask of rated products. The cost
    is linear in the ratings, and a user who rated most of the catalog is spread across many tasks.
    """
    counts = rating_counts(ratings).selectExpr("*", "-rating_count AS by_count")
    ranking = with_global_row_number(
        counts, ["by_count", "product_id"], "number"
    ).selectExpr("product_id", "rating_count", "number - 1 AS place")
    rated_masks = (
        skew_join(ratings, ranking, ["product_id"])
        .selectExpr(
            "user_id", "place DIV 64 AS page", "shiftleft(1L, int(place % 64)) AS bit"
        )
        .filter("user_id IS NOT NULL AND page IS NOT NULL")
        .groupBy("user_id", "page")
        .agg(F.expr("bit_or(bit) AS taken"))
    )
    rated_counts = rated_masks.groupBy("user_id").agg(
        F.expr("sum(bit_count(taken)) AS rated_count")
    )
    pages = users.join(rated_counts, "user_id", "left").selectExpr(
        "user_id",
        f"explode(sequence(0, (coalesce(rated_count, 0) + {k - 1}) DIV 64)) AS page",
    )
    unrated_positions = (
        spread(pages, "user_id", "page")
        .join(rated_masks, ["user_id", "page"], "left")
        .selectExpr(
            "*", "~coalesce(taken, 0) AS free", "explode(sequence(0, 63)) AS slot"
        )
        .filter(
            f"getbit(free, slot) = 1 AND bit_count(shiftleft(free, 63 - slot)) <= {k}"
        )
        .selectExpr("user_id", "page * 64 + slot AS place")
    )
    return skew_join(
        top_k(unrated_positions, ["user_id"], "place", k), ranking, ["place"]
    ).select("user_id", "rank", "product_id", "rating_count")
