"""Report which users and products appear in each table, and which cannot be served."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.model import FactorModel, union_by_kind
from shelfwise.operators.similarity import similarity_edges


def id_coverage(ratings: DataFrame, model: FactorModel) -> DataFrame:
    """Count the ratings of each user and product, and flag whether it has a vector in the model."""
    counts = (
        ratings.selectExpr(
            "stack(2, 'user', user_id, 'product', product_id) AS (kind, id)"
        )
        .groupBy("kind", "id")
        .agg(F.expr("count(*) AS rating_count"))
    )
    model_ids = union_by_kind(model.user_factors, model.product_factors).selectExpr(
        "kind", "id", "true AS has_vector"
    )
    return counts.join(model_ids, ["kind", "id"], "left").fillna({"has_vector": False})


def product_coverage(
    products: DataFrame,
    ratings: DataFrame,
    events: DataFrame,
    similarity_lists: DataFrame,
) -> DataFrame:
    """Count each product's catalog lines, ratings, live events and neighbours in its own list.
    Zero counts identify products that are missing from the catalog, unrated or unservable.
    """
    sources = {
        "catalog_lines": products,
        "rating_count": ratings,
        "message_count": events,
        "neighbour_count": similarity_edges(similarity_lists).filter(
            "similar_id <> product_id"
        ),
    }
    occurrences = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        (
            df.selectExpr("product_id", f"true AS {metric}")
            for metric, df in sources.items()
        ),
        similarity_lists.select("product_id"),
    )
    return occurrences.groupBy("product_id").agg(
        *(F.expr(f"count({metric}) AS {metric}") for metric in sources)
    )
