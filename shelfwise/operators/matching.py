"""Queries over tiled vectors: top-k matches, similar pairs and score distributions."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import numbers
from shelfwise.operators.ranking import top_k
from shelfwise.operators.screening import (
    best_matches,
    close_lists,
    close_pairs,
    cosine_counts,
    score_ranges,
)
from shelfwise.operators.tiles import TiledVectors

MATCHES_SCHEMA = "query_id bigint, target_id bigint, score double"


def as_vectors(factors: DataFrame, id_col: str) -> DataFrame:
    """Project a factor table to ``(id, features)``."""
    return factors.selectExpr(f"{id_col} AS id", "features")


def filter_nonzero_vectors(vectors: DataFrame) -> DataFrame:
    """Keep nonzero vectors, for which cosine similarity is defined."""
    return vectors.filter(numbers.is_nonzero_vector("features"))


def top_k_dot_products(tiling: TiledVectors, k: int, above: float) -> DataFrame:
    """Return each query's top ``k`` targets with ``score > above``; ties go to the smaller id."""
    per_tile = tiling.map(
        partial(best_matches, k=k, cosine=False, above=above), MATCHES_SCHEMA
    )
    return top_k(per_tile, ["query_id"], "score DESC, target_id", k)


def top_k_cosines(tiling: TiledVectors, k: int) -> DataFrame:
    """Return each query's top ``k`` targets by cosine similarity, excluding self-matches."""
    per_tile = tiling.map(
        partial(best_matches, k=k, cosine=True, above=-math.inf), MATCHES_SCHEMA
    )
    return top_k(
        per_tile,
        ["query_id"],
        f"{numbers.round_for_ranking('score')} DESC, target_id",
        k,
    )


def cosines_above(
    tiling: TiledVectors, threshold: float, unordered: bool = False
) -> DataFrame:
    """Return pairs of distinct ids whose cosine similarity is strictly above ``threshold``.

    When a set is tiled against itself, use ``unordered`` to return each pair only once.
    """
    return tiling.map(
        partial(close_pairs, threshold=threshold, unordered=unordered), MATCHES_SCHEMA
    )


def cosine_lists_above(tiling: TiledVectors, threshold: float) -> DataFrame:
    """List ``target_ids`` above ``threshold`` per query and tile, with cosines in ``units``."""
    schema = "query_id bigint, target_ids array<bigint>, units array<int>"
    return tiling.map(partial(close_lists, threshold=threshold), schema)


def cosine_buckets(tiling: TiledVectors, buckets_per_unit: int) -> DataFrame:
    """Count the unordered pairs of one vector set in each cosine similarity ``bucket``."""
    count_pairs = partial(cosine_counts, buckets_per_unit=buckets_per_unit)
    per_tile = tiling.map(count_pairs, "bucket int, pair_count bigint")
    return per_tile.groupBy("bucket").agg(F.expr("sum(pair_count) AS pair_count"))


def dot_product_ranges(tiling: TiledVectors, above: float) -> DataFrame:
    """Return each query's target count, count of scores over ``above``, and min and max score."""
    schema = (
        "query_id bigint, scored bigint, above bigint, lowest double, highest double"
    )
    return (
        tiling.map(partial(score_ranges, above=above), schema)
        .groupBy("query_id")
        .agg(
            F.expr("sum(scored) AS scored"),
            F.expr("sum(above) AS above"),
            F.expr("min(lowest) AS lowest"),
            F.expr("max(highest) AS highest"),
        )
    )
