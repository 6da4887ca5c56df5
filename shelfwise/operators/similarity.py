"""Product-to-product similarity.

An edge is a row ``(product_id, similar_id, similarity)``. Edges are stored nested, as one
similarity list per product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import numbers
from shelfwise.operators import matching, tiles
from shelfwise.operators.joins import skew_join
from shelfwise.runtime import materialize, spread
from shelfwise.settings import LIST_LENGTH, ListSettings

MIN_SIMILARITY = ListSettings.min_similarity

_TOLERANCE = numbers.double_literal(1e-9)
_IS_VALID_ENTRY = f"entry.product_id IS NOT NULL AND {numbers.is_finite('entry.score')}"


def product_vectors(product_factors: DataFrame) -> DataFrame:
    """Return the non-zero product vectors, as cosine similarity is undefined for a zero vector."""
    return matching.filter_nonzero_vectors(
        matching.as_vectors(product_factors, "product_id")
    )


def similar_pairs(
    product_factors: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    block_vectors: int = tiles.BLOCK_VECTORS,
) -> DataFrame:
    """Return edges between all products whose cosine is strictly above ``min_similarity``."""
    tiling = tiles.build_self_tiles(product_vectors(product_factors), block_vectors)
    return to_bidirectional_edges(
        matching.cosines_above(tiling, min_similarity, unordered=True)
    )


def to_bidirectional_edges(matches: DataFrame) -> DataFrame:
    """Expand each unordered match into two directed edges with the same similarity."""
    return matches.selectExpr(
        "stack(2, query_id, target_id, target_id, query_id) AS (product_id, similar_id)",
        "score AS similarity",
    )


def round_similarities(
    edges: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Round similarities so that equal cosines tie exactly, then reapply ``min_similarity``."""
    rounded_edges = edges.withColumn(
        "similarity", F.expr(numbers.round_for_ranking("similarity"))
    )
    return rounded_edges.filter(
        f"similarity > {numbers.double_literal(min_similarity)}"
    )


def nearest_products(
    product_factors: DataFrame,
    among: DataFrame,
    k: int = LIST_LENGTH,
    block_vectors: int = tiles.BLOCK_VECTORS,
) -> DataFrame:
    """Return each product's ``k`` nearest neighbours in the ``among`` factors, with no threshold."""
    tiling = tiles.build_cross_tiles(
        product_vectors(product_factors),
        product_vectors(among),
        block_vectors=block_vectors,
    )
    return matching.top_k_cosines(tiling, k).selectExpr(
        "query_id AS product_id",
        "rank",
        "target_id AS similar_id",
        "score AS similarity",
    )


def cosine_histogram(
    product_factors: DataFrame,
    buckets_per_unit: int = 20,
    block_vectors: int = tiles.BLOCK_VECTORS,
) -> DataFrame:
    """Count unordered product pairs per cosine bucket, and cumulatively from the highest bucket."""
    tiling = tiles.build_self_tiles(product_vectors(product_factors), block_vectors)
    return matching.cosine_buckets(tiling, buckets_per_unit).selectExpr(
        "*", "sum(pair_count) OVER (ORDER BY bucket DESC) AS pairs_at_or_above"
    )


def product_pair_cosine(pairs: DataFrame, product_factors: DataFrame) -> DataFrame:
    """Add a ``cosine`` column (null for a zero vector), dropping self-pairs and unknown products."""
    vectors = product_factors.selectExpr(
        "product_id", "features", numbers.length("features")
    )
    pairs = pairs.filter("product_id <> similar_id")
    pairs = skew_join(
        pairs, vectors.toDF("product_id", "_a", "_a_length"), ["product_id"]
    )
    pairs = skew_join(
        pairs, vectors.toDF("similar_id", "_b", "_b_length"), ["similar_id"]
    )
    return pairs.selectExpr(
        "* EXCEPT (_a, _a_length, _b, _b_length)",
        f"try_divide({numbers.dot('_a', '_b')}, _a_length * _b_length) AS cosine",
    )


def similarity_lists(edges: DataFrame) -> DataFrame:
    """Collect edges into one uncapped list per product, sorted by descending similarity, then id."""
    sorted_expr = "sort_array(collect_list(struct(-similarity AS negated, similar_id)))"
    recs_expr = f"transform({sorted_expr}, x -> struct(x.similar_id AS product_id, -x.negated AS score))"
    return edges.groupBy("product_id").agg(F.expr(f"{recs_expr} AS recs"))


def build_rounded_similarity_lists(
    product_factors: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    block_vectors: int = tiles.BLOCK_VECTORS,
) -> DataFrame:
    """Build rounded similarity lists without creating a row per edge.

    Equivalent to chaining ``similar_pairs``, ``round_similarities`` and ``similarity_lists``.
    In a freshly trained model most pairs may be similar, so each tile emits its partial lists as
    two primitive arrays, which take 12 bytes per entry in the single shuffle that merges them.
    """
    vectors = product_vectors(product_factors)
    tiling = tiles.build_cross_tiles(vectors, vectors, block_vectors=block_vectors)
    partial_lists = spread(
        matching.cosine_lists_above(tiling, min_similarity), "query_id"
    )
    entry_expr = f"struct(x.ids AS product_id, -x.negated / 1e{numbers.RANKING_DECIMALS} AS score)"
    return (
        partial_lists.groupBy("query_id")
        .agg(F.expr("collect_list(struct(target_ids, units)) AS pieces"))
        .selectExpr(
            "query_id AS product_id",
            "flatten(pieces.target_ids) AS ids",
            "transform(flatten(pieces.units), x -> -x) AS negated",
        )
        .selectExpr(
            "product_id",
            f"transform(sort_array(arrays_zip(negated, ids)), x -> {entry_expr}) AS recs",
        )
    )


def similarity_edges(lists: DataFrame, *extra_keys: str) -> DataFrame:
    """Explode stored similarity lists into edges.

    Entries must have an id and a finite score. For duplicate neighbours, the last one is kept.
    """
    return (
        lists.selectExpr(
            "product_id", *extra_keys, "posexplode(recs) AS (position, entry)"
        )
        .filter(_IS_VALID_ENTRY)
        .groupBy("product_id", *extra_keys, F.expr("entry.product_id AS similar_id"))
        .agg(F.expr("max_by(entry.score, position) AS similarity"))
    )


def audit_lists(lists: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Count each stored list's violations of the invariants that freshly computed lists satisfy."""
    edges = materialize(similarity_edges(lists))
    reverse_edges = edges.toDF("similar_id", "product_id", "back")
    violation_rules = {
        "self_edges": "similar_id = product_id",
        "weak_edges": f"similarity <= {numbers.double_literal(min_similarity)}",
        "one_way_edges": "back IS NULL",
        "unequal_edges": f"abs(similarity - back) > {_TOLERANCE}",
    }
    edge_counts = (
        edges.join(reverse_edges, ["product_id", "similar_id"], "left")
        .groupBy("product_id")
        .agg(
            F.expr("count(*) AS edge_count"),
            *(
                F.expr(f"count_if({rule}) AS {name}")
                for name, rule in violation_rules.items()
            ),
        )
    )
    entry_counts = lists.selectExpr(
        "product_id",
        "CAST(size(recs) AS bigint) AS entry_count",
        f"size(filter(recs, entry -> {_IS_VALID_ENTRY})) AS complete",
    )
    return entry_counts.join(edge_counts, "product_id", "left").selectExpr(
        "product_id",
        "entry_count",
        "entry_count - complete AS incomplete",
        "complete - coalesce(edge_count, 0) AS repeated",
        *(f"coalesce({name}, 0) AS {name}" for name in violation_rules),
    )


def diff_edges(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the edges that must be added, removed or rescored to turn ``old`` into ``new``."""
    before = old.withColumnRenamed("similarity", "old_similarity")
    after = new.withColumnRenamed("similarity", "new_similarity")
    change_type = f"""
        CASE WHEN old_similarity IS NULL THEN 'added'
             WHEN new_similarity IS NULL THEN 'removed'
             WHEN abs(new_similarity - old_similarity) > {_TOLERANCE} THEN 'rescored'
        END AS change_type"""
    return (
        before.join(after, ["product_id", "similar_id"], "full")
        .selectExpr(
            "product_id", "similar_id", change_type, "old_similarity", "new_similarity"
        )
        .filter("change_type IS NOT NULL")
    )
