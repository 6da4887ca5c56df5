"""A snapshot of product similarities, stored in the two layouts used by scoring joins."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.similarity import similarity_edges
from shelfwise.runtime import (
    distribute_blocks,
    eager_shuffle_cleanup,
    run_concurrently,
    create_scratch_folder,
)
from shelfwise.sources import keyed

_FIRST_TIER_SIZE = 64
_ENTRIES_PER_BUCKET = 128
_MIN_ENTRIES_PER_TASK = 35_000
# Each pass scans all lists, so keep the number of passes low.
_ENTRIES_PER_PASS, _MAX_PASSES = 50_000_000, 8


@dataclass(frozen=True)
class Neighbours:
    """Similarity lookup tables that split long lists into chunks, so no join needs a whole list.

    ``ranked`` has one ``(product_id, tier, candidate_id, similarity)`` row per edge. Tiers are
    ordered by descending similarity and double in size.

    ``by_id`` has ``(product_id, bucket, similarities)`` rows with a map from id to similarity. The
    bucket count scales with the typical list length; short lists need only one bucket.

    Both are stored for lookup by product and are read through ``sources.keyed``.
    """

    ranked: DataFrame
    by_id: DataFrame
    bucket_count: int

    @classmethod
    def from_lists(cls, similarity_lists: DataFrame) -> Neighbours:
        """Build both layouts, repartitioning by folder before exploding to avoid later shuffles.

        Large inputs are written in several passes, each freeing its shuffle files for the next.
        """
        # Use a length-weighted mean: a product is a candidate about once per entry in its own list.
        entry_count, typical_length = similarity_lists.selectExpr(
            "coalesce(sum(size(recs)), 0)",
            "try_divide(sum(pow(size(recs), 2)), sum(size(recs)))",
        ).first()
        bucket_count = math.ceil((typical_length or 1) / _ENTRIES_PER_BUCKET)
        num_tasks = 1 + entry_count // _MIN_ENTRIES_PER_TASK
        num_folders = keyed.bucket_count(entry_count)
        num_passes = min(1 + entry_count // _ENTRIES_PER_PASS, _MAX_PASSES)
        folder_expr = keyed.bucket_expr("product_id", num_folders)
        pass_expr = f"{folder_expr} % {num_passes}"
        batches = (
            similarity_lists.filter(f"{pass_expr} = {index}")
            for index in range(num_passes)
        )
        partitioning = (
            (folder_expr, num_folders)
            if num_folders > 1
            else ("hash(product_id)", num_tasks)
        )
        parts = [
            similarity_edges(distribute_blocks(batch, *partitioning), "task")
            for batch in batches
        ]
        layouts = [_build_ranked_tiers(part) for part in parts], [
            _bucket_by_id(part, bucket_count) for part in parts
        ]
        spark = similarity_lists.sparkSession
        with eager_shuffle_cleanup(spark):
            write_jobs = (partial(_stored, layout, num_folders) for layout in layouts)
            ranked, by_id = run_concurrently(spark, *write_jobs)
        return cls(ranked, by_id, bucket_count)


def tier(rank_expr: str) -> str:
    """Return the SQL expression that maps a 1-based rank to its tier."""
    return f"(length(bin(({rank_expr} - 1) DIV {_FIRST_TIER_SIZE} + 1)) - 1)"


def bucket(product_id: str, bucket_count: int) -> str:
    """Return the SQL expression for a product's hash bucket, which is the same in every list."""
    return f"pmod(hash({product_id}), {bucket_count})"


def _stored(parts: list[DataFrame], folders: int) -> DataFrame:
    spark = parts[0].sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    for part in parts:
        keyed.write_keyed(part, path, "product_id", folders, "append", rebalance=False)
    return keyed.read_keyed(spark, [path], parts[0].schema, folders)


def _build_ranked_tiers(edges: DataFrame) -> DataFrame:
    rank_expr = "row_number() OVER (PARTITION BY product_id, task ORDER BY similarity DESC, similar_id)"
    return edges.selectExpr(
        "product_id",
        f"{tier(rank_expr)} AS tier",
        "similar_id AS candidate_id",
        "similarity",
    )


def _bucket_by_id(edges: DataFrame, bucket_count: int) -> DataFrame:
    bucket_col = F.expr(f"{bucket('similar_id', bucket_count)} AS bucket")
    similarity_map = F.expr(
        "map_from_entries(collect_list(struct(similar_id, similarity))) AS similarities"
    )
    return (
        edges.groupBy("product_id", "task", bucket_col).agg(similarity_map).drop("task")
    )
