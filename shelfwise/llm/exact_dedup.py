"""Exact deduplication that resolves heavy hitters before the shuffle to avoid skew.

A per-partition Misra-Gries summary finds candidate frequent digests, which are then counted
exactly. The ID to keep for each confirmed heavy hitter is broadcast, so its duplicates are resolved
map-side. The remaining rows are shuffled by digest, with no group larger than ``rows / counters``,
a small fraction of an average partition.

Texts are compared by SHA-256 digest, with null treated as empty. The row with the largest
``doc_id`` is kept, null IDs sort last, and exactly one row is kept in a tie.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfwise.runtime import materialize

COUNTERS = 4096
_COUNTERS_PER_PARTITION = 4


def find_copies(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and a binary ``digest`` per row.

    ``counters`` limits the size of each summary and of the broadcast. It defaults to the larger of
    4,096 and four per shuffle partition. Other columns are ignored; empty input gives empty output.
    """
    # A materialized row ID breaks doc_id ties, so only one row per heavy hitter is shuffled.
    unique_id = F.struct("doc_id", F.monotonically_increasing_id().alias("place"))
    digests_df = materialize(docs.select(unique_id.alias("doc_id"), _digest()))
    duplicates_df, unresolved_df = _split(
        digests_df, find_heavy_hitters(digests_df, counters)
    )
    resolved_df = duplicates_df.selectExpr(
        "doc_id",
        "heavy_id AS keep_id",
        "heavy_size AS group_size",
        "false AS kept",
        "digest",
    )
    group_window = _dedup_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    shuffled_df = unresolved_df.select(
        "doc_id",
        F.max("doc_id").over(group_window).alias("keep_id"),
        F.coalesce("heavy_size", F.count("*").over(group_window)).alias("group_size"),
        (F.row_number().over(_dedup_window()) == 1).alias("kept"),
        "digest",
    )
    original_ids = {name: F.col(name)["doc_id"] for name in ("doc_id", "keep_id")}
    return shuffled_df.unionByName(resolved_df).withColumns(original_ids)


def drop_copies(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Return the rows that ``find_copies`` marks as kept, with all columns unchanged."""
    packed_df = docs.select("doc_id", _digest(), F.struct("*").alias("row"))
    _, unresolved_df = _split(
        packed_df, find_heavy_hitters(materialize(packed_df.drop("row")), counters)
    )
    ranked_df = unresolved_df.select(
        "row", F.row_number().over(_dedup_window()).alias("rank")
    )
    return ranked_df.filter("rank = 1").select("row.*")


def find_heavy_hitters(digests_df: DataFrame, counters: int | None = None) -> DataFrame:
    """Return ``(digest, heavy_id, heavy_size)`` for groups larger than ``rows / (counters + 1)``.

    Summaries are merged by summing counts and keeping the largest, which still guarantees that
    every such group is found (Agarwal et al., "Mergeable Summaries", 2012).
    """
    num_partitions = int(
        digests_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    counters = counters or max(COUNTERS, _COUNTERS_PER_PARTITION * num_partitions)
    summaries_df = digests_df.select("digest").mapInArrow(
        lambda batches: misra_gries(batches, counters), "digest binary, count long"
    )
    candidates_df = (
        summaries_df.groupBy("digest")
        .agg(F.sum("count").alias("count"))
        .orderBy(F.desc("count"), "digest")
        .limit(counters)
    )
    exact_counts_df = (
        digests_df.join(F.broadcast(candidates_df), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.max("doc_id").alias("heavy_id"), F.count("*").alias("heavy_size"))
    )
    size_threshold = max(1, digests_df.count() // (counters + 1))
    return materialize(exact_counts_df.filter(F.col("heavy_size") > size_threshold))


def misra_gries(
    batches: Iterable[pa.RecordBatch], counters: int
) -> Iterator[pa.RecordBatch]:
    """Yield up to ``counters`` digests, each undercounted by at most ``rows / (counters + 1)``."""
    summary = []
    for batch in batches:
        counted_batch = batch.append_column(
            "count", pa.array(np.ones(len(batch), np.int64))
        )
        grouped = pa.Table.from_batches([*summary, counted_batch]).group_by(
            "digest", use_threads=False
        )
        totals = grouped.aggregate([("count", "sum")])
        counts = totals["count_sum"].to_numpy()
        if len(counts) > counters:
            counts = counts - np.partition(counts, -counters - 1)[-counters - 1]
        reduced = pa.table([totals["digest"], counts], schema=counted_batch.schema)
        summary = reduced.filter(counts > 0).to_batches()
    yield from summary


def _split(df: DataFrame, heavy_hitters_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into known heavy-hitter duplicates and rows that still need deduplication."""
    joined_df = df.join(F.broadcast(heavy_hitters_df), "digest", "left")
    is_duplicate = F.expr("heavy_size IS NOT NULL AND NOT doc_id <=> heavy_id")
    return joined_df.filter(is_duplicate), joined_df.filter(~is_duplicate)


def _digest() -> Column:
    return F.expr("unhex(sha2(coalesce(CAST(text AS string), ''), 256)) AS digest")


def _dedup_window() -> WindowSpec:
    return Window.partitionBy("digest").orderBy(F.desc_nulls_last("doc_id"))
