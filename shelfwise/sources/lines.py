"""Read text files as DataFrames of numbered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.runtime import Scratch

SPLIT_COLUMNS = (
    "_metadata.file_path AS file",
    "_metadata.file_block_start AS split_start",
)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 file, folder or glob as ``(line_id, line)``, numbered from 1 in file-name order.

    Line numbers are used to locate quarantined lines and to identify each product's last listing.
    """
    raw_df = spark.read.text(path).selectExpr(*SPLIT_COLUMNS, "value AS line")
    return number_lines(raw_df, ["file", "split_start"], Scratch()).select(
        "line_id", "line"
    )


def number_lines(
    raw_df: DataFrame, split_order: list[str], scratch: Scratch
) -> DataFrame:
    """Add ``line_id`` to the direct output of a file scan, ordering splits by ``split_order``.

    Input splits depend on the available executors, so the lines are first materialized with their
    split metadata. Only a summary of one row per split is sorted; the lines are not.
    """
    lines = scratch.store(
        raw_df.selectExpr("*", "monotonically_increasing_id() AS scan_id")
    )
    cumulative_count = f"sum(line_count) OVER (ORDER BY {', '.join(split_order)})"
    offsets = (
        lines.groupBy(*split_order)
        .agg(F.expr("max(scan_id) AS last_scan_id"), F.expr("count(*) AS line_count"))
        .selectExpr(*split_order, f"{cumulative_count} - last_scan_id AS shift")
    )
    return lines.join(scratch.store(offsets), split_order, "left").selectExpr(
        *raw_df.columns, "scan_id + shift AS line_id"
    )
