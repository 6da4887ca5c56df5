"""Read a table by location, regardless of its storage layout."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from shelfwise.schemas import Table
from shelfwise.sources.keyed import all_rows
from shelfwise.sources.layered import KeyFilter, LayeredTable
from shelfwise.sources.partitioned import PartitionedTable
from shelfwise.sources.tables import read_table
from shelfwise.sources.versions import VersionedFolder

MutableTable = LayeredTable | Callable[[], DataFrame]


def open_table(spark: SparkSession, location: str, table: Table) -> DataFrame:
    """Read the latest published version of ``table``, falling back to plain Parquet files."""
    version = VersionedFolder(spark, location).latest()
    if version is None:
        return read_table(spark, location, table)
    if "columns" not in version.note:
        return version.read(table)
    return table.conform(
        _open_table_from_metadata(spark, location, version.note).read()
    )


def follow_table(spark: SparkSession, location: str, table: Table) -> MutableTable:
    """Like ``open_table``, but return a handle that a stream can re-read in each micro-batch."""
    version = VersionedFolder(spark, location).latest()
    if version and "layers" in version.note:
        return _open_table_from_metadata(spark, location, version.note)
    return partial(open_table, spark, location, table)


def read_current(table: MutableTable, key_filter: KeyFilter = all_rows) -> DataFrame:
    """Return the table's current rows, optionally restricted by ``key_filter``."""
    return (
        table.read(key_filter)
        if isinstance(table, LayeredTable)
        else key_filter(table())
    )


def _open_table_from_metadata(
    spark: SparkSession, location: str, metadata: dict[str, Any]
) -> LayeredTable | PartitionedTable:
    table = Table(metadata["table"], **metadata["columns"])
    if "layers" in metadata:
        return LayeredTable(
            spark, location, table, metadata["keys"], metadata["newest_first"]
        )
    return PartitionedTable(spark, location, table, metadata["partition_column"])
