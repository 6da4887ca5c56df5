"""A table partitioned by one column, with support for overwriting individual partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.schemas import Table
from shelfwise.sources.versions import VersionedFolder


class PartitionedTable:
    """A table partitioned by the integer ``column``. Filters on it use partition pruning.

    Each partition overwrite is a separate version that supersedes that partition of the base
    table. Unlike an in-place overwrite, an interrupted write loses no data.
    """

    def __init__(
        self, spark: SparkSession, location: str, table: Table, column: str
    ) -> None:
        self._versions = VersionedFolder(spark, location)
        self._table = table
        self._column = column
        self._layout = {
            "table": table.name,
            "columns": table.columns,
            "partition_column": column,
        }

    def read(self) -> DataFrame:
        metadata = self._versions.current().note
        df = self._versions.read(self._table, [metadata["whole"]])
        replaced = metadata["replaced"]
        if not replaced:
            return df
        unchanged_df = df.filter(
            f"({self._column} IN ({', '.join(replaced)})) IS NOT TRUE"
        )
        return unchanged_df.unionByName(
            self._versions.read(self._table, list(replaced.values()))
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table.

        Rebalancing writes one file per small partition and splits large partitions across tasks.
        """
        with self._versions.publish(replaced={}, **self._layout) as version:
            version.write(
                self._table, df.hint("rebalance", self._column), [self._column]
            )
            version.note["whole"] = version.number

    def replace_partition(self, df: DataFrame, value: int) -> None:
        """Overwrite one partition with the matching rows of ``df``, even if there are none."""
        with self._versions.publish(**self._versions.current().note) as version:
            version.write(
                self._table, df.filter(f"{self._column} = {value}").hint("rebalance")
            )
            version.note["replaced"][str(value)] = version.number
