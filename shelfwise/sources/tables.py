"""Parquet reads with explicit schemas, I/O for other Spark data sources, and data clustering."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.schemas import Table
from shelfwise.sources.files import Location


def read_table(spark: SparkSession, path: str | list[str], table: Table) -> DataFrame:
    """Scan Parquet files with the table's declared schema."""
    return spark.read.schema(table.ddl).load(path, "parquet")


@dataclass(frozen=True)
class ExternalTable:
    """A table in an external system, located by a file ``path`` or by connector ``options``.

    ``field_names`` maps internal field names, including nested ones, to their external names.
    """

    table: Table
    data_source: str
    path: str | None = None
    options: dict[str, str] = field(default_factory=dict)
    field_names: dict[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        external = self.table.renamed(self.field_names)
        df = spark.read.options(**self.options).load(
            self.path, self.data_source, external.ddl
        )
        return self.table.conform(external.conform(df).toDF(*self.table.columns))

    def write(self, df: DataFrame) -> None:
        """Overwrite a database table, or write files to a folder that must not exist yet."""
        mode = "overwrite" if self._folder is None else "errorifexists"
        self._save(df, mode, self._folder)

    def send(self, df: DataFrame, delivery_id: str) -> None:
        """Append rows. Files are written idempotently to the subfolder ``delivery_id``.

        Database writes are plain appends, so retries are safe only if the sink upserts by key.
        """
        if self._folder is None:
            self._save(df, "append", None)
        else:
            folder = Location(df.sparkSession, self._folder)
            folder.add_once(delivery_id, partial(self._save, df, "errorifexists"))

    @property
    def _folder(self) -> str | None:
        return self.path or {
            key.lower(): value for key, value in self.options.items()
        }.get("path")

    def _save(self, df: DataFrame, mode: str, path: str | None) -> None:
        external = self.table.renamed(self.field_names)
        renamed_df = external.conform(self.table.conform(df).toDF(*external.columns))
        options = {
            key: value for key, value in self.options.items() if key.lower() != "path"
        }
        renamed_df.write.options(**options).save(path, self.data_source, mode)


def cluster_by(df: DataFrame, *sort_columns: str) -> DataFrame:
    """Sort rows across partitions, so that a filter on the first column skips most files.

    Additional columns let a hot key span several partitions. Ties are broken by source partition
    ID, which is stable across task retries.
    """
    return (
        df.withColumn("_origin", F.spark_partition_id())
        .orderBy(*sort_columns, "_origin")
        .drop("_origin")
    )
