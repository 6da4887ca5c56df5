"""Topics: streaming sources and sinks for log lines and rating messages.

A topic's schema starts with the record ID and ``arrived_at``, and ends with the text column.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import ClassVar, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from shelfwise.runtime import Scratch
from shelfwise.schemas import Table
from shelfwise.sources.files import Location
from shelfwise.sources.lines import SPLIT_COLUMNS, number_lines

# By default, Spark silently skips files more than a week older than the newest one.
_UNLIMITED_FILE_AGE = "365000d"
_ROTATED_LOG_PATTERN = r"\.\d{1,3}(\.(log|txt))?(\.(gz|bz2|zst))?$"
_LINE_BITS = 36


class Topic(Protocol):
    def subscribe(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        """Return a stream of records for a query that stores its offsets in ``checkpoint``."""

    def publish(self, records: DataFrame) -> DataStreamWriter:
        """Return a writer that appends a stream of records to the topic."""


@dataclass(frozen=True)
class FileTopic:
    """A topic backed by a folder of Parquet files. Each record is published exactly once.

    Each file is consumed once, regardless of its age. Files are tracked only by path, so they must
    appear atomically and never be renamed, modified or replaced.
    With ``from_latest``, a subscriber without a checkpoint skips existing files.
    """

    file_format: ClassVar[str] = "parquet"

    path: str
    table: Table
    from_latest: bool = False
    max_files_per_batch: int = 1000

    def subscribe(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        marker_file = Location(spark, checkpoint) / "subscribed"
        if not marker_file.exists():
            if self.from_latest:
                self._skip_backlog(spark, checkpoint)
            marker_file.write_text(self.path)
        return self._stream(spark, maxFilesPerTrigger=self.max_files_per_batch)

    def publish(self, records: DataFrame) -> DataStreamWriter:
        return (
            self._stored(records)
            .writeStream.format(self.file_format)
            .option("path", self.path)
        )

    def send(self, records: DataFrame) -> None:
        """Append a batch of records to replay or resend. No stream may publish to this topic."""
        self._stored(records).write.save(self.path, self.file_format, "append")

    def _skip_backlog(self, spark: SparkSession, checkpoint: str) -> None:
        """Mark existing files as consumed without reading them."""
        writer = self._stream(spark).writeStream.foreachBatch(
            lambda records, batch_id: None
        )
        writer.trigger(availableNow=True).start(
            checkpointLocation=checkpoint
        ).awaitTermination()

    def _stream(self, spark: SparkSession, **options: int) -> DataFrame:
        path = self.path
        if Location(spark, path).is_file():
            # The file source rejects a single file path but accepts a glob matching only that file.
            folder, separator, name = path.rpartition("/")
            path = f"{folder}{separator}{{{name}}}"
        return self._load(
            spark.readStream.options(maxFileAge=_UNLIMITED_FILE_AGE, **options), path
        )

    def _load(self, reader: DataStreamReader, path: str) -> DataFrame:
        return reader.schema(self.table.ddl).parquet(path)

    def _stored(self, records: DataFrame) -> DataFrame:
        return self.table.conform(records)


class TextTopic(FileTopic):
    """A topic backed by a folder of complete, line-delimited UTF-8 files, such as dated logs.

    Lines have no IDs, so each subscriber's ``intake`` first numbers them and stages them in a spool
    folder under its checkpoint. IDs are ordered by batch, then by file modification time, file name
    and position. A record's arrival time is its file's modification time. Names such as
    ``app.log.1`` fail the query, because numbered log rotation reuses them for different contents.
    """

    file_format = "text"

    def subscribe(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        """Return a stream of the numbered records staged by ``intake``."""
        super().subscribe(spark, f"{checkpoint}/intake")
        return FileTopic(f"{checkpoint}/spool/batch-*", self.table).subscribe(
            spark, checkpoint
        )

    def intake(
        self,
        spark: SparkSession,
        checkpoint: str,
        then: Callable[[], object] = lambda: None,
    ) -> DataStreamWriter:
        """Return a writer that stages each batch of new files exactly once and calls ``then``."""

        def stage(lines: DataFrame, batch_id: int) -> None:
            folder = Location(spark, checkpoint) / "spool"
            folder.add_once(
                f"batch-{batch_id}", partial(self._write_numbered, lines, batch_id)
            )
            then()

        writer = (
            super()
            .subscribe(spark, f"{checkpoint}/intake")
            .writeStream.foreachBatch(stage)
        )
        return writer.option("checkpointLocation", f"{checkpoint}/intake")

    def _load(self, reader: DataStreamReader, path: str) -> DataFrame:
        error_msg = "concat(_metadata.file_path, ' is rotated by number; use names with a date')"
        is_rotated = f"_metadata.file_name RLIKE r'{_ROTATED_LOG_PATTERN}'"
        return reader.text(path).selectExpr(
            *SPLIT_COLUMNS,
            "_metadata.file_modification_time AS arrived_at",
            f"if({is_rotated}, raise_error({error_msg}), make_valid_utf8(value)) AS value",
        )

    def _write_numbered(self, lines: DataFrame, batch_id: int, path: str) -> None:
        id_column, *_, text_column = self.table.columns
        with Scratch() as scratch:
            numbered_df = number_lines(
                lines, ["arrived_at", "file", "split_start"], scratch
            )
            records = numbered_df.selectExpr(
                f"{batch_id << _LINE_BITS}L + line_id AS {id_column}",
                "arrived_at",
                "NULL AS message_key",
                f"value AS {text_column}",
            )
            self.table.conform(records).write.parquet(path)

    def _stored(self, records: DataFrame) -> DataFrame:
        *_, text_column = self.table.columns
        return records.selectExpr(rf"regexp_replace({text_column}, r'[\r\n]', ' ')")


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic of UTF-8 text with at-least-once writes. Requires the Spark Kafka connector."""

    brokers: str
    name: str
    table: Table
    from_latest: bool = False
    max_records_per_batch: int = 10_000_000

    def subscribe(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        reader = spark.readStream.format("kafka").option(
            "kafka.bootstrap.servers", self.brokers
        )
        return self.decode(
            reader.load(
                subscribe=self.name,
                startingOffsets="latest" if self.from_latest else "earliest",
                maxOffsetsPerTrigger=self.max_records_per_batch,
            )
        )

    def publish(self, records: DataFrame) -> DataStreamWriter:
        writer = self.encode(records).writeStream.format("kafka")
        return writer.option("kafka.bootstrap.servers", self.brokers).option(
            "topic", self.name
        )

    def decode(self, kafka_df: DataFrame) -> DataFrame:
        """Convert Kafka rows to records. IDs are unique and increase within each partition."""
        id_column, *_, text_column = self.table.columns
        records = kafka_df.selectExpr(
            f"shiftleft(offset, 16) + partition AS {id_column}",
            "timestamp AS arrived_at",
            "make_valid_utf8(CAST(key AS string)) AS message_key",
            f"make_valid_utf8(CAST(value AS string)) AS {text_column}",
        )
        return self.table.conform(records)

    def encode(self, messages: DataFrame) -> DataFrame:
        return messages.selectExpr("message_key AS key", "payload AS value")


def open_topic(address: str, table: Table, from_latest: bool = False) -> Topic:
    """Open the topic at ``kafka://<brokers>/<name>``, ``text:<folder>`` or a Parquet folder."""
    if address.startswith("text:"):
        return TextTopic(address.removeprefix("text:"), table, from_latest)
    if address.startswith("kafka://"):
        brokers, _, name = address.removeprefix("kafka://").partition("/")
        return KafkaTopic(brokers, name, table, from_latest)
    return FileTopic(address, table, from_latest)
