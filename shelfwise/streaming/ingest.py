"""Streaming jobs that ingest the rating topic into append-only tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfwise import schemas
from shelfwise.operators import parsing
from shelfwise.runtime import cached
from shelfwise.sources.layered import LayeredTable
from shelfwise.sources.versions import VersionedFolder
from shelfwise.streaming.job import (
    StreamJob,
    parse_and_count_messages,
    for_each_batch,
    for_each_update,
    parse_valid_ratings,
)

_CONSUMED_MESSAGES = schemas.Table(
    "consumed", message_id="bigint", run_number="int", payload="string"
)


class RatingIngestStream(StreamJob):
    """Appends each message exactly once: to ``ratings`` if well-formed, else to ``quarantine``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        self.ratings = LayeredTable(spark, f"{location}/ratings", schemas.RATING_EVENTS)
        self.quarantine = LayeredTable(
            spark, f"{location}/quarantine", schemas.QUARANTINE
        )

    def _writer(self, records: DataFrame) -> DataStreamWriter:
        return for_each_batch(parse_and_count_messages(records), self._append)

    def _append(self, parsed: DataFrame, batch: str) -> None:
        with cached(parsed):
            self.ratings.upsert(
                parsing.select_valid_records(parsed, schemas.RATING_EVENTS), batch
            )
            self.quarantine.upsert(
                parsing.select_malformed_records(parsed, schemas.RATING_MESSAGES), batch
            )


class DeduplicationStream(StreamJob):
    """Deduplicates ratings, appending only the first occurrence however late duplicates arrive.

    ``dropDuplicates`` would shuffle all copies of a heavily duplicated rating to one task. An
    aggregation combines them map-side instead. It tracks the first and last batch containing each
    rating, which are equal only in the batch where the rating first appears.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        self._ratings = LayeredTable(spark, f"{location}/ratings", schemas.RATINGS)

    def read(self) -> DataFrame:
        return self._ratings.read()

    def _writer(self, records: DataFrame) -> DataStreamWriter:
        # In streaming, current_timestamp() is the checkpointed batch start, so it is replay-safe.
        unique_ratings = (
            parse_valid_ratings(records)
            .selectExpr("*", "current_timestamp() AS batch_start")
            .groupBy(*schemas.RATINGS.columns)
            .agg(F.expr("min(batch_start) = max(batch_start) AS is_first"))
        )
        return for_each_update(unique_ratings.filter("is_first"), self._ratings.upsert)


class MessageArchiveStream(StreamJob):
    """Appends every consumed message unchanged, with the number of the run that consumed it."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        self._messages = LayeredTable(spark, f"{location}/messages", _CONSUMED_MESSAGES)

    def read(self) -> DataFrame:
        return self._messages.read()

    def _writer(self, records: DataFrame) -> DataStreamWriter:
        with VersionedFolder(self.spark, f"{self.location}/runs").publish() as run:
            archive_df = records.selectExpr("*", f"{run.number} AS run_number")
        return for_each_batch(archive_df, self._messages.upsert)
