"""Shared streaming job utilities: triggers, checkpoints, batch labels and message counts."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelfwise import schemas
from shelfwise.operators import parsing
from shelfwise.runtime import cached
from shelfwise.sources.topics import TextTopic, Topic

logger = logging.getLogger(__name__)

MESSAGE_COUNTS = "message_counts"

_POLL_SECONDS = 10

BatchHandler = Callable[[DataFrame, str], None]


@dataclass(frozen=True)
class Pace:
    """Triggers a micro-batch every ``interval``, or processes the current backlog and stops."""

    interval: str = "2 seconds"
    until_caught_up: bool = False

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        if self.until_caught_up:
            return writer.trigger(availableNow=True).start()
        return writer.trigger(processingTime=self.interval).start()


CATCH_UP = Pace(until_caught_up=True)


class StreamJob(ABC):
    """A job that consumes a topic and stores its checkpoint and tables under ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location
        self._checkpoint = f"{location}/checkpoint"

    def subscribe(self, source: Topic) -> DataFrame:
        """Stream the topic from the checkpointed offset. The first call sets the start offset."""
        return source.subscribe(self.spark, self._checkpoint)

    def start(self, source: Topic, trigger: Pace = Pace()) -> StreamingQuery:
        """Start the query, resuming from the checkpoint if one exists."""
        writer = self._writer(self.subscribe(source)).option(
            "checkpointLocation", self._checkpoint
        )
        if not isinstance(source, TextTopic):
            return trigger.start(writer)
        CATCH_UP.start(source.intake(self.spark, self._checkpoint)).awaitTermination()
        if trigger.until_caught_up:
            return trigger.start(writer)

        def consume_spool() -> None:
            await_streams(CATCH_UP.start(writer))

        consume_spool()
        return trigger.start(
            source.intake(self.spark, self._checkpoint, then=consume_spool)
        )

    def catch_up(self, source: Topic) -> Counter[str]:
        """Process the topic's current backlog, then stop and return the message counts."""
        return await_streams(self.start(source, CATCH_UP))

    @abstractmethod
    def _writer(self, records: DataFrame) -> DataStreamWriter:
        """Build the writer that processes the stream of records."""


def await_streams(*streams: StreamingQuery) -> Counter[str]:
    """Wait for streams to terminate, logging each batch's message counts, and return the totals.

    If one stream fails, the others are stopped and its error is raised.
    """
    totals: Counter[str] = Counter()
    last_batch_ids = dict.fromkeys(streams, -1)
    try:
        while last_batch_ids:
            for stream in list(last_batch_ids):
                terminated = stream.awaitTermination(_POLL_SECONDS)
                for progress in stream.recentProgress:
                    counts = progress.observedMetrics.get(MESSAGE_COUNTS)
                    if counts and progress.batchId > last_batch_ids[stream]:
                        last_batch_ids[stream] = progress.batchId
                        totals.update(counts.asDict())
                        logger.info("batch %d: %s", progress.batchId, counts.asDict())
                if terminated:
                    del last_batch_ids[stream]
    finally:
        for stream in last_batch_ids:
            stream.stop()
    return totals


def parse_and_count_messages(messages: DataFrame) -> DataFrame:
    """Parse messages and report ``received`` and ``malformed`` counts in each batch's progress."""
    return parsing.parse_messages(messages).observe(
        MESSAGE_COUNTS,
        F.expr("count(*) AS received"),
        F.expr("count(reason) AS malformed"),
    )


def parse_valid_ratings(messages: DataFrame) -> DataFrame:
    """Parse ratings from a message stream, counting and dropping malformed messages."""
    return parsing.select_valid_records(
        parse_and_count_messages(messages), schemas.RATING_EVENTS
    )


def for_each_batch(stream: DataFrame, handler: BatchHandler) -> DataStreamWriter:
    """Call ``handler(batch_df, label)`` for each micro-batch. Labels are stable across replays."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, f"{query_id}-{batch_id}")

    return stream.writeStream.foreachBatch(process_batch)


def parse_batch_number(label: str) -> int:
    """Return the 1-based batch number for a batch label."""
    return int(label.rpartition("-")[2]) + 1


def for_each_update(aggregates: DataFrame, handler: BatchHandler) -> DataStreamWriter:
    """Apply ``for_each_batch`` to the updated rows of a streaming aggregation."""

    def commit_state_and_process(batch_df: DataFrame, label: str) -> None:
        # Force evaluation so that state is committed even if the handler skips a replayed batch.
        with cached(batch_df):
            batch_df.count()
            handler(batch_df, label)

    return for_each_batch(aggregates, commit_state_and_process).outputMode("update")
