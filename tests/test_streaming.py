"""Stream output must not depend on arrival order, batch boundaries, restarts or replayed batches."""

import os
import time
from dataclasses import replace
from datetime import datetime, timezone
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from shelfwise.operators.ranking import flatten
from shelfwise.queries import streams
from shelfwise.queries.shop import ShopDataset
from shelfwise.schemas import APP_LOGS, RATING_MESSAGES
from shelfwise.sources.tables import ExternalTable, read_table
from shelfwise.sources.topics import FileTopic, KafkaTopic, open_topic
from shelfwise.streaming import histories, ingest, statistics
from shelfwise.streaming.job import Pace
from shelfwise.streaming.live import ExportingLiveRecsStream
from tests.support import Stopped, assert_matches_sql, make_df, rows_of, stop

NOON = datetime(2024, 2, 1, 12, tzinfo=timezone.utc)


def make_rating_ingest_job(spark, shop, location):
    job = ingest.RatingIngestStream(spark, location)
    return job, job.ratings.read


def make_deduplication_job(spark, shop, location):
    job = ingest.DeduplicationStream(spark, location)
    return job, job.read


def make_live_statistics_job(spark, shop, location):
    job = statistics.StatisticsStream(spark, location)
    return job, job.read


def make_trending_job(spark, shop, location):
    job = statistics.TrendingStream(spark, location)
    return job, job.read


def make_model_error_job(spark, shop, location):
    job = statistics.ModelErrorStream(spark, location, shop.model())
    return job, job.read


def make_recent_ratings_job(spark, shop, location):
    job = histories.RecentRatingsStream(spark, location)
    job.start_from(shop.recent_lists())
    return job, job.read


def make_stateful_recs_job(spark, shop, location):
    job = histories.StatefulRecsStream(
        spark, location, shop.similarity_lists(), shop.ratings
    )
    return job, lambda: flatten(job.read())


def delete_last_commit(location, checkpoint_dir="checkpoint"):
    """Delete the latest checkpoint commit to simulate a crash between writing and committing a batch."""
    commits_dir = Path(location, checkpoint_dir, "commits")
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    for path in (last_commit, commits_dir / f".{last_commit.name}.crc"):
        path.unlink(missing_ok=True)


def make_messages_df(spark, *messages):
    return make_df(
        spark,
        RATING_MESSAGES,
        [(message_id, NOON, None, payload) for message_id, payload in messages],
    )


def test_failure_between_history_update_and_scoring_does_not_duplicate_messages(
    spark, odd_shop, location, monkeypatch
):
    shop = ShopDataset(spark, odd_shop)
    job, read_output = make_stateful_recs_job(spark, shop, location)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        patch.setattr(histories, "scored_batch", stop)
        job.catch_up(shop.topic(RATING_MESSAGES))
    job.catch_up(shop.topic(RATING_MESSAGES))
    assert_matches_sql(read_output(), streams.LATEST_REPLAYED_LISTS_SQL, odd_shop)


def test_export_is_exactly_once_despite_failures_before_and_after_send(
    spark, odd_shop, monkeypatch
):
    original_send = ExternalTable.send
    original_catch_up = ExportingLiveRecsStream.catch_up
    failing_sends = [stop, lambda *args: stop(original_send(*args))]

    def catch_up_with_failure(job, topic):
        if failing_sends:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(ExternalTable, "send", failing_sends.pop())
                original_catch_up(job, topic)
        original_catch_up(job, topic)

    monkeypatch.setattr(ExportingLiveRecsStream, "catch_up", catch_up_with_failure)
    exported_df = streams.export_live_recs_stream(spark, odd_shop)
    assert_matches_sql(exported_df, streams.EXPORTED_LISTS_SQL, odd_shop)


def test_malformed_messages_are_counted_and_quarantined(spark, tmp_path, location):
    topic = FileTopic(f"{tmp_path}/topic", RATING_MESSAGES)
    # The malformed payloads are synthetic test data.
    topic.send(make_messages_df(spark, (1, "1|2|3|4"), (2, None), (3, "1|two|3|4")))
    job = ingest.RatingIngestStream(spark, location)
    assert job.catch_up(topic) == {"received": 3, "malformed": 2}
    assert rows_of(job.quarantine.read().drop("source")) == [
        (2, "null_text", None),
        (3, "bad_product_id", "1|two|3|4"),
    ]


def test_checkpointed_offset_overrides_from_latest(spark, tmp_path, location):
    topic = FileTopic(f"{tmp_path}/topic", RATING_MESSAGES)
    job = ingest.MessageArchiveStream(spark, location)
    topic.send(make_messages_df(spark, (1, "a")))
    job.catch_up(topic)
    topic.send(make_messages_df(spark, (2, "b")))
    job.catch_up(replace(topic, from_latest=True))
    assert rows_of(job.read()) == [(1, 1, "a"), (2, 2, "b")]


def test_deduplicates_by_numeric_value_across_restarts(spark, tmp_path, location):
    topic = FileTopic(f"{tmp_path}/topic", RATING_MESSAGES)
    for payloads in (["1|2|0|4", "01|2|-0.0|4"], [" 1|2|0.0|4|x", "1|2|0|3"]):
        topic.send(make_messages_df(spark, *enumerate(payloads)))
        job = ingest.DeduplicationStream(spark, location)
        job.catch_up(topic)
    assert rows_of(job.read()) == [(1, 2, 0.0, 3), (1, 2, 0.0, 4)]


def test_month_old_file_arriving_after_restart_is_consumed_once(
    spark, tmp_path, location
):
    topic = FileTopic(f"{tmp_path}/topic", RATING_MESSAGES)
    topic.send(make_messages_df(spark, (1, "new")))
    ingest.MessageArchiveStream(spark, location).catch_up(topic)
    existing_files = set(Path(topic.path).iterdir())
    month_ago = time.time() - 30 * 86_400
    topic.send(make_messages_df(spark, (2, "old")))
    for path in set(Path(topic.path).iterdir()) - existing_files:
        os.utime(path, (month_ago, month_ago))
    for _ in range(2):
        job = ingest.MessageArchiveStream(spark, location)
        job.catch_up(topic)
    assert rows_of(job.read()) == [(1, 1, "new"), (2, 2, "old")]


def test_text_source_breaks_timestamp_ties_by_arrival_order_after_replay(
    spark, tmp_path, location
):
    def publish_file(filename, product_ids):
        (tmp_path / filename).write_text(
            "".join(f"5|{product}|4|100\n" for product in product_ids)
        )
        (tmp_path / filename).rename(tmp_path / "topic" / filename)

    (tmp_path / "topic").mkdir()
    topic = open_topic(f"text:{tmp_path}/topic", RATING_MESSAGES, from_latest=True)
    job = histories.RecentRatingsStream(spark, location)
    publish_file("backlog", [99])
    stream = job.start(topic, Pace("100 milliseconds"))
    try:
        publish_file("z", [3, 1, 1, 2])
        stream.processAllAvailable()
    finally:
        stream.stop()
    delete_last_commit(location, "checkpoint/intake")
    publish_file("a", [9, 8])
    job.catch_up(topic)
    assert [product for _, _, product, _ in rows_of(job.read())] == [8, 9, 2, 1, 1, 3]


def test_kafka_topic_decodes_and_encodes_records(spark):
    topic = open_topic("kafka://a:9092,b:9092/ratings", RATING_MESSAGES)
    assert topic == KafkaTopic("a:9092,b:9092", "ratings", RATING_MESSAGES)
    kafka_df = spark.createDataFrame(
        [
            (b"k", "é".encode(), 0, 1, NOON),
            (None, b"\xff", 1, 0, NOON),
            (None, None, 1, 1, NOON),
        ],
        "key binary, value binary, partition int, offset bigint, timestamp timestamp",
    )
    decoded_df = topic.decode(kafka_df)
    assert [row.message_id for row in decoded_df.collect()] == [65536, 1, 65537]
    assert topic.encode(decoded_df).collect() == [
        ("k", "é"),
        (None, "\ufffd"),
        (None, None),
    ]
