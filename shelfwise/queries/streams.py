"""Queries that run each streaming job over a recorded topic until it has caught up."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from shelfwise import schemas
from shelfwise.operators import similarity
from shelfwise.operators.model import union_by_kind
from shelfwise.operators.ranking import flatten
from shelfwise.plans import offline, serving, workflows
from shelfwise.queries import sql_parts as sql
from shelfwise.queries.realtime import explode_recs
from shelfwise.queries.shop import ShopDataset
from shelfwise.runtime import create_scratch_folder
from shelfwise.schemas import APP_LOGS, RATING_MESSAGES
from shelfwise.sources.files import Location
from shelfwise.sources.tables import ExternalTable, read_table
from shelfwise.sources.topics import FileTopic
from shelfwise.streaming import histories, ingest, relay, statistics
from shelfwise.streaming.job import CATCH_UP, await_streams
from shelfwise.streaming.live import ExportingLiveRecsStream, LiveRecsStream
from shelfwise.streaming.lookups import LookupReportStream
from shelfwise.streaming.loop import LiveLoop

# Consumer start and restart times, compared against arrival times in the recorded topic.
FIRST_START = "2024-02-01 00:00:00+00:00"
RESTART = "2024-02-02 00:00:00+00:00"
BATCH_BOUNDARIES = ("2024-01-31 00:00:00+00:00", FIRST_START, RESTART)


def log_relay_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay ratings from the application log and return the published messages."""
    scratch_dir = create_scratch_folder(spark)
    target = FileTopic(f"{scratch_dir}/messages", RATING_MESSAGES)
    relay.LogRelay(spark, scratch_dir, target).catch_up(
        ShopDataset(spark, data_dir).topic(APP_LOGS)
    )
    return read_table(spark, target.path, RATING_MESSAGES).drop("arrived_at")


RELAYED_MESSAGES_SQL = f"""
    SELECT log_id AS message_id, 'logProcessor' AS message_key, payload
    FROM ({sql.LOG_PAYLOADS}) WHERE payload <> ''"""


def log_relay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all relayed messages, keyed by the ID of their source log record."""
    return log_relay_stream(spark, data_dir).withColumnRenamed("message_id", "log_id")


RELAYED_LOGS_SQL = f"""
    SELECT message_id AS log_id, message_key, payload FROM ({RELAYED_MESSAGES_SQL})"""


def read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the rating topic from the earliest offset and return every message."""
    archive = ingest.MessageArchiveStream(spark, create_scratch_folder(spark))
    archive.catch_up(ShopDataset(spark, data_dir).topic(RATING_MESSAGES))
    return archive.read().drop("run_number")


MESSAGES_SQL = "SELECT message_id, payload FROM rating_messages"


def write_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages a downstream consumer reads from the relay's output topic."""
    scratch_dir = create_scratch_folder(spark)
    topic = FileTopic(f"{scratch_dir}/messages", RATING_MESSAGES)
    log_topic = ShopDataset(spark, data_dir).topic(APP_LOGS)
    relay.LogRelay(spark, f"{scratch_dir}/relay", topic).catch_up(log_topic)
    archive = ingest.MessageArchiveStream(spark, f"{scratch_dir}/archive")
    archive.catch_up(topic)
    return archive.read().drop("run_number")


RECEIVED_MESSAGES_SQL = f"SELECT message_id, payload FROM ({RELAYED_MESSAGES_SQL})"


def _filter_by_arrival(
    messages: DataFrame, since: str | None = None, before: str | None = None
) -> DataFrame:
    if since:
        messages = messages.filter(f"arrived_at >= TIMESTAMP_LTZ '{since}'")
    return (
        messages.filter(f"arrived_at < TIMESTAMP_LTZ '{before}'")
        if before
        else messages
    )


def start_from_latest_stream(
    spark: SparkSession,
    data_dir: str,
    first_start: str = FIRST_START,
    restart: str = RESTART,
) -> DataFrame:
    """Return the messages read by a consumer that starts at the latest offset and restarts once."""
    messages_df = ShopDataset(spark, data_dir).read(RATING_MESSAGES)
    scratch_dir = create_scratch_folder(spark)
    topic = FileTopic(f"{scratch_dir}/topic", RATING_MESSAGES, from_latest=True)
    archive = ingest.MessageArchiveStream(spark, scratch_dir)

    topic.send(_filter_by_arrival(messages_df, before=first_start))
    archive.subscribe(topic)
    topic.send(_filter_by_arrival(messages_df, since=first_start, before=restart))
    archive.catch_up(topic)
    topic.send(_filter_by_arrival(messages_df, since=restart))
    archive.catch_up(topic)
    return archive.read()


CONSUMED_MESSAGES_SQL = f"""
    SELECT message_id, if(arrived_at < TIMESTAMPTZ '{RESTART}', 1, 2) AS run_number, payload
    FROM rating_messages WHERE arrived_at >= TIMESTAMPTZ '{FIRST_START}'"""


def ratings_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each valid message to a typed table exactly once and return the table."""
    job = ingest.RatingIngestStream(spark, create_scratch_folder(spark))
    job.catch_up(ShopDataset(spark, data_dir).topic(RATING_MESSAGES))
    return job.ratings.read()


def dedupe_messages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's ratings, deduplicated across repeated deliveries."""
    job = ingest.DeduplicationStream(spark, create_scratch_folder(spark))
    job.catch_up(ShopDataset(spark, data_dir).topic(RATING_MESSAGES))
    return job.read()


DISTINCT_RATINGS_SQL = f"""
    WITH {sql.EVENTS} SELECT DISTINCT user_id, product_id, score, ts FROM events"""


def recent_ratings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's 21 latest ratings after applying the messages to the cache dump."""
    shop = ShopDataset(spark, data_dir)
    job = histories.RecentRatingsStream(spark, create_scratch_folder(spark))
    job.start_from(shop.recent_lists())
    job.catch_up(shop.topic(RATING_MESSAGES))
    return job.read()


CURRENT_HISTORIES_SQL = f"""
    WITH {sql.EVENTS}, {sql.CACHED_HISTORY}
    SELECT user_id, place::INTEGER - 1 AS position, product_id, score
    FROM (SELECT *, row_number() OVER (PARTITION BY user_id
                     ORDER BY position NULLS FIRST, ts DESC, message_id DESC) AS place
          FROM (SELECT * FROM events UNION ALL BY NAME SELECT * FROM cached WHERE position < 21))
    WHERE place <= 21"""


def _run_live_recs_stream(
    spark: SparkSession, shop: ShopDataset, initial: DataFrame | None
) -> DataFrame:
    scratch_dir = create_scratch_folder(spark)
    recs_table = serving.live_lists(spark, f"{scratch_dir}/lists", initial)
    job = LiveRecsStream(spark, scratch_dir, recs_table, shop.scoring_inputs())
    job.catch_up(shop.topic(RATING_MESSAGES))
    return explode_recs(recs_table)


def online_recs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored live recommendations after the online job consumes the rating topic."""
    shop = ShopDataset(spark, data_dir)
    return _run_live_recs_stream(spark, shop, initial=shop.read(schemas.LIVE_RECS))


def realtime_recs_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live recommendations the online job builds when starting from an empty table."""
    return _run_live_recs_stream(spark, ShopDataset(spark, data_dir), initial=None)


LATEST_LISTS_SQL = f"""
    WITH {sql.EVENTS}, {sql.EDGES}, {sql.LATEST_REQUESTS}, {sql.AS_OF_NOW}, {sql.SCORING}
    SELECT user_id, rank, product_id, score FROM ranked"""


def live_loop_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live recommendations scored after each message updates the ratings and histories."""
    shop = ShopDataset(spark, data_dir)
    scratch_dir = create_scratch_folder(spark)
    recs_table = serving.live_lists(
        spark, f"{scratch_dir}/lists", shop.read(schemas.LIVE_RECS)
    )
    job = LiveLoop(spark, scratch_dir, recs_table, shop.similarity_lists())
    job.start_from(shop.ratings(), shop.recent_lists())
    job.catch_up(shop.topic(RATING_MESSAGES))
    return explode_recs(recs_table)


LIVE_LOOP_LISTS_SQL = f"""
    WITH current_histories AS ({CURRENT_HISTORIES_SQL}),
    {sql.EVENTS}, {sql.EDGES}, {sql.LATEST_REQUESTS}, {sql.LIVE_ENTRIES},
    history AS (SELECT message_id, h.* FROM requests JOIN current_histories h USING (user_id)),
    seen AS (
        SELECT DISTINCT requests.message_id, rated.product_id
        FROM requests JOIN (FROM ratings UNION ALL BY NAME FROM events) rated USING (user_id)),
    {sql.SCORING}
    {sql.UPDATED_LIVE_LISTS}"""


def export_live_recs_stream(
    spark: SparkSession, data_dir: str, boundaries: Sequence[str] = BATCH_BOUNDARIES
) -> DataFrame:
    """Replay the topic in one batch per interval and return the changes written to a JSON sink."""
    shop = ShopDataset(spark, data_dir)
    scratch_dir = create_scratch_folder(spark)
    topic = FileTopic(
        f"{scratch_dir}/topic", RATING_MESSAGES, max_files_per_batch=2**31 - 1
    )
    target = ExternalTable(schemas.LIST_CHANGES, "json", f"{scratch_dir}/target")
    Location(spark, target.path).make_folder()
    recs_table = serving.live_lists(
        spark, f"{scratch_dir}/lists", shop.read(schemas.LIVE_RECS)
    )
    job = ExportingLiveRecsStream(
        spark, scratch_dir, recs_table, shop.scoring_inputs(), target
    )
    for since, before in pairwise([None, *boundaries, None]):
        topic.send(_filter_by_arrival(shop.read(RATING_MESSAGES), since, before))
        job.catch_up(topic)
    return flatten(target.read(spark)).select(
        "delivery",
        "user_id",
        "rank",
        "message_id",
        "change_type",
        "product_id",
        "score",
    )


_PASSED_BOUNDARIES = (
    f"(arrived_at >= TIMESTAMPTZ '{ts}')::INTEGER" for ts in BATCH_BOUNDARIES
)

EXPORTED_LISTS_SQL = f"""
    WITH {sql.EVENTS}, {sql.EDGES},
    requests AS (
        SELECT * FROM (SELECT *, 1 + {" + ".join(_PASSED_BOUNDARIES)} AS delivery FROM events)
        QUALIFY [ts, message_id] = max([ts, message_id]) OVER (
            PARTITION BY user_id ORDER BY delivery)),
    {sql.AS_OF_NOW}, {sql.SCORING}
    SELECT delivery, r.user_id, rank, message_id,
           if(delivery > min(delivery) OVER (PARTITION BY r.user_id)
              OR r.user_id IN (SELECT user_id FROM live_recs), 'replace', 'insert') AS change_type,
           ranked.product_id, ranked.score
    FROM requests r JOIN ranked USING (message_id)"""


def online_lookups_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lookup row counts per message, with the reason for any empty recommendation list."""
    shop = ShopDataset(spark, data_dir)
    job = LookupReportStream(spark, create_scratch_folder(spark), shop.scoring_inputs())
    job.catch_up(shop.topic(RATING_MESSAGES))
    return job.read()


LOOKUP_COUNTS_SQL = f"""
    WITH {sql.EVENTS}, {sql.EDGES}, {sql.ALL_REQUESTS}, {sql.AS_OF_NOW}, {sql.SCORING},
    counts AS (
        SELECT message_id, user_id, product_id,
               (SELECT count(*) FROM seen WHERE message_id = r.message_id) AS rated_count,
               (SELECT count(*) FROM history WHERE message_id = r.message_id) AS history_count,
               (SELECT count(*) FROM neighbours WHERE message_id = r.message_id) AS neighbour_count,
               (SELECT count(*) FROM unseen WHERE message_id = r.message_id) AS unseen_count,
               (SELECT count(*) FROM priorities WHERE message_id = r.message_id) AS list_length
        FROM requests r)
    SELECT *, CASE WHEN list_length = 0 THEN CASE 0 WHEN neighbour_count THEN 'no_neighbours'
                   WHEN unseen_count THEN 'all_rated' WHEN history_count THEN 'no_history'
                   ELSE 'no_evidence' END END AS empty_reason
    FROM counts"""


def logs_to_live_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored live recommendations after the relay and online job process the log."""
    shop = ShopDataset(spark, data_dir)
    scratch_dir = create_scratch_folder(spark)
    recs_table = serving.live_lists(
        spark, f"{scratch_dir}/lists", shop.read(schemas.LIVE_RECS)
    )
    streams = workflows.logs_to_live_recs(
        spark,
        shop.topic(APP_LOGS),
        shop.scoring_inputs(),
        recs_table,
        scratch_dir,
        pace=CATCH_UP,
    )
    await_streams(*streams)
    return explode_recs(recs_table)


LISTS_FROM_LOGS_SQL = f"""
    WITH relayed AS (SELECT log_id AS message_id, * FROM ({sql.LOG_PAYLOADS})),
         {sql.events_cte("relayed")}, {sql.EDGES}, {sql.LATEST_REQUESTS}, {sql.AS_OF_NOW},
         {sql.SCORING}, {sql.LIVE_ENTRIES}
    {sql.UPDATED_LIVE_LISTS}"""


def files_and_logs_to_live_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from raw inputs and return product factors and live recommendations."""
    shop = ShopDataset(spark, data_dir)
    pipeline = workflows.files_and_logs_to_live_recs(
        shop.read(schemas.RATING_LINES),
        shop.topic(APP_LOGS),
        shop.recent_lists,
        create_scratch_folder(spark),
        pace=CATCH_UP,
    )
    await_streams(*pipeline.streams)
    combined_df = union_by_kind(pipeline.lists.read(), pipeline.model.product_factors)
    return combined_df.select("kind", "id", "features", "recs")


def stateful_recs_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live recommendations from the job that keeps histories and rated products in state."""
    shop = ShopDataset(spark, data_dir)
    job = histories.StatefulRecsStream(
        spark, create_scratch_folder(spark), shop.similarity_lists(), shop.ratings
    )
    job.catch_up(shop.topic(RATING_MESSAGES))
    return flatten(job.read())


LATEST_REPLAYED_LISTS_SQL = f"""
    WITH {sql.EVENTS}, {sql.EDGES}, {sql.LATEST_REQUESTS}, {sql.AS_OF_MESSAGE}, {sql.SCORING}
    SELECT user_id, rank, product_id, score FROM ranked"""


def similarity_swap_restart(
    spark: SparkSession, data_dir: str, restart: str = RESTART
) -> DataFrame:
    """Switch the online job to the stored model at ``restart`` and return its recommendations.

    ``snapshot`` indicates whether a list was scored with the ``old`` or ``new`` similarities.
    """
    shop = ShopDataset(spark, data_dir)
    scratch_dir = create_scratch_folder(spark)
    messages_df = shop.read(RATING_MESSAGES)
    topic = FileTopic(f"{scratch_dir}/topic", RATING_MESSAGES)
    recs_table = serving.live_lists(spark, f"{scratch_dir}/lists")

    topic.send(_filter_by_arrival(messages_df, before=restart))
    old_inputs = replace(shop.scoring_inputs(), snapshot="old")
    LiveRecsStream(spark, scratch_dir, recs_table, old_inputs).catch_up(topic)

    edges_df = similarity.similar_pairs(shop.read(schemas.PRODUCT_FACTORS))
    published = offline.publish_similarities(
        similarity.round_similarities(edges_df), f"{scratch_dir}/similarities"
    )

    topic.send(_filter_by_arrival(messages_df, since=restart))
    new_inputs = replace(
        old_inputs,
        similarity_lists=published.read(schemas.SIMILARITY_LISTS),
        snapshot="new",
    )
    LiveRecsStream(spark, scratch_dir, recs_table, new_inputs).catch_up(topic)
    recs_df = flatten(recs_table.read().select("user_id", "snapshot", "recs"))
    return recs_df.select("user_id", "product_id", "snapshot", "score")


def _snapshot_lists_sql(snapshot: str, edges_cte: str, arrival_op: str) -> str:
    return f"""
        WITH {sql.EVENTS}, {edges_cte}, {sql.LATEST_REQUESTS}, {sql.AS_OF_NOW}, {sql.SCORING}
        SELECT user_id, product_id, '{snapshot}' AS snapshot, score FROM ranked
        WHERE message_id IN (
            SELECT message_id FROM requests WHERE arrived_at {arrival_op} TIMESTAMPTZ '{RESTART}')"""


_NEW_EDGES = f"""{sql.COSINES}, edges AS (
    SELECT * FROM (SELECT * REPLACE (round(similarity, 9) AS similarity) FROM cosines)
    WHERE similarity > 0.6)"""

SWAPPED_LISTS_SQL = f"""
    ({_snapshot_lists_sql("old", sql.EDGES, "<")})
    UNION ALL
    ({_snapshot_lists_sql("new", _NEW_EDGES, ">=")})"""


def statistics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rating counts and mean scores per product and month, aggregated from the stream."""
    job = statistics.StatisticsStream(spark, create_scratch_folder(spark))
    job.catch_up(ShopDataset(spark, data_dir).topic(RATING_MESSAGES))
    return job.read()


MESSAGE_STATISTICS_SQL = f"WITH {sql.EVENTS} {sql.monthly_overview('events')}"


def trending_products_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 products by rating count in each 24-hour window, sliding hourly."""
    job = statistics.TrendingStream(spark, create_scratch_folder(spark))
    job.catch_up(ShopDataset(spark, data_dir).topic(RATING_MESSAGES))
    return job.read()


TRENDING_PRODUCTS_SQL = f"""
    WITH {sql.EVENTS}
    SELECT window_start, row_number() OVER (
               PARTITION BY window_start ORDER BY rating_count DESC, product_id)::INTEGER AS rank,
           product_id, rating_count
    FROM (SELECT {sql.hour_start("ts")} - 3600 * age AS window_start, product_id,
                 count(*) AS rating_count
          FROM events, range(24) AS ages(age) GROUP BY ALL)
    QUALIFY rank <= 20"""


def relay_health_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly relay metrics: log lines, valid and invalid ratings, and maximum delay."""
    job = relay.RelayHealthStream(spark, create_scratch_folder(spark))
    job.catch_up(ShopDataset(spark, data_dir).topic(APP_LOGS))
    return job.read()


RELAY_HEALTH_SQL = f"""
    WITH logs AS (SELECT *, floor(epoch(arrived_at))::BIGINT AS arrival FROM ({sql.LOG_PAYLOADS}))
    SELECT {sql.hour_start("arrival")} AS hour_start, count(*) AS line_count,
           count(payload) AS marked_count, count(*) FILTER (payload = '') AS empty_count,
           count(reason) FILTER (payload <> '') AS malformed_count,
           count(*) FILTER (reason IS NULL) AS valid_count,
           max(arrival - ts) FILTER (reason IS NULL) AS max_delay_seconds
    FROM ({sql.parse_ratings("logs", "payload", "|")}) GROUP BY ALL"""


def model_error_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored model's hourly RMSE, with counts of scored and cold-start messages."""
    shop = ShopDataset(spark, data_dir)
    job = statistics.ModelErrorStream(spark, create_scratch_folder(spark), shop.model())
    job.catch_up(shop.topic(RATING_MESSAGES))
    return job.read()


HOURLY_MODEL_ERROR_SQL = f"""
    WITH {sql.EVENTS}, {sql.PREDICTIONS}
    SELECT {sql.hour_start("ts")} AS hour_start, count(prediction) AS scored_count,
           count(*) - count(prediction) AS cold_count, sqrt(avg((score - prediction) ^ 2)) AS rmse
    FROM events LEFT JOIN predictions USING (user_id, product_id) GROUP BY ALL"""
