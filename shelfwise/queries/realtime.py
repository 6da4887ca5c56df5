"""Batch queries for rating histories and real-time recommendations.

Covers backlog scoring, replays, backtests and table maintenance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise import schemas
from shelfwise.operators import evaluation, history, scoring
from shelfwise.operators.ranking import flatten
from shelfwise.plans import layouts, serving
from shelfwise.queries import sql_parts as sql
from shelfwise.queries.shop import ShopDataset
from shelfwise.runtime import materialize, run_concurrently, create_scratch_folder
from shelfwise.sources.layered import LayeredTable

_BACKLOG_CTES = f"WITH {sql.EVENTS}, {sql.EDGES}, {sql.ALL_REQUESTS}, {sql.AS_OF_NOW}, {sql.SCORING}"
_REPLAY_CTES = f"WITH {sql.EVENTS}, {sql.EDGES}, {sql.ALL_REQUESTS}, {sql.AS_OF_MESSAGE}, {sql.SCORING}"


def explode_recs(recs_table: LayeredTable) -> DataFrame:
    """Explode real-time recommendations into ``(user_id, rank, product_id, score)`` rows."""
    return flatten(recs_table.read().select("user_id", "recs"))


def parse_history_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dump of the recent-ratings cache as typed history rows."""
    recent_lists = ShopDataset(spark, data_dir).recent_lists()
    return layouts.import_cache_dump(recent_lists, create_scratch_folder(spark)).read(
        schemas.HISTORY
    )


CACHED_HISTORY_SQL = f"WITH {sql.CACHED_HISTORY} SELECT * FROM cached"


def recent_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's 21 newest stored ratings, as published for the recent-ratings cache."""
    published = layouts.populate_recent_cache(
        ShopDataset(spark, data_dir).ratings(), create_scratch_folder(spark)
    )
    return published.read(schemas.RECENT_RATINGS)


RECENT_RATINGS_SQL = f"WITH {sql.LATEST_RATINGS} SELECT * FROM newest_ratings"


def event_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user's 21 latest ratings as of each event."""
    shop = ShopDataset(spark, data_dir)
    return history.event_histories(
        history.build_timelines(shop.events(), shop.ratings())
    )


EVENT_HISTORIES_SQL = f"{_REPLAY_CTES} SELECT * FROM history"


def event_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored neighbours of the product rated in each event."""
    shop = ShopDataset(spark, data_dir)
    neighbours = scoring.event_neighbors(shop.events(), shop.edges())
    return neighbours.select("message_id", "user_id", "candidate_id", "similarity")


EVENT_NEIGHBOURS_SQL = f"{_BACKLOG_CTES} SELECT * FROM neighbours"


def exclude_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the neighbours of each event's product, excluding those the user has rated."""
    shop = ShopDataset(spark, data_dir)
    events = materialize(shop.events())
    requests = events.select(*scoring.REQUEST_KEYS).distinct()
    unrated = scoring.exclude_rated(
        scoring.event_neighbors(requests, shop.edges()),
        scoring.rated_by(requests, shop.ratings()),
    )
    return scoring.join_scores_to_events(events, unrated)


UNRATED_NEIGHBOURS_SQL = f"{_BACKLOG_CTES} SELECT * FROM unseen"


def _prepare_backlog_scoring(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, scoring.Scorer]:
    shop = ShopDataset(spark, data_dir)
    events, neighbours = run_concurrently(
        spark, lambda: materialize(shop.events()), shop.neighbours
    )
    return events, scoring.build_backlog_scorer(
        events, neighbours, shop.ratings(), shop.recent_lists()
    )


def top_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 unrated products most similar to each event's product."""
    events, scorer = _prepare_backlog_scoring(spark, data_dir)
    return scoring.join_scores_to_events(events, scorer.candidates()).select(
        "message_id", "rank", "user_id", "candidate_id", "similarity"
    )


TOP_CANDIDATES_SQL = f"{_BACKLOG_CTES} SELECT * FROM candidates"


def candidate_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recent ratings that contribute to each candidate's score, per event."""
    events, scorer = _prepare_backlog_scoring(spark, data_dir)
    return scoring.join_scores_to_events(events, scorer.evidence()).select(
        "message_id",
        "candidate_id",
        "position",
        "user_id",
        "rated_id",
        "rated_score",
        "similarity",
        "is_high",
    )


CANDIDATE_EVIDENCE_SQL = f"{_BACKLOG_CTES} SELECT * FROM evidence"


def _select_priorities(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    events, scorer = _prepare_backlog_scoring(spark, data_dir)
    priorities = scoring.join_scores_to_events(events, scorer.priorities())
    return priorities.select("message_id", "candidate_id", *columns)


def feedback_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the high (> 3) and low (<= 3) ratings that contribute to each candidate's score."""
    return _select_priorities(spark, data_dir, "high_count", "low_count")


FEEDBACK_COUNTS_SQL = f"""
    {_BACKLOG_CTES} SELECT message_id, candidate_id, high_count, low_count FROM priorities"""


def priority_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the priority score of each candidate with at least one contributing rating."""
    return _select_priorities(spark, data_dir, "score")


PRIORITY_SCORES_SQL = (
    f"{_BACKLOG_CTES} SELECT message_id, candidate_id, score FROM priorities"
)


def ranked_event_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranked recommendations with feedback counts for each backlog event."""
    events, scorer = _prepare_backlog_scoring(spark, data_dir)
    event_recs = scorer.with_lists(events, with_counts=True).select(
        "message_id", "user_id", "recs"
    )
    return flatten(event_recs).select(
        "message_id",
        "rank",
        "user_id",
        "product_id",
        "high_count",
        "low_count",
        "score",
    )


RANKED_EVENT_RECS_SQL = f"{_BACKLOG_CTES} SELECT * FROM ranked"


def upsert_stream_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return real-time recommendations after applying the whole backlog in one batch upsert."""
    shop = ShopDataset(spark, data_dir)
    recs_table = serving.live_lists(
        spark, create_scratch_folder(spark), shop.read(schemas.LIVE_RECS)
    )
    latest_events = materialize(scoring.get_latest_user_events(shop.events()))
    scorer = scoring.build_backlog_scorer(
        latest_events, shop.neighbours(), shop.ratings(), shop.recent_lists()
    )
    recs_table.upsert(
        scorer.with_lists(latest_events).selectExpr("*", "NULL AS snapshot")
    )
    return explode_recs(recs_table)


LIVE_LISTS_SQL = f"""
    WITH {sql.EVENTS}, {sql.EDGES}, {sql.LATEST_REQUESTS}, {sql.AS_OF_NOW}, {sql.SCORING},
         {sql.LIVE_ENTRIES}
    {sql.UPDATED_LIVE_LISTS}"""


def _replay_recs(spark: SparkSession, shop: ShopDataset) -> DataFrame:
    timeline, neighbours = run_concurrently(
        spark,
        lambda: history.build_timelines(shop.events(), shop.ratings()),
        shop.neighbours,
    )
    return scoring.replay_lists(timeline, neighbours)


def replay_event_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time recommendations from the ratings known as of each event."""
    event_recs = _replay_recs(spark, ShopDataset(spark, data_dir)).select(
        "message_id", "user_id", "recs"
    )
    return flatten(event_recs).select(
        "message_id", "rank", "user_id", "product_id", "score"
    )


REPLAYED_LISTS_SQL = (
    f"{_REPLAY_CTES} SELECT message_id, rank, user_id, product_id, score FROM ranked"
)


def next_rating_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily hit rate of replayed recommendations on the user's next rated product."""
    shop = ShopDataset(spark, data_dir)
    replayed_recs, next_products = run_concurrently(
        spark,
        lambda: _replay_recs(spark, shop),
        lambda: history.get_next_products(shop.events()),
    )
    return evaluation.next_rating_hit_rate(replayed_recs, next_products)


NEXT_RATING_HIT_RATE_SQL = f"""
    {_REPLAY_CTES},
    cases AS (
        SELECT message_id, make_timestamp(ts * 1000000)::DATE AS event_date,
               lead(product_id) OVER (PARTITION BY user_id ORDER BY ts, message_id) AS next_id
        FROM events QUALIFY next_id <> product_id),
    outcomes AS (
        SELECT event_date, max(rank) = 0 AS is_empty, min(rank) FILTER (product_id = next_id) AS hit
        FROM cases JOIN ranked USING (message_id) GROUP BY event_date, message_id)
    SELECT event_date, count(*) AS case_count, count(*) FILTER (is_empty) AS empty_lists,
           count(hit) AS hit_count, count(hit) / count(*) AS hit_rate,
           avg(coalesce(1 / hit, 0)) AS mean_reciprocal_rank
    FROM outcomes GROUP BY event_date"""


def backfill_live_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return real-time recommendations with missing and empty lists backfilled from stored ratings."""
    shop = ShopDataset(spark, data_dir)
    recs_table = serving.live_lists(
        spark, create_scratch_folder(spark), shop.read(schemas.LIVE_RECS)
    )
    serving.backfill_live_lists(recs_table, shop.ratings(), shop.similarity_lists())
    return explode_recs(recs_table)


BACKFILLED_LISTS_SQL = f"""
    WITH {sql.EDGES}, {sql.LATEST_RATINGS}, {sql.LIVE_ENTRIES},
    history AS (
        SELECT user_id AS message_id, * FROM newest_ratings ANTI JOIN live_entries USING (user_id)),
    requests AS (SELECT * FROM history WHERE position = 0),
    {sql.SEEN_IN_RATINGS}, {sql.SCORING}
    {sql.UPDATED_LIVE_LISTS}"""


def prune_live_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return real-time recommendations without products already rated or no longer in the catalog."""
    shop = ShopDataset(spark, data_dir)
    recs_table = serving.live_lists(
        spark, create_scratch_folder(spark), shop.read(schemas.LIVE_RECS)
    )
    serving.prune_live_lists(recs_table, shop.ratings(), shop.products())
    return explode_recs(recs_table)


PRUNED_LISTS_SQL = f"""
    WITH {sql.PRODUCTS}, {sql.LIVE_ENTRIES},
    kept AS (
        SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY rank) AS new_rank,
               product_id, score
        FROM live_entries SEMI JOIN products USING (product_id)
        ANTI JOIN ratings USING (user_id, product_id))
    SELECT user_id, coalesce(new_rank, 0)::INTEGER AS rank, product_id, score
    FROM live_recs LEFT JOIN kept USING (user_id)"""
