"""Build users' rating histories from the cache, from stored ratings, or as of a past message."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import numbers, text
from shelfwise.operators import parsing
from shelfwise.operators.joins import skew_join
from shelfwise.operators.ranking import collect_sorted, with_global_row_number, top_k
from shelfwise.runtime import materialize, spread
from shelfwise.schemas import HISTORY
from shelfwise.settings import CACHE_KEY_PREFIX, ScoringSettings

HISTORY_SIZE = ScoringSettings.history_size

# Stored ratings have a null message_id, so they sort before messages with the same timestamp.
_TIMELINE_ORDER = ("ts", "message_id", "product_id", "score")


def cache_key(user_id: str) -> str:
    """The SQL expression for a user's key in the recent-ratings cache."""
    return f"concat('{CACHE_KEY_PREFIX}', CAST({user_id} AS string))"


def with_cache_user_id(recent_lists: DataFrame) -> DataFrame:
    """Add ``user_id``, which is null unless ``list_key`` exactly matches that user's cache key."""
    user_id_expr = text.integer(f"substr(list_key, {len(CACHE_KEY_PREFIX) + 1})")
    return recent_lists.selectExpr(
        "*", f"explode(array({user_id_expr})) AS _id"
    ).selectExpr(
        "* EXCEPT (_id)", f"if(list_key = {cache_key('_id')}, _id, NULL) AS user_id"
    )


def explode_cache_entries(
    recent_lists: DataFrame, size: int | None = None
) -> DataFrame:
    """Explode and parse each user's cache entries (up to ``size``), keeping malformed ones."""
    entries_expr = "entries" if size is None else f"slice(entries, 1, {size})"
    return parsing.parse_cache_entries(
        with_cache_user_id(recent_lists)
        .filter("user_id IS NOT NULL")
        .selectExpr("user_id", f"posexplode({entries_expr}) AS (position, entry)")
    )


def parse_history_lists(recent_lists: DataFrame, size: int | None = None) -> DataFrame:
    """Parse a cache dump into history rows. Position 0 is newest; malformed entries leave gaps."""
    return parsing.select_valid_records(
        explode_cache_entries(recent_lists, size), HISTORY
    )


def filter_valid_history_ratings(ratings: DataFrame) -> DataFrame:
    """Keep ratings with a non-null timestamp and a finite score."""
    return ratings.filter(f"ts IS NOT NULL AND {numbers.is_finite('score')}")


def recent_ratings(ratings: DataFrame, size: int = HISTORY_SIZE) -> DataFrame:
    """Return each user's latest ``size`` ratings, with ``position`` from 0. Duplicates are kept."""
    newest_first = "ts DESC, product_id DESC, score DESC"
    return top_k(
        filter_valid_history_ratings(ratings), ["user_id"], newest_first, size
    ).selectExpr("user_id", "rank - 1 AS position", "product_id", "score", "ts")


def to_cache_lists(history: DataFrame) -> DataFrame:
    """Format history rows as cache lists: ``userId:<id>`` to ``product:score``, newest first."""
    entries_expr = collect_sorted("concat_ws(':', product_id, score)", "position")
    return (
        history.groupBy("user_id")
        .agg(F.expr(f"{entries_expr} AS entries"))
        .selectExpr(f"{cache_key('user_id')} AS list_key", "entries")
    )


def build_timelines(events: DataFrame, ratings: DataFrame) -> DataFrame:
    """Union messages with the same users' stored ratings and add a sequence number, ``step``.

    Each user's rows get consecutive steps in time order. Within a second, stored ratings come first
    by product and score, then messages by id. Looking up the previous N rows is then a join on
    ``step``, which avoids a skewed window partition for very active users.
    """
    users = materialize(events.select("user_id").distinct())
    stored_ratings = skew_join(
        filter_valid_history_ratings(ratings), users, ["user_id"], "left_semi"
    )
    items = events.unionByName(stored_ratings, allowMissingColumns=True)
    return with_global_row_number(items, ["user_id", *_TIMELINE_ORDER], "step")


def get_latest_timeline_items(items: DataFrame, size: int = HISTORY_SIZE) -> DataFrame:
    """Return the latest ``size`` of each user's messages and stored ratings as history rows."""
    newest_first = ", ".join(f"{column} DESC" for column in _TIMELINE_ORDER)
    return top_k(items, ["user_id"], newest_first, size).selectExpr(
        "user_id", "rank - 1 AS position", "product_id", "score"
    )


def event_histories(timeline: DataFrame, size: int = HISTORY_SIZE) -> DataFrame:
    """Return the user's last ``size`` timeline items as of each message, including the message."""
    lookups = (
        spread(timeline.filter("message_id IS NOT NULL"), "message_id")
        .selectExpr("*", f"explode(sequence(0, {size - 1})) AS position")
        .selectExpr("message_id", "user_id", "position", "step - position AS step")
    )
    # Spark's size estimate ignores the explode, so without the hint it may broadcast ``lookups``.
    return lookups.join(
        timeline.drop("message_id").hint("merge"), ["step", "user_id"]
    ).select("message_id", "position", "user_id", "product_id", "score", "ts")


def get_next_products(events: DataFrame) -> DataFrame:
    """Return ``(message_id, next_product_id)`` for every message except each user's last."""
    ordered = with_global_row_number(events, ["user_id", "ts", "message_id"], "turn")
    next_events = ordered.selectExpr(
        "user_id", "turn - 1 AS turn", "product_id AS next_product_id"
    )
    return ordered.join(next_events, ["turn", "user_id"]).select(
        "message_id", "next_product_id"
    )
