"""Streaming jobs that maintain user histories across micro-batches.

State is a keyed table of bounded lists. Each batch is first reduced map-side to each user's latest
messages, so a hot key (such as a shared account sending a third of all messages) causes no skew.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfwise import schemas
from shelfwise.operators import history
from shelfwise.operators.joins import skew_join
from shelfwise.operators.neighbours import Neighbours
from shelfwise.operators.ranking import collect_sorted, top_k
from shelfwise.operators.recommend import rated_pairs
from shelfwise.runtime import cached, run_concurrently
from shelfwise.settings import ScoringSettings
from shelfwise.sources.keyed import LookupKeys
from shelfwise.sources.layered import LayeredTable
from shelfwise.sources.published import MutableTable, read_current
from shelfwise.streaming.job import StreamJob, for_each_batch, parse_valid_ratings
from shelfwise.streaming.live import lookup_cached_lists
from shelfwise.streaming.scorer import scored_batch

_TIMESTAMPED_LISTS = schemas.Table(
    schemas.RECENT_LISTS.name,
    schemas.RECENT_LISTS.lookup_key,
    **schemas.RECENT_LISTS.columns,
    messages="array<struct<ts: bigint, message_id: bigint>>",
)


class RecentCache:
    """Stores up to ``size`` entries per user, newest first, in the format the online job reads.

    Each entry records its source message's timestamp and ID. Entries without a message sort last.
    """

    def __init__(self, spark: SparkSession, location: str, size: int) -> None:
        self.table = LayeredTable(spark, location, _TIMESTAMPED_LISTS, ["list_key"])
        self._size = size

    def start_from(self, recent_lists: DataFrame) -> None:
        """Seed from a cache dump unless lists already exist. Messages rank as newer than it."""
        entries = history.parse_history_lists(recent_lists, self._size).selectExpr(
            "*", "position AS rank", "bigint(NULL) AS ts", "bigint(NULL) AS message_id"
        )
        self.table.start_from(_collect_lists(entries))

    def add(self, events: DataFrame, user_ids: LookupKeys, batch: str) -> None:
        entries = events.unionByName(
            self.entries_of(user_ids).withColumnRenamed("rank", "kept_rank"),
            allowMissingColumns=True,
        )
        order = "ts DESC NULLS LAST, message_id DESC, kept_rank"
        self.table.upsert(
            _collect_lists(top_k(entries, ["user_id"], order, self._size)), batch
        )

    def entries(self) -> DataFrame:
        """Return one row per entry, ranked from 1."""
        return _explode_lists(self.table.read())

    def entries_of(self, user_ids: LookupKeys) -> DataFrame:
        return _explode_lists(lookup_cached_lists(user_ids, self.table))


def _collect_lists(entries: DataFrame) -> DataFrame:
    item = "struct(concat_ws(':', product_id, score) AS entry, struct(ts, message_id) AS message)"
    return (
        entries.groupBy("user_id")
        .agg(F.expr(f"{collect_sorted(item, 'rank')} AS items"))
        .selectExpr(history.cache_key("user_id"), "items.entry", "items.message")
        .toDF(*_TIMESTAMPED_LISTS.columns)
    )


def _explode_lists(lists: DataFrame) -> DataFrame:
    return lists.selectExpr("*", "posexplode(entries) AS (place, entry)").selectExpr(
        "bigint(split_part(list_key, ':', -1)) AS user_id",
        "place + 1 AS rank",
        "bigint(split_part(entry, ':', 1)) AS product_id",
        "double(split_part(entry, ':', 2)) AS score",
        "messages[place].ts AS ts",
        "messages[place].message_id AS message_id",
    )


class RecentRatingsStream(StreamJob):
    """Maintains each user's latest ratings. Late-arriving messages are ordered by event time.

    The online job can read ``<location>/lists`` as its recent lists while this job runs.
    """

    def __init__(
        self, spark: SparkSession, location: str, size: int = history.HISTORY_SIZE
    ) -> None:
        super().__init__(spark, location)
        self._recent = RecentCache(spark, f"{location}/lists", size)

    def start_from(self, recent_lists: DataFrame) -> None:
        """Seed from a cache dump unless lists already exist. Messages rank as newer than it."""
        self._recent.start_from(recent_lists)

    def read(self) -> DataFrame:
        """Return history rows, where ``position`` 0 is the most recent."""
        return self._recent.entries().selectExpr(
            "user_id", "rank - 1 AS position", "product_id", "score"
        )

    def _writer(self, records: DataFrame) -> DataStreamWriter:
        return for_each_batch(parse_valid_ratings(records), self._add)

    def _add(self, events: DataFrame, batch: str) -> None:
        with cached(events):
            if user_ids := LookupKeys(events.select("user_id").distinct()):
                self._recent.add(events, user_ids, batch)


class StatefulRecsStream(StreamJob):
    """Serves real-time recommendations without an external cache.

    The job stores each user's latest messages and every product their messages have rated. This
    state is combined with stored ratings up to the latest message to derive the user's history and
    rated products. A late-arriving message is added to both and triggers rescoring, but does not
    replace the latest event.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        similarity_lists: DataFrame,
        ratings: MutableTable,
        settings: ScoringSettings = ScoringSettings(),
    ) -> None:
        super().__init__(spark, location)
        self._similarity_lists = similarity_lists
        self._ratings = ratings
        self._settings = settings
        self._messages = RecentCache(
            spark, f"{location}/histories", settings.history_size
        )
        self._rated = LayeredTable(
            spark,
            f"{location}/rated",
            schemas.RATED_PRODUCTS,
            ["user_id", "product_id"],
        )
        self._lists = LayeredTable(
            spark, f"{location}/lists", schemas.LIVE_RECS, ["user_id"]
        )

    def read(self) -> DataFrame:
        """Return one nested recommendation list per user who has sent a rating."""
        return self._lists.read()

    def _writer(self, records: DataFrame) -> DataStreamWriter:
        neighbours = Neighbours.from_lists(self._similarity_lists)
        return for_each_batch(
            parse_valid_ratings(records), partial(self._update, neighbours)
        )

    def _update(self, neighbours: Neighbours, events: DataFrame, batch: str) -> None:
        with cached(events), cached(events.select("user_id").distinct()) as users:
            user_ids = LookupKeys(users)
            if not user_ids:
                return
            run_concurrently(
                self.spark,
                lambda: self._messages.add(events, user_ids, batch),
                lambda: self._rated.upsert(rated_pairs(events), batch),
            )
            self._rescore(user_ids, neighbours, batch)

    def _rescore(
        self, user_ids: LookupKeys, neighbours: Neighbours, batch: str
    ) -> None:
        messages = self._messages.entries_of(user_ids)
        cutoffs = messages.filter("rank = 1").selectExpr("user_id", "ts AS until")
        ratings = history.filter_valid_history_ratings(
            read_current(self._ratings, user_ids.rows_of)
        )
        ratings = skew_join(
            ratings, cutoffs, ["user_id"], "left_semi", also="ts <= until"
        )
        rated = rated_pairs(
            ratings.unionByName(
                self._rated.read(only=user_ids.rows_of), allowMissingColumns=True
            )
        )
        items = messages.drop("rank").unionByName(ratings, allowMissingColumns=True)
        with cached(
            history.get_latest_timeline_items(items, self._settings.history_size)
        ) as recent:
            events = recent.filter("position = 0")
            scored = scored_batch(
                events, len(user_ids), neighbours, rated, recent, self._settings
            )
            with scored as recommendations:
                self._lists.upsert(recommendations, batch)
