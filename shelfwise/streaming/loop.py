"""Ingestion, the recent-ratings cache and the online job as one stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from shelfwise import schemas
from shelfwise.runtime import cached, run_concurrently
from shelfwise.settings import ScoringSettings
from shelfwise.sources.keyed import LookupKeys
from shelfwise.sources.layered import LayeredTable
from shelfwise.streaming.histories import RecentCache
from shelfwise.streaming.job import StreamJob, for_each_batch, parse_valid_ratings
from shelfwise.streaming.live import ScoringInputs


class LiveLoop(StreamJob):
    """Writes each rating to the ``ratings`` table and the ``cache``, then scores its user.

    Scoring uses the user's latest event so far, so a late event affects recommendations only through
    the history and the rated products. Each of the three tables tracks its last committed batch, so
    a replay after a restart applies only the unfinished stages.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        recs_table: LayeredTable,
        similarity_lists: DataFrame,
        settings: ScoringSettings = ScoringSettings(),
    ) -> None:
        super().__init__(spark, location)
        self.ratings = LayeredTable(spark, f"{location}/ratings", schemas.RATINGS)
        self.cache = RecentCache(spark, f"{location}/recent", settings.history_size)
        self._lists = recs_table
        self._inputs = ScoringInputs(similarity_lists, self.ratings, self.cache.table)
        self._settings = settings

    def start_from(self, ratings: DataFrame, recent_lists: DataFrame) -> None:
        """Bootstrap the ratings table and the cache, unless a previous run already did."""
        run_concurrently(
            self.spark,
            lambda: self.ratings.start_from(ratings),
            lambda: self.cache.start_from(recent_lists),
        )

    def _writer(self, records: DataFrame) -> DataStreamWriter:
        self._inputs.load_similarities()
        return for_each_batch(parse_valid_ratings(records), self._update)

    def _update(self, events: DataFrame, batch_id: str) -> None:
        with cached(events), cached(events.select("user_id").distinct()) as user_ids:
            user_keys = LookupKeys(user_ids)
            if not user_keys:
                return
            run_concurrently(
                self.spark,
                lambda: self.ratings.upsert(events, batch_id),
                lambda: self.cache.add(events, user_keys, batch_id),
            )
            with (
                cached(
                    self.cache.entries_of(user_keys).filter("rank = 1").drop("rank")
                ) as latest_events,
                self._inputs.scored(latest_events, user_keys, self._settings) as recs,
            ):
                self._lists.upsert(recs, batch_id)
