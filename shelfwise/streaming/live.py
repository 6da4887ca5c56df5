"""Real-time recommendations from the rating topic, using the shop's cached rating histories."""

from __future__ import annotations

from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfwise import schemas
from shelfwise.operators import history, scoring
from shelfwise.operators.neighbours import Neighbours
from shelfwise.operators.recommend import rated_pairs
from shelfwise.runtime import cached
from shelfwise.settings import CACHE_KEY_PREFIX, ScoringSettings
from shelfwise.sources.keyed import LookupKeys
from shelfwise.sources.layered import LayeredTable
from shelfwise.sources.published import MutableTable, read_current
from shelfwise.sources.tables import ExternalTable
from shelfwise.streaming.job import (
    StreamJob,
    parse_batch_number,
    for_each_batch,
    parse_valid_ratings,
)
from shelfwise.streaming.scorer import scored_batch

_OUTBOX = schemas.Table(
    "outbox", **schemas.LIST_CHANGES.columns, ts="bigint", snapshot="string"
)


def lookup_cached_lists(user_keys: LookupKeys, recent_lists: MutableTable) -> DataFrame:
    """These users' rows of the recent-ratings cache."""
    key_filter = partial(user_keys.rows_of, column="list_key", prefix=CACHE_KEY_PREFIX)
    return read_current(recent_lists, key_filter)


@dataclass(frozen=True)
class ScoringInputs:
    """Input tables for scoring real-time recommendations.

    Similarities are loaded once per run, and every list scored with them is tagged with their
    ``snapshot`` ID. Each batch reads the current version of the other two tables by key.
    """

    similarity_lists: DataFrame
    ratings: MutableTable
    recent_lists: MutableTable
    snapshot: str | None = None

    @cached_property
    def neighbours(self) -> Neighbours:
        return Neighbours.from_lists(self.similarity_lists)

    def load_similarities(self) -> Neighbours:
        """Load the similarity snapshot eagerly so that it does not delay the first batch."""
        return self.neighbours

    def rated_by(self, user_keys: LookupKeys) -> DataFrame:
        return rated_pairs(read_current(self.ratings, user_keys.rows_of))

    def histories_of(self, user_keys: LookupKeys, history_size: int) -> DataFrame:
        return history.parse_history_lists(
            lookup_cached_lists(user_keys, self.recent_lists), history_size
        )

    def scored(
        self, events: DataFrame, user_keys: LookupKeys, settings: ScoringSettings
    ) -> AbstractContextManager[DataFrame]:
        """Add recommendations to ``events`` (one per user). Write them inside the ``with`` block."""
        events = events.withColumn("snapshot", F.lit(self.snapshot))
        rated = self.rated_by(user_keys)
        recent = self.histories_of(user_keys, settings.history_size)
        return scored_batch(
            events, len(user_keys), self.neighbours, rated, recent, settings
        )


class LiveRecsStream(StreamJob):
    """Upserts a user's recommendation list on each rating, even if the new list is empty."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        recs_table: LayeredTable,
        inputs: ScoringInputs,
        settings: ScoringSettings = ScoringSettings(),
    ) -> None:
        super().__init__(spark, location)
        self._lists = recs_table
        self._inputs = inputs
        self._settings = settings

    def _writer(self, records: DataFrame) -> DataStreamWriter:
        self._inputs.load_similarities()
        return for_each_batch(parse_valid_ratings(records), self._score)

    def _score(self, events: DataFrame, batch_id: str) -> None:
        with cached(scoring.get_latest_user_events(events)) as latest_events:
            if user_keys := LookupKeys(latest_events.select("user_id")):
                self._store(latest_events, user_keys, batch_id)

    def _store(
        self, latest_events: DataFrame, user_keys: LookupKeys, batch_id: str
    ) -> None:
        with self._inputs.scored(latest_events, user_keys, self._settings) as recs:
            self._lists.upsert(recs, batch_id)


class ExportingLiveRecsStream(LiveRecsStream):
    """Also exports each batch's upserted lists to ``target`` as ``schemas.LIST_CHANGES`` rows.

    A batch's changes are first persisted to an outbox, then upserted and exported from there. If
    the job stops at any point, the replay applies the same changes instead of computing an empty
    diff.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        recs_table: LayeredTable,
        inputs: ScoringInputs,
        target: ExternalTable,
        settings: ScoringSettings = ScoringSettings(),
    ) -> None:
        super().__init__(spark, location, recs_table, inputs, settings)
        self._target = target
        self._outbox = LayeredTable(
            spark, f"{location}/outbox", _OUTBOX, retain_seconds=0
        )

    def _store(
        self, latest_events: DataFrame, user_keys: LookupKeys, batch_id: str
    ) -> None:
        if not self._outbox.has_taken(batch_id):
            stored_versions = self._lists.read(only=user_keys.rows_of).selectExpr(
                "user_id", "struct(ts, message_id) AS answered"
            )
            with self._inputs.scored(latest_events, user_keys, self._settings) as recs:
                changes = (
                    recs.join(stored_versions, "user_id", "left")
                    .filter("answered.ts IS NULL OR struct(ts, message_id) > answered")
                    .withColumn(
                        "change_type",
                        F.expr("if(answered IS NULL, 'insert', 'replace')"),
                    )
                    .withColumn("delivery", F.lit(parse_batch_number(batch_id)))
                )
                self._outbox.replace(changes, batch_id)
        self._lists.upsert(self._outbox.read(), batch_id)
        self._target.send(self._outbox.read(), f"batch={batch_id}")
