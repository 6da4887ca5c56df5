"""Streaming aggregations over the rating topic.

None uses a watermark: a rating counts towards its event-time month or hour however late it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfwise import schemas
from shelfwise.functions import times
from shelfwise.operators import evaluation, statistics
from shelfwise.operators.model import FactorModel
from shelfwise.operators.ranking import flatten, collect_recs
from shelfwise.runtime import cached
from shelfwise.settings import LIST_LENGTH
from shelfwise.sources.keyed import LookupKeys
from shelfwise.sources.layered import LayeredTable
from shelfwise.streaming.job import (
    StreamJob,
    for_each_batch,
    for_each_update,
    parse_valid_ratings,
)

_TRENDING = schemas.Table(
    "trending_products",
    window_start="bigint",
    recs="array<struct<product_id: bigint, rating_count: bigint>>",
)
_HOURLY_ERRORS = schemas.Table(
    "model_errors",
    hour_start="bigint",
    scored_count="bigint",
    cold_count="bigint",
    squared_error="double",
)


class StatisticsStream(StreamJob):
    """Maintains each product's rating count, monthly counts and mean score."""

    def __init__(self, spark: SparkSession, location: str, zone: str = "UTC") -> None:
        super().__init__(spark, location)
        self._zone = zone
        self._totals = LayeredTable(
            spark,
            f"{location}/totals",
            schemas.MONTHLY_TOTALS,
            ["product_id", "year_month"],
        )

    def read(self) -> DataFrame:
        """Return one row per product and month, with the product's overall count and mean."""
        totals = self._totals.read()
        return statistics.monthly_overview(
            totals, statistics.product_statistics(totals)
        )

    def _writer(self, records: DataFrame) -> DataStreamWriter:
        totals = statistics.monthly_totals(parse_valid_ratings(records), self._zone)
        return for_each_update(totals, self._totals.upsert)


class TrendingStream(StreamJob):
    """Maintains the top ``k`` products by rating count per window of ``hours``, sliding hourly."""

    def __init__(
        self, spark: SparkSession, location: str, hours: int = 24, k: int = LIST_LENGTH
    ) -> None:
        super().__init__(spark, location)
        self._hours = hours
        self._k = k
        self._windows = LayeredTable(
            spark, f"{location}/windows", _TRENDING, ["window_start"]
        )

    def read(self) -> DataFrame:
        return flatten(self._windows.read())

    def _writer(self, records: DataFrame) -> DataStreamWriter:
        last_start = times.hour_start("ts")
        window_starts = f"sequence({last_start} - {(self._hours - 1) * times.HOUR}, {last_start}, {times.HOUR})"
        counts = (
            parse_valid_ratings(records)
            .selectExpr(f"explode({window_starts}) AS window_start", "product_id")
            .groupBy("window_start", "product_id")
            .agg(F.expr("count(*) AS rating_count"))
        )
        return for_each_update(counts, self._update_windows)

    def _update_windows(self, updated_counts: DataFrame, batch_id: str) -> None:
        """Merge updated counts into each window's top k.

        Counts only increase, so only the stored top k and the updated products need to be ranked.
        """
        with cached(self._leaders(updated_counts)) as batch_top_k:
            updated_windows = batch_top_k.filter("rank = 1").select("window_start")
            stored_top_k = self._windows.read(
                lambda df: df.join(updated_windows, "window_start", "semi")
            )
            counts = (
                batch_top_k.unionByName(flatten(stored_top_k))
                .groupBy("window_start", "product_id")
                .agg(F.expr("max(rating_count) AS rating_count"))
            )
            recs = collect_recs(
                self._leaders(counts), ["window_start"], "product_id, rating_count"
            )
            self._windows.upsert(recs, batch_id)

    def _leaders(self, counts: DataFrame) -> DataFrame:
        return statistics.top_products_per_group(counts, "window_start", self._k)


class ModelErrorStream(StreamJob):
    """Tracks a model's hourly prediction error and cold-start count on incoming ratings.

    Running totals are kept in the stored table rather than in streaming state. This lets each batch
    pre-aggregate duplicate pairs before joining the factor vectors, and adapt those joins to skew.
    """

    def __init__(self, spark: SparkSession, location: str, model: FactorModel) -> None:
        super().__init__(spark, location)
        self._model = model
        self._hours = LayeredTable(
            spark, f"{location}/hours", _HOURLY_ERRORS, ["hour_start"]
        )

    def read(self) -> DataFrame:
        return self._hours.read().selectExpr(
            "* EXCEPT (squared_error)",
            "sqrt(try_divide(squared_error, scored_count)) AS rmse",
        )

    def _writer(self, records: DataFrame) -> DataStreamWriter:
        return for_each_batch(parse_valid_ratings(records), self._add)

    def _add(self, events: DataFrame, batch_id: str) -> None:
        with cached(events):
            user_keys, product_keys = (
                LookupKeys(events.select(key).distinct())
                for key in ("user_id", "product_id")
            )
            if not user_keys:
                return
            model = FactorModel(
                user_keys.rows_of(self._model.user_factors),
                product_keys.rows_of(self._model.product_factors),
            )
            batch_errors = evaluation.hourly_errors(events, model).selectExpr(
                "*", "true AS touched"
            )
            _, *metric_columns = _HOURLY_ERRORS.columns
            totals = (
                batch_errors.unionByName(self._hours.read(), allowMissingColumns=True)
                .groupBy("hour_start")
                .agg(
                    F.expr("bool_or(touched) AS touched"),
                    *(F.expr(f"sum({name}) AS {name}") for name in metric_columns),
                )
            )
            self._hours.upsert(totals.filter("touched"), batch_id)
