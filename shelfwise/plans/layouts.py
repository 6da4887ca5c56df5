"""Storage layouts of the ratings, optimised for the access patterns of downstream jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from shelfwise import schemas
from shelfwise.operators import evaluation, history, statistics
from shelfwise.settings import TuningSettings
from shelfwise.sources.layered import LayeredTable
from shelfwise.sources.partitioned import PartitionedTable
from shelfwise.sources.tables import cluster_by
from shelfwise.sources.versions import Version, VersionedFolder, overwrite_table

logger = logging.getLogger(__name__)


def publish_sorted_by_user(ratings: DataFrame, location: str) -> Version:
    """Publish the ratings sorted by user, so that user lookups can skip unrelated files."""
    return overwrite_table(
        cluster_by(ratings, "user_id", "product_id"), location, schemas.RATINGS
    )


def publish_bucketed_by_user(ratings: DataFrame, location: str) -> LayeredTable:
    """Publish the ratings bucketed by user, so that lookups only open files in matching buckets."""
    table = LayeredTable(ratings.sparkSession, location, schemas.RATINGS)
    table.replace(ratings)
    return table


def publish_partitioned_by_month(
    ratings: DataFrame,
    location: str,
    time_zone: str = "UTC",
    only_month: int | None = None,
) -> DataFrame:
    """Publish the ratings partitioned by month, or overwrite just the ``only_month`` partition.

    Return the stored table and register it as the temp view ``ratings_by_month``.
    """
    table = PartitionedTable(
        ratings.sparkSession, location, schemas.RATINGS_BY_MONTH, "year_month"
    )
    ratings_with_month = statistics.with_year_month(ratings, time_zone)
    if only_month is None:
        table.replace(ratings_with_month)
    else:
        table.replace_partition(ratings_with_month, only_month)
    stored = table.read()
    stored.createOrReplaceTempView(schemas.RATINGS_BY_MONTH.name)
    return stored


def publish_train_test_split(
    ratings: DataFrame,
    location: str,
    train_share: float = TuningSettings.train_share,
    seed: int = TuningSettings.seed,
) -> Version:
    """Publish training and test rows as separate partitions that can be read independently."""
    split = evaluation.train_test_split(ratings, train_share, seed)
    return overwrite_table(
        split,
        location,
        schemas.SPLIT_RATINGS,
        ["split_name"],
        train_share=train_share,
        seed=seed,
    )


def populate_recent_cache(
    ratings: DataFrame, location: str, size: int = history.HISTORY_SIZE
) -> Version:
    """Publish each user's most recent ratings, both as rows and as lists in the cache format."""
    with VersionedFolder(ratings.sparkSession, location).publish(size=size) as version:
        version.write(schemas.RECENT_RATINGS, history.recent_ratings(ratings, size))
        cache_lists = history.to_cache_lists(version.read(schemas.RECENT_RATINGS))
        version.write(
            schemas.RECENT_LISTS, cache_lists.sortWithinPartitions("list_key")
        )
    return version


def import_cache_dump(recent_lists: DataFrame, location: str) -> Version:
    """Publish a cache dump as history rows, recording ignored key and malformed entry counts."""
    ignored_key_count = (
        history.with_cache_user_id(recent_lists).filter("user_id IS NULL").count()
    )
    observation = Observation()
    entries = history.explode_cache_entries(recent_lists).observe(
        observation, F.expr("count(reason) AS malformed_entries")
    )
    target = VersionedFolder(recent_lists.sparkSession, location)
    with target.publish(ignored_keys=ignored_key_count) as version:
        version.write(schemas.HISTORY, entries.filter("reason IS NULL"))
        version.note.update(observation.get)
    logger.info("imported the cache dump: %s", version.note)
    return version
