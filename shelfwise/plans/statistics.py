"""Full and incremental refresh of the three non-personalised rankings."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame

from shelfwise import schemas
from shelfwise.operators import statistics
from shelfwise.runtime import cached
from shelfwise.sources.versions import Version, VersionedFolder

_MONTHLY_TABLES = (schemas.MONTHLY_TOTALS, schemas.MONTHLY_POPULAR_PRODUCTS)


def rebuild_statistics(
    ratings: DataFrame, location: str, time_zone: str = "UTC", run_id: str | None = None
) -> Version:
    """Rebuild the popularity, monthly and average score rankings in one pass over the ratings.

    Also register the temp views ``ratings`` and ``ratings_by_month``.
    """
    statistics.register_views(ratings, time_zone)
    target = VersionedFolder(ratings.sparkSession, location)
    if existing_version := target.finished(run_id, zone=time_zone):
        return existing_version
    with target.publish(run_id=run_id, zone=time_zone, deliveries=[]) as version:
        _write_statistics(version, statistics.monthly_totals(ratings, time_zone))
    return version


def apply_rating_batch(new_ratings: DataFrame, location: str, batch_id: str) -> Version:
    """Merge new ratings into the published statistics without rescanning historical ratings.

    ``batch_id`` is committed together with the updated statistics, so applying a batch is
    idempotent. In the monthly tables, only the months present in the batch are rewritten.
    """
    target = VersionedFolder(new_ratings.sparkSession, location)
    current = target.current()
    if batch_id in current.note["deliveries"]:
        return current
    metadata = {"whole": current.number, "replaced": {}, **current.note}
    metadata["deliveries"] = [*metadata["deliveries"], batch_id]
    with (
        cached(statistics.monthly_totals(new_ratings, metadata["zone"])) as new_totals,
        target.publish(**metadata) as version,
    ):
        months_df = new_totals.selectExpr(
            "coalesce(string(year_month), 'NULL')"
        ).distinct()
        affected_months = [row[0] for row in months_df.collect()]
        month_versions = metadata["replaced"] | dict.fromkeys(
            affected_months, version.number
        )
        inherited = [
            (metadata["whole"], f"NOT ({_build_month_filter(month_versions)})")
        ] + [
            (
                source_version,
                _build_month_filter(
                    month
                    for month in month_versions
                    if month_versions[month] == source_version
                ),
            )
            for source_version in sorted(
                set(month_versions.values()) - {version.number}
            )
        ]
        version.note.update(
            replaced=month_versions,
            borrowed={t.name: inherited for t in _MONTHLY_TABLES},
        )
        old_totals = current.read(schemas.MONTHLY_TOTALS).filter(
            _build_month_filter(affected_months)
        )
        totals = statistics.sum_totals(
            old_totals.unionByName(new_totals), "product_id", "year_month"
        )
        _write_statistics(version, totals)
    return version


def _build_month_filter(months: Iterable[str]) -> str:
    return " OR ".join(f"year_month <=> {month}" for month in months) or "false"


def _write_statistics(version: Version, totals: DataFrame) -> None:
    version.write(schemas.MONTHLY_TOTALS, totals)
    updated_totals = replace(version, note={}).read(schemas.MONTHLY_TOTALS)
    all_totals = version.read(schemas.MONTHLY_TOTALS)
    version.write_all(
        {
            schemas.POPULAR_PRODUCTS: statistics.popular_products(all_totals),
            schemas.MONTHLY_POPULAR_PRODUCTS: statistics.monthly_popular_products(
                updated_totals
            ),
            schemas.AVERAGE_SCORES: statistics.average_scores(all_totals),
        }
    )


def read_overview(version: Version) -> DataFrame:
    """Join the three published rankings into one row per product and month."""
    overall = version.read(schemas.POPULAR_PRODUCTS).join(
        version.read(schemas.AVERAGE_SCORES), "product_id"
    )
    return statistics.monthly_overview(
        version.read(schemas.MONTHLY_POPULAR_PRODUCTS), overall
    )
