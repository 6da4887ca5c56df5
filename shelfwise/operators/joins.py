"""Joins on skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    also: str = "true",
) -> DataFrame:
    """Join on integer ``keys`` and the extra condition ``also``, letting Spark split hot keys.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle and no later step relies on that partitioning. Neither holds next to a ``groupBy`` on
    the same key, where these joins usually occur. Comparing the keys' bitwise complements produces
    the same matches but gives the join its own partitioning.

    Spark still broadcasts ``right`` if it is below the broadcast threshold.
    """
    aliases = {key: f"_matched_{key}" for key in keys}
    key_condition = " AND ".join(f"~{key} = ~{alias}" for key, alias in aliases.items())
    joined = left.join(
        right.withColumnsRenamed(aliases), F.expr(f"{key_condition} AND {also}"), how
    )
    return joined.drop(*aliases.values())
