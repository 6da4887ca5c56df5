"""Micro-batch scoring against a similarity snapshot that may be much larger than the batch."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame

from shelfwise.operators import scoring
from shelfwise.operators.neighbours import Neighbours
from shelfwise.runtime import cached
from shelfwise.settings import ScoringSettings
from shelfwise.sources.keyed import LookupKeys

_MIN_EVENTS_PER_TASK = 500


@contextmanager
def scored_batch(
    events: DataFrame,
    event_count: int,
    neighbours: Neighbours,
    rated: DataFrame,
    recent: DataFrame,
    settings: ScoringSettings,
) -> Iterator[DataFrame]:
    """Yield ``events`` with a ``recs`` column. Write the result inside the ``with`` block.

    Events must be unique by user and product. The similarity snapshot is read by key, first for the
    rated products and then for their candidates.
    """
    requests = events.select(*scoring.REQUEST_KEYS)
    ranked_neighbours = lookup_product_lists(requests, "product_id", neighbours.ranked)
    num_tasks = 1 + event_count // _MIN_EVENTS_PER_TASK
    with cached(
        scoring.top_candidates(requests, ranked_neighbours, rated, settings, num_tasks)
    ) as candidates:
        candidate_neighbours = lookup_product_lists(
            candidates, "candidate_id", neighbours.by_id
        )
        evidence = scoring.candidate_evidence(
            candidates,
            recent,
            replace(neighbours, by_id=candidate_neighbours),
            settings,
        )
        yield scoring.with_lists(events, scoring.priority_scores(evidence))


def lookup_product_lists(
    df: DataFrame, column: str, similarity_lists: DataFrame
) -> DataFrame:
    """Filter ``similarity_lists`` to the product IDs in ``df[column]``."""
    return LookupKeys(df.select(column).distinct()).rows_of(
        similarity_lists, "product_id"
    )
