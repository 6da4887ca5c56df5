"""Partition ratings into training blocks, once by user and once by product.

A block contains all ratings for its ids, so their vectors can be solved independently of other
blocks. A hot id with too many ratings for one block is split into shares across several blocks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from contextlib import AbstractContextManager, ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import numbers
from shelfwise.operators.joins import skew_join
from shelfwise.operators.least_squares import BLOCK_SCHEMA, prepare_block
from shelfwise.runtime import (
    cached,
    cores,
    distribute_blocks,
    materialize,
    eager_shuffle_cleanup,
    run_concurrently,
)

USER, PRODUCT = "user", "product"
OPPOSITE_SIDE = {USER: PRODUCT, PRODUCT: USER}

# Per-task memory budget for ratings and vectors. Below the minimum, task startup overhead
# outweighs the gain in parallelism.
_MAX_BLOCK_BYTES = 256 << 20
_MIN_BLOCK_BYTES = 4 << 20
_BYTES_PER_RATING = 64
_SAMPLED_ROWS_PER_SHARE = 200
_BLOCKS_PER_CORE_AND_PASS = 2
_STACK_IDS_EXPR = f"stack(2, '{USER}', user_id, '{PRODUCT}', product_id) AS (side, id)"


def aggregate_rating_pairs(ratings: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate each pair's finite scores into a count, mean and sum of squared deviations.

    A pair's squared error is ``scatter + weight * (score - prediction) ** 2``, so repeated ratings
    can be pre-aggregated before any other shuffle without changing the fit or its error.
    """
    return (
        ratings.filter(numbers.is_finite("score"))
        .groupBy("user_id", "product_id", *extra_keys)
        .agg(
            F.expr("count(*) AS weight"),
            F.expr("avg(score) AS score"),
            F.expr("count(*) * var_pop(score) AS scatter"),
        )
    )


class RatingBlocks(AbstractContextManager):
    """Rating blocks sized for vectors of ``vector_bytes``, cached within a ``with`` statement.

    Blocks are built only for the ``sides`` being solved.
    """

    def __init__(
        self,
        ratings: DataFrame,
        vector_bytes: int,
        block_rows: int | None = None,
        sides: Sequence[str] = (USER, PRODUCT),
    ) -> None:
        self._spark = ratings.sparkSession
        self._held = ExitStack()
        self._vector_bytes = vector_bytes
        self.pairs = materialize(aggregate_rating_pairs(ratings))
        self._degrees = self._degree_classes()
        self.pair_count = sum(num_pairs for _, num_pairs in self._degrees[USER])

        self.block_counts = {
            s: self._count_blocks(s, vector_bytes, block_rows) for s in OPPOSITE_SIDE
        }
        # An id's peers are all distinct, so each rating in a share needs its own peer vector.
        max_block_rows = block_rows or _MAX_BLOCK_BYTES // (
            vector_bytes + _BYTES_PER_RATING
        )
        self._shares = self._shares_of_hot_ids(share_rows=max(1, max_block_rows // 2))
        assigned_pairs = self._with_block(self._with_block(self.pairs, USER), PRODUCT)
        self._sides = {side: self._blocks_by(assigned_pairs, side) for side in sides}

    def __enter__(self) -> RatingBlocks:
        with ExitStack() as stack:
            cached_blocks = [
                stack.enter_context(cached(blocks)) for blocks in self._sides.values()
            ]
            run_concurrently(self._spark, *(blocks.count for blocks in cached_blocks))
            stack.enter_context(eager_shuffle_cleanup(self._spark))
            self._held = stack.pop_all()
        return self

    def __exit__(self, *exc_info) -> None:
        self._held.close()

    def of(self, side: str) -> DataFrame:
        """Return one row per ``block`` of a side, with the ``peer_ids`` whose vectors it needs."""
        return self._sides[side]

    def passes(self, side: str) -> list[range]:
        """Batch a side's blocks into passes to limit the replicated vectors on disk at one time."""
        num_blocks = self.block_counts[side]
        step = self._blocks_per_pass(OPPOSITE_SIDE[side])
        return [
            range(start, min(start + step, num_blocks))
            for start in range(0, num_blocks, step)
        ]

    def pass_count(self, num_copies: int) -> int:
        """Return the number of passes to join ``num_copies`` vectors with the product vectors."""
        pass_bytes = self._blocks_per_pass(PRODUCT) * _MAX_BLOCK_BYTES
        return max(1, math.ceil(num_copies * self._vector_bytes / pass_bytes))

    def _blocks_per_pass(self, source_side: str) -> int:
        """Size a pass in blocks. It scans all source vectors, so it may shuffle about as many."""
        num_cores = cores(self._spark)
        table_bytes = (
            sum(num_ids for num_ids, _ in self._degrees[source_side])
            * self._vector_bytes
        )
        num_waves = math.ceil(table_bytes / _MAX_BLOCK_BYTES / num_cores)
        return num_cores * max(_BLOCKS_PER_CORE_AND_PASS, num_waves)

    def has_split_ids(self, side: str) -> bool:
        return side in self._shares

    def routes(self, side: str) -> DataFrame:
        """Map each ``id`` of a side to the opposite side's blocks its vector is ``needed_in``."""
        return (
            self.of(OPPOSITE_SIDE[side])
            .selectExpr("block", "explode(peer_ids) AS id")
            .groupBy("id")
            .agg(F.expr("collect_list(block) AS needed_in"))
        )

    def _degree_classes(self) -> dict[str, list[tuple[int, int]]]:
        """Return each side's degree histogram as ``(id count, pair count)`` per log2 bucket."""
        histogram = (
            self.pairs.selectExpr(_STACK_IDS_EXPR)
            .groupBy("side", "id")
            .count()
            .groupBy("side", F.expr("floor(log2(count))"))
            .agg(F.expr("count(*) AS ids"), F.expr("sum(count) AS pairs"))
            .collect()
        )
        return {
            side: [(r.ids, r.pairs) for r in histogram if r.side == side]
            for side in OPPOSITE_SIDE
        }

    def _count_blocks(
        self, side: str, vector_bytes: int, block_rows: int | None
    ) -> int:
        """Choose a block count, in whole task waves, that keeps blocks within the size limit.

        Fewer blocks are preferred because each one replicates vectors. A block stores each distinct
        peer once, and a peer with ``n`` ratings is absent from a given block with probability
        ``(1 - 1 / num_blocks) ** n``.
        """

        def fits_size_limit(num_blocks: int) -> bool:
            if block_rows:
                return self.pair_count <= num_blocks * block_rows
            peer_vectors = sum(
                num_ids * (1 - (1 - 1 / num_blocks) ** (num_pairs / num_ids))
                for num_ids, num_pairs in self._degrees[OPPOSITE_SIDE[side]]
            )
            own_vectors = (
                sum(num_ids for num_ids, _ in self._degrees[side]) / num_blocks
            )
            num_ratings = self.pair_count / num_blocks
            return (
                peer_vectors + own_vectors
            ) * vector_bytes + num_ratings * _BYTES_PER_RATING <= _MAX_BLOCK_BYTES

        total_bytes = self.pair_count * (vector_bytes + _BYTES_PER_RATING)
        num_blocks = wave_size = max(
            1, min(cores(self._spark), math.ceil(total_bytes / _MIN_BLOCK_BYTES))
        )
        while not fits_size_limit(num_blocks):
            num_blocks += wave_size * math.ceil(num_blocks / wave_size / 16)
        return num_blocks

    def _shares_of_hot_ids(self, share_rows: int) -> dict[str, DataFrame]:
        """Return the hot ids and their number of ``shares``, for each side that has any.

        The fit is exact for any number of shares, so that number can be estimated from a sample.
        """
        mean_degrees = (
            num_pairs / num_ids
            for side in OPPOSITE_SIDE
            for num_ids, num_pairs in self._degrees[side]
        )
        if 2 * max(mean_degrees, default=0) <= share_rows:
            return {}
        sample_rate = min(1.0, _SAMPLED_ROWS_PER_SHARE / share_rows)
        uniform_expr = numbers.uniform(0, "user_id", "product_id")
        hot_ids = materialize(
            self.pairs.filter(f"{uniform_expr} < {numbers.double_literal(sample_rate)}")
            .selectExpr(_STACK_IDS_EXPR)
            .groupBy("side", "id")
            .agg(
                F.expr(f"ceil(count(*) / {round(sample_rate * share_rows)}) AS shares")
            )
            .filter("shares > 1")
        )
        by_side = {
            side: hot_ids.filter(f"side = '{side}'").drop("side")
            for side in OPPOSITE_SIDE
        }
        return {side: ids for side, ids in by_side.items() if not ids.isEmpty()}

    def _with_block(self, pairs: DataFrame, side: str) -> DataFrame:
        """Assign each pair to a block on one side, salting hot ids across adjacent blocks."""
        key = f"{side}_id"
        peer_key = f"{OPPOSITE_SIDE[side]}_id"
        if self.has_split_ids(side):
            share_counts = self._shares[side].toDF(key, "shares")
            pairs = skew_join(pairs, share_counts, [key], "left").fillna({"shares": 1})
        else:
            pairs = pairs.selectExpr("*", "1 AS shares")
        num_blocks = self.block_counts[side]
        base_block_expr = f"pmod(xxhash64({key}), {num_blocks})"
        salt_expr = f"pmod(xxhash64({key}, {peer_key}), shares)"
        return pairs.selectExpr(
            "* EXCEPT (shares)",
            f"CAST(({base_block_expr} + {salt_expr}) % {num_blocks} AS int) AS {side}_block",
            f"shares > 1 AS {side}_split",
        )

    def _blocks_by(self, assigned_pairs: DataFrame, side: str) -> DataFrame:
        side_pairs = assigned_pairs.selectExpr(
            f"{side}_block AS block",
            f"{side}_id AS id",
            f"{side}_split AS split",
            f"{OPPOSITE_SIDE[side]}_block AS peer_block",
            f"{OPPOSITE_SIDE[side]}_id AS peer_id",
            "weight",
            "score",
        )
        num_blocks = self.block_counts[side]
        grouped = distribute_blocks(side_pairs, "block", num_blocks).groupBy(
            "block", "task"
        )
        return distribute_blocks(
            grouped.applyInArrow(prepare_block, BLOCK_SCHEMA), "block", num_blocks
        )
