"""Train the factor model with alternating least squares (ALS).

The loss sums, over ratings, the squared error of the dot product plus ``reg_param`` times the
squared L2 norms of both vectors (Zhou et al., "Large-scale Parallel Collaborative Filtering for the
Netflix Prize", 2008). A sweep minimises it exactly for all users, then for all products.

``pyspark.ml`` fits the same model, but supports only 32-bit ids, cannot warm-start from stored
vectors, and solves a heavily rated product in a single task. Here a half-sweep is one cogroup:

* The rating blocks stay cached and are not reshuffled.
* Only vectors are shuffled, each once to every block that uses it.
* Each shard of a split id yields a small Gram matrix, and their sum gives the exact vector.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import numbers
from shelfwise.operators.arrow import release_memory, to_matrix, to_vectors
from shelfwise.operators.blocks import OPPOSITE_SIDE, PRODUCT, USER, RatingBlocks
from shelfwise.operators.joins import skew_join
from shelfwise.operators.least_squares import SOLUTION_SCHEMA, solve_block, solve_shares
from shelfwise.operators.model import FactorModel
from shelfwise.runtime import Scratch, distribute_blocks
from shelfwise.settings import ModelSettings

logger = logging.getLogger(__name__)


def training_triples(ratings: DataFrame) -> DataFrame:
    """Select ``(user_id, product_id, score)`` for finite scores, keeping duplicates."""
    return ratings.filter(numbers.is_finite("score")).select(
        "user_id", "product_id", "score"
    )


def train(
    ratings: DataFrame,
    settings: ModelSettings = ModelSettings(),
    block_rows: int | None = None,
) -> FactorModel:
    """Fit the model to all ratings with a finite score, using seeded random initialisation."""
    precision = "float32" if settings.single_precision else "float64"
    with RatingBlocks(
        ratings, vector_bytes(settings.rank, 1, precision), block_rows
    ) as blocks:
        solver = Solver(blocks, [settings.reg_param], precision)
        initial_vectors = solver.random_vectors(PRODUCT, settings.rank, settings.seed)
        return solver.model(*solver.fit(initial_vectors, settings.sweeps))


def fold_in(
    side: str, ratings: DataFrame, fixed_factors: DataFrame, reg_param: float
) -> DataFrame:
    """Fit the vectors of one side to ``ratings``, holding the other side fixed.

    Ratings with no match in ``fixed_factors`` are skipped; ``observation_count`` counts those used.
    """
    with build_blocks_for_known_ids(
        OPPOSITE_SIDE[side], ratings, fixed_factors, solved=[side]
    ) as blocks:
        solver = Solver(blocks, [reg_param])
        solved = solver.solve(
            side, solver.given_vectors(OPPOSITE_SIDE[side], fixed_factors)
        )
    return solver.factors(side, solved, "weight AS observation_count")


def build_blocks_for_known_ids(
    side: str,
    ratings: DataFrame,
    factors: DataFrame,
    solved: Sequence[str] = (USER, PRODUCT),
) -> RatingBlocks:
    """Build blocks from the ratings whose id on ``side`` has a vector in ``factors``."""
    join_key = f"{side}_id"
    rank_row = factors.selectExpr("size(features) AS rank").first()
    matched = skew_join(ratings, factors.select(join_key), [join_key], "left_semi")
    return RatingBlocks(
        matched, vector_bytes(rank_row.rank if rank_row else 1), sides=solved
    )


def vector_bytes(rank: int, n_models: int = 1, precision: str = "float64") -> int:
    return rank * n_models * np.dtype(precision).itemsize


@dataclass(frozen=True)
class Solver:
    """Runs ALS half-sweeps over ``blocks``, fitting one model per ``reg_params`` value at once.

    Vectors pass between the methods as ``(id, features, needed_in)``. Once solved, ``features``
    holds the vectors of all models, packed into bytes in the given ``precision``.
    """

    blocks: RatingBlocks
    reg_params: Sequence[float]
    precision: str = "float64"

    def random_vectors(self, side: str, rank: int, seed: int) -> DataFrame:
        """Generate initial vectors of roughly unit norm that depend only on the id and the seed.

        All components are positive. Scores are not centred, so this already captures the direction
        of the mean score and predicts much better after a few sweeps than symmetric initialisation.
        """
        uniform = numbers.uniform(seed, "id", "i")
        vector_expr = (
            f"transform(sequence(1, {rank}), i -> float({uniform} * sqrt(3 / {rank})))"
        )
        features_expr = f"flatten(array_repeat({vector_expr}, {len(self.reg_params)}))"
        routes = distribute_blocks(
            self.blocks.routes(side), "hash(id)", self.blocks.block_counts[side]
        )
        return routes.selectExpr("id", "needed_in", f"{features_expr} AS features")

    def given_vectors(self, side: str, factors: DataFrame) -> DataFrame:
        """Add block routing to ``factors``, which must cover every id of ``side`` in the blocks."""
        vectors = factors.selectExpr(f"{side}_id AS id", "features")
        return self.blocks.routes(side).join(vectors, "id")

    def solve(
        self, side: str, fixed: DataFrame, scratch: Scratch | None = None
    ) -> DataFrame:
        """Run one half-sweep: solve for ``side`` given the ``fixed`` vectors of the other side.

        Results are materialized pass by pass, which limits both the shuffle data on disk and the
        recomputation after an executor loss to a single pass.
        """
        reg_params = self.reg_params
        precision = self.precision
        ridge_counter = self._raised_ridges

        def solve_split_id(
            shards: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield from _accumulate_raised_ridges(
                solve_shares(shards, reg_params, precision), ridge_counter
            ).to_batches()

        initial_count = ridge_counter.value
        passes = (
            self.solve_blocks(side, fixed, subset)
            for subset in self.blocks.passes(side)
        )
        solved = (scratch or Scratch()).store(*passes)
        if count := ridge_counter.value - initial_count:
            logger.warning(
                "extreme scores forced a higher regularisation on %d vectors", count
            )
        if not self.blocks.has_split_ids(side):
            return solved
        merged = (
            solved.filter("partial")
            .groupBy("id")
            .applyInArrow(solve_split_id, SOLUTION_SCHEMA)
        )
        return solved.filter("NOT partial").unionByName(merged)

    def solve_blocks(
        self, side: str, fixed: DataFrame, subset: range | None = None
    ) -> DataFrame:
        """Build the cogroup of a half-sweep, for all blocks or a contiguous ``subset``.

        Split ids are returned as ``partial`` rows, one per shard.
        """
        reg_params = self.reg_params
        precision = self.precision
        ridge_counter = self._raised_ridges

        def solve_cogroup(block: pa.Table, vectors: pa.Table) -> pa.Table:
            release_memory()
            solutions = solve_block(block, vectors, reg_params, precision)
            release_memory()
            return _accumulate_raised_ridges(solutions, ridge_counter)

        blocks = self.blocks.of(side)
        routed = fixed.selectExpr("explode(needed_in) AS block", "id", "features")
        if subset and len(subset) < self.blocks.block_counts[side]:
            in_subset = F.col("block").between(subset[0], subset[-1])
            blocks = blocks.filter(in_subset)
            routed = routed.filter(in_subset)
        return (
            blocks.groupBy("block", "task")
            .cogroup(
                distribute_blocks(
                    routed, "block", self.blocks.block_counts[side]
                ).groupBy("block", "task")
            )
            .applyInArrow(solve_cogroup, SOLUTION_SCHEMA)
        )

    def fit(
        self, products: DataFrame, sweeps: int, exit_stack: ExitStack | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Run ``sweeps`` sweeps starting from ``products`` and return the user and product vectors.

        A side's vectors are freed once the other side has been solved from them and materialized.
        The final vectors are freed when ``exit_stack`` is closed.
        """
        exit_stack = exit_stack or ExitStack()
        vectors = {PRODUCT: products}
        scratch = {side: exit_stack.enter_context(Scratch()) for side in OPPOSITE_SIDE}
        for side in (USER, PRODUCT) * sweeps:
            scratch[side].free()
            vectors[side] = self.solve(
                side, vectors[OPPOSITE_SIDE[side]], scratch[side]
            )
        return vectors[USER], vectors[PRODUCT]

    @property
    def raised_ridges(self) -> int:
        """The number of linear systems so far that needed extra regularisation to be solvable."""
        return self._raised_ridges.value

    @cached_property
    def _raised_ridges(self) -> Accumulator:
        return self.blocks.pairs.sparkSession.sparkContext.accumulator(0)

    def model(self, users: DataFrame, products: DataFrame) -> FactorModel:
        return FactorModel(self.factors(USER, users), self.factors(PRODUCT, products))

    def factors(self, side: str, solved: DataFrame, *extra_columns: str) -> DataFrame:
        """Unpack solved vectors into the factor table schema."""
        precision = self.precision

        @F.arrow_udf("array<double>")
        def unpack(features: pa.Array) -> pa.Array:
            return to_vectors(to_matrix(features, precision).astype(np.float64))

        return solved.withColumn("features", unpack("features")).selectExpr(
            f"id AS {side}_id", "features", *extra_columns
        )

    def predict(
        self, pairs: DataFrame, users: DataFrame, products: DataFrame
    ) -> DataFrame:
        """Add ``predictions``, one per model, to the pairs whose ids both have a solved vector.

        Each pair is shuffled with its user vector, so users are processed one shard at a time.
        """
        n_models = len(self.reg_params)
        precision = self.precision

        @F.arrow_udf("array<double>")
        def dot_products(left: pa.Array, right: pa.Array) -> pa.Array:
            shape = (len(left), n_models, -1)
            left, right = (
                to_matrix(side, precision).reshape(shape) for side in (left, right)
            )
            return to_vectors(np.vecdot(left, right).astype(np.float64))

        def predict_shard(predicate: str) -> DataFrame:
            packed = FactorModel(
                users.selectExpr("id AS user_id", "features").filter(predicate),
                products.selectExpr("id AS product_id", "features"),
            )
            predictions = dot_products("user_vector", "product_vector").alias(
                "predictions"
            )
            return packed.with_vectors(pairs.filter(predicate)).select(
                *pairs.columns, predictions
            )

        n_shards = self.blocks.pass_count(pairs.count())
        predicates = (
            f"pmod(xxhash64(user_id), {n_shards}) = {shard}"
            for shard in range(n_shards)
        )
        return Scratch().store(*map(predict_shard, predicates))

    def loss_and_rmse(self, solved: DataFrame) -> tuple[float, float]:
        """Return a single model's loss and training RMSE from the half-sweep output ``solved``."""
        error, penalty = solved.selectExpr("sum(squared_error)", "sum(penalty)").first()
        rating_count, scatter = self._rating_count_and_scatter
        return scatter + error + penalty, math.sqrt((scatter + error) / rating_count)

    @cached_property
    def _rating_count_and_scatter(self) -> tuple[int, float]:
        return self.blocks.pairs.selectExpr("sum(weight)", "sum(scatter)").first()


def _accumulate_raised_ridges(
    solutions: pa.Table, ridge_counter: Accumulator
) -> pa.Table:
    ridge_counter.add(int(solutions["raised_ridges"].to_numpy().sum()))
    return solutions.drop_columns("raised_ridges")
