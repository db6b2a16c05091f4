"""Fit factor models with alternating least squares (Zhou et al. 2008)."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tasteloom.kernels.packs import HalfStep
from tasteloom.limits import Limits
from tasteloom.models.als_input import AlsInput
from tasteloom.models.block_fit import fit_in_blocks
from tasteloom.models.catalog_fit import fit_small_catalog, has_small_catalog
from tasteloom.models.factors import FactorModel
from tasteloom.operators.matrix_rows import MatrixRows, both_sides
from tasteloom.operators.splits import DEFAULT_SEED
from tasteloom.operators.vector_table import VectorTable
from tasteloom.session import materialize, ensure_checkpoint_dir, create_small_df

# Multiplications per iteration needed to amortize the shuffle between one pair of blocks.
_WORK_PER_BLOCK_PAIR = 1.5e7

# A block holds its ratings in memory, as packed arrays.
_MAX_BLOCK_RATINGS = 50_000_000

# Each Spark ALS task keeps a buffer per pair of blocks, so much higher counts are infeasible.
_MAX_BLOCKS = 1024

# Spark's ALS shuffles a copy of each vector per block, which is cheap up to this many blocks.
_FEW_BLOCKS = 4


@dataclass(frozen=True)
class Als:
    """An ALS trainer with no bias terms and regularization weighted by each id's rating count.

    Setting ``implicit_alpha`` trains on implicit feedback; the input must then be distinct pairs
    with a rating of 1. Random initialization depends on ``seed`` and the number of ``blocks``. By
    default the block count is derived from the data and the rank, so results are reproducible
    across clusters. It is recorded in the model's notes.
    """

    rank: int = 50
    iterations: int = 20
    reg_param: float = 0.1
    implicit_alpha: float | None = None
    seed: int = DEFAULT_SEED
    blocks: int | None = None

    def __post_init__(self):
        if self.rank < 1 or self.iterations < 1 or self.reg_param <= 0:
            raise ValueError(
                f"The rank, iterations and penalty must all be positive in {self}"
            )

    def __call__(self, ratings: DataFrame) -> FactorModel:
        return self.fit(AlsInput.of(ratings))

    def fit(self, prepared: AlsInput) -> FactorModel:
        """Fit prepared ratings. Users are solved last, so their vectors are exactly optimal."""
        return self.fit_stages(prepared, [self.iterations])[self.iterations]

    def fit_stages(
        self, prepared: AlsInput, iteration_counts: Sequence[int]
    ) -> dict[int, FactorModel]:
        """Return the model fitted after each number of iterations in ``iteration_counts``.

        Spark's ALS keeps each id's ratings in one task and each block's in memory, and its shuffle
        grows with both the id and block counts. Large inputs are therefore trained on packed
        ratings, or on DataFrames if an id's ratings exceed one pack: its normal equations are then
        aggregated across shards and solved as one system. All strategies use the same
        initialization, so they produce the same model up to floating-point error.
        """
        blocks = self.blocks_for(prepared)
        step = HalfStep(self.reg_param, self.implicit_alpha)
        task_rows = Limits.of(prepared.coded.sparkSession).task_rows
        is_large = prepared.n_ratings > (task_rows if blocks <= _FEW_BLOCKS else 0)
        init_factors = partial(self._start, prepared)

        def build_model(users: DataFrame, items: DataFrame) -> FactorModel:
            return FactorModel(
                prepared.users.vectors(users, self.rank),
                prepared.items.vectors(items, self.rank),
            )

        if is_large and has_small_catalog(prepared, self.rank):
            fitted = fit_small_catalog(
                prepared, init_factors, step, self.rank, iteration_counts
            )
            models = [build_model(*fitted[n]) for n in iteration_counts]
        elif is_large and self.implicit_alpha is None and prepared.fits_packs:
            fitted = fit_in_blocks(
                prepared, init_factors, step, self.rank, iteration_counts
            )
            models = [build_model(*fitted[n]) for n in iteration_counts]
        elif prepared.has_hot_ids or prepared.n_ratings > blocks * _MAX_BLOCK_RATINGS:
            initial_factors = self.starting_users(prepared)
            trainers = (replace(self, iterations=n) for n in iteration_counts)
            models = [
                als._iterate_on_tables(prepared.ratings, initial_factors)
                for als in trainers
            ]
        else:
            models = [
                build_model(*self._fit_codes(prepared, prepared.coded, n))
                for n in iteration_counts
            ]
        return {
            n: model.noting(blocks=blocks) for n, model in zip(iteration_counts, models)
        }

    def blocks_for(self, prepared: AlsInput) -> int:
        """Return ``blocks``, or a power of two that scales with sqrt(work) and fits the ratings."""
        work = prepared.n_ratings * self.rank**2 + prepared.n_ids * self.rank**3 / 3
        compute_exponent = round(math.log2(max(work / _WORK_PER_BLOCK_PAIR, 1)) / 2)
        memory_exponent = math.ceil(
            math.log2(max(prepared.n_ratings / _MAX_BLOCK_RATINGS, 1))
        )
        return self.blocks or min(
            2 ** max(compute_exponent, memory_exponent), _MAX_BLOCKS
        )

    def starting_users(self, prepared: AlsInput) -> VectorTable:
        """Return the random initial user factors. Spark needs only the user ids to generate them."""
        users = prepared.coded.select(col("user_id").alias("id")).distinct()
        return prepared.users.vectors(self._start(prepared, users), self.rank)

    def _start(self, prepared: AlsInput, users: DataFrame) -> DataFrame:
        # ALS first fetches a single row, which would interrupt a Python worker producing the users.
        user_ids = materialize(users)
        dummy_ratings = user_ids.select("id", "id", lit(1.0)).toDF(
            "user_id", "item_id", "rating"
        )
        return self._fit_codes(prepared, dummy_ratings, iterations=0)[0]

    def _fit_codes(
        self, prepared: AlsInput, coded: DataFrame, iterations: int
    ) -> tuple[DataFrame, DataFrame]:
        spark = coded.sparkSession
        blocks = self.blocks_for(prepared)
        if not prepared.n_ratings:
            return (create_small_df(spark, [], "id int, features array<float>"),) * 2
        # ALS only truncates its lineage if the checkpoint directory is set.
        ensure_checkpoint_dir(spark)
        fitted = ALS(
            userCol="user_id",
            itemCol="item_id",
            ratingCol="rating",
            rank=self.rank,
            maxIter=iterations,
            regParam=self.reg_param,
            implicitPrefs=self.implicit_alpha is not None,
            alpha=self.implicit_alpha or 0.0,
            seed=self.seed,
            numUserBlocks=blocks,
            numItemBlocks=blocks,
        ).fit(coded)
        return fitted.userFactors, fitted.itemFactors

    def _iterate_on_tables(self, ratings: DataFrame, users: VectorTable) -> FactorModel:
        """Run ALS using joins and sorts, which spill to disk rather than hold ratings in memory."""
        by_user, by_item = both_sides(ratings, reused=self.iterations > 1)
        for _ in range(self.iterations):
            items = self._solve(by_item, users).materialized()
            users = self._solve(by_user, items).materialized()
        return FactorModel(users, items)

    def _solve(self, rows: MatrixRows, fixed_factors: VectorTable) -> VectorTable:
        if self.implicit_alpha is None:
            return rows.solve(fixed_factors, self.reg_param)
        return rows.solve_implicit(fixed_factors, self.reg_param, self.implicit_alpha)
