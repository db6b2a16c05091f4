"""Top singular values of a rating matrix, used to guide the choice of model rank.

They are the square roots of the eigenvalues of A'A, computed by restarted block Lanczos iteration.
The search subspace is a DataFrame with one row per item, so neither matrix dimension has to fit on
one machine; only fixed-size Gram matrices are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, concat, lit, stddev_pop

from tasteloom.kernels.packs import RatingPack
from tasteloom.limits import Limits
from tasteloom.models.als_input import AlsInput
from tasteloom.operators.matrix_rows import MatrixRows, both_sides
from tasteloom.operators.rating_blocks import can_pack, unpack_vectors
from tasteloom.operators.splits import DEFAULT_SEED
from tasteloom.operators.vector_table import (
    VectorTable,
    compute_gram_matrix,
    map_vectors,
)
from tasteloom.session import materialize, create_small_df

GramProduct = Callable[[VectorTable], DataFrame]

# Oversampling (extra vectors per block) and the number of blocks retained at each restart.
_EXTRA_DIRECTIONS = 22
_RETAINED_BLOCKS = 3
_MAX_STEPS = 100


def singular_values(
    matrix: DataFrame, count: int = 10, tolerance: float = 0.01
) -> DataFrame:
    """Compute the top singular values of the mean-centered ratings, within a relative tolerance.

    ``matrix`` must have one rating per user-item pair; unrated cells are 0. ``matrix_norm`` is the
    Frobenius norm, which can be used to compute the variance explained at a given rank.
    """
    spark = matrix.sparkSession
    moments = matrix.agg(F.count("*"), avg("rating"), stddev_pop("rating"))
    n_ratings, mean, stddev = moments.first()
    centered = matrix.withColumn("rating", col("rating") - lit(mean))
    by_user, by_item = both_sides(centered, reused=_is_small(matrix, n_ratings))
    count = min(count, by_user.profile.n_keys, by_item.profile.n_keys)
    values = np.zeros(count)
    if stddev:
        start = by_item.random_vectors(count + _EXTRA_DIRECTIONS, DEFAULT_SEED)
        with _gram_product(centered, by_user, by_item, start) as (multiply, block):
            eigenvalues = _top_eigenvalues(multiply, block, count, tolerance)
        values[: len(eigenvalues)] = np.sqrt(eigenvalues)
    rows = [
        (rank, float(value), stddev * n_ratings**0.5)
        for rank, value in enumerate(values, 1)
    ]
    return create_small_df(
        spark, rows, "sv_rank int, singular_value double, matrix_norm double"
    )


def _is_small(matrix: DataFrame, n_ratings: int) -> bool:
    return n_ratings <= Limits.of(matrix.sparkSession).task_rows


@contextmanager
def _gram_product(
    matrix: DataFrame, by_user: MatrixRows, by_item: MatrixRows, start: VectorTable
) -> Iterator[tuple[GramProduct, VectorTable]]:
    """Yield a function that multiplies by A'A, and ``start`` keyed by the item ids it expects.

    Large matrices are block-partitioned, so a vector is shuffled once per block, not per rating.
    """
    profiles = by_user.profile, by_item.profile
    if _is_small(matrix, by_user.profile.n_rows) or not all(map(can_pack, profiles)):
        yield lambda block: by_item.multiply(by_user.multiply(block)).rows, start
        return
    als_input = AlsInput.of(matrix)
    encoded = als_input.items.codec.encode(start.rows.toDF("item_id", "features"))
    with als_input.in_blocks(vector_bytes=8 * start.rank) as (user_blocks, item_blocks):

        def multiply(block: VectorTable) -> DataFrame:
            packed = item_blocks.pack_vectors(block.rows, np.float64)
            for side in (user_blocks, item_blocks):
                packed = side.apply(packed, RatingPack.times, np.float64)
            return unpack_vectors(packed, np.float64)

        yield multiply, start.with_rows(encoded.toDF("id", "features"))


def _top_eigenvalues(
    multiply: GramProduct, block: VectorTable, count: int, tolerance: float
) -> np.ndarray:
    """Find the top eigenvalues by expanding a basis B with Ritz residuals until convergence."""
    empty_array = array().cast("array<double>")
    state = block.rows.withColumns({"basis": empty_array, "image": empty_array})
    n_retained, previous = 0, None
    for _ in range(_MAX_STEPS):
        product = multiply(block).toDF("id", "product")
        basis_and_image = concat("basis", "features", "image", "product").alias("both")
        subspace = materialize(state.join(product, "id").select("id", basis_and_image))
        ritz = _RitzPairs.of(
            compute_gram_matrix(subspace, "both", 2 * (n_retained + block.rank))
        )
        if previous is not None and ritz.has_settled(previous, count, tolerance):
            return ritz.values[:count]

        n_retained, n_new = (
            min(n * block.rank, len(ritz.values)) for n in (_RETAINED_BLOCKS, 1)
        )
        restart_matrix = ritz.restart(n_retained, n_new)
        state = map_vectors(
            subspace, "both", "mixed", partial(np.dot, b=restart_matrix)
        ).select(
            "id",
            F.slice("mixed", 1, n_retained).alias("basis"),
            F.slice("mixed", n_retained + 1, n_retained).alias("image"),
            F.slice("mixed", 2 * n_retained + 1, n_new).alias("features"),
        )
        block = VectorTable(
            state.select("id", "features"), n_new, block.max_rows, block.id_bytes
        )
        previous = ritz
    raise ArithmeticError(f"The singular values did not settle in {_MAX_STEPS} steps")


@dataclass(frozen=True)
class _RitzPairs:
    """Rayleigh-Ritz eigenpair estimates for a basis B, in descending order of eigenvalue.

    Column i of ``weights`` holds the coefficients in B of the i-th unit Ritz vector, and
    ``residuals`` holds the residual norm of each pair.
    """

    values: np.ndarray
    weights: np.ndarray
    residuals: np.ndarray

    @classmethod
    def of(cls, gram: np.ndarray) -> _RitzPairs:
        """Build from the Gram matrix of [B, A'AB], dropping linearly dependent directions of B."""
        size = len(gram) // 2
        basis = gram[:size, :size]
        cross = gram[:size, size:]
        image = gram[size:, size:]
        norms = np.sqrt(np.where(basis.diagonal() > 0, basis.diagonal(), 1.0))
        eigvals, eigvecs = np.linalg.eigh(basis / np.outer(norms, norms))
        independent = eigvals > 1e-9 * eigvals[-1]
        orthonormal = (
            eigvecs[:, independent] / np.sqrt(eigvals[independent]) / norms[:, None]
        )
        values, vectors = np.linalg.eigh(
            orthonormal.T @ (cross + cross.T) / 2 @ orthonormal
        )
        values = values[::-1].clip(min=0)
        weights = orthonormal @ vectors[:, ::-1]
        residuals = np.sqrt(
            ((weights * (image @ weights)).sum(axis=0) - values**2).clip(min=0)
        )
        return cls(
            np.where(values > 1e-14 * values[0], values, 0.0), weights, residuals
        )

    def has_settled(self, previous: _RitzPairs, count: int, tolerance: float) -> bool:
        """Return whether the top ``count`` Ritz values have converged.

        The residual norm bounds the eigenvalue error, and taking the square root halves the
        relative error. Residuals far below the largest value are lost to rounding, so the
        estimates must also be stable between iterations.
        """
        count = min(count, len(self.values), len(previous.values))
        values = self.values[:count]
        largest = self.values[0]
        is_accurate = self.residuals[:count] <= 2 * tolerance * values + 1e-6 * largest
        is_stable = (
            abs(values - previous.values[:count])
            <= 2 * tolerance * values + 1e-13 * largest
        )
        return bool(np.all(is_accurate & is_stable))

    def restart(self, n_retained: int, n_new: int) -> np.ndarray:
        """Return the matrix mapping [B, A'AB] to retained vectors, their images and residuals."""
        retained = self.weights[:, :n_retained]
        leading = self.weights[:, :n_new]
        zeros = np.zeros_like(retained)
        return np.block(
            [
                [retained, zeros, -leading * self.values[:n_new]],
                [zeros, retained, leading],
            ]
        )
