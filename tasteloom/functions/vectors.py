"""Vector arithmetic on ``array<double>`` columns of a known length."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    col,
    expr,
    hypot,
    lit,
    rint,
    transform,
    when,
    zip_with,
)

# Similarities that are equal to this many decimal places are tied. Ties are broken by id.
TIE_DECIMALS = 9

# With more terms, the whole-stage codegen method is too large for the JVM to compile.
_MAX_CODEGEN_TERMS = 20
_MAX_UNROLLED_TERMS = 128


def dot(left: str, right: str, rank: int) -> Column:
    """Return the dot product of two columns, summed from left to right.

    Unrolled terms are compiled, and run several times faster than Spark's interpreted array
    functions. Long vectors still use those functions for their last term: this excludes the
    projection from whole-stage code generation, which lets Spark split it into small methods.
    """
    if rank <= _MAX_CODEGEN_TERMS:
        n_unrolled = max(rank, 1)
    else:
        n_unrolled = rank - 1 if rank <= _MAX_UNROLLED_TERMS else 0
    terms = [f"get({left}, {dim}) * get({right}, {dim})" for dim in range(n_unrolled)]
    if n_unrolled < rank:
        terms.append(
            f"aggregate(sequence({n_unrolled}, {rank - 1}), 0d, "
            f"(total, dim) -> total + get({left}, dim) * get({right}, dim))"
        )
    return expr(" + ".join(["0d", *terms]))


def unit_vector(vector: str) -> Column:
    """L2-normalize a vector. Returns null for a zero vector, which has no direction."""
    return aggregate(
        vector,
        lit(0.0),
        lambda norm, value: hypot(norm, value),
        lambda norm: when(norm > 0, transform(vector, lambda value: value / norm)),
    )


def squared_distance(left: Column | str, right: Column | str) -> Column:
    diffs = zip_with(left, right, lambda a, b: a - b)
    return aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff)


def tie_key(column: str, decimals: int = TIE_DECIMALS) -> Column:
    """Return a sort key that compares values rounded to ``decimals`` decimal places."""
    return rint(col(column) * 10.0**decimals)
