"""Pseudorandom values hashed from row ids, stable across partitioning, row order and retries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, sequence, shiftrightunsigned, transform, xxhash64


def uniform_draw(salt: str, *ids: Column | str) -> Column:
    """Return a uniform value in [0, 1). Different salts give independent draws."""
    return shiftrightunsigned(xxhash64(lit(salt), *ids), 11) / float(2**53)


def random_vector(salt: str, key: str, n_dims: int) -> Column:
    """Return a pseudorandom vector per ``key`` value, with an expected squared norm of 1."""
    dims = sequence(lit(1), lit(n_dims))
    scale = (12 / n_dims) ** 0.5
    return transform(dims, lambda dim: (uniform_draw(salt, key, dim) - 0.5) * scale)
