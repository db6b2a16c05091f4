"""Join wide lookup tables on several keys without reshuffling the enriched rows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from tasteloom.limits import Limits
from tasteloom.operators.skew import KeyProfile
from tasteloom.session import materialize

BLOCK_COLUMN = "_block"


class RowBlocks:
    """``rows`` hash-partitioned once on a non-skewed key, into blocks of about ``rows_per_block``.

    Joins, aggregations and windows whose keys include ``BLOCK_COLUMN`` do not reshuffle them.
    """

    def __init__(self, rows: DataFrame, profile: KeyProfile, rows_per_block: int):
        limits = Limits.of(rows.sparkSession)
        parallelism = min(limits.cores, limits.tasks_for(profile.n_rows))
        self._n_blocks = max(parallelism, math.ceil(profile.n_rows / rows_per_block))
        self._profile = profile
        self._numbered = materialize(self._with_block(rows))
        self.rows = self._dealt(self._numbered)

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        key: str,
        how: str = "inner",
        n_lookup_rows: float = math.inf,
    ) -> DataFrame:
        """Join the partitioned rows to ``lookup``, sending each lookup row once per block that needs it.

        When joining on the partition key, ``lookup`` is hashed directly to blocks, unless most of
        its rows would be unused. The key types must match, since different types hash differently.
        """
        same_key_type = lookup.schema[key].dataType == self.rows.schema[key].dataType
        if (
            [key] == self._profile.keys
            and same_key_type
            and n_lookup_rows <= 2 * self._profile.n_keys
        ):
            block_lookup = self._with_block(lookup)
        else:
            block_lookup = (
                self._dealt(self._numbered.select(BLOCK_COLUMN, key))
                .distinct()
                .join(lookup, key)
            )
        return rows.join(
            self._dealt(block_lookup).hint("shuffle_hash"), [BLOCK_COLUMN, key], how
        )

    def _with_block(self, rows: DataFrame) -> DataFrame:
        block_id = pmod(xxhash64(*self._profile.keys), lit(self._n_blocks))
        return rows.withColumn(BLOCK_COLUMN, block_id.cast("int"))

    def _dealt(self, rows: DataFrame) -> DataFrame:
        return rows.repartitionById(self._n_blocks, BLOCK_COLUMN)
