"""Dictionary encoding of string or wide integer ids as dense, collision-free 32-bit codes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, raise_error, when

from tasteloom.operators.ordering import with_position

MAX_CODE = 2**31 - 1


def cast_to_code(position: Column) -> Column:
    """Cast a position to a 32-bit code, failing the job on overflow."""
    overflow = raise_error(lit("There are too many distinct ids for 32-bit codes"))
    return when(position <= MAX_CODE, position.cast("int")).otherwise(overflow)


def build_dictionary(rows: DataFrame, column: str) -> DataFrame:
    """Return each distinct value as ``name``, with its position in ascending order as ``code``.

    Strings are sorted by their UTF-8 bytes.
    """
    names = rows.select(col(column).alias("name")).distinct()
    return with_position(names, ["name"], "code").withColumn(
        "code", cast_to_code(col("code"))
    )
