"""Helpers for adding columns to a DataFrame with an arbitrary schema."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.types import StructType

from tasteloom.kernels.arrays import as_array
from tasteloom.llm.kernels.words import slices_by_size
from tasteloom.operators.skew import lookup_join


def with_computed_columns(
    df: DataFrame,
    column: str,
    compute: Callable[[pa.Array], list],
    schema: str,
    block_size: int = 2**21,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to a string or array column.

    ``compute`` receives blocks of whole rows, about ``block_size`` bytes or elements each, and returns
    one array per output column. Existing columns with the same names are replaced. Does not shuffle.
    """
    return_type = StructType.fromDDL(schema)
    names = return_type.names

    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in _blocks(batch, block_size):
                yield pa.StructArray.from_arrays(compute(block), names)

    # Marked nondeterministic so the optimizer does not evaluate it again for a filter on its result.
    compute_udf = arrow_udf(compute_batches, return_type).asNondeterministic()
    temp_column = _unique_column_name(df, "computed")
    return (
        df.withColumn(temp_column, compute_udf(column))
        .withColumns({name: col(temp_column)[name] for name in names})
        .drop(temp_column)
    )


def with_lookup(df: DataFrame, key: Column, lookup_df: DataFrame) -> DataFrame:
    """Left join ``lookup_df`` where its first column equals ``key``, adding its other columns.

    Existing columns with the same names are replaced. Handles arbitrarily skewed join keys.
    """
    key_name, *value_columns = lookup_df.columns
    wrapped = df.select(
        row_as_struct(df, without=value_columns).alias("row"), key.alias(key_name)
    )
    return lookup_join(wrapped, lookup_df, key_name, "left").select(
        "row.*", *value_columns
    )


def filter_by_text(
    df: DataFrame, scorer: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Filter by ``condition`` on columns ``scorer`` derives from ``text``, keeping the input schema."""
    other_columns = [name for name in df.columns if name != "text"]
    aliases = {name: f"column_{i}" for i, name in enumerate(other_columns)}
    renamed = df.toDF(*(aliases.get(name, name) for name in df.columns))
    return scorer(renamed).filter(condition).select(renamed.columns).toDF(*df.columns)


def row_as_struct(df: DataFrame, without: list[str]) -> Column:
    """Pack the columns not in ``without`` into a struct to avoid clashes with temporary columns."""
    return struct(
        *(f"`{name.replace('`', '``')}`" for name in df.drop(*without).columns)
    )


def _unique_column_name(df: DataFrame, name: str) -> str:
    while name in map(str.lower, df.columns):
        name += "_"
    return name


def _blocks(values: pa.Array, block_size: int) -> Iterator[pa.Array]:
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    for offset, length in slices_by_size(
        as_array(length_fn(values).fill_null(0)), block_size
    ):
        yield values.slice(offset, length)
