"""Shared test helpers."""

from __future__ import annotations

import os
import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from tasteloom.limits import BROADCAST_BYTES, TASK_ROWS
from tasteloom.models import FactorModel
from tasteloom.session import create_small_df

# Matches plans with a Cartesian product, a row-at-a-time Python UDF or an unpartitioned window.
UNSCALABLE_PLAN_PATTERN = (
    r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
    r"|windowspecdefinition\([^,]* (ASC|DESC)"
)


def get_data_dir(scale: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def make_large_scale_settings(task_rows: int) -> dict[str, str]:
    """Return settings that force small inputs through the code paths for large, skewed data."""
    return {
        BROADCAST_BYTES: "0",
        TASK_ROWS: str(task_rows),
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": str(max(task_rows // 7, 2)),
    }


EDGE_CASE_SETTINGS = make_large_scale_settings(task_rows=60)


def parametrize_queries(*queries: Callable) -> pytest.MarkDecorator:
    """Run a test once per query, with the query's output available as the ``result`` fixture."""
    return pytest.mark.parametrize("query", queries)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def make_ratings_df(
    spark: SparkSession, rows: Sequence[tuple], id_type: str = "bigint"
) -> DataFrame:
    return create_small_df(
        spark, rows, f"user_id {id_type}, item_id {id_type}, rating double"
    )


def make_factors_df(
    spark: SparkSession, vectors: Mapping, id_type: str = "bigint"
) -> DataFrame:
    rows = [(key, list(map(float, vector))) for key, vector in vectors.items()]
    return create_small_df(spark, rows, f"id {id_type}, features array<double>")


def make_factor_model(
    spark: SparkSession, users: Mapping, items: Mapping
) -> FactorModel:
    return FactorModel.from_tables(
        make_factors_df(spark, users), make_factors_df(spark, items)
    )


def make_toy_model(spark: SparkSession) -> FactorModel:
    """Build a model small enough to score by hand. Items 20 and 40 have identical factors."""
    users = {1: [1, 0], 2: [0, 2], 3: [1, 1]}
    return make_factor_model(
        spark, users, {10: [4, 1], 20: [2, 2], 30: [1, 0.5], 40: [2, 2]}
    )


def planted_rating(user: int, item: int) -> float:
    """Return an entry of a synthetic rank-3 rating matrix with values from 1 to 5."""
    return (
        3.0
        + (user % 3 - 1) * (item % 3 - 1)
        + (2 * (user % 2) - 1) * (2 * (item % 2) - 1)
    )


def rows_of(table: DataFrame) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    return sorted(
        map(tuple, table.collect()), key=lambda row: [(v is not None, v) for v in row]
    )


def get_physical_plan(table: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        table.explain("formatted")
    return output.getvalue()


def capture_physical_plans(build_df: Callable[[], DataFrame]) -> str:
    """Return the physical plans of the ``build_df`` result and its checkpoints on this thread."""
    plans = []
    calling_thread = threading.current_thread()
    original_checkpoint = ClassicDataFrame.checkpoint

    def capture_and_checkpoint(df: DataFrame) -> DataFrame:
        if threading.current_thread() is calling_thread:
            plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    with patch.object(ClassicDataFrame, "checkpoint", capture_and_checkpoint):
        plans.append(get_physical_plan(build_df()))
    return "\n".join(plans)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB, with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(table_path)).create_view(table_path.stem)
        return conn.sql(sql).to_arrow_table()


def to_pandas(data: DataFrame | pa.Table) -> pd.DataFrame:
    return (data.toArrow() if isinstance(data, DataFrame) else data).to_pandas()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and small floating-point errors."""
    actual = _normalize_for_comparison(actual)
    expected = _normalize_for_comparison(expected)
    assert actual.schema == expected.schema
    assert len(actual) == len(expected)
    for field in actual.schema:
        left, right = actual[field.name], expected[field.name]
        if _is_inexact(field.type):
            assert left.is_null() == right.is_null(), field.name
            left, right = left.drop_null().to_pylist(), right.drop_null().to_pylist()
            np.testing.assert_allclose(
                left, right, rtol=1e-9, atol=1e-9, err_msg=field.name
            )
        else:
            mismatches = [
                (a, b) for a, b in zip(left.to_pylist(), right.to_pylist()) if a != b
            ]
            assert (
                not mismatches
            ), f"{field.name}: {len(mismatches)} differ, as in {mismatches[:3]}"


def _is_inexact(dtype: pa.DataType) -> bool:
    return pa.types.is_floating(dtype) or pa.types.is_list(dtype)


def _normalize_for_comparison(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    fields = [
        (field.name, pa.int64() if pa.types.is_timestamp(field.type) else field.type)
        for field in table.schema
    ]
    exact_first = sorted(fields, key=lambda field: _is_inexact(field[1]))
    sort_keys = [
        (name, "ascending")
        for name, dtype in exact_first
        if not pa.types.is_list(dtype)
    ]
    return table.cast(pa.schema(fields)).sort_by(sort_keys)
