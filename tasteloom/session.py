"""Helpers for the Spark session and the shared checkpoint directory for intermediate results."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Argument = TypeVar("Argument")
Result = TypeVar("Result")


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the library's jobs. ``spark-submit`` sets master and resources."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Iterative and streaming jobs build the same plans repeatedly.
        "spark.sql.codegen.cache.maxEntries": "1000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, made ready for checkpoints.

    Only a local session may fall back to a temporary folder: on a cluster, the other machines
    could not read it.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tasteloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def work_folder(spark: SparkSession, label: str) -> str:
    """Return a unique base path under the checkpoint directory for a job that was not given one."""
    return f"{ensure_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def batches_of(spark: SparkSession, n_bytes: int) -> Iterator[None]:
    """Limit this thread's Arrow batches so each ends with the row that reaches ``n_bytes``.

    Other threads are unaffected, and a session-level limit takes precedence.
    """
    sc = spark.sparkContext
    previous_limit = sc.getLocalProperty(_ARROW_BATCH_BYTES_KEY)
    sc.setLocalProperty(_ARROW_BATCH_BYTES_KEY, str(n_bytes))
    try:
        yield
    finally:
        sc.setLocalProperty(_ARROW_BATCH_BYTES_KEY, previous_limit)


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as tuning results, without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def map_concurrently(
    spark: SparkSession,
    job: Callable[[Argument], Result],
    arguments: Iterable[Argument],
    max_workers: int = 4,
) -> Iterator[Result]:
    """Run independent Spark jobs concurrently and yield their results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        # Each call gets its own copy of the caller's job group and other thread-local properties.
        calls = [
            (inheritable_thread_target(spark)(job), argument) for argument in arguments
        ]
        yield from pool.map(lambda call: call[0](call[1]), calls)
