"""Size limits used to choose a job's execution strategy."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.tasteloom.broadcastBytes"
TASK_ROWS = "spark.tasteloom.taskRows"

# Below this many rows, task startup overhead outweighs the extra parallelism.
_MIN_ROWS_PER_TASK = 20_000

# Exceeding both this many tasks per core and the shuffle partition count only fragments a shuffle.
_MAX_WAVES = 8


@dataclass(frozen=True)
class Limits:
    """Limits on broadcast size, task size and parallelism."""

    broadcast_bytes: int
    task_rows: int
    cores: int
    max_tasks: int

    @classmethod
    def of(cls, spark: SparkSession) -> Limits:
        """Read the session's limits. The broadcast limit defaults to 0 if auto-broadcast is off."""
        no_broadcast = spark.conf.get(
            "spark.sql.autoBroadcastJoinThreshold"
        ).startswith("-")
        cores = spark.sparkContext.defaultParallelism
        return cls(
            broadcast_bytes=int(
                spark.conf.get(BROADCAST_BYTES, str(0 if no_broadcast else 64 * 2**20))
            ),
            task_rows=int(spark.conf.get(TASK_ROWS, "500000")),
            cores=cores,
            max_tasks=max(
                int(spark.conf.get("spark.sql.shuffle.partitions")), _MAX_WAVES * cores
            ),
        )

    def can_broadcast(self, n_bytes: int) -> bool:
        return n_bytes <= self.broadcast_bytes

    def jobs_at_once(self, tasks_per_job: int) -> int:
        """Return the concurrency for jobs with short stages: 1 unless one job leaves cores idle."""
        return (
            1
            if tasks_per_job >= 2 * self.cores
            else math.ceil(2 * self.cores / tasks_per_job)
        )

    def tasks_for(self, n_rows: int, row_cost: float = 1.0) -> int:
        """Return a task count targeting ``task_rows`` rows each, or more tasks if idle cores help.

        ``row_cost`` is the cost per row relative to a plain aggregation. The count is capped at
        ``max_tasks``; beyond that tasks grow larger, so they must process their rows in blocks.
        """
        parallelism = min(self.cores, math.ceil(n_rows * row_cost / _MIN_ROWS_PER_TASK))
        return max(
            1, parallelism, min(self.max_tasks, math.ceil(n_rows / self.task_rows))
        )
