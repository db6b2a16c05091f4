"""Readers for the standard corpus tables, each a Parquet file or directory named ``<name>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Below this many bytes on disk, task startup overhead outweighs the extra parallelism.
_MIN_PARTITION_BYTES = 2**21


@dataclass(frozen=True)
class Corpus:
    spark: SparkSession
    folder: str

    def documents(self) -> DataFrame:
        """Read the documents table: ``doc_id, text, lang, source, n_chars``."""
        return _repartition_small_table(self._read("documents"), "doc_id")

    def labels(self) -> DataFrame:
        """Read the labels table: ``doc_id, quality, toxic``. Only some documents are labelled."""
        return self._read("labels")

    def pages(self) -> DataFrame:
        """Read the pages table: ``page_id, url, html``."""
        return self._read("pages")

    def embeddings(self) -> DataFrame:
        """Read the embeddings table: ``vec_id, embedding``."""
        return self._read("embeddings")

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{str(self.folder).rstrip('/')}/{name}.parquet")


def _repartition_small_table(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small table across cores, as it is usually one row group read by a single task."""
    n_bytes = int(str(df._jdf.queryExecution().analyzed().stats().sizeInBytes()))
    n_partitions = n_bytes // _MIN_PARTITION_BYTES + 1
    is_small = 1 < n_partitions <= df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_partitions, key) if is_small else df
