"""Read and write indexed WARC archives.

An archive is a directory of ``records/*.warc.gz`` and a Parquet ``index`` of every record's file,
offset, length, URL and digest. Each task attempt writes its own files, and only files referenced by
the committed index are read, so a lost executor cannot corrupt or duplicate a record.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import batched, chain

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    octet_length,
    sha1,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tasteloom.kernels.arrays import as_array
from tasteloom.limits import Limits
from tasteloom.llm.kernels import warc_records
from tasteloom.llm.kernels.warc_records import ByteRange
from tasteloom.llm.kernels.words import slices_by_size
from tasteloom.operators.skew import lookup_join
from tasteloom.sources.commits import Folder

_RECORD_FIELDS = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "record_type": pa.string(),
    "refers_to": pa.int64(),
}
_PAGES_SCHEMA = pa.schema(_RECORD_FIELDS | {"payload": pa.binary()})
_INDEX_SCHEMA = pa.schema(
    _RECORD_FIELDS
    | {"payload_bytes": pa.int64(), "payload_digest": pa.string()}
    | {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
)

_READ_BYTES = 2**22
_ROWS_PER_BATCH = 1000


@dataclass(frozen=True)
class Archive:
    """A WARC archive at ``path``, on a file system accessible to both Spark and PyArrow."""

    spark: SparkSession
    path: str

    def write(
        self,
        pages: DataFrame,
        min_revisit_bytes: int = 1000,
        captured_at: datetime | None = None,
        file_bytes: int = 2**30,
        gzip_level: int = 3,
    ) -> Archive:
        """Write one record per row of ``page_id, url, html``. Fails if the archive exists.

        The payload is the UTF-8 encoded HTML, or empty if null. Payloads of at least
        ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes a response
        record and the others become revisit records. Rows that share that id or have a null id are
        also responses. In the record header, a missing URL becomes ``about:blank`` and control
        characters are percent-encoded; the index keeps the original URL. Empty input produces an
        empty archive. Other columns are ignored.
        """
        payload = coalesce("html", lit("")).cast("binary")
        payloads = pages.select(
            col("page_id").cast("long").alias("page_id"),
            "url",
            payload.alias("payload"),
            octet_length(payload).cast("long").alias("payload_bytes"),
            sha1(payload).alias("payload_digest"),
        )
        originals = (
            payloads.where(col("payload_bytes") >= min_revisit_bytes)
            .groupBy("payload_digest")
            .agg(
                F.max(struct("page_id", "url")).alias("original"),
                count("*").alias("copies"),
            )
            .where(col("copies") > 1)
        )
        is_revisit = col("page_id") < col("original.page_id")
        records = lookup_join(
            payloads, originals.drop("copies"), "payload_digest", "left"
        ).withColumns(
            {
                "record_type": when(is_revisit, "revisit").otherwise("response"),
                "refers_to": when(is_revisit, col("original.page_id")),
                "refers_to_url": when(is_revisit, col("original.url")),
                "payload": when(is_revisit, None).otherwise(col("payload")),
            }
        )
        date = (
            f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        )
        write = partial(_write_files, self._records_uri(), date, file_bytes, gzip_level)
        index = records.drop("original").mapInArrow(
            write, from_arrow_schema(_INDEX_SCHEMA)
        )
        index.write.parquet(f"{self.path}/index")
        return self

    def index(self) -> DataFrame:
        return self.spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
            f"{self.path}/index"
        )

    def read(self, where: Column | None = None, max_gap: int = 2**16) -> DataFrame:
        """Read ``page_id, url, record_type, refers_to, payload`` for records matching ``where``.

        The predicate is applied to the index, and only the selected byte ranges are fetched; ranges
        at most ``max_gap`` bytes apart are coalesced into one read. A revisit record is returned
        with its response's payload, fetched by the same task to avoid shuffling payloads. A corrupt
        record fails the job with an error that identifies it.
        """
        index = self.index()
        selected = index if where is None else index.where(where)
        is_revisit = col("record_type") == "revisit"
        revisit_digests = selected.where(is_revisit).select("payload_digest").distinct()
        sources = (
            index.where(~is_revisit)
            .groupBy("payload_digest")
            .agg(F.min(struct(*ByteRange._fields)).alias("source"))
            .join(revisit_digests, "payload_digest")
        )
        n_bytes = (
            selected.agg(F.sum(col("length") + col("payload_bytes"))).first()[0] or 0
        )
        n_tasks = min(1 + n_bytes // _READ_BYTES, Limits.of(self.spark).max_tasks)
        byte_range = struct(*ByteRange._fields)
        fetch = partial(_read_pages, self._records_uri(), max_gap)
        return (
            lookup_join(selected, sources, "payload_digest", "left")
            .repartition(n_tasks, "file", floor(col("offset") / (_READ_BYTES // 8)))
            .sortWithinPartitions("file", "offset")
            .select("url", "payload_bytes", byte_range.alias("place"), "source")
            .withColumn("source", coalesce("source", "place"))
            .mapInArrow(fetch, from_arrow_schema(_PAGES_SCHEMA))
        )

    def _records_uri(self) -> str:
        return Folder(self.spark, self.path).uri_of("records")


def _write_files(
    folder_uri: str,
    date: str,
    file_bytes: int,
    level: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write the pages to new WARC files and yield their index rows."""
    fs, folder = FileSystem.from_uri(folder_uri)
    pages = (
        page
        for batch in batches
        for offset in range(0, len(batch), _ROWS_PER_BATCH)
        for page in batch.slice(offset, _ROWS_PER_BATCH).to_pylist()
    )

    def write_records() -> Iterator[dict]:
        for first_page in pages:
            name = f"{uuid.uuid4().hex}.warc.gz"
            fs.create_dir(folder)
            with fs.open_output_stream(f"{folder}/{name}", None, _READ_BYTES) as file:
                offset = file.write(
                    warc_records.build_warcinfo_record(name, date, level)
                )
                for page in chain([first_page], pages):
                    length = file.write(
                        warc_records.build_page_record(page, date, level)
                    )
                    yield page | {
                        "payload": None,
                        "file": name,
                        "offset": offset,
                        "length": length,
                    }
                    offset += length
                    if offset >= file_bytes:
                        break

    for index_rows in batched(write_records(), _ROWS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(index_rows), _INDEX_SCHEMA)


def _read_pages(
    folder_uri: str, max_gap: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset, length in slices_by_size(
            as_array(batch["payload_bytes"]), 2 * _READ_BYTES
        ):
            block = batch.slice(offset, length)
            record_ranges = [
                ByteRange(**fields) for fields in block["place"].to_pylist()
            ]
            payload_ranges = [
                ByteRange(**fields) for fields in block["source"].to_pylist()
            ]
            runs = warc_records.coalesce(
                record_ranges + payload_ranges, max_gap, _READ_BYTES
            )
            records = warc_records.read_runs(folder_uri, runs)
            columns = {
                "page_id": [records[r].number("Page-ID") for r in record_ranges],
                "url": block["url"],
                "record_type": [records[r].headers["WARC-Type"] for r in record_ranges],
                "refers_to": [
                    records[r].number("Refers-To-Page-ID") for r in record_ranges
                ],
                "payload": [records[r].payload for r in payload_ranges],
            }
            yield pa.record_batch(columns, _PAGES_SCHEMA)
