"""Tests that streaming jobs produce the same tables regardless of arrival order or restarts."""

from __future__ import annotations

import time
from datetime import UTC, datetime, timedelta

import pytest
from tasteloom.session import create_small_df
from tasteloom.sources import feeds
from tasteloom.sources.lines import stream_lines
from tasteloom.sources.parsers import MOVIE_PARSER
from tasteloom.streaming.ingest import LineIngest
from tasteloom.streaming.monitoring import DailyErrorMonitor
from tests.support import (
    make_factor_model,
    rows_of,
    make_toy_model,
)

NEW_YEAR = datetime(2024, 1, 1, tzinfo=UTC)


def test_new_text_files_are_ingested_exactly_once(spark, tmp_path):
    (input_dir := tmp_path / "inbox").mkdir()
    for name, text in {
        "a.tsv": "1\t2\t3\n1\t2\t3\nheader\n",
        "b.tsv": "\n",
        "c.tsv": "",
    }.items():
        (input_dir / name).write_text(text)
        job = LineIngest(spark, f"{tmp_path}/base", MOVIE_PARSER)
        job.run_available(stream_lines(spark, str(input_dir)))
    assert [row[1:] for row in rows_of(job.result())] == [
        (2, 1, 1, 1, 6.0),
        (0, 1, 0, 0, 0.0),
    ]


def test_late_events_are_counted_once_without_stateful_operators(spark, tmp_path):
    def append_events(*timestamps: datetime) -> None:
        events = [(ts.month, 1, 10, 5.0, ts, ts) for ts in timestamps]
        create_small_df(spark, events, feeds.RATING_EVENTS_SCHEMA).write.mode(
            "append"
        ).parquet(input_dir)

    input_dir = f"{tmp_path}/inbox"
    march_first = NEW_YEAR + timedelta(days=60)
    append_events(march_first)
    job = DailyErrorMonitor(spark, f"{tmp_path}/base", make_toy_model(spark))
    [query] = job.start(
        feeds.create_file_stream_reader(spark)
        .schema(feeds.RATING_EVENTS_SCHEMA)
        .parquet(input_dir)
    )
    try:
        for timestamps in ([NEW_YEAR, march_first], [NEW_YEAR]):
            query.processAllAvailable()
            append_events(*timestamps)
        query.processAllAvailable()
        assert not query.lastProgress.stateOperators
    finally:
        query.stop()
    assert rows_of(job.result()) == [
        (day.date(), 0, 0, 1, 1.0) for day in (NEW_YEAR, march_first)
    ]


def make_inaccurate_model(spark):
    vectors = {n: [0.1, n % 2 / 10, n % 3 / 10] for n in range(18)}
    return make_factor_model(spark, vectors, vectors)
