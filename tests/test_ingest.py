"""Tests for reading files and loading ratings. The malformed lines are synthetic."""

from __future__ import annotations

import bz2
import gzip

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql.functions import col

from tasteloom import MalformedLineError
from tasteloom.operators.dictionary import cast_to_code
from tasteloom.plans.ingest import load_ratings, encode_string_ids, quarantine_lines
from tasteloom.sources.lines import count_lines, read_lines
from tasteloom.sources.parsers import BOOK_PARSER
from tests.support import make_ratings_df, rows_of, settings


def test_reads_lines_unchanged_from_files_directories_and_globs(spark, tmp_path):
    lines = ["1,2,3", "", '  "é語"\t', "x" * 70_000]
    (tmp_path / "plain.txt").write_text("\n".join(lines))
    (tmp_path / "crlf.txt").write_bytes(
        "".join(f"{line}\r\n" for line in lines).encode()
    )
    (tmp_path / "packed.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    (tmp_path / "packed.bz2").write_bytes(bz2.compress("\n".join(lines).encode()))
    for path, n_files in {"": 4, "*.txt": 2, "packed.gz": 1}.items():
        counts = dict(count_lines(spark, f"{tmp_path}/{path}").collect())
        assert counts == dict.fromkeys(lines, n_files)


@pytest.mark.parametrize("name", ["absent.txt", "*.absent"])
def test_missing_path_raises(spark, tmp_path, name):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_lines(spark, f"{tmp_path}/{name}")


@pytest.fixture
def lines_with_header(spark, tmp_path):
    (tmp_path / "books.csv").write_text("reader,book,100%\n1,2,3\n1,2,3\n")
    return read_lines(spark, f"{tmp_path}/books.csv")


def test_malformed_line_raises_with_file_reason_and_content(
    lines_with_header, tmp_path
):
    with pytest.raises(
        MalformedLineError, match=r"books\.csv.*bad_user.*reader,book,100%"
    ):
        load_ratings(lines_with_header, BOOK_PARSER, f"{tmp_path}/base")


def test_set_aside_quarantines_malformed_lines_and_reads_from_checkpoint(
    lines_with_header, tmp_path
):
    loaded = load_ratings(
        lines_with_header, BOOK_PARSER, f"{tmp_path}/base", "set_aside"
    )
    assert rows_of(loaded.ratings.drop("line_id")) == [(1, 2, 3.0)] * 2
    assert rows_of(loaded.malformed["raw_line", "reason"]) == [
        ("reader,book,100%", "bad_user")
    ]
    assert all("/base/checkpoint/" in path for path in loaded.ratings.inputFiles())


def test_load_removes_checkpoints_of_earlier_completed_and_failed_loads(
    lines_with_header, tmp_path
):
    (unrelated_dir := tmp_path / "base/checkpoint/ratings-of-someone-else").mkdir(
        parents=True
    )
    load_ratings(lines_with_header, BOOK_PARSER, f"{tmp_path}/base", "set_aside")
    with pytest.raises(MalformedLineError):
        load_ratings(lines_with_header, BOOK_PARSER, f"{tmp_path}/base")
    loaded = load_ratings(
        lines_with_header, BOOK_PARSER, f"{tmp_path}/base", "set_aside"
    )
    assert loaded.ratings.count() == 2
    assert unrelated_dir.exists()
    assert len(list(unrelated_dir.parent.iterdir())) == 2


def test_unknown_options_raise(spark, lines_with_header, tmp_path):
    with pytest.raises(ValueError, match="policy"):
        load_ratings(lines_with_header, BOOK_PARSER, f"{tmp_path}/base", "ignore")
    with pytest.raises(ValueError, match="line format"):
        read_lines(spark, str(tmp_path), "csv")


def test_line_numbers_are_correct_across_file_splits(spark, tmp_path, either_way):
    malformed_by_file = {"long": [1, 77, 500, 1999], "short": [3]}
    for name, line_numbers in malformed_by_file.items():
        lines = [
            "oops" if n in line_numbers else f"{n},1,5"
            for n in range(1, line_numbers[-1] + 2)
        ]
        (tmp_path / f"{name}.csv").write_text("\n".join(lines))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        inputs = {"books": (read_lines(spark, f"{tmp_path}/*.csv"), BOOK_PARSER)}
        quarantined = rows_of(
            quarantine_lines(inputs, f"{tmp_path}/out")["source_file", "line_no"]
        )
    expected = [
        (f"{name}.csv", line_no)
        for name, line_numbers in malformed_by_file.items()
        for line_no in line_numbers
    ]
    assert [
        (path.rsplit("/", 1)[1], line_no) for path, line_no in quarantined
    ] == expected


def test_string_ids_are_encoded_in_byte_order(spark, tmp_path, either_way):
    names = ["A", "a", "a ", "e\u0301", "\u00e9", "\uffee", "🎲"]
    ratings = make_ratings_df(
        spark, [(name, "only", 1.0) for name in names[::-1] * 20], "string"
    )
    encoded = encode_string_ids(ratings, str(tmp_path))
    expected = [(name, code) for code, name in enumerate(names)]
    assert rows_of(encoded["user", "user_id"]) == sorted(expected * 20)
    assert rows_of(spark.read.parquet(f"{tmp_path}/user_id")) == expected
    assert rows_of(spark.read.parquet(f"{tmp_path}/item_id")) == [("only", 0)]


def test_cast_to_code_raises_on_int32_overflow(spark):
    with pytest.raises(SparkRuntimeException, match="too many distinct ids"):
        spark.range(2**31, 2**31 + 1).select(cast_to_code(col("id"))).collect()
