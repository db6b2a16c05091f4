"""End-to-end tests for the main jobs on text files, through the Python API and the CLI."""

from __future__ import annotations

import json
from dataclasses import dataclass
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tasteloom import (
    MAE,
    Algorithm,
    DelimitedParser,
    MalformedLineError,
    Model,
    register_algorithm,
    run_recommend,
    run_test,
    run_training,
    save_model,
)
from tasteloom.cli import main
from tasteloom.plans.algorithms import find_algorithm
from tasteloom.session import create_small_df
from tasteloom.sources import feeds
from tests.support import planted_rating, rows_of, make_toy_model


@pytest.fixture
def movie_files(tmp_path) -> str:
    lines = [
        f"{u}\t{i}\t{planted_rating(u, i)}\t0\n"
        for u, i in product(range(40), range(30))
    ]
    (tmp_path / "a.tsv").write_text("".join(lines[:500]))
    (tmp_path / "b.tsv").write_text("".join(lines[500:]))
    return f"{tmp_path}/*.tsv"


@pytest.fixture
def run(spark, capsys):
    """Return a helper that runs a CLI command, asserts success and parses its JSON output."""

    def run_command(*args) -> list[dict]:
        assert main(list(map(str, args))) == 0
        return list(map(json.loads, capsys.readouterr().out.splitlines()))

    return run_command


def test_train_test_recommend_and_publish(spark, run, movie_files, tmp_path):
    base_dir = tmp_path / "base"
    [holdout_metrics] = run("train", "movielens-v2", movie_files, base_dir)
    [full_metrics] = run("test", "movielens-v2", movie_files, base_dir)
    assert full_metrics["n_lines"] == full_metrics["n_scored"] == 1200
    assert full_metrics["rmse"] < holdout_metrics["rmse"] < 0.3
    assert sorted(path.name for path in base_dir.iterdir()) == ["checkpoint", "model"]

    items = run("recommend", base_dir, "-i", 0, "-k", 5)
    assert [row["rec_rank"] for row in items] == [1, 2, 3, 4, 5]
    assert {row["item_id"] for row in items} == {0, 6, 12, 18, 24}
    assert {
        row["user_id"] % 6 for row in run("recommend", base_dir, "-u", 5, "-k", 6)
    } == {5}

    assert run("publish", base_dir, tmp_path / "lists") == [
        {"action": "insert", "count": 400}
    ]
    assert run("publish", base_dir, tmp_path / "lists") == [
        {"action": "keep", "count": 400}
    ]


def test_convert_and_answer(spark, run, tmp_path):
    save_model(spark, make_toy_model(spark), f"{tmp_path}/elsewhere")
    assert run("convert", tmp_path / "elsewhere", tmp_path) == [{"rank": 2}]
    requests = [(1, "-i", "1", None), (2, "-i", "9", None), (3, "-u", "10", None)]
    create_small_df(spark, requests, feeds.REQUESTS_SCHEMA).write.parquet(
        f"{tmp_path}/requests"
    )
    summary = run("answer", tmp_path, tmp_path / "requests", tmp_path / "answers")
    assert {row["status"]: row["count"] for row in summary} == {
        "ok": 2,
        "unknown_id": 1,
    }


def test_header_row_fails_training_unless_quarantined(
    spark, run, movie_files, tmp_path
):
    (tmp_path / "c.tsv").write_text("user\titem\trating\n")
    base_dir = f"{tmp_path}/base"
    with pytest.raises(MalformedLineError, match=r"c\.tsv"):
        run_training(spark, "movielens-v2", movie_files, base_dir)
    with pytest.raises(FileNotFoundError):
        run_test(spark, "movielens-v2", movie_files, base_dir)
    assert main(["train", "movielens-v2", movie_files, base_dir]) == 1
    summary = run("check", "movielens-v2", movie_files, tmp_path / "bad")
    assert summary == [{"reason": "bad_user", "count": 1}]

    run(
        "train",
        "movielens-v2",
        movie_files,
        base_dir,
        "--on-malformed",
        "set_aside",
        "--fit-all",
    )
    totals = run_test(
        spark, "movielens-v2", movie_files, base_dir, on_malformed="set_aside"
    ).first()
    assert (totals.n_lines, totals.n_input) == (1201, 1200)


@pytest.mark.parametrize(
    ("asked", "complaint"),
    [(("-x", 1), "bad mode"), (("-i", "one"), "bad id"), (("-u", 1), "unknown id")],
)
def test_single_invalid_request_fails_job(spark, tmp_path, asked, complaint):
    save_model(spark, make_toy_model(spark), f"{tmp_path}/model")
    with pytest.raises(ValueError, match=complaint):
        run_recommend(spark, str(tmp_path), asked)


def test_recommend_accepts_and_returns_string_ids(run, tmp_path):
    reviews = [
        {
            "reviewer": f"r{user}",
            "game": f"g{item}",
            "stars": planted_rating(user, item),
        }
        for user, item in product(range(6), range(6))
    ]
    (tmp_path / "games.jsonl").write_text("\n".join(map(json.dumps, reviews)))
    run("train", "games-v1", tmp_path / "games.jsonl", tmp_path, "--fit-all")
    assert run("recommend", tmp_path, "-i", "r5")[0]["item_id"] == "g5"


@dataclass(frozen=True)
class ConstantModel(Model):
    kind = "constant"

    value: float

    def predict(self, df, output_col="prediction"):
        return df.withColumn(output_col, lit(self.value))

    def tables(self):
        return {}

    def values(self):
        return {"value": self.value}

    @classmethod
    def restore(cls, tables, values):
        return cls(**values)


def test_every_pipeline_stage_is_customizable(spark, tmp_path):
    algorithm = Algorithm(
        parser=DelimitedParser(";"),
        split=lambda ratings: (
            ratings.filter("user_id = 1"),
            ratings.filter("user_id = 2"),
        ),
        trainer=lambda ratings: ConstantModel(ratings.agg(F.max("rating")).first()[0]),
        tester=lambda model, ratings: model.predict(ratings.filter("item_id = 1")),
        metric=MAE,
    )
    register_algorithm("optimist", algorithm)
    (tmp_path / "ratings").write_text("1;1;2\n1;2;4\n2;1;1\n2;2;4\n")
    result = run_training(spark, "optimist", f"{tmp_path}/ratings", str(tmp_path))
    assert result.model == ConstantModel(4.0, notes={"algorithm": "optimist"})
    assert result.test_error == 3.0
    assert rows_of(result.predictions()["side", "prediction"]) == [
        ("test", 4.0),
        ("train", 4.0),
    ]


def test_algorithm_registry_requires_exact_names_and_rejects_duplicates():
    for name in ("Books-v1", "books-v1 ", "books"):
        with pytest.raises(ValueError, match="Unknown algorithm"):
            find_algorithm(name)
    with pytest.raises(ValueError, match="already registered"):
        register_algorithm("books-v1", find_algorithm("movielens-v1"))
