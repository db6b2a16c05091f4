"""Tests for atomic, exactly-once persistence of models and tables."""

from __future__ import annotations

import json
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.ml.recommendation import ALS
from pyspark.mllib.recommendation import ALS as OlderALS
from pyspark.sql.functions import assert_true, rand

from tasteloom import FactorModel, load_model, save_model
from tasteloom.models import fit_biases, fit_item_means
from tasteloom.models.store import convert_model, load_factor_model, save_and_reload
from tasteloom.sources.commits import CommitLog
from tests.support import make_factor_model, make_ratings_df, rows_of, make_toy_model

RATINGS = [(1, 10, 5.0), (1, 20, 1.0), (2, 10, 4.0)]


def read_file_contents(folder: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}


def inject_failure(df):
    """Return a DataFrame that fails on evaluation to simulate an interrupted job."""
    return df.repartition(2).filter(assert_true(rand() > 2).isNull())


def test_save_replaces_model_atomically(spark, tmp_path):
    path = str(tmp_path)
    old_model = make_factor_model(spark, {9: [1]}, {99: [2]})
    new_model = make_toy_model(spark)
    save_model(spark, old_model, path)
    failing_model = FactorModel(
        new_model.users, new_model.items.with_rows(inject_failure(new_model.items.rows))
    )
    with pytest.raises(SparkRuntimeException):
        save_model(spark, failing_model, path)
    assert rows_of(load_model(spark, path).vectors()) == rows_of(old_model.vectors())

    save_model(spark, new_model, path)
    resaved_model = save_and_reload(spark, load_model(spark, path), path)
    assert (resaved_model.rank, rows_of(resaved_model.vectors())) == (
        2,
        rows_of(new_model.vectors()),
    )
    assert CommitLog(spark, path).stale_folders() == []


def test_save_deletes_only_stale_files_created_by_this_process(spark, tmp_path):
    for name in ("notes.txt", "data/notes.txt", f"data/{'0' * 32}/users/part-0"):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("not from this process")
    external_files = read_file_contents(tmp_path)
    path = str(tmp_path)
    model_in_use = save_and_reload(spark, make_toy_model(spark), path)
    save_model(spark, make_toy_model(spark), path, keep_previous=True)
    assert model_in_use.vectors().count() == 7
    save_model(spark, make_toy_model(spark), path)
    assert external_files.items() <= read_file_contents(tmp_path).items()
    assert len(list(tmp_path.glob("data/*/items"))) == 1


def test_save_rejects_glob_path_before_writing(spark, tmp_path):
    with pytest.raises(ValueError, match="looks like a pattern"):
        save_model(spark, make_toy_model(spark), f"{tmp_path}/run[1]/model")
    assert not any(tmp_path.iterdir())


@pytest.mark.parametrize(
    "trainer", [fit_item_means, lambda ratings_df: fit_biases(ratings_df, 2)]
)
def test_baseline_models_round_trip(spark, tmp_path, trainer):
    ratings_df = make_ratings_df(spark, RATINGS)
    model = trainer(ratings_df).noting(owner="nightly")
    loaded = save_and_reload(spark, model, tmp_path.as_uri())
    assert (type(loaded), loaded.notes) == (type(model), {"owner": "nightly"})
    assert rows_of(loaded.predict(ratings_df)) == rows_of(model.predict(ratings_df))
    with pytest.raises(ValueError, match="no vectors"):
        load_factor_model(spark, str(tmp_path))


def test_load_raises_on_missing_model(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no saved model"):
        load_model(spark, str(tmp_path))


def test_converts_spark_mllib_model(spark, tmp_path):
    mllib_model = OlderALS.train(
        spark.sparkContext.parallelize(RATINGS, 1), rank=2, iterations=2, seed=1
    )
    mllib_model.save(spark.sparkContext, f"{tmp_path}/old")
    original_files = read_file_contents(tmp_path / "old")
    converted = convert_model(spark, f"{tmp_path}/old", f"{tmp_path}/new")
    for row in converted.predict(make_ratings_df(spark, RATINGS)).collect():
        assert row.prediction == pytest.approx(
            mllib_model.predict(row.user_id, row.item_id)
        )
    assert read_file_contents(tmp_path / "old") == original_files


def test_loads_spark_ml_model(spark, tmp_path):
    ratings_df = make_ratings_df(spark, RATINGS)
    als = ALS(rank=2, maxIter=2, userCol="user_id", itemCol="item_id").setNumBlocks(1)
    ml_model = als.fit(ratings_df)
    ml_model.save(f"{tmp_path}/model")
    actual = rows_of(load_model(spark, f"{tmp_path}/model").predict(ratings_df))
    assert actual == [
        pytest.approx(row, rel=1e-5) for row in rows_of(ml_model.transform(ratings_df))
    ]


def test_load_raises_on_metadata_rank_mismatch(spark, tmp_path):
    model = make_toy_model(spark)
    model.users.rows.write.parquet(f"{tmp_path}/data/user")
    model.items.rows.write.parquet(f"{tmp_path}/data/product")
    (tmp_path / "metadata").mkdir()
    (tmp_path / "metadata/part-00000").write_text(
        json.dumps({"version": "1.0", "rank": 3})
    )
    with pytest.raises(ValueError, match="recorded rank is 3"):
        load_model(spark, str(tmp_path))


def test_rejects_mismatched_vector_lengths(spark):
    with pytest.raises(ValueError, match="differ in length"):
        make_factor_model(spark, {1: [1, 2]}, {1: [1]})


def test_rejects_conflicting_commit(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    log.commit(None, ["first"])
    with pytest.raises(FileExistsError):
        log.commit(None, ["second"])
    assert log.latest()["folders"] == ["first"]
