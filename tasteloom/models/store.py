"""Saving and loading models."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession

from tasteloom.models.base import Model
from tasteloom.models.factors import FactorModel
from tasteloom.session import map_concurrently
from tasteloom.sources.commits import CommitLog, Folder

# User and item factor directories of Spark's own ALS models: the legacy pyspark.mllib layout,
# followed by the pyspark.ml layout.
_SPARK_LAYOUTS = (("data/user", "data/product"), ("userFactors", "itemFactors"))


def model_path(base_path: str) -> str:
    return f"{base_path.rstrip('/')}/model"


def checkpoint_path(base_path: str) -> str:
    return f"{base_path.rstrip('/')}/checkpoint"


def save_model(
    spark: SparkSession, model: Model, path: str, keep_previous: bool = False
) -> None:
    """Save ``model`` to ``path``, replacing any existing or partially written model.

    The save ends with an atomic commit. Until then, or if the save is interrupted, loading returns
    the previous model. A model may be saved to the path that it was loaded from.

    After the commit, files from this process's earlier and interrupted saves are deleted, so any
    model loaded from them must be reloaded. ``keep_previous`` retains the replaced version until
    the next save, for active readers. For files left by other processes, see
    ``CommitLog.stale_folders``.
    """
    log = CommitLog(spark, path)
    previous = log.latest()
    folder = log.new_folder()
    tables = model.tables()

    def write_table(name: str) -> None:
        tables[name].write.parquet(f"{log.location(folder)}/{name}")

    list(map_concurrently(spark, write_table, tables))
    schemas = {name: table.schema.toDDL() for name, table in tables.items()}
    metadata = {
        "kind": model.kind,
        "values": model.values(),
        "notes": dict(model.notes),
    }
    log.commit(previous, [folder], tables=schemas, **metadata)
    log.data.free(
        keep=[folder, *(previous["folders"] if previous and keep_previous else ())]
    )


def load_model(spark: SparkSession, path: str) -> Model:
    """Load the model at ``path``, saved by ``save_model`` or by either of Spark's ALS packages."""
    log = CommitLog(spark, path)
    entry = log.latest()
    if entry is None:
        return _load_spark_model(spark, path)
    if entry["kind"] not in Model.kinds:
        raise ValueError(
            f"Import the class of {entry['kind']!r} models before loading {path}"
        )
    location = log.location(entry["folders"][0])
    tables = {
        name: spark.read.schema(schema).parquet(f"{location}/{name}")
        for name, schema in entry["tables"].items()
    }
    return (
        Model.kinds[entry["kind"]]
        .restore(tables, entry["values"])
        .noting(**entry["notes"])
    )


def load_factor_model(spark: SparkSession, path: str) -> FactorModel:
    model = load_model(spark, path)
    if not isinstance(model, FactorModel):
        raise ValueError(f"{path} holds a {model.kind!r} model, which has no vectors")
    return model


def load_model_notes(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Read the notes of the latest ``save_model`` commit at ``path`` without loading the model."""
    entry = CommitLog(spark, path).latest()
    return entry and entry["notes"]


def save_and_reload(spark: SparkSession, model: Model, path: str) -> Model:
    """Save a model and return the reloaded copy that downstream jobs will read."""
    save_model(spark, model, path)
    return load_model(spark, path)


def convert_model(spark: SparkSession, source: str, target: str) -> Model:
    """Copy a model in any supported layout to ``target`` in the current one, keeping the source."""
    return save_and_reload(spark, load_model(spark, source), target)


def _load_spark_model(spark: SparkSession, path: str) -> FactorModel:
    folder = Folder(spark, path)
    for user_dir, item_dir in _SPARK_LAYOUTS:
        if all(map(folder.exists, ("metadata", user_dir, item_dir))):
            if any(
                folder.exists(f"{subdir}/_temporary") for subdir in (user_dir, item_dir)
            ):
                raise FileNotFoundError(f"The model at {path} is only half written")
            metadata = json.loads(
                spark.read.text(f"{folder.path}/metadata").first().value
            )
            tables = {
                "users": spark.read.parquet(f"{folder.path}/{user_dir}"),
                "items": spark.read.parquet(f"{folder.path}/{item_dir}"),
            }
            return FactorModel.restore(tables, metadata)
    raise FileNotFoundError(f"There is no saved model at {path}")
