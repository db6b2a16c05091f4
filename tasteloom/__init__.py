"""Collaborative filtering on Spark: ingestion, training, evaluation and top-k recommendations."""

import sys

from pyspark import cloudpickle

from tasteloom.functions.metrics import MAE, RMSE, Metric
from tasteloom.models import (
    Als,
    FactorModel,
    GridSearch,
    Model,
    als_grid,
    load_model,
    save_model,
)
from tasteloom.plans.algorithms import Algorithm, register_algorithm
from tasteloom.plans.ingest import MalformedLineError
from tasteloom.plans.jobs import publish_lists, run_recommend, run_test, run_training
from tasteloom.recommend.lists import most_similar, recommend_items, recommend_users
from tasteloom.session import build_session
from tasteloom.sources.parsers import DelimitedParser, JsonParser

__all__ = [
    "MAE",
    "RMSE",
    "Algorithm",
    "Als",
    "DelimitedParser",
    "FactorModel",
    "GridSearch",
    "JsonParser",
    "MalformedLineError",
    "Metric",
    "Model",
    "als_grid",
    "build_session",
    "load_model",
    "most_similar",
    "publish_lists",
    "recommend_items",
    "recommend_users",
    "register_algorithm",
    "run_recommend",
    "run_test",
    "run_training",
    "save_model",
]

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
