"""Command-line interface: ``python -m tasteloom <job> ...``."""

from __future__ import annotations

import argparse
import json
import logging
import sys
from collections.abc import Callable, Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tasteloom.models.store import convert_model, model_path
from tasteloom.plans import jobs
from tasteloom.plans.algorithms import list_algorithm_names, find_algorithm
from tasteloom.plans.games import register_game_algorithms
from tasteloom.plans.ingest import MALFORMED_POLICIES, quarantine_lines
from tasteloom.recommend.lists import DEFAULT_TOP_K
from tasteloom.recommend.requests import ITEMS_FOR_USER_FLAG, USERS_FOR_ITEM_FLAG
from tasteloom.session import build_session
from tasteloom.sources import feeds
from tasteloom.sources.lines import LINE_FORMATS, read_lines

Report = Iterable[dict]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, print its summary as JSON lines, and return the exit code."""
    register_game_algorithms()
    options = _argument_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tasteloom").setLevel(logging.INFO)
    try:
        for record in options.run(build_session(f"tasteloom {options.job}"), options):
            print(json.dumps(record))
    except (ValueError, FileNotFoundError, AnalysisException) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _check(spark: SparkSession, options: argparse.Namespace) -> Report:
    """Write every malformed line, with its file, line number and reason, to a new table."""
    lines = read_lines(spark, options.data_path, options.line_format)
    inputs = {options.algorithm: (lines, find_algorithm(options.algorithm).parser)}
    return _collect_records(
        quarantine_lines(inputs, options.output_path).groupBy("reason").count()
    )


def _train(spark: SparkSession, options: argparse.Namespace) -> Report:
    """Fit a model, save it to <base>/model, and report its error on held-out ratings."""
    result = jobs.run_training(
        spark, **_job_inputs(options), hold_out=not options.fit_all
    )
    return [{result.algorithm.metric.name: result.test_error}]


def _test(spark: SparkSession, options: argparse.Namespace) -> Report:
    """Report the saved model's error on all the given ratings."""
    return _collect_records(jobs.run_test(spark, **_job_inputs(options)))


def _recommend(spark: SparkSession, options: argparse.Namespace) -> Report:
    """Print the saved model's top-k items for a user, or top-k users for an item."""
    has_user = options.user is not None
    request = (
        (ITEMS_FOR_USER_FLAG, options.user)
        if has_user
        else (USERS_FOR_ITEM_FLAG, options.item)
    )
    return _collect_records(
        jobs.run_recommend(spark, options.base_path, request, options.k)
    )


def _answer(spark: SparkSession, options: argparse.Namespace) -> Report:
    """Score a Parquet table of requests with the saved model and write results to a new table."""
    requests = spark.read.schema(feeds.REQUESTS_SCHEMA).parquet(options.requests_path)
    responses = jobs.run_recommend(spark, options.base_path, requests, options.k)
    responses.write.parquet(options.output_path)
    top_ranked = spark.read.parquet(options.output_path).filter("rec_rank <= 1")
    return _collect_records(top_ranked.groupBy("status").count())


def _publish(spark: SparkSession, options: argparse.Namespace) -> Report:
    """Refresh the table of per-user top-k recommendations from the saved model."""
    published = jobs.publish_lists(
        spark, options.base_path, options.output_path, options.k
    )
    return _collect_records(published.changes.groupBy("action").count())


def _convert(spark: SparkSession, options: argparse.Namespace) -> Report:
    """Convert a native Spark ALS model and save it to <base>/model."""
    return [
        convert_model(
            spark, options.source_path, model_path(options.base_path)
        ).values()
    ]


def _argument_parser() -> argparse.ArgumentParser:
    positionals = {
        "algorithm": {
            "choices": list_algorithm_names(),
            "help": "how to parse, train and test",
        },
        "data_path": {"help": "a file, folder or glob of rating lines"},
        "base_path": {"help": "the folder that holds the model and the checkpoints"},
        "requests_path": {"help": "a table of request_id, mode_flag and raw_id"},
        "source_path": {"help": "the folder of the model to copy"},
        "output_path": {"help": "the table to write"},
    }
    parser = argparse.ArgumentParser(
        "tasteloom", description="Collaborative filtering on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True)

    def add_job(handler: Callable, *arguments: str) -> argparse.ArgumentParser:
        name = handler.__name__.lstrip("_")
        help_text = handler.__doc__
        job = subparsers.add_parser(name, help=help_text, description=help_text)
        job.set_defaults(run=handler)
        for argument in arguments:
            job.add_argument(argument, **positionals[argument])
        return job

    validate = add_job(_check, "algorithm", "data_path", "output_path")
    train = add_job(_train, "algorithm", "data_path", "base_path")
    test = add_job(_test, "algorithm", "data_path", "base_path")
    recommend = add_job(_recommend, "base_path")
    answer_requests = add_job(_answer, "base_path", "requests_path", "output_path")
    publish = add_job(_publish, "base_path", "output_path")
    add_job(_convert, "source_path", "base_path")

    for job in (validate, train, test):
        job.add_argument("--line-format", choices=LINE_FORMATS, default="text")
    for job in (train, test):
        job.add_argument("--on-malformed", choices=MALFORMED_POLICIES, default="fail")
    for job in (recommend, answer_requests, publish):
        job.add_argument(
            "-k", type=int, default=DEFAULT_TOP_K, help="the length of a list"
        )
    train.add_argument("--fit-all", action="store_true", help="hold no ratings out")
    target_group = recommend.add_mutually_exclusive_group(required=True)
    target_group.add_argument(
        ITEMS_FOR_USER_FLAG, dest="user", help="recommend items to this user"
    )
    target_group.add_argument(
        USERS_FOR_ITEM_FLAG, dest="item", help="recommend users for this item"
    )
    return parser


def _job_inputs(options: argparse.Namespace) -> dict[str, str]:
    return {
        "algorithm_name": options.algorithm,
        "data_path": options.data_path,
        "base_path": options.base_path,
        "line_format": options.line_format,
        "on_malformed": options.on_malformed,
    }


def _collect_records(summary: DataFrame) -> Report:
    return [row.asDict() for row in summary.collect()]
