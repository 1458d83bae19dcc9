"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from callworthy.campaign import CALL_THRESHOLD, DEFAULT_THRESHOLD
from callworthy.models.base import RecordScorer
from callworthy.models.bundle import ServingBundle
from callworthy.models.registry import ModelRegistry
from callworthy.models.stored import Champion
from callworthy.operators.splitting import TRAIN_PERCENT, VAL_PERCENT
from callworthy.plans.export import export_splits
from callworthy.plans.nightly import run_nightly
from callworthy.plans.scoring import score_leads
from callworthy.plans.training import publish_bundle
from callworthy.queries.catalogue import discover_queries
from callworthy.sources.tables import read_table_stream
from callworthy.sources.warehouse import Warehouse
from callworthy.streaming.requests import score_requests


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("callworthy").setLevel(logging.INFO)
    options.run(options)


def _list_queries(options: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, query in discover_queries().items():
        print(f"{name:31}{inspect.getdoc(query).splitlines()[0]}")


def _run_query(options: argparse.Namespace) -> None:
    """Run a ready-made query, and show its first rows or write all of them."""
    result_df = discover_queries()[options.name](
        _get_spark_session(options), options.data
    )
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=40)


def _run_nightly(options: argparse.Namespace) -> None:
    """Run or resume the chain from landed files to a retrained model and a drift check."""
    history_df = (
        _get_spark_session(options).read.parquet(options.run_history)
        if options.run_history
        else None
    )
    run_nightly(
        _get_warehouse(options),
        options.landing,
        history_df,
        stop_after=options.stop_after,
    ).show()


def _export_datasets(options: argparse.Namespace) -> None:
    """Write cleaned data and stratified train, validation and test sets."""
    export_splits(
        _get_warehouse(options), options.contacts, options.train, options.val
    ).groupBy("split").count().show()


def _train_bundle(options: argparse.Namespace) -> None:
    """Train six models on raw contacts and save the best as a serving bundle."""
    publish_bundle(_get_warehouse(options), options.contacts, options.bundle)


def _score_leads(options: argparse.Namespace) -> None:
    """Replace the scored-leads table by scores for the whole gold table."""
    score_leads(
        _get_warehouse(options), *_load_scorer_and_threshold(options, CALL_THRESHOLD)
    ).show()


def _serve_requests(options: argparse.Namespace) -> None:
    """Answer scoring requests as a stream."""
    requests_df = read_table_stream(
        _get_spark_session(options), options.data, "score_requests"
    )
    scorer, threshold = _load_scorer_and_threshold(options, DEFAULT_THRESHOLD)
    score_requests(
        _get_warehouse(options), requests_df, scorer, threshold, options.every
    ).awaitTermination()


def _get_spark_session(options: argparse.Namespace) -> SparkSession:
    spark_conf = {"spark.cleaner.referenceTracking.cleanCheckpoints": "true"}
    spark_conf |= dict(setting.split("=", 1) for setting in options.conf)
    return (
        SparkSession.builder.appName("callworthy").config(map=spark_conf).getOrCreate()
    )


def _get_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(_get_spark_session(options), options.warehouse, options.database)


def _load_scorer_and_threshold(
    options: argparse.Namespace, default_threshold: float
) -> tuple[RecordScorer, float]:
    if options.stored_models:
        scorer = Champion.load(_get_spark_session(options), options.stored_models)
        threshold = default_threshold
    else:
        registry = ModelRegistry(_get_warehouse(options))
        scorer = (
            ServingBundle.load(_get_spark_session(options), options.bundle)
            if options.bundle
            else registry.champion()
        )
        threshold = scorer.threshold
    return scorer, threshold if options.threshold is None else options.threshold


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="callworthy", description="Campaign propensity analytics on Spark."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    data, warehouse, contacts, model = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    data.add_argument("--data", required=True, help="folder of input tables")
    warehouse.add_argument(
        "--warehouse", required=True, help="folder for tables, models and reports"
    )
    warehouse.add_argument(
        "--database", help="catalog database in which to register the tables"
    )
    contacts.add_argument(
        "--contacts",
        required=True,
        help="raw contacts as Parquet, or as a .csv call history",
    )
    model_source = model.add_mutually_exclusive_group()
    model_source.add_argument(
        "--bundle", help="use this serving bundle instead of the registered champion"
    )
    model_source.add_argument(
        "--stored-models",
        help="use the champion_trees and stored_lookups tables in this folder",
    )
    model.add_argument(
        "--threshold", type=float, help="override the model's decision threshold"
    )

    add_command("list", _list_queries)
    query = add_command("query", _run_query, data)
    query.add_argument(
        "name",
        choices=discover_queries(),
        metavar="NAME",
        help="one of the names that list shows",
    )
    query.add_argument("--output", help="new folder for the result, as Parquet")
    nightly = add_command("nightly", _run_nightly, warehouse)
    nightly.add_argument("--landing", required=True, help="folder of landed exports")
    nightly.add_argument(
        "--run-history",
        help="Parquet log of earlier runs, which names the champion to beat",
    )
    nightly.add_argument(
        "--stop-after", type=int, metavar="N", help="run only the first N tasks"
    )
    export = add_command("export", _export_datasets, contacts, warehouse)
    export.add_argument(
        "--train",
        type=int,
        default=TRAIN_PERCENT,
        help="percent of the rows for training",
    )
    export.add_argument(
        "--val",
        type=int,
        default=VAL_PERCENT,
        help="percent of the rows for validation",
    )
    bundle = add_command("bundle", _train_bundle, contacts, warehouse)
    bundle.add_argument("--bundle", required=True, help="new folder for the bundle")
    add_command("score-leads", _score_leads, warehouse, model)
    serve = add_command("answer-requests", _serve_requests, data, warehouse, model)
    serve.add_argument(
        "--every",
        metavar="INTERVAL",
        help='keep running at this pace, such as "10 seconds"',
    )
    return parser
