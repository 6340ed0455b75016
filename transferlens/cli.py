"""Command-line interface: ``python -m transferlens COMMAND ...``.

Each command's options are derived from its function signature. A command prints one JSON line with
``success``, ``message`` and ``output``, and exits with 0 on success and 1 otherwise.
"""

import argparse
import datetime as dt
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from transferlens.functions.scores import Weights
from transferlens.functions.time import TICKS_PER_HOUR
from transferlens.jobs import (
    analyses,
    feature_store,
    models,
    rankings,
    searches,
    storage,
    streams,
)
from transferlens.jobs.outcome import Outcome, log
from transferlens.plans.catalog import PLANS
from transferlens.runtime.session import build_session
from transferlens.schema import MissingColumnsError
from transferlens.sources.stored_tables import TableLayoutError
from transferlens.sources.tables import UnknownFormatError

JOBS = (
    searches.search_transfers,
    searches.transfers_between_dates,
    searches.node_transfers,
    searches.list_nodes,
    searches.export_transfers,
    searches.answer_searches,
    searches.answer_lookups,
    rankings.rank_addresses,
    rankings.related_transfers,
    rankings.publish_ranking,
    rankings.rank_csv_exports,
    rankings.answer_rankings,
    analyses.sender_stats,
    analyses.hourly_activity,
    analyses.top_accounts,
    analyses.address_features,
    analyses.address_scores,
    analyses.top_nodes,
    analyses.graph_edges,
    analyses.repair_transfers,
    storage.load_csv_exports,
    storage.store_transfers,
    storage.merge_feed,
    storage.summarise_activity,
    feature_store.build_features,
    feature_store.refresh_features,
    models.classify_bots,
    models.classify_kinds,
    models.forecast_senders,
    models.forecast_payees,
    streams.stream,
)

OPTIONS = {
    "source": {
        "help": "CSV, JSON or Parquet files (csv:PATH names the format), a stored table or table:NAME"
    },
    "output": {"help": "folder for the results"},
    "data_dir": {"help": "dataset folder with one <table>.parquet per table"},
    "start": {"type": dt.date.fromisoformat, "help": "first UTC day, as YYYY-MM-DD"},
    "end": {"type": dt.date.fromisoformat, "help": "last UTC day, as YYYY-MM-DD"},
    "holdout_from": {
        "type": dt.date.fromisoformat,
        "help": "labels from this day on only measure quality",
    },
    "chain": {"help": "chain at either end; empty means every chain"},
    "address": {"help": "a whole address, matched exactly"},
    "limit": {"type": int, "help": "most rows to return"},
    "top_n": {"type": int, "help": "length of the top list"},
    "relative_error": {
        "type": float,
        "help": "standard error to reach in the top list, as a fraction; 0 is exact",
    },
    "weights": {
        "type": float,
        "nargs": 3,
        "metavar": ("AUTOMATION", "COUNT", "AMOUNT"),
        "help": "in percent",
    },
    "epoch_unit": {"choices": sorted(TICKS_PER_HOUR), "help": "unit of the timestamps"},
    "searches": {"help": "Parquet table of saved searches"},
    "lookups": {"help": "Parquet table of address lookups"},
    "rankings": {"help": "Parquet table of ranking requests"},
    "feed": {"help": "Parquet table of deliveries"},
    "labels": {"help": "Parquet table of address labels"},
    "job": {"choices": sorted(streams.STREAM_JOBS), "help": "the streaming job to run"},
    "landing": {"help": "folder in which new files arrive"},
    "interval": {"help": "keep running, with a batch this often (such as '1 minute')"},
    "files_per_batch": {"type": int, "help": "most files to take in one batch"},
}
TABLE_OPTIONS = ("searches", "lookups", "rankings", "feed", "labels")
PUBLISHERS = {"json": analyses.publish_records, "parquet": analyses.publish_table}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="transferlens", description="Spark analytics for token transfers."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in JOBS:
        _add_command(subparsers, job)
    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query over a dataset folder."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="NAME")
    for plan in PLANS.values():
        command_parser = _add_command(query_subparsers, plan.run)
        command_parser.add_argument("--output", required=True, **OPTIONS["output"])
        command_parser.add_argument(
            "--format", choices=sorted(PUBLISHERS), default="json"
        )
    return parser


def _add_command(subparsers, function: Callable) -> argparse.ArgumentParser:
    description = inspect.getdoc(function)
    command_parser = subparsers.add_parser(
        function.__name__, help=description.splitlines()[0], description=description
    )
    command_parser.set_defaults(function=function)
    _, *parameters = inspect.signature(function).parameters.values()
    for parameter in parameters:
        command_parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            required=parameter.default is parameter.empty,
            default=argparse.SUPPRESS,
            **OPTIONS[parameter.name],
        )
    return command_parser


def run(spark: SparkSession, args: argparse.Namespace) -> Outcome:
    options = dict(vars(args))
    function = options.pop("function")
    if "weights" in options:
        options["weights"] = Weights(*options["weights"])
    for name in options.keys() & TABLE_OPTIONS:
        options[name] = spark.read.parquet(options[name])
    if function in JOBS:
        return function(spark, **options)
    publish = PUBLISHERS[options.pop("format")]
    output = options.pop("output")
    return publish(function(spark, **options), output, function.__name__)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        result = run(spark or build_session(), args)
        summary = {
            "success": result.success,
            "message": result.message,
            "output": result.path,
        }
    except (
        MissingColumnsError,
        TableLayoutError,
        UnknownFormatError,
        FileExistsError,
        FileNotFoundError,
    ) as error:
        summary = {"success": False, "message": str(error), "output": None}
    print(json.dumps(summary, ensure_ascii=False))
    return 0 if summary["success"] else 1
