"""Command-line interface: ``python -m partyframe COMMAND --option ...``. Options are derived from job signatures."""

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from partyframe.errors import TableNotFoundError
from partyframe.jobs import (
    bulk_import,
    convergence,
    coordinator_rounds,
    counter_replay,
    counter_state,
    csv_import,
    feature_statistics,
    file_import,
    landing_collect,
    latest_scores,
    layouts,
    model_tables,
    sample_ingest,
    score_ingest,
    score_preparation,
    score_report,
    streams,
    supervised,
    tasks,
    training,
    training_session,
)
from partyframe.session import get_session
from partyframe.storage.tables import read_stored


def run_query(spark: SparkSession, query: str, data_dir: str) -> DataFrame:
    """Run a predefined query from partyframe.plans."""
    module, _, name = query.partition(".")
    return getattr(importlib.import_module(f"partyframe.plans.{module}"), name)(
        spark, data_dir
    )


COMMANDS: dict[str, Callable[..., DataFrame]] = {
    "collect-files": landing_collect.run,
    "ingest-scores": score_ingest.run,
    "ingest-samples": sample_ingest.run,
    "import-table": bulk_import.run,
    "import-csv": csv_import.run,
    "import-files": file_import.run,
    "import-lines": file_import.run_lines,
    "infer-schema": file_import.run_schema_inference,
    "list-files": file_import.run_inventory,
    "prepare-scores": score_preparation.run,
    "report-scores": score_report.run,
    "sort-scores": layouts.sort_scores,
    "publish-scores": layouts.publish_scores,
    "merge-latest-scores": latest_scores.run,
    "run-tasks": tasks.run_arithmetic,
    "run-array-tasks": tasks.run_arrays,
    "replay-counters": counter_replay.run,
    "merge-counter-calls": counter_state.run,
    "shard-samples": layouts.shard_samples,
    "describe-features": feature_statistics.run,
    "estimate-quantiles": feature_statistics.run_quantiles,
    "train": training.run,
    "report-rounds": training.report_rounds,
    "converge": convergence.run,
    "session": training_session.run,
    "train-specs": model_tables.run_specs,
    "train-rosters": model_tables.run_rosters,
    "fit": supervised.run_regression,
    "holdout": supervised.run_holdout,
    "coordinate": coordinator_rounds.run,
    "stream-prepare-scores": streams.prepare_scores,
    "stream-party-statistics": streams.party_statistics,
    "stream-pass-rates": streams.pass_rates,
    "stream-counters": streams.answer_calls,
    "stream-coordinate": streams.coordinate,
    "list-awaited": streams.list_awaited,
    "stream-gradients": streams.local_gradients,
    "stream-predict": streams.predict,
    "query": run_query,
    "show": read_stored,
}

# Help text is keyed by parameter name, which has the same meaning across all jobs.
OPTION_HELP = {
    "calls": "Parquet location of the counter calls",
    "chunks": "Parquet location of the shared arrays' chunks",
    "columns": "the columns to keep; all by default",
    "condition": "the rows to keep, in SQL, such as 'score >= 80'",
    "counters": "Parquet location of the counters",
    "cutoff": "samples collected from this time on are held out",
    "data_dir": "folder that holds the input tables as NAME.parquet",
    "extension": f"format to read: {', '.join(file_import.READERS)}",
    "factor": "what each score is multiplied by",
    "file_format": f"format of the files: {', '.join(bulk_import.SUFFIXES)}",
    "files_per_load": "files per commit",
    "fraction": "share of the rows to sample",
    "inbox": "folder into which Parquet files are delivered",
    "interval": "keep running, with a batch this often, such as '1 minute'",
    "keep_updates": "also store every party's gradient in every round",
    "labelled": "learn to predict the samples' labels",
    "landing": "folder into which the parties deliver files, on any store; to read them, also a table of collect-files",
    "load_no": "number of this load; one that was applied before is skipped",
    "max_rounds": "most rounds to run",
    "minimum": "lowest scaled score that is kept",
    "name": "catalog name, as database.table",
    "noise": "deviation of the normal noise on predictions; 0 turns it off",
    "objects": "Parquet location of the shared objects",
    "output": "folder for the results",
    "parties": "Parquet location of the registry of parties",
    "pass_mark": "lowest scaled score that passes",
    "percentiles": "which percentiles to estimate",
    "piece_bytes": "several tasks share a larger Parquet file",
    "plain_mean": "let every party count equally, whatever its size",
    "query": "module and function, such as scores.top_five_scores",
    "rate": "learning rate",
    "robust": f"combine the gradients by their {' or '.join(training.ROBUST_REDUCERS)} and not by an average",
    "rounds": "rounds to run",
    "rule": "your own local rule, as module:name",
    "runs": "Parquet location of the training runs",
    "samples": "Parquet location of the parties' samples",
    "schema": "the records' columns, such as 'name string, score bigint'",
    "scores": "Parquet location of the parties' scores",
    "seed": "makes the random numbers repeatable",
    "selectors": "patterns with *, or folders ending in /, that choose the files",
    "sources": "files, folders or patterns with *",
    "specs": "Parquet location of the model specifications",
    "start": "starting weights",
    "suffix": "ending of the file names to read",
    "table": "location of a stored table",
    "target": "location of the table to add to",
    "tasks": "Parquet location of the task calls",
    "threshold": "a step shorter than this ends the training",
    "top": "number of best rows to list",
    "updates": "Parquet location of the gradient updates",
    "weights": "the model's weights",
    "width": "number of features",
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as its description."""
    parser = argparse.ArgumentParser(
        prog="partyframe", description="Spark jobs for data from many parties."
    )
    parser.add_argument(
        "--master", help="Spark master URL; by default the one given to spark-submit"
    )
    parser.add_argument(
        "--preview",
        type=int,
        default=20,
        metavar="ROWS",
        help="result rows to print (default: 20)",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and print the first rows of its result."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    master = options.pop("master")
    preview = options.pop("preview")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("partyframe").setLevel(logging.INFO)
    try:
        result = COMMANDS[command](
            get_session(f"partyframe {command}", master), **options
        )
    except (ValueError, TableNotFoundError, FileNotFoundError) as exc:
        parser.exit(1, f"{command}: {exc}\n")
    if preview:
        result.show(preview, truncate=60)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    annotation = parameter.annotation
    if annotation is bool:
        parser.add_argument(flag, action="store_true", help=OPTION_HELP[parameter.name])
        return
    required = parameter.default is parameter.empty
    default = None if required else parameter.default
    parser.add_argument(
        flag,
        type=(get_args(annotation) or [annotation])[0],
        nargs="+" if get_origin(annotation) is Sequence else None,
        required=required,
        default=default,
        help=OPTION_HELP[parameter.name]
        + ("" if default in (None, ()) else " (default: %(default)s)"),
    )
