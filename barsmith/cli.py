"""Run a batch job, streaming job or named query on daily market bars."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, is_dataclass, replace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from barsmith import schemas
from barsmith.jobs import analysis, exports, ingest, loading, refresh, scoring, training
from barsmith.operators.bars import clean_bars, latest_bars_per_ticker
from barsmith.plans.catalog import describe_queries, named_queries
from barsmith.session import build_session
from barsmith.sources import layouts, locations
from barsmith.sources.tables import PERIODS, Table
from barsmith.streaming import bars as bar_streams
from barsmith.streaming import predictions as prediction_streams
from barsmith.streaming.deliveries import to_seed_bars
from barsmith.streaming.runner import StreamRunner


def query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    run_date: date,
    output: str | None = None,
) -> DataFrame:
    """Run a named query on a directory of input tables and show the result or save it as Parquet."""
    query_fn = named_queries()[name]
    kwargs = (
        {"run_date": run_date}
        if "run_date" in inspect.signature(query_fn).parameters
        else {}
    )
    result = query_fn(spark, data_dir, **kwargs)
    if output:
        result.write.parquet(output)
        return spark.read.parquet(output)
    return result


@dataclass(frozen=True)
class Command:
    """A CLI subcommand whose options are derived from its job's parameters.

    ``tables`` maps each output table parameter to its layout, and ``streamed`` names the input
    parameter that is read as a stream.
    """

    job: Callable
    tables: Mapping[str, layouts.TableLayout] = field(default_factory=dict)
    streamed: str | None = None

    @property
    def parameters(self) -> Sequence[inspect.Parameter]:
        return list(inspect.signature(self.job).parameters.values())


BARS_LAYOUTS = {"bars": layouts.BARS}
BARS_AND_FLAGS_LAYOUTS = BARS_LAYOUTS | {"flags": layouts.BACKFILL_FLAGS}
DELIVERED_BARS_LAYOUTS = {"bars": layouts.DELIVERED_BARS}
PREDICTIONS_LAYOUTS = {"predictions": layouts.PREDICTIONS}

COMMANDS = {
    "daily": Command(
        scoring.ingest_then_score, BARS_AND_FLAGS_LAYOUTS | PREDICTIONS_LAYOUTS
    ),
    "ingest": Command(ingest.ingest, BARS_AND_FLAGS_LAYOUTS),
    "resubmit": Command(ingest.resubmit, BARS_AND_FLAGS_LAYOUTS),
    "load-ticker": Command(ingest.load_ticker, BARS_LAYOUTS),
    "backfill": Command(ingest.backfill, BARS_AND_FLAGS_LAYOUTS),
    "catch-up": Command(
        ingest.catch_up, BARS_AND_FLAGS_LAYOUTS | {"run_log": layouts.RUN_LOG}
    ),
    "repair-gaps": Command(ingest.repair_gaps, BARS_LAYOUTS),
    "upsert-staged": Command(loading.upsert_staged, BARS_LAYOUTS),
    "upsert-csv": Command(loading.upsert_csv, BARS_LAYOUTS),
    "append-csv": Command(loading.append_csv, BARS_LAYOUTS),
    "load-csv": Command(loading.load_csv),
    "load-bulk-files": Command(loading.load_bulk_files),
    "fetch-csv": Command(exports.fetch_to_csv),
    "fetch-date-csv": Command(exports.fetch_dates_to_csv),
    "export-bars": Command(exports.export_bars),
    "refresh-features": Command(
        refresh.refresh_features, BARS_LAYOUTS | {"features": layouts.FEATURES}
    ),
    "train": Command(training.train_forest),
    "promote": Command(training.promote_forest),
    "tune": Command(training.tune_forest),
    "walk-forward": Command(training.walk_forward),
    "train-per-ticker": Command(training.train_ticker_forests),
    "train-logistic": Command(training.train_logistic),
    "score": Command(scoring.score, PREDICTIONS_LAYOUTS),
    "score-per-ticker": Command(
        scoring.score_per_ticker,
        BARS_LAYOUTS | {"predictions": layouts.TICKER_PREDICTIONS},
    ),
    "score-logistic": Command(
        scoring.score_logistic, {"predictions": layouts.LOGISTIC_PREDICTIONS}
    ),
    "analyze": Command(analysis.analyze, {"predictions": layouts.ANALYSIS_PREDICTIONS}),
    "analyze-uploads": Command(analysis.analyze_uploads),
    "stream-files": Command(
        bar_streams.ingest_files, DELIVERED_BARS_LAYOUTS, "landed_files"
    ),
    "stream-provider": Command(
        bar_streams.collect_provider_bars, BARS_LAYOUTS, "responses"
    ),
    "stream-freshness": Command(
        bar_streams.track_freshness, {"freshness": layouts.TICKER_FRESHNESS}, "staged"
    ),
    "stream-win-rate": Command(
        bar_streams.track_win_rate,
        DELIVERED_BARS_LAYOUTS | {"win_rates": layouts.DAILY_WIN_RATE},
        "staged",
    ),
    "stream-features": Command(
        bar_streams.track_latest_features,
        DELIVERED_BARS_LAYOUTS | {"features": layouts.LATEST_FEATURES},
        "staged",
    ),
    "stream-scores": Command(
        prediction_streams.score_arrivals, {"scores": layouts.LOGISTIC_SCORES}, "staged"
    ),
    "stream-accuracy": Command(
        prediction_streams.track_accuracy,
        {"seen": layouts.DISTINCT_PREDICTIONS, "accuracy": layouts.RUN_ACCURACY},
        "prediction_log",
    ),
    "query": Command(query),
}

INPUT_SCHEMAS = {
    "requests": schemas.INGEST_REQUESTS,
    "responses": schemas.PROVIDER_RESPONSES,
    "staged": schemas.STAGED_BARS,
    "prediction_log": schemas.PREDICTION_LOG,
    "bulk_files": schemas.BULK_FILES,
    "source": None,
}

OPTIONS = {
    "requests": {"help": "table or path of the fetch requests"},
    "responses": {
        "help": "table or path (Parquet or .json) of the provider's responses"
    },
    "staged": {"help": "table or path of the staging loads"},
    "prediction_log": {"help": "path of the logged predictions"},
    "history": {"help": "table or path of the bars to read"},
    "source": {
        "help": "table or path of bars, optionally with their own return and target"
    },
    "landed_files": {"help": "folder of bar CSV files, or a .parquet archive of them"},
    "uploads": {"help": "folder of analysts' CSV files, or a .parquet archive of them"},
    "bulk_files": {
        "help": "table or path of archived CSV files, each naming its table"
    },
    "namespace": {"help": "namespace of the tables to load into"},
    "csv": {"help": "CSV file or folder"},
    "table": {"help": "[namespace.]table to load into"},
    "landing": {"help": "folder for each run's plan and fetched CSV files"},
    "model": {"help": "folder of the stored model"},
    "output": {"help": "folder for the output files"},
    "reports": {"help": "folder for the reports"},
    "mode": {
        "help": "add to the table's contents or replace them",
        "choices": loading.WRITE_MODES,
    },
    "quoted_newlines": {
        "help": "allow line breaks within quoted fields",
        "action": "store_true",
    },
    "run_date": {
        "help": "the day of the run (default: today in UTC)",
        "type": date.fromisoformat,
    },
    "first_date": {"help": "the first day to run", "type": date.fromisoformat},
    "ticker": {"help": "the ticker to fetch"},
    "start": {
        "help": "the first day to fetch, together with --end",
        "type": date.fromisoformat,
    },
    "end": {"help": "the last day to fetch", "type": date.fromisoformat},
    "days": {"help": "fetch this many days up to yesterday", "type": int},
    "cutoff": {
        "help": "the first day that the new model must not see",
        "type": date.fromisoformat,
    },
    "first_cutoff": {
        "help": "if no model is stored, first store one trained up to this day",
        "type": date.fromisoformat,
    },
    "quarters": {"help": "how many finished quarters to score", "type": int},
    "tree_counts": {"help": "the numbers of trees to try", "type": int, "nargs": "+"},
    "depths": {"help": "the depths to try", "type": int, "nargs": "+"},
    "name": {
        "help": "a query listed below",
        "choices": sorted(named_queries()),
        "metavar": "NAME",
    },
    "data_dir": {"help": "folder that holds the input tables as <name>.parquet"},
}


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("barsmith").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(options.master)
    command = COMMANDS[options.command]
    job_args = [
        _resolve_argument(spark, command, parameter, options)
        for parameter in command.parameters
    ]
    _print_result(command.job(*job_args))


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="barsmith",
        description=__doc__,
        epilog="@FILE stands for the options in that file, one --option=value per line.",
        fromfile_prefix_chars="@",
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        description = inspect.getdoc(command.job).replace("``", "")
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=description,
            epilog=describe_queries() if command.job is query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for parameter in command.parameters:
            _add_options(subparser, command, parameter)
        if any(layout.time_column for layout in command.tables.values()):
            subparser.add_argument(
                "--period",
                choices=PERIODS,
                default="month",
                help="how a new table is partitioned",
            )
    return parser


def _add_options(
    parser: argparse.ArgumentParser, command: Command, parameter: inspect.Parameter
) -> None:
    name = parameter.name
    flag = f"--{parameter.name.replace('_', '-')}"
    if name in command.tables:
        parser.add_argument(
            flag, required=True, help="[namespace.]table, created if absent"
        )
    elif name == "run_date":
        parser.add_argument(flag, default=datetime.now(UTC).date(), **OPTIONS[name])
    elif name in OPTIONS:
        is_required = parameter.default is parameter.empty
        parser.add_argument(
            flag, required=is_required, default=parameter.default, **OPTIONS[name]
        )

    if name == "bars":
        parser.add_argument(
            "--seed-from", help="table or path of bars to start a new table with"
        )
    elif name == "responses" and name != command.streamed:
        parser.add_argument(
            "--bar-fields",
            nargs=4,
            default=schemas.PROVIDER_BAR_FIELDS,
            metavar=("TIME", "OPEN", "CLOSE", "VOLUME"),
            help="what JSON responses call the fields of a bar",
        )
    elif name == "history":
        parser.add_argument(
            "--last", type=int, help="use only each ticker's newest LAST bars"
        )
    elif name == "spec":
        parser.add_argument("--trees", type=int, default=parameter.default.n_trees)
        parser.add_argument("--depth", type=int, default=parameter.default.max_depth)
    elif name == "runner":
        parser.add_argument(
            "--checkpoint", required=True, help="folder for the stream's progress"
        )
        parser.add_argument(
            "--every", help='keep running at this interval, such as "5 minutes"'
        )


def _resolve_argument(
    spark: SparkSession,
    command: Command,
    parameter: inspect.Parameter,
    options: argparse.Namespace,
) -> object:
    """Resolve the value of a job parameter from the parsed CLI options."""
    name = parameter.name
    if name == "spark":
        return spark
    if name == "runner":
        return StreamRunner(options.checkpoint, options.every)
    if name == "spec":
        return replace(
            parameter.default, n_trees=options.trees, max_depth=options.depth
        )
    if name in command.tables:
        return _open_table(spark, name, command.tables[name], options)

    value = getattr(options, name)
    is_streaming = name == command.streamed
    if name == "responses" and not is_streaming:
        return locations.responses(spark, value, options.bar_fields)
    if name in INPUT_SCHEMAS:
        read_fn = locations.stream_rows if is_streaming else locations.read_rows
        return read_fn(spark, value, INPUT_SCHEMAS[name])
    if name == "history":
        bars = _read_bars(spark, value)
        return (
            latest_bars_per_ticker(bars, options.last).drop("recency")
            if options.last
            else bars
        )
    if name == "landed_files" and value:
        return locations.landed_files(spark, value, is_streaming)
    if name == "uploads":
        return locations.uploads(spark, value)
    return value


def _open_table(
    spark: SparkSession,
    name: str,
    layout: layouts.TableLayout,
    options: argparse.Namespace,
) -> Table:
    table = layout.open(
        spark, getattr(options, name), getattr(options, "period", "month")
    )
    if name == "bars" and options.seed_from:
        bars = _read_bars(spark, options.seed_from)
        table.seed(to_seed_bars(bars) if layout == layouts.DELIVERED_BARS else bars)
    return table


def _read_bars(spark: SparkSession, location: str) -> DataFrame:
    return clean_bars(locations.read_rows(spark, location, schemas.BARS))


def _print_result(result: object) -> None:
    if isinstance(result, training.TrainedForest):
        result = result.metrics
    if isinstance(result, DataFrame):
        result.show(truncate=False)
    elif result is not None:
        print(json.dumps(asdict(result) if is_dataclass(result) else result, indent=2))
