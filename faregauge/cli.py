"""Command-line interface."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregauge import jobs, storage
from faregauge.functions.cells import iso_time
from faregauge.models.linear import NoTrainingData
from faregauge.models.mllib import export_model, export_regression
from faregauge.models.registry import get_current_model
from faregauge.models.store import UnusableModel, load_model, save_model
from faregauge.operators.frames import session_settings
from faregauge.operators.windows import SLIDING, Windowing
from faregauge.plans import (
    audits,
    fare_training,
    ingest,
    retraining,
    scoring,
    serving,
    trend_training,
    trends,
)
from faregauge.sources.feed import FEED_FORMATS, encode_rides
from faregauge.sources.history import write_history_csv
from faregauge.sources.synthetic import generate_rides
from faregauge.streaming.sinks import run


def table_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the built-in jobs that run on a directory of tables, keyed by name."""
    return {
        name: function
        for module in (
            ingest,
            audits,
            fare_training,
            trend_training,
            retraining,
            scoring,
            trends,
            serving,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Spark is configured as usual, through `spark-submit` or `spark-defaults.conf`."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command is _list_jobs:
        _list_jobs()
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("faregauge").setLevel(logging.INFO)
    spark = SparkSession.builder.appName("faregauge").getOrCreate()
    try:
        # Results do not depend on the session time zone, but printed timestamps should match those in the feed.
        with session_settings(spark, {"spark.sql.session.timeZone": "UTC"}):
            arguments.command(spark, arguments)
    except (FileNotFoundError, FileExistsError, UnusableModel, NoTrainingData) as error:
        raise SystemExit(f"faregauge: {error}") from error


def _serve_fares(spark: SparkSession, arguments: argparse.Namespace) -> None:
    run(
        jobs.start_fare_job(
            spark, *_locations(arguments), options=_run_options(arguments)
        ).query
    )


def _serve_trend(spark: SparkSession, arguments: argparse.Namespace) -> None:
    try:
        windowing = Windowing(arguments.window, arguments.slide, arguments.delay)
    except ValueError as error:
        raise SystemExit(f"faregauge: {error}") from error
    run(
        jobs.start_trend_job(
            spark, *_locations(arguments), windowing, options=_run_options(arguments)
        ).query
    )


def _locations(arguments: argparse.Namespace) -> tuple[str | None, str, str, str]:
    return arguments.history, arguments.model, arguments.feed, arguments.output


def _run_options(arguments: argparse.Namespace) -> jobs.RunOptions:
    max_files = getattr(arguments, "max_files_per_batch", None)
    return jobs.RunOptions(
        arguments.retrain,
        arguments.follow,
        arguments.every,
        max_files,
        arguments.feed_format,
    )


def _train(spark: SparkSession, arguments: argparse.Namespace) -> None:
    train = (
        jobs.ensure_fare_model if arguments.kind == "fare" else jobs.ensure_trend_model
    )
    train(spark, arguments.history, arguments.model, replace=True)


def _export(spark: SparkSession, arguments: argparse.Namespace) -> None:
    _require_path_absent(spark, arguments.output)
    export = export_regression if arguments.format == "regression" else export_model
    export(spark, load_model(spark, arguments.model), arguments.output)


def _deploy(spark: SparkSession, arguments: argparse.Namespace) -> None:
    save_model(
        spark,
        get_current_model(spark.read.parquet(arguments.registry)),
        arguments.model,
    )


def _generate(spark: SparkSession, arguments: argparse.Namespace) -> None:
    _require_path_absent(spark, arguments.output)
    rides = generate_rides(
        spark,
        arguments.rides,
        arguments.seed,
        rides_per_second=arguments.rides_per_second,
    )
    if arguments.format == "csv":
        write_history_csv(rides, arguments.output)
    else:
        encode_rides(
            rides.withColumn("event_time", iso_time(F.col("ride_timestamp")))
        ).write.text(arguments.output)


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job = table_jobs()[arguments.job]
    if arguments.output and "output" not in inspect.signature(job).parameters:
        raise SystemExit(
            f"faregauge: {arguments.job} takes no --output; use --save to keep its result"
        )
    if arguments.save:
        _require_path_absent(spark, arguments.save)
    result = job(
        spark,
        arguments.data,
        **({"output": arguments.output} if arguments.output else {}),
    )
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        result.show(truncate=False)


def _list_jobs() -> None:
    for name, job in table_jobs().items():
        print(f"{name:34}{inspect.getdoc(job).splitlines()[0]}")


def _require_path_absent(spark: SparkSession, path: str) -> None:
    if storage.exists(spark, path):
        raise FileExistsError(f"{path} exists already")


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=int(text))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="faregauge",
        description="Ride-fare models, scoring and monitoring on Spark.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Callable[..., None], summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        return subparser

    fare = add_command(
        "fare",
        _serve_fares,
        "score each ride of a feed, training the fare model first if none is saved",
    )
    trend = add_command(
        "trend",
        _serve_trend,
        "score a feed's average fares, training the trend model first if none is saved",
    )
    for serve in (fare, trend):
        serve.add_argument("--history", help="CSV file or folder to train on")
        serve.add_argument("--model", required=True, help="folder of the saved model")
        serve.add_argument(
            "--feed",
            required=True,
            help="folder of JSON-lines files, or tcp://host:port",
        )
        serve.add_argument(
            "--feed-format",
            choices=FEED_FORMATS,
            help="default: parquet if the feed is named so",
        )
        serve.add_argument(
            "--output",
            required=True,
            help=f"Parquet folder, or '{jobs.CONSOLE}' for a small feed",
        )
        serve.add_argument(
            "--retrain", action="store_true", help="replace the saved model"
        )
        serve.add_argument(
            "--follow", action="store_true", help="keep waiting for new files"
        )
        serve.add_argument(
            "--every",
            type=_seconds,
            default="0",
            help="least seconds between batches when following",
        )
    fare.add_argument(
        "--max-files-per-batch",
        type=int,
        help="work through a backlog in smaller batches",
    )
    trend.add_argument(
        "--window",
        type=_seconds,
        default=SLIDING.length,
        help="window length in seconds",
    )
    trend.add_argument(
        "--slide",
        type=_seconds,
        default=SLIDING.slide,
        help="seconds between window starts",
    )
    trend.add_argument(
        "--delay",
        type=_seconds,
        default=SLIDING.delay,
        help="seconds to wait for late rides",
    )

    train = add_command(
        "train", _train, "train a model and report its fit, replacing the saved one"
    )
    train.add_argument("kind", choices=("fare", "trend"))
    train.add_argument(
        "--history", required=True, help="CSV file or folder to train on"
    )
    train.add_argument("--model", required=True, help="folder to save the model in")

    export = add_command(
        "export", _export, "write a saved model as standard MLlib stages"
    )
    export.add_argument("--model", required=True, help="folder of the saved model")
    export.add_argument("--output", required=True, help="new folder to write")
    export.add_argument(
        "--format",
        choices=("pipeline", "regression"),
        default="pipeline",
        help="MLlib model class",
    )

    deploy = add_command(
        "deploy",
        _deploy,
        "save a registry's current model for the fare or trend command to serve",
    )
    deploy.add_argument(
        "--registry",
        required=True,
        help="Parquet table of fare or trend model parameters",
    )
    deploy.add_argument("--model", required=True, help="folder to save the model in")

    generate = add_command(
        "generate", _generate, "write made-up rides as a CSV history or a JSON feed"
    )
    generate.add_argument("--rides", type=int, required=True, help="number of rides")
    generate.add_argument("--format", choices=("csv", "json"), required=True)
    generate.add_argument("--output", required=True, help="new folder to write")
    generate.add_argument("--seed", type=int, default=42)
    generate.add_argument("--rides-per-second", type=int, default=1)

    run_job = add_command("run", _run_job, "run a ready-made job on a folder of tables")
    run_job.add_argument(
        "job",
        choices=table_jobs(),
        metavar="job",
        help="a name that the list command shows",
    )
    run_job.add_argument("--data", required=True, help="folder of the input tables")
    run_job.add_argument(
        "--output", help="folder for the table or model that the job maintains"
    )
    run_job.add_argument(
        "--save",
        help="new Parquet folder for the whole result, instead of printing its first rows",
    )

    add_command("list", _list_jobs, "list the ready-made jobs")
    return parser
