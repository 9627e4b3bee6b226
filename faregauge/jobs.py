"""End-to-end jobs that serve either model on the live feed, training it first if needed, or retrain both models."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from faregauge.models.fare import FARE_COLUMNS, FARE_FEATURES, fit_fare_model
from faregauge.models.linear import FitResult, LinearModel, NoTrainingData
from faregauge.models.store import load_or_train, save_model
from faregauge.models.trend import TREND_COLUMNS, TREND_FEATURES, fit_trend_model
from faregauge.operators.windows import SLIDING, Windowing
from faregauge.sources.feed import decode_lines, is_socket, stream_lines
from faregauge.sources.history import read_history_csv, parse_history
from faregauge.sources.tables import replace_table
from faregauge.sources.training_table import (
    RideSources,
    deduplicate_trips,
    union_valid_records,
)
from faregauge.storage import list_child_names, unique_folder_path
from faregauge.streaming.fares import score_feed_lines
from faregauge.streaming.sinks import Settings, Sink
from faregauge.streaming.state import window_state_settings
from faregauge.streaming.trends import score_closed_windows

CONSOLE = "console"


@dataclass(frozen=True)
class RunOptions:
    """Options for running a streaming job.

    Attributes:
        retrain: Train on the history even if a saved model exists, and overwrite that model.
        follow: Keep waiting for new data instead of stopping once all available data is processed.
        every: Trigger interval when `follow` is set. Longer intervals write fewer, larger files.
        max_files_per_batch: Maximum number of files per micro-batch, processed oldest first. Fare job only.
        feed_format: "text" or "parquet", for when the format cannot be inferred from the feed's path.
    """

    retrain: bool = False
    follow: bool = False
    every: timedelta = timedelta(0)
    max_files_per_batch: int | None = None
    feed_format: str | None = None


CATCH_UP = RunOptions()


@dataclass(frozen=True)
class StartedJob:
    """A running streaming query, the model it serves, and the fit result if the model was trained for this run."""

    query: StreamingQuery
    model: LinearModel
    fit: FitResult | None


@dataclass(frozen=True)
class Retraining:
    """Retraining results: the valid record count before deduplication, and both fits on the deduplicated rides."""

    n_usable: int
    fare: FitResult
    trend: FitResult


def retrain_models(
    sources: RideSources, table_dir: str, fare_model_path: str, trend_model_path: str
) -> Retraining:
    """Deduplicate valid rides by trip, write them to `training_rides` in `table_dir`, and retrain both models on them.

    The table and both saved models are overwritten, unless there are no valid rides.
    """
    valid_records = union_valid_records(sources)
    spark = valid_records.sparkSession
    n_valid = valid_records.count()
    if not n_valid:
        raise NoTrainingData("no source has a ride with a distance, a fare and a time")
    rides = replace_table(deduplicate_trips(valid_records), table_dir, "training_rides")
    result = Retraining(n_valid, fit_fare_model(rides), fit_trend_model(rides))
    save_model(spark, result.fare.model, fare_model_path)
    save_model(spark, result.trend.model, trend_model_path)
    return result


def ensure_fare_model(
    spark: SparkSession, history: str | None, model: str, replace: bool = False
) -> tuple[LinearModel, FitResult | None]:
    """Load the fare model at `model`, first training it on the CSV `history` if it is missing or `replace` is set."""

    def train() -> FitResult:
        return fit_fare_model(_training_rides(spark, history, model, FARE_COLUMNS))

    return load_or_train(spark, model, FARE_FEATURES, train, replace)


def ensure_trend_model(
    spark: SparkSession,
    history: str | None,
    model: str,
    replace: bool = False,
    windowing: Windowing = SLIDING,
) -> tuple[LinearModel, FitResult | None]:
    """Load or train the trend model like `ensure_fare_model`. Training uses tumbling windows of the serving length."""

    def train() -> FitResult:
        return fit_trend_model(
            _training_rides(spark, history, model, TREND_COLUMNS), windowing.length
        )

    return load_or_train(spark, model, TREND_FEATURES, train, replace)


def start_fare_job(
    spark: SparkSession,
    history: str | None,
    model: str,
    feed: str,
    output: str,
    *,
    options: RunOptions = CATCH_UP,
) -> StartedJob:
    """Start a streaming query that emits each ride's predicted fare and its deviation from that prediction.

    Args:
        history: CSV files with a header. Only read if the model needs training.
        model: The directory the model is loaded from or saved to.
        feed: A directory of JSON Lines files, a `.parquet` table of recorded lines, or `tcp://host:port`.
        output: A Parquet directory or `CONSOLE`. A job restarted on the same directory resumes from its checkpoint.
            `CONSOLE` collects each micro-batch in one place, so it is only suitable for small feeds.
    """
    fare_model, fit = ensure_fare_model(spark, history, model, options.retrain)
    scores = score_feed_lines(
        stream_lines(spark, feed, options.max_files_per_batch, options.feed_format),
        fare_model,
    )
    return StartedJob(_write_stream(scores, feed, output, options), fare_model, fit)


def start_trend_job(
    spark: SparkSession,
    history: str | None,
    model: str,
    feed: str,
    output: str,
    windowing: Windowing = SLIDING,
    *,
    options: RunOptions = CATCH_UP,
) -> StartedJob:
    """Start a streaming query that emits each closed window's average fare and the prediction for its time of day.

    Takes the arguments of `start_fare_job`, plus the window length, slide and watermark delay. A backlog always runs as
    one batch: files are not ordered by event time, so an earlier batch could advance the watermark past unread rides.
    """
    if options.max_files_per_batch:
        raise ValueError(
            "the trend job cannot split a backlog into batches without losing rides"
        )
    trend_model, fit = ensure_trend_model(
        spark, history, model, options.retrain, windowing
    )
    rides = decode_lines(
        stream_lines(spark, feed, feed_format=options.feed_format), *TREND_COLUMNS
    )
    query = _write_stream(
        score_closed_windows(rides, trend_model, windowing),
        feed,
        output,
        options,
        window_state_settings(spark),
    )
    return StartedJob(query, trend_model, fit)


def _training_rides(
    spark: SparkSession, history: str | None, model: str, columns: tuple[str, ...]
) -> DataFrame:
    if history is None:
        raise NoTrainingData(
            f"the model at {model} has to be trained, but no history was given"
        )
    return parse_history(read_history_csv(spark, history), *columns)


def _write_stream(
    df: DataFrame,
    feed: str,
    output: str,
    options: RunOptions,
    state_conf: Settings = None,
) -> StreamingQuery:
    spark = df.sparkSession
    follow = options.follow or is_socket(feed)
    if output == CONSOLE:
        return Sink(unique_folder_path(spark, CONSOLE), follow, options.every).show(
            df, state_conf
        )
    if is_socket(feed) and list_child_names(spark, output):
        raise FileExistsError(
            f"a socket feed cannot be resumed, so it needs an empty output folder, not {output}"
        )
    return Sink(output, follow, options.every).append(df, state_conf)
