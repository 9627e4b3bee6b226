"""Save and load models on shared storage.

Each model is stored as `model.json` in its own directory. Linear models saved in MLlib format can be loaded
as well.
"""

import json
import logging
import math
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import SparkSession

from faregauge import storage
from faregauge.models.linear import FitResult, LinearModel
from faregauge.models.mllib import export_regression, from_pipeline, from_regression

log = logging.getLogger(__name__)

MODEL_FILE = "model.json"
BACKUP_PREFIX = "_replaced-"


class ModelNotFound(FileNotFoundError):
    """Raised when no model is saved at the given location."""


class UnusableModel(ValueError):
    """Raised when a saved model is partially written, corrupt or of the wrong type."""


def model_exists(spark: SparkSession, location: str) -> bool:
    """Return whether `location` has any model files. A corrupt model counts, so it is reported rather than retrained."""
    return bool(_list_model_files(spark, location))


def save_model(
    spark: SparkSession, model: LinearModel, location: str, for_mllib: bool = False
) -> None:
    """Save `model` to `location`. After a crash, `load_model` returns either the new model or the previous one.

    Existing MLlib artifacts are renamed with a backup prefix so they are no longer loaded. If `for_mllib` is set, the
    model is also exported in the format that `LinearRegressionModel.load` reads.
    """
    model_json = json.dumps(asdict(model), indent=2, allow_nan=False)
    existing_files = _list_model_files(spark, location)
    save_id = uuid.uuid4().hex
    staging_dir = f"{storage.STAGING_PREFIX}{save_id}"
    if for_mllib:
        export_regression(spark, model, f"{location}/{staging_dir}")
    storage.write_text(spark, f"{location}/{MODEL_FILE}", model_json)
    if for_mllib or "metadata" in existing_files:
        for subdir in filter(
            existing_files.__contains__, ("data", "stages", "metadata")
        ):
            storage.rename(
                spark,
                f"{location}/{subdir}",
                f"{location}/{BACKUP_PREFIX}{save_id}-{subdir}",
            )
    if for_mllib:
        for subdir in ("data", "metadata"):
            storage.rename(
                spark, f"{location}/{staging_dir}/{subdir}", f"{location}/{subdir}"
            )


def _list_model_files(spark: SparkSession, location: str) -> list[str]:
    return [
        name
        for name in storage.list_child_names(spark, location)
        if not name.startswith((storage.STAGING_PREFIX, BACKUP_PREFIX))
    ]


def load_model(
    spark: SparkSession, location: str, features: Sequence[str] | None = None
) -> LinearModel:
    """Load and validate the model at `location`. If `features` is given, the model's features must match it.

    A standalone `LinearRegressionModel` does not store its feature names, so loading one requires `features`.
    """
    model_files = _list_model_files(spark, location)
    if not model_files:
        raise ModelNotFound(f"no model is saved at {location}")
    try:
        if MODEL_FILE in model_files:
            model = LinearModel(
                **json.loads(storage.read_text(spark, f"{location}/{MODEL_FILE}"))
            )
        elif "stages" in model_files:
            model = from_pipeline(PipelineModel.load(location))
        else:
            model = from_regression(
                LinearRegressionModel.load(location), features or ()
            )
        is_finite = all(
            map(math.isfinite, [model.intercept, *model.coefficients.values()])
        )
    except (
        Py4JJavaError,
        PySparkException,
        AttributeError,
        TypeError,
        ValueError,
    ) as error:
        raise UnusableModel(
            f"the model at {location} is half-written, damaged or of another kind"
        ) from error
    if not is_finite:
        raise UnusableModel(
            f"the model at {location} has parameters that are not finite"
        )
    if features is not None and tuple(model.coefficients) != tuple(features):
        raise UnusableModel(
            f"the model at {location} takes {list(model.coefficients)}, not {list(features)}"
        )
    return model


def load_or_train(
    spark: SparkSession,
    location: str,
    features: Sequence[str],
    train_fn: Callable[[], FitResult],
    replace: bool = False,
) -> tuple[LinearModel, FitResult | None]:
    """Load the model at `location`, training and saving it first if needed.

    Returns the model and its fit result, which is None if the model was reused. `train_fn` is called only if no model
    is saved or `replace` is set, so reusing a model reads no training data.
    """
    fit = None
    if replace or not model_exists(spark, location):
        fit = train_fn()
        save_model(spark, fit.model, location)
        log.info(
            "trained %s on %d rows: coefficients %s, intercept %.4f, RMSE %.4f, R² %.4f",
            location,
            fit.n,
            fit.model.coefficients,
            fit.model.intercept,
            fit.rmse,
            fit.r2,
        )
    else:
        log.info("reusing the model at %s", location)
    return load_model(spark, location, features), fit
