"""Model registry tables, with one row of parameters per released model. The highest `model_id` is the current model."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from faregauge.models.linear import LinearModel
from faregauge.models.store import ModelNotFound
from faregauge.operators.frames import rows_to_literal

FEATURE_BY_COLUMN = {
    "distance_coef": "distance_km",
    "hour_coef": "hour_of_day",
    "minute_coef": "minute_of_hour",
}
MAX_MODELS = 100_000


def model_from_row(row: Row) -> LinearModel:
    """Build a fare or trend model from a registry row."""
    coefficients = {
        feature: row[column]
        for column, feature in FEATURE_BY_COLUMN.items()
        if column in row
    }
    return LinearModel(row["intercept"], coefficients, model_id=row["model_id"])


def get_latest_models(registry: DataFrame, n_models: int) -> list[LinearModel]:
    """Return up to `n_models` of the latest models, ordered by descending `model_id`."""
    rows = registry.orderBy(F.desc("model_id")).take(n_models)
    if not rows:
        raise ModelNotFound("the model registry is empty")
    return [model_from_row(row) for row in rows]


def get_current_model(registry: DataFrame) -> LinearModel:
    """Return the model to serve, which is the one with the highest `model_id`."""
    return get_latest_models(registry, 1)[0]


def get_model_versions(
    registry: DataFrame, max_models: int = MAX_MODELS
) -> list[tuple[int, LinearModel]]:
    """Return every model with its `saved_at` in microseconds, sorted by `saved_at` and then `model_id`.

    The model parameters are meant to be embedded in the query plan as one literal, so rides can be scored without a
    join. Raises `ValueError` if the registry has more than `max_models` rows.
    """
    rows = registry.withColumn("saved_at", F.unix_micros("saved_at")).take(
        max_models + 1
    )
    if len(rows) > max_models:
        raise ValueError(
            f"the registry has more than {max_models} models; pass those that are of interest"
        )
    return [
        (row.saved_at, model_from_row(row))
        for row in sorted(rows, key=lambda row: (row.saved_at, row.model_id))
    ]


def models_to_literal(models: Sequence[LinearModel], features: Sequence[str]) -> Column:
    """Encode models as a literal array of structs with `model_id`, `intercept` and a coefficient field per feature."""
    rows = [
        (model.model_id, model.intercept, *map(model.coefficients.get, features))
        for model in models
    ]
    return rows_to_literal(
        rows,
        ", ".join(
            [
                "model_id bigint",
                *(f"{name} double" for name in ("intercept", *features)),
            ]
        ),
    )


def predict_from_struct(model: Column, features: Sequence[str]) -> Column:
    """Build the prediction expression for one model struct from `models_to_literal`."""
    return sum((F.col(name) * model[name] for name in features), model["intercept"])
