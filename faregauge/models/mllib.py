"""Convert linear models to and from MLlib, for Spark applications that do not use this library."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import SparkSession

from faregauge.models.linear import LinearModel
from faregauge.operators.frames import create_small_df


def from_regression(
    regression: LinearRegressionModel, features: Sequence[str]
) -> LinearModel:
    """Convert a fitted MLlib regression whose feature vector holds the columns `features`, in that order."""
    coefficients = dict(
        zip(features, regression.coefficients.toArray().tolist(), strict=True)
    )
    return LinearModel(regression.intercept, coefficients)


def from_pipeline(pipeline: PipelineModel) -> LinearModel:
    """Convert a fitted pipeline consisting of a `VectorAssembler` followed by a linear regression."""
    if [type(stage) for stage in pipeline.stages] != [
        VectorAssembler,
        LinearRegressionModel,
    ]:
        raise ValueError(
            "expected a VectorAssembler followed by a LinearRegressionModel"
        )
    assembler, regression = pipeline.stages
    return from_regression(regression, assembler.getInputCols())


def export_model(spark: SparkSession, model: LinearModel, location: str) -> None:
    """Save the model for `PipelineModel.load`, to a directory that must not exist yet."""
    to_pipeline(spark, model).save(location)


def export_regression(spark: SparkSession, model: LinearModel, location: str) -> None:
    """Like `export_model`, but for `LinearRegressionModel.load`. Consumers assemble `features` in the model's order."""
    to_pipeline(spark, model).stages[-1].save(location)


def to_pipeline(spark: SparkSession, model: LinearModel) -> PipelineModel:
    """Build a pipeline of standard stages that adds `features` and `prediction`. Rows missing a feature get NaN."""
    # MLlib can only create a regression model by fitting. The origin and one point along each axis determine it.
    features = list(model.coefficients)
    training_points = np.eye(len(features) + 1)
    training_points[:, -1] = model.intercept + np.array(
        [*model.coefficients.values(), 0.0]
    )
    training_df = create_small_df(
        spark,
        training_points.tolist(),
        ", ".join(f"{name} double" for name in [*features, "label"]),
    )
    assembler = VectorAssembler(
        inputCols=features, outputCol="features", handleInvalid="keep"
    )
    fitted = Pipeline(stages=[assembler, LinearRegression(solver="normal")]).fit(
        training_df
    )
    if not model.derived:
        return fitted
    columns = ", ".join(
        f"{expression} AS {name}" for name, expression in model.derived.items()
    )
    return PipelineModel(
        [SQLTransformer(statement=f"SELECT *, {columns} FROM __THIS__"), *fitted.stages]
    )
