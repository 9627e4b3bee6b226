"""Tests for model persistence and MLlib interoperability. The corrupt files are synthetic."""

import math

import pytest
from pyspark.errors import AnalysisException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pytest import approx

from faregauge import storage
from faregauge.models.fare import FARE_FEATURES, build_fare_model, get_rate_per_km
from faregauge.models.linear import FitResult, LinearModel
from faregauge.models.mllib import export_model
from faregauge.models.store import (
    MODEL_FILE,
    ModelNotFound,
    UnusableModel,
    load_model,
    load_or_train,
    save_model,
)
from faregauge.models.trend import TREND_FEATURES
from tests.support import assert_same_table, make_df, ride

QUADRATIC_MODEL = LinearModel(
    0.1 + 0.2,
    {"distance_km": 1 / 3, "squared": -0.01},
    {"squared": "distance_km * distance_km"},
    7,
)


def make_stub_trainer(model):
    return lambda: FitResult(model, 1, 0.0, math.nan)


def must_not_train():
    pytest.fail("the training data were read")


def test_save_load_round_trip_is_lossless(spark, tmp_path):
    save_model(spark, QUADRATIC_MODEL, f"file://{tmp_path}/model")
    assert load_model(spark, f"{tmp_path}/model") == QUADRATIC_MODEL


def test_load_or_train_reuses_saved_model_unless_replace_is_set(spark, tmp_path):
    first = build_fare_model(1, 2)
    second = build_fare_model(3, 4)
    model_path = str(tmp_path)
    assert (
        load_or_train(spark, model_path, FARE_FEATURES, make_stub_trainer(first))[0]
        == first
    )
    assert load_or_train(spark, model_path, FARE_FEATURES, must_not_train) == (
        first,
        None,
    )
    assert (
        load_or_train(
            spark, model_path, FARE_FEATURES, make_stub_trainer(second), replace=True
        )[0]
        == second
    )


def test_save_preserves_unrelated_files_and_rejects_invalid_model(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    save_model(spark, QUADRATIC_MODEL, str(tmp_path))
    with pytest.raises(ValueError):
        save_model(spark, build_fare_model(math.nan, 2), str(tmp_path))
    assert (
        load_model(spark, str(tmp_path)) == QUADRATIC_MODEL
        and (tmp_path / "notes.txt").read_text() == "keep"
    )


def test_load_raises_on_missing_model_or_feature_mismatch(spark, tmp_path):
    with pytest.raises(ModelNotFound):
        load_model(spark, f"{tmp_path}/model")
    save_model(spark, build_fare_model(1, 2), f"{tmp_path}/model")
    with pytest.raises(UnusableModel, match="hour_of_day"):
        load_model(spark, f"{tmp_path}/model", TREND_FEATURES)


@pytest.mark.parametrize(
    ("file", "content"),
    [
        (MODEL_FILE, ""),
        (MODEL_FILE, '{"intercept": 1.0, "coefficients": {"distance_km": 2'),
        (MODEL_FILE, '{"intercept": 1.0}'),
        (MODEL_FILE, '{"intercept": 1.0, "coefficients": [2.0]}'),
        (MODEL_FILE, '{"intercept": NaN, "coefficients": {"distance_km": 2.0}}'),
        ("_temporary", ""),
    ],
)
def test_corrupt_model_raises_without_retraining(spark, tmp_path, file, content):
    (tmp_path / file).write_text(content)
    with pytest.raises(UnusableModel):
        load_or_train(spark, str(tmp_path), FARE_FEATURES, must_not_train)


def test_loads_models_saved_by_mllib(spark, tmp_path):
    rides = make_df(
        spark,
        [ride(km, distance_km=km, fare_amount=3 + 2 * km) for km in range(4)],
        "rides",
    )
    assembler = VectorAssembler(inputCols=["distance_km"], outputCol="features")
    pipeline_model = Pipeline(
        stages=[assembler, LinearRegression(labelCol="fare_amount")]
    ).fit(rides)
    for name, mllib_model in {
        "with_assembler": pipeline_model,
        "bare": pipeline_model.stages[-1],
    }.items():
        mllib_model.save(f"{tmp_path}/{name}")
        model = load_model(spark, f"{tmp_path}/{name}", FARE_FEATURES)
        assert (get_rate_per_km(model), model.intercept) == approx((2, 3))


def test_exported_pipeline_computes_derived_features(spark, tmp_path):
    export_model(spark, QUADRATIC_MODEL, f"{tmp_path}/export")
    rides = make_df(spark, [ride(km, distance_km=km) for km in range(50)], "rides")
    assert_same_table(
        PipelineModel.load(f"{tmp_path}/export")
        .transform(rides)
        .select("record_id", "prediction"),
        rides.select("record_id", QUADRATIC_MODEL.prediction().alias("prediction")),
    )


def test_interrupted_save_preserves_previous_state(spark, tmp_path, monkeypatch):
    def simulate_crash(*_):
        raise InterruptedError

    for train in (make_stub_trainer(build_fare_model(1, 2)), must_not_train):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(storage, "_rename_over", simulate_crash)
            save_model(spark, build_fare_model(8, 9), str(tmp_path))
        assert load_or_train(spark, str(tmp_path), FARE_FEATURES, train)[
            0
        ] == build_fare_model(1, 2)


def test_mllib_cannot_load_stale_model_after_overwrite(spark, tmp_path):
    model_path = f"{tmp_path}/model"
    export_model(spark, build_fare_model(0, -1), model_path)
    for rate in (2, 3):
        save_model(spark, build_fare_model(5, rate), model_path, for_mllib=True)
        assert LinearRegressionModel.load(model_path).coefficients[0] == approx(rate)
    save_model(spark, build_fare_model(5, 4), model_path)
    assert load_model(spark, model_path) == build_fare_model(5, 4)
    for model_class in (PipelineModel, LinearRegressionModel):
        with pytest.raises(AnalysisException):
            model_class.load(model_path)
