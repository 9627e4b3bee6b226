"""Test that with no rides, training jobs raise `NoTrainingData` and other jobs return empty or fixed-size reports."""

import pytest

from faregauge.cli import table_jobs
from faregauge.models.linear import NoTrainingData
from tests.support import utc, write_tables

JOBS_REQUIRING_TRAINING_DATA = {
    "batch_fare_scores",
    "cyclical_trend_model",
    "fare_anomaly_flags",
    "fare_band_coverage",
    "fare_model_holdout",
    "fare_model_promotion",
    "fare_model_reuse",
    "fare_prediction_job",
    "fare_quantile_lines",
    "fare_trend_job",
    "hourly_rate_fare_model",
    "lagged_trend_model",
    "mllib_fare_scores",
    "model_handover",
    "nonlinear_fare_model",
    "retraining_job",
    "ride_drift_from_history",
    "robust_fare_model",
    "sliding_weighted_trend_model",
    "train_fare_model",
    "train_trend_model",
    "trimmed_fare_refit",
}
FIXED_REPORT_ROW_COUNTS = {
    "approx_feed_distinct_counts": 1,
    "fare_coefficient_errors": 2,
    "fare_curve_cross_validation": 4,
    "history_quality_report": 5,
    "ride_lateness_profile": 6,
    "saved_fare_model_ranking": 1,
    "saved_trend_model_ranking": 1,
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        fare_models=[(1, utc("00:00"), 5.0, 2.0)],
        trend_models=[(1, utc("00:00"), 30.0, 0.0, 1.0)],
    )


@pytest.mark.parametrize("name", sorted(JOBS_REQUIRING_TRAINING_DATA))
def test_training_jobs_raise_no_training_data(spark, empty_dir, name):
    with pytest.raises(NoTrainingData):
        table_jobs()[name](spark, empty_dir)


@pytest.mark.parametrize(
    "name", sorted(table_jobs().keys() - JOBS_REQUIRING_TRAINING_DATA)
)
def test_reports_are_empty_or_fixed_size(spark, empty_dir, name):
    assert len(
        table_jobs()[name](spark, empty_dir).collect()
    ) == FIXED_REPORT_ROW_COUNTS.get(name, 0)
