"""Check the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql import functions as F

from faregauge.analytics import accuracy, anomalies, arrivals, quality, trends
from faregauge.models.fare import (
    FARE_COLUMNS,
    FARE_FEATURES,
    estimate_driver_lines,
    build_fare_model,
    score_fares,
)
from faregauge.models.linear import LinearModel
from faregauge.models.registry import get_model_versions
from faregauge.models.trend import aggregate_fare_windows
from faregauge.plans import scoring
from faregauge.plans.inputs import read_ride_history
from faregauge.sources.feed import validate_lines
from faregauge.sources.tables import read_table
from faregauge.streaming.fares import detect_fare_alerts, score_feed_lines
from faregauge.streaming.streaks import detect_streaks
from tests.support import make_df, physical_plan, utc

FARE_MODEL = build_fare_model(8, 2)
TREND_MODEL = LinearModel(30.0, {"hour_of_day": 0.5, "minute_of_hour": 0.1})

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def rides(spark, rough_dir):
    return read_table(spark, rough_dir, "rides")


def count_exchanges(plan):
    return len(re.findall(r"\bExchange ", plan))


def test_scoring_uses_column_pruning_and_predicate_pushdown_without_shuffle(rides):
    plan = physical_plan(
        score_fares(rides, FARE_MODEL).select("record_id", "deviation")
    )
    assert count_exchanges(plan) == 0
    assert "GreaterThan(distance_km,-Infinity), LessThan(distance_km,Infinity)" in plan
    assert (
        "ReadSchema: struct<record_id:bigint,distance_km:double,fare_amount:double>"
        in plan
    )


def test_as_of_scoring_avoids_joins_and_shuffles(spark, rough_dir):
    plan = physical_plan(scoring.fare_scores_as_of_model(spark, rough_dir))
    assert count_exchanges(plan) == 0 and "Join" not in plan


def test_filters_do_not_duplicate_parsing(spark, rough_dir):
    assert (
        physical_plan(
            detect_fare_alerts(read_table(spark, rough_dir, "ride_feed"), FARE_MODEL)
        ).count("from_json")
        == 1
    )
    history = read_ride_history(spark, rough_dir, *FARE_COLUMNS)
    assert physical_plan(history.dropna()).count("RLIKE") == physical_plan(
        history
    ).count("RLIKE")
    assert "ReadSchema: struct<distance_km:string,fare_amount:string>" in physical_plan(
        history
    )


def test_feed_codegen_stays_below_jit_method_size_limit(spark, rough_dir):
    lines = read_table(spark, rough_dir, "ride_feed")
    for result in (
        validate_lines(lines),
        score_feed_lines(lines, FARE_MODEL),
        detect_fare_alerts(lines, FARE_MODEL),
    ):
        assert (
            max(
                map(
                    int,
                    re.findall(
                        r"maxMethodCodeSize:(\d+)", physical_plan(result, "codegen")
                    ),
                )
            )
            < 8000
        )


def test_summaries_use_partial_aggregation_before_single_shuffle(rides):
    for summary in (
        aggregate_fare_windows(rides),
        estimate_driver_lines(rides),
        anomalies.deviations_by_driver(rides, FARE_MODEL),
        accuracy.error_by_day(rides, FARE_MODEL),
    ):
        plan = physical_plan(summary)
        assert (
            count_exchanges(plan) == 1
            and "partial_count" in plan.partition("Exchange")[2]
        )


def test_largest_deviations_applies_window_group_limit_before_shuffle(rides):
    plan = physical_plan(anomalies.largest_deviations(rides, FARE_MODEL))
    assert re.search(r"WindowGroupLimit .* 20, Partial", plan.partition("Exchange")[2])


def test_amendment_join_reuses_deduplication_partitioning(spark, rough_dir):
    assert (
        count_exchanges(
            physical_plan(scoring.amended_fare_corrections(spark, rough_dir))
        )
        == 2
    )


def test_adjacent_window_reports_scan_rides_once(rides):
    forecast = trends.forecast_next_window(rides, TREND_MODEL)
    for report in (forecast, trends.rollup_fares(rides), trends.smooth_fares(rides)):
        assert physical_plan(report).count("FileScan") == 1


def test_ordered_reports_avoid_single_partition_cross_joins_and_python_udfs(rides):
    for report in (
        arrivals.estimate_watermark_drops(rides),
        arrivals.find_arrival_gaps(rides),
        trends.find_surges(rides, TREND_MODEL),
        quality.find_duplicate_trips(rides),
        anomalies.score_against_peers(rides, FARE_MODEL),
        accuracy.error_by_distance(rides, FARE_MODEL),
    ):
        assert not re.search(
            "SinglePartition|Cartesian|NestedLoop|Python|Pandas", physical_plan(report)
        )


def test_ordered_scans_shuffle_rides_once_without_materializing(rides):
    flagged = rides.withColumns({"is_new": F.lit(True), "excess": F.col("fare_amount")})
    reports = {
        "partial_count": arrivals.lateness_profile(rides),
        "at_edge": detect_streaks(flagged, 3),
    }
    for reduction_marker, report in reports.items():
        _, intermediate_stage, scan_stage = physical_plan(report).split("Exchange ")
        assert reduction_marker in intermediate_stage and "FileScan" in scan_stage


def test_scoring_many_models_scans_rides_once(spark, rides):
    registry = make_df(
        spark, [(n, utc("00:00"), n, 2) for n in range(400)], "fare_models"
    )
    models = [model for _, model in get_model_versions(registry)]
    for result in (
        accuracy.measure_models(rides, FARE_FEATURES, "fare_amount", models),
        accuracy.score_as_of_arrival(rides, registry),
    ):
        plan = physical_plan(result)
        assert plan.count("Scan ") == plan.count("FileScan") == 1 and "Join" not in plan
