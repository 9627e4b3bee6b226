"""Compare jobs that cannot be expressed in SQL against NumPy reference implementations and error bounds."""

import math
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from faregauge.models.store import load_model
from faregauge.models.trend import TREND_FEATURES
from faregauge.plans import audits, fare_training, scoring, serving, trend_training
from tests.support import (
    as_pandas,
    least_squares_by_numpy,
    query,
    ride,
    query_common_ctes,
    write_tables,
)

HAS_DISTANCE_AND_FARE = "distance_km IS NOT NULL AND fare_amount IS NOT NULL"
HAS_DISTANCE_FARE_AND_TIME = f"{HAS_DISTANCE_AND_FARE} AND event_time IS NOT NULL"


@pytest.fixture(params=["rough_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def history(data_dir, condition=HAS_DISTANCE_AND_FARE):
    return query_common_ctes(
        data_dir,
        f"SELECT distance_km, fare_amount, event_time FROM typed_history WHERE {condition}",
    )


def read_history_windows(data_dir):
    return query_common_ctes(data_dir, "FROM history_windows")


def root_mean_square(values):
    return np.sqrt(np.mean(np.square(values)))


def pinball_loss(residuals, quantile):
    return np.mean(np.maximum(quantile * residuals, (quantile - 1) * residuals))


def minimize_convex(objective, low, high):
    for _ in range(80):
        left = low + (high - low) / 3
        right = high - (high - low) / 3
        low, high = (low, right) if objective(left) < objective(right) else (left, high)
    return objective(low)


def assert_between_ranks(estimate, values, low_rank, high_rank):
    low, high = np.sort(values)[np.clip([low_rank, high_rank], 1, len(values)) - 1]
    assert low - 1e-9 <= estimate <= high + 1e-9


def test_cyclical_trend_model(spark, data_dir):
    windows = read_history_windows(data_dir)
    features = [
        trig(2 * np.pi * phase)
        for phase in (windows.h / 24, windows.m / 60)
        for trig in (np.sin, np.cos)
    ]
    parameters, rmse = least_squares_by_numpy(features, windows.avg_fare)
    _, baseline_rmse = least_squares_by_numpy([windows.h, windows.m], windows.avg_fare)
    (row,) = trend_training.cyclical_trend_model(spark, data_dir).collect()
    assert list(row) == approx([len(windows), *parameters, rmse, baseline_rmse])


def test_sliding_weighted_trend_model(spark, data_dir, tmp_path):
    rides = history(data_dir, "fare_amount IS NOT NULL AND event_time IS NOT NULL")
    exploded = pd.concat(
        rides.assign(start=rides.event_time.dt.floor("min") - pd.Timedelta(minutes=n))
        for n in range(5)
    )
    windows = exploded.groupby("start").fare_amount.agg(["mean", "size"])
    features = [windows.index.hour, windows.index.minute]
    parameters, rmse = least_squares_by_numpy(
        features, windows["mean"], windows["size"]
    )
    (row,) = trend_training.sliding_weighted_trend_model(
        spark, data_dir, str(tmp_path)
    ).collect()
    assert list(row) == approx([len(windows), 5 * len(rides), *parameters, rmse])
    assert load_model(spark, str(tmp_path), TREND_FEATURES).intercept == row.intercept


def test_lagged_trend_model(spark, data_dir):
    windows = read_history_windows(data_dir)
    next_windows = windows.assign(
        window_start=windows.window_start - pd.Timedelta(minutes=5)
    )
    pairs = windows.merge(next_windows, on="window_start", suffixes=("", "_next"))
    parameters, rmse = least_squares_by_numpy(
        [pairs.avg_fare, pairs.h, pairs.m], pairs.avg_fare_next
    )
    (row,) = trend_training.lagged_trend_model(spark, data_dir).collect()
    assert list(row) == approx(
        [
            len(pairs),
            *parameters,
            rmse,
            root_mean_square(pairs.avg_fare_next - pairs.avg_fare),
        ]
    )


def test_trend_rolling_backtest(spark, data_dir):
    windows = read_history_windows(data_dir)
    expected = {}
    day = windows.window_start.dt.floor("D")
    for test_day, test in windows.groupby(day):
        train = windows[(test_day - day).dt.days.between(1, 7)]
        if (
            len(train) >= 3
            and np.linalg.matrix_rank(
                np.column_stack([train.h, train.m, np.ones(len(train))])
            )
            == 3
        ):
            parameters, _ = least_squares_by_numpy([train.h, train.m], train.avg_fare)
            predictions = (
                test[["h", "m"]] @ parameters[:2] + parameters[2],
                train.avg_fare.mean(),
            )
            errors = (
                root_mean_square(test.avg_fare - prediction)
                for prediction in predictions
            )
            expected[test_day.date()] = approx(
                [len(train), len(test), *parameters, *errors]
            )
    assert {
        day: rest
        for day, *rest in trend_training.trend_rolling_backtest(
            spark, data_dir
        ).collect()
    } == expected


def test_fare_curve_cross_validation(spark, data_dir, tmp_path):
    rides = history(data_dir, HAS_DISTANCE_FARE_AND_TIME)
    expected = []
    distance = rides.distance_km
    fare = rides.fare_amount
    folds = rides.event_time.dt.day % 5
    for degree in range(4):
        errors = [
            fare[is_test]
            - np.polynomial.Polynomial.fit(distance[~is_test], fare[~is_test], degree)(
                distance[is_test]
            )
            for is_test in (folds == fold for fold in folds.unique())
        ]
        expected.append(root_mean_square(np.concatenate(errors)))
    result = as_pandas(
        fare_training.fare_curve_cross_validation(spark, data_dir, str(tmp_path))
    )
    best_degree = int(np.argmin(expected))
    assert list(result.cv_rmse) == approx(expected) and set(result.n_rides) == {
        len(rides)
    }
    assert list(result.poly_degree[result.chosen]) == [best_degree]
    (fare_at_20_km,) = (
        spark.sql("SELECT 20D AS distance_km")
        .select(load_model(spark, str(tmp_path)).prediction())
        .first()
    )
    assert fare_at_20_km == approx(
        np.polynomial.Polynomial.fit(distance, fare, best_degree)(20)
    )


def test_fare_coefficient_errors(spark, data_dir):
    rides = query_common_ctes(
        data_dir,
        f"FROM clean_rides WHERE {HAS_DISTANCE_AND_FARE} AND driver_id IS NOT NULL",
    )
    design = np.column_stack([np.ones(len(rides)), rides.distance_km])
    gram_inverse = np.linalg.inv(design.T @ design)
    estimates = gram_inverse @ design.T @ rides.fare_amount
    residuals = rides.fare_amount.to_numpy() - design @ estimates
    cluster_scores = (
        pd.DataFrame(design * residuals[:, None])
        .groupby(rides.driver_id)
        .sum()
        .to_numpy()
    )
    classical_se = np.sqrt(
        np.diag(gram_inverse) * (residuals @ residuals) / (len(rides) - 2)
    )
    clustered_se = np.sqrt(
        np.diag(gram_inverse @ cluster_scores.T @ cluster_scores @ gram_inverse)
    )
    assert {
        term: rest
        for term, *rest in fare_training.fare_coefficient_errors(
            spark, data_dir
        ).collect()
    } == {
        term: approx([*values, len(rides), len(cluster_scores)])
        for term, *values in zip(
            ["intercept", "distance_km"], estimates, classical_se, clustered_se
        )
    }


def test_hourly_rate_fare_model(spark, data_dir):
    rides = history(data_dir, HAS_DISTANCE_FARE_AND_TIME)
    hours = rides.event_time.dt.hour
    features = [rides.distance_km * (hours == hour) for hour in sorted(hours.unique())]
    (*rates, intercept), _ = least_squares_by_numpy(features, rides.fare_amount)
    residuals = (
        rides.fare_amount - intercept - np.column_stack(features) @ rates
    ).groupby(hours)
    assert [
        list(row)
        for row in fare_training.hourly_rate_fare_model(spark, data_dir).collect()
    ] == [
        approx([hour, len(group), intercept, rate, root_mean_square(group)])
        for (hour, group), rate in zip(residuals, rates)
    ]


def test_nonlinear_fare_model_scores_all_rides_with_distance_and_event_time(
    spark, data_dir
):
    training_rides = history(data_dir, HAS_DISTANCE_FARE_AND_TIME)
    (rate, intercept), _ = least_squares_by_numpy(
        [training_rides.distance_km], training_rides.fare_amount
    )
    rides = query_common_ctes(
        data_dir,
        "FROM clean_rides WHERE distance_km IS NOT NULL AND event_time IS NOT NULL",
    )
    scores = rides.merge(
        as_pandas(fare_training.nonlinear_fare_model(spark, data_dir)),
        "outer",
        "record_id",
    )
    assert len(scores) == len(rides) and np.isfinite(scores.predicted_fare).all()
    assert list(scores.linear_fare) == approx(
        list(intercept + rate * scores.distance_km)
    )
    assert (
        scores.groupby(["distance_km", "event_time"]).predicted_fare.nunique().max()
        == 1
    )


def test_nonlinear_fare_model_outperforms_linear_baseline_on_later_rides(
    spark, sample_dir
):
    scores = as_pandas(fare_training.nonlinear_fare_model(spark, sample_dir))
    mae = (
        scores[["predicted_fare", "linear_fare"]]
        .sub(scores.fare_amount, axis=0)
        .abs()
        .mean()
    )
    assert mae.predicted_fare < 0.9 * mae.linear_fare


def test_robust_fare_model(spark, data_dir):
    rides = history(data_dir)
    distance = rides.distance_km.to_numpy()
    fare = rides.fare_amount.to_numpy()
    weights = np.ones(len(rides))
    for _ in range(500):
        (rate, intercept), _ = least_squares_by_numpy([distance], fare, weights)
        deviations = np.abs(fare - intercept - rate * distance)
        sigma = root_mean_square(weights * deviations)
        weights = 1.35 / np.maximum(deviations / sigma, 1.35)
    scaled_errors = deviations / sigma
    objective = np.mean(
        sigma
        + sigma
        * np.where(
            scaled_errors <= 1.35, scaled_errors**2, 2.7 * scaled_errors - 1.8225
        )
    )
    (row,) = fare_training.robust_fare_model(spark, data_dir).collect()
    assert list(row) == approx(
        [len(rides), rate, intercept, sigma, objective], rel=1e-3
    )


def test_trimmed_fare_refit(spark, data_dir):
    rides, expected = history(data_dir), []
    for step in range(1, 11):
        (rate, intercept), rmse = least_squares_by_numpy(
            [rides.distance_km], rides.fare_amount
        )
        is_outlier = (
            rides.fare_amount - intercept - rate * rides.distance_km
        ).abs() > max(3 * rmse, 0.01)
        expected.append(
            approx([step, len(rides), rate, intercept, rmse, is_outlier.sum()])
        )
        rides = rides[~is_outlier]
        if not is_outlier.any():
            break
    assert [
        list(row) for row in fare_training.trimmed_fare_refit(spark, data_dir).collect()
    ] == expected


def test_fare_quantile_lines(spark, data_dir):
    rides = history(data_dir)
    distance = rides.distance_km.to_numpy()
    fare = rides.fare_amount.to_numpy()

    def compute_min_loss(quantile):
        def compute_loss_at_best_intercept(rate):
            offsets = fare - rate * distance
            return pinball_loss(
                offsets - np.quantile(offsets, quantile, method="inverted_cdf"),
                quantile,
            )

        return minimize_convex(compute_loss_at_best_intercept, -100, 100)

    fits = sorted(fare_training.fare_quantile_lines(spark, data_dir).collect())
    assert [(fit.percentile_no, fit.n_rides) for fit in fits] == [
        (p, len(rides)) for p in (5, 50, 95)
    ]
    for fit in fits:
        quantile, residuals = fit.percentile_no / 100, fare - (
            fit.intercept + fit.distance_coef * distance
        )
        assert fit.pinball_loss == approx(pinball_loss(residuals, quantile))
        assert fit.pinball_loss == approx(compute_min_loss(quantile), rel=0.002)
        assert fit.share_below == approx(np.mean(residuals < 0))


def test_fare_band_coverage_holds_until_prices_rise(spark, tmp_path):
    rng = np.random.default_rng(4)
    distances = rng.uniform(1, 50, 2000)
    points = list(
        zip(
            distances.tolist(),
            ((5 + 2 * distances) * rng.uniform(0.9, 1.1, 2000)).tolist(),
        )
    )
    price_factors = {"2024-03-01 10:00": 1.0, "2024-03-02 10:00": 1.3}
    rides = [
        ride(0, day, distance_km=km, fare_amount=fare * factor)
        for day, factor in price_factors.items()
        for km, fare in points
    ]
    data_dir = write_tables(
        tmp_path,
        ride_history=[
            (None, None, repr(km), repr(fare), None)
            for km, fare in [*points, (math.nan, 1.0)]
        ],
        rides=[
            *rides,
            ride(1, None),
            ride(2, fare_amount=math.inf),
            ride(3, distance_km=None),
        ],
    )
    before_increase, after_increase = (
        row[1:] for row in sorted(scoring.fare_band_coverage(spark, data_dir).collect())
    )
    assert before_increase == approx(
        (2000, 0.05, 0.05), abs=0.01
    ) and after_increase == approx((2000, 0, 1))


def solve_reference_markups(data_dir):
    rides = query_common_ctes(
        data_dir,
        f"FROM scored_rides WHERE {HAS_DISTANCE_FARE_AND_TIME} AND driver_id IS NOT NULL",
    )
    driver_idx, drivers = pd.factorize(rides.driver_id, sort=True)
    window_idx = pd.factorize(rides.window_start)[0] + len(drivers)
    normal_matrix = 10 * np.eye(window_idx.max() + 1)
    rhs = np.zeros(window_idx.max() + 1)
    for row_idx in (driver_idx, window_idx):
        np.add.at(rhs, row_idx, rides.residual.to_numpy())
        for col_idx in (driver_idx, window_idx):
            np.add.at(normal_matrix, (row_idx, col_idx), 1)
    summary = rides.groupby("driver_id").residual.agg(
        n_rides="size", mean_residual="mean"
    )
    return summary.assign(markup=np.linalg.solve(normal_matrix, rhs)[: len(drivers)])


def test_driver_markup_effects(spark, data_dir, rough_dir, request):
    if data_dir == rough_dir:
        request.getfixturevalue("as_if_large")
    result = (
        as_pandas(scoring.driver_markup_effects(spark, data_dir))
        .set_index("driver_id")
        .sort_index()
    )
    expected = solve_reference_markups(data_dir)
    pd.testing.assert_frame_equal(
        result.drop(columns="markup"), expected.drop(columns="markup")
    )
    assert list(result.markup) == approx(list(expected.markup), abs=0.005)


def test_approx_deviation_quantiles(spark, data_dir):
    rides = query_common_ctes(
        data_dir, f"FROM scored_rides WHERE {HAS_DISTANCE_FARE_AND_TIME}"
    )
    deviations_by_day = rides.groupby(rides.event_time.dt.date).deviation
    rows = sorted(scoring.approx_deviation_quantiles(spark, data_dir).collect())
    for (ride_date, n, *estimates), (day, deviations) in zip(
        rows, deviations_by_day, strict=True
    ):
        assert (ride_date, n) == (day, len(deviations))
        assert all(low <= high for low, high in combinations(estimates, 2))
        for q, estimate in zip([0.5, 0.9, 0.99], estimates):
            assert_between_ranks(
                estimate,
                deviations,
                math.floor((q - 0.001) * n),
                math.ceil((q + 0.001) * n) + 1,
            )


def assert_medians_within_one_percent(spark, data_dir):
    is_closed = (
        "window_start + INTERVAL 6 MINUTE <= (SELECT max(event_time) FROM clean_rides)"
    )
    fares_expr = "list(fare_amount) FILTER (fare_amount IS NOT NULL)"
    windows = query_common_ctes(
        data_dir,
        f"SELECT window_start, {fares_expr} AS fares FROM sliding_rides WHERE {is_closed} GROUP BY ALL",
    )
    result = as_pandas(serving.stream_approx_median_fare(spark, data_dir))
    assert sorted(result.window_start) == sorted(windows.window_start)
    assert set(result.window_end - result.window_start) == {pd.Timedelta(minutes=5)}
    for row in result.merge(windows).itertuples():
        if row.fares is None:
            assert row.n_fares == 0 and math.isnan(row.median_fare)
        else:
            n = len(row.fares)
            assert row.n_fares == n
            assert_between_ranks(
                row.median_fare, row.fares, math.floor(0.49 * n), math.ceil(0.51 * n)
            )


def test_stream_approx_median_fare(spark, data_dir):
    assert_medians_within_one_percent(spark, data_dir)


def test_stream_approx_median_fare_when_windows_exceed_sketch_size(spark, tmp_path):
    fares = np.random.default_rng(5).lognormal(3, 1, 60_000).tolist()
    rides = [
        ride(n, f"10:0{n % 7}", fare_amount=fare + n % 7)
        for n, fare in enumerate(fares)
    ]
    edge_cases = [
        ride(-1, "09:00", fare_amount=math.nan),
        ride(-2, None),
        ride(-3, "11:00", fare_amount=None),
    ]
    assert_medians_within_one_percent(
        spark, write_tables(tmp_path, rides=rides + edge_cases)
    )


def test_approx_feed_distinct_counts(spark, data_dir):
    exact_counts = query_common_ctes(
        data_dir,
        """SELECT label, count(*), count(DISTINCT nullif(trip_id, '')), count(DISTINCT driver_id)
        FROM (SELECT *, unnest([strftime(received_at, '%Y-%m-%d %H'), 'all']) AS label FROM decoded_feed)
        GROUP BY ALL""",
    )
    assert {
        label: rest
        for label, *rest in audits.approx_feed_distinct_counts(
            spark, data_dir
        ).collect()
    } == {
        label: [n_lines, *(approx(count, rel=0.05, abs=2) for count in distinct_counts)]
        for label, n_lines, *distinct_counts in exact_counts.itertuples(index=False)
    }
