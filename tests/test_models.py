"""Test model fitting against known solutions, including underdetermined cases."""

import math
from fractions import Fraction

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pytest import approx

from faregauge.analytics.accuracy import rank_fare_models, score_as_of_arrival
from faregauge.analytics.anomalies import score_against_peers, outliers_by_driver
from faregauge.functions.clock import MINUTE
from faregauge.functions.rides import has_distance_and_fare
from faregauge.models import validation
from faregauge.models.curves import select_fare_curve
from faregauge.models.fare import (
    FARE_COLUMNS,
    FARE_FEATURES,
    build_fare_model,
    fit_driver_lines,
    fit_fare_model,
    get_rate_per_km,
)
from faregauge.models.hourly import RATE_BREAKS, fit_hourly_rates
from faregauge.models.linear import NoTrainingData
from faregauge.models.quantile_lines import fit_quantile_lines
from faregauge.models.robust import fit_huber_line, trim_and_refit
from faregauge.models.trend import (
    TREND_FEATURES,
    fit_trend_model,
    aggregate_fare_windows,
)
from faregauge.operators.windows import with_time_of_day
from faregauge.plans.inputs import read_ride_history
from faregauge.sources.tables import read_table
from tests.support import assert_same_table, make_df, ride, collect_sorted_rows, utc


def make_rides_df(spark, points):
    return make_df(
        spark,
        [
            ride(n, distance_km=km, fare_amount=fare)
            for n, (km, fare) in enumerate(points)
        ],
        "rides",
    )


def summary(fit):
    return [*fit.model.coefficients.values(), fit.model.intercept, fit.rmse, fit.r2]


@pytest.mark.parametrize(
    ("points", "expected"),
    [
        pytest.param([(1, 5), (2, 7), (3, 9), (4, 11)], [2, 3, 0, 1], id="exact"),
        pytest.param(
            [(1, 6), (2, 6), (3, 8), (4, 12), (math.nan, 1), (1, None)],
            [2, 3, 1, 5 / 6],
            id="noisy",
        ),
        pytest.param([(0.1, 10), (0.1, 20)] * 3, [0, 15, 5, 0], id="constant distance"),
        pytest.param(
            [(1, 0.1), (2, 0.1), (3, 0.1)], [0, 0.1, 0, math.nan], id="constant fare"
        ),
        pytest.param(
            [(1e9 + 1, 5), (1e9 + 2, 7), (1e9 + 3, 9)],
            [2, 3 - 2e9, 0, 1],
            id="far from the origin",
        ),
    ],
)
def test_fit_fare_model(spark, points, expected):
    assert summary(fit_fare_model(make_rides_df(spark, points))) == approx(
        expected, abs=1e-9, rel=1e-9, nan_ok=True
    )


@pytest.mark.parametrize(
    ("fares", "expected"),
    [
        pytest.param(
            {"08:00": 20, "08:04": 32, "08:10": 31, "09:00": 28, "09:20": 38},
            [2, 0.5, 10, 0, 1],
            id="plane",
        ),
        pytest.param(
            {"10:05": 10, "10:06": 30}, [0, 0, 20, 0, math.nan], id="one window"
        ),
        pytest.param(
            {"10:05": 20, "11:10": 20, "12:00": 20},
            [0, 0, 20, 0, math.nan],
            id="constant fare",
        ),
        pytest.param(
            {"10:00": 20, "10:05": 25, "10:10": 30},
            [0, 1, 20, 0, 1],
            id="constant hour",
        ),
    ],
)
def test_fit_trend_model(spark, fares, expected):
    rides = make_df(
        spark,
        [
            ride(n, time, fare_amount=fare)
            for n, (time, fare) in enumerate(fares.items())
        ],
        "rides",
    )
    assert summary(fit_trend_model(rides)) == approx(expected, abs=1e-9, nan_ok=True)


def test_trend_fit_is_exact_with_collinear_features(spark):
    fit = fit_trend_model(
        make_df(
            spark,
            [ride(1, "08:00", fare_amount=10), ride(2, "09:05", fare_amount=20)],
            "rides",
        )
    )
    assert (fit.rmse, fit.r2) == approx((0, 1), abs=1e-9)


def test_fare_and_trend_fits_match_mllib(spark, sample_dir):
    rides = read_ride_history(spark, sample_dir, *FARE_COLUMNS, "event_time")
    for fit, training_df, features, label in [
        (
            fit_fare_model(rides),
            rides.filter(has_distance_and_fare()),
            FARE_FEATURES,
            "fare_amount",
        ),
        (
            fit_trend_model(rides),
            with_time_of_day(aggregate_fare_windows(rides)),
            TREND_FEATURES,
            "avg_fare",
        ),
    ]:
        assembled_df = VectorAssembler(
            inputCols=list(features), outputCol="features"
        ).transform(training_df)
        model = LinearRegression(labelCol=label).fit(assembled_df)
        expected = [
            *model.coefficients,
            model.intercept,
            model.summary.rootMeanSquaredError,
            model.summary.r2,
        ]
        assert summary(fit) == approx(expected, rel=1e-9)


@pytest.mark.parametrize(
    "fit",
    [
        fit_fare_model,
        fit_trend_model,
        fit_hourly_rates,
        fit_huber_line,
        trim_and_refit,
        validation.holdout_report,
    ],
)
def test_training_raises_without_valid_rides(spark, fit):
    with pytest.raises(NoTrainingData):
        fit(make_rides_df(spark, [(1, math.inf), (2, None)]))


def test_two_ride_driver_fit_has_zero_rmse_with_extreme_fare(spark):
    assert (
        fit_driver_lines(make_rides_df(spark, [(1.1, 7.3), (2.3, 9876543.21)]))
        .first()
        .rmse
        == 0
    )


def test_robust_fits_ignore_fare_outlier(spark):
    inliers = [
        (km, 3 + 2 * km + noise)
        for km in range(1, 41)
        for noise in (-1, -0.5, 0, 0.5, 1)
    ]
    rides = make_rides_df(spark, [*inliers, (40, 1e7)])
    assert get_rate_per_km(fit_fare_model(rides).model) > 1000
    for model in (fit_huber_line(rides).model, trim_and_refit(rides)[-1].fit.model):
        assert (get_rate_per_km(model), model.intercept) == approx((2, 3), abs=0.05)
    assert get_rate_per_km(fit_quantile_lines(rides, [0.5])[0].model) == approx(
        2, abs=0.05
    )


@pytest.mark.parametrize(
    "points", [[(1, 5), (2, 7), (4, 11)], [(3, 9)]], ids=["one line", "one ride"]
)
def test_robust_fits_have_zero_loss_on_noiseless_fares(spark, points):
    rides = make_rides_df(spark, points)
    assert fit_huber_line(rides).objective == approx(0, abs=1e-9)
    assert fit_quantile_lines(rides, [0.05])[0].pinball_loss == approx(0, abs=1e-9)
    assert [step.n_removed for step in trim_and_refit(rides)] == [0]


def test_robust_fits_recover_tariff_when_most_fares_are_noiseless(spark):
    outliers = [
        (km, 3 + 2 * km + error) for km, error in zip(range(1, 31), [9, -4, 25] * 10)
    ]
    rides = make_rides_df(spark, [(10, 23)] * 35 + [(20, 43)] * 35 + outliers)
    mean_deviation = 10 * (9 + 4 + 25) / 100
    assert fit_huber_line(rides).objective == approx(
        2 * 1.35 * mean_deviation, rel=0.001
    )
    assert fit_quantile_lines(rides, [0.5])[0].pinball_loss == approx(
        mean_deviation / 2, rel=0.001
    )


def test_robust_fits_have_zero_slope_for_constant_distance(spark):
    rides = make_rides_df(spark, [(7, fare) for fare in (10, 19, 20, 21, 30)])
    for model in (
        fit_huber_line(rides).model,
        fit_quantile_lines(rides, [0.5])[0].model,
    ):
        assert (get_rate_per_km(model), model.intercept) == approx((0, 20), abs=0.02)


def test_hourly_model_handles_unseen_hour_and_corrupt_distance(spark):
    model = fit_hourly_rates(
        make_rides_df(spark, [(km, 3 + 2 * km) for km in range(1, 41)]), RATE_BREAKS
    ).model
    rides = make_df(
        spark, [ride(1, "03:00"), ride(2, "03:00", distance_km=1.7e308)], "rides"
    )
    (unseen_hour_fare,), (corrupt_distance_fare,) = collect_sorted_rows(
        rides.select(model.prediction().alias("fare"))
    )
    assert unseen_hour_fare == approx(23) and math.isfinite(corrupt_distance_fare)


def test_curve_selection_skips_underdetermined_fits_and_breaks_ties_by_lowest_degree(
    spark,
):
    rows = [
        ride(0, f"2024-03-0{day} 10:00", distance_km=km, fare_amount=2 * km)
        for day in (1, 2)
        for km in (1, 2, 4)
    ]
    selection = select_fare_curve(make_df(spark, rows, "rides"))
    assert [rmse is None for rmse in selection.cv_rmse.values()] == [
        False,
        False,
        False,
        True,
    ]
    assert selection.degree == 1
    assert select_fare_curve(make_df(spark, rows[:3], "rides")).degree is None


def test_standard_errors_are_null_for_single_driver(spark):
    errors = validation.compute_standard_errors(
        make_rides_df(spark, [(1, 6), (2, 6), (3, 8), (4, 12)])
    )
    assert collect_sorted_rows(errors) == [
        ("distance_km", None, None, None, 4, 1),
        ("intercept", None, None, None, 4, 1),
    ]


def test_extreme_fare_is_excluded_from_its_own_peer_price_level(spark):
    scores = score_against_peers(
        make_rides_df(spark, [(10, 1e18), (10, 30), (10, 45)]), build_fare_model(5, 2)
    )
    assert scores.filter("record_id = 0").first().price_level == 1.5


@pytest.mark.usefixtures("as_if_large")
def test_fleet_account_skew_handling_returns_same_outliers(spark, rough_dir):
    rides = read_table(spark, rough_dir, "rides")
    model = build_fare_model(8, 2)
    skew_safe_outliers = outliers_by_driver(rides, model, fleet_rides=100)
    assert_same_table(skew_safe_outliers, outliers_by_driver(rides, model))


def test_ranking_and_as_of_scoring_handle_large_registry(spark):
    # Model n always predicts n, and two models are saved each minute.
    registry = make_df(
        spark,
        [(n, utc("00:00") + n // 2 * MINUTE, n, 0) for n in range(400)],
        "fare_models",
    )
    arrivals = {"2024-02-29 23:59": 10, "00:00": 10.5, "01:00:30": 100, "23:00": 279.5}
    rides = make_df(
        spark,
        [
            ride(n, time, fare_amount=fare)
            for n, (time, fare) in enumerate(arrivals.items())
        ],
        "rides",
    )
    assert [
        row[2] for row in collect_sorted_rows(score_as_of_arrival(rides, registry))
    ] == [None, 1, 121, 399]
    ranking = rank_fare_models(rides, registry)
    assert ranking.count() == 400 and ranking.filter("rank_no = 1").first()[:4] == (
        100,
        4,
        0,
        89.75,
    )
    assert collect_sorted_rows(ranking.filter("n_closest = 1").select("model_id")) == [
        (10,),
        (11,),
        (100,),
        (280,),
    ]


def test_rmse_is_numerically_stable_with_high_leverage_point(spark):
    rides = make_rides_df(
        spark,
        [
            *((km, km + error) for km in range(4) for error in (-3, 3)),
            (9999999999, 9999999999),
        ],
    )
    rmse = math.sqrt(8 * 3**2 / 9)
    assert fit_fare_model(rides).rmse == approx(rmse)
    assert trim_and_refit(rides)[0].fit.rmse == approx(rmse)
    assert fit_driver_lines(rides).first().rmse == approx(rmse)
    assert fit_hourly_rates(rides).hours[10].rmse == approx(rmse)


def exact_residuals(train_points, test_points, degree):
    """Return the test residuals of a least-squares polynomial fit, using Gram-Schmidt in exact rational arithmetic."""
    km, fares = np.array(
        [list(map(Fraction, point)) for point in train_points + test_points]
    ).T
    n, basis = len(train_points), []
    for column in [*(km**power for power in range(degree + 1)), fares]:
        for vector in basis:
            column = column - vector * (
                column[:n] @ vector[:n] / (vector[:n] @ vector[:n])
            )
        basis.append(column)
    return basis[-1][n:]


@pytest.mark.parametrize(
    "far", [(99999, 99999), (9999999999, 9999999999), (5000, 70000)]
)
def test_curve_selection_is_numerically_stable_with_extreme_distances(spark, far):
    folds = [
        [
            (km + day / 8, km**3 / 900 - km**2 / 9 + 4 * km + km * day % 3)
            for km in range(40)
        ]
        for day in range(3)
    ]
    folds = [folds[0] + [(far[0], 40)], folds[1] + [(far[1], 40)], folds[2]]
    rows = [
        ride(0, f"2024-03-0{day} 10:00", distance_km=km, fare_amount=fare)
        for day, fold in enumerate(folds, 1)
        for km, fare in fold
    ]
    selection = select_fare_curve(make_df(spark, rows, "rides"))
    for degree, rmse in selection.cv_rmse.items():
        residuals = np.concatenate(
            [
                exact_residuals(folds[n - 1] + folds[n - 2], folds[n], degree)
                for n in range(3)
            ]
        )
        assert rmse == approx(math.sqrt(residuals @ residuals / len(rows)), rel=1e-8)


def test_huber_fit_raises_when_not_converged(spark):
    with pytest.raises(RuntimeError, match="not converged"):
        fit_huber_line(
            make_rides_df(spark, [(km, km * km) for km in range(30)]), max_steps=2
        )
