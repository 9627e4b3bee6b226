"""Check that skew-safe operators match naive implementations and distribute hot keys across partitions."""

import math
from datetime import date, timedelta
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from faregauge.functions.clock import MINUTE
from faregauge.operators.frames import session_settings, create_small_df
from faregauge.operators.joins import fits_broadcast, join_lookup, salted_join
from faregauge.operators.moments import (
    compute_moments,
    compute_moments_by_key,
    compute_weighted_moments,
    merge_moments,
)
from faregauge.operators.ordered import with_preceding_max_time
from faregauge.operators.quantiles import exact_quantiles, values_at_ranks
from faregauge.operators.windows import (
    Windowing,
    aggregate_sliding_fares,
    aggregate_tumbling_fares,
    window_bounds,
    with_next_average,
)
from faregauge.sources.tables import read_table
from tests.support import (
    assert_same_table,
    make_df,
    physical_plan,
    ride,
    collect_sorted_rows,
    utc,
)


def test_global_merged_and_weighted_moments_match_numpy(spark):
    rng = np.random.default_rng(1)
    values = np.column_stack(
        [rng.integers(0, 9, 500), 1e9 + rng.integers(0, 5, 500)]
    ).astype(float)
    df = make_df(spark, values.tolist(), "x double, y double")
    columns = ["x", "y"]
    for moments in (
        compute_moments(df, columns),
        merge_moments(compute_moments_by_key(df, F.col("x") % 3, columns).values()),
        compute_weighted_moments(df.groupBy(columns).count(), columns, "count"),
    ):
        assert moments.n == 500
        np.testing.assert_allclose(moments.mean, values.mean(axis=0), rtol=1e-12)
        np.testing.assert_allclose(
            moments.covariance, np.cov(values.T, ddof=0), atol=1e-6
        )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("max_sorted", [5, 100_000])
def test_exact_quantiles_match_numpy_across_distributions(spark, max_sorted):
    rng = np.random.default_rng(2)
    groups = [
        rng.normal(0, 30, 3000),
        1000 + rng.random(1000) * 1e-9,
        np.repeat([-0.0, 0.0, 7.0], 400),
        np.array([-1e300, -1e-300, 1e-300, 1e300]),
        np.array([4.0]),
    ]
    df = make_df(
        spark,
        [(key, value) for key, values in enumerate(groups) for value in values],
        "key int, x double",
    )
    probabilities = {"least": 0.0, "median": 0.5, "p95": 0.95, "greatest": 1.0}
    actual = collect_sorted_rows(
        exact_quantiles(df, ["key"], "x", probabilities, max_sorted)
    )
    for (_, n_values, *quantiles), values in zip(actual, groups, strict=True):
        assert n_values == len(values)
        np.testing.assert_allclose(
            quantiles, np.quantile(values, list(probabilities.values())), rtol=1e-14
        )


def test_values_at_ranks_treats_weights_as_row_counts(spark):
    df = make_df(
        spark,
        [(0, 1.0, 2), (0, 1.001, 2**40), (0, 9.0, 1)],
        "key int, x double, n bigint",
    )
    ranks = {
        "second": F.lit(1),
        "third": F.lit(2),
        "last_but_one": F.col("n_values") - 2,
    }
    assert collect_sorted_rows(
        values_at_ranks(df, ["key"], "x", ranks, weight="n")
    ) == [(0, 2**40 + 3, 1.0, 1.001, 1.001)]


@pytest.mark.usefixtures("as_if_large")
def test_salted_join_distributes_identical_rows_without_data_loss(spark):
    facts = spark.range(0, 9000, numPartitions=16).select(
        F.expr("if(id % 3 > 0, 0, id % 100) AS key")
    )
    lookup = facts.groupBy("key").count()
    joined = salted_join(facts, lookup, ["key"], "count", facts_per_salt=500)
    assert_same_table(joined, facts.join(lookup, "key"))
    partitions = joined.select("key", F.spark_partition_id().alias("task")).toPandas()
    assert partitions[partitions.key == 0].task.value_counts(normalize=True).max() < 0.6


@pytest.mark.usefixtures("as_if_large")
def test_lookup_join_falls_back_to_salting_above_broadcast_threshold(spark):
    facts = spark.range(1000).withColumn("key", F.col("id") % 100)
    for threshold_bytes, is_salted in [("100000", False), ("1000", True)]:
        with session_settings(
            spark, {"spark.faregauge.broadcastBytes": threshold_bytes}
        ):
            joined = join_lookup(facts, facts.groupBy("key").count(), ["key"], "count")
        assert ("_salt" in physical_plan(joined)) == is_salted


@pytest.mark.parametrize(
    ("column", "fits"),
    [
        ("id", True),
        ("struct(id, 1, 2, 3)", False),
        ("string(id)", False),
        ("struct(array(id))", False),
    ],
)
def test_fits_broadcast_counts_nested_fields_and_rejects_variable_length_types(
    spark, column, fits
):
    with session_settings(spark, {"spark.faregauge.broadcastBytes": "5000"}):
        assert fits_broadcast(spark.range(100).selectExpr(column), 100) == fits


@pytest.mark.usefixtures("as_if_large")
def test_preceding_max_time_propagates_across_partitions(spark):
    rng = np.random.default_rng(3)
    times = [None] * 60 + [
        utc("10:00") + int(n) * MINUTE if n % 4 else None
        for n in rng.integers(0, 9999, 300)
    ]
    df = make_df(spark, list(enumerate(times)), "place int, time timestamp_ltz")
    expected = accumulate(
        [None, *times[:-1]], lambda *pair: max(filter(None, pair), default=None)
    )
    assert [
        row[2]
        for row in collect_sorted_rows(
            with_preceding_max_time(df, ["place"], "time", "latest")
        )
    ] == list(expected)


def test_windows_are_half_open_and_count_rides_without_a_fare(spark):
    fares = {
        "10:00": 10.0,
        "10:04:59.999999": 20.0,
        "10:05": 40.0,
        "10:06": math.nan,
        "10:15": None,
        None: 99.0,
    }
    rides = make_df(
        spark,
        [
            ride(n, time, fare_amount=fare)
            for n, (time, fare) in enumerate(fares.items())
        ],
        "rides",
    )
    assert collect_sorted_rows(with_next_average(aggregate_tumbling_fares(rides))) == [
        (utc("10:00"), utc("10:05"), 2, 15.0, 40.0),
        (utc("10:05"), utc("10:10"), 2, 40.0, None),
        (utc("10:15"), utc("10:20"), 1, None, None),
    ]


@pytest.mark.parametrize(("length", "slide"), [(300, 60), (420, 180), (90, 90)])
def test_pane_aggregation_matches_builtin_sliding_windows(
    spark, rough_dir, length, slide
):
    rides = read_table(spark, rough_dir, "rides").where("abs(fare_amount) < 1e9")
    config = Windowing(timedelta(seconds=length), timedelta(seconds=slide))
    expected = rides.groupBy(config.window()).agg(
        F.count("*").alias("n_rides"), F.avg("fare_amount").alias("avg_fare")
    )
    assert_same_table(
        aggregate_sliding_fares(rides, config),
        expected.select(*window_bounds(), "n_rides", "avg_fare"),
    )


@pytest.mark.parametrize(
    "changes", [{"slide": 0 * MINUTE}, {"slide": 6 * MINUTE}, {"delay": -MINUTE}]
)
def test_rejects_invalid_window_config(changes):
    with pytest.raises(ValueError):
        Windowing(**changes)


def test_create_small_df_preserves_exact_values(spark):
    rows = [(1, 0.1 + 0.2, date(2024, 3, 10)), (2**62, 5e-324, None)]
    assert (
        collect_sorted_rows(
            create_small_df(spark, rows, "n bigint, x double, day date")
        )
        == rows
    )


def test_session_settings_are_restored_after_an_error(spark):
    original = spark.conf.get("spark.sql.shuffle.partitions")
    with pytest.raises(KeyError), session_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "made.up": "1"}
    ):
        raise KeyError
    assert (
        spark.conf.get("spark.sql.shuffle.partitions") == original
        and spark.conf.get("made.up", None) is None
    )
