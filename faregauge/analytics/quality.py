"""Data quality reports: unparseable values, duplicate trips and drift from the training data."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregauge.functions.cells import (
    UUID,
    finite,
    matches_pattern,
    is_finite,
    trim_whitespace,
)
from faregauge.functions.clock import floor_time
from faregauge.functions.rides import DISTANCE_RANGE, FARE_RANGE, has_trip_id
from faregauge.models.fare import FARE_COLUMNS
from faregauge.models.linear import NoTrainingData
from faregauge.models.trend import TREND_COLUMNS
from faregauge.operators.frames import cached, with_pushdown_barrier, create_small_df
from faregauge.operators.joins import join_lookup
from faregauge.operators.quantiles import values_at_ranks
from faregauge.operators.windows import WINDOW_LENGTH
from faregauge.sources.history import is_record, typed_column_exprs, parse_csv_fields
from faregauge.sources.trip_table import get_latest_records, to_trip_records


def cell_quality(history: DataFrame) -> DataFrame:
    """Count missing, unparseable, out-of-range and valid values per column of a string-typed history, in one pass."""
    typed_cols = typed_column_exprs()
    # Each check is null if the value cannot be parsed; otherwise it indicates whether the value is in range.
    in_range = {
        "trip_id": F.when(matches_pattern(F.col("trip_id"), UUID), True),
        "driver_id": typed_cols["driver_id"] >= 1,
        "distance_km": typed_cols["distance_km"].between(*DISTANCE_RANGE),
        "fare_amount": typed_cols["fare_amount"].between(*FARE_RANGE),
        "ride_timestamp": F.when(typed_cols["event_time"].isNotNull(), True),
    }
    checks = {f"{name}_in_range": check for name, check in in_range.items()}
    non_blank = {
        f"{name}_filled": trim_whitespace(F.col(name)) != "" for name in in_range
    }
    check_results = with_pushdown_barrier(
        history.withColumns(checks | non_blank).select(*checks, *non_blank)
    )

    column_stats = []
    for name in in_range:
        n_rows = F.count("*")
        n_non_blank = F.count_if(f"{name}_filled")
        n_parsed = F.count(f"{name}_in_range")
        n_valid = F.count_if(f"{name}_in_range")
        column_stats.append(
            F.struct(
                F.lit(name).alias("column_name"),
                n_rows.alias("n_rows"),
                (n_rows - n_non_blank).alias("n_missing"),
                (n_non_blank - n_parsed).alias("n_unreadable"),
                (n_parsed - n_valid).alias("n_out_of_range"),
                n_valid.alias("n_valid"),
            )
        )
    return check_results.agg(F.array(*column_stats).alias("reports")).select(
        F.inline("reports")
    )


def export_quality(lines: DataFrame) -> DataFrame:
    """Count total records, malformed records and each model's usable training records per raw CSV `file_name`.

    A file containing only headers and blank lines gets a row of zeros.
    """
    required_cols = ("distance_km", "fare_amount", "event_time")
    has_distance, has_fare, has_time = (
        F.col(name).isNotNull() for name in required_cols
    )
    parsed = parse_csv_fields(lines.withColumn("is_record", is_record())).withColumns(
        typed_column_exprs()
    )
    return (
        with_pushdown_barrier(
            parsed.select("file_name", "is_record", "well_formed", *required_cols)
        )
        .groupBy("file_name")
        .agg(
            F.count_if("is_record").alias("n_records"),
            F.count_if(F.col("is_record") & ~F.col("well_formed")).alias("n_ragged"),
            F.count_if(has_distance & has_fare).alias("n_for_fare_model"),
            F.count_if(has_time & has_fare).alias("n_for_trend_model"),
        )
    )


def find_duplicate_trips(rides: DataFrame) -> DataFrame:
    """Return trips received more than once. `n_versions` is 1 for exact duplicates and higher for amended trips.

    Duplicates are rare, so candidates are first found by a 64-bit hash of the trip id and only their records are
    compared. Aggregating by version before aggregating by trip shrinks heavily duplicated ids early.
    """
    hashed = rides.filter(has_trip_id()).withColumn("trip_key", F.xxhash64("trip_id"))
    duplicate_keys = hashed.groupBy("trip_key").count().filter(F.col("count") > 1)
    value_cols = [finite(F.col(name)).alias(name) for name in FARE_COLUMNS]
    versions = (
        join_lookup(hashed, duplicate_keys, ["trip_key"], "count")
        .groupBy("trip_id", "driver_id", *value_cols, "event_time")
        .agg(
            F.count("*").alias("n_copies"),
            F.min("received_at").alias("first"),
            F.max("received_at").alias("last"),
        )
    )
    trips = versions.groupBy("trip_id").agg(
        F.sum("n_copies").alias("n_records"),
        F.count("*").alias("n_versions"),
        F.min("first").alias("first_received"),
        F.max("last").alias("last_received"),
        F.min("fare_amount").alias("min_fare"),
        F.max("fare_amount").alias("max_fare"),
    )
    return trips.filter(F.col("n_records") > 1)


def measure_duplicate_impact(rides: DataFrame) -> DataFrame:
    """Compare average fares before and after deduplication for five-minute windows that contain superseded records.

    A record is superseded if the same trip was received again later. Records without a trip id are never superseded.
    """
    latest = get_latest_records(to_trip_records(rides, "rides", "record_id"))
    records = rides.select(
        *TREND_COLUMNS,
        F.lit(True).alias("as_sent"),
        (~has_trip_id()).alias("as_current"),
    ).union(latest.select(*TREND_COLUMNS, F.lit(False), F.lit(True)))
    fare = finite(F.col("fare_amount"))
    return (
        records.filter(F.col("event_time").isNotNull())
        .groupBy(floor_time("event_time", WINDOW_LENGTH).alias("window_start"))
        .agg(
            F.count_if("as_sent").alias("n_rides"),
            (F.count_if("as_sent") - F.count_if("as_current")).alias("n_superseded"),
            F.avg(F.when(F.col("as_sent"), fare)).alias("avg_fare_all"),
            F.avg(F.when(F.col("as_current"), fare)).alias("avg_fare_current"),
        )
        .filter(F.col("n_superseded") > 0)
    )


def population_drift(
    history: DataFrame, recent: DataFrame, n_bins: int = 10
) -> DataFrame:
    """Compare recent distances and fares with the typed history, using the history's exact quantiles as bin edges.

    A feature's `psi_term` values sum to its population stability index (PSI); above 0.1 commonly indicates drift. Each
    table is scanned once: the history's bin edges and bin counts are both derived from its value counts.
    """
    ranks = {
        f"cut_{k}": F.expr(f"({k} * n_values - 1) div {n_bins}")
        for k in range(1, n_bins)
    }
    with cached(
        _feature_values(history).groupBy("feature_no", "value").count()
    ) as value_counts:
        quantile_rows = values_at_ranks(
            value_counts, ["feature_no"], "value", ranks, weight="count"
        ).collect()
        if len(quantile_rows) < len(FARE_COLUMNS):
            raise NoTrainingData(
                "the history has no distances or no fares to compare with"
            )
        bin_edges = [[row[name] for name in ranks] for row in sorted(quantile_rows)]
        history_bins = _bin_counts(value_counts, bin_edges, F.sum("count"))
    recent_bins = _bin_counts(_feature_values(recent), bin_edges, F.count("*"))

    rows = []
    for feature, upper_edges, expected, actual in zip(
        FARE_COLUMNS, bin_edges, history_bins, recent_bins
    ):
        p, q = ((counts + 1) / (counts.sum() + n_bins) for counts in (expected, actual))
        bins = zip(
            [*upper_edges, None],
            expected.tolist(),
            actual.tolist(),
            ((q - p) * np.log(q / p)).tolist(),
        )
        rows += [
            (feature, bin_no, *values) for bin_no, values in enumerate(bins, start=1)
        ]
    schema = "feature string, bin_no int, upper_cut double, n_history bigint, n_recent bigint, psi_term double"
    return create_small_df(history.sparkSession, rows, schema)


def _feature_values(rides: DataFrame) -> DataFrame:
    values = rides.select(
        F.posexplode(F.array(*FARE_COLUMNS)).alias("feature_no", "value")
    )
    return values.filter(is_finite(F.col("value")))


def _bin_counts(
    values: DataFrame, bin_edges: list[list[float]], count_expr: Column
) -> np.ndarray:
    """Aggregate `count_expr` per feature and bin. A value's bin index is the number of its feature's edges below it."""
    feature_edges = F.lit(bin_edges)[F.col("feature_no")]
    n_edges = len(bin_edges[0])
    bin_index = sum(
        (feature_edges[k] < F.col("value")).cast("int") for k in range(n_edges)
    )
    counts = np.zeros((len(bin_edges), n_edges + 1), dtype=np.int64)
    for feature_no, index, n_values in (
        values.groupBy("feature_no", bin_index).agg(count_expr).collect()
    ):
        counts[feature_no, index] = n_values
    return counts
