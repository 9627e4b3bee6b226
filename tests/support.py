"""Helpers to build small tables and to compare results."""

import io
import json
from contextlib import redirect_stdout
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from faregauge.plans import sql
from faregauge.sources.tables import SCHEMAS

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ltz": pa.timestamp("us", "UTC"),
}


def utc(text: str) -> datetime:
    """Parse an ISO timestamp as UTC. The date defaults to 2024-03-01 if only a time is given."""
    return datetime.fromisoformat(
        text if "-" in text else f"2024-03-01 {text}"
    ).replace(tzinfo=timezone.utc)


def make_arrow_table(rows, schema: str) -> pa.Table:
    """Build an Arrow table from tuples and a Spark DDL schema."""
    arrow_schema = pa.schema(
        (name, ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark, rows, schema: str) -> DataFrame:
    """Build a DataFrame from tuples. `schema` is a DDL string or the name of an input table."""
    return spark.createDataFrame(make_arrow_table(rows, SCHEMAS.get(schema, schema)))


def write_tables(data_dir: Path, **tables) -> str:
    """Write each table's rows as Parquet in `data_dir` and return its path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def ride(record_id: int, time: str | None = "10:00", **overrides) -> tuple:
    """Build a row for the rides table, with optional field overrides. By default it is received at its event time."""
    defaults = {
        "record_id": record_id,
        "trip_id": f"trip-{record_id}",
        "driver_id": 1,
        "distance_km": 10.0,
        "fare_amount": 25.0,
        "event_time": time and utc(time),
        "received_at": utc(time or "10:00"),
    }
    return tuple((defaults | overrides).values())


def feed_line(time: str = "10:00", **overrides) -> str:
    """Build a JSON line for a default ride, with optional field overrides."""
    defaults = {
        "trip_id": "trip",
        "driver_id": 1,
        "distance_km": 10.0,
        "fare_amount": 25.0,
    }
    return json.dumps(
        {**defaults, "timestamp": f"{utc(time):%Y-%m-%d %H:%M:%S}", **overrides}
    )


def add_lines(directory: Path, *lines: str) -> str:
    """Write the lines to a new text file in `directory` and return the directory path."""
    directory.mkdir(exist_ok=True)
    (directory / f"{len(list(directory.iterdir()))}.txt").write_text(
        "\n".join(lines) + "\n", encoding="utf-8"
    )
    return str(directory)


def add_rows(data_dir: Path, table: str, rows: pa.Table | list[tuple]) -> str:
    """Append rows as a new Parquet file in the table's directory and return the data directory path."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = (
        rows if isinstance(rows, pa.Table) else make_arrow_table(rows, SCHEMAS[table])
    )
    pq.write_table(arrow_table, table_dir / f"{len(list(table_dir.iterdir()))}.parquet")
    return str(data_dir)


def drop_last_commit(output_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing and committing a micro-batch."""
    (commits_dir,) = output_dir.rglob("_checkpoint/commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the DataFrame's `explain` output as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first and timestamps in UTC."""
    rows = [tuple(row.values()) for row in df.toArrow().to_pylist()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def as_pandas(result: DataFrame | pa.Table) -> pd.DataFrame:
    """Convert the result to pandas with timezone-naive UTC timestamps."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return _strip_timezones(table).to_pandas()


def query(data_dir: str, statement: str) -> pa.Table:
    """Run DuckDB SQL against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        return pa.table(connection.sql(statement))


def query_common_ctes(data_dir: str, select_sql: str) -> pd.DataFrame:
    """Query the shared CTEs, such as `typed_history`, for brute-force checks."""
    return as_pandas(query(data_dir, sql.prepend_common_ctes(select_sql)))


def assert_same_table(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that columns, types and rows match within floating-point tolerance, ignoring row order."""
    tables = [
        _strip_timezones(table if isinstance(table, pa.Table) else table.toArrow())
        for table in (actual, expected)
    ]
    assert tables[0].schema.names == tables[1].schema.names
    assert tables[0].schema.types == tables[1].schema.types
    pd.testing.assert_frame_equal(*map(_to_sorted_pandas, tables), rtol=1e-9, atol=1e-9)


def least_squares_by_numpy(features, label, weights=None) -> tuple[np.ndarray, float]:
    """Fit a least-squares model with NumPy and return its coefficients (intercept last) and RMSE."""
    design_matrix = np.column_stack([*features, np.ones(len(label))])
    label = np.asarray(label)
    sqrt_weights = np.sqrt(
        np.ones(len(label)) if weights is None else np.asarray(weights)
    )
    coefficients = np.linalg.lstsq(
        design_matrix * sqrt_weights[:, None], label * sqrt_weights
    )[0]
    return coefficients, np.sqrt(
        np.average((label - design_matrix @ coefficients) ** 2, weights=weights)
    )


def _strip_timezones(table: pa.Table) -> pa.Table:
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.schema.names, types)))


def _to_sorted_pandas(table: pa.Table) -> pd.DataFrame:
    pdf = table.to_pandas()
    sort_fields = sorted(
        (f for f in table.schema if not pa.types.is_list(f.type)),
        key=lambda f: f.type == pa.float64(),
    )
    order = (
        pdf[[field.name for field in sort_fields]]
        .round(6)
        .sort_values([field.name for field in sort_fields])
        .index
    )
    return pdf.loc[order].reset_index(drop=True)
