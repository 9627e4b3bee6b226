"""Column means and covariances, the sufficient statistics for a least-squares fit.

Moments are computed in one aggregation and can be merged exactly. Each fold, hour or daily batch is therefore read
only once, however many models are fitted on unions of them.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from itertools import combinations_with_replacement
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

# Relative tolerance below which differences between a column's values are treated as rounding error.
ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True, eq=False)
class Moments:
    """The count, means, population covariances and ranges of `columns`.

    When available, `rows` and `weight` hold the source DataFrame and its row weights, as a fallback for results that
    cannot be derived precisely from the moments.
    """

    columns: tuple[str, ...]
    n: int
    mean: np.ndarray
    covariance: np.ndarray
    low: np.ndarray
    high: np.ndarray
    rows: DataFrame | None = None
    weight: Column | int = 1

    @classmethod
    def from_row(cls, row: Row) -> Moments:
        """Build an instance from a struct produced by `moments_agg` or `weighted_moments_agg`."""
        mean, upper_triangle, low, high = (
            np.array(row[name], dtype=float)
            for name in ("mean", "covariance", "low", "high")
        )
        covariance = np.zeros((len(mean), len(mean)))
        covariance[np.triu_indices(len(mean))] = upper_triangle
        return cls(
            tuple(row["columns"]),
            row["n"] or 0,
            mean,
            covariance + np.triu(covariance, 1).T,
            low,
            high,
        )

    def __add__(self, other: Moments) -> Moments:
        """Return the moments of the union of both datasets."""
        n = self.n + other.n
        fraction = other.n / n
        delta = other.mean - self.mean
        within_cov = (1 - fraction) * self.covariance + fraction * other.covariance
        between_cov = fraction * (1 - fraction) * np.outer(delta, delta)
        low = np.minimum(self.low, other.low)
        high = np.maximum(self.high, other.high)
        source = (
            (self.rows, self.weight + other.weight) if self.rows is other.rows else ()
        )
        return Moments(
            self.columns,
            n,
            self.mean + fraction * delta,
            within_cov + between_cov,
            low,
            high,
            *source,
        )

    def select(self, columns: Sequence[str]) -> Moments:
        """Return the moments of `columns` in the given order. Missing columns are treated as all zeros."""
        projection = np.array(
            [
                [requested == existing for existing in self.columns]
                for requested in columns
            ],
            dtype=float,
        )
        projected = {
            name: projection @ getattr(self, name) for name in ("mean", "low", "high")
        }
        return replace(
            self,
            columns=tuple(columns),
            covariance=projection @ self.covariance @ projection.T,
            **projected,
        )

    def varies(self) -> np.ndarray:
        """Return a boolean mask of the non-constant columns."""
        magnitude = np.maximum(np.abs(self.low), np.abs(self.high))
        return (self.high - self.low > ROUNDING_TOLERANCE * magnitude) & (
            np.diag(self.covariance) > 0
        )


def merge_moments(partial_moments: Iterable[Moments]) -> Moments:
    """Merge the moments of several non-empty datasets."""
    return functools.reduce(Moments.__add__, partial_moments)


def moments_agg(columns: Sequence[str]) -> Column:
    """Build a batch or streaming aggregate expression for the moments of `columns`. All values must be finite."""
    covariances = [
        f"covar_pop({a}, {b})" for a, b in combinations_with_replacement(columns, 2)
    ]
    return _moments_struct(
        columns, "count(*)", [f"avg({name})" for name in columns], covariances
    )


def weighted_moments_agg(
    columns: Sequence[str], weight_col: str, near: Sequence[float | None]
) -> Column:
    """Build an aggregate expression like `moments_agg`, with frequency weights from `weight_col`.

    Values are centred on the approximate means in `near` for numerical stability.
    """
    origins = [f"double('{float(value or 0)!r}')" for value in near]
    offsets = [
        f"({name} - {origin})" for name, origin in zip(columns, origins, strict=True)
    ]

    def mean_sql(*factors: str) -> str:
        return (
            f"try_divide(sum({' * '.join([weight_col, *factors])}), sum({weight_col}))"
        )

    means = [
        f"{origin} + {mean_sql(offset)}" for origin, offset in zip(origins, offsets)
    ]
    covariances = [
        f"{mean_sql(a, b)} - {mean_sql(a)} * {mean_sql(b)}"
        for a, b in combinations_with_replacement(offsets, 2)
    ]
    return _moments_struct(columns, f"sum({weight_col})", means, covariances)


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute the moments of `columns` over the entire DataFrame."""
    return replace(
        Moments.from_row(df.agg(moments_agg(columns)).first().moments), rows=df
    )


def compute_weighted_moments(
    df: DataFrame,
    columns: Sequence[str],
    weight_col: str,
    near: Sequence[float | None] | None = None,
) -> Moments:
    """Compute the weighted moments of `columns` over the entire DataFrame.

    If the approximate means `near` are omitted, they are computed in an extra pass.
    """
    if near is None:
        near = df.agg(*map(F.avg, columns)).first()
    moments = Moments.from_row(
        df.agg(weighted_moments_agg(columns, weight_col, near)).first().moments
    )
    return replace(moments, rows=df, weight=F.col(weight_col))


def compute_moments_by_key(
    df: DataFrame, key: Column, columns: Sequence[str]
) -> dict[Any, Moments]:
    """Compute moments grouped by `key` and collect them with `collect_moments`."""
    moments_by_key = collect_moments(df.groupBy(key).agg(moments_agg(columns)))
    return {
        value: replace(moments, rows=df, weight=(key == value).cast("int"))
        for value, moments in moments_by_key.items()
    }


def collect_moments(moments_df: DataFrame) -> dict[Any, Moments]:
    """Collect (key, moments) rows into a dict sorted by key. Keys must be low-cardinality, like folds, hours or days."""
    return {
        key: Moments.from_row(moments) for key, moments in sorted(moments_df.collect())
    }


def _moments_struct(
    columns: Sequence[str], count_sql: str, means: list[str], covariances: list[str]
) -> Column:
    arrays = {
        "columns": [f"'{name}'" for name in columns],
        "mean": means,
        "covariance": covariances,
        "low": [f"min({name})" for name in columns],
        "high": [f"max({name})" for name in columns],
    }
    fields = ", ".join(
        f"'{field}', array({', '.join(items)})" for field, items in arrays.items()
    )
    return F.expr(f"named_struct('n', {count_sql}, {fields})").alias("moments")
