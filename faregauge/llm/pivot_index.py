"""An index of integer vectors keyed by nearest pivot and distance to it, based on iDistance (Jagadish et al., 2005).

Vectors are partitioned into annuli around each pivot. The size of the index metadata is independent of the number of
vectors. The vectors stay distributed, and large annuli are split into blocks of bounded size.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregauge.llm import arrays
from faregauge.operators.frames import checkpoint_eagerly, rows_to_literal

MAX_PIVOTS = 1024
ANNULI_PER_PIVOT = 4
SAMPLE_ROWS = 16_384
BLOCK_ROWS = 4096
MAX_MATRIX_CELLS = 2**20
# Below this squared norm, all inner products and squared distances fit in 64-bit integers.
MAX_SQUARED_NORM = 2.0**60


class IndexMetadata(NamedTuple):
    """The `pivots`, plus the id, inner and outer radii, maximum vector norm and block count of each non-empty annulus."""

    pivots: np.ndarray
    annuli: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    longest: np.ndarray
    n_blocks: np.ndarray

    def distances_and_bounds(
        self, queries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pivot distance and an upper bound on the inner product for each query and annulus.

        The triangle inequality gives a lower bound (`gaps`) on the distance from query q to any x in the annulus, and
        2 dot(q, x) = |q|^2 + |x|^2 - |q - x|^2. Also, dot(q, x) <= dot(q, pivot) + |q| |x - pivot|.
        """
        products = inner_products(queries, self.pivots)
        distances = np.sqrt(
            squared_norms(queries)[:, None] + squared_norms(self.pivots) - 2 * products
        )
        products, distances = (
            values[:, self.annuli // ANNULI_PER_PIVOT]
            for values in (products, distances)
        )
        query_norms = np.sqrt(squared_norms(queries))[:, None]
        gaps = np.maximum(0, np.maximum(distances - self.outer, self.inner - distances))
        bounds = np.minimum(
            (query_norms**2 + self.longest**2 - gaps**2) / 2,
            products + query_norms * self.outer,
        )
        tolerance = 1e-12 * (query_norms + self.longest + self.outer + distances) ** 2
        return distances, np.minimum(bounds, query_norms * self.longest) + tolerance


@dataclass(frozen=True)
class PivotIndex:
    """Index metadata (`directory`) and data `blocks` (`annulus`, `block`, `ids`, `vectors`), each block sorted by id."""

    directory: IndexMetadata
    blocks: DataFrame

    @property
    def width(self) -> int:
        """The maximum dimension of the indexed vectors."""
        return self.directory.pivots.shape[1]


def quantise(vector: Column | str, scale: float) -> Column:
    """Quantise each component x to floor(scale * x). Return null if any component is null or non-finite."""
    is_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def filter_valid_vectors(df: DataFrame, id_column: str) -> DataFrame:
    """Select `id` and `vector` from rows with no null id, vector or component and a squared norm below the limit."""
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    vectors = df.select(
        F.col(id_column).cast("bigint").alias("id"),
        F.col("vector").cast("array<bigint>"),
    )
    return vectors.filter(F.col("id").isNotNull() & (squared_norm < MAX_SQUARED_NORM))


def build_index(
    vectors: DataFrame, sample_rows: int = SAMPLE_ROWS, block_rows: int = BLOCK_ROWS
) -> PivotIndex:
    """Index the rows (`vec_id`, `vector`) that pass `filter_valid_vectors`, zero-padding vectors to a common dimension.

    Pivots and radii are fitted on at most `sample_rows` vectors collected to the driver. They affect only search speed.
    """
    rows = checkpoint_eagerly(
        filter_valid_vectors(vectors, "vec_id").withColumn(
            "number", F.monotonically_increasing_id()
        )
    )
    n_rows, width = rows.agg(
        F.count("*"), F.greatest(F.max(F.size("vector")), F.lit(1))
    ).first()
    sample = (
        rows.sample(min(1.0, sample_rows / max(n_rows, 1)), seed=0)
        .limit(sample_rows)
        .select("vector")
        .toArrow()
    )
    pivots, radii = _fit_pivots(
        as_matrix(sample["vector"], width),
        min(MAX_PIVOTS, math.ceil(math.sqrt(n_rows) / 8)),
    )

    def assign_annuli(batch: pa.Array) -> pa.Array:
        matrix = as_matrix(batch, width)
        nearest, distances = _nearest_pivots(matrix, pivots)
        annuli = nearest * ANNULI_PER_PIVOT + (distances[:, None] > radii[nearest]).sum(
            axis=1
        )
        fields = [annuli.astype(np.int32), distances, np.sqrt(squared_norms(matrix))]
        return pa.StructArray.from_arrays(fields, ["annulus", "distance", "length"])

    def serialise_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("id")
        payload = {
            "ids": [block["id"].to_numpy().tobytes()],
            "vectors": [to_bytes(as_matrix(block["vector"], width))],
        }
        return pa.table(
            {"annulus": block["annulus"][:1], "block": block["block"][:1], **payload}
        )

    key = F.arrow_udf(
        assign_annuli, "struct<annulus: int, distance: double, length: double>"
    )("vector")
    keyed = checkpoint_eagerly(
        rows.withColumn("key", key).select(*rows.columns, "key.*")
    )
    n_blocks = F.ceil(F.count("*") / block_rows).cast("int")
    annulus_stats = (
        keyed.groupBy("annulus")
        .agg(F.min("distance"), F.max("distance"), F.max("length"), n_blocks)
        .toArrow()
    )
    directory = IndexMetadata(
        pivots,
        *(column.to_numpy() for column in annulus_stats.sort_by("annulus").columns),
    )
    by_block = keyed.withColumn(
        "block", F.pmod(F.hash("number"), block_count(directory))
    ).groupBy("annulus", "block")
    blocks = by_block.applyInArrow(
        serialise_block, "annulus int, block int, ids binary, vectors binary"
    )
    return PivotIndex(directory, checkpoint_eagerly(blocks))


def block_count(directory: IndexMetadata) -> Column:
    """Look up the number of blocks in each row's `annulus`."""
    counts = np.ones(len(directory.pivots) * ANNULI_PER_PIVOT, np.int64)
    counts[directory.annuli] = directory.n_blocks
    return rows_to_literal(zip(counts.tolist()), "n int")[F.col("annulus")]["n"]


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert integer vectors to matrix rows, truncated or zero-padded to `width`."""
    values, offsets = arrays.from_lists(vectors)
    lengths = np.minimum(np.diff(offsets), width)
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = values[
        arrays.concat_ranges(offsets[:-1], lengths)
    ]
    return matrix


def to_bytes(matrix: np.ndarray) -> bytes:
    """Serialise an integer matrix using the narrowest signed dtype that fits its values."""
    return matrix.astype(np.min_scalar_type(-int(np.abs(matrix).max()) - 1)).tobytes()


def from_bytes(data: bytes, n_rows: int, width: int) -> np.ndarray:
    """Deserialise a matrix written by `to_bytes`."""
    return (
        np.frombuffer(data, f"i{len(data) // (n_rows * width)}")
        .reshape(n_rows, width)
        .astype(np.int64)
    )


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the exact squared L2 norm of each row."""
    return np.einsum("ij,ij->i", matrix, matrix)


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact pairwise inner products of rows, using faster floating-point arithmetic when it is lossless."""
    if (
        int(squared_norms(left).max(initial=0))
        * int(squared_norms(right).max(initial=0))
        < 2**106
    ):
        return (left.astype(np.float64) @ right.astype(np.float64).T).astype(np.int64)
    return left @ right.T


def _nearest_pivots(
    matrix: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each row's nearest pivot and the distance to it."""
    nearest = np.zeros(len(matrix), np.int64)
    for rows in arrays.slice_by_weight(
        np.full(len(matrix), len(pivots)), MAX_MATRIX_CELLS
    ):
        nearest[rows] = (
            squared_norms(pivots) - 2 * inner_products(matrix[rows], pivots)
        ).argmin(axis=1)
    return nearest, np.sqrt(squared_norms(matrix - pivots[nearest]))


def _fit_pivots(sample: np.ndarray, n_pivots: int) -> tuple[np.ndarray, np.ndarray]:
    """Fit integer pivots with a few k-means iterations, plus the radii that split each cluster into equal-count annuli."""
    distinct = (
        np.unique(sample, axis=0)
        if len(sample)
        else np.zeros((1, sample.shape[1]), np.int64)
    )
    pivots = np.random.default_rng(0).permutation(distinct)[: max(n_pivots, 1)]
    for _ in range(8):
        nearest, _ = _nearest_pivots(sample, pivots)
        for pivot in np.unique(nearest):
            pivots[pivot] = np.rint(sample[nearest == pivot].mean(axis=0))
    nearest, distances = _nearest_pivots(sample, pivots)
    radii = np.full((len(pivots), ANNULI_PER_PIVOT - 1), np.inf)
    for pivot in np.unique(nearest):
        radii[pivot] = np.quantile(
            distances[nearest == pivot],
            np.arange(1, ANNULI_PER_PIVOT) / ANNULI_PER_PIVOT,
        )
    return pivots, radii
