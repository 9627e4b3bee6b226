"""Exact top-k search by inner product in a pivot-distance index.

Each query sorts the annuli by pivot distance and probes them in waves of growing size. After a wave, its k-th best
score becomes the pruning threshold (`floor`): annuli with a lower upper bound are skipped, and the query stops when
none remain. Queries are shuffled to the index blocks in hash buckets of bounded size (`lane`), so neither side is ever
broadcast or collected.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from faregauge.llm import arrays
from faregauge.llm.pivot_index import (
    MAX_MATRIX_CELLS,
    IndexMetadata,
    PivotIndex,
    as_matrix,
    block_count,
    from_bytes,
    inner_products,
    to_bytes,
    filter_valid_vectors,
)
from faregauge.operators.frames import checkpoint_eagerly, create_small_df

FIRST_WAVE, WAVE_GROWTH = 4, 8
QUERIES_PER_LANE = 16_384
NO_SCORE_THRESHOLD = -(2**62)
PROBE_DTYPE = np.dtype([("query", "i8"), ("id", "i8"), ("floor", "i8")])
PROBE_SCHEMA = pa.schema(
    {
        "annulus": pa.int32(),
        "lane": pa.int32(),
        "visitors": pa.binary(),
        "vectors": pa.binary(),
    }
)
HIT_COLUMNS = ("query", "query_id", "vec_id", "score")


def top_k(
    index: PivotIndex, queries: DataFrame, k: int, lane_queries: int = QUERIES_PER_LANE
) -> DataFrame:
    """Return the `k` indexed vectors with the highest inner product for each query.

    `queries` has columns `query_id` and `vector`. The result has `query_id`, `rank`, `vec_id` and `score`.

    Ranks start at 1, ties go to the smaller `vec_id`, and vectors with the query's own id are excluded. With fewer
    than `k` candidates, all are returned. Queries rejected by `filter_valid_vectors` are skipped. Duplicate rows count
    as separate queries and candidates. Other columns are ignored, and an empty index or query set returns no rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    query_df = checkpoint_eagerly(
        filter_valid_vectors(queries, "query_id").withColumn(
            "query", F.monotonically_increasing_id()
        )
    )
    lane = F.pmod(
        F.hash("query"), F.lit(max(1, math.ceil(query_df.count() / lane_queries)))
    )
    hit_schema = ", ".join(f"{name} bigint" for name in HIT_COLUMNS)
    width = index.width
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    )

    def search(block: pa.Table, probes: pa.Table) -> pa.Table:
        return _search_block(block, probes, k, width)

    top_hits = create_small_df(queries.sparkSession, [], f"{hit_schema}, rank int")
    wave = slice(0, FIRST_WAVE)
    while wave.start < len(index.directory.annuli):
        thresholds = top_hits.where(F.col("rank") == k).select(
            "query", F.col("score").alias("floor")
        )
        probes = checkpoint_eagerly(
            query_df.join(thresholds, "query", "left")
            .withColumns(
                {"floor": F.coalesce("floor", F.lit(NO_SCORE_THRESHOLD)), "lane": lane}
            )
            .sortWithinPartitions("lane")
            .mapInArrow(
                partial(_plan_probes, directory=index.directory, wave=wave),
                from_arrow_schema(PROBE_SCHEMA),
            )
        )
        if not probes.isEmpty():
            tile_keys = ("annulus", "block", "lane")
            block_probes = probes.withColumn(
                "block",
                F.explode(F.sequence(F.lit(0), block_count(index.directory) - 1)),
            )
            blocks = index.blocks.join(
                block_probes.select(*tile_keys).distinct(), ["annulus", "block"]
            )
            # Re-alias the columns: Spark rejects a cogroup whose keys on both sides come from the same DataFrame.
            blocks = blocks.toDF(*blocks.columns)
            hits = (
                blocks.groupBy(*tile_keys)
                .cogroup(block_probes.groupBy(*tile_keys))
                .applyInArrow(search, hit_schema)
            )
            top_hits = checkpoint_eagerly(
                hits.union(top_hits.select(*HIT_COLUMNS))
                .withColumn("rank", rank)
                .where(F.col("rank") <= k)
            )
        wave = slice(wave.stop, wave.stop * WAVE_GROWTH)
    return top_hits.select("query_id", "rank", "vec_id", "score")


def _plan_probes(
    batches: Iterable[pa.RecordBatch], directory: IndexMetadata, wave: slice
) -> Iterator[pa.RecordBatch]:
    """Serialise the queries whose top-k could still improve in this wave, grouped by annulus and lane."""
    for batch in batches:
        for rows in arrays.slice_by_weight(
            np.full(len(batch), len(directory.annuli)), MAX_MATRIX_CELLS // 4
        ):
            chunk = batch[rows]
            vectors = as_matrix(chunk["vector"], directory.pivots.shape[1])
            query_meta = np.rec.fromarrays(
                [chunk[name].to_numpy() for name in PROBE_DTYPE.names],
                dtype=PROBE_DTYPE,
            )
            # Distances and bounds are computed from exact integers, so the sort order is the same in every wave.
            distances, bounds = directory.distances_and_bounds(vectors)
            in_wave = np.lexsort((-bounds, distances))[:, wave]
            query_idx, wave_pos = np.nonzero(
                np.take_along_axis(bounds, in_wave, 1) >= query_meta["floor"][:, None]
            )
            annuli = directory.annuli[in_wave[query_idx, wave_pos]]
            lanes = chunk["lane"].to_numpy()[query_idx]
            order = np.lexsort((lanes, annuli))
            probes = []
            for start, n_queries in zip(*arrays.find_runs(annuli[order], lanes[order])):
                first = order[start]
                group_rows = query_idx[order[start : start + n_queries]]
                packed = (
                    annuli[first],
                    lanes[first],
                    query_meta[group_rows].tobytes(),
                    to_bytes(vectors[group_rows]),
                )
                probes.append(dict(zip(PROBE_SCHEMA.names, packed)))
            yield pa.RecordBatch.from_pylist(probes, PROBE_SCHEMA)


def _search_block(block: pa.Table, probes: pa.Table, k: int, width: int) -> pa.Table:
    """Return each query's top `k` vectors in one block, excluding scores below the query's threshold."""
    ids = np.frombuffer(block["ids"][0].as_py(), np.int64)
    vectors = from_bytes(block["vectors"][0].as_py(), len(ids), width)
    query_meta, offsets = arrays.from_binary(probes["visitors"], PROBE_DTYPE)
    payloads = zip(probes["vectors"].to_pylist(), np.diff(offsets))
    queries = np.vstack(
        [from_bytes(packed, n_rows, width) for packed, n_rows in payloads]
    )
    hits = []
    for rows in arrays.slice_by_weight(
        np.full(len(queries), len(ids)), MAX_MATRIX_CELLS
    ):
        chunk_meta = query_meta[rows]
        scores = inner_products(queries[rows], vectors)
        scores[chunk_meta["id"][:, None] == ids] = NO_SCORE_THRESHOLD - 1
        kth = max(len(ids) - k, 0)
        thresholds = np.maximum(
            np.partition(scores, kth, axis=1)[:, kth], chunk_meta["floor"]
        )[:, None]
        is_above = scores > thresholds
        is_tied = scores == thresholds
        is_tied &= is_tied.cumsum(axis=1) <= k - is_above.sum(axis=1, keepdims=True)
        query_idx, vec_idx = np.nonzero(is_above | is_tied)
        columns = [
            chunk_meta["query"][query_idx],
            chunk_meta["id"][query_idx],
            ids[vec_idx],
            scores[query_idx, vec_idx],
        ]
        hits.append(pa.table(columns, names=HIT_COLUMNS))
    return pa.concat_tables(hits)
