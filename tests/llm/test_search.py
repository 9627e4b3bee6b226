"""Test that pivot-distance search matches brute-force search while pruning candidates."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from faregauge.llm import jobs, statements
from faregauge.llm.pivot_index import build_index, quantise
from faregauge.llm.search import top_k
from tests.llm.corpus import query_duckdb
from tests.support import assert_same_table, collect_sorted_rows


def make_vector_df(spark, rows, id_column="vec_id", component=pa.int64()):
    schema = pa.schema({id_column: pa.int64(), "vector": pa.list_(component)})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).withColumns(
        {"id": F.lit("x"), "score": F.lit("y")}
    )


def brute_force_top_k(queries, rows, k):
    results = []
    for query_id, query in queries:
        scored = sorted(
            (-sum(map(math.prod, zip(query, vector))), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        ]
    return sorted(results)


@pytest.mark.usefixtures("as_if_large")
def test_search_on_skewed_clusters_is_exact_and_prunes_most_candidates(spark):
    rng = np.random.default_rng(0)
    matrix = rng.integers(-300, 300, (12, 6))[
        rng.integers(12, size=6000)
    ] + rng.integers(-9, 9, (6000, 6))
    matrix[::3] = matrix[0]
    rows = list(zip(rng.permutation(6000).tolist(), matrix.tolist()))
    index = build_index(make_vector_df(spark, rows), sample_rows=1000, block_rows=300)
    actual = collect_sorted_rows(
        top_k(index, make_vector_df(spark, rows[:60], "query_id"), 7, lane_queries=25)
    )
    assert actual == brute_force_top_k(rows[:60], rows, 7)

    kth_scores = {query_id: score for query_id, rank, _, score in actual if rank == 7}
    _, bounds = index.directory.distances_and_bounds(matrix[:60])
    assert np.mean(bounds.T < [kth_scores[query_id] for query_id, _ in rows[:60]]) > 0.6
    assert index.blocks.agg(F.max(F.length("ids")) / 8).first()[0] < 400


def test_searches_edge_case_vectors_and_excludes_invalid_ones(spark):
    valid_rows = [
        (1, [1, 2]),
        (1, [1, 2]),
        (2, [-3]),
        (3, []),
        (4, [0, 0, 5]),
        (5, [2**29 + 1, 1]),
        (6, [2**29 + 3, -1]),
    ]
    invalid_rows = [(None, [1, 1]), (7, None), (8, [1, None]), (9, [2**62, 0])]
    higher_dim_rows = [(10, [1, 1, 1, 1])]
    index = build_index(make_vector_df(spark, valid_rows + invalid_rows))
    actual = top_k(
        index,
        make_vector_df(spark, valid_rows + invalid_rows + higher_dim_rows, "query_id"),
        20,
    )
    assert collect_sorted_rows(actual) == brute_force_top_k(
        valid_rows + higher_dim_rows, valid_rows, 20
    )


def test_quantise_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.99, -0.01], [], None, [1.0, None], [math.nan], [-math.inf]]
    actual = make_vector_df(spark, enumerate(vectors), component=pa.float32()).select(
        "vec_id", quantise("vector", 64)
    )
    assert [vector for _, vector in collect_sorted_rows(actual)] == [
        [63, -1],
        [],
        None,
        None,
        None,
        None,
    ]


def test_empty_index_or_queries_return_no_rows(spark):
    for index_rows, query_rows in ([[], [(1, [1])]], [[(1, [1])], []]):
        assert top_k(
            build_index(make_vector_df(spark, index_rows)),
            make_vector_df(spark, query_rows, "query_id"),
            3,
        ).isEmpty()


def test_nearest_embeddings_matches_reference_sql(spark, sample_dir):
    expected = query_duckdb(sample_dir, "embeddings", statements.NEAREST_EMBEDDINGS)
    assert_same_table(jobs.nearest_embeddings(spark, sample_dir), expected)
