"""Tests that the Jaccard similarity join finds exactly the same links as a brute-force all-pairs comparison."""

import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from faregauge.llm import blocks, incidence, jobs, statements
from faregauge.llm.components import connected_components
from faregauge.llm.jaccard import drop_near_duplicates, jaccard_classes
from faregauge.llm.tiles import component_roots, overlap_counts
from tests.llm.corpus import TEXTS_SCHEMA, query_duckdb, make_docs, words
from tests.support import assert_same_table, make_df, collect_sorted_rows


def find_component_roots(n_nodes, edges):
    roots = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        if low != high:
            roots = [low if root == high else root for root in roots]
    return roots


def brute_force_clusters(rows, width, threshold):
    token_lists = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, min(len(tokens), 1)))
        }
        for tokens in token_lists
    ]

    def is_similar(left, right):
        overlap = len(left & right)
        return overlap > 0 and overlap >= threshold * (len(left) + len(right) - overlap)

    edges = [
        (i, j)
        for i in range(len(rows))
        for j in range(i)
        if is_similar(shingle_sets[i], shingle_sets[j])
    ]
    roots = find_component_roots(len(rows), edges)
    degrees = np.bincount(np.ravel(edges), minlength=len(rows))
    member_ids = [
        [
            doc_id
            for (doc_id, _), doc_root in zip(rows, roots)
            if doc_root == root and doc_id is not None
        ]
        for root in roots
    ]
    return [
        (row[0], len(shingle_sets[n]), min(member_ids[n], default=None), degrees[n])
        for n, row in enumerate(rows)
    ]


def make_edge_case_rows():
    rng = random.Random(0)
    base_words = words(1, 80)
    chain_words = words(2, 400)
    shared_passage = words(3, 60)
    long_doc = words(4, 60_000)
    texts = [
        [f"x{rng.randrange(9)}" if rng.random() < 0.02 else word for word in base_words]
        for _ in range(300)
    ]
    texts += [chain_words[start : start + 60] for start in range(0, 330, 6)]
    texts += [shared_passage + words(100 + n, n) for n in range(40)]
    texts += [long_doc, long_doc[2000:], long_doc[:30_000]]
    # A Jaccard similarity of 6/8 is exactly at the threshold, and 8/11 is just below it.
    texts += [
        list("abcdefghij"),
        list("abcdefghijkl"),
        list("mnopqrstuvwx"),
        list("mnopqrstuvwxyz0"),
    ]
    edge_cases = [
        None,
        "",
        " \n\t",
        "one",
        "ONE ",
        "one two",
        "two one",
        "É",
        "é",
        "a b",
        "a b",
        "a\vb",
        "so " * 9,
        "so " * 5,
    ]
    texts = [*map(" ".join, texts), *edge_cases]
    rng.shuffle(texts)
    rows = list(enumerate(texts, -5))
    return [
        *rows,
        *rows[:5],
        (None, " ".join(base_words)),
        (None, "alone"),
        (None, None),
        (7, "same id, other text"),
    ]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("width", "threshold", "count_links", "block_rows"),
    [
        (5, "0.75", True, 64),
        (2, "0.4", True, 64),
        (5, "0.75", False, 64),
        (5, "0.85", False, 8),
    ],
)
def test_clusters_and_link_counts_match_brute_force(
    spark, width, threshold, count_links, block_rows
):
    rows = make_edge_case_rows()
    docs = (
        make_df(spark, rows, TEXTS_SCHEMA)
        .repartition(3)
        .withColumns({"n_links": F.lit("x"), "shingle_set": F.lit(1)})
    )
    schema = "doc_id bigint, n_shingles bigint, component_id bigint, n_links bigint"
    expected = make_df(
        spark, brute_force_clusters(rows, width, Fraction(threshold)), schema
    )
    actual = jaccard_classes(docs, width, float(threshold), count_links, block_rows)
    assert_same_table(actual, expected if count_links else expected.drop("n_links"))


def test_large_near_duplicate_cluster_needs_few_tiles_per_document(spark, monkeypatch):
    rng = random.Random(2)
    base_words = words(5, 150)
    assignment_counts = []
    original_multiply = blocks.multiply

    def multiply_spy(rows, tile_assignments, threshold):
        assignment_counts.append(tile_assignments.count())
        return original_multiply(rows, tile_assignments, threshold)

    monkeypatch.setattr(blocks, "multiply", multiply_spy)
    edit_positions = [rng.sample(range(150), 2) for _ in range(6000)]
    texts = [
        " ".join(
            f"x{rng.randrange(99)}" if n in positions else word
            for n, word in enumerate(base_words)
        )
        for positions in edit_positions
    ]
    assert collect_sorted_rows(
        jaccard_classes(make_docs(spark, texts), block_rows=32)
        .select("component_id")
        .distinct()
    ) == [(0,)]
    assert sum(assignment_counts) < 8 * len(texts)


def test_job_matches_reference_sql(spark, sample_dir):
    expected = query_duckdb(sample_dir, "documents", statements.NEAR_DUPLICATE_CLASSES)
    assert_same_table(jobs.near_duplicate_classes(spark, sample_dir), expected)


def test_shared_boilerplate_and_exact_duplicates_produce_no_candidates(spark):
    docs = make_docs(
        spark, [" ".join(words(0, 60) + words(1 + n % 300, 60)) for n in range(900)]
    ).repartition(2)
    assert incidence.find_candidate_sets(
        docs, incidence.compute_shingle_stats(docs, 5), 5, Fraction(3, 4)
    ).isEmpty()


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    a, b, c, d = (" ".join(words(seed, 60)) for seed in range(4))
    expected_rows = [
        (1, a),
        (3, b),
        (3, c),
        (None, d),
        (5, None),
        (5, None),
        (6, ""),
        (9, "alone"),
    ]
    duplicate_rows = [
        (2, f"{a} more"),
        (None, a),
        (3, b),
        (3, f"{b} more"),
        (4, c),
        (None, d),
        (9, a),
    ]
    conflicting_columns = {"row": F.lit("x"), "component_id": F.lit(0), "a.b": F.lit(1)}
    deduplicated = drop_near_duplicates(
        make_df(spark, expected_rows + duplicate_rows, TEXTS_SCHEMA).withColumns(
            conflicting_columns
        )
    )
    assert collect_sorted_rows(deduplicated) == collect_sorted_rows(
        make_df(spark, expected_rows, TEXTS_SCHEMA).withColumns(conflicting_columns)
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_docs(spark, [])).isEmpty()


@pytest.mark.parametrize(("width", "threshold"), [(0, 0.75), (5, 0), (5, 1.1)])
def test_rejects_invalid_parameters(spark, width, threshold):
    with pytest.raises(ValueError):
        jaccard_classes(make_docs(spark, []), width, threshold)


def test_overlap_counts_match_matrix_product_across_dense_and_sparse_columns():
    matrix = np.random.default_rng(0).random((300, 3000)) < np.geomspace(
        0.001, 0.9, 3000
    )
    rows = pa.chunked_array(
        [[np.flatnonzero(row).astype(np.uint64).tobytes() for row in matrix]]
    )
    np.testing.assert_array_equal(
        overlap_counts(rows[:100], rows[100:]), matrix[:100] * 1.0 @ matrix[100:].T
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    path = rng.sample(range(200), 200)
    edges = [*zip(path, path[1:]), *((399, n) for n in range(200, 399))]
    edges += [tuple(rng.sample(range(400, 700), 2)) for _ in range(170)]
    roots = find_component_roots(700, edges)
    assert component_roots(700, *np.array(edges).T).tolist() == roots
    actual = connected_components(make_df(spark, edges, "a bigint, b bigint"))
    assert collect_sorted_rows(actual) == [
        (node, roots[node]) for node in np.unique(edges)
    ]
