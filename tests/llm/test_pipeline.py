"""Test that each stage's output propagates to the next stage. The toxic text and email address are synthetic."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from faregauge.llm import jobs, pii
from faregauge.sources.tables import replace_table
from tests.llm.corpus import prose
from tests.support import make_df, collect_sorted_rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def run_stages_separately(spark, docs, data_dir, output_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = results[name] = replace_table(
            stage(spark, docs, data_dir), str(output_dir), name
        )
    return results


def count_doc_ids(docs):
    return Counter(doc_id for (doc_id,) in collect_sorted_rows(docs.select("doc_id")))


def test_stages_handle_edge_case_rows_and_preserve_schema(spark, sample_dir, tmp_path):
    texts = [
        (1, prose(1, 200)),
        (1, prose(1, 200)),
        (2, f"{prose(1, 200)} An ending."),
        (3, f"{prose(3, 60)} You stupid worthless idiot, pathetic loser."),
        (4, "Write to kim@example.org today."),
        (5, None),
        (6, ""),
        (7, prose(7, 30_000)),
        (None, prose(8, 50)),
    ]
    rows = [
        (doc_id, text, "en" if doc_id == 7 else None, None, None)
        for doc_id, text in texts
    ]
    conflicting_columns = dict.fromkeys(
        ["score", "component_id", "spans", "epoch", "length", "row"], F.lit("x")
    )
    docs = make_df(spark, rows, DOCUMENTS_SCHEMA).withColumns(conflicting_columns)
    *intermediate_dfs, packed = run_stages_separately(
        spark, docs, sample_dir, tmp_path
    ).values()
    non_toxic, deduplicated, redacted, mixed = intermediate_dfs

    assert all(df.dtypes == docs.dtypes for df in intermediate_dfs)
    assert count_doc_ids(non_toxic) == Counter([1, 1, 2, 4, 5, 6, 7, None])
    assert (
        count_doc_ids(deduplicated)
        == count_doc_ids(redacted)
        == Counter([1, 4, 5, 6, 7, None])
    )
    redacted_subset = redacted.filter("doc_id IN (4, 5)").select("text", "n_chars")
    assert collect_sorted_rows(redacted_subset) == [
        (None, None),
        ("Write to [EMAIL] today.", 23),
    ]
    assert (
        count_doc_ids(mixed)
        == count_doc_ids(packed.filter("piece = 0"))
        == Counter([1, 4, 5, 6, None] * 2 + [7])
    )


def test_empty_tables_pass_through_every_stage(spark, tmp_path):
    replace_table(make_df(spark, [], DOCUMENTS_SCHEMA), str(tmp_path), "documents")
    replace_table(
        make_df(spark, [], "doc_id bigint, quality int, toxic int"),
        str(tmp_path),
        "labels",
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_pipeline_cleans_and_densely_packs_sample_corpus(spark, sample_dir, tmp_path):
    packed = corpus_pipeline.run(spark, sample_dir, str(tmp_path))
    n_tokens, n_sequences = packed.agg(
        F.sum("length"), F.count_distinct("sequence_id")
    ).first()
    assert n_tokens / n_sequences == pytest.approx(2048, rel=0.01)

    non_toxic, mixed = (
        jobs.read_corpus_table(spark, str(tmp_path), name)
        for name in ("toxicity", "mixing")
    )
    labels = jobs.read_corpus_table(spark, sample_dir, "labels")
    retention_rates = dict(
        collect_sorted_rows(
            labels.join(non_toxic, "doc_id", "left")
            .groupBy("toxic")
            .agg(F.count("text") / F.count("*"))
        )
    )
    assert retention_rates[0] > 0.99 and retention_rates[1] < 0.3
    assert (
        mixed.select("doc_id").distinct().count()
        == mixed.select("text").distinct().count()
    )
    assert mixed.filter(F.size(pii.find_spans()) > 0).isEmpty()
