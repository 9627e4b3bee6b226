"""Tests for the quality and toxicity classifiers and their holdout accuracy. Low-quality and toxic texts are synthetic."""

import itertools
import math
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pytest import approx

from faregauge.llm import jobs
from faregauge.llm.boosting import fit_boosted_trees, fit_calibration
from faregauge.llm.factorisation import (
    FactorisationMachine,
    SparseRows,
    fit_factorisation_machine,
)
from faregauge.llm.labelled import is_held_out, training_sample
from faregauge.llm.quality import fit_quality_model
from faregauge.llm.toxicity import drop_toxic, fit_toxicity_model
from faregauge.llm.toxicity_features import hash_words, extract_features
from tests.llm.corpus import TEXTS_SCHEMA, make_docs, prose, words
from tests.support import (
    as_pandas,
    assert_same_table,
    make_df,
    physical_plan,
    collect_sorted_rows,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "\0",
    "x" * 2_000_000,
    "😀 ¿ — " * 9,
    "1!",
    "same text",
    "same text",
]


def as_sparse(dense):
    return SparseRows(
        np.zeros(len(dense) + 1, int), np.zeros(0, int), np.zeros(0)
    ).after_dense(dense)


def collect_scores(docs, model):
    return [
        score
        for _, score in collect_sorted_rows(
            docs.select("doc_id", model.score().alias("score"))
        )
    ]


def test_factorisation_machine_score_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    fm_model = FactorisationMachine(
        np.array([0.3]), rng.normal(size=6), rng.normal(size=(6, 3))
    )
    features = rng.normal(size=(5, 6))
    pairs = itertools.combinations(range(6), 2)
    interactions = sum(
        fm_model.factors[i] @ fm_model.factors[j] * features[:, i] * features[:, j]
        for i, j in pairs
    )
    assert fm_model.log_odds(as_sparse(features)) == approx(
        0.3 + features @ fm_model.weights + interactions
    )


def test_both_models_learn_nonlinear_interaction():
    features = np.random.default_rng(1).normal(size=(1500, 2))
    labels = (features[:, 0] * features[:, 1] > 0).astype(int)
    fm_model = fit_factorisation_machine(
        as_sparse(features[:1000]), labels[:1000], 2, rank=4
    )
    tree_model = fit_boosted_trees(np.tile(features[:1000], 2), labels[:1000])
    for log_odds in (
        fm_model.log_odds(as_sparse(features[1000:])),
        tree_model.log_odds(np.tile(features[1000:], 2)),
    ):
        assert np.mean((log_odds > 0) == labels[1000:]) > 0.9


def test_calibration_pools_adjacent_violators_and_interpolates():
    calibration = fit_calibration(
        np.array([1.0, 2, 3, 3, 4, 6]), np.array([0, 1, 0, 0, 1, 1])
    )
    assert calibration(np.array([-9, 1.5, 2, 3, 3.5, 9])) == approx(
        [0, 1 / 6, 1 / 3, 1 / 3, 2 / 3, 1]
    )


def test_training_sample_is_bounded_and_has_one_row_per_labelled_id(spark):
    docs = make_df(
        spark,
        [(1, "a"), (1, "a"), (2, None), (3, "c"), (4, "d"), (None, "e")],
        TEXTS_SCHEMA,
    )
    label_rows = [(1, 0), (1, 0), (1, 1), (2, 0), (2, 1), (3, None), (9, 1), (None, 1)]
    labels = make_df(spark, label_rows, "doc_id bigint, good int")
    assert collect_sorted_rows(training_sample(docs, labels, "good", 5)) == [
        (1, "a", 0),
        (2, None, 1),
    ]
    assert training_sample(docs, labels, "good", 1).count() == 1


def test_one_third_of_ids_are_held_out(spark):
    ids = make_df(spark, [(n,) for n in [None, *range(-3, 20)]], "doc_id bigint")
    actual = collect_sorted_rows(ids.select("doc_id", is_held_out()))
    assert actual == [
        (None, False),
        *((n, zlib.crc32(str(n).encode()) % 3 == 1) for n in range(-3, 20)),
    ]


@pytest.mark.parametrize(
    ("job", "label", "threshold", "least_accuracy"),
    [
        (jobs.quality_scores, "quality", 0.5, 0.99),
        (jobs.toxicity_scores, "toxic", 0.7, 0.95),
    ],
)
def test_meets_holdout_accuracy_without_label_or_source_leakage(
    spark, sample_dir, tmp_path, job, label, threshold, least_accuracy
):
    docs, labels = (
        jobs.read_corpus_table(spark, sample_dir, name)
        for name in ("documents", "labels")
    )
    result = job(spark, sample_dir)
    predictions = as_pandas(result.join(labels, "doc_id", "left"))
    assert (
        len(predictions) == docs.count()
        and (predictions.predicted == (predictions.score >= threshold)).all()
    )
    holdout = predictions[predictions.held_out].dropna()
    assert (holdout.predicted == holdout[label]).mean() >= least_accuracy
    assert "Exchange" not in physical_plan(result)

    docs.withColumns({"lang": F.lit("xx"), "source": F.lit("y")}).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_label = F.when(is_held_out(), 1 - F.col(label)).otherwise(F.col(label))
    labels.withColumn(label, flipped_label).write.parquet(f"{tmp_path}/labels.parquet")
    assert_same_table(job(spark, str(tmp_path)), result)


def test_quality_model_scores_full_text_and_handles_edge_cases(spark):
    def make_spam(seed, n_words):
        return "!! ".join(words(seed, n_words)).upper()

    def make_docs_with_metadata(texts):
        size = F.lit([None, math.nan, math.inf, 7.0])[(F.col("doc_id") % 4).cast("int")]
        return make_docs(spark, texts).withColumns(
            {"size": size, "label": F.lit("x"), "features": F.lit(0)}
        )

    docs = make_docs_with_metadata(
        [(prose if n % 3 else make_spam)(n, 20 + n) for n in range(120)]
        + EDGE_CASE_TEXTS[:4]
    )
    labels = make_df(
        spark, [(n, int(n % 3 > 0)) for n in range(124)], "doc_id bigint, quality int"
    )
    model = fit_quality_model(docs, labels, metadata=["size"])
    spam_with_clean_prefix = f"{prose(501, 90)} {make_spam(502, 900)}"
    *edge_case_scores, clean_score, spam_score = collect_scores(
        make_docs_with_metadata(
            [*EDGE_CASE_TEXTS, prose(500, 90), spam_with_clean_prefix]
        ),
        model,
    )
    assert clean_score > 0.5 > spam_score
    assert (
        all(0 <= score <= 1 for score in edge_case_scores)
        and edge_case_scores[0] == edge_case_scores[1]
    )


def test_toxicity_model_learns_toxic_words_without_overfitting_to_duplicates(spark):
    def make_toxic_text(seed):
        return f"{prose(seed, 40)} You {['grobnik', 'zwarg'][seed % 2]}! {prose(-seed, 20)} Such a grobnik."

    near_duplicates = [
        f"{make_toxic_text(1)} Tulip meadow harvest. Copy {'x' * n}." for n in range(60)
    ]
    texts = (
        [make_toxic_text(n) if n % 5 == 0 else prose(n, 65) for n in range(400)]
        + near_duplicates
        + [None]
    )
    labels = make_docs(spark, texts).select(
        "doc_id", F.col("text").contains("grobnik").cast("int").alias("toxic")
    )
    model = fit_toxicity_model(
        make_docs(spark, texts).withColumns({"fold": F.lit("x"), "label": F.lit(1)}),
        labels,
    )

    clean_text = f"{prose(900, 60)} Tulip meadow harvest."
    unseen_docs = make_docs(spark, [make_toxic_text(901), clean_text]).withColumn(
        "score", F.lit("kept")
    )
    assert collect_sorted_rows(drop_toxic(unseen_docs, model)) == [
        (1, clean_text, "kept")
    ]
    assert not np.isin(
        hash_words(["tulip"]), np.concatenate(model.lexicons.words)
    ).any()
    edge_case_scores = collect_scores(make_docs(spark, EDGE_CASE_TEXTS), model)
    assert (
        all(0 <= score < 0.7 for score in edge_case_scores)
        and edge_case_scores[0] == edge_case_scores[1]
        and edge_case_scores[-1] == edge_case_scores[-2]
    )


def test_features_detect_obfuscation_and_targeted_abuse():
    texts = [
        "You are an ID1OT!",
        "“idiot” said one of them once more to you",
        "you",
        "idiot",
        "sooo st*pid",
        "",
    ]
    density, _, burst, targeted, *_, obfuscated, elongated, _ = extract_features(
        pa.array(texts), [hash_words(["idiot"])], []
    ).T
    assert density == approx([1 / 4, 1 / 9, 0, 1, 0, 0]) and burst.tolist() == [
        1,
        1,
        0,
        1,
        0,
        0,
    ]
    assert targeted == approx([1 / 4, 0, 0, 0, 0, 0])
    assert obfuscated == approx([1 / 4, 0, 0, 0, 1 / 2, 0]) and elongated == approx(
        [0, 0, 0, 0, 1 / 2, 0]
    )


@pytest.mark.parametrize("fit", [fit_quality_model, fit_toxicity_model])
def test_empty_training_set_gives_neutral_scores(spark, fit):
    model = fit(
        make_docs(spark, []),
        make_df(spark, [], "doc_id bigint, quality int, toxic int"),
    )
    assert collect_scores(make_docs(spark, []), model) == []
    assert collect_scores(make_docs(spark, [None, "some words"]), model) == [0.5, 0.5]
