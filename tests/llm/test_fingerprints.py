"""Tests that fingerprints approximate the exact Jaccard similarity of LZ78 phrase sets."""

import numpy as np
from pyspark.sql import functions as F

from faregauge.llm.fingerprints import (
    N_BINS,
    fingerprint,
    estimate_jaccard,
    lz78_phrases,
)
from tests.llm.corpus import make_docs, prose
from tests.support import make_df, collect_sorted_rows


def estimate_similarities(spark, pairs):
    texts = make_df(
        spark,
        [(n, *pair) for n, pair in enumerate(pairs)],
        "n int, text string, other string",
    )
    fingerprints = texts.withColumns(
        {"text": fingerprint(), "other": fingerprint("other")}
    )
    return [
        similarity
        for _, similarity in collect_sorted_rows(
            fingerprints.select(
                "n", estimate_jaccard("text", "other").alias("likeness")
            )
        )
    ]


def test_lz78_phrases_extend_earlier_phrases_by_one_character():
    assert lz78_phrases("aababcé😀éa" + "ab") == {"a", "ab", "abc", "é", "😀", "éa"}


def test_estimate_approximates_exact_jaccard_similarity(spark):
    texts = [
        prose(seed, n_words) for seed, n_words in enumerate([5, 40, 300, 3000] * 5)
    ]
    unrelated_text = prose(99, 3000).upper()
    pairs = [
        (text, text[: len(text) * n // 20] + unrelated_text[: len(text) // 4])
        for n, text in enumerate(texts)
    ]
    exact = [
        len(lz78_phrases(left) & lz78_phrases(right))
        / len(lz78_phrases(left) | lz78_phrases(right))
        for left, right in pairs
    ]
    errors = np.subtract(estimate_similarities(spark, pairs), exact)
    assert (
        np.ptp(exact) > 0.6
        and np.abs(errors).max() < 0.15
        and abs(errors.mean()) < 0.04
    )


def test_similarity_handles_edge_cases_and_does_not_truncate_long_texts(spark):
    long_text = prose(1, 100_000)
    pairs = [
        (None, ""),
        (None, "a"),
        ("a", "b"),
        ("\0", "\0"),
        (long_text, long_text),
        (long_text, long_text + prose(2, 100_000).upper()),
    ]
    *exact_similarities, extended_similarity = estimate_similarities(spark, pairs)
    assert exact_similarities == [1, 0, 0, 1, 1] and 0.3 < extended_similarity < 0.7
    assert estimate_similarities(spark, []) == []


def test_fingerprint_has_fixed_size_and_is_independent_of_other_rows(spark):
    docs = make_docs(spark, ["some text", None, prose(3, 50), "some text"])
    fingerprints = docs.select("doc_id", fingerprint().alias("own"))
    first, empty, _, last = (value for _, value in collect_sorted_rows(fingerprints))
    assert first == last and len(first) == 2 * N_BINS and empty == bytes(2 * N_BINS)
    assert (
        fingerprints.select(
            estimate_jaccard("own", F.lit(None).cast("binary"))
        ).first()[0]
        is None
    )


def test_invalid_utf8_is_treated_as_replacement_character(spark):
    invalid_text = F.lit(b"a\xff").cast("string")
    replaced_text = F.lit("a\ufffd")
    assert (
        spark.range(1)
        .select(fingerprint(invalid_text) == fingerprint(replaced_text))
        .first()[0]
    )
