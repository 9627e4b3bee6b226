"""Lempel-Ziv phrase fingerprints, based on Raff and Nicholas (2017).

Texts that compress well together share many dictionary phrases. A fingerprint is a one-permutation MinHash signature
of a text's phrases, so it has a fixed size, needs no tokenisation and is language-agnostic.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from faregauge.llm import arrays, text

BIN_BITS = 7
N_BINS = 2**BIN_BITS
EMPTY_BIN = b"\0\0"


def lz78_phrases(content: str) -> set[str]:
    """Build the LZ78 dictionary of a text by repeatedly adding the shortest unseen prefix of the remaining input."""
    phrases, phrase = set(), ""
    for char in content:
        phrase += char
        if phrase not in phrases:
            phrases.add(phrase)
            phrase = ""
    return phrases


def fingerprint(column: Column | str = "text") -> Column:
    """Compute a fingerprint of `N_BINS` two-byte bins for each text, without truncating the text or shuffling.

    Identical texts have identical fingerprints. Null and empty texts have an all-zero fingerprint.
    """
    return text.map_texts(_fingerprints, "binary", column)


def estimate_jaccard(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two phrase sets from their fingerprint columns.

    The standard error is at most 0.045. Returns 1 for identical fingerprints, including those of empty texts, and
    null if either input is null.
    """

    def compare_bin(start: Column) -> Column:
        left_bin, right_bin = (
            F.substring(column, start, F.lit(2)) for column in (left, right)
        )
        return F.when(left_bin != right_bin, False).when(
            left_bin != F.lit(EMPTY_BIN), True
        )

    def update_counts(acc: Column, is_match: Column) -> Column:
        return F.array(
            acc[0] + is_match.eqNullSafe(True).cast("int"),
            acc[1] + is_match.isNotNull().cast("int"),
        )

    bin_matches = F.transform(
        F.sequence(F.lit(1), F.lit(2 * N_BINS), F.lit(2)), compare_bin
    )
    similarity = F.aggregate(
        bin_matches,
        F.lit([0, 0]),
        update_counts,
        lambda acc: F.try_divide(acc[0], acc[1]),
    )
    return F.when(
        F.isnotnull(left) & F.isnotnull(right), F.coalesce(similarity, F.lit(1.0))
    )


def _fingerprints(texts: pa.Array) -> pa.Array:
    phrases = pa.array(
        [list(lz78_phrases(content)) for content in texts.to_pylist()],
        pa.list_(pa.string()),
    )
    data, offsets = arrays.from_binary(phrases.flatten(), np.uint8)
    hashes = text.hash_spans(data, offsets[:-1], np.diff(offsets))
    bins = arrays.row_indices(phrases.value_lengths().to_numpy()) * N_BINS + (
        hashes >> (64 - BIN_BITS)
    ).view(np.int64)
    min_hashes = np.full(len(texts) * N_BINS, ~np.uint64(0))
    np.minimum.at(min_hashes, bins, hashes)
    signatures = np.zeros(len(min_hashes), "<u2")
    signatures[bins] = (min_hashes % 0xFFFF + 1)[bins]
    return arrays.to_binary(signatures, np.arange(len(texts) + 1) * N_BINS)
