"""Document quality classifier: a factorisation machine over hashed word features, text statistics and metadata."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregauge.llm import arrays, text
from faregauge.llm.arrays import lengths_to_offsets, row_indices, row_sums, find_runs
from faregauge.llm.factorisation import (
    FactorisationMachine,
    SparseRows,
    fit_factorisation_machine,
)
from faregauge.llm.labelled import training_sample

WORD_BITS = 14
# ASCII character classes. The fraction of a text's bytes in each class is a feature.
CHARACTER_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:",
    b"!?",
    b"#$%&*+/<=>@[\\]^_{|}~",
    b"\n",
)
N_STATISTICS = len(CHARACTER_CLASSES) + 7
# Clip z-scores so that a single outlier cannot dominate the prediction through its interaction terms.
MAX_Z_SCORE = 4


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier. `means` and `scales` standardise the dense features: text statistics, then `metadata`."""

    machine: FactorisationMachine
    metadata: tuple[str, ...]
    means: np.ndarray
    scales: np.ndarray

    def score(self, column: Column | str = "text") -> Column:
        """Return the probability that a text is high quality, without truncation or a shuffle.

        Null text is treated as empty, and null or non-finite metadata is imputed with the training mean. Scoring is
        deterministic.
        """

        def score_batch(texts: pa.Array, metadata: pa.Array) -> pa.Array:
            sparse, dense = extract_features(
                texts, arrays.lists_to_matrix(metadata, len(self.metadata))
            )
            features = sparse.after_dense(_standardise(dense, self.means, self.scales))
            return pa.array(arrays.sigmoid(self.machine.log_odds(features)))

        return text.map_texts(
            score_batch, "double", column, _metadata_features(self.metadata)
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    metadata: Sequence[str] = (),
    rank: int = 8,
    max_rows: int = 10_000,
) -> QualityModel:
    """Fit a classifier on the `docs` (`doc_id`, `text`, numeric `metadata` columns) labelled 0 or 1 in `labels`.

    Features for at most `max_rows` documents are collected to the driver, with at most `2 ** WORD_BITS` word features
    each. See `training_sample` for null and duplicate handling; other columns are ignored. With no labelled documents,
    the model always scores 0.5.
    """
    n_dense = N_STATISTICS + len(metadata)

    def featurise_batch(texts: pa.Array, metadata_values: pa.Array) -> pa.Array:
        sparse, dense = extract_features(
            texts, arrays.lists_to_matrix(metadata_values, len(metadata))
        )
        fields = [
            arrays.to_lists(part, sparse.offsets)
            for part in (sparse.columns, sparse.values)
        ]
        return pa.StructArray.from_arrays(
            [*fields, arrays.matrix_to_lists(dense)], ["columns", "values", "dense"]
        )

    feature_schema = (
        "struct<columns: array<int>, values: array<float>, dense: array<double>>"
    )
    inputs = docs.select(
        "doc_id", "text", _metadata_features(metadata).alias("numbers")
    )
    sample = training_sample(inputs, labels, label, max_rows)
    featurised = sample.withColumn(
        "features",
        text.map_texts(featurise_batch, feature_schema, "text", F.col("numbers")),
    )
    table = (
        featurised.select("doc_id", "label", "features.*").toArrow().sort_by("doc_id")
    )

    (columns, offsets), (values, _) = arrays.from_lists(
        table["columns"]
    ), arrays.from_lists(table["values"])
    dense = arrays.lists_to_matrix(table["dense"], n_dense)
    n_finite = np.maximum(np.isfinite(dense).sum(axis=0), 1)
    means = np.nansum(dense, axis=0) / n_finite
    stddevs = np.sqrt(np.nansum((dense - means) ** 2, axis=0) / n_finite)
    scales = np.where(stddevs > 1e-9, stddevs, np.inf)
    features = SparseRows(offsets, columns, values).after_dense(
        _standardise(dense, means, scales)
    )
    machine = fit_factorisation_machine(
        features, table["label"].to_numpy(), n_dense + 2**WORD_BITS, rank
    )
    return QualityModel(machine, tuple(metadata), means, scales)


def extract_features(
    texts: pa.Array, metadata: np.ndarray
) -> tuple[SparseRows, np.ndarray]:
    """Return L2-normalised hashed word vectors and dense features (`N_STATISTICS` text statistics, then metadata)."""
    data, byte_offsets = arrays.from_binary(texts, np.uint8)
    words = text.find_words(~text.is_space(data), byte_offsets)
    hashes = text.hash_spans(text.ascii_lower(data), words.starts, words.lengths)
    doc_idx = row_indices(words.counts)
    n_words = np.maximum(words.counts, 1)
    n_bytes = np.maximum(np.diff(byte_offsets), 1)

    bucket_doc_idx, buckets, counts = _count_hash_buckets(doc_idx, hashes, WORD_BITS)
    offsets = lengths_to_offsets(np.bincount(bucket_doc_idx, minlength=len(texts)))
    term_freqs = counts / n_words[bucket_doc_idx]
    trigrams, trigram_offsets = text.hash_ngrams(hashes, words.counts, 3)
    trigram_doc_idx, _, trigram_counts = _count_hash_buckets(
        row_indices(np.diff(trigram_offsets)), trigrams, 40
    )
    run_starts, run_lengths = find_runs(hashes, doc_idx)

    class_lookup = np.zeros(256, np.uint8)
    for class_id, chars in enumerate(CHARACTER_CLASSES, 1):
        class_lookup[list(chars)] = class_id
    byte_classes = class_lookup[data]
    statistics = [
        np.log1p(words.counts),
        np.log1p(row_sums(words.lengths, words.offsets) / n_words),
        row_sums(words.lengths <= 3, words.offsets) / n_words,
        row_sums(counts - 1, offsets) / n_words,
        row_sums(term_freqs * (counts - 1), offsets) / n_words,
        np.bincount(trigram_doc_idx, trigram_counts - 1, len(texts)) / n_words,
        np.bincount(doc_idx[run_starts], run_lengths - 1, len(texts)) / n_words,
        *(
            row_sums(byte_classes == i + 1, byte_offsets) / n_bytes
            for i in range(len(CHARACTER_CLASSES))
        ),
    ]
    vectors = SparseRows(
        offsets, buckets.astype(np.int32), np.sqrt(term_freqs).astype(np.float32)
    )
    return vectors, np.column_stack([*statistics, metadata])


def _count_hash_buckets(
    doc_idx: np.ndarray, hashes: np.ndarray, bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket hashes by their top `bits` and return the sorted distinct (document, bucket) pairs with their counts."""
    keys = np.sort(doc_idx << bits | (hashes >> (64 - bits)).view(np.int64))
    starts, counts = find_runs(keys)
    return keys[starts] >> bits, keys[starts] & (2**bits - 1), counts


def _metadata_features(columns: Sequence[str]) -> Column:
    """Apply a signed log1p transform to numeric columns and return them as one array column."""
    values = [F.col(name).try_cast("double") for name in columns]
    signed_logs = (
        F.when(F.abs(x) < math.inf, F.signum(x) * F.log1p(F.abs(x))).otherwise(math.nan)
        for x in values
    )
    return F.array(*signed_logs).cast("array<double>")


def _standardise(
    dense: np.ndarray, means: np.ndarray, scales: np.ndarray
) -> np.ndarray:
    return np.clip(np.nan_to_num((dense - means) / scales), -MAX_Z_SCORE, MAX_Z_SCORE)
