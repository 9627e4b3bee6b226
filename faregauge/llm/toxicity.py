"""A toxicity classifier: gradient-boosted trees over dense features, with isotonic calibration.

A fixed list of insults covers few languages, so additional lexicons are learned from the labelled documents. The
documents are split into folds, and each is featurized with out-of-fold lexicons. This prevents label leakage, so the
trees rely on a lexicon only as far as it generalizes. The calibration is likewise fitted to out-of-fold predictions.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faregauge.llm import arrays, text
from faregauge.llm.boosting import (
    BoostedTrees,
    Calibration,
    fit_boosted_trees,
    fit_calibration,
)
from faregauge.llm.labelled import training_sample
from faregauge.llm.toxicity_features import (
    INSULTS,
    find_terms,
    hash_words,
    extract_features,
)
from faregauge.operators.frames import checkpoint_eagerly, get_shuffle_partitions

N_FOLDS = 5
N_MINHASHES = 4
MAX_TERMS = 20_000
# (minimum log-likelihood ratio, minimum lift) of a term, for a strict and a loose lexicon. Lift is the toxic rate of
# the documents containing the term, rescaled so that the overall toxic rate is 0 and always toxic is 1.
TIERS = ((10.0, 0.8), (5.0, 0.55))


class Lexicons(NamedTuple):
    """Lexicons of toxic words and of toxic stems, each a sorted array of hashes."""

    words: list[np.ndarray]
    stems: list[np.ndarray]


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier: a calibrated ensemble that averages one model per fold."""

    lexicons: Lexicons
    forests: tuple[BoostedTrees, ...]
    calibration: Calibration

    def score(self, column: Column | str = "text") -> Column:
        """Return the probability that a whole text of any length is toxic. Requires no shuffle.

        A null text is scored as an empty string, and identical texts get identical scores.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            features = extract_features(texts, *self.lexicons)
            return pa.array(
                self.calibration(
                    np.mean(
                        [forest.log_odds(features) for forest in self.forests], axis=0
                    )
                )
            )

        return text.map_texts(score_batch, "double", column)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Keep the rows of `docs` whose `text` scores below `threshold`, with all columns. Rows are scored independently."""
    return docs.filter(model.score() < threshold)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    insults: Sequence[str] = INSULTS,
    max_rows: int = 15_000,
) -> ToxicityModel:
    """Fit the classifier to at most `max_rows` of the `docs` (`doc_id`, `text`) labelled 0 or 1 in `labels`.

    Only their dense features and lexicons of at most `MAX_TERMS` are collected. See `training_sample` for null and
    duplicate handling; other columns are ignored. If no document is labelled, every score is 0.5.
    """
    labelled_docs = training_sample(
        docs.select("doc_id", "text"), labels, label, max_rows
    )
    labelled_docs = labelled_docs.repartition(
        get_shuffle_partitions(docs.sparkSession), "doc_id"
    )
    with_signatures = checkpoint_eagerly(
        labelled_docs.withColumn(
            "sketches", text.map_texts(_minhash_signatures, "array<bigint>", "text")
        )
    )
    sample = _deduplicate_sample(with_signatures).withColumn(
        "fold", F.pmod(F.hash("doc_id"), F.lit(N_FOLDS))
    )
    *out_of_fold_lexicons, full_lexicons = _learn_lexicons(sample, hash_words(insults))

    def featurize_batch(texts: pa.Array, folds: pa.Array) -> pa.Array:
        fold_indices = [
            np.flatnonzero(folds.to_numpy() == fold) for fold in range(N_FOLDS)
        ]
        features = np.concatenate(
            [
                extract_features(texts.take(indices), *lexicons)
                for indices, lexicons in zip(fold_indices, out_of_fold_lexicons)
            ]
        )
        return arrays.matrix_to_lists(
            features[np.argsort(np.concatenate(fold_indices))]
        )

    with_features = sample.withColumn(
        "features",
        text.map_texts(featurize_batch, "array<double>", "text", F.col("fold")),
    )
    table = (
        with_features.select("doc_id", "label", "fold", "features")
        .toArrow()
        .sort_by("doc_id")
    )
    matrix = arrays.lists_to_matrix(
        table["features"], extract_features(pa.array([""]), *full_lexicons).shape[1]
    )
    is_toxic = table["label"].to_numpy()
    folds = table["fold"].to_numpy()

    forests = tuple(
        fit_boosted_trees(matrix[folds != fold], is_toxic[folds != fold], fold)
        for fold in range(N_FOLDS)
    )
    out_of_fold_log_odds = np.choose(
        folds, [forest.log_odds(matrix) for forest in forests]
    )
    return ToxicityModel(
        full_lexicons, forests, fit_calibration(out_of_fold_log_odds, is_toxic)
    )


def _minhash_signatures(texts: pa.Array) -> pa.Array:
    """Compute `N_MINHASHES` MinHash values over each text's word 8-grams. Near-duplicates very likely share one."""
    terms = find_terms(texts)
    hashes, offsets = text.hash_ngrams(terms.wholes, terms.words.counts, 8)
    signatures = np.zeros((len(texts), N_MINHASHES), np.uint64)
    non_empty = np.flatnonzero(terms.words.counts)
    for i in range(N_MINHASHES):
        hashes = arrays.mix64(hashes)
        signatures[non_empty, i] = np.minimum.reduceat(hashes, offsets[non_empty])
    return arrays.matrix_to_lists(signatures.view(np.int64))


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Drop near-duplicates, which would make every word of a heavily duplicated toxic text look toxic."""
    minhashes = sample.select(
        "doc_id", "label", F.posexplode("sketches").alias("number", "value")
    )
    first_per_bucket = minhashes.groupBy("label", "number", "value").agg(
        F.min("doc_id").alias("doc_id")
    )
    retained_ids = checkpoint_eagerly(
        first_per_bucket.groupBy("doc_id")
        .count()
        .filter(F.col("count") == N_MINHASHES)
        .select("doc_id")
    )
    return sample.join(F.broadcast(retained_ids), "doc_id").drop("sketches")


def _distinct_terms(texts: pa.Array) -> pa.Array:
    """Return each text's distinct words and stems as an array of (`is_stem`, `term`)."""
    terms = find_terms(texts)
    hashes = np.concatenate([terms.wholes, terms.stems])
    text_indices = np.tile(arrays.row_indices(terms.words.counts), 2)
    is_stem = np.arange(len(hashes)) >= len(terms.wholes)
    order = np.lexsort((hashes, 2 * text_indices + is_stem))
    distinct = order[
        arrays.find_runs(hashes[order], text_indices[order], is_stem[order])[0]
    ]
    term_structs = pa.StructArray.from_arrays(
        [is_stem[distinct], hashes[distinct].view(np.int64)], ["is_stem", "term"]
    )
    return arrays.to_lists(
        term_structs,
        arrays.lengths_to_offsets(
            np.bincount(text_indices[distinct], minlength=len(texts))
        ),
    )


def _learn_lexicons(sample: DataFrame, insults: np.ndarray) -> list[Lexicons]:
    """Learn the out-of-fold lexicons for each fold, followed by the lexicons for the full sample."""
    n_docs, n_toxic = sample.agg(F.count("*"), F.count_if(F.col("label") == 1)).first()
    prior = (n_toxic + 1) / (n_docs + 2)
    terms = text.map_texts(
        _distinct_terms, "array<struct<is_stem: boolean, term: bigint>>", "text"
    )
    out_of_fold_counts = [
        F.struct(
            F.lit(fold).alias("left_out"),
            F.count_if((F.col("fold") != fold) & (F.col("label") == 1)).alias("toxic"),
            F.count_if(F.col("fold") != fold).alias("n"),
        )
        for fold in range(N_FOLDS + 1)
    ]
    toxic_count = F.col("toxic")
    clean_count = F.col("n") - F.col("toxic")
    toxic_rate = F.try_divide("toxic", "n")
    llr = toxic_count * F.log(toxic_rate / prior) + F.coalesce(
        clean_count * F.log((1 - toxic_rate) / (1 - prior)), F.lit(0.0)
    )
    min_llr, min_lift = map(min, zip(*TIERS))
    rank = F.row_number().over(
        Window.partitionBy("left_out", "is_stem").orderBy(F.desc("evidence"), "term")
    )
    table = (
        sample.select("label", "fold", F.inline(terms))
        .groupBy("is_stem", "term")
        .agg(F.array(*out_of_fold_counts).alias("tallies"))
        .select("is_stem", "term", F.inline("tallies"))
        .withColumns({"evidence": llr, "lift": (toxic_rate - prior) / (1 - prior)})
        .filter((F.col("evidence") >= min_llr) & (F.col("lift") >= min_lift))
        .withColumn("place", rank)
        .filter(F.col("place") <= MAX_TERMS)
        .toArrow()
    )
    term_stats = {name: table[name].to_numpy() for name in table.column_names}

    def build_tiers(fold: int, is_stem: bool) -> list[np.ndarray]:
        is_candidate = (term_stats["left_out"] == fold) & (
            term_stats["is_stem"] == is_stem
        )
        tier_masks = (
            is_candidate
            & (term_stats["evidence"] >= tier_llr)
            & (term_stats["lift"] >= tier_lift)
            for tier_llr, tier_lift in TIERS
        )
        return [
            np.sort(term_stats["term"][mask].view(np.uint64)) for mask in tier_masks
        ]

    return [
        Lexicons([insults, *build_tiers(fold, False)], build_tiers(fold, True))
        for fold in range(N_FOLDS + 1)
    ]
