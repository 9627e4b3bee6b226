"""Test that token IDs match the reference tokenizer and are packed exactly once into a near-minimal sequence count."""

import itertools
import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers

from faregauge.llm import jobs, packing_plan, tokens
from faregauge.llm.packing import assemble_sequences, tokenise_into_pieces, pack_pieces
from tests.llm.corpus import TEXTS_SCHEMA, make_docs, prose
from tests.support import as_pandas, make_df, collect_sorted_rows

FRAGMENTS = [
    *" \n\t\r.,'!7aZéß日😀\x1c\x85   　᠎",
    "'s",
    "'ll",
    "word",
    "  ",
    "<|endoftext|>",
]
LENGTHS_SCHEMA = "doc_id bigint, piece int, length bigint"


@pytest.fixture(scope="module")
def vocabulary():
    return tokens.read_vocabulary()


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return tokens.Encoder(vocabulary)


def reference_token_ids(encoder, text):
    return encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_matches_reference_tokenizer(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        reference_token_ids(encoder, text) for text in texts
    ]


def make_histogram(counts, capacity):
    return np.bincount(list(counts), list(counts.values()), capacity + 1).astype(
        np.int64
    )


def assert_contiguous(packed, capacity):
    ordered = packed.sort_values(["sequence_id", "offset"])
    end_offsets = ordered.groupby("sequence_id").length.cumsum()
    assert (
        end_offsets - ordered.length == ordered.offset
    ).all() and end_offsets.max() <= capacity


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_cached_word_encoding_matches_full_text_encoding(encoder, texts):
    assert_matches_reference_tokenizer(encoder, texts)


def test_cache_eviction_preserves_token_ids(encoder, monkeypatch):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_IDS", 10)
    for seed in range(3):
        assert_matches_reference_tokenizer(encoder, [prose(seed, 50)])


def test_context_sensitive_tokenizer_falls_back_to_full_text_encoding(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.normalizer = normalizers.Strip()
    assert_matches_reference_tokenizer(
        tokens.Encoder(tokenizer.to_str()), [" two words ", ""]
    )


@settings(max_examples=25, deadline=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 5) | st.integers(1, 10**10)))
def test_plan_has_exactly_one_slot_per_piece(counts):
    slots = Counter()
    for configuration, n_sequences in packing_plan.plan_sequences(
        make_histogram(counts, 24)
    ).items():
        assert 0 < packing_plan.n_tokens(configuration) <= 24
        for length, n_pieces in configuration:
            slots[length] += n_pieces * n_sequences
    assert slots == counts


def test_pricing_finds_highest_priced_configuration_per_max_length():
    demand = make_histogram({2: 3, 3: 1, 5: 4, 7: 2, 16: 1}, 16)
    prices = np.random.default_rng(0).random(17)
    pieces = np.repeat(np.arange(17), demand)
    feasible = [
        list(lengths)
        for n in range(1, 7)
        for lengths in itertools.combinations(pieces, n)
        if sum(lengths) <= 16
    ]
    for configuration in packing_plan.price_configurations(prices, demand):
        max_price = max(
            prices[lengths].sum()
            for lengths in feasible
            if max(lengths) == configuration[0][0]
        )
        assert sum(
            prices[length] * n_pieces for length, n_pieces in configuration
        ) == pytest.approx(max_price)


def test_plan_is_optimal_when_best_fit_decreasing_is_not():
    histogram = make_histogram({1030: 6000, 520: 6000, 516: 6000, 500: 12_000}, 2048)
    assert packing_plan.pack_best_fit_decreasing(Counter(), histogram).total() == 10_500
    assert packing_plan.plan_sequences(histogram).total() == 9000


@pytest.mark.usefixtures("as_if_large")
def test_documents_round_trip_through_packed_sequences(spark, vocabulary, encoder):
    rows = list(
        enumerate(
            [
                None,
                "",
                " a" * 31,
                " a" * 32,
                prose(0, 20_000),
                *(prose(n, n % 20) for n in range(200)),
            ]
        )
    )
    rows += [(None, "no id"), *[(-1, "the same row")] * 150]
    docs = make_df(spark, rows, TEXTS_SCHEMA).withColumn("length", F.lit("x"))
    packed = pack_pieces(
        tokenise_into_pieces(docs, vocabulary, 32, end_id=9).withColumn(
            "offset", F.lit("x")
        ),
        32,
    )
    pieces = as_pandas(packed)
    sequences = dict(
        collect_sorted_rows(assemble_sequences(packed).select("sequence_id", "ids"))
    )
    assert_contiguous(pieces, 32)
    assert (pieces[pieces.piece > 0].length == 32).all() and list(sequences) == list(
        range(len(sequences))
    )

    actual = Counter()
    for piece in pieces.fillna({"doc_id": -2}).itertuples():
        token_ids = np.frombuffer(sequences[piece.sequence_id], "<u4")[
            piece.offset : piece.offset + piece.length
        ]
        actual.update(
            (piece.doc_id, *token)
            for token in enumerate(token_ids.tolist(), piece.start)
        )
    documents = (
        (-2 if doc_id is None else doc_id, [*reference_token_ids(encoder, text), 9])
        for doc_id, text in rows
    )
    assert actual == Counter(
        (doc_id, *token) for doc_id, ids in documents for token in enumerate(ids)
    )


def test_packing_layout_uses_near_minimal_sequence_count(spark, sample_dir, encoder):
    packed = as_pandas(jobs.packing_layout(spark, sample_dir))
    assert_contiguous(packed, 2048)
    assert packed.sequence_id.nunique() <= math.ceil(packed.length.sum() / 2048) + 1
    texts = collect_sorted_rows(
        jobs.read_corpus_table(spark, sample_dir, "documents").select("doc_id", "text")
    )
    tokens_by_doc = {
        doc_id: np.array([*reference_token_ids(encoder, text), 0], "<u4")
        for doc_id, text in texts
    }
    assert packed.groupby("doc_id").length.sum().to_dict() == {
        doc_id: len(ids) for doc_id, ids in tokens_by_doc.items()
    }
    assert all(
        p.ids_crc32 == zlib.crc32(tokens_by_doc[p.doc_id][p.start : p.start + p.length])
        for p in packed.itertuples()
    )


def test_layout_is_independent_of_partitioning(spark):
    pieces = make_df(spark, [(n, 0, 1 + n % 7) for n in range(300)], LENGTHS_SCHEMA)
    assert collect_sorted_rows(pack_pieces(pieces, 16)) == collect_sorted_rows(
        pack_pieces(pieces.repartition(5), 16)
    )


def test_empty_input_returns_no_sequences_and_invalid_lengths_raise(spark, vocabulary):
    assert assemble_sequences(
        pack_pieces(tokenise_into_pieces(make_docs(spark, []), vocabulary))
    ).isEmpty()
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            make_df(
                spark, [(1, 0, None), (2, 0, 0), (3, 0, 17), (4, 0, 16)], LENGTHS_SCHEMA
            ),
            16,
        )
