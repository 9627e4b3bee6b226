"""Vectorised word splitting and hashing over the UTF-8 bytes of batches of texts."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from faregauge.llm.arrays import (
    mix64,
    lengths_to_offsets,
    row_indices,
    slice_by_weight,
    concat_ranges,
)

CHUNK_BYTES = 640 * 2**10
# Per-row overhead added to the text size, so that chunks of empty texts are bounded too.
ROW_BYTES = 256
LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WordSpans(NamedTuple):
    """Byte ranges of the words in a batch of texts. Text `i` contains words `offsets[i]` to `offsets[i + 1]`."""

    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)


def sanitise_text(text: Column | str) -> Column:
    """Replace nulls with the empty string and invalid UTF-8 with the Unicode replacement character."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Return row slices of about `CHUNK_BYTES` each to bound memory use. Individual texts are never split."""
    return slice_by_weight(pc.binary_length(texts).to_numpy() + ROW_BYTES, CHUNK_BYTES)


def rebatch(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about `target_bytes`. The input must have a `text` column."""
    chunks, buffered_bytes = [], 0
    for chunk in (
        batch[rows] for batch in batches for rows in chunk_slices(batch["text"])
    ):
        chunks.append(chunk)
        buffered_bytes += chunk.nbytes + ROW_BYTES * len(chunk)
        if buffered_bytes >= target_bytes:
            combined = pa.concat_batches(chunks)
            chunks = []
            buffered_bytes = 0
            yield combined
    if chunks:
        yield pa.concat_batches(chunks)


def map_texts(
    func: Callable[..., pa.Array],
    result_type: str,
    text: Column | str,
    *extra_cols: Column
) -> Column:
    """Apply `func` as an Arrow UDF to row chunks of `text` and `extra_cols`. Null texts are passed as empty strings."""

    def process_batch(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(column[rows] for column in columns))
                for rows in chunk_slices(columns[0])
            ]
        )

    return F.arrow_udf(process_batch, result_type)(sanitise_text(text), *extra_cols)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == 32) | is_between(data, "\t", "\r")


def is_between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes in the ASCII range `first` to `last`, inclusive."""
    return (data >= ord(first)) & (data <= ord(last))


def ascii_lower(data: np.ndarray) -> np.ndarray:
    """Lowercase A to Z, leaving other bytes unchanged."""
    return data | (is_between(data, "A", "Z").view(np.uint8) << 5)


def find_words(in_word: np.ndarray, offsets: np.ndarray) -> WordSpans:
    """Return the spans of consecutive `in_word` bytes within each text."""
    is_continuation = np.zeros(len(in_word) + 1, bool)
    is_continuation[1:-1] = in_word[1:] & in_word[:-1]
    is_continuation[offsets] = False
    starts = np.flatnonzero(in_word & ~is_continuation[:-1])
    inclusive_ends = np.flatnonzero(in_word & ~is_continuation[1:])
    return WordSpans(
        starts, inclusive_ends + 1 - starts, np.searchsorted(starts, offsets)
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte range, reading eight bytes at a time."""
    blocks = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            mix64(blocks[positions] & LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.astype(np.uint64)
        )

    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, n_extra_blocks)
    block_offsets = 8 * concat_ranges(1, n_extra_blocks)
    np.add.at(
        hashes,
        span_idx,
        hash_blocks(
            starts[span_idx] + block_offsets, lengths[span_idx] - block_offsets
        ),
    )
    return hashes


def hash_ngrams(
    word_hashes: np.ndarray, n_words: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return `width`-word n-gram hashes and per-text offsets. A non-empty text with fewer words yields one n-gram."""
    padded = np.zeros(len(word_hashes) + width * (len(n_words) + 1), np.uint64)
    padded[np.arange(len(word_hashes)) + width * row_indices(n_words)] = word_hashes
    hashes = padded[:-width].copy()
    for shift in range(1, width):
        hashes *= ODD_MULTIPLIER
        hashes += padded[shift : shift - width]
    n_ngrams = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    return mix64(
        hashes[concat_ranges(lengths_to_offsets(n_words + width)[:-1], n_ngrams)]
    ), lengths_to_offsets(n_ngrams)
