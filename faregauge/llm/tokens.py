"""Encode texts as token ids using a `tokenizers` vocabulary file.

A byte-level vocabulary never merges a word with the whitespace or punctuation after it. Texts are therefore split at
those boundaries and each task caches token ids per word. Encoding only the cache misses is several times faster.
"""

import json
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE

from faregauge.llm import arrays, text
from faregauge.llm.arrays import lengths_to_offsets, concat_ranges

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
MAX_REMEMBERED_IDS = 1_200_000
BYTES_PER_CALL = 2048
PLAIN_TOKEN = r"[A-Za-z0-9_<>|/\[\]]+"
# In UTF-8, every non-ASCII whitespace character has one of these as its second-to-last byte.
SPACE_PENULTIMATE_BYTES = (0xC2, 0x80, 0x81, 0x9A, 0xA0)


def read_vocabulary(path: str | None = None) -> str:
    """Read a tokenizer file, defaulting to `DEFAULT_VOCABULARY` in the `TOKENIZER_DIR` directory.

    The contents are sent to the executors, so they do not need a copy of the file.
    """
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    ).read_text(encoding="utf-8")


def count_tokens(vocabulary: str, column: Column | str = "text") -> Column:
    """Count the tokens in each full text, plus one for the end-of-document token. Null text is treated as empty."""

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary)
        for texts in batches:
            counts = [
                np.diff(encoder.encode(texts[rows])[1])
                for rows in text.chunk_slices(texts)
            ]
            yield pa.array(np.concatenate(counts) + 1)

    return F.arrow_udf(count, "bigint")(text.sanitise_text(column))


class Encoder:
    """Produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`, using a bounded word cache."""

    def __init__(self, vocabulary: str):
        # Each task has one core, so tokenizer parallelism would only cause thread contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        if isinstance(self.tokenizer.model, BPE):
            # Disable the BPE cache: it outlives the model, so a reused worker would leak megabytes per task.
            self.tokenizer.model._resize_cache(0)
        self.splits_at_spaces = _splits_at_spaces(self.tokenizer)
        tokens = map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size()))
        self.token_bytes = np.array([len(token or "") for token in tokens])
        self._forget()
        arrays.release_memory()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. `texts` must not contain nulls."""
        if not self.splits_at_spaces:
            return self._ask(texts.to_pylist())
        if len(self.ids) > MAX_REMEMBERED_IDS:
            self._forget()
        data, text_offsets = arrays.from_binary(texts, np.uint8)
        is_split = _is_split_point(data)
        is_split[text_offsets] = True
        splits = np.flatnonzero(is_split)
        words = arrays.to_binary(data, splits).dictionary_encode()
        cache_idx = self._remember(words.dictionary)[words.indices.to_numpy()]
        starts = self.offsets[cache_idx]
        counts = self.offsets[cache_idx + 1] - starts
        return (
            self.ids[concat_ranges(starts, counts)],
            lengths_to_offsets(counts)[np.searchsorted(splits, text_offsets)],
        )

    def _forget(self) -> None:
        self.numbers: dict[bytes, int] = {}
        self.ids, self.offsets = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and caching any new words."""
        cache, n_cached = self.numbers, len(self.numbers)
        cache_idx = np.array(
            [cache.setdefault(word, len(cache)) for word in np.asarray(words)], np.int64
        )
        data, offsets = arrays.from_binary(
            words.filter(cache_idx >= n_cached), np.uint8
        )
        # Concatenate words wherever the tokenizer would split them anyway, to amortise the fixed per-call overhead.
        is_call_start = ~_is_split_point(data)[offsets]
        is_call_start[arrays.find_runs(offsets // BYTES_PER_CALL)[0]] = True
        ids, _ = self._ask(
            arrays.to_binary(data, offsets[is_call_start]).cast(pa.string()).to_pylist()
        )
        ends = np.searchsorted(lengths_to_offsets(self.token_bytes[ids]), offsets[1:])
        self.ids, self.offsets = np.append(self.ids, ids), np.append(
            self.offsets, len(self.ids) + ends
        )
        return cache_idx

    def _ask(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return arrays.from_lists(
            pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))
        )


def _is_split_point(data: np.ndarray) -> np.ndarray:
    """Return a mask of byte boundaries where whitespace begins, or a full stop or comma follows a lowercase letter."""
    space_starts = np.flatnonzero(text.is_space(data[1:]) & (data[:-1] > 32)) + 1
    is_ambiguous = (data[space_starts - 1] >= 0x80) & np.isin(
        data[space_starts - 2], SPACE_PENULTIMATE_BYTES
    )
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = (
        (data[1:] == ord(".")) | (data[1:] == ord(","))
    ) & text.is_between(data[:-1], "a", "z")
    is_split[space_starts[~is_ambiguous]] = True
    return is_split


def _splits_at_spaces(tokenizer: Tokenizer) -> bool:
    """Check whether the tokenizer is plain byte-level BPE, where each token character represents one input byte."""
    config = (
        json.loads(tokenizer.pre_tokenizer.__getstate__())
        if tokenizer.pre_tokenizer
        else {}
    )
    is_plain = (
        config.get("type") == "ByteLevel"
        and config["use_regex"]
        and not config["add_prefix_space"]
    )
    added = tokenizer.get_added_tokens_decoder().values()
    added_are_plain = all(
        re.fullmatch(PLAIN_TOKEN, tok.content) and not (tok.lstrip or tok.rstrip)
        for tok in added
    )
    return is_plain and added_are_plain and tokenizer.normalizer is None
