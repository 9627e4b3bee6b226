"""Sparse set-by-shingle incidence matrix, pruned to the rows and columns that can contribute to a similarity link.

Each row is a distinct shingle set, keyed by a 64-bit digest and its size, so exact duplicates collapse into one row.
Each shingle is a 64-bit hash. Cells are packed into binary columns for shuffling, at just over eight bytes per cell.
"""

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregauge.llm import arrays, text
from faregauge.llm.arrays import (
    lengths_to_offsets,
    row_indices,
    concat_ranges,
    find_runs,
)
from faregauge.operators.frames import get_shuffle_partitions

SET_TYPE = "struct<digest: bigint, size: int>"
SHUFFLE_SCHEMA = "bucket int, digests binary, sizes binary, copies binary, n_cells binary, shingles binary, commonness binary"
ROW_SCHEMA = f"shingle_set {SET_TYPE}, n_copies long, shingles binary, prefix array<bigint>, n_leading int, homes array<bigint>"
SCAN_BYTES = 6 * 2**20
CELLS_PER_BATCH = 2**16
CELLS_PER_BUCKET = 3_000_000
# Minimum number of sets in a scan batch that must contain a shingle for that batch to count in hot-key detection.
LOCAL_HOT_THRESHOLD = 4
GLOBAL_HOT_THRESHOLD = 256
MAX_HOT_SHINGLES = 2**18


class Cells(NamedTuple):
    """A subset of the matrix. `digests`, `sizes` and `copies` are per set; the other fields are per cell."""

    digests: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    sets: np.ndarray
    shingles: np.ndarray
    commonness: np.ndarray

    def take(self, indices: np.ndarray) -> "Cells":
        """Select the cells at `indices`, in that order."""
        return self._replace(
            sets=self.sets[indices],
            shingles=self.shingles[indices],
            commonness=self.commonness[indices],
        )


class HotShingles(NamedTuple):
    """Sorted shingles that are too frequent to count in a single task, with their frequency levels."""

    shingles: np.ndarray
    commonness: np.ndarray


def shingle_set(column: Column | str, width: int) -> Column:
    """Compute the key of each text's shingle set, as `SET_TYPE`."""

    def compute_keys(texts: pa.Array) -> pa.Array:
        cells = _shingle_texts(texts, width)
        return _set_keys(cells.digests, cells.sizes)

    return text.map_texts(compute_keys, SET_TYPE, column)


def compute_shingle_stats(docs: DataFrame, width: int) -> DataFrame:
    """Emit set keys (`doc_id`, `shingle_set`) and per-batch hot shingle counts (`shingle`, `n_sets`) as separate rows."""

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text.rebatch(batches, SCAN_BYTES):
            cells = _shingle_texts(batch["text"], width)
            doc_sets = {
                "doc_id": batch["doc_id"],
                "shingle_set": _set_keys(cells.digests, cells.sizes),
            }
            sorted_shingles = np.sort(_deduplicate_sets(cells).shingles).view(np.int64)
            starts, n_sets = find_runs(sorted_shingles)
            is_hot = n_sets >= LOCAL_HOT_THRESHOLD
            hot_counts = {
                "shingle": sorted_shingles[starts[is_hot]],
                "n_sets": n_sets[is_hot],
            }
            yield from pa.concat_tables(
                map(pa.table, (doc_sets, hot_counts)), promote_options="default"
            ).to_batches()

    texts = docs.select(
        F.col("doc_id").cast("bigint"), text.sanitise_text("text").alias("text")
    )
    return texts.mapInArrow(
        scan, f"doc_id bigint, shingle_set {SET_TYPE}, shingle bigint, n_sets bigint"
    )


def find_candidate_sets(
    docs: DataFrame, shingle_stats: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return the sets that share at least a `threshold` fraction of their shingles with other sets, as `ROW_SCHEMA`.

    Only these sets can be linked. `shingles` holds the shared shingles. With shingles ordered rarest first, two linked
    sets have a common shingle that is in the `prefix` of both and among the first `n_leading` of the smaller set.
    `homes` holds blocking keys, which similar sets tend to share.
    """
    n_cells = shingle_stats.agg(F.sum("shingle_set.size")).first()[0] or 0
    n_buckets = max(
        get_shuffle_partitions(docs.sparkSession), math.ceil(n_cells / CELLS_PER_BUCKET)
    )
    hot = _hot_shingles(shingle_stats)
    return (
        docs.select(text.sanitise_text("text").alias("text"))
        .mapInArrow(
            partial(_partition_by_shingle, width=width, hot=hot, n_buckets=n_buckets),
            SHUFFLE_SCHEMA,
        )
        .repartitionById(n_buckets, "bucket")
        .mapInArrow(
            partial(_emit_shared_cells, hot=hot, n_buckets=n_buckets), SHUFFLE_SCHEMA
        )
        .repartitionById(n_buckets, "bucket")
        .mapInArrow(partial(_assemble_rows, threshold=threshold), ROW_SCHEMA)
    )


def _hot_shingles(shingle_stats: DataFrame) -> HotShingles:
    """Collect up to `MAX_HOT_SHINGLES` hot shingles. The selection only affects cell partitioning and ordering."""
    totals = (
        shingle_stats.filter(F.col("shingle").isNotNull())
        .groupBy("shingle")
        .agg(F.sum("n_sets").alias("n_sets"))
    )
    hottest = (
        totals.filter(F.col("n_sets") >= GLOBAL_HOT_THRESHOLD)
        .orderBy(F.desc("n_sets"), "shingle")
        .limit(MAX_HOT_SHINGLES)
    )
    table = hottest.toArrow()
    shingles = table["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return HotShingles(
        shingles[order],
        64 + np.log2(table["n_sets"].to_numpy()[order]).astype(np.uint8),
    )


def _partition_by_shingle(
    batches: Iterable[pa.RecordBatch], width: int, hot: HotShingles, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Bucket cells by shingle, salting hot shingles with the set digest to avoid skew."""
    for batch in text.rebatch(batches, SCAN_BYTES):
        cells = _deduplicate_sets(_shingle_texts(batch["text"], width))
        partition_keys = cells.shingles.copy()
        hot_indices, _ = arrays.lookup_hashes(hot.shingles, partition_keys)
        partition_keys[hot_indices] += cells.digests[cells.sets[hot_indices]]
        yield from _pack(cells, partition_keys, n_buckets)


def _emit_shared_cells(
    parcels: Iterable[pa.RecordBatch], hot: HotShingles, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Count the sets containing each shingle in a bucket, then re-bucket the shared cells by set."""
    cells = _unpack(parcels, np.add)
    cells = cells.take(_shared_cell_indices(cells.shingles, hot))
    # Deduplicate cells: copies of a text in different scan batches emit the same ones.
    keys = row_indices(find_runs(cells.shingles)[1]) * len(cells.digests) + cells.sets
    order = np.argsort(keys)
    cells = cells.take(order[find_runs(keys[order])[0]])
    cells = cells._replace(commonness=_log_frequencies(cells.shingles, hot))
    cells = cells.take(np.flatnonzero(cells.commonness))
    cells = cells.take(np.argsort(cells.sets))
    yield from _pack(cells, cells.digests[cells.sets], n_buckets)


def _shared_cell_indices(shingles: np.ndarray, hot: HotShingles) -> np.ndarray:
    """Return the indices of cells whose shingle is hot or repeated, sorted by shingle."""
    order = np.argsort(shingles)
    shingles = shingles[order]
    equals_previous = np.concatenate([[False], shingles[1:] == shingles[:-1]])
    is_repeated = equals_previous | np.roll(equals_previous, -1)
    is_repeated[arrays.lookup_hashes(hot.shingles, shingles)[0]] = True
    return order[np.flatnonzero(is_repeated)]


def _log_frequencies(sorted_shingles: np.ndarray, hot: HotShingles) -> np.ndarray:
    """Return floor(log2(shingle frequency)) per cell, which is 0 if unique. Hot shingles use their precomputed level."""
    starts, n_cells = find_runs(sorted_shingles)
    levels = np.log2(n_cells).astype(np.uint8)
    hot_indices, lookup_indices = arrays.lookup_hashes(
        hot.shingles, sorted_shingles[starts]
    )
    levels[hot_indices] = hot.commonness[lookup_indices]
    return np.repeat(levels, n_cells)


def _assemble_rows(
    parcels: Iterable[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    cells = _unpack(parcels, np.maximum)
    n_shared = np.bincount(cells.sets, minlength=len(cells.sizes))
    n_prefix = n_shared - _min_overlap(threshold, cells.sizes) + 1
    n_leading = (
        n_shared - _min_overlap(2 * threshold / (1 + threshold), cells.sizes) + 1
    )
    candidates = np.flatnonzero(n_prefix > 0)
    cells = cells.take(np.flatnonzero(n_prefix[cells.sets] > 0))
    cells = cells.take(np.lexsort((cells.shingles, cells.commonness, cells.sets)))
    offsets = lengths_to_offsets(n_shared[candidates])
    prefixes = cells.shingles[concat_ranges(offsets[:-1], n_prefix[candidates])].view(
        np.int64
    )
    yield pa.record_batch(
        {
            "shingle_set": _set_keys(
                cells.digests[candidates], cells.sizes[candidates]
            ),
            "n_copies": cells.copies[candidates],
            "shingles": arrays.to_binary(cells.shingles, offsets),
            "prefix": arrays.to_lists(
                prefixes, lengths_to_offsets(n_prefix[candidates])
            ),
            "n_leading": n_leading[candidates].astype(np.int32),
            "homes": arrays.matrix_to_lists(
                _blocking_keys(cells, offsets).view(np.int64)
            ),
        }
    )


def _min_overlap(ratio: Fraction, sizes: np.ndarray) -> np.ndarray:
    return -(-sizes.astype(np.int64) * ratio.numerator // ratio.denominator)


def _blocking_keys(cells: Cells, offsets: np.ndarray) -> np.ndarray:
    """Key each row by its min and max shingle of near-median frequency, which excludes boilerplate and rare edits."""
    median_levels = np.repeat(
        cells.commonness[(offsets[:-1] + offsets[1:]) // 2], np.diff(offsets)
    )
    is_near_median = np.abs(cells.commonness.astype(np.int16) - median_levels) <= 1
    candidates = (
        np.where(is_near_median, hashes, 0)
        for hashes in (~cells.shingles, cells.shingles)
    )
    return np.column_stack(
        [np.maximum.reduceat(hashes, offsets[:-1]) for hashes in candidates]
    )


def _shingle_texts(texts: pa.Array, width: int) -> Cells:
    """Build one shingle set per text, with cells grouped by text in input order."""
    chunks = [
        _distinct_shingles(texts[rows], width) for rows in text.chunk_slices(texts)
    ]
    shingles, sizes, digests = map(np.concatenate, zip(*chunks))
    copies = np.ones(len(sizes), np.int64)
    levels = np.zeros(len(shingles), np.uint8)
    return Cells(
        digests, sizes.astype(np.int32), copies, row_indices(sizes), shingles, levels
    )


def _distinct_shingles(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data, byte_offsets = arrays.from_binary(texts, np.uint8)
    words = text.find_words(~text.is_space(data), byte_offsets)
    word_hashes = text.hash_spans(text.ascii_lower(data), words.starts, words.lengths)
    shingles, offsets = text.hash_ngrams(word_hashes, words.counts, width)
    for doc_shingles in np.split(shingles, offsets[1:-1]):
        doc_shingles.sort()
    unique_indices, _ = find_runs(shingles, row_indices(np.diff(offsets)))
    shingles = shingles[unique_indices]
    offsets = np.searchsorted(unique_indices, offsets)
    return shingles, np.diff(offsets), arrays.mix64(arrays.row_sums(shingles, offsets))


def _set_keys(digests: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays(
        [pa.array(digests.view(np.int64)), pa.array(sizes)], ["digest", "size"]
    )


def _deduplicate_sets(cells: Cells) -> Cells:
    merged, first_indices = _merge_sets(cells, np.add)
    return merged.take(np.flatnonzero(first_indices[merged.sets] == cells.sets))


def _merge_sets(cells: Cells, combine_copies: np.ufunc) -> tuple[Cells, np.ndarray]:
    """Merge duplicate set entries and sort by digest. Also return the original index of each set's first occurrence."""
    order = np.lexsort((cells.sizes, cells.digests))
    starts, run_lengths = find_runs(cells.digests[order], cells.sizes[order])
    new_indices = np.empty(len(order), np.int32)
    new_indices[order] = row_indices(run_lengths)
    first_indices = order[starts]
    copies = combine_copies.reduceat(cells.copies[order], starts)
    set_fields = {
        "digests": cells.digests[first_indices],
        "sizes": cells.sizes[first_indices],
        "copies": copies,
    }
    return cells._replace(**set_fields, sets=new_indices[cells.sets]), first_indices


def _pack(
    cells: Cells, partition_keys: np.ndarray, n_buckets: int
) -> list[pa.RecordBatch]:
    """Serialise cells into one `SHUFFLE_SCHEMA` row per non-empty bucket.

    `partition_keys` must already be hashed. Set metadata is stored once per run of adjacent cells from the same set.
    """
    buckets = ((partition_keys >> 32) * np.uint64(n_buckets) >> 32).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(buckets, kind="stable")
    cells, buckets = cells.take(order), buckets[order]
    set_starts, n_cells = find_runs(buckets, cells.sets)
    cell_offsets = np.append(find_runs(buckets)[0], len(buckets))
    sets = cells.sets[set_starts]
    set_offsets = np.searchsorted(set_starts, cell_offsets)
    batch = pa.record_batch(
        {
            "bucket": buckets[cell_offsets[:-1]].astype(np.int32),
            "digests": arrays.to_binary(cells.digests[sets], set_offsets),
            "sizes": arrays.to_binary(cells.sizes[sets], set_offsets),
            "copies": arrays.to_binary(cells.copies[sets], set_offsets),
            "n_cells": arrays.to_binary(n_cells.astype(np.int32), set_offsets),
            "shingles": arrays.to_binary(cells.shingles, cell_offsets),
            "commonness": arrays.to_binary(cells.commonness, cell_offsets),
        }
    )
    return [
        batch[rows]
        for rows in arrays.slice_by_weight(np.diff(cell_offsets), CELLS_PER_BATCH)
    ]


def _unpack(parcels: Iterable[pa.RecordBatch], combine_copies: np.ufunc) -> Cells:
    """Deserialise all cells of one bucket into memory."""
    arrays.release_memory()
    dtypes = (np.uint64, np.int32, np.int64, np.int32, np.uint64, np.uint8)
    buffers = [bytearray() for _ in dtypes]
    for batch in parcels:
        for buffer, column in zip(buffers, batch.columns[1:], strict=True):
            buffer.extend(arrays.from_binary(column, np.uint8)[0].data)
    digests, sizes, copies, n_cells, shingles, levels = map(
        np.frombuffer, buffers, dtypes
    )
    return _merge_sets(
        Cells(digests, sizes, copies, row_indices(n_cells), shingles, levels),
        combine_copies,
    )[0]
