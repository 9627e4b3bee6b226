"""Best-fit packing of documents into training sequences, splitting only those that exceed the sequence length."""

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregauge.llm import arrays, text, tokens
from faregauge.llm.arrays import lengths_to_offsets, row_indices, concat_ranges
from faregauge.llm.packing_plan import Configuration, plan_sequences
from faregauge.llm.spread import with_rank
from faregauge.operators.frames import checkpoint_eagerly

MAX_SEQUENCE_LENGTH = 2048
PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def tokenise_into_pieces(
    docs: DataFrame,
    vocabulary: str,
    capacity: int = MAX_SEQUENCE_LENGTH,
    end_id: int = 0,
) -> DataFrame:
    """Tokenise `docs` (`doc_id`, `text`) into `PIECE_SCHEMA` rows of at most `capacity` tokens, without a shuffle.

    `end_id` is appended to every document, so a null or empty text yields a single one-token piece. Long documents are
    split into pieces of `capacity` tokens, of which only the first may be shorter. `start` is the piece's token offset
    in the document, and `ids` holds its token ids as little-endian uint32. Each row is treated as a separate document,
    even if its id is null or duplicated. Other columns are ignored.
    """

    def tokenise_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.Encoder(vocabulary)
        for batch in batches:
            for rows in text.chunk_slices(batch["text"]):
                ids, offsets = encoder.encode(batch["text"][rows])
                n_tokens = np.diff(offsets) + 1
                n_pieces = -(-n_tokens // capacity)
                doc_idx = row_indices(n_pieces)
                piece_idx = concat_ranges(0, n_pieces)
                ends = (
                    n_tokens[doc_idx] - (n_pieces[doc_idx] - 1 - piece_idx) * capacity
                )
                lengths = np.minimum(ends, capacity)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows].take(doc_idx),
                        "piece": piece_idx.astype(np.int32),
                        "start": ends - lengths,
                        "length": lengths,
                        "ids": arrays.to_binary(
                            np.insert(ids, offsets[1:], end_id).astype("<u4"),
                            lengths_to_offsets(lengths),
                        ),
                    }
                )

    return docs.select(
        F.col("doc_id").cast("bigint"), text.sanitise_text("text").alias("text")
    ).mapInArrow(tokenise_batches, PIECE_SCHEMA)


def pack_pieces(pieces: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Assign each piece (`doc_id`, `piece`, `length`) a zero-based `sequence_id` and a contiguous `offset` within it.

    Only the length histogram is collected to the driver. The resulting plan has one slot per piece of each length, and
    pieces are matched to slots by their rank in id order, so the result is independent of partitioning. Tied and
    duplicate rows each get their own slot. Existing `sequence_id` and `offset` columns are replaced; all others are
    preserved. Empty input gives empty output. Raises `ValueError` if a length is null or outside 1 to `capacity`.
    """
    inputs = pieces.drop("sequence_id", "offset")
    row_id = F.monotonically_increasing_id().alias("number")
    checkpointed = checkpoint_eagerly(
        inputs.select("length", "doc_id", "piece", row_id, F.struct("*").alias("row"))
    )
    length_bin = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    histogram = np.zeros(capacity + 1, np.int64)
    for n_tokens, n_pieces in checkpointed.groupBy(length_bin).count().collect():
        histogram[n_tokens] = n_pieces
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces do not have a length from 1 to {capacity}"
        )

    ranked = with_rank(checkpointed, "length", ["doc_id", "piece", "number"], "rank")
    return ranked.withColumn(
        "slot", _lookup_slot(plan_sequences(histogram), histogram)
    ).select("row.*", "slot.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per sequence: `sequence_id`, `ids`, and per-piece `doc_ids` and `offsets`."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("members")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "members.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("members.doc_id").alias("doc_ids"),
            F.col("members.offset").alias("offsets"),
        )
    )


def _lookup_slot(plan: Counter[Configuration], histogram: np.ndarray) -> Column:
    """Look up a piece's planned `sequence_id` and `offset` by its `length` and `rank`."""
    groups, first_sequence = [], 0
    for configuration, n_sequences in plan.items():
        offset = 0
        for length, n_pieces in configuration:
            groups.append(
                (length, first_sequence, offset, n_pieces, n_pieces * n_sequences)
            )
            offset += length * n_pieces
        first_sequence += n_sequences
    lengths, first_sequences, offsets, slots_per_sequence, n_slots = (
        np.array(sorted(groups), np.int64).reshape(-1, 5).T
    )
    group_starts = lengths_to_offsets(n_slots)
    length_starts = lengths_to_offsets(histogram)

    def assign_slots(length: pa.Array, rank: pa.Array) -> pa.Array:
        slot_idx = length_starts[length.to_numpy()] + rank.to_numpy()
        group_idx = np.searchsorted(group_starts, slot_idx, "right") - 1
        sequence_idx, position = np.divmod(
            slot_idx - group_starts[group_idx], slots_per_sequence[group_idx]
        )
        fields = [
            first_sequences[group_idx] + sequence_idx,
            offsets[group_idx] + position * lengths[group_idx],
        ]
        return pa.StructArray.from_arrays(fields, ["sequence_id", "offset"])

    return F.arrow_udf(assign_slots, "struct<sequence_id: bigint, offset: bigint>")(
        "length", "rank"
    )
