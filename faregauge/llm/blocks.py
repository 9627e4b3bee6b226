"""Partition the rows of the incidence matrix into blocks and multiply the block pairs that may contain a match."""

from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregauge.llm.incidence import SET_TYPE
from faregauge.llm.spread import broadcast_if_small, spread_join
from faregauge.llm.tiles import link_tile
from faregauge.operators.frames import checkpoint_eagerly

# A row with more entries than this counts as several rows towards the block size.
CELLS_PER_ROW = 2048
FOREST_SCHEMA = f"shingle_set {SET_TYPE}, first {SET_TYPE}, n_links bigint"


def overflow_block_pairs(rows: DataFrame, block_rows: int) -> DataFrame:
    """Assign the rows of oversized blocking keys (`homes`) to blocks, pairing each block only with itself.

    A row's two keys are partitioned independently, so these few tiles connect a large cluster of near-duplicates.
    """
    assigned = _assign_partitions(
        _member_sizes(rows).withColumn("family", F.explode("homes")), block_rows
    ).filter(F.col("n_parts") > 1)
    block_id = F.xxhash64("family", "part")
    return assigned.select(
        "shingle_set", block_id.alias("block"), block_id.alias("other")
    )


def candidate_block_pairs(
    rows: DataFrame, components: DataFrame, block_rows: int
) -> DataFrame:
    """Return each shingle set with its `block` and every `other` block, including its own, that may hold a new match.

    `components` (`node`, `root`) lists the sets already known to be connected. A component larger than one block forms
    a group of blocks that need not be compared with each other. Every other block is its own group.
    """
    members = _member_sizes(rows)
    component_ids = components.select(
        F.col("node").alias("shingle_set"), F.xxhash64("root").alias("family")
    )
    large_components = checkpoint_eagerly(
        _assign_partitions(
            members.join(component_ids, "shingle_set"), block_rows
        ).filter(F.col("n_parts") > 1)
    )
    remaining = _assign_partitions(
        members.join(large_components, "shingle_set", "anti").withColumn(
            "family", F.col("homes")[0]
        ),
        block_rows,
    )
    singleton_group_cols = {
        "family": F.xxhash64("family", "part"),
        "part": F.lit(0),
        "n_parts": F.lit(1),
    }
    assigned = checkpoint_eagerly(
        large_components.unionByName(remaining.withColumns(singleton_group_cols))
        .withColumn("block", F.xxhash64("family", "part"))
        .select(
            "shingle_set",
            "prefix",
            "n_leading",
            "block",
            F.struct("family", "n_parts").alias("group"),
        )
    )
    within_block_pairs = assigned.filter(F.col("group.n_parts") == 1).select(
        "shingle_set", "block", F.col("block").alias("other")
    )
    cross_block_pairs = (
        assigned.join(_block_neighbours(assigned), "block")
        .filter(F.arrays_overlap("prefix", "common"))
        .withColumn(
            "part", F.explode(F.sequence(F.lit(0), F.col("neighbour.n_parts") - 1))
        )
        .select(
            "shingle_set",
            "block",
            F.xxhash64("neighbour.family", "part").alias("other"),
        )
    )
    return within_block_pairs.union(cross_block_pairs)


def multiply(rows: DataFrame, meetings: DataFrame, threshold: Fraction) -> DataFrame:
    """Apply `link_tile` to the tile of each block pair in `meetings`.

    `meetings` is counted, so it should be materialized. If it is small, broadcasting it avoids shuffling shingles twice.
    """

    def process_tile(tile: pa.Table) -> pa.Table:
        return link_tile(tile, threshold)

    tile_assignments = meetings.select(
        "shingle_set",
        F.least("block", "other").alias("left_block"),
        F.greatest("block", "other").alias("right_block"),
        (F.col("block") <= F.col("other")).alias("is_left"),
    )
    shingle_sets = rows.select("shingle_set", "n_copies", "shingles")
    tiles = shingle_sets.join(
        broadcast_if_small(tile_assignments, meetings.count()), "shingle_set"
    )
    return tiles.groupBy("left_block", "right_block").applyInArrow(
        process_tile, FOREST_SCHEMA
    )


def _member_sizes(rows: DataFrame) -> DataFrame:
    """Return each row's metadata without its shingles, plus the block capacity it uses (`room`)."""
    row_size = F.ceil(F.length("shingles") / (8 * CELLS_PER_ROW)).alias("room")
    return rows.select("shingle_set", "prefix", "n_leading", "homes", row_size)


def _assign_partitions(members: DataFrame, block_rows: int) -> DataFrame:
    """Hash-partition each `family` into as many blocks as it needs, adding the index `part` and the count `n_parts`."""
    n_parts = F.ceil(F.sum("room") / block_rows).cast("int").alias("n_parts")
    group_sizes = members.groupBy("family").agg(
        F.count("*").alias("n_members"), n_parts
    )
    partition_id = F.pmod(F.hash("shingle_set", "family"), F.col("n_parts"))
    return spread_join(members, group_sizes, "family", "n_members").withColumn(
        "part", partition_id
    )


def _block_neighbours(assigned: DataFrame) -> DataFrame:
    """For each `block` and `neighbour` group, collect the `common` prefix shingles with a leading position in either."""
    block_shingles = (
        assigned.select(
            "group",
            "block",
            "n_leading",
            F.posexplode("prefix").alias("place", "shingle"),
        )
        .groupBy("shingle", "group", "block")
        .agg(F.bool_or(F.col("place") < F.col("n_leading")).alias("leads"))
    )
    group_shingles = (
        block_shingles.groupBy("shingle", "group")
        .agg(F.bool_or("leads"))
        .toDF("shingle", "neighbour", "there")
    )
    matching_flags = F.when(F.col("leads"), F.lit([True, False])).otherwise(
        F.lit([True])
    )
    return (
        block_shingles.withColumn("there", F.explode(matching_flags))
        .join(group_shingles, ["shingle", "there"])
        .filter(F.col("group") != F.col("neighbour"))
        .groupBy("block", "neighbour")
        .agg(F.collect_list("shingle").alias("common"))
    )
