"""Skew-resistant joins between a large fact table and a per-key lookup table."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from faregauge.operators.frames import checkpoint_eagerly, get_shuffle_partitions

BROADCAST_BYTES_SETTING = "spark.faregauge.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20
HASH_ENTRY_BYTES = 32
FIELD_BYTES, STRUCT_BYTES = 8, 16
# A key outside the top MAX_HOT_KEYS has at most 1 / MAX_HOT_KEYS of the fact rows, so it needs no salting.
MAX_HOT_KEYS = 10_000


def fits_broadcast(df: DataFrame, n_rows: int) -> bool:
    """Whether a hash table of `n_rows` of these columns stays within `spark.faregauge.broadcastBytes`.

    A count says nothing about the size of texts, arrays or maps, so a frame that holds one never fits.
    """
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    row_bytes = _estimate_struct_bytes(df.schema) + HASH_ENTRY_BYTES
    return row_bytes < math.inf and n_rows * row_bytes <= max_bytes


def _estimate_struct_bytes(struct: StructType) -> float:
    return sum(_estimate_value_bytes(field.dataType) for field in struct)


def _estimate_value_bytes(data_type: DataType) -> float:
    if isinstance(data_type, StructType):
        return STRUCT_BYTES + _estimate_struct_bytes(data_type)
    return (
        math.inf
        if isinstance(data_type, (StringType, BinaryType, ArrayType, MapType))
        else FIELD_BYTES
    )


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    join_keys: list[str],
    fact_count_col: str,
    n_lookup_rows: int | None = None,
) -> DataFrame:
    """Inner join `facts` with `lookup`, using a broadcast join if the lookup fits and a salted join otherwise.

    `fact_count_col` is the lookup column that holds the number of fact rows per join key. `n_lookup_rows` is an upper
    bound on the lookup's row count. If it is omitted, the lookup is checkpointed and counted.
    """
    if n_lookup_rows is None:
        lookup = checkpoint_eagerly(lookup)
        n_lookup_rows = lookup.count()
    if fits_broadcast(lookup, n_lookup_rows):
        return facts.join(F.broadcast(lookup), join_keys)
    return salted_join(facts, lookup, join_keys, fact_count_col)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    join_keys: list[str],
    fact_count_col: str,
    facts_per_salt: int = 250_000,
) -> DataFrame:
    """Inner join with a shuffle, salting the fact rows of hot keys and replicating their lookup rows for each salt.

    Within a key, a fact row's salt depends only on its source partition. This distributes duplicate rows too, and
    keeps salting deterministic across task retries even if a floating-point sum in the row differs in the last bit.
    """
    salts_needed = F.least(
        F.ceil(F.max(fact_count_col) / facts_per_salt),
        F.lit(get_shuffle_partitions(facts.sparkSession)),
    )
    hot_keys = (
        lookup.filter(F.col(fact_count_col) > facts_per_salt)
        .groupBy(*join_keys)
        .agg(salts_needed.alias("_n_salts"))
        .orderBy(F.desc("_n_salts"), *join_keys)
        .limit(MAX_HOT_KEYS)
    )
    n_salts = F.coalesce("_n_salts", F.lit(1))
    salt = F.spark_partition_id() % n_salts
    salted_facts = facts.join(F.broadcast(hot_keys), join_keys, "left").select(
        *facts.columns, salt.alias("_salt")
    )
    replicated_lookup = lookup.join(F.broadcast(hot_keys), join_keys, "left").select(
        *lookup.columns, F.explode(F.sequence(F.lit(0), n_salts - 1)).alias("_salt")
    )
    return salted_facts.join(replicated_lookup, [*join_keys, "_salt"]).drop("_salt")
