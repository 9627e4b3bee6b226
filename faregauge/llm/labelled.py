"""Holdout splitting and sampling of labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the evaluation split (a third of the corpus). Null ids are never held out."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 == 1, F.lit(False))


def training_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` labelled `docs` by id hash and add a binary (0 or 1) `label` column.

    Null labels and ids are ignored. Multiple labels for an id are resolved by majority vote, with ties going to 1.
    Documents are deduplicated by id. Only the sampled ids are broadcast.
    """
    valid_labels = labels.filter(F.col(label_col).isNotNull()).join(
        docs.select("doc_id").distinct(), "doc_id", "semi"
    )
    majority_label = (
        (F.avg((F.col(label_col) != 0).cast("int")) >= 0.5).cast("int").alias("label")
    )
    sampled = (
        valid_labels.groupBy("doc_id")
        .agg(majority_label)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.xxhash64(*docs.columns))
    )
    return (
        docs.join(F.broadcast(sampled), "doc_id")
        .withColumn("_place", row_number)
        .filter("_place = 1")
        .drop("_place")
    )
