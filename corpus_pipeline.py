"""Pipeline that converts raw documents into packed training sequences.

Each stage is a function of `(spark, docs, sf_dir)`, where `sf_dir` is the data directory. All stages except the last
preserve the columns of `docs`, including any extra ones. Every stage returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregauge.llm import jobs
from faregauge.llm.jaccard import drop_near_duplicates
from faregauge.llm.mixing import mix_to_recipe
from faregauge.llm.packing import tokenise_into_pieces, pack_pieces
from faregauge.llm.pii import redact
from faregauge.llm.tokens import count_tokens, read_vocabulary
from faregauge.llm.toxicity import drop_toxic
from faregauge.sources.tables import replace_table
from faregauge.storage import unique_folder_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the toxicity classifier on the labelled documents in `sf_dir` and drop rows classified as toxic.

    Each row is classified on its full text only, with null treated as an empty string. If there are no labels, no rows
    are dropped.
    """
    return drop_toxic(docs, jobs.toxicity_model(spark, sf_dir), jobs.TOXIC_FROM)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical texts, near-duplicate texts and duplicate rows, keeping the lowest id in each cluster.

    Null ids sort last and ties are broken by ascending text. Rows with null or blank text are always kept.
    """
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`. All rows are kept; those with null text are unchanged."""
    return redact(docs).withColumn(
        "n_chars", F.coalesce(F.length("text").cast("bigint"), "n_chars")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to balance domains, languages and sources. Each input row is emitted at most twice.

    A null language or source forms its own group, and null text counts as one token. Duplicate rows get the same
    sampling decision.
    """
    recipe = jobs.balanced_recipe(jobs.domain_by_length(), F.xxhash64("text"))
    return mix_to_recipe(docs, recipe, count_tokens(read_vocabulary()), epoch=None)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise documents and pack them into training sequences.

    Returns one row per document piece: `doc_id`, `piece`, `start`, `length`, `ids`, `sequence_id` and `offset`.
    All rows are packed, including duplicates and rows with a null id or text. Only texts that exceed the sequence
    length are split.
    """
    return pack_pieces(tokenise_into_pieces(docs, read_vocabulary()))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and return the packed pieces.

    Each stage writes `<stage>.parquet` to `output_dir` (a new shared directory by default) for the next stage to read.
    """
    target_dir = output_dir or unique_folder_path(spark, "corpus")
    docs = jobs.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = replace_table(stage(spark, docs, sf_dir), target_dir, name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--data", required=True, help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the table of each stage"
    )
    arguments = parser.parse_args()
    run(
        SparkSession.builder.appName("corpus pipeline").getOrCreate(),
        arguments.data,
        arguments.output,
    )
