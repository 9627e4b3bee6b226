"""Predefined corpus jobs. Each takes `(spark, data_dir)` and processes its input tables in full.

- `documents`: `doc_id`, `text`, `lang`, `source`, `n_chars`
- `labels`: `doc_id` and the binary (0 or 1) labels `quality` and `toxic`, for a subset of the documents
- `embeddings`: `vec_id`, `embedding`
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faregauge.llm import pii
from faregauge.llm.jaccard import jaccard_classes
from faregauge.llm.labelled import is_held_out
from faregauge.llm.licenses import scan_licenses
from faregauge.llm.mixing import Level, Recipe, mix_to_recipe
from faregauge.llm.packing import tokenise_into_pieces, pack_pieces
from faregauge.llm.pivot_index import build_index, quantise
from faregauge.llm.quality import fit_quality_model
from faregauge.llm.search import top_k
from faregauge.llm.tokens import count_tokens, read_vocabulary
from faregauge.llm.toxicity import ToxicityModel, fit_toxicity_model
from faregauge.operators.frames import checkpoint_eagerly
from faregauge.sources.tables import table_path

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
GOOD_FROM, TOXIC_FROM = 0.5, 0.7
LONG_FORM_MIN_LENGTH = 4000
DOMAIN_WEIGHTS = {"long_form": 0.6, "short_form": 0.4}
LANGUAGE_WEIGHTS = {"en": 3.0}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from `data_dir` without enforcing a schema.

    Also sets the session's Arrow batch size limit to 1 MiB unless it is already configured. Executors hold several
    off-heap copies of each batch and are slow to release that memory.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, "1m")
    return spark.read.parquet(table_path(data_dir, name))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quality classifier on the training split and score every document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_quality_model(
        docs, _training_labels(spark, data_dir), metadata=["n_chars"]
    )
    return _predictions(docs, model.score(), GOOD_FROM)


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity classifier on the training split."""
    return fit_toxicity_model(
        read_corpus_table(spark, data_dir, "documents"),
        _training_labels(spark, data_dir),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a toxicity classifier on the training split and score every document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return _predictions(docs, toxicity_model(spark, data_dir).score(), TOXIC_FROM)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using a 75% Jaccard threshold on five-word shingles."""
    return jaccard_classes(read_corpus_table(spark, data_dir, "documents"))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a SHA-256 digest of the spans in `pii.BASE_KINDS`."""

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    doc_spans = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", pii.find_spans().alias("found")
    )
    return doc_spans.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pii.BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*pii.BASE_KINDS)), 256).alias("base_sha256"),
        format_spans("found").alias("spans"),
        F.array_max("found.score").alias("top_score"),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences detected in each document and the category of the most restrictive one."""
    doc_licenses = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    return doc_licenses.withColumn("licenses", F.array_join("licenses", ","))


def domain_by_length() -> Column:
    """Classify documents as long-form or short-form by byte length, for corpora without a domain column."""
    return F.when(
        F.octet_length("text") >= LONG_FORM_MIN_LENGTH, "long_form"
    ).otherwise("short_form")


def balanced_recipe(domain: Column | str, text_hash: Column | str) -> Recipe:
    """Build a recipe that weights sources equally within each domain and language.

    The token budget equals the corpus size, and documents are used for at most two epochs.
    """
    levels = [
        Level(domain, DOMAIN_WEIGHTS),
        Level("lang", LANGUAGE_WEIGHTS),
        Level("source"),
    ]
    return Recipe(levels, identity=["doc_id", text_hash])


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document occurrence in the `balanced_recipe` mixture, with its leaf, token count and epoch."""
    doc_stats = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        domain_by_length().alias("domain"),
        "lang",
        "source",
        count_tokens(read_vocabulary()).alias("n_tokens"),
        F.xxhash64("text").alias("text_hash"),
    )
    return mix_to_recipe(
        checkpoint_eagerly(doc_stats),
        balanced_recipe("domain", "text_hash"),
        "n_tokens",
    ).drop("text_hash")


def packing_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each piece's position and token id checksum."""
    pieces = tokenise_into_pieces(
        read_corpus_table(spark, data_dir, "documents"), read_vocabulary()
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each embedding whose id is a multiple of 20, find the top 20 other embeddings by quantised inner product."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantise("embedding", 64).alias("vector"))
    queries = vectors.filter(F.col("vec_id") % 20 == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    return top_k(build_index(vectors), queries, 20)


def _training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())


def _predictions(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
