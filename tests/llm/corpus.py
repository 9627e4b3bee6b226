"""Helpers for building small synthetic test corpora."""

import random

import duckdb
import pyarrow as pa

from tests.support import make_df

TEXTS_SCHEMA = "doc_id bigint, text string"
SYLLABLES = ("ka", "lo", "mi", "ne", "ru", "sé", "ta", "vü", "po", "di", "an", "er")


def words(seed: int, n_words: int) -> list[str]:
    """Generate random words of one to three syllables."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]


def prose(seed: int, n_words: int) -> str:
    """Generate random text in ten-word sentences."""
    tokens = words(seed, n_words)
    return " ".join(
        " ".join(tokens[start : start + 10]).capitalize() + "."
        for start in range(0, n_words, 10)
    )


def make_docs(spark, texts):
    """Create a documents DataFrame from `texts`, with sequential IDs starting at 0."""
    return make_df(spark, list(enumerate(texts)), TEXTS_SCHEMA)


def query_duckdb(data_dir: str, table_name: str, query: str) -> pa.Table:
    """Run a DuckDB query against one Parquet table in `data_dir`."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
        return pa.table(connection.sql(query))
