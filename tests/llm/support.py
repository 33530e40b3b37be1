"""Helpers for building small test corpora."""

import random

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frota.sources.scratch import create_small_dataframe

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = """a all block cell component content copies count digest document fingerprint first id
    key length line node number passage place ranges sha1 start vector words""".split()


def create_documents_df(spark: SparkSession, rows) -> DataFrame:
    return create_small_dataframe(spark, rows, "doc_id bigint, text string")


def documents_from_texts(spark: SparkSession, texts) -> DataFrame:
    return create_documents_df(spark, enumerate(texts))


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in (*CONFLICTING_COLUMNS, *extra_columns)}
    )


def preserves_conflicting_columns(rows: list[dict]) -> bool:
    return all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)


def generate_words(
    seed: int, count: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(count)]


def find_connected_components(adjacency: np.ndarray) -> list[int]:
    """Label each node of a symmetric adjacency matrix with the lowest index in its component."""
    labels = np.arange(len(adjacency))
    while (
        labels
        != (min_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1))
    ).any():
        labels = min_labels
    return labels.tolist()


def run_reference_sql(source: str, query: str) -> pa.Table:
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in ("documents", "pages", "benchmark"):
            connection.read_parquet(f"{source}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def generate_text(seed: int, n_words: int, insults: int = 0) -> str:
    """Generate a text of random words, replacing `insults` of them with synthetic toxic terms."""
    words = generate_words(seed, n_words)
    for i, position in enumerate(random.Random(seed).sample(range(n_words), insults)):
        words[position] = ("zorblax", "quxwit!")[i % 2]
    return " ".join(words)


def generate_labelled_documents() -> tuple[list[tuple], list[tuple]]:
    """Generate documents and their toxicity labels. Every fifth document is toxic."""
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(150)]
    return [
        (doc_id, generate_text(doc_id, 80, 3 * toxic)) for doc_id, toxic in labels
    ], labels
