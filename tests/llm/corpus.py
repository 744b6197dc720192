"""Small test corpora and helpers. All texts, names and numbers are synthetic."""

from __future__ import annotations

import re
import string
from random import Random

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "It's 100.0% O'Neil's, isn't it?! (Yes.) \"No\"...'s 0 00",
    "ÉCOLE École e\u0301cole J\u030c Σ ΟΔΟΣ İ ǅ ß",
    "日本語のテキスト 😀 a\u00a0b\u2028c \x00\x1c\x85 \u0301.",
    "a<|endoftext|>B <|ENDOFTEXT|> <|startoftext|>.",
    "  two  spaces▁and a mark ",
    "long" * 3000,
]
# Column names that operators use for their output and intermediate results.
CONFLICTING_COLUMNS = (
    "start",
    "ids",
    "score",
    "found",
    "fingerprint",
    "spans",
    "group",
    "block",
    "leaf",
    "content",
    "_salt",
)


def table(spark, schema, rows, num_partitions=3):
    """Create a partitioned DataFrame from ``rows``, with extra columns to expose name collisions."""
    extra_columns = {name: lit("extra") for name in CONFLICTING_COLUMNS}
    return spark.createDataFrame(
        spark.sparkContext.parallelize(list(rows), num_partitions), schema
    ).withColumns(extra_columns)


def documents(spark, rows, num_partitions=3):
    """Create a DataFrame from (doc_id, text) pairs."""
    return table(spark, "doc_id long, text string", rows, num_partitions)


def random_text(rng: Random, num_words: int, vocab_size: int = 5000) -> str:
    """Generate a text of ``num_words`` random words."""
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def lower_ascii(text):
    """Lowercase ASCII letters only, treating null as an empty string."""
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def split_words(text):
    """Tokenize text into runs of lowercased ASCII letters, digits and non-ASCII characters."""
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def read_stored_rows(folder, table_name, *columns):
    """Read the given columns of a Parquet table as a list of tuples."""
    values = (
        pq.read_table(f"{folder}/{table_name}.parquet", columns=list(columns))
        .to_pydict()
        .values()
    )
    return list(zip(*values, strict=True))


def collect_by_id(df):
    """Collect a DataFrame into a dict keyed by its first column, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}
