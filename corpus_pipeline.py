"""Preprocess raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the corpus table directory. All stages except
the last preserve their input columns, including any extras. Every stage drops rows with a null ``doc_id`` and
returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from starmill.llm.decontamination import drop_contaminated
from starmill.llm.language import filter_by_language, train_language_model
from starmill.llm.packing import pack_documents
from starmill.llm.pii.redaction import redact_pii_spans
from starmill.llm.queries import EOS_ID, TOKENIZER, read_corpus_table, is_held_out
from starmill.llm.simhash import drop_near_duplicates
from starmill.llm.tokens import resolve_tokenizer_path
from starmill.storage.scratch import materialize_with_cleanup


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents and drop documents with no detected language.

    Documents whose text is null or has no letters are dropped. A null ``lang`` only excludes a document from
    training, but if the training set is empty, all documents are dropped. Duplicate rows are preserved.
    """
    return filter_by_language(docs, train_language_model(docs.filter(~is_held_out())))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts without words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram of a benchmark item, or all of a shorter item. Null texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with tags and recompute ``n_chars``. Null text stays null and gets a null ``n_chars``."""
    return redact_pii_spans(docs).withColumn("n_chars", length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position. Null or empty text yields only EOS."""
    return pack_documents(docs, resolve_tokenizer_path(TOKENIZER), EOS_ID).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", redact),
    ("packing", pack),
]


def _run_stages(spark: SparkSession, sf_dir: str, num_stages: int) -> DataFrame:
    if not num_stages:
        return read_corpus_table(spark, sf_dir, "documents")
    _, stage = STAGES[num_stages - 1]
    return materialize_with_cleanup(
        spark, lambda: stage(spark, _run_stages(spark, sf_dir, num_stages - 1), sf_dir)
    )


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet in the shared directory.

    Each output is deleted once the next stage completes, so at most two copies of the corpus are stored at a time.
    """
    return _run_stages(spark, sf_dir, len(STAGES))
