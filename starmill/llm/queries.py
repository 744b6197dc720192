"""Jobs that run the operators on a folder of corpus tables, using production settings and returning compact results."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    get,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from starmill.llm.captures import assemble_captures, get_metadata_field
from starmill.llm.decontamination import find_contamination
from starmill.llm.language import identify_languages, train_language_model
from starmill.llm.licences import scan_licences
from starmill.llm.neighbours import find_nearest_neighbours
from starmill.llm.packing import pack_documents
from starmill.llm.pii.redaction import find_pii_spans
from starmill.llm.simhash import _deduplicate_representatives
from starmill.llm.token_counts import count_tokens
from starmill.llm.token_shards import write_token_shards
from starmill.llm.tokens import resolve_tokenizer_path
from starmill.llm.warc import PAGE_ID_FIELD, read_records, write_archives
from starmill.sources.tables import table_path
from starmill.storage.scratch import scratch_path

TOKENIZER = "word_bpe_49k.json"
EOS_ID = 2
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
# Pages have no capture timestamp, so use a fixed one to keep results deterministic.
CAPTURED_AT = datetime(2025, 6, 1)

# DuckDB SQL equivalent of ``benchmark_overlap`` that compares every word n-gram.
BENCHMARK_OVERLAP_SQL = r"""
WITH worded AS (
    SELECT is_item, id, coalesce(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'), []) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), sized AS (
    SELECT *, least(len(words), 10) AS size FROM worded WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, id, size, unnest(range(len(words) - size + 1)) AS start,
        unnest([array_to_string(words[i + 1:i + size], ' ') FOR i IN range(len(words) - size + 1)]) AS phrase
    FROM (FROM sized UNION ALL SELECT *, unnest((SELECT list(DISTINCT size) FROM sized)) FROM worded WHERE NOT is_item)
), hits AS (
    SELECT doc.id, item.id::VARCHAR AS item_id, unnest(range(doc.start, doc.start + doc.size)) AS word
    FROM windows doc JOIN windows item USING (phrase) WHERE item.is_item AND NOT doc.is_item
), totals AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id)) AS items FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM worded LEFT JOIN totals USING (id) WHERE NOT is_item
"""


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``benchmark``, ``embeddings`` or ``pages``."""
    return spark.read.parquet(table_path(folder, name))


def tokenize_to_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents as wavelet-matrix shards and read back each document's position, length and checksum."""
    docs = read_corpus_table(spark, folder, "documents")
    shards = write_token_shards(
        docs, scratch_path(spark, "shards"), resolve_tokenizer_path(TOKENIZER), EOS_ID
    )
    return shards.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def packing_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the documents into 4096-token sequences and return each chunk's location and token id checksum."""
    chunks = pack_documents(
        read_corpus_table(spark, folder, "documents"),
        resolve_tokenizer_path(TOKENIZER),
        EOS_ID,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens in each document's best-scoring segmentation under a SentencePiece vocabulary."""
    return count_tokens(
        read_corpus_table(spark, folder, "documents"),
        resolve_tokenizer_path(SENTENCEPIECE_MODEL),
    )


def is_held_out() -> Column:
    """Return a predicate for the third of the documents held out from language identification training."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language and flag whether it was held out from training."""
    docs = read_corpus_table(spark, folder, "documents")
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is divisible by 100."""
    vectors = read_corpus_table(spark, folder, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % 100 == 0), k=10
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the smallest id in its near-duplicate cluster."""
    clusters = _deduplicate_representatives(
        read_corpus_table(spark, folder, "documents")
    )
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report PII per document: counts by kind and a digest of strict matches, plus all spans as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_strict_spans(kind: str) -> Column:
        return (
            size(F.filter(strict_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    strict_spans = F.filter("spans", lambda span: span["strict"])
    return find_pii_spans(read_corpus_table(spark, folder, "documents")).select(
        "doc_id",
        *map(count_strict_spans, ("email", "ip", "card", "phone")),
        sha2(format_spans(strict_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, with a digest of the matched item ids."""
    overlap = find_contamination(
        read_corpus_table(spark, folder, "documents"),
        read_corpus_table(spark, folder, "benchmark"),
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages as WARC files, read them back as captures, and summarize each capture's payload."""
    archives = write_archives(
        read_corpus_table(spark, folder, "pages"),
        scratch_path(spark, "archives"),
        CAPTURED_AT,
    )
    return assemble_captures(read_records(archives, payloads=False)).select(
        get_metadata_field("metadata", PAGE_ID_FIELD).cast("long").alias("page_id"),
        coalesce("response.payload_bytes", "original.payload_bytes").alias(
            "payload_bytes"
        ),
        "response.payload_digest",
        "response.record_type",
        get_metadata_field("original.metadata", PAGE_ID_FIELD)
        .cast("long")
        .alias("refers_to"),
        "url",
        get("requests", 0)["start_line"].alias("request_line"),
    )


def licence_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's licence phrase positions, detected licences and highest template coverage."""

    def format_labels(labels: Column) -> Column:
        return array_join(array_sort(array_distinct(labels)), ",")

    return scan_licences(read_corpus_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        size("phrases").cast("long").alias("n_base"),
        array_min("phrases.start").alias("first_word"),
        array_max("phrases.start").alias("last_word"),
        format_labels(col("phrases.label")).alias("base_labels"),
        format_labels(concat("phrases.label", "spans.label")).alias("labels"),
        coalesce(array_max("spans.coverage"), lit(0.0)).alias("score"),
    )
