"""Tests for encoding, wavelet-matrix shards and packing against the tokenizers library and brute-force references."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from xxhash import xxh64_digest

from starmill.llm import queries
from starmill.llm.packing import BestFitPacker, assemble_sequences, pack_documents
from starmill.llm.token_shards import TokenShards, write_token_shards
from starmill.llm.tokens import Encoder, resolve_tokenizer_path
from starmill.llm.wavelet import WaveletMatrix
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, read_stored_rows
from tests.support import largest_task_share, collect_sorted_rows

WORD_BPE = resolve_tokenizer_path(queries.TOKENIZER)
TOKENIZER_EDGE_CASE_CHARS = "aAJsStl09 \n\t.,'!)\"<|>é\u030c\u00a0Σ"
library = cache(Tokenizer.from_file)
encoder = cache(Encoder)


def reference_token_ids(text, path=WORD_BPE, end_id=2):
    return [*library(path).encode(text or "", add_special_tokens=False).ids, end_id]


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def place_in_shards(row):
    return row[0], int.from_bytes(
        xxh64_digest((row[1] or "").encode(), 42), signed=True
    )


def make_skewed_id_df(spark):
    """Create 9,000 rows in 40 partitions, with every third row sharing the same ``doc_id``."""
    return spark.range(0, 9000, 1, 40).selectExpr(
        "if(id % 3 = 0, 4500, id) AS doc_id", "'some words' AS text"
    )


def encode_texts(texts, path=WORD_BPE, end_id=2):
    ids, offsets = encoder(path).encode(
        pa.array([text or "" for text in texts]), end_id
    )
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("name", [queries.TOKENIZER, "byte_bpe_50k.json"])
def test_edge_case_token_ids_match_library(name):
    path = resolve_tokenizer_path(name)
    assert encode_texts(EDGE_CASE_TEXTS, path, 70_000) == [
        reference_token_ids(text, path, 70_000) for text in EDGE_CASE_TEXTS
    ]


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.text(
            st.sampled_from(TOKENIZER_EDGE_CASE_CHARS) | st.characters(codec="utf-8")
        ),
        min_size=1,
    )
)
def test_per_word_encoding_matches_library(texts):
    assert encode_texts(texts) == [reference_token_ids(text) for text in texts]


@pytest.mark.parametrize(
    ("length", "alphabet"), [(1, 1), (63, 2), (512, 7), (1025, 300), (5000, 70_000)]
)
def test_wavelet_matrix_queries_match_plain_array(length, alphabet):
    ids = np.random.default_rng(length).integers(alphabet, size=length, dtype=np.uint32)
    matrix = WaveletMatrix.of(ids)
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(length)).tolist()
        == ids.tolist()
    )
    for token in {*ids[:5].tolist(), 0, alphabet, 1 << 20}:
        positions = np.flatnonzero(ids == token)
        assert all(
            matrix.rank(token, stop) == sum(positions < stop)
            for stop in (0, length // 2, length)
        )
        assert (
            matrix.select(token, np.arange(len(positions))).tolist()
            == positions.tolist()
        )


def test_shards_round_trip_and_support_token_search(spark, tmp_path, as_if_large):
    rng = Random(1)
    rows = [
        *enumerate(EDGE_CASE_TEXTS + [random_text(rng, 40) for _ in range(60)], -5),
        (7, "again"),
        (7, "again"),
    ]
    encoded_docs = [
        (doc_id, reference_token_ids(text))
        for doc_id, text in sorted(rows, key=place_in_shards)
    ]
    starts = accumulate((len(ids) for _, ids in encoded_docs), initial=0)
    corpus = [
        (token, doc_id, offset)
        for doc_id, ids in encoded_docs
        for offset, token in enumerate(ids)
    ]

    folder = str(tmp_path / "token shards")
    write_token_shards(
        documents(spark, [*rows[::-1], (None, "no id")]),
        folder,
        WORD_BPE,
        2,
        shard_tokens=900,
    )
    shards = TokenShards(spark, folder)
    assert shards.manifest().count() > 12
    assert collect_sorted_rows(shards.documents()) == [
        (doc_id, next(starts), len(ids), as_bytes(ids)) for doc_id, ids in encoded_docs
    ]
    counts = Counter(token for token, _, _ in corpus)
    (top_token, _), *_ = counts.most_common()
    assert dict(shards.count([2, top_token, 48_000]).collect()) == {
        2: counts[2],
        top_token: counts[top_token],
        48_000: 0,
    }
    assert collect_sorted_rows(shards.occurrences(top_token)) == [
        (pos, *row[1:]) for pos, row in enumerate(corpus) if row[0] == top_token
    ]
    assert collect_sorted_rows(
        shards.tokens_at(spark.range(-3, len(corpus) + 3).toDF("position"))
    ) == [(pos, *row) for pos, row in enumerate(corpus)]
    with pytest.raises(FileExistsError):
        write_token_shards(documents(spark, rows), folder, WORD_BPE, 2)


def test_skewed_id_is_split_across_shards(spark, tmp_path, as_if_large):
    shards = write_token_shards(
        make_skewed_id_df(spark), str(tmp_path / "shards"), WORD_BPE, 2
    )
    assert max(row.n_docs for row in shards.manifest().collect()) < 9000 / 5
    written_rows = shards.documents().orderBy("start").collect()
    assert [row.doc_id for row in written_rows] == sorted(
        doc_id if doc_id % 3 else 4500 for doc_id in range(9000)
    )


def test_empty_input_produces_no_shards_or_chunks(spark, tmp_path):
    assert (
        write_token_shards(documents(spark, []), str(tmp_path / "none"), WORD_BPE, 2)
        .documents()
        .isEmpty()
    )
    assert pack_documents(documents(spark, []), WORD_BPE, 2).isEmpty()


def test_shard_job_round_trips_every_document(spark, sample):
    tokens_by_doc = {
        doc_id: reference_token_ids(text)
        for doc_id, text in sorted(
            read_stored_rows(sample, "documents", "doc_id", "text")
        )
    }
    starts = accumulate(map(len, tokens_by_doc.values()), initial=0)
    expected = [
        (doc_id, next(starts), len(ids), zlib.crc32(as_bytes(ids)))
        for doc_id, ids in tokens_by_doc.items()
    ]
    assert collect_sorted_rows(queries.tokenize_to_shards(spark, sample)) == expected


@pytest.mark.parametrize("capacity", [1, 8, 100])
def test_segment_tree_finds_best_fit_sequence(capacity):
    rng = Random(capacity)
    packer = BestFitPacker(capacity)
    sequence_lengths = defaultdict(int)
    for length in (rng.randint(1, capacity) for _ in range(400)):
        best_fit_length = max(
            (size for size in sequence_lengths.values() if size + length <= capacity),
            default=0,
        )
        sequence_id, offset = packer.place(length)
        assert offset == sequence_lengths[sequence_id] == best_fit_length
        sequence_lengths[sequence_id] += length


def assert_contiguous_packing(chunks, capacity):
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= capacity
    return sum(sequence_lengths.values()) / (capacity * len(sequence_lengths))


def test_packing_splits_only_long_documents_and_preserves_tokens(spark):
    rng = Random(2)
    rows = [
        *enumerate(
            EDGE_CASE_TEXTS + [random_text(rng, rng.randint(1, 30)) for _ in range(200)]
        ),
        *[(7, "again")] * 3,
    ]
    packed_df = pack_documents(
        documents(spark, [*rows, (None, "no id")]),
        WORD_BPE,
        2,
        64,
        documents_per_group=70,
    )
    chunks = packed_df.collect()
    expected = [
        (
            doc_id,
            start,
            len(ids[start : start + 64]),
            len(ids),
            as_bytes(ids[start : start + 64]),
        )
        for doc_id, ids in (
            (doc_id, reference_token_ids(text)) for doc_id, text in rows
        )
        for start in range(0, len(ids), 64)
    ]
    assert sorted(chunk[:5] for chunk in chunks) == sorted(expected)
    assert assert_contiguous_packing(chunks, 64) > 0.95
    assert collect_sorted_rows(packed_df) == collect_sorted_rows(
        pack_documents(documents(spark, rows[::-1], 1), WORD_BPE, 2, 64, 70)
    )

    for sequence in assemble_sequences(packed_df, pad_id=9, capacity=64).collect():
        sequence_chunks = sorted(
            (chunk.offset, chunk.ids)
            for chunk in chunks
            if chunk.sequence_id == sequence.sequence_id
        )
        assert sequence.ids == b"".join(ids for _, ids in sequence_chunks) + as_bytes(
            [9] * (64 - sequence.n_tokens)
        )
        assert sequence.offsets == [offset for offset, _ in sequence_chunks]


def test_packing_distributes_skewed_id_across_tasks(spark, as_if_large):
    packed_df = pack_documents(
        make_skewed_id_df(spark), WORD_BPE, 2, 64, documents_per_group=100
    )
    assert largest_task_share(packed_df) < 0.25
    chunks = packed_df.collect()
    assert len(chunks) == 9000 and assert_contiguous_packing(chunks, 64) > 0.85


def test_packing_job_has_low_padding_overhead(spark, sample):
    chunks = queries.packing_layout(spark, sample).collect()
    tokens_by_doc = {
        doc_id: reference_token_ids(text)
        for doc_id, text in read_stored_rows(sample, "documents", "doc_id", "text")
    }
    assert assert_contiguous_packing(chunks, 4096) > 0.99
    assert sum(chunk.length for chunk in chunks) == sum(
        map(len, tokens_by_doc.values())
    )
    assert all(
        c.ids_crc32
        == zlib.crc32(as_bytes(tokens_by_doc[c.doc_id][c.start : c.start + c.length]))
        for c in chunks
    )
