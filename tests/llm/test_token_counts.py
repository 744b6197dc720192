"""Tests for Viterbi token counting against the unigram models of the tokenizers and SentencePiece libraries."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from starmill.llm import queries
from starmill.llm.token_counts import (
    UnigramCounter,
    count_tokens,
    read_vocabulary,
    make_sentencepiece_splitter,
    make_tokenizer_splitter,
)
from starmill.llm.tokens import resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, read_stored_rows
from tests.support import collect_sorted_rows

PIECES = resolve_tokenizer_path(queries.SENTENCEPIECE_MODEL)
# Some sums of these scores tie exactly, while others differ only by floating-point rounding.
SCORES = [-0.1, -0.2, -0.3, -1.0, -2.0]


def unigram_tokenizer(scores, byte_fallback):
    reserved_tokens = ["<unk>", *(f"<0x{byte:02X}>" for byte in range(256))]
    tokenizer = Tokenizer(
        models.Unigram(
            [*((token, 0.0) for token in reserved_tokens), *scores.items()],
            0,
            byte_fallback,
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    return tokenizer


def whole_text_tokenizer(scores, byte_fallback):
    """Build a tokenizer that marks the start of the text and spaces like SentencePiece, without pre-tokenization."""
    tokenizer = unigram_tokenizer(scores, byte_fallback)
    tokenizer.normalizer = normalizers.Sequence(
        [normalizers.Prepend("▁"), normalizers.Replace(" ", "▁")]
    )
    tokenizer.pre_tokenizer = None
    return tokenizer


def expected_counts(tokenizer, rows):
    return sorted(
        (doc_id, len(tokenizer.encode(text or "")), len((text or "").encode()))
        for doc_id, text in rows
    )


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("▁abé", min_size=1, max_size=4), st.sampled_from(SCORES), min_size=1
    ),
    st.lists(st.text(" ▁abé日", max_size=14), min_size=1),
    st.booleans(),
)
def test_counts_match_library_for_ties_and_unknown_characters(
    scores, texts, byte_fallback
):
    tokenizer = unigram_tokenizer(scores, byte_fallback)
    counts = UnigramCounter(scores, byte_fallback).count(
        make_tokenizer_splitter(tokenizer)(pa.array(texts))
    )
    assert counts.tolist() == [len(tokenizer.encode(text)) for text in texts]


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("▁abé", min_size=1, max_size=4),
        st.sampled_from([-1.0, -2.0, -3.0]),
        min_size=1,
    ),
    st.lists(st.text(" ▁abé日", max_size=14), min_size=1),
    st.booleans(),
)
def test_splitting_at_word_boundaries_preserves_counts(scores, texts, byte_fallback):
    tokenizer = whole_text_tokenizer(scores, byte_fallback)
    words = make_sentencepiece_splitter(tokenizer.normalizer.normalize_str, scores)(
        pa.array(texts)
    )
    assert UnigramCounter(scores, byte_fallback).count(words).tolist() == [
        len(tokenizer.encode(t)) for t in texts
    ]


@pytest.mark.parametrize("squeezes_spaces", [False, True])
def test_counts_respect_sentencepiece_normalization(spark, tmp_path, squeezes_spaces):
    # Later protobuf fields override earlier ones: set the model type to unigram and set remove_extra_whitespaces.
    path = tmp_path / "unigram.model"
    path.write_bytes(
        Path(PIECES).read_bytes()
        + b"\x12\x02\x18\x01"
        + b"\x1a\x02\x20"
        + bytes([squeezes_spaces])
    )
    model = SentencePieceProcessor(model_file=str(path))
    texts = [
        "plain words",
        " a leading space",
        "runs   of    spaces",
        "trailing  ",
        "日本語 😀",
        "two\nlines",
    ]
    actual = collect_sorted_rows(
        count_tokens(documents(spark, enumerate(texts)), str(path))
    )
    assert [row[1] for row in actual] == [
        len(model.nbest_encode(text, nbest_size=2)[0]) for text in texts
    ]


def test_tie_break_prefers_longest_last_token_over_fewest_tokens():
    scores = {"a": -1.0, "b": -1.0, "cd": -1.0, "abc": -2.0, "d": -1.0}
    assert UnigramCounter(scores, False).count_word("abcd") == 3


def test_counts_edge_case_rows_with_both_model_formats(spark, tmp_path):
    tokenizer = whole_text_tokenizer(*read_vocabulary(PIECES))
    tokenizer.save(str(tmp_path / "unigram.json"))
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "x")]
    for path in (PIECES, str(tmp_path / "unigram.json")):
        assert collect_sorted_rows(
            count_tokens(documents(spark, [*rows, (None, "no id")]), path)
        ) == expected_counts(tokenizer, rows)
    assert count_tokens(documents(spark, []), PIECES).isEmpty()


@pytest.mark.parametrize(
    "splitter",
    [
        None,
        pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.Metaspace()]
        ),
    ],
    ids=["whole texts", "words"],
)
def test_counts_use_saved_normalizer_and_pre_tokenizer(spark, tmp_path, splitter):
    tokenizer = unigram_tokenizer(*read_vocabulary(PIECES))
    path = str(tmp_path / "unigram.json")
    tokenizer.normalizer = normalizers.Sequence(
        [normalizers.NFKC(), normalizers.Lowercase()]
    )
    tokenizer.pre_tokenizer = splitter
    tokenizer.save(path)
    rows = list(enumerate([*EDGE_CASE_TEXTS, "ＦＵＬＬ width ﬁgures ½"]))
    assert collect_sorted_rows(
        count_tokens(documents(spark, rows), path)
    ) == expected_counts(tokenizer, rows)


def test_rejects_model_without_scores():
    with pytest.raises(ValueError, match="BPE"):
        read_vocabulary(resolve_tokenizer_path(queries.TOKENIZER))


def test_token_count_job_covers_every_document(spark, sample):
    expected = expected_counts(
        whole_text_tokenizer(*read_vocabulary(PIECES)),
        read_stored_rows(sample, "documents", "doc_id", "text"),
    )
    assert collect_sorted_rows(queries.document_token_counts(spark, sample)) == expected
