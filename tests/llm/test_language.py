"""Tests for language identification: byte-level CNN gradients, held-out accuracy and edge cases."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest

from starmill.llm import queries
from starmill.llm.byte_cnn import (
    PAD_BYTE,
    STRIDE,
    WINDOW_SIZE,
    ByteConvNet,
    split_into_windows,
    softmax,
)
from starmill.llm.language import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    read_stored_rows,
    table,
)
from tests.support import collect_sorted_rows

# Training examples for two synthetic languages.
LABELLED = [
    (n, f"{word} " * (5 + n), lang)
    for n in range(20)
    for word, lang in (("kala", "ka"), ("zümü", "zu"))
]
SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        table(spark, SCHEMA, [*LABELLED, (1, None, "ka"), (2, "kala", None)]), steps=60
    )


def test_windows_cover_every_byte_once():
    texts = ["", "a", "b" * STRIDE, "c" * (STRIDE + 1), "é" * 500]
    windows, text_indices, weights = split_into_windows(pa.array(texts))
    for index, text in enumerate(texts):
        assert (
            windows[text_indices == index, :STRIDE].tobytes().rstrip(bytes([PAD_BYTE]))
            == text.encode()
        )
        assert weights[text_indices == index].sum() == pytest.approx(1)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    float64_params = [
        param.astype(float) for param in ByteConvNet.untrained(3, 2, rng).parameters
    ]
    *kernels, filter_bias, weights, class_bias = float64_params
    network = ByteConvNet(kernels, filter_bias, weights, class_bias)
    windows = rng.integers(256, size=(6, WINDOW_SIZE), dtype=np.uint8)
    labels = np.arange(6) % 3

    def compute_loss():
        return -np.log(softmax(network.logits(windows))[np.arange(6), labels]).mean()

    for param, gradient in zip(
        network.parameters, network.gradients(windows, labels), strict=True
    ):
        direction = rng.normal(size=param.shape)
        base_loss = compute_loss()
        param += 1e-8 * direction
        assert (compute_loss() - base_loss) / 1e-8 == pytest.approx(
            (gradient * direction).sum(), abs=1e-5
        )


def test_classifies_held_out_documents_accurately(spark, sample):
    predictions = collect_by_id(queries.document_languages(spark, sample))
    labels = dict(read_stored_rows(sample, "documents", "doc_id", "lang"))
    assert {doc_id: row.held_out for doc_id, row in predictions.items()} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in labels
    }
    assert (
        np.mean(
            [
                row.lang_pred == labels[doc_id]
                for doc_id, row in predictions.items()
                if row.held_out
            ]
        )
        > 0.98
    )
    assert all(0 <= row.score <= 1 for row in predictions.values())


def test_filter_rejects_unknown_scripts_and_keeps_known_languages(spark, sample):
    docs_df = queries.read_corpus_table(spark, sample, "documents")
    trained_model = train_language_model(docs_df.filter(~queries.is_held_out()))
    unknown_script_texts = [
        "Это совсем другой язык, и его никто не учил. " * 9,
        "これは誰も教えていない別の言語です。" * 9,
    ]
    assert filter_by_language(
        documents(spark, enumerate(unknown_script_texts)), trained_model
    ).isEmpty()
    assert filter_by_language(docs_df, trained_model).count() == docs_df.count()


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = [*EDGE_CASE_TEXTS, "123 !?"]
    predictions = collect_by_id(
        identify_languages(documents(spark, [*enumerate(texts), (None, "kala")]), model)
    )
    has_letter = [any(map(str.isalpha, text or "")) for text in texts]
    assert [
        predictions[index].lang_pred in ("ka", "zu")
        for index in range(len(predictions))
    ] == has_letter
    assert {
        predictions[index][1:] for index in range(len(texts)) if not has_letter[index]
    } == {("und", 0)}


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    rows = [(1, "kala " * 2000 + "zümü " * 1_000_000)] * 2
    assert [
        row.lang_pred
        for row in identify_languages(documents(spark, rows), model).collect()
    ] == ["zu", "zu"]


def test_training_is_independent_of_row_order_and_ids(spark):
    first_model, second_model = (
        train_language_model(
            table(spark, SCHEMA, rows, num_partitions), max_examples=10, steps=3
        )
        for rows, num_partitions in (
            (LABELLED, 1),
            ([(0, *row[1:]) for row in LABELLED[::-1]], 4),
        )
    )
    assert all(
        map(
            np.array_equal,
            first_model.network.parameters,
            second_model.network.parameters,
        )
    )


def test_filtering_keeps_all_columns(spark, model):
    docs_df = documents(
        spark, [(1, "kala kala"), (2, "zümü zümü"), (3, None), (4, "42")]
    )
    assert collect_sorted_rows(
        filter_by_language(docs_df, model)
    ) == collect_sorted_rows(docs_df.filter("doc_id < 3"))
    assert collect_sorted_rows(
        filter_by_language(docs_df, model, ["zu"])
    ) == collect_sorted_rows(docs_df.filter("doc_id = 2"))


def test_handles_empty_training_set_and_empty_input(spark, model):
    empty_model = train_language_model(table(spark, SCHEMA, []))
    assert collect_sorted_rows(
        identify_languages(documents(spark, [(1, "kala")]), empty_model)
    ) == [(1, "und", 0)]
    assert identify_languages(documents(spark, []), model).isEmpty()
