"""Tests for the corpus pipeline, running each stage on the output of the previous one."""

from __future__ import annotations

from random import Random

import pytest

import corpus_pipeline
from starmill.storage import filesystem
from starmill.storage.scratch import application_scratch_path, materialize
from tests.llm.corpus import random_text, table
from tests.support import collect_sorted_rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = "which of these ten words must never be trained on at all"


@pytest.fixture
def folder(spark, tmp_path):
    table(spark, "item_id long, text string", [(1, PASSAGE)]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_stages_filter_targeted_rows_and_preserve_clean_documents(spark, folder):
    rng = Random(6)
    clean_texts = [random_text(rng, size) for size in (900, 40, 5, 30_000)]
    # The email address is synthetic.
    dirty_texts = [
        None,
        "",
        "12 34",
        clean_texts[0],
        f"{clean_texts[0]} more",
        f"{random_text(rng, 50)} {PASSAGE}",
        "ask jo@example.org",
    ]
    rows = [
        (doc_id, text, "xx", "web", len(text or ""))
        for doc_id, text in enumerate(clean_texts + dirty_texts)
    ]
    rows = [
        *rows,
        rows[1],
        (11, "no label here", None, None, None),
        (None, "no id", "xx", "web", 5),
    ]
    docs = table(spark, SCHEMA, rows)
    docs.write.parquet(f"{folder}/documents.parquet")

    results, input_dtypes = {}, docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, folder))
        results[name] = collect_sorted_rows(docs)
    ids_by_stage = {
        name: [row[0] for row in result] for name, result in results.items()
    }
    assert ids_by_stage["language_id"] == [0, 1, 1, 2, 3, 7, 8, 9, 10, 11]
    assert ids_by_stage["near_dedup"] == [0, 1, 2, 3, 9, 10, 11]
    assert (
        ids_by_stage["decontamination"]
        == sorted(set(ids_by_stage["packing"]))
        == [0, 1, 2, 3, 10, 11]
    )
    redacted_texts = [*clean_texts, "ask <EMAIL>", "no label here"]
    assert [(row[1], row[4]) for row in results["pii"]] == [
        (text, len(text)) for text in redacted_texts
    ]
    assert collect_sorted_rows(corpus_pipeline.run(spark, folder)) == results["packing"]


def test_empty_input_produces_empty_output(spark, folder):
    table(spark, SCHEMA, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []


def test_only_final_result_remains_in_scratch_directory(spark, folder):
    table(spark, SCHEMA, [(0, "some plain words", "xx", "web", 16)]).write.parquet(
        f"{folder}/documents.parquet"
    )
    scratch_dir = application_scratch_path(spark, "any").rpartition("/")[0]
    initial_count = len(filesystem.list_names(spark, f"{scratch_dir}/{{rows,step}}-*"))
    assert corpus_pipeline.run(spark, folder).count() == 1
    assert (
        len(filesystem.list_names(spark, f"{scratch_dir}/{{rows,step}}-*"))
        == initial_count + 1
    )
