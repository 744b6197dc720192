"""Tests for winnowing-based decontamination, checked against brute-force n-gram matching."""

from __future__ import annotations

from random import Random
from unittest import mock

import duckdb
import numpy as np
import pytest

from starmill.llm import decontamination, queries
from starmill.llm.decontamination import drop_contaminated, find_contamination, winnow
from starmill.operators.joins import balanced_join
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_text,
    table,
    split_words,
)
from tests.support import assert_same_rows, collect_sorted_rows


def make_benchmark_df(spark, items):
    return table(spark, "item_id long, text string", items)


def expected_hits(text, items, window):
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, split_words(item_text)) for item_id, item_text in items
    ):
        size = min(window, len(item_words))
        ngrams = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
        } - {()}
        for start in (
            start
            for start in range(len(words))
            if tuple(words[start : start + size]) in ngrams
        ):
            hit_positions.update(range(start, start + size))
            matched_ids.add(str(item_id))
    return len(words), sorted(hit_positions), sorted(matched_ids)


def test_winnowing_downsamples_hashes_but_covers_every_window():
    selected_positions = winnow(
        np.random.default_rng(0).integers(2**62, size=10_000), 4
    )
    assert len(selected_positions) < 4300 and np.diff(selected_positions).max() <= 4


@pytest.mark.parametrize(("window", "vocabulary"), [(10, 2), (5, 4)])
def test_find_contamination_matches_brute_force(
    spark, salted_joins, window, vocabulary
):
    rng = Random(window)
    similar_words = ["abcdefgh1stuvwxyz", "abcdefgh2stuvwxyz"]
    items = [random_text(rng, size, vocabulary) for size in (4, 7, 9, 10, 11, 25, 40)]
    items = [
        *enumerate(
            [
                *items,
                "X",
                "École e\u0301cole",
                "w1 " * 30,
                None,
                "?!",
                similar_words[0],
            ],
            4,
        ),
        (4, items[0]),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *similar_words,
        "W1, " * 3000,
        *(random_text(rng, size, vocabulary) for size in range(80)),
    ]
    docs_df = documents(spark, [*enumerate(texts), (None, "x")])
    results = collect_by_id(
        find_contamination(
            docs_df, make_benchmark_df(spark, [*items, (None, "two spaces")]), window
        )
    )
    assert len(results) == len(texts)
    for doc_id, text in enumerate(texts):
        row = results[doc_id]
        hit_positions = [position for span in row.spans for position in range(*span)]
        assert (row.n_words, hit_positions, row.item_ids) == expected_hits(
            text, items, window
        ) and row.n_hit == len(hit_positions)


def test_drops_documents_with_ten_word_overlap_but_not_nine(spark):
    item_words = [f"q{i}" for i in range(30)]
    rows = [
        (start * 100 + size, " ".join(["a", *item_words[start : start + size]]))
        for start in range(21)
        for size in (9, 10)
    ]
    docs_df = documents(spark, [*rows, (9, None), (9, None)])
    clean_df = drop_contaminated(
        docs_df, make_benchmark_df(spark, [(1, "; ".join(item_words).upper())])
    )
    assert clean_df.columns == docs_df.columns and collect_sorted_rows(
        clean_df
    ) == collect_sorted_rows(docs_df.filter("doc_id % 100 = 9"))


def test_shared_preamble_does_not_cause_join_explosion(spark, salted_joins):
    preamble = " ".join(f"p{i}" for i in range(30))
    benchmark_df = make_benchmark_df(
        spark,
        [(item_id, f"{preamble} q{item_id} a{item_id}") for item_id in range(200)],
    )
    docs_df = documents(
        spark,
        [
            *((doc_id, f"d{doc_id} {preamble} end") for doc_id in range(50)),
            (50, "clean"),
        ],
    )
    join_row_counts = []

    def join_and_count(*args):
        joined_df = balanced_join(*args)
        join_row_counts.append(joined_df.count())
        return joined_df

    with mock.patch.object(decontamination, "balanced_join", join_and_count):
        results = collect_by_id(find_contamination(docs_df, benchmark_df))
        clean_docs = collect_by_id(drop_contaminated(docs_df, benchmark_df))
    assert {(row.n_hit, len(row.item_ids)) for row in results.values()} == {
        (30, 200),
        (0, 0),
    } and list(clean_docs) == [50]
    assert max(join_row_counts) < 50 * 30 * 2


def test_empty_tables_have_no_hits(spark):
    assert collect_sorted_rows(
        find_contamination(documents(spark, [(1, "a b")]), make_benchmark_df(spark, []))
    ) == [(1, 2, 0, [], [])]
    assert (
        find_contamination(
            documents(spark, []), make_benchmark_df(spark, [(1, "a b")])
        ).collect()
        == []
    )


def test_benchmark_overlap_matches_reference_sql(spark, sample):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{sample}/{name}.parquet'")
    actual = queries.benchmark_overlap(spark, sample).collect()
    assert_same_rows(actual, connection.sql(queries.BENCHMARK_OVERLAP_SQL).fetchall())
    assert any(row.contaminated for row in actual)
