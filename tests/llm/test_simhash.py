"""Tests for SimHash fingerprints and anchor-point clustering against a brute-force reference."""

from __future__ import annotations

import re
from random import Random
from unittest import mock

import pytest
from pyspark.sql.functions import create_map
from xxhash import xxh64_intdigest

from starmill.llm import anchors, queries
from starmill.llm.simhash import drop_near_duplicates, _deduplicate_representatives
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    lower_ascii,
    random_text,
    read_stored_rows,
)
from tests.support import largest_task_share, get_physical_plan, collect_sorted_rows


def expected_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def expected_groups(fingerprints, max_distance):
    groups = []
    for value in set(fingerprints):
        linked_groups = [
            group
            for group in groups
            if any((value ^ other).bit_count() <= max_distance for other in group)
        ]
        groups = [group for group in groups if group not in linked_groups] + [
            frozenset([value]).union(*linked_groups)
        ]
    return groups


def expected_rows(rows):
    fingerprints = [(doc_id, expected_fingerprint(text)) for doc_id, text in rows]
    group_by_fingerprint = {
        value: group
        for group in expected_groups([value for _, value in fingerprints], 4)
        for value in group
    }
    min_id_by_group = {
        group_by_fingerprint[value]: doc_id
        for doc_id, value in sorted(fingerprints, reverse=True)
    }
    return sorted(
        (doc_id, f"{value:016x}", min_id_by_group[group_by_fingerprint[value]])
        for doc_id, value in fingerprints
    )


def flip_bits(value, bits):
    return value ^ sum(1 << bit for bit in bits)


def make_fingerprints_df(spark, values):
    return spark.createDataFrame(
        [(value - (value >> 63 << 64),) for value in values], "fingerprint long"
    )


@pytest.mark.parametrize(
    ("distance", "parts", "lot_size"),
    [(0, 2, 99), (3, 2, 99), (4, 2, 99), (4, 3, 2), (7, 4, 99)],
)
def test_anchor_clustering_matches_brute_force(spark, distance, parts, lot_size):
    rng, values = Random(distance), set()
    for _ in range(300):
        value = rng.getrandbits(64)
        for num_flips in (0, distance, distance, distance + 1):
            values.add(value := flip_bits(value, rng.sample(range(64), num_flips)))
    components_df = anchors.cluster_fingerprints(
        make_fingerprints_df(spark, values),
        distance,
        anchors.split_code(distance, parts),
        lot_size,
    )
    groups = {}
    for value, component in components_df.collect():
        groups.setdefault(component, set()).add(value % 2**64)
    assert set(map(frozenset, groups.values())) == {
        group for group in expected_groups(values, distance) if len(group) > 1
    }


def test_graph_is_contracted_when_edges_exceed_task_limit(spark):
    chain_df = make_fingerprints_df(
        spark, [(1 << bits) - 1 for bits in range(0, 65, 4)]
    )
    with mock.patch.object(anchors, "LINKS_PER_TASK", 5):
        rows = anchors.cluster_fingerprints(
            chain_df, 4, anchors.split_code(4, 3)
        ).collect()
    assert len(rows) == 17 and len({row.component for row in rows}) == 1


def test_skewed_anchor_is_distributed_across_tasks(spark, as_if_large):
    skewed_df = spark.range(4000).selectExpr(
        "7L AS anchor", "id AS fingerprint", "true AS home"
    )
    assert (
        largest_task_share(
            anchors._partition_by_cell(skewed_df, 250).repartition("cell")
        )
        < 0.25
    )


def test_large_corpora_use_code_with_more_anchors():
    assert [len(anchors.choose_code(4, count)) for count in (10**5, 10**10)] == [3, 2]
    with pytest.raises(ValueError, match="distance"):
        anchors.choose_code(8, 1)


def test_groups_and_deduplicates_edge_case_rows(spark, salted_joins):
    rng = Random(4)
    original = random_text(rng, 2000)
    texts = [
        *EDGE_CASE_TEXTS,
        original.upper(),
        f"{original} more",
        random_text(rng, 70_000),
        *[original] * 20,
    ]
    rows = [*enumerate(texts), (3, "x")]
    docs = documents(spark, [*rows, (None, "no id")])
    actual = [
        (doc_id, f"{value % 2**64:016x}", group)
        for doc_id, value, group in collect_sorted_rows(
            _deduplicate_representatives(docs)
        )
    ]
    assert actual == expected_rows(rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [row[0] for row in collect_sorted_rows(deduplicated_df)] == [
        0,
        *range(3, 11),
        12,
    ]


def test_rows_with_same_id_are_deduplicated_by_text(spark):
    rng = Random(5)
    first, second, third = (random_text(rng, 200) for _ in range(3))
    rows = [
        (1, first),
        (2, first),
        (2, second),
        (2, second.upper()),
        (2, third),
        (3, third),
    ]
    results = [
        collect_sorted_rows(
            drop_near_duplicates(
                docs.withColumn("tags", create_map("doc_id", "text"))
            ).select("doc_id", "text")
        )
        for docs in (documents(spark, rows, 1), documents(spark, rows[::-1]))
    ]
    assert results[0] == results[1]
    assert sorted((doc_id, text.lower()) for doc_id, text in results[0]) == sorted(
        [(1, first), (2, second), (2, third)]
    )


def test_dropping_few_duplicates_does_not_shuffle_text(spark):
    deduplicated_df = drop_near_duplicates(
        documents(spark, [(1, "a b"), (2, "A B"), (3, "c d")])
    )
    assert [row[0] for row in collect_sorted_rows(deduplicated_df)] == [
        1,
        3,
    ] and "hashpartitioning" not in get_physical_plan(deduplicated_df)


def test_empty_input_produces_no_groups(spark):
    assert _deduplicate_representatives(documents(spark, [])).collect() == []


def test_near_duplicate_job_groups_every_document(spark, sample):
    expected = expected_rows(read_stored_rows(sample, "documents", "doc_id", "text"))
    assert collect_sorted_rows(queries.near_duplicate_groups(spark, sample)) == expected
