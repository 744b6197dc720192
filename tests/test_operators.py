"""Test generic operators against brute-force results on small random datasets with nulls, duplicates and hot keys."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import accumulate, combinations, pairwise
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from starmill.operators import cooccurrence, fuzzy, joins
from starmill.operators.clustering import refine_clusters
from starmill.operators.components import label_groups, build_shared_key_edges
from starmill.operators.cooccurrence import frequent_pairs
from starmill.operators.dedupe import first_per_key, filter_latest_delivery
from starmill.operators.fuzzy import build_near_match_edges, find_near_matches
from starmill.operators.history import collapse_to_versions, end_date_versions
from starmill.operators.hot_keys import find_hot_keys
from starmill.operators.joins import (
    balanced_join,
    lookup,
    lookup_as_of,
    lookup_dimensions,
)
from starmill.operators.numbering import number_rows, row_number_sql
from starmill.operators.overlap import missing_keys, overlap_summary
from starmill.operators.ranks import exact_percentiles, rank_descending, running_sums
from starmill.operators.tally import count_conditions, count_key_violations
from tests.support import (
    assert_same_rows,
    edit_distance,
    sort_rows,
    largest_task_share,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)


@pytest.fixture
def draw():
    return random.Random(7)


def nulls_first(values):
    return [(value is not None, value) for value in values]


def make_skewed_df(spark, hot_key, tasks=16):
    """Build a DataFrame of 80,000 rows, half of which have ``hot_key`` as their key."""
    key = (
        when(col("id") % 2 == 0, lit(hot_key)).otherwise(col("id") % 5000).cast("long")
    )
    return spark.range(0, 80_000, 1, tasks).select(key.alias("key"), "id")


def reference_connected_components(nodes, edges):
    """Return each node with the minimum node ID and size of its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return sort_rows(
        (node, min(members), len(members)) for node, members in components.items()
    )


def test_first_per_key_sorts_nulls_last_and_counts_all_rows(spark, draw):
    rows = [
        (
            draw.choice([None, 1, 2, 3]),
            draw.choice([None, 5, 6]),
            draw.choice([None, "a", "b"]),
        )
        for _ in range(30)
    ]
    df = spark.createDataFrame(rows, "key int, rank int, text string")
    counts = Counter(row[0] for row in rows)
    expected = [
        (*sort_rows(row for row in rows if row[0] == key)[0], count)
        for key, count in counts.items()
    ]
    assert_same_rows(
        first_per_key(
            df, ["key"], ["rank", "text"], [F.count("*").alias("n")]
        ).collect(),
        expected,
    )


def test_latest_delivery_keeps_duplicates_and_null_keys(spark):
    rows = [("a", 1), ("a", 2), ("a", 2), ("b", 1), (None, 1), (None, 2)]
    assert (
        collect_sorted_rows(
            filter_latest_delivery(
                spark.createDataFrame(rows, "key string, week int"), "key", "week"
            )
        )
        == rows[1:]
    )


def number_in_view(df, order, name):
    return df.sparkSession.sql(
        row_number_sql(df.sparkSession, "{rows}", order, name), rows=df
    )


@pytest.fixture(params=[number_rows, number_in_view])
def number(request):
    return request.param


@pytest.mark.parametrize("partitions", ["1", "3", "40"])
def test_row_numbers_follow_sort_order_for_any_partition_count(
    spark, draw, partitions, as_if_large, number
):
    rows = [
        (
            draw.choice([None, 7, draw.randrange(-(2**62), 2**62)]),
            draw.choice([None, *"abc"]),
        )
        for _ in range(900)
    ]
    with settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        numbered_rows = collect_sorted_rows(
            number(spark.createDataFrame(rows, "a long, b string"), ["a", "b"], "n")
        )
    assert numbered_rows == [
        (row_number, *row)
        for row_number, row in enumerate(sorted(rows, key=nulls_first), 1)
    ]


@pytest.mark.parametrize("size", [0, 1, 2])
def test_row_numbering_handles_empty_and_tiny_inputs(spark, size, as_if_large, number):
    assert collect_sorted_rows(number(spark.range(size), ["id"], "n")) == [
        (index + 1, index) for index in range(size)
    ]


def test_row_numbering_avoids_skew_on_hot_leading_key(spark, as_if_large, number):
    assert (
        largest_task_share(number(make_skewed_df(spark, None), ["key", "id"], "n"))
        < 0.3
    )


def test_row_numbering_avoids_skew_on_duplicate_rows(spark, as_if_large):
    numbered_df = number_rows(make_skewed_df(spark, 6).select("key"), ["key"], "n")
    assert largest_task_share(numbered_df) < 0.3
    assert numbered_df.selectExpr("count(DISTINCT n)", "min(n)", "max(n)").first() == (
        80_000,
        1,
        80_000,
    )


def test_running_sums_accumulate_across_buckets(spark, draw):
    amounts = [draw.randrange(-50, 100) for _ in range(400)]
    positions = range(-200_000, 200_000, 1000)
    df = spark.createDataFrame(
        list(zip(positions, amounts, strict=True)), "place int, amount int"
    )
    sums = collect_sorted_rows(running_sums(df, "place", "amount"))
    assert [row[2:] for row in sums] == [
        (running_sum, sum(amounts)) for running_sum in accumulate(amounts)
    ]


def test_version_ends_one_day_before_next_start(spark, draw, as_if_large):
    starts = [
        None,
        *(datetime(2024, 1, day, hour) for day in (1, 2, 9) for hour in (0, 15)),
    ]
    rows = [
        (draw.choice([None, *"aaabc"]), draw.choice(starts), draw.choice([None, 1, 2]))
        for _ in range(150)
    ]
    expected = []
    for key in {row[0] for row in rows}:
        versions = sorted((row for row in rows if row[0] == key), key=nulls_first)
        for row, (_, next_start, _) in pairwise([*versions, (None, None, None)]):
            expected.append((*row, next_start and next_start.date() - timedelta(1)))
    df = spark.createDataFrame(rows, "key string, start timestamp_ntz, tie int")
    assert_same_rows(
        end_date_versions(df, col("key"), "start", ["tie"], "end").collect(), expected
    )


def test_reverting_to_previous_state_creates_new_version(spark):
    states = [
        (1, date(2024, 1, day), state)
        for day, state in zip((1, 3, 5, 7, 9), ("a", "a", None, None, "a"))
    ]
    df = spark.createDataFrame(states, "id int, day date, state string")
    assert collect_sorted_rows(collapse_to_versions(df, "id", "day", ["state"])) == [
        (1, 1, "a", date(2024, 1, 1), date(2024, 1, 4)),
        (1, 2, None, date(2024, 1, 5), date(2024, 1, 8)),
        (1, 3, "a", date(2024, 1, 9), None),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot_key", [None, 6, 9999])
def test_balanced_join_matches_plain_join(spark, as_if_large, how, hot_key):
    left_df = make_skewed_df(spark, hot_key)
    right_df = spark.range(0, 6000, 3).selectExpr(
        "int(id % 4500) AS key", "id AS value"
    )
    actual_df = balanced_join(left_df, right_df, "key", how)
    expected_df = left_df.join(right_df, "key", how)
    assert actual_df.columns == expected_df.columns
    checksum_exprs = ("count(*)", "sum(hash(*))")
    assert (
        actual_df.selectExpr(*checksum_exprs).first()
        == expected_df.selectExpr(*checksum_exprs).first()
    )


@pytest.mark.parametrize("hot_key", [None, 6])
def test_lookup_avoids_skew_on_hot_key(spark, as_if_large, hot_key):
    df = make_skewed_df(spark, hot_key)
    lookup_df = spark.range(5000).selectExpr("id AS key", "-id AS value")
    assert largest_task_share(df.join(lookup_df, "key", "left")) > 0.5
    assert largest_task_share(lookup(df, {"key": lookup_df})) < 0.25


def test_lookup_avoids_skew_on_single_partition_and_duplicate_rows(spark, as_if_large):
    lookup_tables = {"key": spark.range(5000).selectExpr("id AS key", "-id AS value")}
    assert (
        largest_task_share(lookup(make_skewed_df(spark, 6, tasks=1), lookup_tables))
        < 0.25
    )
    assert (
        largest_task_share(
            lookup(make_skewed_df(spark, 6).select("key"), lookup_tables)
        )
        < 0.3
    )


@pytest.mark.parametrize("hot_key", [None, 6])
def test_dimension_lookup_parallelism_scales_with_row_count(
    spark, salted_joins, hot_key
):
    fact_df = make_skewed_df(spark, hot_key)
    dim_df = spark.range(4000).selectExpr("id AS key", "-id AS value")
    with mock.patch.object(joins, "ROWS_PER_TASK", 2000):
        joined_df = lookup_dimensions(fact_df, {"key": dim_df})
    assert largest_task_share(joined_df) < 0.075
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        fact_df.join(dim_df, "key", "left")
    )


@pytest.mark.parametrize(
    "threshold, max_bytes, is_broadcast",
    [("30k", 200_000, True), ("30k", 100_000, False), ("1k", 200_000, False)],
)
def test_dimension_is_broadcast_only_within_size_limits(
    spark, threshold, max_bytes, is_broadcast
):
    fact_df = spark.range(80_000).toDF("key")
    dim_df = spark.range(5000).selectExpr("id AS key", "-id AS value")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        plan = get_physical_plan(lookup_dimensions(fact_df, {"key": dim_df}, max_bytes))
    assert ("BroadcastHashJoin" in plan, "ShuffledHashJoin" in plan) == (
        is_broadcast,
        not is_broadcast,
    )


def test_only_hot_keys_are_collected(spark):
    hot_keys = find_hot_keys(make_skewed_df(spark, 6), ["key", "id"])
    assert hot_keys["id"] == [] and [key.salts for key in hot_keys["key"]] == [
        pytest.approx(16, abs=2)
    ]


def test_balanced_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full join"):
        balanced_join(spark.range(1), spark.range(1), "id", "full")


def test_lookup_as_of_returns_latest_effective_version(spark, as_if_large):
    versions = [
        (6, 10, "first"),
        (6, 20, None),
        (6, 30, "third"),
        (6, None, "undated"),
        (1, 0, "one"),
        (None, 0, "x"),
    ]
    df = make_skewed_df(spark, 6).selectExpr(
        "nullif(key, 3) AS key", "nullif(id % 41, 40) AS day"
    )
    history_df = spark.createDataFrame(versions, "key long, since long, v string")
    joined_df = lookup_as_of(df, history_df, "key", "day", "since")

    def get_value_as_of(key, day):
        key_versions = [
            (valid_from, v)
            for k, valid_from, v in versions
            if None not in (key, day, valid_from) and k == key
        ]
        candidates = [
            (valid_from, v) for valid_from, v in key_versions if valid_from <= day
        ]
        return max(candidates)[1] if candidates else None

    expected = [
        (key, day, get_value_as_of(key, day), count)
        for key, day, count in df.groupBy("key", "day").count().collect()
    ]
    assert_same_rows(joined_df.groupBy("key", "day", "v").count().collect(), expected)
    assert largest_task_share(joined_df) < 0.25


def test_overlap_counts_keys_and_rows(spark):
    left_df, right_df = (
        spark.createDataFrame(keys, "int")
        for keys in ([1, 1, 2, 3, None], [1, 1, 2, 4, None])
    )
    assert collect_sorted_rows(missing_keys(left_df, right_df)) == [(3, 1)]
    assert overlap_summary(left_df, right_df).first().asDict() == {
        "in_both": 2,
        "left_only": 1,
        "right_only": 1,
        "left_rows": 5,
        "right_rows": 5,
        "right_nulls": 1,
        "unmatched_rows": 2,
        "orphan_rows": 1,
        "multiplied_rows": 2,
        "joined_rows": 7,
    }


def test_counts_conditions_and_key_violations(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "v int")
    assert collect_sorted_rows(
        count_conditions(df, {"one": col("v") == 1, "nine": col("v") == 9})
    ) == [(4, "nine", 0), (4, "one", 2)]
    assert collect_sorted_rows(count_key_violations(df, "v", "unique")) == [
        (4, "unique", 3)
    ]


@pytest.fixture
def spread_values(draw):
    """Return (group, value) pairs with some values close together and others many buckets apart."""
    return [
        (
            draw.choice([None, "a"]),
            draw.randrange(-9, 9) * draw.choice([1, 2**16, 2**50]),
        )
        for _ in range(201)
    ]


def test_exact_percentiles(spark, spread_values):
    df = spark.createDataFrame(
        [*spread_values, ("a", None), ("lone", 4)], "g string, v long"
    )
    expected = [("lone", percent, 4) for percent in (1, 50, 100)]
    for group in (None, "a"):
        values = sorted(v for g, v in spread_values if g == group)
        expected += [
            (group, percent, values[math.ceil(len(values) * percent / 100) - 1])
            for percent in (1, 50, 100)
        ]
    assert_same_rows(
        exact_percentiles(df, "v", [1, 50, 100], ["g"]).collect(), expected
    )


def test_equal_values_share_a_rank(spark, spread_values):
    ranked_df = rank_descending(
        spark.createDataFrame(spread_values, "g string, v long"), "v", "rank", ["g"]
    )
    expected = [
        (
            g,
            v,
            1 + sum(other_g == g and other_v > v for other_g, other_v in spread_values),
        )
        for g, v in spread_values
    ]
    assert_same_rows(ranked_df.collect(), expected)


def test_connected_components_handle_long_chains_and_star_graphs(
    spark, draw, as_if_large
):
    nodes = [*draw.sample(range(-(2**60), 2**60), 598), -(2**63), 2**63 - 1]
    draw.shuffle(nodes)
    chain_edges = list(pairwise(nodes[:300]))
    star_edges = [(nodes[300], node) for node in nodes[300:400]]
    edges = (
        chain_edges
        + star_edges
        + star_edges[:9]
        + [tuple(draw.sample(nodes[400:], 2)) for _ in range(90)]
    )
    nodes_df = spark.createDataFrame([(node,) for node in nodes], "node long")
    assert collect_sorted_rows(
        label_groups(nodes_df, spark.createDataFrame(edges, "a long, b long"))
    ) == reference_connected_components(nodes, edges)


def test_shared_key_edges_link_each_node_to_minimum_node(spark):
    df = spark.range(200).selectExpr("id", "if(id < 100, 'shared', NULL) AS key")
    assert collect_sorted_rows(build_shared_key_edges(df, "id", "key")) == [
        (node, 0) for node in range(1, 100)
    ]


@pytest.fixture
def spellings(spark, draw):
    """Return records with short, similar names and all pairs that share a blocking key and differ by at most one edit."""

    def generate_name():
        return "".join(draw.choices("AB\U0001d400", k=draw.randint(1, 3)))

    rows = [
        (
            index,
            draw.choice([1, 1, 2]),
            generate_name(),
            draw.choice(["A", "AA", "AB", "BA"]),
        )
        for index in range(160)
    ]
    pairs = [
        (a[0], b[0], a[1], edit_distance(a[2], b[2]) + edit_distance(a[3], b[3]))
        for a, b in combinations(rows, 2)
        if a[1] == b[1]
    ]
    return spark.createDataFrame(
        rows, "id long, born int, first string, last string"
    ), [p for p in pairs if p[3] <= 1]


@pytest.mark.parametrize("few_texts", [1, fuzzy.FEW_TEXTS])
def test_near_matches_equal_pairs_within_edit_distance_one(
    spellings, salted_joins, monkeypatch, few_texts
):
    records_df, pairs = spellings
    monkeypatch.setattr(fuzzy, "FEW_TEXTS", few_texts)
    assert_same_rows(
        find_near_matches(records_df, "id", ["born"], ["first", "last"]).collect(),
        pairs,
    )


def test_near_match_edges_preserve_components_with_fewer_pairs(spellings):
    records_df, pairs = spellings
    edges = build_near_match_edges(
        records_df, "id", ["born"], ["first", "last"]
    ).collect()
    assert reference_connected_components(
        range(160), edges
    ) == reference_connected_components(range(160), [pair[:2] for pair in pairs])
    assert len(edges) < len(pairs)


@pytest.mark.parametrize(
    ("min_baskets", "block_size"), [(1, 4), (2, 4), (3, 4), (3, 256)]
)
def test_frequent_pairs_count_baskets_of_every_size(
    spark, draw, salted_joins, min_baskets, block_size
):
    sizes = [1, 1, 2, 2, 3, 4] * 12 + [9, 12, 20, 30, 30]
    rows = [
        (basket, item)
        for basket, size in enumerate(sizes)
        for item in draw.sample(range(30), size)
    ]
    baskets = defaultdict(set)
    for basket, item in rows:
        baskets[item].add(basket)
    expected = [
        (
            a,
            b,
            support,
            len(baskets[a]),
            len(baskets[b]),
            support * len(sizes) / (len(baskets[a]) * len(baskets[b])),
        )
        for a, b in combinations(sorted(baskets), 2)
        if (support := len(baskets[a] & baskets[b])) >= min_baskets
    ]
    basket_items_df = spark.createDataFrame(
        [*rows, *rows[:40], (None, 1), (999, None)], "basket int, item int"
    )
    assert_same_rows(
        frequent_pairs(basket_items_df, min_baskets, block_size).collect(), expected
    )


def test_oversized_basket_is_not_expanded_into_pairs(spark):
    oversized_basket_df = spark.range(200_000).selectExpr("-1L AS basket", "id AS item")
    small_baskets_df = spark.range(400_000).selectExpr(
        "id div 2 AS basket", "id % 200000 AS item"
    )
    pairs_df = frequent_pairs(oversized_basket_df.union(small_baskets_df), 3)
    assert collect_sorted_rows(
        pairs_df.groupBy(expr("item_b - item_a"), "baskets").count()
    ) == [(1, 3, 100_000)]


def test_infrequent_items_are_pruned_before_pairing(spark):
    rare_df = spark.range(25_000).selectExpr("id % 100 AS basket", "id AS item")
    frequent_df = spark.range(200).selectExpr(
        "id div 2 AS basket", "-1 - id % 2 AS item"
    )
    with mock.patch.object(
        cooccurrence, "_counted", wraps=cooccurrence._counted
    ) as count_spy:
        assert collect_sorted_rows(frequent_pairs(rare_df.union(frequent_df), 3)) == [
            (-2, -1, 100, 100, 100, 1.0)
        ]
    assert count_spy.call_args.args[0].count() == 100


def test_refine_clusters_raises_when_not_converged(spark):
    points_df = spark.range(60).selectExpr("id", "double(id * id) AS x")
    with pytest.raises(RuntimeError, match="not settled"):
        refine_clusters(points_df, ["x"], col("id") % 3, 3, max_passes=2)
