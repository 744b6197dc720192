"""Fuzzy matching within Levenshtein distance 1, using blocking to avoid comparing all pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    greatest,
    least,
    struct,
)

from starmill.operators.joins import balanced_join, lookup
from starmill.session import shuffle_partitions
from starmill.storage.scratch import materialize

# Groups of up to this many strings are compared pairwise, which is cheaper than generating wildcard patterns.
FEW_TEXTS = 16


def _add_blocking_keys(texts: DataFrame) -> DataFrame:
    """Generate blocking keys for each ``value`` so that strings one edit apart share at least one key.

    Each key hashes the string with a one-character wildcard substituted or inserted at one position. If only
    a few strings share a ``context``, the position (``gap``) is null and the context is the only blocking key.
    """
    return (
        texts.selectExpr(
            "*",
            f"explode_outer(if(rivals > {FEW_TEXTS}, sequence(0, length(text)), NULL)) AS gap",
        )
        .selectExpr(
            "*", "explode(if(gap < length(text), array(0, 1), array(0))) AS width"
        )
        .selectExpr(
            "value",
            "xxhash64(context, gap, left(text, gap), substr(text, gap + width + 1)) AS pattern",
        )
    )


def find_single_edit_pairs(
    df: DataFrame, exact: Sequence[str], spelled: Sequence[str]
) -> DataFrame:
    """Return row pairs, as structs ``a`` < ``b``, that match on ``exact`` and are one edit apart in ``spelled``.

    An edit inserts, deletes or replaces one code point in one column. ``df`` must contain no nulls
    and be unique on these columns. It is scanned twice.

    A string's context is all the other match columns, which must be equal. Rows are compared only if they
    also share a blocking key, so the alphabet size bounds each block, however many rows match on ``exact``.
    """

    def context_struct_sql(name: str) -> str:
        context_args = ", ".join(
            [f"'{name}'", *exact, *(other for other in spelled if other != name)]
        )
        return f"struct(xxhash64({context_args}) AS context, {name} AS text)"

    texts = df.selectExpr(
        "struct(*) AS value",
        f"inline(array({', '.join(map(context_struct_sql, spelled))}))",
    )
    shared_contexts = (
        texts.groupBy("context").agg(count("*").alias("rivals")).filter("rivals > 1")
    )
    # Repartition explicitly: Spark sizes tasks by their input and cannot know that each row will explode into dozens.
    candidates = balanced_join(texts, shared_contexts, "context").repartition(
        shuffle_partitions(df.sparkSession), "context", "text"
    )
    pairs = (
        _add_blocking_keys(candidates)
        .groupBy("pattern")
        .agg(collect_list("value").alias("alike"))
        .filter("size(alike) > 1")
        .selectExpr("explode(alike) AS a", "alike")
        .selectExpr("a", "explode(alike) AS b")
    )
    # With a threshold, levenshtein returns -1 beyond one edit, which keeps it linear in the string length.
    distance_sql = " + ".join(
        f"nullif(levenshtein(a.{name}, b.{name}, 1), -1)" for name in spelled
    )
    conditions = [
        "a < b",
        f"{distance_sql} = 1",
        *(f"a.{name} = b.{name}" for name in exact),
    ]
    return pairs.filter(" AND ".join(conditions)).distinct()


def find_near_matches(
    records: DataFrame, record_id: str, exact: Sequence[str], spelled: Sequence[str]
) -> DataFrame:
    """Return all pairs ``id_a`` < ``id_b`` that match on ``exact``, with those columns and a ``distance`` of 0 or 1.

    Distinct values are matched first and then joined back to their records, so the cost on top of
    ``find_single_edit_pairs`` is proportional to the output size.
    """
    cols = [*exact, *spelled]
    records = materialize(records.select(record_id, *cols))
    value_counts = records.groupBy(cols).count()
    exact_pairs = value_counts.filter("count > 1").select(
        struct(cols).alias("a"), struct(cols).alias("b")
    )
    pairs = materialize(
        find_single_edit_pairs(value_counts.select(cols), exact, spelled).unionByName(
            exact_pairs
        )
    )
    for side in "ab":
        keyed_ids = records.select(
            struct(cols).alias(side), col(record_id).alias(f"id_{side}")
        )
        pairs = balanced_join(keyed_ids, pairs, side)
    return pairs.filter("a != b OR id_a < id_b").select(
        least("id_a", "id_b").alias("id_a"),
        greatest("id_a", "id_b").alias("id_b"),
        *(f"a.{name}" for name in exact),
        expr("int(a != b)").alias("distance"),
    )


def build_near_match_edges(
    records: DataFrame, record_id: str, exact: Sequence[str], spelled: Sequence[str]
) -> DataFrame:
    """Build a sparse edge list (``id_a``, ``id_b``) with the same connected components as ``find_near_matches``.

    Exact duplicates are each linked to the smallest id in their group. ``records`` is scanned twice.
    """
    cols = [*exact, *spelled]
    hubs = materialize(
        records.groupBy(cols).agg(
            F.min(record_id).alias("id_a"), F.max(record_id).alias("last_id")
        )
    )
    fuzzy_edges = find_single_edit_pairs(
        hubs.drop("last_id"), exact, spelled
    ).selectExpr("a.id_a", "b.id_a AS id_b")
    match_key = struct(cols).alias("spelling")
    hub_lookup = {"spelling": hubs.filter("id_a < last_id").select(match_key, "id_a")}
    exact_edges = lookup(
        records.select(match_key, col(record_id).alias("id_b")), hub_lookup
    ).filter("id_a < id_b")
    return fuzzy_edges.unionByName(exact_edges.drop("spelling"))
