"""Exact co-occurrence counts of frequent item pairs, for market basket analysis.

Items below the minimum support are pruned first. Each small basket is then collected into one array, whose
pairs are counted. A large basket, such as a catch-all order, is never collected into a single array, and the
largest ones are not expanded into pairs at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    row_number,
    sort_array,
    struct,
)

from starmill.operators.joins import balanced_join, lookup
from starmill.storage.scratch import materialize, materialize_with_count

# Baskets with more rows than this count as large and are split into blocks of about this many items.
BLOCK_SIZE = 256


def _counted(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("item_a", "item_b").agg(count("*").alias("baskets"))


def _build_item_lookups(item_values: DataFrame, name: str) -> dict[str, DataFrame]:
    """Build lookup tables that add each item's value to a pair as ``<name>_a`` and ``<name>_b``."""
    return {
        f"item_{side}": item_values.toDF(f"item_{side}", f"{name}_{side}")
        for side in "ab"
    }


def _pairs_in_lists(baskets: DataFrame) -> DataFrame:
    """Pair each item in the sorted ``items`` array with every later item."""
    exploded = baskets.selectExpr("items", "posexplode(items) AS (place, item_a)")
    return exploded.selectExpr(
        "item_a", "explode(slice(items, place + 2, size(items))) AS item_b"
    )


def _pairs_in_blocks(basket_items: DataFrame, block_size: int) -> DataFrame:
    """Generate item pairs for large baskets by hashing items into blocks and grouping by each pair of blocks."""
    block_counts = basket_items.groupBy("basket").agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    blocks = lookup(basket_items, {"basket": block_counts}).selectExpr(
        "basket",
        "item",
        "pmod(xxhash64(item), blocks) AS block",
        "explode(sequence(0, blocks - 1)) AS partner",
    )
    return (
        blocks.groupBy(
            "basket",
            least("block", "partner").alias("low"),
            greatest("block", "partner").alias("high"),
        )
        .agg(collect_list(struct("item", "block")).alias("members"))
        .withColumn("a", explode("members"))
        .withColumn("b", explode("members"))
        .filter("a.item < b.item AND (low = high OR a.block != b.block)")
        .selectExpr("a.item AS item_a", "b.item AS item_b")
    )


def _pairs_in_deferred_baskets(candidates: DataFrame, large_df: DataFrame) -> DataFrame:
    """Emit each candidate pair once per basket that contains both items and was deferred for either."""
    deferred = large_df.filter("spared").groupBy("item").agg(collect_list("basket"))
    basket_ids = array_union(
        coalesce("spared_a", array()), coalesce("spared_b", array())
    )
    probes = lookup(candidates, _build_item_lookups(deferred, "spared")).withColumn(
        "basket", explode(basket_ids)
    )
    entries = large_df.select(struct("basket", "item").alias("entry"))
    for item_col in ("item_a", "item_b"):
        keyed = probes.select(
            "item_a",
            "item_b",
            "basket",
            expr(f"struct(basket, {item_col} AS item) AS entry"),
        )
        probes = balanced_join(keyed, entries, "entry", "left_semi")
    return probes.select("item_a", "item_b")


def _count_pairs_with_large_baskets(
    pairs: DataFrame, large_df: DataFrame, min_support: int, block_size: int
) -> DataFrame:
    """Count the small baskets' ``pairs`` together with the pairs in the deduplicated large baskets, ``large_df``.

    For each item, its ``min_support - 1`` largest baskets in ``large_df`` are deferred. A frequent pair shares at
    least one non-deferred basket, so it is still found (prefix filtering), and lookups complete its count.
    """
    by_size_desc = Window.partitionBy("item").orderBy(desc("size"), "basket")
    deferred = large_df.withColumn("place", row_number().over(by_size_desc)).filter(
        col("place") < min_support
    )
    flagged = large_df.join(deferred, ["basket", "item"], "left").select(
        "basket", "item", isnotnull("place").alias("spared")
    )
    large_df = materialize(flagged)

    candidates = materialize(
        _counted(
            pairs.unionByName(
                _pairs_in_blocks(large_df.filter("NOT spared"), block_size)
            )
        )
    )
    deferred_pairs = _pairs_in_deferred_baskets(
        candidates.drop("baskets"), large_df
    ).withColumn("baskets", lit(1))
    return (
        candidates.unionByName(deferred_pairs)
        .groupBy("item_a", "item_b")
        .agg(F.sum("baskets").alias("baskets"))
    )


def frequent_pairs(
    basket_items: DataFrame, min_support: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Find item pairs that co-occur in at least ``min_support`` baskets of any size, with their counts and lift.

    ``basket_items`` has two columns, basket and item. Duplicates and rows containing a null are ignored.
    Returns ``item_a`` < ``item_b``, ``baskets``, ``baskets_a``, ``baskets_b`` and ``lift``.
    """
    basket_items = materialize(basket_items.toDF("basket", "item").dropna().distinct())
    total_baskets = basket_items.agg(count_distinct("basket").cast("double")).scalar()
    frequent_items = materialize(
        basket_items.groupBy("item").count().filter(col("count") >= min_support)
    )
    basket_items = balanced_join(basket_items, frequent_items, "item", "left_semi")

    basket_sizes = basket_items.groupBy("basket").agg(count("*").alias("size"))
    large_basket_sizes, num_large_baskets = materialize_with_count(
        basket_sizes.filter(col("size") > block_size)
    )
    small_df = balanced_join(basket_items, large_basket_sizes, "basket", "left_anti")
    pairs = _pairs_in_lists(
        small_df.groupBy("basket").agg(sort_array(collect_list("item")).alias("items"))
    )
    if num_large_baskets:
        large_df = materialize(
            balanced_join(basket_items, large_basket_sizes, "basket")
        )
        pair_counts = _count_pairs_with_large_baskets(
            pairs, large_df, min_support, block_size
        )
    else:
        pair_counts = _counted(pairs)

    frequent = materialize(pair_counts.filter(col("baskets") >= min_support))
    enriched = lookup(frequent, _build_item_lookups(frequent_items, "baskets"))
    lift = (
        col("baskets")
        * total_baskets
        / (col("baskets_a").cast("double") * col("baskets_b"))
    )
    return enriched.select(
        "item_a", "item_b", "baskets", "baskets_a", "baskets_b", lift.alias("lift")
    )
