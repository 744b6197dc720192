"""Incrementally sync the star schema with silver using stable surrogate keys.

A full build assigns consecutive dimension keys, so one new customer can shift every key and force a full rewrite
of the fact table. Here, assigned keys never change and new members get the next available ones. Fact updates are
therefore limited to the month partitions that changed in silver and to rows with unresolved dimension keys.

Each table records the silver state it reflects, so every step is idempotent and safe to rerun after an interruption.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, struct

from starmill.frames import union_all
from starmill.functions.text import normalize_key
from starmill.incremental.merge import is_from_extracts
from starmill.operators.joins import balanced_join, count_matches
from starmill.operators.numbering import number_rows
from starmill.plans import gold
from starmill.plans.silver import product_number
from starmill.schemas import (
    BOOLEAN,
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    EXTRACT_DATE,
    LOCATIONS,
    PRODUCTS,
    SILVER,
    FACT_WITH_LINEAGE,
    SALES_WITH_LINEAGE,
    PENDING_PARTITION,
    partition_by_month,
)
from starmill.storage.audit import Batch
from starmill.storage.marks import (
    APPLIED_EXTRACTS,
    DIMENSION_LOADS,
    NET_LINES,
    SILVER_BASE,
    SILVER_FOLDERS,
    WITHDRAWN_EXTRACTS,
    get_dimension_load_versions,
    fact_is_stale,
    silver_sales_state,
)
from starmill.storage.scratch import materialize, materialize_with_count, scratch_scope
from starmill.storage.table import Marks, Table, part_of
from starmill.storage.warehouse import Warehouse

PERSISTENT_DIM_PRODUCTS = DIM_PRODUCTS.widened(active=BOOLEAN)

# Dimension marks: the silver table versions last synced, and the highest surrogate key ever assigned.
_SILVER_VERSIONS = "silver_versions"
_LAST_KEY = "last_key"


def _get_silver_versions(warehouse: Warehouse, *table_names: str) -> list[int]:
    return [warehouse.table(SILVER[name]).current().number for name in table_names]


def _get_merged_extracts(
    warehouse: Warehouse, table: str, feed: DataFrame
) -> DataFrame:
    """Filter ``feed`` to the extracts already merged into the given silver table."""
    return feed.filter(
        is_from_extracts(
            warehouse.table(SILVER[table]).current().marks.get(APPLIED_EXTRACTS, [])
        )
    )


def _assign_surrogate_keys(
    table: Table, known: DataFrame, incoming: DataFrame
) -> tuple[DataFrame, int]:
    """Extend the ``known`` natural-to-surrogate key mapping from ``incoming``; return it and the highest key.

    New natural keys are numbered by earliest ``arrival`` (nulls first), then by natural key.
    """
    natural_key, surrogate_key = known.columns
    max_key = (
        table.current().marks.get(_LAST_KEY)
        or table.read().agg(F.max(surrogate_key)).first()[0]
        or 0
    )
    first_seen = (
        incoming.filter(isnotnull(natural_key))
        .groupBy(natural_key)
        .agg(F.min("arrival").alias("arrival"))
    )
    new_members, new_count = materialize_with_count(
        first_seen.join(known, natural_key, "left_anti")
    )
    numbered = number_rows(new_members, ["arrival", natural_key], "place")
    return (
        known.union(numbered.select(natural_key, max_key + col("place"))),
        max_key + new_count,
    )


def sync_dim_customers(warehouse: Warehouse, feed: DataFrame, batch: Batch) -> None:
    """Sync the customer dimension with silver. New IDs are keyed in order of their first extract in ``feed``."""
    versions = _get_silver_versions(warehouse, CUSTOMERS, DEMOGRAPHICS, LOCATIONS)
    with warehouse.audited(DIM_CUSTOMERS, batch) as table, scratch_scope(
        warehouse.spark
    ):
        if table.current().marks.get(_SILVER_VERSIONS) == versions:
            return
        silver = warehouse.layer(SILVER)
        ids = silver[CUSTOMERS].select("cst_id", lit(None))
        incoming = (
            _get_merged_extracts(warehouse, CUSTOMERS, feed)
            .select("cst_id", EXTRACT_DATE)
            .union(ids)
        )
        existing_keys = table.read().select("customer_id", "customer_key")
        keys, max_key = _assign_surrogate_keys(
            table, existing_keys, incoming.toDF("customer_id", "arrival")
        )
        customers = gold.dim_customers(
            silver, [name for name in table.schema.names if name != "customer_key"]
        )
        table.rewrite(
            None,
            customers.join(keys, "customer_id"),
            {_SILVER_VERSIONS: versions, _LAST_KEY: max_key},
        )


def sync_dim_products(warehouse: Warehouse, feed: DataFrame, batch: Batch) -> None:
    """Sync the product dimension with silver, keeping one row for every product number ever delivered.

    An existing product keeps its highest key from the last full build. New products are keyed in order of their
    first extract in ``feed``, then their lowest ID in that extract. If corrections leave a product with no
    versions, its ``active`` flag is set to false.
    """
    versions = _get_silver_versions(warehouse, PRODUCTS, CATEGORIES)
    with warehouse.audited(PERSISTENT_DIM_PRODUCTS, batch) as table, scratch_scope(
        warehouse.spark
    ):
        if table.current().marks.get(_SILVER_VERSIONS) == versions:
            return
        attributes = [
            name
            for name in DIM_PRODUCTS.schema.names
            if name not in ("product_key", "product_number")
        ]
        products = materialize(
            gold.deduplicate_products(warehouse.layer(SILVER), attributes)
        )
        delivered = _get_merged_extracts(warehouse, PRODUCTS, feed).select(
            normalize_key(product_number("prd_key")).alias("product"),
            struct(EXTRACT_DATE, "prd_id").alias("arrival"),
        )
        incoming = delivered.unionByName(
            products.select("product"), allowMissingColumns=True
        )
        keys, max_key = _assign_surrogate_keys(
            table, gold.build_product_key_lookup(table.read()).dropna(), incoming
        )
        rows = keys.join(
            products.withColumn("active", lit(True)), "product", "left"
        ).fillna({"active": False})
        marks = {_SILVER_VERSIONS: versions, _LAST_KEY: max_key}
        table.rewrite(None, rows.withColumnRenamed("product", "product_number"), marks)


def _has_resolvable_keys(pending: DataFrame, keys: dict[str, DataFrame]) -> bool:
    unresolved = {
        dim: pending.select(col(f"awaited_{dim}").alias(dim)).dropna().distinct()
        for dim in keys
    }
    return not union_all(
        unresolved[dim].join(keys[dim], dim, "left_semi").select(lit(1)) for dim in keys
    ).isEmpty()


def _build_refreshed_fact_rows(
    fact: Table,
    sales: Table,
    silver_state: Marks,
    months: Collection[int],
    keys: dict[str, DataFrame],
    replaced: DataFrame | None,
) -> DataFrame:
    """Build the fact rows for ``months`` and the pending partition so that they reflect ``silver_state``.

    If silver changed only by merging or withdrawing extracts, rows of unaffected orders are copied with their
    existing keys. After any other change, the month partitions are recomputed from silver.
    """
    marks = fact.current().marks
    withdrawn_dates = silver_state[WITHDRAWN_EXTRACTS]
    merged_dates = [
        day
        for day in silver_state[APPLIED_EXTRACTS]
        if day not in marks.get(APPLIED_EXTRACTS, [])
    ]
    lines = sales.read_parts(months)
    pending = fact.read_parts([PENDING_PARTITION])
    in_months = expr(partition_by_month("order_date")).isin(months)
    if (
        not months
        or marks.get(SILVER_BASE) != silver_state[SILVER_BASE]
        or set(merged_dates) & set(withdrawn_dates)
    ):
        return gold.traced_fact(lines, keys).unionByName(
            gold.resolve_pending_keys(pending.filter(~in_months), keys)
        )

    if merged_dates and replaced is None:
        incoming_orders = (
            gold.sale_lines(lines)
            .filter(is_from_extracts(merged_dates))
            .select("order_number")
        )
        existing_orders = fact.read_parts({*months, PENDING_PARTITION}).select(
            "order_number"
        )
        replaced = count_matches(existing_orders, incoming_orders, "order_number").drop(
            "count"
        )
    # Previously and newly restored lines are indistinguishable, so reload all of them from silver for these months.
    is_outdated = is_from_extracts(withdrawn_dates) | (col("restored") & in_months)

    def drop_outdated_rows(df: DataFrame) -> DataFrame:
        retained = df.filter(~is_outdated.eqNullSafe(True))
        if not merged_dates:
            return retained
        return balanced_join(
            retained, replaced.toDF("order_number"), "order_number", "left_anti"
        )

    # Union new lines with the pending rows before resolving keys, so each dimension is scanned only once.
    new_rows = gold.traced_fact(
        lines.filter(is_from_extracts(merged_dates) | col("restored")), keys={}
    )
    with_keys = gold.resolve_pending_keys(
        new_rows.unionByName(drop_outdated_rows(pending)), keys
    )
    return with_keys.unionByName(drop_outdated_rows(fact.read_parts(months)))


def sync_fact_sales(
    warehouse: Warehouse, batch: Batch, replaced: DataFrame | None = None
) -> None:
    """Sync the fact table with silver sales and the stored dimensions.

    The table is fully rewritten only if it was not derived solely from this silver table or a dimension was rekeyed.
    ``replaced`` holds the numbers of all redelivered orders in the fact table; if omitted, it is scanned for them.
    """
    sales = warehouse.table(SALES_WITH_LINEAGE)
    silver_state = silver_sales_state(warehouse)
    keys = gold.key_lookups(warehouse.read(DIM_CUSTOMERS), warehouse.read(DIM_PRODUCTS))
    with warehouse.audited(FACT_WITH_LINEAGE, batch) as fact, scratch_scope(
        warehouse.spark
    ):
        marks = fact.current().marks
        is_month_partitioned = (
            sales.current().partitioned_by == SALES_WITH_LINEAGE.partitioned_by
        )
        if (
            SILVER_FOLDERS not in marks
            or marks.get(NET_LINES)
            or fact_is_stale(warehouse)
            or not is_month_partitioned
        ):
            fact.replace(
                gold.traced_fact(sales.read(), keys),
                {
                    DIMENSION_LOADS: get_dimension_load_versions(warehouse),
                    **silver_state,
                },
            )
            return
        months = set(
            map(part_of, set(marks[SILVER_FOLDERS]) ^ set(silver_state[SILVER_FOLDERS]))
        )
        if months or _has_resolvable_keys(fact.read_parts([PENDING_PARTITION]), keys):
            fact.rewrite(
                {*months, PENDING_PARTITION},
                _build_refreshed_fact_rows(
                    fact, sales, silver_state, months, keys, replaced
                ),
                silver_state,
            )
