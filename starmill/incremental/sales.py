"""Incremental updates to silver sales: merge extracts, roll back an extract, and reprocess with a new price rule."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct, unix_date, when

from starmill.frames import add_missing_columns
from starmill.incremental.merge import (
    merge_pending_extracts,
    is_from_extracts,
    upsert_by_key,
)
from starmill.loads.silver import load_sales
from starmill.operators.dedupe import filter_latest_delivery
from starmill.operators.joins import balanced_join, lookup
from starmill.plans.layers import Source, open_layers, open_base_layers
from starmill.plans.silver import clean_sales, repaired_measures, add_load_timestamp
from starmill.schemas import (
    BRONZE,
    EXTRACT_DATE,
    SALES,
    SOURCE_SCHEMAS,
    SALES_WITH_LINEAGE,
)
from starmill.sources.tables import read_feed
from starmill.storage.audit import Batch
from starmill.storage.marks import (
    APPLIED_EXTRACTS,
    NET_LINES,
    ORDER_MERGES,
    PRICE_RULE,
    UNMERGED_PATHS,
    WITHDRAWN_EXTRACTS,
    InconsistentTablesError,
)
from starmill.storage.scratch import (
    IntermediateResult,
    materialize,
    materialize_with_count,
)
from starmill.storage.table import Marks, Table
from starmill.storage.warehouse import Target, Warehouse, open_warehouse

_ORDER_KEY = "sls_ord_num"
_SOURCE_COLUMNS = SOURCE_SCHEMAS[SALES].names


def to_silver_lines(raw: DataFrame, marks: Marks, batch: Batch) -> DataFrame:
    """Transform raw sales lines to the silver schema, using the price rule recorded in the table's ``marks``."""
    with_lineage = add_missing_columns(raw, SALES_WITH_LINEAGE.schema)
    with_lineage = with_lineage.withColumn(
        "raw", when(isnotnull(EXTRACT_DATE), struct(*_SOURCE_COLUMNS))
    )
    return add_load_timestamp(
        clean_sales(with_lineage, marks.get(PRICE_RULE, False)), batch.time
    ).select(SALES_WITH_LINEAGE.schema.names)


def _increment_merge_count(table: Table) -> Marks:
    return {ORDER_MERGES: table.current().marks.get(ORDER_MERGES, 0) + 1}


def merge_orders(
    table: Table,
    extracts: DataFrame,
    marks: Marks,
    batch: Batch,
    replaced: IntermediateResult | None = None,
) -> None:
    """Upsert the incoming lines by order number. A redelivered order replaces all of its existing lines."""
    version = table.current()
    if not version.marks.get(APPLIED_EXTRACTS):
        marks = {**marks, UNMERGED_PATHS: version.paths}
    lines = to_silver_lines(
        filter_latest_delivery(extracts, _ORDER_KEY, EXTRACT_DATE), version.marks, batch
    )
    replaced_orders = upsert_by_key(
        table, _ORDER_KEY, lines, {**marks, **_increment_merge_count(table)}
    )
    if replaced:
        replaced.leave(replaced_orders)


def upsert_orders(
    spark: SparkSession,
    source: str,
    warehouse: Target = None,
    batch: Batch | None = None,
    through: date | None = None,
    *,
    replaced: IntermediateResult | None = None,
) -> DataFrame:
    """Merge pending extracts into silver sales; ``extract_dt`` identifies each line's source extract.

    Only month partitions that contain a replaced order are rewritten. If anything is merged, the replaced order
    numbers are stored in ``replaced``.
    """
    warehouse = open_warehouse(spark, warehouse)
    batch = batch or Batch()
    if not warehouse.table(SALES_WITH_LINEAGE).exists():
        load_sales(spark, open_base_layers(warehouse, source), warehouse, batch)
    with warehouse.audited(SALES_WITH_LINEAGE, batch) as table:
        merge = partial(merge_orders, batch=batch, replaced=replaced)
        merge_pending_extracts(table, read_feed(spark, source, SALES), merge, through)
    return table.read().select(*_SOURCE_COLUMNS, EXTRACT_DATE)


def read_bronze_sales(warehouse: Warehouse, source: Source) -> DataFrame:
    """Read bronze sales from the warehouse, falling back to ``source`` if the table does not exist."""
    bronze_table = warehouse.table(BRONZE[SALES])
    return (
        bronze_table.read()
        if bronze_table.exists()
        else open_layers(warehouse.spark, source).bronze[SALES]
    )


def _get_merged_paths(table: Table) -> list[str]:
    """Return the paths that may contain lines merged from extracts.

    A full load stores no ``extract_dt``, so a filter on that column cannot prune the other paths.
    """
    version = table.current()
    return [
        path
        for path in version.paths
        if path.partition("/")[0] not in version.marks.get(UNMERGED_PATHS, [])
    ]


def roll_back_extract(
    table: Table, bronze: DataFrame, feed: DataFrame, day: date, batch: Batch
) -> None:
    """Delete the lines of the extract dated ``day`` and restore the previous delivery of each affected order.

    This is a no-op if the extract was never applied or has already been withdrawn.
    """
    marks = table.current().marks
    withdrawn_dates = marks.get(WITHDRAWN_EXTRACTS, [])
    active_dates = [
        applied
        for applied in marks.get(APPLIED_EXTRACTS, [])
        if applied not in withdrawn_dates
    ]
    if day.isoformat() not in active_dates:
        return
    is_withdrawn = col(EXTRACT_DATE).eqNullSafe(lit(day))
    to_delete = materialize(
        table.read(_get_merged_paths(table))
        .filter(is_withdrawn)
        .select(_ORDER_KEY, "sls_order_dt")
    )
    earlier_extracts = feed.filter(
        is_from_extracts(active_dates) & (col(EXTRACT_DATE) < lit(day))
    )
    deliveries = bronze.unionByName(earlier_extracts, allowMissingColumns=True)
    candidates = materialize(
        balanced_join(
            deliveries, to_delete.select(_ORDER_KEY).distinct(), _ORDER_KEY, "left_semi"
        )
    )
    delivery_day = coalesce(unix_date(EXTRACT_DATE), lit(-(2**31)))
    latest = filter_latest_delivery(
        candidates.withColumn("sent", delivery_day), _ORDER_KEY, "sent"
    )
    restored, restored_count = materialize_with_count(
        to_silver_lines(latest.withColumn("restored", lit(True)), marks, batch)
    )

    deletes_by_partition = table.count_by_part(to_delete)
    net_lines = (
        marks.get(NET_LINES, 0) + restored_count - sum(deletes_by_partition.values())
    )
    rows = (
        table.read_parts(deletes_by_partition)
        .filter(~is_withdrawn)
        .unionByName(restored)
    )
    rollback_marks = {
        WITHDRAWN_EXTRACTS: [*withdrawn_dates, day.isoformat()],
        NET_LINES: net_lines,
    }
    table.rewrite(
        deletes_by_partition, rows, {**rollback_marks, **_increment_merge_count(table)}
    )


def find_repriced_lines(raw: DataFrame) -> DataFrame:
    """Return the lines whose price changes when derived from the repaired amount instead of the raw amount.

    Lines have no unique key for joining two stored tables, so both prices are computed from the raw row.
    """
    new_price = repaired_measures(price_from_repaired_amount=True)["sls_price"]
    with_prices = clean_sales(raw.withColumn("new_price", new_price)).withColumnRenamed(
        "sls_price", "old_price"
    )
    return with_prices.filter("NOT old_price <=> new_price").select(
        "sls_ord_num",
        "sls_prd_key",
        "sls_order_dt",
        "sls_sales",
        "sls_quantity",
        "old_price",
        "new_price",
    )


def _get_rebuild_source(table: Table, bronze: DataFrame) -> DataFrame:
    """Return the input for a silver rebuild: bronze, with merged orders replaced by their stored raw extract lines."""
    if not table.current().marks.get(APPLIED_EXTRACTS):
        return bronze
    silver = table.read()
    merged = silver.filter(isnotnull(EXTRACT_DATE)).select(
        "raw.*", EXTRACT_DATE, "restored"
    )
    changed_orders = silver.filter(isnotnull(EXTRACT_DATE) | col("restored")).groupBy(
        _ORDER_KEY
    )
    restored_flags = materialize(
        changed_orders.agg(F.max(EXTRACT_DATE).isNull().alias("restored"))
    )
    raw = (
        lookup(bronze, {_ORDER_KEY: restored_flags})
        .filter("restored IS NOT false")
        .unionByName(merged, allowMissingColumns=True)
    )
    if raw.count() != silver.count():
        raise InconsistentTablesError(
            f"{table.location} was not merged from this bronze table; run silver_load and merge again"
        )
    return raw


def reprocess_sales(
    spark: SparkSession,
    source: Source,
    warehouse: Target = None,
    batch: Batch | None = None,
) -> DataFrame:
    """Rebuild silver sales from bronze with prices derived from repaired amounts, and return the repriced lines.

    Merged orders are preserved and reprocessed too. The price rule is stored with the table, so later merges and
    streams apply it until the next full load. If the table is missing, it is first loaded with the default rule.
    """
    warehouse = open_warehouse(spark, warehouse)
    batch = batch or Batch()
    if not warehouse.table(SALES_WITH_LINEAGE).exists():
        load_sales(spark, source, warehouse, Batch(batch.time))
    with warehouse.audited(SALES_WITH_LINEAGE, batch) as table:
        raw = _get_rebuild_source(table, read_bronze_sales(warehouse, source))
        marks = {PRICE_RULE: True}
        table.rewrite(None, to_silver_lines(raw, marks, batch), marks)
    return find_repriced_lines(raw)
