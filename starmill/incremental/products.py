"""Merge new, backdated and corrected versions into the product history."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import struct, xxhash64

from starmill.functions.text import normalize_key
from starmill.incremental.merge import merge_pending_extracts, upsert_by_key
from starmill.operators.dedupe import filter_latest_delivery
from starmill.operators.joins import balanced_join
from starmill.plans.layers import open_base_layers
from starmill.plans.silver import clean_products, add_load_timestamp
from starmill.schemas import (
    EXTRACT_DATE,
    LOAD_TIMESTAMP,
    LONG,
    PRODUCTS,
    SILVER,
    SOURCE_SCHEMAS,
)
from starmill.sources.tables import read_feed
from starmill.storage.audit import Batch
from starmill.storage.marks import APPLIED_EXTRACTS
from starmill.storage.scratch import materialize
from starmill.storage.table import Marks, Table
from starmill.storage.warehouse import Target, open_warehouse

# Each row retains its raw values because versions are grouped and ordered by values that cleaning discards.
MERGED_PRODUCTS = SILVER[PRODUCTS].widened(raw=SOURCE_SCHEMAS[PRODUCTS], family=LONG)


def _product_family_hash() -> Column:
    """Hash the normalized key shared by all versions of a product. Colliding products are simply rebuilt together."""
    return xxhash64(normalize_key("prd_key")).alias("family")


def _build_product_history(raw_products: DataFrame, batch: Batch) -> DataFrame:
    source_cols = SOURCE_SCHEMAS[PRODUCTS].names
    return add_load_timestamp(
        clean_products(
            raw_products.select(
                *source_cols, struct(*source_cols).alias("raw"), _product_family_hash()
            )
        ),
        batch.time,
    )


def merge_products(
    table: Table, extracts: DataFrame, marks: Marks, batch: Batch
) -> None:
    """Upsert incoming versions by ``prd_id`` and recompute end dates for the affected products.

    A product is affected if it gains a version, or if a key correction moves one of its versions to another product.
    """
    incoming = filter_latest_delivery(extracts, "prd_id", EXTRACT_DATE).select(
        SOURCE_SCHEMAS[PRODUCTS].names
    )
    incoming_ids = extracts.select("prd_id").distinct()
    existing = table.read()
    previous_families = balanced_join(
        existing.select("prd_id", "family"), incoming_ids, "prd_id", "left_semi"
    ).select("family")
    affected_families = materialize(
        incoming.select(_product_family_hash()).union(previous_families).distinct()
    )

    affected_versions = balanced_join(
        existing.select("prd_id", "family", "raw"),
        affected_families,
        "family",
        "left_semi",
    )
    retained_versions = balanced_join(
        affected_versions, incoming_ids, "prd_id", "left_anti"
    ).select("raw.*")
    upsert_by_key(
        table,
        "family",
        _build_product_history(retained_versions.unionByName(incoming), batch),
        marks,
        also_remove=affected_families,
    )


def merge_product_history(
    spark: SparkSession,
    source: str,
    warehouse: Target = None,
    batch: Batch | None = None,
    through: date | None = None,
) -> DataFrame:
    """Merge pending extracts into the silver products and return the product history.

    The first merge after a full load rebuilds the table from bronze to add the raw values.
    """
    warehouse = open_warehouse(spark, warehouse)
    batch = batch or Batch()
    with warehouse.audited(MERGED_PRODUCTS, batch) as table:
        if APPLIED_EXTRACTS not in table.current().marks:
            table.replace(
                _build_product_history(
                    open_base_layers(warehouse, source).bronze[PRODUCTS], batch
                ),
                {APPLIED_EXTRACTS: []},
            )
        merge_pending_extracts(
            table,
            read_feed(spark, source, PRODUCTS),
            partial(merge_products, batch=batch),
            through,
        )
    return table.read().drop(LOAD_TIMESTAMP, "raw", "family")
