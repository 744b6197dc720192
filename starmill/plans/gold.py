"""The gold star schema: a customer dimension, a product dimension and the sales fact table.

The sources declare no primary keys, so the right side of every join is first deduplicated on the join key
to prevent fan-out. String keys are matched ignoring case and trailing spaces.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, max_by, struct, when

from starmill.frames import Layer, add_missing_columns, union_all
from starmill.functions.text import UNKNOWN, normalize_key
from starmill.operators.dedupe import first_per_key
from starmill.operators.joins import lookup, lookup_dimensions
from starmill.operators.numbering import number_rows
from starmill.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    EXTRACT_DATE,
    FACT_SALES,
    LOCATIONS,
    PRODUCTS,
    FACT_WITH_LINEAGE,
)

# Mappings from silver column names to business names.
CUSTOMER_COLUMN_MAP = {
    "cst_id": "customer_id",
    "cst_key": "customer_number",
    "cst_firstname": "first_name",
    "cst_lastname": "last_name",
    "cst_marital_status": "marital_status",
    "cst_gndr": "crm_gender",
    "cst_create_date": "create_date",
}
PRODUCT_COLUMN_MAP = {
    "prd_id": "product_id",
    "cat_id": "category_id",
    "prd_key": "product_number",
    "prd_nm": "product_name",
    "prd_cost": "cost",
    "prd_line": "line",
    "prd_start_dt": "start_date",
}
CATEGORY_COLUMN_MAP = {
    "cat": "category",
    "subcat": "subcategory",
    "maintenance": "maintenance",
}
SALES_COLUMN_MAP = {
    "sls_ord_num": "order_number",
    "sls_order_dt": "order_date",
    "sls_ship_dt": "shipping_date",
    "sls_due_dt": "due_date",
    "sls_sales": "sales",
    "sls_quantity": "quantity",
    "sls_price": "price",
}

# The rules below are SQL strings because they are shared with the gold views.

# Sort order for assigning product surrogate keys. Products that tie on all of these columns are identical.
PRODUCT_ORDER = (
    "product_id",
    "start_date",
    "category_id",
    "product_number",
    "product_name",
    "cost",
    "line",
)
IS_CURRENT_VERSION = "prd_end_dt IS NULL"
# Attributes aggregated per customer number from each ERP table. Conflicts resolve to the minimum known value.
ERP_ATTRIBUTES = {
    DEMOGRAPHICS: [
        "min(bdate) AS birth_date",
        f"min(nullif(gen, '{UNKNOWN}')) AS erp_gender",
    ],
    LOCATIONS: [f"coalesce(min(nullif(cntry, '{UNKNOWN}')), min(cntry)) AS country"],
}
# The CRM is the system of record; the ERP gender is only a fallback.
MASTER_GENDER = f"coalesce(nullif(crm_gender, '{UNKNOWN}'), erp_gender, '{UNKNOWN}')"

# The ERP source table for each enriched column of the customer dimension.
_ERP_SOURCES = {
    "birth_date": DEMOGRAPHICS,
    "gender": DEMOGRAPHICS,
    "country": LOCATIONS,
}
# The natural keys used to join sales lines to the dimensions.
_JOIN_KEYS = ("customer", "product")


def erp_attributes(silver: Layer, tables: Sequence[str]) -> DataFrame:
    """Aggregate the ``ERP_ATTRIBUTES`` of the given ERP tables by normalized customer number (``person``)."""
    erp_rows = union_all(
        (silver[table] for table in tables), allow_missing_columns=True
    )
    agg_exprs = (
        expr(attribute) for table in tables for attribute in ERP_ATTRIBUTES[table]
    )
    return erp_rows.groupBy(normalize_key("cid").alias("person")).agg(*agg_exprs)


def category_labels(categories: DataFrame) -> DataFrame:
    """Deduplicate categories by normalized id (``listed_id``), keeping the row whose labels sort first, nulls last."""
    label_columns = list(CATEGORY_COLUMN_MAP.values())
    normalized = categories.withColumnsRenamed(CATEGORY_COLUMN_MAP).select(
        normalize_key("id").alias("listed_id"), *label_columns
    )
    return first_per_key(normalized, ["listed_id"], label_columns)


def _select_existing_columns(df: DataFrame, *names: str) -> DataFrame:
    return df.select(*(name for name in df.columns if name in names))


def _erp_tables(columns: Sequence[str]) -> list[str]:
    return sorted({table for name, table in _ERP_SOURCES.items() if name in columns})


def customer_members(silver: Layer, columns: Sequence[str]) -> DataFrame:
    """Select the CRM customer data needed for ``columns``. Requesting ``customer_key`` materializes the rows."""
    enrichment_columns = (
        ["customer_number", "crm_gender"] if _erp_tables(columns) else []
    )
    customers = _select_existing_columns(
        silver[CUSTOMERS].withColumnsRenamed(CUSTOMER_COLUMN_MAP),
        "customer_id",
        *enrichment_columns,
        *columns,
    )
    return (
        number_rows(customers, ["customer_id"], "customer_key")
        if "customer_key" in columns
        else customers
    )


def enrich_customers(
    customers: DataFrame, silver: Layer, columns: Sequence[str]
) -> DataFrame:
    """Enrich the output of ``customer_members`` with the ERP attributes needed for ``columns``."""
    if erp_tables := _erp_tables(columns):
        customers = customers.withColumn("person", normalize_key("customer_number"))
        customers = lookup(customers, {"person": erp_attributes(silver, erp_tables)})
    if "gender" in columns:
        customers = customers.withColumn("gender", expr(MASTER_GENDER))
    return customers.select(*columns)


def dim_customers(
    silver: Layer, columns: Sequence[str] = DIM_CUSTOMERS.schema.names
) -> DataFrame:
    """Build one row per CRM customer, adding surrogate keys in id order and ERP attributes as ``columns`` requires."""
    return enrich_customers(customer_members(silver, columns), silver, columns)


def product_members(silver: Layer, columns: Sequence[str]) -> DataFrame:
    """Select the current CRM product versions. Requesting ``product_key`` in ``columns`` materializes the rows."""
    products = (
        silver[PRODUCTS]
        .filter(IS_CURRENT_VERSION)
        .withColumnsRenamed(PRODUCT_COLUMN_MAP)
        .select(*PRODUCT_ORDER)
    )
    return (
        number_rows(products, PRODUCT_ORDER, "product_key")
        if "product_key" in columns
        else products
    )


def enrich_products(
    products: DataFrame, silver: Layer, columns: Sequence[str]
) -> DataFrame:
    """Enrich the output of ``product_members`` with the ERP category labels needed for ``columns``."""
    if any(label in columns for label in CATEGORY_COLUMN_MAP.values()):
        products = products.withColumn("listed_id", normalize_key("category_id"))
        products = lookup(products, {"listed_id": category_labels(silver[CATEGORIES])})
    return products.select(*columns)


def dim_products(
    silver: Layer, columns: Sequence[str] = DIM_PRODUCTS.schema.names
) -> DataFrame:
    """Build one row per current product version, adding surrogate keys and categories as ``columns`` requires."""
    return enrich_products(product_members(silver, columns), silver, columns)


def deduplicate_products(silver: Layer, columns: Sequence[str]) -> DataFrame:
    """Return one row per product number (``product``), with ``columns`` from its last row in ``PRODUCT_ORDER``."""
    dimension = dim_products(silver, sorted({*PRODUCT_ORDER, *columns}))
    join_key = normalize_key("product_number").alias("product")
    if not columns:
        return dimension.select(join_key).distinct()
    sort_key = struct(*PRODUCT_ORDER)
    return dimension.groupBy(join_key).agg(
        *(max_by(name, sort_key).alias(name) for name in columns)
    )


def sale_lines(sales: DataFrame) -> DataFrame:
    """Rename silver sales columns to business names; ``customer`` and the normalized ``product`` are the natural keys."""
    return sales.withColumn(
        "sls_prd_key", normalize_key("sls_prd_key")
    ).withColumnsRenamed(
        {**SALES_COLUMN_MAP, "sls_cust_id": "customer", "sls_prd_key": "product"}
    )


def build_product_key_lookup(products: DataFrame) -> DataFrame:
    """Map each product number (``product``) to its highest surrogate key, so joins cannot double-count sales."""
    return products.groupBy(normalize_key("product_number").alias("product")).agg(
        F.max("product_key").alias("product_key")
    )


def key_lookups(customers: DataFrame, products: DataFrame) -> dict[str, DataFrame]:
    """Build a lookup table per dimension that maps the natural key in ``sale_lines`` to the surrogate key."""
    customer_keys = customers.selectExpr("customer_id AS customer", "customer_key")
    return {"customer": customer_keys, "product": build_product_key_lookup(products)}


def fact_sales(sales: DataFrame, keys: dict[str, DataFrame]) -> DataFrame:
    """Return every silver sales line with the surrogate keys of its customer and current product, null if unmatched."""
    lines = sale_lines(sales).select(*SALES_COLUMN_MAP.values(), *keys)
    return lookup_dimensions(lines, keys).select(FACT_SALES.schema.names)


def _add_pending_keys(fact: DataFrame) -> DataFrame:
    pending_keys = {
        f"awaited_{key}": when(isnull(f"{key}_key"), col(key)) for key in _JOIN_KEYS
    }
    return fact.withColumns(pending_keys).select(FACT_WITH_LINEAGE.schema.names)


def traced_fact(sales: DataFrame, keys: dict[str, DataFrame]) -> DataFrame:
    """Build ``fact_sales`` in its storage schema, with lineage columns and any unmatched natural keys.

    If a dimension is missing from ``keys``, its key is left pending on every row.
    """
    schema = FACT_WITH_LINEAGE.schema
    lines = add_missing_columns(sale_lines(sales), schema).select(
        *SALES_COLUMN_MAP.values(), *_JOIN_KEYS, EXTRACT_DATE, "restored"
    )
    return _add_pending_keys(
        add_missing_columns(lookup_dimensions(lines, keys), schema)
    )


def resolve_pending_keys(fact: DataFrame, keys: dict[str, DataFrame]) -> DataFrame:
    """Backfill pending surrogate keys in stored fact rows from the ``keys`` lookups, preserving existing keys."""
    renamed = fact.withColumnsRenamed({f"awaited_{key}": key for key in keys})
    joined = lookup_dimensions(
        renamed, {key: table.toDF(key, f"found_{key}") for key, table in keys.items()}
    )
    return _add_pending_keys(
        joined.withColumns(
            {f"{key}_key": coalesce(f"{key}_key", f"found_{key}") for key in keys}
        )
    )
