"""Build one golden record per person from CRM and ERP data.

Two customer ids match if their names differ by at most one typo and they also share a birth date or a
customer number. Neither condition is sufficient alone: numbers get entered on the wrong customer's record, and
common names recur. Keys are normalized more aggressively than in silver, so fewer ERP rows go unmatched.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    nullif,
    regexp_replace,
    struct,
    upper,
    when,
)

from starmill.functions.text import UNKNOWN, null_if_unknown
from starmill.operators.components import label_groups
from starmill.operators.fuzzy import build_near_match_edges
from starmill.operators.joins import lookup
from starmill.plans.layers import Source, open_layers
from starmill.plans.silver import ERP_PREFIX, standardize_customers
from starmill.schemas import (
    CUSTOMERS,
    DATE,
    DEMOGRAPHICS,
    LOCATIONS,
    LONG,
    TEXT,
    TableSpec,
    columns,
)
from starmill.storage.scratch import materialize
from starmill.storage.warehouse import Target, open_warehouse

# Sentinel value the ERP uses for an unknown birth date.
PLACEHOLDER_BIRTH_DATE = date(1900, 1, 1)

_CRM_ATTRIBUTES = (
    "customer_number",
    "first_name",
    "last_name",
    "marital_status",
    "gender",
)

GOLDEN_IDS = TableSpec(
    "gold", "golden_customer_ids", columns(customer_id=LONG, golden_id=LONG)
)
GOLDEN_CUSTOMERS = TableSpec(
    "gold",
    "golden_customers",
    columns(
        golden_id=LONG,
        **dict.fromkeys(_CRM_ATTRIBUTES, TEXT),
        birth_date=DATE,
        country=TEXT,
        first_seen=DATE,
        last_seen=DATE,
        customer_ids=LONG,
        crm_records=LONG,
    ),
)


def normalize_customer_number(key: Column | str) -> Column:
    """Uppercase a customer number and strip non-alphanumeric characters and all leading ERP prefixes."""
    alphanumeric_key = regexp_replace(upper(key), "[^A-Z0-9]+", "")
    return regexp_replace(alphanumeric_key, f"^(?:{ERP_PREFIX})+", "")


def _normalize_name(col_name: str) -> Column:
    """Uppercase a name column and strip whitespace and punctuation."""
    return regexp_replace(upper(col_name), r"[^\p{L}\p{N}]+", "").alias(col_name)


def _max_by_non_null(col_name: str, *order_by: Column | str) -> Column:
    """Return the non-null value of ``col_name`` that ranks highest by ``order_by`` within the group."""
    return F.max(when(isnotnull(col_name), struct(*order_by, col_name)))[
        col_name
    ].alias(col_name)


def build_customer_profiles(
    raw_customers: DataFrame, demographics: DataFrame, locations: DataFrame
) -> DataFrame:
    """Build one profile per CRM customer id from each attribute's latest known value, enriched with ERP data."""
    standardized = standardize_customers(
        raw_customers.filter("cst_id IS NOT NULL")
    ).select(
        col("cst_id").alias("customer_id"),
        col("cst_create_date").alias("day"),
        nullif(normalize_customer_number("cst_key"), lit("")).alias("customer_number"),
        nullif("cst_firstname", lit("")).alias("first_name"),
        nullif("cst_lastname", lit("")).alias("last_name"),
        null_if_unknown(col("cst_marital_status")).alias("marital_status"),
        null_if_unknown(col("cst_gndr")).alias("gender"),
    )
    # Prefer a customer number whose numeric part matches the id, even if a later record has a different number.
    number_matches_id = expr(
        "try_cast(regexp_substr(customer_number, '[0-9]+') AS long) <=> customer_id"
    )
    crm = standardized.groupBy("customer_id").agg(
        _max_by_non_null("customer_number", number_matches_id, "day"),
        *(_max_by_non_null(col_name, "day") for col_name in _CRM_ATTRIBUTES[1:]),
        F.min("day").alias("first_seen"),
        F.max("day").alias("last_seen"),
        count("*").alias("crm_records"),
    )
    erp = (
        demographics.unionByName(locations, allowMissingColumns=True)
        .groupBy(normalize_customer_number("cid").alias("customer_number"))
        .agg(
            F.min(nullif("bdate", lit(PLACEHOLDER_BIRTH_DATE))).alias("birth_date"),
            F.min(null_if_unknown(col("gen"))).alias("erp_gender"),
            F.min(null_if_unknown(col("cntry"))).alias("country"),
        )
    )
    return lookup(materialize(crm), {"customer_number": erp}).select(
        *crm.columns, *erp.columns[1:]
    )


def match_profiles(profiles: DataFrame) -> DataFrame:
    """Return id pairs with fuzzy-matching names and the same birth date or customer number."""
    blocking_key = explode(
        array(col("birth_date").cast("string"), "customer_number")
    ).alias("evidence")
    candidates = profiles.select(
        "customer_id",
        _normalize_name("first_name"),
        _normalize_name("last_name"),
        blocking_key,
    )
    matchable = candidates.filter(
        "evidence IS NOT NULL AND first_name != '' AND last_name != ''"
    )
    return build_near_match_edges(
        matchable,
        "customer_id",
        exact=["evidence"],
        spelled=["first_name", "last_name"],
    )


def merge_profiles(profiles: DataFrame) -> DataFrame:
    """Merge profiles by ``golden_id``, taking each attribute from the most recently seen id where it is non-null."""
    attributes = (*_CRM_ATTRIBUTES, "erp_gender", "birth_date", "country")
    merged = (
        profiles.filter("customer_ids > 1")
        .groupBy("golden_id", "customer_ids")
        .agg(
            *(
                _max_by_non_null(col_name, "last_seen", "customer_id")
                for col_name in attributes
            ),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("crm_records").alias("crm_records"),
        )
    )
    # Most people have a single id, so their profiles bypass the aggregation to avoid a shuffle.
    golden_records = merged.unionByName(
        profiles.filter("customer_ids = 1").drop("customer_id")
    )
    return golden_records.withColumn(
        "gender", coalesce("gender", "erp_gender", lit(UNKNOWN))
    ).drop("erp_gender")


def build_golden_records(
    spark: SparkSession, source: Source, warehouse: Target = None
) -> DataFrame:
    """Write and return one golden record per person, using their smallest customer id as ``golden_id``.

    The ``gold.golden_customer_ids`` table maps every customer id to its ``golden_id``.
    """
    layers = open_layers(spark, source)
    warehouse = open_warehouse(spark, warehouse)
    silver = layers.silver
    profiles = materialize(
        build_customer_profiles(
            layers.bronze[CUSTOMERS], silver[DEMOGRAPHICS], silver[LOCATIONS]
        )
    )
    grouped = label_groups(profiles, match_profiles(profiles))
    resolved_profiles = grouped.withColumnsRenamed(
        {"group_id": "golden_id", "group_size": "customer_ids"}
    )
    warehouse.table(GOLDEN_IDS).replace(resolved_profiles)
    return warehouse.table(GOLDEN_CUSTOMERS).replace(merge_profiles(resolved_profiles))
