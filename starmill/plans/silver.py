"""Cleaning rules that transform each bronze table into its silver table.

Every ``clean_*`` function takes raw rows and passes through extra columns, such as a file name or an
extract date, so full loads, merges and streams can all share them. Only customers and products require a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    replace,
    substr,
    substring,
    to_date,
    trim,
    upper,
    when,
)

from starmill.frames import Layer, LazyLayer
from starmill.functions.dates import (
    decode_int_date,
    date_desc_sort_key,
    null_if_after,
    as_timestamp_ntz,
)
from starmill.functions.numbers import repaired_amount, repaired_price
from starmill.functions.text import (
    UNKNOWN,
    normalize_code,
    normalize_key,
    map_codes_to_labels,
    strip_prefix,
    strip_separator,
)
from starmill.operators.dedupe import first_per_key
from starmill.operators.history import end_date_versions
from starmill.schemas import (
    CATEGORIES,
    CLEAN_SCHEMAS,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOAD_TIMESTAMP,
    LOCATIONS,
    PRODUCTS,
    SALES,
    SALES_DATES,
    SOURCE_SCHEMAS,
)

# Mappings from each label to its source system codes, in upper case.
MARITAL_STATUSES = {"Single": ["S"], "Married": ["M"]}
CRM_GENDERS = {"Male": ["M"], "Female": ["F"]}
ERP_GENDERS = {"Male": ["M", "MALE"], "Female": ["F", "FEMALE"]}
PRODUCT_LINES = {
    "Mountain": ["M"],
    "Road": ["R"],
    "Other Sales": ["S"],
    "Touring": ["T"],
}
COUNTRIES = {"Germany": ["DE"], "United States": ["US", "USA"]}

# ERP customer number formats: prefixed in demographics, hyphenated in locations.
ERP_PREFIX = "NAS"
HYPHENATED_PREFIX = "AW-"
# A raw product key consists of the category id, one separator and the product number.
CATEGORY_ID_LENGTH = 5

# Raw columns that break ties between versions with the same create or start date, in priority order.
CUSTOMER_TIEBREAKERS = (
    "cst_key",
    "cst_firstname",
    "cst_lastname",
    "cst_marital_status",
    "cst_gndr",
)
PRODUCT_TIEBREAKERS = ("prd_id", "prd_key", "prd_nm", "prd_cost", "prd_line")


def latest_customer_records(
    raw: DataFrame, aggregates: Sequence[Column] = ()
) -> DataFrame:
    """Return the latest raw record for each non-null customer id, with ``aggregates`` over all its records."""
    sort_keys = [date_desc_sort_key("cst_create_date"), *CUSTOMER_TIEBREAKERS]
    return first_per_key(
        raw.filter("cst_id IS NOT NULL"), ["cst_id"], sort_keys, aggregates
    )


def standardize_customers(raw: DataFrame) -> DataFrame:
    """Trim customer names and map marital status and gender codes to labels."""
    return raw.withColumns(
        {
            "cst_firstname": trim("cst_firstname"),
            "cst_lastname": trim("cst_lastname"),
            "cst_marital_status": map_codes_to_labels(
                normalize_code("cst_marital_status"), MARITAL_STATUSES
            ),
            "cst_gndr": map_codes_to_labels(normalize_code("cst_gndr"), CRM_GENDERS),
        }
    )


def clean_customers(raw: DataFrame) -> DataFrame:
    """Deduplicate customers by id, keeping the latest record, and standardize the result."""
    return standardize_customers(latest_customer_records(raw))


def product_line(code: Column | str) -> Column:
    """Map a product line code to its label. Codes are only right-padded, so leading spaces are significant."""
    return map_codes_to_labels(normalize_key(code), PRODUCT_LINES)


def product_number(raw_key: str) -> Column:
    """Extract the product number that follows the category id in a raw product key."""
    return substr(raw_key, lit(CATEGORY_ID_LENGTH + 2))


def clean_products(raw: DataFrame) -> DataFrame:
    """Split the key, default null costs to 0, map line codes to labels, and end-date each version before the next starts.

    Source end dates are discarded because they often precede the start date.
    """
    versions = end_date_versions(
        raw, normalize_key("prd_key"), "prd_start_dt", PRODUCT_TIEBREAKERS, "prd_end_dt"
    )
    return versions.withColumns(
        {
            "cat_id": replace(
                substring("prd_key", 1, CATEGORY_ID_LENGTH), lit("-"), lit("_")
            ),
            "prd_key": product_number("prd_key"),
            "prd_cost": coalesce("prd_cost", lit(0)),
            "prd_line": product_line("prd_line"),
            "prd_start_dt": to_date("prd_start_dt"),
        }
    )


def repaired_measures(price_from_repaired_amount: bool = False) -> dict[str, Column]:
    """Return the expressions that repair ``sls_sales`` and ``sls_price`` in raw sales.

    By default each repair uses only raw values, so a line with a null amount and a negative price gets
    a repaired amount but a null price.
    """
    amount = col("sls_sales")
    quantity = col("sls_quantity")
    price = col("sls_price")
    new_amount = repaired_amount(amount, quantity, price)
    new_price = repaired_price(
        new_amount if price_from_repaired_amount else amount, quantity, price
    )
    return {"sls_sales": new_amount, "sls_price": new_price}


@cache
def _clean_sales_exprs(price_from_repaired_amount: bool) -> dict[str, Column]:
    """Return the sales cleaning expressions, cached because building them takes as long as cleaning a small micro-batch."""
    date_exprs = {name: decode_int_date(col(name)) for name in SALES_DATES}
    return {**date_exprs, **repaired_measures(price_from_repaired_amount)}


def clean_sales(raw: DataFrame, price_from_repaired_amount: bool = False) -> DataFrame:
    """Parse the three yyyymmdd integer dates and repair missing or non-positive amounts and prices."""
    return raw.withColumns(_clean_sales_exprs(price_from_repaired_amount))


def clean_demographics_exprs(as_of: date) -> dict[str, Column]:
    """Return the cleaning expression for each raw demographics column."""
    return {
        "cid": strip_prefix(col("cid"), ERP_PREFIX),
        "bdate": null_if_after(col("bdate"), as_of),
        "gen": map_codes_to_labels(normalize_code("gen"), ERP_GENDERS),
    }


def clean_demographics(raw: DataFrame, as_of: date) -> DataFrame:
    """Strip the key prefix, set birth dates after ``as_of`` to null, and map gender codes to labels."""
    return raw.withColumns(clean_demographics_exprs(as_of))


def clean_location_exprs() -> dict[str, Column]:
    """Return the cleaning expression for each raw location column."""
    country = trim("cntry")
    return {
        "cid": strip_separator(col("cid"), "-", only_after=HYPHENATED_PREFIX),
        "cntry": map_codes_to_labels(
            upper(country), COUNTRIES, when(country != "", country).otherwise(UNKNOWN)
        ),
    }


def clean_locations(raw: DataFrame) -> DataFrame:
    """Normalize the customer key to the CRM format and map country codes to names."""
    return raw.withColumns(clean_location_exprs())


def clean_categories(raw: DataFrame) -> DataFrame:
    """Return the categories unchanged."""
    return raw


def clean_layer(bronze: Layer, as_of: date) -> Layer:
    """Build the six silver tables lazily, without load timestamps. Each depends only on its own bronze table."""
    cleaners = {
        CUSTOMERS: clean_customers,
        PRODUCTS: clean_products,
        SALES: clean_sales,
        DEMOGRAPHICS: partial(clean_demographics, as_of=as_of),
        LOCATIONS: clean_locations,
        CATEGORIES: clean_categories,
    }

    def clean_table(name: str) -> DataFrame:
        return cleaners[name](bronze[name].select(SOURCE_SCHEMAS[name].names)).select(
            CLEAN_SCHEMAS[name].names
        )

    return LazyLayer(cleaners, clean_table)


def add_load_timestamp(df: DataFrame, time: datetime) -> DataFrame:
    """Add a load timestamp column set to ``time``."""
    return df.withColumn(LOAD_TIMESTAMP, as_timestamp_ntz(time))
