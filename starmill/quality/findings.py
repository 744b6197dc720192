"""Count the rows each bronze and silver pass/fail check would report, in a single pass over each table.

Each row emits a key for every check that applies to it: either a key to validate or a parent key to match
against. One aggregation counts both per check and key, and a per-check expression converts the counts to findings.
"""

from __future__ import annotations

from datetime import date
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, lit, posexplode, when

from starmill.frames import union_all
from starmill.functions.dates import is_invalid_int_date
from starmill.functions.text import normalize_key, has_prefix
from starmill.plans.layers import Layers
from starmill.plans.silver import ERP_PREFIX
from starmill.quality import rules, values
from starmill.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    SALES_DATES,
)

# SQL expressions for the number of findings per key, given its counts of checked ``rows`` and matching ``parents``.
CHECKS = {
    "check_duplicate_keys": "int(rows > 1)",
    "check_untrimmed_text": "1",
    "check_product_costs": "rows",
    "check_product_dates": "rows",
    "check_future_birth_dates": "1",
    "check_key_prefixes": "1",
    "check_integer_dates": "rows",
    "check_date_order": "rows",
    "check_sales_equation": "rows",
    "check_unknown_products": "int(parents = 0)",
    "check_unknown_customers": "if(parents = 0, rows, 0)",
    "check_orphan_locations": "int(parents = 0)",
    "check_unused_categories": "int(parents = 0)",
}


class CheckKey(NamedTuple):
    """The key a row emits for a check, or null if it has none. Keys are counted separately per ``origin``."""

    check: str
    key: Column
    origin: str = ""
    is_parent: bool = False


def _violation_key(check_name: str, condition: Column) -> CheckKey:
    return CheckKey(check_name, when(condition, ""))


def _uniqueness_keys(name: str) -> list[CheckKey]:
    """Build the duplicate check's keys. A null ID is emitted twice so that even a single null is a finding."""
    key_exprs = (f"coalesce(string({name}), '')", f"if({name} IS NULL, '', NULL)")
    return [
        CheckKey("check_duplicate_keys", expr(key_expr), name) for key_expr in key_exprs
    ]


def _prefix_check_key(name: str) -> CheckKey:
    key = normalize_key(name)
    return CheckKey("check_key_prefixes", when(has_prefix(key, ERP_PREFIX), key), name)


@cache
def _trim_check_key(name: str) -> CheckKey:
    is_untrimmed = values.is_untrimmed(lit(name), col(name))
    return CheckKey(
        "check_untrimmed_text", when(is_untrimmed, expr(f"coalesce({name}, '')")), name
    )


@cache
def _silver_check_keys(as_of: date) -> dict[str, list[CheckKey]]:
    return {
        CUSTOMERS: [
            *_uniqueness_keys("cst_id"),
            _prefix_check_key("cst_key"),
            CheckKey("check_unknown_customers", expr("string(cst_id)"), is_parent=True),
            CheckKey(
                "check_orphan_locations", normalize_key("cst_key"), is_parent=True
            ),
        ],
        PRODUCTS: [
            *_uniqueness_keys("prd_id"),
            _violation_key("check_product_costs", values.has_bad_cost()),
            _violation_key("check_product_dates", values.ends_before_start()),
            CheckKey(
                "check_unknown_products", normalize_key("prd_key"), is_parent=True
            ),
            CheckKey(
                "check_unused_categories", normalize_key("cat_id"), is_parent=True
            ),
        ],
        SALES: [],
        DEMOGRAPHICS: [
            _prefix_check_key("cid"),
            CheckKey(
                "check_future_birth_dates",
                when(col("bdate") > lit(as_of), expr("string(bdate)")),
            ),
        ],
        LOCATIONS: [CheckKey("check_orphan_locations", normalize_key("cid"))],
        CATEGORIES: [CheckKey("check_unused_categories", normalize_key("id"))],
    }


@cache
def _raw_sales_check_keys() -> list[CheckKey]:
    return [
        *(
            _violation_key("check_integer_dates", is_invalid_int_date(col(name)))
            for name in SALES_DATES
        ),
        _violation_key("check_date_order", rules.has_dates_out_of_order()),
        _violation_key("check_sales_equation", rules.has_bad_amounts()),
        CheckKey("check_unknown_products", normalize_key("sls_prd_key")),
        CheckKey("check_unknown_customers", expr("string(sls_cust_id)")),
    ]


def _explode_check_keys(df: DataFrame, check_keys: list[CheckKey]) -> DataFrame:
    check_names, keys, origins, parent_flags = zip(*check_keys, strict=True)
    metadata = {
        "check": map(list(CHECKS).index, check_names),
        "origin": origins,
        "parents": map(int, parent_flags),
    }
    metadata_exprs = (
        f"array({', '.join(map(repr, literals))})[pos] AS {name}"
        for name, literals in metadata.items()
    )
    return (
        df.select(posexplode(array(*keys)))
        .filter("col IS NOT NULL")
        .selectExpr("col AS key", *metadata_exprs)
    )


def count_findings(layers: Layers, as_of: date) -> DataFrame:
    """Return the ``findings`` count per ``check_name``. Checks that run on both layers count only silver."""
    key_dfs = [_explode_check_keys(layers.bronze[SALES], _raw_sales_check_keys())]
    for table, check_keys in _silver_check_keys(as_of).items():
        key_dfs.append(
            _explode_check_keys(
                layers.silver[table],
                [
                    *check_keys,
                    *map(_trim_check_key, values.TRIMMED_COLUMNS.get(table, ())),
                ],
            )
        )
    count_exprs = (expr("sum(1 - parents) AS rows"), expr("sum(parents) AS parents"))
    key_counts_df = (
        union_all(key_dfs).groupBy("check", "origin", "key").agg(*count_exprs)
    )
    sum_exprs = (
        f"coalesce(sum({CHECKS[name]}) FILTER (WHERE check = {i}), 0) AS {name}"
        for i, name in enumerate(CHECKS)
    )
    return key_counts_df.selectExpr(*sum_exprs).unpivot(
        [], None, "check_name", "findings"
    )
