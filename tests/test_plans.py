"""Check physical plans for performance regressions that small datasets would not reveal."""

from __future__ import annotations

import re
from uuid import uuid4

import pytest

from starmill.frames import add_missing_columns
from starmill.jobs import JOBS
from starmill.loads.refresh import load_warehouse
from starmill.loads.silver import load_silver
from starmill.loads.views import define_gold_views, sales_by_country
from starmill.plans.layers import Layers, open_layers
from starmill.quality.findings import count_findings
from starmill.quality.sales import find_invalid_lines
from starmill.quality.star import star_violations
from starmill.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    SOURCE_SCHEMAS,
)
from starmill.sources.delimited import find_bad_lines, parse_valid_lines
from starmill.sources.deliveries import read_delivery
from starmill.storage.audit import DEFAULT_AS_OF
from starmill.storage.warehouse import Warehouse
from tests.support import largest_task_share, get_physical_plan, settings

# The JVM never JIT-compiles methods above this bytecode size, and interpreting them is several times slower.
JIT_LIMIT = 8000


def get_scanned_columns(df):
    """Return the column names read by each scan in the physical plan."""
    schemas = re.findall(r"ReadSchema: struct<(.*)>", get_physical_plan(df))
    return sorted(sorted(re.findall(r"(\w+):", schema)) for schema in schemas)


@pytest.fixture(scope="module")
def loaded(spark, awkward, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("loaded")))
    load_warehouse(spark, awkward, warehouse)
    return warehouse


@pytest.mark.parametrize("table", [SALES, DEMOGRAPHICS, LOCATIONS, CATEGORIES])
def test_row_level_cleaning_does_not_shuffle(spark, awkward, table):
    assert "Exchange" not in get_physical_plan(
        open_layers(spark, awkward).silver[table]
    )


def test_customer_filter_is_pushed_down_to_both_scans(spark, awkward):
    filters = re.findall(
        r"PushedFilters: .*",
        get_physical_plan(JOBS["customer_lookup"](spark, awkward, customer_id=7)),
    )
    assert len(filters) == 2 and all(
        "EqualTo(cst_id,7)" in scan_filters for scan_filters in filters
    )


def test_date_filter_is_pushed_down_to_fact_scan(spark, loaded):
    recent_sales_df = (
        open_layers(spark, loaded).fact_sales().filter("order_date >= '2025-01-01'")
    )
    assert "GreaterThanOrEqual(order_date,2025-01-01)" in get_physical_plan(
        recent_sales_df
    )


def test_salted_report_prunes_unused_columns(spark, loaded, salted_joins):
    report_df = JOBS["shipping_lead_times"](spark, loaded)
    assert "_salt" in get_physical_plan(report_df)
    assert get_scanned_columns(report_df) == [
        ["country", "customer_key"],
        ["customer_key", "order_date", "shipping_date"],
    ]


def test_report_joins_large_dimensions_without_sorting_fact_table(
    spark, loaded, as_if_large
):
    plan = get_physical_plan(JOBS["revenue_by_market"](spark, loaded), "simple")
    assert plan.count("ShuffledHashJoin") == 2 and "Sort" not in plan


def test_derived_dimension_skips_unused_tables(spark, awkward):
    plan = get_physical_plan(
        open_layers(spark, awkward).dim_customers("customer_id", "country")
    )
    assert LOCATIONS in plan and DEMOGRAPHICS not in plan


def test_generated_methods_stay_below_jit_limit(spark, awkward):
    lines_df = read_delivery(spark, awkward).lines
    layers = open_layers(spark, awkward)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        queries = [
            find_bad_lines(lines_df, SOURCE_SCHEMAS),
            parse_valid_lines(lines_df, SALES, SOURCE_SCHEMAS[SALES]),
            layers.fact_sales(),
            find_invalid_lines(layers),
            JOBS["open_order_backlog"](spark, layers),
        ]
        for df in queries:
            method_sizes = re.findall(
                r"maxMethodCodeSize:(\d+)", get_physical_plan(df, "codegen")
            )
            assert max(map(int, method_sizes)) < JIT_LIMIT


def count_scans(df, prefix):
    """Count the scans that read a column whose name starts with ``prefix``."""
    return sum(
        any(name.startswith(prefix) for name in names)
        for names in get_scanned_columns(df)
    )


def test_silver_checks_scan_each_table_once(spark, awkward):
    findings_df = count_findings(open_layers(spark, awkward), DEFAULT_AS_OF)
    # Sales are scanned twice because both the raw and cleaned rows are checked.
    assert [
        count_scans(findings_df, prefix) for prefix in ("sls_", "cst_", "prd_")
    ] == [2, 1, 1]


def test_gold_checks_scan_fact_table_once(spark, loaded):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert (
            get_physical_plan(star_violations(open_layers(spark, loaded))).count(
                "/gold/fact_sales/"
            )
            == 1
        )


@pytest.mark.parametrize("name", ["dim_customers_preview", "dim_products_preview"])
def test_preview_materializes_only_displayed_rows(spark, awkward, name):
    materialized_files = [
        file for file in JOBS[name](spark, awkward).inputFiles() if awkward not in file
    ]
    assert sum(spark.read.parquet(file).count() for file in materialized_files) <= 10


@pytest.fixture(scope="module")
def skewed_views(spark, tmp_path_factory):
    """Create gold views over skewed data.

    A third of the sales lines share one customer ID, another third have a null
    customer ID, and half the product rows are identical.
    """
    ids_df = spark.range(0, 120_000, 1, 16)
    raw_tables = {
        CUSTOMERS: ids_df.selectExpr(
            "id AS cst_id", "if(id % 2 = 0, NULL, concat('AW', id)) AS cst_key"
        ),
        PRODUCTS: ids_df.selectExpr(
            "concat('AA-BB-', if(id % 2 = 0, 0, id)) AS prd_key"
        ),
        LOCATIONS: ids_df.selectExpr("concat('AW', id) AS cid"),
        CATEGORIES: spark.sql("SELECT 'AA_BB' AS id"),
        SALES: ids_df.selectExpr(
            "string(id) AS sls_ord_num",
            "string(id) AS sls_prd_key",
            "array(7, NULL, id)[id % 3] AS sls_cust_id",
        ),
    }
    bronze = {
        name: add_missing_columns(raw_tables.get(name, ids_df.limit(0)), schema)
        for name, schema in SOURCE_SCHEMAS.items()
    }
    warehouse = Warehouse(
        spark, str(tmp_path_factory.mktemp("skewed")), f"t{uuid4().hex}_"
    )
    load_silver(spark, Layers(bronze), warehouse)
    return define_gold_views(warehouse)


@pytest.mark.parametrize("view", ["dim_customers", "dim_products", "fact_sales"])
def test_views_avoid_skew_on_hot_and_null_keys(spark, skewed_views, as_if_large, view):
    scaled_down_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with settings(spark, scaled_down_conf):
        assert largest_task_share(spark.table(f"{skewed_views}.{view}")) < 0.25


def test_each_view_scans_customers_at_most_three_times(
    spark, skewed_views, as_if_large
):
    assert count_scans(spark.table(f"{skewed_views}.fact_sales"), "cst_") == 3
    assert count_scans(sales_by_country(spark, skewed_views), "cst_") <= 6
