"""Test that data quality checks detect star schema violations and estimates stay within error bounds."""

from __future__ import annotations

from datetime import date

from pyspark.sql.functions import lit

from starmill.plans.layers import Layers
from starmill.quality.browse import trace_customer
from starmill.quality.deliveries import file_headers
from starmill.quality.links import not_in_counts
from starmill.quality.profile import column_profile, heavy_keys, profile_columns
from starmill.quality.sales import price_outliers
from starmill.quality.star import star_violations
from starmill.quality.suites import SILVER_CHECKS, run_silver_checks
from starmill.schemas import CUSTOMERS, SALES, SOURCE_SCHEMAS
from starmill.storage.audit import Batch
from tests.support import (
    connect,
    make_source_df,
    collect_sorted_rows,
    write_source,
    write_text,
)


def sale(product="P", customer=1, price=1):
    return "SO1", product, customer, 20240101, 20240102, 20240103, price, 1, price


def test_each_star_schema_check_detects_violations(spark):
    customers = [
        (1, 1, "Male"),
        (1, 2, "Male"),
        (3, 2, "M"),
        (None, 4, None),
        (5, None, "n/a"),
        (6, 6, "Female"),
    ]
    gold = {
        "dim_customers": spark.createDataFrame(
            customers, "customer_key long, customer_id long, gender string"
        ),
        "dim_products": spark.createDataFrame(
            [(1, "a"), (1, "A "), (2, " a"), (3, None)],
            "product_key long, product_number string",
        ),
        "fact_sales": spark.createDataFrame(
            [(1, 1), (None, 1), (9, 9)], "customer_key long, product_key long"
        ),
    }
    master_records = [(1, "Female"), (4, "Male"), (6, "n/a")]
    silver = {
        CUSTOMERS: spark.createDataFrame(master_records, "cst_id long, cst_gndr string")
    }
    assert collect_sorted_rows(
        star_violations(Layers({SALES: spark.range(5)}, silver, gold))
    ) == [
        ("customer_unique", 6, 5),
        ("fact_has_customer", 3, 2),
        ("fact_has_product", 3, 1),
        ("fact_row_count", 3, 2),
        ("gender_domain", 6, 2),
        ("gender_master", 6, 2),
        ("product_key_unique", 4, 2),
        ("product_number_unique", 4, 3),
    ]


def test_check_results_are_stored_once_per_batch(spark, empty, warehouse):
    first_batch, retried_batch = Batch(), Batch()
    for batch in (first_batch, retried_batch, retried_batch):
        assert [
            row.passed
            for row in run_silver_checks(spark, empty, warehouse, batch).collect()
        ] == [True] * 13
    assert [
        row["count"]
        for row in warehouse.read(SILVER_CHECKS).groupBy("batch_id").count().collect()
    ] == [13, 13]


def test_not_in_matches_all_rows_for_empty_parent_and_none_for_null_parent_key(
    spark, tmp_path
):
    null_key_product = (1, None, "Tent", 1, "M", None, None)
    folder = write_source(
        tmp_path,
        crm_sales_details=[sale(), sale(None, None)],
        crm_prd_info=[null_key_product],
    )
    assert collect_sorted_rows(not_in_counts(spark, folder))[2:] == [
        ("sales_customer", 2, 0, 1, 2),
        ("sales_product", 2, 1, 1, 0),
    ]


def test_price_outlier_threshold_is_exclusive(spark):
    layers = Layers(
        {
            SALES: make_source_df(
                spark, SALES, [sale(price=price) for price in (1, 2, 10, 10, 50, 51)]
            )
        }
    )
    assert collect_sorted_rows(
        price_outliers(spark, layers).select("sls_price", "median_price")
    ) == [(1, 10), (51, 10)]
    assert price_outliers(spark, layers, factor=10).isEmpty()


def test_header_check_ignores_case_but_enforces_column_order(spark, tmp_path):
    # Synthetic files, one with its columns intentionally swapped.
    for name, header in (
        ("plain", "cid,cntry"),
        ("marked", "\ufeffCID,CNTRY\r"),
        ("swapped", "cntry,cid"),
    ):
        write_text(tmp_path / f"erp/loc_a101/{name}.csv", [header, "AW-1,DE"])
    results = collect_sorted_rows(
        file_headers(spark, str(tmp_path)).select("header", "passed")
    )
    assert results == [("CID,CNTRY", True), ("cid,cntry", True), ("cntry,cid", False)]


def test_trace_customer_handles_known_and_unknown_ids(spark):
    record = (5, "AW5", " Al", "Oz", "s", "m", date(2024, 1, 1))
    layers = Layers({CUSTOMERS: make_source_df(spark, CUSTOMERS, [record, record])})
    silver_row = ("silver", 5, "AW5", "Al", "Oz", "Single", "Male", date(2024, 1, 1))
    assert collect_sorted_rows(trace_customer(spark, layers, 5)) == [
        ("bronze", *record),
        ("bronze", *record),
        silver_row,
    ]
    assert trace_customer(spark, layers, 6).isEmpty()


def test_column_profile_is_exact_except_for_distinct_counts(spark, source):
    connection = connect(source)
    profile = collect_sorted_rows(column_profile(spark, source))
    expected_columns = [
        (table, name)
        for table, schema in SOURCE_SCHEMAS.items()
        for name in schema.names
    ]
    assert [row[:2] for row in profile] == sorted(expected_columns)
    for table, name, row_count, null_count, distinct_estimate in profile:
        counts_sql = f"count(*), count(*) - count({name}), count(DISTINCT {name})"
        [exact_counts] = connection.sql(f"SELECT {counts_sql} FROM {table}").fetchall()
        assert (row_count, null_count) == exact_counts[:2]
        assert abs(distinct_estimate - exact_counts[2]) <= 0.05 * exact_counts[2]


def test_profile_handles_empty_strings_nulls_and_high_cardinality(spark):
    df = spark.range(300_000).select(
        "id", lit("").alias("blank"), lit(None).cast("date").alias("never")
    )
    estimates = {
        row.column_name: row.distinct_estimate for row in profile_columns(df).collect()
    }
    assert (estimates["blank"], estimates["never"]) == (1, 0)
    assert abs(estimates["id"] - 300_000) <= 15_000


def test_detects_all_heavy_hitters(spark, source):
    connection = connect(source)
    [(total_rows,)] = connection.sql(f"SELECT count(*) FROM {SALES}").fetchall()
    values_sql = "[sls_cust_id::TEXT, upper(rtrim(sls_prd_key, ' '))]"
    unpivot_sql = (
        f"unnest(['sls_cust_id', 'sls_prd_key']), unnest({values_sql}) AS value"
    )
    counts = connection.sql(
        f"SELECT *, count(*) FROM (SELECT {unpivot_sql} FROM {SALES}) WHERE value NOT NULL GROUP BY ALL"
    )
    exact = {(column, value): count for column, value, count in counts.fetchall()}
    estimates = {
        (column, value): count
        for column, value, count in heavy_keys(spark, source).collect()
    }
    assert {key for key, count in exact.items() if count >= total_rows / 100} <= set(
        estimates
    )
    assert all(
        exact[key] >= total_rows / 200 and abs(count - exact[key]) <= total_rows / 1000
        for key, count in estimates.items()
    )


def test_detects_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    customer_expr = "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 WHEN id % 3 > 0 THEN id END AS sls_cust_id"
    sales_df = spark.range(0, 600_000, 1, 4).selectExpr(
        customer_expr, "string(id) AS sls_prd_key"
    )
    [(column, key, estimate)] = heavy_keys(spark, Layers({SALES: sales_df})).collect()
    assert (column, key) == ("sls_cust_id", "-1") and abs(estimate - 6000) <= 600
