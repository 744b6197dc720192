"""Test full loads: refreshes, failure handling, restarts, and querying the result through views and reports."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial
from unittest import mock
from uuid import uuid4

import pytest
from pyspark.sql.functions import raise_error

from starmill import crosscheck
from starmill.jobs import JOBS
from starmill.loads.batch import LoadFailed
from starmill.loads.gold import build_gold
from starmill.loads.refresh import load_warehouse, refresh_warehouse
from starmill.loads.silver import load_demographics, load_sales, load_silver
from starmill.loads.views import define_gold_views, reload_customers_under_views
from starmill.plans import gold, silver
from starmill.plans.layers import Layers
from starmill.quality.suites import GOLD_CHECKS, SILVER_CHECKS
from starmill.schemas import (
    BRONZE,
    CUSTOMERS,
    DEMOGRAPHICS,
    FACT_SALES,
    GOLD,
    SALES,
    SILVER,
    SOURCE_SCHEMAS,
)
from starmill.session import run_concurrently
from starmill.sources.tables import read_source_tables
from starmill.storage.audit import Batch
from starmill.storage.warehouse import Warehouse
from tests.support import (
    DUCKDB_TYPES,
    assert_matches_crosscheck,
    assert_same_rows,
    connect,
    failing_publish,
    make_source_df,
    get_physical_plan,
    collect_sorted_rows,
    override_source_table,
)

STAR_JOBS = (
    "category_coverage",
    "check_star_orphans",
    "customer_cohorts",
    "customer_demographics",
    "customer_lookup",
    "customer_report",
    "customer_rfm_scores",
    "gold_preview",
    "layer_reconciliation",
    "product_abc_classes",
    "product_report",
    "revenue_by_month_category",
    "revenue_cube",
    "sales_kpis",
    "sales_row_validation",
    "shipping_lead_times",
    "top_customers_by_country",
)


def connect_to_loaded_files(folder):
    """Return a DuckDB connection whose source tables are overridden with the rows ingested from the raw files."""
    connection = connect(folder)
    for table, schema in SOURCE_SCHEMAS.items():
        casts = (
            f"fields[{i}]::{DUCKDB_TYPES[f.dataType.simpleString()]} AS {f.name}"
            for i, f in enumerate(schema, 1)
        )
        lines_sql = crosscheck.build_statement("loaded_lines")
        override_source_table(
            connection,
            table,
            f"SELECT {', '.join(casts)} FROM ({lines_sql}) WHERE table_name = '{table}'",
        )
    return connection


def run_crosscheck(connection, name):
    return connection.sql(crosscheck.build_statement(name)).fetchall()


@pytest.fixture(scope="module")
def refreshed(spark, awkward, tmp_path_factory):
    warehouse = Warehouse(
        spark, str(tmp_path_factory.mktemp("refreshed")), f"t{uuid4().hex}_"
    )
    refresh_warehouse(spark, awkward, warehouse)
    return warehouse


def test_refresh_builds_and_checks_every_layer(spark, source, warehouse):
    report_df = refresh_warehouse(spark, source, warehouse)
    connection = connect_to_loaded_files(source)
    assert_same_rows(
        report_df.collect(), run_crosscheck(connection, "revenue_by_market")
    )
    for table, spec in BRONZE.items():
        assert_same_rows(
            warehouse.read(spec).drop("file_name").collect(),
            connection.sql(f"FROM {table}").fetchall(),
        )
    for spec, name in (
        (SILVER_CHECKS, "silver_quality_suite"),
        (GOLD_CHECKS, "gold_quality_suite"),
    ):
        assert_same_rows(
            warehouse.read(spec).drop("batch_id", "dwh_load_date").collect(),
            run_crosscheck(connection, name),
        )


def test_refresh_is_idempotent(spark, awkward, refreshed):
    specs = [*BRONZE.values(), *SILVER.values(), *GOLD.values()]
    rows_before = [collect_sorted_rows(refreshed.read(spec)) for spec in specs]
    refresh_warehouse(spark, awkward, refreshed)
    assert [collect_sorted_rows(refreshed.read(spec)) for spec in specs] == rows_before
    assert {refreshed.table(spec).current().number for spec in specs} == {2}


def test_jobs_read_from_persisted_warehouse(spark, awkward, refreshed):
    def run_job(name):
        return JOBS[name](spark, refreshed).collect()

    connection = connect_to_loaded_files(awkward)
    for name, rows in zip(
        STAR_JOBS,
        run_concurrently(spark, (partial(run_job, name) for name in STAR_JOBS)),
        strict=True,
    ):
        assert_same_rows(rows, run_crosscheck(connection, name))


def test_orphan_check_requires_only_gold_layer(spark, awkward, warehouse):
    build_gold(spark, awkward, warehouse)
    assert_matches_crosscheck(
        JOBS["check_star_orphans"](spark, warehouse), awkward, "check_star_orphans"
    )


def test_views_match_materialized_gold_tables(spark, refreshed):
    schema = define_gold_views(refreshed)
    for name, spec in GOLD.items():
        view_df = spark.table(f"{schema}.{name}")
        table_df = refreshed.read(spec)
        assert (view_df.dtypes, collect_sorted_rows(view_df)) == (
            table_df.dtypes,
            collect_sorted_rows(table_df),
        )


def test_views_reflect_reloaded_silver_table(spark, source):
    connection, expected = connect(source), []
    select_list = (
        "country, count(*), count(DISTINCT customer_key), coalesce(sum(sales), 0)"
    )
    by_country = f"{select_list} FROM ({crosscheck.build_statement('joined_star')}) GROUP BY country"
    expected += connection.sql(f"SELECT 'before', {by_country}").fetchall()
    override_source_table(
        connection,
        CUSTOMERS,
        "FROM crm_cust_info UNION ALL SELECT * EXCLUDE (extract_dt) FROM crm_cust_feed",
    )
    expected += connection.sql(f"SELECT 'after', {by_country}").fetchall()
    assert_same_rows(reload_customers_under_views(spark, source).collect(), expected)


def test_restart_completes_batch_and_skips_loaded_tables(spark, awkward, warehouse):
    bronze = read_source_tables(spark, awkward)
    batch_time = datetime(2025, 6, 1, 4, 30)
    failing_df = bronze[SALES].withColumn(
        "sls_ord_num", raise_error("connection lost").cast("string")
    )
    with pytest.raises(LoadFailed, match=f"silver.{SALES}"):
        load_warehouse(
            spark, Layers({**bronze, SALES: failing_df}), warehouse, Batch(batch_time)
        )
    assert {spec.name for spec in warehouse.tables()} == set(SILVER) - {SALES}
    (failure,) = (
        warehouse.audit.read()
        .filter("status = 'failed' AND table_name IS NOT NULL")
        .collect()
    )
    assert failure.table_name == SALES and "connection lost" in failure.error

    reopened = Warehouse(spark, warehouse.location)
    summary_df = load_warehouse(spark, awkward, reopened, reopened.audit.last_batch())
    assert collect_sorted_rows(summary_df) == sorted(
        (spec.layer, spec.name, reopened.read(spec).count(), int(spec.name == SALES), 1)
        for spec in (*SILVER.values(), *GOLD.values())
    )
    assert collect_sorted_rows(
        reopened.read(SILVER[SALES]).select("dwh_load_date").distinct()
    ) == [(batch_time,)]
    assert_matches_crosscheck(reopened.read(FACT_SALES), awkward, "fact_sales")


def test_restarted_silver_load_reports_skipped_tables(spark, awkward, warehouse):
    with failing_publish(SILVER[SALES]), pytest.raises(LoadFailed):
        load_silver(spark, awkward, warehouse)
    assert_matches_crosscheck(
        load_silver(spark, awkward, warehouse, warehouse.audit.last_batch()),
        awkward,
        "silver_load",
    )


def test_restart_recovers_from_failure_between_dimension_and_fact_publish(
    spark, awkward, warehouse
):
    with failing_publish(FACT_SALES), pytest.raises(
        LoadFailed, match="gold.fact_sales"
    ):
        build_gold(spark, awkward, warehouse)
    assert_matches_crosscheck(
        build_gold(spark, awkward, warehouse, warehouse.audit.last_batch()),
        awkward,
        "gold_build",
    )


def test_join_fanout_blocks_publish(spark, awkward, warehouse):
    key_lookups = gold.key_lookups

    def duplicate_lookup_rows(*dimensions):
        return {
            key: lookup_df.union(lookup_df)
            for key, lookup_df in key_lookups(*dimensions).items()
        }

    with mock.patch.object(gold, "key_lookups", duplicate_lookup_rows), pytest.raises(
        LoadFailed
    ) as exc_info:
        build_gold(spark, awkward, warehouse)
    assert "rows went in" in str(exc_info.value.__cause__)
    assert not list(warehouse.tables())


@pytest.mark.parametrize("joined", ["erp_attributes", "category_labels"])
def test_dimension_fanout_check_does_not_recompute_source(
    spark, awkward, warehouse, joined
):
    build_lookup = getattr(gold, joined)
    dataframe_cls = type(spark.range(0))

    def duplicate_lookup_rows(*args):
        return build_lookup(*args).union(build_lookup(*args))

    with mock.patch.object(
        dataframe_cls, "count", autospec=True, side_effect=dataframe_cls.count
    ) as count_spy:
        with mock.patch.object(gold, joined, duplicate_lookup_rows), pytest.raises(
            LoadFailed
        ) as exc_info:
            build_gold(spark, awkward, warehouse)
    assert "rows went in" in str(exc_info.value.__cause__) and not list(
        warehouse.tables()
    )
    counted_files = [
        path for call in count_spy.call_args_list for path in call.args[0].inputFiles()
    ]
    assert counted_files and not any(awkward in path for path in counted_files)


def test_row_loss_during_cleaning_blocks_publish(spark, awkward, warehouse):
    clean_sales = silver.clean_sales
    with mock.patch.object(
        silver, "clean_sales", lambda raw_df: clean_sales(raw_df).dropna()
    ):
        with pytest.raises(LoadFailed) as exc_info:
            load_sales(spark, awkward, warehouse)
    assert "rows went in" in str(exc_info.value.__cause__)
    assert not list(warehouse.tables())


def test_missing_input_is_audited_as_table_failure(spark, tmp_path, warehouse):
    with pytest.raises(LoadFailed):
        load_sales(spark, str(tmp_path / "nowhere"), warehouse)
    (event,) = warehouse.audit.read().filter("table_name IS NOT NULL").collect()
    assert (event.table_name, event.status) == (
        SALES,
        "failed",
    ) and "nowhere" in event.error


def test_batch_time_sets_load_date_and_nulls_future_birth_dates(spark):
    batch_time = datetime(2001, 2, 3, 4, 5)
    raw_df = make_source_df(
        spark,
        DEMOGRAPHICS,
        [("a", date(2001, 2, 3), "M"), ("b", date(2001, 2, 4), "F")],
    )
    assert collect_sorted_rows(
        load_demographics(
            spark, Layers({DEMOGRAPHICS: raw_df}), batch=Batch(batch_time)
        )
    ) == [
        ("a", date(2001, 2, 3), "Male", batch_time),
        ("b", None, "Female", batch_time),
    ]


def test_large_star_schema_is_read_without_sorting_fact_table(
    spark, awkward, warehouse, as_if_large
):
    star_df = build_gold(spark, awkward, warehouse)
    assert "Sort" not in get_physical_plan(star_df, "simple")
    assert_matches_crosscheck(star_df, awkward, "gold_build")
