"""Reconcile data across layers and measure the impact of cleaning rules."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when

from starmill.frames import union_all
from starmill.functions.dates import decode_int_date, month_start
from starmill.functions.numbers import total
from starmill.functions.text import UNKNOWN
from starmill.operators.tally import count_conditions
from starmill.plans import silver
from starmill.plans.layers import Source, open_layers
from starmill.quality import rules
from starmill.schemas import CUSTOMERS, DEMOGRAPHICS, LOCATIONS, PRODUCTS, SALES
from starmill.storage.audit import DEFAULT_AS_OF

_CONTROL_TOTALS = (
    "bronze_lines",
    "gold_lines",
    "bronze_amount",
    "silver_amount",
    "gold_amount",
    "unlinked_amount",
)


def reconcile_layers(spark: SparkSession, source: Source) -> DataFrame:
    """Return sales line counts and amounts by order month across layers, plus the amount missing a dimension row.

    Gold must match the bronze line count and the silver amount; silver differs from bronze due to repaired values.
    """
    layers = open_layers(spark, source)

    def aggregate_by_month(
        df: DataFrame, date_col: Column | str, **control_totals: Column
    ) -> DataFrame:
        agg_exprs = (
            control_totals.get(name, lit(0)).alias(name) for name in _CONTROL_TOTALS
        )
        return df.groupBy(month_start(date_col).alias("order_month")).agg(*agg_exprs)

    fact_df = layers.fact_sales()
    line_count = count("*")
    raw_order_date = decode_int_date(col("sls_order_dt"))
    unlinked_amount = F.sum(
        when(isnull("customer_key") | isnull("product_key"), col("sales"))
    )
    monthly_dfs = [
        aggregate_by_month(
            layers.bronze[SALES],
            raw_order_date,
            bronze_lines=line_count,
            bronze_amount=F.sum("sls_sales"),
        ),
        aggregate_by_month(
            layers.silver[SALES], "sls_order_dt", silver_amount=F.sum("sls_sales")
        ),
        aggregate_by_month(
            fact_df,
            "order_date",
            gold_lines=line_count,
            gold_amount=F.sum("sales"),
            unlinked_amount=unlinked_amount,
        ),
    ]
    return (
        union_all(monthly_dfs)
        .groupBy("order_month")
        .agg(*(total(name).alias(name) for name in _CONTROL_TOTALS))
    )


def cleaning_impact(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count the raw rows affected by each cleaning rule. A spike between loads indicates an upstream issue."""
    bronze = open_layers(spark, source).bronze

    def build_change_conditions(
        cleaned_exprs: dict[str, Column], **rule_columns: str
    ) -> dict[str, Column]:
        return {
            rule: ~cleaned_exprs[col_name].eqNullSafe(col(col_name))
            for rule, col_name in rule_columns.items()
        }

    customer_counts_df = bronze[CUSTOMERS].selectExpr(
        "count(*) AS rows",
        "count_if(cst_id IS NULL) AS customer_without_id",
        "count(cst_id) - count(DISTINCT cst_id) AS customer_superseded",
    )
    row_rules = {
        PRODUCTS: {
            "cost_defaulted": isnull("prd_cost"),
            "line_unknown": silver.product_line("prd_line") == UNKNOWN,
        },
        SALES: {
            "date_nulled": rules.has_bad_date(),
            **build_change_conditions(
                silver.repaired_measures(),
                amount_changed="sls_sales",
                price_changed="sls_price",
            ),
        },
        DEMOGRAPHICS: build_change_conditions(
            silver.clean_demographics_exprs(as_of),
            prefix_removed="cid",
            birth_date_nulled="bdate",
        ),
        LOCATIONS: build_change_conditions(
            silver.clean_location_exprs(),
            hyphens_removed="cid",
            country_changed="cntry",
        ),
    }
    count_dfs = [
        count_conditions(bronze[table], conditions)
        for table, conditions in row_rules.items()
    ]
    count_dfs.append(customer_counts_df.unpivot("rows", None, "name", "hits"))
    return union_all(count_dfs).selectExpr(
        "name AS rule_name", "rows AS rows_in", "hits AS rows_affected"
    )
