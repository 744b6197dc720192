"""Streaming jobs that append the sales feed to the fact table and, deduplicated, to bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from starmill.incremental.merge import is_from_extracts
from starmill.plans import gold
from starmill.plans.layers import get_key_lookups, open_base_layers
from starmill.plans.silver import clean_sales
from starmill.schemas import (
    EXTRACT_DATE,
    FACT_SALES,
    SALES,
    SOURCE_SCHEMAS,
    FACT_WITH_LINEAGE,
    SALES_WITH_LINEAGE,
    TableSpec,
)
from starmill.sources.tables import stream_feed
from starmill.storage.marks import (
    APPLIED_EXTRACTS,
    DIMENSION_LOADS,
    NET_LINES,
    PRICE_RULE,
    WITHDRAWN_EXTRACTS,
    get_dimension_load_versions,
    require_matching_fact,
)
from starmill.storage.scratch import materialize
from starmill.storage.table import Marks, Table
from starmill.storage.warehouse import Target, open_warehouse
from starmill.streaming.runner import (
    MicroBatch,
    process_available_batches,
    versioned_stream_name,
)

# Duplicate lines share the same raw order date, so they always land in the same monthly partition.
DISTINCT_LINES = TableSpec(
    "bronze",
    "crm_sales_feed",
    SOURCE_SCHEMAS[SALES],
    partitioned_by="if(sls_order_dt BETWEEN 19000000 AND 21000000, sls_order_dt div 100, 0)",
)


def append_to_fact(
    spark: SparkSession,
    source: str,
    warehouse: Target = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Clean incoming sales lines, look up their surrogate keys, append them to the fact table, and return it.

    Keys come from the warehouse's dimensions or, if there are none, match those a full build would assign. After
    the fact table is rebuilt, the feed is reprocessed, skipping extracts already loaded through silver.
    """
    warehouse = open_warehouse(spark, warehouse)
    require_matching_fact(warehouse)
    fact = warehouse.table(FACT_WITH_LINEAGE)
    silver_marks = warehouse.table(SALES_WITH_LINEAGE).current().marks
    key_lookups = get_key_lookups(warehouse, open_base_layers(warehouse, source))
    load_versions = get_dimension_load_versions(warehouse)
    extracts_to_skip = fact.current().marks.get(
        APPLIED_EXTRACTS, []
    ) + silver_marks.get(WITHDRAWN_EXTRACTS, [])

    def process_batch(batch: MicroBatch) -> None:
        def append_lines(table: Table, marks: Marks) -> None:
            cleaned_df = clean_sales(
                batch.rows.filter(~is_from_extracts(extracts_to_skip)),
                silver_marks.get(PRICE_RULE, False),
            )
            net_line_count = (
                table.current().marks.get(NET_LINES, 0) + cleaned_df.count()
            )
            table.append(
                gold.traced_fact(cleaned_df, key_lookups),
                {**marks, DIMENSION_LOADS: load_versions, NET_LINES: net_line_count},
            )

        batch.change(FACT_WITH_LINEAGE, append_lines)

    process_available_batches(
        stream_feed(spark, source, SALES, files_per_batch),
        warehouse,
        versioned_stream_name("fact_sales", fact),
        process_batch,
    )
    return fact.read().select(*FACT_SALES.schema.names, EXTRACT_DATE)


def find_new_rows(incoming_df: DataFrame, table: Table) -> DataFrame:
    """Return the distinct rows of ``incoming_df`` that are not in ``table``, using null-safe equality.

    The table is unbounded, so only the relevant partitions are read, and they are prefiltered by row hash. As long
    as a micro-batch's hashes are small enough to broadcast, only stored rows with a matching hash are shuffled.
    """
    fingerprint = xxhash64(*table.schema.names).alias("_fingerprint")
    incoming_df = materialize(
        incoming_df.distinct().select(fingerprint, *table.schema.names)
    )
    existing_df = table.read_parts(table.count_by_part(incoming_df))
    candidates_df = existing_df.select(fingerprint, "*").join(
        incoming_df.select("_fingerprint"), "_fingerprint", "left_semi"
    )
    return incoming_df.subtract(candidates_df).drop("_fingerprint")


def drop_repeated_lines(
    spark: SparkSession,
    source: str,
    warehouse: Target = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Deduplicate raw feed lines into bronze, however late a duplicate arrives, and return the full table.

    Each micro-batch is checked against the target table itself, which avoids a second copy in a state store.
    """
    warehouse = open_warehouse(spark, warehouse)
    table = warehouse.table(DISTINCT_LINES)

    def process_batch(batch: MicroBatch) -> None:
        batch.append(
            DISTINCT_LINES,
            (
                find_new_rows(batch.rows, table)
                if table.exists()
                else batch.rows.distinct()
            ),
        )

    process_available_batches(
        stream_feed(spark, source, SALES, files_per_batch).drop(EXTRACT_DATE),
        warehouse,
        "distinct_lines",
        process_batch,
    )
    return table.read()
