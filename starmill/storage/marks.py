"""Commit metadata (marks) that tracks each table's contents, and the cross-table consistency checks that use it."""

from __future__ import annotations

from starmill.schemas import DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES, SALES_WITH_LINEAGE
from starmill.storage.table import Marks
from starmill.storage.warehouse import Warehouse

# Merged tables: the dates of applied extracts, the row count of each, and the withdrawn extracts.
APPLIED_EXTRACTS = "applied_extracts"
EXTRACT_ROWS = "extract_rows"
WITHDRAWN_EXTRACTS = "withdrawn_extracts"
# Silver sales and fact table: lines inserted minus lines deleted by merges or streams.
NET_LINES = "net_lines"
# Silver sales: whether a missing price is derived from the repaired amount.
PRICE_RULE = "price_from_repaired_amount"
# Silver sales: the number of versions created by merging or withdrawing extracts since the last full load.
ORDER_MERGES = "order_merges"
# Silver sales: the data paths from before the first merge. They contain no rows from extracts.
UNMERGED_PATHS = "unmerged_paths"
# Fact table: the full loads of the two dimensions that supplied its keys, and the silver sales directories it reflects.
DIMENSION_LOADS = "dimension_loads"
SILVER_FOLDERS = "silver_folders"
# Fact table: a counter that increases with every silver sales change other than merging or withdrawing extracts.
SILVER_BASE = "silver_base"


class InconsistentTablesError(RuntimeError):
    """Raised when two warehouse tables are out of sync and using them together would give incorrect results."""


def get_dimension_load_versions(warehouse: Warehouse) -> list[int]:
    """Return each dimension's full-load version, or 0 if never loaded. Only a full load reassigns surrogate keys."""
    return [
        warehouse.table(spec).current().load for spec in (DIM_CUSTOMERS, DIM_PRODUCTS)
    ]


def fact_is_stale(warehouse: Warehouse) -> bool:
    """Return whether a dimension's surrogate keys have been reassigned since the fact table looked them up."""
    fact_version = warehouse.table(FACT_SALES).current()
    return fact_version.number > 0 and fact_version.marks.get(
        DIMENSION_LOADS, [0, 0]
    ) != get_dimension_load_versions(warehouse)


def require_matching_fact(warehouse: Warehouse) -> None:
    """Raise if the fact table has stale keys that would join to the wrong customers or products."""
    if fact_is_stale(warehouse):
        raise InconsistentTablesError(
            f"the fact in {warehouse.location} has the keys of older dimensions; run fact_sales"
        )


def silver_sales_state(warehouse: Warehouse) -> Marks:
    """Return the commit metadata for a fact table that reflects the current version of silver sales."""
    sales_table = warehouse.table(SALES_WITH_LINEAGE)
    version = sales_table.current()
    extract_marks = {
        key: version.marks.get(key, [])
        for key in (APPLIED_EXTRACTS, WITHDRAWN_EXTRACTS)
    }
    base_version = version.number - version.marks.get(ORDER_MERGES, 0)
    return {
        SILVER_FOLDERS: sales_table.folders(),
        SILVER_BASE: base_version,
        **extract_marks,
    }


def fact_is_synced_with_silver(warehouse: Warehouse) -> bool:
    """Return whether every change to silver sales has been applied to the fact table."""
    marks = warehouse.table(FACT_SALES).current().marks
    return all(
        marks.get(key) == value for key, value in silver_sales_state(warehouse).items()
    )
