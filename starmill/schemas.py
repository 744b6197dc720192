"""Declared schemas of the source files and of the bronze, silver and gold tables."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def columns(*bases: StructType, **types: DataType) -> StructType:
    """Build a schema from ``bases`` plus nullable fields from ``types``. A redefined field keeps its position."""
    fields = {field.name: field for base in bases for field in base}
    fields.update(
        {name: StructField(name, data_type) for name, data_type in types.items()}
    )
    return StructType(list(fields.values()))


@dataclass(frozen=True)
class TableSpec:
    """The location, schema and physical layout of a warehouse table.

    Each file is sorted by ``sorted_by``, so that filters on these columns skip most Parquet pages.
    ``partitioned_by`` is an SQL expression for a row's partition value, which must be a non-null integer.
    """

    layer: str
    name: str
    schema: StructType
    sorted_by: tuple[str, ...] = ()
    partitioned_by: str = ""

    def widened(self, **types: DataType) -> TableSpec:
        """Return a copy of this spec with extra columns, which are null in rows written without them."""
        return replace(self, schema=columns(self.schema, **types))


def partition_by_month(date_col: str) -> str:
    """Return a yyyymm partition expression for a date column. Null dates map to partition 0."""
    return f"coalesce(year({date_col}) * 100 + month({date_col}), 0)"


def partition_by_leading_digits(key: str) -> str:
    """Return an expression that hashes the leading digits of a sequential key into at most 1024 partitions.

    Ranges of at least 100,000 consecutive keys share a partition, so recent keys span only a few partitions.
    """
    key_str = f"string({key})"
    return f"pmod(hash(left({key_str}, least(length({key_str}) - 5, 5))), 1024)"


# CRM and ERP source table names.
CUSTOMERS = "crm_cust_info"
PRODUCTS = "crm_prd_info"
SALES = "crm_sales_details"
DEMOGRAPHICS = "erp_cust_az12"
LOCATIONS = "erp_loc_a101"
CATEGORIES = "erp_px_cat_g1v2"

# Source file schemas, with columns in file order.
SOURCE_SCHEMAS = {
    CUSTOMERS: columns(
        cst_id=LONG,
        cst_key=TEXT,
        cst_firstname=TEXT,
        cst_lastname=TEXT,
        cst_marital_status=TEXT,
        cst_gndr=TEXT,
        cst_create_date=DATE,
    ),
    PRODUCTS: columns(
        prd_id=LONG,
        prd_key=TEXT,
        prd_nm=TEXT,
        prd_cost=INT,
        prd_line=TEXT,
        prd_start_dt=TIMESTAMP,
        prd_end_dt=TIMESTAMP,
    ),
    SALES: columns(
        sls_ord_num=TEXT,
        sls_prd_key=TEXT,
        sls_cust_id=LONG,
        sls_order_dt=INT,
        sls_ship_dt=INT,
        sls_due_dt=INT,
        sls_sales=INT,
        sls_quantity=INT,
        sls_price=INT,
    ),
    DEMOGRAPHICS: columns(cid=TEXT, bdate=DATE, gen=TEXT),
    LOCATIONS: columns(cid=TEXT, cntry=TEXT),
    CATEGORIES: columns(id=TEXT, cat=TEXT, subcat=TEXT, maintenance=TEXT),
}
SOURCE_TABLES = tuple(SOURCE_SCHEMAS)
SALES_DATES = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")

# Incremental CRM extracts have the source table's columns plus the date on which each row was delivered.
EXTRACT_DATE = "extract_dt"
FEEDS = {CUSTOMERS: "crm_cust_feed", PRODUCTS: "crm_prd_feed", SALES: "crm_sales_feed"}
FEED_SCHEMAS = {
    table: columns(SOURCE_SCHEMAS[table], extract_dt=DATE) for table in FEEDS
}

# Raw source text files, one row per line. Line 1 of each file is the header.
FILE_LINES = "source_file_lines"
TRIAL_FILE_LINES = "trial_file_lines"
FILE_LINES_SCHEMA = columns(
    file_name=TEXT, table_name=TEXT, line_no=LONG, line_text=TEXT
)

CLEAN_SCHEMAS = {
    **SOURCE_SCHEMAS,
    PRODUCTS: columns(
        prd_id=LONG,
        cat_id=TEXT,
        prd_key=TEXT,
        prd_nm=TEXT,
        prd_cost=INT,
        prd_line=TEXT,
        prd_start_dt=DATE,
        prd_end_dt=DATE,
    ),
    SALES: columns(
        SOURCE_SCHEMAS[SALES],
        sls_order_dt=DATE,
        sls_ship_dt=DATE,
        sls_due_dt=DATE,
        sls_sales=LONG,
        sls_price=LONG,
    ),
}

LOAD_TIMESTAMP = "dwh_load_date"
_LOAD_TIMESTAMP_SCHEMA = StructType(
    [StructField(LOAD_TIMESTAMP, TIMESTAMP, nullable=False)]
)

BRONZE = {
    name: TableSpec("bronze", name, columns(schema, file_name=TEXT))
    for name, schema in SOURCE_SCHEMAS.items()
}
SILVER = {
    name: TableSpec("silver", name, columns(schema, _LOAD_TIMESTAMP_SCHEMA))
    for name, schema in CLEAN_SCHEMAS.items()
}
SILVER[SALES] = replace(
    SILVER[SALES], partitioned_by=partition_by_month("sls_order_dt")
)
SILVER[CUSTOMERS] = replace(
    SILVER[CUSTOMERS], partitioned_by=partition_by_leading_digits("cst_id")
)
# Sales lines added to silver after the full load carry lineage columns. Lines from an extract also keep their raw
# values, which are not stored in bronze.
SALES_WITH_LINEAGE = SILVER[SALES].widened(
    file_name=TEXT, extract_dt=DATE, restored=BOOLEAN, raw=SOURCE_SCHEMAS[SALES]
)

FILE_AUDIT = TableSpec(
    "bronze",
    "file_audit",
    columns(
        table_name=TEXT,
        file_name=TEXT,
        data_lines=LONG,
        bad_lines=LONG,
        rows_loaded=LONG,
        status=TEXT,
        error=TEXT,
    ),
)
DELIVERY_GAPS = TableSpec(
    "bronze",
    "delivery_gaps",
    columns(table_name=TEXT, file_name=TEXT, finding=TEXT, data_lines=LONG),
)
QUARANTINE = TableSpec(
    "bronze",
    "quarantine",
    columns(
        table_name=TEXT,
        file_name=TEXT,
        line_no=LONG,
        line_text=TEXT,
        reason=TEXT,
        file_failed=BOOLEAN,
    ),
)

DIM_CUSTOMERS = TableSpec(
    "gold",
    "dim_customers",
    columns(
        customer_key=LONG,
        customer_id=LONG,
        customer_number=TEXT,
        first_name=TEXT,
        last_name=TEXT,
        country=TEXT,
        gender=TEXT,
        marital_status=TEXT,
        birth_date=DATE,
        create_date=DATE,
    ),
)
DIM_PRODUCTS = TableSpec(
    "gold",
    "dim_products",
    columns(
        product_key=LONG,
        product_id=LONG,
        category_id=TEXT,
        product_number=TEXT,
        product_name=TEXT,
        category=TEXT,
        subcategory=TEXT,
        maintenance=TEXT,
        cost=INT,
        line=TEXT,
        start_date=DATE,
    ),
)
# Fact rows with a missing dimension key go in a separate partition, so a late-arriving customer or product
# rewrites only that partition.
PENDING_PARTITION = -1
FACT_SALES = TableSpec(
    "gold",
    "fact_sales",
    columns(
        order_number=TEXT,
        product_key=LONG,
        customer_key=LONG,
        order_date=DATE,
        shipping_date=DATE,
        due_date=DATE,
        sales=LONG,
        quantity=INT,
        price=LONG,
    ),
    sorted_by=("order_date",),
    partitioned_by=f"if(customer_key IS NULL OR product_key IS NULL, {PENDING_PARTITION}, {partition_by_month('order_date')})",
)
# The stored fact table also includes lineage columns and the natural keys of unresolved dimension references.
FACT_WITH_LINEAGE = FACT_SALES.widened(
    extract_dt=DATE, restored=BOOLEAN, awaited_customer=LONG, awaited_product=TEXT
)
GOLD = {spec.name: spec for spec in (DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES)}
