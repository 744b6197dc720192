"""Tests for bronze file ingestion. The input lines are synthetic, and many are intentionally malformed."""

from __future__ import annotations

import bz2
import gzip
from contextlib import suppress
from datetime import date, datetime
from itertools import product, starmap

import pytest

from starmill.loads.bronze import load_bronze, load_bronze_customers, load_bronze_sales
from starmill.plans.bronze import FileIngestion
from starmill.quality.deliveries import file_headers, find_delivery_gaps
from starmill.schemas import (
    BRONZE,
    CUSTOMERS,
    DATE,
    DELIVERY_GAPS,
    FILE_AUDIT,
    FILE_LINES,
    FILE_LINES_SCHEMA,
    INT,
    LOCATIONS,
    LONG,
    QUARANTINE,
    SALES,
    TEXT,
    TIMESTAMP,
    columns,
)
from starmill.sources.delimited import find_bad_lines, parse_valid_lines
from starmill.sources.deliveries import read_delivery
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches_crosscheck,
    make_source_df,
    get_physical_plan,
    collect_sorted_rows,
    settings,
    write_files,
    write_text,
)

SCHEMA = columns(text=TEXT, day=DATE, number=INT, moment=TIMESTAMP)
VALID_LINES = {
    ",,,": (None, None, None, None),
    ' "a" ,2024-02-29,-2147483648,2024-01-02\r': (
        ' "a" ',
        date(2024, 2, 29),
        -(2**31),
        datetime(2024, 1, 2),
    ),
    "\U0001d400" * 50 + ",0001-01-01,-0,": ("\U0001d400" * 50, date(1, 1, 1), 0, None),
    "\r,9999-12-31,000000000000000000007,2024-01-02 23:59:59": (
        "\r",
        date.max,
        7,
        datetime(2024, 1, 2, 23, 59, 59),
    ),
}
INVALID_LINES_BY_REASON = {
    "field_count": ["", ",,", ",,,,", "a;;1;", '"a,b",,,'],
    "bad_number": [
        f",,{n},"
        for n in (" 1", "1 ", "+1", "1.0", "1e3", "-", "٣", "2147483648", "1\n")
    ]
    + [",x,x,"],
    "bad_date": [
        *(
            f",{day},,"
            for day in (
                "2023-02-29",
                "0000-01-01",
                "2024-1-01",
                "2024-01",
                "2024-01-01 00:00:00",
                " ",
            )
        ),
        *(
            f",,,2024-01-01{time}"
            for time in (
                " 24:00:00",
                " 10:00",
                "T10:00:00",
                " 10:00:00.5",
                " 10:00:60",
                " ",
            )
        ),
        "x" * 51 + ",x,,",
    ],
    "too_long": ["x" * 51 + ",,,", " " * 5000 + ",,,"],
}


@pytest.fixture
def lines(spark):
    texts = [
        "header,of,any,shape,at all",
        *VALID_LINES,
        *(text for texts in INVALID_LINES_BY_REASON.values() for text in texts),
    ]
    return make_source_df(
        spark,
        FILE_LINES,
        [("f.csv", "t", line_no, text) for line_no, text in enumerate(texts, 1)],
    )


def test_parses_only_valid_lines_into_typed_rows(lines):
    assert set(collect_sorted_rows(parse_valid_lines(lines, "t", SCHEMA))) == {
        (*row, "f.csv") for row in VALID_LINES.values()
    }


def test_bad_lines_report_first_matching_reason(lines):
    reason_by_line = {
        row.line_text: row.reason
        for row in find_bad_lines(lines, {"t": SCHEMA}).collect()
    }
    assert reason_by_line == {
        text: reason
        for reason, texts in INVALID_LINES_BY_REASON.items()
        for text in texts
    }


def parse_valid_values(spark, data_type, texts):
    """Parse each text as a single-field line and return the valid values in sorted order."""
    lines = make_source_df(
        spark,
        FILE_LINES,
        [("f.csv", "t", line_no, text) for line_no, text in enumerate(texts, 2)],
    )
    return sorted(
        row.value
        for row in parse_valid_lines(lines, "t", columns(value=data_type)).collect()
    )


@pytest.mark.parametrize(("data_type", "bound"), [(INT, 2**31), (LONG, 2**63)])
def test_parses_only_integers_within_type_range(spark, data_type, bound):
    offsets = [digit * 10**power for digit in range(-9, 10) for power in range(20)]
    numbers = sorted(
        {sign * (bound + offset) for sign in (1, -1) for offset in offsets}
    )
    in_range = [number for number in numbers if -bound <= number < bound]
    assert (
        parse_valid_values(spark, data_type, [str(number) for number in numbers])
        == in_range
    )
    assert (
        parse_valid_values(spark, data_type, [f"{number:030d}" for number in numbers])
        == in_range
    )


def test_parses_only_valid_calendar_dates(spark):
    def try_make_date(*parts):
        with suppress(ValueError):
            return date(*parts)

    candidates = [
        *product((2023, 2024), range(14), range(33)),
        *((year, 2, 29) for year in range(10_000)),
    ]
    texts = [f"{year:04d}-{month:02d}-{day:02d}" for year, month, day in candidates]
    assert parse_valid_values(spark, DATE, texts) == sorted(
        filter(None, starmap(try_make_date, candidates))
    )


def test_file_fails_with_more_than_ten_bad_lines(spark, tmp_path, warehouse):
    for name, bad_line_count in (("ten", 10), ("eleven", 11)):
        write_text(
            tmp_path / f"in/erp/loc_a101/{name}.csv",
            ["CID,CNTRY", f"AW-{bad_line_count},DE", *["broken"] * bad_line_count],
        )
    write_text(tmp_path / "in/source_erp/LOC_A101.csv", ["CID,CNTRY"])

    assert collect_sorted_rows(load_bronze(spark, str(tmp_path / "in"), warehouse)) == [
        (LOCATIONS, "erp/loc_a101/eleven.csv", 12, 11, 0, "failed"),
        (LOCATIONS, "erp/loc_a101/ten.csv", 11, 10, 1, "loaded"),
        (LOCATIONS, "source_erp/LOC_A101.csv", 0, 0, 0, "loaded"),
    ]
    assert collect_sorted_rows(warehouse.read(BRONZE[LOCATIONS])) == [
        ("AW-10", "DE", "erp/loc_a101/ten.csv")
    ]
    assert collect_sorted_rows(
        warehouse.read(QUARANTINE).groupBy("file_failed").count()
    ) == [(False, 10), (True, 11)]
    assert collect_sorted_rows(warehouse.read(FILE_AUDIT).select("error").dropna()) == [
        ("11 bad lines, 10 allowed; the first is line 3 (field_count)",)
    ]
    assert warehouse.read(BRONZE[SALES]).isEmpty()
    audit_counts = {
        row.table_name: row.rows_written
        for row in warehouse.audit.read().filter("seconds > 0").collect()
    }
    control_table_counts = {"quarantine": 21, "file_audit": 3, "delivery_gaps": 5}
    assert audit_counts == {
        **dict.fromkeys(BRONZE, 0),
        LOCATIONS: 1,
        **control_table_counts,
        None: None,
    }


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    folder = tmp_path / "a delivery+1"
    line_counts = {
        "source_crm/cust_info.csv": 3000,
        "crm/cust_info/50% more+.CSV": 700,
        "notes.csv": 2,
    }
    for name, line_count in line_counts.items():
        write_text(
            folder / name,
            [
                str(line_no) if line_no % 7 else ""
                for line_no in range(1, line_count + 1)
            ],
        )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        delivery = read_delivery(spark, str(folder))
    assert collect_sorted_rows(
        delivery.numbered(delivery.lines).select(FILE_LINES_SCHEMA.names)
    ) == [
        (name, CUSTOMERS, line_no, str(line_no) if line_no % 7 else "")
        for name, line_count in sorted(line_counts.items())
        for line_no in range(1, line_count + 1)
        if name != "notes.csv"
    ]


def test_loads_compressed_files_and_records_delivery_gaps(spark, tmp_path, warehouse):
    write_text(tmp_path / "in/erp/loc_a101/plain.csv", ["", "AW-1,DE"])
    write_text(tmp_path / "in/erp/loc_a101/old.csv.bak", ["CID,CNTRY", "AW-9,US"])
    write_text(tmp_path / "in/crm/cust_info.csv", ["header", "broken"])
    for name, compress in (("a.csv.gz", gzip.compress), ("b.CSV.bz2", bz2.compress)):
        (tmp_path / "in/erp/loc_a101" / name).write_bytes(
            compress(b"CID,CNTRY\nAW-2,US\n")
        )

    assert load_bronze(spark, str(tmp_path / "in"), warehouse).count() == 4
    assert [
        row[0] for row in collect_sorted_rows(warehouse.read(BRONZE[LOCATIONS]))
    ] == ["AW-1", "AW-2", "AW-2"]
    missing_file_gaps = [
        (table, None, "no_file", 0)
        for table in sorted(BRONZE.keys() - {CUSTOMERS, LOCATIONS})
    ]
    expected_gaps = [
        (CUSTOMERS, None, "no_rows", 1),
        *missing_file_gaps,
        (None, "erp/loc_a101/old.csv.bak", "passed_over", None),
    ]
    assert collect_sorted_rows(warehouse.read(DELIVERY_GAPS)) == expected_gaps
    assert (
        collect_sorted_rows(
            find_delivery_gaps(spark, str(tmp_path / "in")).drop("delivery")
        )
        == expected_gaps
    )


def test_valid_lines_are_not_materialized_or_shuffled(spark, tmp_path, as_if_large):
    for name in "abc":
        write_text(
            tmp_path / f"erp/loc_a101/{name}.csv", ["CID,CNTRY", "AW-1,DE", "broken"]
        )
    write_text(
        tmp_path / "crm/sales_details.csv.gz",
        ["no gzip data, so opening it would fail"],
    )
    delivery = read_delivery(spark, str(tmp_path))
    valid_df = FileIngestion(delivery.of(LOCATIONS)).rows(LOCATIONS)
    assert valid_df.count() == 3
    for plan in (
        get_physical_plan(valid_df),
        get_physical_plan(file_headers(spark, str(tmp_path))),
    ):
        assert (
            "Scan text" in plan
            and "Exchange" not in plan
            and "Scan parquet" not in plan
        )


def test_text_file_load_matches_file_lines_table(spark, tmp_path, awkward, warehouse):
    delivery_dir = write_files(
        tmp_path / "in", generate_edge_case_tables(seed=1)[FILE_LINES]
    )
    assert_matches_crosscheck(
        load_bronze(spark, delivery_dir, warehouse), awkward, "bronze_load"
    )
    assert_matches_crosscheck(
        warehouse.read(BRONZE[CUSTOMERS]), awkward, "bronze_load_customers"
    )
    assert_matches_crosscheck(
        warehouse.read(QUARANTINE).drop("line_no"), awkward, "bronze_quarantine"
    )


def test_single_table_reload_overwrites_only_its_own_rows(spark, awkward, warehouse):
    load_bronze(spark, awkward, warehouse)
    assert_matches_crosscheck(
        load_bronze_sales(spark, awkward, warehouse), awkward, "bronze_load_sales"
    )
    assert_matches_crosscheck(
        load_bronze_customers(spark, awkward, warehouse),
        awkward,
        "bronze_load_customers",
    )
    assert_matches_crosscheck(
        warehouse.read(QUARANTINE).drop("line_no"), awkward, "bronze_quarantine"
    )
    assert_matches_crosscheck(
        warehouse.read(FILE_AUDIT).drop("error"), awkward, "bronze_load"
    )
