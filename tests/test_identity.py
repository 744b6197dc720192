"""Test customer identity resolution: duplicate detection and golden records. All customer data is synthetic."""

from __future__ import annotations

import random
import string
from collections import defaultdict
from datetime import date, timedelta
from itertools import combinations

from starmill.identity.duplicates import duplicate_candidates
from starmill.identity.golden import (
    GOLDEN_IDS,
    PLACEHOLDER_BIRTH_DATE,
    build_golden_records,
)
from tests.support import (
    assert_same_rows,
    connect,
    edit_distance,
    expected_rows,
    collect_sorted_rows,
    write_source,
)

BIRTH_DATE = date(1980, 5, 6)


def test_duplicate_candidates_match_brute_force_pairs(spark, source):
    customers_by_birth_date = defaultdict(list)
    for _, customer_id, _, first, last, *_, birth_date, _ in sorted(
        expected_rows(source, "dim_customers")
    ):
        if birth_date and first and last:
            customers_by_birth_date[birth_date].append(
                (customer_id, first.upper(), last.upper())
            )
    pairs = [
        (a[0], b[0], birth_date, edit_distance(a[1], b[1]) + edit_distance(a[2], b[2]))
        for birth_date, customers in customers_by_birth_date.items()
        for a, b in combinations(customers, 2)
    ]
    assert_same_rows(
        duplicate_candidates(spark, source).collect(),
        [pair for pair in pairs if pair[3] <= 1],
    )


def test_name_matching_uses_unicode_uppercase_and_counts_transposition_as_two_edits(
    spark, tmp_path
):
    names = ["Strauß", "STRAUSS", "Straus", "Sturass"]
    source_dir = write_source(
        tmp_path,
        crm_cust_info=[
            (number, f"AW{number}", "Jo", name, "S", "F", None)
            for number, name in enumerate(names)
        ],
        erp_cust_az12=[(f"AW{number}", BIRTH_DATE, "F") for number in range(4)],
    )
    assert collect_sorted_rows(duplicate_candidates(spark, source_dir)) == [
        (0, 1, BIRTH_DATE, 0),
        (0, 2, BIRTH_DATE, 1),
        (1, 2, BIRTH_DATE, 1),
    ]


def test_golden_records_merge_duplicates_without_false_matches(
    spark, tmp_path, warehouse
):
    early, late = date(2020, 1, 1), date(2024, 1, 1)
    source_dir = write_source(
        tmp_path / "in",
        crm_cust_info=[
            # One person: 1 and 2 share a birth date and differ by a typo; 2 and 3 share a name and customer number.
            (1, "AW01", "Maria", "O'Dell", "S", None, early),
            (2, "nasaw02 ", "Marja", "ODell\t", "M", None, late),
            (3, "AW02", "Marja", "odell", None, None, None),
            # An unrelated customer whose latest record has that person's customer number and a blank first name.
            (4, "AW04", "Tom", "Vik", "S", "M", early),
            (4, "AW01", " ", "Vik", "M", None, late),
            # Distinct customers with the same name, linked only by the placeholder birth date.
            (5, "AW05", "Li", "Wu", "S", "F", early),
            (6, "AW06", "Li", "Wu", "S", "F", early),
            (None, "AW07", "No", "Id", "S", "F", early),
        ],
        erp_cust_az12=[
            ("NASNASAW01", BIRTH_DATE, "female"),
            ("NAS-AW02", BIRTH_DATE, None),
            *((f"AW0{number}", PLACEHOLDER_BIRTH_DATE, None) for number in (5, 6)),
        ],
        erp_loc_a101=[("AW -01", "de"), ("AW-02", " "), ("AW-04", "Peru")],
    )
    assert collect_sorted_rows(build_golden_records(spark, source_dir, warehouse)) == [
        (
            1,
            "AW02",
            "Marja",
            "ODell\t",
            "Married",
            "Female",
            BIRTH_DATE,
            "Germany",
            early,
            late,
            3,
            3,
        ),
        (4, "AW04", "Tom", "Vik", "Married", "Male", None, "Peru", early, late, 1, 2),
        (5, "AW05", "Li", "Wu", "Single", "Female", None, None, early, early, 1, 1),
        (6, "AW06", "Li", "Wu", "Single", "Female", None, None, early, early, 1, 1),
    ]
    assert collect_sorted_rows(warehouse.read(GOLDEN_IDS)) == [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 4),
        (5, 5),
        (6, 6),
    ]


def test_golden_ids_match_synthetic_ground_truth(spark, tmp_path, warehouse):
    rng = random.Random(3)

    def add_typo(name):
        index = rng.randrange(len(name))
        return (
            name[:index]
            + rng.choice(["", "x", f"{name[index]}x", name[index].upper()])
            + name[index + 1 :]
        )

    crm_rows, erp_rows, expected_ids = [], [], []
    for golden_id in range(0, 3000, 10):
        first, last = (
            "".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(2)
        )
        birth_date = BIRTH_DATE + timedelta(rng.randrange(3))
        for customer_id in range(golden_id, golden_id + rng.choice([1, 1, 2, 3])):
            number = rng.choice(["AW{}", "aw{} ", " NASAW{}"]).format(customer_id)
            crm_rows.append(
                (
                    customer_id,
                    number,
                    first if customer_id == golden_id else add_typo(first),
                    last,
                    "S",
                    "F",
                    None,
                )
            )
            erp_rows.append(
                (
                    rng.choice(["NASAW{}", "NASNASAW{}", "aw-{}"]).format(customer_id),
                    birth_date,
                    None,
                )
            )
            expected_ids.append((customer_id, golden_id))

    build_golden_records(
        spark,
        write_source(tmp_path / "in", crm_cust_info=crm_rows, erp_cust_az12=erp_rows),
        warehouse,
    )
    assert collect_sorted_rows(warehouse.read(GOLDEN_IDS)) == expected_ids


def test_golden_record_counts_reconcile_with_source(spark, source):
    golden_rows = build_golden_records(spark, source).collect()
    [totals] = (
        connect(source)
        .sql("SELECT count(DISTINCT cst_id), count(cst_id) FROM crm_cust_info")
        .fetchall()
    )
    assert (
        sum(row.customer_ids for row in golden_rows),
        sum(row.crm_records for row in golden_rows),
    ) == totals
    assert len({row.golden_id for row in golden_rows}) == len(golden_rows)
