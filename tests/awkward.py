"""Small source tables sampled from pools of edge-case values. All data is synthetic and intentionally dirty.

The pools are small enough to produce key collisions, tied dates and duplicate rows.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from starmill.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    FEEDS,
    FILE_LINES,
    LOCATIONS,
    PRODUCTS,
    SALES,
    TRIAL_FILE_LINES,
)

CUSTOMER_IDS = [-(2**63), -3, 0, *range(1, 25), 29449, 2**40, 2**63 - 1]
LATE_CUSTOMER_IDS = [-7, 30, 31, 32, 2**41]
NAMES = [
    *("Ann", "ann", "Anne", "Nan", " Ann", "Ann ", "Ann\t", "Änn", "Anna\u00a0"),
    *("\uff21", "\U0001d400", "n/a", "", "  "),
]
CATEGORY_IDS = ["AA-BB", "aa-bb", "AA_BB", "CC-DD", "EE-FF", "ZZ-ZZ"]
PRODUCT_NUMBERS = [*(f"P-{number}" for number in range(14)), "p-1", "P-2 ", " P-3", ""]
EXTRACTS = [date(2025, 4, 6) + timedelta(weeks=week) for week in range(4)]
BAD_DATE_NUMBERS = [
    0,
    -20240101,
    2024011,
    202401011,
    20230229,
    20240431,
    20241301,
    20240100,
    -(2**31),
]
FAR_DATE_NUMBERS = [10000101, 15821010, 20240229, 20250601, 20250602, 99991231]
BIRTH_DATES = [
    date(1900, 1, 1),
    date(1975, 6, 1),
    date(1975, 6, 2),
    date(2025, 6, 1),
    date(2025, 6, 2),
]
BAD_FIELDS = [
    *(
        " 1",
        "1 ",
        "+1",
        "1.0",
        "1e3",
        "-",
        "--1",
        "-0",
        "007",
        "٣",
        "2147483648",
        "9223372036854775808",
    ),
    *(
        "2023-02-29",
        "0000-01-01",
        "2024-1-01",
        "2024-01-01 24:00:00",
        "2024-01-01T10:00:00",
        "0001-01-01",
    ),
    *("2024-01-01 23:59:60", "x" * 51, "\U0001d400" * 50, '"a,b"', " ", "\r"),
]


class _RandomDataGenerator(random.Random):
    def one(self, values):
        return None if self.random() < 0.08 else self.choice(values)

    def number(self, *templates):
        return self.one([template.format(self.randrange(45)) for template in templates])

    def customer(self, ids=CUSTOMER_IDS):
        return (
            self.one(ids),
            self.number(
                "AW{}", "AW{}", "AW{}", "aw{}", "AW{} ", " AW{}", "nasAW{}", "", " "
            ),
            self.one(NAMES),
            self.one(NAMES[:4]),
            self.one(["S", "M", " m ", "Single", ""]),
            self.one(["M", "F", "f ", "Male", ""]),
            self.one([date(2024, 1, day) for day in (1, 2, 9)]),
        )

    def product(self):
        key = f"{self.choice(CATEGORY_IDS)}-{self.choice(PRODUCT_NUMBERS)}"
        timestamps = [
            datetime(2023, 6, 1),
            datetime(2023, 6, 1, 9, 30),
            datetime(2023, 6, 2),
            datetime(2024, 7, 1),
        ]
        return (
            self.one(range(150)),
            self.one([key] * 9 + ["AA", "CC-DD", ""]),
            self.one(["Tent", " Tent", "Rope ", "n/a"]),
            self.one([-4, 0, 3, 8, 2**31 - 1]),
            self.one(["M ", "r", "S", "T  ", " M", "X", ""]),
            self.one(timestamps),
            self.one(timestamps),
        )

    def date_number(self, day):
        return self.one(
            [int(day.strftime("%Y%m%d"))] * 80 + BAD_DATE_NUMBERS + FAR_DATE_NUMBERS
        )

    def sale(self):
        order_date = date(2023, 5, 1) + timedelta(
            self.choice([30, 31, 32, 426, 427, *self.sample(range(720), 9)])
        )
        quantity = self.choice([-2, 0, 1, 1, 2, 3, 70_000])
        price = self.choice([-7, 0, 2, 10, 10, 50, 51, -(2**31)])
        amount = quantity * price if abs(quantity * price) < 2**31 else None
        return (
            self.one([f"SO{self.randrange(90)}"] * 9 + ["so1", "SO1 ", ""]),
            self.one([*PRODUCT_NUMBERS, "NONE", "none "]),
            self.one(CUSTOMER_IDS + LATE_CUSTOMER_IDS + [1] * 15 + [999]),
            *(
                self.date_number(order_date + timedelta(days))
                for days in (0, self.randrange(-1, 9), 12)
            ),
            self.one([amount, amount, amount, 0, -5, 25, -(2**31)]),
            self.one([quantity]),
            self.one([price]),
        )

    def demographic(self):
        customer_number = self.number(
            "NASAW{}",
            "NASAW{}",
            "AW{}",
            "nasaw{}",
            "AW{}  ",
            "NASNASAW{}",
            " NASAW{}",
            "NAS",
        )
        return (
            customer_number,
            self.one(BIRTH_DATES),
            self.one(["Male", "FEMALE", " m", "F ", "", "x"]),
        )

    def location(self):
        customer_number = self.number(
            "AW-{}", "AW-{}", "aw-{}", "AW--{} ", "AW{}", "A-W{}", ""
        )
        return customer_number, self.one(
            [
                "DE",
                " us",
                "USA ",
                "Norway",
                "norway",
                " Peru ",
                "Peru\t",
                "zz",
                "n/a",
                "",
                " ",
            ]
        )

    def category(self):
        category_id = self.one(
            ["AA_BB", "aa_bb", "CC_DD ", "CC_DD", "EE_FF", " ZZ_ZZ", "GG_HH", "gg_hh "]
        )
        return (
            category_id,
            self.one(["Camp", "Camp ", "Sail"]),
            self.one(["Big", "Small"]),
            self.one(["Yes", "No"]),
        )

    def rows(self, row_factory, count):
        rows = [row_factory() for _ in range(count)]
        return rows + self.choices(rows, k=count // 8)

    def line(self, row, corruption_rate):
        fields = ["" if value is None else str(value) for value in row]
        if self.random() < corruption_rate:
            for position in self.sample(range(len(fields)), self.choice([1, 2])):
                fields[position] = self.choice(BAD_FIELDS)
            fields = self.choice([fields] * 5 + [fields[1:], [*fields, ""], []])
        return ",".join(fields) + self.choice(["", "", "\r"])

    def file(self, table, name, rows, corruption_rate):
        lines = ["\ufeffANY,HEADER", *(self.line(row, corruption_rate) for row in rows)]
        return [
            (f"{table}/{name}.csv", table, line_number, text)
            for line_number, text in enumerate(lines, 1)
        ]


def generate_edge_case_tables(seed):
    """Generate rows for all source tables, their feeds and a batch of raw CSV files."""
    generator = _RandomDataGenerator(seed)
    row_specs = {
        CUSTOMERS: (generator.customer, 70),
        PRODUCTS: (generator.product, 130),
        SALES: (generator.sale, 500),
        DEMOGRAPHICS: (generator.demographic, 90),
        LOCATIONS: (generator.location, 90),
        CATEGORIES: (generator.category, 14),
    }
    tables = {table: generator.rows(*spec) for table, spec in row_specs.items()}
    tables[FEEDS[CUSTOMERS]] = generator.rows(
        lambda: (
            *generator.customer(CUSTOMER_IDS[::2] + LATE_CUSTOMER_IDS),
            generator.choice(EXTRACTS),
        ),
        70,
    )
    tables[FEEDS[PRODUCTS]] = generator.rows(
        lambda: (*generator.product(), generator.choice(EXTRACTS)), 40
    )
    tables[FEEDS[SALES]] = [
        (*row, generator.choice(EXTRACTS))
        for row in generator.rows(generator.sale, 250)
    ]
    tables[FILE_LINES] = generator.file(
        "notes", "other", [("a", 1)], 0
    ) + generator.file(SALES, "header_only", [], 0)
    for table, (row_factory, count) in row_specs.items():
        for name, corruption_rate in (("good", 6 / count), ("poor", 0.9)):
            tables[FILE_LINES] += generator.file(
                table, name, generator.rows(row_factory, count), corruption_rate
            )
    tables[TRIAL_FILE_LINES] = [
        *generator.file(
            SALES.upper(), "misnamed", generator.rows(generator.sale, 3), 0
        ),
        *generator.file(
            CUSTOMERS,
            "swapped",
            [row[::-1] for row in generator.rows(generator.customer, 30)],
            0,
        ),
        *generator.file(PRODUCTS, "header_only", [], 0),
        *generator.file(LOCATIONS, "poor", generator.rows(generator.location, 3), 0),
    ]
    return tables
