"""Test helpers for writing small source datasets and comparing results."""

from __future__ import annotations

import math
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from itertools import count, groupby
from operator import itemgetter
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from starmill import crosscheck
from starmill.schemas import (
    FEED_SCHEMAS,
    FEEDS,
    FILE_LINES,
    FILE_LINES_SCHEMA,
    SOURCE_SCHEMAS,
    TRIAL_FILE_LINES,
)
from starmill.storage.table import Table

SCHEMAS = {
    **SOURCE_SCHEMAS,
    **{FEEDS[table]: FEED_SCHEMAS[table] for table in FEEDS},
    **dict.fromkeys([FILE_LINES, TRIAL_FILE_LINES], FILE_LINES_SCHEMA),
}

DUCKDB_TYPES = {
    "bigint": "BIGINT",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "double": "DOUBLE",
    "int": "INTEGER",
    "string": "VARCHAR",
    "timestamp_ntz": "TIMESTAMP",
}


def _to_arrow_table(rows, schema):
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def make_source_df(spark, table, rows):
    """Create a DataFrame from ``rows`` using the schema of a source table."""
    return spark.createDataFrame(_to_arrow_table(rows, SCHEMAS[table]), SCHEMAS[table])


def append_parquet_file(folder, table, rows):
    """Write ``rows`` as a new Parquet file in the table's directory."""
    table_dir = Path(folder) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(rows, SCHEMAS[table]),
        table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet",
    )


def write_source(folder, **tables):
    """Write all source tables to ``folder``, each split into up to three files. Omitted tables are written empty."""
    for table in SCHEMAS:
        rows = list(tables.get(table, []))
        for start in range(3 if len(rows) > 2 else 1):
            append_parquet_file(
                folder, table, rows[start::3] if len(rows) > 2 else rows
            )
    return str(folder)


def write_text(path, lines):
    """Write a text file with a line feed after each line."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())


def write_files(folder, lines):
    """Write rows of the ``FILE_LINES`` table as text files."""
    for name, rows in groupby(sorted(lines), key=itemgetter(0)):
        write_text(Path(folder) / name, [text for *_, text in rows])
    return str(folder)


def connect(folder):
    """Return a DuckDB connection with the source tables in ``folder`` registered as views."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(folder) / f"{table}.parquet"
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def override_source_table(connection, table, query):
    """Replace a source table's view with the materialized result of ``query``."""
    connection.execute(f"CREATE TABLE new_{table} AS {query}")
    connection.execute(f"CREATE OR REPLACE VIEW {table} AS FROM new_{table}")


def expected_rows(folder, query_name):
    """Run a cross-check query against the source tables in ``folder`` and return its rows."""
    return connect(folder).sql(crosscheck.build_statement(query_name)).fetchall()


def sort_rows(rows):
    """Return rows as sorted tuples, with nulls last."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def collect_sorted_rows(df):
    """Collect the rows of a DataFrame as sorted tuples."""
    return sort_rows(df.collect())


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, including duplicates. Floats use a relative tolerance of 1e-9."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert actual_row == expected_row or all(
            (
                math.isclose(a, b, rel_tol=1e-9)
                if isinstance(a, float) and isinstance(b, float)
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"got {actual_row}, wanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def assert_matches_crosscheck(df, folder, query_name):
    """Assert that ``df`` matches the result of the cross-check query ``query_name``."""
    assert_same_rows(df.collect(), expected_rows(folder, query_name))


def largest_task_share(df):
    """Measure skew as the fraction of rows in the largest output partition."""
    partition_sizes = df.rdd.mapPartitions(
        lambda rows: [sum(1 for _ in rows)]
    ).collect()
    return max(partition_sizes) / sum(partition_sizes)


def get_physical_plan(df, mode="formatted"):
    """Return the physical plan as a string."""
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def edit_distance(a, b):
    """Return the Levenshtein distance between two strings, measured in code points."""
    costs = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous, costs = costs, [i]
        for j, y in enumerate(b, 1):
            costs.append(
                min(previous[j] + 1, costs[-1] + 1, previous[j - 1] + (x != y))
            )
    return costs[-1]


@contextmanager
def failing_publish(spec, after=0):
    """Simulate an interrupted job by failing every publish of a table beyond the first ``after``."""
    original_publish = Table.publish
    attempts = count()

    def publish_or_fail(table, *args, **kwargs):
        if (
            table.location.endswith(f"/{spec.layer}/{spec.name}")
            and next(attempts) >= after
        ):
            raise OSError("stopped for the test")
        original_publish(table, *args, **kwargs)

    with mock.patch.object(Table, "publish", publish_or_fail):
        yield


@contextmanager
def counted_files(spark):
    """Yield a list that records the input files of every DataFrame on which ``count()`` is called."""
    df_class, files = type(spark.range(0)), []
    original_count = df_class.count

    def record_and_count(df):
        files.extend(df.inputFiles())
        return original_count(df)

    with mock.patch.object(df_class, "count", record_and_count):
        yield files


@contextmanager
def settings(spark, overrides):
    """Temporarily override the Spark session configuration."""
    original_conf = {key: spark.conf.get(key) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
