"""Helpers for building and combining DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, lit
from pyspark.sql.types import StructType

Layer = Mapping[str, DataFrame]


class LazyLayer(Mapping[str, DataFrame]):
    """Mapping of table names to DataFrames that builds each plan on first access and reuses it."""

    def __init__(self, names: Iterable[str], build_plan: Callable[[str], DataFrame]):
        self._names = tuple(names)
        self._plan = build_plan
        self._planned: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        if name not in self._planned:
            self._planned[name] = self._plan(name)
        return self._planned[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


def union_all(
    dfs: Iterable[DataFrame], allow_missing_columns: bool = False
) -> DataFrame:
    """Union ``dfs`` by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df, allow_missing_columns), dfs)


def prepend_labels(df: DataFrame, **labels: str) -> DataFrame:
    """Prepend ``labels`` to ``df`` as literal string columns."""
    return df.select(*(lit(value).alias(name) for name, value in labels.items()), "*")


def add_missing_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Add a typed null column for each field of ``schema`` that is missing from ``df``."""
    missing_fields = (field for field in schema if field.name not in df.columns)
    return df.select(
        "*",
        *(lit(None).cast(field.dataType).alias(field.name) for field in missing_fields),
    )


def with_column_no_inline(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like ``df.withColumn(name, expr)``, but prevent Spark from inlining ``expr`` downstream.

    Inlining a large expression into a filter evaluates it twice and can make the generated method too large
    for the JVM to compile. Generator output is never inlined.
    """
    return df.withColumn(name, explode(array(expr)))


def from_rows(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from one or more local rows via Arrow, so it has size stats and needs no Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records), schema)
