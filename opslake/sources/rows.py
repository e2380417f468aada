"""Build typed DataFrames from literal rows, for seed data and small manual batches."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opslake.functions.times import parse_date, parse_time
from opslake.schema import TIME, TableSpec


def empty_table(spark: SparkSession, spec: TableSpec) -> DataFrame:
    """Return an empty DataFrame with the table's schema."""
    null_exprs = (
        f"CAST(NULL AS {dtype}) AS {column}" for column, dtype in spec.types.items()
    )
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def rows_to_table(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], spec: TableSpec
) -> DataFrame:
    """Convert a small batch of dictionaries to a DataFrame, using the export file parsing rules.

    Missing fields become null. Timestamps may be strings or ``datetime``; naive values are read as UTC.
    """

    def serialize_date(value: Any) -> str:
        if isinstance(value, date):
            return value.isoformat()
        raise TypeError(f"A table cannot hold {value!r}.")

    json_literal = F.lit(
        json.dumps([dict(row) for row in rows], default=serialize_date)
    )
    records = F.from_json(json_literal, f"array<{string_record_type(spec)}>")
    return (
        spark.range(1, numPartitions=1)
        .select(F.inline(records))
        .select(*parse_typed_columns(spec))
    )


def string_record_type(spec: TableSpec) -> str:
    """Return a DDL struct type with all of the table's columns typed as strings."""
    return "struct<" + ", ".join(f"{column}: string" for column in spec.columns) + ">"


def parse_typed_columns(spec: TableSpec) -> list[Column]:
    """Return expressions that parse string columns to their declared types. Invalid values become null."""

    def parse_column(string_col: Column, dtype: str) -> Column:
        parser = {TIME: parse_time, "date": parse_date}.get(dtype)
        return parser(string_col) if parser else string_col.try_cast(dtype)

    return [
        parse_column(F.col(column), dtype).alias(column)
        for column, dtype in spec.types.items()
    ]
