"""Column expressions for free text and raw user input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_filled(column: str) -> Column:
    """Check that the column is neither null nor empty. The result is never null."""
    return F.col(column).isNotNull() & (F.col(column) != "")


def empty_to_null(column: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(column, F.lit(""))


def fill_null(column: str, default: str) -> Column:
    """Replace nulls in the column with ``default``."""
    return F.coalesce(column, F.lit(default))


def words(*columns: str) -> Column:
    """Tokenize the columns into distinct lowercase Unicode words, excluding numbers."""
    text = F.lower(F.concat_ws(" ", *columns))
    return F.array_distinct(
        F.regexp_extract_all(text, F.lit(r"\p{L}[\p{L}\p{M}\p{N}_]+"), 0)
    )
