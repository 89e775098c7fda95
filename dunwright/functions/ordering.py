"""Select the first row per group using an aggregate instead of a window function.

Partial aggregation runs in each input task before the shuffle, so even a skewed key covering a third of the
table costs no more than any other. This approach also works on streaming DataFrames. Nulls sort last in both
directions, and strings sort by code point.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class SortTerm(NamedTuple):
    """A sort column and a derived SQL expression whose ascending order gives the desired row order."""

    column: str
    expression: str


def ascending(column: str) -> SortTerm:
    """Sort by a column in ascending order."""
    return SortTerm(column, column)


def descending(numeric_column: str) -> SortTerm:
    """Sort by a numeric column in descending order."""
    return SortTerm(numeric_column, f"-{numeric_column}")


def latest_first(date_column: str) -> SortTerm:
    """Sort by a date column in descending order."""
    return SortTerm(date_column, f"-unix_date({date_column})")


def sort_key_struct(columns: Sequence[str], order_by: Sequence[SortTerm]) -> Column:
    """Build a struct that sorts according to `order_by` and includes `columns` among its fields."""
    fields = [
        field
        for term in order_by
        for field in (f"{term.column} IS NULL", term.expression)
    ]
    fields += [name for name in columns if name not in fields]
    return F.expr(f"struct({', '.join(fields)})")


def first_by(column: str, order_by: Sequence[SortTerm]) -> Column:
    """Return an aggregate that selects `column` from the first row of each group, ordered by `order_by`."""
    return F.min(sort_key_struct([column], order_by))[column]
