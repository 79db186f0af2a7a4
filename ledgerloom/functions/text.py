"""Blank handling shared by the label rules, rollups and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """True for null or ''; whitespace is not blank."""
    return F.coalesce(_col(c), F.lit("")) == F.lit("")


def blank_to_empty(c: Column | str) -> Column:
    """Null becomes '' so that null keys survive grouping and joins as one group."""
    return F.coalesce(_col(c).cast("string"), F.lit(""))


def first_non_blank(*cols: Column | str) -> Column:
    """First value that is neither null nor ''; the last candidate is taken as it is."""
    *head, last = [_col(c) for c in cols]
    expr = last
    for c in reversed(head):
        expr = F.when(~is_blank(c), c).otherwise(expr)
    return expr
