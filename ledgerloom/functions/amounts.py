"""Amount text parsing.

An amount is blank (null or ''), a decimal numeral once surrounding spaces are
removed, or malformed. Blank reads as 0, a numeral as its value, and a
malformed text as null; thousands separators, trailing minus signs, a lone
space, 'nan' and 'inf' are malformed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.text import _col, is_blank

# Optional sign, digits with an optional point and fraction (or a bare fraction),
# optional exponent.
DECIMAL_NUMERAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def amount_malformed(c: Column | str) -> Column:
    """True when the text is neither blank nor a decimal numeral."""
    c = _col(c)
    return ~is_blank(c) & ~F.trim(c).rlike(DECIMAL_NUMERAL)


def amount_value(c: Column | str) -> Column:
    """Blank -> 0.0, numeral -> its value, malformed -> null (double)."""
    c = _col(c)
    trimmed = F.trim(c)
    return (
        F.when(is_blank(c), F.lit(0.0))
        .when(trimmed.rlike(DECIMAL_NUMERAL), trimmed.try_cast("double"))
        .otherwise(F.lit(None).cast("double"))
    )


def amount_is_numeral(c: Column | str) -> Column:
    """True when the text, without surrounding spaces, is a decimal numeral; false for null and ''."""
    return F.coalesce(F.trim(_col(c)).rlike(DECIMAL_NUMERAL), F.lit(False))


# 25 digits before the point and 12 after it; one digit less than Spark holds, so that adding two stays exact.
EXACT = "decimal(37,12)"


def exact_amount(c: Column | str) -> Column:
    """As :func:`amount_value`, but an exact decimal, so that cents never differ by rounding.

    A numeral of 10^25 or more fails the query instead of vanishing from a total.
    """
    c = _col(c)
    too_large = F.raise_error(F.concat(F.lit("amount too large for an exact total: "), c)).cast(EXACT)
    return F.when(is_blank(c), F.lit(0).cast(EXACT)).when(
        amount_is_numeral(c), F.coalesce(F.trim(c).try_cast(EXACT), too_large))


def exact_sum(c: Column | str) -> Column:
    """Exact total of a decimal column, 0 when it has no value; the query fails when the total overflows."""
    c = _col(c)
    overflow = F.raise_error(F.lit("an exact total has more than 25 digits before the point")).cast(EXACT)
    return F.when(F.count(c) == 0, F.lit(0).cast(EXACT)).otherwise(F.coalesce(F.try_sum(c).cast(EXACT), overflow))
