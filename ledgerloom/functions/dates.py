"""Date text parsing for the three feed forms, and spreadsheet day serials.

A date text is blank (null or ''), well formed, or malformed. Well formed means
the feed's form with unpadded fields allowed (the year always has four digits,
or two in the loyalty form) and a real calendar value. Parsing never depends on
the session time zone: dates are built as DATE values and timestamps as
TIMESTAMP_NTZ.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.config import DATE_DMY2, DATE_YMD, DATE_YMD_HMS
from ledgerloom.functions.text import _col, is_blank

_YMD = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$"
_YMD_HMS = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$"
_DMY2 = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})$"
# Two-digit years below this pivot are 20xx, the rest 19xx.
TWO_DIGIT_YEAR_PIVOT = 69


def _shape(c: Column, form: str) -> Column:
    pattern = {DATE_YMD: _YMD, DATE_YMD_HMS: _YMD_HMS, DATE_DMY2: _DMY2}.get(form)
    if pattern is None:
        raise ValueError(f"unknown date form {form!r}")
    return c.rlike(pattern)


def parse_feed_date(c: Column | str, form: str) -> Column:
    """Calendar date of a well-formed text; null when blank or malformed.

    The shape is checked with a pattern (four-digit year, one- or two-digit
    other fields), then the text is parsed with the matching Spark pattern,
    which rejects impossible values such as 2024-02-30 or 25:61:00. For
    two-digit years Spark reads 69-99 as 2069-2099; those dates are moved back
    a century, which never changes their validity (neither range holds a
    century year).
    """
    c = _col(c)
    ok = ~is_blank(c) & _shape(c, form)
    if form == DATE_YMD:
        date = F.try_to_date(c, "yyyy-M-d")
    elif form == DATE_YMD_HMS:
        date = F.try_to_date(c, "yyyy-M-d H:m:s")
    else:
        parsed = F.try_to_date(c, "d/M/yy")
        date = F.when(F.year(parsed) >= 2000 + TWO_DIGIT_YEAR_PIVOT, F.add_months(parsed, -1200)).otherwise(parsed)
    return F.when(ok, date)


def parse_feed_timestamp(c: Column | str, form: str) -> Column:
    """TIMESTAMP_NTZ of a well-formed text (midnight for date-only forms)."""
    c = _col(c)
    if form != DATE_YMD_HMS:
        return parse_feed_date(c, form).cast("timestamp_ntz")
    return F.when(parse_feed_date(c, form).isNotNull(), F.to_timestamp_ntz(c, F.lit("yyyy-M-d H:m:s")))


def date_malformed(c: Column | str, form: str) -> Column:
    """True when the text is neither blank nor a well-formed date of the form."""
    c = _col(c)
    return ~is_blank(c) & parse_feed_date(c, form).isNull()


def date_text(c: Column | str, form: str) -> Column:
    """The date rendered dd-MM-yyyy (time of day dropped); null when blank or malformed."""
    return F.date_format(parse_feed_date(c, form), "dd-MM-yyyy")


_EPOCH_1899 = "timestamp_ntz'1899-12-30 00:00:00'"


def excel_serial_to_timestamp(c: Column | str) -> Column:
    """Spreadsheet day serial -> TIMESTAMP_NTZ, 1899-12-30 plus fractional days.

    The seconds are rounded to the millisecond before conversion so that float
    noise in the serial does not leak into the timestamp. Null stays null.
    """
    c = _col(c).cast("double")
    secs = F.round(c * 86400.0, 3).cast("decimal(18,6)")
    return F.expr(_EPOCH_1899) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), secs)


def timestamp_to_excel_serial(ts: Column | str) -> Column:
    """TIMESTAMP_NTZ -> spreadsheet day serial (double), the inverse of the above."""
    ts = _col(ts)
    days = F.datediff(ts.cast("date"), F.lit("1899-12-30").cast("date")).cast("double")
    secs_of_day = (
        F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)
    ).cast("double")
    return days + secs_of_day / 86400.0
