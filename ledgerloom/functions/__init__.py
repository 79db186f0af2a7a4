"""Column expressions: parsing amounts and dates, blank tests, spreadsheet serials.

All functions return :class:`pyspark.sql.Column` objects built from built-in
Spark expressions, so they stay inside whole-stage code generation.
"""

from ledgerloom.functions.amounts import EXACT, amount_is_numeral, amount_malformed, amount_value, exact_amount, exact_sum
from ledgerloom.functions.dates import (
    date_malformed,
    date_text,
    excel_serial_to_timestamp,
    parse_feed_date,
    parse_feed_timestamp,
    timestamp_to_excel_serial,
)
from ledgerloom.functions.text import blank_to_empty, first_non_blank, is_blank

__all__ = [
    "EXACT", "amount_is_numeral", "amount_malformed", "amount_value", "exact_amount", "exact_sum", "date_malformed", "date_text",
    "excel_serial_to_timestamp",
    "parse_feed_date", "parse_feed_timestamp", "timestamp_to_excel_serial", "blank_to_empty",
    "first_non_blank", "is_blank",
]
