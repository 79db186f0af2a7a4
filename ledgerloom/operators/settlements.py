"""Settlement totals straight from decoded statement files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import amount_is_numeral, exact_amount, exact_sum

# The columns a settlement statement must have, whatever their case.
_COLUMNS = {"settlement date": "settlement_date", "status": "status", "amount": "amount"}


def daily_totals(cells: DataFrame) -> DataFrame:
    """Rows, messages and money per settlement date and status over long-form cells.

    Files without a settlement date, status and amount column are left out. Column names are compared ignoring
    case, and the first match counts. Every data row has a cell for each column of its header, so grouping the
    wanted cells by row both rebuilds the rows and tells which files have all three columns.
    """
    name = F.lower("column_name")
    wanted = cells.filter((F.col("row_no") > 0) & name.isin(*_COLUMNS))
    first = {out: F.min(F.when(name == source, F.struct("column_pos", "value"))).alias(out)
             for source, out in _COLUMNS.items()}
    rows = wanted.groupBy("seq", "part_no", "member_no", "row_no").agg(*first.values()).filter(
        " and ".join(f"{out} is not null" for out in _COLUMNS.values()))
    values = rows.select("seq", *[F.col(f"{out}.value").alias(out) for out in _COLUMNS.values()])
    numeral = amount_is_numeral("amount")
    return values.groupBy("settlement_date", "status").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("seq").alias("n_messages"),
        F.count_if(~numeral).alias("n_without_amount"),
        exact_sum(F.when(numeral, exact_amount("amount"))).cast("double").alias("amount_total"),
    )
