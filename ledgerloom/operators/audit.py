"""Ad-hoc audit queries over an archive of reconciled rows.

The archive has the columns REFERENCE, p_transactionid, TXN_DATE,
ALP_AMOUNT, THREE_WAY_REMARKS and ACTION. Each function is one statement of
the audit: a scan, a sample row beside a count, the control total, counts per
reference (whole or paged in a stated order), and amounts per remark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.ranking import distributed_row_number

AUDIT_COLUMNS = ["REFERENCE", "p_transactionid", "TXN_DATE", "ALP_AMOUNT", "THREE_WAY_REMARKS", "ACTION"]


def table_scan(df: DataFrame) -> DataFrame:
    """Every row and column, repeated rows and nulls kept."""
    return df.select(*AUDIT_COLUMNS)


def sample_with_count(df: DataFrame) -> DataFrame:
    """The smallest row (column by column, nulls first) beside count(REFERENCE).

    ``min`` over a struct compares field by field with nulls first, so one
    global aggregation with partial aggregation gives a deterministic sample.
    """
    smallest = F.min(F.struct(*[F.col(c) for c in AUDIT_COLUMNS])).alias("s")
    return df.agg(smallest, F.count("REFERENCE").alias("REFERENCE_COUNT")).select(
        *[F.col(f"s.{c}").alias(c) for c in AUDIT_COLUMNS], "REFERENCE_COUNT")


def total_amount(df: DataFrame) -> DataFrame:
    """Control total of ALP_AMOUNT; null when no row has an amount."""
    return df.agg(F.sum("ALP_AMOUNT").cast("double").alias("total"))


def reference_counts(df: DataFrame) -> DataFrame:
    """count(REFERENCE) per REFERENCE value; the null group counts 0."""
    return df.groupBy("REFERENCE").agg(F.count("REFERENCE").alias("REFERENCE_COUNT"))


# Up to so many groups, a page is cheapest as a top-k that one task merges.
TOP_K_ROWS = 100_000


def reference_counts_page(df: DataFrame, n: int, offset: int = 0, top_k_rows: int = TOP_K_ROWS) -> DataFrame:
    """One page of reference groups, ordered by REFERENCE with null first.

    For a small page each task keeps its best ``offset + n`` groups and one task merges them. For a larger one the
    groups are numbered across range partitions and the page is cut by number, so that no task holds it whole.
    """
    order = F.col("REFERENCE").asc_nulls_first()
    counts = reference_counts(df)
    if offset + n <= top_k_rows:
        return counts.orderBy(order).offset(offset).limit(n)
    numbered = distributed_row_number(counts, [], [order], "row_no")
    return numbered.filter((F.col("row_no") > offset) & (F.col("row_no") <= offset + n)).drop("row_no").orderBy(order)


def amount_by_remark(df: DataFrame) -> DataFrame:
    """Rows, distinct non-null references and amount per (remark, action) pair."""
    return df.groupBy("THREE_WAY_REMARKS", "ACTION").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("REFERENCE").alias("n_references"),
        F.sum("ALP_AMOUNT").cast("double").alias("amount"),
    )
