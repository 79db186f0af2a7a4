"""Audit jobs over the archive of reconciled rows (table ``recon_audit``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import audit
from ledgerloom.session import new_run_path
from ledgerloom.sources.tables import load_table

AUDIT_TABLE = "recon_audit"


def _audit(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, AUDIT_TABLE)


def table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every row and column of the audit table."""
    return audit.table_scan(_audit(spark, folder))


def sample_with_count(spark: SparkSession, folder: str) -> DataFrame:
    """The smallest audit row beside the count of non-null references."""
    return audit.sample_with_count(_audit(spark, folder))


def total_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Control total of ALP_AMOUNT."""
    return audit.total_amount(_audit(spark, folder))


def reference_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per reference, every group."""
    return audit.reference_counts(_audit(spark, folder))


def reference_counts_first_1000(spark: SparkSession, folder: str) -> DataFrame:
    """First page of 1,000 reference groups, null first, then by code point."""
    return audit.reference_counts_page(_audit(spark, folder), 1000)


def reference_counts_first_1000000(spark: SparkSession, folder: str) -> DataFrame:
    """First page of 1,000,000 reference groups, null first, then by code point."""
    return audit.reference_counts_page(_audit(spark, folder), 1_000_000)


def amount_by_remark(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, references and amount per remark and action."""
    return audit.amount_by_remark(_audit(spark, folder))


AUDIT_STATEMENTS = {
    "table_scan": audit.table_scan,
    "sample_with_count": audit.sample_with_count,
    "total_amount": audit.total_amount,
    "reference_counts_first_1000": lambda df: audit.reference_counts_page(df, 1000),
    "reference_counts_first_1000000": lambda df: audit.reference_counts_page(df, 1_000_000),
}


def audit_script(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Run the five audit statements in order, writing each result, and list them.

    Each result is written as Parquet under ``out`` (a fresh folder under the
    shared checkpoint folder by default). Returns one row per statement:
    position, statement name, output path and number of result rows.
    """
    out = out or new_run_path(spark, "audit_script")
    df = _audit(spark, folder)
    manifest = []
    for i, (name, stmt) in enumerate(AUDIT_STATEMENTS.items(), start=1):
        path = f"{out}/{i:02d}_{name}"
        stmt(df).write.mode("overwrite").parquet(path)
        n = spark.read.parquet(path).count()
        manifest.append((i, name, path, n))
    return spark.createDataFrame(manifest, "statement_no int, statement string, path string, n_rows bigint")
