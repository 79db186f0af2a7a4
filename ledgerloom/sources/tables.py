"""Loading the landed tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.config import SPECS


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def landed(landing: str, name: str) -> str:
    """Everything landed for one table: files or folders of files, named ``<name>*.parquet``."""
    return f"{landing.rstrip('/')}/{name}*.parquet"


def load_feeds(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The three feeds keyed by feed name ('SAP', 'ALP', 'CAPILLARY')."""
    return {name: load_table(spark, folder, spec.table) for name, spec in SPECS.items()}


def load_source_map(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "source_map")
