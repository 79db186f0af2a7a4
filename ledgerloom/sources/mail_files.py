"""Landed mail files as messages: ``<landing>/<mailbox>/<seq>.eml``, read in batch or as a stream.

Both give the columns of a mail table (seq, mailbox, content), so every mail operator takes either.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "*.eml"}


def _messages(files: DataFrame, landing: str) -> DataFrame:
    # A mailbox may have folders of its own, so it is everything between the landing folder and the file.
    folder = re.sub(r"^\w+:(//[^/]*)?", "", landing).rstrip("/")
    place = rf"\Q{folder}\E/(.+)/([0-9]+)[.]eml$"
    return files.select(F.regexp_extract("path", place, 2).try_cast("bigint").alias("seq"),
                        F.regexp_extract("path", place, 1).alias("mailbox"), "content")


def read_mail_files(spark: SparkSession, landing: str) -> DataFrame:
    """Every mail file landed so far."""
    return _messages(spark.read.format("binaryFile").options(**_OPTIONS).load(landing), landing)


def stream_mail_files(spark: SparkSession, landing: str) -> DataFrame:
    """Mail files as they land. A file counts once, however old it is when it arrives."""
    files = spark.readStream.format("binaryFile").schema(_SCHEMA).options(**_OPTIONS).option("maxFileAge", "36500d").load(landing)
    return _messages(files, landing)
