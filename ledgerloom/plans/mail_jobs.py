"""Mail jobs over a data folder's ``mail_messages`` table (seq, mailbox, content).

Each function returns a lazy DataFrame except where a job must publish files
(combined CSV, archive, status), which it does under the shared checkpoint
folder before returning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.config import ALL_MATCHES_MARKER, DEFAULT_SEARCHES
from ledgerloom.operators.history import failure_runs
from ledgerloom.operators.ingest import (
    LONG_COLUMNS,
    PAIR,
    Ingestion,
    file_outcomes,
    header_union as union_of_headers,
    ingest,
    wide_rows,
    with_file_order,
)
from ledgerloom.operators.mail import (
    accepted_attachments,
    archive_name,
    decode_attachments,
    explode_parts,
    message_headers,
    payload_fingerprints,
    sha256_hex,
    with_banner_rows,
)
from ledgerloom.operators.ranking import distributed_row_number
from ledgerloom.operators.settlements import daily_totals
from ledgerloom.session import checkpoint, work_path
from ledgerloom.sinks.publish import append_manifest, new_run_id
from ledgerloom.sinks.statements import archive, record_statuses, set_aside, write_combined_csv
from ledgerloom.sources.tables import load_table

MAIL_TABLE = "mail_messages"
DEFAULT_NEWEST_SEARCH = "Daily Settlement Report"
DEFAULT_ALL_SEARCH = "Custom Settlement Recon Report"
DEFAULT_MAILBOX = "INBOX"


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, MAIL_TABLE)


# ---------------------------------------------------------------- messages

def mailbox_scan(spark: SparkSession, folder: str) -> DataFrame:
    """One row per message: decoded subject, Date header, MIME part count and size."""
    h = message_headers(_messages(spark, folder), count_parts=True)
    return h.select("seq", "mailbox", "subject", "date_header", "n_parts", "n_bytes")


def decoded_subjects(spark: SparkSession, folder: str) -> DataFrame:
    """Each message's Subject as stored and as a reader sees it."""
    return message_headers(_messages(spark, folder)).select("seq", "raw_subject", "subject")


def messages_by_subject(spark: SparkSession, folder: str, search_text: str = DEFAULT_NEWEST_SEARCH) -> DataFrame:
    """Messages of every mailbox whose decoded subject contains the text, case-sensitive."""
    h = message_headers(_messages(spark, folder))
    return h.filter(F.instr(F.col("subject"), F.lit(search_text)) > 0).select("seq", "mailbox", "subject")


def select_statement_messages(spark: SparkSession, folder: str, search_text: str = DEFAULT_NEWEST_SEARCH) -> DataFrame:
    """The messages an ingestion run reads, per mailbox, with their newest-first rank."""
    h = message_headers(_messages(spark, folder))
    m = h.filter(F.instr(F.col("subject"), F.lit(search_text)) > 0).select("mailbox", "seq")
    if ALL_MATCHES_MARKER not in search_text:
        m = m.groupBy("mailbox").agg(F.max("seq").alias("seq"))
    return distributed_row_number(m, ["mailbox"], [F.col("seq").desc()], "newest_rank").select(
        "mailbox", "seq", "newest_rank")


# ---------------------------------------------------------------- parts and attachments

def mime_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Every MIME part of every message with type, disposition, file name and decoded size."""
    return explode_parts(_messages(spark, folder)).drop("subject", "payload")


def _accepted(spark: SparkSession, folder: str) -> DataFrame:
    return accepted_attachments(explode_parts(_messages(spark, folder)))


def accepted_files(spark: SparkSession, folder: str) -> DataFrame:
    """MIME parts that ingestion treats as statement files."""
    return _accepted(spark, folder).select("seq", "part_no", "filename", "ext", "n_bytes")


def attachment_file_names(spark: SparkSession, folder: str) -> DataFrame:
    """A unique archive file name for every accepted attachment."""
    return _accepted(spark, folder).select("seq", "part_no", "filename", archive_name().alias("archive_name"))


def archive_attachments(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Archive the raw bytes of every accepted attachment, grouped by extension.

    Written as Parquet partitioned by ``ext`` into a fresh run folder and
    recorded in the manifest; the returned rows are read back from it.
    """
    root = root or work_path(spark, "attachment_archive")
    path = f"{root}/runs/{new_run_id()}/archive"
    payload_fingerprints(_accepted(spark, folder)).write.partitionBy("ext").mode("errorifexists").parquet(path)
    archived = spark.read.parquet(path)
    append_manifest(spark, root, [("attachment_archive", None, None, None, path.rsplit("/", 2)[-2], path,
                                   archived.count(), None)])
    return archived.select("seq", "part_no", "archive_name", "ext", "payload", "sha256")


def _all_cells(spark: SparkSession, folder: str, *extensions: str) -> DataFrame:
    """Long-form cells of every message's accepted attachments with one of the extensions."""
    return decode_attachments(with_banner_rows(_accepted(spark, folder).filter(F.col("ext").isin(*extensions))))


def _data_rows(cells: DataFrame) -> DataFrame:
    return cells.filter((F.col("row_no") > 0) & F.col("error").isNull()).select(*LONG_COLUMNS)


def csv_attachment_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Cells of every accepted CSV attachment under its own header."""
    return _data_rows(_all_cells(spark, folder, "csv"))


def zip_member_csv_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Cells of every CSV member of readable accepted ZIP attachments."""
    return _data_rows(_all_cells(spark, folder, "zip"))


def xlsx_attachment_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Cells of the first sheet of accepted XLSX files of messages without a banner subject."""
    return _data_rows(_all_cells(spark, folder, "xlsx").filter(F.col("skip_rows") == 0))


def xlsx_banner_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Cells of XLSX statements that open with a banner row (header taken from row 2)."""
    return _data_rows(_all_cells(spark, folder, "xlsx").filter(F.col("skip_rows") == 1))


def xlsb_attachment_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Cells of binary XLSB workbooks, day-serial date columns as timestamps."""
    return _data_rows(_all_cells(spark, folder, "xlsb"))


def rows_per_attachment(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and columns of every decoded CSV, XLSX and ZIP-member file."""
    cells = _all_cells(spark, folder, "csv", "xlsx", "zip").filter(F.col("error").isNull())
    return cells.groupBy("seq", "part_no", "member", "kind").agg(
        F.max("row_no").alias("n_rows"),
        F.count_if((F.col("row_no") == 0) & F.col("column_pos").isNotNull()).cast("int").alias("n_columns"),
    )


def bad_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted ZIP attachments that cannot be read in full."""
    zips = _accepted(spark, folder).filter(F.col("ext") == "zip").withColumn("skip_rows", F.lit(0))
    cells = decode_attachments(zips, tags=("filename",))
    return cells.filter((F.col("kind") == "zip") & F.col("error").isNotNull()).select("seq", "part_no", "filename")


# ---------------------------------------------------------------- ingestion

def _searches(spark: SparkSession, pairs: list[tuple[str, str]]) -> DataFrame:
    return spark.createDataFrame(pairs, "mailbox string, search_text string")


def default_searches(spark: SparkSession, messages: DataFrame) -> DataFrame:
    """Every mailbox present in the messages, crossed with the standard subject searches."""
    texts = F.array(*[F.lit(t) for t in DEFAULT_SEARCHES])
    return messages.select("mailbox").distinct().select("mailbox", F.explode(texts).alias("search_text"))


def run_ingestion(
    spark: SparkSession,
    messages: DataFrame,
    mailbox: str,
    search_text: str,
    root: str,
) -> tuple[Ingestion, DataFrame]:
    """Ingest one search and publish its outputs; returns the ingestion and its status row.

    Publishes, each into a fresh run folder recorded in the manifest under
    ``root``: the raw accepted attachments (Parquet by extension), the files
    that could not be read, and - when anything was read and no archive was bad -
    the combined CSV. The status row is appended to the run log under ``root``.
    """
    ing = ingest(messages, _searches(spark, [(mailbox, search_text)]), n_searches=1)
    run_id = new_run_id()
    base = f"{root}/runs/{run_id}"
    archive(ing.files, f"{base}/archive")
    set_aside(ing.cells, f"{base}/set_aside", tuple(PAIR))
    entries = [(unit, None, None, None, run_id, f"{base}/{name}", None, None)
               for unit, name in (("attachment_archive", "archive"), ("set_aside_files", "set_aside"))]
    status = checkpoint(ing.status())
    st = status.first()
    if st["n_files"]:
        names = [(r["source_name"], r["column_name"]) for r in ing.header().orderBy("column_pos").collect()]
        write_combined_csv(wide_rows(ing.cells, names), f"{base}/combined_csv")
        entries.append(("combined_csv", None, None, None, run_id, f"{base}/combined_csv", st["n_rows"], len(names)))
    append_manifest(spark, root, entries)
    record_statuses(root, status)
    return ing, status


def _ingested_rows(spark: SparkSession, folder: str, mailbox: str, search_text: str, job: str) -> DataFrame:
    ing, status = run_ingestion(spark, _messages(spark, folder), mailbox, search_text, work_path(spark, job))
    return ing.rows().select(*LONG_COLUMNS)


def ingest_newest(spark: SparkSession, folder: str, search_text: str = DEFAULT_NEWEST_SEARCH,
                  mailbox: str = DEFAULT_MAILBOX) -> DataFrame:
    """Ingest the newest matching message of a mailbox (all matches for recon reports)."""
    return _ingested_rows(spark, folder, mailbox, search_text, "ingest_newest")


def ingest_all_matches(spark: SparkSession, folder: str, search_text: str = DEFAULT_ALL_SEARCH,
                       mailbox: str = DEFAULT_MAILBOX) -> DataFrame:
    """Ingest every matching message of a mailbox, newest first."""
    return _ingested_rows(spark, folder, mailbox, search_text, "ingest_all_matches")


def header_union(spark: SparkSession, folder: str, search_text: str = DEFAULT_ALL_SEARCH,
                 mailbox: str = DEFAULT_MAILBOX) -> DataFrame:
    """Columns of the combined statement table in first-seen order."""
    ing = ingest(_messages(spark, folder), _searches(spark, [(mailbox, search_text)]), n_searches=1)
    return ing.header().select("column_pos", "column_name")


def combined_statement_csv(spark: SparkSession, folder: str, search_text: str = DEFAULT_ALL_SEARCH,
                           mailbox: str = DEFAULT_MAILBOX) -> DataFrame:
    """Publish the combined statement CSV of one search; returns rows and columns written."""
    root = work_path(spark, "combined_statement_csv")
    ing, status = run_ingestion(spark, _messages(spark, folder), mailbox, search_text, root)
    st = status.first()
    if not st["n_files"]:
        return spark.createDataFrame([(0, 0)], "n_rows bigint, n_columns int")
    n_columns = ing.header().count()
    return spark.createDataFrame([(int(st["n_rows"]), int(n_columns))], "n_rows bigint, n_columns int")


def ingest_many_searches(spark: SparkSession, folder: str, pairs: list[tuple[str, str]] | None = None,
                         root: str | None = None) -> DataFrame:
    """Run many (mailbox, search text) searches as one job; rows tagged with their search.

    One status row per pair goes to the run log under ``root``.
    """
    ing = _ingest_pairs(spark, folder, pairs)
    record_statuses(root or work_path(spark, "ingest_many_searches"), ing.status())
    return ing.rows().select(*PAIR, *LONG_COLUMNS)


def ingest_status_report(spark: SparkSession, folder: str, pairs: list[tuple[str, str]] | None = None) -> DataFrame:
    """Outcome of each search: success, partial, no mail, no tabular data or bad archive."""
    return _ingest_pairs(spark, folder, pairs).status()


def _ingest_pairs(spark: SparkSession, folder: str, pairs: list[tuple[str, str]] | None) -> Ingestion:
    messages = _messages(spark, folder)
    searches = _searches(spark, pairs) if pairs else default_searches(spark, messages)
    return ingest(messages, searches, n_searches=len(pairs) if pairs else None)


def ingest_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """What every ingestion run recorded for its searches, and for how many runs each has now failed in a row."""
    return failure_runs(load_table(spark, folder, "ingest_manifest"))


def ingest_with_quarantine(spark: SparkSession, folder: str, table: str = "partner_mail",
                           root: str | None = None) -> DataFrame:
    """Ingest every message of a mail table, whatever is broken in it; one row per file with its outcome.

    Partners send files that cannot be read: cut short, in another encoding,
    with a quote left open. Each such file is set aside byte for byte with its
    reason and none affects another, not even in the same archive; the rows of
    all others go to one combined CSV. Attachments are archived first and
    decoded from the archive, so the mail is parsed once. The manifest under
    ``root`` names the run's folders.
    """
    root = root or work_path(spark, "ingest_with_quarantine")
    run_id = new_run_id()
    base = f"{root}/runs/{run_id}"
    parts = with_banner_rows(accepted_attachments(explode_parts(load_table(spark, folder, table))))
    parts.select("seq", "part_no", "filename", "ext", "skip_rows", "payload", sha256_hex().alias("sha256")).write.mode(
        "errorifexists").parquet(f"{base}/archive")
    cells = checkpoint(decode_attachments(spark.read.parquet(f"{base}/archive"), tags=("filename",)))
    set_aside(cells, f"{base}/set_aside", ("filename",))
    header = union_of_headers(with_file_order(cells).withColumn("__all", F.lit(True)), ["__all"])
    names = [(r["source_name"], r["column_name"]) for r in header.orderBy("column_pos").collect()]
    folders = ["archive", "set_aside"]
    if names:
        write_combined_csv(wide_rows(cells, names), f"{base}/combined_csv")
        folders.append("combined_csv")
    append_manifest(spark, root, [(f, None, None, None, run_id, f"{base}/{f}", None, None) for f in folders])
    return file_outcomes(cells, ("filename",)).filter(F.col("kind") != "xlsb").select(
        "seq", "part_no", "member", "filename", "outcome", "n_rows")


def settlement_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, messages and money per settlement date and status, straight from the mailed statements."""
    return daily_totals(_all_cells(spark, folder, "csv", "xlsx", "zip"))
