"""ledgerloom: loyalty-programme accrual reconciliation and statement ingestion on Spark.

Three feeds - ledger postings, programme transactions and the loyalty
platform's report - are validated, normalised, labelled with why each row did
or did not reconcile and who must act, rolled up, summarised side by side and
published per statement date. Mailed statements (CSV, zipped CSV and
spreadsheet attachments) are decoded into one long-form table, and a set of
audit queries runs over an archive of reconciled rows.
"""

__version__ = "0.1.0"
