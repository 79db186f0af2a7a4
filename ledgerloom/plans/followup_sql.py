"""The follow-up queries stated as plain SQL over the landed tables, for comparison with the Spark jobs.

Amounts are compared as whole cents here, which the tables' amounts allow.
"""

from ledgerloom.plans import reconcile_sql

_FEEDS = """feeds AS (
  SELECT 'SAP' AS feed, statement_date, REFERENCE AS ref, AMOUNT AS amount, MATCHING_STATUS AS status FROM ledger_feed
  UNION ALL SELECT 'ALP', statement_date, p_xblnr, DC_NET_AMOUNT, MATCHING_STATUS FROM txn_feed
  UNION ALL SELECT 'CAPILLARY', statement_date, p_xblnr, DC_NET_AMOUNT, MATCHING_STATUS FROM loyalty_feed)"""

OPEN_ITEMS_HISTORY = f"""
WITH labelled AS (
  SELECT REFERENCE, statement_date, ACTION FROM ({reconcile_sql.CLASSIFY_LEDGER_ROWS})
  UNION ALL SELECT REFERENCE, statement_date, ACTION FROM ({reconcile_sql.CLASSIFY_TXN_ROWS})
  UNION ALL SELECT REFERENCE, statement_date, ACTION FROM ({reconcile_sql.CLASSIFY_LOYALTY_ROWS})),
marked AS (
  SELECT *, ACTION NOT IN ('', 'No Action Required') AS is_open FROM labelled WHERE REFERENCE <> ''),
spans AS (
  SELECT REFERENCE, min(statement_date) FILTER (WHERE is_open) AS first_open_date,
         max(statement_date) FILTER (WHERE is_open) AS last_open_date,
         count(DISTINCT statement_date) FILTER (WHERE is_open) AS n_open_dates, max(statement_date) AS latest
  FROM marked GROUP BY REFERENCE)
SELECT REFERENCE, any_value(first_open_date) AS first_open_date, any_value(last_open_date) AS last_open_date,
       any_value(n_open_dates) AS n_open_dates,
       list_sort(list(DISTINCT ACTION) FILTER (WHERE is_open AND statement_date = last_open_date)) AS actions,
       any_value(latest > last_open_date) AND bool_and(ACTION = 'No Action Required' OR statement_date < latest) AS closed
FROM marked JOIN spans USING (REFERENCE) WHERE last_open_date IS NOT NULL GROUP BY REFERENCE"""

REPEATED_FEED_ROWS = "\nUNION ALL\n".join(f"""
SELECT statement_date, '{feed}' AS feed, FEED_FILE_NAME, CAST(sum(n - 1) AS BIGINT) AS n_surplus_rows,
       CAST(sum((n - 1) * coalesce(try_cast(nullif({amount}, '') AS DOUBLE), 0)) AS DOUBLE) AS surplus_amount
FROM (SELECT t, any_value(t.statement_date) AS statement_date, any_value(t.FEED_FILE_NAME) AS FEED_FILE_NAME,
             any_value(t.{amount}) AS {amount}, count(*) AS n FROM {table} t GROUP BY t)
WHERE n > 1 GROUP BY statement_date, FEED_FILE_NAME""" for feed, table, amount in (
    ("SAP", "ledger_feed", "AMOUNT"), ("ALP", "txn_feed", "DC_NET_AMOUNT"), ("CAPILLARY", "loyalty_feed", "DC_NET_AMOUNT")))

TRANSACTION_ID_MATCH = """
WITH a AS (SELECT p_transactionid AS id, count(*) AS n, min(statement_date) AS d,
                  list(CAPILLARY_LEVEL_1_STATUS) AS statuses FROM txn_feed WHERE p_transactionid <> '' GROUP BY 1),
c AS (SELECT BILL_NUMBER AS id, count(*) AS n, min(statement_date) AS d,
             list(ALP_LEVEL_1_STATUS) AS statuses FROM loyalty_feed WHERE BILL_NUMBER <> '' GROUP BY 1)
SELECT coalesce(a.id, c.id) AS transaction_id, coalesce(a.n, 0) AS alp_rows, coalesce(c.n, 0) AS capillary_rows,
       a.d AS alp_date, c.d AS capillary_date, CAST(c.d - a.d AS INTEGER) AS lag_days,
       list_contains(list_concat(coalesce(a.statuses, []), coalesce(c.statuses, [])),
                     CASE WHEN a.id IS NULL OR c.id IS NULL THEN 'MATCHED' ELSE 'UNMATCHED' END) AS status_conflict
FROM a FULL JOIN c ON a.id = c.id"""

STATUS_AMOUNT_CHECK = f"""
WITH {_FEEDS},
failed AS (SELECT statement_date FROM ({reconcile_sql.FAILED_STATEMENT_DATES})),
cents AS (
  SELECT *, CAST(round(coalesce(CAST(nullif(trim(amount, ' '), '') AS DOUBLE), 0) * 100) AS BIGINT) AS c
  FROM feeds WHERE ref <> '' AND statement_date NOT IN (SELECT statement_date FROM failed)),
totals AS (
  SELECT statement_date, ref, min(coalesce(status, '')) AS lo, max(coalesce(status, '')) AS hi,
         count(DISTINCT feed) AS n_feeds, sum(c) FILTER (WHERE feed = 'SAP') AS s,
         sum(c) FILTER (WHERE feed = 'ALP') AS a, sum(c) FILTER (WHERE feed = 'CAPILLARY') AS l
  FROM cents GROUP BY statement_date, ref)
SELECT statement_date, ref AS REFERENCE,
       CASE WHEN lo = 'MATCHED' THEN 'matched_but_different' ELSE 'unmatched_but_equal' END AS finding,
       CAST(s / 100 AS DOUBLE) AS SAP_AMOUNT, CAST(a / 100 AS DOUBLE) AS ALP_AMOUNT, CAST(l / 100 AS DOUBLE) AS CAPILLARY_AMOUNT
FROM totals
WHERE lo = hi AND n_feeds = 3 AND ((lo = 'MATCHED' AND NOT (s = a AND a = l)) OR (lo = 'UNMATCHED' AND s = a AND a = l))"""

EXPLAIN_MISSING_REFERENCES = f"""
WITH {_FEEDS},
missing AS ({reconcile_sql.REFERENCES_MISSING_FROM_PEERS}),
have AS (SELECT DISTINCT feed, statement_date AS found_date, ref AS found_reference,
                translate(trim(ref, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS alike FROM feeds),
ranked AS (
  SELECT m.*, h.found_date, h.found_reference,
         row_number() OVER (PARTITION BY m.statement_date, m.feed, m.REFERENCE, m.missing_from
                            ORDER BY abs(h.found_date - m.statement_date), h.found_date, h.found_reference) AS k
  FROM missing m LEFT JOIN have h ON h.feed = m.missing_from AND h.alike <> ''
   AND h.alike = translate(trim(m.REFERENCE, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
SELECT statement_date, feed, REFERENCE, missing_from,
       CASE WHEN found_date IS NULL THEN 'nowhere' WHEN found_date = statement_date THEN 'spelling' ELSE 'other_date' END AS explanation,
       found_date, found_reference
FROM ranked WHERE k = 1"""

INGEST_STATUS_HISTORY = """
WITH standing AS (
  SELECT * FROM ingest_manifest
  QUALIFY row_number() OVER (PARTITION BY run_id, mailbox, search_text ORDER BY recorded_at DESC, entry_no DESC) = 1),
series AS (
  SELECT *, count(*) FILTER (WHERE ok) OVER (PARTITION BY mailbox, search_text ORDER BY recorded_at, entry_no) AS successes
  FROM standing)
SELECT run_id, mailbox, search_text, entry_no, recorded_at, ok, code, n_files, n_rows,
       CASE WHEN ok THEN 0 ELSE count(*) FILTER (WHERE ok IS NOT TRUE) OVER (
         PARTITION BY mailbox, search_text, successes ORDER BY recorded_at, entry_no) END AS failures_in_a_row
FROM series"""
