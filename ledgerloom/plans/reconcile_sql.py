"""The reconciliation queries stated as plain SQL over the landed tables.

Each constant is a complete statement over views named ``ledger_feed``,
``txn_feed``, ``loyalty_feed`` and ``source_map``, in a dialect DuckDB runs.
They restate the rules independently of the DataFrame code - label texts are
written out again here - and the test suite compares the two.
"""

# A decimal numeral: optional sign, digits with optional point and fraction, optional exponent.
_NUM = "'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?'"
_YMD = "'[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}'"
_YMD_HMS = "'[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}'"
_DMY2 = "'([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})'"


def _amount(col: str) -> str:
    return f"""
    ({col} IS NOT NULL AND {col} <> '' AND NOT regexp_full_match(trim({col}, ' '), {_NUM})) AS bad_amount,
    CASE WHEN {col} IS NULL OR {col} = '' THEN 0.0
         WHEN regexp_full_match(trim({col}, ' '), {_NUM}) THEN CAST(trim({col}, ' ') AS DOUBLE) END AS amount_value"""


_DMY2_DATE = (
    f"CAST(try_strptime(regexp_extract(BILL_DATE, {_DMY2}, 1) || '/' || regexp_extract(BILL_DATE, {_DMY2}, 2) || '/' ||"
    f" CAST(CASE WHEN CAST(regexp_extract(BILL_DATE, {_DMY2}, 3) AS INTEGER) < 69"
    f" THEN 2000 + CAST(regexp_extract(BILL_DATE, {_DMY2}, 3) AS INTEGER)"
    f" ELSE 1900 + CAST(regexp_extract(BILL_DATE, {_DMY2}, 3) AS INTEGER) END AS VARCHAR), '%d/%m/%Y') AS DATE)"
)

# Parsed feeds: every input column plus ref, amount_value, bad_amount, date_value, bad_date, date_str, source_name.
_PARSED = f"""
sap_x AS (
  SELECT *, REFERENCE AS ref, DOC_DATE AS date_text, {_amount('AMOUNT')},
    CASE WHEN regexp_full_match(DOC_DATE, {_YMD}) THEN CAST(try_strptime(DOC_DATE, '%Y-%m-%d') AS DATE) END AS date_value
  FROM ledger_feed),
alp_x AS (
  SELECT *, p_xblnr AS ref, p_transactiondate AS date_text, {_amount('DC_NET_AMOUNT')},
    CASE WHEN regexp_full_match(p_transactiondate, {_YMD_HMS})
         THEN try_strptime(p_transactiondate, '%Y-%m-%d %H:%M:%S') END AS ts_value,
    CAST(CASE WHEN regexp_full_match(p_transactiondate, {_YMD_HMS})
         THEN try_strptime(p_transactiondate, '%Y-%m-%d %H:%M:%S') END AS DATE) AS date_value
  FROM txn_feed),
cap_x AS (
  SELECT *, p_xblnr AS ref, BILL_DATE AS date_text, {_amount('DC_NET_AMOUNT')},
    CASE WHEN regexp_full_match(BILL_DATE, {_DMY2}) THEN {_DMY2_DATE} END AS date_value
  FROM loyalty_feed),
sap_p AS (
  SELECT x.*, (date_text IS NOT NULL AND date_text <> '' AND date_value IS NULL) AS bad_date,
    strftime(date_value, '%d-%m-%Y') AS date_str, m.source_name
  FROM sap_x x LEFT JOIN source_map m ON m.source_id = x.SOURCE),
alp_p AS (
  SELECT x.*, (date_text IS NOT NULL AND date_text <> '' AND date_value IS NULL) AS bad_date,
    strftime(date_value, '%d-%m-%Y') AS date_str, m.source_name
  FROM alp_x x LEFT JOIN source_map m ON m.source_id = x.SOURCE),
cap_p AS (
  SELECT x.*, (date_text IS NOT NULL AND date_text <> '' AND date_value IS NULL) AS bad_date,
    strftime(date_value, '%d-%m-%Y') AS date_str, m.source_name
  FROM cap_x x LEFT JOIN source_map m ON m.source_id = x.SOURCE),
failed AS (
  SELECT statement_date FROM sap_p WHERE bad_amount OR bad_date
  UNION SELECT statement_date FROM alp_p WHERE bad_amount OR bad_date
  UNION SELECT statement_date FROM cap_p WHERE bad_amount OR bad_date),
pres AS (
  SELECT statement_date, ref,
    count(*) FILTER (WHERE feed = 'SAP') AS n_sap,
    count(*) FILTER (WHERE feed = 'ALP') AS n_alp,
    count(*) FILTER (WHERE feed = 'CAPILLARY') AS n_cap
  FROM (SELECT statement_date, REFERENCE AS ref, 'SAP' AS feed FROM ledger_feed
        UNION ALL SELECT statement_date, p_xblnr, 'ALP' FROM txn_feed
        UNION ALL SELECT statement_date, p_xblnr, 'CAPILLARY' FROM loyalty_feed) u
  WHERE ref IS NOT NULL AND ref <> ''
  GROUP BY statement_date, ref)"""

_SAP_LABELS = """
  CASE WHEN MATCHING_STATUS = 'MATCHED' THEN 'SAP Posting done - SAP , ALP and CAPILLARY Settlement File Matched correctly'
       WHEN coalesce(ref, '') = '' THEN 'REFERENCE number is missing'
       WHEN MATCHING_STATUS = 'UNMATCHED' AND in_a AND in_c THEN 'SAP, ALP and CAPILLARY Amount Mismatched'
       WHEN MATCHING_STATUS = 'UNMATCHED' AND in_a THEN 'REFERENCE missing in CAPILLARY_TRANSACTION_REPORT'
       WHEN MATCHING_STATUS = 'UNMATCHED' AND in_c THEN 'REFERENCE missing in ALP_TRANSACTION_DETAILS'
       WHEN MATCHING_STATUS = 'UNMATCHED' THEN 'REFERENCE missing in ALP_TRANSACTION_DETAILS & CAPILLARY_TRANSACTION_REPORT'
       ELSE '' END AS "3_WAY_REMARKS",
  CASE WHEN MATCHING_STATUS = 'MATCHED' THEN 'No Action Required'
       WHEN coalesce(ref, '') = '' THEN 'SAP need to check'
       WHEN MATCHING_STATUS = 'UNMATCHED' AND in_a AND in_c THEN 'SAP, ALP and CAPILLARY need to check'
       WHEN MATCHING_STATUS = 'UNMATCHED' AND in_a THEN 'CAPILLARY_TRANSACTION_REPORT need to check'
       WHEN MATCHING_STATUS = 'UNMATCHED' AND in_c THEN 'ALP_TRANSACTION_DETAILS need to check'
       WHEN MATCHING_STATUS = 'UNMATCHED' THEN 'ALP_TRANSACTION_DETAILS & CAPILLARY_TRANSACTION_REPORT need to check'
       ELSE '' END AS ACTION"""

_ALP_LABELS = """
  CASE WHEN MATCHING_STATUS = 'MATCHED' THEN 'SAP Posting done - SAP, ALP and CAPILLARY Settlement File Matched correctly'
       WHEN coalesce(ref, '') = '' THEN 'REFERENCE number is missing'
       WHEN MATCHING_STATUS = 'UNMATCHED' AND in_s AND in_c THEN 'SAP, ALP and CAPILLARY Amount Mismatched'
       WHEN MATCHING_STATUS = 'UNMATCHED' AND in_s THEN 'REFERENCE missing in CAPILLARY_TRANSACTION_REPORT'
       WHEN MATCHING_STATUS = 'UNMATCHED' AND in_c THEN 'REFERENCE missing in SAP'
       WHEN MATCHING_STATUS = 'UNMATCHED' THEN 'REFERENCE missing in CAPILLARY_TRANSACTION_REPORT & SAP'
       ELSE '' END AS "3_WAY_REMARKS",
  CASE WHEN MATCHING_STATUS = 'MATCHED' THEN 'No Action Required'
       WHEN coalesce(ref, '') = '' THEN 'ALP need to check'
       WHEN MATCHING_STATUS = 'UNMATCHED' AND in_s AND in_c THEN 'SAP, ALP and CAPILLARY need to check'
       WHEN MATCHING_STATUS = 'UNMATCHED' AND in_s THEN 'CAPILLARY_TRANSACTION_REPORT need to check'
       WHEN MATCHING_STATUS = 'UNMATCHED' AND in_c THEN 'SAP need to check'
       WHEN MATCHING_STATUS = 'UNMATCHED' THEN 'CAPILLARY_TRANSACTION_REPORT & SAP need to check'
       ELSE '' END AS ACTION"""

_CAP_LABELS = """
  CASE WHEN MATCHING_STATUS = 'MATCHED' THEN 'SAP Posting done - SAP, ALP and CAPILLARY Settlement File Matched correctly'
       WHEN coalesce(ref, '') = '' THEN 'REFERENCE number is missing'
       WHEN MATCHING_STATUS = 'UNMATCHED' AND in_s AND in_a THEN 'SAP, ALP and CAPILLARY Amount Mismatched'
       WHEN MATCHING_STATUS = 'UNMATCHED' AND in_s THEN 'REFERENCE missing in ALP_TRANSACTION_DETAILS'
       WHEN MATCHING_STATUS = 'UNMATCHED' AND in_a THEN 'REFERENCE missing in SAP'
       WHEN MATCHING_STATUS = 'UNMATCHED' THEN 'REFERENCE missing in ALP_TRANSACTION_DETAILS & SAP'
       ELSE '' END AS "3_WAY_REMARKS",
  CASE WHEN MATCHING_STATUS = 'MATCHED' THEN 'No Action Required'
       WHEN coalesce(ref, '') = '' THEN 'CAPILLARY need to check'
       WHEN MATCHING_STATUS = 'UNMATCHED' AND in_s AND in_a THEN 'SAP, ALP and CAPILLARY need to check'
       WHEN MATCHING_STATUS = 'UNMATCHED' AND in_s THEN 'ALP_TRANSACTION_DETAILS need to check'
       WHEN MATCHING_STATUS = 'UNMATCHED' AND in_a THEN 'SAP need to check'
       WHEN MATCHING_STATUS = 'UNMATCHED' THEN 'ALP_TRANSACTION_DETAILS & SAP need to check'
       ELSE '' END AS ACTION"""

_FLAGS = """coalesce(pr.n_sap, 0) > 0 AS in_s, coalesce(pr.n_alp, 0) > 0 AS in_a, coalesce(pr.n_cap, 0) > 0 AS in_c"""

_LABELLED = f"""{_PARSED},
sap_f AS (SELECT p.*, {_FLAGS} FROM sap_p p LEFT JOIN pres pr ON pr.statement_date = p.statement_date AND pr.ref = p.ref),
alp_f AS (SELECT p.*, {_FLAGS} FROM alp_p p LEFT JOIN pres pr ON pr.statement_date = p.statement_date AND pr.ref = p.ref),
cap_f AS (SELECT p.*, {_FLAGS} FROM cap_p p LEFT JOIN pres pr ON pr.statement_date = p.statement_date AND pr.ref = p.ref),
sap_l AS (SELECT *, {_SAP_LABELS} FROM sap_f),
alp_l AS (SELECT *, {_ALP_LABELS} FROM alp_f),
cap_l AS (SELECT *, {_CAP_LABELS} FROM cap_f)"""

CLASSIFY_LEDGER_ROWS = f"""WITH {_LABELLED}
SELECT statement_date, REFERENCE, DOC_NO, MATCHING_STATUS, "3_WAY_REMARKS", ACTION FROM sap_l"""

CLASSIFY_TXN_ROWS = f"""WITH {_LABELLED}
SELECT statement_date, p_xblnr AS REFERENCE, p_transactionid, MATCHING_STATUS, "3_WAY_REMARKS", ACTION FROM alp_l"""

CLASSIFY_LOYALTY_ROWS = f"""WITH {_LABELLED}
SELECT statement_date, p_xblnr AS REFERENCE, BILL_NUMBER, MATCHING_STATUS, "3_WAY_REMARKS", ACTION FROM cap_l"""

UNRECONCILED_LEDGER_POSTINGS = f"""WITH {_LABELLED}
SELECT statement_date, REFERENCE, DOC_NO, DOC_DATE, AMOUNT, MATCHING_STATUS, "3_WAY_REMARKS", ACTION
FROM sap_l WHERE ACTION <> '' AND ACTION <> 'No Action Required'"""

REMARK_ACTION_COUNTS = f"""WITH {_LABELLED},
labels AS (
  SELECT statement_date, 'SAP' AS feed, "3_WAY_REMARKS" AS r, ACTION AS a FROM sap_l
  UNION ALL SELECT statement_date, 'ALP', "3_WAY_REMARKS", ACTION FROM alp_l
  UNION ALL SELECT statement_date, 'CAPILLARY', "3_WAY_REMARKS", ACTION FROM cap_l)
SELECT statement_date, feed, '3_WAY_REMARKS' AS label_column, r AS value, count(*) AS n FROM labels GROUP BY 1, 2, 3, 4
UNION ALL
SELECT statement_date, feed, 'ACTION', a, count(*) FROM labels GROUP BY 1, 2, 3, 4"""

ACTION_WORKLIST = f"""WITH {_LABELLED},
acts AS (
  SELECT statement_date, ACTION, REFERENCE AS ref FROM sap_l
  UNION ALL SELECT statement_date, ACTION, p_xblnr FROM alp_l
  UNION ALL SELECT statement_date, ACTION, p_xblnr FROM cap_l)
SELECT statement_date, ACTION, count(*) AS n_rows,
       count(DISTINCT CASE WHEN ref <> '' THEN ref END) AS n_references
FROM acts WHERE ACTION <> '' AND ACTION <> 'No Action Required'
GROUP BY statement_date, ACTION"""

TWO_WAY_REMARKS = """
SELECT statement_date, 'ALP' AS feed, p_xblnr AS REFERENCE, p_transactionid AS TRANSACTION_ID,
       CAPILLARY_LEVEL_1_STATUS AS LEVEL_1_STATUS,
       CASE WHEN CAPILLARY_LEVEL_1_STATUS = 'MATCHED' THEN 'P_TRANSACTIONID Matched with CAPILLARY_TRANSACTION_REPORT'
            WHEN CAPILLARY_LEVEL_1_STATUS = 'UNMATCHED' THEN 'P_TRANSACTIONID Not Matched with CAPILLARY_TRANSACTION_REPORT'
            ELSE '' END AS "2_WAY_REMARKS"
FROM txn_feed
UNION ALL
SELECT statement_date, 'CAPILLARY', p_xblnr, BILL_NUMBER, ALP_LEVEL_1_STATUS,
       CASE WHEN ALP_LEVEL_1_STATUS = 'MATCHED' THEN 'P_TRANSACTIONID Matched with ALP_TRANSACTION_DETAILS'
            WHEN ALP_LEVEL_1_STATUS = 'UNMATCHED' THEN 'P_TRANSACTIONID Not Matched with ALP_TRANSACTION_DETAILS'
            ELSE '' END
FROM loyalty_feed"""

REFERENCE_PRESENCE_MATRIX = f"""WITH {_PARSED}
SELECT statement_date, ref AS REFERENCE, n_sap > 0 AS in_ledger, n_alp > 0 AS in_txn, n_cap > 0 AS in_loyalty,
       n_sap AS ledger_rows, n_alp AS txn_rows, n_cap AS loyalty_rows
FROM pres"""

REFERENCES_MISSING_FROM_PEERS = f"""WITH {_PARSED}
SELECT statement_date, 'SAP' AS feed, ref AS REFERENCE, 'ALP' AS missing_from FROM pres WHERE n_sap > 0 AND n_alp = 0
UNION ALL SELECT statement_date, 'SAP', ref, 'CAPILLARY' FROM pres WHERE n_sap > 0 AND n_cap = 0
UNION ALL SELECT statement_date, 'ALP', ref, 'SAP' FROM pres WHERE n_alp > 0 AND n_sap = 0
UNION ALL SELECT statement_date, 'ALP', ref, 'CAPILLARY' FROM pres WHERE n_alp > 0 AND n_cap = 0
UNION ALL SELECT statement_date, 'CAPILLARY', ref, 'SAP' FROM pres WHERE n_cap > 0 AND n_sap = 0
UNION ALL SELECT statement_date, 'CAPILLARY', ref, 'ALP' FROM pres WHERE n_cap > 0 AND n_alp = 0"""

BLANK_REFERENCE_ROWS = """
SELECT statement_date, feed, count(*) FILTER (WHERE ref IS NULL) AS n_null, count(*) FILTER (WHERE ref = '') AS n_empty
FROM (SELECT statement_date, 'SAP' AS feed, REFERENCE AS ref FROM ledger_feed
      UNION ALL SELECT statement_date, 'ALP', p_xblnr FROM txn_feed
      UNION ALL SELECT statement_date, 'CAPILLARY', p_xblnr FROM loyalty_feed) u
WHERE ref IS NULL OR ref = ''
GROUP BY statement_date, feed"""

UNMAPPED_SOURCES = """
SELECT feed, SOURCE, count(*) AS n_rows
FROM (SELECT 'SAP' AS feed, SOURCE FROM ledger_feed
      UNION ALL SELECT 'ALP', SOURCE FROM txn_feed
      UNION ALL SELECT 'CAPILLARY', SOURCE FROM loyalty_feed) u
WHERE SOURCE IS NULL OR SOURCE NOT IN (SELECT source_id FROM source_map)
GROUP BY feed, SOURCE"""

FEED_VALUE_REJECTS = f"""WITH {_PARSED}
SELECT statement_date, 'SAP' AS feed, FEED_FILE_NAME, REFERENCE, 'AMOUNT' AS column_name, AMOUNT AS value FROM sap_p WHERE bad_amount
UNION ALL SELECT statement_date, 'SAP', FEED_FILE_NAME, REFERENCE, 'DOC_DATE', DOC_DATE FROM sap_p WHERE bad_date
UNION ALL SELECT statement_date, 'ALP', FEED_FILE_NAME, p_xblnr, 'DC_NET_AMOUNT', DC_NET_AMOUNT FROM alp_p WHERE bad_amount
UNION ALL SELECT statement_date, 'ALP', FEED_FILE_NAME, p_xblnr, 'p_transactiondate', p_transactiondate FROM alp_p WHERE bad_date
UNION ALL SELECT statement_date, 'CAPILLARY', FEED_FILE_NAME, p_xblnr, 'DC_NET_AMOUNT', DC_NET_AMOUNT FROM cap_p WHERE bad_amount
UNION ALL SELECT statement_date, 'CAPILLARY', FEED_FILE_NAME, p_xblnr, 'BILL_DATE', BILL_DATE FROM cap_p WHERE bad_date"""

FAILED_STATEMENT_DATES = f"""WITH r AS ({FEED_VALUE_REJECTS})
SELECT statement_date, count(*) AS n_rejected, list_sort(list_distinct(list(feed))) AS feeds,
       list_sort(list_distinct(list(FEED_FILE_NAME) FILTER (WHERE FEED_FILE_NAME IS NOT NULL))) AS files
FROM r GROUP BY statement_date"""

FEED_CONTROL_TOTALS = f"""WITH {_PARSED},
u AS (
  SELECT statement_date, 'SAP' AS feed, FEED_FILE_NAME, bad_amount, bad_date, amount_value FROM sap_p
  UNION ALL SELECT statement_date, 'ALP', FEED_FILE_NAME, bad_amount, bad_date, amount_value FROM alp_p
  UNION ALL SELECT statement_date, 'CAPILLARY', FEED_FILE_NAME, bad_amount, bad_date, amount_value FROM cap_p)
SELECT statement_date, feed, count(*) AS n_rows, count(FEED_FILE_NAME) AS n_file_rows,
       count(DISTINCT FEED_FILE_NAME) AS n_files, count(*) FILTER (WHERE bad_amount OR bad_date) AS n_malformed_rows,
       CAST(sum(amount_value) AS DOUBLE) AS amount_total
FROM u GROUP BY statement_date, feed"""

PARSE_FEED_AMOUNTS = f"""WITH {_PARSED},
u AS (
  SELECT 'SAP' AS feed, AMOUNT AS amount_text, amount_value, bad_amount FROM sap_p
  UNION ALL SELECT 'ALP', DC_NET_AMOUNT, amount_value, bad_amount FROM alp_p
  UNION ALL SELECT 'CAPILLARY', DC_NET_AMOUNT, amount_value, bad_amount FROM cap_p)
SELECT feed, amount_text, any_value(amount_value) AS value, any_value(bad_amount) AS malformed, count(*) AS n_rows
FROM u GROUP BY feed, amount_text"""

PARSE_FEED_DATES = f"""WITH {_PARSED},
u AS (
  SELECT 'SAP' AS feed, date_text, date_str, bad_date FROM sap_p
  UNION ALL SELECT 'ALP', date_text, date_str, bad_date FROM alp_p
  UNION ALL SELECT 'CAPILLARY', date_text, date_str, bad_date FROM cap_p)
SELECT feed, date_text, any_value(date_str) AS "DATE", any_value(bad_date) AS malformed, count(*) AS n_rows
FROM u GROUP BY feed, date_text"""

NORMALIZE_LEDGER_FEED = f"""WITH {_PARSED},
own_failed AS (SELECT statement_date FROM sap_p WHERE bad_amount OR bad_date)
SELECT statement_date, REFERENCE, DOC_NO, date_str AS "DATE", amount_value AS DC_AMOUNT, MATCHING_STATUS,
       CARRY_FORWARD, source_name AS SOURCE, FEED_FILE_NAME
FROM sap_p WHERE statement_date NOT IN (SELECT statement_date FROM own_failed)"""

NORMALIZE_TXN_FEED = f"""WITH {_PARSED},
own_failed AS (SELECT statement_date FROM alp_p WHERE bad_amount OR bad_date)
SELECT statement_date, p_xblnr AS REFERENCE, p_transactionid, date_str AS "DATE", amount_value AS DC_AMOUNT,
       MATCHING_STATUS, CARRY_FORWARD, source_name AS SOURCE, FEED_FILE_NAME,
       CAPILLARY_LEVEL_1_STATUS AS LEVEL_1_STATUS
FROM alp_p WHERE statement_date NOT IN (SELECT statement_date FROM own_failed)"""

NORMALIZE_LOYALTY_FEED = f"""WITH {_PARSED},
own_failed AS (SELECT statement_date FROM cap_p WHERE bad_amount OR bad_date)
SELECT statement_date, p_xblnr AS REFERENCE, BILL_NUMBER AS P_TRANSACTIONID, date_str AS "DATE",
       amount_value AS DC_AMOUNT, MATCHING_STATUS, CARRY_FORWARD, source_name AS SOURCE, FEED_FILE_NAME,
       ALP_LEVEL_1_STATUS AS LEVEL_1_STATUS
FROM cap_p WHERE statement_date NOT IN (SELECT statement_date FROM own_failed)"""

_ROLLUPS = f"""{_LABELLED},
sap_r AS (
  SELECT statement_date, coalesce(REFERENCE, '') AS REFERENCE, coalesce(DOC_NO, '') AS DOC_NO,
         coalesce(date_str, '') AS "DATE", "3_WAY_REMARKS", ACTION, coalesce(CARRY_FORWARD, '') AS CARRY_FORWARD,
         coalesce(MATCHING_STATUS, '') AS MATCHING_STATUS, coalesce(source_name, '') AS SOURCE,
         CAST(sum(amount_value) AS DOUBLE) AS SAP_AMOUNT, count(FEED_FILE_NAME) AS SAP_COUNT
  FROM sap_l WHERE statement_date NOT IN (SELECT statement_date FROM failed)
  GROUP BY ALL),
alp_r AS (
  SELECT statement_date, coalesce(p_xblnr, '') AS REFERENCE, coalesce(date_str, '') AS "DATE", "3_WAY_REMARKS", ACTION,
         coalesce(CARRY_FORWARD, '') AS CARRY_FORWARD, coalesce(MATCHING_STATUS, '') AS MATCHING_STATUS,
         coalesce(source_name, '') AS SOURCE,
         CAST(sum(amount_value) AS DOUBLE) AS ALP_AMOUNT, count(FEED_FILE_NAME) AS ALP_COUNT
  FROM alp_l WHERE statement_date NOT IN (SELECT statement_date FROM failed)
  GROUP BY ALL),
cap_r AS (
  SELECT statement_date, coalesce(p_xblnr, '') AS REFERENCE, coalesce(date_str, '') AS "DATE", "3_WAY_REMARKS", ACTION,
         coalesce(CARRY_FORWARD, '') AS CARRY_FORWARD, coalesce(MATCHING_STATUS, '') AS MATCHING_STATUS,
         coalesce(source_name, '') AS SOURCE,
         CAST(sum(amount_value) AS DOUBLE) AS CAPILLARY_AMOUNT, count(FEED_FILE_NAME) AS CAPILLARY_COUNT
  FROM cap_l WHERE statement_date NOT IN (SELECT statement_date FROM failed)
  GROUP BY ALL),
alp_k AS (
  SELECT *, row_number() OVER (PARTITION BY statement_date, REFERENCE, MATCHING_STATUS
                               ORDER BY "DATE", CARRY_FORWARD, SOURCE) = 1 AS kept FROM alp_r),
cap_k AS (
  SELECT *, row_number() OVER (PARTITION BY statement_date, REFERENCE, MATCHING_STATUS
                               ORDER BY "DATE", CARRY_FORWARD, SOURCE) = 1 AS kept FROM cap_r)"""

LEDGER_ROLLUP = f"""WITH {_ROLLUPS}
SELECT * FROM sap_r"""

TXN_ROLLUP = f"""WITH {_ROLLUPS}
SELECT * FROM alp_r"""

LOYALTY_ROLLUP = f"""WITH {_ROLLUPS}
SELECT * FROM cap_r"""

KEEP_FIRST_GROUPS = f"""WITH {_ROLLUPS}
SELECT statement_date, 'ALP' AS feed, REFERENCE, "DATE", "3_WAY_REMARKS", ACTION, CARRY_FORWARD, MATCHING_STATUS,
       SOURCE, ALP_AMOUNT AS AMOUNT, ALP_COUNT AS "COUNT", kept FROM alp_k
UNION ALL
SELECT statement_date, 'CAPILLARY', REFERENCE, "DATE", "3_WAY_REMARKS", ACTION, CARRY_FORWARD, MATCHING_STATUS,
       SOURCE, CAPILLARY_AMOUNT, CAPILLARY_COUNT, kept FROM cap_k"""

_SUMMARY = f"""{_ROLLUPS},
a1 AS (SELECT * FROM alp_k WHERE kept),
c1 AS (SELECT * FROM cap_k WHERE kept),
sa AS (
  SELECT coalesce(s.statement_date, a.statement_date) AS statement_date,
         coalesce(s.REFERENCE, a.REFERENCE) AS REFERENCE,
         coalesce(s.MATCHING_STATUS, a.MATCHING_STATUS) AS MATCHING_STATUS,
         s.DOC_NO, s.CARRY_FORWARD AS s_cf, s."3_WAY_REMARKS" AS s_r, s.ACTION AS s_a, s.SAP_AMOUNT, s.SAP_COUNT,
         a.CARRY_FORWARD AS a_cf, a."3_WAY_REMARKS" AS a_r, a.ACTION AS a_a, a.ALP_AMOUNT, a.ALP_COUNT
  FROM sap_r s FULL OUTER JOIN a1 a
    ON s.statement_date = a.statement_date AND s.REFERENCE = a.REFERENCE AND s.MATCHING_STATUS = a.MATCHING_STATUS),
sac AS (
  SELECT coalesce(x.statement_date, c.statement_date) AS statement_date,
         coalesce(x.REFERENCE, c.REFERENCE) AS REFERENCE,
         coalesce(x.MATCHING_STATUS, c.MATCHING_STATUS) AS MATCHING_STATUS,
         x.DOC_NO, x.s_cf, x.s_r, x.s_a, x.SAP_AMOUNT, x.SAP_COUNT, x.a_cf, x.a_r, x.a_a, x.ALP_AMOUNT,
         x.ALP_COUNT, c.CARRY_FORWARD AS c_cf, c."3_WAY_REMARKS" AS c_r, c.ACTION AS c_a, c.CAPILLARY_AMOUNT, c.CAPILLARY_COUNT
  FROM sa x FULL OUTER JOIN c1 c
    ON x.statement_date = c.statement_date AND x.REFERENCE = c.REFERENCE AND x.MATCHING_STATUS = c.MATCHING_STATUS),
summary AS (
  SELECT statement_date AS STATEMENT_DATE, REFERENCE, DOC_NO, CAST(NULL AS VARCHAR) AS DOC_DATE,
    CASE WHEN coalesce(s_cf, '') <> '' THEN s_cf WHEN coalesce(a_cf, '') <> '' THEN a_cf ELSE c_cf END AS CARRY_FORWARD,
    MATCHING_STATUS, ALP_COUNT, CAPILLARY_COUNT, SAP_COUNT, ALP_AMOUNT, CAPILLARY_AMOUNT, SAP_AMOUNT,
    abs(coalesce(ALP_AMOUNT, 0) - coalesce(CAPILLARY_AMOUNT, 0)) AS ALP_VS_CAPILLARY_DIFF,
    abs(coalesce(ALP_AMOUNT, 0) - coalesce(SAP_AMOUNT, 0)) AS ALP_VS_SAP_DIFF,
    CASE WHEN coalesce(s_r, '') <> '' THEN s_r WHEN coalesce(a_r, '') <> '' THEN a_r ELSE c_r END AS "3_WAY_REMARKS",
    CASE WHEN coalesce(s_a, '') <> '' THEN s_a WHEN coalesce(a_a, '') <> '' THEN a_a ELSE c_a END AS ACTION
  FROM sac)"""

RECONCILIATION_SUMMARY = f"""WITH {_SUMMARY}
SELECT * FROM summary ORDER BY MATCHING_STATUS, REFERENCE"""

RECONCILIATION_SUMMARY_SUMMED = f"""WITH {_ROLLUPS},
u AS (
  SELECT statement_date, REFERENCE, MATCHING_STATUS, 'SAP' AS feed, DOC_NO, CARRY_FORWARD, SAP_AMOUNT AS amount,
         SAP_COUNT AS cnt, "3_WAY_REMARKS" AS r, ACTION AS a FROM sap_r
  UNION ALL SELECT statement_date, REFERENCE, MATCHING_STATUS, 'ALP', NULL, CARRY_FORWARD, ALP_AMOUNT, ALP_COUNT,
         "3_WAY_REMARKS", ACTION FROM alp_r
  UNION ALL SELECT statement_date, REFERENCE, MATCHING_STATUS, 'CAPILLARY', NULL, CARRY_FORWARD, CAPILLARY_AMOUNT,
         CAPILLARY_COUNT, "3_WAY_REMARKS", ACTION FROM cap_r),
g AS (
  SELECT statement_date, REFERENCE, MATCHING_STATUS,
    min(DOC_NO) FILTER (WHERE DOC_NO <> '') AS DOC_NO,
    coalesce(min(CARRY_FORWARD) FILTER (WHERE CARRY_FORWARD <> ''), '') AS CARRY_FORWARD,
    sum(amount) FILTER (WHERE feed = 'ALP') AS ALP_AMOUNT, sum(cnt) FILTER (WHERE feed = 'ALP') AS ALP_COUNT,
    sum(amount) FILTER (WHERE feed = 'CAPILLARY') AS CAPILLARY_AMOUNT,
    sum(cnt) FILTER (WHERE feed = 'CAPILLARY') AS CAPILLARY_COUNT,
    sum(amount) FILTER (WHERE feed = 'SAP') AS SAP_AMOUNT, sum(cnt) FILTER (WHERE feed = 'SAP') AS SAP_COUNT,
    max(r) FILTER (WHERE feed = 'SAP') AS s_r, max(r) FILTER (WHERE feed = 'ALP') AS a_r,
    max(r) FILTER (WHERE feed = 'CAPILLARY') AS c_r,
    max(a) FILTER (WHERE feed = 'SAP') AS s_a, max(a) FILTER (WHERE feed = 'ALP') AS a_a,
    max(a) FILTER (WHERE feed = 'CAPILLARY') AS c_a
  FROM u GROUP BY statement_date, REFERENCE, MATCHING_STATUS)
SELECT statement_date AS STATEMENT_DATE, REFERENCE, DOC_NO, CARRY_FORWARD, MATCHING_STATUS,
  CAST(ALP_COUNT AS BIGINT) AS ALP_COUNT, CAST(CAPILLARY_COUNT AS BIGINT) AS CAPILLARY_COUNT,
  CAST(SAP_COUNT AS BIGINT) AS SAP_COUNT, CAST(ALP_AMOUNT AS DOUBLE) AS ALP_AMOUNT,
  CAST(CAPILLARY_AMOUNT AS DOUBLE) AS CAPILLARY_AMOUNT, CAST(SAP_AMOUNT AS DOUBLE) AS SAP_AMOUNT,
  abs(coalesce(ALP_AMOUNT, 0) - coalesce(CAPILLARY_AMOUNT, 0)) AS ALP_VS_CAPILLARY_DIFF,
  abs(coalesce(ALP_AMOUNT, 0) - coalesce(SAP_AMOUNT, 0)) AS ALP_VS_SAP_DIFF,
  CASE WHEN coalesce(s_r, '') <> '' THEN s_r WHEN coalesce(a_r, '') <> '' THEN a_r ELSE c_r END AS "3_WAY_REMARKS",
  CASE WHEN coalesce(s_a, '') <> '' THEN s_a WHEN coalesce(a_a, '') <> '' THEN a_a ELSE c_a END AS ACTION
FROM g"""

SUMMARY_CONSERVATION_GAP = f"""WITH {_SUMMARY},
active AS (
  SELECT statement_date FROM ledger_feed UNION SELECT statement_date FROM txn_feed
  UNION SELECT statement_date FROM loyalty_feed
  EXCEPT SELECT statement_date FROM failed),
grid AS (SELECT statement_date, feed FROM active, (VALUES ('SAP'), ('ALP'), ('CAPILLARY')) f(feed)),
totals AS (
  SELECT statement_date, 'SAP' AS feed, sum(amount_value) AS t FROM sap_p GROUP BY 1
  UNION ALL SELECT statement_date, 'ALP', sum(amount_value) FROM alp_p GROUP BY 1
  UNION ALL SELECT statement_date, 'CAPILLARY', sum(amount_value) FROM cap_p GROUP BY 1),
sums AS (
  SELECT STATEMENT_DATE AS statement_date, 'SAP' AS feed, sum(SAP_AMOUNT) AS s FROM summary GROUP BY 1
  UNION ALL SELECT STATEMENT_DATE, 'ALP', sum(ALP_AMOUNT) FROM summary GROUP BY 1
  UNION ALL SELECT STATEMENT_DATE, 'CAPILLARY', sum(CAPILLARY_AMOUNT) FROM summary GROUP BY 1)
SELECT g.statement_date, g.feed, CAST(coalesce(t.t, 0) AS DOUBLE) AS feed_total,
       CAST(coalesce(s.s, 0) AS DOUBLE) AS summary_total,
       CAST(coalesce(t.t, 0) - coalesce(s.s, 0) AS DOUBLE) AS gap
FROM grid g LEFT JOIN totals t ON t.statement_date = g.statement_date AND t.feed = g.feed
            LEFT JOIN sums s ON s.statement_date = g.statement_date AND s.feed = g.feed"""

LEDGER_DETAIL_REPORT = f"""WITH {_LABELLED}
SELECT coalesce(REFERENCE, '') AS REFERENCE, coalesce(DOC_NO, '') AS DOC_NO, coalesce(date_str, '') AS "DATE",
       amount_value AS DC_AMOUNT, "3_WAY_REMARKS", ACTION, coalesce(CARRY_FORWARD, '') AS CARRY_FORWARD,
       coalesce(MATCHING_STATUS, '') AS MATCHING_STATUS, FILENAME, POST_DATE, DOC_TYPE,
       coalesce(source_name, '') AS SOURCE, FEED_FILE_NAME, GL_ACCOUNT, COST_CENTER, statement_date AS STATEMENT_DATE
FROM sap_l WHERE statement_date NOT IN (SELECT statement_date FROM failed)
ORDER BY MATCHING_STATUS, REFERENCE"""

EXCEL_SERIAL_TO_TIMESTAMP = f"""WITH {_PARSED},
t AS (SELECT DISTINCT p_transactiondate AS date_text, ts_value FROM alp_p
      WHERE p_transactiondate IS NOT NULL AND p_transactiondate <> '' AND NOT bad_date),
s AS (SELECT date_text, ts_value,
        CAST(date_diff('day', DATE '1899-12-30', CAST(ts_value AS DATE)) AS DOUBLE)
        + (hour(ts_value) * 3600 + minute(ts_value) * 60 + second(ts_value)) / 86400.0 AS serial FROM t)
SELECT date_text, serial,
       TIMESTAMP '1899-12-30 00:00:00' + to_milliseconds(CAST(round(serial * 86400000) AS BIGINT)) AS ts
FROM s"""

TXN_DETAIL_REPORT = f"""WITH {_LABELLED}
SELECT coalesce(p_xblnr, '') AS REFERENCE, DOC_NO, p_transactionid AS P_TRANSACTIONID,
       coalesce(date_str, '') AS "DATE", amount_value AS DC_AMOUNT, "3_WAY_REMARKS", ACTION,
       CASE WHEN CAPILLARY_LEVEL_1_STATUS = 'MATCHED' THEN 'P_TRANSACTIONID Matched with CAPILLARY_TRANSACTION_REPORT'
            WHEN CAPILLARY_LEVEL_1_STATUS = 'UNMATCHED' THEN 'P_TRANSACTIONID Not Matched with CAPILLARY_TRANSACTION_REPORT'
            ELSE '' END AS "2_WAY_REMARKS",
       coalesce(CARRY_FORWARD, '') AS CARRY_FORWARD, coalesce(MATCHING_STATUS, '') AS MATCHING_STATUS,
       FILENAME, POST_DATE, DOC_TYPE, PK_TYPE, Code AS CODE, PK_STATUS, StatusCode AS STATUSCODE, PK_MODE,
       PaymentCode AS PAYMENTCODE, coalesce(source_name, '') AS SOURCE, FEED_FILE_NAME, CAPILLARY_LEVEL_1_STATUS,
       NARRATION, statement_date AS STATEMENT_DATE
FROM alp_l WHERE statement_date NOT IN (SELECT statement_date FROM failed)
ORDER BY MATCHING_STATUS, REFERENCE"""

LOYALTY_DETAIL_REPORT = f"""WITH {_LABELLED}
SELECT coalesce(p_xblnr, '') AS REFERENCE, DOC_NO, CAST(NULL AS VARCHAR) AS BILL_NUMBER,
       coalesce(date_str, '') AS "DATE", amount_value AS DC_AMOUNT, "3_WAY_REMARKS", ACTION,
       CASE WHEN ALP_LEVEL_1_STATUS = 'MATCHED' THEN 'P_TRANSACTIONID Matched with ALP_TRANSACTION_DETAILS'
            WHEN ALP_LEVEL_1_STATUS = 'UNMATCHED' THEN 'P_TRANSACTIONID Not Matched with ALP_TRANSACTION_DETAILS'
            ELSE '' END AS "2_WAY_REMARKS",
       coalesce(CARRY_FORWARD, '') AS CARRY_FORWARD, coalesce(MATCHING_STATUS, '') AS MATCHING_STATUS,
       FILENAME, POST_DATE, DOC_TYPE, BILL_NUMBER AS P_TRANSACTIONID, coalesce(source_name, '') AS SOURCE,
       FEED_FILE_NAME, ALP_LEVEL_1_STATUS, STORE_CODE, MEMBER_ID, POINTS, statement_date AS STATEMENT_DATE
FROM cap_l WHERE statement_date NOT IN (SELECT statement_date FROM failed)
ORDER BY MATCHING_STATUS, REFERENCE"""

_PUBLISHED_COUNTS = f"""{_SUMMARY},
active AS (
  SELECT statement_date FROM ledger_feed UNION SELECT statement_date FROM txn_feed
  UNION SELECT statement_date FROM loyalty_feed
  EXCEPT SELECT statement_date FROM failed),
report_names AS (SELECT * FROM (VALUES ('Summary'), ('SAP_GL'), ('ALP_TRANSACTION_DETAILS'),
                                       ('CAPILLARY_TRANSACTION_REPORT')) v(report)),
counts AS (
  SELECT STATEMENT_DATE AS d, 'Summary' AS report, count(*) AS n FROM summary GROUP BY 1
  UNION ALL SELECT statement_date, 'SAP_GL', count(*) FROM ledger_feed GROUP BY 1
  UNION ALL SELECT statement_date, 'ALP_TRANSACTION_DETAILS', count(*) FROM txn_feed GROUP BY 1
  UNION ALL SELECT statement_date, 'CAPILLARY_TRANSACTION_REPORT', count(*) FROM loyalty_feed GROUP BY 1),
published AS (
  SELECT a.statement_date, r.report, CAST(coalesce(c.n, 0) AS BIGINT) AS n_rows
  FROM active a JOIN report_names r ON TRUE
  LEFT JOIN counts c ON c.d = a.statement_date AND c.report = r.report)"""

RECONCILE_INCREMENTAL = f"""WITH {_PUBLISHED_COUNTS}
SELECT statement_date, report, n_rows FROM published"""

PUBLISH_REPORTS = f"""WITH {_PUBLISHED_COUNTS}
SELECT statement_date, strftime(statement_date, '%d%m%Y') AS folder, report, n_rows FROM published"""
