"""The audit statements as SQL over a view named ``recon_audit``.

These are the ad-hoc statements analysts run against the archive of
reconciled rows, written in a dialect both Spark SQL and DuckDB accept. The
DataFrame functions in :mod:`ledgerloom.operators.audit` compute the same
results and are tested against these statements.
"""

AUDIT_TABLE_SCAN = """
SELECT REFERENCE, p_transactionid, TXN_DATE, ALP_AMOUNT, THREE_WAY_REMARKS, ACTION
FROM recon_audit
"""

AUDIT_SAMPLE_WITH_COUNT = """
SELECT s.REFERENCE, s.p_transactionid, s.TXN_DATE, s.ALP_AMOUNT, s.THREE_WAY_REMARKS, s.ACTION,
       c.REFERENCE_COUNT
FROM (SELECT * FROM recon_audit
      ORDER BY REFERENCE NULLS FIRST, p_transactionid NULLS FIRST, TXN_DATE NULLS FIRST,
               ALP_AMOUNT NULLS FIRST, THREE_WAY_REMARKS NULLS FIRST, ACTION NULLS FIRST
      LIMIT 1) s
CROSS JOIN (SELECT count(REFERENCE) AS REFERENCE_COUNT FROM recon_audit) c
"""

AUDIT_TOTAL_AMOUNT = """
SELECT CAST(sum(ALP_AMOUNT) AS DOUBLE) AS total FROM recon_audit
"""

AUDIT_REFERENCE_COUNTS = """
SELECT REFERENCE, count(REFERENCE) AS REFERENCE_COUNT
FROM recon_audit
GROUP BY REFERENCE
"""

AUDIT_REFERENCE_COUNTS_FIRST_1000 = """
SELECT REFERENCE, count(REFERENCE) AS REFERENCE_COUNT
FROM recon_audit
GROUP BY REFERENCE
ORDER BY REFERENCE NULLS FIRST
LIMIT 1000
"""

AUDIT_REFERENCE_COUNTS_FIRST_1000000 = """
SELECT REFERENCE, count(REFERENCE) AS REFERENCE_COUNT
FROM recon_audit
GROUP BY REFERENCE
ORDER BY REFERENCE NULLS FIRST
LIMIT 1000000
"""

AUDIT_AMOUNT_BY_REMARK = """
SELECT THREE_WAY_REMARKS, ACTION, count(*) AS n_rows, count(DISTINCT REFERENCE) AS n_references,
       CAST(sum(ALP_AMOUNT) AS DOUBLE) AS amount
FROM recon_audit
GROUP BY THREE_WAY_REMARKS, ACTION
"""
