"""A hand-traced three-feed fixture covering every label rule.

All values are invented for the tests. ``label`` in the expectations is the
rule code: OK, BLANK, AMT (present in both peers), NO_<peers missing>, NONE.
"""

from __future__ import annotations

import datetime as dt

D = dt.date(2024, 2, 1)

SOURCE_MAP = [("s1", "GL"), ("s2", "TXN"), ("s3", "LOY")]

LEDGER_SCHEMA = (
    "statement_date date, REFERENCE string, DOC_NO string, DOC_DATE string, AMOUNT string, "
    "MATCHING_STATUS string, CARRY_FORWARD string, SOURCE string, FEED_FILE_NAME string, "
    "FILENAME string, POST_DATE string, DOC_TYPE string"
)
LEDGER = [
    (D, "K1", "DOC1", "2024-02-01", "100", "MATCHED", "N", "s1", "g.csv", None, None, None),
    (D, "K2", "DOC2", "2024-02-01", "50", "UNMATCHED", "", "s1", "g.csv", None, None, None),
    (D, "K2", "DOC3", "2024-02-01", "10", "UNMATCHED", "N", "s1", "g.csv", None, None, None),
    (D, "K3", "DOC4", "2024-02-01", "30", "UNMATCHED", "N", "s9", None, None, None, None),
    (D, "K4", "DOC5", "2024-02-01", "40", "UNMATCHED", "N", "s1", "g.csv", None, None, None),
    (D, "K6", "DOC6", "2024-02-01", "", "UNMATCHED", "N", "s1", "g.csv", None, None, None),
    (D, None, "DOC7", "2024-02-01", "7", "UNMATCHED", "N", "s1", "g.csv", None, None, None),
    (D, "K9", "DOC8", None, "9", "PENDING", None, "s1", "g.csv", None, None, None),
    (D, "KA", "DOC9", "2024-02-01", "5", "MATCHED", "N", "s1", "g.csv", None, None, None),
]
LEDGER_LABELS = ["OK", "AMT", "AMT", "NO_C", "NO_A", "NO_AC", "BLANK", "NONE", "OK"]

TXN_SCHEMA = (
    "statement_date date, p_xblnr string, p_transactionid string, p_transactiondate string, "
    "DC_NET_AMOUNT string, MATCHING_STATUS string, CARRY_FORWARD string, SOURCE string, "
    "FEED_FILE_NAME string, CAPILLARY_LEVEL_1_STATUS string"
)
TXN = [
    (D, "K1", "T1", "2024-02-01 09:00:00", "60", "MATCHED", "N", "s2", "a.csv", "MATCHED"),
    (D, "K1", "T2", "2024-02-01 17:30:00", "40", "MATCHED", "N", "s2", "a.csv", "MATCHED"),
    (D, "K2", "T3", "2024-01-15 10:00:00", "20", "UNMATCHED", "N", "s2", "a.csv", "MATCHED"),
    (D, "K2", "T4", "2024-02-01 10:00:00", "45", "UNMATCHED", "Y", "s2", "a.csv", "UNMATCHED"),
    (D, "K3", "T5", "2024-02-01 10:00:00", "30", "UNMATCHED", "N", "s2", "a.csv", "UNMATCHED"),
    (D, "K5", "T6", "2024-02-01 10:00:00", "55", "UNMATCHED", "N", "s2", "a.csv", "MATCHED"),
    (D, "K7", "T7", "2024-02-01 10:00:00", "-70", "UNMATCHED", "Y", "s2", "a.csv", "UNMATCHED"),
    (D, "", "T8", "2024-02-01 10:00:00", "3", "UNMATCHED", "N", "s2", "a.csv", None),
    (D, "KA", "T9", "2024-02-01 10:00:00", "5", "UNMATCHED", "N", "s2", "a.csv", "UNMATCHED"),
]
TXN_LABELS = ["OK", "OK", "AMT", "AMT", "NO_C", "NO_S", "NO_CS", "BLANK", "NO_C"]

LOYALTY_SCHEMA = (
    "statement_date date, p_xblnr string, BILL_NUMBER string, BILL_DATE string, DC_NET_AMOUNT string, "
    "MATCHING_STATUS string, CARRY_FORWARD string, SOURCE string, FEED_FILE_NAME string, "
    "ALP_LEVEL_1_STATUS string"
)
LOYALTY = [
    (D, "K1", "T1", "01/02/24", "100", "MATCHED", "N", "s3", "c.csv", "MATCHED"),
    (D, "K2", "T3", "1/2/24", "65", "UNMATCHED", "N", "s3", "c.csv", "MATCHED"),
    (D, "K4", "B4", "01/02/24", "41.5", "UNMATCHED", "N", "s3", "c.csv", "UNMATCHED"),
    (D, "K5", "T6", "01/02/24", "55", "UNMATCHED", "N", "s3", "c.csv", "MATCHED"),
    (D, "K8", "B8", "31/12/99", "80", "UNMATCHED", "Y", "s3", "c.csv", "UNMATCHED"),
    (D, None, "B9", "01/02/24", None, "UNMATCHED", "N", "s3", "c.csv", None),
]
LOYALTY_LABELS = ["OK", "AMT", "NO_A", "NO_S", "NO_AS", "BLANK"]

# REFERENCE, DOC_NO, CARRY_FORWARD, MATCHING_STATUS, ALP_COUNT, CAPILLARY_COUNT, SAP_COUNT,
# ALP_AMOUNT, CAPILLARY_AMOUNT, SAP_AMOUNT, ALP_VS_CAPILLARY_DIFF, ALP_VS_SAP_DIFF, label
SUMMARY = [
    ("K1", "DOC1", "N", "MATCHED", 2, 1, 1, 100.0, 100.0, 100.0, 0.0, 0.0, "OK"),
    ("KA", "DOC9", "N", "MATCHED", None, None, 1, None, None, 5.0, 0.0, 5.0, "OK"),
    ("K9", "DOC8", None, "PENDING", None, None, 1, None, None, 9.0, 0.0, 9.0, None),
    ("", "DOC7", "N", "UNMATCHED", 1, 1, 1, 3.0, 0.0, 7.0, 3.0, 4.0, "BLANK"),
    ("K2", "DOC2", "Y", "UNMATCHED", 1, 1, 1, 45.0, 65.0, 50.0, 20.0, 5.0, "AMT"),
    ("K2", "DOC3", "N", "UNMATCHED", 1, 1, 1, 45.0, 65.0, 10.0, 20.0, 35.0, "AMT"),
    ("K3", "DOC4", "N", "UNMATCHED", 1, None, 0, 30.0, None, 30.0, 30.0, 0.0, "NO_C"),
    ("K4", "DOC5", "N", "UNMATCHED", None, 1, 1, None, 41.5, 40.0, 41.5, 40.0, "NO_A"),
    ("K5", None, "N", "UNMATCHED", 1, 1, None, 55.0, 55.0, None, 0.0, 55.0, "NO_S"),
    ("K6", "DOC6", "N", "UNMATCHED", None, None, 1, None, None, 0.0, 0.0, 0.0, "NO_AC"),
    ("K7", None, "Y", "UNMATCHED", 1, None, None, -70.0, None, None, 70.0, 70.0, "NO_CS"),
    ("K8", None, "Y", "UNMATCHED", None, 1, None, None, 80.0, None, 80.0, 0.0, "NO_AS"),
    ("KA", None, "N", "UNMATCHED", 1, None, None, 5.0, None, None, 5.0, 5.0, "NO_C"),
]


def feeds(spark):
    return {
        "SAP": spark.createDataFrame(LEDGER, LEDGER_SCHEMA),
        "ALP": spark.createDataFrame(TXN, TXN_SCHEMA),
        "CAPILLARY": spark.createDataFrame(LOYALTY, LOYALTY_SCHEMA),
    }


def source_map(spark):
    return spark.createDataFrame(SOURCE_MAP, "source_id string, source_name string")
