"""Hand-traced reconciliation: labels, rollups, the keep-first summary and reports."""

from __future__ import annotations

import pytest

from ledgerloom.config import ALP, CAPILLARY, SAP, SPECS, THREE_WAY_LABELS
from ledgerloom.plans.reconcile import Reconciliation

from tests import golden

CODES = {
    SAP: {"OK": "matched", "BLANK": "blank", "AMT": "both", "NO_C": "only_ALP", "NO_A": "only_CAPILLARY",
          "NO_AC": "neither"},
    ALP: {"OK": "matched", "BLANK": "blank", "AMT": "both", "NO_C": "only_SAP", "NO_S": "only_CAPILLARY",
          "NO_CS": "neither"},
    CAPILLARY: {"OK": "matched", "BLANK": "blank", "AMT": "both", "NO_A": "only_SAP", "NO_S": "only_ALP",
                "NO_AS": "neither"},
}


def texts(feed, code):
    if code == "NONE":
        return ("", "")
    return THREE_WAY_LABELS[feed][CODES[feed][code]]


@pytest.fixture(scope="module")
def recon(spark):
    return Reconciliation(golden.feeds(spark), golden.source_map(spark))


@pytest.mark.parametrize("feed,rows,labels", [
    (SAP, golden.LEDGER, golden.LEDGER_LABELS),
    (ALP, golden.TXN, golden.TXN_LABELS),
    (CAPILLARY, golden.LOYALTY, golden.LOYALTY_LABELS),
])
def test_row_labels(recon, feed, rows, labels):
    spec = SPECS[feed]
    got = recon.labelled_raw(feed).select(spec.amount, spec.reference, "3_WAY_REMARKS", "ACTION").collect()
    # Rows are identified by (amount text, reference); the fixture makes them unique.
    idx = {0: spec.amount}
    schema_cols = recon.feeds[feed].columns
    a_i, r_i = schema_cols.index(spec.amount), schema_cols.index(spec.reference)
    expected = sorted(((r[a_i], r[r_i]) + texts(feed, code) for r, code in zip(rows, labels)), key=repr)
    assert sorted((tuple(x) for x in got), key=repr) == expected
    assert idx


def test_summary_matches_trace(recon):
    got = recon.summary().collect()
    assert len(got) == len(golden.SUMMARY)
    cols = ["REFERENCE", "DOC_NO", "CARRY_FORWARD", "MATCHING_STATUS", "ALP_COUNT", "CAPILLARY_COUNT",
            "SAP_COUNT", "ALP_AMOUNT", "CAPILLARY_AMOUNT", "SAP_AMOUNT", "ALP_VS_CAPILLARY_DIFF",
            "ALP_VS_SAP_DIFF"]
    got_rows = sorted((tuple(r[c] for c in cols) + (r["3_WAY_REMARKS"],) for r in got), key=repr)
    ledger_codes = {(r[1] or "", r[5]): c for r, c in zip(golden.LEDGER, golden.LEDGER_LABELS)}
    txn_codes = {(r[1] or "", r[5]): c for r, c in zip(golden.TXN, golden.TXN_LABELS)}
    loy_codes = {(r[1] or "", r[5]): c for r, c in zip(golden.LOYALTY, golden.LOYALTY_LABELS)}

    def remark(ref, status, code):
        if code is None:
            return None
        for feed, codes in ((SAP, ledger_codes), (ALP, txn_codes), (CAPILLARY, loy_codes)):
            if (ref, status) in codes and codes[(ref, status)] != "NONE":
                return texts(feed, codes[(ref, status)])[0]
        return None

    expected = sorted((row[:12] + (remark(row[0], row[3], row[12]),) for row in golden.SUMMARY), key=repr)
    assert got_rows == expected
    assert all(r["DOC_DATE"] is None for r in got)


def test_detail_report_layout_and_dates(recon):
    cap = recon.detail(CAPILLARY)
    assert cap.columns[:13] == ["REFERENCE", "DOC_NO", "BILL_NUMBER", "DATE", "DC_AMOUNT", "3_WAY_REMARKS",
                                "ACTION", "2_WAY_REMARKS", "CARRY_FORWARD", "MATCHING_STATUS", "FILENAME",
                                "POST_DATE", "DOC_TYPE"]
    assert cap.columns[-1] == "STATEMENT_DATE"
    dates = {r["P_TRANSACTIONID"]: r["DATE"] for r in cap.collect()}
    assert dates["B8"] == "31-12-1999"
    assert dates["T3"] == "01-02-2024"
    sap = {r["DOC_NO"]: r for r in recon.detail(SAP).collect()}
    assert sap["DOC4"]["SOURCE"] == ""          # unmapped id reads '' in the report
    assert sap["DOC8"]["3_WAY_REMARKS"] == ""   # no rule applies
    assert sap["DOC7"]["REFERENCE"] == ""
    assert sap["DOC6"]["DC_AMOUNT"] == 0.0


def test_keep_first_drops_later_groups(recon):
    rows = recon.keep_first().filter("REFERENCE = 'K2' AND feed = 'ALP'").collect()
    kept = {r["DATE"]: r["kept"] for r in rows}
    # '01-02-2024' sorts before '15-01-2024' as text, so the February group is kept.
    assert kept == {"01-02-2024": True, "15-01-2024": False}


def test_summed_summary_conserves_money(recon):
    s = recon.summary_summed().collect()
    assert sum(r["ALP_AMOUNT"] or 0 for r in s) == pytest.approx(188.0)
    assert sum(r["SAP_AMOUNT"] or 0 for r in s) == pytest.approx(251.0)
    assert sum(r["CAPILLARY_AMOUNT"] or 0 for r in s) == pytest.approx(341.5)
    k2 = [r for r in s if r["REFERENCE"] == "K2"][0]
    assert k2["DOC_NO"] == "DOC2" and k2["ALP_AMOUNT"] == 65.0 and k2["CARRY_FORWARD"] == "N"


def test_hot_key_split_gives_same_labels(spark):
    """Forcing every reference onto the map-side path must not change any label."""
    spark.conf.set("spark.ledgerloom.hotKeyRows", "1")
    try:
        r = Reconciliation(golden.feeds(spark), golden.source_map(spark))
        hot_labels = sorted(map(tuple, r.labelled_raw(SAP).select("DOC_NO", "3_WAY_REMARKS").collect()))
        hot_summary = sorted(map(tuple, r.summary().collect()), key=repr)
    finally:
        spark.conf.unset("spark.ledgerloom.hotKeyRows")
    r = Reconciliation(golden.feeds(spark), golden.source_map(spark))
    assert hot_labels == sorted(map(tuple, r.labelled_raw(SAP).select("DOC_NO", "3_WAY_REMARKS").collect()))
    assert hot_summary == sorted(map(tuple, r.summary().collect()), key=repr)
