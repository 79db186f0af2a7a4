"""Feed specifications, label texts and report layouts.

Everything that names a column, a label or a report lives here, so the
operators stay generic: one classification, rollup and layout routine serves
all three feeds, driven by a :class:`FeedSpec`.
"""

from __future__ import annotations

from dataclasses import dataclass, field

SAP = "SAP"
ALP = "ALP"
CAPILLARY = "CAPILLARY"
FEEDS = (SAP, ALP, CAPILLARY)

# Names under which each feed is published, also used inside remark texts.
REPORT_NAMES = {
    SAP: "SAP_GL",
    ALP: "ALP_TRANSACTION_DETAILS",
    CAPILLARY: "CAPILLARY_TRANSACTION_REPORT",
}
SUMMARY_REPORT = "Summary"

# Three-way label texts: (3_WAY_REMARKS, ACTION) per feed and rule.
#   matched  - MATCHING_STATUS is exactly 'MATCHED'
#   blank    - the reference is null or ''
#   both     - 'UNMATCHED' and present in both other feeds
#   only_<F> - 'UNMATCHED' and present in feed F only (of the two others)
#   neither  - 'UNMATCHED' and present in neither other feed
# The ledger's matched remark has a space before the comma; the other two do not.
THREE_WAY_LABELS = {
    SAP: {
        "matched": ("SAP Posting done - SAP , ALP and CAPILLARY Settlement File Matched correctly", "No Action Required"),
        "blank": ("REFERENCE number is missing", "SAP need to check"),
        "both": ("SAP, ALP and CAPILLARY Amount Mismatched", "SAP, ALP and CAPILLARY need to check"),
        "only_ALP": ("REFERENCE missing in CAPILLARY_TRANSACTION_REPORT", "CAPILLARY_TRANSACTION_REPORT need to check"),
        "only_CAPILLARY": ("REFERENCE missing in ALP_TRANSACTION_DETAILS", "ALP_TRANSACTION_DETAILS need to check"),
        "neither": ("REFERENCE missing in ALP_TRANSACTION_DETAILS & CAPILLARY_TRANSACTION_REPORT",
                    "ALP_TRANSACTION_DETAILS & CAPILLARY_TRANSACTION_REPORT need to check"),
    },
    ALP: {
        "matched": ("SAP Posting done - SAP, ALP and CAPILLARY Settlement File Matched correctly", "No Action Required"),
        "blank": ("REFERENCE number is missing", "ALP need to check"),
        "both": ("SAP, ALP and CAPILLARY Amount Mismatched", "SAP, ALP and CAPILLARY need to check"),
        "only_SAP": ("REFERENCE missing in CAPILLARY_TRANSACTION_REPORT", "CAPILLARY_TRANSACTION_REPORT need to check"),
        "only_CAPILLARY": ("REFERENCE missing in SAP", "SAP need to check"),
        "neither": ("REFERENCE missing in CAPILLARY_TRANSACTION_REPORT & SAP",
                    "CAPILLARY_TRANSACTION_REPORT & SAP need to check"),
    },
    CAPILLARY: {
        "matched": ("SAP Posting done - SAP, ALP and CAPILLARY Settlement File Matched correctly", "No Action Required"),
        "blank": ("REFERENCE number is missing", "CAPILLARY need to check"),
        "both": ("SAP, ALP and CAPILLARY Amount Mismatched", "SAP, ALP and CAPILLARY need to check"),
        "only_SAP": ("REFERENCE missing in ALP_TRANSACTION_DETAILS", "ALP_TRANSACTION_DETAILS need to check"),
        "only_ALP": ("REFERENCE missing in SAP", "SAP need to check"),
        "neither": ("REFERENCE missing in ALP_TRANSACTION_DETAILS & SAP",
                    "ALP_TRANSACTION_DETAILS & SAP need to check"),
    },
}
NO_ACTION = "No Action Required"
STATUS_MATCHED = "MATCHED"
STATUS_UNMATCHED = "UNMATCHED"

# Two-way remark prefixes, followed by the peer report name.
TWO_WAY_MATCHED = "P_TRANSACTIONID Matched with "
TWO_WAY_UNMATCHED = "P_TRANSACTIONID Not Matched with "

# Columns every feed must carry, beyond its own required columns.
COMMON_REQUIRED = ("MATCHING_STATUS", "CARRY_FORWARD", "SOURCE", "FEED_FILE_NAME")

# Date forms: 'ymd' is year-month-day, 'ymd_hms' adds hour:minute:second,
# 'dmy2' is day/month/two-digit year (69-99 -> 19xx, 00-68 -> 20xx).
DATE_YMD = "ymd"
DATE_YMD_HMS = "ymd_hms"
DATE_DMY2 = "dmy2"


@dataclass(frozen=True)
class FeedSpec:
    """How one input feed maps onto the canonical reconciliation columns."""

    name: str                     # 'SAP', 'ALP' or 'CAPILLARY'
    table: str                    # table name of the landed feed
    reference: str                # input column holding the reconciliation reference
    amount: str                   # input column holding the amount text
    date: str                     # input column holding the date text
    date_form: str                # one of DATE_YMD, DATE_YMD_HMS, DATE_DMY2
    required: tuple[str, ...]     # columns the feed must carry, by exact name
    renames: dict[str, str]       # input name -> canonical name
    transaction_id: str | None = None   # canonical transaction-id column, if any
    level1_status: str | None = None    # input column with the pairwise status, if any
    peer_report: str | None = None      # report named in the two-way remark
    rollup_keys: tuple[str, ...] = ()   # canonical grouping columns of the rollup
    detail_blank_fill: tuple[str, ...] = ()  # canonical columns whose nulls read '' in reports
    detail_layout: tuple[str, ...] = ()      # leading columns of the detail report
    peers: tuple[str, ...] = field(default=())  # the two other feeds

    @property
    def report(self) -> str:
        return REPORT_NAMES[self.name]


LEDGER = FeedSpec(
    name=SAP,
    table="ledger_feed",
    reference="REFERENCE",
    amount="AMOUNT",
    date="DOC_DATE",
    date_form=DATE_YMD,
    required=("REFERENCE", "DOC_NO", "DOC_DATE", "AMOUNT") + COMMON_REQUIRED,
    renames={"AMOUNT": "DC_AMOUNT", "DOC_DATE": "DATE"},
    rollup_keys=("REFERENCE", "DOC_NO", "DATE", "3_WAY_REMARKS", "ACTION",
                 "CARRY_FORWARD", "MATCHING_STATUS", "SOURCE"),
    detail_blank_fill=("REFERENCE", "DOC_NO", "DATE", "CARRY_FORWARD", "MATCHING_STATUS", "SOURCE"),
    detail_layout=("REFERENCE", "DOC_NO", "DATE", "DC_AMOUNT", "3_WAY_REMARKS", "ACTION",
                   "CARRY_FORWARD", "MATCHING_STATUS", "FILENAME", "POST_DATE", "DOC_TYPE"),
    peers=(ALP, CAPILLARY),
)

TRANSACTIONS = FeedSpec(
    name=ALP,
    table="txn_feed",
    reference="p_xblnr",
    amount="DC_NET_AMOUNT",
    date="p_transactiondate",
    date_form=DATE_YMD_HMS,
    required=("p_xblnr", "p_transactiondate", "DC_NET_AMOUNT", "CAPILLARY_LEVEL_1_STATUS") + COMMON_REQUIRED,
    renames={"p_xblnr": "REFERENCE", "DC_NET_AMOUNT": "DC_AMOUNT", "p_transactiondate": "DATE"},
    transaction_id="p_transactionid",
    level1_status="CAPILLARY_LEVEL_1_STATUS",
    peer_report="CAPILLARY_TRANSACTION_REPORT",
    rollup_keys=("REFERENCE", "DATE", "3_WAY_REMARKS", "ACTION",
                 "CARRY_FORWARD", "MATCHING_STATUS", "SOURCE"),
    detail_blank_fill=("REFERENCE", "DATE", "CARRY_FORWARD", "MATCHING_STATUS", "SOURCE"),
    detail_layout=("REFERENCE", "DOC_NO", "p_transactionid", "DATE", "DC_AMOUNT", "3_WAY_REMARKS",
                   "ACTION", "2_WAY_REMARKS", "CARRY_FORWARD", "MATCHING_STATUS", "FILENAME",
                   "POST_DATE", "DOC_TYPE", "PK_TYPE", "Code", "PK_STATUS", "StatusCode",
                   "PK_MODE", "PaymentCode"),
    peers=(SAP, CAPILLARY),
)

LOYALTY = FeedSpec(
    name=CAPILLARY,
    table="loyalty_feed",
    reference="p_xblnr",
    amount="DC_NET_AMOUNT",
    date="BILL_DATE",
    date_form=DATE_DMY2,
    required=("p_xblnr", "BILL_DATE", "DC_NET_AMOUNT", "ALP_LEVEL_1_STATUS") + COMMON_REQUIRED,
    renames={"p_xblnr": "REFERENCE", "DC_NET_AMOUNT": "DC_AMOUNT", "BILL_DATE": "DATE",
             "BILL_NUMBER": "P_TRANSACTIONID"},
    transaction_id="P_TRANSACTIONID",
    level1_status="ALP_LEVEL_1_STATUS",
    peer_report="ALP_TRANSACTION_DETAILS",
    rollup_keys=("REFERENCE", "DATE", "3_WAY_REMARKS", "ACTION",
                 "CARRY_FORWARD", "MATCHING_STATUS", "SOURCE"),
    detail_blank_fill=("REFERENCE", "DATE", "CARRY_FORWARD", "MATCHING_STATUS", "SOURCE"),
    detail_layout=("REFERENCE", "DOC_NO", "Bill_Number", "DATE", "DC_AMOUNT", "3_WAY_REMARKS",
                   "ACTION", "2_WAY_REMARKS", "CARRY_FORWARD", "MATCHING_STATUS", "FILENAME",
                   "POST_DATE", "DOC_TYPE"),
    peers=(SAP, ALP),
)

SPECS = {SAP: LEDGER, ALP: TRANSACTIONS, CAPILLARY: LOYALTY}

# Summary layout, names as published.
SUMMARY_COLUMNS = (
    "REFERENCE", "DOC_NO", "DOC_DATE", "CARRY_FORWARD", "MATCHING_STATUS",
    "ALP_COUNT", "CAPILLARY_COUNT", "SAP_COUNT", "ALP_AMOUNT", "CAPILLARY_AMOUNT", "SAP_AMOUNT",
    "ALP_VS_CAPILLARY_DIFF", "ALP_VS_SAP_DIFF", "3_WAY_REMARKS", "ACTION",
)

# Mail ingestion switches keyed on the search text.
ALL_MATCHES_MARKER = "Custom Settlement Recon Report"
BANNER_MARKER = "SFL"
DEFAULT_SEARCHES = (
    "Daily Settlement Report",
    "Custom Settlement Recon Report",
    "SFL Statement",
    "Card Settlement Summary",
)
ACCEPTED_EXTENSIONS = ("xlsb", "xlsx", "csv", "zip")
# Columns of binary workbooks that hold spreadsheet day serials.
XLSB_DATE_COLUMNS = ("InstrDt", "Transaction Date", "Settlement Date")

# CSV cells read as null (the usual spreadsheet/pandas missing-value tokens).
CSV_NULL_TOKENS = frozenset([
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
])
