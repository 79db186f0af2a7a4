"""Report layouts: fixed leading columns, pass-through extras, upper-cased names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.config import FeedSpec
from ledgerloom.functions import blank_to_empty
from ledgerloom.operators.labels import TWO_WAY, two_way_remark
from ledgerloom.operators.normalize import q


def unique_upper_names(names: Sequence[str]) -> list[str]:
    """Upper-case names; a later name equal to an earlier one gets '_2', '_3', ..."""
    seen: dict[str, int] = {}
    out = []
    for n in names:
        u = n.upper()
        if u in seen:
            seen[u] += 1
            cand = f"{u}_{seen[u]}"
            while cand in seen:
                seen[u] += 1
                cand = f"{u}_{seen[u]}"
            seen[cand] = 1
            out.append(cand)
        else:
            seen[u] = 1
            out.append(u)
    return out


def conform(df: DataFrame, leading: Sequence[str], trailing: Sequence[str] = ()) -> DataFrame:
    """Leading columns first (absent ones as null text), then the rest in input order.

    The first of several same-named columns is kept; names are upper-cased
    afterwards and made unique.
    """
    present = list(dict.fromkeys(df.columns))
    if len(present) < len(df.columns):
        # Only by place can one of several same-named columns be picked.
        places = [df.columns.index(c) for c in present]
        df = df.toDF(*map(str, range(len(df.columns)))).select(*[q(str(i)).alias(c) for i, c in zip(places, present)])
    lead = list(dict.fromkeys(leading))
    tail = [c for c in trailing if c in present]
    extras = [c for c in present if c not in lead and c not in tail]
    cols = [q(c) if c in present else F.lit(None).cast("string") for c in lead]
    cols += [q(c) for c in extras] + [q(c) for c in tail]
    names = unique_upper_names(lead + extras + tail)
    return df.select(*[c.alias(n) for c, n in zip(cols, names)])


def detail_report(labelled: DataFrame, spec: FeedSpec) -> DataFrame:
    """Every normalised, labelled row of a feed in its published layout.

    Null REFERENCE, DATE, CARRY_FORWARD, MATCHING_STATUS and SOURCE (and DOC_NO
    for the ledger) read ''. The statement date closes the layout.
    """
    fills = {c: blank_to_empty(q(c)).alias(c) for c in spec.detail_blank_fill}
    cols = [fills.get(c, q(c)) for c in labelled.columns]
    if spec.level1_status:
        cols.append(two_way_remark(spec, q(spec.level1_status)).alias(TWO_WAY))
    filled = labelled.select(*cols)
    return conform(filled, spec.detail_layout, trailing=("statement_date",))
