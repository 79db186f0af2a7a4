"""Joins that stay balanced when one key holds a large share of the rows.

A reference can carry a third of a feed. Shuffling such a key sends all its
rows to one task, so the heavy keys are split off: their rows join a broadcast
copy of the matching right-side rows map-side, with no shuffle of the heavy
side, while every other row takes the ordinary shuffle join. The broadcast set
is bounded by construction: a heavy key carries at least one in ``SHARE`` of
all rows, so there are at most ``SHARE`` of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HOT = "__hot_key"
# A key is heavy from this fraction of all rows on, as a divisor. Lighter ones fit well into one of many tasks.
SHARE = 1_000


def hot_keys(weights: DataFrame, keys: Sequence[str], weight_col: str, min_rows: int, total: int) -> DataFrame:
    """The keys whose weight reaches both ``min_rows`` and one in ``SHARE`` of the ``total``."""
    return weights.filter(F.col(weight_col) >= max(min_rows, -(-total // SHARE), 1)).select(*keys)


def keys_frame(spark, keys: Sequence[str], types: Sequence[str], values: list[tuple]) -> DataFrame | None:
    """A small local DataFrame of key values for :func:`split_hot_join`, or None when empty."""
    if not values:
        return None
    schema = ", ".join(f"`{k}` {t}" for k, t in zip(keys, types))
    return spark.createDataFrame(values, schema)


def split_hot_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    hot: DataFrame | None,
    split_on: Sequence[str] | None = None,
) -> DataFrame:
    """``left.join(right, on, how)`` with the rows of ``hot`` keys joined map-side.

    ``hot`` holds at most a bounded number of key rows over ``split_on`` (a
    subset of ``on``, default ``on``). ``right`` must be unique on ``on`` so the
    hot part of it is bounded too. Supported for 'inner' and 'left' joins,
    where each left row is matched independently.
    """
    if how not in ("inner", "left"):
        raise ValueError("split_hot_join supports inner and left joins")
    on = list(on)
    if hot is None:
        return left.join(right, on, how)
    split_on = list(split_on or on)
    tag = F.broadcast(hot.select(*split_on).distinct().withColumn(_HOT, F.lit(True)))
    tagged = left.join(tag, split_on, "left")
    hot_left = tagged.filter(F.col(_HOT).isNotNull()).drop(_HOT)
    cold_left = tagged.filter(F.col(_HOT).isNull()).drop(_HOT)
    right_tagged = right.join(tag, split_on, "left")
    hot_right = right_tagged.filter(F.col(_HOT).isNotNull()).drop(_HOT)
    cold_right = right_tagged.filter(F.col(_HOT).isNull()).drop(_HOT)
    hot_part = hot_left.join(F.broadcast(hot_right), on, how)
    cold_part = cold_left.join(cold_right, on, how)
    return hot_part.unionByName(cold_part)
