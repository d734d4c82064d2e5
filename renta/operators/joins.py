"""Joins whose strategy is chosen from a checked size, and that survive hot keys.

``lookup`` attaches per-key attributes from a table holding at most one row
per key.  It broadcasts that table only after counting it under a limit.  Past
the limit it shuffles both sides, but first splits off the hot keys of the
large side: a key is hot when it carries more than ``hot_share`` of the rows,
so at most ``1 / hot_share`` keys can be hot and their attribute rows are
safely broadcast.  Rows with a null key never match and skip the join
entirely, so a flood of null keys cannot pile into one shuffle partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_HOT_SHARE = 0.001


def _null_key(on: Sequence[str]):
    cond = F.lit(False)
    for k in on:
        cond = cond | F.col(k).isNull()
    return cond


def _with_missing(df: DataFrame, small: DataFrame, on: Sequence[str]) -> DataFrame:
    extra = [f for f in small.schema.fields if f.name not in on]
    return df.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in extra])


def lookup(
    big: DataFrame,
    small: DataFrame,
    on: Sequence[str],
    how: str = "left",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    hot_share: float = DEFAULT_HOT_SHARE,
    small_rows: int | None = None,
) -> DataFrame:
    """Join ``big`` to ``small`` (unique on ``on``) with ``how`` in left, inner, left_semi, left_anti.

    ``small_rows`` is a known upper bound on the rows of ``small`` (for example
    one row per file, with the file count known); otherwise ``small`` is counted.
    """
    on = list(on)
    rows = small_rows if small_rows is not None else small.count()
    if rows <= max_broadcast_rows:
        return big.join(F.broadcast(small), on, how)
    return skew_safe_join(big, small, on, how, hot_share)


def skew_safe_join(
    big: DataFrame, small: DataFrame, on: Sequence[str], how: str = "left", hot_share: float = DEFAULT_HOT_SHARE
) -> DataFrame:
    on = list(on)
    nulls = big.where(_null_key(on))
    keyed = big.where(~_null_key(on))
    total = keyed.count()
    threshold = max(1, int(total * hot_share))
    # At most 1 / hot_share keys can pass the threshold: a proven bound for the broadcast.
    hot = keyed.groupBy(*on).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > threshold).select(*on)
    hot_b = F.broadcast(hot)
    big_hot = keyed.join(hot_b, on, "left_semi")
    big_cold = keyed.join(hot_b, on, "left_anti")
    small_hot = small.join(hot_b, on, "left_semi")
    joined = big_hot.join(F.broadcast(small_hot), on, how).unionByName(big_cold.join(small, on, how))
    if how == "left":
        return joined.unionByName(_with_missing(nulls, small, on))
    if how == "left_anti":
        return joined.unionByName(nulls)
    return joined
