"""Keep one row per business key: the newest version wins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Discard rows whose business key is NULL."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond) if cond is not None else df


def dedup_latest(df: DataFrame, keys: Sequence[str], latest: str,
                 tie_break: Sequence[str | Column] = ()) -> DataFrame:
    """Top-1 row per key: the greatest ``latest`` value, NULLs last, then ``tie_break``
    ascending with NULLs first.

    Written as ``row_number() == 1`` so Catalyst plans a partial window group
    limit before the shuffle: each map task keeps only its best row per key,
    which also defuses a key that owns a large share of the rows.
    """
    order = [F.desc_nulls_last(latest)] + [
        F.asc_nulls_first(c) if isinstance(c, str) else c for c in tie_break]
    w = Window.partitionBy(*keys).orderBy(*order)
    rn = "__row_in_key"
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)
