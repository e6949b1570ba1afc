"""Rebuild validity end dates of versioned rows (type-2 history)."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.joins import broadcast_or_shuffle


def derive_end_dates(df: DataFrame, key: str, start: str, end: str,
                     tie_break: Sequence[str]) -> DataFrame:
    """Set ``end`` to the day before the next version of the same ``key`` starts.

    Versions of a key (NULL keys form one group) are ordered by ``start``
    (NULLs first), then ``tie_break``, then the remaining columns; identical
    rows take adjacent places.  The last version gets a NULL end; the source
    value of ``end`` is discarded.  Every input row yields one output row.

    The plan avoids a window over all versions of a key, so a key owning a
    large share of the rows is never handled by one task:

    1. identical rows collapse into one with a multiplicity (combined map-side);
    2. per (key, start) the last row in tie-break order is found by aggregation;
    3. the next start of each key comes from a window over *distinct start
       dates* per key, a group bounded by the calendar, not by the data;
    4. every row ends the day before its own start, except the last row of its
       (key, start) group, which ends the day before the next start.
    """
    cols = [c for c in df.columns if c != end]
    order_rest = list(tie_break) + [c for c in cols if c not in (key, start, *tie_break)]
    copies, last, nxt = "__copies", "__last_in_start", "__next_start"

    distinct_rows = df.select(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias(copies))
    per_start = (distinct_rows.groupBy(key, start)
                 .agg(F.max(F.struct(*order_rest)).alias(last)))
    per_start = per_start.withColumn(
        nxt, F.lead(start).over(Window.partitionBy(key).orderBy(F.asc_nulls_first(start))))
    per_start = per_start.select(F.col(key).alias("__k"), F.col(start).alias("__s"), last, nxt)

    joined = distinct_rows.join(
        per_start,
        (distinct_rows[key].eqNullSafe(per_start["__k"]))
        & (distinct_rows[start].eqNullSafe(per_start["__s"])),
        "left")
    own_end = F.date_sub(F.col(start), 1)
    next_end = F.date_sub(F.col(nxt), 1)
    is_last = F.struct(*order_rest).eqNullSafe(F.col(last))
    n = F.col(copies).cast("int")
    ends = F.when(is_last, F.concat(F.array_repeat(own_end, n - 1), F.array(next_end))
                  ).otherwise(F.array_repeat(own_end, n))
    out = joined.select(*cols, F.explode(ends).alias(end))
    return out.select(*df.columns)


def versions_of_states(states: DataFrame, key: str, day: str, attributes: Sequence[str],
                       start: str = "start_date", end: str = "end_date") -> DataFrame:
    """Turn dated states into versions: (key, attributes, start, end), one per run of equal attributes.

    ``states`` holds at most one row per key and day, so a key's window is
    bounded by the calendar.  A NULL day comes before all others.  A version
    ends the day before the next one starts; the last one has a NULL end.
    """
    in_order = Window.partitionBy(key).orderBy(F.asc_nulls_first(day))
    state = F.struct(*attributes)
    changed = states.withColumn("__before", F.lag(state).over(in_order)).where(
        F.col("__before").isNull() | (F.col("__before") != state))
    return changed.select(key, *attributes, F.col(day).alias(start),
                          F.date_sub(F.lead(day).over(in_order), 1).alias(end))


def current_rows(df: DataFrame, end: str) -> DataFrame:
    """Versions still valid: those whose end date is NULL."""
    return df.where(F.col(end).isNull())


def _month_index(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def join_as_of(rows: DataFrame, key: Column, day: str, versions: DataFrame, version_key: Column,
               start: str, end: str, columns: Sequence[str]) -> DataFrame:
    """Left join each row to the versions of its key that are valid on its ``day``.

    A version is valid from ``start`` to ``end``, both included, a NULL ``end``
    meaning still valid.  Versions are exploded into the calendar months they
    cover, and rows join on (key, month) before the exact test, so a product
    with many versions never pairs every row with every version, and one with
    many rows is spread over its months.  The exploded versions are broadcast
    when proven small, so the rows are then not shuffled at all, and never otherwise.  Adds
    ``columns`` of the version, NULL where none is valid.
    """
    last = F.lit(rows.agg(F.max(day)).first()[0] or dt.date(1900, 1, 1))
    upto = F.least(F.coalesce(F.col(end), last), last)
    low, high = _month_index(F.col(start)), _month_index(upto)
    months = F.when((F.col(start) <= upto) & (low <= high), F.sequence(low, high)).otherwise(F.array().cast("array<int>"))
    spread = broadcast_or_shuffle(versions.where(F.col(start).isNotNull()).select(
        version_key.alias("__vk"), F.col(start).alias("__vs"), F.col(end).alias("__ve"), *columns,
        F.explode(months).alias("__vm")))
    keyed = rows.withColumns({"__jk": key, "__m": _month_index(F.col(day))})
    valid = ((F.col("__jk") == F.col("__vk")) & (F.col("__m") == F.col("__vm")) & (F.col("__vs") <= F.col(day))
             & (F.col("__ve").isNull() | (F.col(day) <= F.col("__ve"))))
    return keyed.join(spread, valid, "left").drop("__jk", "__m", "__vk", "__vs", "__ve", "__vm")
