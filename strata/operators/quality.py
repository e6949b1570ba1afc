"""Generic data-quality operators: each returns the offending rows (or values).

Every operator is a filter, a grouped count or a distinct, so it runs as one
scan with at most one aggregation shuffle that Spark combines map-side.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.dates import is_invalid_int_date
from strata.functions.measures import measure_violation, repaired_amount, repaired_price
from strata.functions.text import is_untrimmed


def _any(conds: Sequence[Column]) -> Column:
    out = None
    for c in conds:
        out = c if out is None else out | c
    return out if out is not None else F.lit(False)


def key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys that repeat or are NULL, with their row counts (a single NULL is reported)."""
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
    null_key = _any([F.col(k).isNull() for k in keys])
    return counted.where((F.col("n_rows") > 1) | null_key)


def fanout(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys that appear more than once (for example after an enrichment join)."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") > 1))


def value_domain(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of a column, NULL included, with their row counts."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("n_rows"))


def untrimmed(df: DataFrame, columns: Sequence[str], leading_only: bool = False) -> DataFrame:
    """Rows where any listed column differs from its space-trimmed form."""
    return df.where(_any([is_untrimmed(c, leading_only) for c in columns]))


def null_or_negative(df: DataFrame, column: str) -> DataFrame:
    """Rows whose value is NULL or below 0 (zero passes)."""
    c = F.col(column)
    return df.where(c.isNull() | (c < 0))


def out_of_order_condition(earlier: str, later: Sequence[str]) -> Column:
    """``earlier`` exceeds any of ``later``; equal values and NULL comparisons are false."""
    return F.coalesce(_any([F.col(earlier) > F.col(c) for c in later]), F.lit(False))


def out_of_order(df: DataFrame, earlier: str, later: Sequence[str]) -> DataFrame:
    """Rows where ``earlier`` exceeds any of ``later``; equal values and NULLs pass."""
    return df.where(out_of_order_condition(earlier, later))


def invalid_int_dates(df: DataFrame, column: str, calendar: bool = False) -> DataFrame:
    """Rows whose integer date is <= 0 or not eight characters long (NULL passes)."""
    return df.where(is_invalid_int_date(column, calendar))


def measure_violations(df: DataFrame, amount: str, qty: str, price: str) -> DataFrame:
    """Rows breaking amount = quantity x price, or with a NULL or non-positive measure."""
    return df.where(measure_violation(amount, qty, price))


def repair_preview(df: DataFrame, amount: str, qty: str, price: str) -> DataFrame:
    """Distinct raw and repaired measures of the violating rows."""
    bad = measure_violations(df, amount, qty, price)
    return bad.select(
        F.col(amount).alias(f"old_{amount}"), F.col(qty),
        F.col(price).alias(f"old_{price}"),
        repaired_amount(amount, qty, price).alias(amount),
        repaired_price(amount, qty, price).alias(price)).distinct()


def out_of_range(df: DataFrame, column: str, low: dt.date, high: dt.date) -> DataFrame:
    """Distinct values before ``low`` or after ``high`` (bounds pass, NULL never appears)."""
    c = F.col(column)
    return df.where((c < F.lit(low)) | (c > F.lit(high))).select(column).distinct()


def ordered(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sort a report ascending on the columns, NULLs first."""
    return df.orderBy(*[F.asc_nulls_first(c) for c in columns])


def value_domains(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, value, n_rows) for every distinct value of the listed columns, in one scan."""
    args: list[Column] = []
    for c in columns:
        args += [F.lit(c), F.col(c).cast("string")]
    long = df.select(F.stack(F.lit(len(columns)), *args).alias("column", "value"))
    return long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n_rows"))


def source_conflicts(df: DataFrame, master: str, fallback: str, resolved: Column,
                     names: tuple[str, str, str]) -> DataFrame:
    """Every distinct (master value, fallback value, resolved value), agreements included."""
    return df.select(F.col(master).alias(names[0]), F.col(fallback).alias(names[1]),
                     resolved.alias(names[2])).distinct()
