"""Repairs of the sales measures (amount, quantity, unit price).

Both repairs read the raw values: they belong in one projection, never in
chained ``withColumn`` calls that would feed one repaired value to the other.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _times(quantity: Column, price: Column) -> Column:
    """The product as bigint, which no two ints can overflow."""
    return quantity.cast("bigint") * price.cast("bigint")


def amount_needs_repair(amount: str | Column, qty: str | Column, price: str | Column) -> Column:
    """Amount is NULL, not positive, or differs from quantity x |price|.

    A comparison with a NULL quantity or price is unknown, so a positive
    amount is then kept.
    """
    a, q, p = _col(amount), _col(qty), _col(price)
    return F.coalesce(a.isNull() | (a <= 0) | (a != _times(q, F.abs(p.cast("bigint")))), F.lit(False))


def price_needs_repair(price: str | Column) -> Column:
    p = _col(price)
    return p.isNull() | (p <= 0)


def repaired_amount(amount: str | Column, qty: str | Column, price: str | Column) -> Column:
    """quantity x |price| when the amount needs repair, else the amount.

    A product that no int can hold makes the amount NULL; the row stays.
    """
    a, q, p = _col(amount), _col(qty), _col(price)
    return F.when(amount_needs_repair(a, q, p), _times(q, F.abs(p.cast("bigint"))).try_cast("int")).otherwise(a)


def repaired_price(amount: str | Column, qty: str | Column, price: str | Column) -> Column:
    """Raw amount divided by quantity, truncated toward zero, when the price is NULL or
    not positive; NULL when quantity is 0 or NULL."""
    a, q, p = _col(amount), _col(qty), _col(price)
    return F.when(price_needs_repair(p), truncating_div(a, q).try_cast("int")).otherwise(p)


def truncating_div(dividend: str | Column, divisor: str | Column) -> Column:
    """Integer division truncating toward zero (SQL ``div``); NULL for a zero divisor.

    The remainder takes the dividend's sign, so ``dividend - remainder`` is an
    exact multiple and the quotient is exact.
    """
    a, q = _col(dividend).cast("bigint"), F.nullif(_col(divisor).cast("bigint"), F.lit(0))
    return ((a - a % q) / q).cast("bigint")


def measure_violation(amount: str | Column, qty: str | Column, price: str | Column) -> Column:
    """Amount differs from quantity x price (no absolute value), or any of the
    three is NULL or not positive."""
    a, q, p = _col(amount), _col(qty), _col(price)
    return F.coalesce(
        (a != _times(q, p)) | a.isNull() | q.isNull() | p.isNull() | (a <= 0) | (q <= 0) | (p <= 0),
        F.lit(True))
