"""Monthly sales series per category: forecasts with their error, and lasting changes of level.

Spark sums the facts per category and month.  What is left of a category is as
long as the calendar, whatever the data, so each series is then modelled by one
task with numpy.
"""

from __future__ import annotations

import datetime as dt
import math
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.dates import month_start


def monthly_sales(fact: DataFrame, until: dt.date) -> DataFrame:
    """(category, month, sales) of all facts before ``until``; NULL categories form one series."""
    return (fact.where(F.col("order_date") < F.lit(until)).groupBy("category", month_start("order_date").alias("month"))
            .agg(F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("bigint").alias("sales")))


def _number(day: dt.date) -> int:
    return day.year * 12 + day.month - 1


def _first_day(number: int) -> dt.date:
    return dt.date(number // 12, number % 12 + 1, 1)


def _series(rows: pd.DataFrame, until: dt.date) -> tuple[int, np.ndarray]:
    """The first month's number and the sales of all months from it to the one before ``until``."""
    months = np.array([_number(m) for m in rows["month"]])
    values = np.zeros(_number(until) - months.min(), np.int64)
    values[months - months.min()] = rows["sales"]
    return int(months.min()), values


def _month_factors(first: int, values: np.ndarray) -> np.ndarray:
    """How a calendar month differs from its surrounding year, drawn towards 1 as far as chance explains it."""
    if len(values) < 36:
        return np.ones(12)
    around = np.convolve(values, np.r_[0.5, np.ones(11), 0.5] / 12, "valid")
    ratio = values[6:-6] / np.where(around > 0, around, 1)
    by_month = [ratio[(np.arange(len(ratio)) + first + 6) % 12 == m] for m in range(12)]
    means = np.array([r.mean() for r in by_month])
    chance = np.mean([r.var() / max(1, len(r) - 1) for r in by_month])
    kept = max(0.0, 1 - chance / means.var()) if means.var() > 0 else 0.0
    return np.maximum(0.1, 1 + kept * (means - means.mean()))


def forecast(first: int, values: np.ndarray, ahead: int) -> np.ndarray:
    """Expected sales of the next ``ahead`` months: an exponentially smoothed level times the month's factor.

    The smoothing rate is the one with the least squared error one month ahead.
    """
    factors = _month_factors(first, values)
    season = factors[(first + np.arange(len(values) + ahead)) % 12]
    plain = values / season[:len(values)]
    rates = np.array([0.02, 0.05, 0.1, 0.2, 0.3, 0.5, 0.8])
    level, errors = np.full(len(rates), plain[:12].mean()), np.zeros(len(rates))
    for value in plain:
        errors += (value - level) ** 2
        level += rates * (value - level)
    return level[errors.argmin()] * season[len(values):]


def category_forecasts(fact: DataFrame, held_out_from: dt.date, until: dt.date) -> DataFrame:
    """Forecasts of the months from ``held_out_from`` to ``until``, and of as many months after them.

    The first ones are made from earlier facts only and compared with what was
    sold; ``held_out_error`` is their summed absolute error as a share of the
    sales.  Categories without a fact before ``held_out_from`` are left out.
    """
    ahead = _number(until) - _number(held_out_from)

    def model(rows: pd.DataFrame) -> pd.DataFrame:
        first, values = _series(rows, until)
        if len(values) <= ahead:
            return pd.DataFrame(columns=["category", "month", "held_out", "forecast", "actual", "held_out_error"])
        actual = values[-ahead:]
        tested, future = forecast(first, values[:-ahead], ahead), forecast(first, values, ahead)
        sold = int(np.abs(actual).sum())
        return pd.DataFrame({
            "category": rows["category"].iloc[0], "month": [_first_day(_number(held_out_from) + i) for i in range(2 * ahead)],
            "held_out": [True] * ahead + [False] * ahead, "forecast": np.concatenate([tested, future]),
            "actual": pd.array([*actual, *[None] * ahead], "Int64"),
            "held_out_error": np.abs(tested - actual).sum() / sold if sold else None})

    return monthly_sales(fact, until).groupBy("category").applyInPandas(
        model, "category string, month date, held_out boolean, forecast double, actual bigint, held_out_error double")


def levels(values: list[int], shortest: int = 6) -> list[int]:
    """Where the levels of a series begin.

    The series is cut so that the squared distance of its months from their
    level's mean, plus a penalty per change, is least.  The penalty is
    2 v ln(n), v being half the mean squared step from month to month.  All sums
    are exact, so that ties are real ones: they go to fewer levels, then to
    earlier changes.  Series shorter than two levels have one.
    """
    n = len(values)
    if n < 2 * shortest:
        return [0]
    sums, squares = [0], [0]
    for value in values:
        sums.append(sums[-1] + value)
        squares.append(squares[-1] + value * value)

    def spread(i: int, j: int) -> Fraction:
        return squares[j] - squares[i] - Fraction((sums[j] - sums[i]) ** 2, j - i)

    steps = Fraction(sum((b - a) ** 2 for a, b in zip(values, values[1:])), 2 * (n - 1))
    penalty = 2 * steps * Fraction(math.log(n))
    within = {(i, j): spread(i, j) for i in range(n) for j in range(i + shortest, n + 1)}
    # best[j]: (squared distance, begins of the levels) of the first j months, cut into the current number of levels
    best = {j: (within[0, j], [0]) for j in range(shortest, n + 1)}
    found = (best[n][0], 1, best[n][1])
    for count in range(2, n // shortest + 1):
        best = {j: min((best[i][0] + within[i, j], best[i][1] + [i]) for i in range((count - 1) * shortest, j - shortest + 1))
                for j in range(count * shortest, n + 1)}
        found = min(found, (best[n][0] + penalty * (count - 1), count, best[n][1]))
    return found[2]


def category_levels(fact: DataFrame, until: dt.date) -> DataFrame:
    """The lasting levels of each category's monthly sales before ``until``, and how far each lies from the one before."""
    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        first, values = _series(rows, until)
        begins = levels(values.tolist())
        ends = [*begins[1:], len(values)]
        means = [values[a:b].mean() for a, b in zip(begins, ends)]
        return pd.DataFrame({
            "category": rows["category"].iloc[0], "from_month": [_first_day(first + a) for a in begins],
            "to_month": [_first_day(first + b - 1) for b in ends], "level": means,
            "change": [None, *np.diff(means)]}).astype({"change": "float64"})

    return monthly_sales(fact, until).groupBy("category").applyInPandas(
        cut, "category string, from_month date, to_month date, level double, change double")
