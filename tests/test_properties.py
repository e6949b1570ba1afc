"""Rules checked against plain-Python versions on generated values."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from support import sf_dir
from strata.functions.dates import int_to_date, is_invalid_int_date
from strata.functions.measures import repaired_amount, repaired_price
from strata.operators.history import derive_end_dates
from strata.sources.tables import read_bronze

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _python_date(v):
    if v is None or v == 0 or len(str(v)) != 8:
        return None
    try:
        return dt.datetime.strptime(str(v), "%Y%m%d").date()
    except ValueError:
        return None


ints = st.one_of(st.none(), st.integers(-99_999_999, 99_999_999),
                 st.integers(10_000_000, 99_999_999),
                 st.builds(lambda y, m, d: y * 10000 + m * 100 + d,
                           st.integers(1000, 9999), st.integers(0, 13), st.integers(0, 32)))


@SETTINGS
@given(values=st.lists(ints, min_size=1, max_size=60))
def test_int_dates_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v int")
    got = df.select(int_to_date("v"), is_invalid_int_date("v", calendar=True)).collect()
    for v, (d, invalid) in zip(values, got):
        assert d == _python_date(v), v
        assert invalid == (v is not None and _python_date(v) is None), v


def _python_repair(s, q, p):
    product = None if q is None or p is None else q * abs(p)
    bad_amount = s is None or s <= 0 or (product is not None and s != product)
    amount = product if bad_amount else s
    if p is None or p <= 0:
        if s is None or q is None or q == 0:
            price = None
        else:
            price = int(s / q) if s * q >= 0 else -int(abs(s) / abs(q))
    else:
        price = p
    return amount, price


small = st.one_of(st.none(), st.integers(-50, 50))


@SETTINGS
@given(rows=st.lists(st.tuples(small, small, small), min_size=1, max_size=60))
def test_measure_repairs_match_python(spark, rows):
    df = spark.createDataFrame(rows, "s int, q int, p int")
    got = df.select(repaired_amount("s", "q", "p"), repaired_price("s", "q", "p")).collect()
    for row, r in zip(rows, got):
        assert tuple(r) == _python_repair(*row), row


def test_each_raw_key_has_one_current_version(spark):
    raw = read_bronze(spark, sf_dir("sf0.01"), "crm_prd_info")
    rebuilt = derive_end_dates(raw, "prd_key", "prd_start_dt", "prd_end_dt", ["prd_id"])
    per_key = rebuilt.groupBy("prd_key").agg(
        F.count_if(F.col("prd_end_dt").isNull()).alias("current"))
    assert per_key.where("current <> 1").count() == 0
    assert rebuilt.count() == raw.count()


def _python_late_orders(lines, neighbours=32, min_days=14):
    """Compare each order with the orders numbered next to it, one by one."""
    orders = {}
    for number, day in lines:
        if day is not None and re.fullmatch(r"SO[0-9]+", number or ""):
            latest, count = orders.get(number, (day, 0))
            orders[number] = max(latest, day), count + 1
    ordered = sorted(orders, key=lambda n: (int(n[2:]), n))
    late = set()
    for i, number in enumerate(ordered):
        around = sorted(orders[n][0] for n in ordered[max(0, i - neighbours):i + neighbours + 1])
        median = around[(len(around) + 1) // 2 - 1]
        day, count = orders[number]
        if (median - day).days > min_days:
            late.add((number, day, median, (median - day).days, count))
    return late


def test_late_orders_match_brute_force(spark):
    from strata.plans import jobs, silver
    folder = sf_dir("sf0.01")
    got = {tuple(r) for r in jobs.sales_late_orders(spark, folder).collect()}
    lines = silver.clean_sales(read_bronze(spark, folder, "crm_sales_details")).select(
        "sls_ord_num", "sls_order_dt").collect()
    want = _python_late_orders([tuple(r) for r in lines])
    assert got == want
    assert len(got) > 0


def test_late_orders_on_made_up_rows(spark):
    from strata.plans import reports
    # Made-up orders: SO1..SO9 on consecutive days, SO5 dated two months early,
    # plus a malformed number and a NULL date that are ignored.
    base = dt.date(2024, 3, 1)
    rows = [(f"SO{i}", base + dt.timedelta(days=i)) for i in range(1, 10)]
    rows[4] = ("SO5", dt.date(2024, 1, 2))
    rows += [("X7", dt.date(2020, 1, 1)), ("SO11", None)]
    df = spark.createDataFrame(rows, "sls_ord_num string, sls_order_dt date")
    got = [tuple(r)[:1] for r in reports.late_orders(df).collect()]
    assert got == [("SO5",)]
