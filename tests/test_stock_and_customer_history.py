"""Stock cover, kept customer keys and customer history on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from strata.plans import merges, silver, stock
from strata.sources.schemas import BRONZE
from strata.sources.tables import TableStore

DAY = dt.date(2024, 11, 30)


def test_stock_cover(spark):
    ago = lambda n: DAY - dt.timedelta(n)
    levels = [("a ", ago(1), 9), ("A", ago(0), 8), ("A", ago(0), 6), ("a", ago(0), None), ("A", ago(-1), 1), ("A", None, 1),
              ("B", ago(5), -3), ("C", ago(5), 4), ("D", ago(5), None), (None, ago(1), 1), ("  ", ago(1), 1), ("E", ago(2), 5),
              ("F", ago(2), -2**31)]
    sales = [("A", ago(0), 2), ("a  ", ago(89), 1), ("A", ago(89), None), ("A", ago(90), 50), ("A", ago(-1), 50),
             ("A", None, 50), ("B", ago(3), 1), ("E", ago(3), -1), ("G", ago(3), 1)]
    found = stock.stock_cover(spark.createDataFrame(levels, "stk_prd_key string, stk_date date, stk_units int"),
                              spark.createDataFrame(sales, "sls_prd_key string, sls_order_dt date, sls_quantity int"), DAY)
    assert {tuple(r) for r in found.collect()} == {
        ("A", ago(0), 6, 3, 180.0), ("B", ago(5), -3, 1, 0.0), ("C", ago(5), 4, 0, None), ("E", ago(2), 5, -1, None),
        ("F", ago(2), -2**31, 0, None)}


def _customers(spark, rows):
    return spark.createDataFrame(rows, BRONZE["crm_cust_info"])


def test_known_customers_keep_their_keys(spark, tmp_path):
    row = lambda i, name, year: (i, f"K{i}", name, "x", "S", "F", dt.date(year, 1, 1))
    raw = _customers(spark, [row(5, "Eve", 2020), row(3, "Cy", 2020), row(None, "No", 2020), row(5, "Old", 2019)])
    store = TableStore(spark, str(tmp_path))
    keys = lambda rows: {r.customer_id: (r.customer_key, r.first_name) for r in merges.customers_with_kept_keys(
        spark, raw, _customers(spark, rows), store).collect()}
    first = [row(5, "Eva", 2021), row(9, "Io", 2021), row(1, "Al", 2021), row(None, "No", 2021)]
    expected = {3: (1, "Cy"), 5: (2, "Eva"), 1: (3, "Al"), 9: (4, "Io")}
    assert keys(first) == expected
    assert keys(first) == expected
    assert keys([row(2, "Bo", 2022)]) == expected | {2: (5, "Bo")}
    assert len(store.committed_versions("gold", "customer_keys")) == 3


def test_no_customers_at_all(spark, tmp_path):
    none = _customers(spark, [])
    assert merges.customers_with_kept_keys(spark, none, none, TableStore(spark, str(tmp_path))).count() == 0
    assert merges.customer_history(none, none).count() == 0


def test_customer_history_equals_brute_force(spark):
    rng = random.Random(4)
    days = [None] + [dt.date(2020, 1, d) for d in range(1, 9)]
    rows = [(rng.choice([None, *range(1, 12)]), rng.choice(["K", None]), rng.choice(["a", " a", "b"]), "x",
             rng.choice(["S", "s", "M"]), rng.choice(["F", None]), rng.choice(days)) for _ in range(200)]
    states: dict = {}
    order = lambda row: [(v is not None, v or "") for v in row[1:6]]
    for row in rows:
        if row[0] is not None:
            best = states.setdefault(row[0], {})
            best[row[6]] = min(best.get(row[6], row), row, key=order)
    expected = set()
    for customer, by_day in states.items():
        versions = []
        for day in sorted(by_day, key=lambda d: d or dt.date.min):
            _, key, first, last, marital, gender, _ = by_day[day]
            state = (key, first.strip(), last, {"S": "Single", "M": "Married"}[marital.upper()], "Female" if gender else "n/a")
            if not versions or versions[-1][0] != state:
                versions.append((state, day))
        ends = [day - dt.timedelta(1) for _, day in versions[1:]] + [None]
        expected |= {(customer, *state, day, end) for (state, day), end in zip(versions, ends)}
    raw, delivered = _customers(spark, rows[:120]), _customers(spark, rows[100:])
    found = merges.customer_history(raw, delivered)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)
    newest = silver.clean_customers(raw.unionByName(delivered))
    assert {(r.customer_id, r.first_name) for r in found.where("end_date IS NULL").collect()} == {
        (r.cst_id, r.cst_firstname) for r in newest.collect()}
