"""Baskets, repurchase scores, change feeds and per-file reconciliation on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations

import pytest

from strata.plans import customers, merges, silver
from strata.sources.schemas import BRONZE


def test_baskets_equal_brute_force(spark):
    rng = random.Random(1)
    lines = [(f"SO{rng.randrange(80)}", rng.choice(["A", "a ", "B", "C", "d", "E", None, " ", ""])) for _ in range(300)]
    lines += [(None, "A"), (None, "B")]
    orders: dict = {}
    for order, product in lines:
        if order is not None and (product or "").rstrip(" "):
            orders.setdefault(order, set()).add(product.rstrip(" ").upper())
    single = Counter(p for o in orders.values() for p in o)
    pairs = Counter(pair for o in orders.values() for pair in combinations(sorted(o), 2))
    expected = {(a, b, n, single[a], single[b]): n * len(orders) / (single[a] * single[b]) for (a, b), n in pairs.items()}
    found = {tuple(r)[:5]: r.lift for r in customers.bought_together(
        spark.createDataFrame(lines, "sls_ord_num string, sls_prd_key string")).collect()}
    assert found == pytest.approx(expected)


def test_scores_ignore_later_rows(spark):
    rng = random.Random(2)
    day = lambda low, high: dt.date(2023, 1, 1) + dt.timedelta(days=rng.randrange(low, high))
    before = [(c, f"SO{c}-{i}", day(0, 600)) for c in range(80) for i in range(1 + c % 9)]
    later = [(c, f"SO{c}-x", dt.date(2024, 10, 1)) for c in range(0, 80, 2)] + [(900, "SO900", dt.date(2024, 10, 1))]
    score = lambda rows: {r.customer_id: r for r in customers.repurchase_scores(spark.createDataFrame(
        rows, "sls_cust_id bigint, sls_ord_num string, sls_order_dt date")).collect()}
    first, second = score(before), score(before + later)
    assert set(first) == set(second) == set(range(80))
    assert all(0 <= r.score <= 1 and r.score == pytest.approx(second[c].score) for c, r in first.items())
    assert {c for c, r in second.items() if r.bought} == set(range(0, 80, 2))


def test_change_feed_lists_each_differing_attribute(spark):
    columns = "cst_id bigint, " + ", ".join(f"{c} string" for c in merges.CUSTOMER_ATTRIBUTES)
    old = spark.createDataFrame([(1, "K", "a", "b", "s", None, "2020-01-01"), (2, "K", "a", "b", "s", "m", None)], columns)
    new = spark.createDataFrame([(1, "K", "A", "b", "s", "m", "2020-01-01"), (2, "K", "a", "b", "s", "m", None),
                                 (3, "N", None, "", None, None, None)], columns)
    assert {tuple(r) for r in merges.customer_changes(old, new).collect()} == {
        (1, "changed", "cst_firstname", "a", "A"), (1, "changed", "cst_gndr", None, "m"),
        (3, "new", "cst_key", None, "N"), (3, "new", "cst_lastname", None, "")}


def test_files_are_reconciled_with_silver(spark, tmp_path):
    file, empty = "crm/sales_details_1.csv", "crm/sales_details_2.csv"
    lines = spark.createDataFrame([
        (file, 1, "header"), (file, 2, "SO1,P,7,20240101,20240102,20240103,10,2,5"),
        (file, 3, "SO1,P,7,20240101,20240102,20240103,,2,5"), (file, 4, "SO2,P,x8,20240101,20240102,20240103,30,1,30"),
        (file, 5, "SO3,P,9,20240101,20240102,20240103,4"), (file, 6, ""), (empty, 1, "header")],
        "file_name string, line_no bigint, line string")
    log = merges.SalesAppendLog(spark, str(tmp_path))
    log.ensure_base(spark.createDataFrame([], BRONZE["crm_sales_details"]), silver.LOAD_TS)
    assert (log.append(lines), log.append(lines)) == (2, 0)
    assert {tuple(r) for r in merges.delivery_reconciliation(log, lines).collect()} == {
        (file, 4, 2, 44, 20, 2, 1), (empty, 0, 0, 0, 0, 0, 0)}
