"""Purchase sequences, recommendations and column dependencies on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations, permutations

import numpy as np
import pytest
from pyspark.sql import functions as F
from strata.plans import jobs, purchases
from support import sf_dir

SALES = "sls_cust_id bigint, sls_prd_key string, sls_order_dt date"


def _day(n):
    return dt.date(2024, 1, 1) + dt.timedelta(days=n)


def test_sequences_equal_brute_force(spark):
    rng = random.Random(1)
    rows = [(rng.choice([None, *range(40)]), rng.choice(["A", "a ", "B", "C", "D", "E", "rare" + str(rng.randrange(50)), "", None]),
             rng.choice([None, *map(_day, range(12))])) for _ in range(500)]
    bought: dict = {}
    for customer, product, date in rows:
        if customer is not None and date and product:
            bought.setdefault(customer, {}).setdefault(product.rstrip(" ").upper(), set()).add(date)

    def has(own, sequence):
        date = dt.date.min
        for product in sequence:  # the earliest possible purchase leaves most room for the next
            later = [d for d in own.get(product, ()) if d > date]
            if not later:
                return False
            date = min(later)
        return True

    products = {p for own in bought.values() for p in own}
    count = {s: sum(has(own, s) for own in bought.values()) for k in (1, 2) for s in permutations(products, k)}
    count |= {s: sum(has(own, s) for own in bought.values()) for s in permutations("ABCDE", 3)}
    needed = 0.2 * len(bought)
    expected = {(*s, *[None] * (3 - len(s)), n): (n / len(bought), n / count[s[:-1]])
                for s, n in count.items() if len(s) > 1 and n >= needed}
    found = purchases.purchase_sequences(spark.createDataFrame(rows, SALES), min_share=0.2).collect()
    assert len(found) == len(expected) > 20 and any(r.product_3 for r in found)
    assert {tuple(r)[:4]: tuple(r)[4:] for r in found} == {k: pytest.approx(v) for k, v in expected.items()}


AT, UNTIL = dt.date(2024, 9, 1), dt.date(2024, 12, 1)


@pytest.mark.parametrize("assortment", [10, 25])
def test_recommendations_stay_with_similar_customers(spark, assortment):
    rng = random.Random(2)
    rows = [(c, f"{'AB'[c % 2]}{rng.randrange(assortment)}", _day(rng.randrange(200)))
            for c in range(400) for _ in range(rng.randrange(1, 6))]
    rows += [(1, "A1", AT), (9999, "A1", AT), (1, "new", AT)]
    found = purchases.product_recommendations(spark.createDataFrame(rows, SALES), AT, UNTIL).collect()
    assert Counter(r.customer_id for r in found) == {c: 10 for c in range(400)}
    assert len({(r.customer_id, r.product_number) for r in found}) == len(found)
    assert sum(r.product_number[0] == "AB"[r.customer_id % 2] for r in found) >= 0.9 * len(found)
    assert {(r.customer_id, r.product_number) for r in found if r.bought} <= {(1, "A1")}
    by_rank = sorted(found, key=lambda r: (r.customer_id, r.rank))
    assert all(a.score >= b.score for a, b in zip(by_rank, by_rank[1:]) if a.customer_id == b.customer_id)


def test_recommendations_are_bought_as_often_as_best_sellers(spark):
    sales = jobs.silver_sales(spark, sf_dir("sf0.01"))
    rows = purchases.purchases(sales).checkpoint()
    past, later = rows.where(F.col("date") < F.lit(AT)), rows.where(F.col("date").between(AT, dt.date(2024, 11, 30)))
    best = past.groupBy("product").agg(F.count_distinct("customer_id").alias("n")).orderBy(F.desc("n")).limit(10)
    customers = past.select("customer_id").distinct()
    hits = later.select("customer_id", "product").distinct().join(best, "product").join(customers, "customer_id").count()
    found = jobs.product_recommendations(spark, sf_dir("sf0.01"))
    assert found.where("bought").count() >= 0.75 * hits


def test_best_products_equal_all_pairs_without_trying_them(spark):
    rng = np.random.default_rng(4)
    own = rng.normal(1, 0.5, (300, 4)).astype(np.float32)
    products = (rng.normal(1, 0.5, (3000, 4)) / np.arange(1, 3001)[:, None] ** 0.5).astype(np.float32)
    frames = [spark.createDataFrame([(i, [float(x) for x in row]) for i, row in enumerate(m)], "id int, features array<float>")
              for m in (own, products)]
    scores = own @ products.T
    for block in (100_000, 700):
        found = purchases.best_products(*frames, 10, block).collect()
        assert len(found) == 3000
        best = {(r.id, r.place): r.score for r in found}
        assert all(r.score == pytest.approx(scores[r.id, r.product], rel=1e-5) for r in found)
        assert np.allclose([[best[i, k] for k in range(10)] for i in range(300)], -np.sort(-scores, axis=1)[:, :10], rtol=1e-5)
    few = purchases.best_products(frames[0], frames[1].where("id < 3"), 10).collect()
    assert Counter(r.id for r in few) == {i: 3 for i in range(300)}


def test_nothing_sold_gives_no_recommendations(spark):
    none = spark.createDataFrame([], SALES)
    assert purchases.product_recommendations(none, AT, UNTIL).count() == 0
    assert purchases.purchase_sequences(none).count() == 0


def _rules(rows: list[tuple], names: str, allowed: int) -> dict:
    found: dict = {}
    for size in range(1, len(names)):
        for columns in combinations(range(len(names)), size):
            for other in set(range(len(names))) - set(columns):
                if any(o == other and set(c) <= set(columns) for c, o in found):
                    continue
                groups: dict = {}
                for row in rows:
                    groups.setdefault(tuple(row[c] for c in columns), Counter())[row[other]] += 1
                exceptions = len(rows) - sum(max(g.values()) for g in groups.values())
                if exceptions <= allowed:
                    found[columns, other] = exceptions
    return {(",".join(names[c] for c in columns), names[other]): n for (columns, other), n in found.items()}
