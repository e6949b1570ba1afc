"""What customers buy next: frequent purchase sequences and product recommendations."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.text import join_key
from strata.operators.joins import broadcast_if_bounded
from strata.operators.keys import surrogate_key


def purchases(sales: DataFrame) -> DataFrame:
    """(customer_id, product, date) of the sales lines that have all three; repeats are kept."""
    return sales.select(F.col("sls_cust_id").alias("customer_id"), join_key("sls_prd_key").alias("product"),
                        F.col("sls_order_dt").alias("date")).where(
        "customer_id IS NOT NULL AND date IS NOT NULL AND product <> ''")


def purchase_sequences(sales: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Two or three products that at least ``min_share`` of all customers bought on successive dates.

    A sequence is frequent only if all its parts are, so rare products are
    dropped first, then rare pairs.  What is left of a customer is one row per
    frequent product, with no more dates than the calendar has.  A customer has
    a pair if the first purchase of one product precedes the last one of the
    other, and three if a purchase of the middle one lies between.
    """
    bought = purchases(sales).groupBy("customer_id", "product").agg(
        F.sort_array(F.collect_set("date")).alias("dates")).checkpoint()
    total = bought.select("customer_id").distinct().count()
    needed = max(1, math.ceil(round(total * min_share, 6)))
    buyers = bought.groupBy("product").agg(F.count(F.lit(1)).alias("buyers")).where(F.col("buyers") >= needed).checkpoint()
    own = bought.join(broadcast_if_bounded(buyers.select("product")), "product").select(
        "customer_id", "product", "dates", F.array_min("dates").alias("first"), F.array_max("dates").alias("last"))

    def side(name: str) -> DataFrame:
        return own.select("customer_id", *[F.col(c).alias(f"{c}_{name}") for c in ("product", "dates", "first", "last")])

    follows = side("1").join(side("2"), "customer_id").where("product_1 <> product_2 AND first_1 < last_2")
    pairs = follows.groupBy("product_1", "product_2").agg(F.count(F.lit(1)).alias("customers")).where(
        F.col("customers") >= needed).checkpoint()
    frequent = broadcast_if_bounded(pairs.select("product_1", "product_2"))
    kept = follows.join(frequent, ["product_1", "product_2"]).select(
        "customer_id", "product_1", "product_2", "first_1", "dates_2", "last_2").checkpoint()
    after = kept.select("customer_id", F.col("product_1").alias("product_2"), F.col("product_2").alias("product_3"),
                        F.col("last_2").alias("last_3"))
    between = F.exists("dates_2", lambda d: (d > F.col("first_1")) & (d < F.col("last_3")))
    triples = (kept.join(after, ["customer_id", "product_2"]).where((F.col("product_1") != F.col("product_3")) & between)
               .groupBy("product_1", "product_2", "product_3").agg(F.count(F.lit(1)).alias("customers"))
               .where(F.col("customers") >= needed))
    shares = [(F.col("customers") / F.lit(total)).alias("share"), (F.col("customers") / F.col("before")).alias("follow_rate")]
    names = ["product_1", "product_2", "product_3", "customers"]
    return pairs.join(buyers.select(F.col("product").alias("product_1"), F.col("buyers").alias("before")), "product_1").select(
        "product_1", "product_2", F.lit(None).cast("string").alias("product_3"), "customers", *shares).union(
        triples.join(pairs.withColumnRenamed("customers", "before"), ["product_1", "product_2"]).select(*names, *shares))


def best_products(customers: DataFrame, products: DataFrame, top: int, block: int = 100_000) -> DataFrame:
    """(id, place, product, score): the ``top`` products of each customer by the product of their factors.

    Both tables hold ``id`` and ``features``.  No score exceeds the length of
    the customer's factors times that of the product's.  Products are therefore
    tried from the longest factors to the shortest, and a customer is finished
    as soon as no later product can enter the list.  The result is that of
    trying all pairs.  Tasks get one ``block`` of products at a time.
    """
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    placed = surrogate_key(products.select((-length).alias("order"), "id", "features"), "nth", ["order", "id"]).checkpoint()
    n_products = placed.count()
    left = customers.select("id", "features", F.array().cast("array<int>").alias("products"),
                            F.array().cast("array<float>").alias("scores"), F.lit(False).alias("finished"))
    finished = []
    for start in range(0, n_products, block):
        rows = placed.where((F.col("nth") > start) & (F.col("nth") <= start + block)).orderBy("nth").collect()
        ids = np.array([r.id for r in rows], np.int32)
        factors = np.array([r.features for r in rows], np.float32)
        lengths = np.array([-r.order for r in rows])

        def tried(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for i in range(0, len(batch), 2048):
                    yield _try_products(batch.iloc[i:i + 2048], ids, factors, lengths, top)

        scored = left.mapInPandas(tried, left.schema).checkpoint()
        finished.append(scored if start + block >= n_products else scored.where("finished"))
        left = scored.where("NOT finished")
        if left.isEmpty():
            break
    found = reduce(DataFrame.unionByName, finished)
    return found.select("id", F.posexplode(F.arrays_zip("products", "scores")).alias("place", "found")).select(
        "id", "place", F.col("found.products").alias("product"), F.col("found.scores").alias("score"))


def _try_products(customers: pd.DataFrame, ids: np.ndarray, factors: np.ndarray, lengths: np.ndarray,
                  top: int) -> pd.DataFrame:
    """Merge the products, longest factors first, into each customer's best list."""
    own = np.stack(customers["features"].to_numpy()).astype(np.float32)
    reach = np.sqrt((own.astype(np.float64) ** 2).sum(1)) * (1 + 1e-5)  # room for rounding
    best = np.full((len(own), top), -np.inf, np.float32)
    chosen = np.full((len(own), top), -1, np.int32)
    for i, (products, scores) in enumerate(zip(customers["products"], customers["scores"])):
        best[i, :len(scores)], chosen[i, :len(scores)] = scores, products
    active, start, step = np.arange(len(own)), 0, 256
    while start < len(ids):
        active = active[best[active, -1] < reach[active] * lengths[start]]
        if not len(active):
            break
        part = slice(start, start + step)
        # Added up factor by factor, as the model itself rounds its scores.
        scores = sum(own[active, k, None] * factors[part, k] for k in range(factors.shape[1]))
        scores = np.hstack([best[active], scores])
        names = np.hstack([chosen[active], np.broadcast_to(ids[part], (len(active), len(ids[part])))])
        first = np.argpartition(-scores, top - 1, axis=1)[:, :top]
        first = np.take_along_axis(first, np.argsort(-np.take_along_axis(scores, first, 1), axis=1, kind="stable"), 1)
        best[active], chosen[active] = np.take_along_axis(scores, first, 1), np.take_along_axis(names, first, 1)
        start, step = start + step, min(2 * step, 4096)
    finished = best[:, -1] >= reach * lengths[-1]
    return pd.DataFrame({"id": customers["id"].to_numpy(), "features": customers["features"].to_numpy(),
                         "products": [c[c >= 0] for c in chosen], "scores": [b[c >= 0] for b, c in zip(best, chosen)],
                         "finished": finished})


def product_recommendations(sales: DataFrame, at: dt.date, until: dt.date, top: int = 10) -> DataFrame:
    """The ``top`` products that each customer is likeliest to buy next, learned from all purchases before ``at``.

    Customers and products get factors whose product tells how likely a
    purchase is (alternating least squares on purchase days).  Few factors and
    strong regularisation keep customers with few purchases close to what sells
    well among customers like them.  ``bought`` says
    whether the customer bought the product from ``at`` to the day before
    ``until``; those purchases are never learned from.
    """
    days = purchases(sales).groupBy("customer_id", "product").agg(
        F.count_distinct(F.when(F.col("date") < F.lit(at), F.col("date"))).alias("days"),
        F.max((F.col("date") >= F.lit(at)) & (F.col("date") < F.lit(until))).alias("bought")).checkpoint()
    past = days.where("days > 0")
    # The factors are stored under small integers.
    customers, products = (surrogate_key(past.select(c).distinct(), f"{c}_number", [c]).checkpoint()
                           for c in ("customer_id", "product"))
    learned = past.join(customers, "customer_id").join(broadcast_if_bounded(products), "product").select(
        F.col("customer_id_number").cast("int"), F.col("product_number").cast("int"), F.log1p("days").cast("float").alias("days"))
    schema = "customer_id bigint, rank int, product_number string, score double, bought boolean"
    if learned.isEmpty():
        return sales.sparkSession.createDataFrame([], schema)
    model = ALS(userCol="customer_id_number", itemCol="product_number", ratingCol="days", implicitPrefs=True, rank=4,
                regParam=0.5, alpha=1.0, maxIter=10, seed=7).fit(learned)
    best = best_products(model.userFactors, model.itemFactors, top)
    return (best.select(F.col("id").alias("customer_id_number"), (F.col("place") + 1).alias("rank"),
                        F.col("product").alias("product_number"), F.col("score").cast("double").alias("score"))
            .join(customers, "customer_id_number").join(broadcast_if_bounded(products), "product_number")
            .join(days.select("customer_id", "product", "bought"), ["customer_id", "product"], "left")
            .select("customer_id", "rank", F.col("product").alias("product_number"), "score",
                    F.coalesce("bought", F.lit(False)).alias("bought")))
