"""Customer analytics over cleaned sales: retention, value scores, baskets and repurchase prediction."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.dates import month_start
from strata.functions.text import join_key
from strata.operators.keys import surrogate_key
from strata.operators.typos import one_typo_apart


def _dated(sales: DataFrame) -> DataFrame:
    return sales.where("sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL")


def retention_cohorts(sales: DataFrame) -> DataFrame:
    """How many customers order again, by month of their first order and months since.

    Lines are first combined to one row per customer and month, so a customer's
    window never holds more rows than the calendar has months.
    """
    monthly = _dated(sales).groupBy("sls_cust_id", month_start("sls_order_dt").alias("month")).agg(
        F.coalesce(F.sum("sls_sales"), F.lit(0)).cast("bigint").alias("sales"))
    first = monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("sls_cust_id")))
    since = F.months_between("month", "cohort_month").cast("int")
    cells = first.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("sales").alias("sales"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return cells.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "customers", "cohort_size",
        (F.col("customers") / F.col("cohort_size")).alias("retention"), "sales")


def value_scores(sales: DataFrame, as_of: dt.date) -> DataFrame:
    """Score every customer from 1 to 5 on recency, frequency and amount.

    A score counts the customers that are strictly worse.  Customers are put in
    order without a single-task window; those with equal values share the
    first one's place.
    """
    customers = _dated(sales).groupBy(F.col("sls_cust_id").alias("customer_id")).agg(
        F.date_diff(F.lit(as_of), F.max("sls_order_dt")).alias("recency_days"),
        F.count_distinct("sls_ord_num").alias("orders"),
        F.coalesce(F.sum("sls_sales"), F.lit(0)).cast("bigint").alias("sales")).checkpoint()
    total = customers.count()
    scored = customers
    for score, value in (("recency_score", -F.col("recency_days")), ("frequency_score", F.col("orders")),
                         ("monetary_score", F.col("sales"))):
        placed = surrogate_key(customers.select(value.alias("__value")), "__place", ["__value"])
        worse = placed.groupBy("__value").agg((F.min("__place") - 1).alias("__worse"))
        scored = scored.withColumn("__value", value).join(worse, "__value").withColumn(
            score, (1 + F.floor(5 * F.col("__worse") / total)).cast("int")).drop("__value", "__worse")
    return scored


def match_candidates(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """CRM customers whose key is one typing error away from an ERP key that matches none.

    Takes silver tables.  Few ERP keys match no customer, so these are found
    first and only they are looked up in the index of similar keys.
    """
    known = customers.select(join_key("cst_key").alias("customer_number"), F.col("cst_id").alias("customer_id")).where(
        "customer_number <> ''")
    rows = demographics.select(join_key("cid").alias("erp_key"), F.lit(1).alias("d"), F.lit(0).alias("l")).union(
        locations.select(join_key("cid"), F.lit(0), F.lit(1))).where("erp_key <> ''")
    keys = rows.groupBy("erp_key").agg(F.sum("d").alias("demographics_rows"), F.sum("l").alias("locations_rows"))
    unmatched = keys.join(known.select(F.col("customer_number").alias("erp_key")), "erp_key", "left_anti").checkpoint()
    pairs = one_typo_apart(unmatched, known, "erp_key", "customer_number")
    return known.join(pairs, "customer_number").join(unmatched, "erp_key").select(
        "erp_key", "customer_id", "customer_number", "demographics_rows", "locations_rows")


def order_totals(lines: DataFrame) -> DataFrame:
    """(customer_id, order_number, order_date, sales) per order: its lines' earliest date and summed amounts."""
    return (lines.where("sls_cust_id IS NOT NULL AND sls_ord_num IS NOT NULL")
            .groupBy(F.col("sls_cust_id").alias("customer_id"), F.col("sls_ord_num").alias("order_number"))
            .agg(F.min("sls_order_dt").alias("order_date"), F.coalesce(F.sum("sls_sales"), F.lit(0)).alias("sales")))


def order_bursts(orders: DataFrame, max_days: int = 2) -> DataFrame:
    """Runs of two or more orders of a customer, each at most ``max_days`` days after the one before.

    Orders without a date are left out.  They are first combined to one row per
    customer and day, so a customer's window is no longer than the calendar.
    """
    days = orders.where("order_date IS NOT NULL").groupBy("customer_id", "order_date").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("sales").alias("sales"))
    by_date = Window.partitionBy("customer_id").orderBy("order_date")
    starts = F.coalesce(F.date_diff("order_date", F.lag("order_date").over(by_date)) > max_days, F.lit(True))
    runs = days.withColumn("starts", starts.cast("int")).withColumn("run", F.sum("starts").over(by_date))
    return (runs.groupBy("customer_id", "run")
            .agg(F.min("order_date").alias("first_date"), F.max("order_date").alias("last_date"),
                 F.sum("orders").alias("orders"), F.sum("sales").cast("bigint").alias("sales"))
            .where("orders > 1").drop("run"))


def bought_together(sales: DataFrame) -> DataFrame:
    """Pairs of products that share an order, with the lift over chance.

    Orders with the same products are counted once and weighted, so a common
    basket is paired only once.
    """
    lines = sales.select("sls_ord_num", join_key("sls_prd_key").alias("product")).where(
        "sls_ord_num IS NOT NULL AND product <> ''")
    baskets = (lines.groupBy("sls_ord_num").agg(F.sort_array(F.collect_set("product")).alias("products"))
               .groupBy("products").agg(F.count(F.lit(1)).alias("n")).checkpoint())
    orders = baskets.agg(F.sum("n")).first()[0] or 0
    single = baskets.select(F.explode("products").alias("product"), "n").groupBy("product").agg(F.sum("n").alias("n"))
    pairs = (baskets.select("products", "n", F.posexplode("products").alias("i", "product_a"))
             .select("n", "product_a", F.explode(F.slice("products", F.col("i") + 2, F.size("products"))).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.sum("n").alias("orders_both")))
    for side in ("a", "b"):
        pairs = pairs.join(single.select(F.col("product").alias(f"product_{side}"), F.col("n").alias(f"orders_{side}")),
                           f"product_{side}")
    return pairs.select("product_a", "product_b", "orders_both", "orders_a", "orders_b", (
        F.col("orders_both") * F.lit(float(orders)) / (F.col("orders_a") * F.col("orders_b"))).alias("lift"))


def _habits(sales: DataFrame, until: dt.date) -> DataFrame:
    """What a customer's orders before ``until`` say about the next ones."""
    age = F.date_diff(F.lit(until), "sls_order_dt")
    days = sales.where(F.col("sls_order_dt") < F.lit(until)).groupBy("sls_cust_id", "sls_ord_num").agg(
        F.min(age).alias("age"))
    recent = [F.log1p(F.count_if(F.col("age") <= n)).alias(f"orders_{n}") for n in (90, 180, 365, 730)]
    return days.groupBy("sls_cust_id").agg(
        F.log1p(F.min("age")).alias("recency"), F.log1p(F.max("age")).alias("tenure"),
        F.log1p(F.count(F.lit(1))).alias("orders"), *recent)


def _buyers(sales: DataFrame, begin: dt.date, end: dt.date) -> DataFrame:
    inside = (F.col("sls_order_dt") >= F.lit(begin)) & (F.col("sls_order_dt") < F.lit(end))
    return sales.where(inside).select("sls_cust_id").distinct().withColumn("bought", F.lit(True))


def repurchase_scores(sales: DataFrame, at: dt.date = dt.date(2024, 9, 1), until: dt.date = dt.date(2024, 12, 1),
                      learned_from: dt.date = dt.date(2024, 6, 1)) -> DataFrame:
    """Probability that a customer orders from ``at`` to the day before ``until``.

    A logistic regression learns on the period from ``learned_from`` to ``at``,
    from habits before it, and is applied to habits before ``at``; later rows
    only fill ``bought``.
    """
    rows = _dated(sales).select("sls_cust_id", "sls_ord_num", "sls_order_dt").checkpoint()

    def labelled(begin: dt.date, end: dt.date) -> DataFrame:
        return _habits(rows, begin).join(_buyers(rows, begin, end), "sls_cust_id", "left").na.fill(False, ["bought"])

    past, present = labelled(learned_from, at), labelled(at, until)
    share = past.agg(F.avg(F.col("bought").cast("double"))).first()[0]
    score = F.lit(float(share or 0))
    if share and share < 1:
        habits = [c for c in past.columns if c not in ("sls_cust_id", "bought")]
        learned = VectorAssembler(inputCols=habits, outputCol="features").transform(
            past.withColumn("label", F.col("bought").cast("double")))
        model = LogisticRegression(regParam=0.01).fit(learned)
        # Applied as a plain expression, which stays inside generated code.
        score = F.lit(float(model.intercept))
        for column, weight in zip(habits, model.coefficients):
            score += F.col(column) * float(weight)
        score = 1 / (1 + F.exp(-score))
    return present.select(F.col("sls_cust_id").alias("customer_id"), "bought", score.alias("score"))
