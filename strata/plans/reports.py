"""Analytical reports over the cleaned tables and the gold star schema.

Aggregations are written so Spark combines them map-side: a customer or
product that owns a large share of the sales lines is reduced within each map
task before anything is shuffled.  Joins to dimensions carry only the key
and the attribute needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.dates import int_to_date, is_invalid_int_date, month_start
from strata.functions.measures import amount_needs_repair, price_needs_repair
from strata.functions.text import join_key
from strata.operators.history import join_as_of
from strata.operators.joins import left_lookup, shuffle_tasks
from strata.operators.keys import surrogate_key
from strata.operators.profile import approx_distinct_by

SALES_DATE_COLUMNS = ["sls_order_dt", "sls_ship_dt", "sls_due_dt"]


def _with_attributes(fact: DataFrame, customers: DataFrame | None,
                     products: DataFrame | None, customer_cols=(), product_cols=()) -> DataFrame:
    """Look up the attributes that the fact doesn't carry yet."""
    out = fact
    for dim, key, columns in ((customers, "customer_key", customer_cols), (products, "product_key", product_cols)):
        missing = [c for c in columns if c not in fact.columns]
        if dim is not None and missing:
            out = left_lookup(out, dim.select(key, *missing), key, (fact, F.col(key)))
    return out


def sales_by_year_country_category(fact: DataFrame, customers: DataFrame,
                                   products: DataFrame) -> DataFrame:
    """Sales, quantity, lines and distinct orders by order year, country and category."""
    rows = _with_attributes(fact, customers, products, ["country"], ["category"])
    return (rows.groupBy(F.year("order_date").alias("order_year"), "country", "category")
            .agg(F.sum("sales_amount").cast("bigint").alias("sales"),
                 F.sum("quantity").cast("bigint").alias("quantity"),
                 F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("order_number").alias("orders")))


CUBE_ATTRIBUTES = ["order_year", "country", "category", "product_line"]


def sales_cube(fact: DataFrame, lg_k: int = 14) -> DataFrame:
    """Sales, lines and customers for every combination of year, country, category and product line.

    Lines are first combined to one row per finest cell, with a mergeable
    sketch of its customers, so the 16 groupings multiply cells, not lines.
    ``grouped_by`` names a row's attributes, which tells a subtotal from a cell
    whose value is NULL.  Distinct customers are exact up to 2^``lg_k`` and
    within about 2% beyond.
    """
    customer = F.when(F.col("customer_id").isNotNull(), F.xxhash64("customer_id"))
    cells = fact.groupBy(F.year("order_date").alias("order_year"), *CUBE_ATTRIBUTES[1:]).agg(
        F.sum("sales_amount").alias("sales"), F.count(F.lit(1)).alias("lines"),
        F.theta_sketch_agg(customer, lg_k).alias("customers"))
    names = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in CUBE_ATTRIBUTES])
    return cells.cube(*CUBE_ATTRIBUTES).agg(
        names.alias("grouped_by"), F.sum("sales").cast("bigint").alias("sales"), F.sum("lines").alias("lines"),
        F.theta_sketch_estimate(F.theta_union_agg("customers", lg_k)).cast("double").alias("customers_estimate")).select(
        "grouped_by", *CUBE_ATTRIBUTES, "sales", "lines", "customers_estimate")


def overlapping_prices(products: DataFrame) -> DataFrame:
    """Pairs of versions of one product number, filed under two categories, that are valid on a common day.

    Two periods overlap if and only if the later one starts within the other,
    so each version's first day is looked up in the other versions' periods.
    Versions of one category follow each other, which bounds what a day meets.
    """
    versions = products.select(
        join_key("prd_key").alias("product_number"), join_key("cat_id").alias("category"), "prd_id",
        F.col("prd_cost").alias("cost"), F.col("prd_start_dt").alias("start"), F.col("prd_end_dt").alias("end")).where(
        "product_number <> '' AND start <= coalesce(end, start)")
    others = versions.select(*[F.col(c).alias(f"other_{c}") for c in versions.columns])
    met = join_as_of(versions, F.col("product_number"), "start", others, F.col("other_product_number"), "other_start",
                     "other_end", [f"other_{c}" for c in ("category", "prd_id", "cost", "start", "end")])
    # Versions that start on the same day meet twice.
    once = met.where("category <> other_category AND (start > other_start OR category < other_category)")

    def side(prefix: str) -> Column:
        return F.struct(*[F.col(prefix + c).alias(c) for c in ("category", "prd_id", "cost")])

    pairs = once.select("*", F.least(side(""), side("other_")).alias("a"), F.greatest(side(""), side("other_")).alias("b"))
    return pairs.select(
        "product_number", *[F.col(f"{s}.{c}").alias(f"{c}_{s}") for c in ("category", "prd_id", "cost") for s in "ab"],
        F.col("start").alias("overlap_start"), F.least("end", "other_end").alias("overlap_end"))


def monthly_sales_by_product_line(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Sales, quantity, lines, distinct orders and customers per month and product line."""
    rows = _with_attributes(fact, None, products, product_cols=["product_line"])
    return (rows.groupBy(month_start("order_date").alias("order_month"), "product_line")
            .agg(F.sum("sales_amount").cast("bigint").alias("sales"),
                 F.sum("quantity").cast("bigint").alias("quantity"),
                 F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("order_number").alias("orders"),
                 F.count_distinct("customer_key").alias("customers")))


def customer_sales_summary(customers: DataFrame, fact: DataFrame) -> DataFrame:
    """Per gold customer: distinct orders, lines, total amount, first and last order date.

    Facts are aggregated per customer key first (map-side combined), so the
    join to the dimension sees one row per customer.
    """
    per_customer = (fact.where(F.col("customer_key").isNotNull())
                    .groupBy("customer_key")
                    .agg(F.count_distinct("order_number").alias("orders"),
                         F.count(F.lit(1)).alias("lines"),
                         F.sum("sales_amount").cast("bigint").alias("sales"),
                         F.min("order_date").alias("first_order"),
                         F.max("order_date").alias("last_order")))
    return (customers.select("customer_key", "customer_id", "country")
            .join(per_customer, "customer_key", "left")
            .select("customer_key", "customer_id", "country",
                    F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
                    F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
                    F.coalesce("sales", F.lit(0)).cast("bigint").alias("sales"),
                    "first_order", "last_order"))


def top_products_by_category(fact: DataFrame, products: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` current products by total amount within each category.

    Ties go to the smaller product key.  Catalyst plans a partial top-k per
    map task before the shuffle by category, so a category holding most
    products never sends all of them to one task.
    """
    per_product = (fact.where(F.col("product_key").isNotNull())
                   .groupBy("product_key")
                   .agg(F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("bigint").alias("sales")))
    ranked = products.select("product_key", "product_number", "category").join(
        per_product, "product_key")
    w = Window.partitionBy("category").orderBy(F.desc("sales"), F.asc("product_key"))
    return (ranked.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= top)
            .select("category", F.col("rank").cast("int").alias("rank"), "product_key",
                    "product_number", "sales"))


def approx_sales_quantiles(fact: DataFrame, products: DataFrame,
                           accuracy: int = 10_000) -> DataFrame:
    """Line count, approximate median and 90th percentile amount per category.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    map-side; rank error is at most 1/``accuracy`` of the group size.
    """
    rows = _with_attributes(fact, None, products, product_cols=["category"]).where(
        F.col("sales_amount").isNotNull())
    q = F.percentile_approx("sales_amount", [0.5, 0.9], accuracy)
    return (rows.groupBy("category")
            .agg(F.count(F.lit(1)).alias("n_lines"), q.alias("q"))
            .select("category", "n_lines", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90")))


def approx_monthly_customers(sales: DataFrame) -> DataFrame:
    """Exact line count and estimated distinct buying customers per order month."""
    out = approx_distinct_by(sales, month_start("sls_order_dt"), "order_month", "sls_cust_id")
    return out.select("order_month", F.col("n_rows").alias("lines"),
                      F.col("distinct_estimate").alias("customers_estimate"))


def sales_repair_audit(raw_sales: DataFrame) -> DataFrame:
    """How many lines each silver cleaning rule changed, one row per rule."""
    a, q, p = "sls_sales", "sls_quantity", "sls_price"

    def nulled(c: str):
        return F.count_if(F.col(c).isNotNull() & int_to_date(c).isNull())

    agg = raw_sales.agg(
        F.count_if(amount_needs_repair(a, q, p)).alias("sales_replaced"),
        F.count_if(price_needs_repair(p)).alias("price_derived"),
        nulled("sls_order_dt").alias("order_date_nulled"),
        nulled("sls_ship_dt").alias("ship_date_nulled"),
        nulled("sls_due_dt").alias("due_date_nulled"))
    rules = ["sales_replaced", "price_derived", "order_date_nulled", "ship_date_nulled",
             "due_date_nulled"]
    args = []
    for r in rules:
        args += [F.lit(r), F.col(r)]
    return agg.select(F.stack(F.lit(len(rules)), *args).alias("rule", "n_rows"))


def sales_invalid_int_dates(raw_sales: DataFrame) -> DataFrame:
    """Invalid integer dates per date column and value, with their line counts.

    Invalid means <= 0, not eight characters long, or no real calendar date.
    """
    args = []
    for c in SALES_DATE_COLUMNS:
        args += [F.lit(c), F.col(c)]
    long = raw_sales.select(F.stack(F.lit(len(SALES_DATE_COLUMNS)), *args)
                            .alias("column_name", "value"))
    return (long.where(is_invalid_int_date("value", calendar=True))
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_rows")))


def product_version_at_order(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each silver sales line with the product version valid on its order date, and the margin.

    Lines with no valid version keep one row with NULLs (see ``join_as_of``).
    """
    lines = sales.select("sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_sales", "sls_quantity")
    joined = join_as_of(lines, join_key("sls_prd_key"), "sls_order_dt",
                        products.withColumnRenamed("prd_key", "version_of"), join_key("version_of"),
                        "prd_start_dt", "prd_end_dt", ["prd_id", "prd_cost"])
    margin = (F.col("sls_sales").cast("bigint")
              - F.col("sls_quantity").cast("bigint") * F.col("prd_cost").cast("bigint"))
    return joined.select("*", margin.alias("margin"))


def late_orders(sales: DataFrame, neighbours: int = 32, min_days: int = 14) -> DataFrame:
    """Orders dated well before the orders numbered around them (rows delivered late).

    Order numbers (``SO`` + digits, however many) are issued in time order.
    Each order's date is the latest order date among its lines; an order is
    late when its date lies more than ``min_days`` days before the median date
    of the ``neighbours`` orders on either side and itself.

    Orders are numbered without a single-task window and cut into blocks; each
    block also receives the orders next to it, so every order sees all its
    neighbours and no group can outgrow its block.  The blocks are dealt to as
    many tasks as the number of lines asks for.

    Returns ``sls_ord_num, order_date, neighbour_median_date, days_early, lines``.
    """
    digits = F.ltrim(F.regexp_extract("sls_ord_num", r"^SO([0-9]+)\z", 1), F.lit("0"))
    orders = (sales.where(F.col("sls_order_dt").isNotNull() & F.col("sls_ord_num").rlike(r"^SO[0-9]+\z"))
              .groupBy("sls_ord_num")
              .agg(F.max("sls_order_dt").alias("order_date"), F.count(F.lit(1)).alias("lines"))
              .select(F.length(digits).alias("__length"), digits.alias("__digits"), "sls_ord_num", "order_date",
                      "lines"))
    placed = surrogate_key(orders, "__place", ["__length", "__digits", "sls_ord_num"], unique=True).drop(
        "__length", "__digits")
    size = 64 * neighbours
    own = F.floor(F.col("__place") / size)
    blocks = F.array_distinct(F.array(own, F.floor((F.col("__place") - neighbours) / size),
                                      F.floor((F.col("__place") + neighbours) / size)))
    around = Window.partitionBy("__block").orderBy("__place").rowsBetween(-neighbours, neighbours)
    dealt = placed.withColumn("__block", F.explode(blocks)).repartition(shuffle_tasks(sales, sales.count()), "__block")
    dated = dealt.withColumn(
        "__median", F.percentile_approx(F.unix_date("order_date"), 0.5, 10_000).over(around))
    early = F.col("__median") - F.unix_date("order_date")
    return (dated.where((F.col("__block") == own) & (early > min_days))
            .select("sls_ord_num", "order_date",
                    F.date_from_unix_date("__median").alias("neighbour_median_date"),
                    early.cast("int").alias("days_early"), "lines"))
