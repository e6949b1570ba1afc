"""Stock reports over daily stock counts and cleaned sales."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.text import join_key


def stock_cover(stock: DataFrame, sales: DataFrame, as_of: dt.date, days: int = 90) -> DataFrame:
    """Days each product's stock lasts if it sells on as in the ``days`` days up to ``as_of``.

    The latest count up to ``as_of`` is used, the smallest if rows disagree.
    ``days_left`` is NULL for products that did not sell, and 0 for a negative
    stock.  Both tables are combined per product before they meet, so a product
    that owns a large share of the rows is reduced map-side.
    """
    def named(df: DataFrame, key: str) -> DataFrame:
        return df.withColumn("product_number", join_key(key)).where("product_number <> ''")

    counted = named(stock.where((F.col("stk_date") <= as_of) & F.col("stk_units").isNotNull()), "stk_prd_key")
    latest = counted.groupBy("product_number").agg(
        F.max(F.struct("stk_date", (-F.col("stk_units").cast("bigint")).alias("minus"))).alias("last"))
    sold = named(sales.where(F.col("sls_order_dt").between(as_of - dt.timedelta(days - 1), as_of)), "sls_prd_key").groupBy(
        "product_number").agg(F.sum("sls_quantity").alias("units_sold"))
    cover = F.greatest(F.col("stock_units"), F.lit(0)) * float(days) / F.col("units_sold")
    return latest.join(sold, "product_number", "left").select(
        "product_number", F.col("last.stk_date").alias("stock_date"), (-F.col("last.minus")).cast("int").alias("stock_units"),
        F.coalesce("units_sold", F.lit(0)).cast("bigint").alias("units_sold")).withColumn(
        "days_left", F.when(F.col("units_sold") > 0, cover))
