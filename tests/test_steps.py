"""Single-step jobs run on the sample tables and do what their names say."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from support import rows_of, sf_dir
from strata.plans import jobs, reports, steps
from strata.sources.tables import read_bronze


def test_full_refresh_replaces(spark):
    folder = sf_dir("odd")
    assert steps.full_refresh(spark, folder).count() == \
        read_bronze(spark, folder, "erp_px_cat_g1v2").count()


def test_numbered_customers_are_gap_free(spark):
    keys = sorted(r[0] for r in rows_of(steps.numbered_customers(spark, sf_dir("odd"))
                                        .select("customer_key")))
    assert keys == list(range(1, len(keys) + 1))


def test_sales_product_keys_keep_every_line(spark):
    folder = sf_dir("odd")
    keyed = steps.sales_product_keys(spark, folder)
    sales = jobs.silver_sales(spark, folder)
    assert keyed.count() >= sales.count()
    assert keyed.select("sls_ord_num").distinct().count() == \
        sales.select("sls_ord_num").distinct().count()


def test_conform_nulls_over_wide_values(spark):
    df = steps.conform_rows(spark, sf_dir("odd"))
    assert df.where(F.char_length("cst_firstname") > 50).count() == 0


def test_late_orders_see_their_neighbours(spark):
    # Made up for the test: 20-digit numbers, and a late order at every kind of place in a block.
    first, late = 10 ** 19, {0, 31, 32, 2047, 2048, 2049, 4095, 4999}
    day = lambda i: dt.date(2024, 1, 1) + dt.timedelta(days=i // 100 - (60 if i in late else 0))
    sales = spark.createDataFrame([(f"SO{first + i}", day(i)) for i in range(5000)],
                                  "sls_ord_num string, sls_order_dt date")
    found = reports.late_orders(sales).collect()
    assert {int(r.sls_ord_num[2:]) - first for r in found} == late


def test_late_orders_share_tasks_by_rows(spark, monkeypatch):
    from strata.operators import joins
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 100, raising=False)
    # Made up for the test: one order a day, all in time.
    sales = spark.range(4000).select(F.concat(F.lit("SO"), F.col("id") + 1).alias("sls_ord_num"),
                                     F.date_from_unix_date(F.col("id").cast("int")).alias("sls_order_dt"))
    assert reports.late_orders(sales, neighbours=1).rdd.getNumPartitions() == 40


def test_unique_rows_are_numbered_alike(spark):
    from strata.operators.keys import surrogate_key
    rows = spark.range(500).select((F.col("id") * 7 % 500).alias("a"), F.col("id").alias("b"))
    want = [(i + 1, i) for i in range(500)]
    for size in (1000, 60):
        got = surrogate_key(rows, "k", ["a"], rows_per_bucket=size, unique=True).select("k", "a").collect()
        assert sorted(tuple(r) for r in got) == want
