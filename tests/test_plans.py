"""Plans stay on the JVM and results do not depend on the partitioning."""

from __future__ import annotations

import inspect

import pytest

from support import assert_same_bag, rows_of, sf_dir
from strata.plans import jobs, steps

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                    "MapInPandas", "PythonUDF", "FlatMapCoGroupsInPandas")

CHEAP = ["silver_customers", "silver_products", "silver_sales", "dim_customers", "dim_products",
         "fact_sales", "sales_by_year_country_category", "monthly_sales_by_product_line",
         "customer_sales_summary", "top_products_by_category", "product_version_at_order",
         "approx_sales_quantiles", "approx_monthly_customers", "sales_unknown_products",
         "loc_unknown_customers", "csv_quarantine", "csv_bulk_load", "null_profile",
         "value_domain_profile", "orphan_keys_report", "key_normalization_collisions",
         "sales_late_orders", "conform_schema", "sales_repair_audit", "sales_invalid_int_dates"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CHEAP)
def test_no_python_in_plan(spark, name):
    plan = _plan(getattr(jobs, name)(spark, sf_dir("sf0.001")))
    assert not any(op in plan for op in PYTHON_OPERATORS), plan


def test_step_plans_have_no_python(spark):
    for name, fn in inspect.getmembers(steps, inspect.isfunction):
        if fn.__module__ == steps.__name__ and not name.startswith("_"):
            plan = _plan(fn(spark, sf_dir("sf0.001")))
            assert not any(op in plan for op in PYTHON_OPERATORS), name


def test_filters_and_columns_reach_the_scan(spark):
    plan = _plan(jobs.sales_invalid_order_dates(spark, sf_dir("sf0.001")))
    assert "ReadSchema: struct<sls_ord_num:string,sls_prd_key:string,sls_order_dt:int>" in plan
    assert "PushedFilters: [IsNotNull(sls_order_dt)]" in plan


@pytest.mark.parametrize("name", ["dim_customers", "dim_products", "silver_products",
                                  "customer_sales_summary", "top_products_by_category"])
def test_results_do_not_depend_on_partitioning(spark, name):
    folder = sf_dir("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = rows_of(getattr(jobs, name)(spark, folder))
        spark.conf.set("spark.sql.shuffle.partitions", "37")
        many = rows_of(getattr(jobs, name)(spark, folder))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_bag(few, many)
