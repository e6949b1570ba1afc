"""Suites and refresh reports agree with the jobs they summarise."""

from __future__ import annotations

from support import rows_of, sf_dir
from strata.plans import checks, jobs
from strata.plans.gold import build_gold


def test_bronze_suite_counts_equal_each_check(spark):
    folder = sf_dir("odd")
    got = dict(rows_of(jobs.bronze_quality_suite(spark, folder)))
    assert set(got) == set(checks.BRONZE_CHECKS)
    for name in checks.BRONZE_CHECKS:
        assert got[name] == getattr(jobs, name)(spark, folder).count(), name


def test_gold_suite_counts_equal_each_check(spark):
    folder = sf_dir("odd")
    got = dict(rows_of(jobs.gold_integration_suite(spark, folder)))
    assert set(got) == set(checks.GOLD_CHECKS)
    for name in checks.GOLD_CHECKS:
        assert got[name] == getattr(jobs, name)(spark, folder).count(), name


def test_refresh_counts_equal_table_jobs(spark):
    folder = sf_dir("odd")
    got = {(r[0], r[1]): r[2] for r in rows_of(jobs.warehouse_refresh(spark, folder))}
    silver_jobs = {"crm_cust_info": jobs.silver_customers, "crm_prd_info": jobs.silver_products,
                   "crm_sales_details": jobs.silver_sales, "erp_cust_az12": jobs.silver_demographics,
                   "erp_loc_a101": jobs.silver_locations, "erp_px_cat_g1v2": jobs.silver_categories}
    want = {("silver", t): f(spark, folder).count() for t, f in silver_jobs.items()}
    want.update({("gold", t): getattr(jobs, t)(spark, folder).count()
                 for t in ("dim_customers", "dim_products", "fact_sales")})
    assert got == want
    assert dict(rows_of(jobs.load_silver(spark, folder))) == \
        {t: n for (layer, t), n in want.items() if layer == "silver"}
    assert dict(rows_of(jobs.publish_gold(spark, folder))) == \
        {t: n for (layer, t), n in want.items() if layer == "gold"}


def test_gold_suite_builds_the_fact_once(spark, tmp_path):
    silver = jobs._silver(spark, sf_dir("odd"))
    gold = build_gold(silver)
    built = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            built.add(batch.num_rows)
            yield batch

    rows = gold["fact_sales"].count()
    gold["fact_sales"] = gold["fact_sales"].mapInArrow(counted, gold["fact_sales"].schema)
    checks.gold_integration_suite(spark, silver, gold, str(tmp_path / "findings"))
    assert built.value == rows
