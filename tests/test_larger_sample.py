"""Checks on the largest sample, where rare faults (over-wide values) appear."""

from __future__ import annotations

from support import assert_same_bag, duck, rows_of, sf_dir
from strata.plans import gold, jobs, silver
from strata.sources.tables import read_all_bronze


def test_conform_schema_finds_wide_values(spark):
    path = sf_dir("sf0.1")
    found = rows_of(jobs.conform_schema(spark, path))
    names = [r for r in found if r[:2] == ("crm_cust_info", "cst_firstname")]
    rows = duck(path).execute("SELECT cst_firstname, count(*) FROM crm_cust_info "
                              "WHERE length(cst_firstname) > 50 GROUP BY 1").fetchall()
    assert found and sorted((r[2], r[3], r[4]) for r in names) == sorted((v, len(v), n) for v, n in rows)


def test_bucketed_keys_equal_single_bucket_keys(spark):
    s = silver.build_silver(read_all_bronze(spark, sf_dir("sf0.1")))
    for build in (lambda **o: gold.dim_customers(s["crm_cust_info"], s["erp_cust_az12"],
                                                 s["erp_loc_a101"], **o),
                  lambda **o: gold.dim_products(s["crm_prd_info"], s["erp_px_cat_g1v2"], **o)):
        one = rows_of(build())
        many = rows_of(build(rows_per_bucket=997, sample_per_bucket=10))
        assert_same_bag(many, one)
