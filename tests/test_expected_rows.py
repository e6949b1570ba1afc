"""Jobs over a small warehouse made up for the tests, with the rows each must return."""

from __future__ import annotations

import datetime as dt

import pytest

from strata.plans import checks, jobs, profiles, silver, steps
from strata.sources.schemas import BRONZE

D = dt.date

# Every row breaks or exercises a rule; see the expected rows below.
TABLES = {
    "crm_cust_info": [
        (1, "CK1", " Ann ", "Lee", "m", " f ", D(2020, 1, 1)),
        (1, "CK1", "Anna", "Lee ", "S", "M", D(2021, 1, 1)),
        (2, "CK2", "Bo", "\tX", "Married", None, D(2020, 5, 5)),
        (3, "CK3", "Cy", "Z", "S", "F", None),
        (None, "CK9", "No", "Id", "S", "F", D(2020, 1, 1)),
        (None, "CK8", "No", "Id", "S", "F", D(2020, 1, 1))],
    "crm_prd_info": [
        (10, "AB-CD-P1", " Bike", 5, "R ", D(2020, 1, 1), D(2019, 1, 1)),
        (11, "AB-CD-P1", "Bike", None, "r", D(2021, 1, 1), None),
        (12, "ZZ-ZZ-P2", "Cap", -1, "X", D(2020, 1, 1), None)],
    "crm_sales_details": [
        ("SO1", "P1", 1, 20210301, 20210302, 20210303, 10, 2, 5),
        ("SO1", "p1 ", 1, 20210301, 20210302, 20210303, None, 2, 5),
        ("SO2", "P1", 2, 20200230, 20200301, 20200302, 9, 3, None),
        ("SO3", "P2", 3, 0, 20200101, 20200102, 7, 1, -7),
        ("SO4", "P9", 9, 20220105, 20220101, 20220102, -4, 0, 4),
        ("SO5", None, None, 2022010, None, None, 8, 2, 5),
        # Quantity times price is more than an int can hold.
        ("SO6", "P1", 1, 20220101, 20220102, 20220103, 5, 2_000_000_000, 3)],
    "erp_cust_az12": [("NASCK1", D(1980, 1, 1), "Female"), ("CK2", D(2030, 1, 1), " male "),
                      ("nasCK7", D(1900, 1, 1), "U")],
    "erp_loc_a101": [("CK-1", "DE"), ("CK-2", "usa"), ("C-K-7", " "), ("CK-3", " France ")],
    "erp_px_cat_g1v2": [("AB_CD", " Bikes", "Road", "Yes"), ("ZZ_XX", "Gone", "None ", "yes")],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("warehouse")
    for table, rows in TABLES.items():
        spark.createDataFrame(rows, BRONZE[table]).write.parquet(f"{root}/{table}.parquet")
    return str(root)


# Silver tables without their load stamp.
SILVER = {
    "silver_customers": [
        (1, "CK1", "Anna", "Lee", "Single", "Male", D(2021, 1, 1)),
        (2, "CK2", "Bo", "\tX", "n/a", "n/a", D(2020, 5, 5)),
        (3, "CK3", "Cy", "Z", "Single", "Female", None)],
    "silver_products": [
        (10, "AB_CD", "P1", " Bike", 5, "Road", D(2020, 1, 1), D(2020, 12, 31)),
        (11, "AB_CD", "P1", "Bike", 0, "Road", D(2021, 1, 1), None),
        (12, "ZZ_ZZ", "P2", "Cap", -1, "n/a", D(2020, 1, 1), None)],
    "silver_sales": [
        ("SO1", "P1", 1, D(2021, 3, 1), D(2021, 3, 2), D(2021, 3, 3), 10, 2, 5),
        ("SO1", "p1 ", 1, D(2021, 3, 1), D(2021, 3, 2), D(2021, 3, 3), 10, 2, 5),
        ("SO2", "P1", 2, None, D(2020, 3, 1), D(2020, 3, 2), 9, 3, 3),
        ("SO3", "P2", 3, None, D(2020, 1, 1), D(2020, 1, 2), 7, 1, 7),
        ("SO4", "P9", 9, D(2022, 1, 5), D(2022, 1, 1), D(2022, 1, 2), 0, 0, 4),
        ("SO5", None, None, None, None, None, 10, 2, 5),
        ("SO6", "P1", 1, D(2022, 1, 1), D(2022, 1, 2), D(2022, 1, 3), None, 2_000_000_000, 3)],
    "silver_demographics": [("CK1", D(1980, 1, 1), "Female"), ("CK2", None, "Male"), ("CK7", D(1900, 1, 1), "n/a")],
    "silver_locations": [("CK1", "Germany"), ("CK2", "United States"), ("CK7", "n/a"), ("CK3", "France")],
    "silver_categories": TABLES["erp_px_cat_g1v2"],
}

OTHERS = {
    "dim_customers": [
        (1, 1, "CK1", "Anna", "Lee", "Germany", "Single", "Male", D(1980, 1, 1), D(2021, 1, 1)),
        (2, 2, "CK2", "Bo", "\tX", "United States", "n/a", "Male", None, D(2020, 5, 5)),
        (3, 3, "CK3", "Cy", "Z", "France", "Single", "Female", None, None)],
    "dim_products": [
        (1, 12, "P2", "Cap", "ZZ_ZZ", None, None, None, -1, "n/a", D(2020, 1, 1)),
        (2, 11, "P1", "Bike", "AB_CD", " Bikes", "Road", "Yes", 0, "Road", D(2021, 1, 1))],
    "dim_products_history": [
        (1, 10, "P1", " Bike", "AB_CD", " Bikes", "Road", "Yes", 5, "Road", D(2020, 1, 1), D(2020, 12, 31)),
        (2, 12, "P2", "Cap", "ZZ_ZZ", None, None, None, -1, "n/a", D(2020, 1, 1), None),
        (3, 11, "P1", "Bike", "AB_CD", " Bikes", "Road", "Yes", 0, "Road", D(2021, 1, 1), None)],
    "fact_sales_as_of_order": [("SO1", 3, 1), ("SO1", 3, 1), ("SO2", None, 2), ("SO3", None, 3), ("SO4", None, None),
                               ("SO5", None, None), ("SO6", 3, 1)],
    "customer_retention_cohorts": [(D(2021, 3, 1), 0, 1, 1, 1.0, 20), (D(2021, 3, 1), 10, 1, 1, 1.0, 0),
                                   (D(2022, 1, 1), 0, 1, 1, 1.0, 0)],
    "customer_value_scores": [(1, 1096, 2, 20, 1, 3, 3), (9, 1092, 1, 0, 3, 1, 1)],
    "products_bought_together": [],
    "cust_key_violations": [(1, 2), (None, 2)],
    "prd_unknown_categories": [(12, "P2", "ZZ_ZZ", D(2020, 1, 1), None)],
    "prd_date_order_violations": [TABLES["crm_prd_info"][0]],
    "prd_cost_null_or_negative": TABLES["crm_prd_info"][1:],
    "sales_unknown_products": [("SO4", "P9", 9)],
    "sales_invalid_order_dates": [("SO3", "P2", 0), ("SO5", None, 2022010)],
    "sales_date_order_violations": [("SO4", "P9")],
    "sales_measure_violations": [(None, 2, 5), (-4, 0, 4), (5, 2_000_000_000, 3), (7, 1, -7), (8, 2, 5), (9, 3, None)],
    "demo_birthdate_out_of_range": [(D(1900, 1, 1),), (D(2030, 1, 1),)],
    "loc_unknown_customers": [("C-K-7", " ")],
    "cat_unused_categories": [TABLES["erp_px_cat_g1v2"][1]],
    "customer_join_fanout": [],
    "product_join_fanout": [],
    "gender_source_conflicts": [("Male", "Female", "Male"), ("n/a", "Male", "Male"), ("Female", None, "Female")],
    "sales_by_year_country_category": [
        (2021, "Germany", " Bikes", 20, 4, 2, 1), (None, "United States", " Bikes", 9, 3, 1, 1),
        (None, "France", None, 7, 1, 1, 1), (2022, None, None, 0, 0, 1, 1), (None, None, None, 10, 2, 1, 1),
        (2022, "Germany", " Bikes", None, 2_000_000_000, 1, 1)],
    "approx_monthly_customers": [(D(2021, 3, 1), 2, 1.0), (D(2022, 1, 1), 2, 2.0), (None, 3, 2.0)],
    "monthly_sales_by_product_line": [
        (None, "Road", 9, 3, 1, 1, 1), (None, "n/a", 7, 1, 1, 1, 1), (None, None, 10, 2, 1, 1, 0),
        (D(2021, 3, 1), "Road", 20, 4, 2, 1, 1), (D(2022, 1, 1), "Road", None, 2000000000, 1, 1, 1),
        (D(2022, 1, 1), None, 0, 0, 1, 1, 0)],
    "customer_sales_summary": [
        (1, 1, "Germany", 2, 3, 20, D(2021, 3, 1), D(2022, 1, 1)), (2, 2, "United States", 1, 1, 9, None, None),
        (3, 3, "France", 1, 1, 7, None, None)],
    "top_products_by_category": [(" Bikes", 1, 2, "P1", 29), (None, 1, 1, "P2", 7)],
    "approx_sales_quantiles": [(" Bikes", 3, 10, 10), (None, 3, 7, 10)],
    "product_version_at_order": [
        ("SO1", "P1", D(2021, 3, 1), 10, 2, 11, 0, 10), ("SO1", "p1 ", D(2021, 3, 1), 10, 2, 11, 0, 10),
        ("SO2", "P1", None, 9, 3, None, None, None), ("SO3", "P2", None, 7, 1, None, None, None),
        ("SO4", "P9", D(2022, 1, 5), 0, 0, None, None, None), ("SO5", None, None, 10, 2, None, None, None),
        ("SO6", "P1", D(2022, 1, 1), None, 2000000000, 11, 0, None)],
    "sales_repair_audit": [
        ("due_date_nulled", 0), ("order_date_nulled", 3), ("price_derived", 2), ("sales_replaced", 4),
        ("ship_date_nulled", 0)],
    "sales_invalid_int_dates": [("sls_order_dt", 0, 1), ("sls_order_dt", 20200230, 1), ("sls_order_dt", 2022010, 1)],
    "key_violations_all": [("crm_cust_info", "1", 2), ("crm_cust_info", None, 2)],
    "fact_missing_customers": [
        ("SO4", None, None, D(2022, 1, 5), D(2022, 1, 1), D(2022, 1, 2), 0, 0, 4),
        ("SO5", None, None, None, None, None, 10, 2, 5)],
    "fact_missing_products": [
        ("SO4", None, None, D(2022, 1, 5), D(2022, 1, 1), D(2022, 1, 2), 0, 0, 4),
        ("SO5", None, None, None, None, None, 10, 2, 5)],
    "sales_repair_preview": [
        (-4, 0, 4, 0, 4), (5, 2000000000, 3, None, 3), (7, 1, -7, 7, 7), (8, 2, 5, 10, 5), (9, 3, None, 9, 3),
        (None, 2, 5, 10, 5)],
    "cust_gender_values": [(" f ", 1), ("F", 3), ("M", 1), (None, 1)],
    "loc_country_values": [(" ", 1), (" France ", 1), ("DE", 1), ("usa", 1)],
    "cust_untrimmed_names": [
        (1, "CK1", " Ann ", "Lee", "m", " f ", D(2020, 1, 1)), (1, "CK1", "Anna", "Lee ", "S", "M", D(2021, 1, 1))],
    "prd_untrimmed_names": [(10, "AB-CD-P1", " Bike", 5, "R ", D(2020, 1, 1), D(2019, 1, 1))],
    "cat_untrimmed_text": [("AB_CD", " Bikes", "Road", "Yes"), ("ZZ_XX", "Gone", "None ", "yes")],
    "prd_line_values": [("R ", 1), ("X", 1), ("r", 1)],
    "cat_maintenance_values": [("Yes", 1), ("yes", 1)],
    "orphan_keys_report": [
        ("demographics_customers", "child_orphans", 1), ("demographics_customers", "parent_unused", 1),
        ("locations_customers", "child_orphans", 1), ("locations_customers", "parent_unused", 0),
        ("products_categories", "child_orphans", 1), ("products_categories", "parent_unused", 1),
        ("sales_products", "child_orphans", 2), ("sales_products", "parent_unused", 0),
        ("sales_customers", "child_orphans", 2), ("sales_customers", "parent_unused", 0)],
}

LOADED = dt.datetime(2025, 1, 1)

# Jobs that apply one rule to a whole table.
STEPS = {
    "audit_stamp": [("AB_CD", " Bikes", "Road", "Yes", LOADED), ("ZZ_XX", "Gone", "None ", "yes", LOADED)],
    "coded_value_domain": [
        ("cst_gndr", " f ", 1), ("cst_gndr", "F", 3), ("cst_gndr", "M", 1), ("cst_gndr", None, 1),
        ("cst_marital_status", "Married", 1), ("cst_marital_status", "S", 4), ("cst_marital_status", "m", 1)],
    "convert_int_dates": [
        ("SO1", D(2021, 3, 1), D(2021, 3, 2), D(2021, 3, 3)), ("SO1", D(2021, 3, 1), D(2021, 3, 2), D(2021, 3, 3)),
        ("SO2", None, D(2020, 3, 1), D(2020, 3, 2)), ("SO3", None, D(2020, 1, 1), D(2020, 1, 2)),
        ("SO4", D(2022, 1, 5), D(2022, 1, 1), D(2022, 1, 2)), ("SO5", None, None, None),
        ("SO6", D(2022, 1, 1), D(2022, 1, 2), D(2022, 1, 3))],
    "current_product_rows": [
        (11, "AB_CD", "P1", "Bike", 0, "Road", D(2021, 1, 1), None, LOADED),
        (12, "ZZ_ZZ", "P2", "Cap", -1, "n/a", D(2020, 1, 1), None, LOADED)],
    "decode_codes": [
        (1, "S", "Single", "M", "Male"), (1, "m", "Married", " f ", "Female"), (2, "Married", "n/a", None, "n/a"),
        (3, "S", "Single", "F", "Female"), (None, "S", "Single", "F", "Female"),
        (None, "S", "Single", "F", "Female")],
    "drop_null_key_rows": [
        (1, "CK1", " Ann ", "Lee", "m", " f ", D(2020, 1, 1)), (1, "CK1", "Anna", "Lee ", "S", "M", D(2021, 1, 1)),
        (2, "CK2", "Bo", "\tX", "Married", None, D(2020, 5, 5)), (3, "CK3", "Cy", "Z", "S", "F", None)],
    "enrich_customers": [
        (1, "CK1", "Anna", "Lee", "Single", "Male", D(2021, 1, 1), D(1980, 1, 1), "Female"),
        (2, "CK2", "Bo", "\tX", "n/a", "n/a", D(2020, 5, 5), None, "Male"),
        (3, "CK3", "Cy", "Z", "Single", "Female", None, None, None)],
    "fill_default_cost": [(10, 5, 5), (11, None, 0), (12, -1, -1)],
    "full_refresh": [("AB_CD", " Bikes", "Road", "Yes"), ("ZZ_XX", "Gone", "None ", "yes")],
    "newest_customer_rows": [
        (1, "CK1", "Anna", "Lee ", "S", "M", D(2021, 1, 1)), (2, "CK2", "Bo", "\tX", "Married", None, D(2020, 5, 5)),
        (3, "CK3", "Cy", "Z", "S", "F", None)],
    "normalize_countries": [
        ("C-K-7", " ", "n/a"), ("CK-1", "DE", "Germany"), ("CK-2", "usa", "United States"),
        ("CK-3", " France ", "France")],
    "null_future_dates": [
        ("CK2", D(2030, 1, 1), None), ("NASCK1", D(1980, 1, 1), D(1980, 1, 1)),
        ("nasCK7", D(1900, 1, 1), D(1900, 1, 1))],
    "numbered_customers": [
        (1, 1, "CK1", "Anna", "Lee", "Single", "Male", D(2021, 1, 1)),
        (2, 2, "CK2", "Bo", "\tX", "n/a", "n/a", D(2020, 5, 5)), (3, 3, "CK3", "Cy", "Z", "Single", "Female", None)],
    "ordered_countries": [(" ", 1), (" France ", 1), ("DE", 1), ("usa", 1)],
    "product_end_dates": [
        (10, "AB-CD-P1", " Bike", 5, "R ", D(2020, 1, 1), D(2020, 12, 31)),
        (11, "AB-CD-P1", "Bike", None, "r", D(2021, 1, 1), None),
        (12, "ZZ-ZZ-P2", "Cap", -1, "X", D(2020, 1, 1), None)],
    "project_rename": [
        (1, "CK1", "Anna", "Lee", "Single", D(2021, 1, 1)), (2, "CK2", "Bo", "\tX", "n/a", D(2020, 5, 5)),
        (3, "CK3", "Cy", "Z", "Single", None)],
    "publish_view": [("AB_CD", " Bikes", "Road", "Yes", LOADED), ("ZZ_XX", "Gone", "None ", "yes", LOADED)],
    "repair_amount": [
        ("SO1", 10, 2, 5, 10), ("SO1", None, 2, 5, 10), ("SO2", 9, 3, None, 9), ("SO3", 7, 1, -7, 7),
        ("SO4", -4, 0, 4, 0), ("SO5", 8, 2, 5, 10), ("SO6", 5, 2000000000, 3, None)],
    "repair_price": [
        ("SO1", 10, 2, 5, 5), ("SO1", None, 2, 5, 5), ("SO2", 9, 3, None, 3), ("SO3", 7, 1, -7, 7),
        ("SO4", -4, 0, 4, 4), ("SO5", 8, 2, 5, 5), ("SO6", 5, 2000000000, 3, 3)],
    "sales_product_keys": [
        ("SO1", "P1", 2), ("SO1", "p1 ", 2), ("SO2", "P1", 2), ("SO3", "P2", 1), ("SO4", "P9", None),
        ("SO5", None, None), ("SO6", "P1", 2)],
    "source_precedence": [(1, "Male", "Female", "Male"), (2, "n/a", "Male", "Male"), (3, "Female", None, "Female")],
    "split_composite_key": [
        (10, "AB-CD-P1", "AB_CD", "P1"), (11, "AB-CD-P1", "AB_CD", "P1"), (12, "ZZ-ZZ-P2", "ZZ_ZZ", "P2")],
    "strip_key_prefix": [("CK2", "CK2"), ("NASCK1", "CK1"), ("nasCK7", "CK7")],
    "strip_key_separator": [("C-K-7", "CK7"), ("CK-1", "CK1"), ("CK-2", "CK2"), ("CK-3", "CK3")],
    "trim_text": [
        (1, "Ann", "Lee"), (1, "Anna", "Lee"), (2, "Bo", "\tX"), (3, "Cy", "Z"), (None, "No", "Id"),
        (None, "No", "Id")],
    "untrimmed_customer_names": [(1, " Ann ", "Lee")],
}


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=repr)


@pytest.mark.parametrize("name", sorted(SILVER))
def test_silver(spark, folder, name):
    assert _sorted(getattr(jobs, name)(spark, folder).drop("dwh_create_date").collect()) == _sorted(SILVER[name])


@pytest.mark.parametrize("name", sorted(OTHERS))
def test_rows(spark, folder, name):
    width = len(OTHERS[name][0]) if OTHERS[name] else None
    found = [tuple(r)[:width] for r in getattr(jobs, name)(spark, folder).collect()]
    if name == "sales_measure_violations":
        assert found == OTHERS[name]
    assert _sorted(found) == _sorted(OTHERS[name])


@pytest.mark.parametrize("name", sorted(STEPS))
def test_steps(spark, folder, name):
    found = [tuple(r) for r in getattr(steps, name)(spark, folder).collect()]
    if name == "ordered_countries":
        assert found == STEPS[name]
    assert _sorted(found) == _sorted(STEPS[name])


def test_repeated_rows_of_another_system_multiply_a_customer(spark):
    tables = {t: spark.createDataFrame(rows, BRONZE[t]) for t, rows in TABLES.items()}
    tables["erp_loc_a101"] = tables["erp_loc_a101"].union(spark.createDataFrame([("CK2", "FR")], "cid string, cntry string"))
    tables["erp_px_cat_g1v2"] = tables["erp_px_cat_g1v2"].union(tables["erp_px_cat_g1v2"])
    cleaned = silver.build_silver(tables)
    assert _sorted(checks.customer_join_fanout(cleaned, {}).collect()) == [(2, 2)]
    assert _sorted(checks.product_join_fanout(cleaned, {}).collect()) == [("P1", 2)]


def test_raw_keys_that_collapse_are_reported(spark):
    tables = {t: spark.createDataFrame(rows, BRONZE[t]) for t, rows in TABLES.items()}
    tables["erp_loc_a101"] = tables["erp_loc_a101"].union(spark.createDataFrame([("C-K1", "FR")], "cid string, cntry string"))
    found = profiles.key_normalization_collisions(tables).collect()
    assert [tuple(r) for r in found] == [("erp_loc_a101", "CK1", 2, 2)]


def test_fact_sales(spark, folder):
    found = [(r.order_number, r.product_key, r.customer_key, r.sales_amount)
             for r in jobs.fact_sales(spark, folder).collect()]
    assert _sorted(found) == _sorted([
        ("SO1", 2, 1, 10), ("SO1", 2, 1, 10), ("SO2", 2, 2, 9), ("SO3", 1, 3, 7), ("SO4", None, None, 0),
        ("SO5", None, None, 10), ("SO6", 2, 1, None)])
