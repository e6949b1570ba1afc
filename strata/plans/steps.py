"""Single-step jobs: one warehouse operator applied to the full tables.

Each job shows one building block of the pipelines on real data, for
inspection and for checking a rule in isolation.  Like every job, each takes
a session and the folder holding the bronze tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from strata.functions.dates import int_to_date, null_after
from strata.functions.measures import repaired_amount, repaired_price
from strata.functions.text import (
    COUNTRY_ALIASES, CRM_GENDER_CODES, MARITAL_CODES, decode, fill_default,
    key_category, key_product, normalize_aliases, prefer, rename, strip_chars, strip_prefix,
    trim_spaces)
from strata.operators import quality as q
from strata.operators.dedup import dedup_latest, drop_null_keys
from strata.operators.history import current_rows, derive_end_dates
from strata.operators.joins import enrich_left, lookup_keys
from strata.operators.keys import surrogate_key
from strata.plans import gold, silver
from strata.session import run_root
from strata.sources.schemas import conform
from strata.sources.tables import TableStore, read_all_bronze, read_bronze

CUSTOMERS, PRODUCTS, SALES = "crm_cust_info", "crm_prd_info", "crm_sales_details"
DEMOGRAPHICS, LOCATIONS, CATEGORIES = "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2"


def conform_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw customers in declared column order and types; over-wide strings nulled."""
    return conform(read_bronze(spark, folder, CUSTOMERS), CUSTOMERS, on_violation="null")


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Load raw categories into a stored table twice: the second load replaces the first."""
    store = TableStore(spark, run_root(spark, "refresh-table"))
    raw = read_bronze(spark, folder, CATEGORIES)
    store.full_refresh(raw, "bronze", CATEGORIES)
    store.full_refresh(raw, "bronze", CATEGORIES)
    return store.read("bronze", CATEGORIES)


def audit_stamp(spark: SparkSession, folder: str) -> DataFrame:
    """Raw categories stamped with the load time."""
    return silver.stamp(read_bronze(spark, folder, CATEGORIES))


def publish_view(spark: SparkSession, folder: str) -> DataFrame:
    """Store cleaned categories and publish them as the view ``silver_categories``."""
    store = TableStore(spark, run_root(spark, "view"))
    store.full_refresh(silver.clean_categories(read_bronze(spark, folder, CATEGORIES)),
                       "silver", CATEGORIES)
    store.publish_view("silver", CATEGORIES, "silver_categories")
    return spark.table("silver_categories")


def project_rename(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned customers with business column names, in business order."""
    cleaned = silver.clean_customers(read_bronze(spark, folder, CUSTOMERS))
    return cleaned.select(*rename({"cst_id": "customer_id", "cst_key": "customer_number",
                                   "cst_firstname": "first_name", "cst_lastname": "last_name",
                                   "cst_marital_status": "maritial_status",
                                   "cst_create_date": "create_date"}))


def drop_null_key_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw customers with a customer id."""
    return drop_null_keys(read_bronze(spark, folder, CUSTOMERS), ["cst_id"])


def trim_text(spark: SparkSession, folder: str) -> DataFrame:
    """Customer names with leading and trailing spaces removed."""
    raw = read_bronze(spark, folder, CUSTOMERS)
    return raw.select("cst_id", trim_spaces("cst_firstname").alias("cst_firstname"),
                      trim_spaces("cst_lastname").alias("cst_lastname"))


def decode_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Customer marital status and gender codes, raw and decoded."""
    raw = read_bronze(spark, folder, CUSTOMERS)
    return raw.select("cst_id", "cst_marital_status",
                      decode("cst_marital_status", MARITAL_CODES).alias("marital_status"),
                      "cst_gndr", decode("cst_gndr", CRM_GENDER_CODES).alias("gender"))


def normalize_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Location countries, raw and normalised."""
    raw = read_bronze(spark, folder, LOCATIONS)
    return raw.select("cid", "cntry",
                      normalize_aliases("cntry", COUNTRY_ALIASES).alias("country"))


def split_composite_key(spark: SparkSession, folder: str) -> DataFrame:
    """Product keys split into category id and product number."""
    raw = read_bronze(spark, folder, PRODUCTS)
    return raw.select("prd_id", "prd_key", key_category("prd_key").alias("cat_id"),
                      key_product("prd_key").alias("product_number"))


def strip_key_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Demographics customer keys without their NAS prefix."""
    raw = read_bronze(spark, folder, DEMOGRAPHICS)
    return raw.select("cid", strip_prefix("cid", "NAS").alias("customer_number"))


def strip_key_separator(spark: SparkSession, folder: str) -> DataFrame:
    """Location customer keys without dashes."""
    raw = read_bronze(spark, folder, LOCATIONS)
    return raw.select("cid", strip_chars("cid", "-").alias("customer_number"))


def fill_default_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Product costs with NULL made 0 (negative costs kept)."""
    raw = read_bronze(spark, folder, PRODUCTS)
    return raw.select("prd_id", "prd_cost", fill_default("prd_cost", 0).alias("cost"))


def convert_int_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Sales integer dates converted to dates (invalid ones NULL)."""
    raw = read_bronze(spark, folder, SALES)
    return raw.select("sls_ord_num", *[int_to_date(c).alias(c) for c in
                                       ("sls_order_dt", "sls_ship_dt", "sls_due_dt")])


def null_future_dates(spark: SparkSession, folder: str,
                      as_of: dt.date = silver.AS_OF) -> DataFrame:
    """Birth dates, NULL when after the reference date."""
    raw = read_bronze(spark, folder, DEMOGRAPHICS)
    return raw.select("cid", "bdate", null_after("bdate", as_of).alias("birthdate"))


def repair_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Sales amounts, raw and repaired."""
    raw = read_bronze(spark, folder, SALES)
    return raw.select("sls_ord_num", "sls_sales", "sls_quantity", "sls_price",
                      repaired_amount("sls_sales", "sls_quantity", "sls_price").alias("amount"))


def repair_price(spark: SparkSession, folder: str) -> DataFrame:
    """Sales unit prices, raw and repaired from the raw amount."""
    raw = read_bronze(spark, folder, SALES)
    return raw.select("sls_ord_num", "sls_sales", "sls_quantity", "sls_price",
                      repaired_price("sls_sales", "sls_quantity", "sls_price").alias("price"))


def source_precedence(spark: SparkSession, folder: str) -> DataFrame:
    """Customer gender from the CRM unless unknown there, then from the ERP."""
    s = silver.build_silver(read_all_bronze(spark, folder))
    joined = gold.enriched_customers(s[CUSTOMERS], s[DEMOGRAPHICS], s[LOCATIONS])
    return joined.select("cst_id", "cst_gndr", "gen", prefer("cst_gndr", "gen").alias("gender"))


def current_product_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned product versions that are still current."""
    return current_rows(silver.clean_products(read_bronze(spark, folder, PRODUCTS)),
                        "prd_end_dt")


def newest_customer_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw customer rows, newest per id."""
    return dedup_latest(drop_null_keys(read_bronze(spark, folder, CUSTOMERS), ["cst_id"]),
                        ["cst_id"], "cst_create_date",
                        ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status",
                         "cst_gndr"])


def product_end_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Raw product versions with end dates rebuilt from the next version's start."""
    return derive_end_dates(read_bronze(spark, folder, PRODUCTS), "prd_key", "prd_start_dt",
                            "prd_end_dt", ["prd_id"])


def numbered_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned customers numbered 1..N by id."""
    cleaned = silver.clean_customers(read_bronze(spark, folder, CUSTOMERS)).drop(
        "dwh_create_date")
    return surrogate_key(cleaned, "customer_key", ["cst_id"])


def enrich_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned customers left-joined to cleaned demographics on the customer key."""
    s = silver.build_silver(read_all_bronze(spark, folder))
    demo = s[DEMOGRAPHICS].select("cid", "bdate", "gen")
    return enrich_left(s[CUSTOMERS].drop("dwh_create_date"), "cst_key", (demo, "cid"))


def sales_product_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned sales lines with the product dimension's surrogate key."""
    s = silver.build_silver(read_all_bronze(spark, folder))
    products = gold.dim_products(s[PRODUCTS], s[CATEGORIES])
    return lookup_keys(s[SALES].select("sls_ord_num", "sls_prd_key"), products,
                       "sls_prd_key", "product_number", "product_key")


def coded_value_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw marital and gender codes of customers, with row counts."""
    return q.value_domains(read_bronze(spark, folder, CUSTOMERS),
                           ["cst_marital_status", "cst_gndr"])


def ordered_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Raw countries and their row counts, sorted ascending with NULL first."""
    counts = q.value_domain(read_bronze(spark, folder, LOCATIONS), "cntry")
    return q.ordered(counts, ["cntry"])


def untrimmed_customer_names(spark: SparkSession, folder: str) -> DataFrame:
    """Raw customers whose names start with a space (trailing spaces ignored)."""
    return q.untrimmed(read_bronze(spark, folder, CUSTOMERS), ["cst_firstname", "cst_lastname"],
                       leading_only=True).select("cst_id", "cst_firstname", "cst_lastname")
