"""Silver layer: one cleaned table per bronze table.

Each cleaner is a pure DataFrame transformation of its bronze table.  Only
customers and products shuffle (newest row per id, version end dates); the
other four are single projections.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.dates import int_to_date, null_after
from strata.functions.measures import repaired_amount, repaired_price
from strata.functions.text import (
    COUNTRY_ALIASES, CRM_GENDER_CODES, ERP_GENDER_CODES, MARITAL_CODES, PRODUCT_LINE_CODES,
    decode, fill_default, key_category, key_product, normalize_aliases, strip_chars, strip_prefix,
    trim_spaces)
from strata.operators.dedup import dedup_latest, drop_null_keys
from strata.operators.history import derive_end_dates

AS_OF = dt.date(2025, 1, 1)
LOAD_TS = dt.datetime(2025, 1, 1, 0, 0, 0)


def stamp(df: DataFrame, load_ts: dt.datetime = LOAD_TS) -> DataFrame:
    """Add the load time as ``dwh_create_date`` to every row.

    The wall-clock value is written as text and cast, so it is the same
    whatever the session or machine time zone.
    """
    text = load_ts.replace(tzinfo=None).isoformat(sep=" ")
    return df.withColumn("dwh_create_date", F.lit(text).cast("timestamp_ntz"))


def _newest_customers(raw: DataFrame, keys: list[str]) -> DataFrame:
    """One cleaned row per ``keys``; see ``clean_customers``."""
    latest = dedup_latest(
        drop_null_keys(raw, ["cst_id"]), keys, "cst_create_date",
        ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"])
    return latest.select(
        "cst_id", "cst_key",
        trim_spaces("cst_firstname").alias("cst_firstname"),
        trim_spaces("cst_lastname").alias("cst_lastname"),
        decode("cst_marital_status", MARITAL_CODES).alias("cst_marital_status"),
        decode("cst_gndr", CRM_GENDER_CODES).alias("cst_gndr"),
        "cst_create_date")


def clean_customers(raw: DataFrame, load_ts: dt.datetime = LOAD_TS) -> DataFrame:
    """Newest row per non-NULL ``cst_id``; names trimmed; marital status and gender decoded.

    Ties on the creation date go to the row smallest in key, names and codes.
    """
    return stamp(_newest_customers(raw, ["cst_id"]), load_ts)


def customer_states(raw: DataFrame) -> DataFrame:
    """The cleaned state of every customer on each of its creation dates, a missing date being one of them."""
    return _newest_customers(raw, ["cst_id", "cst_create_date"])


def clean_products(raw: DataFrame, load_ts: dt.datetime = LOAD_TS) -> DataFrame:
    """Every product version: end dates rebuilt per raw key, then the key split,
    the cost defaulted to 0 and the line code decoded.

    End dates are derived from the *raw* key before it is shortened, so two raw
    keys sharing a product number keep separate histories.
    """
    versions = derive_end_dates(raw, "prd_key", "prd_start_dt", "prd_end_dt", ["prd_id"])
    return stamp(versions.select(
        "prd_id",
        key_category("prd_key").alias("cat_id"),
        key_product("prd_key").alias("prd_key"),
        "prd_nm",
        fill_default("prd_cost", 0).alias("prd_cost"),
        decode("prd_line", PRODUCT_LINE_CODES).alias("prd_line"),
        "prd_start_dt", "prd_end_dt"), load_ts)


def clean_sales(raw: DataFrame, load_ts: dt.datetime = LOAD_TS, strict: bool = False,
                keep: tuple[str, ...] = ()) -> DataFrame:
    """Integer dates to dates; amount and price repaired from the raw values. Drops no rows.

    ``keep`` names extra input columns (such as the source file and line) to
    carry in front of the cleaned ones.
    """
    return stamp(raw.select(
        *keep,
        "sls_ord_num", "sls_prd_key", "sls_cust_id",
        int_to_date("sls_order_dt", strict).alias("sls_order_dt"),
        int_to_date("sls_ship_dt", strict).alias("sls_ship_dt"),
        int_to_date("sls_due_dt", strict).alias("sls_due_dt"),
        repaired_amount("sls_sales", "sls_quantity", "sls_price").alias("sls_sales"),
        "sls_quantity",
        repaired_price("sls_sales", "sls_quantity", "sls_price").alias("sls_price")), load_ts)


def clean_demographics(raw: DataFrame, as_of: dt.date = AS_OF,
                       load_ts: dt.datetime = LOAD_TS) -> DataFrame:
    """Strip the ``NAS`` key prefix, null future birth dates, decode gender."""
    return stamp(raw.select(
        strip_prefix("cid", "NAS").alias("cid"),
        null_after("bdate", as_of).alias("bdate"),
        decode("gen", ERP_GENDER_CODES).alias("gen")), load_ts)


def clean_locations(raw: DataFrame, load_ts: dt.datetime = LOAD_TS) -> DataFrame:
    """Remove dashes from customer keys; normalise country codes and spellings."""
    return stamp(raw.select(
        strip_chars("cid", "-").alias("cid"),
        normalize_aliases("cntry", COUNTRY_ALIASES).alias("cntry")), load_ts)


def clean_categories(raw: DataFrame, load_ts: dt.datetime = LOAD_TS) -> DataFrame:
    """Copy the categories unchanged."""
    return stamp(raw.select("id", "cat", "subcat", "maintenance"), load_ts)


def build_silver(bronze: dict[str, DataFrame], as_of: dt.date = AS_OF,
                 load_ts: dt.datetime = LOAD_TS) -> dict[str, DataFrame]:
    """All six silver tables, keyed by table name."""
    return {
        "crm_cust_info": clean_customers(bronze["crm_cust_info"], load_ts),
        "crm_prd_info": clean_products(bronze["crm_prd_info"], load_ts),
        "crm_sales_details": clean_sales(bronze["crm_sales_details"], load_ts),
        "erp_cust_az12": clean_demographics(bronze["erp_cust_az12"], as_of, load_ts),
        "erp_loc_a101": clean_locations(bronze["erp_loc_a101"], load_ts),
        "erp_px_cat_g1v2": clean_categories(bronze["erp_px_cat_g1v2"], load_ts),
    }
