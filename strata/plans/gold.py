"""Gold layer: the star schema of two dimensions and one sales fact.

Dimensions are numbered with gap-free surrogate keys (see
``strata.operators.keys``).  The fact looks its keys up in the very
dimension rows that are published, so every non-NULL key in the fact exists
in its dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.text import join_key, prefer, rename
from strata.operators.history import current_rows, join_as_of
from strata.operators.joins import enrich_left, lookup_keys
from strata.operators.keys import surrogate_key

CUSTOMER_COLUMNS = ["customer_id", "customer_number", "first_name", "last_name", "country",
                    "maritial_status", "gender", "birthdate", "create_date"]
PRODUCT_COLUMNS = ["product_id", "product_number", "product_name", "category_id", "category",
                   "subcategory", "maintenance", "cost", "product_line", "start_date"]


def enriched_customers(customers: DataFrame, demographics: DataFrame,
                       locations: DataFrame) -> DataFrame:
    """Silver customers left-joined to demographics and locations on the customer key.

    One row per customer x matching demographics row x matching location row.
    """
    return enrich_left(customers, "cst_key", (demographics.select("cid", "bdate", "gen"), "cid"),
                       (locations.select("cid", "cntry"), "cid"))


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame,
                  **key_options) -> DataFrame:
    """Customer dimension: CRM customers with ERP birth date, gender and country.

    Gender comes from the CRM unless it is unknown there, then from the ERP.
    """
    rows = enriched_customers(customers, demographics, locations).select(
        *rename({"cst_id": "customer_id", "cst_key": "customer_number", "cst_firstname": "first_name",
                 "cst_lastname": "last_name", "cntry": "country", "cst_marital_status": "maritial_status"}),
        prefer("cst_gndr", "gen").alias("gender"), *rename({"bdate": "birthdate", "cst_create_date": "create_date"}))
    return surrogate_key(rows, "customer_key", CUSTOMER_COLUMNS, **key_options)


def current_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions (NULL end date) left-joined to their category."""
    return with_categories(current_rows(products, "prd_end_dt"), categories)


def with_categories(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product versions left-joined to their category."""
    return enrich_left(products, "cat_id", (categories.select("id", "cat", "subcat", "maintenance"), "id"))


# Business names of a product version's columns.
_PRODUCT_NAMES = {
    "prd_id": "product_id", "prd_key": "product_number", "prd_nm": "product_name", "cat_id": "category_id",
    "cat": "category", "subcat": "subcategory", "maintenance": "maintenance", "prd_cost": "cost",
    "prd_line": "product_line", "prd_start_dt": "start_date"}


def dim_products(products: DataFrame, categories: DataFrame, **key_options) -> DataFrame:
    """Product dimension: current versions with category, numbered after the filter."""
    rows = current_products(products, categories).select(*rename(_PRODUCT_NAMES))
    order = ["start_date", "product_number", "product_id"] + [
        c for c in PRODUCT_COLUMNS if c not in ("start_date", "product_number", "product_id")]
    return surrogate_key(rows, "product_key", order, **key_options).select(
        "product_key", *PRODUCT_COLUMNS)


def dim_products_history(products: DataFrame, categories: DataFrame, **key_options) -> DataFrame:
    """Every product version, past and current, numbered and dated, for facts joined as of the order date."""
    rows = with_categories(products, categories).select(
        *rename(_PRODUCT_NAMES | {"prd_end_dt": "end_date"}))
    return surrogate_key(rows, "product_key", ["start_date", "product_number", "product_id"], **key_options)


def fact_sales_as_of_order(sales: DataFrame, history: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales fact whose product key names the product version valid on the order date."""
    dated = join_as_of(sales, join_key("sls_prd_key"), "sls_order_dt", history, join_key("product_number"),
                       "start_date", "end_date", ["product_key"])
    return _fact_columns(lookup_keys(dated, customers, "sls_cust_id", "customer_id", "customer_key",
                                     string_key=False, source=sales))


def fact_sales(sales: DataFrame, products: DataFrame, customers: DataFrame,
               product_columns: tuple[str, ...] = (), customer_columns: tuple[str, ...] = ()) -> DataFrame:
    """Sales fact: every silver sales line with both surrogate keys.

    The current product is used whatever the order date.  Reports name the
    dimension attributes that they group by; these come along with the keys,
    so no dimension is joined twice.
    """
    with_product = lookup_keys(sales, products, "sls_prd_key", "product_number", "product_key",
                               also=product_columns)
    with_customer = lookup_keys(with_product, customers, "sls_cust_id", "customer_id", "customer_key",
                                string_key=False, also=customer_columns, source=sales)
    return _fact_columns(with_customer, *product_columns, *customer_columns)


def _fact_columns(keyed: DataFrame, *more: str) -> DataFrame:
    return keyed.select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key", "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"), *more)


def build_gold(silver: dict[str, DataFrame], product_columns: tuple[str, ...] = (),
               customer_columns: tuple[str, ...] = (), **key_options) -> dict[str, DataFrame]:
    """The three gold tables from silver tables (dimensions not yet stored).

    The fact also carries the named dimension attributes.
    """
    customers = dim_customers(silver["crm_cust_info"], silver["erp_cust_az12"],
                              silver["erp_loc_a101"], **key_options)
    products = dim_products(silver["crm_prd_info"], silver["erp_px_cat_g1v2"], **key_options)
    return {"dim_customers": customers, "dim_products": products,
            "fact_sales": fact_sales(silver["crm_sales_details"], products, customers,
                                     product_columns, customer_columns)}
