"""Runnable jobs: each takes a session and the folder holding the bronze tables
(``<folder>/<table>.parquet``) and returns its result as a DataFrame.

These are the warehouse's entry points; every job reads the full tables.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.dependencies import dependencies
from strata.operators.profile import union_all
from strata.plans import checks, customers, gold, loads, merges, profiles, purchases, reports, silver, stock, trends
from strata.session import run_root
from strata.sources import extracts
from strata.sources.tables import EXTRACT_LINES_SCHEMA, TableStore, read_all_bronze, read_bronze, read_table

# Later months have only arrived in part.
HISTORY_END = dt.date(2024, 12, 1)


def _silver(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return silver.build_silver(read_all_bronze(spark, folder))


def silver_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned CRM customers, newest row per id."""
    return silver.clean_customers(read_bronze(spark, folder, "crm_cust_info"))


def silver_products(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned product versions with rebuilt end dates."""
    return silver.clean_products(read_bronze(spark, folder, "crm_prd_info"))


def silver_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned sales lines with dates converted and measures repaired."""
    return silver.clean_sales(read_bronze(spark, folder, "crm_sales_details"))


def silver_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned ERP demographics."""
    return silver.clean_demographics(read_bronze(spark, folder, "erp_cust_az12"))


def silver_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned ERP locations."""
    return silver.clean_locations(read_bronze(spark, folder, "erp_loc_a101"))


def silver_categories(spark: SparkSession, folder: str) -> DataFrame:
    """ERP categories with the load stamp."""
    return silver.clean_categories(read_bronze(spark, folder, "erp_px_cat_g1v2"))


def dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Gold customer dimension."""
    s = _silver(spark, folder)
    return gold.dim_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    """Gold product dimension."""
    s = _silver(spark, folder)
    return gold.dim_products(s["crm_prd_info"], s["erp_px_cat_g1v2"])


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Gold sales fact."""
    return gold.build_gold(_silver(spark, folder))["fact_sales"]


# ------------------------------------------------------------- quality checks

def _bronze_silver(spark: SparkSession, folder: str):
    bronze = read_all_bronze(spark, folder)
    return bronze, silver.build_silver(bronze)


def _check_job(name: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        bronze, cleaned = _bronze_silver(spark, folder)
        return checks.BRONZE_CHECKS[name](bronze, cleaned)
    job.__name__ = name
    job.__doc__ = checks.BRONZE_CHECKS[name].__doc__
    return job


def _gold_check_job(name: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        cleaned = _silver(spark, folder)
        star = gold.build_gold(cleaned) if name in checks.FACT_CHECKS else {}
        return checks.GOLD_CHECKS[name](cleaned, star)
    job.__name__ = name
    job.__doc__ = checks.GOLD_CHECKS[name].__doc__
    return job


cust_key_violations = _check_job("cust_key_violations")
cust_untrimmed_names = _check_job("cust_untrimmed_names")
cust_gender_values = _check_job("cust_gender_values")
prd_untrimmed_names = _check_job("prd_untrimmed_names")
prd_cost_null_or_negative = _check_job("prd_cost_null_or_negative")
prd_line_values = _check_job("prd_line_values")
prd_date_order_violations = _check_job("prd_date_order_violations")
sales_unknown_products = _check_job("sales_unknown_products")
sales_invalid_order_dates = _check_job("sales_invalid_order_dates")
sales_date_order_violations = _check_job("sales_date_order_violations")
sales_measure_violations = _check_job("sales_measure_violations")
sales_repair_preview = _check_job("sales_repair_preview")
demo_birthdate_out_of_range = _check_job("demo_birthdate_out_of_range")
demo_gender_values = _check_job("demo_gender_values")
loc_unknown_customers = _check_job("loc_unknown_customers")
loc_country_values = _check_job("loc_country_values")
cat_unused_categories = _check_job("cat_unused_categories")
prd_unknown_categories = _check_job("prd_unknown_categories")
cat_untrimmed_text = _check_job("cat_untrimmed_text")
cat_category_values = _check_job("cat_category_values")
cat_subcategory_values = _check_job("cat_subcategory_values")
cat_maintenance_values = _check_job("cat_maintenance_values")

customer_join_fanout = _gold_check_job("customer_join_fanout")
gender_source_conflicts = _gold_check_job("gender_source_conflicts")
product_join_fanout = _gold_check_job("product_join_fanout")
fact_missing_customers = _gold_check_job("fact_missing_customers")
fact_missing_products = _gold_check_job("fact_missing_products")


def bronze_quality_suite(spark: SparkSession, folder: str) -> DataFrame:
    """All bronze and silver checks in one run; findings stored below a fresh run folder.

    The cleaned customer and product keys that several checks compare against
    are materialised once instead of being rebuilt by each check.
    """
    bronze, cleaned = _bronze_silver(spark, folder)
    for table in ("crm_cust_info", "crm_prd_info"):
        cleaned[table] = cleaned[table].checkpoint()
    return checks.bronze_quality_suite(spark, bronze, cleaned,
                                       f"{run_root(spark, 'checks')}/bronze_checks")


def gold_integration_suite(spark: SparkSession, folder: str) -> DataFrame:
    """The five gold integration checks in one run; findings stored below a run folder."""
    cleaned = _silver(spark, folder)
    return checks.gold_integration_suite(spark, cleaned, gold.build_gold(cleaned),
                                         f"{run_root(spark, 'checks')}/gold_checks")


# ------------------------------------------------------------------- profiles

def value_domain_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw values of every coded column, with row counts."""
    return profiles.value_domain_profile(read_all_bronze(spark, folder))


def untrimmed_text_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Leading and trailing spaces counted in every raw string column."""
    return profiles.untrimmed_text_scan(read_all_bronze(spark, folder))


def key_violations_all(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated or NULL natural keys of every raw table."""
    return profiles.key_violations_all(read_all_bronze(spark, folder))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and NULLs of every raw column."""
    return profiles.null_profile(read_all_bronze(spark, folder))


def approx_distinct_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct values of every raw column (exact when small)."""
    return profiles.approx_distinct_profile(read_all_bronze(spark, folder))


def column_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    """Which columns of each raw table determine others, and in how many rows they don't."""
    return union_all([dependencies(df).select(F.lit(table).alias("table_name"), "*")
                      for table, df in read_all_bronze(spark, folder).items()])


def conform_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Raw string values wider than their declared column width."""
    return profiles.conform_schema(read_all_bronze(spark, folder))


def orphan_keys_report(spark: SparkSession, folder: str) -> DataFrame:
    """Unmatched rows both ways for every relationship of the silver tables."""
    return profiles.orphan_keys_report(_silver(spark, folder))


def key_normalization_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned keys that several raw keys collapse into."""
    return profiles.key_normalization_collisions(read_all_bronze(spark, folder))


# -------------------------------------------------------------------- reports

def _star(spark: SparkSession, folder: str, **attributes) -> dict[str, DataFrame]:
    return gold.build_gold(_silver(spark, folder), **attributes)


def sales_by_year_country_category(spark: SparkSession, folder: str) -> DataFrame:
    """Sales by order year, customer country and product category over the star."""
    g = _star(spark, folder, product_columns=("category",), customer_columns=("country",))
    return reports.sales_by_year_country_category(g["fact_sales"], g["dim_customers"],
                                                  g["dim_products"])


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Sales and customers by year, country, category and product line, with all subtotals."""
    g = _star(spark, folder, product_columns=("category", "product_line"), customer_columns=("customer_id", "country"))
    return reports.sales_cube(g["fact_sales"])


def price_period_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Versions of a product under two categories that are valid at the same time."""
    return reports.overlapping_prices(silver_products(spark, folder))


def sales_forecast_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales expected per category for the next quarter, with the error on the last one."""
    fact = _star(spark, folder, product_columns=("category",))["fact_sales"]
    return trends.category_forecasts(fact, dt.date(2024, 9, 1), HISTORY_END)


def sales_level_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Months in which a category's monthly sales move to a lasting new level."""
    return trends.category_levels(_star(spark, folder, product_columns=("category",))["fact_sales"], HISTORY_END)


def monthly_sales_by_product_line(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales, quantity, orders and customers per product line."""
    g = _star(spark, folder, product_columns=("product_line",))
    return reports.monthly_sales_by_product_line(g["fact_sales"], g["dim_products"])


def customer_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, lines, amount and first/last order date of every gold customer."""
    g = _star(spark, folder)
    return reports.customer_sales_summary(g["dim_customers"], g["fact_sales"])


def top_products_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Ten best-selling current products per category."""
    g = _star(spark, folder)
    return reports.top_products_by_category(g["fact_sales"], g["dim_products"])


def approx_sales_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th-percentile line amount per category."""
    g = _star(spark, folder, product_columns=("category",))
    return reports.approx_sales_quantiles(g["fact_sales"], g["dim_products"])


def approx_monthly_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct buying customers per order month."""
    return reports.approx_monthly_customers(
        silver.clean_sales(read_bronze(spark, folder, "crm_sales_details")))


def sales_repair_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Lines changed by each silver sales rule."""
    return reports.sales_repair_audit(read_bronze(spark, folder, "crm_sales_details"))


def sales_invalid_int_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid integer dates of the three raw sales date columns."""
    return reports.sales_invalid_int_dates(read_bronze(spark, folder, "crm_sales_details"))


def sales_late_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders dated weeks or more before the orders numbered around them."""
    return reports.late_orders(
        silver.clean_sales(read_bronze(spark, folder, "crm_sales_details")))


def product_version_at_order(spark: SparkSession, folder: str) -> DataFrame:
    """Each sales line with the product version valid on its order date and the margin."""
    return reports.product_version_at_order(
        silver.clean_sales(read_bronze(spark, folder, "crm_sales_details")),
        silver.clean_products(read_bronze(spark, folder, "crm_prd_info")))


# ---------------------------------------------------------- loads and merges

def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "extract_lines")


def _store(spark: SparkSession, label: str, warehouse: str | None = None) -> TableStore:
    """The lasting warehouse below ``warehouse``, or a new one for this run."""
    return TableStore(spark, warehouse or run_root(spark, label))


def _stored_bronze(spark: SparkSession, folder: str, store: TableStore) -> dict[str, DataFrame]:
    """The bronze tables that the warehouse holds; those it lacks come from the folder."""
    return {t: store.read("bronze", t) if store.exists("bronze", t) else df
            for t, df in read_all_bronze(spark, folder).items()}


def load_bronze(spark: SparkSession, folder: str, warehouse: str | None = None, files: str | None = None) -> DataFrame:
    """Load every delivered file into its bronze table; per-file read/loaded/rejected counts.

    ``files`` names a folder of CSV files; without it, the lines of the
    folder's ``extract_lines`` table are loaded.
    """
    lines = extracts.read_files(spark, files) if files else _lines(spark, folder)
    return loads.load_bronze(spark, lines, _store(spark, "bronze", warehouse))


def csv_bulk_load(spark: SparkSession, folder: str) -> DataFrame:
    """Typed bronze sales rows parsed from every delivered sales file, with their source."""
    lines = _lines(spark, folder)
    sales = lines.where(extracts.target_table("file_name") == "crm_sales_details")
    return extracts.typed_rows(extracts.classify(sales), "crm_sales_details", keep_source=True)


def csv_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every malformed delivered line with the reason it was rejected."""
    return extracts.quarantine(extracts.classify(_lines(spark, folder)))


def reconcile_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered data rows against loaded rows, per bronze table."""
    store = _store(spark, "bronze")
    loads.load_bronze(spark, _lines(spark, folder), store)
    return loads.reconcile_row_counts(spark, store)


def load_silver(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Rebuild the six silver tables from bronze; rows written per table."""
    store = _store(spark, "silver", warehouse)
    return loads.load_silver(spark, _stored_bronze(spark, folder, store), store)


def publish_gold(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Load silver, store the dimensions and the fact, publish three views."""
    store = _store(spark, "gold", warehouse)
    loads.load_silver(spark, _stored_bronze(spark, folder, store), store)
    return loads.publish_gold(spark, store)


def warehouse_refresh(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Full refresh: silver, gold, both quality suites; row counts per table."""
    store = _store(spark, "refresh", warehouse)
    return loads.warehouse_refresh(spark, _stored_bronze(spark, folder, store), store, run_id=uuid.uuid4().hex)


def delivery_to_gold(spark: SparkSession, folder: str, warehouse: str | None = None,
                     files: str | None = None) -> DataFrame:
    """Take delivered files through bronze, silver and gold; the sales as one flat table.

    ``files`` names a folder of CSV files; without it, the lines of the
    folder's ``extract_lines`` table are delivered.
    """
    lines = extracts.read_files(spark, files) if files else _lines(spark, folder)
    return loads.delivery_to_gold(spark, read_all_bronze(spark, folder), lines, _store(spark, "delivery", warehouse))


def refresh_restart(spark: SparkSession, folder: str) -> DataFrame:
    """A refresh stopped after three silver tables, then rerun with the same run id.

    The rerun skips the tables the stopped run had already switched and ends
    in the same state as one uninterrupted refresh.
    """
    bronze = read_all_bronze(spark, folder)
    store = _store(spark, "restart")
    run_id = uuid.uuid4().hex
    stop_after = loads.SILVER_STEPS[2]

    def stop(layer: str, table: str, seconds: float) -> None:
        if layer == "silver" and table == stop_after:
            raise loads.StopRefresh(f"stopped after {layer}.{table}")

    try:
        loads.warehouse_refresh(spark, bronze, store, run_id=run_id, on_table=stop)
    except loads.StopRefresh:
        pass
    return loads.warehouse_refresh(spark, bronze, store, run_id=run_id)


def customer_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the delivered customer files into the stored silver customers."""
    delivered = merges.delivered_rows(_lines(spark, folder), "crm_cust_info")
    return merges.customer_upsert(spark, read_bronze(spark, folder, "crm_cust_info"),
                                  delivered, _store(spark, "customers"))


def product_history_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the delivered product versions into the stored silver product history."""
    delivered = merges.delivered_rows(_lines(spark, folder), "crm_prd_info")
    return merges.product_history_merge(spark, read_bronze(spark, folder, "crm_prd_info"),
                                        delivered, _store(spark, "products"))


def sales_incremental_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append the delivered sales files to silver sales, each exactly once."""
    return merges.sales_incremental_append(
        spark, read_bronze(spark, folder, "crm_sales_details"), _lines(spark, folder),
        run_root(spark, "sales"))


def delivery_reconciliation_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Append all further delivered sales files, then compare each file with its silver rows."""
    lines = spark.read.schema(EXTRACT_LINES_SCHEMA).parquet(f"{folder.rstrip('/')}/sales_deliveries.parquet")
    log = merges.SalesAppendLog(spark, run_root(spark, "sales"))
    log.ensure_base(read_bronze(spark, folder, "crm_sales_details"), silver.LOAD_TS)
    log.append(lines)
    return merges.delivery_reconciliation(log, lines)


def customer_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Every cleaned customer attribute that the delivered files change, with old and new value."""
    return merges.customer_changes(silver_customers(spark, folder), customer_upsert(spark, folder))


def customer_keys_kept(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Customer dimension after the delivered files, in which known customers keep their surrogate keys."""
    delivered = merges.delivered_rows(_lines(spark, folder), "crm_cust_info")
    return merges.customers_with_kept_keys(spark, read_bronze(spark, folder, "crm_cust_info"), delivered,
                                           _store(spark, "customer-keys", warehouse))


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every state of each customer, raw and delivered, with its period of validity."""
    return merges.customer_history(read_bronze(spark, folder, "crm_cust_info"),
                                   merges.delivered_rows(_lines(spark, folder), "crm_cust_info"))


# ------------------------------------------------- product history and customers

def dim_products_history(spark: SparkSession, folder: str) -> DataFrame:
    """Product dimension with every version and its validity dates."""
    s = _silver(spark, folder)
    return gold.dim_products_history(s["crm_prd_info"], s["erp_px_cat_g1v2"])


def fact_sales_as_of_order(spark: SparkSession, folder: str) -> DataFrame:
    """Sales fact keyed to the product version valid on the order date."""
    s = _silver(spark, folder)
    return gold.fact_sales_as_of_order(
        s["crm_sales_details"], gold.dim_products_history(s["crm_prd_info"], s["erp_px_cat_g1v2"]),
        gold.dim_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"]))


def customer_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Customers that keep buying, month by month after their first order."""
    return customers.retention_cohorts(silver_sales(spark, folder))


def customer_value_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and amount scores of every customer."""
    return customers.value_scores(silver_sales(spark, folder), silver.AS_OF)


def customer_match_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Customers that ERP keys without a match may mean, one typing error away."""
    s = _silver(spark, folder)
    return customers.match_candidates(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Products bought in the same order, and how much more often than by chance."""
    return customers.bought_together(silver_sales(spark, folder))


def purchase_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Two or three products that many customers buy one after the other."""
    return purchases.purchase_sequences(silver_sales(spark, folder))


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Ten products per customer that they are likeliest to buy next."""
    return purchases.product_recommendations(silver_sales(spark, folder), dt.date(2024, 9, 1), HISTORY_END)


def repurchase_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each customer is to buy in the next three months."""
    return customers.repurchase_scores(silver_sales(spark, folder))


def stock_cover_report(spark: SparkSession, folder: str) -> DataFrame:
    """Days each product's stock will last at the rate of sales of the last 90 days."""
    return stock.stock_cover(read_table(spark, folder, "stock_levels"), silver_sales(spark, folder),
                             HISTORY_END - dt.timedelta(1))
