"""The warehouse's named data-quality checks and the suites that run them.

Bronze checks read raw tables (three of them compare against cleaned silver
keys); gold checks read the joined silver tables and the star schema.  Each
check returns its offending rows.  The suites run every check in one job,
store each check's rows below a run folder and report how many each found.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import is_invalid_int_date
from strata.functions.measures import measure_violation
from strata.functions.text import join_key, prefer, strip_chars
from strata.operators import quality as q
from strata.operators.joins import orphans_not_in, outside_reference, unmatched
from strata.plans.gold import current_products, enriched_customers
from strata.plans.silver import AS_OF

OLDEST_BIRTHDATE = dt.date(1924, 1, 1)

Tables = dict[str, DataFrame]


# ---------------------------------------------------------------- bronze checks

def cust_key_violations(bronze: Tables, silver: Tables) -> DataFrame:
    """Customer ids that repeat or are NULL, with row counts: silver keeps one row per id."""
    return q.key_violations(bronze["crm_cust_info"], ["cst_id"])


def cust_untrimmed_names(bronze: Tables, silver: Tables) -> DataFrame:
    """Customers whose first or last name has leading or trailing spaces."""
    return q.untrimmed(bronze["crm_cust_info"], ["cst_firstname", "cst_lastname"])


def cust_gender_values(bronze: Tables, silver: Tables) -> DataFrame:
    """Distinct raw customer gender codes with row counts, to review the decoding."""
    return q.value_domain(bronze["crm_cust_info"], "cst_gndr")


def prd_untrimmed_names(bronze: Tables, silver: Tables) -> DataFrame:
    """Products whose name has leading or trailing spaces."""
    return q.untrimmed(bronze["crm_prd_info"], ["prd_nm"])


def prd_cost_null_or_negative(bronze: Tables, silver: Tables) -> DataFrame:
    """Products whose cost is NULL or negative (silver defaults NULL to 0)."""
    return q.null_or_negative(bronze["crm_prd_info"], "prd_cost")


def prd_line_values(bronze: Tables, silver: Tables) -> DataFrame:
    """Distinct raw product line codes with row counts, to review the decoding."""
    return q.value_domain(bronze["crm_prd_info"], "prd_line")


def prd_date_order_violations(bronze: Tables, silver: Tables) -> DataFrame:
    """Product versions whose reported end date precedes their start date."""
    return q.out_of_order(bronze["crm_prd_info"], "prd_start_dt", ["prd_end_dt"])


def sales_unknown_products(bronze: Tables, silver: Tables) -> DataFrame:
    """Sales lines whose product number is NOT IN the cleaned product keys."""
    return orphans_not_in(bronze["crm_sales_details"], join_key("sls_prd_key"),
                          silver["crm_prd_info"], join_key("prd_key"))


def sales_invalid_order_dates(bronze: Tables, silver: Tables) -> DataFrame:
    """Sales lines whose integer order date is <= 0 or not eight digits."""
    return q.invalid_int_dates(bronze["crm_sales_details"], "sls_order_dt").select(
        "sls_ord_num", "sls_prd_key", "sls_order_dt")


def sales_date_order_violations(bronze: Tables, silver: Tables) -> DataFrame:
    """Sales lines ordered after their shipping or due date."""
    return q.out_of_order(bronze["crm_sales_details"], "sls_order_dt",
                          ["sls_ship_dt", "sls_due_dt"])


def sales_measure_violations(bronze: Tables, silver: Tables) -> DataFrame:
    """Amount, quantity and price of lines breaking amount = quantity x price, sorted."""
    cols = ["sls_sales", "sls_quantity", "sls_price"]
    bad = q.measure_violations(bronze["crm_sales_details"], *cols).select(*cols)
    return q.ordered(bad, cols)


def sales_repair_preview(bronze: Tables, silver: Tables) -> DataFrame:
    """Distinct raw and repaired amount and price of the lines failing the measure check."""
    preview = q.repair_preview(bronze["crm_sales_details"], "sls_sales", "sls_quantity",
                               "sls_price")
    return q.ordered(preview, ["sls_sales", "sls_quantity", "sls_price"])


def demo_birthdate_out_of_range(bronze: Tables, silver: Tables,
                                as_of: dt.date = AS_OF) -> DataFrame:
    """Distinct birth dates before 1924-01-01 or after the reference date."""
    return q.out_of_range(bronze["erp_cust_az12"], "bdate", OLDEST_BIRTHDATE, as_of)


def demo_gender_values(bronze: Tables, silver: Tables) -> DataFrame:
    """Distinct raw ERP gender values with row counts, to review the decoding."""
    return q.value_domain(bronze["erp_cust_az12"], "gen")


def loc_unknown_customers(bronze: Tables, silver: Tables) -> DataFrame:
    """Location rows whose dash-free customer key is NOT IN the cleaned customer keys."""
    return orphans_not_in(bronze["erp_loc_a101"], join_key(strip_chars("cid", "-")),
                          silver["crm_cust_info"], join_key("cst_key"))


def loc_country_values(bronze: Tables, silver: Tables) -> DataFrame:
    """Distinct raw countries with row counts, sorted, to review the normalisation."""
    return q.ordered(q.value_domain(bronze["erp_loc_a101"], "cntry"), ["cntry"])


def cat_unused_categories(bronze: Tables, silver: Tables) -> DataFrame:
    """Category rows whose id is NOT IN the category ids of cleaned products."""
    return orphans_not_in(bronze["erp_px_cat_g1v2"], join_key("id"),
                          silver["crm_prd_info"], join_key("cat_id"))


def prd_unknown_categories(bronze: Tables, silver: Tables) -> DataFrame:
    """Cleaned product versions whose category id has no category row."""
    return unmatched(silver["crm_prd_info"], join_key("cat_id"),
                     bronze["erp_px_cat_g1v2"], join_key("id")).select(
        "prd_id", "prd_key", "cat_id", "prd_start_dt", "prd_end_dt")


def cat_untrimmed_text(bronze: Tables, silver: Tables) -> DataFrame:
    """Category rows whose category, subcategory or maintenance has stray spaces."""
    return q.untrimmed(bronze["erp_px_cat_g1v2"], ["cat", "subcat", "maintenance"])


def cat_category_values(bronze: Tables, silver: Tables) -> DataFrame:
    """Distinct raw category values with row counts."""
    return q.value_domain(bronze["erp_px_cat_g1v2"], "cat")


def cat_subcategory_values(bronze: Tables, silver: Tables) -> DataFrame:
    """Distinct raw subcategory values with row counts."""
    return q.value_domain(bronze["erp_px_cat_g1v2"], "subcat")


def cat_maintenance_values(bronze: Tables, silver: Tables) -> DataFrame:
    """Distinct raw maintenance flags with row counts."""
    return q.value_domain(bronze["erp_px_cat_g1v2"], "maintenance")


BRONZE_CHECKS: dict[str, Callable[[Tables, Tables], DataFrame]] = {
    f.__name__: f for f in [
        cust_key_violations, cust_untrimmed_names, cust_gender_values,
        prd_untrimmed_names, prd_cost_null_or_negative, prd_line_values,
        prd_date_order_violations, sales_unknown_products, sales_invalid_order_dates,
        sales_date_order_violations, sales_measure_violations, sales_repair_preview,
        demo_birthdate_out_of_range, demo_gender_values, loc_unknown_customers,
        loc_country_values, cat_unused_categories, prd_unknown_categories,
        cat_untrimmed_text, cat_category_values, cat_subcategory_values,
        cat_maintenance_values]}


# ------------------------------------------------------------------ gold checks

def customer_join_fanout(silver: Tables, gold: Tables) -> DataFrame:
    """Customer ids repeated after enrichment with demographics and locations."""
    joined = enriched_customers(silver["crm_cust_info"], silver["erp_cust_az12"],
                                silver["erp_loc_a101"])
    return q.fanout(joined, ["cst_id"])


def gender_source_conflicts(silver: Tables, gold: Tables) -> DataFrame:
    """Distinct CRM gender, ERP gender and resolved gender combinations."""
    joined = enriched_customers(silver["crm_cust_info"], silver["erp_cust_az12"],
                                silver["erp_loc_a101"])
    return q.source_conflicts(joined, "cst_gndr", "gen", prefer("cst_gndr", "gen"), ("crm_gender", "erp_gender", "gender"))


def product_join_fanout(silver: Tables, gold: Tables) -> DataFrame:
    """Product numbers repeated among current products joined to categories."""
    return q.fanout(current_products(silver["crm_prd_info"], silver["erp_px_cat_g1v2"]),
                    ["prd_key"])


def fact_missing_customers(silver: Tables, gold: Tables) -> DataFrame:
    """Sales facts whose customer key is NULL or absent from the customer dimension."""
    return unmatched(gold["fact_sales"], F.col("customer_key"),
                     gold["dim_customers"], F.col("customer_key"))


def fact_missing_products(silver: Tables, gold: Tables) -> DataFrame:
    """Sales facts whose product key is NULL or absent from the product dimension."""
    return unmatched(gold["fact_sales"], F.col("product_key"),
                     gold["dim_products"], F.col("product_key"))


GOLD_CHECKS: dict[str, Callable[[Tables, Tables], DataFrame]] = {
    f.__name__: f for f in [
        customer_join_fanout, gender_source_conflicts, product_join_fanout,
        fact_missing_customers, fact_missing_products]}

# The gold checks that read the star itself; the others only need silver tables.
FACT_CHECKS = ("fact_missing_customers", "fact_missing_products")


# ----------------------------------------------------------------------- suites

def run_suite(spark: SparkSession, checks: dict[str, Callable[[], DataFrame]],
              folder: str, parallelism: int = 4) -> DataFrame:
    """Store each check's offending rows in ``<folder>/<check>`` and report their counts.

    ``folder`` must be new: findings are written, never overwritten.  Each
    count is observed while its rows are written, so the report and the
    stored findings always agree without a second pass.  Checks are
    independent, so a few run at once and keep the cluster busy while small
    checks finish.
    """
    def run(name: str) -> tuple[str, int]:
        observed = Observation(f"check_{name}")
        rows = checks[name]().observe(observed, F.count(F.lit(1)).alias("n_rows"))
        rows.write.mode("errorifexists").parquet(f"{folder.rstrip('/')}/{name}")
        return name, int(observed.get["n_rows"])

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        counts = list(pool.map(run, checks))
    return spark.createDataFrame(counts, "check_name string, n_rows bigint")


# Sales checks that only keep rows matching a row-level predicate.
SALES_ROW_CHECKS = ("sales_invalid_order_dates", "sales_date_order_violations",
                    "sales_measure_violations", "sales_repair_preview")


def suspect_sales(sales: DataFrame) -> DataFrame:
    """Sales lines that any row-level sales check could report (a superset of each)."""
    return sales.where(
        is_invalid_int_date("sls_order_dt")
        | q.out_of_order_condition("sls_order_dt", ["sls_ship_dt", "sls_due_dt"])
        | measure_violation("sls_sales", "sls_quantity", "sls_price"))


def bronze_quality_suite(spark: SparkSession, bronze: Tables, silver: Tables,
                         folder: str) -> DataFrame:
    """Run every bronze and silver check; store each one's rows below ``folder``.

    The sales table is the largest input: the row-level sales checks share
    one scan that keeps only suspect lines (materialised once), and each of
    them re-applies its own predicate to that small set.  Only the NOT IN
    check over product keys reads the whole table again.
    """
    narrowed = {**bronze, "crm_sales_details":
                suspect_sales(bronze["crm_sales_details"]).checkpoint()}
    return run_suite(spark, {
        n: (lambda f=f, tables=(narrowed if n in SALES_ROW_CHECKS else bronze):
            f(tables, silver))
        for n, f in BRONZE_CHECKS.items()}, folder)


def gold_integration_suite(spark: SparkSession, silver: Tables, gold: Tables,
                           folder: str) -> DataFrame:
    """Run every gold check; store each one's rows below ``folder``.

    The facts that lack a customer or a product are materialised once, and both
    fact checks pick their rows from them, so the fact is built once.
    """
    fact = gold["fact_sales"]
    missing = [outside_reference(fact, F.col(key), gold[dim], F.col(key))
               for dim, key in (("dim_customers", "customer_key"), ("dim_products", "product_key"))]
    if all(m is not None for m in missing):
        gold = {**gold, "fact_sales": fact.where(missing[0] | missing[1]).checkpoint()}
    return run_suite(spark, {n: (lambda f=f: f(silver, gold))
                             for n, f in GOLD_CHECKS.items()}, folder)
