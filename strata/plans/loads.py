"""Loading the warehouse: bronze from delivered files, silver from bronze, gold from silver.

Every table is written through ``TableStore.full_refresh``: a new version
becomes readable only after it is completely written, so a load that stops
midway never exposes a half-written or mixed table, and a rerun replaces
rather than appends.  Row counts are read back from the stored tables, so
reports always describe what readers will see.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import checks, gold, silver
from strata.plans.silver import AS_OF, LOAD_TS
from strata.sources import extracts
from strata.sources.schemas import BRONZE
from strata.sources.tables import TableStore

Tables = dict[str, DataFrame]

# Silver tables are built by these cleaners, in this order.
SILVER_STEPS = ["crm_cust_info", "crm_prd_info", "crm_sales_details",
                "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2"]
GOLD_VIEWS = ["dim_customers", "dim_products", "fact_sales"]


class StopRefresh(Exception):
    """Raised by a progress callback to stop a refresh between two tables."""


def _count_rows(spark: SparkSession, counts: list[tuple[str, DataFrame]],
                label: str) -> DataFrame:
    frames = [df.select(F.lit(name).alias(label), F.count(F.lit(1)).alias("n"))
              for name, df in counts]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ------------------------------------------------------------------ bronze

def classify_deliveries(store: TableStore, lines: DataFrame, run_id: str | None = None) -> DataFrame:
    """Judge every delivered line once and keep the judgement as a staging table.

    The six table writes, the quarantine and the per-file report all read the
    staged lines, so the delivered text is parsed exactly once.  The staging
    table is laid out by target table and status, so each table's load reads
    only the good lines of its own files.
    """
    classified = extracts.classify(lines.select("file_name", "line_no", "line"))
    store.full_refresh(classified.where(F.col("target_table").isNotNull()), "staging",
                       "classified_lines", run_id, partition_by=["target_table", "status"])
    return store.read("staging", "classified_lines", classified.schema)


def load_bronze(spark: SparkSession, lines: DataFrame, store: TableStore,
                run_id: str | None = None) -> DataFrame:
    """Load delivered files into the six bronze tables, replacing each.

    Bad lines go to the ``quarantine`` layer with file name, line number, text
    and reason.  Returns one row per delivered file: ``file_name``,
    ``target_table``, ``data_lines``, ``rows_loaded``, ``rows_rejected``.  Files
    that name no table are listed in ``reports.unknown_files``.
    """
    store.full_refresh(extracts.unknown_files(lines), "reports", "unknown_files", run_id)
    classified = classify_deliveries(store, lines, run_id)
    for table in BRONZE:
        store.full_refresh(extracts.typed_rows(classified, table), "bronze", table, run_id)
    store.full_refresh(extracts.quarantine(classified), "quarantine", "extract_lines", run_id)
    report = extracts.file_report(classified).where(F.col("target_table").isNotNull())
    store.full_refresh(report, "reports", "load_bronze", run_id)
    return store.read("reports", "load_bronze")


def keep_deliveries(store: TableStore, lines: DataFrame) -> DataFrame:
    """Add the files that the warehouse doesn't know yet to its kept deliveries; return all of them.

    ``delivery`` numbers the runs that brought them.
    """
    lines = lines.select("file_name", "line_no", "line", "received_at", F.lit(1).alias("delivery"))
    if store.exists("landing", "lines"):
        known = store.read("landing", "lines")
        number = (known.agg(F.max("delivery")).first()[0] or 0) + 1
        new = lines.join(known.select("file_name").distinct(), "file_name", "left_anti")
        lines = known.unionByName(new.withColumn("delivery", F.lit(number)))
    store.full_refresh(lines, "landing", "lines")
    return store.read("landing", "lines")


def _replaced_products(raw: DataFrame, classified: DataFrame, lines: DataFrame) -> DataFrame:
    """Raw and delivered products, where each id's newest delivery replaces all other rows with it."""
    delivered = extracts.typed_rows(classified, "crm_prd_info", keep_source=True).join(
        lines.select("file_name", "delivery").distinct(), "file_name")
    newest = delivered.where("prd_id IS NOT NULL").groupBy("prd_id").agg(F.max("delivery").alias("delivery"))
    kept = [raw.join(newest, "prd_id", "left_anti"), delivered.join(newest, ["prd_id", "delivery"], "left_semi"),
            delivered.where("prd_id IS NULL")]
    return reduce(DataFrame.unionByName, [rows.select(*raw.columns) for rows in kept])


def merge_bronze(store: TableStore, base: Tables, lines: DataFrame) -> Tables:
    """Store the bronze tables: the raw tables of ``base`` joined by the good lines of all deliveries.

    Delivered customers, sales, demographics and locations are added.  A
    delivered product replaces the raw ones with its id and those of earlier
    deliveries.  The categories are those of the newest file that holds a good
    line, if there is one.
    """
    classified = classify_deliveries(store, lines)
    store.full_refresh(extracts.quarantine(classified), "quarantine", "extract_lines")
    new = {t: extracts.typed_rows(classified, t) for t in BRONZE}
    merged = {t: base[t].select(*new[t].columns).unionByName(new[t]) for t in BRONZE}
    merged["crm_prd_info"] = _replaced_products(base["crm_prd_info"], classified, lines)
    categories = classified.where((F.col("target_table") == "erp_px_cat_g1v2") & (F.col("status") == extracts.GOOD))
    newest = (categories.select("file_name").distinct().join(lines.where("line_no = 1"), "file_name")
              .orderBy(F.desc("received_at"), F.desc("file_name")).select("file_name").first())
    merged["erp_px_cat_g1v2"] = base["erp_px_cat_g1v2"] if newest is None else extracts.typed_rows(
        categories.where(F.col("file_name") == newest[0]), "erp_px_cat_g1v2")
    for table in BRONZE:
        store.full_refresh(merged[table], "bronze", table)
    return read_layer(store, "bronze", list(BRONZE))


def delivery_to_gold(spark: SparkSession, base: Tables, lines: DataFrame, store: TableStore) -> DataFrame:
    """Take delivered files through bronze, silver and gold; return the sales as one flat table.

    Files already kept in the warehouse are not applied again, and every table
    replaces its previous version, so a repeated run changes nothing.
    """
    load_silver(spark, merge_bronze(store, base, keep_deliveries(store, lines)), store)
    publish_gold(spark, store, flat_columns=(
        ("product_number", "product_name", "category", "subcategory"), ("customer_id", "country", "gender")))
    return store.read("gold", "flat_sales").select("order_number", "order_date", "product_number", "product_name", "category", "subcategory",
                       "customer_id", "country", "gender", "sales_amount", "quantity")


def open_gold(spark: SparkSession, root: str) -> None:
    """Publish the gold views of a warehouse that an earlier session has stored below ``root``."""
    store = TableStore(spark, root)
    for view in GOLD_VIEWS:
        store.publish_view("gold", view)


def reconcile_row_counts(spark: SparkSession, store: TableStore) -> DataFrame:
    """Per bronze table with delivered files: data rows in the files, rows in the
    table after the load, and their difference (its bad lines)."""
    report = store.read("reports", "load_bronze")
    file_rows = report.groupBy(F.col("target_table").alias("table_name")).agg(
        F.sum("data_lines").cast("bigint").alias("file_rows"))
    tables = _count_rows(spark, [(t, store.read("bronze", t)) for t in BRONZE], "table_name")
    return (file_rows.join(tables, "table_name")
            .select("table_name", "file_rows", F.col("n").alias("table_rows"),
                    (F.col("file_rows") - F.col("n")).alias("difference")))


# ------------------------------------------------------------------ silver

def load_silver(spark: SparkSession, bronze: Tables, store: TableStore,
                as_of: dt.date = AS_OF, load_ts: dt.datetime = LOAD_TS,
                tables: list[str] | None = None, run_id: str | None = None,
                on_table: Callable[[str, str, float], None] | None = None,
                parallelism: int = 3) -> DataFrame:
    """Rebuild the silver tables from bronze, replacing each; report rows written.

    The tables are independent, so up to ``parallelism`` are written at once;
    each is switched on its own when complete.  With ``run_id`` a table
    already written by the same run is kept, so a restarted run resumes where
    it stopped.  ``on_table(layer, table, seconds)`` is called after each
    table is switched; an exception it raises stops the load once the tables
    in flight are done.
    """
    built = silver.build_silver(bronze, as_of, load_ts)
    done = tables or SILVER_STEPS
    _write_tables(store, "silver", [(t, lambda t=t: built[t]) for t in done], run_id,
                  on_table, parallelism)
    return _count_rows(spark, [(t, store.read("silver", t)) for t in done],
                       "table_name").withColumnRenamed("n", "rows_written")


def _write_tables(store: TableStore, layer: str,
                  steps: list[tuple[str, Callable[[], DataFrame]]], run_id: str | None,
                  on_table: Callable[[str, str, float], None] | None,
                  parallelism: int) -> None:
    def write(step: tuple[str, Callable[[], DataFrame]]) -> None:
        table, build = step
        started = time.monotonic()
        if not (run_id and store.written_by(run_id, layer, table)):
            store.full_refresh(build(), layer, table, run_id)
        if on_table:
            on_table(layer, table, time.monotonic() - started)

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        futures = [pool.submit(write, step) for step in steps]
        finished, _ = wait(futures, return_when=FIRST_EXCEPTION)
        failed = [f for f in finished if f.exception() is not None]
        if failed:
            for f in futures:
                f.cancel()
            raise failed[0].exception()


def read_layer(store: TableStore, layer: str, tables: list[str]) -> Tables:
    return {t: store.read(layer, t) for t in tables}


# -------------------------------------------------------------------- gold

def publish_gold(spark: SparkSession, store: TableStore, run_id: str | None = None,
                 on_table: Callable[[str, str, float], None] | None = None,
                 flat_columns: tuple[tuple[str, ...], tuple[str, ...]] | None = None,
                 **key_options) -> DataFrame:
    """Store both dimensions, build the fact from the stored dimensions, store it,
    and publish the three tables as named views.  Returns ``view_name, row_count``.

    ``flat_columns`` names attributes of the product and of the customer.  The
    fact is then stored with them as ``flat_sales`` first and taken from there,
    so the sales are joined with the dimensions only once.
    """
    s = read_layer(store, "silver", SILVER_STEPS)
    dimensions = [
        ("dim_customers", lambda: gold.dim_customers(
            s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"], **key_options)),
        ("dim_products", lambda: gold.dim_products(
            s["crm_prd_info"], s["erp_px_cat_g1v2"], **key_options)),
    ]
    _write_tables(store, "gold", dimensions, run_id, on_table, parallelism=2)
    def fact(*attributes: tuple[str, ...]) -> DataFrame:
        return gold.fact_sales(s["crm_sales_details"], store.read("gold", "dim_products"),
                               store.read("gold", "dim_customers"), *attributes)

    steps = [("fact_sales", fact)]
    if flat_columns:
        attributes = [c for columns in flat_columns for c in columns]
        steps = [("flat_sales", lambda: fact(*flat_columns)),
                 ("fact_sales", lambda: store.read("gold", "flat_sales").drop(*attributes))]
    _write_tables(store, "gold", steps, run_id, on_table, parallelism=1)
    for view in GOLD_VIEWS:
        store.publish_view("gold", view)
    return _count_rows(spark, [(v, store.read("gold", v)) for v in GOLD_VIEWS],
                       "view_name").withColumnRenamed("n", "row_count")


# ----------------------------------------------------------------- refresh

def warehouse_refresh(spark: SparkSession, bronze: Tables, store: TableStore,
                      as_of: dt.date = AS_OF, load_ts: dt.datetime = LOAD_TS,
                      run_id: str | None = None,
                      on_table: Callable[[str, str, float], None] | None = None,
                      **key_options) -> DataFrame:
    """Rebuild silver, publish gold, run both quality suites; report row counts.

    Silver is fully written before gold is built; each table is switched only
    after it is complete.  Suite findings are stored below a new folder of
    ``checks/`` named after the run; a per-table log of row counts and seconds is stored as
    ``runs/refresh_log``.  Findings never cause rows to be dropped.
    Returns ``layer, table_name, row_count`` for the six silver and three
    gold tables.
    """
    timings: list[tuple[str, str, float]] = []

    def record(layer: str, table: str, seconds: float) -> None:
        timings.append((layer, table, seconds))
        if on_table:
            on_table(layer, table, seconds)

    load_silver(spark, bronze, store, as_of, load_ts, run_id=run_id, on_table=record)
    publish_gold(spark, store, run_id=run_id, on_table=record, **key_options)

    s = read_layer(store, "silver", SILVER_STEPS)
    g = read_layer(store, "gold", GOLD_VIEWS)
    suite_root = f"{store.root}/checks/{run_id or 'run'}-{uuid.uuid4().hex[:12]}"
    bronze_findings = checks.bronze_quality_suite(spark, bronze, s, f"{suite_root}/bronze")
    gold_findings = checks.gold_integration_suite(spark, s, g, f"{suite_root}/gold")
    store.full_refresh(bronze_findings.unionByName(gold_findings), "checks", "summary", run_id)

    counts = [("silver", t, store.read("silver", t)) for t in SILVER_STEPS] + \
             [("gold", t, store.read("gold", t)) for t in GOLD_VIEWS]
    frames = [df.select(F.lit(layer).alias("layer"), F.lit(t).alias("table_name"),
                        F.count(F.lit(1)).alias("row_count")) for layer, t, df in counts]
    report = frames[0]
    for f in frames[1:]:
        report = report.unionByName(f)
    secs = {(layer, t): s for layer, t, s in timings}
    log = spark.createDataFrame(
        [(layer, t, float(secs.get((layer, t), 0.0))) for layer, t, _ in counts],
        "layer string, table_name string, seconds double")
    store.full_refresh(report.join(log, ["layer", "table_name"], "left"), "runs",
                       "refresh_log", run_id)
    return store.read("runs", "refresh_log").select("layer", "table_name", "row_count")
