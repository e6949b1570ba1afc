"""Loads, switching, restart and merges on the sample tables."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from support import assert_same_bag, rows_of, sf_dir
from strata.plans import jobs, loads, merges, silver
from strata.sources import extracts
from strata.sources.tables import TableStore, read_all_bronze, read_bronze, read_table


def _store(spark) -> TableStore:
    return TableStore(spark, tempfile.mkdtemp(prefix="strata-store-"))


def test_failed_write_keeps_previous_version(spark):
    store = _store(spark)
    store.full_refresh(spark.range(3), "silver", "t")
    broken = spark.range(5).select(
        F.when(F.col("id") == 4, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        store.full_refresh(broken, "silver", "t")
    assert store.read("silver", "t").count() == 3
    store.full_refresh(spark.range(7), "silver", "t")
    assert store.read("silver", "t").count() == 7


def test_silver_reload_replaces_rows(spark):
    folder = sf_dir("sf0.001")
    store = _store(spark)
    bronze = read_all_bronze(spark, folder)
    first = dict(rows_of(loads.load_silver(spark, bronze, store)))
    second = dict(rows_of(loads.load_silver(spark, bronze, store)))
    assert first == second
    assert first["crm_sales_details"] == bronze["crm_sales_details"].count()
    assert_same_bag(rows_of(store.read("silver", "crm_cust_info")),
                    rows_of(silver.clean_customers(bronze["crm_cust_info"])))


def test_gold_keys_come_from_published_dimensions(spark):
    folder = sf_dir("odd")
    store = _store(spark)
    loads.load_silver(spark, read_all_bronze(spark, folder), store)
    counts = dict(rows_of(loads.publish_gold(spark, store)))
    fact = spark.table("fact_sales")
    assert counts["fact_sales"] == fact.count()
    for key, dim in (("customer_key", "dim_customers"), ("product_key", "dim_products")):
        dangling = fact.where(F.col(key).isNotNull()).join(spark.table(dim), key, "left_anti")
        assert dangling.count() == 0
        keys = sorted(r[0] for r in spark.table(dim).select(key).collect())
        assert keys == list(range(1, len(keys) + 1))


def test_refresh_and_restart_agree(spark):
    folder = sf_dir("sf0.001")
    full = sorted(rows_of(jobs.warehouse_refresh(spark, folder)))
    restarted = sorted(rows_of(jobs.refresh_restart(spark, folder)))
    assert full == restarted
    expected = {("silver", "crm_sales_details"): read_bronze(spark, folder,
                                                             "crm_sales_details").count(),
                ("gold", "dim_customers"): jobs.dim_customers(spark, folder).count()}
    got = {(r[0], r[1]): r[2] for r in full}
    for k, v in expected.items():
        assert got[k] == v


def test_stopped_refresh_leaves_whole_tables(spark):
    folder = sf_dir("sf0.001")
    bronze = read_all_bronze(spark, folder)
    store = _store(spark)
    loads.load_silver(spark, bronze, store)
    before = {t: store.read("silver", t).count() for t in loads.SILVER_STEPS}
    run_id = uuid.uuid4().hex

    def stop(layer, table, seconds):
        if table == "crm_sales_details":
            raise loads.StopRefresh(table)

    with pytest.raises(loads.StopRefresh):
        loads.warehouse_refresh(spark, bronze, store, run_id=run_id, on_table=stop)
    # Every table reads whole: the same rows whether its old or new version is current.
    assert {t: store.read("silver", t).count() for t in loads.SILVER_STEPS} == before
    assert store.written_by(run_id, "silver", "crm_sales_details")
    assert not store.exists("gold", "fact_sales")
    report = loads.warehouse_refresh(spark, bronze, store, run_id=run_id)
    assert len(store.committed_versions("silver", "crm_cust_info")) == 2
    assert dict(((r[0], r[1]), r[2]) for r in rows_of(report))[("silver", "crm_cust_info")] \
        == before["crm_cust_info"]


def _delivered(spark, folder, table):
    return merges.delivered_rows(read_table(spark, folder, "extract_lines"), table)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_customer_upsert_is_a_recompute_and_idempotent(spark, folder):
    path = sf_dir(folder)
    bronze = read_bronze(spark, path, "crm_cust_info")
    delivered = _delivered(spark, path, "crm_cust_info")
    store = _store(spark)
    once = rows_of(merges.customer_upsert(spark, bronze, delivered, store))
    want = rows_of(silver.clean_customers(bronze.unionByName(delivered)))
    assert_same_bag(once, want)
    twice = rows_of(merges.customer_upsert(spark, bronze, delivered, store))
    assert_same_bag(twice, want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_product_merge_is_a_recompute_and_idempotent(spark, folder):
    path = sf_dir(folder)
    bronze = read_bronze(spark, path, "crm_prd_info")
    delivered = _delivered(spark, path, "crm_prd_info")
    store = _store(spark)
    once = rows_of(merges.product_history_merge(spark, bronze, delivered, store))
    replaced = delivered.where(F.col("prd_id").isNotNull()).select("prd_id")
    want = rows_of(silver.clean_products(
        bronze.join(replaced, "prd_id", "left_anti").unionByName(delivered)))
    assert_same_bag(once, want)
    assert_same_bag(rows_of(merges.product_history_merge(spark, bronze, delivered, store)), want)


def test_sales_append_applies_each_file_once(spark):
    path = sf_dir("sf0.01")
    root = tempfile.mkdtemp(prefix="strata-append-")
    bronze = read_bronze(spark, path, "crm_sales_details")
    lines = read_table(spark, path, "extract_lines")
    log = merges.SalesAppendLog(spark, root)
    log.ensure_base(bronze, silver.LOAD_TS)
    # A stopped attempt: rows written without the commit marker are never read.
    spark.range(3).write.parquet(f"{root}/segments/attempt-stopped/rejects")
    first = log.append(lines)
    assert first and log.append(lines) == 0
    got = rows_of(log.read())
    delivered = extracts.typed_rows(extracts.classify(lines), "crm_sales_details")
    want = rows_of(silver.clean_sales(bronze).unionByName(silver.clean_sales(delivered)))
    assert_same_bag(got, want)
    assert_same_bag(rows_of(jobs.sales_incremental_append(spark, path)), want)


def test_customer_deliveries_may_arrive_late_and_twice(spark):
    # Made up for the test: the second delivery is older than the first.
    columns = ("cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
               "cst_marital_status string, cst_gndr string, cst_create_date date")
    rows = lambda *r: spark.createDataFrame(
        [(i, f"CK{i}", name, "x", "S", "F", dt.date(year, 1, 1)) for i, name, year in r], columns)
    bronze, a, b = rows((1, "old", 2020), (2, "stays", 2020)), rows((1, "new", 2024)), rows((1, "late", 2022), (3, "c", 2022))
    store = _store(spark)
    for delivery in (a, b, b):
        got = merges.customer_upsert(spark, bronze, delivery, store)
    assert_same_bag(rows_of(got), rows_of(silver.clean_customers(bronze.unionByName(a).unionByName(b))))
    assert {(r.cst_id, r.cst_firstname) for r in got.collect()} == {(1, "new"), (2, "stays"), (3, "c")}


def test_product_deliveries_keep_earlier_ones(spark):
    # Made up for the test: versions 2 and 3 of one product arrive one after the other.
    columns = ("prd_id bigint, prd_key string, prd_nm string, prd_cost int, prd_line string, "
               "prd_start_dt date, prd_end_dt date")
    rows = lambda *r: spark.createDataFrame(
        [(i, "AB-CD-1", "x", 5, "M", dt.date(year, 1, 1), None) for i, year in r], columns)
    store = _store(spark)
    for delivery in (rows((2, 2021)), rows((3, 2022)), rows((3, 2022))):
        got = merges.product_history_merge(spark, rows((1, 2020)), delivery, store)
    assert {(r.prd_id, r.prd_end_dt) for r in got.collect()} == {
        (1, dt.date(2020, 12, 31)), (2, dt.date(2021, 12, 31)), (3, None)}


def test_csv_files_reach_a_lasting_warehouse(spark, tmp_path):
    # Made up for the test: one delivered sales line for a raw product, and a newer category file.
    (tmp_path / "crm").mkdir()
    (tmp_path / "erp").mkdir()
    folder, root = sf_dir("sf0.001"), str(tmp_path / "warehouse")
    (tmp_path / "crm" / "sales_details_1.csv").write_text("any header\r\nNEW1,nothing,,20240101,20240102,20240103,10,2,5\r\n")
    (tmp_path / "erp" / "px_cat_g1v2_1.csv").write_text("any header\nAB_CD,Only,One,Yes\nbad line\n")
    first = rows_of(jobs.delivery_to_gold(spark, folder, root, str(tmp_path / "[ce]r[mp]")))
    again = rows_of(jobs.delivery_to_gold(spark, folder, root, str(tmp_path / "[ce]r[mp]")))
    assert_same_bag(first, again)
    assert [r[9:] for r in first if r[0] == "NEW1"] == [(10, 2)]
    store = TableStore(spark, root)
    assert rows_of(store.read("bronze", "erp_px_cat_g1v2")) == [("AB_CD", "Only", "One", "Yes")]
    assert [r.line for r in store.read("quarantine", "extract_lines").collect()] == ["bad line"]
    loads.open_gold(spark, root)
    assert spark.table("fact_sales").count() == len(first)
    silver_rows = dict(rows_of(jobs.load_silver(spark, folder, root)))
    assert silver_rows["erp_px_cat_g1v2"] == 1  # read from the stored bronze table
