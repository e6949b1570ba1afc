"""Deliveries that lack something, come twice, or name their files in another way; all rows are made up."""

from __future__ import annotations

import datetime as dt

from support import sf_dir
from strata.plans import jobs, loads, merges, reports, silver
from strata.sources import extracts
from strata.sources.schemas import BRONZE
from strata.sources.tables import TableStore

LINES = "file_name string, line_no bigint, line string, received_at timestamp_ntz"


def _lines(spark, files: dict[str, list[str]]):
    return spark.createDataFrame([(name, i, line, dt.datetime(2024, 12, 1)) for name, lines in files.items()
                                  for i, line in enumerate(lines, 1)], LINES)


def _nothing(spark):
    return {t: spark.createDataFrame([], schema) for t, schema in BRONZE.items()}


def test_a_delivery_without_known_files_loads_nothing(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    lines = _lines(spark, {"notes/readme.txt": ["hello", "a,b"]})
    assert loads.load_bronze(spark, lines, store).count() == 0
    assert loads.reconcile_row_counts(spark, store).count() == 0
    assert [tuple(r) for r in store.read("reports", "unknown_files").collect()] == [("notes/readme.txt", 2)]
    assert loads.delivery_to_gold(spark, _nothing(spark), lines, TableStore(spark, f"{tmp_path}/flat")).count() == 0


def test_no_sales_file_was_delivered(spark, tmp_path):
    log = merges.SalesAppendLog(spark, str(tmp_path))
    log.ensure_base(_nothing(spark)["crm_sales_details"], silver.LOAD_TS)
    assert merges.delivery_reconciliation(log, _lines(spark, {})).count() == 0


def test_versions_are_joined_though_no_line_has_a_date(spark):
    sales = spark.createDataFrame([("SO1", "P1", None, 5, 1)], "sls_ord_num string, sls_prd_key string, sls_order_dt date, "
                                                               "sls_sales int, sls_quantity int")
    products = spark.createDataFrame([(1, "P1", 2, dt.date(2020, 1, 1), None)],
                                     "prd_id bigint, prd_key string, prd_cost int, prd_start_dt date, prd_end_dt date")
    assert [tuple(r) for r in reports.product_version_at_order(sales, products).collect()] == [
        ("SO1", "P1", None, 5, 1, None, None, None)]


def test_a_product_delivered_again_replaces_its_earlier_rows(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    base = _nothing(spark) | {"crm_prd_info": spark.createDataFrame(
        [(7, "AB-CD-P7", "Raw", 1, "R", dt.date(2020, 1, 1), None), (None, "AB-CD-P0", "No id", 1, "R", None, None)],
        BRONZE["crm_prd_info"])}
    header = "prd_id,prd_key,prd_nm,prd_cost,prd_line,prd_start_dt,prd_end_dt"
    stored = lambda: sorted((r.prd_nm, r.prd_id) for r in store.read("bronze", "crm_prd_info").collect())
    first = _lines(spark, {"crm/prd_info_1.csv": [header, "7,AB-CD-P7,First,2,R,2021-01-01,", ",AB-CD-P0,New,2,R,,"]})
    second = _lines(spark, {"crm/prd_info_2.csv": [header, "7,AB-CD-P7,Second,3,R,2021-01-01,"]})
    loads.delivery_to_gold(spark, base, first, store)
    assert stored() == [("First", 7), ("New", None), ("No id", None)]
    for _ in range(2):
        loads.delivery_to_gold(spark, base, second, store)
        assert stored() == [("New", None), ("No id", None), ("Second", 7)]


def test_tables_named_by_files_in_any_way(spark):
    names = ["crm/prd_info.csv", "erp/PX_CAT_G1V2.csv", "CRM/Cust_Info_000101.CSV", "erp/px_cat_g1v2_a.csv", "erp/loc_a101",
             "crm/orders.csv", "prd_info.csv", "erp/prd_info.csv"]
    found = spark.createDataFrame([(n,) for n in names], "n string").select(extracts.target_table("n")).collect()
    assert [r[0] for r in found] == ["crm_prd_info", "erp_px_cat_g1v2", "crm_cust_info", "erp_px_cat_g1v2", "erp_loc_a101",
                                     None, None, None]


def test_bronze_loads_from_a_folder_of_files(spark, tmp_path):
    for name, text in {"crm/prd_info.csv": "id\r\n1,AB-CD-P1,Bike,5,R,2020-01-01,\r\n2,x\r\n",
                       "erp/PX_CAT_G1V2.csv": "id\nAB_CD,Bikes,Road,Yes\n", "erp/other.csv": "a\nb\n"}.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(text.encode())
    report = jobs.load_bronze(spark, "/nowhere", warehouse=str(tmp_path / "w"), files=str(tmp_path / "in"))
    assert sorted(map(tuple, report.collect())) == [
        ("crm/prd_info.csv", "crm_prd_info", 2, 1, 1), ("erp/PX_CAT_G1V2.csv", "erp_px_cat_g1v2", 1, 1, 0)]
    store = TableStore(spark, str(tmp_path / "w"))
    assert [tuple(r) for r in store.read("bronze", "erp_px_cat_g1v2").collect()] == [("AB_CD", "Bikes", "Road", "Yes")]
    assert [r.file_name for r in store.read("reports", "unknown_files").collect()] == ["erp/other.csv"]


def test_flat_sales_are_joined_once_and_read_back(spark, tmp_path):
    flat = jobs.delivery_to_gold(spark, sf_dir("sf0.001"), str(tmp_path / "warehouse"))
    assert "Join" not in flat._jdf.queryExecution().executedPlan().toString()
    fact = TableStore(spark, str(tmp_path / "warehouse")).read("gold", "fact_sales")
    assert fact.columns == jobs.fact_sales(spark, sf_dir("sf0.001")).columns
    assert fact.count() == flat.count() > 0
