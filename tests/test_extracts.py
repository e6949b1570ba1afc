"""Delivered-file parsing equals its SQL statement, and real CSV files parse the same way."""

from __future__ import annotations

import os
import tempfile

import pytest

from support import assert_same_bag, duck, duck_rows, rows_of, sf_dir
from strata.plans import jobs
from strata.sources import extracts

CASES = {
    "csv_quarantine": extracts.CSV_QUARANTINE_SQL,
    "load_bronze": extracts.LOAD_BRONZE_SQL,
    "csv_bulk_load": extracts.CSV_BULK_LOAD_SQL,
    "reconcile_row_counts": extracts.RECONCILE_ROW_COUNTS_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_oracle(spark, folder, name):
    path = sf_dir(folder)
    assert_same_bag(rows_of(getattr(jobs, name)(spark, path)),
                    duck_rows(duck(path), CASES[name]))


def test_rules_on_handmade_lines(spark):
    # Lines made up for the test: one of each kind of fault.
    lines = [
        ("crm/cust_info_9.csv", 1, "cst_id,cst_key,cst_firstname,cst_lastname,"
                                   "cst_marital_status,cst_gndr,cst_create_date\r"),
        ("crm/cust_info_9.csv", 2, '7,"K7", Ann ,Lee, s ,F,2024-02-29\r'),
        ("crm/cust_info_9.csv", 3, "8,K8,Bo,Li,S,M\r"),
        ("crm/cust_info_9.csv", 4, "9,K9,Bo,Li,S,M,2023-02-30\r"),
        ("crm/cust_info_9.csv", 5, "+9,K9,Bo,Li,S,M,2023-01-30\r"),
        ("crm/cust_info_9.csv", 6, "10,K10,Bo,Li,Separated!!,M,\r"),
        ("crm/cust_info_9.csv", 7, "\r"),
        ("crm/cust_info_9.csv", 8, "11\r,K9,Bo,Li,S,M,2023-01-30\r"),
        ("erp/loc_a101_9.csv", 2, "CK-1,"),
        ("erp/loc_a101_9.csv", 3, "CK-2,DE,extra"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    judged = {(r.file_name, r.line_no): (r.status, r.reason)
              for r in extracts.classify(df).collect()}
    assert judged[("crm/cust_info_9.csv", 1)] == ("header", None)
    assert judged[("crm/cust_info_9.csv", 2)] == ("good", None)
    assert judged[("crm/cust_info_9.csv", 3)] == ("bad", "field_count")
    assert judged[("crm/cust_info_9.csv", 4)] == ("bad", "bad_value")
    assert judged[("crm/cust_info_9.csv", 5)] == ("bad", "bad_value")
    assert judged[("crm/cust_info_9.csv", 6)] == ("bad", "too_long")
    assert judged[("crm/cust_info_9.csv", 7)] == ("blank", None)
    assert judged[("crm/cust_info_9.csv", 8)] == ("bad", "bad_value")
    assert judged[("erp/loc_a101_9.csv", 2)] == ("good", None)
    assert judged[("erp/loc_a101_9.csv", 3)] == ("bad", "field_count")
    row = extracts.typed_rows(extracts.classify(df), "crm_cust_info").collect()[0]
    assert (row.cst_id, row.cst_key, row.cst_firstname, row.cst_marital_status) == \
        (7, '"K7"', " Ann ", " s ")
    loc = extracts.typed_rows(extracts.classify(df), "erp_loc_a101").collect()[0]
    assert (loc.cid, loc.cntry) == ("CK-1", None)


def test_read_real_csv_files(spark):
    folder = tempfile.mkdtemp(prefix="strata-csv-")
    os.mkdir(os.path.join(folder, "erp"))
    # A made-up delivery: a header spelled differently, one good row, one short row, a blank line.
    with open(os.path.join(folder, "erp", "px_cat_g1v2_1.csv"), "w", newline="") as out:
        out.write("Ident;Kind\r\nAB_CD, Bikes,Road ,Yes\r\nXX,1,2\r\n\r\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in (before, "12b"):  # whole, then in many blocks
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            spark.conf.set("spark.sql.files.openCostInBytes", "1b" if size == "12b" else "4m")
            judged = extracts.classify(extracts.read_files(spark, folder))
            rows = extracts.typed_rows(judged, "erp_px_cat_g1v2").collect()
            assert [tuple(r) for r in rows] == [("AB_CD", " Bikes", "Road ", "Yes")]
            assert [(r.file_name, r.line_no, r.line, r.reason) for r in extracts.quarantine(judged).collect()] == [
                ("erp/px_cat_g1v2_1.csv", 3, "XX,1,2", "field_count")]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        spark.conf.set("spark.sql.files.openCostInBytes", "4m")
