"""Streaming jobs over a landing folder: restart without duplicates, equal to batch."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter

from strata.sources.tables import TableStore
from strata.streaming import deliveries

# Made-up deliveries: two sales files (one with a bad line and a trailing
# blank line), one location file with an extra field.
HEADER = "sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price\r"
FILES = {
    "crm/sales_details_000001.csv": [
        HEADER, "SO1,P-1,7,20241201,20241203,20241210,10,2,5\r",
        "SO1,P-2,7,20241201,20241203,20241210,,2,-5\r", "SO2,P-1,8,2024120X,20241203,20241210,4,1,4\r",
        "\r"],
    "crm/sales_details_000002.csv": [
        HEADER, "SO3,P-3,9,20241130,20241202,20241209,9,3,3\r",
        "SO4,P-3,9,0,20241202,20241209,9,3,3\r"],
    "erp/loc_a101_000002.csv": ["CID,CNTRY", "CK-1,DE", "CK-2,US,x"],
}


def _land(spark, landing, names, day):
    for i, name in enumerate(names):
        rows = [(name, n + 1, line, dt.datetime(2024, 12, day, i)) for n, line in
                enumerate(FILES[name])]
        (spark.createDataFrame(rows, deliveries.LINE_SCHEMA).coalesce(1)
         .write.mode("append").parquet(landing))


def _all_lines(spark):
    rows = [(name, n + 1, line, dt.datetime(2024, 12, 1)) for name, lines in FILES.items()
            for n, line in enumerate(lines)]
    return spark.createDataFrame(rows, deliveries.LINE_SCHEMA)


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_ingest_restarts_without_duplicates(spark):
    root = tempfile.mkdtemp(prefix="strata-stream-")
    landing, out, ckpt = f"{root}/landing", f"{root}/out", f"{root}/ckpt"
    _land(spark, landing, ["crm/sales_details_000001.csv"], 1)
    deliveries.await_all(deliveries.start_sales_ingest(spark, landing, out, ckpt))
    _land(spark, landing, ["crm/sales_details_000002.csv", "erp/loc_a101_000002.csv"], 2)
    deliveries.await_all(deliveries.start_sales_ingest(spark, landing, out, ckpt))
    deliveries.await_all(deliveries.start_sales_ingest(spark, landing, out, ckpt))
    want = deliveries.cleaned_sales_lines(_all_lines(spark))
    got = spark.read.parquet(f"{out}/rows").select(*want.columns)
    assert _bag(got) == _bag(want)
    assert got.count() == 4
    bad = spark.read.parquet(f"{out}/quarantine").collect()
    assert [(r.line_no, r.reason) for r in bad] == [(4, "bad_value")]


def test_daily_totals_and_validation(spark):
    root = tempfile.mkdtemp(prefix="strata-stream-")
    landing = f"{root}/landing"
    store = TableStore(spark, f"{root}/store")
    _land(spark, landing, list(FILES), 1)
    deliveries.await_all(deliveries.start_daily_sales(spark, landing, store, f"{root}/c1"))
    deliveries.await_all(deliveries.start_extract_validation(
        spark, landing, store, f"{root}/out", f"{root}/c2"))
    daily = {r.sls_order_dt: (r.lines, r.sales, r.quantity)
             for r in store.read("streaming", "daily_sales").collect()}
    assert daily == {dt.date(2024, 12, 1): (2, 20, 4), dt.date(2024, 11, 30): (1, 9, 3),
                     None: (1, 9, 3)}
    counts = {r.target_table: (r.files, r.good_lines, r.bad_lines)
              for r in deliveries.extract_validation(store).collect()}
    assert counts == {"crm_sales_details": (2, 4, 1), "erp_loc_a101": (1, 1, 1)}
