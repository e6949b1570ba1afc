"""Cleansing rules, versioning, keys and joins on small hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.functions import text
from strata.functions.dates import int_to_date, null_after
from strata.functions.measures import repaired_amount, repaired_price
from strata.operators.history import derive_end_dates
from strata.operators.joins import orphans_not_in, unmatched
from strata.operators.keys import surrogate_key
from strata.plans import silver
from strata.sources.schemas import BRONZE

D = dt.date

# (sales, quantity, price) -> (repaired sales, repaired price)
MEASURE_CASES = [
    ((10, 2, 5), (10, 5)), ((None, 2, 5), (10, 5)), ((11, 2, 5), (10, 5)),
    ((10, 2, -5), (10, 5)), ((7, 2, None), (7, 3)), ((-7, 2, None), (None, -3)),
    ((10, 2, 0), (0, 5)), ((None, 2, -5), (10, None)), ((-10, 2, -5), (10, -5)),
    ((10, 0, None), (10, None)), ((10, 0, 5), (0, 5)), ((10, None, 5), (10, 5)),
]


def test_measure_repairs_read_raw_values(spark):
    df = spark.createDataFrame([c[0] for c in MEASURE_CASES], "s int, q int, p int")
    got = df.select(repaired_amount("s", "q", "p"), repaired_price("s", "q", "p")).collect()
    assert [tuple(r) for r in got] == [c[1] for c in MEASURE_CASES]


def test_codes_and_aliases(spark):
    df = spark.createDataFrame([(" s ",), ("M",), ("X",), (None,)], "v string")
    assert [r[0] for r in df.select(text.decode("v", text.MARITAL_CODES)).collect()] == \
        ["Single", "Married", "n/a", "n/a"]
    g = spark.createDataFrame([("Female",), (" male ",)], "v string")
    assert [r[0] for r in g.select(text.decode("v", text.CRM_GENDER_CODES)).collect()] == \
        ["n/a", "n/a"]
    assert [r[0] for r in g.select(text.decode("v", text.ERP_GENDER_CODES)).collect()] == \
        ["Female", "Male"]
    c = spark.createDataFrame([("DE",), (" USA ",), (" ",), (None,), (" France ",), ("x\t",)],
                              "v string")
    assert [r[0] for r in c.select(text.normalize_aliases("v", text.COUNTRY_ALIASES)).collect()] \
        == ["Germany", "United States", "n/a", "n/a", "France", "x\t"]


def test_keys_split_strip_and_prefer(spark):
    df = spark.createDataFrame([("AA-BB-CC-1",), ("AA-BB",), (None,)], "k string")
    assert [tuple(r) for r in df.select(text.key_category("k"), text.key_product("k")).collect()] \
        == [("AA_BB", "CC-1"), ("AA_BB", ""), (None, None)]
    p = spark.createDataFrame([("NASX1",), ("NASNASX1",), ("XNAS1",), ("nasY",), (None,)], "k string")
    assert [r[0] for r in p.select(text.strip_prefix("k", "NAS")).collect()] == \
        ["X1", "NASX1", "XNAS1", "Y", None]
    assert spark.range(1).select(text.strip_chars(F.lit("X-0-1"), "-")).first()[0] == "X01"
    pr = spark.createDataFrame([("Male", "Female"), ("n/a", "Female"), ("n/a", None)],
                               "a string, b string")
    assert [r[0] for r in pr.select(text.prefer("a", "b")).collect()] == ["Male", "Female", "n/a"]


def test_untrimmed_ignores_tabs_and_nulls(spark):
    df = spark.createDataFrame([(" a",), ("a ",), ("a\t",), (None,), ("a",)], "v string")
    assert [r[0] for r in df.select(text.is_untrimmed("v")).collect()] == \
        [True, True, False, False, False]


def test_integer_dates(spark):
    df = spark.createDataFrame([(20240229,), (0,), (1234,), (None,), (20230230,), (-1234567,)],
                               "d int")
    assert [r[0] for r in df.select(int_to_date("d")).collect()] == \
        [D(2024, 2, 29), None, None, None, None, None]
    with pytest.raises(Exception):
        spark.createDataFrame([(20230230,)], "d int").select(int_to_date("d", strict=True)).collect()


def test_future_birth_dates(spark):
    as_of = D(2025, 1, 1)
    df = spark.createDataFrame([(as_of,), (D(2025, 1, 2),), (D(1900, 1, 1),)], "d date")
    assert [r[0] for r in df.select(null_after("d", as_of)).collect()] == \
        [as_of, None, D(1900, 1, 1)]


def test_newest_customer_row_wins(spark):
    # Made-up customers: three versions of id 1, a NULL id, a tie on id 2.
    rows = [(1, "K1", "a", "b", "S", "F", D(2020, 1, 1)), (1, "K1", "a", "b", "S", "F", D(2021, 1, 1)),
            (1, "K1", "z", "b", "S", "F", None), (None, "K9", "a", "b", "S", "F", D(2022, 1, 1)),
            (2, "K2", "b", "x", "M", "M", D(2020, 1, 1)), (2, "K2", "a", "x", "M", "M", D(2020, 1, 1))]
    raw = spark.createDataFrame(rows, BRONZE["crm_cust_info"])
    got = {r.cst_id: (r.cst_firstname, r.cst_create_date)
           for r in silver.clean_customers(raw).collect()}
    assert got == {1: ("a", D(2021, 1, 1)), 2: ("a", D(2020, 1, 1))}


PRODUCT_SCHEMA = ("prd_id bigint, prd_key string, prd_nm string, prd_cost int, prd_line string, "
                  "prd_start_dt date, prd_end_dt date")


def _oracle_end_dates(rows):
    """Brute force: sort each key's versions and take the next start minus one day."""
    out = []
    keys = {r[1] for r in rows}
    for k in keys:
        vs = sorted([r for r in rows if r[1] == k],
                    key=lambda r: ((r[5] is not None, r[5]), (r[0] is not None, r[0]),
                                   (r[2] is not None, r[2]), (r[3] is not None, r[3]),
                                   (r[4] is not None, r[4])))
        for i, r in enumerate(vs):
            nxt = vs[i + 1][5] if i + 1 < len(vs) else None
            out.append(r[:6] + ((nxt - dt.timedelta(days=1)) if nxt else None,))
    return sorted(out, key=repr)


def test_end_dates_rebuilt_per_raw_key(spark):
    rows = [(1, "AA-BB-X1", "n", 1, "M", D(2011, 7, 1), D(2000, 1, 1)),
            (2, "AA-BB-X1", "n", 1, "M", D(2012, 7, 1), None),
            (3, "AA-BB-X1", "n", 1, "M", D(2013, 7, 1), None),
            (4, "CC-DD-X1", "n", 1, "M", D(2013, 7, 1), None),
            (5, "K", "n", 1, "M", D(2014, 1, 1), None), (5, "K", "n", 1, "M", D(2014, 1, 1), None),
            (6, "K", "n", 1, "M", D(2014, 1, 1), None), (7, "K", "n", 1, "M", None, None),
            (8, None, "n", 1, "M", D(2015, 1, 1), None), (9, None, "n", 1, "M", D(2016, 1, 1), None)]
    df = spark.createDataFrame(rows, PRODUCT_SCHEMA)
    got = sorted([tuple(r) for r in derive_end_dates(
        df, "prd_key", "prd_start_dt", "prd_end_dt", ["prd_id"]).collect()], key=repr)
    assert got == _oracle_end_dates(rows)
    current = silver.clean_products(df).where("prd_end_dt IS NULL").select("prd_key").collect()
    assert sorted(r[0] for r in current if r[0] == "X1") == ["X1", "X1"]


@pytest.mark.parametrize("rows_per_bucket", [1, 7, 1000])
def test_surrogate_keys_match_a_global_row_number(spark, rows_per_bucket):
    rows = [(i % 13 if i % 17 else None, f"n{(i * 7) % 5}" if i % 11 else None, i % 3)
            for i in range(200)] + [(1, "dup", 0)] * 40
    df = spark.createDataFrame(rows, "a int, b string, c int")
    keyed = surrogate_key(df, "k", ["a"], rows_per_bucket=rows_per_bucket, chunk_rows=9,
                          sample_per_bucket=5)
    got = sorted(tuple(r) for r in keyed.collect())
    w = Window.orderBy(F.asc_nulls_first("a"), F.asc_nulls_first("b"), F.asc_nulls_first("c"))
    want = sorted(tuple(r) for r in df.select(F.row_number().over(w).cast("bigint").alias("k"),
                                                   "a", "b", "c").collect())
    assert got == want


def test_not_in_and_left_anti_semantics(spark):
    probe = spark.createDataFrame([(1,), (2,), (None,)], "k int")

    def ref(values):
        return spark.createDataFrame([(v,) for v in values], "r int")

    def keys(df):
        return sorted((r[0] for r in df.collect()), key=lambda v: (v is not None, v))

    assert keys(orphans_not_in(probe, F.col("k"), ref([1]), F.col("r"))) == [2]
    assert keys(orphans_not_in(probe, F.col("k"), ref([1, None]), F.col("r"))) == []
    assert keys(orphans_not_in(probe, F.col("k"), ref([]), F.col("r"))) == [None, 1, 2]
    assert keys(unmatched(probe, F.col("k"), ref([1]), F.col("r"))) == [None, 2]


def test_salted_join_equals_plain_join(spark):
    from strata.operators.joins import salted_left_join
    # Made-up rows: key 1 and NULL own most of the big side; key 3 has two lookup rows.
    big = spark.createDataFrame([(1, i) for i in range(300)] + [(2, 0), (3, 1), (9, 3)] + [(None, i) for i in range(200)],
                                "k int, v int")
    small = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (3, "d")], "k int, name string")
    got = sorted((tuple(r) for r in salted_left_join(big, small, "k").collect()), key=repr)
    want = sorted((tuple(r) for r in big.join(small, "k", "left").collect()), key=repr)
    assert got == want


def test_salted_join_shares_tasks_by_rows(spark, monkeypatch):
    from strata.operators import joins
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 100, raising=False)
    big, small = spark.range(4000).selectExpr("id AS k", "id AS v"), spark.range(4000).selectExpr("id AS k", "-id AS w")
    joined = joins.salted_left_join(big, small, "k")
    per_task = joined.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in per_task) == 4000
    assert max(r["count"] for r in per_task) < 200
    # Rows without a key take part too.
    unknown = joins.salted_left_join(big.withColumn("k", F.lit(None).cast("bigint")), small, "k")
    assert unknown.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 200


def test_fact_lookup_without_broadcast_matches(spark, monkeypatch):
    from support import sf_dir
    from strata.operators import joins
    from strata.plans import jobs
    folder = sf_dir("odd")
    want = sorted((tuple(r) for r in jobs.fact_sales(spark, folder).collect()), key=repr)
    monkeypatch.setattr(joins.broadcast_if_bounded, "__defaults__", (0,))
    got = sorted((tuple(r) for r in jobs.fact_sales(spark, folder).collect()), key=repr)
    assert got == want


def test_conform_orders_types_and_polices_widths(spark):
    from strata.sources.schemas import conform
    # Made-up category rows: one too wide, columns out of order, id as text.
    wide = "x" * 51
    df = spark.createDataFrame([("Yes", "Bikes", "AB_CD", "Road"), ("No", wide, "EF_GH", "Mtb")],
                               "maintenance string, cat string, id string, subcat string")
    nulled = conform(df, "erp_px_cat_g1v2", on_violation="null")
    assert nulled.columns == ["id", "cat", "subcat", "maintenance"]
    assert sorted((tuple(r) for r in nulled.collect()), key=repr) == \
        [("AB_CD", "Bikes", "Road", "Yes"), ("EF_GH", None, "Mtb", "No")]
    with pytest.raises(Exception):
        conform(df, "erp_px_cat_g1v2").collect()


def test_value_domains_in_one_scan(spark):
    from strata.operators.quality import value_domains
    df = spark.createDataFrame([("a", 1), ("a", None), (None, 1)], "s string, n int")
    got = sorted((tuple(r) for r in value_domains(df, ["s", "n"]).collect()), key=repr)
    assert got == sorted([("s", "a", 2), ("s", None, 1), ("n", "1", 2), ("n", None, 1)], key=repr)


def test_hot_keys_found_in_one_pass(spark):
    from strata.operators.joins import hot_keys
    # Made-up keys: 7 owns a third of the rows, 8 a tenth, the rest are rare.
    rows = [(7,)] * 300 + [(8,)] * 90 + [(i,) for i in range(100, 610)] + [(None,)] * 50
    df = spark.createDataFrame(rows, "k int")
    assert sorted(hot_keys(df, "k", share=0.05)) == [7, 8]
    assert hot_keys(df, "k", share=0.2) == {7: pytest.approx(1 / 3)}


def test_load_stamp_ignores_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = silver.stamp(spark.range(1)).first()["dwh_create_date"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == dt.datetime(2025, 1, 1, 0, 0, 0)


def test_few_wide_rows_are_not_broadcast(spark):
    from strata.operators.joins import broadcast_if_bounded
    wide = spark.range(40).selectExpr("id", "array(named_struct('text', repeat('x', 1000)), NULL) AS texts", "map(id, 'é') AS m")
    assert broadcast_if_bounded(wide, max_bytes=30_000) is wide
    assert broadcast_if_bounded(wide, 39) is wide
    assert broadcast_if_bounded(wide, 40, max_bytes=60_000) is not wide
    assert broadcast_if_bounded(wide.limit(0), 0, max_bytes=0) is not wide


def test_versions_that_are_no_small_table_are_not_broadcast(spark, monkeypatch):
    from strata.operators import joins
    from strata.operators.history import join_as_of
    versions = spark.sql("VALUES ('A', 1, DATE'2020-01-01', DATE'2020-06-30'), ('A', 2, DATE'2020-07-01', NULL) "
                         "AS versions(product, version, start, end)")
    sold = spark.createDataFrame([("A", dt.date(2020, 6, 30)), ("A", dt.date(2024, 1, 1)), ("B", dt.date(2024, 1, 1))],
                                 "sold string, day date")
    monkeypatch.setattr(joins.broadcast_if_bounded, "__defaults__", (0,))
    found = join_as_of(sold, F.col("sold"), "day", versions, F.col("product"), "start", "end", ["version"])
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.version or 0 for r in found.collect()) == [0, 1, 2]


def test_rows_are_not_shuffled_to_find_the_few_without_a_match(spark, monkeypatch):
    from strata.operators import joins
    known = spark.createDataFrame([(i,) for i in range(50)], "r int")
    rows = spark.createDataFrame([(i % 50, i) for i in range(300)] + [(99, 1), (99, 1), (None, 2)], "k int, v int")
    monkeypatch.setattr(joins.broadcast_if_bounded, "__defaults__", (10,))
    found = unmatched(rows, F.col("k"), known, F.col("r"))
    assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted((tuple(r) for r in found.collect()), key=repr) == [(99, 1), (99, 1), (None, 2)]


def test_gap_free_reference_keys_pick_rows_by_their_range(spark):
    known = spark.createDataFrame([(i,) for i in range(1, 6)] + [(3,), (None,)], "r bigint")
    rows = spark.createDataFrame([(0, 1), (1, 2), (5, 3), (6, 4), (6, 4), (None, 5)], "k bigint, v int")
    missing = [(0, 1), (6, 4), (6, 4), (None, 5)]
    found = unmatched(rows, F.col("k"), known, F.col("r"))
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted((tuple(r) for r in found.collect()), key=repr) == sorted(missing, key=repr)
    with_gap = unmatched(rows, F.col("k"), known.where("r <> 3 OR r IS NULL"), F.col("r"))
    assert sorted((tuple(r) for r in with_gap.collect()), key=repr) == sorted(missing, key=repr)
