"""Incremental maintenance of silver tables from new deliveries.

Plain Parquet has no in-place update, so each merge recomputes only the
rows a delivery can affect and writes a new version of the table (see
``TableStore``): unaffected rows are carried over by an anti join, affected
ones are rebuilt by the same cleaning rules as a full load.  Applying the
same delivery twice yields the same table.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import key_category, key_product
from strata.operators.history import versions_of_states
from strata.operators.joins import broadcast_if_bounded
from strata.operators.keys import surrogate_key
from strata.plans import silver
from strata.plans.silver import LOAD_TS
from strata.sources import extracts
from strata.sources.tables import TableStore, list_children, path_exists


def delivered_rows(lines: DataFrame, table: str) -> DataFrame:
    """Good lines of the delivered files of one bronze table, typed."""
    return extracts.typed_rows(extracts.classify(lines), table)


def _match_pairs(df: DataFrame, pairs: DataFrame, left: tuple[str, str],
                 anti: bool = False) -> DataFrame:
    """Rows of ``df`` whose two ``left`` columns equal (NULL-safe) a row of ``pairs``."""
    cond = (df[left[0]].eqNullSafe(pairs["__p0"])) & (df[left[1]].eqNullSafe(pairs["__p1"]))
    return df.join(pairs, cond, "left_anti" if anti else "left_semi")


def _delivered_before(store: TableStore, table: str, like: DataFrame) -> DataFrame:
    """The rows of all earlier deliveries, kept in the bronze layer."""
    return store.read("bronze", table) if store.exists("bronze", table) else like.limit(0)


def customer_upsert(spark: SparkSession, bronze_customers: DataFrame, delivered: DataFrame,
                    store: TableStore, load_ts: dt.datetime = LOAD_TS) -> DataFrame:
    """Merge delivered customer rows into the stored silver customer table.

    Delivered rows are kept.  Customers named by the delivery are re-decided
    from their bronze rows and those of all deliveries so far (newest wins,
    same tie rules as a full load), so deliveries may arrive in any order and
    more than once; new ids are inserted; every other customer keeps its
    stored row.
    """
    if not store.exists("silver", "crm_cust_info"):
        store.full_refresh(silver.clean_customers(bronze_customers, load_ts), "silver",
                           "crm_cust_info")
    named = delivered.where(F.col("cst_id").isNotNull())
    earlier = _delivered_before(store, "crm_cust_info_delivered", named)
    store.full_refresh(earlier.unionByName(named).distinct(), "bronze", "crm_cust_info_delivered")
    everything = store.read("bronze", "crm_cust_info_delivered").unionByName(bronze_customers)
    current = store.read("silver", "crm_cust_info")
    # A delivery names few ids compared with the table: broadcast them when
    # proven small, so neither the bronze nor the stored table is shuffled.
    touched = broadcast_if_bounded(named.select("cst_id").distinct())
    rebuilt = silver.clean_customers(everything.join(touched, "cst_id", "left_semi"), load_ts)
    kept = current.join(touched, "cst_id", "left_anti")
    store.full_refresh(kept.unionByName(rebuilt), "silver", "crm_cust_info")
    return store.read("silver", "crm_cust_info")


def add_customer_keys(customers: DataFrame, store: TableStore) -> DataFrame:
    """Give every customer without a stored surrogate key the next free one; all (cst_id, customer_key).

    New customers are numbered by ascending id after the highest key given so
    far.  Each call that meets new customers adds one version that holds only
    them, so a key once given is never written again.
    """
    ids = customers.select("cst_id")
    highest = 0
    if store.exists("gold", "customer_keys"):
        given = store.read_all_versions("gold", "customer_keys")
        highest = given.agg(F.max("customer_key")).first()[0] or 0
        ids = ids.join(given, "cst_id", "left_anti").checkpoint()
        if ids.isEmpty():
            return given
    store.full_refresh(surrogate_key(ids, "customer_key", ["cst_id"]).select(
        "cst_id", (F.col("customer_key") + highest).alias("customer_key")), "gold", "customer_keys")
    return store.read_all_versions("gold", "customer_keys")


def customers_with_kept_keys(spark: SparkSession, bronze_customers: DataFrame, delivered: DataFrame,
                             store: TableStore) -> DataFrame:
    """The customer dimension after a delivery; customers known before it keep their surrogate keys."""
    known = (store.read("silver", "crm_cust_info") if store.exists("silver", "crm_cust_info")
             else silver.clean_customers(bronze_customers))
    add_customer_keys(known, store)
    merged = customer_upsert(spark, bronze_customers, delivered, store)
    return add_customer_keys(merged, store).join(merged, "cst_id").select(
        "customer_key", F.col("cst_id").alias("customer_id"), *_customer_columns(), F.col("cst_create_date").alias("create_date"))


def _customer_columns() -> list[Column]:
    return [F.col(c).alias(name) for c, name in (
        ("cst_key", "customer_number"), ("cst_firstname", "first_name"), ("cst_lastname", "last_name"),
        ("cst_marital_status", "maritial_status"), ("cst_gndr", "gender"))]


def customer_history(bronze_customers: DataFrame, delivered: DataFrame) -> DataFrame:
    """Every state a customer has had, with the days from which and until which it was valid."""
    states = silver.customer_states(bronze_customers.unionByName(delivered))
    versions = versions_of_states(states, "cst_id", "cst_create_date",
                                  ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"])
    return versions.select(F.col("cst_id").alias("customer_id"), *_customer_columns(), "start_date", "end_date")


def product_history_merge(spark: SparkSession, bronze_products: DataFrame,
                          delivered: DataFrame, store: TableStore,
                          load_ts: dt.datetime = LOAD_TS) -> DataFrame:
    """Merge delivered product versions into the stored silver product history.

    Delivered rows are kept; one replaces every earlier row, raw or delivered,
    with the same ``prd_id``.  End dates are rebuilt for every raw key the
    delivery touches, so a new version closes the previously current one.
    Stored rows are matched by the cleaned (category, product) pair a raw key
    maps to; every raw key mapping to a touched pair is rebuilt, so no stale
    version survives.
    """
    if not store.exists("silver", "crm_prd_info"):
        store.full_refresh(silver.clean_products(bronze_products, load_ts), "silver",
                           "crm_prd_info")
    current = store.read("silver", "crm_prd_info")
    new_ids = broadcast_if_bounded(
        delivered.where(F.col("prd_id").isNotNull()).select("prd_id").distinct())
    earlier = _delivered_before(store, "crm_prd_info_delivered", delivered)
    # Rows without an id replace nothing; the same delivery must not add them twice.
    unnamed = earlier.where("prd_id IS NULL").unionByName(delivered.where("prd_id IS NULL")).distinct()
    latest = (earlier.where("prd_id IS NOT NULL").join(new_ids, "prd_id", "left_anti")
              .unionByName(delivered.where("prd_id IS NOT NULL")).unionByName(unnamed))
    replaced = bronze_products.unionByName(earlier).join(new_ids, "prd_id", "left_semi")

    def image(df: DataFrame) -> DataFrame:
        return df.select(key_category("prd_key").alias("cat_id"),
                         key_product("prd_key").alias("prd_key"))

    touched = broadcast_if_bounded(
        image(delivered).unionByName(image(replaced)).distinct()
        .select(F.col("cat_id").alias("__p0"), F.col("prd_key").alias("__p1")).checkpoint())
    store.full_refresh(latest, "bronze", "crm_prd_info_delivered")
    stored = store.read("bronze", "crm_prd_info_delivered")
    all_ids = broadcast_if_bounded(stored.where("prd_id IS NOT NULL").select("prd_id").distinct())
    merged_input = bronze_products.join(all_ids, "prd_id", "left_anti").unionByName(stored)
    with_image = merged_input.select("*", key_category("prd_key").alias("__cat"),
                                     key_product("prd_key").alias("__prd"))
    affected_input = _match_pairs(with_image, touched, ("__cat", "__prd"))
    rebuilt = silver.clean_products(affected_input.select(*bronze_products.columns), load_ts)
    kept = _match_pairs(current, touched, ("cat_id", "prd_key"), anti=True)
    store.full_refresh(kept.unionByName(rebuilt), "silver", "crm_prd_info")
    return store.read("silver", "crm_prd_info")


class SalesAppendLog:
    """Silver sales kept as a base version plus one committed segment per applied batch.

    A batch of delivered files is written into a fresh attempt folder: first
    its rejected lines, then the list of its files, then its rows, whose job
    commit marks the attempt as applied.  Files named by a committed attempt
    are never applied again; an attempt that stopped midway has no commit
    marker, is never read, and its files are applied by the next run.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.store = TableStore(spark, self.root)

    def _attempts(self) -> list[str]:
        base = f"{self.root}/segments"
        return [f"{base}/{a}" for a in list_children(self.spark, base)
                if path_exists(self.spark, f"{base}/{a}/rows/_SUCCESS")]

    def applied_files(self) -> DataFrame:
        """Names of the files applied so far (a DataFrame: the list grows with time)."""
        attempts = self._attempts()
        if not attempts:
            return self.spark.createDataFrame([], "file_name string")
        return self.spark.read.parquet(*[f"{a}/files" for a in attempts]).select("file_name")

    def ensure_base(self, bronze_sales: DataFrame, load_ts: dt.datetime) -> None:
        if not self.store.exists("silver", "sales_base"):
            self.store.full_refresh(silver.clean_sales(bronze_sales, load_ts), "silver",
                                    "sales_base")

    def append(self, lines: DataFrame, load_ts: dt.datetime = LOAD_TS) -> int:
        """Apply every delivered sales file not yet applied; returns how many that were."""
        sales_lines = lines.where(
            extracts.target_table("file_name") == F.lit("crm_sales_details"))
        # File names never reach the driver: what is pending is an anti join with
        # the history, stored first and then met by a semi join with the lines.
        attempt = f"{self.root}/segments/attempt-{uuid.uuid4().hex}"
        (sales_lines.select("file_name").distinct()
         .join(self.applied_files(), "file_name", "left_anti").write.parquet(f"{attempt}/files"))
        pending = self.spark.read.schema("file_name string").parquet(f"{attempt}/files")
        applied = pending.count()
        if not applied:
            return 0
        batch = sales_lines.join(broadcast_if_bounded(pending), "file_name", "left_semi")
        classified = extracts.classify(batch)
        extracts.quarantine(classified).write.parquet(f"{attempt}/rejects")
        rows = silver.clean_sales(
            extracts.typed_rows(classified, "crm_sales_details", keep_source=True), load_ts, keep=("file_name",))
        rows.write.parquet(f"{attempt}/rows")
        return applied

    def delivered_rows(self) -> DataFrame:
        """The silver rows that came from delivered files, with ``file_name``."""
        attempts = self._attempts()
        if not attempts:
            return self.store.read("silver", "sales_base").select(
                F.lit(None).cast("string").alias("file_name"), "*").where(F.lit(False))
        return self.spark.read.parquet(*[f"{a}/rows" for a in attempts])

    def read(self) -> DataFrame:
        """The silver sales table: base rows plus every committed segment."""
        base = self.store.read("silver", "sales_base")
        out = base
        attempts = self._attempts()
        if attempts:
            seg = self.spark.read.parquet(*[f"{a}/rows" for a in attempts]).select(*base.columns)
            out = out.unionByName(seg)
        return out

    def rejects(self) -> DataFrame:
        return self.spark.read.parquet(*[f"{a}/rejects" for a in self._attempts()])


def sales_incremental_append(spark: SparkSession, bronze_sales: DataFrame, lines: DataFrame,
                             root: str, load_ts: dt.datetime = LOAD_TS) -> DataFrame:
    """Append newly delivered sales files to silver sales, each file exactly once."""
    log = SalesAppendLog(spark, root)
    log.ensure_base(bronze_sales, load_ts)
    log.append(lines, load_ts)
    return log.read()


def delivery_reconciliation(log: SalesAppendLog, lines: DataFrame) -> DataFrame:
    """Per delivered sales file: its lines, amount and customers, and what silver holds of them.

    The file's side counts every data line, good or bad; a field that is
    missing or no integer adds nothing.  Files without data lines are reported too.
    """
    judged = extracts.classify(lines.where(extracts.target_table("file_name") == "crm_sales_details"))
    is_data = F.col("status").isin(extracts.GOOD, extracts.BAD)
    delivered = judged.groupBy("file_name").agg(
        F.count_if(is_data).alias("file_lines"),
        F.sum(F.when(is_data, extracts.integer_field(6, "int"))).alias("file_amount"),
        F.count_distinct(F.when(is_data, extracts.integer_field(2, "bigint"))).alias("file_customers"))
    stored = log.delivered_rows().groupBy("file_name").agg(
        F.count(F.lit(1)).alias("silver_lines"), F.sum("sls_sales").alias("silver_amount"),
        F.count_distinct("sls_cust_id").alias("silver_customers"))
    return delivered.join(stored, "file_name", "left").select("file_name", *[
        F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in (
            "file_lines", "silver_lines", "file_amount", "silver_amount", "file_customers", "silver_customers")])


CUSTOMER_ATTRIBUTES = ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr",
                       "cst_create_date"]


def customer_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """(cst_id, change, column_name, old_value, new_value) per attribute in which two customer tables differ.

    ``change`` is ``new`` for customers that ``before`` lacks, whose NULL attributes are left out.
    """
    def packed(df: DataFrame, name: str) -> DataFrame:
        return df.select("cst_id", F.array(*[F.col(c).cast("string") for c in CUSTOMER_ATTRIBUTES]).alias(name))

    names = F.array(*[F.lit(c) for c in CUSTOMER_ATTRIBUTES])
    both = packed(after, "new").join(packed(before, "old"), "cst_id", "left").where(~F.col("new").eqNullSafe(F.col("old")))
    return both.select(
        "cst_id", F.when(F.col("old").isNull(), "new").otherwise("changed").alias("change"),
        F.posexplode(names).alias("i", "column_name"), "old", "new").select(
        "cst_id", "change", "column_name", F.get("old", F.col("i")).alias("old_value"),
        F.get("new", F.col("i")).alias("new_value")).where(~F.col("old_value").eqNullSafe(F.col("new_value")))
