"""Structured Streaming over delivered extract lines.

Deliveries land as Parquet files of lines (``file_name``, ``line_no``,
``line``, ``received_at``) in a landing folder.  Four continuous jobs read
that folder as a stream:

* ``start_sales_ingest``        cleaned silver sales lines (append, exactly once)
* ``start_daily_sales``         per-day totals, updated in place
* ``start_order_totals``        date and amount of every order, for bursts of orders
* ``start_extract_validation``  good and bad lines per delivered file

Each job keeps its progress in a checkpoint folder, so a restart resumes
after the last committed micro-batch; file sinks and the versioned table
store make a replayed batch overwrite, never duplicate.  Bad lines go to a
quarantine sink as they arrive.  No watermark drops late lines: a late file
still lands in its day.  Aggregation state is bounded by the calendar (one
entry per day) and by the number of files, not by lines; only the order totals
keep a row for every order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.plans.customers import order_bursts, order_totals
from strata.plans.silver import clean_sales
from strata.sources import extracts
from strata.sources.tables import TableStore

LINE_SCHEMA = "file_name string, line_no bigint, line string, received_at timestamp_ntz"
SALES = "crm_sales_details"


def read_deliveries(spark: SparkSession, landing: str) -> DataFrame:
    """The landing folder as a stream of lines; a micro-batch takes every file that has arrived."""
    return spark.readStream.schema(LINE_SCHEMA).parquet(landing)


def cleaned_sales_lines(lines: DataFrame) -> DataFrame:
    """Good sales lines cleaned by the silver rules, keyed by file name and line number."""
    typed = extracts.typed_rows(extracts.classify(lines), SALES, keep_source=True)
    return clean_sales(typed, keep=("file_name", "line_no")).drop("dwh_create_date")


def daily_totals(cleaned: DataFrame) -> DataFrame:
    """Lines, sales and quantity per order date (NULL dates form one group)."""
    return cleaned.groupBy("sls_order_dt").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("sls_sales").cast("bigint").alias("sales"),
        F.sum("sls_quantity").cast("bigint").alias("quantity"))


def per_file_counts(lines: DataFrame) -> DataFrame:
    """Good and bad data lines per delivered file of a known table."""
    classified = extracts.classify(lines).where(F.col("target_table").isNotNull())
    return classified.groupBy("target_table", "file_name").agg(
        F.count_if(F.col("status") == extracts.GOOD).alias("good_lines"),
        F.count_if(F.col("status") == extracts.BAD).alias("bad_lines"))


def extract_validation(store: TableStore) -> DataFrame:
    """Delivered files, good and bad data lines per target table, as far as the stream has come."""
    return store.read("streaming", "validated_files").groupBy("target_table").agg(
        F.count(F.lit(1)).alias("files"), F.sum("good_lines").alias("good_lines"), F.sum("bad_lines").alias("bad_lines"))


def _quarantine_sink(lines: DataFrame, output: str, checkpoint: str,
                     only: str | None = None) -> StreamingQuery:
    bad = extracts.quarantine(extracts.classify(lines))
    if only:
        bad = bad.where(F.col("target_table") == only)
    return (bad.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", f"{checkpoint}/quarantine")
            .trigger(availableNow=True).start(f"{output}/quarantine"))


def start_sales_ingest(spark: SparkSession, landing: str, output: str,
                       checkpoint: str) -> list[StreamingQuery]:
    """Continuously append cleaned sales lines to ``<output>/rows``; bad lines to quarantine.

    Runs until the landing folder is drained (``availableNow``); schedule it
    again, or switch the trigger to a processing-time interval, to keep going.
    """
    lines = read_deliveries(spark, landing)
    rows = (cleaned_sales_lines(lines).writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", f"{checkpoint}/rows")
            .trigger(availableNow=True).start(f"{output}/rows"))
    return [rows, _quarantine_sink(lines, output, checkpoint, SALES)]


def start_daily_sales(spark: SparkSession, landing: str, store: TableStore,
                      checkpoint: str) -> StreamingQuery:
    """Maintain ``streaming.daily_sales`` in ``store``: each micro-batch switches in the
    complete, updated per-day totals as a new version."""
    totals = daily_totals(cleaned_sales_lines(read_deliveries(spark, landing)))

    def publish(batch: DataFrame, epoch: int) -> None:
        store.full_refresh(batch, "streaming", "daily_sales")

    return (totals.writeStream.outputMode("complete").foreachBatch(publish)
            .option("checkpointLocation", f"{checkpoint}/daily_sales")
            .trigger(availableNow=True).start())


def start_order_totals(spark: SparkSession, landing: str, store: TableStore, checkpoint: str) -> StreamingQuery:
    """Keep the date and amount of every order up to date in ``streaming.order_totals`` of ``store``.

    The state holds one row per order, keyed by customer and order, so a
    customer with many orders spreads over all tasks.  Each micro-batch adds a
    version with the orders that it changed and its number; a repeated batch
    adds the same rows again.  Nothing is dropped for being late.
    """
    totals = order_totals(cleaned_sales_lines(read_deliveries(spark, landing)))

    def publish(batch: DataFrame, epoch: int) -> None:
        store.full_refresh(batch.withColumn("epoch", F.lit(epoch)), "streaming", "order_totals")

    return (totals.writeStream.outputMode("update").foreachBatch(publish)
            .option("checkpointLocation", f"{checkpoint}/order_totals")
            .trigger(availableNow=True).start())


def customer_order_bursts(store: TableStore) -> DataFrame:
    """Bursts of orders per customer, from the latest state of every order that has arrived."""
    latest = store.read_all_versions("streaming", "order_totals").groupBy("customer_id", "order_number").agg(
        F.max_by(F.struct("order_date", "sales"), "epoch").alias("now"))
    return order_bursts(latest.select("customer_id", "now.*"))


def start_extract_validation(spark: SparkSession, landing: str, store: TableStore,
                             output: str, checkpoint: str) -> list[StreamingQuery]:
    """Maintain ``streaming.validated_files`` (good and bad lines of every file) in
    ``store``; bad lines go to ``<output>/quarantine`` as they arrive."""
    lines = read_deliveries(spark, landing)

    def publish(batch: DataFrame, epoch: int) -> None:
        store.full_refresh(batch, "streaming", "validated_files")

    counts = (per_file_counts(lines).writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", f"{checkpoint}/validation")
              .trigger(availableNow=True).start())
    return [counts, _quarantine_sink(lines, output, checkpoint)]


def await_all(queries: list[StreamingQuery] | StreamingQuery) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
