"""Running totals over a global order, without a single-task window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from strata.llm.storage import materialise


def running_totals(rows: DataFrame, group: list[str], order: list[str], value: str, out: str = "before") -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the group that come earlier.

    Rows are dealt to partitions by ranges of (group, order) and stored; each
    partition is summed, and a row's total is its partition's base plus a
    running sum inside the partition.  A group of any size thus spreads over
    all partitions.  ``group`` columns must not be NULL.  ``order`` should make
    rows distinct where their order matters.
    """
    dealt = materialise(
        rows.repartitionByRange(*group, *order).withColumn("__part", F.spark_partition_id()), "ordered")
    earlier = Window.partitionBy(*group).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    bases = (dealt.groupBy("__part", *group).agg(F.sum(value).alias("__sum"))
             .withColumn("__base", F.coalesce(F.sum("__sum").over(earlier), F.lit(0))).drop("__sum"))
    inside = Window.partitionBy("__part", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (dealt.join(bases, ["__part", *group])
            .withColumn(out, F.col("__base") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .drop("__part", "__base"))
