"""Gap-free surrogate keys 1..N in one global order, without a single-task window.

A plain ``row_number() over (order by ...)`` moves every row into one task.
Here the rows are split into ordered buckets whose boundaries are fixed
literals taken from a bounded sample; each bucket is numbered by its own
window, and a running total over the few bucket sizes (broadcast, its size is
the bucket count) turns local numbers into global ones.  Because the
boundaries are literals, recomputing a lost partition puts every row in the
same bucket again, so keys are stable under executor loss.

Identical rows are first collapsed into one row with a multiplicity (combined
map-side), and large multiplicities are cut into chunks that order after each
other, so even a single row repeated millions of times is spread over buckets.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

_COPIES, _CHUNK, _LEN, _BUCKET, _BEFORE, _OFFSET, _ROWS, _SORT = (
    "__copies", "__chunk", "__len", "__bucket", "__before", "__offset", "__rows", "__sort_key")


def _sort_key(columns: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in columns])


def _bucket_of(sort_key: Column, boundaries: list, key_type) -> Column:
    """Index of the bucket holding ``sort_key``: how many boundaries are <= it.

    A binary search written as a fold over ceil(log2(n)) steps against one
    array literal, so the expression size does not grow with the bucket count.
    """
    n = len(boundaries)
    if n == 0:
        return F.lit(0)
    bounds = F.array(*[F.lit(b).cast(key_type) if b is None else _struct_literal(b, key_type)
                       for b in boundaries])
    steps = max(1, math.ceil(math.log2(n + 1)))
    init = F.struct(F.lit(0).alias("lo"), F.lit(n).alias("hi"))

    def step(state, _):
        lo, hi = state["lo"], state["hi"]
        mid = F.floor((lo + hi) / 2).cast("int")
        probe = F.element_at(bounds, mid + 1)
        go_left = sort_key < probe
        return F.when(lo >= hi, state).otherwise(
            F.when(go_left, F.struct(lo.alias("lo"), mid.alias("hi")))
            .otherwise(F.struct((mid + 1).alias("lo"), hi.alias("hi"))))

    return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), init, step)["lo"]


def _struct_literal(row, key_type) -> Column:
    fields = []
    for field, value in zip(key_type.fields, row):
        fields.append(F.lit(value).cast(field.dataType).alias(field.name))
    return F.struct(*fields)


def surrogate_key(df: DataFrame, name: str, order_by: Sequence[str],
                  rows_per_bucket: int = 1_000_000, max_buckets: int = 2048,
                  sample_per_bucket: int = 30, chunk_rows: int = 1_000_000,
                  seed: int = 17, unique: bool = False) -> DataFrame:
    """Prepend ``name``: 1..N over all rows ordered by ``order_by`` and then the
    remaining columns, ascending, NULLs first (binary string order).

    Rows identical in every column are interchangeable, so their keys are
    consecutive and which copy gets which key does not matter.  ``unique`` says
    that no two rows are identical, as after a grouping; they are then not
    held in memory a second time to collapse them.
    """
    cols = list(df.columns)
    sort_cols = list(order_by) + [c for c in cols if c not in order_by]

    if unique:
        chunked = df.select("*", F.lit(0).cast("bigint").alias(_CHUNK), F.lit(1).cast("bigint").alias(_LEN))
    else:
        collapsed = df.groupBy(*cols).agg(F.count(F.lit(1)).alias(_COPIES))
        chunked = (collapsed
                   .withColumn(_CHUNK, F.explode(F.sequence(
                       F.lit(0).cast("bigint"),
                       F.floor((F.col(_COPIES) - 1) / chunk_rows).cast("bigint"))))
                   .withColumn(_LEN, F.least(F.lit(chunk_rows).cast("bigint"),
                                             F.col(_COPIES) - F.col(_CHUNK) * chunk_rows))
                   .drop(_COPIES))
    order_cols = sort_cols + [_CHUNK]
    # Materialise the collapsed rows once: the boundary sample and the
    # numbering both read them, and recomputing upstream joins is costly.  The
    # sizes are observed while the checkpoint is written, with no extra pass.
    sizes = Observation("surrogate_key_sizes")
    chunked = chunked.observe(sizes, F.count(F.lit(1)).alias("n"),
                              F.sum(_LEN).alias("rows")).checkpoint()
    stats = sizes.get
    n_chunks, n_rows = int(stats["n"] or 0), int(stats["rows"] or 0)
    n_buckets = max(1, min(max_buckets, math.ceil(n_rows / rows_per_bucket)))
    i = "__i"

    if n_buckets == 1:
        # Few enough rows for one ordered task: no bucket offsets are needed.
        before = Window.orderBy(*[F.asc_nulls_first(c) for c in order_cols]).rowsBetween(
            Window.unboundedPreceding, -1)
        ranked = chunked.withColumn(_BEFORE, F.coalesce(F.sum(_LEN).over(before), F.lit(0)))
        out = ranked.select("*", F.explode(F.sequence(
            F.lit(0).cast("bigint"), F.col(_LEN) - 1)).alias(i))
        key = (F.col(_BEFORE) + F.col(i) + 1).cast("bigint").alias(name)
        return out.select(key, *cols)

    fraction = min(1.0, sample_per_bucket * n_buckets / max(1, n_chunks))
    key_col = _sort_key(order_cols).alias(_SORT)
    sample = (chunked.select(key_col).sample(False, fraction, seed)
              .orderBy(*[F.asc_nulls_first(f"{_SORT}.{c}") for c in order_cols])
              .collect())
    keys = [r[_SORT] for r in sample]
    step = len(keys) / n_buckets
    boundaries = []
    for b_i in range(1, n_buckets):
        b = keys[min(len(keys) - 1, int(b_i * step))] if keys else None
        if b is not None and (not boundaries or b != boundaries[-1]):
            boundaries.append(b)
    key_type = chunked.select(key_col).schema[_SORT].dataType
    bucket = _bucket_of(_sort_key(order_cols), boundaries, key_type)
    n_buckets = len(boundaries) + 1

    bucketed = chunked.withColumn(_BUCKET, bucket.cast("int"))
    totals = bucketed.groupBy(_BUCKET).agg(F.sum(_LEN).alias(_ROWS))
    offsets = totals.select(
        _BUCKET,
        F.coalesce(F.sum(_ROWS).over(Window.orderBy(_BUCKET).rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias(_OFFSET))

    in_bucket = Window.partitionBy(_BUCKET).orderBy(
        *[F.asc_nulls_first(c) for c in order_cols]).rowsBetween(Window.unboundedPreceding, -1)
    ranged = (bucketed.repartitionByRange(n_buckets, _BUCKET)
              .withColumn(_BEFORE, F.coalesce(F.sum(_LEN).over(in_bucket), F.lit(0))))
    # offsets has one row per bucket, a size fixed by n_buckets, so it is broadcast.
    numbered = ranged.join(F.broadcast(offsets), _BUCKET)
    out = numbered.select(
        "*", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(_LEN) - 1)).alias(i))
    key = (F.col(_OFFSET) + F.col(_BEFORE) + F.col(i) + 1).cast("bigint").alias(name)
    return out.select(key, *cols)
