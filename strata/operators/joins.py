"""Joins of the warehouse: enrichment, key lookup, orphan and anti checks.

No join here forces a broadcast of data whose size grows with the input.
Spark's planner and AQE pick broadcast (when a side is measured below the
threshold) or a shuffle join, and AQE splits skewed partitions of the
preserved side.  ``broadcast_if_bounded`` adds an explicit hint only after the
side's rows and bytes, counted up to a limit, have proven it small.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.text import join_key


# Largest lookup that is broadcast to every task instead of shuffled.
BROADCAST_MAX_ROWS = 500_000
BROADCAST_MAX_BYTES = 64 << 20

# Rows that one task of a shuffle sorts in memory, about.
ROWS_PER_TASK = 500_000


def shuffle_tasks(df: DataFrame, rows: int) -> int:
    """Tasks that share ``rows`` rows so that the memory of each stays the same however many rows there are.

    Never fewer than ``spark.sql.shuffle.partitions``.  Spark merges small
    partitions by their compressed bytes, which for narrow rows puts millions
    into one task; it leaves a number alone that ``repartition`` is given.
    """
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(rows / ROWS_PER_TASK))


def _width(value: Column, kind: T.DataType) -> Column:
    """Bytes that a value takes in memory, about."""
    if isinstance(kind, (T.StringType, T.BinaryType)):
        size = F.octet_length(value) + 8
    elif isinstance(kind, T.StructType):
        size = sum((_width(value[f.name], f.dataType) for f in kind.fields), F.lit(8))
    elif isinstance(kind, T.ArrayType):
        size = F.aggregate(value, F.lit(8).cast("bigint"), lambda total, item: total + _width(item, kind.elementType))
    elif isinstance(kind, T.MapType):
        size = _width(F.map_keys(value), T.ArrayType(kind.keyType)) + _width(
            F.map_values(value), T.ArrayType(kind.valueType))
    else:
        return F.lit(8).cast("bigint")
    return F.coalesce(size, F.lit(8)).cast("bigint")


def broadcast_if_bounded(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, *,
                         max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Hint a broadcast when ``df`` holds at most ``max_rows`` rows and ``max_bytes`` bytes, else return it as is.

    The check looks at no more than ``max_rows + 1`` rows and moves only their
    sizes, so it is cheap whatever the table's size.  Beyond either bound the join stays a
    shuffle join, whose skewed partitions AQE splits.
    """
    size = sum((_width(F.col(f"`{f.name}`"), f.dataType) for f in df.schema.fields), F.lit(0))
    found = df.select(size.alias("size")).limit(max_rows + 1).agg(F.count("*").alias("n"), F.sum("size").alias("size")).first()
    return F.broadcast(df) if found["n"] <= max_rows and (found["size"] or 0) <= max_bytes else df


def broadcast_or_shuffle(df: DataFrame) -> DataFrame:
    """Hint a broadcast when ``df`` is proven small, else a shuffle join.

    The planner judges a table by the files it comes from, which says little
    once its rows have been exploded.  Naming the shuffle join keeps it from
    broadcasting a table that is too large for that.
    """
    bounded = broadcast_if_bounded(df)
    return df.hint("merge") if bounded is df else bounded


def enrich_left(df: DataFrame, key: str | Column, *lookups: tuple[DataFrame, str], string_key: bool = True) -> DataFrame:
    """Left equi-join lookups, each given with its key column, onto the same key of a master table.

    Unmatched rows get NULLs and a repeated lookup key multiplies rows.  String
    keys match after trailing spaces are removed and both sides upper-cased.
    The lookups' other columns are added.  A lookup proven small is broadcast;
    otherwise the master table is partitioned once for all joins.
    """
    out = df.withColumn("__jk", join_key(key) if string_key else _c(key))
    for lookup, lookup_key in lookups:
        side = lookup.select((join_key(lookup_key) if string_key else F.col(lookup_key)).alias("__jk"),
                             *[c for c in lookup.columns if c != lookup_key])
        out = out.join(broadcast_or_shuffle(side), "__jk", "left")
    return out.drop("__jk")


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hot_keys(df: DataFrame, key: str | Column, share: float = 0.01, tracked: int = 10_000) -> dict:
    """Keys holding at least ``share`` of the rows with their shares, found in one pass.

    A frequent-items sketch (``approx_top_k``, at most ``tracked`` items per
    task, merged map-side) counts the heaviest keys while the rows are counted,
    so no sample and no second pass is needed.  At most ``1 / share`` keys can
    qualify, so what is collected is bounded.
    """
    return _counted_keys(df, key, share, tracked)[0]


def _counted_keys(df: DataFrame, key: str | Column, share: float, tracked: int = 10_000) -> tuple[dict, int]:
    """What ``hot_keys`` returns, and the number of all rows."""
    top = max(1, int(1 / share) + 1)
    row = (df.select(_c(key).alias("key"))
           .agg(F.expr(f"approx_top_k(key, {top}, {tracked}) FILTER (WHERE key IS NOT NULL)").alias("top"),
                F.count("key").alias("n"), F.count(F.lit(1)).alias("rows"))
           .first())
    return {t["item"]: t["count"] / row["n"] for t in row["top"] or [] if t["count"] >= share * row["n"]}, row["rows"]


def salted_left_join(big: DataFrame, small: DataFrame, key: str,
                     counted: tuple[DataFrame, Column] | None = None) -> DataFrame:
    """Left equi-join on ``key`` that spreads hot and NULL keys of ``big`` over many tasks.

    A hot key gets as many salts as its share of the rows would fill average
    partitions; its rows are dealt to them by a hash of the whole row, and its
    rows in ``small`` are copied once per salt.  NULL keys match nothing, so
    they go anywhere.  ``counted`` names a table upstream of ``big``, and its
    column, to count the keys in.  The number of rows found there sets the
    number of tasks, so none has to sort more of them as the table grows.
    """
    shares, rows = _counted_keys(*(counted or (big, key)), 0.001)
    partitions = shuffle_tasks(big, rows)
    hot = {k: s for k, s in shares.items() if s >= 1 / partitions}
    any_task = F.xxhash64(*[F.col(c) for c in big.columns])
    salts = F.lit(1)
    if hot:
        counts = F.create_map(*[F.lit(x) for k, s in hot.items() for x in (k, math.ceil(s * partitions) + 1)])
        salts = F.coalesce(F.try_element_at(counts, F.col(key)), F.lit(1))
    salted_big = big.withColumn("__salt", F.when(F.col(key).isNull(), any_task).otherwise(
        F.pmod(any_task, salts.cast("bigint"))))
    salted_small = small.where(F.col(key).isNotNull()).withColumn(
        "__salt", F.explode(F.sequence(F.lit(0).cast("bigint"), salts.cast("bigint") - 1)))
    dealt = salted_big.repartition(partitions, key, "__salt")
    return dealt.join(salted_small.hint("merge"), [key, "__salt"], "left").drop("__salt")


def left_lookup(big: DataFrame, small: DataFrame, key: str, counted: tuple[DataFrame, Column] | None = None) -> DataFrame:
    """Left join a lookup on ``key``: broadcast when proven small, else salted shuffle.

    ``counted`` names the table and column to find hot keys in, so that joins
    upstream of ``big`` don't run for it.
    """
    bounded = broadcast_if_bounded(small)
    if bounded is not small:
        return big.join(bounded, key, "left")
    return salted_left_join(big, small, key, counted)


def lookup_keys(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                surrogate: str, string_key: bool = True, also: tuple[str, ...] = (),
                source: DataFrame | None = None) -> DataFrame:
    """Attach a dimension's surrogate key, and the columns ``also``, to each fact row by natural key.

    Only these columns of the dimension take part, so the shuffled or
    broadcast side is as narrow as possible.  A dimension proven small is
    broadcast; a larger one is joined with hot fact keys salted, which are
    looked for in ``source``, the fact before any other join.  Unmatched facts
    stay with a NULL key.
    """
    fk = join_key(fact_key) if string_key else F.col(fact_key)
    dk = join_key(dim_key) if string_key else F.col(dim_key)
    jk = f"__jk_{surrogate}"
    slim = dim.select(dk.alias(jk), F.col(surrogate), *also)
    return left_lookup(fact.withColumn(jk, fk), slim, jk, (source if source is not None else fact, fk)).drop(jk)


def orphans_not_in(df: DataFrame, key: Column, ref: DataFrame, ref_key: Column) -> DataFrame:
    """Rows of ``df`` whose key is ``NOT IN`` the reference set (SQL three-valued logic).

    An empty set returns every row, NULL keys included; a set holding a NULL
    returns nothing; otherwise rows with a non-NULL key matching no element.
    The distinct reference keys are materialised once, and the two facts about
    the set (and its size) are observed while they are written; the rows then
    go through an anti join, broadcast when that observed size is small,
    otherwise shuffled with AQE splitting skewed partitions.
    """
    facts = Observation("not_in_reference")
    distinct_ref = (ref.select(ref_key.alias("__rk")).distinct()
                    .observe(facts, F.count(F.lit(1)).alias("n"),
                             F.count_if(F.col("__rk").isNull()).alias("n_null"))
                    .checkpoint())
    flags = facts.get
    if flags["n"] == 0:
        return df
    if flags["n_null"] > 0:
        return df.where(F.lit(False))
    if flags["n"] <= BROADCAST_MAX_ROWS:
        distinct_ref = F.broadcast(distinct_ref)
    probe = df.withColumn("__pk", key)
    return (probe.where(F.col("__pk").isNotNull())
            .join(distinct_ref, F.col("__pk") == F.col("__rk"), "left_anti")
            .drop("__pk"))


def outside_reference(df: DataFrame, key: Column, ref: DataFrame, ref_key: Column) -> Column | None:
    """Whether a row's key is NULL or no reference row has it, if the reference keys are integers without a gap.

    Surrogate keys are, and their first and last then tell all others.  None
    if there is a gap or no key.
    """
    if not all(isinstance(t.select(k).schema[0].dataType, (T.IntegerType, T.LongType)) for t, k in ((df, key), (ref, ref_key))):
        return None
    known = ref.select(ref_key.cast("bigint").alias("k")).where("k IS NOT NULL").distinct()
    found = known.agg(F.count("k").alias("n"), F.min("k").alias("first"), F.max("k").alias("last")).first()
    if not found["n"] or found["last"] - found["first"] + 1 != found["n"]:
        return None
    return key.isNull() | ~key.between(int(found["first"]), int(found["last"]))


def unmatched(df: DataFrame, key: Column, ref: DataFrame, ref_key: Column) -> DataFrame:
    """Rows of ``df`` with a NULL key or a key no reference row has (``LEFT JOIN ... IS NULL``).

    If the reference keys have no gap, their range picks the rows and none is
    moved.  Else the distinct keys of ``df`` are compared with the reference first, which
    moves a key once per task however many rows have it.  The rows are then
    picked by the keys without a match, which are few in a sound table and
    broadcast if so, instead of being shuffled whole.
    """
    outside = outside_reference(df, key, ref, ref_key)
    if outside is not None:
        return df.where(outside)
    known = ref.select(ref_key.alias("__rk")).where(F.col("__rk").isNotNull()).distinct()
    absent = df.select(key.alias("__rk")).distinct().join(broadcast_or_shuffle(known), "__rk", "left_anti").checkpoint()
    probe = df.withColumn("__pk", key)
    return probe.join(broadcast_or_shuffle(absent), F.col("__pk").eqNullSafe(F.col("__rk")), "left_semi").drop("__pk")
