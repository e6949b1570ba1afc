"""Mixing sources to target weights by weighted fair queueing.

Each source is a queue of its shuffled documents, repeated as often as the
mix allows.  A document's virtual finish time is the source's words up to and
including it, divided by the source's target.  Serving all queues in order of
finish time and stopping at the total budget gives every source its share at
any point of the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from strata.llm.ordering import running_totals
from strata.llm.storage import materialise
from strata.operators.joins import broadcast_if_bounded


def source_targets(sizes: DataFrame, weights: tuple[int, ...], budget: float, repeats: int) -> DataFrame:
    """(source, source_size, target) from one row (source, source_size) per source.

    Sources take the weights in turn, in code-point order with NULL last.
    Targets share ``budget`` times all words by weight, but none exceeds
    ``repeats`` times its source; what is cut off goes to the others by weight.
    The cut-off level is found in closed form over sources sorted by the level
    at which each is full.
    """
    everything = Window.partitionBy(F.lit(0))
    ranked = sizes.withColumn("rank", F.row_number().over(
        everything.orderBy(F.col("source").asc_nulls_last())) - 1)
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighted = ranked.withColumns({
        "weight": F.get(cycle, (F.col("rank") % len(weights)).cast("int")),
        "most": (F.col("source_size") * repeats).cast("double"),
        "all_words": F.sum("source_size").over(everything)})
    filling = everything.orderBy(F.col("most") / F.col("weight"), "rank")
    full_before = F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (F.col("all_words") * budget - full_before) / weight_left
    levelled = weighted.withColumn("level", level).withColumn(
        "level", F.min(F.when(F.col("level") < F.col("most") / F.col("weight"), F.struct(
            F.col("most") / F.col("weight"), "rank", "level"))).over(everything)["level"])
    return levelled.select("source", "rank", "source_size", F.least(
        "most", F.coalesce(F.col("level") * F.col("weight"), F.col("most"))).alias("target"), "all_words")


def fair_mix(rows: DataFrame, source: str = "source", size: str = "size", tie: tuple[str, ...] = ("doc_id",),
             weights: tuple[int, ...] = (3, 1, 2), budget: float = 1.5, repeats: int = 2,
             seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """(documents, served): the stored rows with their targets, and the mix in order.

    ``documents`` holds every input row plus ``__row``, ``__source_size`` and
    ``__target``.  ``served`` holds one row (__row, copy, finish, position, size)
    per document taken, sorted by finish time over all partitions; copies beyond the first
    come after the whole source was served once.  ``tie`` names the columns
    that seed the shuffle, so the same rows are always mixed alike.  Documents
    without words are never short of budget and are served once.
    """
    stored = materialise(rows.withColumn("__row", F.monotonically_increasing_id()), "mix-rows")
    slim = stored.select("__row", F.col(source).alias("source"), F.col(size).cast("long").alias("size"),
                         F.xxhash64(F.lit(seed), *[F.col(c) for c in tie]).alias("shuffled"))
    targets = materialise(source_targets(slim.groupBy("source").agg(F.sum("size").alias("source_size")),
                                         weights, budget, repeats), "mix-targets")
    small = broadcast_if_bounded(targets)
    ranked = slim.join(small, slim["source"].eqNullSafe(small["source"])).select(
        "__row", "rank", "size", "shuffled", "source_size", "target", "all_words")
    queued = running_totals(ranked, ["rank"], ["shuffled", "__row"], "size")
    copies = queued.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1)))).where(
        "copy = 0 or size > 0")
    served = copies.withColumn("finish", F.coalesce(F.try_divide(
        F.col("before") + F.col("size") + F.col("copy") * F.col("source_size"), F.col("target")), F.lit(0.0))
    ).where(F.col("finish") < 2).drop("before").withColumn("everything", F.lit(0))
    placed = running_totals(served, ["everything"], ["finish", "rank", "shuffled", "__row"], "size", "position")
    taken = placed.where(F.col("position") + F.col("size") <= F.floor(F.col("all_words") * budget))
    documents = stored.join(small.select(
        F.col("source").alias("__source"), F.col("source_size").alias("__source_size"), F.col("target").alias("__target")),
                            stored[source].eqNullSafe(F.col("__source"))).drop("__source")
    return documents, taken.select("__row", "copy", "finish", "position", "size")


def word_count(text: str = "text"):
    """Number of runs of anything but ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), budget: float = 1.5,
                  repeats: int = 2) -> DataFrame:
    """The documents of the mix, in serving order, with the input's columns.

    A document taken twice appears twice.  Empty texts are kept once.
    """
    sized = docs.withColumns({"__size": word_count(), "__text": F.xxhash64("text")})
    documents, served = fair_mix(sized, "source", "__size", ("doc_id", "__text"), weights, budget, repeats)
    places = materialise(served.select("__row", F.col("position").alias("__position")), "mix-served")
    return (documents.join(broadcast_if_bounded(places), "__row")
            .repartitionByRange("__position", "__row").sortWithinPartitions("__position", "__row")
            .select(*docs.columns))
