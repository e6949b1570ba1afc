"""SimHash fingerprints and near-duplicate groups by multi-index hashing.

A fingerprint summarises a text's word shingles in 64 bits; texts that share
most shingles differ in few bits.  Groups are found on *distinct* fingerprints:

1. every fingerprint is cut into segments, few enough that two fingerprints
   within the allowed distance agree in one segment but for a small number of
   bits (the pigeonhole bound);
2. a table holds each fingerprint once per segment under the segment's value;
   a probe enumerates the small Hamming ball around its own segment value and
   fetches the table's matches;
3. the complete distance of each match is verified, and the links become
   connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F, types as T

from strata.llm.components import connected_components
from strata.llm.storage import discard, materialise
from strata.operators.joins import broadcast_if_bounded

HASH_SEED = 42
_CHUNK = 1 << 18


def fingerprint(text: str | None, shingle: int) -> int:
    """The 64-bit fingerprint of one text, as an unsigned integer (0 without words).

    A-Z are lower-cased, words are runs of anything but ASCII white space, and
    a bit is 1 if it is set in more than half of the shingle hashes.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    if len(words) > shingle:
        starts, ends = starts[: len(words) - shingle + 1], ends[shingle - 1:]
    else:
        starts, ends = starts[:1], ends[-1:]
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(starts), _CHUNK):
        spans = zip(starts[at:at + _CHUNK].tolist(), ends[at:at + _CHUNK].tolist())
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], ">u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(starts)).tobytes(), "big")


def _fingerprints(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            values = np.fromiter((fingerprint(t.as_py(), shingle) for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(values.view(np.int64))],
                names=[*batch.schema.names[:-1], "fingerprint"])
    return run


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4) -> DataFrame:
    """One row (key, fingerprint) per document; the fingerprint is a signed 64-bit integer."""
    kind = docs.schema[key].dataType
    schema = T.StructType([T.StructField("key", kind), T.StructField("fingerprint", T.LongType())])
    return docs.select(F.col(key).alias("key"), F.col(text)).mapInArrow(_fingerprints(shingle), schema)


def segment_plan(distance: int, segments: int) -> list[tuple[int, int, int]]:
    """(shift, width, radius) per segment.

    The radii sum to ``distance - segments + 1``: two fingerprints that miss
    every radius differ in at least ``sum(radius + 1) > distance`` bits.
    """
    spare = distance - segments + 1
    if spare < 0:
        raise ValueError("use at most one segment more than the distance")
    plan, shift = [], 0
    for i in range(segments):
        width = 64 // segments + (i >= segments - 64 % segments)
        plan.append((shift, width, spare // segments + (i < spare % segments)))
        shift += width
    return plan


def hamming_ball(width: int, radius: int) -> list[int]:
    """Every mask of ``width`` bits with at most ``radius`` bits set."""
    return [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(width), r)]


def _segment(column: str, shift: int, width: int):
    return F.shiftrightunsigned(F.col(column), shift).bitwiseAND(F.lit((1 << width) - 1))


def _table(prints: DataFrame, plan: list[tuple[int, int, int]]) -> DataFrame:
    """Each fingerprint once per segment, under the segment's value."""
    keys = F.array(*[F.struct(F.lit(i).alias("segment"), _segment("fp", s, w).alias("value"))
                     for i, (s, w, _) in enumerate(plan)])
    return prints.select("*", F.inline(keys))


def _probes(prints: DataFrame, plan: list[tuple[int, int, int]]) -> DataFrame:
    """Each fingerprint under every value in the Hamming ball around each of its segments."""
    def ball(segment: int, shift: int, width: int, radius: int):
        masks = F.array(*[F.lit(m).cast("long") for m in hamming_ball(width, radius)])
        return F.transform(masks, lambda mask: F.struct(
            F.lit(segment).alias("segment"), _segment("fp", shift, width).bitwiseXOR(mask).alias("value")))

    keys = F.concat(*[ball(i, *part) for i, part in enumerate(plan)])
    return prints.select("*", F.inline(keys))


def _close(first: str, second: str, distance: int):
    return F.bit_count(F.col(first).bitwiseXOR(F.col(second))) <= distance


def link_fingerprints(prints: DataFrame, distance: int = 4, segments: int = 3) -> DataFrame:
    """One row (node, component) per distinct fingerprint ``fp`` that has a neighbour.

    Crowded neighbourhoods are merged first: each table bucket links its
    members to its smallest one.  The full search then only fetches matches
    whose components still differ, so a dense group never yields all its pairs.
    """
    plan = segment_plan(distance, segments)
    table = _table(prints, plan)
    least = table.groupBy("segment", "value").agg(F.min("fp").alias("hub"), F.count("*").alias("n")).where("n > 1")
    stars = (table.join(least, ["segment", "value"]).where(F.col("fp") != F.col("hub"))
             .where(_close("fp", "hub", distance)).select("fp", "hub"))
    merged = connected_components(stars, "fp", "hub").withColumnRenamed("node", "fp")
    labelled = materialise(prints.join(merged, "fp", "left")
                           .select("fp", F.coalesce("component", "fp").alias("group")), "simhash-groups")
    others = _table(labelled.select(F.col("fp"), F.col("group")), plan).withColumnsRenamed(
        {"fp": "other", "group": "other_group"})
    found = (_probes(labelled, plan).join(others, ["segment", "value"])
             .where((F.col("fp") < F.col("other")) & (F.col("group") != F.col("other_group"))
                    & _close("fp", "other", distance)).select("group", "other_group"))
    links = found.union(merged.select("fp", "component"))
    groups = connected_components(links, "group", "other_group")
    discard(labelled)
    return groups


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text",
                          shingle: int = 4, distance: int = 4, segments: int = 3) -> DataFrame:
    """One row (key, fingerprint, component_id) per document.

    ``component_id`` is the smallest key among all documents reachable over
    links of at most ``distance`` differing bits, itself included.  Texts that
    are NULL or hold no word share fingerprint 0 and are linked like any other.
    Repeated rows stay repeated; a NULL key keeps its row, and a group of NULL
    keys alone has a NULL component.  An empty table gives an empty result.
    """
    prints = materialise(fingerprints(docs, key, text, shingle), "simhash")
    distinct = materialise(prints.groupBy(F.col("fingerprint").alias("fp")).agg(F.min("key").alias("least")),
                           "simhash-distinct")
    groups = link_fingerprints(distinct.select("fp"), distance, segments)
    labelled = distinct.join(groups.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "component", F.coalesce("component", "fp"))
    smallest = labelled.groupBy("component").agg(F.min("least").alias("component_id"))
    named = labelled.join(smallest, "component").select(F.col("fp").alias("fingerprint"), "component_id")
    return prints.join(named, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                         shingle: int = 4, distance: int = 4) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest key.

    Of different texts under that key, the one with the smaller hash stays, and
    of rows that repeat both, one.  Columns are those of the input; a group
    without any key keeps one row.
    """
    name = F.struct(F.col(key).isNull().alias("none"), F.col(key).alias("key"), F.xxhash64(text).alias("hash"))
    groups = near_duplicate_groups(docs.select(name.alias("__doc"), text), "__doc", text, shingle, distance)
    # All that is not simply kept: names that go, and kept names that several rows bear.
    special = materialise(
        groups.groupBy("__doc", "component_id").agg(F.count("*").alias("rows"))
        .select("__doc.*", (F.col("__doc") == F.col("component_id")).alias("stays"), "rows")
        .where("not stays or rows > 1").select(F.col("key").alias("__key"), F.col("hash").alias("__hash"), "stays"),
        "simhash-removed")
    same = docs[key].eqNullSafe(F.col("__key")) & (F.xxhash64(docs[text]) == F.col("__hash"))
    single = docs.join(broadcast_if_bounded(special.drop("stays")), same, "left_anti")
    repeated = docs.join(broadcast_if_bounded(special.where("stays").drop("stays")), same).dropDuplicates(
        ["__key", "__hash"]).select(*[docs[c] for c in docs.columns])
    return single.union(repeated)
