"""Removal of long word passages that occur more than once, by prefix-partitioned suffix trees.

A window is a suffix of a text cut off at ``window`` words.  Two equal windows
hold the same words, so they also agree on their least ``PREFIX``-word run (by
hash) and its place.  That run is the prefix that deals suffixes to groups, and
neighbouring windows with the same run travel as one stretch of text:

1. stretches whose run occurs only once hold no repeat and end here;
2. stretches with equal content are repeats of each other as a whole;
3. for the others, a group's suffix tree is grown level by level to the depth
   of a window, doubling the depth each time; internal nodes at that depth are
   the repeated windows.  Groups too large for a task's memory are split by
   longer prefixes, up to the whole window, and counted instead.

A passage is then removed as the union of its repeated windows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from strata.llm.storage import materialise
from strata.llm.words import coded_words, gather, text_slices

PREFIX = 8
# Largest number of distinct stretches that one group's tree is built from.
CROWD = 1000
_TREE_WORDS = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_DOC = ["doc", "text_hash"]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    distinct, codes, offsets = coded_words(texts)
    names = distinct.to_numpy(zero_copy_only=False).astype(object)
    return pd.util.hash_array(names, categorize=False)[codes], offsets


def _run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each position on."""
    n = max(0, len(words) - length + 1)
    total = np.zeros(n, np.uint64)
    for i in range(length):
        total = total * _BASE + words[i:i + n]
    return _mixed(total)


def stretches(words: np.ndarray, offsets: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """(text, first window, number of windows, prefix hash, content hash) of each stretch.

    The windows of a stretch have their least word run, the leftmost of equal
    ones, at the same position.
    """
    none = np.zeros(0, np.int64)
    runs = _run_hashes(words, PREFIX)
    span, width = window - PREFIX + 1, 1
    if len(words) < window:
        return none, none, none, none.astype(np.uint64), none.astype(np.uint64)
    least, place = runs, np.arange(len(runs))
    while width < span:  # least run of the next ``width`` positions, doubling
        shift = min(width, span - width)
        later = least[shift:] < least[:-shift]
        place = np.where(later, place[shift:], place[:-shift])
        least = np.where(later, least[shift:], least[:-shift])
        width += shift
    text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(least)]
    starts = np.nonzero(np.arange(len(least)) + window <= offsets[1:][text_of])[0]
    if not len(starts):
        return none, none, none, none.astype(np.uint64), none.astype(np.uint64)
    new = np.ones(len(starts), bool)
    new[1:] = (np.diff(starts) != 1) | (np.diff(place[starts]) != 0) | (np.diff(text_of[starts]) != 0)
    first = np.nonzero(new)[0]
    begin, count = starts[first], np.diff(np.append(first, len(starts)))
    powers = np.full(len(words) + 1, _BASE)
    powers[0] = 1
    powers = np.cumprod(powers)
    back = np.full(len(words) + 1, _INVERSE)
    back[0] = 1
    back = np.cumprod(back)
    sums = np.concatenate(([np.uint64(0)], np.cumsum(_mixed(words) * powers[:-1])))
    content = _mixed((sums[begin + count + window - 1] - sums[begin]) * back[begin] + count.astype(np.uint64))
    return text_of[begin], begin - offsets[text_of[begin]], count, least[begin], content


def _stretch_rows(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, 2):
                text, first, count, prefix, content = stretches(*_word_hashes(rows.column(2)), window)
                at = pa.array(text)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).take(at), rows.column(1).take(at), pa.array(first.astype(np.int32)),
                     pa.array(count.astype(np.int32)), pa.array(prefix.view(np.int64)),
                     pa.array(content.view(np.int64))],
                    names=[*_DOC, "start", "n", "prefix", "content"])
    return run


def _suffix_rows(window: int):
    """Cut the wanted stretches out of their texts; those of crowded groups become one hash per window."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for doc, text_hash, text, wanted in zip(*(batch.column(i) for i in range(4))):
                words = text.as_py().encode().split()
                for piece in wanted.as_py():
                    start, n, prefix = piece["start"], piece["n"], piece["prefix"]
                    if not piece["crowded"]:
                        out.append((doc.as_py(), text_hash.as_py(), start, n, prefix, 0,
                                    b" ".join(words[start:start + n + window - 1])))
                        continue
                    for at in range(start, start + n):
                        digest = hashlib.blake2b(b" ".join(words[at:at + window]), digest_size=8).digest()
                        out.append((doc.as_py(), text_hash.as_py(), at, 1, prefix,
                                    int.from_bytes(digest, "little", signed=True), None))
            kinds = [batch.schema.field(0).type, pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64()]
            columns = list(zip(*out)) or [[]] * 7
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, k) for c, k in zip(columns, kinds)), pa.array(columns[6], pa.binary()).cast(pa.string())],
                names=[*_DOC, "start", "n", "prefix", "whole", "words"])
    return run


def repeated_suffixes(words: np.ndarray, lengths: np.ndarray, window: int) -> np.ndarray:
    """For each stretch, one after the other: whether the suffix at each of its windows is a node of two leaves or more.

    ``words`` holds the stretches' word codes.  A node's number at depth 2d
    comes from the pair of nodes at depth d that its path consists of.
    """
    total = len(words) + len(lengths)
    ends = np.cumsum(lengths + 1) - 1
    nodes = np.empty(total, np.int64)
    inside = np.ones(total, bool)
    inside[ends] = False
    nodes[inside] = words
    nodes[ends] = words.max(initial=0) + 1 + np.arange(len(lengths))  # no path crosses from one stretch to the next
    depth = 1
    while depth < window:
        step = min(depth, window - depth)
        pairs = nodes[:-step] * (total + int(nodes.max()) + 1) + nodes[step:]
        nodes = np.unique(pairs, return_inverse=True)[1]
        depth += step
    windows = lengths - window + 1
    leaves = nodes[gather(ends - lengths, windows)]
    return np.bincount(leaves)[leaves] > 1


def _tree_rows(window: int):
    def repeats(group: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        _, codes, offsets = coded_words(pa.array([g[5] for g in group]))
        found = repeated_suffixes(codes, np.diff(offsets), window)
        counts = np.array([g[3] for g in group])
        owner = np.repeat(np.arange(len(group)), counts)[found]
        start = (np.array([g[2] for g in group]) - np.cumsum(counts) + counts)[owner] + np.nonzero(found)[0]
        new = np.ones(len(owner), bool)
        new[1:] = (np.diff(owner) != 0) | (np.diff(start) != 1)
        first = np.nonzero(new)[0]
        own = owner[first]
        return pa.RecordBatch.from_arrays(
            [pa.array([group[i][0] for i in own], kind), pa.array([group[i][1] for i in own], pa.int64()),
             pa.array(start[first].astype(np.int32)),
             pa.array(np.diff(np.append(first, len(owner))).astype(np.int32))], names=[*_DOC, "start", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, size, kind = [], 0, None
        for batch in batches:
            kind = batch.schema.field(0).type
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                # Whole groups share a tree until it is large enough.
                if size > _TREE_WORDS and row[4] != group[-1][4]:
                    yield repeats(group, kind)
                    group, size = [], 0
                group.append(row)
                size += row[3] + window
        if group:
            yield repeats(group, kind)
    return run


def _removal(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, kept = [], [], []
            for text, spans in zip(batch.column(1), batch.column(2)):
                words = (text.as_py() or "").encode().split()
                total.append(len(words))
                if spans.is_valid:
                    gone = np.zeros(len(words) + 1, np.int64)
                    for span in spans.as_py():
                        gone[span["start"]] += 1
                        gone[span["start"] + span["n"] + window - 1] -= 1
                    words = [words[i] for i in np.nonzero(np.cumsum(gone)[:-1] == 0)[0]]
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], names=["key", "n_words", "n_removed", "kept"])
    return run


def drop_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = 35) -> DataFrame:
    """(key, n_words, n_removed, kept) per document: the text without the words of repeated windows.

    Every word is removed that lies in a run of ``window`` words which also
    starts anywhere else, in the same document or another.  Words are runs of
    anything but ASCII white space; the kept ones are joined by one space.  A
    NULL text has none.  Repeated rows repeat each other; NULL keys stay.
    """
    kind = docs.schema[key].dataType
    name = kind.simpleString()
    named = docs.select(F.coalesce(F.col(key), F.lit("0").cast(kind)).alias("doc"),
                        F.xxhash64(text).alias("text_hash"), F.col(key).alias("key"), F.col(text).alias("text"))
    found = materialise(named.select(*_DOC, "text").mapInArrow(
        _stretch_rows(window),
        f"doc {name}, text_hash bigint, start int, n int, prefix bigint, content bigint"), "stretches")
    # Stored first: a join right behind the counting could not split the stretches of a common prefix.
    several = materialise(found.groupBy("prefix").agg(F.count("*").alias("times")).where("times > 1").select("prefix"),
                          "shared-prefixes")
    shared = materialise(found.join(several, "prefix"), "shared-stretches")
    place = F.struct(*_DOC, "start", "n")
    contents = materialise(shared.groupBy("prefix", "content").agg(
        F.count("*").alias("times"), F.min(place).alias("place")), "stretch-contents")
    copies = shared.join(contents.where("times > 1").select("prefix", "content"), ["prefix", "content"]).select(
        *_DOC, "start", "n")
    groups = materialise(contents.groupBy("prefix").agg(
        F.count("*").alias("kinds"), F.min("times").alias("least")).where("kinds > 1 AND least = 1").select(
        "prefix", (F.col("kinds") > CROWD).alias("crowded")), "suffix-groups")
    wanted = materialise(contents.join(groups, "prefix").select("place.*", "prefix", "crowded").groupBy(*_DOC).agg(
        F.collect_list(F.struct("start", "n", "prefix", "crowded")).alias("wanted")), "wanted-stretches")
    # Both joins below read the same shuffled texts.
    dealt = named.repartition(*_DOC)
    suffixes = dealt.join(wanted, _DOC).select(*_DOC, "text", "wanted").mapInArrow(
        _suffix_rows(window),
        f"doc {name}, text_hash bigint, start int, n int, prefix bigint, whole bigint, words string")
    spans = f"doc {name}, text_hash bigint, start int, n int"
    trees = (suffixes.where("words IS NOT NULL").repartition("prefix").sortWithinPartitions("prefix")
             .select(*_DOC, "start", "n", "prefix", "words").mapInArrow(_tree_rows(window), spans))
    windows = suffixes.where("words IS NULL").select(*_DOC, "start", "n", "prefix", "whole")
    again = windows.groupBy("prefix", "whole").agg(F.count("*").alias("times")).where("times > 1")
    counted = windows.join(again, ["prefix", "whole"]).select(*_DOC, "start", "n")
    repeats = copies.union(trees).union(counted).distinct().groupBy(*_DOC).agg(
        F.collect_list(F.struct("start", "n")).alias("spans"))
    return dealt.join(repeats, _DOC, "left").select("key", "text", "spans").mapInArrow(
        _removal(window), f"key {name}, n_words bigint, n_removed bigint, kept string").withColumnRenamed("key", key)
