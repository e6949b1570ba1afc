"""Benchmark decontamination with a distributed positional inverted index.

The index stores where the test terms occur in the training texts.  A test
phrase is looked up from its rarest terms: the position lists of the two
rarest are shifted by the terms' offsets in the phrase and intersected, and
the few places left are compared with the whole phrase.  Everything runs on
built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from strata.llm.storage import discard, materialise
from strata.operators.joins import broadcast_if_bounded

# A-Z count as letters here: they are lower-cased after splitting.
_GAPS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_DOC = ["doc", "text_hash"]


def lower_ascii(word: Column) -> Column:
    """Lower-case A-Z only; plain ASCII words take the fast built-in path."""
    return F.when(F.octet_length(word) == F.length(word), F.lower(word)).otherwise(
        F.translate(word, _UPPER, _LOWER))


def _keyed(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Name each document by its key and text: what is found depends on the text alone."""
    kind = docs.schema[key].dataType
    return docs.select(F.coalesce(F.col(key), F.lit("0").cast(kind)).alias("doc"),
                       F.xxhash64(text).alias("text_hash"), F.coalesce(text, F.lit("")).alias("text"))


def test_phrases(items: DataFrame, key: str, text: str, window: int) -> DataFrame:
    """(item, phrase): every run of ``window`` words of each item, or all words of a shorter one."""
    words = F.filter(F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), _GAPS), lambda w: w != "")
    runs = F.transform(F.sequence(F.lit(0), F.greatest(F.size("words") - window, F.lit(0))),
                       lambda i: F.array_join(F.slice("words", i + 1, window), " "))
    return (items.select(F.col(key).cast("string").alias("item"), words.alias("words")).where(F.size("words") > 0)
            .select("item", F.explode(runs).alias("phrase")).distinct())


def build_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Store one posting (term_id, doc, text_hash, position) per occurrence of a term of ``terms`` (term, term_id)."""
    tokens = docs.select(*_DOC, F.posexplode(F.split("text", _GAPS)).alias("position", "word")).select(
        *_DOC, "position", lower_ascii(F.col("word")).alias("term"))
    return materialise(tokens.join(broadcast_if_bounded(terms), "term")
                       .select("term_id", *_DOC, "position"), "postings")


def _anchors(phrases: DataFrame, terms: DataFrame, index: DataFrame) -> DataFrame:
    """The two rarest terms of each phrase with their offsets; phrases with a term that never occurs are dropped."""
    counts = index.groupBy("term_id").agg(F.count("*").alias("n")).join(terms, "term_id")
    places = phrases.select("phrase", F.posexplode(F.split("phrase", " ")).alias("offset", "term"))
    rarest = (places.join(counts, "term", "left").groupBy("phrase").agg(
        F.min(F.coalesce("n", F.lit(0))).alias("least"),
        F.array_sort(F.collect_list(F.struct("n", "offset", "term_id"))).alias("by_count")).where("least > 0"))
    second = F.coalesce(F.get("by_count", F.lit(1)), F.get("by_count", F.lit(0)))
    return materialise(rarest.select("phrase", F.get("by_count", F.lit(0)).alias("first"), second.alias("second")),
                       "phrase-anchors")


def find_phrases(docs: DataFrame, index: DataFrame, anchors: DataFrame, slack: int = 0) -> DataFrame:
    """(doc, text_hash, start, phrase, exact): where the phrases occur.

    ``slack`` also reports, with ``exact`` false, places where a phrase's two
    rarest terms stand up to that many words closer or further apart than in
    the phrase.  Places travel with a phrase's hash and length; its words join
    them only for the comparison.  Repeated documents report their places again.
    """
    named = anchors.select("*", F.xxhash64("phrase").alias("phrase_id"), F.size(F.split("phrase", " ")).alias("length"))

    def starts(which: str) -> DataFrame:
        chosen = named.select("phrase_id", "length", F.col(f"{which}.term_id").alias("term_id"),
                              F.col(f"{which}.offset").alias("offset"))
        return index.join(broadcast_if_bounded(chosen), "term_id").select(
            *_DOC, (F.col("position") - F.col("offset")).alias("start"), "phrase_id", "length")

    others = starts("second")
    if slack:
        others = others.withColumn("start", F.explode(F.sequence(F.col("start") - slack, F.col("start") + slack)))
    places = starts("first").join(others, [*_DOC, "start", "phrase_id", "length"], "left_semi").distinct()
    by_doc = materialise(places.groupBy(*_DOC).agg(
        F.collect_list(F.struct("start", "phrase_id", "length")).alias("places")), "phrase-places")
    near = broadcast_if_bounded(by_doc)
    if near is by_doc:  # too large: leave out the texts without places before the rest is shuffled
        docs = docs.join(broadcast_if_bounded(by_doc.select(*_DOC)), _DOC, "left_semi")
    words = F.transform(F.split("text", _GAPS), lower_ascii)
    passages = F.transform("places", lambda p: F.struct(
        p["start"].alias("start"), p["phrase_id"].alias("phrase_id"),
        F.array_join(F.slice("words", F.greatest(p["start"], F.lit(0)) + 1, p["length"]), " ").alias("passage")))
    found = (docs.join(near, _DOC).select(*_DOC, "places", words.alias("words")).select(*_DOC, F.inline(passages))
             .join(broadcast_if_bounded(named.select("phrase_id", "phrase")), "phrase_id")
             .select(*_DOC, "start", "phrase", (F.col("passage") == F.col("phrase")).alias("exact")))
    return found if slack else found.where("exact")


def contamination(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                  item_key: str = "item_id", item_text: str = "text", window: int = 13,
                  least_share: float = 0.05) -> DataFrame:
    """(doc_id, text_hash, n_words, n_hit, n_items, items, contaminated), one row per document.

    A word is hit if it lies in any occurrence of a test phrase.  A document is
    contaminated if at least ``least_share`` of its words are hit, and at least
    one.  NULL and empty texts have no words.  Repeated rows and rows that
    share a key are each judged by their own text.
    """
    named = _keyed(docs, key, text)
    by_item = materialise(test_phrases(items, item_key, item_text, window), "test-phrases")
    phrases = by_item.select("phrase").distinct()
    terms = materialise(phrases.select(F.explode(F.split("phrase", " ")).alias("term")).distinct().withColumn(
        "term_id", F.xxhash64("term")), "test-terms")
    index = build_index(named, terms)
    matches = materialise(find_phrases(named, index, _anchors(phrases, terms, index)), "phrase-matches")
    discard(index)
    reach = F.sequence("start", F.col("start") + F.size(F.split("phrase", " ")) - 1)
    hits = (matches.select(*_DOC, F.explode(reach).alias("position")).distinct()
            .groupBy(*_DOC).agg(F.count("*").alias("n_hit")))
    touched = (matches.join(broadcast_if_bounded(by_item), "phrase").select(*_DOC, "item").distinct()
               .groupBy(*_DOC).agg(F.sort_array(F.collect_list("item")).alias("items")))
    found = materialise(hits.join(touched, _DOC), "contamination")
    counted = docs.select(F.col(key), F.coalesce(F.col(key), F.lit("0").cast(docs.schema[key].dataType)).alias("doc"),
                          F.xxhash64(text).alias("text_hash"),
                          F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long").alias("n_words"))
    return counted.join(broadcast_if_bounded(found), _DOC, "left").select(
        F.col(key), "text_hash", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items")).withColumns({
            "n_items": F.size("items").cast("long"),
            "contaminated": (F.col("n_hit") > 0) & (F.col("n_hit") >= F.col("n_words") * least_share)})


def drop_contaminated(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                      **options) -> DataFrame:
    """The documents that are not contaminated, with their columns."""
    bad = materialise(contamination(docs, items, key, text, **options).where("contaminated").select(
        F.col(key).alias("__key"), F.col("text_hash").alias("__hash")).distinct(), "contaminated")
    return docs.join(broadcast_if_bounded(bad), docs[key].eqNullSafe(F.col("__key"))
                     & (F.xxhash64(docs[text]) == F.col("__hash")), "left_anti")
