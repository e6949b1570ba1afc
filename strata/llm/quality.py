"""Document quality rules: a table of thresholds compiled into one Spark projection.

All measures and verdicts are built-in column expressions, so a filter on them
is a single pass over the text without any shuffle or user function.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

SPACE = r" \t\n\x0B\f\r"
_SPACE_CHARS = " \t\n\x0b\f\r"

# Frequent function words of the corpus languages.
STOP_WORDS = {
    "en": "the of and to in a is that for it with as was on be at by this from are or an".split(),
    "de": "der die und in den von zu das mit sich des auf ist im dem nicht ein eine als".split(),
    "fr": "de la le et les des en un du une que est pour qui dans par sur au pas avec".split(),
    "es": "de la que el en y a los del se las por un para con no una su al es lo".split(),
}

# name, measure, lowest and highest value that passes (None: no bound).  The
# measures are columns that ``measured`` adds.
RULES: list[tuple[str, Callable[[], Column], float | None, float | None]] = [
    ("mean word length", lambda: F.col("word_chars") / F.col("n_words"), 2.0, 15.0),
    ("symbols per word", lambda: F.col("n_symbols") / F.col("n_words"), None, 0.1),
    ("stop-word share", lambda: F.col("n_stop_words") / F.col("n_words"), 0.05, None),
    ("repeated-line share", lambda: F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)), None, 0.5),
]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it several times in ``body``."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    """The runs of anything but ASCII white space, unchanged; no words for NULL."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(_SPACE_CHARS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{SPACE}]+"))


def _repeated_words(words: Column) -> Column:
    """Words covered by 3-word windows that occur at least twice in the text.

    Each window becomes its 64-bit hash and its position.  Sorted, equal windows are neighbours.
    """
    windows = F.slice(F.transform(words, lambda w, i: F.struct(
        F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.cast("long").alias("at"))),
        1, F.greatest(F.size(words) - 2, F.lit(0)))

    def starts(ordered: Column) -> Column:
        same = lambda x, other: x["hash"] == F.get(ordered, other)["hash"]
        twice = F.filter(ordered, lambda x, i: F.coalesce(same(x, i + 1), F.lit(False))
                         | F.coalesce(same(x, i - 1), F.lit(False)))
        return F.sort_array(F.transform(twice, lambda x: x["at"]))

    zero = F.lit(0).cast("long")
    return F.aggregate(
        _let(F.sort_array(windows), starts), F.struct(zero.alias("end"), zero.alias("total")),
        lambda s, at: F.struct((at + 3).alias("end"),
                               (s["total"] + F.least(F.lit(3).cast("long"), at + 3 - s["end"])).alias("total")),
        lambda s: s["total"])


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures of every whole text.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``
    (characters of ``#*$%&|<>``), ``n_stop_words``, ``n_lines`` (lines with a
    word), ``n_dup_lines`` (those equal to an earlier one) and
    ``n_repeat_words`` (words in 3-word windows found twice or more).  NULL and
    empty texts measure 0 throughout.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    words = words_of(F.col(text))
    stop = sorted({w for known in STOP_WORDS.values() for w in known})
    lines = F.filter(F.split(whole, "\n"), lambda x: F.btrim(x, F.lit(_SPACE_CHARS)) != "")
    counts = _let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.size(F.filter(w, lambda x: F.lower(x).isin(stop))).cast("long").alias("n_stop_words"),
        _repeated_words(w).alias("n_repeat_words")))
    line_counts = _let(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    return docs.withColumns({
        "word_chars": F.length(F.regexp_replace(whole, f"[{SPACE}]+", "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(whole, r"[^#*$%&|<>]+", "")).cast("long"),
        "__words": counts, "__lines": line_counts,
    }).select("*", "__words.*", "__lines.*").drop("__words", "__lines")


def passes(rules=None) -> Column:
    """One boolean column over the measures: true where every rule of the table holds."""
    verdict = F.lit(True)
    for _, measure, low, high in RULES if rules is None else rules:
        value = F.coalesce(measure(), F.lit(0.0))
        if low is not None:
            verdict &= value >= low
        if high is not None:
            verdict &= value <= high
    return verdict


def judged(docs: DataFrame, text: str = "text", min_words: int = 50, max_repeat_percent: int = 50) -> DataFrame:
    """Add the measures, ``base_failed`` and ``kept``.

    The base rule fails texts of fewer than ``min_words`` words and those with
    more than ``max_repeat_percent`` of their words in repeated windows; the
    threshold table decides about the others.  Rows are judged one by one, so
    repeated rows, NULL keys and further columns pass through unchanged.
    """
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    # n_words is 0 for an empty text, which the base rule has failed already.
    return measured(docs, text).withColumn("base_failed", failed).withColumn(
        "kept", F.when(F.col("base_failed"), F.lit(False)).otherwise(passes()))
