"""Groups spelling variants: words one inserted, deleted or replaced character apart.

The variants are found in a permuterm index.  Each word is closed by a
terminator and turned through all its rotations.  The rotation that starts
right behind an edited character ends with it, so without its last character
it is a prefix that both words of a replacement share, and with an indel it is
a whole rotation of the shorter word.  Sorting by these prefixes brings all
variants together, and one scan over each group tells every word how many there
are and which is the most frequent.  No pair of words is ever written out.

A group holds words that differ in one character, so it is no larger than the
alphabet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from strata.llm.decontamination import lower_ascii
from strata.llm.storage import materialise

_TERMINATOR = "\0"
# A Latin letter is a-z, A-Z or one of U+00C0 to U+00FF.
_BETWEEN_WORDS = r"[^A-Za-zÀ-ÿ]+"


def document_words(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, word): every run of Latin letters of every text, A-Z lower-cased, repeats included."""
    runs = docs.select(F.col(key), F.explode(F.split(text, _BETWEEN_WORDS)).alias("word")).where("word <> ''")
    return runs.select(key, lower_ascii(F.col("word")).alias("word"))


def frequent_words(words: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """(word, n): the words of at least ``min_length`` characters that occur ``min_count`` times or more."""
    return (words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= min_count))


def _rotations(word: Column) -> Column:
    """(prefix, skipped) of each rotation that an edit can share.

    ``skipped`` is 0 for a whole rotation, 1 where the character behind the
    prefix is left out, and 2 if so and the character repeats the one before
    it: leaving out either gives the same word, which must count once.
    """
    def turned(i: Column, skip: int) -> Column:
        return F.concat(F.substring(word, i + skip, F.length(word)), F.lit(_TERMINATOR), F.substring(word, F.lit(1), i - 1))

    places = F.slice(F.sequence(F.lit(0), F.length(word)), F.lit(2), F.length(word))  # none for an empty word
    repeats = lambda i: (i > 1) & (F.substring(word, i, F.lit(1)) == F.substring(word, i - 1, F.lit(1)))
    return F.concat(
        F.transform(F.concat(places, F.array(F.length(word) + 1)),
                    lambda i: F.struct(turned(i, 0).alias("prefix"), F.lit(0).alias("skipped"))),
        F.transform(places, lambda i: F.struct(
            turned(i, 1).alias("prefix"), F.when(repeats(i), 2).otherwise(1).alias("skipped"))))


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, near, near_n): how many words of ``words`` (word, n) are one edit away, and the best of them.

    The best has the largest ``n``; ties go to the smallest in code-point
    order.  Words without a near one are left out.  Words must be distinct.
    """
    group = Window.partitionBy("prefix")
    me = F.struct((-F.col("n")).alias("rank"), "word")  # the least is the best
    skipped = F.col("skipped")
    members = words.select("word", "n", F.inline(_rotations(F.col("word")))).select("*", me.alias("me"))
    scanned = members.select(
        "*", F.count_if(skipped > 0).over(group).alias("variants"), F.count_if(skipped == 1).over(group).alias("longer"),
        F.min(F.when(skipped > 0, F.col("me"))).over(group).alias("best"),
        F.min(F.when(skipped == 1, F.col("me"))).over(group).alias("best_longer"),
        F.min(F.when(skipped == 0, F.col("me"))).over(group).alias("shorter")).select(
        "*", F.min(F.when((skipped > 0) & (F.col("me") != F.col("best")), F.col("me"))).over(group).alias("second"))
    other = F.when(F.col("me") == F.col("best"), F.col("second")).otherwise(F.col("best"))
    shorter = F.when(skipped == 1, F.col("shorter"))
    found = scanned.select(
        "word", F.when(skipped == 0, F.col("longer")).otherwise(
            F.col("variants") - 1 + F.when(shorter.isNull(), 0).otherwise(1)).alias("n_near"),
        F.when(skipped == 0, F.col("best_longer")).otherwise(F.least(other, shorter)).alias("near"))
    return found.where("n_near > 0").groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("near").alias("near")).select(
        "word", "n_near", F.col("near.word").alias("near"), (-F.col("near.rank")).alias("near_n"))


def roots(forms: DataFrame) -> DataFrame:
    """(word, root) for each row (word, form) of ``forms``: where its forms lead in the end.

    Each pass doubles the distance followed.  Forms must not run in a circle.
    """
    followed = materialise(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        ahead = followed.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if followed.join(ahead, "root", "left_semi").isEmpty():
            return followed
        followed = materialise(followed.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root")), "spelling-roots")


def group_variants(words: DataFrame, dominance: int = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n): every word of ``words`` (word, n) with the spelling it varies.

    A word's ``form`` is its most frequent near word, if that occurs at least
    ``dominance`` times as often; else NULL.  ``root`` is the last word that
    following the forms reaches, the word itself if it has none.  ``dominance``
    must be over 1, so that forms never run in a circle.  An empty table gives
    no rows.
    """
    counted = materialise(words.select("word", "n"), "spelling-words")
    is_form = F.col("near_n") >= dominance * F.col("n")
    judged = materialise(counted.join(near_words(counted), "word", "left").select(
        "word", F.when(is_form, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("near_n")).alias("form_n")), "spelling-forms")
    found = roots(judged.where("form IS NOT NULL"))
    return judged.join(found, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
