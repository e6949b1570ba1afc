"""Pairs of keys that are one typing error apart, found through a deletion index.

Two strings that differ by one added, missing, replaced or swapped character
become equal when one character is left out of either.  So each key is indexed
under itself and under all its shortened forms, and the pairs are an equi-join
on these.  No key is compared with every other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.joins import broadcast_if_bounded


def _without_one(key: Column) -> Column:
    """The key, and every form of it with one character left out."""
    places = F.sequence(F.lit(1), F.length(key))
    return F.array_union(F.array(key), F.transform(places, lambda i: F.concat(
        F.substring(key, F.lit(1), i - 1), F.substring(key, i + 1, F.length(key)))))


def _swapped(a: Column, b: Column) -> Column:
    """Whether swapping two neighbouring characters of ``a`` gives ``b``."""
    return (F.length(a) == F.length(b)) & (a != b) & F.exists(F.sequence(F.lit(1), F.length(a)), lambda i: F.concat(
        F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)),
        F.substring(a, i + 2, F.length(a))) == b)


def one_typo_apart(few: DataFrame, many: DataFrame, few_key: str, many_key: str) -> DataFrame:
    """(``few_key``, ``many_key``): all distinct pairs exactly one typing error apart.

    Keys must be neither NULL nor empty.  The forms of ``few`` are broadcast when
    proven small, so that ``many`` is then not shuffled.
    """
    short = broadcast_if_bounded(few.select(few_key).distinct().select(
        few_key, F.explode(_without_one(F.col(few_key))).alias("__form")))
    long = many.select(many_key, F.explode(_without_one(F.col(many_key))).alias("__form"))
    a, b = F.col(few_key), F.col(many_key)
    return long.join(short, "__form").where((F.levenshtein(a, b) == 1) | _swapped(a, b)).select(few_key, many_key).distinct()
