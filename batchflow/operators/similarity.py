"""Pairs of texts that differ by one or two characters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Longer texts are compared by their parts, since the number of ways to leave out two
# characters grows with the square of the length.
SHORT = 24


def _without_one(text: Column) -> Column:
    """All texts that leave out one character of ``text``."""
    return F.transform(
        F.sequence(F.lit(1), F.greatest(F.char_length(text), F.lit(1))),
        lambda i: F.concat(F.left(text, i - 1), F.substr(text, i + 1)),
    )


def _short_candidates(texts: DataFrame) -> DataFrame:
    """Texts at a distance of two at most become equal once each leaves out two
    characters at most."""
    once = _without_one(F.col("text"))
    twice = F.flatten(F.transform(once, _without_one))
    keys = F.transform(F.concat(F.array("text"), once, twice), lambda t: F.xxhash64(t))
    keyed = texts.filter(F.char_length("text") <= SHORT + 2).select("text", F.explode(F.array_distinct(keys)).alias("key"))
    other = keyed.withColumnRenamed("text", "text_b")
    return keyed.join(other, "key").filter(F.col("text") < F.col("text_b")).select(F.col("text").alias("text_a"), "text_b")


def _long_candidates(texts: DataFrame) -> DataFrame:
    """Of three parts of a text, two changes leave one as it is; the other text has it
    too, at most two characters further left or right."""
    sized = texts.filter(F.char_length("text") > SHORT).withColumn("size", F.char_length("text"))
    part = sized.select("*", F.explode(F.array(*map(F.lit, range(3)))).alias("part"))

    def cut(size: Column, shift: Column) -> Column:
        start, end = (F.floor(size * (F.col("part") + k) / 3).cast("int") for k in (0, 1))
        return F.xxhash64(size, "part", F.substr("text", F.greatest(start + shift + 1, F.lit(1)), end - start)).alias("key")

    own = part.select(F.col("text").alias("one"), cut(F.col("size"), F.lit(0)))
    # The other text is as long, or longer by one or two characters.
    shorter = part.select("text", "part", F.explode(F.array(*[F.col("size") - k for k in range(3)])).alias("size"))
    shifted = shorter.select("*", F.explode(F.array(*map(F.lit, range(-2, 3)))).alias("shift"))
    others = shifted.select(F.col("text").alias("other"), cut(F.col("size"), F.col("shift")))
    found = own.join(others, "key").filter(F.col("one") != F.col("other"))
    return found.select(F.least("one", "other").alias("text_a"), F.greatest("one", "other").alias("text_b"))


def similar_texts(texts: DataFrame) -> DataFrame:
    """``text_a, text_b, distance`` for all pairs in the column ``text`` that one or two
    insertions, deletions or replacements of a character turn into each other.

    ``text`` must be unique.  ``text_a`` sorts first, byte by byte.  Candidates share a
    key that no such pair can lack; their distance is then computed."""
    pairs = _short_candidates(texts).union(_long_candidates(texts)).distinct()
    measured = pairs.withColumn("distance", F.levenshtein("text_a", "text_b", 2))
    return measured.filter(F.col("distance").between(1, 2))
