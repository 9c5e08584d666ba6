"""Words that stand together in lines more often than by chance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchflow.functions.text import ASCII_WS_CHARS, split_ws
from batchflow.operators.columns import with_columns_once
from batchflow.operators.joins import checked_broadcast
from batchflow.sources.tables import stored


def word_associations(lines: DataFrame, one_in: int = 1000, col: str = "value") -> DataFrame:
    """``word_a, word_b, lines, lines_a, lines_b, lift``: pairs of different words
    that share at least one line in ``one_in`` of those with a word, and more lines
    than independent words would.

    ``lines`` hold both words, ``lines_a`` and ``lines_b`` each of them, and ``lift``
    is how many times more often than by chance they meet.  A word counts once per
    line; ``word_a`` sorts first.

    No pair can be more frequent than its words, so rare words are dropped before
    pairs are formed.  What is left is small: at most ``one_in`` times the mean number
    of words in a line.  With it as a plain list, each line is reduced to its frequent
    words and paired on its own, so no task has to sort or collect words by line.
    """
    # A line with anything but white space has a word; no need to split it for that.
    total = lines.filter(F.ltrim(F.col(col), F.lit(ASCII_WS_CHARS)) != "").count()
    words = F.array_distinct(F.filter(split_ws(col), lambda w: w != ""))
    singles = lines.select(F.explode(words).alias("word")).groupBy("word").agg(F.count("*").alias("lines"))
    frequent = stored(singles.filter(F.col("lines") * one_in >= total), "frequent-words")
    names = [row["word"] for row in frequent.select("word").collect()]
    kept = F.sort_array(F.array_distinct(F.filter(split_ws(col), lambda w: w.isin(names))))
    held = with_columns_once(lines.select(col), {"words": kept})
    firsts = held.select("words", F.posexplode("words").alias("at", "word_a"))
    pairs = firsts.select("word_a", F.explode(F.slice("words", F.col("at") + 2, F.size("words"))).alias("word_b"))
    counted = pairs.groupBy("word_a", "word_b").agg(F.count("*").alias("lines")).filter(F.col("lines") * one_in >= total)
    known = checked_broadcast(frequent)
    for side in ("a", "b"):
        counted = counted.join(
            known.select(F.col("word").alias(f"word_{side}"), F.col("lines").alias(f"lines_{side}")), f"word_{side}"
        )
    # Products of counts can exceed 64 bits.
    together = F.col("lines").cast("decimal(19,0)") * F.lit(total).cast("decimal(19,0)")
    by_chance = F.col("lines_a").cast("decimal(19,0)") * F.col("lines_b").cast("decimal(19,0)")
    lift = together.cast("double") / by_chance.cast("double")
    return counted.filter(together > by_chance).select(
        "word_a", "word_b", "lines", "lines_a", "lines_b", lift.alias("lift")
    )
