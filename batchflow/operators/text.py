"""Token-level operators over text lines.

Tokens are the fields of a line split on runs of ASCII white space (see
:func:`batchflow.functions.text.split_ws`): case, punctuation and every other
character are kept, and an empty line or leading white space yields the empty
token.  Counting uses Spark's hash aggregate, which combines counts inside each
task before the shuffle, so a very frequent token never crowds one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchflow.functions.text import split_ws


def tokenize(
    lines: DataFrame,
    col: str = "value",
    keep_empty: bool = True,
    keep: Sequence[str] = (),
    with_pos: bool = False,
) -> DataFrame:
    """One row per token: ``keep`` columns, optional 1-based ``pos``, ``word``.

    ``keep_empty=False`` leaves out the empty token.
    """
    if with_pos:
        out = lines.select(*keep, F.posexplode(split_ws(col)).alias("pos", "word"))
        out = out.withColumn("pos", (F.col("pos") + 1).cast("int"))
    else:
        out = lines.select(*keep, F.explode(split_ws(col)).alias("word"))
    if not keep_empty:
        out = out.filter(F.col("word") != "")
    return out


def word_count(
    lines: DataFrame, col: str = "value", keep_empty: bool = True, by: Sequence[str] = ()
) -> DataFrame:
    """``[by...,] word, cnt`` with one row per distinct token (per group).

    Per group, a task's memory grows with its distinct pairs of group and token.  So the
    lines of a group are brought together first, where most of its tokens repeat, in
    parts of even size; a very large group is split."""
    if by:
        # A hash, not the columns themselves: counts of a split group are still added up.
        near = lines.withColumn("_near", F.xxhash64(*by)).hint("rebalance", "_near")
        lines = near.select(*dict.fromkeys([*by, col]))
    tokens = tokenize(lines, col, keep_empty=keep_empty, keep=by)
    return tokens.groupBy(*by, "word").agg(F.count("*").alias("cnt"))


def document_frequency(lines: DataFrame, doc_col: str = "path", col: str = "value") -> DataFrame:
    """``word, files, cnt``: in how many documents each token occurs, and how
    often overall.  Counts are combined per (document, token) first, so the
    second aggregation sees one row per document and token."""
    per_doc = word_count(lines, col, by=[doc_col])
    return per_doc.groupBy("word").agg(
        F.count("*").alias("files"), F.sum("cnt").cast("bigint").alias("cnt")
    )


def keywords(lines: DataFrame, k: int = 10, doc_col: str = "path", col: str = "value") -> DataFrame:
    """``[doc_col,] rank, word, cnt, score``: the ``k`` best words of each document
    by ``cnt * ln(documents / documents with the word)``, rounded to six decimals,
    ties by word.  The empty token and words of every document do not qualify.

    Each task keeps ``k`` words of a document before they are shuffled for the
    ranking, so a document with very many words does not crowd one task."""
    documents = lines.select(doc_col).distinct().count()
    counts = word_count(lines, col, keep_empty=False, by=[doc_col])
    holding = counts.groupBy("word").agg(F.count("*").alias("holding"))
    rarity = F.log(F.lit(float(documents)) / F.col("holding"))
    scored = (
        counts.join(holding.filter(F.col("holding") < documents), "word")
        .withColumn("score", F.round(F.col("cnt") * rarity, 6))
    )
    best = Window.partitionBy(doc_col).orderBy(F.col("score").desc(), F.col("word"))
    ranked = scored.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.select(doc_col, "rank", "word", "cnt", "score")


def frequency_spectrum(counts: DataFrame) -> DataFrame:
    """``cnt, words``: how many distinct tokens occur exactly ``cnt`` times."""
    return counts.groupBy("cnt").agg(F.count("*").alias("words"))


def approx_distinct(lines: DataFrame, col: str = "value", lg_k: int = 14) -> DataFrame:
    """One row: ``distinct_words`` and ``files`` estimated with mergeable
    HyperLogLog sketches of 2^``lg_k`` registers (about 0.8% standard error at
    14).  Each task sends only its sketch; tokens are sketched from the token
    rows, files from the line rows, and the two single-row results are folded
    into one row."""
    tokens = tokenize(lines, col)
    words = tokens.agg(F.hll_sketch_estimate(F.hll_sketch_agg("word", lg_k)).alias("v"))
    files = lines.agg(F.hll_sketch_estimate(F.hll_sketch_agg("path", lg_k)).alias("v"))
    both = words.select(F.lit("words").alias("k"), "v").unionByName(
        files.select(F.lit("files").alias("k"), "v")
    )
    return both.agg(
        F.max(F.when(F.col("k") == "words", F.col("v"))).cast("double").alias("distinct_words"),
        F.max(F.when(F.col("k") == "files", F.col("v"))).cast("double").alias("files"),
    )


def heavy_hitters(
    lines: DataFrame,
    col: str = "value",
    fraction: float = 0.001,
    candidates: int = 2000,
    tracked: int = 100_000,
) -> DataFrame:
    """Tokens occurring more than ``fraction`` of all tokens: ``word,
    cnt_estimate``.

    Two passes, both in the JVM with bounded memory per task:

    1. A frequent-items sketch (``approx_top_k``, at most ``tracked`` counters
       per task, merged in two levels) proposes the ``candidates`` tokens with
       the largest estimated counts.  Its estimates are off by at most about
       ``3.5 / tracked`` of all tokens, far below ``fraction``, so every token
       above ``fraction * N`` is among them as long as ``candidates`` exceeds
       ``1 / fraction`` with room to spare.
    2. The candidates, a set of proven small size, are broadcast and counted
       exactly.  Tokens above ``fraction * N`` are returned with their exact
       count, which lies inside any estimate bound.
    """
    if candidates * fraction <= 1:
        raise ValueError("candidates must exceed 1 / fraction")
    spark = lines.sparkSession
    tokens = tokenize(lines, col)
    # No task merges the sketches of all tasks: parts first, then the few parts.
    parts = (
        tokens.select("word", (F.spark_partition_id() % 64).alias("part"))
        .groupBy("part")
        .agg(F.expr(f"approx_top_k_accumulate(word, {tracked})").alias("sketch"), F.count("*").alias("n"))
    )
    merged = parts.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch"), F.sum("n").alias("n")
    )
    found = merged.select(F.expr(f"approx_top_k_estimate(sketch, {candidates})").alias("top"), "n").first()
    top, total = found or ([], 0)
    threshold = total * fraction
    proposed = spark.createDataFrame([(item["item"],) for item in top], "word string")
    exact = (
        tokens.join(F.broadcast(proposed), "word", "left_semi")
        .groupBy("word")
        .agg(F.count("*").alias("cnt_estimate"))
    )
    return exact.filter(F.col("cnt_estimate") > F.lit(threshold))
