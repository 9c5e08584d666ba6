"""Exact deduplication of documents with frequent texts split off.

Texts are compared by the SHA-256 digest of their normal form.  A frequent-items
sketch (Misra-Gries counters, merged in two levels) names the digests that may
be frequent; an exact count verifies them and finds the row that stays.  These
few winners are broadcast, so the copies of a frequent text are settled where
they are read.  Only the remaining digests, none of which is frequent, are
shuffled to be grouped.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchflow.llm.storage import store

#: Counters per sketch: a digest above 1/SKETCH_COUNTERS of all rows is found.
SKETCH_COUNTERS = 4_096

#: Digests that can be broadcast, at about 100 bytes each.
MAX_FREQUENT = 1_000


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and all else as it is; '' for null."""
    text = F.coalesce(text, F.lit(""))
    folded = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    # lower() is much faster and does the same where only ASCII letters can change.
    return F.when(text.rlike(r"[^\x00-\x7F]"), folded).otherwise(F.lower(text))


def frequent_digests(digests: DataFrame) -> DataFrame:
    """``digest`` values that may be frequent, at most ``MAX_FREQUENT``."""
    sketches = (
        digests.select("digest", (F.spark_partition_id() % 256).alias("part"))
        .groupBy("part")
        .agg(F.expr(f"approx_top_k_accumulate(digest, {SKETCH_COUNTERS})").alias("sketch"))
    )
    # Grouped by a constant, because merging fails in partitions without sketches.
    merged = sketches.groupBy(F.lit("all")).agg(F.expr(f"approx_top_k_combine(sketch, {SKETCH_COUNTERS})").alias("sketch"))
    top = merged.select(F.explode(F.expr(f"approx_top_k_estimate(sketch, {MAX_FREQUENT})")).alias("top"))
    return top.select(F.col("top.item").alias("digest")).where("digest IS NOT NULL")


def group_equal_texts(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id, row, digest, keep_id, keep_row, group_size``.

    ``row`` numbers the rows of ``docs`` as read.  Of equal texts the row with
    the largest id stays, and among rows with the same id the one with the
    largest ``row``; a row stays if ``row = keep_row``.

    Defined for odd input: null texts equal empty ones; null ids come before
    all others; an empty table gives no rows; other columns are not read.
    """
    digests = store(
        docs.select(
            F.col(f"`{id_col}`").alias("id"),
            F.monotonically_increasing_id().alias("row"),
            F.sha2(lower_ascii(F.col(f"`{text_col}`")), 256).alias("digest"),
        ),
        "digests",
    )
    best = F.max(F.struct("id", "row"))
    winners = (
        digests.join(F.broadcast(frequent_digests(digests)), "digest")
        .groupBy("digest")
        .agg(best.alias("keep"), F.count("*").alias("group_size"))
        .where("group_size > 1")
    )
    winners = store(winners, "frequent-digests")
    frequent = digests.join(F.broadcast(winners), "digest")
    group = Window.partitionBy("digest")
    rest = digests.join(F.broadcast(winners.select("digest")), "digest", "left_anti").select(
        "*", best.over(group).alias("keep"), F.count("*").over(group).alias("group_size")
    )
    return frequent.unionByName(rest).select(
        "id", "row", "digest", F.col("keep.id").alias("keep_id"), F.col("keep.row").alias("keep_row"), "group_size"
    )


def drop_equal_texts(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each text, one with the largest id.

    Copies of frequent texts are dropped where they are read; what is left is
    shuffled by digest.  Odd input is handled as in :func:`group_equal_texts`.
    """
    digest = F.sha2(lower_ascii(F.col(f"`{text_col}`")), 256)
    digests = store(docs.select(F.col(f"`{id_col}`").alias("id"), digest.alias("digest")), "digests")
    winners = store(
        digests.join(F.broadcast(frequent_digests(digests)), "digest").groupBy("digest").agg(F.max("id").alias("keep_id")),
        "frequent-digests",
    )
    rows = docs.select(F.struct("*").alias("doc"), F.col(f"`{id_col}`").alias("id"), digest.alias("digest"))
    candidates = rows.join(F.broadcast(winners), "digest", "left").where("keep_id IS NULL OR id = keep_id")
    place = F.row_number().over(Window.partitionBy("digest").orderBy(F.desc("id")))
    return candidates.withColumn("place", place).where("place = 1").select("doc.*")
