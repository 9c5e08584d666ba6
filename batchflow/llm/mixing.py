"""Mixing document sources to target weights.

Every source gets a share of the word budget in proportion to its weight, but
never more than ``max_epochs`` times its own words.  What a capped source
cannot take is shared among the others by weight until no source is above its
cap (water-filling).  Filling stops at one common level: a source takes
``min(cap, level * weight)``.  Sorting the sources by ``cap / weight`` turns the
repeated redistribution into two running sums over a table with one row per
source.

A target of 2.3 times a source's words means two whole repetitions of all its
documents and a seeded sample holding 0.3 of its words.  Documents are hashed
to ``SLOTS`` slots; the sample takes the slots in turn, passing over those that are
larger than what is left of the fraction, and the one further slot that fills the
gap best, so it never needs an order over documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchflow.llm.storage import store

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: Hash slots per source; bounds the rows of the per-source running sums.
SLOTS = 65_536

#: Sources up to this number are broadcast to the documents (one short row each).
BROADCAST_SOURCES = 50_000


def word_count(text: Column) -> Column:
    """Number of words in ``text``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def weights_in_turn(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """``source, weight`` for the distinct values of the one column of
    ``sources``, which take ``weights`` in turn by code point, null last."""
    column = sources.columns[0]
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return (
        sources.select(F.col(column).alias("source"))
        .distinct()
        .select("source", F.get(cycle, (turn % len(weights)).cast("int")).alias("weight"))
    )


def fill_targets(sizes: DataFrame, max_epochs: int) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size, weight``.

    The budget is the sum of all sizes.  Sources without a positive weight get
    a target of 0.
    """
    positive = F.col("weight") > 0
    budget = sizes.withColumn("budget", F.sum("source_size").over(Window.partitionBy()))
    ranked = budget.where(positive).select(
        "source",
        "source_size",
        "weight",
        "budget",
        (F.col("source_size") * max_epochs).alias("cap"),
    )
    by_level = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    capped_before = F.coalesce(F.sum("cap").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weight_from = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    levels = ranked.withColumn("level", (F.col("budget") - capped_before) / weight_from).withColumn(
        "turn", F.row_number().over(by_level)
    )
    # The first source whose cap lies above the level fixes it for all.
    free = F.when(F.col("cap") > F.col("level") * F.col("weight"), F.struct("turn", "level"))
    filled = levels.withColumn("final", F.min(free).over(Window.partitionBy())["level"])
    share = F.least(F.col("cap").cast("double"), F.col("final") * F.col("weight"))
    return filled.select("source", "source_size", share.alias("target")).unionByName(
        sizes.where(~F.coalesce(positive, F.lit(False))).select("source", "source_size", F.lit(0.0).alias("target"))
    )


def fill_gaps(slots: DataFrame) -> DataFrame:
    """``source, last_slot, later_slots``: the slots that fill each source's gap.

    ``slots`` has a row ``source, slot, words, gap`` per slot.  All slots up to
    ``last_slot`` are taken, and those in ``later_slots``.  A slot that is larger
    than what is left of the gap is set aside and the others go on in order, until
    none fits.  Then the one slot that fits the rest best is taken, if that helps.
    """
    of_source = Window.partitionBy("source")
    upto = F.sum("words").over(of_source.orderBy("slot").rowsBetween(Window.unboundedPreceding, 0))
    first = store(slots.withColumn("fits", upto <= F.col("gap")), "mix-gaps")
    last = first.where("fits").groupBy("source").agg(F.max("slot").alias("last_slot"))
    later, current = None, first
    while True:
        left = F.col("gap") - F.coalesce(F.sum(F.when(F.col("fits"), F.col("words"))).over(of_source), F.lit(0))
        rest = current.withColumn("gap", left).where("NOT fits AND words > 0")
        small = F.when(F.col("words") <= F.col("gap"), F.col("words"))
        upto = F.sum(small).over(of_source.orderBy("slot").rowsBetween(Window.unboundedPreceding, 0))
        fits = F.coalesce(small.isNotNull() & (upto <= F.col("gap")), F.lit(False))
        current = store(rest.withColumn("fits", fits), "mix-gaps")
        taken = current.where("fits").select("source", "slot")
        if taken.isEmpty():
            break
        later = taken if later is None else later.union(taken)
    miss = F.abs(F.col("gap") - F.col("words"))
    best = current.where(miss < F.col("gap")).groupBy("source").agg(F.min(F.struct(miss, "slot"))["slot"].alias("slot"))
    later = best if later is None else later.union(best)
    later = later.groupBy("source").agg(F.collect_list("slot").alias("later_slots"))
    # Null is a source too, so the two are put together by grouping.
    none = F.lit(None)
    both = last.withColumn("later_slots", none.cast("array<int>")).union(
        later.select("source", none.cast("int").alias("last_slot"), "later_slots")
    )
    return both.groupBy("source").agg(F.max("last_slot").alias("last_slot"), F.first("later_slots", True).alias("later_slots"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``.

    ``weights`` has one row ``source, weight`` per source.  ``copies`` is how
    often the mix takes the document, from 0 to ``max_epochs``.

    Defined for odd input: null is a source like any other; a source missing
    from ``weights`` is left out (target 0); null and empty texts have size 0
    and follow their slot; rows with the same id are taken together; an empty
    table stays empty.  Existing columns with one of the four new names are
    replaced.  The choice depends only on ids, sizes, weights and ``seed``.
    """
    # A salted slot per document: equal for equal ids, independent of order.
    slot = F.pmod(F.xxhash64(F.lit(seed), F.col(f"`{id_col}`")), F.lit(SLOTS)).cast("int")
    sized = docs.select(
        F.struct("*").alias("doc"),
        F.col(f"`{source_col}`").alias("source"),
        word_count(F.col(f"`{text_col}`")).alias("size"),
        slot.alias("slot"),
    )
    slots = store(sized.groupBy("source", "slot").agg(F.sum("size").alias("words")), "mix-slots")
    sizes = slots.groupBy("source").agg(F.sum("words").alias("source_size"))
    few_sources = weights.count() <= BROADCAST_SOURCES
    small = F.broadcast if few_sources else (lambda df: df)

    def with_source(left: DataFrame, right: DataFrame) -> DataFrame:
        right = right.withColumnRenamed("source", "source_")
        return left.join(small(right), left["source"].eqNullSafe(right["source_"]), "left").drop("source_")

    targets = fill_targets(with_source(sizes, weights), max_epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    plan = targets.withColumn("whole", whole).withColumn("extra", F.col("target") - F.col("whole") * F.col("source_size"))
    chosen = fill_gaps(with_source(slots, plan).where("extra > 0").select("source", "slot", "words", F.col("extra").alias("gap")))
    cuts = with_source(plan.select("source", "source_size", "target", "whole"), chosen)
    later = F.coalesce(F.array_contains("later_slots", F.col("slot")), F.lit(False))
    sampled = F.coalesce(F.col("slot") <= F.col("last_slot"), F.lit(False)) | later
    copies = F.col("whole") + F.when(sampled, 1).otherwise(0)
    new = ["size", "source_size", "target", "copies"]
    return (
        with_source(sized, cuts)
        .withColumn("copies", copies.cast("int"))
        .select(*[F.col("doc")[c].alias(c) for c in docs.columns if c.lower() not in new], *new)
    )


def repeat_copies(mixed: DataFrame, columns: list[str]) -> DataFrame:
    """One row of ``columns`` per copy that the mix takes."""
    return mixed.select(
        *[F.col(f"`{c}`") for c in columns],
        F.explode(F.expr("CASE WHEN copies > 0 THEN sequence(1, copies) END")).alias("copy"),
    ).select(*[F.col(f"`{c}`") for c in columns])
