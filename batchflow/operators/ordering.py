"""Sorting, routing, global numbering and top-k.

None of these moves a whole table into one task:

* routed sorts range-partition on (bucket, value, tie-breaker), so a bucket
  spans as many tasks as its size needs and a hot value is split across tasks;
* global positions come from per-partition counts and a small table of
  offsets (one row per partition) instead of an unpartitioned window;
* distinct top-k reduces each task to its own top k before anything is
  shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchflow.sources.tables import shared_folder

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def hash_bucket(n: Column | str, buckets: int = 3) -> Column:
    """(n AND 0x7FFFFFFF) mod buckets: the low 31 bits of the two's complement,
    so negative values land in a bucket too (-7 goes to 1 of 3)."""
    n = F.col(n) if isinstance(n, str) else n
    return (n.cast("int").bitwiseAND(F.lit(0x7FFFFFFF)) % buckets).cast("int")


def modulo_bucket(n: Column | str, buckets: int = 3) -> Column:
    """n mod buckets taken non-negative (-7 goes to 2 of 3)."""
    n = F.col(n) if isinstance(n, str) else n
    return F.pmod(n, F.lit(buckets)).cast("int")


def _routed_sort(df: DataFrame, key: str, bucket: Column, tiebreak: Sequence[Column | str]) -> DataFrame:
    routed = df.withColumn("bucket", bucket)
    order = [F.col("bucket"), F.col(key), *[F.col(t) if isinstance(t, str) else t for t in tiebreak]]
    return routed.repartitionByRange(*order).sortWithinPartitions(*order)


def bucket_sort(
    df: DataFrame, key: str, buckets: int = 3, tiebreak: Sequence[Column | str] = ()
) -> DataFrame:
    """Adds ``bucket`` (hash routing) and lays rows out range-partitioned and
    sorted by (bucket, key[, tiebreak]): writing it with
    ``partitionBy("bucket")`` gives one folder per bucket whose files, in name
    order, hold the bucket's keys ascending.  Duplicates are kept."""
    return _routed_sort(df, key, hash_bucket(key, buckets), tiebreak)


def modulo_partition(
    df: DataFrame, key: str, buckets: int = 3, tiebreak: Sequence[Column | str] = ()
) -> DataFrame:
    """Like :func:`bucket_sort` with ``bucket = key mod buckets`` (non-negative)."""
    return _routed_sort(df, key, modulo_bucket(key, buckets), tiebreak)


def global_sort(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partitioned and sorted by ``order``: partition i holds a contiguous
    range that precedes partition i+1, so files written in partition order hold
    one global order."""
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    return df.repartitionByRange(*cols).sortWithinPartitions(*cols)


def with_global_position(
    df: DataFrame,
    order: Sequence[Column | str],
    pos_col: str = "pos",
    start: int = 1,
) -> DataFrame:
    """Adds ``pos_col``: consecutive positions from ``start`` in ``order``.

    The frame is range-partitioned and sorted by ``order``, each row gets its
    index inside its partition, and the sorted frame is checkpointed to the
    shared folder so that counting and numbering see the same partitions (and a
    lost executor does not renumber anything).  Partition sizes (one row per
    partition, a bounded table) give each partition's offset, which is
    broadcast back.  The result keeps the range layout: writing it gives files
    in global order.  Rows equal in ``order`` get an arbitrary relative order.
    """
    shared_folder(df.sparkSession)
    ranged = global_sort(df, order).withColumn("_row_id", F.monotonically_increasing_id())
    ranged = ranged.checkpoint(eager=True)
    part = F.shiftright("_row_id", _ROW_BITS)
    sizes = ranged.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")
    )
    numbered = ranged.join(F.broadcast(offsets), part == F.col("_part"))
    in_part = F.col("_row_id").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    pos = (F.lit(start) + F.col("_offset") + in_part).cast("bigint")
    return numbered.withColumn(pos_col, pos).drop("_row_id", "_part", "_offset")


def _partition_top_k(value: str, k: int, by: Sequence[str]):
    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: dict[tuple, np.ndarray] = {}
        for batch in batches:
            groups = batch.groupby(list(by), sort=False, dropna=False) if by else [((), batch)]
            for g, part in groups:
                g = g if isinstance(g, tuple) else (g,)
                vals = np.unique(part[value].to_numpy())[-k:]
                if g in best:
                    vals = np.unique(np.concatenate([best[g], vals]))[-k:]
                best[g] = vals
        rows = [(*g, int(v)) for g, vals in best.items() for v in vals]
        yield pd.DataFrame(rows, columns=[*by, value])

    return reduce


def top_k_distinct(
    df: DataFrame, value: str, k: int = 10, by: Sequence[str] = (), rank_col: str = "rank"
) -> DataFrame:
    """The ``k`` largest distinct non-NULL integer values of ``value`` (per
    ``by`` group), descending, with ``rank`` 1..k.

    Each task first keeps only its own top ``k`` distinct values per group, so
    at most ``k`` rows per group and task are shuffled however often a value
    repeats; the exact result is then taken over those.
    """
    field = df.schema[value].dataType.simpleString()
    schema = ", ".join([f"`{b}` {df.schema[b].dataType.simpleString()}" for b in by] + [f"`{value}` {field}"])
    # NULLs go before pandas, which would turn the integers around them into floats.
    reduced = df.select(*by, value).where(F.col(value).isNotNull()).mapInPandas(_partition_top_k(value, k, by), schema)
    distinct = reduced.distinct()
    w = Window.partitionBy(*by).orderBy(F.col(value).desc()) if by else Window.orderBy(F.col(value).desc())
    ranked = distinct.withColumn(rank_col, F.row_number().over(w).cast("int"))
    return ranked.filter(F.col(rank_col) <= k).select(*by, rank_col, value)


def top_k(
    df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows in ``order`` (which must break ties), ranked 1..k.

    Spark keeps a top-k heap per task and merges only those ``k`` rows per
    task, so no full sort or shuffle of ``df`` happens.
    """
    head = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return head.withColumn(rank_col, F.row_number().over(w).cast("int"))


def max_before(
    df: DataFrame, order_col: str, value_col: str, out_col: str = "ahead", blocks: int | None = None
) -> DataFrame:
    """Adds ``out_col``: the largest ``value_col`` among rows with a smaller
    ``order_col`` (NULL for the first row).  ``order_col`` must be unique.

    Rows are range-partitioned by ``order_col`` once (into ``blocks`` partitions,
    by default as many as adaptive execution finds fit) and stored, so that each
    row keeps its partition's number.  A running maximum is taken inside each
    partition, and the maxima of all earlier ones (one row per partition, a
    bounded table) are broadcast back.
    """
    shared_folder(df.sparkSession)
    ranged = df.repartitionByRange(*([blocks] if blocks else []), order_col)
    cut = ranged.withColumn("_block", F.spark_partition_id()).checkpoint(eager=True)
    earlier = Window.partitionBy("_block").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    inside = cut.withColumn("_inside", F.max(value_col).over(earlier))
    per_block = cut.groupBy("_block").agg(F.max(value_col).alias("_block_max"))
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_block.select("_block", F.max("_block_max").over(before).alias("_before"))
    joined = inside.join(F.broadcast(prefix), "_block")
    ahead = F.greatest(F.col("_inside"), F.col("_before"))
    return joined.withColumn(out_col, ahead).drop("_block", "_inside", "_before")
