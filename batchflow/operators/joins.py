"""Joins and lookup tables.

* :func:`last_value_per_key` builds a lookup table where the last row of a key
  wins.
* :func:`broadcast_lookup_join` is the replicated (map-side) join: the lookup
  table is shipped to every task and the large side is never shuffled.  It is
  used only when the lookup is proven small; beyond the bound the same join
  runs as a shuffle join, where adaptive execution splits hot keys.
* :func:`merge_join` is the shuffle (reduce-side) join of two large tables with
  one value per key.
* :func:`lookup_by_key` answers many key requests against a table and marks
  misses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchflow.sources.tables import stored

# Largest lookup table, in rows and in bytes of text, that is broadcast to every
# task.
DEFAULT_BROADCAST_ROWS = 1_000_000
DEFAULT_BROADCAST_BYTES = 200_000_000


def fits_broadcast(
    df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, bound: DataFrame | None = None
) -> bool:
    """True when ``df`` provably has at most ``max_rows`` rows and
    ``DEFAULT_BROADCAST_BYTES`` of text.

    ``bound`` is a table with at least as many rows as ``df`` (for a lookup
    built from a file, the file's lines); counting it is cheap (a parquet row
    count reads only file footers) and avoids computing ``df`` twice.  Without
    a bound ``df`` itself is counted with a distributed count.  Text is measured
    only where the row count is small.
    """
    table = bound if bound is not None else df
    if table.count() > max_rows:
        return False
    texts = [F.coalesce(F.octet_length(f"`{c}`"), F.lit(0)) for c, kind in table.dtypes if kind == "string"]
    if not texts:
        return True
    size = table.select(F.sum(sum(texts[1:], texts[0])).alias("bytes")).first()["bytes"]
    return (size or 0) <= DEFAULT_BROADCAST_BYTES


def checked_broadcast(
    df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, bound: DataFrame | None = None
) -> DataFrame:
    """``broadcast(df)`` when ``df`` is proven small, else ``df`` unchanged (a
    shuffle join then applies, with adaptive skew splitting)."""
    return F.broadcast(df) if fits_broadcast(df, max_rows, bound) else df


def _lookup_side(lookup: DataFrame, max_rows: int, bound: DataFrame | None) -> DataFrame:
    """The lookup as the small or the stored side of a join.  Adaptive execution
    splits a hot key only where both sides are shuffled for the join alone, not
    where the lookup still has the partitioning of the aggregate that built it."""
    return F.broadcast(lookup) if fits_broadcast(lookup, max_rows, bound) else stored(lookup, "lookup")


def last_value_per_key(
    df: DataFrame, key: str | Sequence[str], value: str, order: Column | str | Sequence[str]
) -> DataFrame:
    """One row per key with the ``value`` of its largest ``order`` and the
    number of rows of the key (``lines``).

    Uses ``max_by`` inside a hash aggregate, so each task reduces its rows to one
    per key before the shuffle, whatever the key's frequency.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if isinstance(order, (list, tuple)):
        order_col = F.struct(*order)
    else:
        order_col = F.col(order) if isinstance(order, str) else order
    return df.groupBy(*keys).agg(
        F.max_by(value, order_col).alias(value), F.count("*").alias("lines")
    )


def broadcast_lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    max_rows: int = DEFAULT_BROADCAST_ROWS,
    bound: DataFrame | None = None,
) -> DataFrame:
    """Left outer many-to-one equi-join of ``facts`` with ``lookup`` on ``key``.

    Every fact yields exactly one row; unmatched facts get NULL lookup columns.
    ``lookup`` must have unique keys.  It is broadcast when it has at most
    ``max_rows`` rows; otherwise both sides are shuffled and adaptive execution
    splits skewed fact keys.  ``bound`` is as in :func:`fits_broadcast`.
    """
    return facts.join(_lookup_side(lookup, max_rows, bound), key, "left")


def merge_join(
    facts: DataFrame,
    names: DataFrame,
    key: str,
    value: str = "name",
    max_rows: int = DEFAULT_BROADCAST_ROWS,
    bound: DataFrame | None = None,
) -> DataFrame:
    """Inner many-to-one equi-join using one ``value`` per key: the smallest.

    ``names`` is first reduced to one row per key (partial aggregation, so
    repeated keys never crowd a task).  The reduced side is broadcast when
    proven small; otherwise this is a sort-merge join, where adaptive
    execution splits skewed fact keys.
    """
    one_per_key = names.groupBy(key).agg(F.min(value).alias(value))
    return facts.join(_lookup_side(one_per_key, max_rows, bound), key, "inner")


def lookup_by_key(
    requests: DataFrame,
    table: DataFrame,
    key: str,
    max_rows: int = DEFAULT_BROADCAST_ROWS,
    bound: DataFrame | None = None,
) -> DataFrame:
    """Each request row with the table row of its key and ``found``.

    ``table`` must have unique keys.  Requests without a match keep NULL table
    columns and ``found = false``.
    """
    marked = table.withColumn("found", F.lit(True))
    joined = requests.join(_lookup_side(marked, max_rows, bound), key, "left")
    return joined.withColumn("found", F.coalesce(F.col("found"), F.lit(False)))
