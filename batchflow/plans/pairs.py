"""Jobs over integer-pair lines (the ``pair_lines`` table): ``X Y [more text]``
separated by single spaces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchflow.operators.ordering import with_global_position
from batchflow.operators.records import parse_integer_pairs as parse_pairs
from batchflow.sources.lines import write_lines
from batchflow.sources.tables import fresh_folder, read_table

PAIR_LINES = "pair_lines"


def _pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_pairs(read_table(spark, tables_dir, PAIR_LINES))


def run_secondary_sort(pairs: DataFrame, out: str) -> DataFrame:
    """Order lines globally by x, then y, then the line text, and write the
    original lines in that order over files whose name order is the global
    order (failing if ``out`` exists).  Returns ``pos, x, y, value``.

    The order is range-partitioned, so a frequent x spreads over several
    tasks (its lines differ in y or text, and (path, offset) splits exact
    repeats).
    """
    order = [F.col("x"), F.col("y"), F.col("value")]
    if "path" in pairs.columns:
        order.append(F.xxhash64("path", "offset"))
    numbered = with_global_position(pairs, order)
    write_lines(numbered, out, ["value"])
    return numbered.select("pos", "x", "y", "value")


def secondary_sort_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer-pair lines in one global (x, y) order, written as range-ordered
    files of the original lines: ``pos, x, y, value``."""
    out = fresh_folder(spark, "secondary-sort")
    return run_secondary_sort(_pairs(spark, tables_dir), out)


def parse_integer_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-empty pair lines as ``path, offset, x, y, rest``; a malformed line
    fails the job."""
    return _pairs(spark, tables_dir).select("path", "offset", "x", "y", "rest")


def sorted_values_per_x(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct x, its y values ascending (duplicates kept) and their
    number: ``x, ys, lines``."""
    pairs = _pairs(spark, tables_dir)
    return pairs.groupBy("x").agg(
        F.sort_array(F.collect_list("y")).alias("ys"), F.count("*").alias("lines")
    )
