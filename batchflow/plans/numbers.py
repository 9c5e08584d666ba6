"""Jobs and reports over integer-list lines (the ``number_lines`` table).

A valid line is an optional sign and ASCII digits (leading zeros allowed)
whose value fits 32 bits.  The jobs fail on any other non-empty line, as their
text-file originals did; :func:`invalid_number_lines` lists such lines ahead of
a run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchflow.functions.text import parse_int32
from batchflow.operators import ordering as O
from batchflow.operators.records import drop_empty_lines as drop_empty
from batchflow.operators.records import parse_int_lines
from batchflow.sources.lines import write_lines
from batchflow.sources.tables import fresh_folder, read_table

NUMBER_LINES = "number_lines"
READING_LINES = "reading_lines"

# Quantiles reported by approx_number_quantiles.
QUANTILES = (0.0, 0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99, 1.0)


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, NUMBER_LINES)


def _numbers(spark: SparkSession, tables_dir: str, keep_line: bool = False) -> DataFrame:
    """Parsed non-empty lines; fails the job on a line that is not an integer."""
    parsed = parse_int_lines(_lines(spark, tables_dir))
    return parsed if keep_line else parsed.select("n")


def _line_tiebreak() -> F.Column:
    # Splits runs of one repeated value across range partitions; (path, offset)
    # identifies a line, so the order stays deterministic.
    return F.xxhash64("path", "offset")


# -- routed sorts ----------------------------------------------------------------


def run_routed_sort(numbers: DataFrame, out: str, scheme: str = "hash", buckets: int = 3) -> DataFrame:
    """Route ``n`` to ``buckets`` outputs (``hash``: low 31 bits mod buckets;
    ``modulo``: n mod buckets, non-negative) and write each as its own folder
    ``bucket=<b>`` of text files that, in name order, hold its values ascending.
    Fails if ``out`` exists.  Returns ``bucket, n`` read back from ``out``.

    The layout is range-partitioned on (bucket, n, line hash), so a bucket is
    spread over as many tasks as its size needs.
    """
    tiebreak = [_line_tiebreak()] if "path" in numbers.columns else []
    route = O.bucket_sort if scheme == "hash" else O.modulo_partition
    laid_out = route(numbers, "n", buckets, tiebreak)
    write_lines(laid_out, out, ["n"], partition_col="bucket")
    return read_routed(numbers.sparkSession, out)


def read_routed(spark: SparkSession, path: str) -> DataFrame:
    """``bucket, n`` from a folder of ``bucket=<b>`` text outputs (an input
    without values leaves no bucket folders)."""
    back = spark.read.text(path)
    if "bucket" not in back.columns:
        return spark.createDataFrame([], "bucket int, n int")
    return back.select(F.col("bucket").cast("int"), F.col("value").cast("int").alias("n"))


def sort_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integers routed to three hash buckets, each written in ascending order:
    ``bucket, n``."""
    out = fresh_folder(spark, "sort")
    return run_routed_sort(_numbers(spark, tables_dir, keep_line=True), out, "hash")


def partition_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integers routed to output ``n mod 3``, each written in ascending order:
    ``bucket, n``."""
    out = fresh_folder(spark, "partition")
    return run_routed_sort(_numbers(spark, tables_dir, keep_line=True), out, "modulo")


def bucket_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How both routings spread values over three outputs:
    ``scheme, bucket, rows, min_n, max_n``."""
    numbers = _numbers(spark, tables_dir)
    routed = numbers.select(
        "n", O.hash_bucket("n").alias("hash"), O.modulo_bucket("n").alias("modulo")
    )
    long = routed.unpivot("n", ["hash", "modulo"], "scheme", "bucket")
    return long.groupBy("scheme", "bucket").agg(
        F.count("*").alias("rows"), F.min("n").alias("min_n"), F.max("n").alias("max_n")
    )


# -- total order -------------------------------------------------------------


def run_total_order(numbers: DataFrame, out: str) -> DataFrame:
    """Write all values in one ascending order over files whose name order is
    the global order (failing if ``out`` exists); returns ``pos, n``."""
    tiebreak = [_line_tiebreak()] if "path" in numbers.columns else []
    numbered = O.with_global_position(numbers, [F.col("n"), *tiebreak])
    write_lines(numbered, out, ["n"])
    return numbered.select("pos", "n")


def numbers_total_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All integers in one global ascending order, written as range-ordered
    files: ``pos, n``."""
    out = fresh_folder(spark, "total-order")
    return run_total_order(_numbers(spark, tables_dir, keep_line=True), out)


# -- top values --------------------------------------------------------------


def run_top_ten(lines: DataFrame, out: str, k: int = 10) -> DataFrame:
    """The ``k`` largest distinct values, written one per line in descending
    order (failing if ``out`` exists).  Every line, including an empty one,
    must be an integer or the job fails.  Returns ``rank, n``."""
    numbers = parse_int_lines(lines, drop_empty=False).select("n")
    ranked = O.top_k_distinct(numbers, "n", k)
    ordered = ranked.orderBy("rank").coalesce(1)
    write_lines(ordered, out, ["n"])
    back = lines.sparkSession.read.text(out).select(F.col("value").cast("int").alias("n"))
    return O.top_k_distinct(back, "n", k)


def top_ten_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten largest distinct integers, written in descending order:
    ``rank, n``.  Has no empty-line guard: an empty line fails the job, so it
    reads ``reading_lines``, a list without any."""
    out = fresh_folder(spark, "top-ten")
    return run_top_ten(read_table(spark, tables_dir, READING_LINES), out)


def top_k_distinct_numbers(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` largest distinct integers of the non-empty lines: ``rank, n``."""
    return O.top_k_distinct(_numbers(spark, tables_dir), "n", k)


def top_ten_per_file(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per file, its ``k`` largest distinct integers: ``path, rank, n``."""
    numbers = _numbers(spark, tables_dir, keep_line=True).select("path", "n")
    return O.top_k_distinct(numbers, "n", k, by=["path"])


# -- line-level reports ------------------------------------------------------


def number_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines hold each value: ``n, cnt``."""
    return _numbers(spark, tables_dir).groupBy("n").agg(F.count("*").alias("cnt"))


def invalid_number_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-empty lines that are not a 32-bit integer: ``path, offset, value``."""
    lines = drop_empty(_lines(spark, tables_dir))
    return lines.filter(parse_int32("value").isNull()).select("path", "offset", "value")


def drop_empty_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer-list lines without the zero-length ones: ``path, offset, value``."""
    return drop_empty(_lines(spark, tables_dir)).select("path", "offset", "value")


def cast_number_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line with its value as a 32-bit integer, NULL where it is not
    one: ``path, offset, value, n``."""
    lines = _lines(spark, tables_dir)
    return lines.select("path", "offset", "value", parse_int32("value").alias("n"))


def approx_number_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Quantiles of all values from a mergeable quantile sketch (rank error
    about 1/``accuracy`` of the count), with the exact minimum and maximum for
    q = 0 and 1: ``q, value``."""
    numbers = _numbers(spark, tables_dir)
    inner = [q for q in QUANTILES if 0.0 < q < 1.0]
    stats = numbers.agg(
        F.percentile_approx("n", inner, accuracy).alias("vals"),
        F.min("n").alias("lo"),
        F.max("n").alias("hi"),
    )
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    values = F.concat(F.array("lo"), F.col("vals"), F.array("hi"))
    zipped = stats.select(F.explode(F.arrays_zip(qs.alias("q"), values.alias("value"))).alias("z"))
    return zipped.select(F.col("z.q").cast("double").alias("q"), F.col("z.value").cast("int").alias("value"))
