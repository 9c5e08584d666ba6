"""Word counts of a folder of text files, kept up to date as files change.

Beside the totals, a store keeps the counts of each file.  A refresh lists the folder,
reads only files that are new or have another size or modification time, takes the old
counts of changed and removed files back, and adds the new ones.

Layout of a store: ``files`` holds the counts of the files that each run read,
``listings`` the files of the folder and the run that read each of them, ``totals`` the
counts over all files, each in a sub-folder per run.  The run's row in ``runs``, written
last, makes them valid; what a crashed run left behind is never read.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchflow.operators import text as T
from batchflow.operators.joins import checked_broadcast
from batchflow.sources.tables import read_appended

RUNS = "number bigint, run string"
COUNTS = "file string, word string, cnt bigint, run string"
LISTING = "file string, changed_at timestamp, size bigint, run string"
TOTALS = "word string, cnt bigint, change bigint"


def _listing(spark: SparkSession, folder: str) -> DataFrame:
    """Name, modification time and size of all files; no content is read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_modification_time").alias("changed_at"),
        F.col("_metadata.file_size").alias("size"),
    )


def _last_run(spark: SparkSession, store: str) -> tuple[int, str]:
    last = read_appended(spark, f"{store}/runs", RUNS).agg(F.max(F.struct("number", "run")).alias("last")).first()["last"]
    return (last["number"], last["run"]) if last else (0, "")


def changed_lines(spark: SparkSession, folder: str, files: list[str]) -> DataFrame:
    """Lines of some ``files`` of ``folder``.  The names are compared before any file is
    opened."""
    # One expression for all names: a column for each takes half a minute for 80,000 files.
    names = ", ".join("'" + file.replace("\\", "\\\\").replace("'", "\\'") + "'" for file in files)
    return _lines(spark, folder).filter(f"file IN ({names})" if files else "false")


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    lines = spark.read.option("recursiveFileLookup", "true").text(folder)
    return lines.select(F.col("_metadata.file_path").alias("file"), "value")


def _count_per_file(lines: DataFrame, files: DataFrame) -> DataFrame:
    """``file, word, cnt``.  What the names of all ``files`` begin with is left out while
    words are counted, since every pair of file and word holds a name."""
    ends = files.agg(F.min("file"), F.max("file")).first()
    start = os.path.commonprefix([name or "" for name in ends])
    short = lines.select(F.substring("file", len(start) + 1, 2**31 - 1).alias("file"), "value")
    counts = T.word_count(short, by=["file"])
    return counts.select(F.concat(F.lit(start), "file").alias("file"), "word", "cnt")


def refresh_word_counts(spark: SparkSession, folder: str, store: str) -> DataFrame:
    """Bring the counts in ``store`` to the present state of ``folder`` and return
    ``word, cnt, change``: the occurrences of every word and how many more they are than
    after the run before.  Words that no longer occur have no row.

    The first run reads all files.  A file that keeps its size and modification time
    counts as unchanged.  Runs on one store must not overlap.
    """
    number, last = _last_run(spark, store)
    run = f"{number + 1:06}-{uuid.uuid4().hex[:12]}"
    known = read_appended(spark, f"{store}/listings/{last or 'none'}", LISTING)
    version = ["file", "changed_at", "size"]
    listing = _listing(spark, folder).join(known, version, "left")
    # Few files for the names: the tasks that list a folder see some thirty files each.
    listing.withColumn("run", F.coalesce("run", F.lit(run))).hint("rebalance").write.parquet(f"{store}/listings/{run}")
    present = spark.read.schema(LISTING).parquet(f"{store}/listings/{run}")

    new = present.filter(F.col("run") == run)
    if last:
        # The Spark driver holds the names of a folder's files for any read.
        lines = changed_lines(spark, folder, [row["file"] for row in new.select("file").collect()])
    else:
        lines = _lines(spark, folder)
    _count_per_file(lines, new).write.parquet(f"{store}/files/run={run}")
    added = spark.read.schema("file string, word string, cnt bigint").parquet(f"{store}/files/run={run}")

    gone = known.join(present, ["file", "run"], "left_anti").select("file", "run")
    counts = read_appended(spark, f"{store}/files", COUNTS)
    taken_back = counts.join(checked_broadcast(gone, bound=known), ["file", "run"], "left_semi")
    before = read_appended(spark, f"{store}/totals/{last or 'none'}", TOTALS)
    zero = F.lit(0).cast("bigint")
    parts = (
        before.select("word", "cnt", zero.alias("change"))
        .union(added.select("word", "cnt", F.col("cnt")))
        .union(taken_back.select("word", -F.col("cnt"), -F.col("cnt")))
    )
    totals = parts.groupBy("word").agg(F.sum("cnt").alias("cnt"), F.sum("change").alias("change"))
    totals.filter("cnt != 0").write.parquet(f"{store}/totals/{run}")
    spark.createDataFrame([(number + 1, run)], RUNS).coalesce(1).write.mode("append").parquet(f"{store}/runs")
    return spark.read.schema(TOTALS).parquet(f"{store}/totals/{run}")
