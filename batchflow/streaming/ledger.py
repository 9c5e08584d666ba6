"""Exactly-once outputs for ``foreachBatch`` sinks.

Structured Streaming replays a micro-batch after a failure with the same batch
id and the same input.  A :class:`BatchLedger` makes the side effects of a
batch idempotent without ever deleting anything:

* every output of a batch is appended under ``<root>/<name>`` partitioned by
  ``batch_id`` and a fresh ``attempt`` id;
* after all outputs are written, one row ``(batch_id, attempt)`` is appended to
  ``<root>/_commits``: that row is the commit;
* readers take only committed (batch, attempt) pairs, and a batch that is
  already committed is skipped when replayed.

A crash between an output write and the commit leaves an uncommitted attempt
that no reader sees; the replay writes a new attempt and commits it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchflow.operators.joins import checked_broadcast
from batchflow.sources.tables import read_appended


class BatchLedger:
    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def _commits(self, spark: SparkSession) -> DataFrame:
        return read_appended(spark, f"{self.root}/_commits", "batch_id bigint, attempt string")

    def is_committed(self, spark: SparkSession, batch_id: int) -> bool:
        return self._commits(spark).filter(F.col("batch_id") == batch_id).limit(1).count() > 0

    def new_attempt(self) -> str:
        return f"attempt-{uuid.uuid4().hex[:12]}"

    def write(self, name: str, df: DataFrame, batch_id: int, attempt: str) -> None:
        tagged = df.withColumns({"batch_id": F.lit(batch_id).cast("bigint"), "attempt": F.lit(attempt)})
        tagged.write.mode("append").partitionBy("batch_id", "attempt").parquet(f"{self.root}/{name}")

    def commit(self, spark: SparkSession, batch_id: int, attempt: str) -> None:
        row = spark.createDataFrame([(batch_id, attempt)], "batch_id bigint, attempt string")
        row.coalesce(1).write.mode("append").parquet(f"{self.root}/_commits")

    def read(self, spark: SparkSession, name: str, schema: str) -> DataFrame:
        """Committed rows of output ``name``, whose columns are ``schema``, with
        their ``batch_id``; an empty table while there are none."""
        first = self._commits(spark).groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
        rows = read_appended(spark, f"{self.root}/{name}", f"{schema}, batch_id bigint, attempt string")
        return rows.join(checked_broadcast(first), ["batch_id", "attempt"], "left_semi").drop("attempt")
