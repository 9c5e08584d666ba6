"""Continuous forms of the jobs.

Each ``run_*`` function takes a streaming DataFrame and an output folder, runs
the query until the input available now is consumed (``availableNow``
trigger), and returns the final result read from the output.  Rerunning with
the same folder resumes from its checkpoint: state, offsets and committed
outputs survive stops, restarts and lost executors, and no input row is
processed twice.

The ``<job>_stream(spark, tables_dir)`` functions stream the stored tables
themselves (a table is read as a file stream, so new files added to it are
picked up by the next run).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchflow.operators import joins as J
from batchflow.operators import records as R
from batchflow.operators import text as T
from batchflow.operators import users as U
from batchflow.plans.lookups import name_lookup
from batchflow.plans.users import answer_lookups, as_public_rows, committed_rows, run_user_insert
from batchflow.sources.tables import fresh_folder, read_table, table_path
from batchflow.streaming.ledger import BatchLedger


def stream_table(spark: SparkSession, tables_dir: str, name: str, files_per_batch: int = 16) -> DataFrame:
    """The table ``name`` as a file stream (a single file or a folder of
    files), at most ``files_per_batch`` files per micro-batch."""
    schema = read_table(spark, tables_dir, name).schema
    # A glob whose only match is the table itself lets the file source accept a
    # single file as well as a folder of part files.
    pattern = table_path(tables_dir, name)[:-1] + "[t]"
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(pattern)


_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def as_instant(ntz: str) -> F.Column:
    """A zoneless timestamp as the instant with the same UTC wall clock, so
    event-time windows and watermarks (which need instants) line up with the
    zoneless hours whatever the session time zone."""
    return F.timestamp_micros(F.expr(f"timestampdiff(MICROSECOND, {_EPOCH}, `{ntz}`)"))


def as_wall_clock(instant: str) -> F.Column:
    """Inverse of :func:`as_instant`."""
    return F.expr(f"timestampadd(MICROSECOND, unix_micros({instant}), {_EPOCH})")


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


# -- word count --------------------------------------------------------------


def run_word_count_stream(lines: DataFrame, out: str) -> DataFrame:
    """Running token counts kept as streaming state; each micro-batch appends
    the counts that changed (``word, cnt, batch_id``) under ``out/updates``.
    A replayed batch appends the same values again, and counts never
    decrease, so the latest count of a word is its largest.  Returns
    ``word, cnt``."""
    counts = T.word_count(lines)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(
            f"{out}/updates"
        )

    _run(counts.writeStream.outputMode("update").foreachBatch(sink), f"{out}/checkpoint")
    return word_counts_so_far(lines.sparkSession, out)


def word_counts_so_far(spark: SparkSession, out: str) -> DataFrame:
    updates = spark.read.parquet(f"{out}/updates")
    return updates.groupBy("word").agg(F.max("cnt").alias("cnt"))


def word_count_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document lines counted as a stream: ``word, cnt`` once consumed."""
    return run_word_count_stream(stream_table(spark, tables_dir, "doc_lines"), fresh_folder(spark, "word-count-stream"))


# -- lookup join -------------------------------------------------------------


JOINED_FACTS = "key string, name string, f1 string, f2 string"


def run_lookup_join_stream(names: DataFrame, facts: DataFrame, out: str) -> DataFrame:
    """Stream fact lines against the static name lookup.  The lookup is built
    once from ``names`` before the first fact and committed under
    ``out/lookup`` (a restart reuses it, or builds it anew where the first start
    stopped halfway), so micro-batches only read it.  Each
    batch writes its joined rows and its counters through a
    :class:`BatchLedger` under ``out``.  Returns the committed rows ``key,
    name, f1, f2``; :func:`lookup_stream_counters` sums the counters."""
    spark = facts.sparkSession
    prepared = BatchLedger(f"{out}/lookup")
    if not prepared.is_committed(spark, 0):
        attempt = prepared.new_attempt()
        prepared.write("names", name_lookup(names).select("key", "name"), 0, attempt)
        prepared.commit(spark, 0, attempt)
    built = prepared.read(spark, "names", "key string, name string").select("key", "name")
    lookup = J.checked_broadcast(built, bound=names)
    ledger = BatchLedger(out)
    parsed = R.parse_fact_records(facts)

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if ledger.is_committed(spark, batch_id):
            return
        attempt = ledger.new_attempt()
        valid = batch.filter("valid").select("key", "f1", "f2")
        rows = valid.join(lookup, "key", "left").select("key", "name", "f1", "f2")
        counters = R.record_counters(
            batch,
            {"facts_read": F.lit(True), "facts_rejected": ~F.col("valid"), "rows_written": F.col("valid")},
        )
        ledger.write("rows", rows, batch_id, attempt)
        ledger.write("counters", counters, batch_id, attempt)
        ledger.commit(spark, batch_id, attempt)

    _run(parsed.writeStream.foreachBatch(sink), f"{out}/checkpoint")
    return ledger.read(spark, "rows", JOINED_FACTS).select("key", "name", "f1", "f2")


def lookup_stream_counters(spark: SparkSession, out: str) -> DataFrame:
    """``counter, value`` summed over all committed batches."""
    counters = BatchLedger(out).read(spark, "counters", "counter string, value bigint")
    return counters.groupBy("counter").agg(F.sum("value").cast("bigint").alias("value"))


def map_side_join_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact lines streamed through the lookup join: ``key, name, f1, f2``."""
    names = read_table(spark, tables_dir, "name_lines")
    facts = stream_table(spark, tables_dir, "fact_lines")
    return run_lookup_join_stream(names, facts, fresh_folder(spark, "lookup-join-stream"))


def map_side_join_stream_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The streamed lookup join's counters over the whole stream:
    ``counter, value`` for facts_read, facts_rejected and rows_written."""
    names = read_table(spark, tables_dir, "name_lines")
    facts = stream_table(spark, tables_dir, "fact_lines")
    out = fresh_folder(spark, "lookup-join-stream")
    run_lookup_join_stream(names, facts, out)
    return lookup_stream_counters(spark, out)


# -- user lookups ------------------------------------------------------------


# Every micro-batch sends a broadcast table through the Spark driver anew, so only a
# small user table is broadcast.
STREAM_BROADCAST_ROWS = 50_000


def run_user_lookup_stream(lookups: DataFrame, users: DataFrame, out: str) -> DataFrame:
    """Answer streamed lookups against the static user table; answers go to a
    parquet file sink, whose commit log gives exactly-once output.  Returns
    ``lookup_id, found, id, name, age, sex, body``."""
    answers = answer_lookups(lookups, users, STREAM_BROADCAST_ROWS)
    writer = answers.writeStream.format("parquet").option("path", f"{out}/answers")
    _run(writer, f"{out}/checkpoint")
    return lookups.sparkSession.read.parquet(f"{out}/answers")


def user_lookup_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Get-by-id lookups answered as they arrive."""
    lookups = stream_table(spark, tables_dir, "user_lookups")
    users = read_table(spark, tables_dir, "user_rows")
    return run_user_lookup_stream(lookups, users, fresh_folder(spark, "user-lookup-stream"))


# -- user inserts ------------------------------------------------------------


def run_user_insert_stream(requests: DataFrame, users: DataFrame, table_dir: str) -> DataFrame:
    """Validate and append streamed insert requests.  Each micro-batch is one
    :func:`batchflow.plans.users.run_user_insert` run named after its batch id,
    so a replayed batch finds its run committed and does nothing.  Ids continue
    from the stored and earlier appended ids, with no gaps; audit times are
    those of the batch.  Returns ``request_id, id, name, age, sex`` of all
    committed batches."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        run_user_insert(batch, users, table_dir, run=f"batch-{batch_id}")

    _run(requests.writeStream.foreachBatch(sink), f"{table_dir}/checkpoint")
    return as_public_rows(committed_rows(requests.sparkSession, table_dir))


def user_insert_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert requests validated and appended as they arrive."""
    requests = stream_table(spark, tables_dir, "user_requests")
    users = read_table(spark, tables_dir, "user_rows")
    return run_user_insert_stream(requests, users, fresh_folder(spark, "user-insert-stream"))


# -- hourly request counts ---------------------------------------------------


def run_requests_per_hour_stream(requests: DataFrame, out: str) -> DataFrame:
    """Hourly counts of streamed requests (``requests, accepted, rejected``).
    Hours are never closed, so a row counts however late it comes; the state is
    one row per hour.  Changed hours are appended per batch; every count only grows, so
    the largest value of each is final.  Returns ``hour, requests, accepted,
    rejected``."""
    decoded = U.ingest_json(requests).withColumn("_arrived", as_instant("received_at"))
    hourly = (
        decoded.groupBy(F.window("_arrived", "1 hour").alias("w"))
        .agg(
            F.count("*").alias("requests"),
            F.count_if(F.col("error").isNull()).alias("accepted"),
            F.count_if(F.col("error").isNotNull()).alias("rejected"),
        )
        .select(as_wall_clock("w.start").alias("hour"), "requests", "accepted", "rejected")
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(
            f"{out}/updates"
        )

    _run(hourly.writeStream.outputMode("update").foreachBatch(sink), f"{out}/checkpoint")
    updates = requests.sparkSession.read.parquet(f"{out}/updates")
    return updates.groupBy("hour").agg(
        F.max("requests").alias("requests"),
        F.max("accepted").alias("accepted"),
        F.max("rejected").alias("rejected"),
    )


def insert_requests_per_hour_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert requests counted per hour of arrival as a stream."""
    requests = stream_table(spark, tables_dir, "user_requests")
    return run_requests_per_hour_stream(requests, fresh_folder(spark, "requests-per-hour"))
