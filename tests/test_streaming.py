"""Streaming jobs end equal to their batch forms, also when the input arrives in
two runs and the second run resumes from the first run's checkpoint."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from batchflow.operators import text as T
from batchflow.operators.users import ingest_json
from batchflow.plans.lookups import lookup_join
from batchflow.plans.users import answer_lookups
from batchflow.sources.tables import read_table
from batchflow.streaming import jobs as S
from batchflow.streaming.ledger import BatchLedger
from tests.helpers import lines_df
from tests.oracle import normalized


def split_into_files(df, folder: str, parts: int, first: int, last: int, key: str) -> None:
    """Append parts ``first..last`` of ``df`` (split by a hash of ``key``) as
    separate parquet files under ``folder``."""
    tagged = df.withColumn("_part", F.pmod(F.xxhash64(key), F.lit(parts)))
    for p in range(first, last + 1):
        tagged.filter(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(folder)


def stream_of(spark, folder: str, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def test_word_count_stream_survives_a_restart(spark, sf0001, scratch):
    lines = read_table(spark, sf0001, "doc_lines")
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    split_into_files(lines, src, 4, 0, 1, "offset")
    first = S.run_word_count_stream(stream_of(spark, src, lines.schema), out)
    assert first.count() > 0
    split_into_files(lines, src, 4, 2, 3, "offset")
    final = S.run_word_count_stream(stream_of(spark, src, lines.schema), out)
    assert normalized(final.collect()) == normalized(T.word_count(lines).collect())


def test_lookup_join_stream_processes_each_fact_once(spark, sf0001, scratch):
    names = read_table(spark, sf0001, "name_lines")
    facts = read_table(spark, sf0001, "fact_lines")
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    split_into_files(facts, src, 3, 0, 0, "offset")
    S.run_lookup_join_stream(names, stream_of(spark, src, facts.schema), out)
    split_into_files(facts, src, 3, 1, 2, "offset")
    final = S.run_lookup_join_stream(names, stream_of(spark, src, facts.schema), out)
    assert normalized(final.collect()) == normalized(lookup_join(names, facts).collect())
    counters = {r["counter"]: r["value"] for r in S.lookup_stream_counters(spark, out).collect()}
    assert counters["facts_read"] == facts.count()
    assert counters["rows_written"] == final.count()


def test_user_lookup_stream_answers_each_lookup_once(spark, sf0001, scratch):
    lookups = read_table(spark, sf0001, "user_lookups")
    users = read_table(spark, sf0001, "user_rows")
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    split_into_files(lookups, src, 2, 0, 0, "lookup_id")
    S.run_user_lookup_stream(stream_of(spark, src, lookups.schema), users, out)
    split_into_files(lookups, src, 2, 1, 1, "lookup_id")
    final = S.run_user_lookup_stream(stream_of(spark, src, lookups.schema), users, out)
    assert normalized(final.collect()) == normalized(answer_lookups(lookups, users).collect())


def test_user_insert_stream_ids_have_no_gaps_across_restarts(spark, sf0001, scratch):
    requests = read_table(spark, sf0001, "user_requests")
    users = read_table(spark, sf0001, "user_rows")
    src, table = os.path.join(scratch, "src"), os.path.join(scratch, "table")
    split_into_files(requests, src, 3, 0, 0, "request_id")
    S.run_user_insert_stream(stream_of(spark, src, requests.schema), users, table)
    split_into_files(requests, src, 3, 1, 2, "request_id")
    final = S.run_user_insert_stream(stream_of(spark, src, requests.schema), users, table).collect()
    accepted = ingest_json(requests).filter("error IS NULL").select("request_id", "name", "age", "sex")
    assert normalized([(r["request_id"], r["name"], r["age"], r["sex"]) for r in final]) == normalized(
        accepted.collect()
    )
    start = max(6, users.agg(F.max("id")).first()[0] + 1)
    assert sorted(r["id"] for r in final) == list(range(start, start + len(final)))


def test_hourly_counts_keep_late_rows(spark, scratch):
    # Made-up requests: the second file arrives six hours behind the first.
    t0 = dt.datetime(2026, 3, 1, 12, 0, 0)
    schema = "request_id bigint, received_at timestamp_ntz, body string"
    body = '{"name":"a","age":1,"sex":"f"}'
    early = [(i, t0 + dt.timedelta(hours=6, minutes=i), body) for i in range(5)]
    late = [(10 + i, t0 + dt.timedelta(minutes=i), "{bad") for i in range(3)]
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    spark.createDataFrame(early, schema).coalesce(1).write.mode("append").parquet(src)
    S.run_requests_per_hour_stream(stream_of(spark, src, schema), out)
    spark.createDataFrame(late, schema).coalesce(1).write.mode("append").parquet(src)
    final = S.run_requests_per_hour_stream(stream_of(spark, src, schema), out)
    got = sorted((r["hour"], r["requests"], r["accepted"], r["rejected"]) for r in final.collect())
    assert got == [(t0, 3, 0, 3), (t0 + dt.timedelta(hours=6), 5, 5, 0)]


def test_lookup_join_stream_restarts_after_a_stop_in_its_lookup(spark, scratch, monkeypatch):
    # Made-up name and fact lines; the first facts hold no valid line.
    names = lines_df(spark, ["7\tann", "8\tbo"], "names.txt")
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    lines_df(spark, ["7 two"], "a.txt").write.mode("append").parquet(src)
    with monkeypatch.context() as patched:
        patched.setattr(BatchLedger, "commit", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            S.run_lookup_join_stream(names, stream_of(spark, src, names.schema), out)
    assert S.run_lookup_join_stream(names, stream_of(spark, src, names.schema), out).count() == 0
    lines_df(spark, ["7 math 90"], "b.txt").write.mode("append").parquet(src)
    final = S.run_lookup_join_stream(names, stream_of(spark, src, names.schema), out)
    assert [tuple(r) for r in final.collect()] == [("7", "ann", "math", "90")]


def test_lookup_stream_broadcasts_small_user_tables_only(spark, scratch, monkeypatch):
    # Made-up users; without a hint Spark itself broadcasts none here.
    size = S.STREAM_BROADCAST_ROWS + 1
    stored = "id", "concat('n', id) AS f_name", "1 AS f_age", "'' AS f_sex"
    src, plans = os.path.join(scratch, "src"), []
    spark.createDataFrame([(1, "7"), (2, "-1")], "lookup_id bigint, id_text string").write.parquet(src)
    lookups = stream_of(spark, src, "lookup_id bigint, id_text string")

    def answers_of(lookups, *rest):
        plans.append(answer_lookups(spark.read.parquet(src), *rest)._jdf.queryExecution().executedPlan().toString())
        return answer_lookups(lookups, *rest)

    monkeypatch.setattr(S, "answer_lookups", answers_of)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for rows in (size, 10):
            users = spark.range(rows).selectExpr(*stored)
            found = S.run_user_lookup_stream(lookups, users, f"{scratch}/{rows}").collect()
            assert sorted((r["lookup_id"], r["name"]) for r in found) == [(1, "n7"), (2, None)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert ["Broadcast" in plan for plan in plans] == [False, True]
