"""Exactly-once bookkeeping: outputs of attempts that never committed stay
invisible, and a run interrupted before its commit can be rerun."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import DataFrameWriter

from batchflow.plans.users import (
    answer_lookups,
    committed_quarantine,
    committed_rows,
    run_user_insert,
    user_table,
)
from batchflow.streaming.ledger import BatchLedger


def test_only_committed_attempts_are_read(spark, scratch):
    ledger = BatchLedger(os.path.join(scratch, "out"))
    rows = spark.createDataFrame([(1,), (2,)], "v int")
    lost = ledger.new_attempt()
    ledger.write("rows", rows, 0, lost)  # a crash before the commit
    assert ledger.read(spark, "rows", "v int").count() == 0
    kept = ledger.new_attempt()
    ledger.write("rows", rows, 0, kept)
    ledger.commit(spark, 0, kept)
    assert ledger.is_committed(spark, 0)
    assert sorted(r["v"] for r in ledger.read(spark, "rows", "v int").collect()) == [1, 2]
    ledger.write("rows", spark.createDataFrame([(3,)], "v int"), 1, ledger.new_attempt())
    assert sorted(r["v"] for r in ledger.read(spark, "rows", "v int").collect()) == [1, 2]


# Made-up insert requests and user tables for the tests.
T0 = dt.datetime(2026, 3, 1)
GOOD = [(1, T0, '{"name":"a","age":1,"sex":"f"}'), (2, T0, '{"name":"b","age":2,"sex":"m"}')]
BAD = [(3, T0, "{bad")]
USERS = "id bigint, f_name string, f_age int, f_sex string, f_create_time timestamp_ntz, f_modify_time timestamp_ntz"


def requests_df(spark, rows):
    return spark.createDataFrame(rows, "request_id bigint, received_at timestamp_ntz, body string")


def ids(df):
    return sorted(r["id"] for r in df.collect())


def test_a_replay_after_a_crash_before_the_commit_adds_each_user_once(spark, scratch, monkeypatch):
    users = spark.createDataFrame([(40, "x", 1, "f", T0, T0)], USERS)
    table = os.path.join(scratch, "table")
    append = DataFrameWriter.parquet

    def crash_at_commit(writer, path, *args, **kwargs):
        if path.endswith("/runs"):
            raise RuntimeError("stopped before the commit")
        return append(writer, path, *args, **kwargs)

    with monkeypatch.context() as patched:
        patched.setattr(DataFrameWriter, "parquet", crash_at_commit)
        with pytest.raises(RuntimeError):
            run_user_insert(requests_df(spark, GOOD + BAD), users, table, run="batch-0")
    assert ids(committed_rows(spark, table)) == []
    for _ in range(2):  # the replay, then another one of the committed run
        assert ids(run_user_insert(requests_df(spark, GOOD + BAD), users, table, run="batch-0")) == [41, 42]
    assert ids(committed_rows(spark, table)) == [41, 42]
    assert committed_quarantine(spark, table).count() == 1


def test_runs_without_accepted_or_rejected_requests(spark, scratch):
    users = spark.createDataFrame([], USERS)
    table = os.path.join(scratch, "table")
    assert ids(run_user_insert(requests_df(spark, BAD), users, table, run="1")) == []
    assert ids(run_user_insert(requests_df(spark, GOOD), users, table, run="2")) == [6, 7]
    assert ids(run_user_insert(requests_df(spark, []), users, table, run="3")) == []
    # A copy that is delivered again in a later run is an insert of its own.
    assert ids(run_user_insert(requests_df(spark, GOOD[:1]), users, table, run="4")) == [8]
    assert committed_quarantine(spark, table).count() == 1


def test_lookups_find_stored_and_new_users(spark, scratch):
    users = spark.createDataFrame([(40, "x", 1, "f", T0, T0)], USERS)
    table = os.path.join(scratch, "table")
    run_user_insert(requests_df(spark, GOOD), users, table)
    now = user_table(users, table)
    assert now.columns == users.columns
    asked = spark.createDataFrame([(1, "40"), (2, "42"), (3, "43")], "lookup_id bigint, id_text string")
    found = {r["lookup_id"]: r["name"] for r in answer_lookups(asked, now).collect()}
    assert found == {1: "x", 2: "b", 3: None}
