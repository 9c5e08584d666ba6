"""Insert requests whose JSON objects repeat a key.  All bodies are made up for the
tests."""

from __future__ import annotations

import datetime as dt

import pytest

from batchflow.operators.users import ingest_json
from batchflow.plans import users

# Body and the expected name, age, sex and error.
REPEATED = [
    ('{"name":"a","name":"b","age":1,"sex":"f"}', ("b", 1, "f", None)),
    ('{"name":"a","age":"x","sex":"f","age":"7"}', ("a", 7, "f", None)),
    ('{"age":7,"name":"a","sex":"f","age":"x"}', (None, None, None, "bad age")),
    ('{"name":"a","age":7,"sex":"f","age":null}', ("a", 0, "f", None)),
    ('{"name":"a","age":7,"sex":"f","sex":"m","sex":"d"}', ("a", 7, "d", None)),
    ('{"name":"a","age":7,"sex":"f","sex":null}', ("a", 7, None, "null sex")),
    ('{"name":null,"age":7,"sex":"f","name":"' + "n" * 31 + '"}', ("n" * 31, 7, "f", "too long")),
    ('{"name":"' + "n" * 31 + '","age":7,"sex":"f","name":"ok"}', ("ok", 7, "f", None)),
    ('{"id":1,"id":2,"name":"a","age":7,"sex":"f"}', ("a", 7, "f", None)),
    ('{"name":"a","age":7,"sex":"f","x":1,"x":2}', (None, None, None, "unknown key")),
    ('{"name":"a","name":"b","age":1,"sex":"f"} {}', (None, None, None, "malformed")),
]


@pytest.fixture(params=["true", "false"])
def settings(spark, request):
    """Both values of the settings that change how Spark treats repeated keys."""
    changed = {
        "spark.sql.ansi.enabled": request.param,
        "spark.sql.variant.allowDuplicateKeys": request.param,
        "spark.sql.mapKeyDedupPolicy": "EXCEPTION" if request.param == "true" else "LAST_WIN",
    }
    before = {name: spark.conf.get(name) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def requests(spark):
    at = dt.datetime(2026, 3, 1)
    rows = [(i, at + dt.timedelta(seconds=i), body) for i, (body, _) in enumerate(REPEATED)]
    return spark.createDataFrame(rows, "request_id bigint, received_at timestamp_ntz, body string")


def test_last_value_of_a_repeated_key_counts(spark, settings):
    rows = ingest_json(requests(spark)).orderBy("request_id").collect()
    assert [(r["name"], r["age"], r["sex"], r["error"]) for r in rows] == [expected for _, expected in REPEATED]


def test_insert_run_takes_the_last_values(spark, scratch, settings):
    nobody = spark.createDataFrame([], "id bigint, f_name string")
    added = users.run_user_insert(requests(spark), nobody, scratch + "/table").orderBy("request_id").collect()
    accepted = [(i, e) for i, (_, e) in enumerate(REPEATED) if e[3] is None]
    assert [tuple(r) for r in added] == [(i, 6 + k, *e[:3]) for k, (i, e) in enumerate(accepted)]
    rejected = users.committed_quarantine(spark, scratch + "/table").collect()
    assert {r["request_id"]: r["reason"] for r in rejected} == {i: e[3] for i, (_, e) in enumerate(REPEATED) if e[3]}
