"""Hand-derived cases for every job, file to file, including the inputs on
which the integer jobs must fail."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import PySparkException
from batchflow.operators.users import check_constraints, ingest_json
from batchflow.plans import lookups, numbers, pairs
from batchflow.plans.users import (
    answer_lookups,
    committed_quarantine,
    committed_rows,
    run_user_insert,
    run_user_text_lines,
)
from tests.helpers import lines_df, text_files_in_order


def counters_dict(df):
    return {r["counter"]: r["value"] for r in df.collect()}


# -- free text ---------------------------------------------------------------


# -- integer lists -----------------------------------------------------------

NUMBERS = ["5", "3", "", "10", "3", "0", "+7", "002", "9", "1"]
NEGATIVES = ["-7", "-3", "-1", "4"]
BAD_NUMBERS = [" ", " 7", "7 ", "1.5", "x", "2147483648"]


def bucket_lists(folder: str, buckets: int = 3) -> list[list[int]]:
    out = []
    for b in range(buckets):
        path = os.path.join(folder, f"bucket={b}")
        files = text_files_in_order(path) if os.path.isdir(path) else []
        out.append([int(v) for f in files for v in f])
    return out


@pytest.mark.parametrize("scheme", ["hash", "modulo"])
def test_routed_sort_writes_each_bucket_ascending(spark, scratch, scheme):
    out = os.path.join(scratch, "out")
    parsed = numbers.parse_int_lines(lines_df(spark, NUMBERS))
    result = numbers.run_routed_sort(parsed, out, scheme)
    assert bucket_lists(out) == [[0, 3, 3, 9], [1, 7, 10], [2, 5]]
    assert sorted((r["bucket"], r["n"]) for r in result.collect()) == sorted(
        (b, n) for b, ns in enumerate([[0, 3, 3, 9], [1, 7, 10], [2, 5]]) for n in ns
    )


def test_negative_values_hash_and_modulo_routing(spark, scratch):
    parsed = numbers.parse_int_lines(lines_df(spark, NEGATIVES))
    numbers.run_routed_sort(parsed, os.path.join(scratch, "h"), "hash")
    numbers.run_routed_sort(parsed, os.path.join(scratch, "m"), "modulo")
    assert bucket_lists(os.path.join(scratch, "h")) == [[], [-7, -1, 4], [-3]]
    assert bucket_lists(os.path.join(scratch, "m")) == [[-3], [4], [-7, -1]]


@pytest.mark.parametrize("bad", BAD_NUMBERS)
def test_integer_jobs_fail_on_a_bad_line_and_write_nothing(spark, scratch, bad):
    out = os.path.join(scratch, "out")
    parsed = numbers.parse_int_lines(lines_df(spark, ["1", bad, "2"]))
    with pytest.raises(PySparkException):
        numbers.run_routed_sort(parsed, out, "hash")
    assert not any(text_files_in_order(out)) if os.path.isdir(out) else True


def test_top_ten_distinct_descending(spark, scratch):
    values = ["5", "12", "12", "1", "7", "-4", "9", "3", "11", "2", "8", "12", "10", "6"]
    out = os.path.join(scratch, "out")
    ranked = numbers.run_top_ten(lines_df(spark, values), out)
    assert [r["n"] for r in ranked.orderBy("rank").collect()] == [12, 11, 10, 9, 8, 7, 6, 5, 3, 2]
    assert text_files_in_order(out) == [["12", "11", "10", "9", "8", "7", "6", "5", "3", "2"]]
    short = numbers.run_top_ten(lines_df(spark, ["4", "-1", "4"]), os.path.join(scratch, "short"))
    assert [(r["rank"], r["n"]) for r in short.orderBy("rank").collect()] == [(1, 4), (2, -1)]


@pytest.mark.parametrize("bad", ["", "x"])
def test_top_ten_has_no_empty_line_guard(spark, scratch, bad):
    with pytest.raises(PySparkException):
        numbers.run_top_ten(lines_df(spark, ["1", bad]), os.path.join(scratch, "out"))


def test_total_order_files_hold_one_ascending_order(spark, scratch):
    values = [str(v) for v in [5, -3, 42, 42, 42, 7, 0, -2147483648, 2147483647, 42]]
    out = os.path.join(scratch, "out")
    result = numbers.run_total_order(numbers.parse_int_lines(lines_df(spark, values)), out)
    expected = sorted(int(v) for v in values)
    assert [int(v) for f in text_files_in_order(out) for v in f] == expected
    assert [r["n"] for r in result.orderBy("pos").collect()] == expected
    assert sorted(r["pos"] for r in result.collect()) == list(range(1, len(values) + 1))


# -- integer pairs -----------------------------------------------------------


def test_secondary_sort_orders_whole_lines(spark, scratch):
    values = ["2 1", "1 10", "", "1 2 extra", "10 0", "-1 5", "2 1", "01 3"]
    out = os.path.join(scratch, "out")
    result = pairs.run_secondary_sort(pairs.parse_pairs(lines_df(spark, values)), out)
    expected = ["-1 5", "1 2 extra", "01 3", "1 10", "2 1", "2 1", "10 0"]
    assert [v for f in text_files_in_order(out) for v in f] == expected
    assert [r["value"] for r in result.orderBy("pos").collect()] == expected


def test_secondary_sort_uses_true_numeric_order(spark, scratch):
    lines = pairs.parse_pairs(lines_df(spark, ["2147483647 0", "-2 0"]))
    out = os.path.join(scratch, "out")
    pairs.run_secondary_sort(lines, out)
    assert [v for f in text_files_in_order(out) for v in f] == ["-2 0", "2147483647 0"]


@pytest.mark.parametrize("bad", ["1", "1  2", " 1 2", "1\t2", " "])
def test_pair_parsing_fails_on_malformed_lines(spark, bad):
    with pytest.raises(PySparkException):
        pairs.parse_pairs(lines_df(spark, ["1 2", bad])).collect()


def test_pair_rest_is_text_after_the_second_space(spark):
    parsed = pairs.parse_pairs(lines_df(spark, ["1 2", "3 4 more  text", "+5 -06 x"]))
    got = [(r["x"], r["y"], r["rest"]) for r in parsed.orderBy("offset").collect()]
    assert got == [(1, 2, None), (3, 4, "more  text"), (5, -6, "x")]


# -- names and facts ---------------------------------------------------------

# Made-up name and fact lines for the test, with deliberately malformed ones.
MAP_NAMES = ["1\tann", "2\tbo", "2\tbea", " 3\tcy d ", "4 dee", "5\t", "6\tx\ty"]
MAP_FACTS = ["1 math 90", "2\tart  75 ", "3 bio 60", "9 gym 50", "01 law 40", "1 short", " 1 pad 30", " x y", ""]


def test_lookup_join_keeps_unmatched_facts_and_counts(spark, scratch):
    names = lines_df(spark, MAP_NAMES, "names.txt")
    facts = lines_df(spark, MAP_FACTS, "facts.txt")
    out = os.path.join(scratch, "out")
    lookups.run_lookup_join(names, facts, out)
    expected = ["1\tann\tmath\t90", "2\tbea\tart\t75", "3\tcy d\tbio\t60", "9\tnull\tgym\t50", "01\tnull\tlaw\t40", "\tnull\tx\ty"]
    assert sorted(v for f in text_files_in_order(out) for v in f) == sorted(expected)
    assert counters_dict(spark.read.json(out + "-counters")) == {
        "names_valid": 4,
        "names_rejected": 3,
        "facts_read": 9,
        "facts_rejected": 3,
        "rows_written": 6,
    }


# Made-up name and fact lines for the test, with deliberately malformed ones.
INT_NAMES = ["1\tann", "2 bo", "3\tcy d", "", "4 dee", "5"]
INT_FACTS = ["1 math 90", "2\tart  75 ", "3 bio 60", "9 gym 50", "01 law 40", "5 pe 20", "1 short", " 1 pad 30", ""]


def test_integer_key_join_orders_by_key(spark, scratch):
    names = lines_df(spark, INT_NAMES, "names.txt")
    facts = lines_df(spark, INT_FACTS, "facts.txt")
    out = os.path.join(scratch, "out")
    lookups.run_int_key_join(names, facts, out)
    written = [v for f in text_files_in_order(out) for v in f]
    assert sorted(written[:2]) == sorted(["1 math 90\tann", "01 law 40\tann"])
    assert written[2:] == ["2\tart  75\tbo"]
    assert counters_dict(spark.read.json(out + "-counters")) == {
        "names_read": 5,
        "facts_rejected": 3,
        "facts_valid": 6,
        "named_keys": 3,
    }


def test_integer_key_join_uses_the_smallest_name(spark):
    names = lines_df(spark, ["1 ann", "1 amy"], "names.txt")
    facts = lines_df(spark, INT_FACTS, "facts.txt")
    got = sorted(r["line"] + "\t" + r["name"] for r in lookups.int_key_join(names, facts).collect())
    assert got == sorted(["1 math 90\tamy", "01 law 40\tamy"])


@pytest.mark.parametrize("bad", [" 1 ann", "x ann", "x y z", " "])
def test_integer_key_join_fails_on_a_bad_name_key(spark, bad):
    names = lines_df(spark, ["1 ann", bad], "names.txt")
    facts = lines_df(spark, ["1 math 90"], "facts.txt")
    with pytest.raises(PySparkException):
        lookups.int_key_join(names, facts).collect()
    with pytest.raises(PySparkException):
        lookups.int_key_join_counters(names, facts).collect()


@pytest.mark.parametrize("bad", ["x math 90", " x y"])
def test_integer_key_join_fails_on_a_bad_fact_key(spark, bad):
    names = lines_df(spark, ["1 ann"], "names.txt")
    facts = lines_df(spark, ["1 math 90", bad], "facts.txt")
    with pytest.raises(PySparkException):
        lookups.int_key_join(names, facts).collect()
    with pytest.raises(PySparkException):
        lookups.int_key_join_counters(names, facts).collect()


# -- user table --------------------------------------------------------------

# Made-up insert request bodies for the test, one per line number.
USER_BODIES = [
    '{"id":99,"name":"ann","age":30,"sex":"f"}',
    '{"name":"bo","sex":"m"}',
    '{"name":"ann","age":"30","sex":"f"}',
    '{"age":5,"sex":"m"}',
    '{"name":"cy","age":5,"sex":"abcdefghijkl"}',
    '{"name":"dee","age":5,"sex":"f","city":"x"}',
    "{bad",
]


def user_requests(spark, bodies):
    start = dt.datetime(2024, 1, 1)
    rows = [(i, start + dt.timedelta(seconds=i), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "request_id bigint, received_at timestamp_ntz, body string")


EMPTY_USERS = "id bigint, f_name string, f_age int, f_sex string, f_create_time timestamp_ntz, f_modify_time timestamp_ntz"


def test_user_insert_then_lookup(spark, scratch):
    at = dt.datetime(2024, 1, 1)
    users = spark.createDataFrame([], EMPTY_USERS)
    table = os.path.join(scratch, "users")
    added = run_user_insert(user_requests(spark, USER_BODIES), users, table, at=at)
    got = sorted((r["id"], r["name"], r["age"], r["sex"]) for r in added.collect())
    assert got == [(6, "ann", 30, "f"), (7, "bo", 0, "m"), (8, "ann", 30, "f")]
    rows = spark.read.parquet(os.path.join(table, "rows"))
    assert {(r["f_create_time"], r["f_modify_time"]) for r in rows.collect()} == {(at, at)}
    rejected = {r["request_id"]: r["reason"] for r in committed_quarantine(spark, table).collect()}
    assert rejected == {3: "null name", 4: "too long", 5: "unknown key", 6: "malformed"}
    stored = rows.select("id", "f_name", "f_age", "f_sex", "f_create_time", "f_modify_time")
    asked = spark.createDataFrame([(1, "7"), (2, "99")], "lookup_id bigint, id_text string")
    answers = {r["lookup_id"]: r["found"] for r in answer_lookups(asked, stored).collect()}
    assert answers == {1: True, 2: False}


def test_user_insert_rerun_adds_no_request_twice(spark, scratch):
    users = spark.createDataFrame([], EMPTY_USERS)
    table = os.path.join(scratch, "users")
    requests = user_requests(spark, USER_BODIES)
    first = run_user_insert(requests, users, table, run="march").collect()
    assert sorted(r["id"] for r in first) == [6, 7, 8]
    assert sorted(run_user_insert(requests, users, table, run="march").collect()) == sorted(first)
    assert committed_rows(spark, table).count() == 3


def test_json_ingest_edge_cases(spark):
    # Made-up request bodies for the test.
    bodies = [
        '{"name":"a","age":30.0,"sex":"f"}',
        '{"name":"a","age":1e3,"sex":"f"}',
        '{"name":"a","age":99999999999,"sex":"f"}',
        '{"name":"a","age":"-5","sex":"f"}',
        '{"name":"a","age":null,"sex":"f"}',
        '{"name":"a","age":1,"sex":"f"} x',
        '{"name":"a","age":1,"sex":"f"}{"b":2}',
        '[{"name":"a","age":1,"sex":"f"}]',
        "",
        None,
        ' { "sex" : "f" ,\n "age" : 2, "name" : " a " } ',
        '{"name":"' + "é" * 30 + '","age":1,"sex":"f"}',
        '{"name":"a","age":true,"sex":"f"}',
    ]
    decoded = ingest_json(user_requests(spark, bodies)).orderBy("request_id").collect()
    got = [(r["error"], r["name"], r["age"], r["sex"]) for r in decoded]
    assert got == [
        ("bad age", None, None, None),
        ("bad age", None, None, None),
        ("bad age", None, None, None),
        (None, "a", -5, "f"),
        (None, "a", 0, "f"),
        ("malformed", None, None, None),
        ("malformed", None, None, None),
        ("malformed", None, None, None),
        ("malformed", None, None, None),
        ("malformed", None, None, None),
        (None, " a ", 2, "f"),
        (None, "é" * 30, 1, "f"),
        ("bad age", None, None, None),
    ]


# -- text framing ------------------------------------------------------------


def test_text_lines_of_users_render_nulls_and_times(spark, scratch):
    # A made-up user row for the test.
    t = dt.datetime(2026, 3, 1, 8, 5, 9)
    users = spark.createDataFrame([(6, "ann b", 30, "", t, t), (7, None, 1, "m", t, t)], EMPTY_USERS)
    rows = run_user_text_lines(users, os.path.join(scratch, "out"))
    got = sorted(r["line"] for r in rows.collect())
    assert got == [
        "6\tann b\t30\t\t2026-03-01 08:05:09\t2026-03-01 08:05:09",
        "7\tnull\t1\tm\t2026-03-01 08:05:09\t2026-03-01 08:05:09",
    ]


def test_constraint_check_lists_violations_in_order(spark):
    t = dt.datetime(2026, 3, 1)
    # Made-up user rows for the test.
    users = spark.createDataFrame(
        [(6, "a" * 31, 1, "m", t, t), (6, "b", None, "x" * 12, t, None), (7, "", 2, "", t, t)],
        EMPTY_USERS,
    )
    got = sorted((r["id"], r["f_name"][:2], tuple(r["violations"])) for r in check_constraints(users).collect())
    assert got == [
        (6, "aa", ("f_name too long", "duplicate id")),
        (6, "b", ("null f_age", "null f_modify_time", "f_sex too long", "duplicate id")),
        (7, "", ()),
    ]


def test_general_json_decoder_reports_the_first_failing_field(spark):
    from batchflow.operators.users import decode_json_objects

    # Made-up documents for the test.
    docs = ['{"a":1,"b":"2","s":"x"}', '{"a":"x","b":"y"}', '{"b":3}', '{"a":1,"z":0}', '{"a":1}']
    df = spark.createDataFrame(list(enumerate(docs)), "i int, doc string")
    out = decode_json_objects(df, "doc", {"a": "int", "b": "int", "s": "string"}, defaults={"b": -1}, required=("a",))
    got = [(r["a"], r["b"], r["s"], r["error"]) for r in out.orderBy("i").collect()]
    assert got == [
        (1, 2, "x", None),
        (None, None, None, "bad a"),
        (None, 3, None, "null a"),
        (None, None, None, "unknown key"),
        (1, -1, None, None),
    ]
