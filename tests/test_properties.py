"""Property tests: the column rules agree with plain Python models of the line
formats, and the operators keep their laws on random input."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from batchflow.functions.text import parse_int32, split_space, split_tab, split_ws, trim_control
from batchflow.operators import ordering as O
from batchflow.operators import text as T
from tests.helpers import lines_df

WS = re.compile(r"[ \t\n\x0b\x0c\r]+")


def model_split(s: str, pattern: re.Pattern) -> list[str]:
    """Classic line-format split: an empty string is one empty field, trailing
    empty fields go, a leading one stays."""
    if s == "":
        return [""]
    parts = pattern.split(s)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def model_int32(s: str):
    if re.fullmatch(r"[+-]?[0-9]+", s, flags=re.ASCII) is None:
        return None
    v = int(s)
    return v if -(2**31) <= v < 2**31 else None


ALPHABET = st.sampled_from(["a", "b", "7", "0", "-", "+", " ", "\t", "\x0b", "\x0c", "\r", "\n", " ", "　", "é", "\x01"])
LINES = st.lists(st.text(ALPHABET, max_size=12), min_size=1, max_size=60)


@settings(max_examples=6, deadline=None)
@given(LINES)
def test_splits_match_the_model(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "value string")
    rows = df.select(
        "value",
        split_ws("value").alias("ws"),
        split_tab("value").alias("tab"),
        split_space("value").alias("sp"),
        trim_control("value").alias("trimmed"),
    ).collect()
    for r in rows:
        assert r["ws"] == model_split(r["value"], WS)
        assert r["tab"] == model_split(r["value"], re.compile("\t"))
        assert r["sp"] == model_split(r["value"], re.compile(" "))
        assert r["trimmed"] == r["value"].strip("".join(chr(c) for c in range(0x21)))


INTS = st.lists(
    st.one_of(
        st.integers(-(2**32), 2**32).map(str),
        st.integers(0, 999).map(lambda v: "+" + str(v).zfill(5)),
        st.text(st.sampled_from(["1", "2", "-", "+", " ", "x", "٣"]), max_size=6),
    ),
    min_size=1,
    max_size=60,
)


@settings(max_examples=6, deadline=None)
@given(INTS)
def test_int_parsing_matches_the_model(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "value string")
    for r in df.select("value", parse_int32("value").alias("n")).collect():
        assert r["n"] == model_int32(r["value"])


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(ALPHABET, max_size=15), min_size=1, max_size=80))
def test_token_counts_sum_to_the_token_total(spark, values):
    lines = lines_df(spark, values)
    counts = {r["word"]: r["cnt"] for r in T.word_count(lines).collect()}
    expected: dict[str, int] = {}
    for v in values:
        for w in model_split(v, WS):
            expected[w] = expected.get(w, 0) + 1
    assert counts == expected


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(-(2**31), 2**31 - 1), min_size=1, max_size=200), st.integers(1, 9))
def test_global_positions_are_consecutive_and_ordered(spark, values, parts):
    df = spark.createDataFrame([(v,) for v in values], "n int").repartition(parts)
    rows = O.with_global_position(df, ["n"], start=6).collect()
    assert sorted(r["pos"] for r in rows) == list(range(6, 6 + len(values)))
    assert [r["n"] for r in sorted(rows, key=lambda r: r["pos"])] == sorted(values)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(-50, 50)), min_size=1, max_size=200), st.integers(1, 6))
def test_distinct_top_k_matches_brute_force(spark, rows, parts):
    df = spark.createDataFrame(rows, "g string, n int").repartition(parts)
    got = sorted((r["g"], r["rank"], r["n"]) for r in O.top_k_distinct(df, "n", 4, by=["g"]).collect())
    want = []
    for g in sorted({g for g, _ in rows}):
        top = sorted({n for gg, n in rows if gg == g}, reverse=True)[:4]
        want += [(g, i + 1, n) for i, n in enumerate(top)]
    assert got == sorted(want)


@settings(max_examples=4, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 300), st.integers(0, 10_000)), min_size=1, max_size=150, unique_by=lambda t: t[0]))
def test_max_before_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k int, v int")
    got = {r["k"]: r["ahead"] for r in O.max_before(df, "k", "v", blocks=5).collect()}
    for k, _ in rows:
        earlier = [v for kk, v in rows if kk < k]
        assert got[k] == (max(earlier) if earlier else None)


def test_assign_ids_continue_after_existing_ids(spark):
    from batchflow.operators.users import assign_ids

    existing = spark.createDataFrame([(3,), (41,)], "id bigint")
    rows = spark.createDataFrame([("b", 2), ("a", 1), ("c", 3)], "name string, t int")
    got = sorted((r["t"], r["id"]) for r in assign_ids(rows, ["t"], start=6, existing=existing).collect())
    assert got == [(1, 42), (2, 43), (3, 44)]
    fresh = sorted((r["t"], r["id"]) for r in assign_ids(rows, ["t"], start=6).collect())
    assert fresh == [(1, 6), (2, 7), (3, 8)]
