"""Word associations, phrase search, similar texts and activity periods against plain
Python.  All texts and events are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations

import pytest

from batchflow.operators.associations import word_associations
from batchflow.operators.periods import activity_periods
from batchflow.operators.similarity import SHORT, similar_texts
from batchflow.operators.text import word_count
from tests.helpers import lines_df, most_rows


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_similar_texts_equal_all_pairs(spark):
    rng = random.Random(1)
    texts = {"", "a", "b", "ab", "ba", "abc", "a b", "a b", "é", "é", "中文", "中国", "🙂x", "🙂"}
    for size in (2, 5, 9, SHORT - 1, SHORT, SHORT + 1, SHORT + 2, SHORT + 3, 60, 300):
        for _ in range(6):
            base = "".join(rng.choices("aabcdé中 ", k=size))
            for _ in range(6):
                text = list(base)
                for _ in range(rng.randint(0, 3)):
                    at = rng.randrange(len(text) + 1)
                    text[at : at + rng.randint(0, 1)] = rng.choice(["", "x", "é", "🙂"])
                texts.add("".join(text))
    found = similar_texts(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    expected = set()
    for a, b in combinations(sorted(texts, key=str.encode), 2):
        if abs(len(a) - len(b)) <= 2 and (d := distance(a, b)) <= 2:
            expected.add((a, b, d))
    assert {tuple(r) for r in found} == expected and len(found) == len(expected) > 500


@pytest.mark.parametrize("one_in", [1000, 20])
def test_word_associations_equal_counting_all_pairs(spark, one_in):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(60)]
    values = ["", "  ", "\t"] + [" ".join(rng.choices(words, range(60, 0, -1), k=rng.randint(1, 9))) for _ in range(400)]
    values += [" w1  w2\tw1", "w2 w1"] * 20 + [" ".join(words * 30)]
    sets = [set(v.split()) for v in values if v.split()]
    single = Counter(w for s in sets for w in s)
    both = Counter(p for s in sets for p in combinations(sorted(s), 2))
    total = len(sets)
    expected = [
        (a, b, n, single[a], single[b], pytest.approx(n * total / (single[a] * single[b])))
        for (a, b), n in both.items()
        if n * one_in >= total and n * total > single[a] * single[b]
    ]
    found = [tuple(r) for r in word_associations(lines_df(spark, values), one_in).collect()]
    assert sorted(found) == sorted(expected, key=lambda r: r[:5]) and found


def test_associations_of_lines_without_words(spark):
    assert word_associations(lines_df(spark, ["", " "])).count() == 0


def test_associations_of_odd_lines(spark):
    values = [None, "", " \t", "\x0b", "\u00a0", "it's \\d", " it's\t\\d it's", "é", "é", "a b"]
    found = word_associations(spark.createDataFrame([(v,) for v in values], "value string"))
    # Of ten lines, six have a word; a no-break space is one.
    assert sorted(tuple(r) for r in found.collect()) == [("\\d", "it's", 2, 2, 2, 3.0), ("a", "b", 1, 1, 1, 6.0)]


def test_words_are_paired_without_gathering_them_by_line(spark):
    found = word_associations(lines_df(spark, [f"a b w{i}" if i % 2 else "c" for i in range(5000)]))
    plan = found._jdf.queryExecution().executedPlan()
    found._jdf.collectToPython()
    assert [tuple(r) for r in found.collect()] == [("a", "b", 2500, 2500, 2500, 2.0)]
    assert most_rows(plan, "ObjectHashAggregate") == 0 and most_rows(plan, "BroadcastHashJoin") == 1


def test_words_of_a_file_are_counted_together(spark):
    values = [" ".join(f"w{i}" for i in range(500))] * 40
    lines = lines_df(spark, values, "a.txt").repartition(40)
    counts = word_count(lines, by=["path"])
    plan = counts._jdf.queryExecution().executedPlan()
    assert counts._jdf.collectToPython() and {r["cnt"] for r in counts.collect()} == {40}
    assert most_rows(plan, "HashAggregate") <= 1000


def test_periods_equal_walking_through_all_events(spark):
    rng = random.Random(4)
    start = dt.datetime(2026, 3, 28)  # clocks change in many time zones
    events = [(1, start + dt.timedelta(hours=24 * k)) for k in range(5)]
    events += [(2, start), (2, start + dt.timedelta(hours=24, microseconds=1)), (2, start)]
    events += [(3, start + dt.timedelta(minutes=rng.randrange(60_000))) for _ in range(3000)]
    events += [(i, start + dt.timedelta(minutes=rng.randrange(20_000))) for i in range(4, 40) for _ in range(12)]
    rng.shuffle(events)
    expected = []
    for key in {k for k, _ in events}:
        times = sorted(t for k, t in events if k == key)
        run = [times[0]]
        for t in [*times[1:], None]:
            if t is None or t - run[-1] > dt.timedelta(hours=24):
                expected.append((key, run[0], run[-1], len(run)))
                run = []
            run.append(t)
    found = activity_periods(spark.createDataFrame(events, "k int, at timestamp_ntz"), "k", "at").collect()
    assert sorted(tuple(r) for r in found) == sorted(expected)
