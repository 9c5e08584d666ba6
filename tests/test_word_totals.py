"""Refreshed word counts equal a full recount, and unchanged files are not read.  All
texts are made up for the tests."""

from __future__ import annotations

import glob
import os
import random
from collections import Counter

import pytest

from batchflow.plans import word_totals


def write(root: str, name: str, words: list[str]) -> None:
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(" ".join(words[i : i + 5]) for i in range(0, len(words), 5)))


def recount(root: str) -> Counter:
    found: Counter = Counter()
    for folder, _, names in os.walk(root):
        for name in names:
            with open(os.path.join(folder, name), encoding="utf-8") as fh:
                found.update(fh.read().split())
    return found


def test_refreshed_counts_equal_a_recount(spark, scratch):
    rng = random.Random(5)
    root, store = scratch + "/texts", scratch + "/store"
    vocabulary = [f"w{i}" for i in range(80)]
    names = [f"part {i % 3}/a+b%20{i}[x].txt" for i in range(20)]
    previous: Counter = Counter()
    for step in range(4):
        for name in rng.sample(names, 20 if step == 0 else 5):
            if step and rng.random() < 0.4 and os.path.exists(f"{root}/{name}"):
                os.remove(f"{root}/{name}")
            else:
                write(root, name, rng.choices(vocabulary, k=rng.randint(1, 60) + step))
        rows = word_totals.refresh_word_counts(spark, root, store).collect()
        expected = recount(root)
        assert {r["word"]: (r["cnt"], r["change"]) for r in rows} == {w: (n, n - previous[w]) for w, n in expected.items()}
        previous = expected
    again = word_totals.refresh_word_counts(spark, root, store).collect()
    assert {r["word"]: (r["cnt"], r["change"]) for r in again} == {w: (n, 0) for w, n in previous.items()}


def test_unchanged_files_are_not_opened(spark, scratch):
    for i in range(6):
        write(scratch + "/texts", f"{i}.txt", ["a", "b"])
    files = [r["file"] for r in word_totals._listing(spark, scratch + "/texts").collect()]
    lines = word_totals.changed_lines(spark, scratch + "/texts", files[:2])
    assert lines.count() == 2
    plan = lines._jdf.queryExecution().executedPlan()
    lines._jdf.collectToPython()
    scans = plan.collectLeaves()
    assert scans.size() == 1 and scans.head().metrics().get("numFiles").get().value() == 2


def test_a_run_that_crashed_is_repeated(spark, scratch, monkeypatch):
    root, store = scratch + "/texts", scratch + "/store"
    write(root, "a.txt", ["a", "b"])
    word_totals.refresh_word_counts(spark, root, store)
    write(root, "b.txt", ["b", "c"])
    with monkeypatch.context() as patch:
        patch.setattr(word_totals, "TOTALS", "no schema")
        with pytest.raises(Exception):
            word_totals.refresh_word_counts(spark, root, store)
    rows = word_totals.refresh_word_counts(spark, root, store).collect()
    assert {tuple(r) for r in rows} == {("a", 1, 0), ("b", 2, 1), ("c", 1, 1)}


def test_names_with_quotes_are_found(spark, scratch):
    for name in ("it's.txt", 'a "b".txt', "c\\d.txt", "e.txt"):
        write(scratch + "/texts", name, ["a", "b"])
    files = [r["file"] for r in word_totals._listing(spark, scratch + "/texts").collect()]
    chosen = sorted(f for f in files if not f.endswith("e.txt"))
    assert sorted(r["file"] for r in word_totals.changed_lines(spark, scratch + "/texts", chosen).collect()) == chosen
    assert word_totals.changed_lines(spark, scratch + "/texts", []).count() == 0


def test_names_of_many_files_are_stored_together(spark, scratch):
    root, store = scratch + "/texts", scratch + "/store"
    for i in range(80):
        write(root, f"{i}.txt", ["a"])
    for _ in range(2):
        word_totals.refresh_word_counts(spark, root, store)
    assert [len(glob.glob(f"{run}/part-*")) for run in glob.glob(f"{store}/listings/*")] == [1, 1]
