"""Source mixing against repeated redistribution, vector search against brute
force, and the corpus pipeline on rows made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from batchflow.llm import mixing, search


def redistribute(sizes, weights, epochs):
    """Targets by handing out the rest again and again."""
    budget, capped = sum(sizes.values()), {}
    while True:
        free = {s: w for s, w in weights.items() if s not in capped and w > 0}
        rest = budget - sum(capped.values())
        targets = {s: rest * w / sum(free.values()) for s, w in free.items()}
        above = {s: epochs * sizes[s] for s, t in targets.items() if t > epochs * sizes[s]}
        if not above:
            return {s: 0.0 for s in sizes} | capped | targets
        capped |= above


def source_docs(spark):
    rng = random.Random(8)
    rows = []
    for i in range(900):
        source = rng.choice(["a"] * 6 + ["b", "c", "d", None, "É"])
        rows.append((i, None if i % 97 == 0 else "w " * rng.randint(0, 60), source, "clash"))
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, size string")


def test_targets_equal_repeated_redistribution(spark):
    docs = source_docs(spark)
    weights = mixing.weights_in_turn(docs.select("source"), (5, 2, 1))
    rows = mixing.mix_sources(docs, weights).collect()
    order = ["a", "b", "c", "d", "É", None]
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        assert r["size"] == len((r["text"] or "").split()) and 0 <= r["copies"] <= 3
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["copies"]
    expected = redistribute(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, 3)
    for r in rows:
        assert r["target"] == pytest.approx(expected[r["source"]])
    assert all(taken[s] == pytest.approx(expected[s], abs=10) for s in order)
    again = mixing.mix_sources(docs.repartition(5), weights).collect()
    assert {r["doc_id"]: r["copies"] for r in again} == {r["doc_id"]: r["copies"] for r in rows}


@pytest.mark.parametrize("seed", range(3))
def test_a_very_long_document_does_not_end_the_sample(spark, seed):
    # Source b may take 350 of its 1,400 words, of which one document has 1,000.
    rows = [(i, "w " * (1000 if i == 0 else 4), "b") for i in range(101)] + [(1000, "w " * 700, "a")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    weights = spark.createDataFrame([("a", 1500.0), ("b", 300.0)], "source string, weight double")
    mixed = mixing.mix_sources(docs, weights, seed=seed).where("source = 'b'").collect()
    assert sum(r["size"] * r["copies"] for r in mixed) == pytest.approx(mixed[0]["target"], abs=4)


def test_mix_of_empty_and_wordless_tables(spark):
    docs = source_docs(spark)
    weights = mixing.weights_in_turn(docs.select("source"), (5, 2, 1))
    assert mixing.mix_sources(docs.limit(0), weights).count() == 0
    assert {r["copies"] for r in mixing.mix_sources(docs.where("text IS NULL"), weights).collect()} == {0}


def test_repeated_copies_are_rows(spark):
    docs = source_docs(spark)
    mixed = mixing.mix_sources(docs, mixing.weights_in_turn(docs.select("source"), (5, 2, 1)))
    assert mixing.repeat_copies(mixed, ["doc_id", "text"]).count() == sum(r["copies"] for r in mixed.collect())


@pytest.mark.parametrize("size", [0, 3, 700])
def test_nearest_vectors_equal_brute_force(spark, size):
    rng = np.random.default_rng(size)
    vectors = rng.integers(-20, 20, (size, 6))
    vectors[size // 2 :][: size // 4] = 5  # many ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5001, [1, None, 2, 3, 4, 5]), (5002, [1]), (None, [1] * 6)] if size else []
    table = spark.createDataFrame([*rows, *odd], "id bigint, vector array<bigint>")
    found = search.nearest_by_inner_product(table, table.where("id % 7 = 0"), 5).collect()
    expected = set()
    for q in range(0, size, 7):
        best = sorted((-int(vectors[q] @ v), i) for i, v in enumerate(vectors) if i != q)[:5]
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_pipeline_keeps_one_of_each_clean_document(spark):
    rng = random.Random(9)
    syllables = {"x1": ["the", "ing", "er", "wh", "on"], "x2": ["ung", "sch", "ver", "ö", "ein"]}
    rows = []
    for i in range(200):
        lang = ("x1", "x2")[i % 2]
        text = " ".join("".join(rng.choices(syllables[lang], k=rng.randint(1, 4))) for _ in range(60))
        rows.append((i, text, lang, f"s{i % 4}", len(text)))
    rows += [(200 + i, *rows[i][1:]) for i in range(20)]
    rows += [(300, "... !!", "x1", "s1", 6), (301, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, "")
        if name != "token ids":
            assert result.columns == docs.columns
            docs = spark.createDataFrame(result.collect(), docs.schema)
            kept[name] = {r["doc_id"] for r in docs.collect()}
        else:
            texts = {r["doc_id"]: r["text"] for r in docs.collect()}
            assert all(r["text"] == texts[r["doc_id"]] and r["ids"] for r in result.collect())
    assert kept["language id"] == set(range(220))
    assert kept["exact dedup"] == kept["near dedup"] == set(range(20, 220))
    assert kept["source mix"] <= kept["near dedup"]
