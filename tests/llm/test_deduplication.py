"""Exact and near deduplication and removal of repeated passages, against brute
force over small texts made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from batchflow.llm import exact_dedup, near_dedup, repeats
from batchflow.llm.components import connected_components

SCHEMA = "doc_id bigint, text string, id string, row string, digest string"


def docs_of(spark, texts):
    """Documents with columns whose names clash with those used inside."""
    return spark.createDataFrame([(i, t, "x", "y", None) for i, t in enumerate(texts)], SCHEMA)


def prose(rng, words):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(words))


def fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_equal_texts_keep_the_largest_id(spark):
    texts = ["One", "one", None, "", "É", "é", "ONE", "two"] + ["copy"] * 40
    rows = exact_dedup.group_equal_texts(docs_of(spark, texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        same = [i for i, t in enumerate(texts) if fold(t) == fold(texts[r["id"]])]
        assert (r["keep_id"], r["group_size"]) == (max(same), len(same))
        assert r["digest"] == hashlib.sha256(fold(texts[r["id"]]).encode()).hexdigest()


def test_one_row_of_each_text_stays_even_among_repeated_rows(spark):
    docs = docs_of(spark, ["a", "b", "A"]).unionByName(docs_of(spark, ["a", "b", "A"]))
    kept = exact_dedup.drop_equal_texts(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"], r["text"]) for r in kept.collect()) == [(1, "b"), (2, "A")]
    groups = exact_dedup.group_equal_texts(docs).collect()
    assert sum(r["row"] == r["keep_row"] for r in groups) == 2


@pytest.mark.parametrize(
    "operator", [exact_dedup.group_equal_texts, exact_dedup.drop_equal_texts, near_dedup.group_near_copies, repeats.remove_repeats]
)
def test_empty_tables_stay_empty(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_long_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a int, b int")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def test_near_copies_share_a_class(spark):
    rng = random.Random(3)
    texts = [prose(rng, 200) for _ in range(30)]
    originals = len(texts)
    for i in range(10):
        words = texts[i].split()
        words[rng.randrange(200)] = "changed"
        texts.append(" ".join(words))
    texts += [None, "", "  ", "two words", "Two, words", "other words", prose(rng, 5000)]
    classes = {r["id"]: r["class_id"] for r in near_dedup.group_near_copies(docs_of(spark, texts)).collect()}
    expected = {i: i for i in range(len(texts))} | {originals + i: i for i in range(10)}
    expected[originals + 14] = originals + 13
    assert classes == expected
    left = near_dedup.drop_near_copies(docs_of(spark, texts))
    assert {r["doc_id"] for r in left.collect()} == set(expected.values())


@pytest.mark.parametrize("block", [1_024, 7])
def test_all_members_of_a_group_are_compared(spark, block):
    # One group of 200 members that share a passage; few of them are alike.
    rng = random.Random(11)
    passage, texts = prose(rng, 60), []
    for i in range(180):
        texts.append(f"{passage} {prose(rng, 60)} {'again and again ' * (i % 3)}")
    for i in range(20):
        words = texts[9 * i].split()
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    flat = np.ones(1 << near_dedup._FREQUENCY_BITS, np.float32)
    bags = [near_dedup.weighted_shingles(t, flat) for t in texts]
    alike = [(i, j) for i in range(200) for j in range(i) if near_dedup.similarity(bags[i], bags[j]) >= near_dedup.SIMILARITY]
    keys = spark.createDataFrame([(i, k) for i in range(200) for k in (1, 2)], "id int, key int")
    frame = spark.createDataFrame(enumerate(texts), "id int, text string")
    links = near_dedup.link_groups(keys, frame, flat, block)
    found, wanted = (connected_components(x).collect() for x in (links, spark.createDataFrame(alike, "a int, b int")))
    assert {tuple(r) for r in found} == {tuple(r) for r in wanted} and len(alike) >= 20


def test_classes_equal_those_of_all_pairs(spark):
    rng = random.Random(12)
    texts = [prose(rng, rng.choice([5, 30, 120])) for _ in range(25)]
    for _ in range(250):  # copies of copies, further and further from the first
        words = rng.choice(texts).split()
        for _ in range(rng.choice([0, 1, 2])):
            words[rng.randrange(len(words))] = prose(rng, 1)
        texts.append(" ".join(words))
    docs = docs_of(spark, texts)
    weights = near_dedup.shingle_weights(docs)
    bags = [near_dedup.weighted_shingles(t, weights) for t in texts]
    classes = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if classes[i] != classes[j] and near_dedup.similarity(bags[i], bags[j]) >= near_dedup.SIMILARITY:
                low, high = sorted((classes[i], classes[j]))
                classes = [low if c == high else c for c in classes]
    found = {r["id"]: r["class_id"] for r in near_dedup.group_near_copies(docs).collect()}
    assert found == dict(enumerate(classes)) and len(set(classes)) > 25


def test_rows_with_one_id_are_one_document(spark):
    rng = random.Random(13)
    a, b, c = (prose(rng, 50) for _ in range(3))
    docs = spark.createDataFrame([(5, a), (5, b), (7, a), (6, b), (None, a), (8, c)], "doc_id bigint, text string")
    found = {(r["id"], r["class_id"]) for r in near_dedup.group_near_copies(docs).collect()}
    assert found == {(5, 5), (6, 5), (7, 5), (None, None), (8, 8)}


def test_samples_agree_as_often_as_the_similarity():
    rng = random.Random(5)
    flat = np.ones(1 << near_dedup._FREQUENCY_BITS, np.float32)
    agreed, wanted = [], []
    for _ in range(60):
        words = prose(rng, 400).split()
        other = words[:300] + prose(rng, 60).split()
        a, b = (near_dedup.weighted_shingles(" ".join(w), flat) for w in (words, other))
        agreed.append(np.mean(near_dedup.draw_samples(*a) == near_dedup.draw_samples(*b)))
        wanted.append(near_dedup.similarity(a, b))
    assert abs(np.mean(agreed) - np.mean(wanted)) < 0.03


def without_repeats(texts):
    """The same by a set of all strings seen so far."""
    seen, result = set(), []
    for text in texts:
        data = (text or "").encode()
        removed = bytearray(len(data))
        for i in range(len(data) - repeats.LENGTH + 1):
            part = data[i : i + repeats.LENGTH]
            if part in seen:
                removed[i : i + repeats.LENGTH] = b"\1" * repeats.LENGTH
            seen.add(part)
        spans = [m.span() for m in re.finditer(b"\1+", removed)]
        result.append((len(data), spans, bytes(b for b, r in zip(data, removed, strict=True) if not r)))
    return result


def test_repeated_passages_match_brute_force(spark):
    rng = random.Random(1)
    passages = [prose(rng, n) for n in (15, 25, 60, 200)] + ["é" * 130, "ab" * 90]
    texts = [None, "", "short", "x" * 99, "x" * 100, "x" * 350, "xy" * 200]
    for _ in range(120):
        parts = [prose(rng, rng.randint(0, 40)) for _ in range(3)]
        parts.insert(1, rng.choice(passages)[rng.randint(0, 30) :])
        texts.append("".join(parts))
    texts += texts[20:30]
    rows = {r["id"]: r for r in repeats.remove_repeats(docs_of(spark, texts)).collect()}
    for i, (size, spans, kept) in enumerate(without_repeats(texts)):
        assert rows[i]["n_bytes"] == size
        assert [(s["start"], s["end"]) for s in rows[i]["spans"]] == spans
        assert bytes(rows[i]["kept"]) == kept
