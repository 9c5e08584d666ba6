"""Tokenizing against public tokenizers and brute force, and the trained models on
held-out texts.  All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from batchflow.llm import bpe, language, pieces, secrets, toxicity

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TOKENS = bpe.token_table(bpe.read_tokenizer(PATH))


@pytest.fixture(scope="module")
def tokenizer_json():
    return bpe.read_tokenizer(PATH)


texts = st.text() | st.lists(
    st.sampled_from(["the", " a", "  ", "\n", "'s", "'re", "é", "ß", "中", "🙂", "12", "<|endoftext|>", "!!", " ", "zq", "\x1c"])
).map("".join)


@settings(max_examples=300, deadline=None)
@given(texts)
def test_ids_and_text_equal_those_of_the_tokenizers_library(text):
    own, other = bpe.codec(bpe.read_tokenizer(PATH)), Tokenizer.from_file(PATH)
    ids = np.frombuffer(own.encode(text), np.int32).tolist()
    assert ids == other.encode(text, add_special_tokens=False).ids
    lists = [ids, None, ids[: len(ids) // 2], [], ids[len(ids) // 2 :]]  # parts can end within a character
    decoded = bpe.join_tokens(TOKENS, pa.array(lists, pa.list_(pa.int32()))).to_pylist()
    assert decoded == [None if part is None else other.decode(part, skip_special_tokens=False) for part in lists]


def test_long_fragments_merge_like_short_ones(tokenizer_json):
    own = bpe.codec(tokenizer_json)
    for text in ("ab" * 120, "theinthe" * 30, "a" * 200):
        ids = [own.byte_ids[b] for b in text.encode()]
        assert own.merge_long(list(ids)) == own.merge(text.encode())


def test_encoding_round_trip_with_nulls_and_long_texts(spark, tokenizer_json):
    rows = [(1, None, None), (2, "", "a"), (3, "word " * 30_000, "b"), (None, "ab" * 50_000, "c")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, ids string")
    decoded = bpe.decode_ids(bpe.encode_texts(docs, tokenizer_json), tokenizer_json)
    assert {r["doc_id"]: r["text"] for r in decoded.collect()} == {r[0]: r[1] or "" for r in rows}
    in_one_step = bpe.encode_and_decode(docs, tokenizer_json)
    assert in_one_step.columns == decoded.columns and sorted(map(repr, in_one_step.collect())) == sorted(map(repr, decoded.collect()))
    assert bpe.encode_texts(docs.limit(0), tokenizer_json).count() == 0


def longest_matches(word, vocabulary):
    count = 0
    while word:
        size = next((n for n in range(len(word), 0, -1) if word[:n] in vocabulary), 0)
        if not size:
            return 1
        word, count = word[size:], count + 1
    return count


@settings(max_examples=200, deadline=None)
@given(st.sets(st.text("abc", min_size=1, max_size=6), max_size=15), st.lists(st.text("abc", max_size=14), max_size=10))
def test_piece_counts_equal_greedy_matching(entries, words):
    vocabulary = {e.encode() for e in entries}
    counter = pieces.PieceCounter(sorted(vocabulary))
    for word in words:
        assert counter.count(word.encode()) == longest_matches(word.encode(), vocabulary)


def test_piece_counts_of_documents(spark, tokenizer_json):
    vocabulary = set(pieces.read_vocabulary(tokenizer_json))
    rows = ["unbelievable words", None, "", " \n ", "Größe 中文", "ab" * 3000]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "doc_id int, text string")
    for r in pieces.count_pieces(docs, tokenizer_json).collect():
        assert r["pieces"] == sum(longest_matches(f" {w}".encode(), vocabulary) for w in (r["text"] or "").split())


def invented(rng, syllables, words):
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words))


def test_languages_on_held_out_texts(spark):
    rng = random.Random(2)
    kinds = {"x1": ["the", "ing", "er", "wh"], "x2": ["ung", "sch", "ver", "ö"], "x3": ["ción", "qu", "ado", "ñ"]}
    rows = [(i, invented(rng, kinds[lang], rng.randint(5, 80)), lang) for i, lang in enumerate([*kinds] * 80)]
    docs = spark.createDataFrame([*rows, (997, "...", "x1"), (998, None, "x2"), (999, "the", None)], "doc_id int, text string, lang string")
    held_out = F.col("doc_id") % 4 == 0
    found = language.identify(docs, language.train(docs, ~held_out)).collect()
    assert all(r["lang_pred"] == r["lang"] and not r["lang_rejected"] for r in found if r["doc_id"] < 900 and r["doc_id"] % 4 == 0)
    odd = {r["doc_id"]: (r["lang_pred"], r["lang_score"], r["lang_rejected"]) for r in found if r["doc_id"] in (997, 998)}
    assert odd == {997: ("und", 0.0, True), 998: ("und", 0.0, True)}
    assert language.train(docs.limit(0), ~held_out) is None
    assert {r["lang_pred"] for r in language.identify(docs, None).collect()} == {"und"}


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(400):
        words = invented(rng, ["the", "ing", "er", "wh", "on", "ti"], rng.randint(5, 150)).split()
        if toxic := i % 5 == 0:  # made-up insults
            words.insert(rng.randrange(len(words)), rng.choice(["grumbog", "snivwit"]))
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame([*rows, (998, None), (999, "")], "doc_id int, text string")
    marks = spark.createDataFrame([*labels, (998, None), (None, 1)], "doc_id int, toxic int")
    scored = toxicity.score(docs, toxicity.train(docs, marks, F.col("doc_id") % 4 != 1)).collect()
    assert all((r["toxicity"] >= 0.5) == (r["doc_id"] % 5 == 0) for r in scored if r["doc_id"] % 4 == 1 and r["doc_id"] < 900)
    assert all(0 <= r["toxicity"] < 0.5 for r in scored if r["doc_id"] > 900)
    nothing = toxicity.train(docs, marks.limit(0), F.lit(True))
    assert all(r["toxicity"] < 0.5 for r in toxicity.score(docs, nothing).collect())


def test_secrets_are_told_from_placeholders(spark):
    """The keys are random values made up for the test."""
    rng = random.Random(6)
    rows = []
    for i in range(300):
        secret = i % 2 == 0
        value = "".join(rng.choices("0123456789abcdef", k=32)) if secret else "_".join(rng.choices(["your", "secret", "here", "changeme"], k=3))
        rows.append((i, f'the config {rng.choice(["token", "password"])} = "{value}" is set here', "a" if i % 3 else None, secret))
    docs = spark.createDataFrame([*rows, (900, None, None, None), (901, "", "b", None)], "doc_id int, text string, source string, label boolean")
    found = secrets.find_candidates(docs)
    assert {r["id"] for r in found.collect()} == set(range(300))
    labelled = found.join(docs.select(F.col("doc_id").alias("id"), F.col("label").alias("is_secret")), "id")
    classified = secrets.train(labelled.where("id % 4 <> 1 AND id % 4 <> 2")).classify(found).where("id % 4 IN (1, 2)").collect()
    assert classified and all(r["is_secret"] == (r["id"] % 2 == 0) for r in classified)
