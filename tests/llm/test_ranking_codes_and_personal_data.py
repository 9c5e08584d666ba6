"""The queries for ranked documents, vector codes and personal data against plain
Python, on small tables with odd rows.  All texts, vectors and contact data are made
up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from batchflow.llm import codes, lexical, personal_data, queries

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def split(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def rank_all(docs, items, count=10):
    """Every item scored against every document, one term at a time."""
    terms = {doc: Counter(split(text)) for doc, text in docs}
    terms = {doc: c for doc, c in terms.items() if c}
    total, length = len(terms), sum(sum(c.values()) for c in terms.values())
    df = Counter(t for c in terms.values() for t in c)
    found = set()
    for item, text in items:
        wanted, scores = set(split(text)), {}
        for doc, c in terms.items():
            m = 10 + 90 * sum(c.values()) * total // length
            weight = {t: math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) for t in wanted & c.keys()}
            scores[doc] = sum(w * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, w in weight.items())
        best = sorted((-score, doc) for doc, score in scores.items() if score > 0)[:count]
        found |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(best, 1)}
    return found


def compress_all(rows, parts=4, entries=256, rounds=4):
    """``vec_id: (code, error)``, errors by label, and the codebooks' digest."""
    kept = {}
    for vec_id, vector, label in rows:
        if vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            kept[vec_id] = ([math.floor(1024 * float(np.float32(x))) for x in vector], label)
    ids = sorted(kept)
    width = len(kept[ids[0]][0]) // parts
    own = np.array([kept[i][0] for i in ids], np.int64).reshape(len(ids), parts, width)
    books = own[:entries].copy()

    def assign():
        away = ((own[:, None] - books[None]) ** 2).sum(axis=3)
        return away.argmin(axis=1), away.min(axis=1)

    for _ in range(rounds):
        nearest, _ = assign()
        for part in range(parts):
            for entry in set(nearest[:, part].tolist()):
                members = own[nearest[:, part] == entry, part]
                books[entry, part] = members.sum(axis=0) // len(members)
    nearest, away = assign()
    found, by_label = {}, defaultdict(int)
    for i, code, error in zip(ids, nearest.tolist(), away.sum(axis=1).tolist(), strict=True):
        found[i] = ("".join(f"{c:02x}" for c in code), error)
        by_label[kept[i][1]] += error
    numbers = ",".join(str(x) for part in range(parts) for x in books[:, part].ravel().tolist())
    return {i: (*row, by_label[kept[i][1]], hashlib.sha256(numbers.encode()).hexdigest()) for i, row in found.items()}


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def holds(kind, match):
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(p) <= 255 for p in match.split("."))
    if kind == "card":
        total = sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(digits)))
        return 14 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def find_all(text):
    kinds = list(PATTERNS)
    spans = [(m.start(), kinds.index(k), m.end()) for k in kinds for m in re.finditer(PATTERNS[k], text or "") if holds(k, m[0])]
    return [f"{kinds[k]}:{start}:{end}" for start, k, end in sorted(spans)]


@pytest.fixture()
def tables(spark, scratch):
    def write(**found):
        for name, (rows, schema) in found.items():
            spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{scratch}/{name}.parquet")
        return scratch

    return write


DOCS = "doc_id bigint, text string, score string, rank int"


def test_ranked_documents_equal_scoring_all(spark, tables):
    rng = random.Random(11)
    words = ["Tok", "tok", "ÉTÉ", "été", "x1", "中文", "a", "b", "c", "rare", "long-ish", "it's"]
    docs = [(i, " ".join(rng.choices(words, range(12, 0, -1), k=rng.choice([0, 1, 5, 40]))), "clash", 0) for i in range(300)]
    docs += [(300 + i, docs[7][1], None, None) for i in range(30)]  # repeated texts tie
    docs += [(400, None, None, None), (401, "", "", 1), (402, "?! ", "", 1), (403, "rare tok " * 30_000, "", 1)]
    items = [(1, "tok rare TOK"), (2, "中文, x1? été"), (3, None), (4, "absent"), (5, " ".join(words)), (6, "")]
    folder = tables(documents=(docs, DOCS), benchmark=(items, "item_id bigint, text string"))
    found = [tuple(r) for r in queries.ranked_documents(spark, folder).collect()]
    expected = rank_all([r[:2] for r in docs], items)
    assert set(found) == expected and len(found) == len(expected) == 30


def test_ranking_in_several_tiles_and_passes(spark, monkeypatch):
    rng = random.Random(12)
    vocabulary = [f"w{i}" for i in range(400)]
    docs = [(i, " ".join(rng.choices(vocabulary, k=30))) for i in range(200)]
    items = [(i, " ".join(rng.choices(vocabulary, k=20))) for i in range(50)]
    monkeypatch.setattr(lexical, "ITEM_BYTES", 1_000)
    frames = [spark.createDataFrame(rows, f"{name} bigint, text string") for rows, name in ((docs, "doc_id"), (items, "item_id"))]
    assert {tuple(r) for r in lexical.rank_documents(*frames, 4).collect()} == rank_all(docs, items, 4)
    weights = [{rng.randrange(9_000): rng.randint(1, 9_999) for _ in range(300)} for _ in range(600)]
    scores = np.zeros(600)
    impact = np.arange(9_000)
    for first, terms, tile in lexical._tiles(weights):
        assert len(terms) <= lexical.TERMS and tile.shape[1] <= lexical.ITEMS
        scores[first : first + tile.shape[1]] += impact[terms] @ tile
    assert scores.tolist() == [sum(w * t for t, w in item.items()) for item in weights]


def test_ranking_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a"), (None, "a")], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "a"), (1, "b")], "item_id bigint, text string")
    assert lexical.rank_documents(docs.limit(0), items).count() == 0
    assert lexical.rank_documents(docs, items.limit(0)).count() == 0
    assert [r["id"] for r in lexical.rank_documents(docs, items).collect()] == [1]


VECTORS = "vec_id bigint, embedding array<float>, label int, error string"


@pytest.mark.parametrize("size", [3, 1500])
def test_vector_codes_equal_all_distances(spark, tables, size):
    rng = np.random.default_rng(size)
    centres = rng.normal(size=(20, 8))
    vectors = [(centres[i % 20] + 0.1 * rng.normal(size=8)).astype(np.float32).tolist() for i in range(size)]
    rows = [(7 * i, v, None if i % 5 == 0 else i % 3, "clash") for i, v in enumerate(vectors)]
    rows += [(7 * i + 1, vectors[0], 1, None) for i in range(size // 4)]  # repeated vectors tie
    rows += [(2, None, 1, ""), (3, [None] * 8, 1, ""), (4, [math.nan] + [0.0] * 7, None, ""), (5, [math.inf] + [0.0] * 7, 0, "")]
    folder = tables(embeddings=(rows, VECTORS))
    found = {r[0]: tuple(r)[1:] for r in queries.vector_codes(spark, folder).collect()}
    assert found == compress_all([r[:3] for r in rows])


def test_products_of_large_integers_are_exact():
    rng = np.random.default_rng(3)
    left, right = rng.integers(-(2**29), 2**29, (2, 40, 7))
    expected = left.astype(object) @ right.T.astype(object)
    assert (codes.exact_products(left, right) == expected).all()


def test_codes_of_empty_and_uneven_tables(spark, tables):
    folder = tables(embeddings=([(1, None, 1, None)], VECTORS))
    assert queries.vector_codes(spark, folder).count() == 0
    uneven = spark.createDataFrame([(1, [1.0] * 4), (2, [1.0] * 8)], "vec_id bigint, embedding array<float>")
    with pytest.raises(ValueError, match="one length"):
        codes.compress_vectors(uneven)


PERSONAL = [
    "mail a.b+c@ex-ample.co.uk, or x@y@z.org and @no.org; bad@host",
    "at 10.0.0.1 and 300.1.1.1 or 1.2.3.4.5.6.7.8 and 1.2.3",
    "card 4111 1111 1111 1111, 4111-1111-1111-1112, 5500005555555559 0",
    "call +49 (30) 1234-5678 or +1.2 or +123456789012345678",
    "é中🙂 0.0.0.0 +4930123456 7 a@b.c",
    "1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6 7 8 9 0",
]


def test_pattern_spans_equal_plain_regular_expressions(spark, tables):
    rng = random.Random(13)
    pieces = ["@", ".", "+", "-", " ", "(", ")", "1", "23", "255", "256", "4111 1111 1111 1111", "a", "Zq", "é", "\n", "_", "%", "10.0.0.", "x@y.de"]
    texts = PERSONAL + ["".join(rng.choices(pieces, k=rng.randint(1, 40))) for _ in range(3000)]
    for text in texts:
        kinds = personal_data.KINDS
        assert [f"{kinds[k]}:{start}:{end}" for start, k, end in personal_data.pattern_spans(text)] == find_all(text)
    docs = [(i, text, "clash", 1) for i, text in enumerate(texts[:500])] + [(600, None, None, None), (601, "", "", 1), (602, "x@y.de 1 " * 20_000, "", 1)]
    folder = tables(documents=(docs, DOCS))
    rows = queries.personal_data_spans(spark, folder).collect()
    assert sorted(r["doc_id"] for r in rows) == [d[0] for d in docs]
    for row in rows:
        base = find_all(docs[min(row["doc_id"], 500) if row["doc_id"] < 600 else row["doc_id"] - 100][1])
        assert row["base_sha256"] == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert [row[f"n_{k}"] for k in PATTERNS] == [sum(b.startswith(k) for b in base) for k in PATTERNS]
        assert set(base) <= set(row["spans"].split(",")) | {""}


@pytest.mark.parametrize("arrow", ["true", "false"])
def test_distant_mentions_share_their_label(spark, arrow):
    default = spark.conf.get("spark.sql.execution.arrow.pyspark.enabled")
    spark.conf.set("spark.sql.execution.arrow.pyspark.enabled", arrow)
    rng = random.Random(14)
    rows = []
    for i in range(400):
        local = "".join(rng.choices("0123456789", k=8))
        filler = " ".join(rng.choice(["room 12", "the", "3 of 4", "page 77", "sum"]) for _ in range(40))
        # Every other document repeats its phone number without the country code.
        rows.append((i, f"phone +49 30 {local} {filler} " + (f"again: {local} ok" if i % 2 else "end")))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = personal_data.find_personal_data(docs, personal_data.train(docs)).collect()
    spark.conf.set("spark.sql.execution.arrow.pyspark.enabled", default)
    further = {r["doc_id"]: [r["text"][s["start"] : s["end"]] for s in r["spans"] if not s["certain"]] for r in found}
    repeated = {i: text.split("again: ")[1].split()[0] for i, text in rows if "again" in text}
    assert sum(further[i] == [number] for i, number in repeated.items()) >= 0.9 * len(repeated)
    assert sum(bool(further[i]) for i in further if i not in repeated) <= 0.02 * len(rows)


def test_personal_data_of_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "none here", "old")], "doc_id bigint, text string, spans string")
    field = personal_data.train(docs.limit(0))
    assert personal_data.find_personal_data(docs.limit(0), field).count() == 0
    assert personal_data.find_personal_data(docs, field).collect()[0]["spans"] == []
