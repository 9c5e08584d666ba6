"""Near-duplicate documents by consistent weighted sampling of their shingles.

A document is its bag of five-word shingles, weighted by TF-IDF.  Improved
consistent weighted sampling draws shingles so that two documents draw the same
one with a probability equal to their weighted Jaccard similarity.  Each shingle
competes in one of ``SAMPLES`` bins only, so a document is read once however many
samples there are; an empty bin takes the sample of another one in a fixed order.
Samples are banded: documents that agree in a band are candidates.

All members of a group of candidates are compared by the exact weighted Jaccard
similarity, yet no pair ever becomes a row.  The texts of a group come together in one
task, where a product of matrices gives the weight that each two of them share; the task
returns one link for each text that belongs to others.  Large groups are compared block
by block.  Classes are the connected components of all links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchflow.llm.components import connected_components
from batchflow.llm.shingles import mix, shingle_hashes
from batchflow.llm.storage import store
from batchflow.operators.joins import checked_broadcast

SIMILARITY = 0.8

#: 16 bands of 4 samples find a pair of similarity 0.8 with probability 0.9998.
BANDS, ROWS = 16, 4
SAMPLES = BANDS * ROWS

#: Texts that are compared at once, and shingles in one matrix product.
BLOCK, COLUMNS = 1_024, 4_096

#: Document frequencies are counted by hashed shingle.  The shares of documents
#: per bucket, and so the weights, do not depend on the size of the corpus.
_FREQUENCY_BITS = 17

#: For each bin, the order in which the others lend it their sample.
_LENDERS = np.argsort(np.random.default_rng(7).random((SAMPLES, SAMPLES)), axis=1)


def _frequency_bucket(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - _FREQUENCY_BITS)).astype(np.int64)


def count_documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``bucket, documents``: one partial count per task for each bucket."""
    counts, total = np.zeros(1 << _FREQUENCY_BITS, np.int64), 0
    for batch in batches:
        for text in batch["text"]:
            counts[np.unique(_frequency_bucket(shingle_hashes(text)))] += 1
        total += len(batch)
    used = np.flatnonzero(counts)
    yield pd.DataFrame({"bucket": np.append(used, -1), "documents": np.append(counts[used], total)})


def shingle_weights(texts: DataFrame) -> np.ndarray:
    """Weight of each bucket of shingles, from all of ``texts``.

    The inverse document frequency is damped (eighth root): text that many
    documents share counts less, yet documents that differ in a few words stay
    near-duplicates even if there are very many of them.
    """
    partial = texts.select("text").mapInPandas(count_documents, "bucket bigint, documents bigint")
    counts = partial.groupBy("bucket").agg(F.sum("documents").alias("documents")).toPandas()  # one row per bucket
    documents = np.zeros((1 << _FREQUENCY_BITS) + 1)
    documents[counts["bucket"]] = counts["documents"]  # the total comes last
    return ((1 + np.log((documents[-1] + 1) / (documents[:-1] + 1))) ** 0.125).astype(np.float32)


def weighted_shingles(text: str | None, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles in ascending order, and their TF-IDF weights."""
    shingles, counts = np.unique(shingle_hashes(text), return_counts=True)
    return shingles, counts * weights[_frequency_bucket(shingles)]


def draw_samples(shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``SAMPLES`` hashes; each agrees between two documents with a probability
    of about their weighted Jaccard similarity."""
    seeds = [mix(shingles + np.uint64(k * 0x632BE59BD9B4E019 % 2**64)) for k in range(1, 6)]
    uniform = [((s >> np.uint64(11)).astype(np.float64) + 0.5) / 2**53 for s in seeds]
    spread = -np.log(uniform[0] * uniform[1])
    level = np.floor(np.log(weights) / spread + uniform[4])
    rank = np.log(-np.log(uniform[2] * uniform[3])) - spread * (level - uniform[4]) - spread
    bins = (shingles % np.uint64(SAMPLES)).astype(np.int64)
    order = np.lexsort((rank, bins))
    used, first = np.unique(bins[order], return_index=True)
    best = order[first]
    samples, filled = np.zeros(SAMPLES, np.uint64), np.zeros(SAMPLES, bool)
    samples[used] = mix(shingles[best] ^ level[best].astype(np.int64).view(np.uint64))
    filled[used] = True
    lender = _LENDERS[np.arange(SAMPLES), filled[_LENDERS].argmax(axis=1)]
    return np.where(filled, samples, samples[lender])


def band_keys(samples: np.ndarray) -> np.ndarray:
    """One key per band."""
    places = np.arange(1, SAMPLES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return mix(mix(samples ^ places).reshape(BANDS, ROWS).sum(axis=1)).view(np.int64)


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two outcomes of :func:`weighted_shingles`."""
    _, in_a, in_b = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    common = np.minimum(a[1][in_a], b[1][in_b]).sum()
    total = a[1].sum() + b[1].sum() - common
    return float(common / total) if total else 0.0


def link_texts(texts: list[str], weights: np.ndarray) -> np.ndarray:
    """For each text, the place of the first one that it resembles, directly or through
    others; its own place if there is none."""
    sizes, shingles, amounts = [], [], []
    for text in texts:
        own, weight = weighted_shingles(text, weights)
        # An occurrence weighs the same in all texts, so common ones add up to the
        # lesser of two weights.
        each = weights[_frequency_bucket(own)]
        counts = np.rint(weight / each).astype(np.int64)
        repeat = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        shingles.append(mix(np.repeat(own, counts) + repeat.astype(np.uint64) * np.uint64(0x632BE59BD9B4E019)))
        amounts.append(np.repeat(each, counts).astype(np.float64))
        sizes.append(len(shingles[-1]))
    total = np.array([a.sum() for a in amounts])
    text_of, amount = np.repeat(np.arange(len(texts)), sizes), np.concatenate(amounts)
    _, column, holders = np.unique(np.concatenate(shingles), return_inverse=True, return_counts=True)
    # Only shingles of several texts matter.
    shared = holders > 1
    held = np.flatnonzero(shared[column])
    column = (np.cumsum(shared) - 1)[column[held]]
    held, column = held[np.argsort(column, kind="stable")], np.sort(column)
    common = np.zeros((len(texts), len(texts)))
    for first in range(0, width := int(shared.sum()), COLUMNS):
        part = slice(*np.searchsorted(column, [first, first + COLUMNS]))
        tile = np.zeros((len(texts), min(COLUMNS, width - first)))
        tile[text_of[held[part]], column[part] - first] = np.sqrt(amount[held[part]])
        common += tile @ tile.T
    alike = common >= SIMILARITY * (total[:, None] + total - common) - 1e-9
    np.fill_diagonal(alike, True)
    first = np.arange(len(texts))
    while (better := np.where(alike, first, len(texts)).min(axis=1)).tolist() != first.tolist():
        first = better
    return first


def candidates(keys: DataFrame) -> DataFrame:
    """``key, id, size`` of the groups with several members, from ``id, key``.  Of groups
    with the same members one is kept."""
    hashed = F.xxhash64("id")
    members = [F.count("*").alias("size"), F.bit_xor(hashed).alias("x"), F.sum(F.shiftrightunsigned(hashed, 32)).alias("y")]
    groups = keys.groupBy("key").agg(*members).where("size > 1")
    return keys.join(groups.groupBy("size", "x", "y").agg(F.min("key").alias("key")), "key").select("key", "id", "size")


def link_groups(keys: DataFrame, texts: DataFrame, weights: np.ndarray, block: int = BLOCK) -> DataFrame:
    """Links ``id, other`` that join all texts of ``id, text`` that share a key and are
    alike to one class.

    A group of more than ``block`` members is dealt to blocks, and each two blocks are
    compared in a task of their own."""
    shared_weights = keys.sparkSession.sparkContext.broadcast(weights)
    id_type = texts.schema["id"].dataType.simpleString()

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id", ignore_index=True)
        first = link_texts(group["text"].tolist(), shared_weights.value)
        found = pd.DataFrame({"id": group["id"], "other": group["id"].to_numpy()[first]})
        return found[found["id"] != found["other"]]

    found = store(candidates(keys), "candidates")
    blocks = F.ceil(F.col("size") / block)
    dealt = found.withColumn("own", F.pmod(F.xxhash64("id", "key"), blocks))
    dealt = dealt.withColumn("with", F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)))
    dealt = dealt.select("key", "id", F.least("own", "with").alias("low"), F.greatest("own", "with").alias("high"))
    rows = texts.join(checked_broadcast(dealt), "id")
    return rows.groupBy("key", "low", "high").applyInPandas(compare, f"id {id_type}, other {id_type}")


def group_near_copies(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, class_id`` for every document; ``class_id`` is the smallest id of
    the documents that it is linked to, directly or through others.

    Texts with the same shingles are grouped by digest first and take part once.

    Defined for odd input: texts without words resemble nothing; texts of less
    than five words are one shingle; rows that share an id are one document; a
    null id has a null class; other columns are not read.
    """
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    weights = shingle_weights(texts)
    shared_weights = docs.sparkSession.sparkContext.broadcast(weights)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for id_, text in zip(batch["id"], batch["text"], strict=True):
                shingles, own = weighted_shingles(text, shared_weights.value)
                if len(shingles):
                    # Sums over the bag: equal for equal bags, in 128 bits.
                    repeats = (own / own.min() * 64).astype(np.uint64)
                    digest = [int((mix(shingles + np.uint64(s)) * (repeats | np.uint64(1))).sum()) for s in (1, 2)]
                    rows.append((id_, "%016x%016x" % tuple(digest), band_keys(draw_samples(shingles, own))))
            yield pd.DataFrame(rows, columns=["id", "digest", "keys"])

    id_type = texts.schema["id"].dataType.simpleString()
    signed = texts.where("id IS NOT NULL").mapInPandas(sign, f"id {id_type}, digest string, keys array<bigint>")
    signed = store(signed, "signatures")
    # Equal bags have equal keys.
    firsts = store(signed.groupBy("digest").agg(F.min("id").alias("first"), F.any_value("keys").alias("keys")), "bags")
    links = link_groups(firsts.select(F.col("first").alias("id"), F.explode("keys").alias("key")), texts, weights)
    own = signed.join(firsts.select("digest", "first"), "digest").groupBy("id").agg(F.collect_set("first").alias("firsts"))
    own = store(own, "first-texts")
    # Several texts under one id are one document.
    joined = own.where("size(firsts) > 1").select(F.explode("firsts").alias("id"), F.col("firsts")[0].alias("other"))
    classes = connected_components(links.union(joined))
    known = own.select("id", F.col("firsts")[0].alias("node")).join(classes, "node", "left")
    return (
        texts.select("id")
        .join(known, "id", "left")
        .select("id", F.coalesce("component", "node", "id").alias("class_id"))
    )


def drop_near_copies(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each class, the one with the smallest id."""
    classes = group_near_copies(docs, id_col=id_col, text_col=text_col)
    dropped = store(classes.where("id <> class_id").select("id").distinct(), "near-copies")
    return docs.join(dropped, docs[id_col] == dropped["id"], "left_anti")
