"""Ranked search by shared terms, with scores from dense matrix products.

Every document is reduced once to its occurrences of the items' terms.  Scores then
come from products of dense tiles: the impacts that a block of documents gives to the
terms of a block of items, times the weights of these terms.  Impacts and weights are
integers in float64, and a product spans so few terms that its sums stay below 2**53,
so scores are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from batchflow.llm.storage import store

#: Documents, items and terms of one product.  Weights stay below 2**16 and impacts
#: below 2**20, so sums over ``TERMS`` terms stay below 2**48.
DOCUMENTS, ITEMS, TERMS = 512, 256, 4_096

#: Text of items that is searched for at once; more items take further passes.
ITEM_BYTES = 16 << 20

#: Text of documents that is split into terms at once.
TEXT_BYTES = 4 << 20

#: Bytes that belong to terms: ASCII letters and digits, and all of UTF-8 above.
_IN_TERM = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All pieces of ``texts``, which of them are terms, and the text of each.

    Pieces are the lower-cased terms and what stands between them.
    """
    texts = texts.cast(pa.large_binary())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    data = _LOWER[data]
    inside = _IN_TERM[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[1:-1] = inside[1:] != inside[:-1]
    edge[bounds] = True
    edges = np.flatnonzero(edge)
    pieces = pa.Array.from_buffers(
        pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(data)]
    )
    return pieces, inside[edges[:-1]], np.searchsorted(bounds, edges[:-1], side="right") - 1


def _slices(column: pa.Array, most: int) -> Iterator[tuple[int, int]]:
    """Runs of texts of about ``most`` bytes, one text at least."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(column):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield start, end
        start = end


def find_terms(docs: DataFrame, terms: list[bytes]) -> DataFrame:
    """``id, length, terms, counts``: the number of terms of each document, and the
    places in ``terms`` and frequencies of those it contains."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = pa.array(shared.value, pa.large_binary())
        for batch in batches:
            for start, end in _slices(batch["text"], TEXT_BYTES):
                part = batch.slice(start, end - start)
                pieces, is_term, doc = split_terms(part["text"])
                term = pc.fill_null(pc.index_in(pieces, value_set=wanted), -1).to_numpy().astype(np.int64)
                held = term >= 0
                key, counts = np.unique(doc[held] * len(wanted) + term[held], return_counts=True)
                starts = np.searchsorted(key, np.arange(len(part) + 1) * len(wanted)).astype(np.int32)
                columns = [
                    part["id"],
                    pa.array(np.bincount(doc[is_term], minlength=len(part))),
                    pa.ListArray.from_arrays(starts, (key % len(wanted)).astype(np.int32)),
                    pa.ListArray.from_arrays(starts, counts),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "length", "terms", "counts"])

    return docs.mapInArrow(count, "id bigint, length bigint, terms array<int>, counts array<bigint>")


class _Best:
    """The ``count`` best documents of each item so far, ties to the smaller id."""

    def __init__(self, items: int, count: int):
        self.count = count
        self.least = np.ones(items, np.int64)
        self.rows = np.zeros((3, 0), np.int64)  # item, id, score

    def add(self, first_item: int, ids: np.ndarray, scores: np.ndarray) -> None:
        """``scores`` has a row per document and a column per item.  Ties with the
        worst result so far are kept until ids decide."""
        doc, item = np.nonzero(scores >= self.least[first_item : first_item + scores.shape[1]])
        if not len(doc):
            return
        rows = np.concatenate([self.rows, [item + first_item, ids[doc], scores[doc, item]]], axis=1)
        rows = rows[:, np.lexsort((rows[1], -rows[2], rows[0]))]
        place = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
        self.rows = rows[:, place < self.count]
        last = rows[:, place == self.count - 1]
        self.least[last[0]] = last[2]


def _tiles(weights: list[dict[int, int]]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First item, terms and weights (terms by items) of each tile."""
    for first in range(0, len(weights), ITEMS):
        block = weights[first : first + ITEMS]
        used = np.unique(np.array([t for item in block for t in item], np.int64))
        for at in range(0, max(1, len(used)), TERMS):
            terms = used[at : at + TERMS]
            place = {int(t): k for k, t in enumerate(terms)}
            tile = np.zeros((len(terms), len(block)))
            for column, item in enumerate(block):
                for term in item.keys() & place.keys():
                    tile[place[term], column] = item[term]
            yield first, terms, tile


def _search_block(docs: DataFrame, items: dict, id_type: T.DataType, count: int) -> DataFrame:
    """Results for ``items``, a dict from item ids to their sets of terms."""
    vocabulary = sorted(set().union(*items.values()))
    place = {term: k for k, term in enumerate(vocabulary)}
    found = store(find_terms(docs, vocabulary), "item-terms")
    facts = found.agg(F.count_if(F.col("length") > 0), F.sum("length")).first()
    documents, length = facts[0], facts[1] or 1
    # One row for each term of the items.
    holding = {r["term"]: r["n"] for r in found.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n")).collect()}
    weight = {t: int(np.floor(1000 * np.log((2 * documents + 2) / (2 * n + 1)))) for t, n in holding.items()}
    weights = [{place[t]: weight[place[t]] for t in terms if place[t] in weight} for terms in items.values()]
    shared = docs.sparkSession.sparkContext.broadcast((list(items), weights))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, weights = shared.value
        tiles, best, column_of = list(_tiles(weights)), _Best(len(ids), count), np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for start in range(0, len(batch), DOCUMENTS):
                part = batch.slice(start, DOCUMENTS)
                # In Python integers, which don't overflow.
                damping = np.array([10 + 90 * n * documents // length for n in part["length"].to_pylist()], np.int64)
                doc = np.repeat(np.arange(len(part)), pc.list_value_length(part["terms"]).to_numpy())
                term, times = part["terms"].flatten().to_numpy(), part["counts"].flatten().to_numpy()
                impact = 1_000_000_000 * times // (1000 * times + 8 * damping[doc])
                scores, doc_ids = {}, part["id"].to_numpy()
                for first, terms, tile in tiles:
                    column_of[:] = -1
                    column_of[terms] = np.arange(len(terms))
                    column = column_of[term]
                    dense = np.zeros((len(part), len(terms)))
                    dense[doc[column >= 0], column[column >= 0]] = impact[column >= 0]
                    scores[first] = scores.get(first, 0) + (dense @ tile).astype(np.int64)
                for first, block in scores.items():
                    best.add(first, doc_ids, block)
        item, doc, points = best.rows
        columns = [pa.array([ids[i] for i in item], to_arrow_type(id_type)), pa.array(doc), pa.array(points)]
        yield pa.RecordBatch.from_arrays(columns, names=["item_id", "id", "score"])

    return found.where("size(terms) > 0").mapInArrow(score, f"item_id {id_type.simpleString()}, id bigint, score bigint")


def rank_documents(docs: DataFrame, items: DataFrame, count: int = 10, *, id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``item_id, rank, id, score``: the ``count`` documents that score highest for
    each item, ties to the smaller id; fewer if fewer score above 0.

    Terms are runs of ASCII letters, digits and all characters above ASCII, with A-Z
    in lower case.  A score sums weight times impact over the distinct terms of the
    item: rare terms weigh more, and each further occurrence in a document, or one in
    a longer document, adds less.

    Defined for odd input: null texts have no terms; items that share an id are one
    item with all their terms; documents with a null id take no part, and those that
    share an id are ranked each for itself; other columns are not read.
    """
    docs = docs.select(F.col(f"`{id_col}`").cast("bigint").alias("id"), F.col(f"`{text_col}`").alias("text")).where("id IS NOT NULL")
    items = items.select(F.col(f"`{item_col}`").alias("item_id"), F.col(f"`{text_col}`").alias("text"))
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BYTES
    found = None
    for block in range(blocks):
        terms: dict = {}
        for row in items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():
            pieces, is_term, _ = split_terms(pa.array([row["text"]], pa.string()))
            terms.setdefault(row["item_id"], set()).update(pieces.filter(pa.array(is_term)).to_pylist())
        part = _search_block(docs, terms, items.schema["item_id"].dataType, count)
        found = part if found is None else found.union(part)

    def best(rows: DataFrame, *groups: str) -> DataFrame:
        order = Window.partitionBy("item_id", *groups).orderBy(F.desc("score"), "id")
        return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    # Results of many tasks are thinned in parts before one task ranks an item's.
    thinned = best(found.withColumn("part", F.spark_partition_id() % 64), "part")
    return best(thinned).select("item_id", "rank", "id", "score")
