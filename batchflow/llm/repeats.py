"""Removal of long byte strings that occur earlier in the corpus.

A string of ``LENGTH`` bytes is repeated if it also starts earlier: in a document
with a smaller id, or before in the same one.  Every byte of a repeated string is
removed.

1. Each string of ``LENGTH`` bytes has an anchor: of the ``GRAM``-byte grams in it,
   the leftmost with the least hash.  Equal strings have equal anchors.  The
   strings that share one occurrence of an anchor form a piece of text.
2. Pieces are grouped by anchor.  Of equal pieces only the first takes part; an
   anchor with one distinct piece is settled.
3. The different pieces of an anchor are sorted by a column-wise construction over
   all pieces of a task: every round puts one symbol in front of each piece and
   derives the order of the new suffixes (the next part of the Burrows-Wheeler
   transform) and their common prefixes from those of the round before.  The
   symbols lie in one file per column, read one after the other, so memory holds a
   few numbers per piece and not its text.  Since anchors align the pieces, the
   suffixes of a round need sorting among themselves only.
4. Suffixes with ``LENGTH`` common bytes start with the same string; all but the
   earliest are repeated.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from batchflow.llm.shingles import mix, substring_hashes

LENGTH, GRAM = 100, 24

#: Grams in a string, and so the most strings that share an anchor.
GRAMS = LENGTH - GRAM + 1

#: Columns of pieces aligned at their anchors, which stand in column GRAMS - 1.
COLUMNS = GRAMS - 1 + LENGTH

_BYTE = np.random.default_rng(11).integers(1, 2**63, 256, np.uint64)


def _joined(left: np.ndarray, right: np.ndarray, width: int) -> np.ndarray:
    """Hashes of strings from those of their first part and last ``width`` bytes."""
    return left * np.uint64(pow(0x9E3779B97F4A7C15, width, 2**64)) + right


def find_pieces(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``place, gram, piece`` for each anchor of ``data``: where its strings start
    (see :func:`unpack`), and hashes of the anchor's gram and of the piece."""
    if len(data) < LENGTH:
        return (np.zeros(0, np.int64),) * 3
    one = _BYTE[data]
    two = _joined(one[:-1], one[1:], 1)
    four = _joined(two[:-2], two[2:], 2)
    eight = _joined(four[:-4], four[4:], 4)
    grams = mix(_joined(_joined(eight[:-16], eight[8:-8], 8), eight[16:], 8))
    # The position in the lower half makes the leftmost of equal grams the least.
    least = grams >> np.uint64(32) << np.uint64(32) | np.arange(len(grams), dtype=np.uint64)
    for shift in (1, 2, 4, 8, 16, 32, GRAMS - 64):
        least = np.minimum(least[:-shift], least[shift:])
    anchors = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    start = np.flatnonzero(np.diff(anchors, prepend=-1))
    count = np.diff(start, append=len(anchors))
    offset = anchors[start] - start
    piece = substring_hashes(data, start, start + count - 1 + LENGTH)
    piece = mix(piece + (offset << 7 | count).astype(np.uint64))
    return start << 14 | offset << 7 | count, grams[anchors[start]].view(np.int64), piece.view(np.int64)


def unpack(place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``start, offset, count``: a piece's first string, the anchor's distance from
    it, and the number of strings."""
    return place >> 14, place >> 7 & 127, place & 127


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)


def first_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``gram, piece, id, place``; of equal pieces in a batch only the first."""
    for batch in batches:
        found = [find_pieces(_bytes(text)) for text in batch["text"]]
        place, gram, piece = (np.concatenate(part) for part in zip(*found, strict=True)) if found else [[]] * 3
        ids = np.repeat(batch["id"].to_numpy(), [len(f[0]) for f in found])
        rows = pd.DataFrame({"gram": gram, "piece": piece, "id": ids, "place": place})
        yield rows.sort_values(["id", "place"]).drop_duplicates(["gram", "piece"])


def cut_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``gram, id, place, text`` of the pieces whose anchor has different ones
    (negative places)."""
    for batch in batches:
        rows = []
        for id_, text, places in zip(batch["id"], batch["text"], batch["places"], strict=True):
            data = _bytes(text)
            place, gram, _ = find_pieces(data)
            open_ = np.isin(place, ~places[places < 0])
            start, _, count = unpack(place[open_])
            for p, g, a, n in zip(place[open_], gram[open_], start, count, strict=True):
                rows.append((g, id_, p, data[a : a + n - 1 + LENGTH].tobytes()))
        yield pd.DataFrame(rows, columns=["gram", "id", "place", "text"])


def find_repeats(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``id, place, low, high``: which strings of each piece start earlier in
    another piece of its anchor, as bits of two integers."""
    with tempfile.TemporaryDirectory() as folder:
        columns = [open(os.path.join(folder, str(c)), "wb") for c in range(COLUMNS)]
        parts = []
        for batch in batches:
            symbols = np.zeros((len(batch), COLUMNS), np.uint8)
            for row, text, offset in zip(symbols, batch["text"], unpack(batch["place"].to_numpy())[1], strict=True):
                row[GRAMS - 1 - offset :][: len(text)] = np.frombuffer(text, np.uint8)
            for file, column in zip(columns, symbols.T, strict=True):
                file.write(column.tobytes())
            parts.append(batch[["gram", "id", "place"]])
        for file in columns:
            file.close()
        if not parts or not sum(map(len, parts)):
            return
        pieces = pd.concat(parts, ignore_index=True)
        group = np.unique(pieces["gram"], return_inverse=True)[1]
        start, offset, count = unpack(pieces["place"].to_numpy())
        age = np.empty(len(pieces), np.int64)
        age[np.lexsort((start + offset, pieces["id"]))] = np.arange(len(pieces))
        bits = np.zeros((2, len(pieces)), np.int64)
        order = np.argsort(group, kind="stable")
        #: Column at which a suffix stops matching the one before it in order.
        ends = np.full(len(pieces) + 1, COLUMNS)
        for column in range(COLUMNS - 1, -1, -1):
            symbols = np.fromfile(os.path.join(folder, str(column)), np.uint8)
            keys = group[order] << 8 | symbols[order]
            turn = np.argsort(keys, kind="stable")
            keys, order = keys[turn], order[turn]
            # Suffixes with the same new symbol match as far as all that stood
            # between them in the last round.
            match = np.append(False, keys[1:] == keys[:-1])
            ranges = np.repeat(turn + 1, 2)
            ranges[2::2] = np.where(match[1:], turn[:-1], turn[1:]) + 1
            ends[:-1] = np.where(match, np.minimum.reduceat(ends, ranges)[::2], column)
            if column < GRAMS:
                place = column - (GRAMS - 1 - offset[order])
                taking_part = (place >= 0) & (place < count[order])
                classes = np.flatnonzero(ends[:-1] - column < LENGTH)
                ages = np.where(taking_part, age[order], len(order))
                earliest = np.repeat(np.minimum.reduceat(ages, classes), np.diff(classes, append=len(order)))
                later = taking_part & (ages > earliest)
                bits[place[later] // 60, order[later]] |= 1 << place[later] % 60
        yield pd.DataFrame({"id": pieces["id"], "place": pieces["place"], "low": bits[0], "high": bits[1]})


def remove_spans(text: str | None, places: np.ndarray | None, repeats: list | None) -> tuple[int, list[tuple[int, int]], bytes]:
    """Bytes of a text, the spans that are repeated, and the other bytes.

    ``places`` are the pieces that occur here first; all others are repeated as
    a whole.  ``repeats`` has the repeated strings within the first ones."""
    data = _bytes(text)
    place, _, _ = find_pieces(data)
    if places is None or not len(place):
        return len(data), [], data.tobytes()
    start, _, count = unpack(place)
    change = np.zeros(len(data) + 1, np.int64)
    later = ~np.isin(place, np.where(places < 0, ~places, places))
    change[start[later]] += 1
    np.add.at(change, start[later] + count[later] - 1 + LENGTH, -1)
    for repeat in repeats if repeats is not None else []:
        first = repeat["place"] >> 14
        for bits, shift in ((repeat["low"], 0), (repeat["high"], 60)):
            strings = [first + shift + i for i in range(60) if bits >> i & 1]
            np.add.at(change, strings, 1)
            np.add.at(change, [s + LENGTH for s in strings], -1)
    removed = np.cumsum(change[:-1]) > 0
    edges = np.flatnonzero(np.diff(removed, prepend=False, append=False))
    return len(data), list(zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True)), data[~removed].tobytes()


def remove_repeats(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_bytes, spans, kept`` for every document: its size in UTF-8, the
    removed ``start, end`` ranges in order, and the remaining bytes.

    Defined for odd input: null texts are empty; texts below ``LENGTH`` bytes
    stay whole; rows with a null id are neither searched nor changed; ids are
    whole numbers and should be unique, as strings are told apart by id and
    position; other columns are not read.
    """
    texts = docs.select(F.col(f"`{id_col}`").cast("bigint").alias("id"), F.col(f"`{text_col}`").alias("text"))
    found = texts.where("id IS NOT NULL").mapInPandas(first_pieces, "gram bigint, piece bigint, id bigint, place bigint")
    # One shuffle by anchor serves both the grouping and the count.
    firsts = found.repartition("gram").groupBy("gram", "piece").agg(F.min(F.struct("id", "place")).alias("first"))
    variants = F.count("*").over(Window.partitionBy("gram"))
    places = (
        firsts.select("first.id", F.when(variants > 1, F.bitwise_not("first.place")).otherwise(F.col("first.place")).alias("place"))
        .groupBy("id")
        .agg(F.collect_list("place").alias("places"))
    )
    open_ = texts.join(places, "id").where(F.exists("places", lambda p: p < 0))
    cut = open_.select("id", "text", "places").mapInPandas(cut_pieces, "gram bigint, id bigint, place bigint, text binary")
    repeats = (
        cut.repartition("gram")
        .mapInPandas(find_repeats, "id bigint, place bigint, low bigint, high bigint")
        .where("low <> 0 OR high <> 0")
        .groupBy("id")
        .agg(F.collect_list(F.struct("place", "low", "high")).alias("repeats"))
    )

    @F.pandas_udf("n_bytes bigint, spans array<struct<start:bigint,end:bigint>>, kept binary")
    def removal(text: pd.Series, places: pd.Series, repeats: pd.Series) -> pd.DataFrame:
        rows = [remove_spans(*row) for row in zip(text, places, repeats, strict=True)]
        return pd.DataFrame(rows, columns=["n_bytes", "spans", "kept"])

    # A document without a first piece is repeated as a whole.
    found_here = F.when(F.col("id").isNotNull(), F.coalesce("places", F.array().cast("array<bigint>")))
    # Both joins with the texts read known ids only, so they share one shuffle.
    known = texts.where("id IS NOT NULL").join(places, "id", "left").join(repeats, "id", "left")
    joined = known.unionByName(texts.where("id IS NULL"), allowMissingColumns=True).withColumn("places", found_here)
    return joined.select("id", removal("text", "places", "repeats").alias("found")).select("id", "found.*")
