"""Compressed codes for vectors: one codebook entry for each part of a vector.

Codebooks are learned by rounds of assigning parts to their nearest entries and
moving the entries to the mean of their parts.  Everything is integer arithmetic, so
results do not depend on how rows are spread over tasks.  Distances need the inner
products of all parts with all entries; matrix products in float64 give them exactly
once the integers are split into limbs so short that no sum reaches 2**53.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchflow.llm.storage import store

#: Vectors that are compared with a codebook at once.
ROWS = 4_096


def limbs(values: np.ndarray, bits: int, count: int) -> list[np.ndarray]:
    """``values`` as ``count`` arrays in float64, lowest first; ``values`` is their sum
    once limb i is shifted by i * ``bits``.  Only the last one can be negative."""
    low = [(values >> (i * bits)) & ((1 << bits) - 1) for i in range(count - 1)]
    return [limb.astype(np.float64) for limb in (*low, values >> ((count - 1) * bits))]


def exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``left @ right.T`` for int64 matrices, exact if the results fit in int64."""
    bits = (53 - max(1, left.shape[1]).bit_length()) // 2
    highest = int(max(np.abs(left).max(initial=0), np.abs(right).max(initial=0)))
    count = max(1, math.ceil(highest.bit_length() / bits))
    total = np.zeros((len(left), len(right)), np.int64)
    b = limbs(right, bits, count)
    for i, a in enumerate(limbs(left, bits, count)):
        for j in range(count):
            total += (a @ b[j].T).astype(np.int64) << (bits * (i + j))
    return total


@dataclass
class Codebooks:
    """``entries`` has the shape (parts, entries, width of a part)."""

    entries: np.ndarray

    def assign(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry of each part, ties to the first one, and its squared
        distance; both have a row per vector and a column per part."""
        codes = np.zeros((len(vectors), len(self.entries)), np.int64)
        errors = np.zeros_like(codes)
        for part, entries in enumerate(self.entries):
            own = self.part_of(vectors, part)
            # The vector's own length is the same for all entries and comes last.
            distances = (entries**2).sum(axis=1) - 2 * exact_products(own, entries)
            codes[:, part] = distances.argmin(axis=1)
            errors[:, part] = distances[np.arange(len(own)), codes[:, part]] + (own**2).sum(axis=1)
        return codes, errors

    def part_of(self, vectors: np.ndarray, part: int) -> np.ndarray:
        width = self.entries.shape[2]
        return vectors[:, part * width : (part + 1) * width]

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """The vectors that rows of ``codes`` stand for."""
        return np.concatenate([entries[codes[:, part]] for part, entries in enumerate(self.entries)], axis=1)

    def digest(self) -> str:
        """SHA-256 of all components in decimal, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _unpack(column: pa.Array) -> np.ndarray:
    """A column of equally many packed 32-bit integers as a matrix."""
    _, bounds, data = column.buffers()
    start, *_, end = np.frombuffer(bounds, np.int32)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[start:end].view(np.int32).reshape(len(column), -1).astype(np.int64)


def whole_vectors(df: DataFrame, scale: int, vector_col: str) -> DataFrame:
    """The columns of ``df`` with ``vector_col`` packed as 32-bit integers,
    floor(``scale`` * component).

    Rows whose vector is null or has null or non-finite components are left out.
    """
    keep = [f for f in df.schema.fields if f.name != vector_col]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch[vector_col].is_valid())
            # Null components arrive as undefined ones.
            values = batch[vector_col].flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            ends = np.cumsum([0, *pc.list_value_length(batch[vector_col]).to_pylist()])
            finite = np.isfinite(values)
            flaws = np.concatenate([[0], np.cumsum(~finite)])[ends]
            scaled = np.floor(np.where(finite, values, 0) * scale)
            _check_size(scaled, int(np.diff(ends).max(initial=0)))
            bounds = pa.py_buffer((4 * ends).astype(np.int32))
            packed = pa.Array.from_buffers(pa.binary(), len(batch), [None, bounds, pa.py_buffer(scaled.astype(np.int32))])
            rows = pa.RecordBatch.from_arrays([*[batch[f.name] for f in keep], packed], names=[*[f.name for f in keep], vector_col])
            yield rows.filter(pa.array(np.diff(flaws) == 0))

    schema = T.StructType([*keep, T.StructField(vector_col, T.BinaryType())])
    return df.select(*[f"`{f.name}`" for f in keep], f"`{vector_col}`").mapInArrow(pack, schema)


def _check_size(values: np.ndarray, width: int) -> None:
    """Squared distances of whole vectors must fit in 64 bits."""
    most = math.isqrt(2**61 // max(1, width))
    if np.abs(values).max(initial=0) > most:
        raise ValueError(f"scaled components must lie between -{most} and {most}")


def _mapped(vectors: DataFrame, step: Callable[[pa.RecordBatch], pa.RecordBatch], schema: T.StructType | str) -> DataFrame:
    """``step`` applied to blocks of ``vectors``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                yield step(batch.slice(at, ROWS))

    return vectors.mapInArrow(run, schema)


def learn(vectors: DataFrame, *, id_col: str, vector_col: str, parts: int, entries: int, rounds: int) -> Codebooks:
    """Codebooks from the outcome of :func:`whole_vectors`.

    They start as the parts of the vectors with the smallest ids.  A mean is rounded
    down; an entry without parts stays as it is.
    """
    lengths = vectors.agg(F.min(F.length(vector_col)), F.max(F.length(vector_col))).first()
    if lengths[0] != lengths[1] or (lengths[0] or 0) % (4 * parts):
        raise ValueError(f"vectors must have one length that {parts} parts divide; found {lengths[0] // 4} to {lengths[1] // 4}")
    first = vectors.orderBy(F.asc_nulls_last(id_col), vector_col).limit(entries).select(vector_col).collect()
    width = (lengths[0] or 0) // 4 // parts
    start = np.array([np.frombuffer(r[0], np.int32) for r in first], np.int64).reshape(len(first), parts, width)
    books = Codebooks(start.transpose(1, 0, 2))

    def sums(batch: pa.RecordBatch) -> pa.RecordBatch:
        """Number and sum of the parts nearest to each entry."""
        own = _unpack(batch[vector_col])
        codes, _ = books.assign(own)
        rows = []
        for part in range(parts):
            order = np.argsort(codes[:, part], kind="stable")
            used, at, counts = np.unique(codes[order, part], return_index=True, return_counts=True)
            total = np.add.reduceat(books.part_of(own, part)[order], at, axis=0)
            rows += zip(np.full(len(used), part), used, counts, total.tolist(), strict=True)
        columns = [pa.array(c) for c in zip(*rows, strict=True)]
        return pa.RecordBatch.from_arrays(columns, names=["part", "entry", "n", "total"])

    for _ in range(rounds if len(first) else 0):
        partial = _mapped(vectors, sums, "part bigint, entry bigint, n bigint, total array<bigint>")
        each = [F.sum(F.get("total", F.lit(i))).alias(f"s{i}") for i in range(width)]
        means = books.entries.copy()
        # One row for each entry of the codebooks.
        for part, entry, n, *total in partial.groupBy("part", "entry").agg(F.sum("n"), *each).collect():
            means[part, entry] = [t // n for t in total]
        books = Codebooks(means)
    return books


def compress_vectors(
    df: DataFrame,
    *,
    scale: int = 1024,
    parts: int = 4,
    entries: int = 256,
    rounds: int = 4,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> tuple[DataFrame, Codebooks]:
    """``df`` with ``vector_col`` replaced by ``codes`` (an entry for each part) and
    ``error`` (squared distance from the entries), and the codebooks.

    Components become integers, floor(``scale`` * component), and errors are in these
    units.

    Defined for odd input: rows whose vector is null or has null or non-finite
    components are left out; rows with the same vector get the same codes, whatever
    their ids; null ids come last in the choice of the first entries; with fewer
    vectors than entries there are fewer entries; an empty table gives no rows.
    Vectors of different lengths, and components too large for exact distances,
    raise an error.  Existing columns ``codes`` and ``error`` are replaced.
    """
    df = df.drop(*{"codes", "error"} - {id_col, vector_col})
    vectors = store(whole_vectors(df, scale, vector_col), "whole-vectors")
    books = learn(vectors, id_col=id_col, vector_col=vector_col, parts=parts, entries=entries, rounds=rounds)
    keep = [f for f in vectors.schema.fields if f.name != vector_col]

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        codes, errors = books.assign(_unpack(batch[vector_col]))
        found = [pa.array(codes.tolist(), pa.list_(pa.int32())), pa.array(errors.sum(axis=1))]
        return pa.RecordBatch.from_arrays([*[batch[f.name] for f in keep], *found], names=[*[f.name for f in keep], "codes", "error"])

    schema = T.StructType([*keep, T.StructField("codes", T.ArrayType(T.IntegerType())), T.StructField("error", T.LongType())])
    return _mapped(vectors, encode, schema), books
