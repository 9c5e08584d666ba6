"""Exact nearest vectors by inner product with a pivot-distance index.

Vectors get one more coordinate that gives all the same length; the largest inner
products then belong to the least distances.  The index keys each vector by its
nearest pivot and its distance from it, and stores runs of this order as blocks:
rings around the pivots.  A search first reads the rings around the query's own
pivot.  The worst of the results so far bounds the distance, and by the triangle
inequality a ring can be skipped if it lies further from the query than that.  All
other rings are read, so results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchflow.llm.storage import store

#: Pivots (vectors chosen by a hash of their ids), vectors in a ring, and queries
#: that are compared with a ring at once.
PIVOTS, RING, QUERIES = 32, 2_048, 512

_BLOCK = "ids binary, vectors binary"


def _matrix(data: bytes, rows: int) -> np.ndarray:
    return np.frombuffer(data, np.float64).reshape(rows, -1)


def _packed(rows: pd.DataFrame) -> tuple[bytes, bytes]:
    return rows["id"].to_numpy(np.int64).tobytes(), np.stack(rows["vector"]).astype(np.float64).tobytes()


def _blocks(batches: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    """Consecutive rows with the same pivot, ``size`` at most."""
    for batch in batches:
        for _, rows in batch.groupby("pivot", sort=False):
            for at in range(0, len(rows), size):
                yield rows.iloc[at : at + size]


def nearest_by_inner_product(vectors: DataFrame, queries: DataFrame, count: int) -> DataFrame:
    """``query_id, rank, id, score``: for each query the ``count`` vectors with the
    largest inner products, ties to the smaller id; fewer if there are fewer.

    Both tables have ``id bigint, vector array<bigint>``.  A vector with the
    query's own id is no result.  Scores are exact up to 2**53.

    Defined for odd input: rows with a null id, or a null vector or component,
    take no part, nor do vectors whose length is not the commonest one; without
    vectors or queries the result is empty.
    """
    whole = "id IS NOT NULL AND vector IS NOT NULL AND size(vector) > 0 AND NOT exists(vector, x -> x IS NULL)"
    vectors = vectors.select("id", "vector").where(whole)
    facts = vectors.agg(
        F.mode(F.size("vector")), F.max(F.aggregate("vector", F.lit(0).cast("bigint"), lambda total, x: total + x * x))
    ).first()
    width, longest = int(facts[0] or 1), float(facts[1] or 0)
    vectors, queries = (df.where(F.size("vector") == width) for df in (vectors, queries.select("id", "vector").where(whole)))
    chosen = vectors.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).toPandas()
    if chosen.empty:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, id bigint, score bigint")

    def lifted(rows: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(longest - (rows**2).sum(axis=1), 0))
        return np.column_stack([rows, rest])

    pivots = lifted(np.stack(chosen["vector"]).astype(np.float64))

    def distances(points: np.ndarray) -> np.ndarray:
        squares = (points**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1) - 2 * points @ pivots.T
        return np.sqrt(np.maximum(squares, 0))

    def add_key(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                away = distances(lifted(np.stack(batch["vector"]).astype(np.float64)))
                yield batch.assign(pivot=away.argmin(axis=1), distance=away.min(axis=1))

    def rings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _blocks(batches, RING):
            yield pd.DataFrame(
                [(rows["pivot"].iloc[0], rows["distance"].min(), rows["distance"].max(), *_packed(rows))],
                columns=["pivot", "low", "high", "ids", "vectors"],
            )

    keyed = "id bigint, vector array<bigint>, pivot int, distance double"
    order = ["pivot", "distance", "id"]
    index = vectors.mapInPandas(add_key, keyed).repartitionByRange(*order).sortWithinPartitions(*order)
    index = store(index.mapInPandas(rings, f"pivot int, low double, high double, {_BLOCK}"), "pivot-index")

    def query_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _blocks(batches, QUERIES):
            yield pd.DataFrame([(rows["pivot"].iloc[0], *_packed(rows))], columns=["pivot", "query_ids", "query_vectors"])

    grouped = queries.mapInPandas(add_key, keyed).repartitionByRange(*order).sortWithinPartitions(*order)
    grouped = store(grouped.mapInPandas(query_blocks, "pivot int, query_ids binary, query_vectors binary"), "query-blocks")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The best ``count`` of each ring for each query."""
        for batch in batches:
            for row in batch.itertuples(index=False):
                query_ids, ids = np.frombuffer(row.query_ids, np.int64), np.frombuffer(row.ids, np.int64)
                scores = _matrix(row.query_vectors, len(query_ids)) @ _matrix(row.vectors, len(ids)).T
                scores[query_ids[:, None] == ids] = -np.inf
                best = np.lexsort((np.broadcast_to(ids, scores.shape), -scores), axis=1)[:, :count]
                found = pd.DataFrame(
                    {
                        "query_id": np.repeat(query_ids, best.shape[1]),
                        "id": ids[best].ravel(),
                        "score": np.take_along_axis(scores, best, axis=1).ravel(),
                    }
                )
                yield found[np.isfinite(found["score"])]

    def ranked(found: DataFrame) -> DataFrame:
        place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
        return found.withColumn("rank", place).where(F.col("rank") <= count)

    result = "query_id bigint, id bigint, score double"
    near = store(grouped.join(index, "pivot").drop("pivot", "low", "high").mapInPandas(compare, result), "near-results")
    worst = ranked(near).groupBy("query_id").agg(F.count("*").alias("found"), F.min("score").alias("worst"))

    def ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """For each query and other pivot, the distances that results can have."""
        for batch in batches:
            points = np.stack(batch["vector"]).astype(np.float64)
            points = np.column_stack([points, np.zeros(len(points))])
            squares = (points**2).sum(axis=1) + longest - 2 * batch["worst"].to_numpy(np.float64)
            # A little more than the bound, for rounding.
            reach = np.where(batch["found"] >= count, np.sqrt(np.maximum(squares, 0)) + 1e-3, np.inf)
            away = distances(points)
            rows = np.repeat(np.arange(len(batch)), len(pivots))
            pivot = np.tile(np.arange(len(pivots)), len(batch))
            others = pivot != batch["pivot"].to_numpy()[rows]
            rows, pivot = rows[others], pivot[others]
            yield pd.DataFrame(
                {
                    "id": batch["id"].to_numpy()[rows],
                    "vector": batch["vector"].to_numpy()[rows],
                    "pivot": pivot,
                    "nearest": away[rows, pivot] - reach[rows],
                    "furthest": away[rows, pivot] + reach[rows],
                }
            )

    bounded = queries.mapInPandas(add_key, keyed).join(worst.withColumnRenamed("query_id", "id"), "id", "left")
    bounded = bounded.fillna({"found": 0, "worst": 0.0})
    wanted = bounded.mapInPandas(ranges, "id bigint, vector array<bigint>, pivot int, nearest double, furthest double")

    def wanted_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _blocks(batches, QUERIES):
            yield pd.DataFrame(
                [(rows["pivot"].iloc[0], rows["nearest"].min(), rows["furthest"].max(), *_packed(rows))],
                columns=["pivot", "nearest", "furthest", "query_ids", "query_vectors"],
            )

    by_distance = ["pivot", "nearest", "id"]
    asked = wanted.repartitionByRange(*by_distance).sortWithinPartitions(*by_distance)
    asked = asked.mapInPandas(wanted_blocks, "pivot int, nearest double, furthest double, query_ids binary, query_vectors binary")
    within = (asked["pivot"] == index["pivot"]) & (index["high"] >= asked["nearest"]) & (index["low"] <= asked["furthest"])
    far = asked.join(index, within).select("query_ids", "query_vectors", "ids", "vectors").mapInPandas(compare, result)
    return ranked(near.union(far)).select("query_id", "rank", "id", F.col("score").cast("bigint").alias("score"))
