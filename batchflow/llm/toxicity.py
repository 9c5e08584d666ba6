"""Toxicity scores from a character n-gram classifier with naive Bayes scaling.

Features are the byte n-grams that a lower-cased text contains.  Each is scaled
by its log-count ratio, the log of how much more often toxic texts contain it
than clean ones; a logistic regression on the scaled features then weighs them.
The ratios let few labelled examples of a telling n-gram count, while common
ones start near zero.

N-grams of up to seven bytes are packed into one 64-bit key, so features are
exact and very long texts don't fill a hash table with collisions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchflow.llm.storage import store

#: Lengths of the n-grams in bytes, at most 7.
LENGTHS = (4, 5, 6)

#: Labelled documents to learn from, about (chosen by a hash of the id).
SAMPLE = 20_000

#: Documents of the sample that must hold an n-gram, least absolute log-count
#: ratio, and most features (by ratio and count).
MIN_DOCUMENTS, MIN_RATIO, MAX_FEATURES = 8, 1.0, 20_000

#: Slots of the table that sorts out n-grams that are no feature.
_SLOTS = 20


@dataclass
class ToxicityModel:
    """``weights`` are those of the sorted ``keys``, ratios included."""

    keys: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: list[str | None]) -> np.ndarray:
        find = Features(self.keys)
        return np.array([_sigmoid(self.bias + self.weights[find(text)].sum()) for text in texts])


class Features:
    """Finds which of the sorted ``keys`` a text contains."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self.known = np.zeros(1 << _SLOTS, bool)
        self.known[_slots(keys)] = True

    def __call__(self, text: str | None) -> np.ndarray:
        grams = text_grams(text)
        grams = grams[self.known[_slots(grams)]]
        if not len(grams):
            return np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self.keys, grams), len(self.keys) - 1)
        return np.unique(at[self.keys[at] == grams])


def _slots(keys: np.ndarray) -> np.ndarray:
    return (keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _SLOTS)


def _sigmoid(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def text_grams(text: str | None) -> np.ndarray:
    """Keys of all n-grams of ``text``, repeats included."""
    data = np.frombuffer(f" {(text or '').lower()} ".encode("utf-8", "replace"), np.uint8).astype(np.uint64)
    grams, found = data, []
    for length in range(2, max(LENGTHS) + 1):
        if len(data) < length:
            break
        grams = grams[:-1] << np.uint64(8) | data[length - 1 :]
        if length in LENGTHS:
            found.append(grams | np.uint64(length << 56))
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``gram, toxic, clean``: documents holding each n-gram, in partial counts."""
    for batch in batches:
        for at in range(0, len(batch), 200):
            part = batch.iloc[at : at + 200]
            each = [np.unique(text_grams(text)) for text in part["text"]]
            toxic = np.repeat(part["toxic"].to_numpy(np.int64), [len(g) for g in each])
            grams, place = np.unique(np.concatenate(each), return_inverse=True)
            of_toxic = np.bincount(place, toxic, len(grams)).astype(np.int64)
            of_all = np.bincount(place, minlength=len(grams))
            yield pd.DataFrame({"gram": grams.view(np.int64), "toxic": of_toxic, "clean": of_all - of_toxic})


def fit(features: list[np.ndarray], toxic: np.ndarray, ratios: np.ndarray, *, penalty: float = 1e-4, steps: int = 150) -> tuple[np.ndarray, float]:
    """Weights (times the ratios) and bias of a logistic regression.

    ``features`` lists the features each text contains.  The mean loss plus
    ``penalty`` times the squared weights is descended with Adam steps, so that
    rare features learn as fast as common ones.
    """
    lengths = [len(f) for f in features]
    columns, rows = np.concatenate(features), np.repeat(np.arange(len(features)), lengths)
    values = ratios[columns]
    prior = np.log((toxic.sum() + 1) / (len(toxic) - toxic.sum() + 1))
    weights = np.append(np.zeros(len(ratios)), prior)  # the bias comes last
    mean, spread = np.zeros(len(weights)), np.zeros(len(weights))
    for step in range(1, steps + 1):
        error = _sigmoid(np.bincount(rows, values * weights[columns], len(features)) + weights[-1]) - toxic
        slope = np.bincount(columns, values * error[rows], len(ratios)) / len(toxic) + penalty * weights[:-1]
        slope = np.append(slope, error.mean())
        mean += 0.1 * (slope - mean)
        spread += 0.01 * (slope**2 - spread)
        weights -= 0.03 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return weights[:-1] * ratios, float(weights[-1])


def train(docs: DataFrame, labels: DataFrame, learn_from: Column, *, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """A model from ``labels`` (rows where ``learn_from`` holds) and their texts.

    About ``SAMPLE`` labels are used.  Without any, every text scores 0.
    """
    usable = labels.where(learn_from & F.col(f"`{label_col}`").isin(0, 1)).select(
        F.col(f"`{id_col}`").alias("id"), F.col(f"`{label_col}`").cast("bigint").alias("toxic")
    )
    share = F.pmod(F.xxhash64("id"), F.lit(1_000_003)) / 1_000_003
    chosen = usable.where(share < SAMPLE / max(1, usable.count())).limit(2 * SAMPLE)
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    sample = store(texts.join(F.broadcast(chosen), "id").select("toxic", "text"), "labelled-texts")

    totals = sample.agg(F.sum("toxic"), F.count("*")).first()
    toxic, clean = (totals[0] or 0) + 1, totals[1] - (totals[0] or 0) + 1
    counts = sample.mapInPandas(count_grams, "gram bigint, toxic bigint, clean bigint")
    counts = counts.groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    held = F.col("toxic") + F.col("clean")
    ratio = F.log((F.col("toxic") + 1) / toxic) - F.log((F.col("clean") + 1) / clean)
    telling = (
        counts.select("gram", held.alias("held"), ratio.alias("ratio"))
        .where((F.col("held") >= MIN_DOCUMENTS) & (F.abs("ratio") >= MIN_RATIO))
        .orderBy(F.desc(F.abs("ratio") * F.sqrt("held")), "gram")
        .limit(MAX_FEATURES)
        .toPandas()
    )
    if telling.empty:
        return ToxicityModel(np.zeros(1, np.uint64), np.zeros(1), _log_odds(toxic, clean) if totals[1] else -30.0)
    keys = telling["gram"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    keys, ratios = keys[order], telling["ratio"].to_numpy()[order]

    @F.pandas_udf("array<int>")
    def contained(texts: pd.Series) -> pd.Series:
        find = Features(keys)
        return pd.Series([find(text).astype(np.int32) for text in texts])

    rows = sample.select("toxic", contained("text").alias("features")).toPandas()
    weights, bias = fit([np.asarray(f, np.int64) for f in rows["features"]], rows["toxic"].to_numpy(float), ratios)
    return ToxicityModel(keys, weights, bias)


def _log_odds(toxic: int, clean: int) -> float:
    return float(np.log(toxic / clean))


def score(df: DataFrame, model: ToxicityModel, *, text_col: str = "text", score_col: str = "toxicity") -> DataFrame:
    """``df`` with ``score_col``, the probability that a text is toxic.

    Null and empty texts hold no n-gram and get the probability of a text
    without features.  An existing column ``score_col`` is replaced.
    """

    @F.pandas_udf("double")
    def toxicity(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(list(texts)))

    return df.withColumn(score_col, toxicity(F.col(f"`{text_col}`")))
