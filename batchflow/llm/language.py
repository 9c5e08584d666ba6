"""Language identification with averaged subword embeddings.

A text is the average of the embeddings of its subwords (lower-cased byte
n-grams, hashed to a fixed number of buckets), followed by a linear softmax
over the languages.  Both layers are trained together by stochastic gradient
descent on a bounded sample of labelled documents; a part of the sample that
training does not see calibrates the probabilities (temperature) and sets the
confidence below which a text is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Hash buckets for subwords, and the subwords' lengths in bytes.
BUCKETS = 8_192
LENGTHS = (1, 2, 3, 4)

#: Labelled documents to train on, about, as many of each language (chosen by a
#: hash of the id).
SAMPLE = 3_000

#: What a text without letters is said to be.
NO_LANGUAGE = "und"

_LETTER = regex.compile(r"\p{L}")


@dataclass
class LanguageModel:
    """``weights`` (buckets x languages) is the product of both layers."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    threshold: float

    def scores(self, texts: list[str]) -> np.ndarray:
        """Probability of each language for each text."""
        return _softmax(subword_shares(texts) @ self.weights + self.bias)


def subword_shares(texts: list[str]) -> np.ndarray:
    """Share of each bucket among a text's subwords: texts x buckets."""
    shares = np.zeros((len(texts), BUCKETS), np.float32)
    for row, text in zip(shares, texts, strict=True):
        # Spaces around the text let subwords mark where words begin and end.
        data = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8)
        grams = np.zeros(len(data), np.uint32)
        for length in range(1, max(LENGTHS) + 1):
            if len(data) < length:
                break
            # Each longer subword's hash extends that of the one before it.
            grams = grams[: len(data) - length + 1] * np.uint32(0x01000193) + data[length - 1 :] + np.uint32(length)
            if length in LENGTHS:
                row += np.bincount((grams * np.uint32(0x9E3779B1)) >> np.uint32(19), minlength=BUCKETS)
        row /= row.sum()
    return shares


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp / exp.sum(axis=1, keepdims=True)


def fit(
    texts: list[str], languages: list[str], *, size: int = 16, epochs: int = 12, max_lost: float = 0.001, seed: int = 0
) -> LanguageModel:
    """Train on labelled texts; every fifth text calibrates only.

    A text is rejected if its best probability is below the threshold: the
    value that loses at most ``max_lost`` of the rightly recognised texts, and
    never more than 0.5.
    """
    names = sorted(set(languages))
    labels = np.searchsorted(names, languages)
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(texts))
    held, train = order[::5], np.delete(order, np.s_[::5])
    if not len(train):
        train = held
    shares = subword_shares(texts)
    embeddings = rng.normal(0, 0.1, (BUCKETS, size)).astype(np.float32)
    softmax = np.zeros((size, len(names)), np.float32)
    bias = np.zeros(len(names), np.float32)
    batches = [train[i : i + 32] for i in range(0, len(train), 32)]
    # Averages of many embeddings are short vectors; the rate makes up for it.
    for epoch in range(epochs):
        rate = 20.0 * (1 - epoch / epochs)
        for k in rng.permutation(len(batches)):
            x = shares[batches[k]]
            hidden = x @ embeddings
            error = _softmax(hidden @ softmax + bias)
            error[np.arange(len(x)), labels[batches[k]]] -= 1
            error /= len(x)
            back = error @ softmax.T
            softmax -= 0.2 * rate * hidden.T @ error
            bias -= 0.01 * rate * error.sum(axis=0)
            embeddings -= rate * x.T @ back
    logits, truth = shares[held] @ embeddings @ softmax + bias, labels[held]
    sharpness = min(
        np.geomspace(0.1, 10, 41),
        key=lambda s: -np.log(_softmax(s * logits)[np.arange(len(truth)), truth] + 1e-12).mean(),
    )
    scores = _softmax(sharpness * logits)
    right = scores.max(axis=1)[scores.argmax(axis=1) == truth]
    threshold = min(0.5, float(np.quantile(right, max_lost))) if len(right) else 0.0
    return LanguageModel(names, (embeddings @ softmax * sharpness).astype(np.float32), bias * sharpness, threshold)


def _parts(items: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (items[i : i + size] for i in range(0, len(items), size))


def train(docs: DataFrame, learn_from: Column, *, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel | None:
    """A model from the rows of ``docs`` where ``learn_from`` holds, about
    ``SAMPLE`` in all; None without labelled texts."""
    labelled = docs.select(
        F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"), F.col(f"`{lang_col}`").alias("lang"), learn_from.alias("learn")
    ).where("learn AND lang IS NOT NULL AND text IS NOT NULL")
    counts = labelled.groupBy("lang").count()
    counts = counts.withColumn("languages", F.count("*").over(Window.partitionBy()))
    share = F.pmod(F.xxhash64("id"), F.lit(1_000_003)) / 1_000_003
    chosen = (
        labelled.join(F.broadcast(counts), "lang")  # one row per language
        .where(share < SAMPLE / F.col("languages") / F.col("count"))
        .select("id", "lang", "text")
    )
    rows = sorted(chosen.limit(2 * SAMPLE).collect(), key=lambda r: (str(r["id"]), r["text"]))
    return fit([r["text"] for r in rows], [r["lang"] for r in rows]) if rows else None


def identify(df: DataFrame, model: LanguageModel | None, *, text_col: str = "text") -> DataFrame:
    """``df`` with ``lang_pred``, ``lang_score`` and ``lang_rejected``.

    Null, empty and letterless texts are 'und' with score 0 and are rejected;
    so is every text if there is no model.  Other texts get the likeliest
    language and are rejected if its score is below the model's threshold.
    Existing columns with one of the three names are replaced.
    """

    @F.pandas_udf("lang_pred string, lang_score double, lang_rejected boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        names = np.full(len(texts), NO_LANGUAGE, object)
        best = np.zeros(len(texts))
        lettered = np.array([i for i, t in enumerate(texts) if t and _LETTER.search(t)], int)
        if model is not None:
            for part in _parts(lettered, 256):
                scores = model.scores([texts.iloc[i] for i in part])
                names[part] = np.array(model.languages, object)[scores.argmax(axis=1)]
                best[part] = np.minimum(scores.max(axis=1), 1.0)
        rejected = (names == NO_LANGUAGE) | (best < (model.threshold if model else 1.0))
        return pd.DataFrame({"lang_pred": names, "lang_score": best, "lang_rejected": rejected})

    new = ("lang_pred", "lang_score", "lang_rejected")
    kept = [f"`{c}`" for c in df.columns if c not in new]
    return df.select(*kept, predict(F.col(f"`{text_col}`")).alias("lang_found_")).select(*kept, "lang_found_.*")
