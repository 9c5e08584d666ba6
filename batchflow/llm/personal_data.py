"""Personal data in texts: fixed patterns, extended by a skip-chain random field.

Patterns find email addresses, IP addresses, card numbers and phone numbers.  A
conditional random field then labels the words that may belong to further mentions.
Its words are linked to their neighbours and, across any distance, to the last similar
word of the document, so that a number known from one place is also recognised where
it is written in another way.  What the patterns found is given to the field as fact;
messages passed along all links spread it.

Every kind has a digit or an at sign.  Words without either can carry no label, so they
cut the chain and only appear as features of their neighbours.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KINDS = ("email", "ip", "card", "phone")
OTHER = len(KINDS)

#: About how many documents the field learns from, and the words that each may have.
SAMPLE, MOST_WORDS = 20_000, 200

#: Probability that one word of a further mention must reach.
CONFIDENCE = 0.9

#: Rounds of message passing, and the share of a message that is kept in each.
PASSES, DAMPING = 20, 0.3

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Only the start of a run of digits can start an address: later ones fail alike.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*")
_NOT_DIGIT = re.compile(r"[^0-9]+")

Span = tuple[int, int, int]  # start, kind, end


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from their at signs outwards, in time linear in the text."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(end, at + 1))


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find, by start and kind."""
    found = [(start, 0, end) for start, end in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(_is_byte(p) for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = _NOT_DIGIT.sub("", m[0])
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((m.start(), 2, m.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return sorted(found)


def _is_byte(digits: str) -> bool:
    digits = digits.lstrip("0")
    return len(digits) < 3 or len(digits) == 3 and digits <= "255"


# -- the random field --------------------------------------------------------

#: Features per word, and values that each is hashed to.
_FEATURES, _VALUES = 7, 2_048


def _shape(word: str) -> str:
    return re.sub(r"[0-9]+", "9", re.sub(r"[^\W\d_]+", "a", word[:60]))


def _describe(text: str, start: int, end: int) -> list[int]:
    """Hashed features of one word."""
    word = text[start : min(end, start + 100)]
    before = text[max(0, start - 40) : start].split()[-1:] or [""]
    after = text[end : end + 40].split()[:1] or [""]
    digits = _NOT_DIGIT.sub("", word)
    check = 14 <= len(digits) <= 19 and passes_luhn(digits)
    facts = (_shape(word), f"{min(len(digits), 20)} {'@' in word} {check}", word[0] + word[-1], before[0].lower(), after[0].lower())
    facts += (_shape(before[0]), _shape(after[0]))
    return [k * _VALUES + crc32(fact.encode("utf-8", "replace")) % _VALUES for k, fact in enumerate(facts)]


def _likeness(word: str) -> str:
    """Words with the same outcome count as similar; short ones have none."""
    digits = _NOT_DIGIT.sub("", word)
    return digits[-7:] if len(digits) >= 7 else re.sub(r"^\W+|\W+$", "", word).lower() if len(word) > 3 else ""


@dataclass
class Words:
    """The words of one document that may be personal data.

    ``near`` and ``similar`` give for each the place of the word before it, if they
    stand side by side, and of the last similar word; -1 if there is none.
    ``labels`` are the kinds that patterns found, else ``OTHER``.
    """

    bounds: np.ndarray
    features: np.ndarray
    near: np.ndarray
    similar: np.ndarray
    labels: np.ndarray


def find_words(text: str, spans: list[Span]) -> Words:
    bounds = [m.span() for m in _WORD.finditer(text)]
    last: dict[str, int] = {}
    near, similar, labels, span = [], [], [], 0
    for i, (start, end) in enumerate(bounds):
        near.append(i - 1 if i and text[bounds[i - 1][1] : start].isspace() else -1)
        key = _likeness(text[start:end])
        similar.append(last.get(key, -1) if key else -1)
        last[key] = i
        while span < len(spans) and spans[span][2] <= start:
            span += 1
        labels.append(spans[span][1] if span < len(spans) and spans[span][0] < end else OTHER)
    features = np.array([_describe(text, *b) for b in bounds], np.int64).reshape(-1, _FEATURES)
    return Words(np.array(bounds, np.int64).reshape(-1, 2), features, *(np.array(x, np.int64) for x in (near, similar, labels)))


def _links(documents: list[Words]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links of all documents in both directions: from, to, and 0 for the next word,
    1 for the one before and 2 for a similar one.  The two directions of a link stand
    as far apart as there are links."""
    first = np.cumsum([0, *(len(d.near) for d in documents)])
    found = []
    for kind, name in ((0, "near"), (2, "similar")):
        before = np.concatenate([np.where(getattr(d, name) >= 0, getattr(d, name) + at, -1) for d, at in zip(documents, first, strict=False)])
        here = np.flatnonzero(before >= 0)
        found.append((before[here], here, np.full(len(here), kind)))
    left, right, kind = (np.concatenate(x) for x in zip(*found, strict=True))
    return np.append(left, right), np.append(right, left), np.append(kind, np.where(kind == 0, 1, 2))


def _normal(scores: np.ndarray) -> np.ndarray:
    """Log-probabilities along the last axis."""
    scores = scores - scores.max(axis=-1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=-1, keepdims=True))


@dataclass
class PersonalDataField:
    """``weights`` of each feature for each label, and how well labels go together on
    neighbouring (``near``, earlier word first) and on ``similar`` words."""

    weights: np.ndarray
    near: np.ndarray
    similar: np.ndarray

    def probabilities(self, documents: list[Words]) -> np.ndarray:
        """Probability of each label for all words, by loopy message passing."""
        source, target, kind = _links(documents)
        fit = np.stack([self.near, self.near.T, self.similar])[kind]
        labels = np.concatenate([d.labels for d in documents])
        own = self.weights[np.concatenate([d.features for d in documents])].sum(axis=1)
        # The patterns' findings are facts.
        own = np.where((labels < OTHER)[:, None], np.where(labels[:, None] == np.arange(OTHER + 1), 0.0, -50.0), own)
        messages = np.zeros((len(source), OTHER + 1))
        for _ in range(PASSES):
            belief = own + _sum_at(target, messages, len(own))
            without = belief[source] - np.roll(messages, len(source) // 2, axis=0)
            highest = without.max(axis=1, keepdims=True)
            sent = np.log(np.einsum("ea,eab->eb", np.exp(without - highest), np.exp(fit)))
            messages = DAMPING * messages + (1 - DAMPING) * _normal(sent)
        return np.exp(_normal(own + _sum_at(target, messages, len(own))))


def _sum_at(target: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    return np.stack([np.bincount(target, column, size) for column in rows.T], axis=1)


def _labelled(labels: np.ndarray, source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """False for words without a finding that are linked, over any number of similar
    words, to one with a finding."""
    reached = labels < OTHER
    while (further := reached[source] & ~reached[target]).any():
        reached[target[further]] = True
    return ~reached | (labels < OTHER)


def fit(documents: list[Words], *, penalty: float = 1e-3, steps: int = 200) -> PersonalDataField:
    """A field that explains each word's label by its features and the labels of the
    words linked to it (pseudo-likelihood), by Adam steps.

    A word that no pattern covers but that resembles one in a finding may well be a
    further mention.  Its label is unknown, so nothing is learned from it."""
    source, target, kind = _links(documents)
    labels = np.concatenate([d.labels for d in documents])
    known = _labelled(labels, source[kind == 2], target[kind == 2])
    both = known[source] & known[target]
    source, target, kind = source[both], target[both], kind[both]
    features = np.concatenate([d.features for d in documents])
    wanted = np.eye(OTHER + 1)[labels]
    sizes = [(_FEATURES * _VALUES, OTHER + 1), (3, OTHER + 1, OTHER + 1)]
    values = [np.zeros(s) for s in sizes]
    mean, spread = ([np.zeros(s) for s in sizes] for _ in range(2))
    for step in range(1, steps + 1):
        weights, fits = values
        scores = weights[features].sum(axis=1) + _sum_at(target, fits[kind, labels[source]], len(labels))
        error = (np.exp(_normal(scores)) - wanted) * known[:, None] / len(labels)
        of_features = np.stack([np.bincount(features.ravel(), np.repeat(e, _FEATURES), sizes[0][0]) for e in error.T], axis=1)
        of_links = np.zeros(sizes[1])
        np.add.at(of_links, (kind, labels[source]), error[target])
        # Both directions of a link share their parameters.
        of_links = np.stack([of_links[0] + of_links[1].T, of_links[1] + of_links[0].T, of_links[2] + of_links[2].T])
        for i, slope in enumerate((of_features, of_links)):
            slope = slope + penalty * values[i] / len(labels)
            mean[i] += 0.1 * (slope - mean[i])
            spread[i] += 0.01 * (slope**2 - spread[i])
            values[i] = values[i] - 0.05 * (mean[i] / (1 - 0.9**step)) / (np.sqrt(spread[i] / (1 - 0.99**step)) + 1e-8)
    weights, fits = values
    return PersonalDataField(weights, fits[0], fits[2])


# -- on tables ---------------------------------------------------------------


def train(docs: DataFrame, *, text_col: str = "text", sample: int = SAMPLE) -> PersonalDataField:
    """A field that learns from the patterns' findings in about ``sample`` documents
    (chosen by a hash of their text) of those with a digit or an at sign.  Documents
    with more than ``MOST_WORDS`` such words are not chosen.

    Without any such document, the field finds nothing.
    """
    texts = docs.select(F.col(f"`{text_col}`").alias("text")).where(F.col("text").rlike("[0-9@]"))
    share = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003
    chosen = texts.where(share < sample / max(1, texts.count()))
    fields = ("bounds", "features", "near", "similar", "labels")

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [find_words(text, pattern_spans(text)) for text in batch["text"]]
            rows = [[getattr(w, f).ravel() for f in fields] for w in found if len(w.near) <= MOST_WORDS]
            yield pd.DataFrame(rows, columns=list(fields))

    rows = chosen.mapInPandas(describe, ", ".join(f"{f} array<bigint>" for f in fields)).limit(2 * sample).toPandas()
    documents = []
    for row in rows.itertuples(index=False):
        # Without Arrow, arrays arrive as lists.
        bounds, features, *rest = (np.asarray(values, np.int64) for values in row)
        documents.append(Words(bounds.reshape(-1, 2), features.reshape(-1, _FEATURES), *rest))
    if not documents:
        nothing = np.zeros((_FEATURES * _VALUES, OTHER + 1))
        nothing[:, OTHER] = 1
        return PersonalDataField(nothing, *np.zeros((2, OTHER + 1, OTHER + 1)))
    return fit(documents)


def further_spans(text: str, words: Words, chances: np.ndarray) -> list[Span]:
    """Mentions that only the field sees: neighbouring words that are likely of one
    kind, one of them with ``CONFIDENCE``.  Punctuation around them is left out."""
    best = chances[:, :OTHER].argmax(axis=1)
    chance = np.where(words.labels == OTHER, chances[np.arange(len(best)), best], 0)
    mentions: list[list[int]] = []
    for i in map(int, np.flatnonzero(chance >= 0.5)):
        if mentions and mentions[-1][-1] == words.near[i] and best[mentions[-1][-1]] == best[i]:
            mentions[-1].append(i)
        else:
            mentions.append([i])
    found = []
    for mention in mentions:
        if chance[mention].max() >= CONFIDENCE:
            start, end = int(words.bounds[mention[0], 0]), int(words.bounds[mention[-1], 1])
            before, after = re.match(r"[^\w+(]*", text[start:end]), re.search(r"[^\w)]*\Z", text[start:end])
            if before.end() < after.start():
                found.append((start + before.end(), int(best[mention[0]]), start + after.start()))
    return found


def find_personal_data(df: DataFrame, model: PersonalDataField, *, text_col: str = "text", spans_col: str = "spans") -> DataFrame:
    """``df`` with ``spans_col``: the ``kind``, ``start`` and ``end`` (in characters, end
    exclusive) of all personal data, and whether it is ``certain``, found by a pattern.
    Spans are ordered by start and kind.

    Null and empty texts have no spans.  An existing column ``spans_col`` is replaced.
    """
    span = T.StructType(
        [T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()), T.StructField("certain", T.BooleanType())]
    )

    @F.pandas_udf(T.ArrayType(span))
    def find(texts: pd.Series) -> pd.Series:
        texts = texts.fillna("").tolist()
        spans = [pattern_spans(text) for text in texts]
        words = {i: w for i, text in enumerate(texts) if len((w := find_words(text, spans[i])).near)}
        further: dict[int, list[Span]] = {}
        if words:
            chances = model.probabilities(list(words.values()))
            ends = np.cumsum([len(w.near) for w in words.values()])
            for (i, w), part in zip(words.items(), np.split(chances, ends[:-1]), strict=True):
                further[i] = further_spans(texts[i], w, part)
        return pd.Series(
            [
                [(KINDS[kind], start, end, certain) for start, kind, end, certain in sorted([(*s, True) for s in own] + [(*s, False) for s in further.get(i, [])])]
                for i, own in enumerate(spans)
            ]
        )

    return df.withColumn(spans_col, find(F.col(f"`{text_col}`")))


def written_out(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
