"""Token counts by greedy longest match, without building the tokens.

A word is cut into pieces by taking the longest vocabulary entry at each point.
The vocabulary is a trie.  Where a word leaves the trie, a failure link leads to
the node for what remains after the longest matches so far, and a precomputed
number says how many pieces these matches were.  Each byte is read once, so the
time is linear in the word's length whatever the vocabulary.

Pieces at the start of a word carry a leading space in the vocabulary; a word
that no sequence of pieces covers counts as one unknown token.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterable
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchflow.llm.bpe import byte_letters

#: Words whose counts a Python worker keeps, and the longest such word.
CACHE_WORDS = 500_000
CACHE_LENGTH = 64


class PieceCounter(dict):
    """Number of pieces by word (text without white space)."""

    def __init__(self, vocabulary: Iterable[bytes]):
        super().__init__()
        #: node << 8 | byte -> node; the root is 0.
        self.step: dict[int, int] = {}
        ends = [False]
        for entry in vocabulary:
            node = 0
            for byte in entry:
                node = self.step.setdefault(node << 8 | byte, len(ends))
                if node == len(ends):
                    ends.append(False)
            ends[node] = bool(entry)
        self.link: list[int | None] = [None] * len(ends)
        self.popped = [0] * len(ends)
        self._add_links(ends)

    def _add_links(self, ends: list[bool]) -> None:
        children: list[list[tuple[int, int]]] = [[] for _ in ends]
        for key, child in self.step.items():
            children[key >> 8].append((key & 255, child))
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for byte, node in children[parent]:
                queue.append(node)
                if ends[node]:  # the whole string is one piece, nothing remains
                    self.link[node], self.popped[node] = 0, 1
                    continue
                rest, count = self.link[parent], self.popped[parent]
                while rest is not None and rest << 8 | byte not in self.step:
                    count += self.popped[rest]
                    rest = self.link[rest]
                if rest is not None:
                    self.link[node], self.popped[node] = self.step[rest << 8 | byte], count

    def count(self, word: bytes) -> int:
        """Pieces of ``word``, or 1 if it can't be covered."""
        node, total = 0, 0
        step, link, popped = self.step.get, self.link, self.popped
        for byte in word:
            while (after := step(node << 8 | byte)) is None:
                if link[node] is None:
                    return 1
                total += popped[node]
                node = link[node]
            node = after
        while node:
            if link[node] is None:
                return 1
            total += popped[node]
            node = link[node]
        return total

    def __missing__(self, word: str) -> int:
        count = self.count(b" " + word.encode("utf-8", "replace"))
        if len(word) <= CACHE_LENGTH:
            if len(self) >= CACHE_WORDS:
                self.clear()
            self[word] = count
        return count


def read_vocabulary(tokenizer_json: str) -> list[bytes]:
    """The entries of a byte-level tokenizer file, without special tokens."""
    spec, letters = json.loads(tokenizer_json), byte_letters()
    special = {t["content"] for t in spec["added_tokens"]}
    return [bytes(letters[c] for c in entry) for entry in spec["model"]["vocab"] if entry not in special]


@lru_cache(maxsize=2)
def counter(tokenizer_json: str) -> PieceCounter:
    """The counter for a tokenizer file's content, built once per Python worker."""
    return PieceCounter(read_vocabulary(tokenizer_json))


def count_pieces(df: DataFrame, tokenizer_json: str, *, text_col: str = "text", count_col: str = "pieces") -> DataFrame:
    """``df`` with ``count_col``, the greedy word-piece length of each text.

    Null, empty and blank texts have length 0.  An existing column
    ``count_col`` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(tokenizer_json)

    @F.pandas_udf("bigint")
    def lengths(texts: pd.Series) -> pd.Series:
        of_word = counter(shared.value).__getitem__
        return pd.Series([sum(map(of_word, text.split())) if text else 0 for text in texts])

    return df.withColumn(count_col, lengths(F.col(f"`{text_col}`")))
