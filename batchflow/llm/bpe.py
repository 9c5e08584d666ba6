"""Byte-level BPE encoding and decoding with forced boundaries.

A merge only ever joins bytes that stand together in some vocabulary token.  A
pair of neighbouring bytes found inside no token is therefore a certain cut:
no merge can cross it.  Texts are split by the tokenizer's own pattern and then
at all certain cuts; each fragment is encoded on its own and the ids are
concatenated.  Fragments stay short even in texts without any white space, and
recurring ones are answered from a bounded cache.

The tokenizer is read from the JSON file of a byte-level BPE model (vocabulary,
merges and added tokens).
"""

from __future__ import annotations

import heapq
import json
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Contractions, letters, digits, other signs (each with an optional leading
#: space) and white space, as byte-level BPE models split their input.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Cached pieces per Python worker, and the longest piece that is cached.
CACHE_PIECES = 400_000
CACHE_LENGTH = 64

#: Fragments above this many bytes are merged with a queue.
LONG_FRAGMENT = 256


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in vocabulary files: printable Latin-1
    characters for themselves, the others from U+0100 on in byte order."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _token_bytes(spec: dict) -> dict[int, bytes]:
    """The bytes of every token that is no added one, by id."""
    letters, added = byte_letters(), {t["content"] for t in spec["added_tokens"]}
    return {i: bytes(letters[c] for c in token) for token, i in spec["model"]["vocab"].items() if token not in added}


def token_table(tokenizer_json: str) -> pa.Array:
    """The bytes of all tokens, in the order of their ids."""
    spec = json.loads(tokenizer_json)
    tokens = _token_bytes(spec) | {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
    return pa.array([tokens.get(i, b"") for i in range(max(tokens) + 1)], pa.large_binary())


def join_tokens(tokens: pa.Array, ids: pa.ListArray) -> pa.Array:
    """The texts of lists of ids; bytes that are not UTF-8 become U+FFFD."""
    # The bytes of all tokens in a row; each text is a part of them.
    _, bounds, data = tokens.take(ids.values).buffers()
    ends = np.frombuffer(bounds, np.int64)[ids.offsets.to_numpy()]
    whole = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(ends), data])
    try:
        texts = whole.cast(pa.large_string())
    except pa.ArrowInvalid:
        texts = pa.array([text.as_py().decode("utf-8", "replace") for text in whole], pa.large_string())
    return pc.if_else(ids.is_null(), pa.scalar(None, pa.large_string()), texts).cast(pa.string())


class BytePairCodec:
    """Encoder for one tokenizer file's content."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        letters = byte_letters()
        vocab = spec["model"]["vocab"]
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.byte_ids = {b: vocab[c] for c, b in letters.items()}
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.ranks = {(vocab[left], vocab[right]): rank for rank, (left, right) in enumerate(merges)}
        self.merged = [vocab[left + right] for left, right in merges]
        self.inside = bytearray(65_536)
        for value in _token_bytes(spec).values():
            for a, b in zip(value, value[1:], strict=False):
                self.inside[a << 8 | b] = 1
        self.added = {token: np.array([i], np.int32).tobytes() for token, i in added.items()}
        self.added_pattern = regex.compile("(" + "|".join(map(regex.escape, added)) + ")") if added else None
        self.pattern = regex.compile(PATTERN)
        self.cache = _Pieces(self)

    def fragments(self, piece: bytes) -> Iterator[bytes]:
        """``piece`` split at its certain cuts."""
        start, inside = 0, self.inside
        for i in range(1, len(piece)):
            if not inside[piece[i - 1] << 8 | piece[i]]:
                yield piece[start:i]
                start = i
        yield piece[start:]

    def merge(self, fragment: bytes) -> list[int]:
        """Ids of one fragment: the lowest-ranked pair is merged first, the
        leftmost of equal ones."""
        ids = [self.byte_ids[b] for b in fragment]
        if len(ids) > LONG_FRAGMENT:
            return self.merge_long(ids)
        rank, merged, never = self.ranks.get, self.merged, len(self.merged)
        ranks = [rank(pair, never) for pair in zip(ids, ids[1:], strict=False)]
        while ranks and (best := min(ranks)) < never:
            i = ranks.index(best)
            ids[i : i + 2] = [merged[best]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank((ids[i - 1], ids[i]), never)
            if i < len(ranks):
                ranks[i] = rank((ids[i], ids[i + 1]), never)
        return ids

    def merge_long(self, ids: list[int]) -> list[int]:
        """The same with a queue of pairs, for fragments of any length."""
        n, ranks, merged = len(ids), self.ranks, self.merged
        following = list(range(1, n + 1))
        previous = list(range(-1, n - 1))
        queue = [(ranks[pair], i, *pair) for i, pair in enumerate(zip(ids, ids[1:], strict=False)) if pair in ranks]
        heapq.heapify(queue)
        while queue:
            best, i, left, right = heapq.heappop(queue)
            j = following[i]
            if ids[i] != left or j >= n or ids[j] != right:
                continue  # one of the two has been merged meanwhile
            ids[i], ids[j] = merged[best], -1
            following[i] = after = following[j]
            if after < n:
                previous[after] = i
            for a, b in ((previous[i], i), (i, after)):
                if a >= 0 and b < n and (ids[a], ids[b]) in ranks:
                    heapq.heappush(queue, (ranks[ids[a], ids[b]], a, ids[a], ids[b]))
        return [i for i in ids if i >= 0]

    def encode_piece(self, piece: str) -> bytes:
        ids = [i for fragment in self.fragments(piece.encode()) for i in self.merge(fragment)]
        return array("i", ids).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as packed 32-bit integers."""
        find, ids_of = self.pattern.findall, self.cache.__getitem__
        if self.added_pattern is None or not self.added_pattern.search(text):
            return b"".join(map(ids_of, find(text)))
        parts = self.added_pattern.split(text)
        return b"".join(self.added.get(part) or b"".join(map(ids_of, find(part))) for part in parts)


class _Pieces(dict):
    """Packed ids by piece; emptied when full."""

    def __init__(self, codec: BytePairCodec):
        super().__init__()
        self.codec = codec

    def __missing__(self, piece: str) -> bytes:
        ids = self.codec.encode_piece(piece)
        if len(piece) <= CACHE_LENGTH:
            if len(self) >= CACHE_PIECES:
                self.clear()
            self[piece] = ids
        return ids


@lru_cache(maxsize=2)
def codec(tokenizer_json: str) -> BytePairCodec:
    """The codec for a tokenizer file's content, built once per Python worker."""
    return BytePairCodec(tokenizer_json)


def read_tokenizer(path: str) -> str:
    """The content of a tokenizer file, to be sent to the executors."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def _encode_column(own: BytePairCodec, texts: pa.Array) -> pa.ListArray:
    """The ids of each text; null counts as empty."""
    packed = [own.encode(text) if text else b"" for text in _values(texts)]
    ends = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), np.int32)))


_IDS = T.ArrayType(T.IntegerType())


def encode_texts(df: DataFrame, tokenizer_json: str, *, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """``df`` with ``text_col`` replaced by ``ids_col``, its token ids.

    Null counts as empty and gives an empty list.  Special tokens written out
    in a text get their own id, as the tokenizer file declares them.  Other
    columns pass through; one named ``ids_col`` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode(batch: pa.RecordBatch) -> list[pa.Array]:
        return [_encode_column(codec(shared.value), batch.column(text_col))]

    return _mapped(df, encode, [text_col], {ids_col: _IDS})


def decode_ids(df: DataFrame, tokenizer_json: str, *, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """``df`` with ``text_col`` added, the text that ``ids_col`` stands for.

    Null ids give null.  Special tokens are written out.
    """
    shared = df.sparkSession.sparkContext.broadcast(token_table(tokenizer_json))

    def decode(batch: pa.RecordBatch) -> list[pa.Array]:
        return [join_tokens(shared.value, batch.column(ids_col))]

    return _mapped(df, decode, [], {text_col: T.StringType()})


def encode_and_decode(df: DataFrame, tokenizer_json: str, *, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """The outcome of :func:`encode_texts` and :func:`decode_ids` in one step, which
    needs one Python process instead of two for each task."""
    shared = df.sparkSession.sparkContext.broadcast((tokenizer_json, token_table(tokenizer_json)))

    def both(batch: pa.RecordBatch) -> list[pa.Array]:
        ids = _encode_column(codec(shared.value[0]), batch.column(text_col))
        return [ids, join_tokens(shared.value[1], ids)]

    return _mapped(df, both, [text_col], {ids_col: _IDS, text_col: T.StringType()})


def _mapped(
    df: DataFrame, step: Callable[[pa.RecordBatch], list[pa.Array]], used: list[str], added: dict[str, T.DataType]
) -> DataFrame:
    """``df`` without the columns ``used`` and with those that ``step`` makes."""
    keep = [f for f in df.schema.fields if f.name not in used and f.name not in added]
    names = [*(f.name for f in keep), *added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in keep), *step(batch)], names=names)

    schema = T.StructType([*keep, *(T.StructField(name, kind) for name, kind in added.items())])
    return df.mapInArrow(run, schema)


def _values(column: pa.Array) -> Iterator:
    """Python values one by one, so that only one document is unpacked at a time."""
    return (value.as_py() for value in column)
