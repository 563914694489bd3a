"""Byte-pair encoding and decoding of whole texts, equal to the tokenizer's own.

A long text is cut in half again and again; the pieces are encoded side by side
and joined pairwise in a tree. A join encodes a window around the cut and widens
it until it agrees with a whole token on either side. A byte-pair encoding is
right wherever each pair of neighbours is, so the joined tokens are those of the
whole text.

Where white space always separates tokens, pieces are encoded word by word, and each
worker remembers the words it has met.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Encoding, Tokenizer

from supportlens.llm.words import sliced

MOST_WORDS = 400_000  # remembered by a worker
PIECE = 1 << 14  # characters that are encoded at once
_WINDOW = 32
_PIECES_AT_ONCE = 64
_EDGE_WORDS = 20
_LONG_WORD = 200  # bytes; pieces with longer words are encoded whole


@lru_cache(maxsize=2)
def load_tokenizer(file: str) -> Tokenizer:
    """The tokenizer of a ``tokenizers`` file, without truncation and padding."""
    tokenizer = Tokenizer.from_file(file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class Encoded(NamedTuple):
    """Token ids and the places in the text where each token begins and ends."""

    ids: np.ndarray
    begins: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, found: Encoding) -> Encoded:
        places = np.array(found.offsets, "<i4").reshape(-1, 2)
        return cls(np.array(found.ids, "<u4"), places[:, 0], places[:, 1])

    def moved(self, by: int) -> Encoded:
        return Encoded(self.ids, self.begins + by, self.ends + by)

    def part(self, first: int, last: int | None = None) -> Encoded:
        return Encoded(*(x[first:last] for x in self))


def _encode_all(tokenizer: Tokenizer, texts: list[str], threads: bool) -> list[Encoding]:
    """Encode the texts, side by side if ``threads``.

    Threads pay for the pieces of one long text only: other tasks use the cores.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "true" if threads else "false"
    return tokenizer.encode_batch(texts, add_special_tokens=False)


def _agreed(a: Encoded, b: Encoded, begin: int, end: int) -> list[tuple[int, int]]:
    """Places in ``a`` and ``b`` of the tokens between ``begin`` and ``end`` that are the same in both.

    Tokens that share a character with another one don't count, as they can't be told apart.
    """

    def whole(x: Encoded) -> dict[tuple[int, int, int], int]:
        first, last = np.searchsorted(x.begins, [begin, end])
        inner = x.part(max(0, first - 1), last + 1)
        apart = np.concatenate([[True], inner.begins[1:] >= inner.ends[:-1], [True]])
        kept = np.flatnonzero(apart[1:] & apart[:-1] & (inner.begins >= begin) & (inner.ends <= end))
        rows = zip(*(column[kept].tolist() for column in inner), strict=True)
        return dict(zip(rows, (kept + max(0, first - 1)).tolist(), strict=True))

    others = whole(b)
    return [(i, others[token]) for token, i in whole(a).items() if token in others]


def join_encoded(tokenizer: Tokenizer, text: str, left: Encoded, right: Encoded, bounds: tuple[int, int, int]) -> Encoded:
    """The encoding of ``text`` from ``bounds[0]`` to ``bounds[2]``, from those before and after ``bounds[1]``."""
    start, cut, stop = bounds
    width, margin = _WINDOW, _WINDOW // 4  # tokens at the window's edges may be cut
    while True:
        begin, end = max(start, cut - width), min(stop, cut + width)
        middle = Encoded.of(tokenizer.encode(text[begin:end], add_special_tokens=False)).moved(begin)
        before = _agreed(left, middle, begin + margin, cut - margin) if begin > start else [(0, 0)]
        after = _agreed(middle, right, cut + margin, end - margin) if end < stop else [(len(middle.ids), len(right.ids))]
        if before and after:
            (k, i), (j, m) = before[-1], after[0]
            parts = left.part(0, k), middle.part(i, j), right.part(m)
            return Encoded(*map(np.concatenate, zip(*parts, strict=True)))
        width *= 2


def halves(text: str, size: int = PIECE) -> list[str]:
    """The text cut in half until no piece is longer than ``size``.

    No cut separates characters that Unicode composition may join.
    """
    if len(text) <= size:
        return [text]
    cut = len(text) // 2
    while cut < len(text) and (unicodedata.combining(text[cut]) or not unicodedata.is_normalized("NFC", text[cut])):
        cut += 1
    hangul = lambda c: "ᄀ" <= c <= "ᇿ" or "가" <= c <= "퟿"
    while cut < len(text) and hangul(text[cut]) and hangul(text[cut - 1]):
        cut += 1
    return [text] if cut >= len(text) else halves(text[:cut], size) + halves(text[cut:], size)


def encode_pieces(tokenizer: Tokenizer, pieces: list[str]) -> Iterator[Encoded]:
    """The tokens of each piece of a long text, with their places in the piece."""
    for first in range(0, len(pieces), _PIECES_AT_ONCE):
        some = pieces[first : first + _PIECES_AT_ONCE]
        yield from map(Encoded.of, _encode_all(tokenizer, some, threads=len(some) > 1))


def join_pieces(tokenizer: Tokenizer, pieces: list[str], encoded: Iterable[Encoded]) -> np.ndarray:
    """Token ids of the whole text: neighbouring pieces are joined until one is left."""
    text = "".join(pieces)
    bounds = np.cumsum([0, *map(len, pieces)]).tolist()
    parts = [x.moved(begin) for x, begin in zip(encoded, bounds, strict=False)]
    while len(parts) > 1:
        joined = [
            join_encoded(tokenizer, text, parts[i], parts[i + 1], tuple(bounds[i : i + 3]))
            for i in range(0, len(parts) - 1, 2)
        ]
        parts = joined + parts[-1:] * (len(parts) % 2)
        bounds = [*bounds[:-1:2], bounds[-1]]
    return parts[0].ids


def splits_at_space(tokenizer: Tokenizer) -> bool:
    """Whether white space separates tokens and leaves no trace in them."""
    ids = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    return ids(" a\n b  c\t") == ids("a") + ids("b") + ids("c")


class TextEncoder:
    """Encodes texts, word by word if the tokenizer allows, and remembers words."""

    def __init__(self, file: str):
        self.tokenizer = load_tokenizer(file)
        self.by_word = splits_at_space(self.tokenizer)
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers."""
        split = [text.split() if self.by_word and len(text) <= PIECE else None for text in texts]
        long = {i: self._encode_long(texts[i].decode()) for i, words in enumerate(split) if words is None}
        self._learn({w for words in split if words for w in words})
        return [long[i] if words is None else b"".join(map(self.known.__getitem__, words)) for i, words in enumerate(split)]

    def _encode_long(self, text: str) -> bytes:
        pieces = halves(text)
        split = [piece.encode().split() if self.by_word else [] for piece in pieces]
        if all(words and max(map(len, words)) <= _LONG_WORD for words in split):
            encoded = map(self._encode_words, pieces, split)
        else:
            encoded = encode_pieces(self.tokenizer, pieces)
        return join_pieces(self.tokenizer, pieces, encoded).tobytes()

    def _encode_words(self, piece: str, words: list[bytes]) -> Encoded:
        """The tokens of a piece. Those near its ends have their own places, others that of their word."""
        self._learn(set(words))
        found = [self.known[w] for w in words]
        letters = np.frombuffer(piece.encode("utf-32-le"), "<u4")
        inside = np.concatenate([[False], (letters != 32) & ((letters < 9) | (letters > 13)), [False]])
        changes = np.flatnonzero(inside[1:] != inside[:-1])
        spans = changes.reshape(-1, 2)
        places = np.repeat(spans, [len(x) // 4 for x in found], axis=0)
        for edge in (slice(None, _EDGE_WORDS), slice(-_EDGE_WORDS, None)):
            begin, end = spans[edge][0, 0], spans[edge][-1, 1]
            own = self.tokenizer.encode(piece[begin:end], add_special_tokens=False).offsets
            near = places[: len(own)] if edge.start is None else places[len(places) - len(own) :]
            near[:] = np.reshape(own, (-1, 2)) + begin
        return Encoded(np.frombuffer(b"".join(found), "<u4"), places[:, 0], places[:, 1])

    def _learn(self, words: set[bytes]) -> None:
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > MOST_WORDS:
            self.known.clear()
            new = list(words)
        found = _encode_all(self.tokenizer, [w.decode() for w in new], threads=False)
        self.known.update((word, np.array(x.ids, "<u4").tobytes()) for word, x in zip(new, found, strict=True))


def encode_texts(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``ids`` of every row: the token ids as packed little-endian 32-bit numbers.

    The ids are those of the tokenizer without added start and end marks, over the
    whole text; marks written in the text count as such. A null text is empty and
    has no ids; repeated rows are encoded each by itself. Other columns are ignored.
    Each worker opens ``tokenizer_file``.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer_file)
        for batch in sliced(batches, "text"):
            texts = batch.column("text").cast(pa.large_binary()).fill_null(b"").to_pylist()
            yield pa.record_batch({"key": batch.column("key"), "ids": pa.array(encoder.encode(texts), pa.binary())})

    rows = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(encode, "key bigint, ids binary").withColumnRenamed("key", key)


def decode_ids(encoded: DataFrame, tokenizer_file: str, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """``key``, ``ids`` and the ``decoded`` text of packed token ids; null ids give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_file)
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # other tasks use the cores
        for batch in batches:
            for first in range(0, batch.num_rows, 200):
                part = batch.slice(first, 200)
                lists = [np.frombuffer(x or b"", "<u4").tolist() for x in part.column("ids").to_pylist()]
                texts = tokenizer.decode_batch(lists, skip_special_tokens=False)
                yield pa.record_batch({"key": part.column("key"), "ids": part.column("ids"), "decoded": pa.array(texts, pa.string())})

    rows = encoded.select(F.col(key).cast("bigint").alias("key"), F.col(ids).alias("ids"))
    return rows.mapInArrow(decode, "key bigint, ids binary, decoded string").withColumnRenamed("key", key)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of every document, with checksums of its ids and of their text.

    The vocabulary is ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR`` names.
    """
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = encode_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), file)
    return decode_ids(encoded, file).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
