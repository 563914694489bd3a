"""Language-model scores from a weighted backoff automaton.

Every n-gram seen in training is a state; its arcs carry the smoothed
log-probability of the next word, and its failure arc carries the backoff
weight to the state of the next shorter context. Each word is read from the state
of the words before it: take the word's arc if the state has it, else pay the
failure arc and try again from there.

Smoothing is a Dirichlet prior: P(w | h) = (c(hw) + m P(w | h')) / (c(h) + m)
with h' one word shorter, down to P(w) = (c(w) + 0.5) / (N + 0.5 (V + 1)).

The model is never held in one place. Each block of texts gets the counts of
its own n-grams (see ``blocks``) and builds, for a few texts at a time, the part of
the automaton that they can reach, which gives the same scores as the whole.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supportlens.llm.blocks import BLOCK_BYTES, UNCOUNTED, in_blocks, with_totals
from supportlens.llm.words import mix, sliced, word_hashes

SCORES = (
    "key bigint, n_tokens bigint, n_known bigint, train_tokens bigint, "
    "base_score double, score double"
)
_START, _END = mix(np.array([1, 2], dtype=np.uint64))
_SLICE_BYTES = 2 << 20  # text of a block that is hashed or scored at a time
#: Marks uses in training texts while a block's n-grams are sorted.
_TRAINED = np.uint64(2)
#: Bits of the hash of two or more words; single words keep all but the lowest two.
#: Of ten billion n-grams, about a thousand share their count with another one.
_HASH_BITS = ~np.uint64(0xFF)


def _sequences(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of start mark, words and end mark of every text, and the bounds of texts."""
    parts, sizes = [], []
    for chunk in texts.chunks:
        for first in range(0, len(chunk), 512):
            words, bounds = word_hashes(chunk.slice(first, 512))
            parts.append(np.insert(words, np.repeat(bounds, 2)[1:-1], [_START, _END] * (len(bounds) - 1)))
            sizes.append(np.diff(bounds) + 2)
    return np.concatenate(parts), np.concatenate([[0], *sizes]).cumsum()


def _ngrams(tokens: np.ndarray, order: int) -> list[np.ndarray]:
    """For each length up to ``order``, the hash of the n-gram that ends at each token.

    The first tokens of a text have no long n-grams; their hashes mean nothing.
    """
    grams = [np.where(tokens == _START, tokens | UNCOUNTED, tokens & ~UNCOUNTED) & ~_TRAINED]
    for _ in range(1, order):
        longer = np.zeros_like(tokens)
        longer[1:] = mix(grams[-1][:-1] * np.uint64(0x9E3779B97F4A7C15) + tokens[1:]) & _HASH_BITS | UNCOUNTED
        grams.append(longer)
    return grams


def _places(bounds: np.ndarray) -> np.ndarray:
    """The place of each token in its text."""
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds))


def _numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct values, and for each value its place among them."""
    order = np.argsort(values)
    ordered = values[order]
    new = np.ones(len(values), dtype=bool)
    new[1:] = ordered[1:] != ordered[:-1]
    place = np.empty(len(values), np.int64)
    place[order] = np.cumsum(new) - 1
    return ordered[new], place


@dataclass
class _Level:
    """The distinct n-grams of one length: arcs from their context, and states for the next word."""

    at: np.ndarray  # the n-gram that ends at each token, where there is one
    counts: np.ndarray  # uses in training texts
    probs: np.ndarray  # of the last word after the others
    backoff: np.ndarray  # log weight of the failure arc to the state without the first word


class Automaton:
    """The states and weighted arcs that some texts can reach, from corpus-wide counts."""

    def __init__(self, tokens: np.ndarray, bounds: np.ndarray, order: int, prior: float,
                 count: Callable[[np.ndarray], np.ndarray], sums: tuple[int, int]):
        distinct_tokens, train_tokens = sums
        self.places, self.levels = _places(bounds), []
        for k, hashes in enumerate(_ngrams(tokens, order)):
            ends = np.flatnonzero(self.places >= k)
            known, found = _numbered(hashes[ends])
            at = np.zeros(len(tokens), np.int64)
            at[ends] = found
            counts = count(known)
            if k:
                below, shorter, context = self.levels[-1], np.empty_like(known, np.int64), np.empty_like(known, np.int64)
                shorter[found], context[found] = below.at[ends], below.at[ends - 1]
                probs = (counts + prior * below.probs[shorter]) / (below.counts[context] + prior)
            else:
                probs = (counts + 0.5) / (train_tokens + 0.5 * (distinct_tokens + 1))
            self.levels.append(_Level(at, counts, probs, np.log10(prior / (counts + prior))))

    def walk(self) -> np.ndarray:
        """Log-probability of each token; 0 for start marks.

        A state depends on the last ``order - 1`` words only, so all tokens are
        read at once, each from the state of the words before it. The arc that reads a
        token is the n-gram of the state's words and the token.
        """
        scores = np.zeros(len(self.places))
        todo = np.flatnonzero(self.places)
        for k in range(len(self.levels) - 1, 0, -1):
            level, shorter = self.levels[k], self.levels[k - 1]
            arcs = level.at[todo]
            missing = (self.places[todo] < k) | (level.counts[arcs] == 0)
            scores[todo[~missing]] += np.log10(level.probs[arcs[~missing]])
            todo = todo[missing]
            failing = todo[self.places[todo] >= k]
            scores[failing] += shorter.backoff[shorter.at[failing - 1]]
        scores[todo] += np.log10(self.levels[0].probs[self.levels[0].at[todo]])
        return scores


def score_texts(
    docs: DataFrame,
    training: Column,
    key: str = "doc_id",
    text: str = "text",
    order: int = 3,
    prior: float = 200.0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score every text with an n-gram model of the rows where ``training`` holds.

    Returns one row per input row: ``key``, ``n_tokens`` (words and one end
    mark), ``n_known`` (tokens that occur in training), ``train_tokens``, and the
    log10 probability of the text under single tokens (``base_score``) and under
    the model (``score``). A null or empty text is its end mark alone; a null
    ``training`` counts as false; repeated rows are scored and counted each by
    itself. With no training rows all tokens are equally unlikely. Other columns
    are ignored.
    """
    rows = docs.select(
        F.col(key).cast("bigint").alias("key"),
        F.col(text).alias("text"),
        F.coalesce(training, F.lit(False)).alias("training"),
    )
    blocks, count = in_blocks(rows, "key", "text", block_bytes)

    def keys_of(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        parts = []
        for texts in sliced(block.to_batches(), "text", _SLICE_BYTES):
            tokens, bounds = _sequences(pa.chunked_array([texts["text"]]))
            places = _places(bounds)
            trained = np.repeat(texts["training"].to_numpy(zero_copy_only=False), np.diff(bounds)) * _TRAINED
            parts += [(hashes | trained)[places >= k] for k, hashes in enumerate(_ngrams(tokens, order))]
        grams = np.concatenate(parts)
        del parts
        grams.sort()
        trained = (grams & _TRAINED) > 0
        grams &= ~_TRAINED
        first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
        return grams[first], np.add.reduceat(trained, first, dtype=np.uint32)

    def use(block: pa.Table, keys: np.ndarray, totals: np.ndarray, sums: tuple[int, int]) -> pa.Table:
        count = lambda hashes: totals[np.searchsorted(keys, hashes)]
        return pa.concat_tables(
            scored(texts, count, sums) for texts in sliced(block.to_batches(), "text", _SLICE_BYTES))

    def scored(texts: pa.RecordBatch, count: Callable, sums: tuple[int, int]) -> pa.Table:
        tokens, bounds = _sequences(pa.chunked_array([texts["text"]]))
        automaton = Automaton(tokens, bounds, order, prior, count, sums)
        words = automaton.levels[0]
        counted = automaton.places > 0
        per_text = lambda x: np.add.reduceat(x * counted, bounds[:-1])
        return pa.table(
            {
                "key": texts["key"],
                "n_tokens": np.diff(bounds) - 1,
                "n_known": per_text((words.counts > 0)[words.at].astype(np.int64)),
                "train_tokens": np.full(texts.num_rows, sums[1]),
                "base_score": per_text(np.log10(words.probs)[words.at]),
                "score": per_text(automaton.walk()),
            }
        )

    return with_totals(blocks, count, keys_of, use, SCORES).withColumnRenamed("key", key)


def document_scores(spark, data_dir: str) -> DataFrame:
    """Every document scored by a model of four fifths of them; the rest are held out.

    A document is held out by its id alone, so the split is the same on each run.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scores = score_texts(docs, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
