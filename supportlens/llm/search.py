"""The best documents of a corpus for each of many queries, by weighted terms.

The corpus is read twice. The first pass counts documents, terms, and the
documents of each query term. In the second, each task reads its documents in
blocks and lists where the query terms stand. For a query, the short lists of a
block are added up term by term into one list of partial scores. This list and
the long ones are then followed document by document: with the highest score that
each can give, all documents that can't reach the query's best ones so far are
skipped, and the lists that can't bring in a document alone are only looked up.
Each task returns its best documents of every query, so only these are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supportlens.llm.sums import sum_over_partitions
from supportlens.llm.words import sliced, text_bytes, word_hashes

#: Queries searched for at once, in bytes of their texts. Only they are broadcast.
QUERY_BYTES = 16 << 20
_BLOCK_BYTES = 8 << 20
_STEP = 2048  # documents visited between two looks at the best scores
_SHORT = 16  # a list is short if it has at most one in so many documents of a block

_codes = np.arange(256)
_IS_TERM = (_codes >= 128) | np.isin(_codes, [ord(c) for c in "0123456789"])
_IS_TERM |= ((_codes | 32) >= ord("a")) & ((_codes | 32) <= ord("z"))
_SPACED = np.where(_IS_TERM, _codes, ord(" ")).astype(np.uint8)

#: Documents and what a term adds to the score of each.
Scores = tuple[np.ndarray, np.ndarray]


def term_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms in row order, and the row bounds in them.

    Terms are runs of ASCII letters, digits and all other than ASCII characters.
    """
    data, bounds = text_bytes(column)
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(_SPACED[data])]
    return word_hashes(pa.Array.from_buffers(pa.large_string(), len(column), buffers))


class Postings:
    """Where the given terms (sorted hashes) stand in a block of documents."""

    def __init__(self, terms: np.ndarray, column: pa.Array):
        hashes, bounds = term_hashes(column)
        self.lengths = np.diff(bounds)
        at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
        known = terms[at] == hashes
        docs = np.repeat(np.arange(len(column)), self.lengths)[known]
        places, self.counts = np.unique(at[known] * len(column) + docs, return_counts=True)
        self.terms, self.docs = np.divmod(places, max(len(column), 1))
        self.bounds = np.searchsorted(self.terms, np.arange(len(terms) + 1))


class Best:
    """The ``limit`` highest scores seen so far; of equal ones those with the smallest ids."""

    def __init__(self, limit: int):
        self.limit, self.least = limit, 1
        self.ids, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.append(self.ids, ids), np.append(self.scores, scores)
        order = np.lexsort((ids, -scores))[: self.limit]
        self.ids, self.scores = ids[order], scores[order]
        if len(order) == self.limit:
            self.least = max(1, int(self.scores[-1]))


def _in_step(scores: Scores, first: int, last: int) -> Scores:
    docs, added = scores
    a, b = np.searchsorted(docs, [first, last])
    return docs[a:b] - first, added[a:b]


def search_block(lists: list[Scores], ids: np.ndarray, best: Best) -> None:
    """Bring the documents of a block into a query's best ones."""
    short = [x for x in lists if len(x[0]) * _SHORT <= len(ids)]
    lists = [x for x in lists if len(x[0]) * _SHORT > len(ids)]
    if short:
        docs, where = np.unique(np.concatenate([docs for docs, _ in short]), return_inverse=True)
        sums = np.zeros(len(docs), np.int64)
        np.add.at(sums, where, np.concatenate([added for _, added in short]))
        lists.append((docs, sums))
    highest = np.array([int(added.max()) for _, added in lists], np.int64)
    order = np.argsort(-highest, kind="stable")
    lists = [lists[i] for i in order]
    # The most that a list and all after it can add.
    reach = np.cumsum(highest[order][::-1])[::-1]
    for first in range(0, len(ids), _STEP):
        last = min(first + _STEP, len(ids))
        if not lists or reach[0] < best.least:
            return
        total = np.zeros(last - first, np.int64)
        leading = int((reach >= best.least).sum())
        for scores in lists[:leading]:
            docs, added = _in_step(scores, first, last)
            total[docs] += added
        found = np.flatnonzero(total)
        for scores, more in zip(lists[leading:], reach[leading:], strict=True):
            found = found[total[found] + more >= best.least]
            if not len(found):
                break
            docs, added = _in_step(scores, first, last)
            if len(docs):
                at = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
                total[found] += np.where(docs[at] == found, added[at], 0)
        found = found[total[found] >= best.least]
        if len(found):
            best.add(ids[first + found], total[found])


def _counts(terms: np.ndarray) -> Callable:
    """Documents with a term, all terms, and the documents of each query term."""

    def count(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(len(terms) + 2)
        for batch in sliced(batches, "text", _BLOCK_BYTES):
            postings = Postings(terms, batch.column("text"))
            total[0] += (postings.lengths > 0).sum()
            total[1] += postings.lengths.sum()
            total[2:] += np.diff(postings.bounds)
        return total

    return count


def _searched(queries: dict[int | None, np.ndarray], terms: np.ndarray, totals: list[int], limit: int) -> Callable:
    """Best documents of a partition for each query, given as places in ``terms``."""
    n_docs, n_terms, *held = totals
    weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in held]
    weights = np.array(weights, np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {query: Best(limit) for query in queries}
        for batch in sliced(batches, "text", _BLOCK_BYTES):
            postings = Postings(terms, batch.column("text"))
            lengths, where = np.unique(postings.lengths, return_inverse=True)
            # In Python's numbers, as the products can pass 64 bits in a large corpus.
            slower = np.array([50 + 50 * n * n_docs // max(n_terms, 1) for n in lengths.tolist()], np.int64)[where]
            parts = 1_000_000_000 * postings.counts // (1000 * postings.counts + 20 * slower[postings.docs])
            added, bounds = weights[postings.terms] * parts, postings.bounds
            ids = batch.column("key").to_numpy()
            for query, places in queries.items():
                spans = [slice(bounds[t], bounds[t + 1]) for t in places if bounds[t] < bounds[t + 1]]
                search_block([(postings.docs[s], added[s]) for s in spans], ids, best[query])
        for query, found in best.items():
            yield pa.record_batch(
                {
                    "query": pa.array([query] * len(found.ids), pa.int64()),
                    "key": pa.array(found.ids),
                    "score": pa.array(found.scores),
                }
            )

    return search


def _first(rows: DataFrame, limit: int, *groups: str) -> DataFrame:
    order = Window.partitionBy(*groups).orderBy(F.desc("score"), "key")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)


def _search_part(docs: DataFrame, queries: list, limit: int) -> DataFrame:
    texts = pa.array([text for _, text in queries], pa.string())
    hashes, bounds = term_hashes(texts)
    terms, places = np.unique(hashes, return_inverse=True)
    own: dict[int | None, list[np.ndarray]] = {}
    for i, (query, _) in enumerate(queries):
        own.setdefault(query, []).append(places[bounds[i] : bounds[i + 1]])
    found = {query: np.unique(np.concatenate(parts)) for query, parts in own.items()}
    if not len(terms):
        return docs.sparkSession.createDataFrame([], "query bigint, key bigint, score bigint")
    totals = sum_over_partitions(docs, _counts(terms))
    totals = [0] * (len(terms) + 2) if totals is None else [int(x) for x in totals]
    named = docs.where("key is not null")
    return named.mapInArrow(_searched(found, terms, totals, limit), "query bigint, key bigint, score bigint")


def best_documents(
    docs: DataFrame,
    queries: DataFrame,
    limit: int = 50,
    key: str = "doc_id",
    text: str = "text",
    query: str = "item_id",
    query_bytes: int = QUERY_BYTES,
) -> DataFrame:
    """The ``limit`` documents that match each query best: ``query, rank, key, score``.

    Terms are runs of letters and digits, with A-Z in lower case. A document's
    score adds up, over the query's distinct terms, the term's rarity times a part
    that grows with its uses in the document and falls with the document's length.
    All are whole numbers, so results don't depend on the order of additions. Equal
    scores go by ascending key. Documents without a common term aren't returned.

    Null texts have no terms. Query rows with the same id, or none, are one query.
    Documents without a key count in the statistics but aren't returned; repeated
    rows are documents of their own. Other columns are ignored. ``query_bytes``
    bounds the queries searched for in one pass over the documents.
    """
    docs = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).cast("string").alias("text"))
    asked = queries.select(F.col(query).cast("bigint").alias("query"), F.col("text").cast("string"))
    size = asked.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    parts = max(1, -(-size // query_bytes))
    part = F.pmod(F.xxhash64("query"), F.lit(parts))
    found = [_search_part(docs, asked.where(part == p).collect(), limit) for p in range(parts)]
    # All tasks' best ones of a query are merged in two steps, so that no task gets them all.
    steps = math.isqrt(docs.rdd.getNumPartitions()) + 1
    rows = reduce(DataFrame.union, found).withColumn("part", F.pmod(F.xxhash64("key"), F.lit(steps)))
    rows = _first(_first(rows, limit, "query", "part"), limit, "query")
    return rows.select(F.col("query").alias(query), "rank", F.col("key").alias(key), "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents most like each benchmark item."""
    docs, items = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return best_documents(docs, items)
