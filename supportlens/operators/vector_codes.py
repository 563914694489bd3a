"""Approximate vector search by product quantisation.

Unit vectors are cut into pieces of a few dimensions, and each piece is replaced
by the number of its nearest centroid: one byte instead of several floats. A query
is compared with all centroids once; after that, the likeness of any vector is a
sum of looked-up numbers. Only the codes are scanned. The most promising vectors
are then compared exactly, where they are: the vector table is never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from supportlens.operators.retrieval import cosine, top_k
from supportlens.session import reliable_checkpoint

PIECE = 4  # dimensions in a code's byte
CENTROIDS = 256


def _pieces(vectors: pd.Series) -> np.ndarray:
    """Unit vectors as (vector, piece, dimension), padded with zeros."""
    rows = np.vstack(vectors.to_numpy()).astype(np.float32)
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    rows = np.pad(rows, ((0, 0), (0, -rows.shape[1] % PIECE)))
    return rows.reshape(len(rows), -1, PIECE)


def _nearest(pieces: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The nearest centroid of each of the given vectors' pieces; ``centroids`` are of one piece."""
    return np.argmin((centroids ** 2).sum(1) - 2 * pieces @ centroids.T, axis=1)


def train_codebook(usable: DataFrame, sample: int = 20_000, rounds: int = 12, seed: int = 7) -> np.ndarray:
    """Centroids by k-means over at most ``sample`` vectors: (piece, centroid, dimension).

    The sample is taken by a hash of the id, so it doesn't depend on file order.
    """
    rows = usable.orderBy(F.xxhash64("vec_id", F.lit(seed)), "vec_id").limit(sample).select("v").toPandas()
    pieces, rng = _pieces(rows["v"]), np.random.default_rng(seed)
    book = []
    for own in pieces.transpose(1, 0, 2):
        centroids = own[rng.choice(len(own), CENTROIDS, replace=len(own) < CENTROIDS)]
        for _ in range(rounds):
            near = _nearest(own, centroids)
            sizes = np.bincount(near, minlength=CENTROIDS)
            sums = np.stack([np.bincount(near, own[:, d], CENTROIDS) for d in range(PIECE)], axis=1)
            centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centroids).astype(np.float32)
        book.append(centroids)
    return np.stack(book)


def encode_vectors(usable: DataFrame, book: np.ndarray) -> DataFrame:
    """``vec_id, code``: one byte for every piece of each vector."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf):
                pieces = _pieces(pdf["v"]).transpose(1, 0, 2)
                codes = np.stack([_nearest(own, c) for own, c in zip(pieces, book, strict=True)], axis=1).astype(np.uint8)
                yield pd.DataFrame({"vec_id": pdf["vec_id"], "code": [c.tobytes() for c in codes]})

    return usable.select("vec_id", "v").mapInPandas(encode, "vec_id bigint, code binary")


def _shortlist(ids: list[int], tables: np.ndarray, size: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """The ``size`` most alike vectors of a task for each query; ``tables`` is (piece, centroid, query)."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [pd.DataFrame({"vec_id": np.zeros(0, np.int64), "likeness": np.zeros(0, np.float32)}) for _ in ids]
        for pdf in batches:
            codes = np.frombuffer(b"".join(pdf["code"]), np.uint8).reshape(len(pdf), -1)
            likeness = sum(table[own] for table, own in zip(tables, codes.T, strict=True)) if len(pdf) else None
            for i, query in enumerate(ids if len(pdf) else []):
                found = pd.DataFrame({"vec_id": pdf["vec_id"], "likeness": likeness[:, i]})
                found = found[found["vec_id"] != query]
                best[i] = pd.concat([best[i], found]).nlargest(size, "likeness")
        for query, found in zip(ids, best, strict=True):
            yield found.assign(query_id=query)[["query_id", "vec_id", "likeness"]]

    return scan


def vector_search_approx(usable: DataFrame, queries: DataFrame, k: int = 10, shortlist: int = 400,
                         codes: DataFrame | None = None, book: np.ndarray | None = None) -> DataFrame:
    """Approximate top-k cosine neighbours; the cosines returned are exact.

    The ``shortlist`` vectors whose codes are most like a query are compared with
    it exactly: a longer list finds more of the true neighbours. ``codes`` and
    ``book`` of an earlier run can be given, and are made anew otherwise. The
    batch of queries has a fixed size, so it and the shortlists are broadcast.
    """
    if codes is None or book is None:
        book = train_codebook(usable)
        codes = reliable_checkpoint(encode_vectors(usable, book))
    asked = queries.select("query_id", "qv").toPandas()
    tables = np.einsum("qpd,pcd->pcq", _pieces(asked["qv"]), book)
    found = codes.mapInPandas(_shortlist(asked["query_id"].tolist(), tables, shortlist),
                              "query_id bigint, vec_id bigint, likeness float")
    order = Window.partitionBy("query_id").orderBy(F.desc("likeness"), "vec_id")
    listed = found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= shortlist)
    pairs = usable.join(F.broadcast(listed.select("query_id", "vec_id")), "vec_id").join(F.broadcast(queries), "query_id")
    return top_k(pairs.select("query_id", "vec_id", cosine("v", "norm", "qv", "qnorm").alias("cosine")), k)
