"""Corpus-wide totals of hashed keys, answered to the blocks of text that ask.

An n-gram table of a large corpus fits neither a broadcast nor one task. Here
the rows are dealt into blocks of bounded size; each block sends its distinct
keys with their weights to buckets of the key space, each bucket adds up what
all blocks sent, and each block gets back the totals of its own keys only. A
very frequent key costs one entry per block, whatever its number of uses.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 16 << 20
_RANGE_KEYS = 1 << 20  # keys added up at a time
_ASKED = "bucket int, block int, keys binary, weights binary"
_TOTALS = "block int, bucket int, totals binary, key_count bigint, weight_sum bigint"
#: Keys with this bit set are left out of the two corpus-wide sums.
UNCOUNTED = np.uint64(1)

#: Sorted distinct keys of a block and the weight of each.
Weighted = tuple[np.ndarray, np.ndarray]


def in_blocks(rows: DataFrame, key: str, text: str, block_bytes: int) -> tuple[DataFrame, int]:
    """The rows with a ``block`` number, and the number of blocks.

    Blocks hold about ``block_bytes`` of text each, chosen by a hash of the
    key, so their number grows with the corpus and their size doesn't.
    """
    size = rows.agg(F.sum(F.octet_length(text))).first()[0] or 0
    count = max(1, -(-size // block_bytes))
    return rows.withColumn("block", F.pmod(F.xxhash64(key), F.lit(count)).cast("int")), count


def _packed(numbers: np.ndarray) -> bytes:
    """Compressed bytes: all first ones, then all second ones and so on, as small numbers shrink well that way."""
    data = numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    parts = np.frombuffer(pa.decompress(data[8:], size, "zstd") if size else b"", np.uint8)
    return np.ascontiguousarray(parts.reshape(np.dtype(kind).itemsize, -1).T).reshape(-1).view(kind)


def _packed_keys(keys: np.ndarray) -> bytes:
    """Sorted keys as the steps from each to the next."""
    return _packed(np.diff(keys, prepend=keys.dtype.type(0)))


def _unpacked_keys(data: bytes, kind: type) -> np.ndarray:
    return np.cumsum(_unpacked(data, kind), dtype=kind)


def _send(
    block: int, keys: np.ndarray, weights: np.ndarray, buckets: int, kind: type
) -> pa.Table:
    """One row for each bucket, an equal range of the key space.

    Keys of a smaller ``kind`` keep their highest bits within the range, so they stay sorted.
    """
    firsts = np.array([-(-(b << 64) // buckets) for b in range(buckets)], dtype=np.uint64)
    bounds = np.append(np.searchsorted(keys, firsts), len(keys))
    parts = [slice(a, b) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    sent = [keys[p] for p in parts]
    if kind != np.uint64:
        spare = np.uint64(max(0, 65 - buckets.bit_length() - 8 * np.dtype(kind).itemsize))
        sent = [((k - first) >> spare).astype(kind) for k, first in zip(sent, firsts, strict=True)]
    return pa.table(
        {
            "bucket": pa.array(range(buckets), pa.int32()),
            "block": pa.array([block] * buckets, pa.int32()),
            "keys": pa.array(map(_packed_keys, sent), pa.binary()),
            "weights": pa.array([_packed(weights[p]) for p in parts], pa.binary()),
        }
    )


def added(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct keys, and the sum of the weights of each."""
    order = np.argsort(keys)
    keys, weights = keys[order], weights[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    sums = np.add.reduceat(weights, first, dtype=np.int64) if len(first) else np.zeros(0, np.int64)
    return keys[first], sums


def _add_up(asked: pa.Table, kind: type) -> pa.Table:
    keys = [_unpacked_keys(k, kind) for k in asked["keys"].to_pylist()]
    weights = [_unpacked(w, np.uint32) for w in asked["weights"].to_pylist()]
    totals = [np.empty(len(k), np.int64) for k in keys]
    # One range of keys after the other, so that little is held besides the keys themselves.
    longest = max(keys, key=len)
    ranges = 1 + sum(map(len, keys)) // _RANGE_KEYS
    edges = longest[np.arange(1, ranges) * len(longest) // ranges]
    cuts = [[0, *np.searchsorted(k, edges), len(k)] for k in keys]
    key_count = weight_sum = 0
    for r in range(ranges):
        own = [slice(c[r], c[r + 1]) for c in cuts]
        known, sums = added(np.concatenate([k[o] for k, o in zip(keys, own, strict=True)]),
                            np.concatenate([w[o] for w, o in zip(weights, own, strict=True)]))
        for total, k, o in zip(totals, keys, own, strict=True):
            total[o] = sums[np.searchsorted(known, k[o])]
        counted = sums[(known & kind(1)) == 0]
        key_count += int((counted > 0).sum())
        weight_sum += int(counted.sum())
    answers = [_packed(total) for total in totals]
    n = asked.num_rows
    return pa.table(
        {
            "block": asked["block"],
            "bucket": asked["bucket"],
            "totals": pa.array(answers, pa.binary()),
            "key_count": pa.array([key_count] * n, pa.int64()),
            "weight_sum": pa.array([weight_sum] * n, pa.int64()),
        }
    )


def with_totals(
    blocks: DataFrame,
    count: int,
    keys_of: Callable[[pa.Table], Weighted],
    use: Callable[[pa.Table, np.ndarray, np.ndarray, tuple[int, int]], pa.Table],
    schema: str,
    narrow: bool = False,
) -> DataFrame:
    """Apply ``use`` to each block with the corpus-wide totals of its keys.

    ``keys_of`` gives a block's sorted distinct keys and their weights. It runs
    twice and must give the same keys each time, whatever the order of rows.
    ``use`` gets the block, its keys, their totals, and over the whole corpus
    the number of keys with a positive total and the sum of all totals, both
    without keys that have the ``UNCOUNTED`` bit. With ``narrow``, half of each
    key is sent; a few keys then share a total, which is too high for both, and
    the two sums mean nothing.
    """
    buckets = count
    kind = np.uint32 if narrow else np.uint64

    def ask(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        return _send(key[0].as_py(), *keys_of(block), buckets, kind)

    def answer(block: pa.Table, totals: pa.Table) -> pa.Table:
        totals = totals.sort_by("bucket")
        found = np.concatenate([_unpacked(t, np.int64) for t in totals["totals"].to_pylist()])
        sums = sum(totals["key_count"].to_pylist()), sum(totals["weight_sum"].to_pylist())
        return use(block, keys_of(block)[0], found, sums)

    totals = blocks.groupBy("block").applyInArrow(ask, _ASKED)
    totals = totals.groupBy("bucket").applyInArrow(lambda asked: _add_up(asked, kind), _TOTALS)
    return blocks.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(answer, schema)

