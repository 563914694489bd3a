"""Exact duplicates by recursive hash partitioning that compares whole texts.

Texts are dealt to buckets by their hash. Each bucket goes through an
open-addressing table of bounded size that compares the complete text, so equal
hashes alone never merge two rows. Texts that no longer fit the table are
written to files in the shared folder and dealt again, by another hash, to as
many buckets as they need. Copies of a text that the table already holds take no
room, so a text with any number of copies is no reason to go on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supportlens.llm.words import sliced
from supportlens.session import fresh_work_path

_TEXTS = "digest string, content binary, keep_id bigint, group_size bigint"
TABLE_BYTES = 64 << 20


class TextTable:
    """Distinct texts with their smallest key and number of rows; linear probing."""

    def __init__(self, capacity: int):
        self.capacity, self.used, self.full = capacity, 0, False
        self.slots: list[int] = [-1] * 1024
        self.entries: list[list] = []  # digest, content, smallest key, rows

    def _find(self, digest: str, content: bytes) -> int:
        """The slot of a text, or the free one where it belongs."""
        mask = len(self.slots) - 1
        slot = int(digest[-15:], 16) & mask
        while (at := self.slots[slot]) >= 0:
            entry = self.entries[at]
            if entry[0] == digest and entry[1] == content:
                break
            slot = (slot + 1) & mask
        return slot

    def add(self, digest: str, content: bytes, key: int | None, rows: int) -> bool:
        """Count a text; False if it is new and the table has no room for it."""
        slot = self._find(digest, content)
        if self.slots[slot] >= 0:
            entry = self.entries[self.slots[slot]]
            entry[2] = key if entry[2] is None else entry[2] if key is None else min(key, entry[2])
            entry[3] += rows
            return True
        size = len(content) + 200
        self.full |= bool(self.entries) and self.used + size > self.capacity
        if self.full:
            return False
        self.slots[slot] = len(self.entries)
        self.entries.append([digest, content, key, rows])
        self.used += size
        if 2 * len(self.entries) > len(self.slots):
            self.slots = [-1] * (2 * len(self.slots))
            for i, entry in enumerate(self.entries):
                self.slots[self._find(entry[0], entry[1])] = i
        return True


def normalised(text: bytes) -> bytes:
    """The text with each run of ASCII white space as one space."""
    words = b" ".join(text.split())
    if not words:
        return b" " if text else b""
    return b" " * text[:1].isspace() + words + b" " * text[-1:].isspace()


def _with_digests(content: bool) -> Callable:
    """Rows of ``key, text`` with the hash of the normalised text, and the text if ``content``."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            texts = batch.column("text").cast(pa.large_binary()).fill_null(b"").to_pylist()
            texts = [normalised(t) for t in texts]
            digests = pa.array([hashlib.sha256(t).hexdigest() for t in texts])
            columns = {"key": batch.column("key"), "digest": digests}
            if content:
                ones = pa.array([1] * len(texts), pa.int64())
                columns = {"digest": digests, "content": pa.array(texts, pa.binary()), "keep_id": batch.column("key"), "group_size": ones}
            yield pa.record_batch(columns)

    return digest


def _through_table(capacity: int, keep_content: bool) -> Callable:
    """Merge the copies within a partition; what doesn't fit passes with its content.

    Entries of the table lose their content unless ``keep_content``.
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = TextTable(capacity)
        for batch in batches:
            columns = [batch.column(i).to_pylist() for i in range(4)]
            over = [i for i, row in enumerate(zip(*columns, strict=True)) if not table.add(*row)]
            if over:
                yield batch.take(pa.array(over))
        for first in range(0, len(table.entries), 1000):
            entries = table.entries[first : first + 1000]
            digests, contents, keys, rows = zip(*entries, strict=True)
            yield pa.record_batch(
                {
                    "digest": pa.array(digests, pa.string()),
                    "content": pa.array(contents if keep_content else [None] * len(entries), pa.binary()),
                    "keep_id": pa.array(keys, pa.int64()),
                    "group_size": pa.array(rows, pa.int64()),
                }
            )

    return merge


def distinct_texts(rows: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """One row per distinct normalised ``text``: ``digest``, smallest ``keep_id``, ``group_size``.

    ``rows`` has ``key`` and ``text``.
    """
    spark = rows.sparkSession
    digest, merge = _with_digests(content=True), _through_table(table_bytes // 2, keep_content=True)
    size = rows.agg(F.sum(F.octet_length("text") + 200)).first()[0] or 0
    # Copies within a task are merged before they are dealt out.
    left = rows.mapInArrow(lambda batches: merge(digest(batches)), _TEXTS)
    done, level = None, 0
    while level == 0 or size:
        buckets = max(-(-2 * size // table_bytes), 1)
        path = fresh_work_path(spark, f"distinct-texts-{level}")
        dealt = left.repartition(buckets, F.xxhash64("digest", F.lit(level)))
        dealt.mapInArrow(_through_table(table_bytes, keep_content=False), _TEXTS).write.parquet(path)
        merged = spark.read.schema(_TEXTS).parquet(path)
        found = merged.where("content is null").drop("content")
        done = found if done is None else done.union(found)
        left = merged.where("content is not null")
        size = left.agg(F.sum(F.octet_length("content") + 200)).first()[0] or 0
        level += 1
    return done


def exact_copies(
    docs: DataFrame, key: str = "doc_id", text: str = "text", table_bytes: int = TABLE_BYTES
) -> DataFrame:
    """Which rows have the same text up to white space, and which of them stays.

    Returns for each row ``key``, ``keep_id`` (the smallest key with this text),
    ``group_size``, ``kept`` and ``text_sha256`` (of the normalised text). Null
    counts as an empty text. A null key stays only if all of its group are null.
    Of rows that repeat both key and text exactly one is kept. Other columns are
    ignored.
    """
    rows = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).cast("string").alias("text"))
    groups = distinct_texts(rows, table_bytes)
    rows = rows.mapInArrow(_with_digests(content=False), "key bigint, digest string")
    repeat = F.row_number().over(Window.partitionBy("key", "digest").orderBy(F.lit(0)))
    numbered = rows.withColumn("repeat", repeat)
    return numbered.join(groups, "digest").select(
        F.col("key").alias(key),
        "keep_id",
        "group_size",
        (F.col("key").eqNullSafe(F.col("keep_id")) & (F.col("repeat") == 1)).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of identical texts it belongs to."""
    return exact_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
