"""Lines that many documents repeat, such as menus, banners and legal notes.

Each document sends one row for each of its different lines: a 128-bit hash and
where the line stands. The rows are dealt out by ranges of (hash, document) and
sorted, so the documents of a very frequent line spread over many tasks. Each
task streams its rows and holds at most ``least_docs`` of them: as soon as a
line has been seen in that many documents, its rows pass straight through. Only
the first and last line of a task can go on in a neighbouring one; the few rows
held for these are settled afterwards by adding up the tasks' counts. What comes
back is a compressed bitmap for each document that loses lines, not its text.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supportlens.llm.words import sliced
from supportlens.session import fresh_work_path

_DOCUMENT = ["key", "text_hash"]
_LINE = ["high", "low"]
_ROWS = "high bigint, low bigint, key bigint, text_hash bigint, n_lines int, lines array<int>"
#: ``docs`` is null for a settled row, else the documents that the row's task adds to the line's count.
_FOUND = f"{_ROWS}, first boolean, docs bigint"
_BITMAPS = "key bigint, text_hash bigint, n_dropped bigint, kept_lines binary"


def line_key(line: bytes) -> bytes:
    """What makes two lines equal: no outer white space, A-Z in lower case."""
    return line.strip().lower()


def _line_rows(least_chars: int) -> Callable:
    """For each document one row per different line of at least ``least_chars`` characters."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            digests, owners, places, counts = [], [], [], []
            for row, text in enumerate(batch.column("text").cast(pa.large_binary()).to_pylist()):
                lines, own = (text or b"").split(b"\n"), {}
                for place, line in enumerate(lines):
                    line = line_key(line)
                    if len(line) >= least_chars and len(line.decode()) >= least_chars:
                        own.setdefault(hashlib.blake2b(line, digest_size=16).digest(), []).append(place)
                digests += own
                places += own.values()
                owners += [row] * len(own)
                counts += [len(lines)] * len(own)
            halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            documents = batch.select(_DOCUMENT).take(pa.array(owners, pa.int64()))
            yield pa.record_batch(
                {
                    "high": pa.array(halves[:, 0].copy()),
                    "low": pa.array(halves[:, 1].copy()),
                    **{name: documents.column(name) for name in _DOCUMENT},
                    "n_lines": pa.array(counts, pa.int32()),
                    "lines": pa.array(places, pa.list_(pa.int32())),
                }
            )

    return split


def _changes(batch: pa.RecordBatch, last: pa.RecordBatch | None, names: list[str]) -> np.ndarray:
    """Which rows differ in the named columns from the row before them."""
    changed = np.zeros(batch.num_rows, dtype=bool)
    for name in names:
        column = batch.column(name)
        before = last.column(name) if last else pa.nulls(1, column.type)
        both = pa.concat_arrays([before, column])
        values, null = both.fill_null(0).to_numpy(), both.is_null().to_numpy(zero_copy_only=False)
        changed |= (values[1:] != values[:-1]) | (null[1:] != null[:-1])
    changed[:1] |= last is None
    return changed


def _marked(rows: pa.RecordBatch, first: np.ndarray, docs: list[int] | None = None) -> pa.RecordBatch:
    columns = {name: rows.column(name) for name in rows.schema.names}
    docs = pa.array(docs, pa.int64()) if docs else pa.nulls(rows.num_rows, pa.int64())
    return pa.record_batch(columns | {"first": pa.array(first), "docs": docs})


class _OpenLine:
    """The line at the end of what a task has read so far."""

    def __init__(self, least_docs: int, at_edge: bool):
        self.least_docs, self.at_edge = least_docs, at_edge
        self.held: list[pa.RecordBatch] = []  # the first row, and others while they are too few
        self.docs = 0

    def add(self, rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Take more documents of the line; pass on those known to repeat it too often."""
        self.docs += rows.num_rows
        self.held.append(rows)
        if self.docs >= self.least_docs:
            others = [self.held[0].slice(1), *self.held[1:]]
            self.held = [self.held[0].slice(0, 1)]
            for part in others:
                if part.num_rows:
                    yield _marked(part, np.zeros(part.num_rows, dtype=bool))

    def close(self, at_edge: bool = False) -> Iterator[pa.RecordBatch]:
        """End the line. At a task's edge its count isn't final, so all rows held are passed on."""
        at_edge |= self.at_edge
        if at_edge or self.docs >= self.least_docs:
            for i, part in enumerate(self.held):
                first = np.arange(part.num_rows) + i == 0
                docs = np.where(first, self.docs, 0).tolist() if at_edge else None
                yield _marked(part, first, docs)


def _frequent(least_docs: int) -> Callable:
    """Of sorted rows, those whose line is in ``least_docs`` documents, or may be."""

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        line, last = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            # A row that repeats id and text is the same document.
            new = _changes(batch, last, _LINE + _DOCUMENT)
            starts_line = _changes(batch, last, _LINE)[new]
            last, batch = batch.slice(batch.num_rows - 1), batch.filter(pa.array(new))
            starts = np.flatnonzero(starts_line)
            head = int(starts[0]) if len(starts) else batch.num_rows
            if head:
                yield from line.add(batch.slice(0, head))
            if not len(starts):
                continue
            if line:
                yield from line.close()
            at_edge = line is None
            if at_edge and len(starts) > 1:  # the task's first line ends in this batch
                line = _OpenLine(least_docs, at_edge=True)
                yield from line.add(batch.slice(0, int(starts[1])))
                yield from line.close()
                starts, at_edge = starts[1:], False
            often = np.repeat(np.diff(starts) >= least_docs, np.diff(starts))
            rows = np.flatnonzero(often) + starts[0]
            if len(rows):
                yield _marked(batch.take(pa.array(rows)), np.isin(rows, starts))
            line = _OpenLine(least_docs, at_edge)
            yield from line.add(batch.slice(int(starts[-1])))
        if line:
            yield from line.close(at_edge=True)

    return stream


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, dropped = [], []
        for n, lines in zip(batch.column("n_lines").to_pylist(), batch.column("lines"), strict=True):
            keep = np.ones(n, dtype=bool)
            keep[lines.values.to_numpy()] = False
            kept.append(zlib.compress(np.packbits(keep).tobytes()))
            dropped.append(n - int(keep.sum()))
        yield pa.record_batch(
            {name: batch.column(name) for name in _DOCUMENT}
            | {"n_dropped": pa.array(dropped, pa.int64()), "kept_lines": pa.array(kept, pa.binary())}
        )


def repeated_lines(
    rows: DataFrame, least_docs: int = 10, least_chars: int = 1, keep_first: bool = False
) -> DataFrame:
    """Which lines to keep, for each document that has lines of at least ``least_docs`` documents.

    ``rows`` has ``key, text_hash, text``. Returns ``key, text_hash, n_dropped``
    and ``kept_lines``, a compressed bitmap with one bit for each line, set if it
    stays. With ``keep_first``, the first of all places of a line stays, by key
    (null first), then by text hash and line number.
    """
    spark, order = rows.sparkSession, [*_LINE, *_DOCUMENT]
    split, found = (fresh_work_path(spark, name) for name in ("lines", "repeated-lines"))
    rows.mapInArrow(_line_rows(least_chars), _ROWS).write.parquet(split)
    dealt = spark.read.schema(_ROWS).parquet(split).repartitionByRange(*order).sortWithinPartitions(*order)
    dealt.mapInArrow(_frequent(least_docs), _FOUND).write.parquet(found)
    rows = spark.read.schema(_FOUND).parquet(found)
    # At most least_docs rows for either edge of a task are still to be settled.
    unsettled, document = rows.where("docs is not null"), F.struct(*_DOCUMENT)
    totals = unsettled.groupBy(*_LINE).agg(F.sum("docs").alias("total"), F.min(document).alias("earliest"))
    settled = (
        unsettled.join(totals.where(F.col("total") >= least_docs), _LINE)
        .withColumn("first", document.eqNullSafe(F.col("earliest")))
        .select(rows.columns)
    )
    rows = rows.where("docs is null").union(settled)
    if keep_first:
        rows = rows.withColumn("lines", F.expr("if(first, slice(lines, 2, size(lines)), lines)"))
        rows = rows.where("size(lines) > 0")
    gathered = rows.groupBy(*_DOCUMENT).agg(
        F.first("n_lines").alias("n_lines"), F.flatten(F.collect_list("lines")).alias("lines")
    )
    return gathered.mapInArrow(_bitmaps, _BITMAPS)


def _kept_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches, "text"):
        texts = batch.column("text").cast(pa.large_binary()).to_pylist()
        for i, bitmap in enumerate(batch.column("kept_lines").to_pylist()):
            if bitmap:
                keep = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))
                texts[i] = b"\n".join(compress(texts[i].split(b"\n"), keep))
        columns = {name: batch.column(name) for name in ("key", "n_lines", "n_dropped")}
        yield pa.record_batch(columns | {"text": pa.array(texts, pa.binary()).cast(pa.string())})


def drop_repeated_lines(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    least_docs: int = 10,
    least_chars: int = 1,
    keep_first: bool = False,
) -> DataFrame:
    r"""Each text without the lines that stand in at least ``least_docs`` documents.

    Lines end at ``\n``. They are equal if they are so without outer ASCII white
    space and with A-Z in lower case; those with fewer than ``least_chars``
    characters then always stay. With ``keep_first``, a line stays in the first
    place that has it. Returns for each row ``key``, ``text``, ``n_lines`` (before)
    and ``n_dropped``. Null counts as an empty text, which has one empty line. Rows
    with the same key and text count as one document; if only the key is the same,
    or null, they count as several. Other columns are ignored.
    """
    rows = docs.select(
        F.col(key).cast("bigint").alias("key"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text")
    ).withColumn("text_hash", F.xxhash64("text"))
    bitmaps = repeated_lines(rows, least_docs, least_chars, keep_first)
    same = rows["text_hash"].eqNullSafe(bitmaps["text_hash"]) & rows["key"].eqNullSafe(bitmaps["key"])
    joined = rows.join(bitmaps, same, "left").select(
        rows["key"],
        rows["text"],
        "kept_lines",
        (F.regexp_count("text", F.lit("\n")) + 1).cast("bigint").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).alias("n_dropped"),
    )
    kept = joined.mapInArrow(_kept_text, "key bigint, n_lines bigint, n_dropped bigint, text string")
    return kept.select(F.col("key").alias(key), F.col("text").alias(text), "n_lines", "n_dropped")


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's lines, those that ten documents repeat, and a hash of what stays."""
    kept = drop_repeated_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
