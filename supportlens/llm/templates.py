"""Benchmark leaks in documents, also with changed numbers, names and units.

Texts become templates: each number, name and unit is a placeholder of its type.
Windows of template words are joined by hash with those of the benchmark, and so
are windows of the words as written, which may hold few plain words. Where
they meet, the values behind the placeholders must correspond over a run of at
least one window: a value of the benchmark item always becomes the same value in
the document, and the other way round. That holds for copies and for questions
with new parameters, and rarely for texts that only share a pattern.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supportlens.llm.words import distinct, hash_spans, mix, ngram_hashes, sliced, text_bytes

LEAKS = "key bigint, item_id bigint, matched_words int, item_words int, changed_slots int"
WINDOW = 8
ITEMS_AT_ONCE = 20_000  # benchmark items that a worker holds; more take further passes
_LEAST_LITERALS = 4  # plain words in a window with placeholders; fewer say too little
_LEAST_WORDS = 4  # words of an item; fewer occur in any text by chance

#: Units that may follow a number.
UNITS = (
    "mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres "
    "kilometer kilometers kilometre kilometres mg g kg lb lbs oz gram grams kilogram kilograms pound pounds ounce "
    "ounces ton tons ml cl l liter liters litre litres gallon gallons s sec second seconds min minute minutes "
    "h hr hour hours day days week weeks month months year years percent degree degrees celsius fahrenheit "
    "mph kmh dollar dollars euro euros cent cents usd eur gbp w kw kwh v a hz mb gb tb"
).split()

_NUMBER, _NAME, _UNIT = mix(np.array([11, 12, 13], dtype=np.uint64))
_TYPES = np.zeros(256, np.uint8)  # 0 separates words, 1 letters, 2 digits
_TYPES[128:] = 1
_TYPES[ord("A") : ord("Z") + 1] = _TYPES[ord("a") : ord("z") + 1] = 1
_TYPES[ord("0") : ord("9") + 1] = 2
_ENDS_SENTENCE = np.zeros(256, bool)
_ENDS_SENTENCE[[ord(c) for c in ".!?:;\n\r\"([|"]] = True


def _runs(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin, end and type of the runs of letters and of digits; ``3,000.5`` is one run."""
    types = _TYPES[data]
    if len(data) > 2:
        joins = (types[:-2] == 2) & (types[2:] == 2) & ((data[1:-1] == 44) | (data[1:-1] == 46))
        types[1:-1][joins] = 2
    change = np.ones(len(data) + 1, dtype=bool)
    change[1:-1] = types[1:] != types[:-1]
    change[bounds] = True
    edges = np.flatnonzero(change)
    starts, ends = edges[:-1], edges[1:]
    words = types[starts] > 0 if len(starts) else np.zeros(0, bool)
    return starts[words], ends[words], types[starts[words]]


@dataclass
class Templates:
    """Words of all texts of a batch: as in the template, as written, and the bounds of texts."""

    words: np.ndarray
    raw: np.ndarray
    is_slot: np.ndarray
    bounds: np.ndarray


def _unit_hashes() -> np.ndarray:
    data, bounds = text_bytes(pa.array(UNITS))
    return distinct(hash_spans(data, bounds[:-1], bounds[1:]))


_UNIT_HASHES = _unit_hashes()


def canonical(column: pa.Array) -> Templates:
    """Lower-cased words with numbers, names and units replaced by placeholders.

    A name is a capitalised word within a sentence; a unit follows a number.
    """
    data, bounds = text_bytes(column)
    starts, ends, types = _runs(data, bounds)
    raw = hash_spans(data, starts, ends)
    rows = np.searchsorted(starts, bounds)
    number = types == 2
    upper = lambda at: (data[at] >= 65) & (data[at] <= 90)
    second = np.minimum(starts + 1, len(data) - 1)
    capital = ~number & (ends - starts > 1) & upper(starts) & ~upper(second) if len(starts) else number
    sentence_ends = np.concatenate([[0], np.cumsum(_ENDS_SENTENCE[data])])
    opens = np.zeros(len(starts), dtype=bool)
    opens[rows[:-1][rows[:-1] < len(starts)]] = True
    opens[1:] |= sentence_ends[starts[1:]] > sentence_ends[ends[:-1]]
    unit = np.zeros(len(starts), dtype=bool)
    unit[1:] = number[:-1] & np.isin(raw[1:], _UNIT_HASHES)
    unit &= ~opens
    name = capital & ~opens & ~unit
    words = np.select([number, unit, name], [_NUMBER, _UNIT, _NAME], raw)
    return Templates(words, raw, number | unit | name, rows)


@dataclass
class Windows:
    """Windows of benchmark items, as in the template or as written, sorted by hash."""

    size: int
    as_written: bool
    hashes: np.ndarray
    items: np.ndarray
    places: np.ndarray


def _windows(
    templates: Templates, size: int, rows: np.ndarray, literal_start: bool = False, as_written: bool = False
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, row and place in the row of each window that lies in one of the rows and says enough.

    With ``literal_start``, only windows that begin with a placeholder, taken as written.
    With ``as_written``, windows of the words without placeholders, which all say enough.
    """
    words = templates.raw if as_written else templates.words
    hashes = ngram_hashes(words, size, templates.raw if literal_start else None)
    starts = np.repeat(templates.bounds[:-1], np.diff(templates.bounds))[: len(hashes)]
    row = np.repeat(np.arange(len(templates.bounds) - 1), np.diff(templates.bounds))[: len(hashes)]
    at = np.arange(len(hashes))
    slots = np.concatenate([[0], np.cumsum(templates.is_slot)])
    literals = size - (slots[at + size] - slots[at])
    if literal_start:
        literals = np.where(templates.is_slot[at], literals + 1, 0)
    good = (at + size <= templates.bounds[1:][row]) & rows[row] & (as_written | (literals >= _LEAST_LITERALS))
    return hashes[good], row[good], (at - starts)[good]


class Benchmark:
    """A bounded number of benchmark items, ready to be searched for."""

    def __init__(self, ids: list[int], texts: pa.Array, window: int):
        self.ids = ids
        self.templates = canonical(texts)
        sizes = np.diff(self.templates.bounds)
        self.windows = []
        # An item shorter than the window is looked for as a whole.
        for size in sorted({min(int(n), window) for n in sizes if n >= _LEAST_WORDS}):
            for as_written in (False, True):
                hashes, items, places = _windows(
                    self.templates, size, np.minimum(sizes, window) == size, as_written=as_written
                )
                order = np.argsort(hashes, kind="stable")
                self.windows.append(Windows(size, as_written, hashes[order], items[order], places[order]))

    def _longest_run(self, text: Templates, begin: int, item: int, windows: list[tuple[int, int]]) -> tuple[int, int] | None:
        """Words and changed slots of the longest run whose values correspond; None if no window lies in one.

        The windows are at the same distance; the run is made of the words that they cover.
        """
        covered = sorted({p + i for p, size in windows for i in range(size)})
        window_ending = {p + size - 1: p for p, size in windows}
        forth, back, uses = {}, {}, Counter()
        left, changed, last_window, best = 0, 0, -1, None

        def values(p: int) -> tuple[int, int] | None:
            i = self.templates.bounds[item] + p
            return (int(self.templates.raw[i]), int(text.raw[begin + p])) if self.templates.is_slot[i] else None

        for right, p in enumerate(covered):
            if pair := values(p):
                a, b = pair
                while forth.get(a, b) != b or back.get(b, a) != a:
                    if old := values(covered[left]):
                        uses[old] -= 1
                        changed -= old[0] != old[1]
                        if not uses[old]:
                            del forth[old[0]], back[old[1]]
                    left += 1
                forth[a], back[b] = b, a
                uses[pair] += 1
                changed += a != b
            last_window = window_ending.get(p, last_window)
            if last_window >= covered[left]:
                found = right - left + 1, changed
                best = max(best or found, found, key=lambda x: (x[0], -x[1]))
        return best

    def search(self, column: pa.Array) -> Iterator[tuple[int, int, int, int, int]]:
        """Row, item id, matched and all words of the item, and changed slots of each leak."""
        text = canonical(column)
        all_rows = np.ones(len(column), dtype=bool)
        meetings: dict[tuple[int, int, int], list[tuple[int, int]]] = defaultdict(list)
        for w in self.windows:
            # The first word of a passage may look like a name where the passage was put in.
            starts = (False,) if w.as_written else (False, True)
            found = [_windows(text, w.size, all_rows, literal, w.as_written) for literal in starts]
            hashes, rows, places = map(np.concatenate, zip(*found, strict=True))
            first, last = np.searchsorted(w.hashes, hashes), np.searchsorted(w.hashes, hashes, side="right")
            for i in np.flatnonzero(last > first):
                for k in range(first[i], last[i]):
                    begin = int(text.bounds[rows[i]] + places[i] - w.places[k])
                    meetings[int(rows[i]), int(w.items[k]), begin].append((int(w.places[k]), w.size))
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for (row, item, begin), windows in meetings.items():
            if found := self._longest_run(text, begin, item, windows):
                best[row, item] = max(best.get((row, item), (0, 0)), found, key=lambda x: (x[0], -x[1]))
        for (row, item), (matched, changed) in best.items():
            size = int(self.templates.bounds[item + 1] - self.templates.bounds[item])
            yield row, self.ids[item], matched, size, changed


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
) -> DataFrame:
    """Documents that hold ``window`` or more words in a row of a benchmark item's template.

    One row per document and item: ``key``, ``item_id``, ``matched_words`` of
    ``item_words``, and ``changed_slots``, the placeholders with another value than
    in the item. Both are those of the longest run in which each value of the item
    has one value in the document. An item shorter than the window must occur as a whole. Words
    as written always count; with changed values, a window needs four plain words. An
    item of fewer than four words is never found. Items with the same text count as
    the one with the smallest id. Null and empty texts hold nothing and null item
    ids are skipped; a repeated document is reported as often as it occurs. Other
    columns are ignored.
    """
    spark = docs.sparkSession
    items = benchmark.where(F.col(item).isNotNull() & F.col(item_text).isNotNull())
    items = items.groupBy(F.col(item_text).alias("text")).agg(F.min(item).cast("bigint").alias("id"))
    parts = max(1, -(-items.count() // ITEMS_AT_ONCE))
    items = items.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)))
    rows = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"))

    def search(shared) -> DataFrame:
        def leaks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids, texts = shared.value
            wanted = Benchmark(ids, pa.array(texts, pa.string()), window)
            for batch in sliced(batches, "text"):
                if found := list(wanted.search(batch.column("text"))):
                    at, *columns = zip(*found, strict=True)
                    kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int32())
                    yield pa.record_batch(
                        [batch.column("key").take(pa.array(at)), *map(pa.array, columns, kinds)],
                        names=["key", "item_id", "matched_words", "item_words", "changed_slots"],
                    )

        return rows.mapInArrow(leaks, LEAKS)

    found = None
    for part in range(parts):
        own = items.where(F.col("part") == part).orderBy("id").collect()
        shared = spark.sparkContext.broadcast(([r["id"] for r in own], [r["text"] for r in own]))
        more = search(shared)
        found = more if found is None else found.union(more)
    return found.withColumnRenamed("key", key)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the benchmark items that it gives away."""
    read = lambda name: spark.read.parquet(f"{data_dir}/{name}.parquet")
    return find_leaks(read("documents"), read("benchmark"))
