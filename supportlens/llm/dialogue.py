"""The cheapest edits that give a conversation its proper structure.

A proper conversation may start with a system turn; after it, user and assistant
turns alternate, and the assistant has the last word. Four places cut this
pattern: its begin, and after a system, user or assistant turn. The repair grammar
has one symbol for each pair of places, and one binary rule ``(a, c) -> (a, b)
(b, c)``; each turn gives the pairs that keeping, changing or deleting it allows,
and inserted turns may stand around every span. Cells hold the least cost and, of
equally cheap edits, the first in ASCII order. Since the symbols say where a span
begins and ends, each way to cut a span gives the same cell, so one cut is enough
and spans double in length from level to level.

Long conversations are cut into ranges of turn numbers that are parsed in
parallel; only their cells meet in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supportlens.session import fresh_work_path

KEEP, CHANGE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, CHANGE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5  # of a turn that stays although its text breaks off

#: For each place in the pattern, the turns that may follow and the place after them.
_NEXT = [{"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}]
_ENDS = (0, 3)
_TURNS_AT_ONCE = 256
_SPACE = " \t\n\x0b\x0c\r"

#: (place before, place after) -> (cost, letters of the edits)
Cell = dict[tuple[int, int], tuple[int, str]]


def _put(cell: Cell, places: tuple[int, int], cost: int, edits: str) -> None:
    if places not in cell or (cost, edits) < cell[places]:
        cell[places] = cost, edits


def joined(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans taken together."""
    cell: Cell = {}
    for (a, b), (cost, edits) in left.items():
        for (start, c), (more, others) in right.items():
            if b == start:
                _put(cell, (a, c), cost + more, edits + others)
    return cell


def _inserted() -> Cell:
    """What can stand between two turns: nothing, or inserted user and assistant turns."""
    cell: Cell = {(place, place): (0, "") for place in range(len(_NEXT))}
    for _ in _NEXT:
        for (a, b), (cost, edits) in list(cell.items()):
            for role, after in _NEXT[b].items():
                if role != "s":
                    _put(cell, (a, after), cost + COST[INSERT], edits + INSERT)
    return cell


_BETWEEN = _inserted()


@lru_cache(maxsize=64)
def _turn_cell(role: str, fault: str) -> Cell:
    """What one turn can give; ``role`` is its initial, ``fault`` as in ``parse_conversations``."""
    cell: Cell = {(place, place): (COST[DELETE], DELETE) for place in range(len(_NEXT))}
    if fault not in "bd":
        extra = TRUNCATED_COST if fault == "t" else 0
        for place, follows in enumerate(_NEXT):
            for turn, after in follows.items():
                if turn == role:
                    _put(cell, (place, after), COST[KEEP] + extra, KEEP)
                if turn != "s":
                    _put(cell, (place, after), COST[CHANGE] + extra, CHANGE)
    return joined(joined(_BETWEEN, cell), _BETWEEN)


def combined(cells: list[Cell]) -> Cell:
    """The cell of a whole row of spans, from the bottom up."""
    while len(cells) > 1:
        pairs = [joined(*cells[i : i + 2]) for i in range(0, len(cells) - 1, 2)]
        cells = pairs + cells[len(pairs) * 2 :]
    return cells[0] if cells else _BETWEEN


@lru_cache(maxsize=20_000)
def _short_cell(roles: str, faults: str) -> Cell:
    return combined([_turn_cell(*turn) for turn in zip(roles, faults, strict=True)])


def span_cell(roles: str, faults: str) -> Cell:
    """The cell of some turns; most conversations are short and look like others."""
    parts = range(0, len(roles), 16)
    return combined([_short_cell(roles[i : i + 16], faults[i : i + 16]) for i in parts])


def cheapest(cell: Cell) -> tuple[int, str]:
    """Cost and edits of the best way to a whole conversation."""
    return min(cell[0, end] for end in _ENDS if (0, end) in cell)


_CELL = "array<struct<start: int, stop: int, cost: bigint, edits: string>>"
_PARSED = dict.fromkeys(["blank", "duplicate", "truncated", "illegal", "cost"], pa.int64())
_PARSED |= {"audit": pa.string(), "spans": pa.list_(pa.int64()), "sizes": pa.list_(pa.int64())}


def _parse_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32(), "cost": pa.int64(), "edits": pa.string()}))
    for batch in batches:
        turns = zip(batch.column("roles").to_pylist(), batch.column("faults").to_pylist(), strict=True)
        cells = [
            [{"start": a, "stop": b, "cost": c, "edits": e} for (a, b), (c, e) in span_cell(*t).items()] for t in turns
        ]
        yield batch.append_column("cell", pa.array(cells, kind))


def _parse_wholes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found: dict[str, list] = {name: [] for name in _PARSED}
        for ranges in batch.column("ranges").to_pylist():
            cells = [{(x["start"], x["stop"]): (x["cost"], x["edits"]) for x in r["cell"]} for r in ranges]
            roles, faults = ("".join(r[name] for r in ranges) for name in ("roles", "faults"))
            counts = [faults.count(fault) for fault in "bdt"]
            illegal = len(roles) - 1 - sum(roles.count(pair) for pair in ("su", "ua", "au"))
            spans, sizes = [r["span"] for r in ranges], [len(r["roles"]) for r in ranges]
            row = (*counts, illegal, *cheapest(combined(cells)), spans, sizes)
            for values, value in zip(found.values(), row, strict=True):
                values.append(value)
        columns = {name: pa.array(values, _PARSED[name]) for name, values in found.items()}
        yield pa.record_batch({name: batch.column(name) for name in ("key", "gaps")} | columns)


def _edit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per turn of the repaired conversation: its position, role, and where its text comes from."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i].as_py() for name in ("key", "audit", "spans", "sizes")}
            places = ((s, n) for s, size in zip(row["spans"], row["sizes"], strict=True) for n in range(1, size + 1))
            length = len(row["audit"]) - row["audit"].count(DELETE)
            columns: dict[str, list] = {name: [] for name in ("span", "place", "position", "role")}
            position = 0
            for edit in row["audit"]:
                span, place = (None, None) if edit == INSERT else next(places)
                if edit == DELETE:
                    continue
                # An odd number of turns starts with the system's.
                role = None if edit == KEEP else "user" if (position - length) % 2 == 0 else "assistant"
                for name, value in zip(columns, (span, place, position, role), strict=True):
                    columns[name].append(value)
                position += 1
            for first in range(0, length, 10_000):
                part = {name: values[first : first + 10_000] for name, values in columns.items()}
                yield pa.record_batch(
                    {"key": pa.array([row["key"]] * len(part["span"]), pa.int64())}
                    | {n: pa.array(v, pa.string() if n == "role" else pa.int64()) for n, v in part.items()}
                )


def _with(left: DataFrame, right: DataFrame, names: list[str]) -> DataFrame:
    """Left join on the named columns, where null equals null."""
    condition, others = F.lit(True), {name: f"right_{name}" for name in names}
    for name, other in others.items():
        condition &= F.col(name).eqNullSafe(F.col(other))
    return left.join(right.withColumnsRenamed(others), condition, "left").drop(*others.values())


def _placed(conversations: DataFrame, key: str) -> DataFrame:
    """Turns with their place in a range of turn numbers and a hash of role and text."""
    named = [F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name) for name in ("role", "text")]
    rows = conversations.select(F.col(key).cast("bigint").alias("key"), F.col("turn").cast("bigint"), *named)
    # Turns without a number come first, in a range of their own.
    span = F.coalesce(F.floor(F.col("turn") / _TURNS_AT_ONCE), F.lit(-(1 << 62)))
    order = Window.partitionBy("key", "span").orderBy("turn", "role", "text")
    rows = rows.withColumn("span", span).withColumn("place", F.row_number().over(order).cast("bigint"))
    return rows.withColumn("same", F.xxhash64("role", "text"))


def _judged(rows: DataFrame) -> DataFrame:
    """Each turn's first fault: blank, duplicate, truncated or none (``b d t -``)."""
    ending = F.substring(F.btrim("text", F.lit(_SPACE)), -1, 1)
    initial = F.substring("role", 1, 1)
    light = rows.select(
        "key", "span", "place", "turn", "same",
        F.when(initial.isin("s", "u", "a"), initial).otherwise("-").alias("role"),
        F.when(ending == "", "b").when(~ending.isin(".", "!", "?"), "t").otherwise("-").alias("fault"),
    )
    repeated = light.groupBy("key", "same").agg(F.min(F.struct("span", "place")).alias("earliest"), F.count("*").alias("n"))
    repeated = repeated.where("n > 1")
    later = F.col("earliest") < F.struct("span", "place")
    fault = F.when((F.col("fault") != "b") & later, "d").otherwise(F.col("fault"))
    return _with(light, repeated, ["key", "same"]).withColumn("fault", fault)


def _letters(name: str) -> Column:
    return F.array_join(F.transform("turns", lambda turn: turn[name]), "").alias(name + "s")


def parse_conversations(conversations: DataFrame, key: str = "conv_id") -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation, and its turns after the cheapest repair.

    ``conversations`` has ``key, turn, role, text``; turns go by number (null
    first), then role, then text. A turn is blank if its text has only white space,
    else duplicate if an earlier turn has its role and text, else truncated if its
    text doesn't end in ``. ! ?``. Blank and duplicate turns are deleted.

    The first result has for each conversation ``key``, ``gaps`` (turn numbers
    missing between the first and last), the number of ``blank``, ``duplicate`` and
    ``truncated`` turns, ``illegal`` (neighbours whose roles can't follow each
    other), the ``cost`` of the repair and its edits in order (``audit``: K keeps a
    turn, R changes its role, D deletes it, I inserts an empty one). The second has
    ``key, position, role, text`` of each repaired turn, from position 0.

    A null role or text counts as one space. Turns with a null key are one
    conversation. A role's first letter decides what it is. Other columns are ignored.
    """
    spark = conversations.sparkSession
    placed, parsed = (fresh_work_path(spark, name) for name in ("turns", "parsed-conversations"))
    _placed(conversations, key).write.parquet(placed)
    rows = spark.read.parquet(placed)
    turn = F.struct("place", "role", "fault")
    spans = _judged(rows).groupBy("key", "span").agg(
        F.array_sort(F.collect_list(turn)).alias("turns"),
        F.min("turn").alias("first"), F.max("turn").alias("last"), F.size(F.collect_set("turn")).alias("numbers"),
    )
    spans = spans.select("key", "span", "first", "last", "numbers", _letters("role"), _letters("fault"))
    names = "key bigint, span bigint, first bigint, last bigint, numbers int, roles string, faults string"
    cells = spans.mapInArrow(_parse_ranges, f"{names}, cell {_CELL}")
    wholes = cells.groupBy("key").agg(
        F.array_sort(F.collect_list(F.struct("span", "roles", "faults", "cell"))).alias("ranges"),
        F.coalesce(F.max("last") - F.min("first") + 1 - F.sum("numbers"), F.lit(0)).alias("gaps"),
    )
    counts = "blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"
    schema = f"key bigint, gaps bigint, {counts}, spans array<bigint>, sizes array<bigint>"
    wholes.mapInArrow(_parse_wholes, schema).write.parquet(parsed)
    reports = spark.read.schema(schema).parquet(parsed)
    edits = reports.mapInArrow(_edit_rows, "key bigint, span bigint, place bigint, position bigint, role string")
    texts = rows.select("key", "span", "place", F.col("role").alias("own_role"), "text")
    turns = _with(edits, texts, ["key", "span", "place"]).select(
        F.col("key").alias(key),
        "position",
        F.coalesce("role", "own_role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    return reports.drop("spans", "sizes").withColumnRenamed("key", key), turns


def _hash_transcripts(key: str) -> Callable:
    """Read sorted turns one by one, so that a conversation of any length fits."""

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owner, digest = None, None

        def row() -> pa.RecordBatch:
            return pa.record_batch({key: pa.array([owner], pa.int64()), "sha256": pa.array([digest.hexdigest()])})

        for batch in batches:
            columns = (batch.column(name).to_pylist() for name in (key, "position", "role", "text"))
            done = []
            for conversation, position, role, text in zip(*columns, strict=True):
                if position == 0:
                    if digest:
                        done.append(row())
                    owner, digest = conversation, hashlib.sha256()
                digest.update(f"{chr(10) if position else ''}{role}:{text}".encode())
            if done:
                yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
        if digest:
            yield row()

    return stream


def transcript_hashes(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    r"""SHA-256 of each conversation written as ``role:text`` turns, joined by \n: ``key, sha256``."""
    dealt = turns.repartition(key).sortWithinPartitions(key, "position")
    return dealt.mapInArrow(_hash_transcripts(key), f"{key} bigint, sha256 string")
