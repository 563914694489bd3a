"""Known names found in free text, for any number of names and texts.

A name matches whatever its case, Unicode form and spacing, but only as whole
words. Texts are read word by word. At each word, a hashed filter of all names'
beginnings tells whether some name may go on here, so nearly all words end the
search at once. The filter has a bounded size and goes to every task; it can
only report too much, so what it lets through is joined to the names themselves.
The places found are masked in the original text, which otherwise stays as it is.
"""

from __future__ import annotations

import unicodedata
import zlib
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supportlens.operators.text_models import mask_entities
from supportlens.operators.traces import agent_pick

MASK = "[NAME]"
# Words (with combining marks), runs of white space, and single other characters.
_PARTS = regex.compile(r"([\p{L}\p{N}\p{M}]+)|(\s+)|.", regex.DOTALL)
_WHOLE = 0x5BD1E995  # marks the hash of a complete name, as opposed to a beginning
_MOST_BITS = 27


def _parts(text: str) -> list[tuple[int, int, bytes, bool]]:
    """Start, end, comparable form, and whether it is a word, for each part of a text."""
    found = []
    for match in _PARTS.finditer(text):
        word, space = match[1], match[2]
        if word and not word.isascii():
            word = unicodedata.normalize("NFD", unicodedata.normalize("NFD", word).casefold())
        form = " " if space else word.lower() if word else match[0]
        found.append((match.start(), match.end(), form.encode("utf-8", "surrogatepass"), bool(word)))
    return found


def _name_keys(bits: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Each name in comparable form, and the filter bits of its beginnings."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            keys, places = [], []
            for name in pdf["name"]:
                parts, crc, own = _parts(name.strip()), 0, []
                for _, _, form, _ in parts:
                    crc = zlib.crc32(form, crc)
                    own.append(crc & (1 << bits) - 1)
                keys.append(b"".join(p[2] for p in parts))
                places.append([*own, (crc ^ _WHOLE) & (1 << bits) - 1])
            yield pd.DataFrame({"name_key": keys, "bits": places})

    return run


def _filter_bits(keys: DataFrame, bits: int) -> bytes:
    """The filter as a bitmap: at most ``2 ** bits`` bits, set by whichever task has a name for them."""
    words = keys.select(F.explode("bits").alias("bit")).groupBy(F.shiftright("bit", 5).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit & 31 as int))")).alias("value"))
    table = np.zeros(1 << (bits - 5), "<u4")
    rows = words.toPandas()
    table[rows["word"].to_numpy(np.int64)] = rows["value"].to_numpy(np.int64).astype("<u4")
    return table.tobytes()


def _candidates(table: bytes, bits: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Places in each text where the filter lets a whole name through."""
    low = (1 << bits) - 1

    def known(code: int) -> int:
        code &= low
        return table[code >> 3] >> (code & 7) & 1

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            found = []
            for text_id, text in zip(pdf["text_id"], pdf["text"], strict=True):
                parts = _parts(text)
                words = [part[3] for part in parts] + [False]
                for first, (start, _, _, _) in enumerate(parts):
                    if first and words[first - 1]:
                        continue
                    crc = 0
                    for last in range(first, len(parts)):
                        crc = zlib.crc32(parts[last][2], crc)
                        if not known(crc):
                            break
                        if known(crc ^ _WHOLE) and not words[last + 1]:
                            key = b"".join(part[2] for part in parts[first : last + 1])
                            found.append((text_id, start, parts[last][1], key))
            yield pd.DataFrame(found, columns=["text_id", "start", "end", "name_key"])

    return run


def name_places(texts: DataFrame, names: DataFrame) -> DataFrame:
    """Where any of the names stands as whole words: ``text_id, start, end`` (from 0).

    ``texts`` has ``text_id`` (a string) and ``text``, ``names`` has ``name``; null
    and blank ones match nothing. Matches that overlap are all returned.
    """
    names = names.select("name").where(F.length(F.trim("name")) > 0).distinct()
    bits = min(max(int(names.count()).bit_length() + 5, 16), _MOST_BITS)
    keys = names.mapInPandas(_name_keys(bits), "name_key binary, bits array<bigint>")
    table = _filter_bits(keys, bits)
    found = texts.select("text_id", "text").where("text is not null").mapInPandas(
        _candidates(table, bits), "text_id string, start int, end int, name_key binary")
    return found.join(keys.select("name_key"), "name_key", "left_semi").select("text_id", "start", "end")


def _with_masks(i: int, column: str) -> Column:
    """The text of the i-th column up to its last match, where that ends, and the number of matches."""

    def mask(done: Column, place: Column) -> Column:
        before = F.substr(F.col(column), done["at"] + 1, place["start"] - done["at"])
        more = F.struct(F.concat(done["text"], before, F.lit(MASK)).alias("text"),
                        (-place["back"]).alias("at"), (done["n"] + 1).alias("n"))
        return F.when(place["start"] < done["at"], done).otherwise(more)

    own = F.filter("_places", lambda place: place["column"] == i)
    nothing = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"), F.lit(0).alias("n"))
    return F.coalesce(F.aggregate(own, nothing, mask), nothing)


def mask_names(df: DataFrame, key: str, columns: Sequence[str], names: DataFrame) -> DataFrame:
    """``df`` with known names in ``columns`` replaced by ``[NAME]``, and their number in ``names``.

    ``key`` is unique. Matches are taken from left to right; where several
    start, the longest. A null text stays null.
    """
    pieces = [F.struct(F.lit(i).alias("i"), F.col(c).alias("text")) for i, c in enumerate(columns)]
    texts = df.select(F.col(key).cast("string").alias("k"), F.explode(F.array(*pieces)).alias("t"))
    texts = texts.select(F.concat_ws(":", "t.i", "k").alias("text_id"), "t.text")
    place = F.struct("column", "start", (-F.col("end")).alias("back"))
    places = name_places(texts, names).select(
        F.substring_index("text_id", ":", 1).cast("int").alias("column"),
        F.expr("substring(text_id, instr(text_id, ':') + 1)").alias("_key"), "start", "end")
    places = places.groupBy("_key").agg(F.array_sort(F.collect_list(place)).alias("_places"))
    joined = df.join(places, F.col(key).cast("string") == F.col("_key"), "left")
    joined = joined.withColumns({f"_done{i}": _with_masks(i, column) for i, column in enumerate(columns)})
    masked = {c: F.concat(F.col(f"_done{i}.text"), F.substr(F.col(c), F.col(f"_done{i}.at") + 1))
              for i, c in enumerate(columns)}
    total = sum((F.col(f"_done{i}.n") for i in range(len(columns))), F.lit(0))
    return joined.withColumns(masked | {"names": total}).select(*df.columns, "names")


def share_safe_traces(spans: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Finished assistant traces with customers' names and contact data masked.

    One row per trace: ``version``, the masked ``question`` and ``answer``, and how
    many ``names`` and ``contacts`` (e-mails, cards, IP addresses, phones) were masked.
    """
    finished = spans.where((F.col("kind") == "AGENT") & F.col("end_ts").isNotNull())
    traces = finished.groupBy("trace_id").agg(agent_pick().alias("a")).select(
        "trace_id", "a.version", F.col("a.input").alias("question"), F.col("a.output").alias("answer"))
    named = mask_names(traces, "trace_id", ["question", "answer"], subscribers.select(F.col("full_name").alias("name")))
    contacts, masked = F.lit(0), {}
    for column in ("question", "answer"):
        masked[column], counts = mask_entities(column)
        contacts = contacts + sum((F.coalesce(n, F.lit(0)) for n in counts.values()), F.lit(0))
    return named.select("trace_id", "version", masked["question"].alias("question"),
                        masked["answer"].alias("answer"), "names", contacts.cast("int").alias("contacts"))
