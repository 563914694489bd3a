"""Language identification by naive Bayes over hashed character n-grams.

The model is one matrix of log-probabilities, languages by hash buckets, so its
size doesn't depend on the corpus. Batches of text are scored by looking up the
buckets that occur in them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supportlens.llm.sums import sum_over_partitions
from supportlens.llm.words import mix, sliced, text_bytes

UNKNOWN = "und"
MOST_LANGUAGES = 1000  # keeps the matrix below 64 MB
_BUCKETS = 1 << 14
_ORDERS = (2, 3)
_CHARACTERS = [chr(i) if not 0xD800 <= i < 0xE000 else " " for i in range(1 << 16)]
#: Hash of each character, lower-cased; all but letters count as one blank.
_CODES = mix(
    np.array([ord(c.lower()) if c.isalpha() and len(c.lower()) == 1 else 32 for c in _CHARACTERS], np.uint64)
)
_BLANK = _CODES[32]


def _buckets(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, the buckets of all texts and the bounds of texts in them.

    Runs of blanks are one blank, and each text begins with one.
    """
    data, bounds = text_bytes(column)
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    firsts = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    bounds = firsts[bounds]
    codes = np.where(points < 1 << 16, _CODES[np.minimum(points, 0xFFFF)], mix(points.astype(np.uint64)))
    starts = bounds[:-1][np.diff(bounds) > 0]
    blank = codes == _BLANK
    blank[starts] = False
    keep = np.ones(len(codes), dtype=bool)
    keep[1:] = ~(blank[1:] & (codes[:-1] == _BLANK))
    kept = np.concatenate([[0], np.cumsum(keep)])[bounds]
    codes = np.insert(codes[keep], kept[:-1], _BLANK)
    bounds = kept + np.arange(len(kept))
    for n in _ORDERS:
        grams = codes[: max(0, len(codes) - n + 1)]
        for k in range(1, n):
            grams = grams * np.uint64(0x9E3779B97F4A7C15) + codes[k : len(grams) + k]
        inside = np.ones(len(grams), dtype=bool)
        for k in range(1, n):  # no n-gram reaches into the next text
            at = bounds[1:-1] - k
            inside[at[(at >= 0) & (at < len(grams))]] = False
        found = (mix(grams[inside]) >> np.uint64(50)).astype(np.int64)
        yield found, np.concatenate([[0], np.cumsum(inside)])[np.minimum(bounds, len(grams))]


@dataclass
class LanguageModel:
    languages: list[str]
    log_probs: np.ndarray  # buckets by languages, per n-gram length one after the other
    prior: np.ndarray

    def posteriors(self, column: pa.Array) -> np.ndarray:
        """Probability of each language for each text."""
        logs = np.repeat(self.prior[None], len(column), 0)
        for k, (found, bounds) in enumerate(_buckets(column)):
            table = self.log_probs[k]
            for j in range(len(self.languages)):
                sums = np.concatenate([[0], np.cumsum(table[j][found])])
                logs[:, j] += sums[bounds[1:]] - sums[bounds[:-1]]
        logs = np.exp(logs - logs.max(1, keepdims=True))
        return logs / logs.sum(1, keepdims=True)


def fit_languages(labelled: DataFrame) -> LanguageModel | None:
    """Learn from all rows with ``text`` and a non-null ``lang``; None without any.

    More than ``MOST_LANGUAGES`` different values are an error.
    """
    labelled = labelled.where("lang is not null")
    names = [r[0] for r in labelled.select("lang").distinct().limit(MOST_LANGUAGES + 1).collect()]
    if len(names) > MOST_LANGUAGES:
        raise ValueError(f"more than {MOST_LANGUAGES} different languages; is this the right column?")
    if not names:
        return None
    names.sort()
    index = pa.array(names, pa.string())
    shape = (len(_ORDERS), len(names), _BUCKETS)

    def count(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        total, texts = np.zeros(shape), np.zeros(len(names))
        for batch in sliced(batches, "text"):
            lang = pc.index_in(batch.column("lang").cast(pa.string()), index).to_numpy(False)
            texts += np.bincount(lang, minlength=len(names))
            for k, (found, bounds) in enumerate(_buckets(batch.column("text"))):
                place = np.repeat(lang * _BUCKETS, np.diff(bounds)) + found
                total[k] += np.bincount(place, minlength=total[k].size).reshape(total[k].shape)
        return np.concatenate([texts, total.ravel()])

    sums = sum_over_partitions(labelled.select("text", "lang"), count)
    texts, counts = sums[: len(names)], sums[len(names) :].reshape(shape) + 0.5
    return LanguageModel(names, np.log(counts / counts.sum(2, keepdims=True)), np.log(texts / texts.sum()))


def identify_languages(
    docs: DataFrame, training: Column, key: str = "doc_id", text: str = "text", lang: str = "lang"
) -> DataFrame:
    """``key``, ``lang_pred`` and ``score`` (the probability of that language) of every row.

    Learns from the rows where ``training`` holds and ``lang`` isn't null. A null
    text, a text without a letter, and every text if there is nothing to learn
    from is ``und`` with score 0. Equal probabilities go to the first language in
    alphabetical order. Other columns are ignored.
    """
    rows = docs.select(
        F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang"), training.alias("training")
    )
    model = fit_languages(rows.where("training"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in sliced(batches, "text"):
            texts = batch.column("text")
            known = [bool(t) and any(map(str.isalpha, t)) for t in texts.to_pylist()]
            names, scores = [UNKNOWN] * len(known), np.zeros(len(known))
            if model:
                found = model.posteriors(texts)
                scores = np.where(known, found.max(1), 0)
                names = [model.languages[i] if k else UNKNOWN for i, k in zip(found.argmax(1), known, strict=True)]
            yield pa.record_batch({"key": batch.column("key"), "lang_pred": pa.array(names), "score": pa.array(scores)})

    found = rows.select("key", "text").mapInArrow(predict, "key bigint, lang_pred string, score double")
    return found.withColumnRenamed("key", key)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify_languages(docs, ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
