"""A quality classifier on document statistics.

Random Fourier features approximate a Gaussian kernel over the statistics, so
ridge regression on them is a kernel method whose normal equations have a fixed
size and add up over partitions. Isotonic regression on labelled rows left out of
the fit turns the raw values into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supportlens.llm.sums import sum_over_partitions
from supportlens.llm.words import sliced, text_bytes, word_hashes
from supportlens.session import reliable_checkpoint

STATISTICS = (
    "log_bytes", "log_words", "word_length", "upper", "digits", "symbols", "sentence_ends",
    "non_ascii", "lines", "distinct_words", "repeats_previous", "most_frequent_word",
)
_BINS = 1000  # of raw values, for the calibration


def _per_row(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of the values between bounds; empty rows give 0."""
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.float64)])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def statistics(column: pa.Array) -> np.ndarray:
    """A row of ``STATISTICS`` for each text; shares are of bytes or words."""
    data, bounds = text_bytes(column)
    size = np.maximum(np.diff(bounds), 1)
    words, word_bounds = word_hashes(column)
    counts = np.diff(word_bounds)
    n = np.maximum(counts, 1)
    share = lambda mask: _per_row(mask, bounds) / size
    upper, digit = (data >= 65) & (data <= 90), (data >= 48) & (data <= 57)
    ascii_letter = upper | ((data >= 97) & (data <= 122))
    space, other = data <= 32, data >= 128
    rows = np.repeat(np.arange(len(counts)), counts)
    again = np.zeros(len(words))
    again[1:] = (words[1:] == words[:-1]) & (rows[1:] == rows[:-1])
    # Sorted by row and word, equal words of a text stand together.
    by_word = np.sort((rows.astype(np.uint64) << np.uint64(40)) | (words >> np.uint64(24)))
    first = np.flatnonzero(np.concatenate([[True], by_word[1:] != by_word[:-1]])[: len(by_word)])
    owner = (by_word[first] >> np.uint64(40)).astype(np.int64)
    most = np.zeros(len(counts))
    np.maximum.at(most, owner, np.diff(np.append(first, len(by_word))))
    return np.column_stack(
        [
            np.log1p(np.diff(bounds)),
            np.log1p(counts),
            np.minimum(size / n, 50),
            share(upper),
            share(digit),
            share(~(ascii_letter | digit | space | other)),
            share(np.isin(data, [33, 46, 63])),
            share(other),
            share(data == 10),
            np.bincount(owner, minlength=len(counts)) / n,
            _per_row(again, word_bounds) / n,
            most / n,
        ]
    )


@dataclass
class QualityModel:
    """Fixed-size parameters; ``levels`` maps raw values to probabilities."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    levels: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        inner = (stats - self.mean) / self.scale @ self.directions + self.phases
        waves = np.cos(inner) * np.sqrt(2 / len(self.phases))
        return np.column_stack([waves, np.ones(len(stats))])

    def values(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def scores(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.values(stats), self.raw, self.levels)


def isotonic(x: np.ndarray, y: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent violators: points of a rising fit to means ``y`` of ``n`` rows at ``x``."""
    pools: list[list[float]] = []  # rows, sum of y, sum of x
    for xi, yi, ni in zip(x, y, n, strict=True):
        pools.append([ni, yi * ni, xi * ni])
        while len(pools) > 1 and pools[-2][1] * pools[-1][0] >= pools[-1][1] * pools[-2][0]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    rows, sums, places = np.array(pools).T
    return places / rows, sums / rows


def _matrix(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, pa.RecordBatch]]:
    for batch in batches:
        if batch.num_rows:
            flat = batch.column("stats").flatten().to_numpy()
            yield flat.reshape(batch.num_rows, len(STATISTICS)), batch


def with_statistics(docs: DataFrame, key: str, text: str) -> DataFrame:
    """The statistics of every text as an array, stored so that texts are read once."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            stats = statistics(batch.column("text"))
            flat = pa.array(stats.ravel())
            lists = pa.ListArray.from_arrays(np.arange(len(stats) + 1, dtype=np.int32) * len(STATISTICS), flat)
            yield pa.record_batch({"key": batch.column("key"), "stats": lists})

    rows = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"))
    return reliable_checkpoint(rows.mapInArrow(measure, "key bigint, stats array<double>"))


def fit_quality(labelled: DataFrame, features: int = 256, width: float = 3.0, ridge: float = 1e-3, seed: int = 7) -> QualityModel:
    """Fit on rows with ``key``, ``stats`` and ``label`` 0 or 1.

    A fifth of them, chosen by key, calibrates the scores. Without labelled rows
    every score is 0.5.
    """
    d = len(STATISTICS)
    rng = np.random.default_rng(seed)
    model = QualityModel(
        np.zeros(d), np.ones(d), rng.normal(size=(d, features)) / width,
        rng.uniform(0, 2 * np.pi, features), np.zeros(features + 1), np.zeros(1), np.full(1, 0.5),
    )
    calibrates = F.pmod(F.xxhash64("key"), F.lit(5)) == 0
    fitting, checking = labelled.where(~calibrates), labelled.where(calibrates)

    def moments(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros((3, d))
        for x, _ in _matrix(batches):
            total += [np.full(d, len(x)), x.sum(0), (x**2).sum(0)]
        return total.ravel()

    total = sum_over_partitions(fitting.select("stats"), moments)
    if total is None or not total[0]:
        return model
    n, sums, squares = total.reshape(3, d)
    model.mean = sums / n
    model.scale = np.sqrt(np.maximum(squares / n - model.mean**2, 1e-6))

    def equations(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros((features + 1, features + 2))
        for x, batch in _matrix(batches):
            z = model.features(x)
            total += z.T @ np.column_stack([z, batch.column("label").to_numpy()])
        return total.ravel()

    total = sum_over_partitions(fitting.select("stats", "label"), equations).reshape(features + 1, -1)
    gram = total[:, :-1] + ridge * n[0] * np.eye(features + 1) / features
    model.weights = np.linalg.solve(gram, total[:, -1])

    def histogram(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros((2, _BINS))
        for x, batch in _matrix(batches):
            place = np.clip((model.values(x) + 0.5) / 2 * _BINS, 0, _BINS - 1).astype(int)
            labels = batch.column("label").to_numpy()
            total += [np.bincount(place, minlength=_BINS), np.bincount(place, labels, _BINS)]
        return total.ravel()

    total = sum_over_partitions(checking.select("stats", "label"), histogram)
    if total is None or not total.any():
        model.raw, model.levels = np.array([0.0, 1.0]), np.array([0.0, 1.0])
        return model
    rows, ones = total.reshape(2, _BINS)
    used = np.flatnonzero(rows)
    places = (used + 0.5) / _BINS * 2 - 0.5
    model.raw, model.levels = isotonic(places, ones[used] / rows[used], rows[used])
    return model


def quality_scores(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality"
) -> DataFrame:
    """``key`` and ``score`` (0 to 1, higher for texts like those labelled 1) of every row.

    ``labels`` gives 0 or 1 for some keys; other values, nulls and unknown keys
    teach nothing, repeated ones count each time. Null and empty texts are scored
    by their statistics, which are zeros. Other columns are ignored.
    """
    stats = with_statistics(docs, key, text)
    known = labels.select(F.col(key).cast("bigint").alias("key"), F.col(label).cast("int").alias("label"))
    labelled = stats.join(known.where("label in (0, 1)"), "key").withColumn("label", F.col("label").cast("double"))
    model = fit_quality(reliable_checkpoint(labelled))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x, batch in _matrix(batches):
            yield pa.record_batch({"key": batch.column("key"), "score": pa.array(model.scores(x))})

    return stats.mapInArrow(score, "key bigint, score double").withColumnRenamed("key", key)


#: Documents that score less are rejected.
LEAST_SCORE = 0.7


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scores = quality_scores(docs, labels.where(~held_out))
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted")
    )
