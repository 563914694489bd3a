"""The term index of the knowledge search: postings, corpus statistics and score parts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

K1 = 1.2
B = 0.75
_BATCH_CHUNKS = 1024


def build_postings(chunks: DataFrame) -> DataFrame:
    """``(term, chunk_id, tf, df, chunk_len)`` for every term of every chunk.

    Term frequencies are counted per (term, chunk); document frequencies per
    term. Attaching df joins on term, where very common terms are skewed;
    AQE's skew-join handling splits those partitions.
    """
    postings = (
        chunks.select("chunk_id", "n_tokens", F.explode(F.split("text", " ")).alias("term"))
        .where(F.col("term") != "")
        .groupBy("term", "chunk_id")
        .agg(F.count(F.lit(1)).cast("int").alias("tf"), F.first("n_tokens").alias("chunk_len"))
    )
    df = postings.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    return postings.join(df, "term").select("term", "chunk_id", "tf", "df", "chunk_len")


def corpus_stats(chunks: DataFrame) -> DataFrame:
    """Chunk count and mean chunk length: the BM25 normalisers."""
    return chunks.agg(F.count(F.lit(1)).alias("chunks"),
                      F.avg("n_tokens").alias("avg_len"))


def count_terms(chunks: DataFrame) -> DataFrame:
    """One row for each distinct term of a chunk, with its count ``tf`` and the chunk's other columns.

    ``text`` holds the chunk's terms, separated by single spaces.
    """
    kept = [f for f in chunks.schema.fields if f.name != "text"]
    names = [f.name for f in kept]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, _BATCH_CHUNKS):
                rows = batch.slice(first, _BATCH_CHUNKS)
                words = pc.split_pattern(rows["text"], " ")
                terms = pc.list_flatten(words).dictionary_encode()
                size = max(1, len(terms.dictionary))
                owner = pc.list_parent_indices(words).to_numpy().astype(np.int64)
                found, tf = np.unique(owner * size + terms.indices.to_numpy(), return_counts=True)
                term, owner = terms.dictionary.take(pa.array(found % size)), pa.array(found // size)
                counts = pa.RecordBatch.from_arrays(
                    [term, pa.array(tf, pa.int32()), *(rows[name].take(owner) for name in names)], ["term", "tf", *names])
                yield counts.filter(pc.not_equal(term, ""))

    schema = T.StructType([T.StructField("term", T.StringType()), T.StructField("tf", T.IntegerType()), *kept])
    return chunks.mapInArrow(counted, schema)


def term_weights(postings: DataFrame, stats: DataFrame) -> DataFrame:
    """Adds ``weight``, a term's BM25 score part in a chunk but for its rarity, and the number of all ``chunks``."""
    n_chunks, avg_len = (stats.select(name).scalar() for name in ("chunks", "avg_len"))
    weight = F.col("tf") * (K1 + 1) / (F.col("tf") + K1 * (1 - B + B * F.col("chunk_len") / avg_len))
    return postings.withColumns({"weight": weight, "chunks": n_chunks})


def rarity(chunks: Column, df: Column) -> Column:
    """BM25's inverse document frequency of a term that ``df`` of all ``chunks`` hold."""
    return F.log(1 + (chunks - df + 0.5) / (df + 0.5))
