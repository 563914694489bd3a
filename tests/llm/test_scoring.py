import math
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from supportlens.llm import blocks, scoring
from supportlens.llm.scoring import document_scores, score_texts

from .helpers import ODD_TEXTS, docs, random_texts, words


def plain_scores(texts, training, order, prior):
    """Every n-gram of all training texts in one table, scored word by word."""
    counts = Counter()
    for text in (t for i, t in enumerate(texts) if training(i)):
        tokens = ["<s>", *words(text), "</s>"]
        for n in range(1, order + 1):
            counts.update(tuple(tokens[i : i + n]) for i in range(len(tokens) - n + 1))
    known = {k: v for k, v in counts.items() if len(k) == 1 and k != ("<s>",)}
    total, size = sum(known.values()), len(known)

    def prob(context, word):
        if not context:
            return (counts[(word,)] + 0.5) / (total + 0.5 * (size + 1))
        seen = counts[context] if context != ("</s>",) else 0
        return (counts[(*context, word)] + prior * prob(context[1:], word)) / (seen + prior)

    out = []
    for text in texts:
        tokens = ["<s>", *words(text), "</s>"]
        score = sum(
            math.log10(prob(tuple(tokens[max(0, i - order + 1) : i]), tokens[i])) for i in range(1, len(tokens))
        )
        base = sum(math.log10(prob((), t)) for t in tokens[1:])
        out.append((len(tokens) - 1, sum(t in {k[0] for k in known} for t in tokens[1:]), total, base, score))
    return out


@pytest.mark.parametrize("order", [1, 2, 3])
def test_equals_one_big_table(spark, order):
    texts = [*random_texts(60, most=700), *ODD_TEXTS[:-2], None, "the the the"]
    found = score_texts(docs(spark, texts), F.col("doc_id") % 3 != 1, order=order, prior=5.0, block_bytes=20_000)
    rows = {r[0]: r[1:] for r in found.collect()}
    expected = plain_scores(texts, lambda i: i % 3 != 1, order, 5.0)
    assert len(rows) == len(texts)
    for i, want in enumerate(expected):
        assert rows[i] == pytest.approx(want, rel=1e-9), i


def test_documents_are_scored_with_two_words_of_context(spark, tmp_path):
    texts = random_texts(60)
    docs(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r["doc_id"]: r for r in document_scores(spark, str(tmp_path)).collect()}
    expected = plain_scores(texts, lambda i: not rows[i]["held_out"], 3, 200.0)
    assert [rows[i]["score"] for i in range(60)] == pytest.approx([x[-1] for x in expected], rel=1e-9)


def test_context_helps_on_texts_it_has_not_seen(spark):
    """Made-up texts in which each word names the next."""
    texts = [" ".join(f"w{(i + k) % 50}" for k in range(60)) for i in range(200)]
    rows = score_texts(docs(spark, texts), F.col("doc_id") < 150, prior=5.0).where("doc_id >= 150").collect()
    assert all(r["score"] > 0.5 * r["base_score"] for r in rows)


def test_nothing_to_learn_from_and_no_rows(spark):
    rows = score_texts(docs(spark, ["a b"]), F.lit(None).cast("boolean")).collect()
    assert rows[0]["n_known"] == rows[0]["train_tokens"] == 0 and rows[0]["score"] == pytest.approx(0)
    assert score_texts(docs(spark, []), F.lit(True)).count() == 0


def test_slices_of_a_block_score_like_the_whole(spark, monkeypatch):
    texts = docs(spark, [*ODD_TEXTS, *random_texts(60)])
    whole = sorted(map(tuple, score_texts(texts, F.col("doc_id") % 5 != 1).collect()))
    monkeypatch.setattr(scoring, "_SLICE_BYTES", 200)
    sliced = sorted(map(tuple, score_texts(texts, F.col("doc_id") % 5 != 1).collect()))
    assert [r[:4] for r in sliced] == [r[:4] for r in whole]
    assert [r[4:] for r in sliced] == [pytest.approx(r[4:], abs=1e-9) for r in whole]


def test_keys_are_added_up_in_little_memory():
    rng = np.random.default_rng(1)
    every = np.unique(rng.integers(0, 2**63, 3_000_000).astype(np.uint64))
    keys = [np.sort(rng.choice(every, 1_000_000, replace=False)) for _ in range(6)]
    asked = pa.concat_tables(blocks._send(b, k, np.full(len(k), b + 1, np.uint32), 1, np.uint64) for b, k in enumerate(keys))
    tracemalloc.start()
    found = blocks._add_up(asked, np.uint64)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40 * 6_000_000
    expected = sum(np.isin(keys[0], k) * (b + 1) for b, k in enumerate(keys))
    assert (blocks._unpacked(found["totals"][0].as_py(), np.int64) == expected).all()
    assert found["weight_sum"][0].as_py() == sum((b + 1) * int((k & np.uint64(1) == 0).sum()) for b, k in enumerate(keys))


def test_ngrams_of_a_block_are_counted_in_little_memory(spark, monkeypatch):
    held = {}

    def hold(blocks, count, keys_of, use, schema):
        held["keys_of"] = keys_of
        return spark.createDataFrame([], schema)

    monkeypatch.setattr(scoring, "with_totals", hold)
    score_texts(docs(spark, []), F.lit(True))
    rng = np.random.default_rng(4)
    texts = [" ".join(f"w{w}" for w in rng.zipf(1.3, 1000) % 50_000) for _ in range(1000)]
    block = pa.table({"text": texts, "training": [True] * len(texts)})
    tracemalloc.start()
    keys, weights = held["keys_of"](block)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert weights.sum() == sum(1002 + 1001 + 1000 for _ in texts) and (keys[1:] > keys[:-1]).all()
    assert peak < 75 * 1_000_000
