import math
import random
import re
from collections import Counter
from pathlib import Path

import pytest

from supportlens.jobs import tickets
from supportlens.operators import filtered_search
from supportlens.operators.filtered_search import group_postings, top_k_in_group
from supportlens.session import checkpoint_root, local_path


def words(text):
    return re.findall(r"[^\W_]+", text.lower())


def plain_top(questions, chunks, k):
    """Score every chunk of a question's group."""
    counts = {c: Counter(words(text)) for c, _, text in chunks}
    lengths = {c: sum(own.values()) for c, own in counts.items()}
    mean, held = sum(lengths.values()) / len(chunks), Counter(t for own in counts.values() for t in own)
    result = {}
    for key, group, text in questions:
        scored = []
        for c, own_group, _ in chunks:
            score = 0.0
            for t in set(words(text)) & set(counts[c]):
                idf, tf = math.log(1 + (len(chunks) - held[t] + 0.5) / (held[t] + 0.5)), counts[c][t]
                score += idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * lengths[c] / mean))
            if group is not None and group == own_group and score > 0:
                scored.append((-round(score, 9), c))
        result |= {(key, rank): (c, -s) for rank, (s, c) in enumerate(sorted(scored)[:k], 1)}
    return result


@pytest.mark.parametrize(("k", "block_size"), [(5, 4), (1, 30), (40, 2)])
def test_equals_scoring_every_chunk_of_the_group(spark, k, block_size):
    # Made-up messages: a few words are in nearly all of them, most in a few.
    rng = random.Random(k)
    vocabulary = [f"w{i}" for i in range(120)]
    weights = [200 / (i + 1) for i in range(120)]
    texts = [" ".join(rng.choices(vocabulary, weights, k=rng.randint(0, 25))) for _ in range(460)]
    groups = rng.choices(["a", "b", "c", None], [8, 3, 1, 1], k=460)
    rows = [(f"id{i}", g, t) for i, (g, t) in enumerate(zip(groups, texts, strict=True))]
    chunks, questions = rows[:400], [*rows[400:], ("same", rows[401][1], rows[401][2]), ("none", "z", "w0")]
    postings = group_postings(spark.createDataFrame(chunks, "chunk_id string, group string, text string"), block_size)
    asked = spark.createDataFrame(questions, "key string, group string, text string")
    found = {(r["key"], r["rank"]): (r["chunk_id"], round(r["score"], 9)) for r in top_k_in_group(asked, postings, k).collect()}
    expected = plain_top(questions, chunks, k)
    assert {key: c for key, (c, _) in found.items()} == {key: c for key, (c, _) in expected.items()}
    assert all(abs(found[key][1] - expected[key][1]) < 1e-8 for key in expected)


def test_blocks_are_skipped(spark, monkeypatch):
    seen = []
    scored = filtered_search._scored
    monkeypatch.setattr(filtered_search, "_scored", lambda pairs, *rest: seen.append(pairs.count()) or scored(pairs, *rest))
    chunks = [(f"c{i:04}", "a", f"the phone {'melted twice' if i % 100 == 0 else i}") for i in range(2000)]
    postings = group_postings(spark.createDataFrame(chunks, "chunk_id string, group string, text string"), 10)
    asked = spark.createDataFrame([("q", "a", "the phone melted")], "key string, group string, text string")
    assert [r["chunk_id"] for r in top_k_in_group(asked, postings, 1).collect()] == ["c0000"]
    assert seen[-1] <= 20  # of 200 blocks that hold a term


def test_suggestions_equal_brute_force(spark, small_dir):
    rows = [r for r in tickets.ticket_records(spark, small_dir).collect() if r["ticket_id"] and r["description"] is not None]
    first = {r["ticket_id"]: r for r in sorted(rows, key=lambda r: r["path"], reverse=True)}.values()

    def triple(r):
        return r["ticket_id"], r["category"] and r["category"].strip(" ").lower(), r["description"]

    solved = {r["ticket_id"]: r["resolution"] for r in first if r["resolution"] is not None}
    expected = plain_top([triple(r) for r in first if r["resolution"] is None and r["resolved"] is None],
                         [triple(r) for r in first if r["resolution"] is not None], 5)
    found = tickets.resolution_suggestions(spark, small_dir).collect()
    assert {(r["ticket_id"], r["rank"]): r["solved_ticket_id"] for r in found} == {k: c for k, (c, _) in expected.items()}
    assert found and all(r["resolution"] == solved[r["solved_ticket_id"]] for r in found)


def test_suggestions_take_little_disk(spark):
    # Made-up tickets of 40 words; every tenth is open.
    rng = random.Random(3)
    rows = [(f"f{i}", f"T{i:05}", "billing", " ".join(f"w{int(rng.expovariate(0.02))}" for _ in range(40)),
             None, None if i % 10 == 0 else "Refunded.") for i in range(4000)]
    columns = "path string, ticket_id string, category string, description string, resolved timestamp, resolution string"
    folder = Path(local_path(checkpoint_root(spark)))

    def size():
        return sum(p.stat().st_size for p in folder.rglob("*") if p.is_file())

    before = size()
    assert filtered_search.resolution_suggestions(spark.createDataFrame(rows, columns)).count() == 2000
    assert size() - before < 3 * sum(len(r[3]) for r in rows)
