import random
from collections import defaultdict

import pytest

from supportlens.llm.lines import drop_repeated_lines

from .helpers import ODD_TEXTS, docs, random_texts

SPACE = " \t\n\x0b\x0c\r"


def plain_result(texts, least_docs, least_chars, keep_first):
    """The same by looking up every line in a dictionary of all documents."""
    keys = [[line.strip(SPACE).lower() for line in (t or "").split("\n")] for t in texts]
    places = defaultdict(list)
    for i, own in enumerate(keys):
        for at, line in enumerate(own):
            places[line].append((i, at))
    often = {k for k, at in places.items() if len(k) >= least_chars and len({i for i, _ in at}) >= least_docs}
    result = []
    for i, (text, own) in enumerate(zip(texts, keys, strict=True)):
        stays = [k not in often or (keep_first and places[k][0] == (i, at)) for at, k in enumerate(own)]
        kept = [line for line, stay in zip((text or "").split("\n"), stays, strict=True) if stay]
        result.append((i, "\n".join(kept), len(own), len(own) - len(kept)))
    return result


def made_up_pages(seed):
    """Texts of a few lines each; some lines are in nearly all of them, others in a few."""
    rng = random.Random(seed)
    lines = [*random_texts(60, seed, most=4), "Share this page", " share THIS page\t", "ß Éa", "\r"]
    weights = [1] * 60 + [40, 40, 9, 9]
    return ["\n".join(rng.choices(lines, weights, k=rng.randint(0, 9))) for _ in range(400)]


@pytest.mark.parametrize(("least_docs", "least_chars", "keep_first"), [(10, 1, False), (3, 6, True), (1, 1, True), (150, 0, False)])
def test_equals_looking_up_every_line(spark, least_docs, least_chars, keep_first):
    texts = [*made_up_pages(least_docs), *ODD_TEXTS]
    found = drop_repeated_lines(docs(spark, texts).repartition(5), least_docs=least_docs, least_chars=least_chars, keep_first=keep_first)
    assert sorted(map(tuple, found.collect())) == plain_result(texts, least_docs, least_chars, keep_first)


def test_a_line_of_all_documents_spreads_over_tasks(spark):
    texts = [f"own {i}\nSame\nend {i % 7}" for i in range(3000)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = drop_repeated_lines(docs(spark, texts), least_docs=3000, keep_first=True).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sorted(map(tuple, found)) == plain_result(texts, 3000, 1, True)


def test_repeated_rows_null_keys_and_no_rows(spark):
    rows = [(1, "a\nb"), (1, "a\nb"), (None, "a\nc"), (None, "a\nd"), (2, "b"), (2, None)]
    found = drop_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string"), least_docs=3)
    texts = sorted((r["doc_id"] or 0, r["text"], r["n_lines"], r["n_dropped"]) for r in found.collect())
    assert texts == [(0, "c", 2, 1), (0, "d", 2, 1), (1, "b", 2, 1), (1, "b", 2, 1), (2, "", 1, 0), (2, "b", 1, 0)]
    assert drop_repeated_lines(docs(spark, [])).count() == 0
