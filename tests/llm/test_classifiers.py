import random

import numpy as np
from pyspark.sql import functions as F

from supportlens.llm.languages import identify_languages
from supportlens.llm.quality import isotonic, quality_scores
from supportlens.llm.urls import filter_urls

from .helpers import ODD_TEXTS, docs, random_texts

#: Letters of two made-up languages.
SPEECH = {"xa": "aeionrst", "xb": "uüözkwch"}


def test_language_of_held_out_texts(spark):
    rng = random.Random(1)
    rows = []
    for i in range(400):
        lang = rng.choice(sorted(SPEECH))
        text = " ".join("".join(rng.choice(SPEECH[lang]) for _ in range(5)) for _ in range(rng.randint(2, 30)))
        rows.append((i, text, lang if i % 9 else None))
    rows += [(1000 + i, t, "xa") for i, t in enumerate([None, "", "12 34!", " "])]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    found = {r[0]: r[1:] for r in identify_languages(frame, F.col("doc_id") % 4 != 2).collect()}
    assert len(found) == len(rows)
    right = [found[i][0] == ("xb" if set(t) & set("uüözkwch") else "xa") for i, t, _ in rows[:400]]
    assert np.mean(right) > 0.99
    assert all(found[i] == ("und", 0.0) for i in range(1000, 1004))


def test_no_language_to_learn(spark):
    found = identify_languages(docs(spark, ["some text"]), F.lit(False)).collect()
    assert found[0]["lang_pred"] == "und"


def test_quality_of_held_out_texts(spark):
    good = random_texts(300, 1, 60)
    poor = [t.upper().replace(" ", "!!! ") + " $$$" for t in random_texts(300, 2, 60)]
    texts = [*good, *poor, *ODD_TEXTS]
    labels = [(i, int(i < 300), 0) for i in range(600) if i % 3] + [(1, None, 0), (None, 1, 0), (9999, 0, 0)]
    labels = spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")
    scores = {r[0]: r[1] for r in quality_scores(docs(spark, texts), labels).collect()}
    assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores.values())
    held_out = [i for i in range(0, 600, 3) if len(texts[i]) > 20]
    assert np.mean([(scores[i] > 0.5) == (i < 300) for i in held_out]) > 0.97
    none = quality_scores(docs(spark, texts[:3]), labels.limit(0)).collect()
    assert [r["score"] for r in none] == [0.5] * 3


def test_isotonic_pools_what_falls():
    x, y = isotonic(np.arange(5.0), np.array([0.0, 0.6, 0.2, 0.9, 1.0]), np.array([1, 1, 3, 1, 1]))
    assert np.allclose(y, [0, 0.3, 0.9, 1]) and np.all(np.diff(x) > 0)


def test_url_rules_and_classifier(spark):
    urls = [
        ("http://A.Example.ORG/es/1", "a.example.org", "/es/1", "example.org/es/", "block"),
        ("http://example.org/en/12?x", "example.org", "/en/12", "example.org/en/1", "block"),
        ("http://example.org/en/2#x://y", "example.org", "/en/2", "org/", "allow"),
        ("https://x.com/fr/", "x.com", "/fr/", "com/fr/", "allow"),
        ("https://free-casino-bets.com/de/", "free-casino-bets.com", "/de/", "com/de/", "block"),
        ("https://www.casino-bonus.net/en/", "www.casino-bonus.net", "/en/", None, "block"),
        ("https://town-library.net?q=/de/", "town-library.net", "", None, "allow"),
        ("https://myorg/", "myorg", "/", None, None),
        ("nothing", "", "", None, None),
        (None, "", "", None, None),
    ]
    pages = spark.createDataFrame([(i, u[0], "h") for i, u in enumerate(urls)], "page_id bigint, url string, host string")
    found = sorted(filter_urls(pages).collect())
    for row, want in zip(found, urls, strict=True):
        assert tuple(row)[1:4] == want[1:4]
        assert row["verdict"] == want[4] if want[4] else row["verdict"] in ("allow", "block")
