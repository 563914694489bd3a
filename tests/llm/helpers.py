"""Small made-up texts and plain re-computations for the text preparation tests."""

import random
import re

WORDS = "the of and to river stone winter garden light market bridge seven copper quiet letter harbour".split()


def random_texts(n, seed=0, most=40):
    rng = random.Random(seed)
    return [" ".join(rng.choice(WORDS) for _ in range(rng.randint(0, most))) for _ in range(n)]


def words(text):
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower)


def docs(spark, texts, start=0):
    """Documents with odd extra columns whose names the operators use themselves."""
    rows = [(i, t, "en", 1, "x") for i, t in enumerate(texts, start)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, block int, key string")


ODD_TEXTS = [None, "", " ", "\n\t ", "word", "Word", "a  b", "a b", "é\u00a0日本", "x" * 70_000, "y z " * 30_000]
