import random

from supportlens.llm import licenses
from supportlens.llm.licenses import NOTICES, align, find_licenses, full_texts

from .helpers import ODD_TEXTS, docs, random_texts


def test_alignment_keeps_order_and_fills_gaps():
    a, b = "a b c x d e x f".split(), "q a c b x d x e x f".split()
    pairs = align(a, b)
    assert all(a[i] == b[j] for i, j in pairs) and len(pairs) >= 6
    assert pairs == sorted(pairs) and len({j for _, j in pairs}) == len(pairs)
    assert align([], b) == align(a, []) == []


def test_whole_changed_and_repeated_notices(spark):
    mit = NOTICES["MIT"]
    texts = [
        f"the and of {mit} the and",
        mit.upper().replace("HEREBY ", "").replace(",", ""),
        f"{NOTICES['Apache-2.0']}. " * 3,
        " ".join(reversed(mit.split())),
        *ODD_TEXTS,
        *random_texts(50),
    ]
    found = sorted((r["doc_id"], r["license"], r["first_word"]) for r in find_licenses(docs(spark, texts)).collect())
    assert found == [(0, "MIT", 3), (1, "MIT", 0), *((2, "Apache-2.0", 7 * k) for k in range(3))]
    assert find_licenses(docs(spark, []), {"x": ""}).count() == 0


def test_full_texts_and_relatives_are_told_apart(spark):
    full = full_texts()
    texts = {f"Before it. {text} After it.": name for name, text in full.items()}
    texts |= {
        "Released under the BSD License": "BSD, short",
        "Licensed under CC BY-SA 4.0": "CC-BY-SA-4.0",
        "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 License": "CC-BY-SA",
        " ".join(full["ISC, full text"].split()[12:]): "ISC, full text",
    }
    best = {}
    for r in find_licenses(docs(spark, list(texts))).collect():
        best[r["doc_id"]] = max(best.get(r["doc_id"], (0, "")), (r["coverage"] * len(full.get(r["license"], "x")), r["license"]))
    assert [best.get(i, (0, None))[1] for i in range(len(texts))] == list(texts.values())


def common_length(a, b):
    """Length of the longest common subsequence."""
    row = [0] * (len(b) + 1)
    for x in a:
        last = 0
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], last + 1 if x == y else max(row[j], row[j - 1])
    return row[-1]


def test_equals_comparing_every_stretch(spark):
    """Made-up notices with changed, missing and added words in other text."""
    rng, template = random.Random(5), "any person may use copy and change this work without asking its first author".split()
    texts = []
    for _ in range(300):
        notice = [w for w in template if rng.random() > 0.12]
        for _ in range(rng.randint(0, 2)):
            notice.insert(rng.randrange(len(notice)), rng.choice(["odd", "extra", "new"]))
        around = [rng.choice("stone river the of light".split()) for _ in range(40)]
        at = rng.randint(0, 40)
        texts.append(" ".join([*around[:at], *notice, *around[at:]]))
    texts += texts[:2]  # repeated texts are reported each by itself
    want = set()
    for i, text in enumerate(texts):
        words = text.split()
        stretches = (words[k : k + len(template) + 3] for k in range(len(words)))
        if "without asking" in text and any(common_length(template, x) >= 0.8 * len(template) for x in stretches):
            want.add(i)
    found = find_licenses(docs(spark, texts), {"made up": " ".join(template)}, telling={"made up": ("without asking",)}).collect()
    assert sorted(r["doc_id"] for r in found) == sorted(want) and 50 < len(want) < 300


def test_texts_without_the_telling_phrase_are_not_aligned(monkeypatch):
    calls = []
    monkeypatch.setattr(licenses, "align", lambda *given: calls.append(given) or align(*given))
    known = licenses._Known(full_texts(), licenses.TELLING)
    name = "GPL-3.0, full text"
    relative = licenses._Known({name: full_texts()[name].replace("version 3", "version 9")}, {}).words[name]
    assert list(licenses.notices(relative, known.words[name], 0.8, known.telling[name])) == [] and not calls
