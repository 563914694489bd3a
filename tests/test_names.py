import random
import re
import unicodedata

from supportlens.jobs import traces
from supportlens.operators import names
from supportlens.operators.names import mask_names


def plain_mask(text, known):
    """Try every name at every position of a text."""

    def form(s):
        return unicodedata.normalize("NFD", unicodedata.normalize("NFD", re.sub(r"\s+", " ", s)).casefold())

    def in_word(ch):
        return unicodedata.category(ch)[0] in "LNM"

    wanted = {form(name.strip()) for name in known if name and name.strip()}
    out, at, count = "", 0, 0
    while at < len(text):
        ends = [e for e in range(len(text), at, -1)
                if form(text[at:e]) in wanted and not text[at].isspace() and not text[e - 1].isspace()
                and not (at and in_word(text[at - 1])) and not (e < len(text) and in_word(text[e]))]
        if ends:
            out, at, count = out + "[NAME]", ends[0], count + 1
        else:
            out, at = out + text[at], at + 1
    return out, count


# Made-up names and messages.
KNOWN = ["Ana Ruiz", "Ana Ruiz Gómez", "Ruiz Gómez", "Jean-Luc Åberg", " Bo Li ", "O'Neil Groß", "", None, "Zoë"]
PIECES = ["Ana", "ana", "ANA", "Ruiz", "ruiz", "G\u00f3mez", "Go\u0301mez", "Jean-Luc", "\u00c5berg", "A\u030aberg",
          "Bo", "Li", "Lima", "O'Neil", "GROSS", "gro\u00df", "Zo\u00eb", "zoe\u0308", "Zoe", "and", "x", ".", "-", "'s",
          "\u0301"]


def test_equals_trying_every_name_everywhere(spark):
    rng = random.Random(1)
    rows = [(i, *("".join(p + rng.choice([" ", " ", " ", "  ", "\n", ""]) for p in rng.choices(PIECES, k=12)) for _ in "ab"))
            for i in range(400)]
    rows += [(900, None, "Call Ana  RUIZ, please"), (901, "", None), (902, "Ana Ruiz " * 3000, "Ana Ruiza")]
    known = spark.createDataFrame([(n,) for n in KNOWN], "name string")
    found = mask_names(spark.createDataFrame(rows, "k int, a string, b string"), "k", ["a", "b"], known)
    got = {r["k"]: (r["a"], r["b"], r["names"]) for r in found.collect()}
    for k, a, b in rows:
        if k == 902:
            assert got[k] == ("[NAME] " * 3000, "Ana Ruiza", 3000)
            continue
        (a, n), (b, m) = (plain_mask(t, KNOWN) if t is not None else (None, 0) for t in (a, b))
        assert got[k] == (a, b, n + m), k


def test_a_full_filter_changes_nothing(spark, monkeypatch):
    monkeypatch.setattr(names, "_MOST_BITS", 6)
    known = spark.createDataFrame([(f"Name{i} Last{i % 50}",) for i in range(2000)], "name string")
    rows = spark.createDataFrame([("a", "name7 LAST7 met Name8 Last9.")], "k string, t string")
    assert mask_names(rows, "k", ["t"], known).first()["t"] == "[NAME] met Name8 Last9."


def test_no_subscriber_is_left_in_shared_traces(spark, small_dir):
    shared = traces.share_safe_traces(spark, small_dir).collect()
    known = {r[0].strip() for r in spark.read.parquet(f"{small_dir}/subscribers.parquet").select("full_name").collect()}
    text = "\n".join(f"{r['question']}\n{r['answer']}" for r in shared)
    assert not [name for name in known if re.search(rf"(?i)\b{re.escape(name)}\b", text)]
    spans = spark.read.parquet(f"{small_dir}/spans.parquet").where("kind = 'AGENT' and end_ts is not null")
    assert len(shared) == spans.select("trace_id").distinct().count()
