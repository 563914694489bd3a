import math
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from supportlens.operators import routing


def brute_force_bm25(questions, chunks, k):
    toks = {c: t.split() for c, t in chunks.items()}
    n = len(toks)
    avg = sum(map(len, toks.values())) / n
    df = {}
    for words in toks.values():
        for w in set(words):
            df[w] = df.get(w, 0) + 1
    out = {}
    for qid, q in questions.items():
        terms = set(q.lower().replace("?", " ").split())
        scores = []
        for cid, words in toks.items():
            s = 0.0
            for term in terms & set(words):
                tf = words.count(term)
                idf = math.log(1 + (n - df[term] + 0.5) / (df[term] + 0.5))
                s += idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(words) / avg))
            if s > 0:
                scores.append((-round(s, 9), cid))  # ranked on 9 decimals
        out[qid] = [c for _, c in sorted(scores)[:k]]
    return out


def test_routing_prefers_longest_whole_word_name(spark):
    # Made-up customers and assistant requests.
    subs = spark.createDataFrame([("1", "Ana Ruiz"), ("2", "Ana Ruiz Lopez"), ("3", "Bo"), ("4", "Zoë Ng")],
                                 "customer_id string, full_name string")
    reqs = spark.createDataFrame([
        ("a", "Order history for Ana Ruiz Lopez please"), ("b", "Is Ana Ruiz eligible?"),
        ("c", "Bob wants a return"), ("d", "How do returns work?"), ("e", "Zoë Ng: RETURN status"),
        ("f", "ana ruiz order history")], "trace_id string, text string")
    got = {r.trace_id: (r.route, r.customer_name) for r in routing.route_requests(reqs, subs).collect()}
    assert got == {"a": ("lookup", "Ana Ruiz Lopez"), "b": ("lookup", "Ana Ruiz"),
                   "c": ("knowledge", None), "d": ("knowledge", None), "e": ("lookup", "Zoë Ng"),
                   "f": ("knowledge", None)}


def test_long_requests_are_cut_into_words_once(spark):
    # A made-up request of 20,000 words; cutting it anew for each word takes minutes.
    text = "please check this " * 6_666 + "return for Ana Ruiz"
    requests = spark.createDataFrame([("a", text)], "trace_id string, text string")
    names = spark.createDataFrame([("Ana Ruiz",)], "full_name string")
    began = time.monotonic()
    assert [tuple(r) for r in routing.route_requests(requests, names).collect()] == [("a", "lookup", "Ana Ruiz")]
    assert time.monotonic() - began < 30
