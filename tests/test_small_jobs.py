"""Jobs checked against values worked out by hand or by a plain re-computation."""

import base64
import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from supportlens.functions import payloads
from supportlens.functions.columns import join_text, prompt_column
from supportlens.jobs import lookups as lookup_jobs
from supportlens.operators import routing, tickets


def one(spark, value, expression, kind="string"):
    return spark.createDataFrame([(value,)], f"v {kind}").select(expression.alias("x")).first()["x"]


def test_prompts_and_joined_texts(spark):
    # Percent signs and braces are plain text.
    assert one(spark, "50% {off}", prompt_column("Rate {this} 100%: ", "v")) == "Rate {this} 100%: 50% {off}"
    assert one(spark, None, prompt_column("Rate: ", "v")) is None
    assert one(spark, ["a", None, "", "b"], join_text("v", "|"), "array<string>") == "a||b"
    assert one(spark, None, join_text("v"), "array<string>") == ""


def test_payload_shapes_decode_to_the_file(spark):
    content = bytes(range(256))
    rows = spark.createDataFrame([(bytearray(content),)], "content binary").select(payloads.b64("content").alias("b"))
    r = rows.select("b", payloads.body_int_column(F.col("b")).alias("i"), payloads.body_str_column(F.col("b")).alias("s"),
                    payloads.body_inputs(F.col("b")).alias("n")).first()
    split = json.loads(r.i)["dataframe_split"], json.loads(r.s)["dataframe_split"]
    assert [s["columns"] for s in split] == [[0], ["0"]]
    encoded = [r.b, json.loads(r.n)["inputs"][0], *(s["data"][0][0] for s in split)]
    assert all(base64.b64decode(e) == content for e in encoded)


def test_date_context_adds_the_given_day(spark, small_dir):
    rows = lookup_jobs.date_context(spark, small_dir, as_of=dt.date(2025, 2, 3)).limit(20).collect()
    assert rows and all(dt.date(2025, 2, 3) in tuple(r) for r in rows)


def test_policy_conflicts_and_shared_titles(spark):
    # Made-up articles.
    rows = [("p1", "a", "policy", "Returns", "Goods may be returned within 30 days."),
            ("p2", "b", "Policy", " returns ", "Can be returned within 14 days."),
            ("p3", "c", "FAQ", "RETURNS", "returned within 99 days"), ("p4", "d", "Policy", "Fees", "none")]
    articles = spark.createDataFrame(rows, "path string, id string, type string, title string, body string")
    current = spark.createDataFrame([(14,)], "window_days int")
    found = {r.article_id: (r.window_days, r.current_window, r.conflicts)
             for r in tickets.policy_window_conflicts(articles, current).collect()}
    assert found == {"a": (30, 14, True), "b": (14, 14, False)}
    assert [tuple(r) for r in tickets.duplicate_titles(articles).collect()] == [
        ("returns", 3, ["a", "b", "c"], ["FAQ", "Policy", "policy"])]


def test_each_route_gets_its_own_specialist(spark):
    # Made-up requests, one of them for a customer without history.
    routed = spark.createDataFrame([("a", "lookup", "Ana"), ("b", "lookup", "Bo"), ("c", "knowledge", None),
                                    ("d", "knowledge", "Ana")], "trace_id string, route string, customer_name string")
    answers = spark.createDataFrame([("c", ["k1"], "Yes."), ("a", ["k2"], "No.")],
                                    "trace_id string, citations array<string>, answer string")
    history = spark.createDataFrame([("Ana", 3)], "name string, history_rows int")
    found = {r[0]: tuple(r)[3:] for r in routing.consolidated_answers(routed, answers, history).collect()}
    assert found == {"a": (3, [], "Order history for Ana: 3 issue categories on record."),
                     "b": (0, [], "Order history for Bo: 0 issue categories on record."),
                     "c": (None, ["k1"], "Yes."), "d": (None, [], None)}
