"""Agent workload, churn signals, escalations, speech calls, and edge cases of parsing and masking."""

import base64
import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from supportlens.functions.parsing import section_after
from supportlens.operators.customers import churn_signals
from supportlens.operators.tickets import agent_workload, assistant_escalations

TICKETS = ("path string, ticket_id string, customer_id string, category string, agent_id string, "
           "created timestamp_ntz, resolved timestamp_ntz")


def test_agent_workload_counts_each_ticket_once(spark):
    at = lambda day, hour: dt.datetime(2025, 3, day, hour)
    rows = [
        ("a", "T1", "C", "x", "A1", at(3, 1), at(3, 5)),
        ("a (1)", "T1", "C", "x", "A1", at(3, 1), at(3, 5)),
        ("b", "T2", "C", "x", "A1", at(3, 1), at(3, 11)),
        ("c", "T3", "C", "x", "A1", at(9, 1), at(9, 4)),  # the clock skips an hour
        ("d", "T4", "C", "x", None, None, at(10, 4)),
        ("e", "T5", "C", "x", "A1", at(3, 1), None),
    ]
    got = {(r[0], r[1].day): r[2:] for r in agent_workload(spark.createDataFrame(rows, TICKETS)).collect()}
    assert got.pop((None, 10)) == (1, None, None)
    assert got == {("A1", 3): (3, pytest.approx(4.0), pytest.approx(8.8))}


def test_escalations_take_the_first_ticket_within_two_days(spark):
    start = dt.datetime(2025, 1, 10, 12, tzinfo=dt.timezone.utc)
    span = lambda trace, kind, status, output=None, end=start: (
        trace, f"{trace}{kind}", kind, start, end, status, "why?", output, 1, "C1", "v1")
    spans = spark.createDataFrame(
        [
            span("failed", "AGENT", "ERROR"),
            span("idle", "AGENT", "OK"), span("idle", "RETRIEVER", "OK", "[]"),
            span("open", "AGENT", None, end=None),
            span("acted", "AGENT", "OK"), span("acted", "TOOL", "OK"),
            span("found", "AGENT", "OK"), span("found", "RETRIEVER", "OK", '[{"chunk_id": "k", "rank": 1}]'),
        ],
        "trace_id string, span_id string, kind string, start_ts timestamp, end_ts timestamp, status string, "
        "input string, output string, tokens int, user_id string, version string")
    pacific = dt.datetime(2025, 1, 10, 4)  # the start on the ticket system's clock
    ticket = lambda name, customer, hours: (name, name, customer, "x", "A", pacific + dt.timedelta(hours=hours), None)
    rows = [ticket("T0", "C1", -1), ticket("T2", "C1", 48), ticket("T3", "C1", 49), ticket("T4", "C2", 1)]
    got = assistant_escalations(spans, spark.createDataFrame(rows, TICKETS)).collect()
    assert {(r.trace_id, r.outcome, r.ticket_id, r.hours_to_ticket) for r in got} == {
        ("failed", "failed", "T2", 48.0), ("idle", "abstained", "T2", 48.0)}


def test_churn_signals(spark):
    end = dt.datetime(2025, 5, 31, tzinfo=dt.timezone.utc)
    call = lambda i, who, days, category, text: (i, who, end - dt.timedelta(days=days), category, text)
    interactions = spark.createDataFrame(
        [
            call(1, "A", 0, " Billing", "I will CANCEL today"), call(1, "A", 0, " Billing", "I will CANCEL today"),
            call(2, "A", 89, "Technical", None), call(3, "A", 90, "Technical", "cancelled"),
            call(4, "B", 1, "Other", "uncancelled"), call(5, None, 1, "Other", "cancel"),
        ],
        "interaction_id bigint, customer_id string, date_time timestamp, issue_category string, issue_description string")
    subscribers = spark.createDataFrame(
        [("A", "Ann", "closed", "P9"), ("B", "Bo", "active", "P1")],
        "customer_id string, full_name string, status string, plan_id string")
    plans = spark.createDataFrame([("P1", "Basic")], "plan_id string, plan_name string")
    got = [tuple(r) for r in churn_signals(interactions, subscribers, plans).collect()]
    assert [(*r[:6], r[7]) for r in got] == [("A", "Ann", "closed", "P9", None, 1, 2)]


def test_a_rule_right_after_the_first_one_ends_the_section(spark):
    text = "DESCRIPTION:\n---\n---\n\nRESOLUTION:\n---\ndone\n---"
    row = spark.range(1).select(section_after(F.lit(text), "DESCRIPTION:"), section_after(F.lit(text), "RESOLUTION:"))
    assert tuple(row.first()) == ("", "done")
