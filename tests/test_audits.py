"""Claim, credit and knowledge-gap reports against plain re-computations and hand-made rows."""

import datetime as dt
import re
import unicodedata
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from supportlens.jobs import tickets, traces
from supportlens.operators.audits import outage_credits, return_claim_conflicts
from supportlens.sources.tables import read_table

FOLDERS = pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])


def key(text):
    return unicodedata.normalize("NFC", " ".join(text.split())).casefold() if text else None


def test_a_requesters_name_on_any_copy_settles_the_owner(spark):
    at = lambda day: dt.datetime(2025, 3, day, tzinfo=dt.timezone.utc)
    requests = spark.createDataFrame(
        [(1, "A", "I1", at(2)), (1, "A", "I1", at(2)), (2, "B", "I1", at(2)), (3, "B", "I1", at(1)),
         (4, "A", "I2", at(1)), (5, "A", "I3", at(1)), (6, "X", "I1", at(9)), (7, "A", None, at(1)), (8, "A", None, at(2))],
        "request_id long, customer_id string, invoice_number string, requested_at timestamp")
    invoices = spark.createDataFrame([("I1", "ana  LIM"), ("I1", "Cy"), ("I2", None), ("I3", "Bo")],
                                     "invoice_number string, customer_name string")
    people = spark.createDataFrame([("A", "Ana Lim"), ("B", "Bo")], "customer_id string, full_name string")
    got = {r.request_id: tuple(r)[3:] for r in return_claim_conflicts(requests, invoices, people).collect()}
    assert got == {3: (0, None, True), 1: (1, 3, False), 2: (2, 3, True), 6: (3, 3, None), 5: (0, None, True)}


@FOLDERS
def test_credits_equal_a_plain_computation(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    prices = {r.plan_id: r.monthly_price for r in tickets.catalog_tables(spark, data_dir).collect()}
    plan = {r.customer_id: r.plan_id for r in read_table(spark, data_dir, "subscribers").collect()}
    cent, want = Decimal("0.01"), {}
    for r in sorted(tickets.ticket_records(spark, data_dir).collect(), key=lambda r: r.path, reverse=True):
        if r.ticket_id is None:
            continue
        want.pop(r.ticket_id, None)
        if outage := re.search(r"(\d+) hours without service", r.description or "", re.I):
            hours, price = int(outage[1]), prices.get(plan.get(r.customer_id))
            due = Decimal(0) if hours <= 24 else price and (price * hours / 720).quantize(cent, ROUND_HALF_UP)
            amount = re.search(r"service credit of \$([\d,]+\.?\d*)", r.resolution or "", re.I)
            granted = None if r.resolution is None else Decimal(amount[1].replace(",", "") if amount else 0)
            differ = None if due is None or granted is None else granted - due
            want[r.ticket_id] = (r.customer_id, hours, price, due, granted, differ)
    got = tickets.outage_credit_audit(spark, data_dir).collect()
    assert len(got) == len(want)
    assert {r.ticket_id: tuple(r)[1:] for r in got} == want


def test_credits_round_half_a_cent_up(spark):
    rows = [("T1", "A", "36 HOURS without service, then 99 hours without service", "A Service Credit of $1,000.50 and $3"),
            ("T2", "A", "24 hours without service", "None."), ("T3", "B", "25 hours without service", None),
            ("T4", "A", "no service for 30 hours", "service credit of $5")]
    records = spark.createDataFrame([(r[0], *r) for r in rows],
                                    "path string, ticket_id string, customer_id string, description string, resolution string")
    people = spark.createDataFrame([("A", "P"), ("B", "unknown")], "customer_id string, plan_id string")
    plans = spark.createDataFrame([("P", Decimal("10.10"))], "plan_id string, monthly_price decimal(12,2)")
    got = {r.ticket_id: tuple(r)[2:] for r in outage_credits(records, people, plans).collect()}
    price, money = Decimal("10.10"), lambda x: Decimal(x)
    assert got == {"T1": (36, price, money("0.51"), money("1000.50"), money("999.99")),  # 0.505 is due
                   "T2": (24, price, 0, 0, 0), "T3": (25, None, None, None, None)}


@FOLDERS
def test_gaps_cover_all_failed_and_disliked_traces(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    disliked = {r.trace_id for r in traces.merge_feedback(spark, data_dir).collect()
                if (r.name, r.value) == ("user_feedback", "thumbs_down")}
    asked, bad, users = defaultdict(int), defaultdict(int), defaultdict(set)
    made = traces.traces.trace_outcomes(read_table(spark, data_dir, "spans")).collect()
    for r in made:
        if r.question is not None:
            asked[key(r.question) or ""] += 1
            bad[key(r.question) or ""] += bool(r.outcome or r.trace_id in disliked)
            users[key(r.question) or ""] |= {r.user_id} - {None}
    want = {q: (asked[q], len(users[q]), n / asked[q]) for q, n in bad.items() if n}
    got = {r.question_key: (r.asked, r.users, r.gap_share) for r in traces.knowledge_gaps(spark, data_dir).collect()}
    assert got == want and want
