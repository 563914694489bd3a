from collections import defaultdict
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from supportlens.jobs import lookups, tickets
from supportlens.operators.timeline import numbered
from supportlens.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_sorting_each_customers_events(spark, data_root, folder):
    data_dir, events = f"{data_root}/{folder}", set()

    def add(table, source, *columns, where="true"):
        for r in read_table(spark, data_dir, table).where(where).select(*columns).collect():
            customer, event, time, *rest = r
            events.add((customer, source, str(event), time, *rest))

    add("interactions", "interaction", "customer_id", "interaction_id", F.unix_micros("date_time"), "issue_category", "issue_description")
    add("return_requests", "return_request", "customer_id", "request_id", F.unix_micros("requested_at"), "reason", "invoice_number")
    add("spans", "assistant", "user_id", "trace_id", F.unix_micros("start_ts"), F.lit(None), "input", where="kind = 'AGENT'")
    first = {}
    for r in sorted(tickets.ticket_records(spark, data_dir).where("ticket_id is not null").collect(), key=lambda r: r["path"]):
        first.setdefault(r["ticket_id"], r)
    for r in first.values():
        created = r["created"] and r["created"].replace(tzinfo=ZoneInfo("America/Los_Angeles"))
        micros = created and int(created.timestamp()) * 1_000_000 + created.microsecond
        events.add((r["customer_id"], "ticket", r["ticket_id"], micros, r["category"], r["description"]))
    histories = defaultdict(list)
    for event in events:
        if event[0] is not None:
            histories[event[0]].append(event)
    expected = {}
    for customer, own in histories.items():
        own.sort(key=lambda e: (e[3] is None, e[3] or 0, e[1].encode(), e[2].encode()))
        expected |= {(customer, seq): e[1:] for seq, e in enumerate(own, 1)}
    found = lookups.customer_timeline(spark, data_dir).withColumn("happened_at", F.unix_micros("happened_at"))
    assert {(r[0], r[1]): tuple(r)[2:] for r in found.collect()} == expected


def test_a_busy_key_is_numbered_by_several_tasks(spark):
    rows = spark.range(5000).select(F.lit("k").alias("k"), F.when(F.col("id") > 9, F.col("id")).alias("n"), "id")
    found = numbered(rows, "k", F.floor(F.col("n") / 100), [F.col("n").asc_nulls_last(), F.col("id")])
    assert [r["id"] for r in found.orderBy("seq").collect()] == [*range(10, 5000), *range(10)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(k" in plan and ", _part" in plan.split("hashpartitioning(k", 1)[1][:40]
