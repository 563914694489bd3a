import datetime as dt
import os
import time

from pyspark.sql import functions as F
from supportlens.sources import catalogs, csv, files, records

# Made-up ticket and article files exercising the parser's edge cases.
TICKET = (
    "﻿Ticket ID: TICK-1\r\nCustomer ID: CUS-1\r\nSubscription ID: SUB-1\r\nCategory: Billing\r\n"
    "Priority:  high \r\nStatus: Open\r\nCreated: 2024-11-03 01:30:00.000000\r\nAgent ID: A-1\r\n"
    "Resolved: \r\n\r\n---\r\nDESCRIPTION:\r\n---\r\n\r\nCreated: 2024-11-03 09:30 UTC\r\n"
    "Bill is wrong.\r\n\r\n---\r\n"
)
ARTICLE = (
    "ID: KB-1\nType: Policy\nCategory: Billing\nSubcategory: Returns\nTitle: Returns: the rules\n"
    "Tags: a, b,,  c \nLast Updated: 2024-01-02 03:04:05\nGenerated: 2024-01-02T03:04:05.123\n"
    "---\n\n# Title\n\nBody text.\n---\nLast Updated: see header\n"
)


def file_rows(spark, items):
    return spark.createDataFrame([(p, c) for p, c in items], "path string, content binary")


def test_ticket_records_header_only_and_sections(spark):
    rows = file_rows(spark, [
        ("support_tickets/2024/11/TICK-1.txt", TICKET.encode("utf-8")),
        ("support_tickets/2024/12/TICK-2.txt", b""),
        ("support_tickets/2025/01/TICK-3.txt", b"Ticket ID: TICK-3\nCategory: Caf\xe9\n---\n"),
    ])
    got = {r.path: r for r in records.ticket_records(rows).collect()}
    t1 = got["support_tickets/2024/11/TICK-1.txt"]
    assert (t1.ticket_id, t1.priority, t1.resolved) == ("TICK-1", "high", None)
    assert t1.created == dt.datetime(2024, 11, 3, 1, 30)
    assert t1.description == "Created: 2024-11-03 09:30 UTC\nBill is wrong."
    assert t1.resolution is None and (t1.year, t1.month) == (2024, 11)
    empty = got["support_tickets/2024/12/TICK-2.txt"]
    assert empty.ticket_id is None and (empty.year, empty.month) == (2024, 12)
    assert got["support_tickets/2025/01/TICK-3.txt"].category == "Caf�"


def test_article_records_keep_title_colons_and_body_rules(spark):
    rows = file_rows(spark, [("knowledge_base/policy/billing/KB-1.txt", ARTICLE.encode())])
    (a,) = records.article_records(rows).collect()
    assert a.title == "Returns: the rules" and a.tags == ["a", "b", "c"]
    assert a.last_updated == dt.datetime(2024, 1, 2, 3, 4, 5)
    assert a.generated == dt.datetime(2024, 1, 2, 3, 4, 5, 123000)
    assert a.body.startswith("# Title") and a.body.endswith("Last Updated: see header")


def test_knowledge_sources_prefers_smallest_path(spark):
    tickets = records.ticket_records(file_rows(spark, [
        ("support_tickets/2024/11/TICK-1.txt", TICKET.encode()),
        ("support_tickets/2024/11/TICK-1 (1).txt", TICKET.encode()),
    ]))
    articles = records.article_records(file_rows(spark, [("knowledge_base/x/y/KB-1.txt", ARTICLE.encode())]))
    out = {(r.source, r.doc_id): r for r in records.knowledge_sources(articles, tickets).collect()}
    assert out[("ticket", "TICK-1")].path == "support_tickets/2024/11/TICK-1 (1).txt"
    assert out[("article", "KB-1")].title == "Returns: the rules"


def test_catalog_typing(spark):
    plans = spark.createDataFrame(
        [("P1", " Lite ", "Individual", " 25", "0", "TRUE", "false", "NA", "a, \"b\"", "true"),
         ("P2", "Max", "Family", "NA", "NA", "yes", "", "False", "", "TRUE")],
        ", ".join(f"{c} string" for c in ["plan_id", "plan_name", "plan_type", "monthly_price",
                                         "data_limit_gb", "unlimited_calls", "unlimited_texts",
                                         "contract_required", "description", "is_active"]))
    p = {r.plan_id: r for r in catalogs.typed_plans(plans).collect()}
    assert p["P1"].plan_name == "Lite" and float(p["P1"].monthly_price) == 25.0
    assert p["P1"].unlimited_data is True and p["P1"].contract_required is None
    assert p["P2"].monthly_price is None and p["P2"].unlimited_data is None
    assert p["P2"].unlimited_calls is None and p["P2"].description is None


def test_csv_round_trip_infers_types(spark, tmp_path):
    path = tmp_path / "plans.csv"
    path.write_text('plan_id,price,flag,note\nP1, 25,TRUE,"a, ""quoted""\nline"\nP2,NA,false,\n')
    df = csv.csv_ingest(spark, str(path))
    assert dict(df.dtypes) == {"plan_id": "string", "price": "string", "flag": "boolean",
                               "note": "string"}
    rows = df.orderBy("plan_id").collect()
    assert rows[0].note == 'a, "quoted"\nline' and rows[0].price == " 25" and rows[1].note is None


def test_binary_scan_keeps_empty_files_and_odd_names(spark, tmp_path):
    root = tmp_path / "tree"
    (root / "a" / "b").mkdir(parents=True)
    (root / "a" / "b" / "one.pdf").write_bytes(b"%PDF")
    (root / "a" / "b" / "empty.pdf").write_bytes(b"")
    (root / "a" / "b" / "sp ace (1).pdf").write_bytes(b"x")
    (root / "a" / "b" / "upper.PDF").write_bytes(b"y")
    got = {r.rel_path: r.length for r in files.binary_scan(spark, str(root), "*.pdf").collect()}
    assert got == {"a/b/one.pdf": 4, "a/b/empty.pdf": 0, "a/b/sp ace (1).pdf": 1}
    landed = files.corpus_files(files.binary_scan(spark, str(root))).collect()
    assert {r.doc_name for r in landed} == {"one", "empty", "sp ace (1)", "upper"}
    assert os.path.exists(root)


def test_listing_empty_files_starts_no_process_for_each_file(spark, tmp_path):
    for i in range(1500):
        (tmp_path / f"d{i % 3}").mkdir(exist_ok=True)
        (tmp_path / f"d{i % 3}" / f"{i}.txt").write_bytes(b"x" * (i % 500))
    began = time.monotonic()
    found = files._empty_files(spark, str(tmp_path), "*.txt")
    assert time.monotonic() - began < 4  # a process for each file takes 10 s
    assert {os.path.basename(path) for path, *_ in found} == {"0.txt", "500.txt", "1000.txt"}


def test_landed_files_are_few(spark, tmp_path):
    folder = tmp_path / "tree" / "support_tickets"
    folder.mkdir(parents=True)
    for i in range(120):
        (folder / f"{i}.txt").write_text(f"{i}")
    landed = files.land_corpus(spark, str(tmp_path / "tree"), str(tmp_path / "corpus"))
    assert landed.count() == 120
    assert len(list((tmp_path / "corpus" / "source=tickets").glob("*.parquet"))) == 1


def test_resolution_hours_read_pacific_time_in_any_session_zone(spark):
    from supportlens.operators.tickets import resolution_sla
    rows = [("p1", "T1", "Billing", " High", dt.datetime(2025, 3, 8, 10), dt.datetime(2025, 3, 9, 10)),
            ("p2", "T2", "Billing", "high", dt.datetime(2024, 11, 3, 1, 30), dt.datetime(2024, 11, 3, 1, 30)),
            ("p3", "T3", "Billing", "HIGH", dt.datetime(2025, 3, 9, 2, 30), dt.datetime(2025, 3, 9, 4, 0)),
            ("p4", "T4", "Billing", "high", dt.datetime(2025, 1, 1), None)]
    df = spark.createDataFrame(rows, "path string, ticket_id string, category string, priority string, "
                                     "created timestamp_ntz, resolved timestamp_ntz")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            (r,) = resolution_sla(df).collect()
            assert (r.priority, r.tickets, r.open_tickets, r.zero_duration) == ("high", 3, 1, 1)
            assert r.max_hours == 23.0 and r.mean_hours == (23.0 + 0.0 + 0.5) / 3
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_weekly_backlog(spark):
    from supportlens.operators.tickets import weekly_backlog
    rows = [("p1", "T1", "Billing", dt.datetime(2025, 3, 3, 9), dt.datetime(2025, 3, 4, 9)),
            ("p2", "T2", "Billing", dt.datetime(2025, 3, 5, 9), None),
            ("p2b", "T2", "Billing", dt.datetime(2025, 3, 5, 9), None),
            ("p3", "T3", "Billing", dt.datetime(2025, 3, 7, 9), dt.datetime(2025, 3, 10, 9))]
    df = spark.createDataFrame(rows, "path string, ticket_id string, category string, "
                                     "created timestamp_ntz, resolved timestamp_ntz")
    got = {r.week: (r.opened, r.resolved, r.mean_hours_to_resolve) for r in weekly_backlog(df).collect()}
    assert got == {dt.date(2025, 3, 3): (3, 1, 24.0), dt.date(2025, 3, 10): (0, 1, 71.0)}
