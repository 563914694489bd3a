import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from supportlens.operators import customers
from supportlens.streaming import jobs

UTC = dt.timezone.utc


def interaction(i, cust, minute, copy_late=False):
    when = dt.datetime(2025, 1, 1, 10, minute, tzinfo=UTC)
    return {"interaction_id": i, "customer_id": cust, "name": f"N{cust}", "date_time": when,
            "issue_category": "Return", "issue_description": f"d{i}", "channel": "app",
            "ingested_at": when}


def write_part(folder, name, rows):
    os.makedirs(folder, exist_ok=True)
    table = pa.Table.from_pylist(rows, schema=pa.schema([
        ("interaction_id", pa.int64()), ("customer_id", pa.string()), ("name", pa.string()),
        ("date_time", pa.timestamp("us", tz="UTC")), ("issue_category", pa.string()),
        ("issue_description", pa.string()), ("channel", pa.string()),
        ("ingested_at", pa.timestamp("us", tz="UTC"))]))
    pq.write_table(table, os.path.join(folder, name))


def test_dedup_and_latest_survive_restarts(spark, tmp_path):
    src, out = str(tmp_path / "src"), tmp_path / "out"
    parts = [
        [interaction(1, "A", 5), interaction(2, "A", 9), interaction(3, "B", 1)],
        [interaction(2, "A", 9), interaction(4, "B", 1), interaction(5, "A", 2)],
        [interaction(1, "A", 5), interaction(6, "B", 0), interaction(7, None, 30)],
    ]
    for run, rows in enumerate(parts):
        write_part(src, f"part-{run}.parquet", rows)
        dedup = jobs.interaction_dedup(spark, src, str(out / "dedup"), str(out / "ck1"), max_files=1)
        latest = jobs.latest_per_customer(spark, src, str(out / "latest"), str(out / "ck2"), max_files=1)
    all_rows = [r for rows in parts for r in rows]
    assert sorted(r.interaction_id for r in dedup.collect()) == [1, 2, 3, 4, 5, 6, 7]
    batch = customers.latest_per_customer(spark.read.parquet(src))
    assert sorted(map(tuple, latest.collect())) == sorted(map(tuple, batch.collect()))
    assert {r.customer_id: r.interaction_id for r in latest.collect()} == {"A": 2, "B": 3}
    assert len(all_rows) == 9


def test_ticket_landing_includes_empty_files_once(spark, tmp_path):
    folder = tmp_path / "landing" / "support_tickets" / "2024" / "06"
    folder.mkdir(parents=True)
    (folder / "TICK-1.txt").write_text("Ticket ID: TICK-1\nCategory: Billing\n---\n")
    (folder / "TICK-2.txt").write_text("")
    root, target, ck = str(tmp_path / "landing"), str(tmp_path / "t"), str(tmp_path / "ck")
    first = jobs.ticket_landing(spark, root, target, ck)
    (folder / "TICK-3 (1).txt").write_text("Ticket ID: TICK-3\n---\n")
    second = jobs.ticket_landing(spark, root, target, ck)
    rows = {r.path: r.ticket_id for r in second.collect()}
    assert rows == {"support_tickets/2024/06/TICK-1.txt": "TICK-1",
                    "support_tickets/2024/06/TICK-2.txt": None,
                    "support_tickets/2024/06/TICK-3 (1).txt": "TICK-3"}
    assert first.count() == 2
    # A file that was empty when first seen gets its content, with and without other arrivals.
    (folder / "TICK-2.txt").write_text("Ticket ID: TICK-2\n---\n")
    third = {r.path: r.ticket_id for r in jobs.ticket_landing(spark, root, target, ck).collect()}
    assert third == rows | {"support_tickets/2024/06/TICK-2.txt": "TICK-2"}


def test_arrived_files_are_not_looked_up_in_tasks(spark, tmp_path, monkeypatch):
    name, seen, start = "spark.sql.sources.parallelPartitionDiscovery.threshold", [], jobs._start
    monkeypatch.setattr(jobs, "_start", lambda *args: seen.append(int(spark.conf.get(name))) or start(*args))
    before = spark.conf.get(name)
    (tmp_path / "in").mkdir()
    for i in range(40):
        (tmp_path / "in" / f"{i}.txt").write_text(f"Ticket ID: T{i}\n---\n")
    found = jobs.ticket_landing(spark, str(tmp_path / "in"), str(tmp_path / "t"), str(tmp_path / "ck"))
    assert {r.ticket_id for r in found.collect()} == {f"T{i}" for i in range(40)}
    assert seen[0] > 1_000_000 and spark.conf.get(name) == before


def test_stream_metrics_match_batch_counts(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    live = jobs.operational_metrics_stream(spark, f"{data_dir}/spans.parque[t]", str(tmp_path / "m"),
                                           str(tmp_path / "ck"))
    spans = spark.read.parquet(f"{data_dir}/spans.parquet").where("kind = 'AGENT'").dropDuplicates(["span_id"])
    expected = spans.groupBy(F.window("start_ts", "1 hour").start.alias("w"), "version").count()
    want = {(r.w, r.version): r["count"] for r in expected.collect()}
    got = {(r.window_start, r.version): r.requests for r in live.collect()}
    assert got == want


def _rounded(rows):
    return sorted((tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in rows), key=repr)


def plain_alerts(spans, min_failures=2, min_rate=0.1):
    """Count the requests of every hourly window by going through all spans."""
    hour, counts = 3600, {}
    for start, version, status in spans:
        first = int(start.timestamp()) // hour * hour - 23 * hour
        for window in range(first, first + 24 * hour, hour):
            n, failed = counts.get((window, version), (0, 0))
            counts[window, version] = n + 1, failed + (status == "ERROR")
    return {k: v for k, v in counts.items() if v[1] >= min_failures and v[1] / v[0] >= min_rate}
