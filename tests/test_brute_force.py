"""Spark results against plain-Python readings of the same rules, on the
small and odd data sets."""

import datetime as dt
import json
import re

import pyarrow.parquet as pq
import pytest

from supportlens.jobs import tickets as ticket_jobs
from supportlens.jobs import traces as trace_jobs
from supportlens.operators.tickets import unique_tickets

LABELS = ["Ticket ID", "Customer ID", "Subscription ID", "Category", "Priority", "Status",
          "Created", "Agent ID", "Resolved"]
STOP = set("a an and are as at be by can do for from how i if in is it my of on or the this to "
           "what with you your".split())


def py_ticket(content: bytes):
    text = content.decode("utf-8", "replace")
    if text.startswith("﻿"):
        text = text[1:]
    lines = text.replace("\r\n", "\n").split("\n")
    header = lines[:lines.index("---")] if "---" in lines else lines
    fields = {}
    for label in LABELS:
        line = next((ln for ln in header if ln.startswith(label)), None)
        value = line.split(":", 1)[1].strip() if line is not None and ":" in line else ""
        fields[label] = value or None

    def section(marker):
        if marker not in lines:
            return None
        i = lines.index(marker) + 1
        while i < len(lines) and lines[i] != "---":
            i += 1
        if i >= len(lines):
            return None
        j = i + 1
        k = j
        while k < len(lines) and lines[k] != "---":
            k += 1
        return "\n".join(lines[j:k]).strip()

    def when(v):
        if v and re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{6}", v):
            try:
                return dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S.%f")
            except ValueError:
                return None
        return None

    return (fields["Ticket ID"], fields["Category"], fields["Priority"], when(fields["Created"]),
            when(fields["Resolved"]), section("DESCRIPTION:"), section("RESOLUTION:"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ticket_records_match_python(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    raw = pq.read_table(f"{data_dir}/ticket_files.parquet").to_pylist()
    want = {r["path"]: py_ticket(r["content"]) for r in raw}
    got = {r.path: (r.ticket_id, r.category, r.priority, r.created, r.resolved, r.description,
                    r.resolution) for r in ticket_jobs.ticket_records(spark, data_dir).collect()}
    assert got == want


CODE = re.compile(r"(?i)(?<![^\W_])(BL-\d{4}|E\d{4}|NET-\d{3}|ERR_\d{5})(?![^\W_])")
BARE = re.compile(r"(?i)(?<![^\W])(?:error|code) (\d{4})(?![^\W])")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_error_codes_match_python(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    recs = unique_tickets(ticket_jobs.ticket_records(spark, data_dir)).collect()
    want = {}
    for r in recs:
        text = "\n\n".join(x for x in (r.description, r.resolution) if x is not None)
        codes = {c.upper() for c in CODE.findall(text)} | set(BARE.findall(text))
        for c in codes:
            want.setdefault(c, set()).add(r.ticket_id)
    got = {r.code: set(r.ticket_ids) for r in ticket_jobs.error_code_index(spark, data_dir).collect()}
    assert got == want


def tokens(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def py_scores(spans):
    by_trace = {}
    seen = set()
    for s in spans:
        if s["span_id"] in seen:
            continue
        seen.add(s["span_id"])
        by_trace.setdefault(s["trace_id"], []).append(s)
    out = {}
    for trace, rows in by_trace.items():
        agents = sorted((r for r in rows if r["kind"] == "AGENT"), key=lambda r: (r["start_ts"], r["span_id"]))
        if not agents:
            continue
        q, a = agents[0]["input"], agents[0]["output"]
        chunks = []
        for r in sorted((r for r in rows if r["kind"] == "RETRIEVER"), key=lambda r: (r["start_ts"], r["span_id"])):
            try:
                chunks.extend(c.get("text") for c in json.loads(r["output"]))
            except (TypeError, ValueError, AttributeError):
                pass
        qs, as_ = set(tokens(q)) - STOP, set(tokens(a)) - STOP
        cs = [set(tokens(c)) - STOP for c in chunks]
        union = set().union(*cs) if cs else set()
        precision = len(as_ & union) / len(as_) if as_ else None
        relevance = len(qs & as_) / len(qs) if qs else None
        crel = (sum(1 for c in cs if len(c & qs) >= 0.2 * len(qs)) / len(cs)) if cs and qs else None
        sentences = [set(tokens(x)) - STOP for x in re.split(r"(?<=[.!?])\s+", a or "")]
        sentences = [x for x in sentences if x]
        grounded = (sum(1 for x in sentences if any(len(x & c) >= 0.5 * len(x) for c in cs)) / len(sentences)
                    if sentences else None)
        out[trace] = (precision, grounded, relevance, crel)
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_quality_scores_match_python(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    want = py_scores(pq.read_table(f"{data_dir}/spans.parquet").to_pylist())
    got = {}
    for name in ("answer_precision", "groundedness", "query_relevance", "chunk_relevance"):
        for r in getattr(trace_jobs, name)(spark, data_dir).collect():
            got.setdefault(r.trace_id, []).append(r[name])
    assert {k: tuple(map(_rounded, v)) for k, v in got.items()} == \
        {k: tuple(map(_rounded, v)) for k, v in want.items()}


def _rounded(v):
    return None if v is None else round(v, 9)
