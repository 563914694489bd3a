import datetime as dt
import json

import pytest

from supportlens.jobs import reference_sql as ref
from supportlens.jobs import traces as jobs
from supportlens.operators import traces
from tests.helpers import duckdb_rows, rows_of

UTC = dt.timezone.utc
SPAN_SCHEMA = ("trace_id string, span_id string, parent_span_id string, kind string, name string, "
               "start_ts timestamp, end_ts timestamp, status string, input string, output string, "
               "tokens int, user_id string, version string, logged_at timestamp")


def t(minute, second=0):
    return dt.datetime(2025, 1, 1, 10, minute, second, tzinfo=UTC)


def span(trace, sid, parent, kind, start, end=None, status="OK", inp="q", out=None, tokens=None,
         user="U1", version="ka-v1"):
    return (trace, sid, parent, kind, kind.lower(), start, end, status, inp, out, tokens, user, version, start)


def test_response_shapes(spark):
    # Made-up raw model responses in each shape.
    outputs = {
        "s1": json.dumps({"output_text": "hi", "choices": [{"message": {"content": "c"}}]}),
        "s2": json.dumps({"output_text": "", "output": [{"content": [{"text": "a"}, {"text": 3}]},
                                                        {"type": "x"}, {"content": [{"text": "b"}]}]}),
        "s3": json.dumps({"choices": [{"message": {"content": None}}]}),
        "s4": "not json", "s5": json.dumps({"error": {"code": 429}}),
        "s6": json.dumps({"output_text": 5, "error": {"code": "429"}, "output": []}),
    }
    df = spark.createDataFrame([(k, v) for k, v in outputs.items()], "span_id string, output string")
    shapes = {r.span_id: (r.answer_text, r.shape) for r in traces.answer_text(df).collect()}
    assert shapes["s1"] == ("hi", "output_text") and shapes["s2"] == ("a\nb", "output")
    assert shapes["s3"] == (None, "choices") and shapes["s4"] == ("not json", "raw")
    assert shapes["s5"][1] == "raw"
    fields = {r.span_id: r for r in traces.variant_fields(df).collect()}
    assert fields["s5"].error_code == 429 and fields["s6"].error_code is None
    assert fields["s6"].output_text is None and fields["s6"].output_items == 0
    assert fields["s1"].choice_content == "c" and fields["s4"].output_items is None


def test_transcripts(spark):
    outs = {"a": '{"predictions": ["hello"]}', "b": '{"predictions": [{"transcript": "t", "text": 1}]}',
            "c": '{"predictions": [{"confidence": 0.4, "lang": "en"}]}', "d": '{"predictions": []}',
            "e": "broken", "f": None, "g": '{"predictions": [7]}'}
    df = spark.createDataFrame(list(outs.items()), "span_id string, output string")
    got = {r.span_id: (r.transcript, r.error) for r in traces.transcript_text(df).collect()}
    assert got["a"] == ("hello", None) and got["b"] == ("t", None)
    assert json.loads(got["c"][0]) == {"confidence": 0.4, "lang": "en"} and " " not in got["c"][0]
    assert got["d"] == (None, "no_predictions") and got["e"] == (None, "no_predictions")
    assert got["f"] == (None, "no_predictions") and got["g"] == ("7", None)


def test_span_tree_depth_cycles_and_missing_parents(spark):
    # Made-up call tree with a cycle, a missing parent and a cross-trace parent.
    rows = [span("T", "r", None, "AGENT", t(0)), span("T", "a", "r", "LLM", t(1)),
            span("T", "b", "a", "TOOL", t(2)), span("T", "b", "a", "TOOL", t(2)),
            span("T", "x", "y", "LLM", t(3)), span("T", "y", "x", "LLM", t(3)),
            span("T", "m", "gone", "LLM", t(3)), span("T", "n", "m", "LLM", t(3)),
            span("U", "o", "r", "LLM", t(3))]
    got = {r.span_id: (r.depth, r.root_span_id) for r in
           traces.span_tree_depth(spark.createDataFrame(rows, SPAN_SCHEMA)).collect()}
    assert got["r"] == (0, "r") and got["a"] == (1, "r") and got["b"] == (2, "r")
    assert got["x"] == got["y"] == got["m"] == got["n"] == got["o"] == (None, None)


@pytest.mark.parametrize("name, sql", [
    ("operational_metrics", ref.DAILY_ASSISTANT_METRICS_SQL),
    ("metric_anomalies", ref.REQUEST_VOLUME_ANOMALIES_SQL),
    ("labeling_queue", ref.EXPERT_REVIEW_QUEUE_SQL),
    ("merge_feedback", ref.MAJORITY_FEEDBACK_SQL),
    ("span_tree_depth", ref.SPAN_DEPTHS_SQL),
])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_trace_jobs_match_reference_sql(spark, data_root, folder, name, sql):
    data_dir = f"{data_root}/{folder}"
    assert rows_of(getattr(jobs, name)(spark, data_dir).collect()) == rows_of(duckdb_rows(data_dir, sql))


def test_approximate_aggregates_within_bounds(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    exact = {(r.day, r.version): r for r in jobs.operational_metrics(spark, data_dir).collect()}
    for r in jobs.approx_distinct_users(spark, data_dir).collect():
        e = exact[(r.day, r.version)]
        assert r.requests == e.requests and abs(r.users - e.users) <= 0.05 * e.users + 1e-9
        assert r.users <= r.requests
    spans = jobs._kind(spark, data_dir, "AGENT").where("end_ts IS NOT NULL").withColumn(
        "lat", traces.latency_ms()).select(traces.utc_date("start_ts").alias("day"), "version", "lat")
    groups = {}
    for r in spans.collect():
        groups.setdefault((r.day, r.version), []).append(r.lat)
    for r in jobs.approx_latency_quantiles(spark, data_dir).collect():
        values = sorted(groups[(r.day, r.version)])
        assert r.n == len(values)
        for q, got in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            ranks = [i for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(i - q * len(values)) for i in ranks) <= 0.01 * len(values) + 1


def test_hourly_buckets(spark, data_root):
    spans = spark.read.parquet(f"{data_root}/sf0.001/spans.parquet")
    hourly = traces.operational_metrics(spans, "hour")
    daily = traces.operational_metrics(spans, "day")
    assert hourly.agg({"requests": "sum"}).first()[0] == daily.agg({"requests": "sum"}).first()[0]
    assert hourly.columns[0] == "hour"
