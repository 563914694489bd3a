"""Assistant traces: assembly, operational metrics, call trees, raw responses.

Spans are keyed by trace_id, which spreads evenly, so per-trace work is one
``groupBy(trace_id)`` with bounded per-trace lists. Per-user skew never
reaches a shuffle key here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from supportlens.session import reliable_checkpoint
from supportlens.functions.columns import col_, utc_date
from supportlens.operators.common import unique_by
from supportlens.operators.percentiles import exact_percentiles

RETRIEVED_TYPE = "array<struct<chunk_id:string,rank:int,score:double,text:string>>"


def unique_spans(spans: DataFrame) -> DataFrame:
    """Each span once: repeated log rows of a span_id are identical."""
    return unique_by(spans, "span_id")


def unique_spans_by_trace(spans: DataFrame) -> DataFrame:
    """Each span once, hash-partitioned by trace_id.

    Copies of a span are identical rows, so deduplicating on (trace_id,
    span_id) inside a trace_id partitioning drops them, and a following
    ``groupBy(trace_id)`` reuses that partitioning: one shuffle, not two.
    """
    return spans.repartition("trace_id").dropDuplicates(["trace_id", "span_id"])


def latency_ms(start: str = "start_ts", end: str = "end_ts") -> Column:
    """end minus start in milliseconds, as a double (null without an end)."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1000.0)


def retrieved_chunks(output: str | Column) -> Column:
    """The JSON array of a retriever span's output; null when not valid JSON."""
    return F.from_json(col_(output), RETRIEVED_TYPE)


def agent_pick() -> Column:
    """The trace's AGENT span (earliest start, then smallest span_id)."""
    return F.min(F.when(F.col("kind") == "AGENT", F.struct(
        "start_ts", "span_id", "input", "output", "user_id", "version", "end_ts", "status",
        "tokens")))


def trace_outcomes(spans: DataFrame) -> DataFrame:
    """Each trace's question, and whether it ``failed`` or ``abstained`` (else null).

    A trace abstained when it ended without a retrieved chunk and without a
    successful tool call. Traces without an AGENT span are left out.
    """
    chunks = F.coalesce(F.size(retrieved_chunks("output")), F.lit(0))
    traces = unique_spans_by_trace(spans).groupBy("trace_id").agg(
        agent_pick().alias("a"),
        F.bool_or((F.col("kind") == "RETRIEVER") & (chunks > 0)).alias("retrieved"),
        F.bool_or((F.col("kind") == "TOOL") & F.col("status").eqNullSafe("OK")).alias("acted"),
    ).where(F.col("a").isNotNull())
    outcome = F.when(F.col("a.status") == "ERROR", "failed").when(
        F.col("a.end_ts").isNotNull() & ~F.col("retrieved") & ~F.col("acted"), "abstained")
    return traces.select("trace_id", "a.user_id", "a.version", "a.start_ts", F.col("a.input").alias("question"),
                         outcome.alias("outcome"))


def assemble_traces(spans: DataFrame) -> DataFrame:
    """One row per trace with an AGENT span: question, answer, timing, the
    ordered retrieved chunk ids, model calls, errors and tokens."""
    s = unique_spans_by_trace(spans)
    retrieval = F.when(F.col("kind") == "RETRIEVER", F.struct(
        "start_ts", "span_id", retrieved_chunks("output").alias("chunks")))
    per_trace = s.groupBy("trace_id").agg(
        agent_pick().alias("a"),
        F.collect_list(retrieval).alias("_ret"),
        F.count_if(F.col("kind") == "LLM").cast("int").alias("llm_calls"),
        F.count_if(F.col("status") == "ERROR").cast("int").alias("errors"),
        F.sum(F.when(F.col("kind") == "LLM", F.coalesce(F.col("tokens"), F.lit(0))))
        .cast("long").alias("_tokens"),
    ).where(F.col("a").isNotNull())
    ordered_spans = F.array_sort(F.col("_ret"))
    per_span = F.transform(ordered_spans, lambda r: F.transform(
        F.array_sort(F.transform(F.coalesce(r["chunks"], F.array().cast(RETRIEVED_TYPE)),
                                 lambda c, i: F.struct(c["rank"].alias("rank"), i.alias("pos"),
                                                       c["chunk_id"].alias("chunk_id")))),
        lambda c: c["chunk_id"]))
    return per_trace.select(
        "trace_id",
        F.col("a.input").alias("question"),
        F.col("a.output").alias("answer"),
        F.col("a.user_id").alias("user_id"),
        F.col("a.version").alias("version"),
        F.col("a.start_ts").alias("start_ts"),
        F.floor((F.unix_micros("a.end_ts") - F.unix_micros("a.start_ts")) / 1000)
        .cast("long").alias("duration_ms"),
        F.flatten(per_span).alias("retrieved"),
        "llm_calls", "errors",
        F.coalesce(F.col("_tokens"), F.lit(0).cast("long")).alias("tokens"),
    )


def agent_spans(spans: DataFrame) -> DataFrame:
    return unique_spans(spans.where(F.col("kind") == "AGENT"))


def _bucket(bucket: str) -> Column:
    if bucket == "day":
        return utc_date("start_ts").alias("day")
    if bucket == "hour":
        hour = F.floor(F.unix_micros("start_ts") / F.lit(3_600_000_000)) * 3600
        return F.timestamp_seconds(hour).alias("hour")
    raise ValueError(f"bucket must be 'day' or 'hour', not {bucket!r}")


def request_counts(spans: DataFrame, bucket: str = "day") -> DataFrame:
    """Requests per UTC day (or hour) and version."""
    return agent_spans(spans).groupBy(_bucket(bucket), "version").agg(F.count(F.lit(1)).alias("requests"))


def operational_metrics(spans: DataFrame, bucket: str = "day") -> DataFrame:
    """Per UTC day (or hour) and version: requests, distinct users, exact
    latency p50 and p95 (linear interpolation), tokens and error rate."""
    a = reliable_checkpoint(agent_spans(spans).select(
        _bucket(bucket), "version", "user_id", "tokens", "status", latency_ms().alias("latency")))
    totals = a.groupBy(bucket, "version").agg(
        F.count(F.lit(1)).alias("requests"),
        F.countDistinct("user_id").alias("users"),
        F.coalesce(F.sum("tokens"), F.lit(0)).cast("long").alias("tokens"),
        F.try_divide(F.count_if(F.col("status") == "ERROR").cast("double"),
                     F.count("status").cast("double")).alias("error_rate"),
    )
    latencies = exact_percentiles(a, [bucket, "version"], "latency", {"p50_ms": 0.5, "p95_ms": 0.95})
    latencies = latencies.withColumnsRenamed({bucket: "_bucket", "version": "_version"})
    same = F.col(bucket).eqNullSafe(F.col("_bucket")) & F.col("version").eqNullSafe(F.col("_version"))
    return totals.join(latencies, same, "left").select(
        bucket, "version", "requests", "users", "p50_ms", "p95_ms", "tokens", "error_rate")


def metric_anomalies(metrics: DataFrame, n: int = 7, z: float = 3.0,
                     value: str = "requests", series: str = "version",
                     order: str = "day") -> DataFrame:
    """Flags rows whose value is more than ``z`` standard deviations from the
    mean of the ``n`` rows just before it in the same series."""
    prior = Window.partitionBy(series).orderBy(order).rowsBetween(-n, -1)
    full = F.count(F.lit(1)).over(prior) >= n
    mean_prev = F.when(full, F.avg(F.col(value).cast("double")).over(prior))
    std_prev = F.when(full, F.stddev_samp(F.col(value).cast("double")).over(prior))
    scored = metrics.select(order, series, value, mean_prev.alias("mean_prev"),
                            std_prev.alias("std_prev"))
    zscore = F.when(F.col("std_prev") != 0,
                    (F.col(value) - F.col("mean_prev")) / F.col("std_prev"))
    return scored.withColumn("zscore", zscore).withColumn(
        "anomaly", F.coalesce(F.abs(F.col("zscore")) > F.lit(z), F.lit(False)))


def approx_latency_quantiles(spans: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per day and version, latency p50, p95 and p99 from a streaming
    quantile summary (rank error at most 1/accuracy of the count); each value
    is an observed latency."""
    a = agent_spans(spans).where(F.col("end_ts").isNotNull()).withColumn("_lat", latency_ms())
    q = F.percentile_approx("_lat", [0.5, 0.95, 0.99], accuracy)
    return a.groupBy(utc_date("start_ts").alias("day"), "version").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "day", "version", "n", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p95_ms"),
        F.col("_q")[2].alias("p99_ms"))


def approx_distinct_users(spans: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day and version, exact request count and a HyperLogLog++ estimate of
    distinct users (relative standard deviation ``rsd``), never above requests."""
    a = agent_spans(spans)
    return a.groupBy(utc_date("start_ts").alias("day"), "version").agg(
        F.count(F.lit(1)).alias("requests"),
        F.approx_count_distinct("user_id", rsd).alias("_users"),
    ).select("day", "version", "requests", F.least("_users", "requests").alias("users"))


def span_tree_depth(spans: DataFrame) -> DataFrame:
    """Depth and root of every span, walking parent links within each trace.

    Each span points to an ancestor; in every round it takes over the pointer
    of the span it points to, which doubles its reach. So the rounds grow with the
    logarithm of the deepest tree. A round that brings no span to its root is
    the last: what is left hangs on a missing parent or a cycle and gets null
    depth and root. Rounds are checkpointed to shared storage.
    """
    pointer = F.struct(F.coalesce("parent_span_id", "span_id").alias("up"),
                       F.when(F.col("parent_span_id").isNull(), 0).otherwise(1).alias("steps"))
    links = reliable_checkpoint(unique_spans(spans).select(
        "trace_id", "span_id", pointer.alias("p"), F.col("parent_span_id").isNull().alias("rooted")))
    while True:
        ahead = links.select(F.col("trace_id").alias("_trace"), F.col("span_id").alias("_span"),
                             F.col("p").alias("_p"), F.col("rooted").alias("_rooted"))
        walking = links.where(~F.col("rooted")).join(
            ahead, (F.col("trace_id") == F.col("_trace")) & (F.col("p.up") == F.col("_span"))).select(
            "trace_id", "span_id",
            F.struct(F.col("_p.up").alias("up"), (F.col("p.steps") + F.col("_p.steps")).alias("steps")).alias("p"),
            F.col("_rooted").alias("rooted"))
        walking = reliable_checkpoint(walking)
        links = links.where("rooted").unionByName(walking)
        if walking.where("rooted").isEmpty():
            break
    found = links.where("rooted").select(F.col("trace_id").alias("_trace"), F.col("span_id").alias("_span"), "p")
    every = unique_spans(spans).select("trace_id", "span_id")
    return every.join(found, (F.col("trace_id") == F.col("_trace")) & (F.col("span_id") == F.col("_span")), "left").select(
        "trace_id", "span_id", F.col("p.steps").cast("int").alias("depth"), F.col("p.up").alias("root_span_id"))


def own_times(spans: DataFrame) -> DataFrame:
    """Each span's duration without the time in which a direct child runs, in milliseconds.

    Spans without an end, or ending before they start, are ignored, also as
    children. Children are swept by start time next to their parent, so time that
    several of them share counts once; parts outside the parent don't count.
    """
    timed = unique_spans_by_trace(spans).where("end_ts >= start_ts").select(
        "trace_id", "span_id", "parent_span_id", "version", "kind", "status",
        F.unix_micros("start_ts").alias("start"), F.unix_micros("end_ts").alias("end"))
    # Every span stands under its own id, and once more under its parent's.
    own = F.struct(F.col("span_id").alias("node"), F.lit(True).alias("own"))
    child = F.struct(F.col("parent_span_id").alias("node"), F.lit(False).alias("own"))
    placed = timed.withColumn("at", F.explode(F.array(own, child))).select("*", "at.*").where(
        F.col("own") | (F.col("node") != F.col("span_id")))
    family = Window.partitionBy("trace_id", "node")
    placed = placed.withColumns({
        "first": F.max(F.when(F.col("own"), F.col("start"))).over(family),
        "last": F.max(F.when(F.col("own"), F.col("end"))).over(family),
    }).where(F.col("first").isNotNull())
    inside = placed.withColumns({"start": F.greatest("start", "first"), "end": F.least("end", "last")})
    before = family.orderBy("own", "start", "end").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.greatest("start", F.max("end").over(before))
    covered = inside.withColumn("covered", F.when(~F.col("own"), F.greatest(F.col("end") - reached, F.lit(0))))
    return covered.groupBy("trace_id", "node").agg(
        *[F.max(F.when(F.col("own"), F.col(c))).alias(c) for c in ("version", "kind", "status")],
        ((F.max("last") - F.max("first") - F.coalesce(F.sum("covered"), F.lit(0))) / 1000.0).alias("own_ms"),
    ).withColumnRenamed("node", "span_id")


def latency_breakdown(spans: DataFrame) -> DataFrame:
    """Where response time goes: own time per version and kind of step, the part
    lost to failed steps, each kind's share of its version, and the 95th percentile."""
    times = reliable_checkpoint(own_times(spans))
    group = ["version", "kind"]
    failed = F.when(F.col("status") == "ERROR", F.col("own_ms")).otherwise(0.0)
    sums = times.groupBy(*group).agg(F.count(F.lit(1)).alias("spans"), F.sum("own_ms").alias("own_ms"),
                                     F.sum(failed).alias("failed_ms"))
    slow = exact_percentiles(times, group, "own_ms", {"p95_ms": 0.95})
    total = F.sum("own_ms").over(Window.partitionBy("version"))
    return sums.join(slow, group).select(
        *group, "spans", "own_ms", F.when(total != 0, F.col("own_ms") / total).alias("share"), "failed_ms", "p95_ms")


def _typed(doc: Column, path: str, kind: str) -> Column:
    """The value at ``path`` if its JSON type is ``kind``, else null."""
    sub = F.try_variant_get(doc, path, "variant")
    schema = F.schema_of_variant(sub)
    if kind == "string":
        return F.when(schema == "STRING", sub.cast("string"))
    if kind == "int":
        return F.when(schema.isin("TINYINT", "SMALLINT", "INT", "BIGINT"),
                      F.try_variant_get(doc, path, "int"))
    if kind == "array_size":
        return F.when(schema.startswith("ARRAY"),
                      F.size(F.try_variant_get(doc, path, "array<variant>")))
    raise ValueError(kind)


def variant_fields(llm_spans: DataFrame) -> DataFrame:
    """Typed fields read from raw model responses by path; a missing path, a
    value of another JSON type, JSON null or a broken document gives null."""
    doc = F.try_parse_json("output")
    return llm_spans.select(
        "span_id",
        _typed(doc, "$.output_text", "string").alias("output_text"),
        _typed(doc, "$.choices[0].message.content", "string").alias("choice_content"),
        _typed(doc, "$.error.code", "int").alias("error_code"),
        _typed(doc, "$.output", "array_size").cast("int").alias("output_items"),
    )


def transcript_text(speech_spans: DataFrame, output: str = "output") -> DataFrame:
    """The transcript of each raw speech-model response.

    From the first prediction: a string as is; an object's string ``text``,
    else its string ``transcript``, else the object as compact JSON; any other
    value as JSON text. No predictions (or a broken document) gives a null
    transcript and the error 'no_predictions'.
    """
    doc = F.try_parse_json(output)
    preds = F.try_variant_get(doc, "$.predictions", "variant")
    has = F.schema_of_variant(preds).startswith("ARRAY") & (
        F.size(F.try_variant_get(doc, "$.predictions", "array<variant>")) > 0)
    first = F.try_variant_get(doc, "$.predictions[0]", "variant")
    kind = F.schema_of_variant(first)
    raw_first = F.get_json_object(F.col(output), "$.predictions[0]")
    as_json = F.when(kind == "STRING", F.to_json(first)).otherwise(
        F.coalesce(raw_first, F.to_json(first)))
    text = (
        F.when(kind == "STRING", first.cast("string"))
        .when(kind.startswith("OBJECT"), F.coalesce(
            _typed(doc, "$.predictions[0].text", "string"),
            _typed(doc, "$.predictions[0].transcript", "string"),
            raw_first))
        .when(kind == "VOID", F.lit("null"))
        .otherwise(as_json)
    )
    return speech_spans.select(
        "span_id", F.when(has, text).alias("transcript"),
        F.when(~F.coalesce(has, F.lit(False)), F.lit("no_predictions")).alias("error"))


def answer_text(llm_spans: DataFrame, output: str = "output") -> DataFrame:
    """Readable answer text of each raw assistant response, with its shape:
    'output_text', 'output' (joined content parts), 'choices' or 'raw'."""
    doc = F.try_parse_json(output)
    out_text = _typed(doc, "$.output_text", "string")
    items = F.try_variant_get(doc, "$.output", "array<variant>")
    parts = F.flatten(F.transform(
        F.coalesce(items, F.array().cast("array<variant>")),
        lambda item: F.coalesce(
            F.transform(F.try_variant_get(item, "$.content", "array<variant>"),
                        lambda part: F.when(
                            F.schema_of_variant(F.try_variant_get(part, "$.text", "variant")) == "STRING",
                            F.try_variant_get(part, "$.text", "string"))),
            F.array().cast("array<string>"))))
    texts = F.filter(parts, lambda t: t.isNotNull() & (t != ""))
    joined = F.when(F.size(texts) > 0, F.array_join(texts, "\n"))
    choices_ok = F.schema_of_variant(F.try_variant_get(doc, "$.choices", "variant")).startswith(
        "ARRAY") & (F.size(F.try_variant_get(doc, "$.choices", "array<variant>")) > 0)
    content = F.try_variant_get(doc, "$.choices[0].message.content", "variant")
    content_text = F.when(F.schema_of_variant(content) == "STRING", content.cast("string")).when(
        content.isNotNull() & (F.schema_of_variant(content) != "VOID"), F.to_json(content))
    picked = (
        F.when((out_text.isNotNull()) & (out_text != ""),
               F.struct(out_text.alias("t"), F.lit("output_text").alias("s")))
        .when(joined.isNotNull(), F.struct(joined.alias("t"), F.lit("output").alias("s")))
        .when(F.coalesce(choices_ok, F.lit(False)),
              F.struct(content_text.alias("t"), F.lit("choices").alias("s")))
        .otherwise(F.struct(F.col(output).alias("t"), F.lit("raw").alias("s")))
    )
    return llm_spans.where(F.col(output).isNotNull()).select(
        "span_id", picked.alias("_p")).select(
        "span_id", F.col("_p.t").alias("answer_text"), F.col("_p.s").alias("shape"))
