"""Streaming jobs over arriving interactions, ticket files and spans.

Each job reads a file source with an explicit schema, keeps its progress in
a checkpoint on shared storage, and writes through an idempotent sink, so
stopping and restarting at any point neither loses nor repeats rows.
``run`` processes what is available now and stops.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager, nullcontext

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from supportlens.operators import evaluation
from supportlens.operators.traces import latency_ms
from supportlens.sources.records import ticket_records
from supportlens.sources.schemas import FILES, INTERACTIONS, SPANS
from supportlens.sources.files import BINARY_FILE_SCHEMA, _empty_files, _qualified_root
from supportlens.streaming.sinks import BatchLog, append_new, path_exists

INTERACTION_COLUMNS = [f.name for f in INTERACTIONS.fields]
LATEST_COLUMNS = ["interaction_id", "date_time", "issue_category", "issue_description", "name"]
_JSON_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_TASK_LOOKUP = "spark.sql.sources.parallelPartitionDiscovery.threshold"

TICKET_COLUMNS = ["path", "ticket_id", "customer_id", "category", "priority", "status", "created",
                  "resolved", "description", "resolution"]


def _run(query: StreamingQuery, once: bool = True) -> None:
    if once:
        query.awaitTermination()


def _start(stream: DataFrame, checkpoint: str, handler, once: bool = True,
           max_files: int | None = None, output_mode: str = "append") -> StreamingQuery:
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    writer = writer.foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    _run(query, once)
    return query


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Streams started inside run with this setting."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _disk_state(spark: SparkSession):
    """Streams started inside keep their state in RocksDB, on disk instead of in the heap."""
    return _setting(spark, _STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def _file_lookup(spark: SparkSession, root: str):
    """Streams started inside look up arrived local files at once, not in a task for each file.

    A task pays off for a remote store only, where each lookup is a request.
    """
    return _setting(spark, _TASK_LOOKUP, str(2**31 - 1)) if root.startswith("file:") else nullcontext()


def _parquet_stream(spark: SparkSession, source: str, schema, max_files: int | None = None):
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


# --- interactions ------------------------------------------------------------

def interaction_dedup(spark: SparkSession, source: str, target: str, checkpoint: str,
                      once: bool = True, max_files: int | None = None) -> DataFrame:
    """Append each interaction exactly once to ``target``, however late its copy."""
    stream = _parquet_stream(spark, source, INTERACTIONS, max_files).select(*INTERACTION_COLUMNS)
    _start(stream, checkpoint, lambda batch, _id: append_new(batch, target, ["interaction_id"]),
           once)
    return spark.read.parquet(target).select(*INTERACTION_COLUMNS)


def latest_per_customer(spark: SparkSession, source: str, target: str, checkpoint: str,
                        once: bool = True, max_files: int | None = None) -> DataFrame:
    """Each customer's newest interaction, kept in streaming state and upserted.

    The state holds one best row per customer (greatest date_time, then
    smallest interaction_id); each micro-batch emits the customers it changed.
    """
    stream = _parquet_stream(spark, source, INTERACTIONS, max_files).where(
        F.col("customer_id").isNotNull() & F.col("date_time").isNotNull())
    best = F.max(F.struct(
        F.unix_micros("date_time").alias("o1"), (-F.col("interaction_id")).alias("o2"),
        *[F.col(c) for c in LATEST_COLUMNS]))
    state = stream.groupBy("customer_id").agg(best.alias("b")).select(
        "customer_id", *[F.col(f"b.{c}").alias(c) for c in LATEST_COLUMNS])
    log = BatchLog(target, ["customer_id"])
    _start(state, checkpoint, lambda batch, batch_id: log.write(batch, batch_id), once,
           output_mode="update")
    return log.read(spark).select("customer_id", *LATEST_COLUMNS)


# --- ticket files ------------------------------------------------------------

def ticket_landing(spark: SparkSession, folder: str, target: str, checkpoint: str,
                   once: bool = True, max_files: int | None = None) -> DataFrame:
    """Parse ticket files as they land in a folder tree; each file once.

    The file source passes over zero-length files and doesn't come back to a file it
    has seen. So after the stream has caught up, files that were empty at first and
    have content now are landed too (by ``land_passed_over``, to be called from time
    to time beside a stream that runs on). Files that are still empty are part of
    the result, as rows with null fields, and not of the target.
    """
    reader = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
              .option("recursiveFileLookup", "true"))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    root = _qualified_root(spark, folder) + "/"

    def handle(batch: DataFrame, _batch_id: int) -> None:
        append_new(ticket_records(batch).select(*TICKET_COLUMNS), target, ["path"])

    with _file_lookup(spark, root):
        _start(_relative(reader.load(folder), root), checkpoint, handle, once)
    if once:
        land_passed_over(spark, folder, target)
    empties = [(p.removeprefix(root), m, n, c) for p, m, n, c in _empty_files(spark, folder, None)]
    rows = ticket_records(spark.createDataFrame(empties, FILES)).select(*TICKET_COLUMNS)
    if not path_exists(spark, target):
        return rows
    landed = spark.read.parquet(target).select(*TICKET_COLUMNS)
    return landed.unionByName(rows.join(landed.select("path"), "path", "left_anti"))


def land_passed_over(spark: SparkSession, folder: str, target: str) -> None:
    """Land the files with content that the target lacks. Lists the folder tree, and reads only those files."""
    root = _qualified_root(spark, folder) + "/"
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    # Without the content column, the scan opens no file.
    listed = files.load(folder).where("length > 0").select("path")
    if path_exists(spark, target):
        landed = spark.read.parquet(target).select(F.concat(F.lit(root), "path").alias("path"))
        listed = listed.join(landed, "path", "left_anti")
    missing = [r["path"] for r in listed.collect()]
    if missing:
        rows = _relative(files.load(missing), root)
        append_new(ticket_records(rows).select(*TICKET_COLUMNS), target, ["path"])


def _relative(files: DataFrame, root: str) -> DataFrame:
    return files.select(F.regexp_replace(F.col("path"), "^" + _regex_quote(root), "").alias("path"),
                        F.col("modificationTime").alias("modification_time"), "length", "content")


def _regex_quote(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)


# --- spans -------------------------------------------------------------------

class TraceSpans(StatefulProcessor):
    """Keeps the spans of each trace; gives out a trace's whole set when it has grown.

    Copies of a span change nothing. ``keep`` drops a trace's spans when none
    has arrived for that many milliseconds (None: never).
    """

    def __init__(self, keep: int | None = None):
        self.keep = keep

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.spans = handle.getListState("spans", "span_id string, span string", ttlDurationMs=self.keep)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        known = dict(self.spans.get())
        arrived = {i: span for pdf in rows for i, span in zip(pdf["span_id"], pdf["span"], strict=True)}
        new = {i: span for i, span in arrived.items() if i not in known}
        if new:
            # With a time limit, all are written anew so that they expire together.
            if self.keep:
                self.spans.put(list((known | new).items()))
            else:
                self.spans.appendList(list(new.items()))
            yield pd.DataFrame({"span": list((known | new).values())})

    def close(self) -> None:
        pass


def trace_scoring(spark: SparkSession, source: str, scores: str, checkpoint: str, once: bool = True,
                  max_files: int | None = None, keep: int | None = None) -> DataFrame:
    """Score finished traces as spans arrive; late spans re-score their trace.

    The spans of each trace are kept as streaming state on the executors' disks,
    so a micro-batch costs what arrives and reads nothing written earlier. The
    scores of the traces it touches go to the score log, whose newest row per
    trace is the result. ``keep`` bounds the state: a trace that gets no span for
    so many milliseconds is forgotten, and spans arriving later would be scored alone.
    """
    spans = _parquet_stream(spark, source, SPANS, max_files).select(
        "trace_id", "span_id", F.to_json(F.struct(*SPANS.names), _JSON_TIMES).alias("span"))
    log = BatchLog(scores, ["trace_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        whole = batch.select(F.from_json("span", SPANS, _JSON_TIMES).alias("s")).select("s.*")
        context = evaluation.trace_context(whole).where(F.col("end_ts").isNotNull())
        log.write(evaluation.trace_scores(context).select("trace_id", "version", *evaluation.SCORE_NAMES), batch_id)

    with _disk_state(spark):
        time_mode = "ProcessingTime" if keep else "None"
        grown = spans.groupBy("trace_id").transformWithStateInPandas(TraceSpans(keep), "span string", "Append", time_mode)
        _start(grown, checkpoint, handle, once)
    if not path_exists(spark, scores):
        return spark.createDataFrame([], "trace_id string, version string, answer_precision double, "
                                         "groundedness double, query_relevance double, "
                                         "chunk_relevance double")
    return log.read(spark).select("trace_id", "version", *evaluation.SCORE_NAMES)


def operational_metrics_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                               once: bool = True, max_files: int | None = None,
                               window: str = "1 hour", delay: str = "3 days") -> DataFrame:
    """Hourly assistant metrics per version, live, with a 3-day watermark.

    Requests, tokens and error rate are exact over kept rows; distinct users
    and latency quantiles use mergeable sketches (HyperLogLog++ and a
    quantile summary), so state per window stays small.
    """
    agents = (
        _parquet_stream(spark, source, SPANS, max_files)
        .where(F.col("kind") == "AGENT")
        .withWatermark("start_ts", delay)
        .dropDuplicatesWithinWatermark(["span_id"])
    )
    metrics = agents.groupBy(F.window("start_ts", window).alias("w"), "version").agg(
        F.count(F.lit(1)).alias("requests"),
        F.approx_count_distinct("user_id", 0.01).alias("users"),
        F.percentile_approx(latency_ms(), [0.5, 0.95], 10_000).alias("_q"),
        F.coalesce(F.sum("tokens"), F.lit(0)).cast("long").alias("tokens"),
        F.count_if(F.col("status") == "ERROR").alias("_errors"),
        F.count("status").alias("_statuses"),
    ).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "version",
        "requests", F.least("users", "requests").alias("users"),
        F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p95_ms"), "tokens",
        F.try_divide(F.col("_errors").cast("double"), F.col("_statuses").cast("double"))
        .alias("error_rate"))
    log = BatchLog(target, ["window_start", "version"])
    _start(metrics, checkpoint, lambda batch, batch_id: log.write(batch, batch_id), once,
           output_mode="update")
    return log.read(spark).select("window_start", "window_end", "version", "requests", "users",
                                  "p50_ms", "p95_ms", "tokens", "error_rate")


def error_alerts_stream(spark: SparkSession, source: str, target: str, checkpoint: str, once: bool = True,
                        max_files: int | None = None, window: str = "24 hours", slide: str = "1 hour",
                        delay: str = "3 days", min_failures: int = 2, min_rate: float = 0.1) -> DataFrame:
    """Windows in which a version of the assistant fails too often, live.

    Windows overlap: one of length ``window`` starts every ``slide``. Requests are
    counted in streaming state until the watermark (``delay`` behind the newest
    start) has passed their windows. Each micro-batch writes what its spans changed:
    new and updated alerts, and a withdrawal for each window that no longer is one.
    Readers see a window's newest row, so a withdrawn alert is gone.
    """
    requests = (
        _parquet_stream(spark, source, SPANS, max_files)
        .where((F.col("kind") == "AGENT") & F.col("status").isNotNull())
        .select("span_id", "start_ts", "version", "status")
        .withWatermark("start_ts", delay)
        .dropDuplicatesWithinWatermark(["span_id"])
    )
    counted = requests.groupBy(F.window("start_ts", window, slide).alias("w"), "version").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status") == "ERROR").alias("failures"))
    rate = F.col("failures") / F.col("requests")
    windows = counted.where(F.col("failures") > 0).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "version", "requests", "failures",
        rate.alias("error_rate"), ((F.col("failures") >= min_failures) & (rate >= min_rate)).alias("alert"))
    log = BatchLog(target, ["window_start", "version"])
    with _disk_state(spark):
        _start(windows, checkpoint, log.write, once, output_mode="update")
    return log.read(spark).where("alert").drop("alert")
