"""Jobs over assistant spans, assessments and evaluation records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from supportlens.operators import evaluation, names, traces
from supportlens.operators.inference import output_text_length, register_python_function
from supportlens.operators.traces import unique_spans
from supportlens.session import fresh_work_path, work_path
from supportlens.sources.tables import read_table


def _spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "spans")


def _kind(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return unique_spans(_spans(spark, data_dir).where(F.col("kind") == kind))


def assemble_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per assistant request with its retrieved chunks, calls, errors and tokens."""
    return traces.assemble_traces(_spans(spark, data_dir))


def operational_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily assistant metrics per version."""
    return traces.operational_metrics(_spans(spark, data_dir))


def metric_anomalies(spark: SparkSession, data_dir: str, n: int = 7, z: float = 3.0) -> DataFrame:
    """Days whose request volume departs from the trailing mean, per version."""
    return traces.metric_anomalies(traces.request_counts(_spans(spark, data_dir)), n, z)


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate daily latency quantiles per version."""
    return traces.approx_latency_quantiles(_spans(spark, data_dir))


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate daily distinct users per version."""
    return traces.approx_distinct_users(_spans(spark, data_dir))


def span_tree_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth and root of every span in its call tree."""
    return traces.span_tree_depth(_spans(spark, data_dir))


def variant_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed fields read from raw model responses."""
    return traces.variant_fields(_kind(spark, data_dir, "LLM"))


def transcript_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transcript in each raw speech-model response."""
    return traces.transcript_text(_kind(spark, data_dir, "SPEECH"))


def answer_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable answer text of each raw assistant response, with its shape."""
    return traces.answer_text(_kind(spark, data_dir, "LLM"))


def python_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """A Python function registered for SQL, with per-row failures as fields."""
    register_python_function(spark, "output_text_length", output_text_length, T.IntegerType())
    _kind(spark, data_dir, "LLM").createOrReplaceTempView("llm_spans")
    return spark.sql(
        "SELECT span_id, r.result AS result, r.error AS error, r.message AS message "
        "FROM (SELECT span_id, output_text_length(output) AS r FROM llm_spans)")


def _context(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.trace_context(_spans(spark, data_dir))


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.trace_scores(_context(spark, data_dir))


def answer_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each answer's tokens found in the retrieved context."""
    return _scores(spark, data_dir).select("trace_id", "answer_precision")


def groundedness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each answer's sentences supported by one retrieved chunk."""
    return _scores(spark, data_dir).select("trace_id", "groundedness")


def query_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each question's tokens the answer covers."""
    return _scores(spark, data_dir).select("trace_id", "query_relevance")


def chunk_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each trace's retrieved chunks that overlap the question."""
    return _scores(spark, data_dir).select("trace_id", "chunk_relevance")


def custom_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass rates of answer checks over finished traces."""
    return evaluation.custom_metrics(_context(spark, data_dir))


def score_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact match, token F1 and fact recall of answers against the evaluation set."""
    return evaluation.score_expectations(read_table(spark, data_dir, "eval_records"),
                                         _context(spark, data_dir))


def labeling_queue(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """Unlabelled finished traces picked for expert review per version."""
    return evaluation.labeling_queue(_context(spark, data_dir),
                                     read_table(spark, data_dir, "assessments"), n)


def merge_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Majority feedback value per trace and feedback name."""
    agents = _spans(spark, data_dir).where(F.col("kind") == "AGENT")
    return evaluation.merge_feedback(read_table(spark, data_dir, "assessments"), agents)


def compare_versions(spark: SparkSession, data_dir: str, a: str = "ka-v1",
                     b: str = "ka-v2") -> DataFrame:
    """Paired comparison of two assistant versions per quality metric."""
    return evaluation.compare_versions(_scores(spark, data_dir), a, b)


def eval_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the evaluation set and write it partitioned by version."""
    merged = evaluation.eval_dataset(read_table(spark, data_dir, "eval_records"),
                                     _context(spark, data_dir),
                                     read_table(spark, data_dir, "assessments"))
    target = work_path(spark, "eval_dataset")
    merged.write.mode("overwrite").partitionBy("version").parquet(target)
    return spark.read.parquet(target).select(
        "question_key", "question", "expected_response", F.col("version").cast("int"), "origin")


def share_safe_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assistant questions and answers to show to outsiders: names and contact data masked.

    Written as a table without user ids below the shared checkpoint folder.
    """
    target = fresh_work_path(spark, "share-safe-traces")
    names.share_safe_traces(_spans(spark, data_dir), read_table(spark, data_dir, "subscribers")).write.parquet(target)
    return spark.read.parquet(target)


def latency_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Own time of each kind of step per assistant version, and the time lost to failed steps."""
    return traces.latency_breakdown(_spans(spark, data_dir))


def judge_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far model judges agree with human experts on the same traces, per quality metric."""
    return evaluation.judge_agreement(read_table(spark, data_dir, "assessments"))


def knowledge_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions that the assistant leaves unanswered or that users dislike: what to write articles about."""
    return evaluation.knowledge_gaps(traces.trace_outcomes(_spans(spark, data_dir)),
                                     read_table(spark, data_dir, "assessments"))
