"""Recorded calls to transcripts, and transcripts to answers.

Recordings are ``(path, content)`` rows. The speech model is a backend that
takes a JSON request body; request shapes are tried in order per recording
(``inference_fallback``) and the transcript is read from whichever response
shape the model returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supportlens.functions.payloads import b64, request_shapes
from supportlens.operators.inference import Backend, inference_fallback
from supportlens.operators.traces import transcript_text


def transcribe(recordings: DataFrame, backend: Backend) -> DataFrame:
    """One transcript per recording: path, transcript, error, the winning
    request shape and the raw response.

    Recordings reach the backend in Arrow batches bounded in bytes by
    ``spark.sql.execution.arrow.maxBytesPerBatch`` (64 MB by default), so
    large recordings never pile up in one Python batch.
    """
    encoded = recordings.select("path", b64("content").alias("_b64"))
    called = inference_fallback(encoded, "path", request_shapes(F.col("_b64")), backend)
    parsed = transcript_text(called.select(F.col("path").alias("span_id"), "response"),
                             output="response")
    return called.join(parsed.withColumnRenamed("span_id", "path"), "path").select(
        "path", "transcript",
        F.when(F.col("response").isNull(), F.lit("request_failed")).otherwise(F.col("error"))
        .alias("error"),
        "attempt", "errors", F.col("response").alias("speech_response"))
