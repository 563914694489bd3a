"""Keeping the invoice-details table current as invoice files change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supportlens.operators.documents import refresh_invoice_details
from supportlens.streaming.sinks import path_exists


def _versions(spark: SparkSession, target: str) -> list[int]:
    if not path_exists(spark, target):
        return []
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("version=") and path_exists(
                spark, f"{target}/{name}/_SUCCESS"):
            found.append(int(name.split("=", 1)[1]))
    return sorted(found)


def current_invoice_details(spark: SparkSession, target: str) -> DataFrame | None:
    """The newest complete version of the target, or None before the first run."""
    versions = _versions(spark, target)
    return spark.read.parquet(f"{target}/version={versions[-1]}") if versions else None


def refresh(spark: SparkSession, snapshot: DataFrame, target: str) -> DataFrame:
    """Merge a snapshot of the invoice files into ``target`` as a new version.

    Each run writes a complete new version folder (only unchanged rows are
    copied, only new or changed files are extracted) and returns it; the
    previous versions stay as history.
    """
    previous = current_invoice_details(spark, target)
    versions = _versions(spark, target)
    nxt = versions[-1] + 1 if versions else 1
    refresh_invoice_details(snapshot, previous).write.mode("overwrite").parquet(
        f"{target}/version={nxt}")
    return spark.read.parquet(f"{target}/version={nxt}")
