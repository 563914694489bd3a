"""Session construction and shared storage locations.

Jobs that write tables, checkpoints or staged files put them under the
folder the cluster names in ``spark.checkpoint.dir``, which must be shared
storage visible to every executor. Only when that setting is absent (a local
test session) do we create a private folder and register it.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "supportlens",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE, no UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this application.

    Uses the SparkContext's checkpoint directory if one is set, else the
    ``spark.checkpoint.dir`` setting. If neither exists, a single-machine session
    gets a private folder; on a cluster, where executors couldn't see it, that is
    an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="supportlens-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint folder."""
    return "/".join([checkpoint_root(spark).rstrip("/"), *parts])


def fresh_work_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the shared checkpoint folder."""
    return work_path(spark, f"{name}-{uuid.uuid4().hex[:12]}")


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme for Python-side file access."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def ensure_schema(spark: SparkSession, schema: str, location: str | None = None) -> None:
    """Create a catalog schema if absent, stored under ``location`` when given."""
    ident = quote_identifier(schema)
    if location:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {ident} LOCATION '{location}'")
    else:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {ident}")


def quote_identifier(name: str) -> str:
    """Back-quote one identifier part, so dots and quotes stay inside it."""
    return "`" + name.replace("`", "``") + "`"



def reliable_checkpoint(df):
    """``df.checkpoint()`` to the shared checkpoint folder, which is read from
    the session (and created only where none is configured)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df):
    """``df`` written once as a Parquet table in the shared checkpoint folder, and read back.

    Takes far less disk than a checkpoint, and Spark knows the table's size when it plans joins.
    """
    path = fresh_work_path(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
