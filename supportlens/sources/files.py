"""File trees as DataFrames: one row per file, bytes included."""

from __future__ import annotations

import datetime as dt
import fnmatch
import os
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])


def _qualified_root(spark: SparkSession, root: str) -> str:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(path).toString().rstrip("/")


def _folders_and_empty_files(folder: str) -> Iterator[tuple[str, float | None]]:
    """What one local folder holds: subfolders without a time, and zero-length files with theirs."""
    with os.scandir(folder) as entries:
        for entry in entries:
            if entry.is_dir():
                yield entry.path, None
            # Hadoop's local file system hides its own checksum files.
            elif not (entry.name.startswith(".") and entry.name.endswith(".crc")):
                status = entry.stat()
                if status.st_size == 0:
                    yield entry.path, status.st_mtime


def _empty_local_files(spark: SparkSession, root: str) -> Iterator[tuple[str, float]]:
    """Zero-length files below a local folder, level by level; tasks list the folders of a level."""
    folders = [root]
    while folders:
        tasks = min(len(folders), spark.sparkContext.defaultParallelism)
        found = spark.sparkContext.parallelize(folders, tasks).flatMap(_folders_and_empty_files).collect()
        folders = [path for path, changed in found if changed is None]
        yield from ((path, changed) for path, changed in found if changed is not None)


def _empty_stored_files(fs, root) -> Iterator[tuple[str, float]]:
    """Zero-length files below a folder of any Hadoop file system."""
    listing = fs.listFiles(root, True)
    while listing.hasNext():
        status = listing.next()
        if status.getLen() == 0:
            yield status.getPath().toUri().getPath(), status.getModificationTime() / 1000


def _empty_files(spark: SparkSession, root: str, glob: str | None) -> list[tuple]:
    """Zero-length files below ``root``, which Spark's file sources skip.

    Only metadata is listed; no bytes are read. Local trees are listed without
    Hadoop, whose recursive listing starts a process for each local file to learn its owner.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    uri = fs.makeQualified(path).toUri()
    scheme = uri.getScheme()
    empties = _empty_local_files(spark, uri.getPath()) if scheme == "file" else _empty_stored_files(fs, path)
    return [
        (f"{scheme}:{name}", dt.datetime.fromtimestamp(changed, dt.timezone.utc), 0, b"")
        for name, changed in empties
        if not glob or fnmatch.fnmatchcase(name.rsplit("/", 1)[-1], glob)
    ]


def binary_scan(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """Every file below ``root`` as ``(rel_path, modification_time, length, content)``.

    ``glob`` filters on the file name, case-sensitively. ``rel_path`` is
    relative to ``root``, '/'-separated and not URL-encoded. Empty files are
    included, although the binary file source skips them.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    scanned = reader.load(root).select("path", "modificationTime", "length", "content")
    empties = _empty_files(spark, root, glob)
    if empties:
        scanned = scanned.unionByName(spark.createDataFrame(empties, BINARY_FILE_SCHEMA))
    prefix = _qualified_root(spark, root) + "/"
    # binaryFile shows local paths as ``file:/x``; the qualified root is ``file:/x`` too.
    return scanned.select(
        F.when(F.startswith(F.col("path"), F.lit(prefix)),
               F.substr(F.col("path"), F.lit(len(prefix) + 1)))
        .otherwise(F.col("path")).alias("rel_path"),
        F.col("modificationTime").alias("modification_time"),
        "length",
        "content",
    )


def corpus_files(scanned: DataFrame) -> DataFrame:
    """Scanned support files with their source, document name and SHA-256."""
    source = (
        F.when(F.col("rel_path").rlike(r"(^|/)support_tickets/"), F.lit("tickets"))
        .when(F.col("rel_path").rlike(r"(^|/)knowledge_base/"), F.lit("articles"))
    )
    return scanned.select(
        "rel_path",
        source.alias("source"),
        F.regexp_extract("rel_path", r"([^/]*?)(?:\.[^./]*)?$", 1).alias("doc_name"),
        "length",
        F.sha2("content", 256).alias("sha256"),
        "content",
    )


def land_corpus(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Land a ticket and article file tree as one Parquet table partitioned by
    source; a rerun replaces the table. Returns the landed table."""
    landed = corpus_files(binary_scan(spark, root))
    # A scan task reads a few dozen files; without this, each would write its own small ones.
    landed.hint("rebalance", "source").write.mode("overwrite").partitionBy("source").parquet(target)
    return spark.read.parquet(target).select(
        "rel_path", "source", "doc_name", "length", "sha256", "content")
