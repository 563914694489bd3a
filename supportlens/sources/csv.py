"""CSV exports: inferred reads and typed loads into a named schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from supportlens.session import ensure_schema
from supportlens.sources.catalogs import CATALOG_TYPERS
from supportlens.sources.tables import qualified_name, table_write

CSV_OPTIONS = {"header": "true", "multiLine": "true", "quote": '"', "escape": '"',
               "mode": "FAILFAST"}


def csv_ingest(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a headed, quoted CSV export.

    Without a schema, column types are inferred over all rows; values are
    read as written (no trimming) and an empty field is null. Quoted fields
    may hold commas, doubled quotes and line breaks.
    """
    reader = spark.read.options(**CSV_OPTIONS)
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def _header(spark: SparkSession, path: str) -> list[str]:
    first = spark.read.options(**CSV_OPTIONS).csv(path).schema
    return [f.name for f in first.fields]


def load_manifest(spark: SparkSession, schema: str, manifest: dict[str, str],
                  location: str | None = None) -> DataFrame:
    """Load each CSV of ``{table: path}`` into ``schema`` as a typed table.

    Each file is read with an explicit all-text schema taken from its header,
    typed by the catalog rules for that table name (if any), and written over
    any earlier table, replacing its schema. Returns one row per entry with
    the number of rows written.
    """
    ensure_schema(spark, schema, location)
    report = []
    for name, path in manifest.items():
        columns = _header(spark, path)
        text_schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
        raw = csv_ingest(spark, path, text_schema)
        typer = CATALOG_TYPERS.get(name.lower())
        typed = typer(raw) if typer else raw
        written = table_write(typed, qualified_name(schema, name.lower()))
        report.append(
            written.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name.lower()).alias("table_name"), F.lit(path).alias("source_path"),
                "row_count"))
    result = report[0]
    for part in report[1:]:
        result = result.unionByName(part)
    return result
