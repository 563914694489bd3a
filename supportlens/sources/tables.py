"""Reading and writing named tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supportlens.session import quote_identifier


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def qualified_name(*parts: str) -> str:
    """A multi-part table name with every part quoted as one identifier."""
    return ".".join(quote_identifier(p) for p in parts)


def table_write(df: DataFrame, table: str, mode: str = "overwrite") -> DataFrame:
    """Save ``df`` as a named table and return the table as read back.

    ``overwrite`` replaces the rows and the schema. ``append`` keeps the
    existing schema and fails, leaving the table unchanged, when the rows'
    schema differs from it.
    """
    spark = df.sparkSession
    if mode == "overwrite":
        df.write.mode("overwrite").option("overwriteSchema", "true").saveAsTable(table)
    elif mode == "append":
        if spark.catalog.tableExists(table):
            existing = spark.table(table).schema
            if [(f.name.lower(), f.dataType) for f in existing.fields] != [
                (f.name.lower(), f.dataType) for f in df.schema.fields
            ]:
                raise ValueError(
                    f"append to {table}: schema {df.schema.simpleString()} "
                    f"differs from the table's {existing.simpleString()}"
                )
        df.write.mode("append").saveAsTable(table)
    else:
        raise ValueError(f"unknown write mode {mode!r}")
    spark.catalog.refreshTable(table)
    return spark.table(table)


def table_by_name(spark: SparkSession, catalog: str, schema: str, table: str) -> DataFrame:
    """Scan a table named by bound parameters.

    The three names are passed as a bound ``IDENTIFIER`` argument built from
    quoted parts, so a name holding a dot or a quote stays one identifier and
    is never read as SQL text. Names match without regard to case; an unknown
    table raises.
    """
    return spark.sql(
        "SELECT * FROM IDENTIFIER(:name)",
        args={"name": qualified_name(catalog, schema, table)},
    )
