"""Jobs for the assistant's history and policy lookups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supportlens.operators import customers, lookups, timeline
from supportlens.plans import table_functions
from supportlens.sources import records, tables
from supportlens.sources.catalogs import typed_plans
from supportlens.sources.tables import read_table
from supportlens.functions.columns import utc_date
from supportlens.session import ensure_schema, work_path


def most_frequent_name(interactions: DataFrame) -> Column:
    """The most frequent non-null stored name (ties: smallest), as a scalar subquery.

    The default subject of the one-customer lookups when no name is given.
    """
    return (
        interactions.where(F.col("name").isNotNull())
        .groupBy("name").agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("name").asc())
        .limit(1).select("name").scalar()
    )


def latest_day(interactions: DataFrame) -> Column:
    """The UTC date of the newest interaction, as a scalar subquery."""
    return interactions.select(F.max(utc_date("date_time"))).scalar()


def order_history(spark: SparkSession, data_dir: str, user_name: str | None = None,
                  as_of: dt.date | str | None = None) -> DataFrame:
    """Interactions of one customer per issue category, through the SQL table function."""
    interactions = read_table(spark, data_dir, "interactions")
    function = table_functions.register_order_history(spark, interactions, as_of=as_of)
    if user_name is not None:
        return table_functions.call_table_function(spark, function, user_name)
    return lookups.order_history(interactions, most_frequent_name(interactions), as_of)


def latest_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent interaction, through ``get_latest_return()``; a failure
    comes back as one row of ``error`` and ``message``."""
    def build():
        interactions = read_table(spark, data_dir, "interactions")
        function = table_functions.register_latest_return(spark, interactions)
        return table_functions.call_table_function(spark, function)
    return table_functions.tool_result(spark, build, "error string, message string")


def return_policy(spark: SparkSession, data_dir: str,
                  title: str = lookups.RETURN_POLICY_TITLE) -> DataFrame:
    """The current return policy, through ``get_return_policy(title)``; a
    failure comes back as one row of ``error`` and ``message``."""
    def build():
        policies = read_table(spark, data_dir, "policies")
        function = table_functions.register_return_policy(spark, policies)
        return table_functions.call_table_function(spark, function, title)
    return table_functions.tool_result(spark, build, "error string, message string")


def customer_filter(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    """Interactions whose name equals ``name`` exactly (default: the most frequent name)."""
    interactions = read_table(spark, data_dir, "interactions")
    chosen = name if name is not None else most_frequent_name(interactions)
    return lookups.customer_filter(interactions, chosen)


def interaction_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interactions as purchase date, category, description and name."""
    return lookups.interaction_projection(read_table(spark, data_dir, "interactions"))


def date_context(spark: SparkSession, data_dir: str,
                 as_of: dt.date | str | None = None) -> DataFrame:
    """Interactions with today's date (``as_of``) as model context."""
    return lookups.date_context(read_table(spark, data_dir, "interactions"), as_of)


def preview_rows(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` interactions by id: a deterministic cap before a model."""
    return lookups.preview_rows(read_table(spark, data_dir, "interactions"), n)


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest interaction for every stored name."""
    return lookups.latest_per_key(read_table(spark, data_dir, "interactions"))


def call_table_function(spark: SparkSession, data_dir: str,
                        as_of: dt.date | str | None = None) -> DataFrame:
    """``get_order_history`` called laterally for every distinct name."""
    interactions = read_table(spark, data_dir, "interactions")
    return table_functions.order_history_for_all_names(spark, interactions, as_of)


def table_by_name(spark: SparkSession, data_dir: str, catalog: str = "spark_catalog",
                  schema: str = "supportlens", table: str = "interactions_copy") -> DataFrame:
    """Save a copy of interactions under a name, then scan it by bound names."""
    ensure_schema(spark, schema, work_path(spark, "warehouse", f"{schema}.db"))
    tables.table_write(read_table(spark, data_dir, "interactions"),
                       tables.qualified_name(catalog, schema, table))
    return tables.table_by_name(spark, catalog, schema, table)


def table_write(spark: SparkSession, data_dir: str, schema: str = "supportlens",
                table: str = "subscribers", mode: str = "overwrite") -> DataFrame:
    """Save subscribers as a named table and read it back."""
    ensure_schema(spark, schema, work_path(spark, "warehouse", f"{schema}.db"))
    return tables.table_write(read_table(spark, data_dir, "subscribers"),
                              tables.qualified_name(schema, table), mode)


def trailing_returns(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None,
                     months: int = 12) -> DataFrame:
    """Per name, interactions and returns in the months up to ``as_of``
    (default: the date of the newest interaction)."""
    interactions = read_table(spark, data_dir, "interactions")
    end = as_of if as_of is not None else latest_day(interactions)
    return customers.trailing_returns(interactions, end, months)


def policy_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each return request with the return-policy version in force on its date."""
    return customers.policy_as_of(read_table(spark, data_dir, "return_requests"),
                                  read_table(spark, data_dir, "policies"))


def customer_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per subscriber: interaction counts, latest interaction, category counts, latest return request."""
    return customers.customer_context(read_table(spark, data_dir, "subscribers"),
                                      read_table(spark, data_dir, "interactions"),
                                      read_table(spark, data_dir, "return_requests"))


def interaction_customer_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interactions without a customer id matched to subscribers by name key."""
    return customers.interaction_customer_match(read_table(spark, data_dir, "interactions"),
                                                read_table(spark, data_dir, "subscribers"))


def load_interactions(spark: SparkSession, data_dir: str, schema: str = "supportlens") -> DataFrame:
    """Clean the raw feed into a table, quarantining unusable rows with a reason."""
    from supportlens.sources.schemas import INTERACTIONS
    raw = spark.read.schema(INTERACTIONS).parquet(f"{data_dir.rstrip('/')}/interactions.parquet")
    clean, quarantine = customers.clean_interactions(raw)
    ensure_schema(spark, schema, work_path(spark, "warehouse", f"{schema}.db"))
    tables.table_write(quarantine, tables.qualified_name(schema, "interactions_quarantine"))
    return tables.table_write(clean, tables.qualified_name(schema, "interactions_clean"))


def repeat_contacts(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Contacts repeating the same customer's previous same-category contact within a week."""
    return customers.repeat_contacts(read_table(spark, data_dir, "interactions"), days)


def plan_device_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribers per region with missing or unknown plan and device ids."""
    return customers.catalog_gaps(read_table(spark, data_dir, "subscribers"),
                                  read_table(spark, data_dir, "plans"),
                                  read_table(spark, data_dir, "devices"))


def churn_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribers who recently spoke of cancelling, with complaints, plan and status."""
    return customers.churn_signals(read_table(spark, data_dir, "interactions"),
                                   read_table(spark, data_dir, "subscribers"),
                                   typed_plans(read_table(spark, data_dir, "plans")))


def customer_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's interactions, tickets, return requests and assistant questions in order of time."""
    interactions, files, returns, spans = (
        read_table(spark, data_dir, name) for name in ("interactions", "ticket_files", "return_requests", "spans"))
    return timeline.customer_timeline(interactions, records.ticket_records(files), returns, spans)
