"""History, policy and latest-interaction lookups over the interactions table.

These are the data tools an assistant calls for one customer, plus their
whole-table forms. All of them are plain projections, filters, top-k and
aggregates, so predicates reach the Parquet scan and the top-k is planned
without a full sort.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supportlens.functions.columns import utc_date
from supportlens.operators.common import first_per_key

RETURN_POLICY_TITLE = "Device Return and Exchange Policy"

INTERACTION_COLUMNS = [
    "interaction_id", "customer_id", "name", "date_time",
    "issue_category", "issue_description", "channel", "ingested_at",
]


def as_of_column(as_of: dt.date | str | Column | None) -> Column:
    """A date column for 'today': the given date, or the run date."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of.cast("date")
    return F.lit(as_of).cast("date")


def name_equals(name: str | Column | None) -> Column:
    """Exact, case- and space-sensitive name match; null matches nothing."""
    value = name if isinstance(name, Column) else F.lit(name).cast("string")
    return F.col("name") == value


def customer_filter(interactions: DataFrame, name: str | Column | None) -> DataFrame:
    """Every interaction whose name equals ``name`` exactly."""
    return interactions.where(name_equals(name)).select(*INTERACTION_COLUMNS)


def interaction_projection(interactions: DataFrame) -> DataFrame:
    """Interactions as purchase date (UTC date of date_time), category, description, name."""
    return interactions.select(
        "interaction_id",
        utc_date("date_time").alias("purchase_date"),
        "issue_category",
        "issue_description",
        "name",
    )


def date_context(df: DataFrame, as_of: dt.date | str | Column | None = None,
                 columns: tuple[str, ...] = ("interaction_id", "name")) -> DataFrame:
    """Adds ``todays_date`` to every row as context for a model."""
    return df.select(*columns, as_of_column(as_of).alias("todays_date"))


def order_history(interactions: DataFrame, user_name: str | Column | None,
                  as_of: dt.date | str | Column | None = None) -> DataFrame:
    """Interactions of one customer counted per issue category, with today's date.

    Mirrors the registered ``get_order_history`` table function: the count
    column is named ``returns_last_12_months`` but, like the function, it
    counts every matching interaction, with no date or return filter.
    Repeated deliveries count once.
    """
    return (
        interactions.where(name_equals(user_name))
        .groupBy("issue_category")
        .agg(F.countDistinct("interaction_id").cast("int").alias("returns_last_12_months"))
        .select("returns_last_12_months", "issue_category",
                as_of_column(as_of).alias("todays_date"))
    )


def latest_return(interactions: DataFrame) -> DataFrame:
    """The single newest interaction (ties: smallest id), projected for the assistant.

    ``orderBy(...).limit(1)`` is planned as ``TakeOrderedAndProject``: each
    task keeps its best row and only those are merged.
    """
    newest = (
        interactions.where(F.col("date_time").isNotNull())
        .orderBy(F.col("date_time").desc(), F.col("interaction_id").asc())
        .limit(1)
    )
    return newest.select(
        utc_date("date_time").alias("purchase_date"),
        "issue_category", "issue_description", "name",
    )


def return_policy(policies: DataFrame, title: str = RETURN_POLICY_TITLE) -> DataFrame:
    """The newest dated version of a policy, matched by exact title.

    Equal dates are broken by the smallest ``policy_details`` in byte order.
    """
    return (
        policies.where((F.col("policy") == F.lit(title)) & F.col("last_updated").isNotNull())
        .orderBy(F.col("last_updated").desc(), F.col("policy_details").asc())
        .limit(1)
        .select("policy", "policy_details", "last_updated", "window_days",
                "defect_window_days", "restocking_fee")
    )


def preview_rows(df: DataFrame, n: int = 10, order_by: list[str] | None = None,
                 columns: tuple[str, ...] = ("interaction_id", "name", "issue_description")) -> DataFrame:
    """The first ``n`` rows in a stated order: a deterministic cap before a model."""
    order = order_by or ["interaction_id"]
    return df.orderBy(*[F.col(c).asc() for c in order]).limit(n).select(*columns)


def latest_per_key(interactions: DataFrame, key: str = "name") -> DataFrame:
    """The newest interaction per key value as stored (ties: smallest id).

    Rows with a null key or a null date_time are skipped. Planned as an
    aggregate with partial aggregation, so a key holding a large share of
    the rows does not land whole in one task.
    """
    candidates = interactions.where(F.col(key).isNotNull() & F.col("date_time").isNotNull())
    columns = ["interaction_id", "date_time", "issue_category", "issue_description"]
    latest = first_per_key(
        candidates, [key], [("date_time", "desc"), ("interaction_id", "asc")], columns
    )
    return latest.select(key, *columns)
