"""One support history per customer, merged from all channels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from supportlens.functions.columns import utc_date, wall_clock_micros
from supportlens.operators.common import unique_by
from supportlens.operators.tickets import TICKET_TIME_ZONE, unique_tickets
from supportlens.operators.traces import agent_spans


def numbered(rows: DataFrame, key: str, part: Column, order: list[Column]) -> DataFrame:
    """Numbers each key's rows from 1 as ``seq``, in ``order``, without bringing them together.

    ``part`` cuts a key's rows into ranges that follow ``order``, null last. Each
    range is numbered on its own, from where the counts of the earlier ones end, so a
    key with very many rows is spread over as many tasks as it has ranges.
    """
    rows = rows.withColumn("_part", part)
    sizes = rows.groupBy(F.col(key).alias("_key"), F.col("_part").alias("_range")).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_key").orderBy(F.col("_range").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sizes.select("_key", "_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    placed = rows.withColumn("_place", F.row_number().over(Window.partitionBy(key, "_part").orderBy(*order)))
    same = (F.col(key) == F.col("_key")) & F.col("_part").eqNullSafe(F.col("_range"))
    return placed.join(offsets, same).withColumn("seq", F.col("_before") + F.col("_place")).drop(
        "_part", "_place", "_key", "_range", "_before")


def customer_timeline(interactions: DataFrame, tickets: DataFrame, returns: DataFrame, spans: DataFrame) -> DataFrame:
    """Every contact of every customer in order of time: interactions, tickets, return
    requests and questions to the assistant.

    Repeated deliveries count once; events without a customer are left out. Those
    without a time come last. Ties go by source, then event id.
    """

    def events(df: DataFrame, source: str, customer: str, event: str, time: Column, category: Column | str,
               detail: str) -> DataFrame:
        return df.where(F.col(customer).isNotNull()).select(
            F.col(customer).alias("customer_id"), F.lit(source).alias("source"),
            F.col(event).cast("string").alias("event_id"), time.alias("happened_at"),
            (F.col(category) if isinstance(category, str) else category).alias("category"), F.col(detail).alias("detail"))

    created = F.timestamp_micros(wall_clock_micros("created", TICKET_TIME_ZONE))
    rows = events(unique_by(interactions, "interaction_id"), "interaction", "customer_id", "interaction_id",
                  F.col("date_time"), "issue_category", "issue_description")
    rows = rows.unionByName(events(unique_tickets(tickets), "ticket", "customer_id", "ticket_id", created,
                                   "category", "description"))
    rows = rows.unionByName(events(unique_by(returns, "request_id"), "return_request", "customer_id", "request_id",
                                   F.col("requested_at"), "reason", "invoice_number"))
    rows = rows.unionByName(events(agent_spans(spans), "assistant", "user_id", "trace_id", F.col("start_ts"),
                                   F.lit(None).cast("string"), "input"))
    order = [F.col("happened_at").asc_nulls_last(), F.col("source"), F.col("event_id")]
    return numbered(rows, "customer_id", utc_date("happened_at"), order).select(
        "customer_id", "seq", "source", "event_id", "happened_at", "category", "detail")
