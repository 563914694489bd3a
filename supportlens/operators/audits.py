"""Checks of money paid out: repeated return claims and outage credits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supportlens.functions.columns import name_key, utc_date
from supportlens.operators.common import first_per_key, unique_by
from supportlens.operators.timeline import numbered
from supportlens.operators.tickets import unique_tickets

#: Outages up to this long earn no credit.
FREE_OUTAGE_HOURS = 24


def return_claim_conflicts(requests: DataFrame, invoices: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Return requests whose invoice was claimed before or bears another customer's name.

    ``invoices`` has ``invoice_number`` and ``customer_name`` as written. Claims on an
    invoice are numbered in order of time, day by day, so one that is claimed very
    often isn't brought together. ``other_customer`` is null when no name is known on
    either side, and false when any copy of the invoice bears the requester's name.
    """
    claims = unique_by(requests.where("invoice_number is not null").select(
        "request_id", "customer_id", "invoice_number", "requested_at"), "request_id")
    order = [F.col("requested_at"), F.col("request_id")]
    placed = numbered(claims, "invoice_number", utc_date("requested_at"), order)
    first = first_per_key(claims.withColumnRenamed("request_id", "first_request_id"), ["invoice_number"],
                          [("requested_at", "asc"), ("first_request_id", "asc")], ["first_request_id"])

    known = lambda df, name, out: df.withColumn(out, name_key(name)).where(F.col(out) != "")
    owners = known(invoices.where("invoice_number is not null"), "customer_name", "owner").select(
        "invoice_number", "owner").distinct()
    named = owners.select("invoice_number", F.lit(True).alias("named")).distinct()
    requesters = known(unique_by(subscribers.select("customer_id", "full_name"), "customer_id"),
                       "full_name", "requester").select("customer_id", "requester")
    own = owners.select("invoice_number", F.col("owner").alias("requester"), F.lit(True).alias("own"))

    checked = (placed.join(first, "invoice_number").join(named, "invoice_number", "left")
               .join(requesters, "customer_id", "left").join(own, ["invoice_number", "requester"], "left"))
    return checked.select(
        "request_id", "customer_id", "invoice_number", (F.col("seq") - 1).alias("earlier_claims"),
        F.when(F.col("seq") > 1, F.col("first_request_id")).alias("first_request_id"),
        F.when(F.col("named") & F.col("requester").isNotNull(), F.col("own").isNull()).alias("other_customer"),
    ).where("earlier_claims > 0 or other_customer")


def outage_credits(records: DataFrame, subscribers: DataFrame, plans: DataFrame) -> DataFrame:
    """The credit granted in each outage ticket beside the credit that is due.

    An outage above 24 hours earns a thirtieth of the monthly price for each 24 hours,
    in proportion. ``plans`` are typed. An unknown price gives no due credit, except
    for short outages, which earn nothing at any price.
    """
    money = "decimal(12,2)"
    part = lambda text, pattern: F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))
    outages = unique_tickets(records.select("path", "ticket_id", "customer_id", "description", "resolution")).select(
        "ticket_id", "customer_id", "resolution",
        part("description", r"(?i)([0-9]+) hours without service").alias("_hours"),
    ).where("_hours is not null").select(
        "ticket_id", "customer_id", F.col("_hours").try_cast("int").alias("outage_hours"),
        F.when(F.col("resolution").isNotNull(), F.coalesce(
            F.regexp_replace(part("resolution", r"(?i)service credit of \$([0-9][0-9,]*(?:\.[0-9]+)?)"), ",", "")
            .try_cast(money), F.lit(0).cast(money))).alias("credit_granted"))
    prices = plans.where("plan_id is not null").groupBy("plan_id").agg(F.min("monthly_price").alias("monthly_price"))
    payers = unique_by(subscribers.select("customer_id", "plan_id"), "customer_id").join(prices, "plan_id").select(
        "customer_id", "monthly_price")
    # The division keeps six decimals or more, finer than any distance to half a cent.
    earned = F.round(F.col("monthly_price") * F.col("outage_hours") / F.lit(30 * 24), 2).try_cast(money)
    due = F.when(F.col("outage_hours") <= FREE_OUTAGE_HOURS, F.lit(0).cast(money)).otherwise(earned)
    return outages.join(payers, "customer_id", "left").withColumn("credit_due", due).select(
        "ticket_id", "customer_id", "outage_hours", "monthly_price", "credit_due", "credit_granted",
        (F.col("credit_granted") - F.col("credit_due")).try_cast(money).alias("difference"))
