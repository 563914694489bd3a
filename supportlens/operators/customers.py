"""Whole-table customer operators: history windows, policy versions, context.

The assistant answers these one customer at a time; here they run for every
customer, request or interaction at once. Each side is pre-aggregated to one
row per key before it is joined, so a customer holding a large share of the
interactions costs one row per task, not a skewed join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from supportlens.functions.columns import (
    MICROS_PER_DAY,
    clean_name,
    map_distinct,
    name_key,
    trimmed_lower,
    utc_date,
)
from supportlens.operators.common import first_per_key, unique_by
from supportlens.operators.lookups import RETURN_POLICY_TITLE, as_of_column
from supportlens.session import reliable_checkpoint


def is_return(category: str | Column = "issue_category") -> Column:
    """True for the Return category, ignoring case and outer spaces."""
    return trimmed_lower(category) == F.lit("return")


def trailing_returns(interactions: DataFrame, as_of: dt.date | str | Column | None = None,
                     months: int = 12) -> DataFrame:
    """Per stored name: interactions and returns in the ``months`` up to ``as_of``.

    The window is ``(as_of - months, as_of]`` on the UTC date of date_time,
    with calendar months clamped at month ends. Repeated deliveries count once.
    """
    end = as_of_column(as_of)
    day = utc_date("date_time")
    in_window = (
        interactions.where(F.col("name").isNotNull() & F.col("date_time").isNotNull())
        .where((day > F.add_months(end, -months)) & (day <= end))
        .select("interaction_id", "name", "issue_category")
    )
    return (
        unique_by(in_window, "interaction_id")
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("interactions"),
             F.count_if(is_return()).alias("returns"))
    )


def policy_versions(policies: DataFrame, title: str = RETURN_POLICY_TITLE) -> DataFrame:
    """Dated versions of one policy as validity ranges ``[valid_from, valid_to)``.

    One version per date (the smallest policy_details in byte order), so the
    ranges never overlap. The policies table is a small fixed catalog.
    """
    dated = policies.where((F.col("policy") == F.lit(title)) & F.col("last_updated").isNotNull())
    one_per_day = (
        dated.withColumn(
            "_rn",
            F.row_number().over(Window.partitionBy("policy", "last_updated")
                                .orderBy(F.col("policy_details").asc())))
        .where("_rn = 1")
        .drop("_rn")
    )
    return one_per_day.withColumn(
        "valid_to",
        F.lead("last_updated").over(Window.partitionBy("policy").orderBy("last_updated")),
    ).withColumnRenamed("last_updated", "valid_from")


def attach_policy(requests: DataFrame, policies: DataFrame, day_col: str,
                  title: str = RETURN_POLICY_TITLE) -> DataFrame:
    """Left-join each row to the policy version in force on ``day_col``.

    The version table is fixed and small, so it is broadcast and the range
    condition is evaluated against it in each task without a shuffle.
    """
    versions = policy_versions(policies, title).select(
        "valid_from", "valid_to", "window_days", "defect_window_days", "restocking_fee")
    cond = (F.col(day_col) >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col(day_col) < F.col("valid_to")))
    return requests.join(F.broadcast(versions), cond, "left")


def policy_as_of(requests: DataFrame, policies: DataFrame,
                 title: str = RETURN_POLICY_TITLE) -> DataFrame:
    """Each return request with the newest policy version dated on or before it."""
    reqs = unique_by(requests.select("request_id", "requested_at"), "request_id").withColumn(
        "_day", utc_date("requested_at"))
    return attach_policy(reqs, policies, "_day", title).select(
        "request_id", "requested_at",
        F.col("valid_from").alias("policy_last_updated"),
        "window_days", "defect_window_days", "restocking_fee",
    )


def customer_context(subscribers: DataFrame, interactions: DataFrame,
                     return_requests: DataFrame) -> DataFrame:
    """One row per subscriber: interaction counts, latest interaction,
    per-category counts and latest return request; no-history subscribers kept."""
    inter = unique_by(
        interactions.where(F.col("customer_id").isNotNull()).select(
            "interaction_id", "customer_id", "date_time", "issue_category"),
        "interaction_id",
    )
    latest = F.min(F.when(
        F.col("date_time").isNotNull(),
        F.struct(
            (-F.unix_micros("date_time")).alias("o1"), F.col("interaction_id").alias("o2"),
            F.col("date_time").alias("at"), F.col("issue_category").alias("category"))))
    per_customer = inter.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("interactions"), latest.alias("_latest"))
    per_category = (
        inter.withColumn("category", F.coalesce(trimmed_lower("issue_category"), F.lit("unknown")))
        .groupBy("customer_id", "category").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("customer_id")
        .agg(F.sort_array(F.collect_list(F.struct("category", "n"))).alias("category_counts"))
    )
    reqs = unique_by(return_requests.select("request_id", "customer_id", "requested_at"),
                     "request_id")
    latest_req = reqs.groupBy("customer_id").agg(
        F.max(F.struct("requested_at", "request_id")).alias("_req"))
    empty_counts = F.array().cast("array<struct<category:string,n:bigint>>")
    return (
        subscribers.select("customer_id", "full_name")
        .join(per_customer, "customer_id", "left")
        .join(per_category, "customer_id", "left")
        .join(latest_req, "customer_id", "left")
        .select(
            "customer_id", "full_name",
            F.coalesce(F.col("interactions"), F.lit(0).cast("long")).alias("interactions"),
            F.col("_latest.o2").alias("latest_interaction_id"),
            F.col("_latest.at").alias("latest_at"),
            F.col("_latest.category").alias("latest_category"),
            F.coalesce(F.col("category_counts"), empty_counts).alias("category_counts"),
            F.col("_req.request_id").alias("latest_request_id"),
            F.col("_req.requested_at").alias("latest_request_at"),
        )
    )


def interaction_customer_match(interactions: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Interactions without a customer id matched to subscribers by name key.

    The key is the trimmed, space-collapsed, NFC, case-folded name. A key held
    by exactly one subscriber gives that subscriber's id; namesakes give null
    with their count. Subscribers are reduced to one row per key first.
    """
    orphans = map_distinct(unique_by(
        interactions.where(F.col("customer_id").isNull()).select("interaction_id", "name"),
        "interaction_id",
    ), "name", name_key, "name_key").select("interaction_id", "name_key").where(
        F.col("name_key").isNotNull() & (F.col("name_key") != ""))
    by_key = (
        map_distinct(subscribers, "full_name", name_key, "name_key")
        .groupBy("name_key")
        .agg(F.count(F.lit(1)).alias("candidates"), F.min("customer_id").alias("_only"))
    )
    return orphans.join(by_key, "name_key", "left").select(
        "interaction_id", "name_key",
        F.coalesce(F.col("candidates"), F.lit(0).cast("long")).alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("_only")).alias("customer_id"),
    )


def clean_interactions(interactions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the raw feed into clean rows and quarantined rows with a reason.

    Both outputs hold one row per interaction_id. Clean rows have the name
    trimmed, white-space runs collapsed and NFC-normalised, case kept.
    """
    columns = interactions.columns
    keyed = map_distinct(unique_by(interactions, "interaction_id"), "name", clean_name, "_clean")
    reason = (
        F.when(F.col("_clean").isNull() | (F.col("_clean") == ""), F.lit("missing_name"))
        .when(F.col("date_time").isNull(), F.lit("missing_date_time"))
    )
    tagged = keyed.withColumn("reason", reason)
    clean = tagged.where(F.col("reason").isNull()).select(
        *[F.col("_clean").alias("name") if c == "name" else F.col(c) for c in columns])
    quarantine = tagged.where(F.col("reason").isNotNull()).select(*columns, "reason")
    return clean, quarantine


def latest_per_customer(interactions: DataFrame) -> DataFrame:
    """Each customer's newest interaction (ties: smallest id), values unchanged."""
    rows = interactions.where(F.col("customer_id").isNotNull() & F.col("date_time").isNotNull())
    cols = ["interaction_id", "date_time", "issue_category", "issue_description", "name"]
    return first_per_key(rows, ["customer_id"], [("date_time", "desc"), ("interaction_id", "asc")],
                         cols).select("customer_id", *cols)


def _month_index(micros: Column) -> Column:
    day = F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))
    return F.year(day) * 12 + F.month(day) - 1


def prior_returns(requests: DataFrame, interactions: DataFrame, months: int = 12) -> DataFrame:
    """Per request: distinct return interactions of the same customer in the
    ``months`` before ``requested_at`` (after it minus months, up to it).

    Exact and free of per-customer pairs. Months wholly inside a request's
    window are summed from pre-aggregated (customer, month) counts; the two
    boundary months use running counts in a window partitioned by
    (customer, month), where each request is a zero-weight probe row. A
    customer holding many rows is thus split across months and never joined
    row by row with its own requests. Month arithmetic is in UTC with
    end-of-month clamping. The return events and the probes are checkpointed,
    as several branches read them.
    """
    if months < 1:
        raise ValueError("months must be at least 1")
    returns = unique_by(
        interactions.where(F.col("customer_id").isNotNull() & F.col("date_time").isNotNull()
                           & is_return())
        .select("interaction_id", "customer_id", "date_time"),
        "interaction_id",
    ).select("customer_id", F.unix_micros("date_time").alias("ts"))
    # Read by three branches below: written once to shared storage instead of
    # rescanning the interactions for each.
    returns = reliable_checkpoint(returns.withColumn("m", _month_index(F.col("ts"))))

    t_us = F.unix_micros("requested_at")
    day_us = F.pmod(t_us, F.lit(MICROS_PER_DAY))
    lo_day = F.add_months(utc_date("requested_at"), -months)
    probes = requests.select(
        "request_id", "customer_id", t_us.alias("t"),
        (F.unix_date(lo_day).cast("long") * MICROS_PER_DAY + day_us).alias("lo"),
    ).withColumn("mt", _month_index(F.col("t"))).withColumn("ml", _month_index(F.col("lo")))
    probes = reliable_checkpoint(probes)

    events = returns.select("customer_id", "m", "ts", F.lit(1).alias("w"),
                            F.lit(None).cast("long").alias("request_id"),
                            F.lit(None).cast("string").alias("side"))
    hi = probes.select("customer_id", F.col("mt").alias("m"), F.col("t").alias("ts"),
                       F.lit(0).alias("w"), "request_id", F.lit("hi").alias("side"))
    lo = probes.select("customer_id", F.col("ml").alias("m"), F.col("lo").alias("ts"),
                       F.lit(0).alias("w"), "request_id", F.lit("lo").alias("side"))
    running = Window.partitionBy("customer_id", "m").orderBy(
        F.col("ts").asc(), F.col("w").desc()).rowsBetween(Window.unboundedPreceding, 0)
    counted = (
        events.unionByName(hi).unionByName(lo)
        .withColumn("le", F.sum("w").over(running))
        .where(F.col("request_id").isNotNull())
        .groupBy("request_id")
        .agg(F.max(F.when(F.col("side") == "hi", F.col("le"))).alias("le_hi"),
             F.max(F.when(F.col("side") == "lo", F.col("le"))).alias("le_lo"))
    )
    month_counts = returns.groupBy("customer_id", "m").agg(F.count(F.lit(1)).alias("n"))
    inner_months = probes.where(F.col("ml") + 1 <= F.col("mt") - 1).select(
        "request_id", "customer_id",
        F.explode(F.sequence(F.col("ml") + 1, F.col("mt") - 1)).alias("m"))
    full = inner_months.join(month_counts, ["customer_id", "m"]).groupBy("request_id").agg(
        F.sum("n").alias("full"))
    first_month = probes.select("request_id", "customer_id", F.col("ml").alias("m")).join(
        month_counts, ["customer_id", "m"]).select("request_id", F.col("n").alias("n_lo"))
    return (
        probes.select("request_id", "ml", "mt")
        .join(counted, "request_id", "left")
        .join(full, "request_id", "left")
        .join(first_month, "request_id", "left")
        .select(
            "request_id",
            F.when(F.col("ml") == F.col("mt"),
                   F.coalesce("le_hi", F.lit(0)) - F.coalesce("le_lo", F.lit(0)))
            .otherwise(F.coalesce("full", F.lit(0)) + F.coalesce("n_lo", F.lit(0))
                       - F.coalesce("le_lo", F.lit(0)) + F.coalesce("le_hi", F.lit(0)))
            .cast("long").alias("prior_returns"),
        )
    )


def return_eligibility(requests: DataFrame, invoices: DataFrame, interactions: DataFrame,
                       policies: DataFrame, title: str = RETURN_POLICY_TITLE,
                       months: int = 12) -> DataFrame:
    """Verdict, reason and fee for every return request.

    ``invoices`` holds typed invoices (invoice_number, invoice_date). The
    window is the defect window for defects, else the return window, and the
    last day counts. Rules apply in order: no invoice date, no policy, request
    before the invoice, within the window, window passed.
    """
    reqs = unique_by(
        requests.select("request_id", "customer_id", "invoice_number", "requested_at", "reason"),
        "request_id",
    ).withColumn("_day", utc_date("requested_at")).withColumn("_reason", trimmed_lower("reason"))
    invoice_dates = (
        invoices.where(F.col("invoice_number").isNotNull() & F.col("invoice_date").isNotNull())
        .groupBy("invoice_number").agg(F.min("invoice_date").alias("invoice_date"))
    )
    with_invoice = reqs.join(invoice_dates, "invoice_number", "left")
    with_policy = attach_policy(with_invoice, policies, "_day", title)
    history = prior_returns(reqs, interactions, months)
    window = F.when(F.col("_reason") == "defect", F.col("defect_window_days")).otherwise(
        F.col("window_days"))
    age = F.datediff(F.col("_day"), F.col("invoice_date"))
    verdict_why = (
        F.when(F.col("invoice_date").isNull(), F.struct(F.lit("unknown").alias("v"), F.lit("no_invoice").alias("w")))
        .when(F.col("valid_from").isNull() | window.isNull(),
              F.struct(F.lit("unknown").alias("v"), F.lit("no_policy").alias("w")))
        .when(age < 0, F.struct(F.lit("ineligible").alias("v"), F.lit("before_invoice").alias("w")))
        .when(age <= window, F.struct(F.lit("eligible").alias("v"), F.lit("within_window").alias("w")))
        .otherwise(F.struct(F.lit("ineligible").alias("v"), F.lit("window_passed").alias("w")))
    )
    decided = with_policy.join(history, "request_id", "left").select(
        "request_id", "customer_id", "invoice_date",
        F.col("valid_from").alias("policy_last_updated"),
        age.cast("int").alias("age_days"),
        F.coalesce(F.col("prior_returns"), F.lit(0).cast("long")).alias("prior_returns"),
        verdict_why.alias("_vw"), "_reason", "restocking_fee",
    )
    fee = (
        F.when(F.col("_vw.v") != "eligible", F.lit(None))
        .when(F.col("_reason") == "defect", F.lit(0).cast("decimal(12,2)"))
        .otherwise(F.col("restocking_fee"))
    ).cast("decimal(12,2)")
    return decided.select(
        "request_id", "customer_id", "invoice_date", "policy_last_updated", "age_days",
        "prior_returns", F.col("_vw.v").alias("verdict"), F.col("_vw.w").alias("why"),
        fee.alias("fee"),
    )


def repeat_contacts(interactions: DataFrame, days: int = 7) -> DataFrame:
    """Interactions that repeat the customer's previous contact about the same
    issue category within ``days`` days, with the gap in hours.

    Categories compare trimmed and lower-cased; repeated deliveries count
    once; rows without customer, category or time are not used.

    The previous contact comes from ``lag`` within (customer, category,
    month), so a very busy customer is split across months. The first
    contact of a month takes as previous the last contact of the nearest
    earlier month that has one, from a per-month aggregate (one row per
    customer, category and month).
    """
    rows = unique_by(
        interactions.where(F.col("customer_id").isNotNull() & F.col("date_time").isNotNull()
                           & F.col("issue_category").isNotNull())
        .select("interaction_id", "customer_id", "issue_category", "date_time"),
        "interaction_id",
    ).select("interaction_id", "customer_id", trimmed_lower("issue_category").alias("category"),
             "date_time", _month_index(F.unix_micros("date_time")).alias("month"))
    keys = ["customer_id", "category"]
    in_month = Window.partitionBy(*keys, "month").orderBy("date_time", "interaction_id")
    with_lag = rows.select(
        "*", F.lag(F.struct(F.col("date_time").alias("at"), F.col("interaction_id").alias("id")))
        .over(in_month).alias("_prev"))
    last_of_month = rows.groupBy(*keys, "month").agg(
        F.max(F.struct(F.col("date_time").alias("at"), F.col("interaction_id").alias("id")))
        .alias("_last"))
    carried = last_of_month.select(
        *keys, "month",
        F.lag("_last").over(Window.partitionBy(*keys).orderBy("month")).alias("_carry"))
    joined = with_lag.join(carried, keys + ["month"], "left")
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    gap = (F.unix_micros("date_time") - F.unix_micros(prev["at"])) / F.lit(3_600_000_000.0)
    return joined.where(prev.isNotNull() & (gap <= days * 24)).select(
        "interaction_id", "customer_id", "category",
        prev["id"].alias("previous_interaction_id"), gap.alias("gap_hours"))


def catalog_gaps(subscribers: DataFrame, plans: DataFrame, devices: DataFrame) -> DataFrame:
    """Per region: subscribers, and those with a missing or unknown plan or
    device id. Spark broadcasts the catalogs while they are small."""
    plan_ids = plans.select(F.col("plan_id").alias("_plan")).distinct()
    device_ids = devices.select(F.col("device_id").alias("_device")).distinct()
    tagged = (
        subscribers.select("customer_id", "region", "plan_id", "device_id")
        .join(plan_ids, F.col("plan_id") == F.col("_plan"), "left")
        .join(device_ids, F.col("device_id") == F.col("_device"), "left")
    )
    return tagged.groupBy("region").agg(
        F.count(F.lit(1)).alias("subscribers"),
        F.count_if(F.col("plan_id").isNull()).alias("missing_plan"),
        F.count_if(F.col("plan_id").isNotNull() & F.col("_plan").isNull()).alias("unknown_plan"),
        F.count_if(F.col("device_id").isNull()).alias("missing_device"),
        F.count_if(F.col("device_id").isNotNull() & F.col("_device").isNull()).alias("unknown_device"),
    )


#: Issue categories that count as complaints, trimmed and lower-cased.
COMPLAINTS = ("technical", "billing", "return", "device exchange")


def churn_signals(interactions: DataFrame, subscribers: DataFrame, plans: DataFrame,
                  as_of: Column | None = None, days: int = 90) -> DataFrame:
    """Subscribers who mentioned cancelling in the ``days`` up to ``as_of`` (the
    latest interaction if None), with their complaints, plan and status.

    ``plans`` is the typed plan catalog.
    """
    as_of = interactions.agg(F.max("date_time")).scalar() if as_of is None else as_of
    age = F.unix_micros(as_of) - F.unix_micros("date_time")
    recent = interactions.where(F.col("customer_id").isNotNull()).select(
        "interaction_id", "customer_id", "date_time", "issue_category", "issue_description")
    recent = unique_by(recent.where((age >= 0) & (age < days * 86_400_000_000)), "interaction_id")
    mention = F.coalesce(F.rlike("issue_description", F.lit(r"(?iu)(?<![\p{L}\p{N}])cancel")), F.lit(False))
    counts = recent.groupBy("customer_id").agg(
        F.count_if(mention).alias("cancel_mentions"),
        F.max(F.when(mention, F.col("date_time"))).alias("last_mention_at"),
        F.count_if(trimmed_lower("issue_category").isin(*COMPLAINTS)).alias("complaints"),
    ).where("cancel_mentions > 0")
    names = plans.groupBy("plan_id").agg(F.min("plan_name").alias("plan_name"))
    return subscribers.join(counts, "customer_id").join(names, "plan_id", "left").select(
        "customer_id", "full_name", "status", "plan_id", "plan_name",
        "cancel_mentions", "last_mention_at", "complaints")
