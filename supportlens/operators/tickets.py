"""Ticket and article analytics: triage, error codes, SLAs, editorial checks."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supportlens.functions.columns import name_key, prompt_column, trimmed_lower, wall_clock_micros
from supportlens.operators.inference import Backend, batch_infer
from supportlens.operators.traces import trace_outcomes
from supportlens.sources.records import unique_documents

# The triage instruction: the prompt is this text immediately followed by the
# ticket description.
TRIAGE_INSTRUCTION = (
    "Analyze the support ticket and assign priority. The output must only be one word "
    "from this list: [low, medium, high, critical]. Do not add any extra text. Ticket: "
)

PRIORITY_LABELS = ("low", "medium", "high", "critical")

# Time zone of the ticket system's header clock.
TICKET_TIME_ZONE = "America/Los_Angeles"


class PriorityCueBackend(Backend):
    """Offline labeller: scores cue phrases in the ticket text of a triage prompt.

    A deterministic stand-in for a language model; the first matching level,
    from critical down, wins; otherwise 'low'.
    """

    name = "priority-cues"
    batch_size = 256
    # Cue phrases per priority level, checked from the most urgent level down.
    CUES = {
        "critical": ["emergency", "911", "outage", "no service", "without service",
                     "cannot make calls", "stolen", "fraud", "urgent", "asap"],
        "high": ["failing", "failed", "error", "not working", "dispute", "overcharged",
                 "late fee", "no signal", "dropped", "locked"],
        "medium": ["slow", "intermittent", "billing", "charge", "refund", "update", "change"],
    }

    def complete(self, prompt: str) -> str:
        text = prompt.split("Ticket: ", 1)[-1].lower()
        for level in ("critical", "high", "medium"):
            if any(re.search(r"\b" + re.escape(cue) + r"\b", text) for cue in self.CUES[level]):
                return level.capitalize()
        return "Low"


def unique_tickets(records: DataFrame) -> DataFrame:
    """One ticket record per ticket id (smallest path); files without an id dropped."""
    return unique_documents(records, "ticket_id")


def ticket_triage(records: DataFrame, labeller: Backend | None = None,
                  store: str | None = None) -> DataFrame:
    """Priority label per ticket from its description.

    The labeller gets one call per distinct description; its reply is
    trimmed and lower-cased and kept only if it is one of the four labels.
    """
    labeller = labeller or PriorityCueBackend()
    tickets = unique_tickets(records).select(
        "ticket_id", "description",
        trimmed_lower("priority").alias("header_priority"))
    prompt = F.when(F.length(F.trim(F.col("description"))) > 0,
                    prompt_column(TRIAGE_INSTRUCTION, F.col("description")))
    labelled = batch_infer(tickets, prompt, labeller, store=store, response_col="_reply",
                           error_col="_error")
    reply = F.lower(F.trim(F.col("_reply")))
    return labelled.select(
        "ticket_id", "description", "header_priority",
        F.when(reply.isin(*PRIORITY_LABELS), reply).alias("ai_priority"))


# Error code shapes: BL-dddd, Edddd, NET-ddd, ERR_ddddd as whole words, or a
# bare 4-digit number right after the word "error" or "code" and one space.
ERROR_CODE_PATTERN = (
    r"(?i)(?<![\p{L}\p{N}_-])(BL-\d{4}|E\d{4}|NET-\d{3}|ERR_\d{5})(?![\p{L}\p{N}])"
)
BARE_CODE_PATTERN = r"(?i)(?<![\p{L}\p{N}])(?:error|code) (\d{4})(?![\p{L}\p{N}])"


def error_code_index(records: DataFrame) -> DataFrame:
    """Each error code mentioned in ticket texts, with its tickets and the
    resolution of the latest one.

    Codes are extracted per ticket, so the shuffle carries one row per
    (code, ticket); the per-code ticket lists are bounded by the tickets
    that mention the code.
    """
    tickets = unique_tickets(records).withColumn(
        "_text", F.concat_ws("\n\n", "description", "resolution"))
    codes = F.array_union(
        F.transform(F.regexp_extract_all("_text", F.lit(ERROR_CODE_PATTERN), 1), lambda c: F.upper(c)),
        F.regexp_extract_all("_text", F.lit(BARE_CODE_PATTERN), 1),
    )
    mentions = tickets.select(
        F.explode(F.array_distinct(codes)).alias("code"), "ticket_id", "created", "resolution")
    latest = F.max(F.when(F.col("created").isNotNull(),
                          F.struct("created", "ticket_id", "resolution")))
    return mentions.groupBy("code").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.sort_array(F.collect_list("ticket_id")).alias("ticket_ids"),
        latest.alias("_latest"),
    ).select("code", "tickets", "ticket_ids",
             F.col("_latest.ticket_id").alias("latest_ticket_id"),
             F.col("_latest.resolution").alias("latest_resolution"))


def resolution_sla(records: DataFrame) -> DataFrame:
    """Resolution hours per (category, priority), header times read as US
    Pacific wall-clock time."""
    tickets = unique_tickets(records)
    created = wall_clock_micros("created", TICKET_TIME_ZONE)
    resolved = wall_clock_micros("resolved", TICKET_TIME_ZONE)
    hours = (resolved - created) / F.lit(3_600_000_000.0)
    both = F.col("created").isNotNull() & F.col("resolved").isNotNull()
    return (
        tickets.select("category", trimmed_lower("priority").alias("priority"),
                       F.when(both, hours).alias("hours"),
                       (F.col("created").isNotNull() & F.col("resolved").isNull()).alias("_open"))
        .groupBy("category", "priority")
        .agg(F.count("hours").alias("tickets"),
             F.count_if("_open").alias("open_tickets"),
             F.avg("hours").alias("mean_hours"),
             F.max("hours").alias("max_hours"),
             F.count_if(F.col("hours") == 0).alias("zero_duration"))
    )


def policy_window_conflicts(articles: DataFrame, current_policy: DataFrame) -> DataFrame:
    """Return windows stated in policy articles, flagged when they differ from
    the current return policy's window.

    ``current_policy`` is the one-row result of the return-policy lookup.
    """
    policy_articles = unique_documents(articles, "id").where(F.lower(F.col("type")) == "policy")
    stated = policy_articles.select(
        F.col("id").alias("article_id"), "title",
        F.nullif(F.regexp_extract("body", r"(?i)returned within (\d+) days", 1), F.lit(""))
        .cast("int").alias("window_days"),
    ).where(F.col("window_days").isNotNull())
    current_window = current_policy.select("window_days").limit(1).scalar()
    return stated.select(
        "article_id", "title", "window_days",
        current_window.alias("current_window"),
        F.when(current_window.isNotNull(), F.col("window_days") != current_window).alias("conflicts"),
    )


def duplicate_titles(articles: DataFrame) -> DataFrame:
    """Article titles shared by two or more distinct article ids, by title key
    (trimmed, spaces collapsed, NFC, case-folded)."""
    keyed = articles.where(F.col("id").isNotNull() & F.col("title").isNotNull()).select(
        name_key("title").alias("title_key"), "id", "type")
    return (
        keyed.groupBy("title_key")
        .agg(F.sort_array(F.collect_set("id")).alias("article_ids"),
             F.sort_array(F.collect_set("type")).alias("types"))
        .withColumn("articles", F.size("article_ids").cast("long"))
        .where(F.col("articles") >= 2)
        .select("title_key", "articles", "article_ids", "types")
    )


def weekly_backlog(records: DataFrame) -> DataFrame:
    """Per category and week (Monday start, header wall-clock date): tickets
    opened, tickets resolved, and the mean hours to resolution of those
    resolved that week (US Pacific wall-clock time)."""
    tickets = unique_tickets(records).select(
        "ticket_id", "category", "created", "resolved",
        ((wall_clock_micros("resolved", TICKET_TIME_ZONE)
          - wall_clock_micros("created", TICKET_TIME_ZONE)) / F.lit(3_600_000_000.0)).alias("hours"))
    opened = tickets.where(F.col("created").isNotNull()).select(
        "category", F.date_trunc("week", "created").cast("date").alias("week"),
        F.lit(1).alias("o"), F.lit(0).alias("r"), F.lit(None).cast("double").alias("hours"))
    closed = tickets.where(F.col("resolved").isNotNull()).select(
        "category", F.date_trunc("week", "resolved").cast("date").alias("week"),
        F.lit(0).alias("o"), F.lit(1).alias("r"), "hours")
    return opened.unionByName(closed).groupBy("category", "week").agg(
        F.sum("o").cast("long").alias("opened"), F.sum("r").cast("long").alias("resolved"),
        F.avg("hours").alias("mean_hours_to_resolve"))


def agent_workload(records: DataFrame) -> DataFrame:
    """Resolved tickets per agent and week (Monday start, US Pacific date), with
    the median and 90th percentile of hours from creation to resolution."""
    created = wall_clock_micros("created", TICKET_TIME_ZONE)
    resolved = wall_clock_micros("resolved", TICKET_TIME_ZONE)
    return unique_tickets(records).where(F.col("resolved").isNotNull()).select(
        "agent_id", F.date_trunc("week", "resolved").cast("date").alias("week_start"),
        ((resolved - created) / F.lit(3_600_000_000.0)).alias("hours"),
    ).groupBy("agent_id", "week_start").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.percentile("hours", F.lit(0.5)).alias("median_hours"),
        F.percentile("hours", F.lit(0.9)).alias("p90_hours"))


def assistant_escalations(spans: DataFrame, records: DataFrame) -> DataFrame:
    """Assistant traces that failed or abstained and the same customer's first
    ticket within two days.

    Traces and tickets meet in two-day slots, so a
    customer with very many of both doesn't pair them all.
    """
    window = 48 * 3_600_000_000
    started = F.unix_micros("start_ts")
    slot = F.floor(started / F.lit(window))
    asked = trace_outcomes(spans).where(F.col("outcome").isNotNull()).select(
        "trace_id", F.col("user_id").alias("customer_id"), "version", "question", "outcome",
        started.alias("_started"), F.explode(F.array(slot, slot + 1)).alias("_slot"))
    opened = unique_tickets(records).select(
        "customer_id", "ticket_id", F.col("category").alias("ticket_category"),
        wall_clock_micros("created", TICKET_TIME_ZONE).alias("_created"),
    ).withColumn("_slot", F.floor(F.col("_created") / F.lit(window)))
    met = asked.join(opened, ["customer_id", "_slot"]).where(
        F.col("_created").between(F.col("_started"), F.col("_started") + window))
    trace = ["trace_id", "customer_id", "version", "question", "outcome", "_started"]
    return met.groupBy(*trace).agg(
        F.min(F.struct("_created", "ticket_id", "ticket_category")).alias("t")
    ).select(
        *trace[:-1], "t.ticket_id", "t.ticket_category",
        ((F.col("t._created") - F.col("_started")) / F.lit(3_600_000_000.0)).alias("hours_to_ticket"))
