"""Jobs over ticket, article and catalog data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supportlens.functions.columns import prompt_column as prompt_expr
from supportlens.operators import audits, filtered_search, lookups, tickets
from supportlens.session import ensure_schema, work_path
from supportlens.sources import catalogs, records
from supportlens.sources.tables import qualified_name, read_table, table_write


def ticket_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticket files as typed rows."""
    return records.ticket_records(read_table(spark, data_dir, "ticket_files"))


def article_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Knowledge-base article files as typed rows."""
    return records.article_records(read_table(spark, data_dir, "article_files"))


def knowledge_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles and tickets merged into one corpus keyed by source and id."""
    return records.knowledge_sources(article_records(spark, data_dir),
                                     ticket_records(spark, data_dir))


def catalog_tables(spark: SparkSession, data_dir: str, schema: str = "supportlens") -> DataFrame:
    """Typed plans; the typed devices table is written alongside."""
    ensure_schema(spark, schema, work_path(spark, "warehouse", f"{schema}.db"))
    table_write(catalogs.typed_devices(read_table(spark, data_dir, "devices")),
                qualified_name(schema, "devices"))
    return catalogs.typed_plans(read_table(spark, data_dir, "plans"))


def prompt_column(spark: SparkSession, data_dir: str,
                  instruction: str = tickets.TRIAGE_INSTRUCTION) -> DataFrame:
    """One triage prompt per ticket file."""
    recs = ticket_records(spark, data_dir)
    return recs.select("path", prompt_expr(instruction, F.col("description")).alias("prompt"))


def ticket_triage(spark: SparkSession, data_dir: str, schema: str = "supportlens") -> DataFrame:
    """Triage every ticket and write the triaged ticket table."""
    store = work_path(spark, "responses", "ticket_triage")
    triaged = tickets.ticket_triage(ticket_records(spark, data_dir), store=store)
    ensure_schema(spark, schema, work_path(spark, "warehouse", f"{schema}.db"))
    return table_write(triaged, qualified_name(schema, "triaged_tickets"))


def error_code_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each error code found in tickets, with its tickets and latest resolution."""
    return tickets.error_code_index(ticket_records(spark, data_dir))


def ticket_resolution_sla(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolution hours per ticket category and priority."""
    return tickets.resolution_sla(ticket_records(spark, data_dir))


def policy_window_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return windows stated in policy articles, flagged against the current policy."""
    current = lookups.return_policy(read_table(spark, data_dir, "policies"))
    return tickets.policy_window_conflicts(article_records(spark, data_dir), current)


def duplicate_article_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article titles shared by several articles."""
    return tickets.duplicate_titles(article_records(spark, data_dir))


def ticket_backlog_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets opened and resolved per category and week, with hours to resolve."""
    return tickets.weekly_backlog(ticket_records(spark, data_dir))


def agent_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets resolved per agent and week, with typical and slow resolution hours."""
    return tickets.agent_workload(ticket_records(spark, data_dir))


def assistant_escalations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed or abstained assistant traces that a support ticket followed."""
    return tickets.assistant_escalations(read_table(spark, data_dir, "spans"),
                                         ticket_records(spark, data_dir))


def resolution_suggestions(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For each open ticket, how the most similar solved tickets of its category were resolved."""
    return filtered_search.resolution_suggestions(ticket_records(spark, data_dir), k)


def outage_credit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The service credit granted in each outage ticket, compared with what is due."""
    return audits.outage_credits(ticket_records(spark, data_dir), read_table(spark, data_dir, "subscribers"),
                                 catalogs.typed_plans(read_table(spark, data_dir, "plans")))
