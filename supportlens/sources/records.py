"""Ticket and knowledge-base article files turned into typed rows.

Files are ``(path, content)`` rows (from a binary scan or a table of files).
Parsing is all built-in string expressions, so it runs inside whole-stage
code generation with no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supportlens.functions.parsing import (
    after_rule,
    parse_ntz,
    section_after,
    strip_ws,
    with_header,
)

TICKET_LABELS = {
    "ticket_id": "Ticket ID",
    "customer_id": "Customer ID",
    "subscription_id": "Subscription ID",
    "category": "Category",
    "priority": "Priority",
    "status": "Status",
    "created": "Created",
    "agent_id": "Agent ID",
    "resolved": "Resolved",
}

ARTICLE_LABELS = {
    "id": "ID",
    "type": "Type",
    "category": "Category",
    "subcategory": "Subcategory",
    "title": "Title",
    "tags": "Tags",
    "last_updated": "Last Updated",
    "generated": "Generated",
}


def ticket_records(files: DataFrame) -> DataFrame:
    """One typed row per ticket file.

    Header fields come only from the lines before the first ``---`` line, so
    the ``Created:`` repeated in the body never counts. Times are read as
    zone-less wall-clock time. Year and month come from the folder names.
    """
    header = with_header(files, TICKET_LABELS)
    folder = r"(?:^|/)(\d{4})/(\d{1,2})/[^/]*$"
    return header.select(
        "path",
        "ticket_id",
        "customer_id",
        "subscription_id",
        "category",
        "priority",
        "status",
        parse_ntz("created", "required").alias("created"),
        "agent_id",
        parse_ntz("resolved", "required").alias("resolved"),
        section_after("_text", "DESCRIPTION:").alias("description"),
        section_after("_text", "RESOLUTION:").alias("resolution"),
        F.nullif(F.regexp_extract("path", folder, 1), F.lit("")).cast("int").alias("year"),
        F.nullif(F.regexp_extract("path", folder, 2), F.lit("")).cast("int").alias("month"),
    )


def split_list(c, sep: str = ",") -> F.Column:
    """A delimited string as an array: items trimmed, empty items dropped."""
    items = F.transform(F.split(c, sep), lambda x: strip_ws(x))
    return F.filter(items, lambda x: x != "")


def article_records(files: DataFrame) -> DataFrame:
    """One row per article file: eight header fields, a tag list and the body.

    A title keeps its own colons; ``---`` and ``Last Updated:`` lines inside
    the body stay in the body.
    """
    header = with_header(files, ARTICLE_LABELS)
    return header.select(
        "path",
        "id",
        "type",
        "category",
        "subcategory",
        "title",
        split_list("tags").alias("tags"),
        parse_ntz("last_updated", "none").alias("last_updated"),
        parse_ntz("generated", "optional", sep="T").alias("generated"),
        strip_ws(after_rule("_text")).alias("body"),
    )


def unique_documents(records: DataFrame, id_col: str) -> DataFrame:
    """One record per document id, taking the file with the smallest path
    (a re-uploaded copy has a larger name); null ids are left out."""
    keyed = records.where(F.col(id_col).isNotNull())
    packed = F.min(F.struct("path", *[F.col(c) for c in keyed.columns if c != "path"]))
    return keyed.groupBy(F.col(id_col).alias("_k")).agg(packed.alias("_r")).select("_r.*")


def knowledge_sources(articles: DataFrame, tickets: DataFrame) -> DataFrame:
    """Articles and tickets as one corpus keyed by ``(source, doc_id)``."""
    arts = unique_documents(articles, "id").select(
        F.lit("article").alias("source"), F.col("id").alias("doc_id"), "path", "title",
        "category", F.col("body").alias("text"))
    ticket_text = F.when(
        F.col("description").isNotNull() | F.col("resolution").isNotNull(),
        F.concat_ws("\n\n", "description", "resolution"))
    ticks = unique_documents(tickets, "ticket_id").select(
        F.lit("ticket").alias("source"), F.col("ticket_id").alias("doc_id"), "path",
        F.lit(None).cast("string").alias("title"), "category", ticket_text.alias("text"))
    return arts.unionByName(ticks)
