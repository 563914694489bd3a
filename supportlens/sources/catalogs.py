"""Typing of the plan and device catalogs exported as all-text CSV."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supportlens.functions.parsing import strip_ws
from supportlens.sources.records import split_list


def clean_text(c: str) -> Column:
    """Trimmed text; empty or NA (any case) becomes null."""
    v = strip_ws(F.col(c).cast("string"))
    return F.when((v != "") & (F.upper(v) != "NA"), v)


def to_decimal(c: str) -> Column:
    return clean_text(c).try_cast("decimal(12,2)")


def to_int(c: str) -> Column:
    number = clean_text(c).try_cast("decimal(20,4)")
    return F.when(number == F.floor(number), number.try_cast("int"))


def to_flag(c: str) -> Column:
    v = F.lower(clean_text(c))
    return F.when(v == "true", F.lit(True)).when(v == "false", F.lit(False))


def typed_plans(plans: DataFrame) -> DataFrame:
    """Plans with decimal prices, integer limits, flags and ``unlimited_data``
    (a limit of 0 means unlimited). Repeated plans stay separate rows."""
    limit = to_int("data_limit_gb")
    return plans.select(
        clean_text("plan_id").alias("plan_id"),
        clean_text("plan_name").alias("plan_name"),
        clean_text("plan_type").alias("plan_type"),
        to_decimal("monthly_price").alias("monthly_price"),
        limit.alias("data_limit_gb"),
        F.when(limit == 0, F.lit(True)).when(limit > 0, F.lit(False)).alias("unlimited_data"),
        to_flag("unlimited_calls").alias("unlimited_calls"),
        to_flag("unlimited_texts").alias("unlimited_texts"),
        to_flag("contract_required").alias("contract_required"),
        clean_text("description").alias("description"),
        to_flag("is_active").alias("is_active"),
    )


def typed_devices(devices: DataFrame) -> DataFrame:
    """Devices with decimal prices, integer storage, a release date and a
    colour list."""
    return devices.select(
        clean_text("device_id").alias("device_id"),
        clean_text("device_name").alias("device_name"),
        clean_text("manufacturer").alias("manufacturer"),
        clean_text("device_type").alias("device_type"),
        to_decimal("retail_price").alias("retail_price"),
        to_decimal("monthly_installment").alias("monthly_installment"),
        to_int("storage_gb").alias("storage_gb"),
        split_list(clean_text("color_options")).alias("color_options"),
        F.try_to_date(clean_text("release_date"), "yyyy-MM-dd").alias("release_date"),
        to_flag("is_5g_compatible").alias("is_5g_compatible"),
        to_flag("is_active").alias("is_active"),
    )


CATALOG_TYPERS = {"plans": typed_plans, "devices": typed_devices}
