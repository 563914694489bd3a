"""Generic relational building blocks used across the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from supportlens.functions.columns import ntz_micros


def unique_by(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Drop repeated deliveries: rows sharing ``key`` are identical copies.

    Planned as a hash aggregate on the key, with partial aggregation before
    the shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[tuple[str, str]],
    columns: Sequence[str],
) -> DataFrame:
    """The first row per key in ``order`` as a skew-safe aggregate.

    ``order`` lists ``(column, 'asc'|'desc')``. Rows whose ordering columns
    are null must be filtered by the caller. The pick is a ``min`` over a
    struct whose leading fields encode the order, so each task reduces its
    rows per key before the shuffle and a hot key costs one row per task.
    """
    types = dict(df.dtypes)
    sort_fields = []
    for i, (c, direction) in enumerate(order):
        value = F.col(c)
        if direction == "desc":
            t = types[c]
            if t in ("timestamp", "timestamp_ntz"):
                value = -F.unix_micros(value) if t == "timestamp" else -ntz_micros(value)
            elif t == "date":
                value = -F.unix_date(value)
            elif t in ("tinyint", "smallint", "int", "bigint", "float", "double") or t.startswith("decimal"):
                value = -value
            else:
                raise TypeError(f"descending order on {t} needs a window: {c}")
        sort_fields.append(value.alias(f"_o{i}"))
    packed = F.struct(*sort_fields, *[F.col(c).alias(c) for c in columns])
    picked = df.groupBy(*keys).agg(F.min(packed).alias("_first"))
    return picked.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in columns])


def first_per_key_window(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """The first row per key by a window ordering of any type.

    ``row_number() = 1`` is planned with a partial ``WindowGroupLimit``
    before the shuffle, so a hot key still sends one row per task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
