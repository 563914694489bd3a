"""Exact percentiles of very large groups.

A quantile sketch per group brackets each percentile between two values. Rows
below the bracket are only counted, those inside are counted by value, and the
percentile is read off the running count. No task holds a group's values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def exact_percentiles(df: DataFrame, groups: Sequence[str], value: str, points: Mapping[str, float],
                      accuracy: int = 10_000) -> DataFrame:
    """One row per group with a non-null ``value`` and a column for each percentile in ``points``.

    Interpolates linearly between the closest ranks (position q times count minus
    1). ``df`` is read twice. Groups of up to ``accuracy`` rows skip the bracket.
    """
    rows = df.where(F.col(value).isNotNull()).select(*groups, F.col(value).cast("double").alias("_value"))
    margin = 3 / accuracy  # the sketch is off by one part in ``accuracy`` at most
    edges = [min(max(q + side, 0.0), 1.0) for q in points.values() for side in (-margin, margin)]
    sketch = rows.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("_n"), F.percentile_approx("_value", edges, accuracy).alias("_edges"))
    brackets = []
    for i, (name, q) in enumerate(points.items()):
        large = F.col("_n") > accuracy
        brackets.append(F.struct(
            F.lit(name).alias("name"), (F.lit(float(q)) * (F.col("_n") - 1)).alias("at"),
            F.when(large & F.lit(q > margin), F.col("_edges")[2 * i]).alias("low"),
            F.when(large & F.lit(q < 1 - margin), F.col("_edges")[2 * i + 1]).alias("high")))
    bounds = sketch.select(*[F.col(g).alias(f"_{g}") for g in groups], F.explode(F.array(*brackets)).alias("_b"))
    same = F.lit(True)
    for g in groups:
        same &= F.col(g).eqNullSafe(F.col(f"_{g}"))
    near = rows.join(bounds, same).where(F.col("_b.high").isNull() | (F.col("_value") <= F.col("_b.high")))
    # All values below the bracket count as one, which comes first.
    inside = F.when(F.col("_b.low").isNull() | (F.col("_value") >= F.col("_b.low")), F.col("_value"))
    key = [*groups, "_b"]
    counts = near.groupBy(*key, inside.alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
    running = F.sum("_n").over(Window.partitionBy(*key).orderBy(F.col("_value").asc_nulls_first()))
    lower, upper = F.floor("_b.at"), F.ceil("_b.at")
    ranked = counts.withColumn("_upto", running).groupBy(*key).agg(
        F.min(F.when(F.col("_upto") > lower, F.col("_value"))).alias("_lower"),
        F.min(F.when(F.col("_upto") > upper, F.col("_value"))).alias("_upper"))
    found = F.when(lower == upper, F.col("_lower")).otherwise(
        (upper - F.col("_b.at")) * F.col("_lower") + (F.col("_b.at") - lower) * F.col("_upper"))
    return ranked.groupBy(*groups).agg(
        *[F.max(F.when(F.col("_b.name") == name, found)).alias(name) for name in points])
