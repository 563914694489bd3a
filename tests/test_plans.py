"""Physical plan checks: pushdown, pruning, partial limits, no pair explosions."""

import pytest

from supportlens.jobs import lookups, traces


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString() + \
        df._jdf.queryExecution().optimizedPlan().toString()


def formatted(df):
    mode = df._sc._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_name_filter_reaches_the_scan(spark, small_dir):
    text = formatted(lookups.customer_filter(spark, small_dir, name="Marisol Quenby"))
    assert "PushedFilters: [IsNotNull(name), EqualTo(name,Marisol Quenby)]" in text


def test_projection_prunes_columns(spark, small_dir):
    text = formatted(lookups.interaction_projection(spark, small_dir))
    read = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "channel" not in read and "ingested_at" not in read and "customer_id" not in read


@pytest.mark.parametrize("job", [lookups.customer_context, lookups.trailing_returns,
                                 lookups.latest_per_key,
                                 traces.assemble_traces, traces.operational_metrics])
def test_no_cartesian_products_or_python_rows(spark, small_dir, job):
    text = formatted(job(spark, small_dir))
    assert "CartesianProduct" not in text
    assert "BatchEvalPython" not in text
    assert "BroadcastNestedLoopJoin" not in text or "valid_from" in text


def test_latest_picks_are_partial_aggregates(spark, small_dir):
    text = formatted(lookups.latest_per_key(spark, small_dir))
    assert "Window" not in text and "partial_min" in text


def test_top_n_per_group_uses_partial_group_limit(spark, small_dir):
    df = traces.labeling_queue(spark, small_dir)
    df.collect()
    assert "WindowGroupLimit" in plan_of(df)


def test_latest_return_is_a_top_k_not_a_sort(spark, small_dir):
    from supportlens.operators.lookups import latest_return
    text = formatted(latest_return(spark.read.parquet(f"{small_dir}/interactions.parquet")))
    assert "TakeOrderedAndProject" in text
