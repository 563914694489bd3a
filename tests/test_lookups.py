import datetime as dt

import pytest
from pyspark.sql import functions as F

from supportlens.jobs import lookups as jobs
from supportlens.jobs import reference_sql as ref
from supportlens.operators import customers, lookups
from supportlens.plans import table_functions
from tests.helpers import duckdb_rows, rows_of

UTC = dt.timezone.utc
SCHEMA = ("interaction_id long, customer_id string, name string, date_time timestamp, "
          "issue_category string, issue_description string, channel string, ingested_at timestamp")


def ts(*args):
    return dt.datetime(*args, tzinfo=UTC)


@pytest.fixture(scope="module")
def interactions(spark):
    # Made-up support contacts, with a repeated delivery and name variants.
    rows = [
        (1, "C1", "Ana Ruiz", ts(2025, 1, 5, 10), "Return", "broken", "phone", ts(2025, 1, 5, 11)),
        (1, "C1", "Ana Ruiz", ts(2025, 1, 5, 10), "Return", "broken", "phone", ts(2025, 1, 5, 11)),
        (2, "C1", "Ana Ruiz", ts(2025, 3, 1, 9), "return ", "again", "chat", ts(2025, 3, 1, 9)),
        (3, "C1", "ana ruiz", ts(2025, 3, 1, 9), "Billing", "bill", "chat", ts(2025, 3, 1, 9)),
        (4, "C2", " Ana Ruiz", ts(2025, 3, 2, 9), None, "", "app", ts(2025, 3, 2, 9)),
        (5, "C2", "Bo Li", ts(2025, 3, 2, 9), "Technical", None, "app", ts(2025, 3, 2, 9)),
        (6, "C2", "Bo Li", ts(2025, 3, 2, 9), "Technical", "tie", "app", ts(2025, 3, 2, 9)),
        (7, None, None, ts(2025, 4, 1), "Return", "no name", "store", ts(2025, 4, 1)),
        (8, "C3", "Cy Ode", None, "Return", "no time", "store", ts(2025, 4, 1)),
        (9, "C1", "Ana Ruiz", ts(2024, 2, 29, 12), "Return", "leap", "phone", ts(2024, 2, 29)),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_order_history_exact_name_counts_copies_once(spark, interactions):
    out = lookups.order_history(interactions, "Ana Ruiz", dt.date(2025, 6, 1)).collect()
    got = {r.issue_category: r.returns_last_12_months for r in out}
    assert got == {"Return": 2, "return ": 1}
    assert all(r.todays_date == dt.date(2025, 6, 1) for r in out)
    assert lookups.order_history(interactions, None).count() == 0
    assert lookups.order_history(interactions, "nobody").count() == 0


def test_order_history_table_function_matches_operator(spark, interactions):
    fn = table_functions.register_order_history(spark, interactions, as_of="2025-06-01",
                                                function="oh_test", view="oh_interactions")
    via_sql = table_functions.call_table_function(spark, fn, "Ana Ruiz").collect()
    direct = lookups.order_history(interactions, "Ana Ruiz", dt.date(2025, 6, 1)).collect()
    assert rows_of(via_sql) == rows_of(direct)


def test_lateral_call_equals_direct_calls(spark, interactions):
    every = table_functions.order_history_for_all_names(spark, interactions, "2025-06-01",
                                                        view="lateral_interactions")
    for name in ["Ana Ruiz", "ana ruiz", " Ana Ruiz", "Bo Li"]:
        lateral = every.where(F.col("name") == name).drop("name").select(
            "returns_last_12_months", "issue_category", "todays_date").collect()
        direct = lookups.order_history(interactions, name, dt.date(2025, 6, 1)).collect()
        assert rows_of(lateral) == rows_of(direct)


def test_latest_return_breaks_ties_by_smallest_id(spark, interactions):
    late = spark.createDataFrame(
        [(10, "C9", "Zed", ts(2025, 5, 1, 23, 30), "Return", "x", "app", ts(2025, 5, 1)),
         (11, "C9", "Zed", ts(2025, 5, 1, 23, 30), "Other", "y", "app", ts(2025, 5, 1))], SCHEMA)
    (row,) = lookups.latest_return(interactions.unionByName(late)).collect()
    assert (row.issue_category, row.purchase_date) == ("Return", dt.date(2025, 5, 1))


def test_return_policy_exact_title_and_tie(spark):
    rows = [
        ("Device Return and Exchange Policy", "b", dt.date(2024, 9, 1), 30, 60, "25.00"),
        ("Device Return and Exchange Policy", "a", dt.date(2024, 9, 1), 14, 28, "35.00"),
        ("Device Return and Exchange Policy ", "z", dt.date(2025, 1, 1), 1, 1, "1.00"),
        ("DEVICE RETURN AND EXCHANGE POLICY", "z", dt.date(2025, 1, 1), 1, 1, "1.00"),
        ("Device Return and Exchange Policy", "draft", None, 99, 99, "0.00"),
    ]
    policies = spark.createDataFrame(rows, "policy string, policy_details string, last_updated date, "
                                           "window_days int, defect_window_days int, "
                                           "restocking_fee string").withColumn(
        "restocking_fee", F.col("restocking_fee").cast("decimal(12,2)"))
    (row,) = lookups.return_policy(policies).collect()
    assert (row.policy_details, row.window_days) == ("a", 14)


def test_latest_per_key_and_trailing_window(spark, interactions):
    latest = {r.name: r.interaction_id for r in lookups.latest_per_key(interactions).collect()}
    assert latest["Bo Li"] == 5 and latest["Ana Ruiz"] == 2 and None not in latest
    trailing = {r.name: (r.interactions, r.returns) for r in
                customers.trailing_returns(interactions, dt.date(2025, 2, 28), 12).collect()}
    # 2025-02-28 minus 12 months is 2024-02-28, so 2024-02-29 is inside.
    assert trailing == {"Ana Ruiz": (2, 2)}
    narrow = {r.name: r.interactions for r in
              customers.trailing_returns(interactions, dt.date(2025, 2, 28), 1).collect()}
    assert narrow == {}
    wide = {r.name: r.returns for r in customers.trailing_returns(
        interactions, dt.date(2025, 3, 1), 13).collect()}
    assert wide["Ana Ruiz"] == 3


@pytest.mark.parametrize("name, sql", [
    ("order_history", ref.ORDER_HISTORY_OF_TOP_NAME_SQL),
    ("latest_return", ref.LATEST_INTERACTION_SQL),
    ("return_policy", ref.CURRENT_RETURN_POLICY_SQL),
    ("customer_filter", ref.INTERACTIONS_OF_TOP_NAME_SQL),
    ("interaction_projection", ref.INTERACTION_PURCHASE_DATES_SQL),
    ("preview_rows", ref.FIRST_TEN_INTERACTIONS_SQL),
    ("latest_per_key", ref.LATEST_INTERACTION_PER_NAME_SQL),
    ("call_table_function", ref.ORDER_HISTORY_PER_NAME_SQL),
    ("trailing_returns", ref.TRAILING_RETURNS_PER_NAME_SQL),
    ("policy_as_of", ref.POLICY_IN_FORCE_PER_REQUEST_SQL),
    ("customer_context", ref.CUSTOMER_CONTEXT_SQL),
    ("repeat_contacts", ref.REPEAT_CONTACTS_WITHIN_WEEK_SQL),
    ("plan_device_mismatch", ref.CATALOG_GAPS_PER_REGION_SQL),
])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_jobs_match_reference_sql(spark, data_root, folder, name, sql):
    data_dir = f"{data_root}/{folder}"
    got = getattr(jobs, name)(spark, data_dir).collect()
    assert rows_of(got) == rows_of(duckdb_rows(data_dir, sql))


def test_table_by_name_is_one_identifier(spark, small_dir):
    df = jobs.table_by_name(spark, small_dir, schema="tb", table="interactions_copy")
    n = spark.read.parquet(f"{small_dir}/interactions.parquet").count()
    assert df.count() == n
    assert jobs.tables.table_by_name(spark, "SPARK_CATALOG", "TB", "Interactions_Copy").count() == n
    for schema, table in [("tb.interactions_copy", "x"), ("tb", "interactions_copy; DROP TABLE x"),
                          ("tb", "missing")]:
        with pytest.raises(Exception):
            jobs.tables.table_by_name(spark, "spark_catalog", schema, table).collect()


def test_table_write_append_rejects_other_schema(spark, small_dir):
    source = spark.read.parquet(f"{small_dir}/subscribers.parquet")
    first = jobs.table_write(spark, small_dir, schema="tw", table="subs")
    n = first.count()
    again = jobs.tables.table_write(source.limit(3), "tw.subs", "append")
    assert again.count() == n + 3
    with pytest.raises(ValueError):
        jobs.tables.table_write(source.select("customer_id"), "tw.subs", "append")
    assert spark.table("tw.subs").count() == n + 3
    replaced = jobs.tables.table_write(source.select("customer_id"), "tw.subs", "overwrite")
    assert replaced.columns == ["customer_id"] and replaced.count() == n


def test_generic_table_function_registration(spark, interactions):
    interactions.createOrReplaceTempView("tf_generic_rows")
    table_functions.sql_table_function(
        spark, "channel_counts", {"wanted": "STRING"}, {"channel": "STRING", "n": "BIGINT"},
        "SELECT channel, count(*) AS n FROM tf_generic_rows WHERE channel = wanted GROUP BY channel",
        comment="Interactions on one channel")
    (row,) = table_functions.call_table_function(spark, "channel_counts", "app").collect()
    assert (row.channel, row.n) == ("app", 3)


def test_tools_report_failures_as_fields(spark, tmp_path):
    out = jobs.latest_return(spark, str(tmp_path / "missing")).collect()
    assert len(out) == 1 and out[0].error and out[0].message
    assert jobs.return_policy(spark, str(tmp_path / "missing")).columns == ["error", "message"]
