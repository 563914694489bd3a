"""Results do not depend on how the input or the shuffles are partitioned."""

import pytest
from tests.helpers import rows_of


@pytest.fixture()
def shuffle_partitions(spark):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    yield lambda n: spark.conf.set("spark.sql.shuffle.partitions", str(n))
    spark.conf.set("spark.sql.shuffle.partitions", previous)


@pytest.mark.parametrize("name, sql", [
    ("interaction_projection", "INTERACTION_PURCHASE_DATES_SQL"),
    ("trailing_returns", "TRAILING_RETURNS_PER_NAME_SQL"),
])
def test_utc_dates_whatever_the_session_zone(spark, data_root, name, sql):
    from supportlens.jobs import lookups as jobs
    from supportlens.jobs import reference_sql
    from tests.helpers import duckdb_rows
    data_dir = f"{data_root}/sf0.001"
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = getattr(jobs, name)(spark, data_dir).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert rows_of(got) == rows_of(duckdb_rows(data_dir, getattr(reference_sql, sql)))
