"""Edge cases where a job must refuse, keep every value or show nothing."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from lakeshift.operators import approx, evolve, quality
from tests.helpers import rows_of


@pytest.fixture()
def table(spark, scratch):
    name = f"t_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE TABLE {name} (id BIGINT, country STRING, loaded_at TIMESTAMP) USING parquet LOCATION '{scratch}/{name}'")
    yield name
    spark.sql(f"DROP TABLE {name}")


def test_append_matches_names_in_any_case_and_stamps_the_load_time(spark, table):
    when = dt.datetime(2026, 1, 2)
    assert evolve.append_rows(spark, table, spark.createDataFrame([(1, "USA")], "ID BIGINT, Country STRING"), loaded_at=when) == 1
    assert rows_of(spark.table(table)) == [(1, "USA", when)]
    assert evolve.read_as_of(spark.table(table), dt.datetime(2026, 1, 1)).count() == 0
    assert evolve.read_as_of(spark.table(table), when).count() == 1


def test_append_refuses_columns_that_would_be_lost(spark, table):
    with pytest.raises(ValueError, match="city"):
        evolve.append_rows(spark, table, spark.createDataFrame([(1, "x")], "id BIGINT, city STRING"))
    assert spark.table(table).count() == 0


def test_empty_string_counts_as_a_distinct_value(spark):
    df = spark.createDataFrame([("g", ""), ("g", "a"), ("g", None)], "k STRING, v STRING")
    assert rows_of(approx.approx_distinct_by(df, "k", "v", "n")) == [("g", 2.0)]


def test_duplicate_ids_shuffle_once(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("a", 2), ("b", 1), (None, 1), (None, 1)], "transaction_id STRING, x INT")
    found = quality.duplicate_ids(df)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert sorted(rows_of(found), key=str) == [("a", 3, 2), (None, 2, 1)]
