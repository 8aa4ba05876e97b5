"""Replacing days of a Parquet table: reruns, untouched days, emptied days, failures."""

import datetime as dt

import pytest
from pyspark.sql import types as T

from defecta import schemas
from defecta.sources import sinks

SCHEMA = T.StructType([T.StructField("ddate", T.DateType()), T.StructField("v", T.IntegerType())])
D = [dt.date(2024, 1, 4) + dt.timedelta(days=i) for i in range(5)]  # 4th to 8th


def rows_of(spark, path):
    return sorted((r.ddate, r.v) for r in sinks.read_table(spark, path, SCHEMA).collect())


def seed(spark, path):
    prior = [(day, i) for i, day in enumerate(D)] * 2
    sinks.append_rows(spark.createDataFrame(prior, SCHEMA), path)
    return prior


def test_replace_window_keeps_outside_days_and_clears_empty_ones(spark, scratch):
    path = f"{scratch}/t"
    prior = seed(spark, path)
    new = spark.createDataFrame([(D[1], 100), (D[3], 300), (D[3], 301)], SCHEMA)
    written = sinks.replace_window(spark, new, path, D[1], D[4], SCHEMA)
    assert written == 3
    want = sorted([r for r in prior if r[0] in (D[0], D[4])] + [(D[1], 100), (D[3], 300), (D[3], 301)])
    assert rows_of(spark, path) == want
    sinks.replace_window(spark, new, path, D[1], D[4], SCHEMA)
    assert rows_of(spark, path) == want


def test_empty_input_clears_the_window(spark, scratch):
    path = f"{scratch}/t"
    prior = seed(spark, path)
    assert sinks.replace_window(spark, spark.createDataFrame([], SCHEMA), path, D[1], D[4], SCHEMA) == 0
    assert rows_of(spark, path) == sorted(r for r in prior if r[0] in (D[0], D[4]))


def test_rows_outside_the_window_fail_and_leave_the_table(spark, scratch):
    path = f"{scratch}/t"
    prior = seed(spark, path)
    bad = spark.createDataFrame([(D[1], 1), (D[0], 2)], SCHEMA)
    with pytest.raises(Exception):
        sinks.replace_window(spark, bad, path, D[1], D[4], SCHEMA)
    assert rows_of(spark, path) == sorted(prior)


def test_replace_day_on_a_new_table(spark, scratch):
    path = f"{scratch}/t"
    assert sinks.replace_day(spark, spark.createDataFrame([(D[2], 5)], SCHEMA), path, D[2], SCHEMA) == 1
    assert rows_of(spark, path) == [(D[2], 5)]


def test_reading_a_missing_table_gives_no_rows(spark, scratch):
    assert rows_of(spark, f"{scratch}/none") == []


def test_many_tasks_leave_few_files_a_day(spark, scratch):
    import glob

    rows = spark.range(3000).selectExpr(
        "cast(date'2025-03-03' as timestamp_ntz) as load_ts", "date_add(date'2025-03-03', cast(id % 3 as int)) as ddate",
        "cast(id as string) as item_code", "cast(1 as decimal(18,4)) as price_gross", "cast(1 as decimal(18,4)) as price_net")
    target = f"{scratch}/prices"
    days = [dt.date(2025, 3, 3 + i) for i in range(3)]
    sinks.replace_days(spark, rows.repartition(64), target, days, schemas.PURCHASE_PRICES)
    sinks.append_rows(rows.repartition(64), target)
    assert len(glob.glob(target.removeprefix("file:") + "/ddate=*/*.parquet")) <= 12
