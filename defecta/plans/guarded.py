"""Refreshing the mart only for days whose inputs are complete.

A branch whose snapshots haven't come yet looks like a branch without stock. Such days are held
back: the mart keeps the rows it had, and later runs check the day again until its data is there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from defecta import schemas
from defecta.config import DEFAULT_CONFIG, MartConfig
from defecta.functions.columns import date_lit
from defecta.operators import filters
from defecta.plans import loads, mart
from defecta.sources import sinks
from defecta.sources.tables import SourceTables

# A branch is expected on a day if it sent snapshots on any of so many days before.
EXPECTED_DAYS = 7

# What each run found: one row per day that it checked.
DAY_CHECKS = T.StructType([
    T.StructField("run_date", T.DateType()),
    T.StructField("ddate", T.DateType()),
    T.StructField("held", T.BooleanType()),
    T.StructField("missing_depts", T.ArrayType(T.IntegerType())),
])


def check_days(tables: SourceTables, days: list[dt.date], expected_days: int = EXPECTED_DAYS) -> DataFrame:
    """Whether each day is to be held, and the branches missing on it in ascending order.

    A day is complete if it has a buffer row and snapshots of every branch that
    sent some on the ``expected_days`` days before.
    """
    spark = tables.buffers.sparkSession
    asked = spark.createDataFrame([(day,) for day in days], "ddate date")
    first, end = min(days) - dt.timedelta(days=expected_days), max(days) + dt.timedelta(days=1)
    sent = (filters.date_range(tables.stock_snapshots, "snapshot_ts", first, end)
            .select(F.to_date("snapshot_ts").alias("ddate"), "dept_id").distinct())
    later = F.explode(F.sequence(F.date_add("ddate", 1), F.date_add("ddate", expected_days)))
    expected = sent.select(later.alias("ddate"), "dept_id").distinct()
    missing = (expected.join(F.broadcast(asked), "ddate", "left_semi").join(sent, ["ddate", "dept_id"], "left_anti")
               .groupBy("ddate").agg(F.sort_array(F.collect_list("dept_id")).alias("missing_depts")))
    buffered = (filters.date_range(tables.buffers, "ddate", min(days), end).select("ddate").distinct()
                .withColumn("buffered", F.lit(True)))
    none = F.array().cast("array<int>")
    found = asked.join(missing, "ddate", "left").join(buffered, "ddate", "left")
    return found.select("ddate", (F.col("buffered").isNull() | F.col("missing_depts").isNotNull()).alias("held"),
                        F.coalesce("missing_depts", none).alias("missing_depts"))


def held_days(checks: DataFrame, run_date: dt.date) -> list[dt.date]:
    """Days that the last run before ``run_date`` to check them held back."""
    last = F.max(F.struct("run_date", "held"))["held"]
    rows = checks.filter(F.col("run_date") < date_lit(run_date)).groupBy("ddate").agg(last.alias("held")).filter("held")
    return sorted(r["ddate"] for r in rows.select("ddate").collect())


def guarded_refresh(spark: SparkSession, tables: SourceTables, mart_table: str, checks_table: str, run_date: dt.date,
                    cfg: MartConfig = DEFAULT_CONFIG) -> list[dt.date]:
    """Replace the complete days among the run's window and those still held; returns them.

    ``checks_table`` carries the list of held days from run to run. It is written last and by run
    date, so repeating a run, also one that stopped in between, leaves the same mart and list.
    """
    start, end = mart.refresh_window(run_date, cfg)
    window = {start + dt.timedelta(days=i) for i in range((end - start).days)}
    before = sinks.read_table(spark, checks_table, DAY_CHECKS)
    days = sorted(window | set(held_days(before, run_date)))
    found = [tuple(r) for r in check_days(tables, days).collect()]  # a row for each of a few days
    complete = sorted(day for day, held, _ in found if not held)
    if complete:
        rows = mart.shortage_mart(tables, complete[0], complete[-1] + dt.timedelta(days=1), cfg)
        rows = rows.filter(F.col("ddate").isin(*map(date_lit, complete)))
        sinks.replace_days(spark, rows, mart_table, complete, schemas.SHORTAGE_MART)
    checks = spark.createDataFrame([(run_date, *row) for row in found], DAY_CHECKS)
    sinks.replace_day(spark, checks, checks_table, run_date, DAY_CHECKS, day_col="run_date")
    return complete


def refresh_report(spark: SparkSession, mart_table: str, checks_table: str) -> DataFrame:
    """One row per day checked: how many runs held it, what was missing last, since when it is published, and its rows."""
    held = F.col("held")
    days = sinks.read_table(spark, checks_table, DAY_CHECKS).groupBy("ddate").agg(
        F.count(F.when(held, 1)).alias("held_runs"),
        F.max_by("missing_depts", F.when(held, F.col("run_date"))).alias("missing_depts"),
        F.min(F.when(~held, F.col("run_date"))).alias("published_on"))
    rows = loads.read_mart(spark, mart_table).groupBy("ddate").agg(F.count("*").alias("mart_rows"))
    return days.join(rows, "ddate", "left").select(
        "ddate", "held_runs", "missing_depts", "published_on", F.coalesce("mart_rows", F.lit(0)).cast("bigint").alias("mart_rows"))
