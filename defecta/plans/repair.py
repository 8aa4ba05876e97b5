"""Finding and repairing days of the stored mart whose inputs changed later."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from defecta import schemas
from defecta.config import DEFAULT_CONFIG, MartConfig
from defecta.functions.columns import date_lit
from defecta.plans import loads, mart
from defecta.session import work_folder
from defecta.sources import sinks
from defecta.sources.tables import SourceTables

REPAIR_REPORT = "ddate date, removed_rows bigint, added_rows bigint, short_before bigint, short_after bigint"


def day_fingerprints(rows: DataFrame, name: str) -> DataFrame:
    """One row per day: its number of rows and sums of two hashes over all columns, whatever the order of rows."""
    whole = lambda seed: F.sum(F.xxhash64(F.lit(seed), *rows.columns).cast("decimal(38,0)"))
    return rows.groupBy("ddate").agg(F.struct(F.count("*"), whole(1), whole(2)).alias(name))


def differing_days(stored: DataFrame, fresh: DataFrame) -> list[dt.date]:
    """Days whose rows differ as multisets. Only one row per day and task is shuffled."""
    both = day_fingerprints(stored, "stored").join(day_fingerprints(fresh, "fresh"), "ddate", "full")
    return sorted(r[0] for r in both.filter(~F.col("stored").eqNullSafe(F.col("fresh"))).select("ddate").collect())


def day_differences(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Per day the rows that only one side has, repeats counted, and the shortage rows of both."""
    columns = stored.columns
    tagged = stored.withColumn("_side", F.lit(1)).unionByName(fresh.withColumn("_side", F.lit(-1)))
    # Rows are equal if all columns are, nulls included, as groupBy takes them.
    counted = tagged.groupBy(*columns).agg(F.sum("_side").alias("_more"), F.count(F.when(F.col("_side") == 1, 1)).alias("_stored"),
                                           F.count(F.when(F.col("_side") == -1, 1)).alias("_fresh"))
    short = lambda n: F.coalesce(F.sum(F.when(F.col("is_shortage") == 1, F.col(n))), F.lit(0))
    return counted.groupBy("ddate").agg(
        F.sum(F.greatest("_more", F.lit(0))).alias("removed_rows"), F.sum(F.greatest(-F.col("_more"), F.lit(0))).alias("added_rows"),
        short("_stored").alias("short_before"), short("_fresh").alias("short_after"))


def repair_mart(spark: SparkSession, tables: SourceTables, mart_table: str, start: dt.date, end: dt.date,
                cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Replace the days of ``[start, end)`` that differ from a fresh computation, and report them.

    Days that don't differ are neither listed nor written. The fresh rows are computed once, into
    a folder of their own. A second repair finds nothing.
    """
    staging = work_folder(spark, "fresh-mart")
    try:
        mart.shortage_mart(tables, start, end, cfg).hint("rebalance", "ddate").write.partitionBy("ddate").parquet(staging)
        inside = (F.col("ddate") >= date_lit(start)) & (F.col("ddate") < date_lit(end))
        stored, fresh = loads.read_mart(spark, mart_table).filter(inside), loads.read_mart(spark, staging)
        days = differing_days(stored, fresh)
        changed = F.col("ddate").isin(*map(date_lit, days)) if days else F.lit(False)
        # The report has a row for each day, and must be complete before the stored rows go.
        report = [tuple(r) for r in day_differences(stored.filter(changed), fresh.filter(changed)).collect()] if days else []
        if days:
            sinks.replace_days(spark, fresh.filter(changed), mart_table, days, schemas.SHORTAGE_MART)
        return spark.createDataFrame(report, REPAIR_REPORT)
    finally:
        sinks.remove_own_folder(spark, staging)
