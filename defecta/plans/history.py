"""Rebuilding the price history from the archived workbooks.

A load dates prices by its run. After a backlog, when the newest workbook is loaded first, the
oldest one would therefore set the current prices. The rebuild dates each archived workbook's
prices by the workbook's own time instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from defecta import schemas
from defecta.config import DEFAULT_CONFIG, MartConfig
from defecta.functions.columns import date_lit
from defecta.plans import loads
from defecta.plans.prices import current_price_table
from defecta.session import work_folder
from defecta.sources import sinks

# The price table with a mark on rebuilt rows, by which the next rebuild knows them. It is null on all others.
MARKED_PRICES = T.StructType([*schemas.PURCHASE_PRICES.fields, T.StructField("from_archive", T.BooleanType())])


def workbook_time():
    """A workbook's modification time in whole seconds, as UTC wall-clock time in any session time zone."""
    return F.expr("timestamp_ntz'1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, unix_seconds(modificationTime))")


def archived_prices(ledger: DataFrame, cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """The rows that a load keeps of every archived workbook, dated by the workbook's time."""
    files = ledger.select("path", "content", workbook_time().alias("load_ts"))
    kept = loads.kept_rows(loads.decode_price_sheets(files, cfg, key=("load_ts",)))
    return kept.select("load_ts", F.to_date("load_ts").alias("ddate"), "item_code", "price_gross", "price_net",
                       F.lit(True).alias("from_archive"))


def price_differences(before: DataFrame, after: DataFrame) -> DataFrame:
    """Items whose price differs between two tables of current prices; a side without the item is null."""
    rows = before.alias("b").join(after.alias("a"), "item_code", "full")
    same = F.col("b.price_net").eqNullSafe(F.col("a.price_net")) & F.col("b.price_gross").eqNullSafe(F.col("a.price_gross"))
    return rows.filter(~same).select(
        "item_code", F.col("b.price_net").alias("loaded_net"), F.col("b.price_gross").alias("loaded_gross"),
        F.col("a.price_net").alias("rebuilt_net"), F.col("a.price_gross").alias("rebuilt_gross"), F.col("a.ddate").alias("ddate"))


def rebuild_price_history(spark: SparkSession, price_table: str, ledger: str,
                          cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Date the prices of archived workbooks by the workbooks' times, and report the current prices that changed.

    Rows dated a run of the ledger and rows of earlier rebuilds go, and every archived workbook's
    rows come in. All other rows stay. Only days on which a workbook was loaded or last changed
    are written. All workbooks are decoded before the table changes, so a bad one leaves it as it
    was. The order of the loads doesn't matter, and repeating a rebuild, also one that
    stopped half-way, gives the same table.
    """
    folder = work_folder(spark, "price-history")
    current = lambda: current_price_table(sinks.read_table(spark, price_table, schemas.PURCHASE_PRICES))
    try:
        current().write.parquet(f"{folder}/before")
        before = spark.read.parquet(f"{folder}/before")
        archive = loads.read_ledger(spark, ledger)
        dates = archive.select("run_date", F.to_date(workbook_time()).alias("changed")).distinct().collect()
        runs = {r["run_date"] for r in dates}
        days = sorted(runs | {r["changed"] for r in dates})
        if days:
            on = lambda some: F.col("ddate").isin(*map(date_lit, some))
            others = sinks.read_table(spark, price_table, MARKED_PRICES).filter(
                on(days) & ~on(runs) & F.col("from_archive").isNull())
            sinks.replace_days(spark, others.unionByName(archived_prices(archive, cfg)), price_table, days,
                               MARKED_PRICES, reads_target=True)
        report = work_folder(spark, "price-differences")
        price_differences(before, current()).write.parquet(report)
        return spark.read.parquet(report)
    finally:
        sinks.remove_own_folder(spark, folder)
