"""Loading price workbooks and refreshing the mart table.

The daily run: list the drop folder, choose the newest pending workbook
once, decode its price sheet, replace the run date's price slice, record
the file in the archive ledger (only after the price write succeeded),
then rebuild the mart's trailing window whether or not a file was loaded.
A failed load raises before the ledger or the mart change.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from defecta import schemas
from defecta.config import DEFAULT_CONFIG, MartConfig
from defecta.functions.columns import archive_name
from defecta.operators import filters
from defecta.plans import mart
from defecta.session import work_folder
from defecta.sources import landing, sinks
from defecta.sources.tables import SourceTables, named_tables
from defecta.sources.xlsx import xlsx_scan

QTY = T.DecimalType(18, 4)


def price_cell(text_col: str, cfg: MartConfig = DEFAULT_CONFIG):
    """A price cell's number: the listed missing-value texts are NULL, other text must parse."""
    c = F.col(text_col)
    return F.when(c.isNull() | c.isin(*cfg.null_texts), F.lit(None)).otherwise(c).cast(QTY)


def decode_price_sheets(files: DataFrame, cfg: MartConfig = DEFAULT_CONFIG,
                        key: tuple[str, ...] = ("path",)) -> DataFrame:
    """Typed rows of the price sheet of each workbook, valid or not.

    ``key`` columns are carried along. A price that is neither a number nor a
    missing-value text fails the job, also on rows that the load would drop.
    """
    raw = xlsx_scan(files, cfg.sheet_name, {"item": cfg.header_item, "gross": cfg.header_gross,
                                            "net": cfg.header_net},
                    numbers=("gross", "net"), null_texts=cfg.null_texts, key=key)
    return raw.select(*key, "row_number", F.col("item").alias("item_code"),
                      price_cell("gross", cfg).alias("price_gross"),
                      price_cell("net", cfg).alias("price_net"))


def price_sheet_rejects(decoded: DataFrame) -> DataFrame:
    """Decoded rows the load drops, with the reason."""
    reason = (F.when(F.col("price_net").isNull(), F.lit("missing_net"))
              .when(F.col("item_code").isNull(), F.lit("missing_item")))
    return decoded.select("path", "row_number", reason.alias("reason")).where(F.col("reason").isNotNull())


def kept_rows(decoded: DataFrame) -> DataFrame:
    """The rows with an item and a net price; a missing gross price is 0."""
    kept = filters.drop_incomplete(decoded, ["price_net"])
    kept = filters.fill_missing(kept, {"price_gross": 0})
    return filters.drop_incomplete(kept, ["item_code"])


def clean_prices(decoded: DataFrame) -> DataFrame:
    """Kept rows, stamped with the time of their run (``run_ts``) and typed for the price table."""
    return filters.conform_columns(filters.stamp_load(kept_rows(decoded), "run_ts"), schemas.PURCHASE_PRICES)


@dataclass(frozen=True)
class LoadResult:
    path: str | None
    modification_time: dt.datetime | None
    length: int | None
    rows: int


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    return sinks.read_table(spark, path, schemas.ARCHIVE_LEDGER)


def choose_workbooks(files: DataFrame, ledger: DataFrame, run_date: dt.date, cfg: MartConfig = DEFAULT_CONFIG,
                     count: int = 1) -> list[Row]:
    """The newest pending workbooks, at most ``count``, as Rows (path, modificationTime, length)."""
    return landing.latest_file(landing.pending_workbooks(files, ledger, run_date, cfg), count).collect()


def choose_workbook(files: DataFrame, ledger: DataFrame, run_date: dt.date,
                    cfg: MartConfig = DEFAULT_CONFIG):
    """The newest pending workbook as a Row (path, modificationTime, length), or None."""
    rows = choose_workbooks(files, ledger, run_date, cfg)
    return rows[0] if rows else None


# A chosen workbook and the time of the run that loads it.
Run = tuple[Row, dt.datetime]


def _chosen_rows(files: DataFrame, runs: list[Run]) -> DataFrame:
    """The listing rows of the chosen files with their ``run_ts``; a path occurs once in a folder listing."""
    times = files.sparkSession.createDataFrame([(chosen["path"], run_ts) for chosen, run_ts in runs],
                                               "path string, run_ts timestamp_ntz")
    return files.where(F.col("path").isin([chosen["path"] for chosen, _ in runs])).join(F.broadcast(times), "path")


def load_workbooks(spark: SparkSession, files: DataFrame, runs: list[Run], price_table: str,
                   cfg: MartConfig = DEFAULT_CONFIG) -> list[int]:
    """Replace the day of each run in the price table by its workbook's prices; the rows of each.

    All workbooks are decoded first, once and side by side, so a bad one leaves the table as it was.
    A sheet with no data row fails before any cleaning; a sheet whose rows
    are all dropped still clears the day.
    """
    staging = work_folder(spark, "decoded")
    try:
        decode_price_sheets(_chosen_rows(files, runs), cfg, key=("path", "run_ts")).write.parquet(staging)
        decoded = spark.read.parquet(staging)
        seen = {r[0] for r in decoded.select("path").distinct().collect()}
        for chosen, _ in runs:
            if chosen["path"] not in seen:
                filters.require_rows(decoded.where(F.col("path") == chosen["path"]), chosen["path"])
        kept = {r[0]: r[1] for r in kept_rows(decoded).groupBy("path").count().collect()}
        sinks.replace_days(spark, clean_prices(decoded), price_table, [run_ts.date() for _, run_ts in runs],
                           schemas.PURCHASE_PRICES)
        return [kept.get(chosen["path"], 0) for chosen, _ in runs]
    finally:
        sinks.remove_own_folder(spark, staging)


def load_prices(spark: SparkSession, files: DataFrame, chosen, price_table: str,
                run_ts: dt.datetime, cfg: MartConfig = DEFAULT_CONFIG) -> int:
    """Decode the chosen workbook and replace day date(run_ts) of the price table."""
    return load_workbooks(spark, files, [(chosen, run_ts)], price_table, cfg)[0]


def ledger_entries(files: DataFrame, runs: list[Run], cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """The ledger rows of loaded files: their bytes, run dates and archive names."""
    return _chosen_rows(files, runs).select(
        *[F.col(c) for c in ("path", "modificationTime", "length", "content")],
        F.to_date("run_ts").alias("run_date"), archive_name(F.col("path"), F.col("run_ts"), cfg).alias("archive_name"))


def ledger_entry(files: DataFrame, chosen, run_ts: dt.datetime, cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """The ledger row of one loaded file."""
    return ledger_entries(files, [(chosen, run_ts)], cfg)


def record_in_ledger(spark: SparkSession, entry: DataFrame, ledger_path: str) -> int:
    """Append ledger rows not already recorded for the same file and run date."""
    key = [*landing.FILE_KEY, "run_date"]
    existing = read_ledger(spark, ledger_path).select(*key)
    new = entry.join(existing, key, "left_anti")
    return sinks.append_rows(new, ledger_path, partition_by=None)


def price_load(spark: SparkSession, files: DataFrame, ledger_path: str, price_table: str,
               run_ts: dt.datetime, cfg: MartConfig = DEFAULT_CONFIG, record: bool = True) -> LoadResult:
    """Load the newest pending workbook for the run, then record it in the ledger."""
    chosen = choose_workbook(files, read_ledger(spark, ledger_path), run_ts.date(), cfg)
    if chosen is None:
        return LoadResult(None, None, None, 0)
    return load_runs(spark, files, [(chosen, run_ts)], ledger_path, price_table, cfg, record)[0]


def load_runs(spark: SparkSession, files: DataFrame, runs: list[Run], ledger_path: str, price_table: str,
              cfg: MartConfig = DEFAULT_CONFIG, record: bool = True) -> list[LoadResult]:
    """Load chosen workbooks, each under its own run date, then record them in the ledger."""
    rows = load_workbooks(spark, files, runs, price_table, cfg)
    if record:
        record_in_ledger(spark, ledger_entries(files, runs, cfg), ledger_path)
    return [LoadResult(chosen["path"], chosen["modificationTime"], chosen["length"], n)
            for (chosen, _), n in zip(runs, rows)]


def read_mart(spark: SparkSession, path: str) -> DataFrame:
    return sinks.read_table(spark, path, schemas.SHORTAGE_MART)


def refresh_mart(spark: SparkSession, tables: SourceTables, mart_table: str, run_date: dt.date,
                 cfg: MartConfig = DEFAULT_CONFIG) -> int:
    """Rebuild the mart table's window for ``run_date``; older days stay as they were."""
    start, end = mart.refresh_window(run_date, cfg)
    rows = mart.shortage_mart(tables, start, end, cfg)
    return sinks.replace_window(spark, rows, mart_table, start, end, schemas.SHORTAGE_MART)


RUN_LOG = T.StructType([T.StructField("run_date", T.DateType()),
                        T.StructField("mart_rows", T.LongType())])


def mart_backfill(spark: SparkSession, tables: SourceTables, mart_table: str, run_log: str,
                  first_run: dt.date, last_run: dt.date, cfg: MartConfig = DEFAULT_CONFIG) -> list[dt.date]:
    """One refresh per run date from ``first_run`` to ``last_run``, in date order.

    Each completed run date is appended to ``run_log`` after its refresh, so
    a stopped backfill resumes with the run dates not completed, wherever
    in the range they lie.
    A day's rows do not depend on which run computes them, so the rows of
    all remaining windows are computed once, in one job, into a staging
    table; each run then replaces its window from there (reading only its
    days), instead of recomputing every day three times.
    Returns the run dates refreshed by this call.
    """
    done = {r[0] for r in sinks.read_table(spark, run_log, RUN_LOG).where(
        F.col("run_date").between(F.lit(first_run), F.lit(last_run))).select("run_date").distinct().collect()}
    span = [first_run + dt.timedelta(days=i) for i in range((last_run - first_run).days + 1)]
    left = [day for day in span if day not in done]
    if not left:
        return []
    span_start, _ = mart.refresh_window(left[0], cfg)
    staging = work_folder(spark, "backfill")
    try:
        rows = mart.shortage_mart(tables, span_start, last_run, cfg)
        rows.hint("rebalance", "ddate").write.mode("overwrite").partitionBy("ddate").parquet(staging)
        staged = read_mart(spark, staging)
        for day in left:
            start, end = mart.refresh_window(day, cfg)
            window = staged.where((F.col("ddate") >= F.lit(start)) & (F.col("ddate") < F.lit(end)))
            n = sinks.replace_window(spark, window, mart_table, start, end, schemas.SHORTAGE_MART)
            sinks.append_rows(spark.createDataFrame([(day, n)], RUN_LOG), run_log, partition_by=None)
        return left
    finally:
        sinks.remove_own_folder(spark, staging)


@dataclass(frozen=True)
class RunPaths:
    """Tables a daily run reads and writes."""

    price_table: str
    ledger: str
    mart_table: str


DAILY_RUN = T.StructType([
    T.StructField("run_date", T.DateType()),
    T.StructField("loaded_path", T.StringType()),
    T.StructField("price_rows", T.LongType()),
    T.StructField("mart_rows", T.LongType()),
])


def daily_run(spark: SparkSession, tables: SourceTables, files: DataFrame, paths: RunPaths,
              run_ts: dt.datetime, cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Load a pending workbook if there is one, record it, then refresh the mart window.

    The workbook is resolved once. The refresh reads the price table the
    load wrote; prices loaded now are dated the run date and so do not
    reach this run's window. Returns the run's one-row summary.
    """
    loaded = price_load(spark, files, paths.ledger, paths.price_table, run_ts, cfg)
    prices = sinks.read_table(spark, paths.price_table, schemas.PURCHASE_PRICES)
    mart_rows = refresh_mart(spark, tables.with_prices(prices), paths.mart_table, run_ts.date(), cfg)
    return spark.createDataFrame([(run_ts.date(), loaded.path, loaded.rows, mart_rows)], DAILY_RUN)


def deployed_runs(spark: SparkSession, database: str, folder: str, paths: RunPaths, run_times: list[dt.datetime],
                  cfg: MartConfig = DEFAULT_CONFIG) -> list[DataFrame]:
    """Daily runs over catalog tables and a real drop folder, given by their names alone.

    Source tables, the folder's listing and the tables that carry over are opened anew for each
    run, as separate runs would. ``paths`` may hold catalog names. Returns the runs' summaries; a failed load ends
    the series before its refresh.
    """
    cfg = replace(cfg, landing_folder=folder)
    return [daily_run(spark, named_tables(spark, database), landing.landing_scan(spark, folder), paths, run_ts, cfg)
            for run_ts in run_times]


def price_backlog_drain(spark: SparkSession, files: DataFrame, paths: RunPaths, first_run_ts: dt.datetime,
                        cfg: MartConfig = DEFAULT_CONFIG, at_once: int = 100) -> list[LoadResult]:
    """Daily loads from ``first_run_ts`` on, one day apart, until nothing is pending.

    The ledger carries over, so run i loads the i-th newest pending workbook
    under its own run date. ``files`` is one listing, so the loop ends.
    Up to ``at_once`` runs share their jobs, which decode the workbooks side by side. If one of these
    fails, they are repeated one by one, so those before a bad workbook are loaded.
    """
    recorded = read_ledger(spark, paths.ledger).agg(F.max("run_date")).first()[0]
    results, run_ts = [], first_run_ts
    while True:
        # A run may load again what it recorded itself, so runs that the ledger may know go one by one.
        known = recorded is not None and run_ts.date() <= recorded
        chosen = choose_workbooks(files, read_ledger(spark, paths.ledger), run_ts.date(), cfg, 1 if known else at_once)
        if not chosen:
            return results
        runs = [(row, run_ts + dt.timedelta(days=i)) for i, row in enumerate(chosen)]
        try:
            results += load_runs(spark, files, runs, paths.ledger, paths.price_table, cfg)
        except Exception:
            if len(runs) == 1:
                raise
            at_once = 1
            continue
        run_ts += dt.timedelta(days=len(runs))


DRAIN_REPORT = "run_date date, file_name string"


def drain_report(spark: SparkSession, results: list[LoadResult], price_table: str,
                 first_run_ts: dt.datetime) -> DataFrame:
    """One row per run of a backlog drain: run_date, file_name, price_rows and net_total."""
    runs = spark.createDataFrame([(first_run_ts.date() + dt.timedelta(days=i), r.path.rsplit("/", 1)[-1])
                                  for i, r in enumerate(results)], DRAIN_REPORT)
    days = (sinks.read_table(spark, price_table, schemas.PURCHASE_PRICES).groupBy(F.col("ddate").alias("run_date"))
            .agg(F.count("*").alias("price_rows"), F.sum("price_net").alias("net_total")))
    return runs.join(days, "run_date", "left").select(
        "run_date", "file_name", F.coalesce("price_rows", F.lit(0)).cast("bigint").alias("price_rows"),
        F.coalesce("net_total", F.lit(0)).cast("decimal(38,4)").alias("net_total"))


LEDGER_AUDIT = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("decoded_rows", T.LongType()),
    T.StructField("kept_rows", T.LongType()),
    T.StructField("loaded_rows", T.LongType()),
    T.StructField("matches", T.BooleanType()),
])


def ledger_audit(ledger: DataFrame, price_table: DataFrame, cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Re-decode every archived workbook and compare its kept rows with the price table's day.

    Both sides become multisets of (item_code, price_gross, price_net) with
    counts; a ledger entry matches when its day's multiset equals its sheet's.
    They are counted together, so each workbook is decoded once.
    """
    key, value = ["path", "run_date"], ["item_code", "price_gross", "price_net"]
    is_kept = F.col("price_net").isNotNull() & F.col("item_code").isNotNull()
    gross = F.coalesce(F.col("price_gross"), F.lit(0).cast(QTY)).alias("price_gross")
    one, none = F.lit(1), F.lit(0)
    sheets = decode_price_sheets(ledger.select(*key, "content"), cfg, key=key).select(
        *key, "item_code", gross, "price_net", one.alias("decoded"), F.when(is_kept, 1).otherwise(0).alias("kept"), none.alias("loaded"))
    entries = ledger.select(*key).distinct()
    days = price_table.select(F.col("ddate").alias("run_date"), *value).join(entries, "run_date").select(
        *key, *value, none.alias("decoded"), none.alias("kept"), one.alias("loaded"))
    empty = entries.select("*", none.alias("decoded"), none.alias("kept"), none.alias("loaded"))
    counts = ["decoded", "kept", "loaded"]
    rows = sheets.unionByName(days).unionByName(empty, allowMissingColumns=True)
    total = lambda name: F.sum(name).cast("bigint").alias(f"{name}_rows")
    return (rows.groupBy(*key, *value).agg(*[F.sum(c).alias(c) for c in counts])
            .groupBy(*key).agg(*map(total, counts), F.every(F.col("kept") == F.col("loaded")).alias("matches")))
