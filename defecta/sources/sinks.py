"""Writing day-partitioned Parquet tables: append, replace a day, replace a window.

A table is a Parquet folder, named by its path, or a catalog table, named without a slash.
Plain Parquet has no DELETE. A window is replaced in two steps: the days
that have new rows are overwritten with dynamic partition overwrite (Spark
stages the files and moves them in at job commit, so a failing query
leaves the table as it was), then the window's remaining days are cleared
by overwriting their partition with no rows. The swap is not atomic across
days; with one writer, rerunning the same replacement repairs a stop
between the steps.
"""

from __future__ import annotations

import contextlib
import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from defecta.functions.columns import date_lit
from defecta.session import work_folder


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return fs.exists(p)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this process created."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table with a declared schema; a table not written yet is empty."""
    if not (spark.catalog.tableExists(path) if _named(path) else path_exists(spark, path)):
        return spark.createDataFrame([], schema)
    df = spark.table(path) if _named(path) else spark.read.schema(schema).option("basePath", path).parquet(path)
    return _with_fields(df, schema)


def _with_fields(df: DataFrame, schema: T.StructType) -> DataFrame:
    """The columns of ``schema``, typed; those that ``df`` lacks are null."""
    return df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                       for f in schema.fields])


def _named(target: str) -> bool:
    """Whether a target is a catalog table's name rather than a path."""
    return "/" not in target


def _create_named(spark: SparkSession, name: str, schema: T.StructType, partition_by: str | None) -> None:
    """Create a catalog table, or add the columns that an existing one lacks."""
    columns = lambda fields: ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    parts = f"PARTITIONED BY (`{partition_by}`)" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns(schema.fields)}) USING parquet {parts}")
    new = [f for f in schema.fields if f.name not in spark.table(name).columns]
    if new:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({columns(new)})")


@contextlib.contextmanager
def _replacing_partitions(spark: SparkSession):
    """Overwrites of catalog tables replace only the partitions written; they heed no writer option for it."""
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def append_rows(df: DataFrame, target: str, partition_by: str | None = "ddate") -> int:
    """Append rows and return how many were written (counted while writing)."""
    if partition_by:  # few files a day, whatever the number of tasks
        df = df.hint("rebalance", partition_by)
    obs = Observation("append_rows")
    if _named(target):
        spark = df.sparkSession
        _create_named(spark, target, df.schema, partition_by)
        df = _with_fields(df, spark.table(target).schema)
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append")
    if _named(target):
        writer.insertInto(target)
        return int(obs.get.get("rows", 0))
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(target)
    return int(obs.get.get("rows", 0))


def _days(start: dt.date, end: dt.date) -> list[dt.date]:
    return [start + dt.timedelta(days=i) for i in range((end - start).days)]


def replace_window(spark: SparkSession, df: DataFrame, target: str, start: dt.date, end: dt.date,
                   schema: T.StructType, day_col: str = "ddate") -> int:
    """Make the days ``[start, end)`` of ``target`` hold exactly the rows of ``df``.

    Days outside the window are untouched; a window day without new rows
    ends up empty; an empty ``df`` clears the whole window. Rows of ``df``
    outside the window are rejected before anything changes. Returns the
    number of rows written.
    """
    return replace_days(spark, df, target, _days(start, end), schema, day_col)


def replace_days(spark: SparkSession, df: DataFrame, target: str, days: list[dt.date],
                 schema: T.StructType, day_col: str = "ddate", reads_target: bool = False) -> int:
    """Make each listed day of ``target`` hold exactly the rows of ``df`` for it.

    Dynamic partition overwrite writes every file under a job staging folder
    and moves the written days into place only when the job commits, so a
    failing query (or a row outside the listed days, which raises) leaves
    the table as it was. The row count and the days written are observed
    during that one write. When ``df`` reads ``target`` itself, the rows are
    staged in a folder of their own first.
    """
    inside = F.col(day_col).isin(*[date_lit(d) for d in days]) if days else F.lit(False)
    rows = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    rows = rows.withColumn(day_col, F.when(inside, F.col(day_col)).otherwise(
        F.raise_error(F.concat(F.lit("row outside the days being replaced: "),
                               F.coalesce(F.col(day_col).cast("string"), F.lit("NULL"))))).cast("date"))
    staging = work_folder(spark, "staging") if reads_target else None
    try:
        if staging:
            rows.write.mode("overwrite").partitionBy(day_col).parquet(staging)
            rows = read_table(spark, staging, schema)
        rows = rows.hint("rebalance", day_col)
        obs = Observation("replaced")
        counted = rows.observe(obs, F.count(F.lit(1)).alias("rows"), F.collect_set(day_col).alias("days"))
        if _named(target):
            _create_named(spark, target, schema, day_col)
            with _replacing_partitions(spark):
                _with_fields(counted, spark.table(target).schema).write.mode("overwrite").insertInto(target)
        else:
            (counted.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(day_col).parquet(target))
        stats = obs.get
        present = set(stats.get("days") or [])
        others = T.StructType([f for f in schema.fields if f.name != day_col])
        for day in days:
            if day in present:
                continue
            if _named(target):
                spark.sql(f"ALTER TABLE {target} DROP IF EXISTS PARTITION ({day_col} = DATE'{day.isoformat()}')")
            else:
                spark.createDataFrame([], others).write.mode("overwrite") \
                    .parquet(f"{target.rstrip('/')}/{day_col}={day.isoformat()}")
        return int(stats.get("rows", 0))
    finally:
        if staging:
            remove_own_folder(spark, staging)


def replace_day(spark: SparkSession, df: DataFrame, target: str, day: dt.date,
                schema: T.StructType, day_col: str = "ddate") -> int:
    """Replace one day's slice; a rerun with the same rows adds no duplicates."""
    return replace_window(spark, df, target, day, day + dt.timedelta(days=1), schema, day_col)
