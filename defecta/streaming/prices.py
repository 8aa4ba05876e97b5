"""Upserting the purchase-price feed into a current-price table, one row per item.

The table is split into buckets by a hash of the item. A micro-batch is reduced to the best
row per item and compared with the table; only buckets in which a row wins are written again.
"Best" is the greatest (ddate, load_ts, price_net, price_gross), so an older row never
replaces a newer one whatever the arrival order, and replaying a batch (after a restart, or the
whole stream from the start) changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from defecta import schemas
from defecta.operators.ordering import order_history
from defecta.plans.prices import current_price_table
from defecta.session import work_folder
from defecta.sources import sinks
from defecta.streaming.stock import feed_reader

# A table keeps the number of buckets that it began with.
BUCKETS = 64

CURRENT_PRICES = T.StructType([
    T.StructField("item_code", T.StringType()),
    T.StructField("ddate", T.DateType()),
    T.StructField("load_ts", T.TimestampNTZType()),
    T.StructField("price_net", T.DecimalType(18, 4)),
    T.StructField("price_gross", T.DecimalType(18, 4)),
])


_BUCKETED = T.StructType([*CURRENT_PRICES.fields, T.StructField("bucket", T.IntegerType())])


def read_current_prices(spark: SparkSession, table: str) -> DataFrame:
    return sinks.read_table(spark, table, CURRENT_PRICES)


def merge_prices(spark: SparkSession, rows: DataFrame, table: str) -> list[int]:
    """Put newer prices into the table and return the buckets written."""
    names = CURRENT_PRICES.fieldNames()
    rank = lambda side: F.struct(*[F.col(f"{side}.{c}") for c in names[1:]])
    staging = work_folder(spark, "price-batch")
    try:
        bucket = F.pmod(F.xxhash64("item_code"), F.lit(BUCKETS)).cast("int").alias("bucket")
        current_price_table(rows).select(*names, bucket).write.parquet(f"{staging}/new")
        new, table_rows = spark.read.schema(_BUCKETED).parquet(f"{staging}/new"), sinks.read_table(spark, table, _BUCKETED)
        better = new.alias("new").join(table_rows.alias("old"), ["bucket", "item_code"], "left").filter(
            F.col("old.ddate").isNull() | (rank("new") > rank("old")))
        buckets = sorted(r[0] for r in better.select("bucket").distinct().collect())
        if not buckets:
            return []
        touched = F.col("bucket").isin(buckets)
        merged = current_price_table(table_rows.filter(touched).unionByName(new.filter(touched)).select(*names)).select(*names, bucket)
        # The rows come from the table itself, so they are complete elsewhere before it changes.
        order_history(merged, ["bucket"], "item_code").write.parquet(f"{staging}/merged")
        (spark.read.schema(_BUCKETED).parquet(f"{staging}/merged").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(table))
        return buckets
    finally:
        sinks.remove_own_folder(spark, staging)


def price_stream_upsert(spark: SparkSession, source: str, table: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, file_glob: str | None = None) -> DataFrame:
    """Stream the price feed (a folder of Parquet files) into ``table`` until drained; return the current prices."""
    feed = feed_reader(spark, schemas.PURCHASE_PRICES, file_glob, max_files_per_trigger).parquet(source)
    query = (feed.writeStream.foreachBatch(lambda batch, _: merge_prices(spark, batch, table) and None)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return read_current_prices(spark, table)
