"""Helpers that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from defecta.session import work_folder

# A word is a run of characters other than ASCII white space. ``bytes.split()`` cuts at
# exactly these six characters, so Python tasks and SQL expressions agree on words.
WORD = r"[^\x20\x09-\x0D]+"

# Rows of a few numbers each that a join may broadcast: some tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared work folder and read it back.

    This cuts the lineage with files that outlive executors, and lets several later
    steps read one result instead of computing it again.
    """
    path = work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(rows: DataFrame, most: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark a narrow written table for broadcast if it has at most ``most`` rows.

    This spares a large other side, such as the texts, its shuffle. Above that, Spark joins
    both sides by a shuffle.
    """
    return F.broadcast(rows) if rows.count() <= most else rows


def id_remainder(doc_id: Column, modulus: int) -> Column:
    """crc32 of the id's decimal text, modulo ``modulus``: a stable fold number."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % modulus


def word_count(text: Column) -> Column:
    """Number of words in a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def with_running_total(rows: DataFrame, keys: list[str], bucket: str, order: list[str],
                       value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before this one within ``keys``.

    ``bucket`` must rise with the order, so that a large group is summed in many tasks:
    first within each bucket, then over the buckets' totals. ``rows`` is read twice.
    Keys must not be null.
    """
    inner = Window.partitionBy(*keys, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    outer = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, 0)
    before = (rows.groupBy(*keys, bucket).agg(F.sum(value).alias("_bucket_total"))
              .select(*keys, bucket, (F.sum("_bucket_total").over(outer) - F.col("_bucket_total")).alias("_before")))
    return (rows.withColumn(name, F.sum(value).over(inner) - F.col(value))
            .join(before, [*keys, bucket])
            .withColumn(name, F.col(name) + F.col("_before"))
            .drop("_before"))


def finite(vector: Column) -> Column:
    """Whether an array of doubles is present, not empty and without null, NaN or infinite entries."""
    return F.coalesce(F.size(vector) > 0, F.lit(False)) & F.coalesce(F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def fingerprint(value: Column) -> list[Column]:
    """Two hashes, 128 bits together, that stand for a long text or array in joins."""
    return [F.xxhash64(value).alias("key_1"), F.xxhash64(F.lit("second"), value).alias("key_2")]


def join_copies(rows: DataFrame, groups: DataFrame, counts: DataFrame, spread: str, parts: int = 64) -> DataFrame:
    """Join each row to the one row of ``groups`` with its ``fingerprint``.

    ``counts`` has the groups' keys and ``copies``, the number of rows in each. A group with
    over 1/``parts`` of all rows (there are fewer than ``parts`` such groups) is joined in
    several tasks, among which its rows are dealt by a hash of the column ``spread``.
    """
    keys = ["key_1", "key_2"]
    share = max((counts.agg(F.sum("copies")).first()[0] or 0) / parts, 1)
    large = F.broadcast(counts.filter(F.col("copies") > share)
                        .select(*keys, F.ceil(F.col("copies") / share).cast("int").alias("_parts")))
    split = F.coalesce("_parts", F.lit(1))
    dealt = rows.join(large, keys, "left").withColumn("_part", F.pmod(F.xxhash64(spread), split).cast("int")).drop("_parts")
    each = groups.join(large, keys, "left").withColumn("_part", F.explode(F.sequence(F.lit(0), split - 1))).drop("_parts")
    return dealt.join(each, [*keys, "_part"]).drop("_part")
