"""Mix sources to target weights with a low-discrepancy schedule.

The schedule's slots are golden-ratio points. A point falls into one source's share of the
cumulative targets, so every stretch of the schedule holds each source in proportion. The
k-th slot of a source takes the k-th equal-token block of its shuffled documents; a source
wanted more than once is read again from its start.

Everything is DataFrame expressions. Only tables with one row per source or per slot are
ranked as a whole, and neither grows with the number of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from defecta.llm.common import small_side, with_running_total, word_count, written

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
SLOTS = 65_536
# Hash ranges that a source's shuffled documents are summed in, and slots ranked together.
DOCUMENT_BUCKETS = 1_024
SLOT_BUCKET = 256
CELLS = 1_024
GOLDEN = 0.6180339887498949


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per source: source_key, source_size, target.

    Sources in code-point order, null last, take ``weights`` in turn and share the corpus
    size by them. A target stops at ``max_repeats`` times the source's size; what it leaves
    is shared among the others by weight. Filling sources in order of capacity per unit of
    weight finds the level at which all targets add up to the corpus size.
    """
    by_source = sized.groupBy("source", "source_key").agg(F.sum("size").alias("source_size"))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
                          % len(weights) + 1)
    fill = Window.orderBy("room_per_weight", "source_key")
    everything = Window.partitionBy()
    so_far = fill.rowsBetween(Window.unboundedPreceding, 0)
    level = ((F.sum("source_size").over(everything) - (F.sum("room").over(so_far) - F.col("room")))
             / (F.sum("weight").over(everything) - (F.sum("weight").over(so_far) - F.col("weight"))))
    return (by_source.withColumn("weight", weight)
            .withColumn("room", F.col("source_size") * float(max_repeats))
            .withColumn("room_per_weight", F.col("room") / F.col("weight"))
            .withColumn("level", level)
            .withColumn("full", F.col("room_per_weight") <= F.col("level"))
            .withColumn("level", F.max(F.when(~F.col("full"), F.col("level"))).over(everything))
            .select("source_key", "source_size",
                    F.when(F.col("full"), F.col("room")).otherwise(F.col("level") * F.col("weight")).alias("target")))


def slot_schedule(targets: DataFrame, slots: int = SLOTS) -> DataFrame:
    """One row per slot: slot, source_key, rank (from 0 within the source).

    A source whose share falls between all points gets one slot after the last.
    """
    spark = targets.sparkSession
    order = Window.orderBy("source_key").rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("target").over(Window.partitionBy())
    shares = (targets.filter("target >= 1")
              .withColumn("high", F.sum("target").over(order) / total)
              .withColumn("low", F.coalesce(F.lag("high").over(Window.orderBy("source_key")), F.lit(0.0)))
              .withColumn("number", F.row_number().over(Window.orderBy("source_key")))
              .withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * CELLS), F.floor(F.col("high") * CELLS)))))
    points = (spark.range(slots).withColumnRenamed("id", "slot")
              .withColumn("point", ((F.col("slot") + 1) * GOLDEN) % 1.0)
              .withColumn("cell", F.floor(F.col("point") * CELLS)))
    hits = (points.join(shares, "cell").filter("point >= low and point < high")
            .select("slot", "source_key"))
    missed = (shares.select("source_key", "number").distinct().join(hits, "source_key", "left_anti")
              .select((F.col("number") + slots).alias("slot"), "source_key"))
    chosen = written(hits.unionByName(missed).withColumn("slot_bucket", F.floor(F.col("slot") / SLOT_BUCKET))
                     .withColumn("one", F.lit(1)), "slots")
    return (with_running_total(chosen, ["source_key"], "slot_bucket", ["slot"], "one", "rank")
            .select("slot", "source_key", "rank"))


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS,
                slots: int = SLOTS) -> DataFrame:
    """The mix as pieces of documents: one row per document and slot that takes from it.

    Columns: doc_id, row_id (unique per input row), size, source_size, target, slot,
    repeat (how often the source was read before), words (taken by this slot) and
    words_before (words of the document before them). A document the mix leaves out has one
    row with null slot and 0 words.

    Null text has size 0; null sources count as one source. Repeated rows are separate
    documents. An empty table gives no rows. Other columns are ignored. The order of
    documents depends only on their ids and sizes, so reruns agree.
    """
    shuffled = F.xxhash64(F.col("doc_id"))
    sized = written(
        documents.select("doc_id", "source", word_count(F.col("text")).alias("size"))
        .withColumn("source_key", F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")))
        .withColumn("shuffled", shuffled)
        .withColumn("bucket", F.shiftright("shuffled", 64 - DOCUMENT_BUCKETS.bit_length() + 1))
        .withColumn("row_id", F.monotonically_increasing_id()), "sized")
    targets = written(source_targets(sized, weights, max_repeats), "targets")
    schedule = written(slot_schedule(targets, slots), "schedule")
    per_source = written(targets.join(schedule.groupBy("source_key").agg(F.count("*").alias("blocks")), "source_key", "left"),
                         "per-source")

    placed = (with_running_total(sized, ["source_key"], "bucket", ["shuffled", "doc_id", "size", "row_id"],
                                 "size", "start")
              .join(small_side(per_source), "source_key"))
    # Position p of the source's endless stream lies in block floor(p * blocks / wanted), in whole numbers.
    wanted, blocks = F.floor("target"), F.coalesce("blocks", F.lit(0))
    repeats = F.filter(F.sequence(F.lit(0), F.lit(max_repeats - 1)),
                       lambda r: (F.col("size") > 0) & (F.col("start") + r * F.col("source_size") < wanted))
    pieces = (placed.withColumn("wanted", wanted).withColumn("blocks", blocks)
              .withColumn("repeat", F.explode_outer(repeats))
              .withColumn("first", F.col("start") + F.col("repeat") * F.col("source_size"))
              .withColumn("last", F.least(F.col("first") + F.col("size"), F.col("wanted")) - 1)
              .withColumn("rank", F.explode_outer(F.when(F.col("repeat").isNotNull(), F.sequence(
                  F.expr("first * blocks div wanted"), F.expr("last * blocks div wanted"))))))
    begin = F.greatest(F.col("first"), F.expr("(rank * wanted + blocks - 1) div blocks"))
    end = F.least(F.col("last") + 1, F.expr("((rank + 1) * wanted + blocks - 1) div blocks"))
    return (pieces.join(small_side(schedule), ["source_key", "rank"], "left")
            .select("doc_id", "row_id", "size", "source_size", "target", "slot", "repeat",
                    F.when(F.col("slot").isNotNull(), end - begin).otherwise(0).cast("long").alias("words"),
                    (begin - F.col("first")).alias("words_before")))


def taken_words(pieces: DataFrame) -> DataFrame:
    """One row per document: how many of its words the mix takes, repeats counted."""
    return (pieces.groupBy("row_id")
            .agg(*[F.first(c).alias(c) for c in ("doc_id", "size", "source_size", "target")],
                 F.sum("words").alias("taken"))
            .drop("row_id"))


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The documents of the mix, with their own columns, once for each time they are begun.

    A document whose first word the mix takes is kept whole. Rows that share a doc_id are
    repeated as the one of them that is begun most often.
    """
    times = (mix_sources(documents, **options).filter("words > 0 and words_before = 0")
             .groupBy("doc_id", "row_id").agg(F.count("*").alias("_times"))
             .groupBy(F.col("doc_id").alias("_mixed_id")).agg(F.max("_times").alias("_times")))
    whole = documents.select(F.struct("*").alias("_row"))  # whatever its columns are called
    return (whole.join(times, F.col("_row")["doc_id"].eqNullSafe(F.col("_mixed_id")))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times").cast("int"))))
            .select("_row.*"))
