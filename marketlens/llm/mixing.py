"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in a fixed random order, served up to
``MAX_REPEATS`` times over.  A document's virtual time is the number of words
its source has served when half of the document is done, divided by the
source's target.  All documents of all sources are sorted by virtual time, and
the mix takes them in that order until the budget of words is spent.  Sources
reach their targets together, at virtual time 1.

Running totals come from two levels of sums: per range of the order, then
inside each range.  A source that holds most of the corpus is therefore spread
over many tasks, and the number of ranges does not change the order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.columns import free_name
from marketlens.session import ensure_checkpoint_dir

#: Weights given to the sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
WORDS = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``(source, source_size, target)`` from one row ``(source, source_size)`` per source.

    Sources share the total size by weight.  No target exceeds ``max_repeats``
    times the source's size; what is cut goes to the others by weight.  The
    windows run over one row per source, never over documents.
    """
    order = Window.orderBy(F.asc_nulls_last("source"))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1)
    everything = Window.partitionBy()
    filled = Window.orderBy("fill", F.asc_nulls_last("source"))
    before, onward = filled.rowsBetween(Window.unboundedPreceding, -1), filled.rowsBetween(0, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0)))
             / F.sum("weight").over(onward))
    return (sizes.withColumn("weight", weight).withColumn("most", F.col("source_size") * max_repeats)
            .withColumn("fill", F.col("most") / F.col("weight")).withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("fill") >= F.col("level"), F.col("level"))).over(everything))
            .select("source", "source_size",
                    F.coalesce(F.least(F.col("most").cast("double"), F.col("level") * F.col("weight")),
                               F.col("most").cast("double")).alias("target")))


def mixing_plan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                seed: int = 17) -> DataFrame:
    """How often and when the mix takes each document: ``(id, size, source_size, target, copies, times)``.

    ``size`` counts the words of the text, zero for a null or blank one, and
    ``times`` holds the virtual time of each copy.  Documents are taken whole;
    the last one is taken when more than half of it fits the budget, which is
    the sum of all targets.  The order depends only on ids, sizes and ``seed``.  A
    null source is a source of its own, and documents without words are never taken.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    place = F.xxhash64(F.lit(seed), F.col(id_col).cast("long"))
    # Ranges of the place, so that the order of ranges is the order of places whatever their number.
    slice_ = F.shiftright((F.shiftright(place, 32) + F.lit(1 << 31)) * F.lit(8 * parts), 32)
    sized = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"), F.col(source_col).cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col).cast("string"), F.lit(WORDS)), F.lit(0)).cast("long").alias("size"),
        place.alias("place"), slice_.alias("slice")).checkpoint()
    per_slice = sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    targets = source_targets(per_slice.groupBy("source").agg(F.sum("slice_size").alias("source_size"))).checkpoint()
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_slice.select(F.col("source").alias("of"), F.col("slice").alias("at"),
                              F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)).alias("start"))
    inside = Window.partitionBy("source", "slice").orderBy("place", "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    served = (sized.withColumn("within", F.sum("size").over(inside))
              .join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("at")))
              .select("row", "id", "source", "size", (F.col("start") + F.col("within")).alias("served")))
    # The round after the one in which a source reaches its target starts at time 1 or later.
    rounds = F.coalesce(F.least(F.lit(MAX_REPEATS), F.ceil(F.try_divide("target", "source_size")) + 1), F.lit(1)).cast("int")
    time = F.try_divide((F.col("round") - 1) * F.col("source_size") + F.col("served") - F.col("size") / 2, F.col("target"))
    queue = (served.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
             .select("row", "id", "size", "source_size", "target", "served", F.explode(F.sequence(F.lit(1), rounds)).alias("round"))
             .select("row", "id", "size", "source_size", "target", F.coalesce(time, F.lit(0.0)).alias("time")))
    ranged = queue.repartitionByRange(parts, "time", "id", "size", "row").withColumn("range", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)       # over one row per range
    offsets = (ranged.groupBy("range").agg(F.sum("size").alias("range_size"))
               .select("range", F.coalesce(F.sum("range_size").over(before), F.lit(0)).alias("before")))
    so_far = F.sum("size").over(Window.partitionBy("range").orderBy("time", "id", "size", "row").rowsBetween(Window.unboundedPreceding, 0))
    budget = targets.agg(F.sum("target")).scalar()
    fits = (F.col("size") > 0) & (F.col("before") + F.col("so_far") - F.col("size") / 2 <= budget)
    return (ranged.withColumn("so_far", so_far).join(F.broadcast(offsets), "range")
            .groupBy("row", "id", "size", "source_size", "target").agg(F.sort_array(F.collect_list(F.when(fits, F.col("time")))).alias("times"))
            .select("id", "size", "source_size", "target", F.size("times").alias("copies"), "times"))


def mix_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, sorted by virtual time.

    All columns of ``docs`` are kept; ``mix_round`` and ``mix_time`` are added,
    with underscores behind their names where ``docs`` has such columns.
    Documents without words, or without an id, take no part.  Ids should be
    unique; rows that repeat an id are each taken as often as that id is.
    """
    taken_id, times, number, time = (free_name(docs, n) for n in ("mix_id", "mix_times", "mix_round", "mix_time"))
    plan = mixing_plan(docs, id_col, text_col, source_col).where("copies > 0")
    turns = plan.groupBy(F.col("id").alias(taken_id)).agg(F.max("times").alias(times))
    taken = docs.join(turns, F.col(id_col) == F.col(taken_id))
    copies = taken.select(*[F.col(f"`{c}`") for c in docs.columns], F.posexplode(times).alias(number, time))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (copies.withColumn(number, F.col(number) + 1)
            .repartitionByRange(parts, time, id_col).sortWithinPartitions(time, id_col))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix takes in which every source reaches its target weight."""
    plan = mixing_plan(spark.read.parquet(f"{root}/documents.parquet"))
    return plan.select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                       (F.col("copies") * F.col("size")).alias("taken"))
