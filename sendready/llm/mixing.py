"""Mix sources to target weights by systematic sampling.

Every source gets a target size; a document's expected number of copies is its source's
target over the source's size.  Expected copies are summed along the source's documents,
smallest first, one random offset is added, and a document is taken once for every whole
number its own stretch crosses.  Sorting by size keeps what is taken within about one
document of the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sendready.llm.row_keys import free_name


def cycled_weights(sizes: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Add ``weight`` to a table of one row per source: sources in code-point order, the
    missing one last, take the weights of ``cycle`` in turn."""
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    return sizes.withColumn("weight", F.get(weights, (turn % len(cycle)).cast("int")))


def source_targets(sizes: DataFrame, share: float = 1.0, max_repeats: float = 3.0) -> DataFrame:
    """Add ``target`` to (source, source_size, weight), one row per source.

    ``share`` of the total size is dealt by weight.  No target exceeds ``max_repeats`` times
    its source's size; what is cut off goes to the other sources by weight until none is
    above.  Sorted by how soon a source fills up, the full ones are a prefix, so one pass of
    running sums finds them.  A source without size or weight gets 0.
    """
    cap = F.col("source_size") * float(max_repeats)
    by_fill = Window.orderBy((cap / F.when(F.col("weight") > 0, F.col("weight"))).asc_nulls_last(), "source")
    before, whole = by_fill.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    total = F.sum("source_size").over(whole) * float(share)

    def dealt(taken: Column, weights: Column) -> Column:
        return F.try_divide(total - F.coalesce(taken, F.lit(0.0)), weights)

    left = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    full = F.coalesce(dealt(F.sum(cap).over(before), left) * F.col("weight") >= cap, F.lit(False))
    marked = sizes.withColumn("full", full)
    level = dealt(F.sum(F.when(F.col("full"), cap)).over(whole),
                  F.sum(F.when(~F.col("full"), F.col("weight"))).over(whole))
    target = F.when(F.col("full"), cap).otherwise(F.coalesce(level * F.col("weight"), F.lit(0.0)))
    return marked.withColumn("target", F.least(target, cap)).drop("full")


def systematic_sample(docs: DataFrame, targets: DataFrame, seed: int = 17) -> DataFrame:
    """Decide how often each document is taken.

    ``docs`` has doc_id, source and size; ``targets`` has source, source_size and target.
    Returns doc_id, source, size, source_size, target, copies and ``rows`` (how many input
    rows are equal in doc_id, source and size: they share one decision).  Missing ids and
    sources are values like any other.  The same rows give the same sample.

    Documents are range-partitioned by source and size, so a source that holds a large part
    of them spreads over many partitions; only counts per partition and source are summed
    across partitions.
    """
    source_key = F.struct(F.col("source").isNull().alias("none"), F.coalesce("source", F.lit("")).alias("name"))
    ranked = (docs.groupBy("doc_id", "source", "size").agg(F.count(F.lit(1)).alias("rows"))
              .withColumn("key", source_key).withColumn("tie", F.xxhash64("doc_id", F.lit(seed)))
              .repartitionByRange("key", "size", "tie", "doc_id")
              .withColumn("part", F.spark_partition_id()).checkpoint())
    counts = ranked.groupBy("part", "key").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (counts.withColumn("start", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
              .join(targets.select(source_key.alias("key"), "source_size", "target"), "key")
              .drop("n"))
    place = F.row_number().over(Window.partitionBy("part", "key").orderBy("size", "tie", "doc_id"))
    rate = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    offset = F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    end = F.col("start") + F.col("place")
    copies = F.floor(end * rate + offset) - F.floor((end - 1) * rate + offset)
    return (ranked.withColumn("place", place).join(starts, ["part", "key"])
            .select("doc_id", "source", "size", "source_size", "target",
                    copies.cast("int").alias("copies"), "rows"))


def mix_sources(docs: DataFrame, cycle: tuple[float, ...] = (5, 2, 1), share: float = 1.0,
                max_repeats: float = 3.0, seed: int = 17) -> DataFrame:
    """Size every source of (doc_id, source, size), set its target and sample it."""
    docs = docs.select("doc_id", "source", "size")
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(cycled_weights(sizes, cycle), share, max_repeats)
    return systematic_sample(docs, targets, seed)


def take_copies(docs: DataFrame, mixed: DataFrame, size: Column) -> DataFrame:
    """The rows of ``docs``, each as often as ``mixed`` says; ``size`` is what it was sized by."""
    mix = free_name(docs, "mix")
    plan = mixed.where(F.col("copies") > 0).select(F.struct("doc_id", "source", "size", "copies").alias(mix))
    same = (docs["doc_id"].eqNullSafe(F.col(f"{mix}.doc_id")) & docs["source"].eqNullSafe(F.col(f"{mix}.source"))
            & (size == F.col(f"{mix}.size")))
    return (docs.join(plan, same).withColumn(mix, F.explode(F.sequence(F.lit(1), F.col(f"{mix}.copies"))))
            .select(*[F.col(f"`{c}`") for c in docs.columns]))
