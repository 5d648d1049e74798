"""Mixing sources to target weights by systematic sampling.

Each source gets a target share of the words. Within a source, documents are laid end to
end, each as long as its expected number of copies; one random offset then sets marks a
whole copy apart, and a document is taken once for every mark that falls on it. Documents
lie in order of size, so every size is taken at the same rate and the words taken come
close to the target.

The prefix sum is two-level: blocks of documents of like size are counted and summed up
per source, and documents are numbered within their block, so no task sorts a whole source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WEIGHTS = (3.0, 1.0, 2.0)
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Return (source, source_size, target) for (source, source_size).

    Sources in code-point order, null last, take ``weights`` in turn and split ``share`` times
    all words by them. No target exceeds ``most`` times its source; what is above is shared
    among the others by weight again. Sources fill up in the order of size over weight, so
    running sums give the level at which the rest is shared.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(order) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place + 1)
    room = F.col("source_size") * F.lit(float(most))
    by_fill = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(1))
    filled = F.coalesce(F.sum("room").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * share - filled) / left
    levels = (sizes.withColumn("weight", weight).withColumn("room", room).withColumn("level", level)
              .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("room"), F.col("level")))
                          .over(everything)))
    return levels.select("source", "source_size", F.least(
        F.col("room"), F.coalesce(F.col("level") * F.col("weight"), F.col("room"))).alias("target"))


def mix_sources(docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id",
                weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0,
                seed: int = 17, slots: int = 64, to: str = "mix") -> DataFrame:
    """``docs`` with the struct column ``to`` (size, source_size, target, copies), which replaces
    one of that name.

    ``size`` is the number of words, 0 for null text; ``copies`` says how often the mix takes
    the row, at most ``most`` rounded up. Reruns over the same rows agree: the order and the
    offset depend on values and ``seed`` only. Equal rows may get different numbers of copies.
    """
    label = F.col(source)
    size = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")
    block = F.struct(F.coalesce(label, F.lit("")).alias("name"), label.isNull().alias("unnamed"),
                     F.floor(8 * F.log2(size + 1)).alias("magnitude"),
                     F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(slots)).alias("slot"))
    blocks = (docs.select(label.alias("source"), size.alias("size"), block.alias("_mix_block")).groupBy("source", "_mix_block")
              .agg(F.count(F.lit(1)).alias("rows"), F.sum("size").alias("words")))
    targets = source_targets(blocks.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most)
    before = Window.partitionBy("source").orderBy("_mix_block").rowsBetween(Window.unboundedPreceding, -1)
    numbered = blocks.withColumn("first", F.coalesce(F.sum("rows").over(before), F.lit(0)))
    offset = F.pmod(F.xxhash64("t.source", F.lit(seed)), F.lit(1 << 20)) / float(1 << 20)
    plan = (numbered.alias("b").join(targets.alias("t"), F.col("b.source").eqNullSafe(F.col("t.source")))
            .select("_mix_block", F.struct("first", "source_size", "target", offset.alias("offset"), F.when(
                F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("rate"))
                .alias("_mix_plan")))
    nth = F.row_number().over(Window.partitionBy("_mix_block").orderBy(
        "_mix_size", F.xxhash64(F.col(key), F.lit(seed)), F.col(key)))
    of = F.col("_mix_plan")
    start = (of["first"] + F.col("_mix_nth") - 1) * of["rate"] + of["offset"]
    end = (of["first"] + F.col("_mix_nth")) * of["rate"] + of["offset"]
    mix = F.struct(F.col("_mix_size").alias("size"), of["source_size"].alias("source_size"),
                   of["target"].alias("target"), (F.floor(end) - F.floor(start)).cast("long").alias("copies"))
    return (docs.withColumn("_mix_size", size).withColumn("_mix_block", block).join(plan, "_mix_block")
            .withColumn("_mix_nth", nth)
            .select(*[c for c in docs.columns if c.lower() != to.lower()], mix.alias(to)))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes, with its source's size and target."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    sized = mix_sources(docs)
    return sized.select("doc_id", "mix.size", "mix.source_size", "mix.target",
                        (F.col("mix.copies") * F.col("mix.size")).alias("taken"))
