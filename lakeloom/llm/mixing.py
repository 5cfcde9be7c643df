"""Mixing sources to target weights by capped water-filling.

Each source has a weight, and a cap: no source is repeated more than so many
times.  Targets rise in proportion to the weights until a source meets its cap;
what it leaves goes to the others, again by weight.  A source's target then
says how often its documents are taken: all of them so many whole times, and a
seeded sample of them once more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeloom.context import read_table, stored
from lakeloom.llm.words import word_count

MAX_EPOCHS = 3
SEED = 17
#: Draws are first counted in 2**12 ranges a source; only the decisive range is sorted.
RANGE_BITS = 12


def draw(seed: int = SEED) -> Column:
    """A document's seeded draw, the same in every run and every file layout."""
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def rotating_weights(sources: DataFrame, weights: tuple[float, ...] = (5, 2, 1)) -> DataFrame:
    """Give sources, by code point and null last, the weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), place % len(weights)))


def fill_targets(sources: DataFrame, epochs: float = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to ``sources`` (source, source_size, weight); targets sum to all sizes.

    With sources in order of the level at which they meet their cap, the level
    that remains after the first ones are capped rises up to the last capped
    source and falls after it, so its maximum is the level of the rest.
    """
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    everywhere = Window.partitionBy()
    capped = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (
        sources.withColumn("cap", F.lit(float(epochs)) * F.col("source_size"))
        .withColumn("level", (F.sum("source_size").over(everywhere) - capped) / open_weight)
        .withColumn("target", F.least("cap", F.col("weight") * F.max("level").over(everywhere)))
        .drop("cap", "level")
    )


def mixing_plan(docs: DataFrame, epochs: float = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """One row per source: size, weight, target, whole repetitions, and the last draw taken once more.

    The sample that is taken once more ends where its words come nearest to the
    target, so a source misses it by half a document at most.
    """
    spark = docs.sparkSession
    sizes = stored(spark, docs.select("source", word_count().alias("size"), draw(seed).alias("draw")), "mixing_sizes")
    targets = fill_targets(rotating_weights(sizes.groupBy("source").agg(F.sum("size").alias("source_size"))), epochs)
    repeats = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = stored(spark, targets.withColumn("whole", F.floor(repeats)).withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")), "mixing_targets")
    same = F.col("s.source").eqNullSafe(F.col("p.source"))

    ranges = sizes.groupBy("source", F.shiftright("draw", 64 - RANGE_BITS).alias("range")).agg(F.sum("size").alias("size"))
    upto = F.sum("size").over(Window.partitionBy("source").orderBy("range"))
    decisive = (
        ranges.withColumn("upto", upto).alias("s").join(plan.alias("p"), same)
        .where((F.col("upto") >= F.col("rest")) & (F.col("upto") - F.col("size") < F.col("rest")))
        .select("p.source", "range", "rest", (F.col("upto") - F.col("size")).alias("before"))
    )
    one_range = sizes.alias("s").join(decisive.alias("p"), same & (F.shiftright("draw", 64 - RANGE_BITS) == F.col("range")))
    taken = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("draw"))
    last = (
        one_range.select("p.source", "range", "rest", "before", "draw", "size").withColumn("taken", taken)
        .groupBy("source", "range").agg(F.min_by("draw", F.struct(F.abs(F.col("taken") - F.col("rest")), "draw")).alias("nearest"), F.min(F.struct(F.col("taken"), "draw")).alias("first"), F.first("rest").alias("rest"), F.first("before").alias("before"))
        # Stopping before the range's first draw may come nearer still.
        .select("source", F.when(F.col("rest") - F.col("before") <= F.abs(F.col("first.taken") - F.col("rest")), F.shiftleft("range", 64 - RANGE_BITS) - 1).otherwise(F.col("nearest")).alias("last_draw"))
    )
    # Written, the plan has a known size: Spark broadcasts it only if it is small.
    return stored(spark, plan.alias("p").join(last.alias("s"), same, "left").select("p.*", "last_draw"), "mixing_plan")


def repetitions(docs: DataFrame, plan: DataFrame, seed: int = SEED) -> DataFrame:
    """``docs`` (doc_id, text, source, ...) with ``copies``, how often each document is taken.

    Also adds ``source_size`` and ``target`` of its source.  A null source is a
    source of its own.  Documents without words are taken with the others but count
    nothing; repeated rows share one draw.  Columns of ``docs`` named like one of ``plan`` give way to it.
    """
    once_more = F.coalesce(F.col("_draw") <= F.col("last_draw"), F.lit(False)).cast("long")
    kept = docs.drop(*plan.drop("source").columns, "copies")
    return (
        kept.withColumn("_draw", draw(seed))
        .join(plan.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        .select(*kept.columns, "source_size", "target", (F.col("whole") + once_more).alias("copies"))
    )


def mixed(docs: DataFrame, epochs: float = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """The mixture itself: every document of ``docs`` (doc_id, text, source, ...) as many times as it is taken.

    All columns of ``docs`` stay, whatever their names.  An empty table gives an empty mixture.
    """
    # Other columns wait under names that the plan doesn't use.
    used = ("doc_id", "text", "source")
    waiting = {c: f"_{i}" for i, c in enumerate(docs.columns) if c not in used}
    plain = docs.select(*used, *[F.col(f"`{c}`").alias(name) for c, name in waiting.items()])
    counted = repetitions(plain, mixing_plan(plain, epochs, seed), seed)
    copies = counted.where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return copies.select(*[F.col(waiting.get(c, c)).alias(c) for c in docs.columns])


def mixing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mixture takes."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    sized = repetitions(docs, mixing_plan(docs)).withColumn("size", word_count())
    return sized.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
