"""Mixing sources to target weights.

Targets come from capped water-filling: every source gets its weight's share of the wanted total,
sources above their maximum number of epochs are clamped there, and the excess is shared again by
weight until no source is above its cap.  A target is met by whole repetitions of the source plus a
seeded sample of whole documents for the fractional one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from skidex.llm.tables import load, small, stored, with_positions

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to (source, source_size, weight): capped water-filling of ``total``.

    Each round is one aggregation: ``level`` is the words per unit of weight that the sources
    below their cap share.  It only rises, so the clamped ones stay clamped.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    level = -1.0
    while True:
        clamped = cap <= F.col("weight") * F.lit(level)
        held, weight = sizes.agg(F.sum(F.when(clamped, cap).otherwise(0.0)),
                                 F.sum(F.when(clamped, 0.0).otherwise(F.col("weight")))).first()
        if not weight:
            break
        raised = (total - held) / weight
        if raised <= level:
            break
        level = raised
    return sizes.withColumn("target", F.least(cap, F.col("weight") * F.lit(level)) if level >= 0 else F.lit(0.0))


def sample_key(seed: int, *columns: str) -> Column:
    """A seeded 64-bit order of documents; repeated rows share a key."""
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in columns])


def fraction_cuts(docs: DataFrame, targets: DataFrame, n_docs: int) -> DataFrame:
    """Per source, the last (bucket, key) taken once more so that the words meet the target.

    ``docs`` has source, size, key.  Keys are first summed in about sqrt(n) buckets; only the
    bucket in which a source's target falls is then ordered document by document.  So no window
    grows faster than the square root of the corpus, however large one source is.
    """
    buckets = max(16, math.isqrt(n_docs))
    docs = docs.withColumn("bucket", F.pmod("key", F.lit(buckets)))
    # a null source is a source of its own
    same = docs["source"].eqNullSafe(targets["source"])
    whole = F.floor(F.try_divide("target", "source_size"))
    need = targets.select("source", (F.col("target") - whole * F.col("source_size")).alias("need"))
    by_bucket = docs.groupBy("source", "bucket").agg(F.sum("size").alias("size"))
    up_to = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    filled = (by_bucket.withColumn("before", F.coalesce(F.sum("size").over(up_to), F.lit(0)))
              .join(need.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
              .where((F.col("before") <= F.col("need")) & (F.col("need") < F.col("before") + F.col("size")))
              .select(F.col("source").alias("s"), F.col("bucket").alias("b"), F.col("need") - F.col("before")))
    filled = filled.toDF("s", "b", "rest")
    by_key = (docs.groupBy("source", "bucket", "key").agg(F.sum("size").alias("size"))
              .join(filled, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b"))))
    order = Window.partitionBy("source").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    last = (by_key.withColumn("before", F.coalesce(F.sum("size").over(order), F.lit(0)))
            .where(F.col("before") + F.col("size") / 2 <= F.col("rest"))
            .groupBy("source").agg(F.max("key").alias("last_key")))
    cuts = (filled.join(last, F.col("s").eqNullSafe(F.col("source")), "left")
            .select("s", F.col("b").alias("cut_bucket"), F.col("last_key").alias("cut_key")))
    return (targets.join(cuts, targets["source"].eqNullSafe(cuts["s"]), "left").drop("s")
            .withColumn("whole", F.coalesce(whole, F.lit(0))).withColumn("buckets", F.lit(buckets)))


def mix(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), share: float = 1.5,
        max_epochs: float = 2.0, seed: int = 17) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` to every document.

    Sources in code-point order, null last, get the ``weights`` in turn.  The mix holds ``share``
    times all words, no document more than ``max_epochs`` times (rounded up).  Documents without
    words, or null texts, have size 0 and follow their source's whole repetitions.  Equal rows are
    taken equally often, and equal runs agree.  Columns of these names, and ``key``, are
    replaced.  An empty table gives an empty result.
    """
    docs = docs.drop("source_size", "target", "copies").withColumn("size", word_count(F.col("text"))).withColumn("key", sample_key(seed, "doc_id", "text"))
    plan = mix_plan(stored(docs.select("source", "size", "key"), "mix-sizes"), weights, share, max_epochs)
    return apply_plan(docs, plan)


def mix_plan(slim: DataFrame, weights: tuple[float, ...], share: float, max_epochs: float) -> DataFrame:
    """One row per source with its target, whole repetitions and the cut of the fractional one."""
    sizes = slim.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    sizes = with_positions(sizes.withColumn("_last", F.col("source").isNull()), ["_last", "source"], "place")
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    sizes = sizes.select("source", "source_size", "n_docs", turn.alias("weight"))
    words, n_docs = sizes.agg(F.sum("source_size"), F.sum("n_docs")).first()
    targets = source_targets(sizes, share * (words or 0), max_epochs).select("source", "source_size", "target")
    return stored(fraction_cuts(slim, targets, n_docs or 0), "mix-plan")


def apply_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Join each document (source, key) with its source's plan and decide its copies."""
    plan = small(plan)
    bucket = F.pmod(docs["key"], plan["buckets"])
    extra = (bucket < plan["cut_bucket"]) | ((bucket == plan["cut_bucket"]) & (docs["key"] <= plan["cut_key"]))
    # without this bound, documents of no words would join a fractional repetition that isn't there
    most = F.coalesce(F.ceil(F.try_divide(plan["target"], plan["source_size"])), F.lit(0))
    copies = F.least(plan["whole"] + F.coalesce(extra, F.lit(False)).cast("long"), most)
    return docs.join(plan, docs["source"].eqNullSafe(plan["source"])).select(
        *[docs[f"`{c}`"] for c in docs.columns if c != "key"], plan["source_size"], plan["target"], copies.alias("copies"))


def mixed(docs: DataFrame) -> DataFrame:
    """The mix itself: every document as often as it is taken, with its own columns."""
    rows = docs.select("doc_id", "source", "text", F.struct(*docs.columns).alias("_row"))
    taken = mix(rows).where("copies > 0").withColumn("copies", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    return taken.select("_row.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes."""
    docs = load(spark, folder, "documents").select("doc_id", "source", "text")
    slim = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                              sample_key(17, "doc_id", "text").alias("key")), "mix-sizes")
    plan = mix_plan(slim, (5.0, 2.0, 1.0), 1.5, 2.0)
    return apply_plan(slim, plan).select("doc_id", "size", "source_size", "target",
                                         (F.col("copies") * F.col("size")).alias("taken"))
