"""Mix sources to target weights by Sainte-Laguë apportionment of equal-sized word blocks.

Target words per source follow the weights, capped at a multiple of what the source holds
and with the excess shared out again. The documents are dealt to shards by a seeded hash, a
source's to only as many shards as it fills with many blocks. In every shard each source
claims blocks with the quotients ``target / 1, / 3, / 5, ...``; the highest quotients win,
which gives whole numbers of blocks that add up to the shard's total. The blocks are then
taken from the source's documents in a seeded order. Sources with little to give compete
for smaller blocks among themselves, so that rounding stays small against every target.

Shards hold a fixed number of words, so their number grows with the corpus and no source,
however large, meets in one task. Only one row per source is ever gathered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"
#: Blocks that a source should have in each of its shards at least.
BLOCKS = 64


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, cap: float) -> DataFrame:
    """``(source, source_size, target)`` from ``(source, source_size)``.

    Sources take the weights in the order of their names (NULL last), repeating. A water
    level times the weight gives the target, at most ``cap`` times the size; the level is
    the one at which the targets add up to ``share`` of all sizes.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    full = F.col("source_size") * cap / F.col("weight")
    by_full = Window.orderBy("full", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = F.coalesce(F.sum(F.col("source_size") * cap).over(
        by_full.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = ((F.sum("source_size").over(everything) * share - before)
             / F.sum("weight").over(by_full.rowsBetween(0, Window.unboundedFollowing)))
    return (sizes.withColumn("weight", weight).withColumn("full", full).withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("full"), F.col("level"))).over(everything))
            .select("source", "source_size", F.least(
                F.col("source_size") * F.lit(float(cap)),
                F.coalesce(F.col("level") * F.col("weight"), F.lit(float("inf")))).alias("target")))


def source_places(targets: DataFrame, shards: int, block_words: int) -> DataFrame:
    """``targets`` with ``parts``, the shards that a source is dealt to, and ``block``, its block size.

    Blocks have ``block_words`` words, or a smaller power of two if the target is small.
    """
    parts = F.least(F.lit(shards), F.greatest(F.lit(1), F.floor(F.col("source_size") / (BLOCKS * block_words))))
    fitting = F.pow(F.lit(2.0), F.floor(F.log2(F.greatest(F.lit(1.0), F.col("target") / F.col("parts") / BLOCKS))))
    return (targets.withColumn("parts", parts.cast("long"))
            .withColumn("block", F.least(F.lit(block_words), fitting.cast("long"))))


def block_quotas(cells: DataFrame) -> DataFrame:
    """``(source, shard, cell_size, quota)``: Sainte-Laguë seats of every source in every shard.

    ``cells`` has ``source, shard, block, cell_size, cell_target``. Blocks of one size compete.
    A source claims as many as its target fills or begins, which is enough to seat them all.
    """
    rivals = Window.partitionBy("shard", "block")
    claims = (cells.withColumn("seats", F.round(F.sum("cell_target").over(rivals) / F.col("block")))
              .withColumn("k", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(
                  F.lit(1), F.ceil(F.col("cell_target") / F.col("block"))) - 1)))
              .withColumn("quotient", F.col("cell_target") / (2 * F.col("k") + 1)))
    order = rivals.orderBy(F.desc("quotient"), F.col("source").asc_nulls_last(), "k")
    return (claims.withColumn("won", F.row_number().over(order) <= F.col("seats"))
            .groupBy("source", "shard", "cell_size").agg(F.sum(F.col("won").cast("long")).alias("quota")))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, cap: int = 2,
                block_words: int = 128, shard_words: int = 1 << 19, seed: int = 17) -> DataFrame:
    """``(doc_id, size, source_size, target, taken)``, one row per row of ``docs``.

    ``size`` counts the words of ``text`` (NULL: 0), ``target`` belongs to the document's
    source and ``taken`` says how many words the mix takes from the document, repeats
    counted: at most ``cap`` times its size. The words that a source gives differ from its
    target by about a block at most for each of its shards, where it has 64 blocks or more
    on average, or blocks of one word. Reruns take the same words. A NULL source is a source of its own; repeated rows are taken on their own;
    documents without words give none; an empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    sized = docs.select(
        "doc_id", "source", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw")).checkpoint()
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size")).checkpoint()
    words = sources.agg(F.sum("source_size")).first()[0] or 0
    shards = max(1, -(-words // shard_words))
    places = source_places(source_targets(sources, weights, share, cap), shards, block_words)
    sized = (sized.join(F.broadcast(places.withColumnRenamed("source", "of")), F.col("source").eqNullSafe(F.col("of")))
             .withColumn("shard", F.pmod(F.pmod(F.xxhash64("source"), F.lit(shards)) + F.pmod("draw", "parts"),
                                         F.lit(shards))).drop("of", "parts"))
    cells = sized.groupBy("source", "shard", "source_size", "target", "block").agg(F.sum("size").alias("cell_size"))
    cells = cells.withColumn("cell_target", F.when(F.col("source_size") > 0, F.col("target") * F.col("cell_size")
                                                   / F.col("source_size")).otherwise(0.0))
    plan = block_quotas(cells).withColumnsRenamed({"source": "of", "shard": "at"})

    order = Window.partitionBy("source", "shard").orderBy(F.xxhash64("draw"), "draw", "doc_id", "size")
    placed = sized.withColumn("start", F.sum("size").over(
        order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
    # A cell gives whole copies of itself, then its first documents up to the last word due.
    due, held = F.col("quota") * F.col("block"), F.greatest(F.lit(1), F.col("cell_size"))
    whole = F.least(F.lit(cap), F.floor(due / held))
    part = F.when(whole < cap, due - whole * held).otherwise(0)
    taken = whole * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), part - F.col("start")))
    return (placed.join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("shard") == F.col("at")))
            .select("doc_id", "size", "source_size", "target",
                    F.coalesce(taken, F.lit(0)).cast("long").alias("taken")))
