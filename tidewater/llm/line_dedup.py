"""Remove passages that repeat across documents, found by overlapping windows of lines.

Every three consecutive lines with text in them form a window, and so do two with blank lines
between them, as paragraphs have. A window's first occurrence
in document order stays, later ones go: the line ranges they cover are merged and cut out.
A removed line always survives in the first occurrence, so no text is lost altogether.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import checkpoint_root

_KEY = ["doc_id", "print"]


def line_windows(docs: DataFrame, size: int = 3) -> DataFrame:
    """``(doc_id, print, hash, low, high)``: all windows of ``size`` non-blank lines.

    Fewer non-blank lines, two at least, form a window too if blank ones between them make up
    ``size`` lines; the blank lines then count for equality.
    ``low`` and ``high`` are the first and last line number, ``print`` a hash of the text.
    """
    lines = F.transform(F.split(F.coalesce("text", F.lit("")), "\n", -1),
                        lambda line, i: F.struct(i.alias("i"), F.length(F.trim(line)).alias("n"),
                                                 F.xxhash64(line).alias("h")))
    at = lambda k: F.get("lines", F.col("k") + k)
    window = lambda n, *more: F.struct(F.xxhash64(*[at(k)["h"] for k in range(n)], *more).alias("hash"),
                                       at(0)["i"].alias("low"), at(n - 1)["i"].alias("high"))
    below = lambda k: at(k)["i"] - at(0)["i"]
    windows = [F.when(F.col("k") + size <= F.size("lines"), window(size))]
    windows += [F.when((below(n - 1) >= size - 1) & (below(n - 2) < size - 1), window(n, *map(below, range(1, n))))
                for n in range(2, size)]
    least = min(size, 2)
    return (docs.select("doc_id", F.xxhash64("text").alias("print"),
                        F.filter(lines, lambda x: x["n"] > 0).alias("lines"))
            .where(F.size("lines") >= least)
            .select("*", F.explode(F.sequence(F.lit(0), F.size("lines") - least)).alias("k"))
            .select(*_KEY, F.inline(F.array_compact(F.array(*windows)))))


def repeated_ranges(windows: DataFrame) -> DataFrame:
    """``(doc_id, print, ranges)``: merged line ranges of all but the first occurrences."""
    first = (windows.groupBy("hash").agg(
        F.min(F.struct(*_KEY, "low", "high")).alias("first"), F.count("*").alias("times"))
        .where("times > 1").checkpoint())
    here = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("print") == F.col("first.print"))
    later = (windows.join(first, "hash").where(~(here & (F.col("low") == F.col("first.low"))))
             # An occurrence that overlaps the first one gives up only the lines after it.
             .withColumn("low", F.when(here, F.greatest("low", F.col("first.high") + 1)).otherwise(F.col("low"))))
    order = Window.partitionBy(*_KEY).orderBy("low", "high")
    reach = F.max("high").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (later.where("low <= high").select(*_KEY, "low", "high").distinct()
            .withColumn("opens", F.coalesce(F.col("low") > reach + 1, F.lit(True)).cast("int"))
            .withColumn("run", F.sum("opens").over(order))
            .groupBy(*_KEY, "run").agg(F.min("low").alias("low"), F.max("high").alias("high"))
            .groupBy(*_KEY).agg(F.sort_array(F.collect_list(F.struct("low", "high"))).alias("ranges")))


def drop_repeated_lines(docs: DataFrame, size: int = 3) -> DataFrame:
    """``docs`` with later occurrences of repeated windows cut from ``text``.

    Adds ``n_lines`` and ``n_removed``. Lines count as equal if all their characters are;
    blank lines alone form no windows and go only with lines around them. Documents of fewer
    than ``size`` lines stay as they are, NULL texts too. Rows that repeat both id and
    text count as one document and keep the same lines. An empty table stays empty.
    """
    checkpoint_root(docs.sparkSession)
    ranges = repeated_ranges(line_windows(docs, size).checkpoint()).select(
        F.col("doc_id").alias("_doc"), F.col("print").alias("_print"), F.col("ranges").alias("_ranges"))
    keyed = docs.withColumn("_text_print", F.xxhash64("text"))
    joined = keyed.join(ranges, keyed["doc_id"].eqNullSafe(F.col("_doc"))
                        & (F.col("_text_print") == F.col("_print")), "left")
    lines, n = F.split("text", "\n", -1), F.size("_ranges")
    # The lines between one range's end and the next one's start stay.
    gap = lambda i: F.slice(
        F.col("_lines"), F.when(i == 0, 1).otherwise(F.get("_ranges", i - 1)["high"] + 2),
        F.greatest(F.lit(0), F.when(i == n, F.size("_lines")).otherwise(F.get("_ranges", i)["low"])
                   - F.when(i == 0, 0).otherwise(F.get("_ranges", i - 1)["high"] + 1)))
    kept = F.array_join(F.flatten(F.transform(F.sequence(F.lit(0), n), gap)), "\n")
    removed = F.aggregate("_ranges", F.lit(0), lambda s, r: s + r["high"] - r["low"] + 1)
    return (joined.withColumn("_lines", F.when(F.col("_ranges").isNotNull(), lines))
            .select(*[F.when(F.col("_ranges").isNull(), F.col("text")).otherwise(kept).alias("text")
                      if c == "text" else docs[c] for c in docs.columns],
                    F.when(F.col("text").isNull(), 0).otherwise(F.regexp_count("text", F.lit("\n")) + 1)
                    .cast("long").alias("n_lines"),
                    F.coalesce(removed, F.lit(0)).cast("long").alias("n_removed")))
