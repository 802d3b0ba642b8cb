"""Rows to JSON documents, and ordered JSON arrays of a group's rows.

``to_json`` of a struct leaves out NULL-valued keys and keeps the struct's field order,
so the caller controls key order by building the struct.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER_BUCKET = 1 << 16


def compact_array(*cols) -> Column:
    """An array of the given columns in order, without the NULLs (``[]`` when all NULL)."""
    return F.array_compact(F.array(*[F.col(c) if isinstance(c, str) else c for c in cols]))


def row_json(df: DataFrame, fields: Sequence[str | Column]) -> Column:
    """A JSON object text of ``fields`` in the given order, NULL keys left out."""
    return F.to_json(F.struct(*[F.col(f) if isinstance(f, str) else f for f in fields]))


def grouped_json_arrays(df: DataFrame, group: str, order: str, doc: Column,
                        out: str = "documents", count: str = "count") -> DataFrame:
    """One row per ``group`` value with a JSON array text of ``doc`` ordered by ``order``.

    Built in two levels: each (group, order bucket) is sorted and joined to a text chunk,
    then a group concatenates its chunk texts in bucket order. No task sorts a whole
    group's rows; only the final text, which *is* the result, lives in one row.
    """
    bucket = F.floor(F.col(order) / ORDER_BUCKET)
    level1 = (df.select(F.col(group).alias("__g"), bucket.alias("__b"),
                        F.struct(F.col(order).alias("o"), doc.alias("d")).alias("__x"))
              .groupBy("__g", "__b")
              .agg(F.count(F.lit(1)).alias("__n"),
                   F.array_join(F.transform(F.sort_array(F.collect_list("__x")), lambda x: x["d"]),
                                ",").alias("__t")))
    level2 = (level1.groupBy("__g")
              .agg(F.sum("__n").alias(count),
                   F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("__b", "__t"))),
                                            lambda x: x["__t"]), ",").alias("__all")))
    return level2.select(F.col("__g").alias(group), count,
                         F.concat(F.lit("["), F.col("__all"), F.lit("]")).alias(out))
