"""Landed files: listings, whole-file text, numbered lines and positional fields.

Paths in results are relative to a caller-given root folder, with characters as in the
file system (Spark's ``_metadata.file_path`` is URL-encoded, ``binaryFile`` paths are
not; both are normalised here). Line numbers are computed without a per-file window:
lines are numbered inside each input split with ``monotonically_increasing_id`` taken in
the scan's own stage, and each split's offset is the running line count of the earlier
splits of its file, computed on a per-split summary. A large file therefore never has to
be sorted in one task, and the numbering does not depend on how files are split.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.session import checkpoint_root

_SCHEME = r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?"


def root_path(spark: SparkSession, root: str) -> str:
    """The absolute path part of ``root`` as the file system reports it (no scheme)."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(root)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.makeQualified(jpath).toUri().getPath().rstrip("/")


def _decode(uri: Column) -> Column:
    # url_decode also turns '+' into a space; a literal '+' is never encoded in these
    # URIs, so protect it first.
    return F.url_decode(F.regexp_replace(uri, r"\+", "%2B"))


def relative_to(uri: Column, root: str, encoded: bool) -> Column:
    """The path of ``uri`` relative to ``root`` (an absolute path without scheme)."""
    path = F.regexp_replace(_decode(uri) if encoded else uri, _SCHEME, "")
    return F.substring(path, len(root) + 2, 1 << 30)


def list_files(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """``(file_path, byte_size, last_modified)`` of every file below ``root/prefix``.

    Sizes and times of non-empty files come from a ``binaryFile`` scan that never reads
    content. That scan skips zero-byte files, so files present in the source's file index
    but absent from the scan are added with size 0.
    """
    base = root_path(spark, root)
    where = f"{base}/{prefix}".rstrip("/")
    src = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(where)
    sized = src.select(relative_to(F.col("path"), base, encoded=False).alias("file_path"),
                       F.col("length").alias("byte_size"),
                       F.col("modificationTime").cast("timestamp_ntz").alias("last_modified"))
    indexed = spark.createDataFrame([(p,) for p in src.inputFiles()], "uri string").select(
        relative_to(F.col("uri"), base, encoded=True).alias("file_path"))
    empty = (indexed.join(sized.select("file_path"), "file_path", "left_anti")
             .select("file_path", F.lit(0).cast("bigint").alias("byte_size"),
                     F.lit(None).cast("timestamp_ntz").alias("last_modified")))
    return sized.unionByName(empty)


def whole_files(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """``(file_path, text)``: one row per file below ``root/prefix``, empty files included."""
    base = root_path(spark, root)
    where = f"{base}/{prefix}".rstrip("/")
    texts = (spark.read.option("recursiveFileLookup", "true").text(where, wholetext=True)
             .select(relative_to(F.col("_metadata.file_path"), base, encoded=True).alias("file_path"),
                     F.col("value").alias("text")))
    empty = list_files(spark, root, prefix).where("byte_size = 0").select("file_path", F.lit("").alias("text"))
    return texts.unionByName(empty)


def numbered_lines(spark: SparkSession, root: str, prefix: str = "", skip_blank: bool = True,
                   chosen: Callable[[Column], Column] | None = None) -> DataFrame:
    """``(file_path, line_number, line)``: lines of the files below ``prefix`` numbered from 1
    in file order. With ``skip_blank`` blank lines are dropped before numbering. ``chosen``
    turns the relative path into a condition; other files are not read."""
    base = root_path(spark, root)
    raw = spark.read.option("recursiveFileLookup", "true").text(f"{base}/{prefix}".rstrip("/"))
    if chosen is not None:
        raw = raw.where(chosen(relative_to(F.col("_metadata.file_path"), base, encoded=True)))
    x = raw.select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("__uri"),
                   F.col("_metadata.file_block_start").alias("__blk"))
    if skip_blank:
        x = x.where(F.trim(F.col("line")) != "")
    # Split boundaries follow the number of cores at the time of reading. Lines and counts
    # must come from one reading, so the numbered lines are kept before anything is counted.
    checkpoint_root(spark)
    x = x.withColumn("__mid", F.monotonically_increasing_id()).checkpoint()
    splits = x.groupBy("__uri", "__blk").agg(F.count(F.lit(1)).alias("__n"),
                                             F.min("__mid").alias("__first"))
    w = Window.partitionBy("__uri").orderBy("__blk").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("__off", F.coalesce(F.sum("__n").over(w), F.lit(0))).drop("__n")
    # One row per input split: Spark broadcasts it while it is small.
    j = x.join(splits, ["__uri", "__blk"])
    return j.select(relative_to(F.col("__uri"), base, encoded=True).alias("file_path"),
                    (F.col("__off") + F.col("__mid") - F.col("__first") + 1).alias("line_number"),
                    "line")


def positional_fields(lines: DataFrame, width: int, sep: str = ",") -> DataFrame:
    """``c1..c<width>`` from unquoted ``sep``-separated lines; missing positions are NULL."""
    parts = F.split(F.col("line"), re.escape(sep), -1)
    return lines.select("file_path", "line_number",
                        *[F.try_element_at(parts, F.lit(i)).alias(f"c{i}")
                          for i in range(1, width + 1)])


# A comma followed by an even number of double quotes up to the end of the line lies
# outside any quoted field.
_CSV_SEPARATOR = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def csv_fields(line) -> Column:
    """The fields of one CSV line as an array of any width: commas inside double quotes are
    data, wrapping quotes are removed, a doubled quote is one quote, an empty field is NULL."""
    c = F.col(line) if isinstance(line, str) else line
    parts = F.split(c, _CSV_SEPARATOR, -1)

    def unquote(x: Column) -> Column:
        inner = F.regexp_replace(F.substring(x, F.lit(2), F.length(x) - 2), '""', '"')
        return (F.when(x == "", F.lit(None).cast("string"))
                .when(x.rlike(r'^".*"$') & (F.length(x) >= 2), inner).otherwise(x))

    return F.transform(parts, unquote)
