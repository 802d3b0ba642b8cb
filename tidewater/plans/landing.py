"""Jobs over landed files: listings, scans, keyword matching, loads and uploads.

Every job takes the root folder the files landed in and paths relative to it.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.amounts import exact_sum
from tidewater.operators.joins import broadcast_if_small
from tidewater.session import work_path
from tidewater.sources.files import (csv_fields, list_files, numbered_lines, positional_fields,
                                     relative_to, root_path, whole_files)
from tidewater.sources.named import NAME_PART, NamedTables

CONTACT_SCHEMA = ("id bigint, first_name string, last_name string, catch_phrase string, "
                  "timestamp date")
TXN_SCHEMA = "date_time timestamp_ntz, trans_amount double"
KEYWORD_FILE = "keywords.csv"
#: Bytes of small files that one task loads together.
PACKED_BYTES = 128 << 20
#: Stands for an empty unquoted CSV field (NULL), so that a quoted one stays an empty text.
UNQUOTED_EMPTY = "\x01"


def file_manifest(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """Files below ``prefix`` at any depth with their size in bytes, empty files included."""
    return list_files(spark, root, prefix).select("file_path", "byte_size")


def whole_file_text(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """One row per file below ``prefix`` holding its entire text."""
    return whole_files(spark, root, prefix)


def positional_csv_scan(spark: SparkSession, root: str, prefix: str = "txn/",
                        width: int = 4) -> DataFrame:
    """Preview files as positional text fields ``c1..c<width>`` with file name and the
    1-based number of each non-blank line (the header is line 1)."""
    lines = numbered_lines(spark, root, prefix)
    return positional_fields(lines, width).withColumnRenamed("file_path", "filename")


def read_csv_files(spark: SparkSession, root: str, prefix: str, schema: str, chosen: Column,
                   **options) -> DataFrame:
    """Read headered CSV files (double-quote quoting) with ``filename`` lineage.

    ``chosen`` is a condition on ``_metadata``; Spark drops other files before reading.
    """
    base = root_path(spark, root)
    opts = {"header": "true", "quote": '"', "escape": '"', "mode": "FAILFAST",
            "dateFormat": "yyyy-MM-dd", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
            "nullValue": UNQUOTED_EMPTY, "recursiveFileLookup": "true"}
    opts.update(options)
    df = spark.read.options(**opts).schema(schema).csv(f"{base}/{prefix}".rstrip("/"))
    cols = [c.strip().split(" ")[0] for c in schema.split(",")]
    return df.where(chosen).select(
        relative_to(F.col("_metadata.file_path"), base, encoded=True).alias("filename"), *cols)


def quoted_csv_scan(spark: SparkSession, root: str, prefix: str = "contacts/") -> DataFrame:
    """The contacts data files as typed rows (header skipped, double-quote quoting)."""
    return read_csv_files(spark, root, prefix, CONTACT_SCHEMA, F.col("_metadata.file_name") != KEYWORD_FILE)


def rows_per_matching_file(spark: SparkSession, root: str, pattern: str = r".*[.]csv") -> DataFrame:
    """Data rows (non-blank lines after the header line) per file whose whole relative path
    matches ``pattern``; empty and header-only files are absent."""
    lines = numbered_lines(spark, root, skip_blank=False, chosen=lambda path: path.rlike(f"^(?:{pattern})$"))
    data = lines.where((F.col("line_number") > 1) & (F.trim("line") != ""))
    return data.groupBy(F.col("file_path").alias("filename")).agg(
        F.count(F.lit(1)).alias("number_of_rows"))


def lineage_rows(spark: SparkSession, root: str, prefix: str = "lineage/") -> DataFrame:
    """Data lines of one-column CSV files with source file and row number (header skipped)."""
    lines = numbered_lines(spark, root, prefix)
    return lines.where(F.col("line_number") > 1).select(
        F.col("file_path").alias("filename"),
        (F.col("line_number") - 1).alias("row_number"),
        F.split_part(F.col("line"), F.lit(","), F.lit(1)).alias("col1"))


def lineage_csv_load(spark: SparkSession, root: str, prefix: str = "lineage/",
                     table: str | None = None) -> DataFrame:
    """Load ``lineage/`` files into a table keeping file name and row number per row."""
    table = table or work_path(spark, "lineage_load", fresh=True)
    lineage_rows(spark, root, prefix).write.mode("append").parquet(table)
    return spark.read.parquet(table)


def keywords(spark: SparkSession, root: str, prefix: str = "contacts/") -> DataFrame:
    """Distinct non-empty keywords: the first field of the data lines of keyword files."""
    kw = read_csv_files(spark, root, prefix, "keyword string", F.col("_metadata.file_name") == KEYWORD_FILE,
                        mode="PERMISSIVE")
    return kw.select("keyword").where(F.col("keyword").isNotNull() & (F.col("keyword") != "")).distinct()


def _keyword_matches(spark: SparkSession, root: str, prefix: str) -> DataFrame:
    files = list_files(spark, root, prefix).select("file_path")
    kw = broadcast_if_small(keywords(spark, root, prefix))
    # The keyword is spliced into a LIKE pattern: '_' and '%' in it stay wildcards.
    plain = F.replace(F.col("keyword"), F.lit("\\"), F.lit("\\\\"))
    cond = F.like(F.col("file_path"), F.concat(F.lit("%"), plain, F.lit("%")))
    return files.join(kw, cond, "inner")


def file_keyword_matches(spark: SparkSession, root: str, prefix: str = "contacts/") -> DataFrame:
    """Which keyword matches which contacts file path."""
    m = _keyword_matches(spark, root, prefix)
    return m.select(F.col("file_path").alias("filename"), "keyword").distinct()


def keyword_file_row_counts(spark: SparkSession, root: str, prefix: str = "contacts/",
                            tables_root: str | None = None) -> DataFrame:
    """Data rows per contacts file whose path contains any keyword (wildcards honoured).

    The contacts data files and the keywords are also loaded into their own tables.
    """
    tables_root = tables_root or work_path(spark, "keyword_tracking", fresh=True)
    quoted_csv_scan(spark, root, prefix).write.mode("append").parquet(f"{tables_root}/contacts")
    keywords(spark, root, prefix).write.mode("append").parquet(f"{tables_root}/keywords")
    matched = _keyword_matches(spark, root, prefix).select("file_path").distinct()
    lines = numbered_lines(spark, root, prefix)
    counts = (lines.where(F.col("line_number") > 1).groupBy("file_path")
              .agg(F.count(F.lit(1)).alias("number_of_rows")))
    return (counts.join(matched, "file_path", "left_semi")
            .select(F.col("file_path").alias("filename"), "number_of_rows"))


@dataclass
class TieredLoad:
    report: DataFrame
    table: str

    def message(self) -> str:
        n = self.report.agg(F.sum("rows_loaded")).first()[0] or 0
        return f"{n} rows were added"


def load_by_size(spark: SparkSession, root: str, table: str, prefix: str = "txn/",
                 threshold: int = 10000) -> TieredLoad:
    """Load every CSV file below ``prefix`` into ``table``, small and large tiers read
    separately (files of at least ``threshold`` bytes are large), appended in one write.

    Large files are split over tasks as usual. Small ones are packed together, as many to a task
    as make ``PACKED_BYTES``, so that they cost few tasks and leave few files in the table.
    """
    listing = list_files(spark, root, prefix).withColumn(
        "tier", F.when(F.col("byte_size") >= threshold, "large").otherwise("small"))
    large = F.col("_metadata.file_size") >= threshold
    small_bytes = listing.where("tier = 'small'").agg(F.sum("byte_size")).first()[0] or 0
    packed = read_csv_files(spark, root, prefix, TXN_SCHEMA, ~large).coalesce(1 + small_bytes // PACKED_BYTES)
    loaded = packed.unionByName(read_csv_files(spark, root, prefix, TXN_SCHEMA, large))
    loaded.write.mode("append").parquet(table)
    # Counted on what this load read: the table may hold rows of earlier loads.
    counts = loaded.groupBy(F.col("filename").alias("file_path")).agg(
        F.count(F.lit(1)).alias("rows_loaded"))
    report = (listing.join(counts, "file_path", "left")
              .select("file_path", "byte_size", "tier",
                      F.coalesce("rows_loaded", F.lit(0)).cast("bigint").alias("rows_loaded")))
    return TieredLoad(report, table)


def size_tiered_file_load(spark: SparkSession, root: str, table: str | None = None,
                          prefix: str = "txn/", threshold: int = 10000) -> DataFrame:
    """Per file: size, tier and rows loaded into the transaction table."""
    table = table or work_path(spark, "txn_load", fresh=True)
    return load_by_size(spark, root, table, prefix, threshold).report


def daily_totals(loaded: DataFrame) -> DataFrame:
    return (loaded.groupBy(F.to_date("date_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("transactions"), exact_sum("trans_amount").alias("amount")))


def txn_daily_totals(spark: SparkSession, root: str, prefix: str = "txn/") -> DataFrame:
    """Daily transaction counts and totals over the size-tiered load of all txn files."""
    table = work_path(spark, "txn_load", fresh=True)
    load_by_size(spark, root, table, prefix)
    return daily_totals(spark.read.parquet(table))


INDICATOR_BASE = ("country_name", "country_code", "year")


def upload_indicator_files(tables: NamedTables, root: str, into: str,
                           prefix: str = "uploads/", paths: list[str] | None = None,
                           target: str | None = None) -> DataFrame:
    """Append country-indicator CSV files to the table of their indicator.

    ``into`` names the database and schema of the tables, as in ``reporting.indicators``. The
    target of ``gdp_usd_23.csv`` there is ``gdp_usd``: columns country_name, country_code
    (at most three characters), year (bigint) and ``gdp_usd`` (double). Headers match
    ignoring case, in any order; a missing column loads as NULL. A file is rejected whole
    if its header repeats a column or names one outside its target, a country code is too
    long, or a year or indicator value is not a number. ``target`` sends all files to the table
    of that name instead. A file whose name cannot be a table's is rejected too. Returns one row
    per file with the reason.
    """
    spark = tables.spark
    chosen = lambda path: F.lit(True) if paths is None else path.isin(paths)
    if paths is not None:
        # Look only into the folder holding the given files.
        prefix = posixpath.commonpath([posixpath.dirname(p) for p in paths])
    listing = list_files(spark, root, prefix).select("file_path").where(chosen(F.col("file_path")))
    lines = numbered_lines(spark, root, prefix, chosen=chosen)
    parsed = lines.select("file_path", "line_number", csv_fields("line").alias("fields"))
    name = F.element_at(F.split(F.col("file_path"), "/"), -1)
    target = F.lit(target) if target else F.regexp_replace(name, r"_[0-9]+\.csv$", "")
    header = (parsed.where(F.col("line_number") == 1)
              .select("file_path", F.transform("fields", lambda x: F.lower(F.trim(x))).alias("names")))
    header = header.withColumn("target_table", target)
    allowed = F.array(*[F.lit(c) for c in INDICATOR_BASE], F.lower("target_table"))
    names = F.filter("names", lambda x: x.isNotNull())
    unknown = F.filter(names, lambda x: ~F.array_contains(allowed, x))
    header = header.withColumn(
        "header_problem",
        F.when(~F.lower("target_table").rlike(NAME_PART), F.lit("not the name of a table"))
        .when(F.size(unknown) > 0, F.concat(F.lit("unknown column "), F.array_join(unknown, ", ")))
        .when(F.size(F.array_distinct(names)) != F.size(names), F.lit("repeated column")))
    data = parsed.where(F.col("line_number") > 1).join(header, "file_path")
    zipped = F.filter(F.arrays_zip(F.col("names").alias("k"), F.col("fields").alias("v")),
                      lambda e: e["k"].isNotNull())
    m = F.when(F.col("header_problem").isNull(), F.map_from_entries(zipped))
    rows = data.select("file_path", "target_table",
                       F.try_element_at(m, F.lit("country_name")).alias("country_name"),
                       F.try_element_at(m, F.lit("country_code")).alias("country_code"),
                       F.try_element_at(m, F.lit("year")).alias("year_text"),
                       F.try_element_at(m, F.lower("target_table")).alias("value_text"))
    rows = rows.select("file_path", "target_table", "country_name", "country_code",
                       F.expr("try_cast(trim(year_text) AS BIGINT)").alias("year"),
                       F.expr("try_cast(trim(value_text) AS DOUBLE)").alias("value"),
                       F.when(F.length("country_code") > 3, "country code longer than 3")
                       .when(F.col("year_text").isNotNull()
                             & F.expr("try_cast(trim(year_text) AS BIGINT)").isNull(), "year not a number")
                       .when(F.col("value_text").isNotNull()
                             & F.expr("try_cast(trim(value_text) AS DOUBLE)").isNull(),
                             "indicator not a number").alias("row_problem"))
    stage_path = work_path(spark, "indicator_upload_stage", fresh=True)
    rows.write.partitionBy("target_table").parquet(stage_path)
    staged = spark.read.schema(rows.schema).parquet(stage_path)
    per_file = staged.groupBy("file_path").agg(F.count(F.lit(1)).alias("n"),
                                               F.min("row_problem").alias("row_problem"))
    report = (listing.join(header.select("file_path", "target_table", "header_problem"),
                           "file_path", "left")
              .join(per_file, "file_path", "left")
              .select("file_path",
                      F.coalesce("target_table", target).alias("target_table"),
                      F.coalesce("header_problem", "row_problem").alias("reason"),
                      F.coalesce("n", F.lit(0)).alias("n")))
    report = report.select("file_path", "target_table", F.col("reason").isNull().alias("loaded"),
                           F.when(F.col("reason").isNull(), F.col("n")).otherwise(0)
                           .cast("bigint").alias("rows_uploaded"), "reason")
    report_path = work_path(spark, "indicator_upload_report", fresh=True)
    report.write.mode("error").parquet(report_path)
    report = spark.read.parquet(report_path)
    accepted = staged.join(report.where("loaded").select("file_path"), "file_path", "left_semi")
    # One append per indicator table: the set of indicator tables is a small catalog.
    for t in sorted(r.target_table for r in report.where("loaded").select("target_table")
                    .distinct().collect()):
        tables.append(f"{into}.{t}", accepted.where(F.col("target_table") == t)
                      .select("country_name", "country_code", "year", F.col("value").alias(t.lower())))
    return report


def upload_file(tables: NamedTables, root: str, rel_path: str, table: str) -> DataFrame:
    """Upload one file (path relative to ``root``) to ``table``, named as ``database.schema.table``."""
    into, target = table.rsplit(".", 1)
    return upload_indicator_files(tables, root, into, paths=[rel_path], target=target)


def indicator_csv_upload(tables: NamedTables, root: str, into: str, prefix: str = "uploads/") -> DataFrame:
    """Per uploaded file: its target table, whether it loaded and the rows uploaded."""
    report = upload_indicator_files(tables, root, into, prefix)
    return report.select("file_path", "target_table", "loaded", "rows_uploaded")


def indicator_panel(tables: NamedTables, into: str, indicators: Sequence[str]) -> DataFrame:
    """One row per country and year with the mean of each indicator, from the tables below ``into``.

    Countries and years that only some tables know have NULL for the others; rows without a
    country or year, and countries and years without any value, are left out. An
    indicator that nobody has uploaded yet gives a column of NULLs.
    """
    empty = tables.spark.createDataFrame([], "country_name string, year bigint")
    parts = [tables.read(f"{into}.{name}").select("country_name", "year", F.col(name).alias("value"), F.lit(name).alias("indicator"))
             for name in indicators if tables.exists(f"{into}.{name}")]
    # Stacking the tables joins them in one exchange, after each task has summed its own rows.
    stacked = reduce(DataFrame.unionByName, parts, empty.select(
        "*", F.lit(None).cast("double").alias("value"), F.lit(None).cast("string").alias("indicator")))
    known = stacked.where("country_name is not null and year is not null and value is not null")
    return known.groupBy("country_name", "year").agg(
        *[F.avg(F.when(F.col("indicator") == name, F.col("value"))).alias(name) for name in indicators])


INDICATORS = ("gdp_usd", "gov_expenditure_pct_gdp", "life_expectancy", "adult_literacy_rate",
              "progression_to_secondary_school")


def indicator_country_panel(tables: NamedTables, root: str, into: str, prefix: str = "uploads/") -> DataFrame:
    """Upload all indicator files below ``prefix`` and join their tables into one row per country and year."""
    upload_indicator_files(tables, root, into, prefix)
    return indicator_panel(tables, into, INDICATORS)
