"""Binning values by a textual list of inclusive ranges, such as ``'0-100,101-250'``.

Rules:

* the list splits on ``,`` into ``lo-hi`` ranges; at most six are used; bounds are
  rounded to whole numbers (cast through ``decimal(18,0)``; values are compared as
  ``decimal(20,2)`` so that no common type drops their cents);
* with k < 6 ranges the first range i < k holding the value gives i, and everything
  else (too high, too low, in a gap, NULL) falls into the last bin k;
* with 6 ranges the first holding range gives its number, a value above range 6 gives 6,
  and anything else (NULL, below range 1, in a gap) gives 9999;
* an empty or NULL list gives 1.

The rule is registered as a SQL function (``range_bucket(value, ranges)``); Spark inlines
SQL functions into the plan, so the bucketing stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

FUNCTION_NAME = "range_bucket"
MAX_RANGES = 6
OUTSIDE_ALL = 9999


def _bound(i: int, side: int) -> str:
    return (f"try_cast(split_part(split_part(ranges, ',', {i}), '-', {side}) "
            f"AS DECIMAL(18,0))")


def _in_range(i: int) -> str:
    return f"(value >= {_bound(i, 1)} AND value <= {_bound(i, 2)})"


def bucket_sql_body() -> str:
    k = f"least(size(split(ranges, ',')), {MAX_RANGES})"
    small = " ".join(f"WHEN {i} < {k} AND {_in_range(i)} THEN {i}" for i in range(1, MAX_RANGES))
    six = " ".join(f"WHEN {_in_range(i)} THEN {i}" for i in range(1, MAX_RANGES + 1))
    return (
        "CASE WHEN ranges IS NULL OR trim(ranges) = '' THEN 1 "
        f"WHEN {k} < {MAX_RANGES} THEN CASE {small} ELSE {k} END "
        f"ELSE CASE {six} WHEN value > {_bound(MAX_RANGES, 2)} THEN {MAX_RANGES} "
        f"ELSE {OUTSIDE_ALL} END END")


def register_range_bucket(spark: SparkSession, name: str = FUNCTION_NAME) -> str:
    """Register ``name(value DECIMAL(20,2), ranges STRING) RETURNS BIGINT`` for this session."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(value DECIMAL(20,2), ranges STRING) "
              f"RETURNS BIGINT RETURN CAST({bucket_sql_body()} AS BIGINT)")
    return name


def range_bucket(spark: SparkSession, value, ranges) -> Column:
    """Column form: registers the SQL function if needed and calls it.

    ``ranges`` is a column or a literal list text.
    """
    register_range_bucket(spark)
    v = F.col(value) if isinstance(value, str) else value
    r = F.lit(ranges) if isinstance(ranges, str) else ranges
    return F.call_function(FUNCTION_NAME, v.cast("decimal(20,2)"), r)
