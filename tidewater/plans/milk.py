"""Milking and skimming records: two dependent update steps and their reports.

Step 1 (whole milk, fat '3' exactly) clears the machine fields. Step 2 (every other
non-NULL fat value) derives skimming minutes from the start and end texts and the
energy used: minutes / 60 held at six decimals (half up), times the kWh rate, kept as
exact decimal text. Each step stamps its rows with ``<step> at <run time>``; step 2 reads
the snapshot written by step 1, so it only runs once step 1 has succeeded.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.amounts import exact_sum
from tidewater.functions.dates import minutes_crossed, month_start, parse_text_timestamp
from tidewater.functions.text import with_exact_product
from tidewater.operators.updates import apply_update_steps, update_where
from tidewater.plans.landing import read_csv_files
from tidewater.session import work_path
from tidewater.sources.tables import read_table
from tidewater.streaming.common import latest_view, write_batch

WHOLE_MILK_STEP = "whole_milk_updates"
SKIM_MILK_STEP = "skim_milk_updates"


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def whole_milk_step(runs: DataFrame, stamp: str) -> DataFrame:
    """Clear start, end and rate for whole-milk rows (fat exactly '3')."""
    null = F.lit(None).cast("string")
    return update_where(runs, F.col("fat_percentage") == "3", {
        "centrifuge_start_time": null, "centrifuge_end_time": null, "centrifuge_kwph": null,
        "task_used": F.lit(stamp)})


def skim_milk_step(runs: DataFrame, stamp: str) -> DataFrame:
    """Derive processing minutes and energy for every other non-NULL fat value."""
    minutes = minutes_crossed(parse_text_timestamp("centrifuge_start_time"),
                              parse_text_timestamp("centrifuge_end_time"))
    m = F.col("__minutes")
    hours = F.round(m.cast("decimal(20,0)") / F.lit(60), 6).cast("decimal(14,6)")
    derived = with_exact_product(runs.withColumn("__minutes", minutes).withColumn("__hours", hours),
                                 "__energy", "__hours", 6, "centrifuge_kwph")
    cond = F.col("fat_percentage").isNotNull() & (F.col("fat_percentage") != "3")
    return update_where(derived, cond, {
        "centrifuge_processing_time": m.cast("string"),
        "centrifuge_electricity_used": F.col("__energy"),
        "task_used": F.lit(stamp)}).drop("__minutes", "__hours", "__energy")


def run_update_tasks(spark: SparkSession, runs: DataFrame, target_dir: str) -> DataFrame:
    """Run both steps; the snapshots go to ``<target_dir>/step1`` and ``step2``."""
    return apply_update_steps(spark, runs, STEPS, target_dir, _now)


STEPS = ((WHOLE_MILK_STEP, whole_milk_step), (SKIM_MILK_STEP, skim_milk_step))
DELIVERED_RUN = ("run_id bigint, delivery_date date, milking_datetime string, cow_number string, fat_percentage string, "
                 "farm_code string, centrifuge_start_time string, centrifuge_end_time string, centrifuge_kwph string")
_UPDATED_RUN = (DELIVERED_RUN + ", centrifuge_electricity_used string, centrifuge_processing_time string, task_used string")


def stage_deliveries(spark: SparkSession, root: str, folder: str, prefix: str = "milk/") -> list[dt.date]:
    """Write the landed delivery files as one partition per delivery; return the delivery dates in order."""
    rows = read_csv_files(spark, root, prefix, DELIVERED_RUN, F.lit(True)).drop("filename")
    rows.withColumn("day", F.col("delivery_date").cast("string")).write.partitionBy("day").parquet(folder)
    return sorted(r[0] for r in spark.read.parquet(folder).select("delivery_date").distinct().collect())


def process_delivery(spark: SparkSession, staged: str, day: dt.date, state_dir: str,
                     clock: Callable[[], dt.datetime] = _now, steps=STEPS) -> None:
    """Run the update steps on the delivery of ``day`` and put its rows into the table of runs.

    Copies of a run within the delivery count once. If a step fails, the next call goes on with
    that step and keeps the finished ones; a finished delivery stays as it is.
    """
    runs = spark.read.schema(DELIVERED_RUN).parquet(f"{staged}/day={day}").dropDuplicates(["run_id"])
    empty = [F.lit(None).cast("string").alias(c) for c in
             ("centrifuge_electricity_used", "centrifuge_processing_time", "task_used")]
    updated = apply_update_steps(spark, runs.select("*", *empty), steps, f"{state_dir}/deliveries/{day}", clock)
    write_batch(updated, f"{state_dir}/runs", int(f"{day:%Y%m%d}"))


def delivered_runs(spark: SparkSession, state_dir: str) -> DataFrame:
    """The table of runs: each ``run_id`` as its latest delivery left it, with the step that touched
    it and when that step succeeded."""
    runs = latest_view(spark, f"{state_dir}/runs", ["run_id"], _UPDATED_RUN)
    at = F.element_at(F.split("task_used", " at "), -1).cast("timestamp_ntz")
    return runs.select("*", step_of("task_used").alias("step"), at.alias("stamped_at")).drop("task_used")


def milk_run_update_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The updated milking table after both steps (written below the shared work folder)."""
    runs = read_table(spark, data_dir, "milk_runs")
    return run_update_tasks(spark, runs, work_path(spark, "milk_run_update_tasks", fresh=True))


def step_of(task_used) -> F.Column:
    c = F.col(task_used) if isinstance(task_used, str) else task_used
    return (F.when(c.startswith(WHOLE_MILK_STEP + " at "), F.lit(WHOLE_MILK_STEP))
            .when(c.startswith(SKIM_MILK_STEP + " at "), F.lit(SKIM_MILK_STEP)))


def task_row_counts(updated: DataFrame) -> DataFrame:
    return (updated.groupBy(step_of("task_used").alias("step"))
            .agg(F.count(F.lit(1)).alias("row_count")))


def milk_task_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows touched by each step (NULL: touched by neither)."""
    return task_row_counts(milk_run_update_tasks(spark, data_dir))


MILK_TASK_ROW_COUNTS_SQL = """
SELECT CASE WHEN fat_percentage = '3' THEN 'whole_milk_updates'
            WHEN fat_percentage IS NOT NULL THEN 'skim_milk_updates' END AS step,
       COUNT(*) AS row_count
FROM milk_runs GROUP BY 1
"""


def energy_by_farm_month(updated: DataFrame) -> DataFrame:
    skim = updated.where((step_of("task_used") == SKIM_MILK_STEP)
                         & F.col("centrifuge_processing_time").isNotNull())
    return (skim.groupBy(F.trim("farm_code").alias("farm_code"),
                         month_start(parse_text_timestamp("centrifuge_start_time")).alias("month"))
            .agg(F.count(F.lit(1)).alias("runs"),
                 F.sum(F.col("centrifuge_processing_time").cast("bigint")).alias("minutes"),
                 exact_sum("centrifuge_electricity_used", 18).alias("energy")))


def milk_energy_by_farm_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skimming runs, minutes and energy per farm and month after the update run."""
    return energy_by_farm_month(milk_run_update_tasks(spark, data_dir))


_MILK_TS = "try_strptime(trim({c}), ['%d.%m.%Y %H:%M:%S', '%d.%m.%Y %H:%M', '%Y-%m-%d %H:%M:%S'])"

MILK_ENERGY_BY_FARM_MONTH_SQL = f"""
WITH t AS (
  SELECT farm_code, {_MILK_TS.format(c='centrifuge_start_time')} AS s,
         {_MILK_TS.format(c='centrifuge_end_time')} AS e, centrifuge_kwph AS kwph
  FROM milk_runs WHERE fat_percentage IS NOT NULL AND fat_percentage <> '3'),
m AS (SELECT farm_code, s, kwph,
             date_diff('minute', date_trunc('minute', s), date_trunc('minute', e)) AS mins FROM t)
SELECT trim(farm_code) AS farm_code, CAST(date_trunc('month', s) AS DATE) AS month,
       COUNT(*) AS runs, SUM(mins) AS minutes,
       CAST(SUM(CAST(round(mins / 60.0, 6) AS DECIMAL(16,6)) * TRY_CAST(trim(kwph) AS DECIMAL(21,12))) AS DOUBLE) AS energy
FROM m WHERE mins IS NOT NULL GROUP BY 1, 2
"""

TYPED_MILK_COLUMNS = {
    "milking_datetime": "timestamp", "cow_number": "bigint", "fat_percentage": "double",
    "farm_code": "bigint", "centrifuge_start_time": "timestamp",
    "centrifuge_end_time": "timestamp", "centrifuge_kwph": "double",
}


def _typed(column: str, kind: str) -> F.Column:
    if kind == "timestamp":
        return parse_text_timestamp(column)
    # Casting alone would also take a type suffix, as in 2.5d.
    number = F.trim(column).rlike("(?i)^([^a-z]*[0-9.](e[+-]?[0-9]+)?|[+-]?(nan|inf|infinity))$")
    return F.when(number, F.expr(f"try_cast(trim({column}) AS {kind.upper()})"))


def validate_typed(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into (good typed rows, bad rows with the columns that failed to cast)."""
    typed = runs.select(
        "*", *[_typed(c, k).alias(f"__t_{c}") for c, k in TYPED_MILK_COLUMNS.items()])
    failures = F.array_compact(F.array(*[
        F.when(F.col(c).isNotNull() & F.col(f"__t_{c}").isNull(), F.lit(c))
        for c in TYPED_MILK_COLUMNS]))
    marked = typed.withColumn("failed_columns", failures)
    good = marked.where(F.size("failed_columns") == 0).select(
        *[F.col(f"__t_{c}").alias(c) for c in TYPED_MILK_COLUMNS])
    bad = marked.where(F.size("failed_columns") > 0).select(*runs.columns, "failed_columns")
    return good, bad


def load_validated(spark: SparkSession, runs: DataFrame, target_dir: str) -> DataFrame:
    """Write good rows to ``<target_dir>/typed`` and bad ones to ``<target_dir>/quarantine``."""
    good, bad = validate_typed(runs)
    bad.write.mode("error").parquet(f"{target_dir}/quarantine")
    good.write.mode("error").parquet(f"{target_dir}/typed")
    return spark.read.parquet(f"{target_dir}/typed")


def milk_runs_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The milking rows set aside by the typed load, with the columns that failed to cast."""
    target = work_path(spark, "milk_runs_typed", fresh=True)
    load_validated(spark, read_table(spark, data_dir, "milk_runs"), target)
    return spark.read.parquet(f"{target}/quarantine")


def milk_runs_typed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed milking table; unparseable rows are set aside in a quarantine table."""
    runs = read_table(spark, data_dir, "milk_runs")
    return load_validated(spark, runs, work_path(spark, "milk_runs_typed", fresh=True))


MILK_RUNS_TYPED_VALIDATION_SQL = f"""
WITH t AS (
  SELECT milking_datetime AS r1, cow_number AS r2, fat_percentage AS r3, farm_code AS r4,
         centrifuge_start_time AS r5, centrifuge_end_time AS r6, centrifuge_kwph AS r7,
         {_MILK_TS.format(c='milking_datetime')} AS milking_datetime,
         TRY_CAST(trim(cow_number) AS BIGINT) AS cow_number,
         TRY_CAST(trim(fat_percentage) AS DOUBLE) AS fat_percentage,
         TRY_CAST(trim(farm_code) AS BIGINT) AS farm_code,
         {_MILK_TS.format(c='centrifuge_start_time')} AS centrifuge_start_time,
         {_MILK_TS.format(c='centrifuge_end_time')} AS centrifuge_end_time,
         TRY_CAST(trim(centrifuge_kwph) AS DOUBLE) AS centrifuge_kwph
  FROM milk_runs)
SELECT milking_datetime, cow_number, fat_percentage, farm_code, centrifuge_start_time,
       centrifuge_end_time, centrifuge_kwph
FROM t
WHERE (r1 IS NULL OR milking_datetime IS NOT NULL) AND (r2 IS NULL OR cow_number IS NOT NULL)
  AND (r3 IS NULL OR fat_percentage IS NOT NULL) AND (r4 IS NULL OR farm_code IS NOT NULL)
  AND (r5 IS NULL OR centrifuge_start_time IS NOT NULL) AND (r6 IS NULL OR centrifuge_end_time IS NOT NULL)
  AND (r7 IS NULL OR centrifuge_kwph IS NOT NULL)
"""


MILK_RUNS_QUARANTINE_SQL = f"""
WITH t AS (
  SELECT *,
         list_filter([
           CASE WHEN milking_datetime IS NOT NULL AND {_MILK_TS.format(c='milking_datetime')} IS NULL THEN 'milking_datetime' END,
           CASE WHEN cow_number IS NOT NULL AND TRY_CAST(trim(cow_number) AS BIGINT) IS NULL THEN 'cow_number' END,
           CASE WHEN fat_percentage IS NOT NULL AND TRY_CAST(trim(fat_percentage) AS DOUBLE) IS NULL THEN 'fat_percentage' END,
           CASE WHEN farm_code IS NOT NULL AND TRY_CAST(trim(farm_code) AS BIGINT) IS NULL THEN 'farm_code' END,
           CASE WHEN centrifuge_start_time IS NOT NULL AND {_MILK_TS.format(c='centrifuge_start_time')} IS NULL THEN 'centrifuge_start_time' END,
           CASE WHEN centrifuge_end_time IS NOT NULL AND {_MILK_TS.format(c='centrifuge_end_time')} IS NULL THEN 'centrifuge_end_time' END,
           CASE WHEN centrifuge_kwph IS NOT NULL AND TRY_CAST(trim(centrifuge_kwph) AS DOUBLE) IS NULL THEN 'centrifuge_kwph' END
         ], lambda x: x IS NOT NULL) AS failed_columns
  FROM milk_runs)
SELECT * FROM t WHERE len(failed_columns) > 0
"""
