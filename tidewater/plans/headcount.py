"""Daily headcount per department, from the staff extract and its edit log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.sources.tables import read_table


def dept_headcount_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees present per department at the end of every day that the edit log spans.

    Each employee's last edit of a day gives the state at its end. Only moves between states
    are summed, so the work follows the number of edits, not employees times days.
    """
    edits = read_table(spark, data_dir, "employee_edits")
    day = F.to_date("edited_at")
    first, last = edits.agg(F.min(day), F.max(day)).first()
    if first is None:
        return spark.createDataFrame([], "day date, dept string, headcount bigint")
    state = F.struct((F.col("op") != "delete").alias("present"), "dept")
    ends = edits.groupBy("employee_id", day.alias("day")).agg(
        F.max_by(state, F.struct("edited_at", "edit_id")).alias("now"))
    start = read_table(spark, data_dir, "employees").select(
        "employee_id", F.lit(None).cast("date").alias("day"), F.struct(F.lit(True).alias("present"), "dept").alias("now"))
    before = F.lag("now").over(Window.partitionBy("employee_id").orderBy("day"))
    moves = start.unionByName(ends).select("day", "now", before.alias("before")).select(
        F.coalesce("day", F.lit(first)).alias("day"), F.explode(F.array(
            F.struct(F.col("now.dept").alias("dept"), F.when(F.col("now.present"), 1).otherwise(0).alias("step")),
            F.struct(F.col("before.dept").alias("dept"), F.when(F.col("before.present"), -1).otherwise(0).alias("step")))).alias("m"))
    steps = moves.where("m.step != 0").groupBy("day", "m.dept").agg(F.sum("m.step").alias("step"))
    by_day = Window.partitionBy("dept").orderBy("day")
    until = F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), F.lit(last))
    return (steps.select("dept", "day", until.alias("until"), F.sum("step").over(by_day).alias("headcount"))
            .where("headcount > 0").select(F.explode(F.sequence("day", "until")).alias("day"), "dept", "headcount"))


DEPT_HEADCOUNT_BY_DAY_SQL = """
WITH days AS (SELECT CAST(unnest(generate_series(CAST(MIN(edited_at) AS DATE), CAST(MAX(edited_at) AS DATE),
                                                 INTERVAL 1 DAY)) AS DATE) AS day FROM employee_edits),
latest AS (SELECT day, employee_id, arg_max({'op': op, 'dept': dept}, (edited_at, edit_id)) AS l
           FROM days JOIN employee_edits ON CAST(edited_at AS DATE) <= day GROUP BY 1, 2),
present AS (SELECT day, l.dept AS dept FROM latest WHERE l.op <> 'delete'
            UNION ALL
            SELECT days.day, m.dept FROM days CROSS JOIN employees m
            LEFT JOIN latest ON latest.day = days.day AND latest.employee_id = m.employee_id
            WHERE latest.employee_id IS NULL)
SELECT day, dept, COUNT(*) AS headcount FROM present GROUP BY 1, 2
"""
