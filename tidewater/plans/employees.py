"""Staff table jobs: edit merging, change capture, history, masking and JSON export."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.changes import apply_edits, column_changes, version_history
from tidewater.operators.documents import compact_array, grouped_json_arrays, row_json
from tidewater.operators.masking import column_tags, invalid_tags, mask_columns
from tidewater.session import work_path
from tidewater.sources.schema import create_table_from_schema, inferred_schema_rows
from tidewater.sources.tables import append_by_name, read_table

KEY = "employee_id"
EDITED = ("dept", "job_title", "city")
SNAPSHOT_CUTOFF = "2024-04-01 00:00:00"
DEFAULT_ROLES = frozenset({"ROLE_LOW"})


def _employees(spark, data_dir):
    return read_table(spark, data_dir, "employees")


def _edits(spark, data_dir):
    return read_table(spark, data_dir, "employee_edits")


def current_state(employees: DataFrame, edits: DataFrame, as_of=None) -> DataFrame:
    return apply_edits(employees, edits, KEY, "edited_at", "edit_id", EDITED, as_of=as_of)


def employee_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the edit log into the staff table and write the merged snapshot."""
    merged = current_state(_employees(spark, data_dir), _edits(spark, data_dir))
    path = work_path(spark, "employee_current_state", fresh=True)
    merged.write.mode("error").parquet(path)
    return spark.read.parquet(path)


_LAST_EDIT_CTE = """
last_edit0 AS (
  SELECT employee_id, arg_max({{'op': op, 'dept': dept, 'job_title': job_title, 'city': city}},
                              (edited_at, edit_id)) AS l
  FROM employee_edits {where} GROUP BY employee_id),
last_edit AS (SELECT employee_id, l.op AS op, l.dept AS dept, l.job_title AS job_title, l.city AS city
              FROM last_edit0),
after AS (
  SELECT COALESCE(e.employee_id, l.employee_id) AS employee_id,
         e.first_name, e.last_name, e.email, e.country, e.country_code, e.education, e.postcode,
         e.street_num, e.street_name,
         CASE WHEN l.employee_id IS NULL THEN e.city ELSE l.city END AS city,
         CASE WHEN l.employee_id IS NULL THEN e.job_title ELSE l.job_title END AS job_title,
         e.time_zone, e.payroll_iban, e.suffix,
         CASE WHEN l.employee_id IS NULL THEN e.dept ELSE l.dept END AS dept,
         e.title, e.skill_1, e.skill_2, e.skill_3
  FROM employees e FULL OUTER JOIN last_edit l ON e.employee_id = l.employee_id
  WHERE l.op IS NULL OR l.op <> 'delete')"""

EMPLOYEE_CURRENT_STATE_SQL = "WITH " + _LAST_EDIT_CTE.format(where="") + " SELECT * FROM after"


def _changes_sql(tracked: list[str], where: str) -> str:
    cols = ", ".join(tracked)
    same = " AND ".join(f"b.{c} IS NOT DISTINCT FROM a.{c}" for c in tracked)
    bcols = ", ".join(f"b.{c}" for c in tracked)
    acols = ", ".join(f"a.{c}" for c in tracked)
    return ("WITH " + _LAST_EDIT_CTE.format(where=where) + f""",
b AS (SELECT employee_id, {cols} FROM employees), a AS (SELECT employee_id, {cols} FROM after),
j AS (SELECT COALESCE(b.employee_id, a.employee_id) AS id, b.employee_id AS bid, a.employee_id AS aid,
             {", ".join(f"b.{c} AS b_{c}, a.{c} AS a_{c}" for c in tracked)},
             (b.employee_id IS NOT NULL AND a.employee_id IS NOT NULL AND NOT ({same})) AS changed
      FROM b FULL OUTER JOIN a ON b.employee_id = a.employee_id)
SELECT id AS employee_id, {", ".join(f"b_{c} AS {c}" for c in tracked)}, 'DELETE' AS action, changed AS is_update
FROM j WHERE bid IS NOT NULL AND (aid IS NULL OR changed)
UNION ALL
SELECT id AS employee_id, {", ".join(f"a_{c} AS {c}" for c in tracked)}, 'INSERT' AS action, changed AS is_update
FROM j WHERE aid IS NOT NULL AND (bid IS NULL OR changed)""")


def employee_snapshot_diff(spark: SparkSession, data_dir: str,
                           cutoff: str = SNAPSHOT_CUTOFF) -> DataFrame:
    """Net city changes between the extract and its state after edits before ``cutoff``."""
    before = _employees(spark, data_dir)
    after = current_state(before, _edits(spark, data_dir), as_of=cutoff)
    return column_changes(before, after, KEY, ["city"])


EMPLOYEE_SNAPSHOT_DIFF_SQL = _changes_sql(
    ["city"], f"WHERE edited_at < TIMESTAMP '{SNAPSHOT_CUTOFF}'")


def employee_change_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a table from the extract's inferred schema, load it by column name, apply
    the edit batch as a new snapshot, and report net changes of dept and job_title."""
    src = f"{data_dir.rstrip('/')}/employees.parquet"
    root = work_path(spark, "employee_change_tracking", fresh=True)
    table = create_table_from_schema(spark, src, f"{root}/v0")
    append_by_name(spark, spark.read.parquet(src), table)
    before = spark.read.parquet(table)
    after = current_state(before, _edits(spark, data_dir))
    after.write.mode("error").parquet(f"{root}/v1")
    after = spark.read.parquet(f"{root}/v1")
    return column_changes(before, after, KEY, ["dept", "job_title"])


EMPLOYEE_CHANGE_TRACKING_SQL = _changes_sql(["dept", "job_title"], "")


def employee_dept_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity intervals of each employee's dept and job title; written as a table."""
    hist = version_history(_employees(spark, data_dir), _edits(spark, data_dir), KEY,
                           "edited_at", "edit_id", ["dept", "job_title"])
    path = work_path(spark, "employee_dept_history", fresh=True)
    hist.write.mode("error").parquet(path)
    return spark.read.parquet(path)


EMPLOYEE_DEPT_HISTORY_SQL = """
WITH ev AS (
  SELECT employee_id, CAST(NULL AS TIMESTAMP) AS t, -1 AS s, 0 AS f, true AS present, dept, job_title
  FROM employees
  UNION ALL
  SELECT employee_id, edited_at, edit_id, 1, op <> 'delete',
         CASE WHEN op <> 'delete' THEN dept END, CASE WHEN op <> 'delete' THEN job_title END
  FROM employee_edits),
m AS (
  SELECT *, COALESCE(lag(present) OVER w, false) AS pp,
         (dept IS NOT DISTINCT FROM lag(dept) OVER w) AND (job_title IS NOT DISTINCT FROM lag(job_title) OVER w) AS same
  FROM ev WINDOW w AS (PARTITION BY employee_id ORDER BY f, t, s)),
c AS (SELECT * FROM m WHERE present <> pp OR (present AND NOT same)),
v AS (SELECT *, lead(t) OVER (PARTITION BY employee_id ORDER BY f, t, s) AS valid_to FROM c)
SELECT employee_id, dept, job_title, t AS valid_from, valid_to FROM v
WHERE present AND (valid_to IS NULL OR t IS NULL OR t <> valid_to)
"""


def masked_employees(spark: SparkSession, data_dir: str,
                     roles: Iterable[str] = DEFAULT_ROLES) -> DataFrame:
    tags = column_tags(read_table(spark, data_dir, "tag_refs"), "EMPLOYEES", "SENSITIVITY")
    return mask_columns(_employees(spark, data_dir), tags, roles)


def employee_tag_masking(spark: SparkSession, data_dir: str,
                         roles: Iterable[str] = DEFAULT_ROLES) -> DataFrame:
    """The staff table with tagged columns masked unless an active role may see them."""
    return masked_employees(spark, data_dir, roles)


def employee_invalid_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column tags on the staff table whose value is outside the allowed list."""
    tags = column_tags(read_table(spark, data_dir, "tag_refs"), "EMPLOYEES", "SENSITIVITY")
    return invalid_tags(tags).select("column_name", "tag_value")


EMPLOYEE_INVALID_TAGS_SQL = """
SELECT DISTINCT column_name, tag_value FROM tag_refs
WHERE tag_name = 'SENSITIVITY' AND domain = 'COLUMN' AND object_name = 'EMPLOYEES'
  AND (tag_value IS NULL OR tag_value NOT IN ('low', 'high'))
"""


def _masked_col_sql(c: str, roles: frozenset[str]) -> str:
    low_ok = "true" if roles & {"ROLE_LOW", "ROLE_HIGH"} else "false"
    high_ok = "true" if "ROLE_HIGH" in roles else "false"
    return f"""CASE WHEN (SELECT bool_and(CASE WHEN tag_value = 'low' THEN {low_ok}
                                          WHEN tag_value = 'high' THEN {high_ok} ELSE false END)
                     FROM tag_refs WHERE tag_name = 'SENSITIVITY' AND domain = 'COLUMN'
                       AND object_name = 'EMPLOYEES' AND column_name = '{c}') = false
            THEN '***MASKED***' ELSE CAST({c} AS VARCHAR) END AS {c}"""


_EMP_TEXT_COLS = ["first_name", "last_name", "email", "country", "country_code", "education",
                  "postcode", "street_name", "city", "job_title", "time_zone", "payroll_iban",
                  "suffix", "dept", "title", "skill_1", "skill_2", "skill_3"]


def _masked_select_sql(roles: frozenset[str]) -> str:
    cols = []
    for c in ["employee_id", "first_name", "last_name", "email", "country", "country_code",
              "education", "postcode", "street_num", "street_name", "city", "job_title",
              "time_zone", "payroll_iban", "suffix", "dept", "title", "skill_1", "skill_2",
              "skill_3"]:
        cols.append(_masked_col_sql(c, roles) if c in _EMP_TEXT_COLS else c)
    return "SELECT " + ", ".join(cols) + " FROM employees"


EMPLOYEE_TAG_MASKING_SQL = _masked_select_sql(DEFAULT_ROLES)

JSON_FIELDS = ("city", "country_code", "dept", "employee_id", "first_name", "last_name")


def rows_to_json(df: DataFrame) -> DataFrame:
    """``(employee_id, json)``: alphabetical keys, NULL keys dropped, skills packed."""
    doc = row_json(df, [*JSON_FIELDS,
                        compact_array("skill_1", "skill_2", "skill_3").alias("skills")])
    return df.select(KEY, doc.alias("json"))


def employee_rows_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each staff row as one JSON object text with its skills in one array."""
    return rows_to_json(_employees(spark, data_dir))


def employee_masked_json_export(spark: SparkSession, data_dir: str,
                                roles: Iterable[str] = DEFAULT_ROLES) -> DataFrame:
    """JSON export of staff rows, masked for ``roles`` before serialising, so no unmasked
    value of a hidden column leaves the job."""
    return rows_to_json(masked_employees(spark, data_dir, roles))


def dept_employee_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dept (NULL one group): row count and a JSON array of its rows by employee id."""
    emp = _employees(spark, data_dir)
    doc = F.to_json(F.struct(*[F.col(c) for c in emp.columns]))
    return grouped_json_arrays(emp, "dept", KEY, doc, out="employees", count="employee_count")


def inferred_file_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column names, types, nullability and positions inferred from the staff extract,
    and an empty table created from them below the shared work folder."""
    src = f"{data_dir.rstrip('/')}/employees.parquet"
    create_table_from_schema(spark, src, work_path(spark, "inferred_file_schema", fresh=True))
    return inferred_schema_rows(spark, src)


INFERRED_FILE_SCHEMA_SQL = """
SELECT column_name,
       CASE column_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string'
            WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' WHEN 'DATE' THEN 'date'
            WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'BOOLEAN' THEN 'boolean'
            ELSE lower(column_type) END AS data_type,
       "null" = 'YES' AS nullable,
       CAST(row_number() OVER () AS INTEGER) AS ordinal
FROM (DESCRIBE employees)
"""


def _rows_to_json_sql(source: str) -> str:
    return f"""
SELECT employee_id,
       regexp_replace(regexp_replace(CAST(to_json({{'city': city, 'country_code': country_code,
              'dept': dept, 'employee_id': employee_id, 'first_name': first_name,
              'last_name': last_name,
              'skills': list_filter([skill_1, skill_2, skill_3], lambda x: x IS NOT NULL)}}) AS VARCHAR),
              '"[a-z_]+":null,?', '', 'g'), ',}}$', '}}') AS json
FROM ({source})"""


EMPLOYEE_ROWS_TO_JSON_SQL = _rows_to_json_sql("SELECT * FROM employees")

EMPLOYEE_MASKED_JSON_EXPORT_SQL = _rows_to_json_sql(EMPLOYEE_TAG_MASKING_SQL)

DEPT_EMPLOYEE_DOCUMENTS_SQL = r"""
SELECT dept, COUNT(*) AS employee_count,
       '[' || string_agg(doc, ',' ORDER BY employee_id) || ']' AS employees
FROM (SELECT dept, employee_id,
             regexp_replace(regexp_replace(CAST(to_json(e) AS VARCHAR), '"[a-z_0-9]+":null,?', '', 'g'),
                            ',}$', '}') AS doc
      FROM employees AS e)
GROUP BY dept
"""


def employee_edit_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each employee's edits as one JSON array text in the order they took effect."""
    edits = read_table(spark, data_dir, "employee_edits").select(
        "employee_id", "edit_id", "op", "edited_at", "dept", "job_title", "city").distinct()
    doc = F.to_json(F.struct("edit_id", "op", F.date_format("edited_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("edited_at"),
                             "dept", "job_title", "city"))
    # An employee has a handful of edits, so one row can hold them.
    ordered = F.sort_array(F.collect_list(F.struct("edited_at", "edit_id", doc.alias("doc"))))
    return edits.groupBy("employee_id").agg(
        F.count("*").alias("edit_count"),
        F.concat(F.lit("["), F.array_join(F.transform(ordered, lambda x: x["doc"]), ","), F.lit("]")).alias("edits"))
