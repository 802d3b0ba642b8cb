import datetime as dt
import json

import pytest

from tidewater.operators.changes import apply_edits, column_changes, version_history
from tidewater.plans import employees as E

from .oracle import assert_same, duck


@pytest.mark.parametrize("fn,sql", [
    (E.employee_current_state, E.EMPLOYEE_CURRENT_STATE_SQL),
    (E.employee_snapshot_diff, E.EMPLOYEE_SNAPSHOT_DIFF_SQL),
    (E.employee_change_tracking, E.EMPLOYEE_CHANGE_TRACKING_SQL),
    (E.employee_dept_history, E.EMPLOYEE_DEPT_HISTORY_SQL),
    (E.employee_tag_masking, E.EMPLOYEE_TAG_MASKING_SQL),
    (E.inferred_file_schema, E.INFERRED_FILE_SCHEMA_SQL),
    (E.employee_rows_to_json, E.EMPLOYEE_ROWS_TO_JSON_SQL),
    (E.employee_masked_json_export, E.EMPLOYEE_MASKED_JSON_EXPORT_SQL),
    (E.dept_employee_documents, E.DEPT_EMPLOYEE_DOCUMENTS_SQL),
])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, fn, sql, sf):
    d = f"{data_root}/{sf}"
    assert_same(fn(spark, d), duck(d), sql)


def _skills(r):
    return [s for s in (r[17], r[18], r[19]) if s is not None]


def test_rows_to_json(spark, sf_medium):
    got = {r.employee_id: r.json for r in E.employee_rows_to_json(spark, sf_medium).collect()}
    rows = duck(sf_medium).sql("SELECT * FROM employees").fetchall()
    assert len(got) == len(rows)
    for r in rows:
        want = {"city": r[10], "country_code": r[5], "dept": r[15], "employee_id": r[0],
                "first_name": r[1], "last_name": r[2], "skills": _skills(r)}
        want = {k: v for k, v in want.items() if v is not None}
        doc = json.loads(got[r[0]])
        assert list(doc.items()) == list(want.items())


def test_masked_export_never_leaks(spark, sf_medium):
    got = {r.employee_id: json.loads(r.json) for r in E.employee_masked_json_export(spark, sf_medium).collect()}
    for doc in got.values():
        assert doc["last_name"] == "***MASKED***"
    high = {r.employee_id: json.loads(r.json) for r in
            E.employee_masked_json_export(spark, sf_medium, roles={"ROLE_HIGH"}).collect()}
    assert all(d.get("last_name") != "***MASKED***" for d in high.values())
    none = {r.employee_id: json.loads(r.json) for r in
            E.employee_masked_json_export(spark, sf_medium, roles=set()).collect()}
    assert all(d["first_name"] == "***MASKED***" and d["city"] == "***MASKED***" for d in none.values())


def test_dept_documents(spark, sf_medium):
    out = {r.dept: r for r in E.dept_employee_documents(spark, sf_medium).collect()}
    con = duck(sf_medium)
    depts = con.sql("SELECT dept, list(employee_id ORDER BY employee_id), count(*) FROM employees GROUP BY 1").fetchall()
    assert len(depts) == len(out)
    for dept, ids, n in depts:
        docs = json.loads(out[dept].employees)
        assert out[dept].employee_count == n
        assert [d["employee_id"] for d in docs] == ids
        assert all(v is not None for d in docs for v in d.values())


def test_inferred_schema(spark, sf_medium):
    rows = E.inferred_file_schema(spark, sf_medium).orderBy("ordinal").collect()
    assert rows[0].column_name == "employee_id" and rows[0].data_type == "bigint"
    assert [r.ordinal for r in rows] == list(range(1, 21))
    assert {r.column_name: r.data_type for r in rows}["street_num"] == "decimal(38,0)"


T = dt.datetime


def _k(r):
    return tuple((x is None, x if x is not None else 0) for x in r)


def test_change_semantics(spark):
    # Made-up staff rows and edits.
    base = spark.createDataFrame([(1, "a", "x"), (2, "b", "y"), (3, "c", None)],
                                 "employee_id bigint, dept string, city string")
    # (edit_id, id, op, time, dept, city): a revert, a delete, an insert, a NULL-to-value,
    # a late edit that loses to a later-dated one, and an exact repeat.
    edits = spark.createDataFrame([
        (10, 1, "update", T(2024, 1, 2), "z", "x"), (11, 1, "update", T(2024, 1, 3), "a", "x"),
        (12, 2, "delete", T(2024, 1, 2), None, None), (13, 4, "insert", T(2024, 1, 2), "d", "w"),
        (14, 3, "update", T(2024, 1, 5), "c", "v"), (9, 3, "update", T(2024, 1, 4), "q", "q"),
        (14, 3, "update", T(2024, 1, 5), "c", "v")],
        "edit_id bigint, employee_id bigint, op string, edited_at timestamp_ntz, dept string, city string")
    after = apply_edits(base, edits, "employee_id", "edited_at", "edit_id", ["dept", "city"])
    assert sorted(map(tuple, after.collect()), key=_k) == [(1, "a", "x"), (3, "c", "v"), (4, "d", "w")]
    ch = sorted(map(tuple, column_changes(base, after, "employee_id", ["dept", "city"]).collect()), key=_k)
    assert ch == [(2, "b", "y", "DELETE", False), (3, "c", "v", "INSERT", True),
                  (3, "c", None, "DELETE", True), (4, "d", "w", "INSERT", False)]
    h = sorted(map(tuple, version_history(base, edits, "employee_id", "edited_at", "edit_id",
                                          ["dept"]).collect()), key=lambda r: (r[0], r[2] or T(1, 1, 1)))
    assert h == [(1, "a", None, T(2024, 1, 2)), (1, "z", T(2024, 1, 2), T(2024, 1, 3)),
                 (1, "a", T(2024, 1, 3), None), (2, "b", None, T(2024, 1, 2)),
                 (3, "c", None, T(2024, 1, 4)), (3, "q", T(2024, 1, 4), T(2024, 1, 5)),
                 (3, "c", T(2024, 1, 5), None), (4, "d", T(2024, 1, 2), None)]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_invalid_tags(spark, data_root, sf):
    d = f"{data_root}/{sf}"
    assert_same(E.employee_invalid_tags(spark, d), duck(d), E.EMPLOYEE_INVALID_TAGS_SQL)


def _history_model(base, edits):
    out = []
    for emp in sorted({b[0] for b in base} | {e[1] for e in edits}):
        state = None
        cur_from = None
        b = [x for x in base if x[0] == emp]
        if b:
            state, cur_from = b[0][1], None
        present = bool(b)
        opened = present
        for eid, _, op, t, dept in sorted((e for e in edits if e[1] == emp), key=lambda e: (e[3], e[0])):
            if op == "delete":
                if present:
                    out.append((emp, state, cur_from, t))
                present, state = False, None
            elif not present or dept != state:
                if present:
                    out.append((emp, state, cur_from, t))
                present, state, cur_from = True, dept, t
        if present:
            out.append((emp, state, cur_from, None))
    return sorted((r for r in out if r[2] is None or r[2] != r[3]), key=_k)


def test_history_matches_sequential_model(spark):
    import random
    # Made-up random edit log.
    rnd = random.Random(5)
    base = [(1, "a"), (2, None), (3, "c")]
    edits = []
    t0 = T(2024, 1, 1)
    for eid in range(400):
        emp = rnd.choice([1, 1, 1, 2, 3, 4])
        # Many edits inside one hour and some spread over days, ties on time included.
        t = t0 + dt.timedelta(minutes=rnd.choice([0, 1, 5, 59, 61, 600, 3000, 3000]))
        op = rnd.choice(["update", "update", "delete", "insert"])
        edits.append((eid, emp, op, t, None if op == "delete" else rnd.choice(["a", "b", None])))
    bdf = spark.createDataFrame(base, "employee_id bigint, dept string")
    edf = spark.createDataFrame(edits, "edit_id bigint, employee_id bigint, op string, edited_at timestamp_ntz, dept string")
    got = sorted(map(tuple, version_history(bdf, edf, "employee_id", "edited_at", "edit_id", ["dept"]).collect()), key=_k)
    assert got == _history_model(base, edits)


def test_masking_rules(spark):
    from tidewater.operators.masking import MASK, mask_columns
    # Made-up people and tags: a low column, a high column, a column tagged twice, a
    # column with a value outside the list, and an untagged column.
    df = spark.createDataFrame([("Ann", "Lee", "x", "m", "hero"), (None, None, None, None, "v")],
                               "first_name string, last_name string, both string, odd string, hero_name string")
    tags = spark.createDataFrame([("first_name", "low"), ("last_name", "high"), ("both", "low"),
                                  ("both", "high"), ("odd", "medium")], "column_name string, tag_value string")

    def run(roles):
        return [tuple(r) for r in mask_columns(df, tags, roles).collect()]

    assert run([]) == [(MASK, MASK, MASK, MASK, "hero"), (MASK, MASK, MASK, MASK, "v")]
    assert run(["ROLE_LOW"]) == [("Ann", MASK, MASK, MASK, "hero"), (None, MASK, MASK, MASK, "v")]
    assert run(["ROLE_LOW", "ROLE_HIGH"]) == [("Ann", "Lee", "x", MASK, "hero"), (None, None, None, MASK, "v")]
