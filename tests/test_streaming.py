"""Streaming jobs on small made-up inputs, written as files batch by batch."""

import datetime as dt

from pyspark.sql import functions as F

from tidewater.streaming import deliveries, jobs

T = dt.datetime
EDIT_COLS = "edit_id bigint, employee_id bigint, op string, edited_at timestamp_ntz, dept string, job_title string, city string"


def _write(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


def test_change_feed_late_edit_restart_and_changes(spark, tmp_path):
    src, state = str(tmp_path / "src"), str(tmp_path / "state")
    base = spark.createDataFrame([(1, "a", "x", "p"), (2, "b", "y", "q")],
                                 "employee_id bigint, dept string, job_title string, city string")
    _write(spark, [(10, 1, "update", T(2024, 1, 5), "z", "x", "p"), (11, 3, "insert", T(2024, 1, 2), "d", "w", "r")],
           EDIT_COLS, src)
    first = jobs.run_employee_change_feed(spark, base, src, state, max_files=1)
    assert sorted(map(tuple, first.collect())) == [(1, "z", "x", "p"), (2, "b", "y", "q"), (3, "d", "w", "r")]
    # A late edit dated before the applied one must not override it; a delete and an
    # exact repeat of an earlier edit arrive in the same file.
    _write(spark, [(9, 1, "update", T(2024, 1, 4), "old", "x", "p"), (12, 2, "delete", T(2024, 1, 6), None, None, None),
                   (11, 3, "insert", T(2024, 1, 2), "d", "w", "r")], EDIT_COLS, src)
    second = jobs.run_employee_change_feed(spark, base, src, state, max_files=1)
    assert sorted(map(tuple, second.collect())) == [(1, "z", "x", "p"), (3, "d", "w", "r")]
    # Rerunning with nothing new changes nothing.
    third = jobs.run_employee_change_feed(spark, base, src, state, max_files=1)
    assert sorted(map(tuple, third.collect())) == sorted(map(tuple, second.collect()))
    changes = jobs.change_rows(spark, state)
    # Replaying the change rows batch by batch onto the start state gives the final state.
    cur = {r.employee_id: (r.dept, r.job_title, r.city) for r in base.collect()}
    for b in sorted(r.batch_id for r in changes.select("batch_id").distinct().collect()):
        rows = changes.where(F.col("batch_id") == b).collect()
        for r in rows:
            if r.action == "DELETE":
                assert cur.pop(r.employee_id) == (r.dept, r.job_title, r.city)
        for r in rows:
            if r.action == "INSERT":
                cur[r.employee_id] = (r.dept, r.job_title, r.city)
    assert sorted((k, *v) for k, v in cur.items()) == sorted(map(tuple, second.collect()))


def test_weekly_stream_counts_late_payment_once(spark, tmp_path):
    src, state = str(tmp_path / "src"), str(tmp_path / "state")
    schema = "id bigint, payment_date timestamp_ntz, card_type string, amount_spent double"
    _write(spark, [(1, T(2024, 1, 8, 9), "visa", 5.0), (2, T(2024, 1, 15, 9), "visa", 1.0)], schema, src)
    jobs.run_weekly_spend(spark, src, state)
    _write(spark, [(3, T(2024, 1, 9, 9), "visa", 2.0), (4, T(2024, 1, 1, 0), None, None)], schema, src)
    out = {r.week_start: r.amount_spent for r in jobs.run_weekly_spend(spark, src, state).collect()}
    assert out == {dt.date(2024, 1, 8): 7.0, dt.date(2024, 1, 15): 1.0, dt.date(2024, 1, 1): None}


def test_replayed_batch_writes_nothing(spark, tmp_path):
    from tidewater.streaming.common import read_batches, write_batch
    sink = str(tmp_path / "sink")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string")
    write_batch(df, sink, 0)
    write_batch(df, sink, 0)
    write_batch(df.limit(1), sink, 1)
    rows = sorted(map(tuple, read_batches(spark, sink).collect()))
    assert rows == [(1, "a", 0), (1, "a", 1), (2, "b", 0)]


def test_change_feed_with_compaction_matches(spark, tmp_path):
    import random
    rnd = random.Random(3)
    src, state = str(tmp_path / "src"), str(tmp_path / "state")
    base = spark.createDataFrame([(i, "d0", "j0", "c0") for i in range(1, 6)],
                                 "employee_id bigint, dept string, job_title string, city string")
    # Made-up edits arriving over eight files, in shuffled time order.
    edits = []
    for eid in range(80):
        op = rnd.choice(["update", "update", "delete", "insert"])
        vals = (None, None, None) if op == "delete" else (rnd.choice("ab"), "j", rnd.choice("xy"))
        edits.append((eid, rnd.randint(1, 8), op, T(2024, 1, 1) + dt.timedelta(hours=rnd.randint(0, 50)), *vals))
    rnd.shuffle(edits)
    for i in range(8):
        _write(spark, edits[i * 10:(i + 1) * 10], EDIT_COLS, src)
    out = jobs.run_employee_change_feed(spark, base, src, state, max_files=1, compact_every=3)
    final = {}
    for b in base.collect():
        final[b.employee_id] = (b.dept, b.job_title, b.city)
    last = {}
    for e in edits:
        if e[1] not in last or (e[3], e[0]) > (last[e[1]][3], last[e[1]][0]):
            last[e[1]] = e
    for k, e in last.items():
        if e[2] == "delete":
            final.pop(k, None)
        else:
            final[k] = (e[4], e[5], e[6])
    assert sorted(map(tuple, out.collect())) == sorted((k, *v) for k, v in final.items())
    cur = {r.employee_id: (r.dept, r.job_title, r.city) for r in base.collect()}
    changes = jobs.change_rows(spark, state)
    for b in sorted(r.batch_id for r in changes.select("batch_id").distinct().collect()):
        rows = changes.where(F.col("batch_id") == b).collect()
        for r in rows:
            if r.action == "DELETE":
                assert cur.pop(r.employee_id) == (r.dept, r.job_title, r.city)
        for r in rows:
            if r.action == "INSERT":
                cur[r.employee_id] = (r.dept, r.job_title, r.city)
    assert cur == final


def test_contacts_copy_loads_each_file_once_and_rejects_bad_values(spark, tmp_path):
    import os

    import pytest
    from tidewater.streaming import files as fs

    root = str(tmp_path / "land")
    header = "id,first_name,last_name,catch_phrase,timestamp\n"

    def put(rel, text):
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as fh:
            fh.write(text)

    # Made-up contact files, a keyword file and later a file with an id that is not a number.
    put("contacts/a.csv", header + "1,A,B,\"x, y\",2023-01-01\n1,A,B,\"x, y\",2023-01-01\n")
    put("contacts/keywords.csv", "keyword,added_by,nonsense\nlate,a,b\n")
    table, ckpt = str(tmp_path / "t"), str(tmp_path / "c")
    assert fs.run_contacts_copy(spark, root, table, ckpt) == 2
    assert fs.run_contacts_copy(spark, root, table, ckpt) == 0
    put("contacts/b.csv", header + "2,C,D,z,2023-01-02\n")
    assert fs.run_contacts_copy(spark, root, table, ckpt) == 1
    put("contacts/bad.csv", header + "x3,E,F,w,2023-01-03\n")
    with pytest.raises(Exception):
        fs.run_contacts_copy(spark, root, table, ckpt)
    rows = sorted(tuple(r) for r in fs.contacts_table(spark, table).collect())
    assert [r[:2] for r in rows] == [("contacts/a.csv", 1), ("contacts/a.csv", 1), ("contacts/b.csv", 2)]


def _delivered(spark, rows, path):
    from tidewater.streaming.deliveries import DELIVERED_EDITS
    spark.createDataFrame(rows, DELIVERED_EDITS).coalesce(1).write.mode("append").parquet(path)


def test_delivery_changes_survive_stops_and_repeats(spark, tmp_path, monkeypatch):
    src, state = str(tmp_path / "src"), str(tmp_path / "state")
    base = spark.createDataFrame([(1, "a", "x", "p"), (2, "b", "y", "q")],
                                 "employee_id bigint, dept string, job_title string, city string")
    day = lambda m: dt.date(2024, m, 1)
    # Made-up edits: a change, an insert, an edit that changes nothing, and a delete that comes late.
    change, insert = (10, 1, "update", T(2024, 1, 5), "z", "x", "p"), (11, 3, "insert", T(2024, 1, 6), "d", None, "r")
    same, leave = (12, 2, "update", T(2024, 1, 7), "b", "y", "q"), (9, 1, "delete", T(2024, 1, 4), None, None, None)
    _delivered(spark, [(*change, day(2)), (*change, day(2)), (*same, day(2)), (*insert, day(3)), (*leave, day(3))], src)
    first = sorted(map(tuple, deliveries.run_delivery_feed(spark, base, src, state).collect()), key=str)
    assert first == [(day(2), 1, "a", "x", "p", "DELETE", True), (day(2), 1, "z", "x", "p", "INSERT", True),
                     (day(3), 3, "d", None, "r", "INSERT", False)]
    # The same edits again and one that removes an employee; the job stops after writing the changes.
    _delivered(spark, [(*change, day(4)), (*insert, day(4)), (13, 3, "delete", T(2024, 2, 1), None, None, None, day(4))], src)
    write = deliveries.write_batch

    def stop(rows, sink, batch_id):
        if sink.endswith("delivered_states"):
            raise RuntimeError("stopped")
        return write(rows, sink, batch_id)

    monkeypatch.setattr(deliveries, "write_batch", stop)
    try:
        deliveries.run_delivery_feed(spark, base, src, state)
        raise AssertionError("the job should have stopped")
    except Exception as e:
        assert "stopped" in str(e)
    monkeypatch.undo()
    for _ in range(2):
        log = sorted(map(tuple, deliveries.run_delivery_feed(spark, base, src, state).collect()), key=str)
        assert log == sorted([*first, (day(4), 3, "d", None, "r", "DELETE", False)], key=str)


def test_closed_hours_leave_the_state(spark, tmp_path):
    src, state = str(tmp_path / "src"), str(tmp_path / "state")
    read = [("DB.S.T", "Table", 1), ("DB.S.T", "Table", 1), (None, "Table", 1), ("DB.S.V", "View", 2)]

    def held():
        return spark.read.format("statestore").option("operatorId", 0).load(f"{state}/timely_ckpt").count()

    sizes = []
    for d in range(1, 7):
        start = T(2024, 5, d)
        rows = [(f"q{d}-{i}", start + dt.timedelta(minutes=20 * i), read, start + dt.timedelta(minutes=20 * i + 1)) for i in range(60)]
        # A made-up row that is too late and one just in time, both a day or more after they start.
        rows += [(f"late{d}", start - dt.timedelta(days=1), read, start + dt.timedelta(hours=20)),
                 (f"just{d}", start - dt.timedelta(hours=4), read, start + dt.timedelta(hours=20))]
        spark.createDataFrame([*rows, rows[0]], jobs.FEED_SCHEMA).coalesce(1).write.mode("append").parquet(src)
        out = jobs.run_timely_access_counts(spark, src, state)
        sizes.append(held())
    assert max(sizes[2:]) <= 2 * sizes[0] + 20
    counts = {(r.hour, r.object_name): r.reads for r in out.collect()}
    assert sum(counts.values()) == 6 * 61 * 2 and {name for _, name in counts} == {"DB.S.T"}
    assert counts[T(2024, 5, 2, 20), "DB.S.T"] == 2 and counts[T(2024, 5, 3), "DB.S.T"] == 6


def test_delivery_changes_merge_by_employee_and_broadcast_nothing(spark, capsys):
    base = spark.createDataFrame([(1, "a", "b", "c")], "employee_id long, dept string, job_title string, city string")
    known = spark.createDataFrame([], deliveries._STATE)
    edits = known.withColumn("delivery_date", F.current_date())
    deliveries.delivery_changes(base, known, edits.unionByName(edits)).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
