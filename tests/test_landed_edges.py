"""Landed files with contents that are easy to get wrong; all rows are made up for the tests."""

import os

from tidewater.plans import landing
from tidewater.sources.files import numbered_lines
from tidewater.sources.schema import inferred_schema_rows


def _write(root, path, text):
    full = os.path.join(root, path)
    os.makedirs(os.path.dirname(full), exist_ok=True)
    with open(full, "w") as fh:
        fh.write(text)


def test_line_numbers_survive_a_change_of_cores(spark, tmp_path):
    n = 60_000
    _write(tmp_path, "big/a.csv", "".join(f"line {i}\n" for i in range(1, n + 1)))
    key = "spark.sql.files.minPartitionNum"
    spark.conf.set(key, "4")
    try:
        lines = numbered_lines(spark, str(tmp_path), "big/")
        spark.conf.set(key, "40")
        assert lines.where("line = concat('line ', line_number)").count() == n
    finally:
        spark.conf.unset(key)


def test_quoted_empty_text_is_not_null(spark, tmp_path):
    _write(tmp_path, "contacts/c.csv", 'id,first_name,last_name,catch_phrase,timestamp\n1,"",,x,2024-01-02\n')
    row = landing.quoted_csv_scan(spark, str(tmp_path)).first()
    assert (row.first_name, row.last_name) == ("", None)


def test_keyword_with_a_backslash(spark, tmp_path):
    _write(tmp_path, "contacts/keywords.csv", "keyword,by\na\\b,x\nc_1,x\n")
    _write(tmp_path, "contacts/cx1.csv", "id\n1\n")
    got = {tuple(r) for r in landing.file_keyword_matches(spark, str(tmp_path)).collect()}
    assert got == {("contacts/cx1.csv", "c_1")}


def test_second_load_counts_its_own_rows(spark, tmp_path):
    _write(tmp_path, "txn/a.csv", "date_time,trans_amount\n2024-01-02 03:04:05,1.5\n")
    for _ in range(2):
        load = landing.load_by_size(spark, str(tmp_path), str(tmp_path / "table"))
        assert load.report.first().rows_loaded == 1


def test_small_files_are_loaded_together(spark, tmp_path, monkeypatch):
    for i in range(60):
        _write(tmp_path, f"txn/{i}.csv", "date_time,trans_amount\n2024-01-02 03:04:05,1.5\n")
    monkeypatch.setattr(landing, "PACKED_BYTES", 1500)  # 60 files of 49 bytes make two tasks
    key = "spark.sql.files.maxPartitionBytes"
    spark.conf.set(key, "100")  # Spark alone would take a task for each file
    try:
        landing.load_by_size(spark, str(tmp_path), str(tmp_path / "table"))
    finally:
        spark.conf.unset(key)
    table = spark.read.parquet(str(tmp_path / "table"))
    assert table.count() == 60 and len(table.inputFiles()) == 2


def test_required_columns_are_not_nullable(spark, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq
    schema = pa.schema([pa.field("id", pa.int64(), nullable=False), pa.field("name", pa.string())])
    pq.write_table(pa.table({"id": [1], "name": ["a"]}, schema=schema), tmp_path / "x.parquet")
    assert [r.nullable for r in inferred_schema_rows(spark, str(tmp_path / "x.parquet")).collect()] == [False, True]


def test_typed_milk_rows_take_only_the_stated_layouts(spark):
    from tidewater.plans.milk import TYPED_MILK_COLUMNS, skim_milk_step, validate_typed
    from pyspark.sql import functions as F
    row = {c: "1" for c in TYPED_MILK_COLUMNS} | {c: "2024-01-05 03:04:05" for c in TYPED_MILK_COLUMNS if "time" in c}
    rows = [row, row | {"milking_datetime": "2024-1-5T03:04:05"}, row | {"centrifuge_kwph": "2.5d"}]
    good, bad = validate_typed(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in TYPED_MILK_COLUMNS)))
    assert (good.count(), bad.count()) == (1, 2)
    run = row | {"centrifuge_end_time": "2024-01-05 04:04:05", "centrifuge_kwph": "1.1234567890123",
                 "fat_percentage": "2", "centrifuge_processing_time": None, "centrifuge_electricity_used": None, "task_used": None}
    runs = spark.createDataFrame([run], ", ".join(f"{c} string" for c in run))
    assert skim_milk_step(runs, "s").select(F.col("centrifuge_electricity_used")).first()[0] == "1.1234567890123"
