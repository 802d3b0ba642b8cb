"""Landed-file sources on small files the tests write themselves."""

import os

from tidewater.plans import landing
from tidewater.sources.files import list_files, numbered_lines, whole_files


def _files(root, files):
    for rel, text in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(text)


def test_line_numbers_do_not_depend_on_splits(spark, tmp_path):
    root = str(tmp_path)
    big = "".join(f"line {i}\n" + ("\n" if i % 7 == 0 else "") for i in range(1, 30001))
    _files(root, {"in/big file+1.csv": big, "in/small.csv": "h\n\nx\n"})
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
        rows = numbered_lines(spark, root, "in/").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    big_rows = sorted((r.line_number, r.line) for r in rows if r.file_path == "in/big file+1.csv")
    assert big_rows == [(i, f"line {i}") for i in range(1, 30001)]
    assert sorted((r.line_number, r.line) for r in rows if r.file_path == "in/small.csv") == [(1, "h"), (2, "x")]


def test_listing_and_whole_text_include_empty_files(spark, tmp_path):
    root = str(tmp_path)
    _files(root, {"a/x y.csv": "h\n1\n", "a/empty.csv": "", "a/deep/er/z.json": "[1]", "b/other.txt": "o"})
    got = {r.file_path: r.byte_size for r in list_files(spark, root, "a/").collect()}
    assert got == {"a/x y.csv": 4, "a/empty.csv": 0, "a/deep/er/z.json": 3}
    texts = {r.file_path: r.text for r in whole_files(spark, root).collect()}
    assert texts["a/empty.csv"] == "" and texts["a/x y.csv"] == "h\n1\n" and texts["b/other.txt"] == "o"


def _txn_file(size):
    header = "date_time,trans_amount\n"
    line = "2022-01-01 10:00:00,1.50\n"
    k = (size - len(header) - 30) // len(line)
    rest = size - len(header) - k * len(line)
    last = "2022-01-01 10:00:00,1." + "0" * (rest - len("2022-01-01 10:00:00,1.\n")) + "\n"
    text = header + line * k + last
    assert len(text.encode()) == size
    return text, k + 1


def test_size_tiers_at_the_threshold(spark, tmp_path):
    root = str(tmp_path)
    at, n_at = _txn_file(10000)
    below, n_below = _txn_file(9999)
    _files(root, {"txn/at.csv": at, "txn/below.csv": below, "txn/empty.csv": "",
                  "txn/header_only.csv": "date_time,trans_amount\n"})
    load = landing.load_by_size(spark, root, str(tmp_path / "table"), "txn/", 10000)
    rep = {r.file_path: (r.byte_size, r.tier, r.rows_loaded) for r in load.report.collect()}
    assert rep["txn/at.csv"] == (10000, "large", n_at)
    assert rep["txn/below.csv"] == (9999, "small", n_below)
    assert rep["txn/empty.csv"] == (0, "small", 0)
    assert rep["txn/header_only.csv"][1:] == ("small", 0)
    assert load.message() == f"{n_at + n_below} rows were added"
    assert spark.read.parquet(str(tmp_path / "table")).count() == n_at + n_below


def test_ids_split_runs_of_identical_rows(spark):
    from pyspark.sql import functions as F
    from tidewater.operators.ids import assign_ids
    df = spark.range(0, 4000).select(F.lit(7).alias("k"))
    out = assign_ids(df, [F.col("k")], "seq", partitions=4)
    per_part = out.groupBy(F.spark_partition_id()).count().collect()
    assert sorted(r.seq for r in out.collect()) == list(range(1, 4001))
    assert len(per_part) > 1


def test_keywords_are_like_patterns(spark, tmp_path):
    root = str(tmp_path)
    header = "id,first_name,last_name,catch_phrase,timestamp\n"
    # Made-up contact files and a keyword file with wildcards, an empty keyword and a
    # file matching two keywords.
    _files(root, {
        "c/keywords.csv": "keyword,added_by,nonsense\nre_do,a,b\nla%e,a,b\n,ghost,z\nextra,a,b\n",
        "c/data_re-do.csv": header + "1,A,B,\"x, y\",2023-01-01\n", "c/data_redo.csv": header,
        "c/data_late_extra.csv": header + "2,A,B,x,2023-01-02\n\n3,C,D,y,2023-01-03\n",
        "c/plain.csv": header + "4,A,B,x,2023-01-04\n",
        "c/extra_header_only.csv": header,
    })
    m = sorted(map(tuple, landing.file_keyword_matches(spark, root, "c/").collect()))
    assert m == [("c/data_late_extra.csv", "extra"), ("c/data_late_extra.csv", "la%e"),
                 ("c/data_re-do.csv", "re_do"), ("c/extra_header_only.csv", "extra")]
    counts = sorted(map(tuple, landing.keyword_file_row_counts(
        spark, root, "c/", str(tmp_path / "tables")).collect()))
    assert counts == [("c/data_late_extra.csv", 2), ("c/data_re-do.csv", 1)]


def test_append_by_name(spark, tmp_path):
    from tidewater.sources.tables import append_by_name
    path = str(tmp_path / "t")
    spark.createDataFrame([], "country_name string, country_code string, year bigint, gdp double").write.parquet(path)
    # Made-up rows with reordered, differently cased, missing and extra columns.
    df = spark.createDataFrame([("1999", "Aland", "x")], "YEAR string, Country_Name string, notes string")
    append_by_name(spark, df, path)
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [("Aland", None, 1999, None)]


def test_csv_fields(spark):
    from tidewater.sources.files import csv_fields
    # Made-up CSV lines: quoted commas, doubled quotes, empty fields, many columns.
    lines = ['a,"b, c",d', '"x ""y"" z",,""', ",".join(str(i) for i in range(100))]
    got = [r.f for r in spark.createDataFrame([(l,) for l in lines], "line string").select(
        csv_fields("line").alias("f")).collect()]
    assert got[0] == ["a", "b, c", "d"]
    assert got[1] == ['x "y" z', None, ""]
    assert got[2] == [str(i) for i in range(100)]
