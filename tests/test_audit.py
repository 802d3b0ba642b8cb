import pytest

from tidewater.plans import audit as A

from .oracle import assert_same, duck


@pytest.mark.parametrize("fn,sql", [
    (A.access_object_rows, A.ACCESS_OBJECT_ROWS_SQL),
    (A.object_reads_by_role_day, A.OBJECT_READS_BY_ROLE_DAY_SQL),
    (A.tag_audit_qualified, A.TAG_AUDIT_QUALIFIED_SQL),
    (A.tagged_table_access_audit, A.TAGGED_TABLE_ACCESS_AUDIT_SQL),
    (A.top_read_objects, A.TOP_READ_OBJECTS_SQL),
    (A.access_log_daily_archive, A.ACCESS_LOG_DAILY_ARCHIVE_SQL),
])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, fn, sql, sf):
    d = f"{data_root}/{sf}"
    assert_same(fn(spark, d), duck(d), sql)


def test_approx_readers_error_bound(spark, sf_medium):
    got = {r.object_name: r.approx_users for r in A.approx_distinct_readers_per_object(spark, sf_medium).collect()}
    exact = dict(duck(sf_medium).sql("""
        SELECT o.objectName, COUNT(DISTINCT a.user_name) FROM access_log a, unnest(a.base_objects_accessed) u(o)
        WHERE o.objectDomain = 'Table' AND o.objectName IS NOT NULL GROUP BY 1""").fetchall())
    assert set(got) == set(exact)
    errs = [abs(got[k] - v) / max(v, 1) for k, v in exact.items()]
    assert max(errs) <= 0.15
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_archive_rerun_is_unchanged(spark, sf_small, tmp_path):
    from tidewater.sources.tables import read_table
    acc = read_table(spark, sf_small, "access_log")
    path = str(tmp_path / "arch")
    first = sorted(map(tuple, A.archive_access_log(spark, acc, path).collect()))
    second = sorted(map(tuple, A.archive_access_log(spark, acc, path).collect()))
    assert first == second
    assert spark.read.parquet(path).count() == acc.distinct().count()
