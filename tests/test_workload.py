import pytest

from tests.oracle import assert_same, duck
from tidewater.plans import headcount, workload


@pytest.mark.parametrize("job,sql", [
    (workload.access_log_late_arrivals, workload.ACCESS_LOG_LATE_ARRIVALS_SQL),
    (workload.warehouse_peak_concurrency, workload.WAREHOUSE_PEAK_CONCURRENCY_SQL),
    (workload.tables_read_together, workload.TABLES_READ_TOGETHER_SQL),
    (workload.query_template_costs, workload.QUERY_TEMPLATE_COSTS_SQL),
    (headcount.dept_headcount_by_day, headcount.DEPT_HEADCOUNT_BY_DAY_SQL),
])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, sf):
    folder = f"{data_root}/{sf}"
    assert_same(job(spark, folder), duck(folder), sql)


def test_query_template_keeps_unclosed_marks(spark):
    texts = ["SELECT 'a''b', 12.5 /* note\n 7 */ FROM  T\n", "select /* 1 'x"]
    rows = spark.createDataFrame([(t,) for t in texts], "q string").select(workload.query_template("q")).collect()
    assert [r[0] for r in rows] == ["select ??, ?.? from t", "select /* ? 'x"]
