import datetime as dt

import pytest

from tidewater.plans import milk as M

from .oracle import assert_same, duck

COLS = ("milking_datetime string, cow_number string, fat_percentage string, farm_code string, "
        "centrifuge_start_time string, centrifuge_end_time string, centrifuge_kwph string, "
        "centrifuge_electricity_used string, centrifuge_processing_time string, task_used string")


@pytest.mark.parametrize("fn,sql", [
    (M.milk_task_row_counts, M.MILK_TASK_ROW_COUNTS_SQL),
    (M.milk_energy_by_farm_month, M.MILK_ENERGY_BY_FARM_MONTH_SQL),
    (M.milk_runs_typed_validation, M.MILK_RUNS_TYPED_VALIDATION_SQL),
    (M.milk_runs_quarantine, M.MILK_RUNS_QUARANTINE_SQL),
])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, fn, sql, sf):
    d = f"{data_root}/{sf}"
    assert_same(fn(spark, d), duck(d), sql)


def test_recorded_energy_values(spark, tmp_path):
    # Made-up milking records with known minutes and energy.
    rows = [("1.1.2022 1:00", "1", "2", "7", "1.1.2022 20:23", "1.1.2022 21:40", "11.37", None, None, None),
            ("1.1.2022 1:00", "2", "1", "7", "1.1.2022 14:21:59", "1.1.2022 15:12:00", "10.96", None, None, None),
            ("1.1.2022 1:00", "3", "3", "7", "1.1.2022 14:21", "1.1.2022 15:12", "10.96", None, None, None),
            ("1.1.2022 1:00", "4", "3.0", "7", "2022-01-01 23:50:00", "2.1.2022 0:10", "9", None, None, None),
            ("1.1.2022 1:00", "5", None, "7", "1.1.2022 14:21", "1.1.2022 15:12", "10.96", None, None, None)]
    df = spark.createDataFrame(rows, COLS)
    out = {r.cow_number: r for r in M.run_update_tasks(spark, df, str(tmp_path / "t")).collect()}
    assert (out["1"].centrifuge_processing_time, out["1"].centrifuge_electricity_used) == ("77", "14.59149621")
    assert (out["2"].centrifuge_processing_time, out["2"].centrifuge_electricity_used) == ("51", "9.316")
    assert out["3"].centrifuge_start_time is None and out["3"].centrifuge_kwph is None
    assert out["3"].task_used.startswith("whole_milk_updates at ")
    assert out["4"].centrifuge_processing_time == "20" and out["4"].task_used.startswith("skim_milk_updates at ")
    assert out["5"].task_used is None and out["5"].centrifuge_kwph == "10.96"
    t1 = out["3"].task_used.split(" at ")[1]
    t2 = out["4"].task_used.split(" at ")[1]
    assert t1 < t2


def test_quarantine_holds_exactly_the_unparseable_rows(spark, sf_medium):
    q = M.milk_runs_quarantine(spark, sf_medium)
    good = M.milk_runs_typed_validation(spark, sf_medium).count()
    total = duck(sf_medium).sql("SELECT COUNT(*) FROM milk_runs").fetchall()[0][0]
    rows = q.collect()
    assert good + len(rows) == total
    assert all(r.failed_columns for r in rows)
