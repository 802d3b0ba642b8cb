"""Loads and update steps that are stopped, repeated and continued, on made-up files and rows."""

import datetime as dt
import json
from decimal import Decimal

import pytest

from tidewater.functions.text import with_exact_product
from tidewater.plans import milk


def test_a_failed_step_is_taken_up_again(spark, tmp_path):
    header = "run_id,delivery_date," + ",".join(milk.DELIVERED_RUN.split(", ")[i].split(" ")[0] for i in range(2, 9))
    times = "1.2.2022 10:00,1.2.2022 11:30"
    files = {"first": ["1,2022-02-05,x,1,3,7," + times + ",2.5", "2,2022-02-05,x,1,2,7," + times + ",2.5",
                       "2,2022-02-05,x,1,2,7," + times + ",2.5", "3,2022-02-05,x,1,,7," + times + ",2.5"],
             "second": ["2,2022-03-05,x,1,1,7," + times + ",bad"]}
    (tmp_path / "milk").mkdir()
    for name, lines in files.items():
        (tmp_path / "milk" / f"{name}.csv").write_text("\n".join([header, *lines]) + "\n")
    staged, state = str(tmp_path / "staged"), str(tmp_path / "state")
    days = milk.stage_deliveries(spark, str(tmp_path), staged)
    assert days == [dt.date(2022, 2, 5), dt.date(2022, 3, 5)]
    hours = iter(range(1, 9))
    clock = lambda: dt.datetime(2022, 6, 1, next(hours))

    def stop(runs, stamp):
        raise InterruptedError(stamp)

    with pytest.raises(InterruptedError):
        milk.process_delivery(spark, staged, days[0], state, clock, [milk.STEPS[0], (milk.SKIM_MILK_STEP, stop)])
    milk.process_delivery(spark, staged, days[0], state, clock)
    milk.process_delivery(spark, staged, days[0], state, clock)  # finished: no step runs again
    show = lambda: sorted((r.run_id, r.centrifuge_kwph, r.centrifuge_electricity_used, r.step, r.stamped_at and r.stamped_at.hour)
                          for r in milk.delivered_runs(spark, state).collect())
    first = [(1, None, None, milk.WHOLE_MILK_STEP, 1), (2, "2.5", "3.75", milk.SKIM_MILK_STEP, 3), (3, "2.5", None, None, None)]
    assert show() == first
    milk.process_delivery(spark, staged, days[1], state, clock)
    assert show() == [first[0], (2, "bad", None, milk.SKIM_MILK_STEP, 5), first[2]]


def test_products_keep_every_digit(spark):
    cases = [("1.283333", "11.37", "14.59149621"), ("1.283333", " 1.123456789012345678 ", "1.441769171413580615984774"),
             ("2.000000", "1234567.5", "2469135"), ("0.016667", "-3.50", "-0.0583345"), ("0", "5", "0"), ("1.5", "1e2", "150"),
             ("1.5", ".5", "0.75"), ("100", "1", "100"), ("1.5", "x", None), ("1.5", None, None), (None, "2", None)]
    rows = spark.createDataFrame([(a and Decimal(a), b, c) for a, b, c in cases], "hours decimal(14,6), rate string, want string")
    done = with_exact_product(rows, "got", "hours", 6, "rate")
    assert done.columns == ["hours", "rate", "want", "got"] and done.where("not (got <=> want)").collect() == []
    long = spark.createDataFrame([(Decimal("1.234567"), "1." + "123456789" * 4)], "hours decimal(14,6), rate string")
    with pytest.raises(Exception, match="more than 38 digits"):
        with_exact_product(long, "got", "hours", 6, "rate").collect()
