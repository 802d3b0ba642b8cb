import datetime as dt
import math

import pytest

from tidewater.plans import payments as P

from .oracle import assert_same, duck


@pytest.mark.parametrize("fn,sql", [
    (P.weekly_card_spend, P.WEEKLY_CARD_SPEND_SQL),
    (P.weekly_spend_by_card, P.WEEKLY_SPEND_BY_CARD_SQL),
    (P.payments_daily_by_card, P.PAYMENTS_DAILY_BY_CARD_SQL),
    (P.payment_date_bounds, P.PAYMENT_DATE_BOUNDS_SQL),
    (P.ordered_payment_ids, P.ORDERED_PAYMENT_IDS_SQL),
    (P.weekly_spend_trend, P.WEEKLY_SPEND_TREND_SQL),
])
def test_matches_sql(spark, sf_medium, fn, sql):
    assert_same(fn(spark, sf_medium), duck(sf_medium), sql)


def test_weekly_range_is_applied_after_summing(spark):
    # Made-up payments around a week boundary.
    rows = [(1, dt.datetime(2024, 1, 7, 23, 0), "Visa ", 10.0),   # Sunday -> week of Jan 1
            (2, dt.datetime(2024, 1, 8, 1, 0), "visa", 5.0),       # Monday -> week of Jan 8
            (3, dt.datetime(2024, 1, 10, 1, 0), None, None),
            (4, dt.datetime(2024, 1, 31, 1, 0), "MASTERCARD", -2.0)]
    df = spark.createDataFrame(rows, "id bigint, payment_date timestamp_ntz, card_type string, amount_spent double")
    out = P.weekly_spend(df, "2024-01-03", "2024-01-29").collect()
    assert [(r.week_start, r.amount_spent) for r in out] == [
        (dt.date(2024, 1, 8), 5.0), (dt.date(2024, 1, 29), -2.0)]
    assert P.default_week_range(df) == (dt.date(2024, 1, 1), dt.date(2024, 1, 29))


def test_ids_are_consecutive_and_partitioning_free(spark):
    df = spark.range(0, 5000).selectExpr("id % 97 as k", "id")
    from pyspark.sql import functions as F
    from tidewater.operators.ids import assign_ids
    a = assign_ids(df.repartition(7), [F.col("k"), F.col("id")], "seq", 10, 2, partitions=5)
    rows = sorted(a.collect(), key=lambda r: r.seq)
    assert [r.seq for r in rows] == list(range(10, 10 + 2 * 5000, 2))
    keys = [(r.k, r.id) for r in rows]
    assert keys == sorted(keys)


def test_quantiles_within_rank_error(spark, sf_medium):
    out = {r.week_start: r for r in P.approx_weekly_amount_quantiles(spark, sf_medium).collect()}
    con = duck(sf_medium)
    weeks = con.sql("""SELECT CAST(date_trunc('week', payment_date) AS DATE) w, list(amount_spent ORDER BY amount_spent)
                       FROM payments WHERE amount_spent IS NOT NULL AND payment_date IS NOT NULL GROUP BY 1""").fetchall()
    assert len(weeks) == len(out)
    for w, vals in weeks:
        r = out[w]
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1
