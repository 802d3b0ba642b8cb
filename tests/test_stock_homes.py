import datetime as dt

import pytest

from tidewater.plans import homes as H
from tidewater.plans import stock as S
from tidewater.functions.buckets import range_bucket

from .oracle import assert_same, duck


@pytest.mark.parametrize("fn,sql", [
    (S.stock_forward_fill, S.STOCK_FORWARD_FILL_SQL),
    (S.previous_stock_value, S.PREVIOUS_STOCK_VALUE_SQL),
    (S.latest_prior_check_date, S.LATEST_PRIOR_CHECK_DATE_SQL),
    (S.stock_asof_fill, S.STOCK_ASOF_FILL_SQL),
    (S.stock_daily_gap_fill, S.STOCK_DAILY_GAP_FILL_SQL),
    (H.home_price_buckets, H.HOME_PRICE_BUCKETS_SQL),
    (H.home_price_bucket_counts, H.HOME_PRICE_BUCKET_COUNTS_SQL),
])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, fn, sql, sf):
    d = f"{data_root}/{sf}"
    assert_same(fn(spark, d), duck(d), sql)


def test_bucket_rules(spark):
    lists = ["0-1,2-310000,310001-400000,400001-500000", "0-210000,210001-350000",
             "0-250000,250001-290001,290002-320000,320001-360000,360001-410000,410001-470001"]
    prices = ["290000.00", "320000.00", "399999.99", "400000.00", "470000.00", "510000.00",
              "250000.50", "310000.50", None]
    want = {"290000.00": (2, 2, 2), "320000.00": (3, 2, 3), "399999.99": (3, 2, 5),
            "400000.00": (3, 2, 5), "470000.00": (4, 2, 6), "510000.00": (4, 2, 6),
            "250000.50": (2, 2, 9999), "310000.50": (4, 2, 3), None: (4, 2, 9999)}
    df = spark.createDataFrame([(p,) for p in prices], "p string").selectExpr(
        "p", "cast(p as decimal(11,2)) as price")
    cols = [range_bucket(spark, "price", l).alias(f"b{i}") for i, l in enumerate(lists)]
    got = {r.p: (r.b0, r.b1, r.b2) for r in df.select("p", *cols).collect()}
    assert got == want
    empty = df.select(range_bucket(spark, "price", "").alias("b")).distinct().collect()
    assert [r.b for r in empty] == [1]


def test_fill_variants_differ_as_specified(spark):
    # Made-up checks (id, product, amount, date): a NULL before any value, a same-day later value,
    # and two values on the matched date.
    rows = [(1, "a", None, dt.date(2024, 1, 1)), (2, "a", 5, dt.date(2024, 1, 2)),
            (3, "a", None, dt.date(2024, 1, 3)), (4, "a", 7, dt.date(2024, 1, 3)),
            (5, "b", 1, dt.date(2024, 1, 1)), (6, "b", 2, dt.date(2024, 1, 1)),
            (7, "b", None, dt.date(2024, 1, 2)), (8, None, None, None)]
    df = spark.createDataFrame(rows, "id bigint, product string, stock_amount bigint, date_of_check date")
    from tidewater.operators.fills import carry_forward
    ff = {r.id: r.f for r in carry_forward(df, "product", "date_of_check", "id", "stock_amount", "f").collect()}
    assert ff == {1: None, 2: 5, 3: 5, 4: 7, 5: 1, 6: 2, 7: 2, 8: None}


def _brute_fill(rows, include_current):
    """Per product (NULL a group), in (date NULLS LAST, id) order, last non-NULL amount."""
    out = {}
    groups = {}
    for r in rows:
        groups.setdefault(r[1], []).append(r)
    for g in groups.values():
        g.sort(key=lambda r: (r[3] is None, r[3] or dt.date.min, r[0]))
        last = None
        for r in g:
            if include_current and r[2] is not None:
                last = r[2]
            out[r[0]] = last
            if not include_current and r[2] is not None:
                last = r[2]
    return out


def _brute_last_date(rows):
    out = {}
    for r in rows:
        if r[1] is None or r[3] is None:
            out[r[0]] = None
            continue
        ds = [v[3] for v in rows if v[1] == r[1] and v[2] is not None and v[3] is not None and v[3] <= r[3]]
        out[r[0]] = max(ds) if ds else None
    return out


def test_fills_match_brute_force_on_random_rows(spark):
    import random
    from tidewater.operators import fills
    rnd = random.Random(11)
    # Made-up checks: few products (and NULL), repeated and NULL dates, ids spanning
    # several id buckets so the chunked scan crosses chunk boundaries.
    rows = []
    for i in range(300):
        rid = i * 9000 + rnd.randint(0, 50)
        rows.append((rid, rnd.choice(["p", "q", None]), rnd.choice([None, None, rnd.randint(0, 9)]),
                     rnd.choice([None, dt.date(2024, 1, rnd.randint(1, 6))])))
    df = spark.createDataFrame(rows, "id bigint, product string, stock_amount bigint, date_of_check date")
    for inc in (True, False):
        got = {r.id: r.f for r in fills.carry_forward(df, "product", "date_of_check", "id",
                                                      "stock_amount", "f", include_current=inc).collect()}
        assert got == _brute_fill(rows, inc)
    got = {r.id: r.d for r in fills.latest_flagged_date(
        df, "product", "date_of_check", df["stock_amount"].isNotNull(), "d").collect()}
    assert got == _brute_last_date(rows)
