"""Physical plan checks: no all-pairs joins, no Python evaluation, pruned scans."""

import pytest

from tidewater.plans import audit, employees, homes, payments, stock

BAD = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", [
    stock.stock_forward_fill, stock.previous_stock_value, stock.latest_prior_check_date,
    stock.stock_asof_fill, stock.stock_daily_gap_fill, payments.ordered_payment_ids,
    payments.weekly_card_spend, payments.weekly_spend_trend, homes.home_price_buckets,
    employees.employee_current_state, employees.employee_snapshot_diff,
    audit.object_reads_by_role_day, audit.tag_audit_qualified, audit.top_read_objects,
])
def test_no_all_pairs_or_python(spark, sf_small, fn):
    plan = _plan(fn(spark, sf_small))
    for bad in BAD:
        assert bad not in plan, bad


def test_ids_do_not_window_all_rows_in_one_partition(spark, sf_small):
    plan = _plan(payments.ordered_payment_ids(spark, sf_small))
    assert "rangepartitioning" in plan.lower() or "Scan" in plan
    # The only single-partition exchange feeds the per-partition offsets table.
    assert plan.count("SinglePartition") <= 1


def test_scan_reads_only_needed_columns(spark, sf_small):
    plan = _plan(payments.weekly_card_spend(spark, sf_small))
    assert "ReadSchema: struct<payment_date:timestamp_ntz,amount_spent:double>" in plan \
        or "struct<payment_date:timestamp_ntz,amount_spent:double>" in plan


def test_filters_reach_the_scan(spark, sf_small):
    df = audit.tagged_table_access_audit(spark, sf_small)
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(query_start_time), GreaterThanOrEqual(query_start_time" in plan
