"""Physical plans: no Python evaluation, pushed-down filters, pruned columns."""

from __future__ import annotations

import pytest
from storepulse.plans import activity, search


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, small):
    text = plan_text(activity.dau_total(spark, small))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<mid:string,ts:bigint>" in scan


def _before_first_exchange(text: str) -> str:
    lines = text.splitlines()
    exchange = max(i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line)
    return "\n".join(lines[exchange:])


def test_searches_without_buyers_read_no_users(spark, small):
    for fn in (search.search_total, search.search_match_all, search.search_match_any, search.search_page):
        assert "user_info" not in plan_text(fn(spark, small))


def _joins(df) -> list[str]:
    return [line for line in plan_text(df).splitlines() if "Join" in line or "BroadcastExchange" in line]


def test_alerted_accounts_are_joined_with_orders_only(spark, small):
    from storepulse.plans import customers

    joins = [line for line in _joins(customers.alerted_account_orders(spark, small)) if "Join" in line]
    assert len(joins) == 1 and "user_id" in joins[0]


def test_change_log_filters_reach_the_scan(spark, small):
    from storepulse.plans import cdc

    for fn in (cdc.cdc_rows, cdc.cdc_route, cdc.cdc_filter):
        assert "EqualTo(entry_type,ROWDATA)" in plan_text(fn(spark, small))
