"""Names of the runnable queries and jobs, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from storepulse.plans import activity, alerts, aliases, cdc, customers, ingest, reports, revenue, sales, search
from storepulse.streaming import coupon_alerts, current_rows, daily_devices, dashboard, fanout, orders, topic_tables


def runnable() -> dict[str, Callable]:
    """Every query and job by name; each takes (spark, root, **params)."""
    modules = [activity, alerts, aliases, cdc, customers, ingest, reports, revenue, sales, search]
    found: dict[str, Callable] = {}
    for module in modules:
        for name in dir(module):
            fn = getattr(module, name)
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", "") != module.__name__:
                continue
            params = list(getattr(fn, "__code__", None).co_varnames[:2]) if hasattr(fn, "__code__") else []
            if params == ["spark", "root"]:
                found[name] = fn
    for job in [daily_devices.dau_job, daily_devices.stream_daily_dedup, orders.gmv_job, orders.user_dimension_job,
                orders.sale_detail_job, coupon_alerts.coupon_alert_job, fanout.cdc_fanout_job,
                current_rows.cdc_current_tables, daily_devices.dau_table_compaction, topic_tables.topic_tables_job,
                dashboard.dashboard_totals_job, dashboard.device_reach_job]:
        found[job.__name__] = job
    return found
