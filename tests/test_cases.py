"""Operators on small hand-built tables, including odd rows."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from storepulse.plans import activity, cdc, sales, search
from storepulse.operators.relevance import match_all, match_any
from storepulse.functions import keyword_tokens, text_tokens
from tests.tables import action, at, launch, ms, write_tables


def test_first_launch_is_smallest_ts_then_seq(spark):
    day = 86400
    root = write_tables(spark, {"launch_log": [
        launch("d1", ms(50), 1), launch("d1", ms(10), 2), launch("d1", ms(5), 3),
        launch("d1", ms(5), 3), launch("d1", ms(day + 5), 4), launch("d2", ms(7), 9),
        launch("d2", ms(7), 8), launch(None, ms(1), 10), launch("d3", None, 11),
    ]})
    rows = {(r.mid, r.log_date): (r.ts, r.seq) for r in activity.dau_first_launch(spark, root).collect()}
    assert rows == {
        ("d1", dt.date(2026, 3, 1)): (ms(5), 3),
        ("d1", dt.date(2026, 3, 2)): (ms(day + 5), 4),
        ("d2", dt.date(2026, 3, 1)): (ms(7), 8),
    }


def test_two_accounts_on_one_device_count_once(spark):
    root = write_tables(spark, {"launch_log": [launch("d1", ms(1), 1, uid="a"), launch("d1", ms(2), 2, uid="b"),
                                               launch("d1", ms(3), 3, uid=None)]})
    assert [(r.dau) for r in activity.dau_total(spark, root).collect()] == [1]


def test_hours_sum_to_the_day(spark, medium):
    total = {r.log_date: r.dau for r in activity.dau_total(spark, medium).collect()}
    hourly = activity.dau_hourly(spark, medium).groupBy("log_date").agg(F.sum("dau").alias("s"))
    assert {r.log_date: r.s for r in hourly.collect()} == total


def test_new_devices_sum_to_distinct_devices(spark, medium):
    n = activity.new_devices(spark, medium).agg(F.sum("new_devices")).first()[0]
    assert n == activity.launches(spark, medium).select("mid").distinct().count()


def test_stage_counts_laws(spark, medium):
    rows = activity.dau_stage_counts(spark, medium).collect()
    assert all(r.raw >= r.unseen >= r.first for r in rows)
    keys = activity.launches(spark, medium).select("mid", "log_date").distinct().count()
    assert sum(r.first for r in rows) == keys


def test_approximate_counts_stay_within_eight_percent(spark, medium):
    exact = {r.log_date: r.dau for r in activity.dau_total(spark, medium).collect()}
    for r in activity.approx_dau(spark, medium).collect():
        assert abs(r.dau_estimate - exact[r.log_date]) <= 0.08 * exact[r.log_date]
    days = activity.launches(spark, medium).select("mid", "log_date").distinct()
    spread = days.select("mid", F.explode(F.sequence("log_date", F.date_add("log_date", 6))).alias("d"))
    weekly = spread.groupBy("d").agg(F.count_distinct("mid").alias("n"))
    exact_week = {r.d: r.n for r in weekly.collect()}
    for r in activity.weekly_active_devices_approx(spark, medium).collect():
        assert abs(r.wad_estimate - exact_week[r.as_of_date]) <= 0.08 * exact_week[r.as_of_date]


def _claims(*specs):
    return [action("m1", uid, evid, t, seq, itemid=item) for seq, (uid, evid, t, item) in enumerate(specs, 1)]


def test_interval_join_bounds_are_inclusive(spark):
    order = {"id": "o1", "user_id": "u1", "create_time": "2026-03-01 00:16:40", "total_amount": "1.00",
             "order_status": "1001", "arrival_ts": at(1000), "seq": 1}
    lines = [{"id": f"l{t}", "order_id": "o1", "sku_name": "red widget", "order_price": "2.50",
              "arrival_ts": at(t), "seq": 10 + i} for i, t in enumerate([899, 900, 1020, 1021])]
    lines.append({"id": "orphan", "order_id": "none", "order_price": "1", "arrival_ts": at(1000), "seq": 99})
    root = write_tables(spark, {"order_info": [order], "order_detail": lines, "user_info": []})
    matched = {r.order_detail_id: r.gap_ms for r in sales.order_line_interval_join(spark, root).collect()}
    assert matched == {"l900": -100000, "l1020": 20000}
    missed = {r.order_detail_id: r.reason for r in sales.sale_detail_unmatched(spark, root).collect()}
    assert missed == {"l899": "outside_bounds", "l1021": "outside_bounds", "orphan": "no_order"}
    full = {(r.order_id, r.order_detail_id, r.status) for r in sales.order_line_full_join(spark, root).collect()}
    assert ("none", "orphan", "line_only") in full


def test_unknown_buyer_is_kept_with_age_zero(spark):
    order = {"id": "o1", "user_id": "ghost", "create_time": "2026-03-01 00:00:00", "arrival_ts": at(0), "seq": 1}
    root = write_tables(spark, {"order_info": [order], "user_info": [
        {"id": "u1", "birthday": "1990-01-01", "gender": "M", "arrival_ts": at(0), "seq": 1}]})
    r = sales.sale_user_enrich(spark, root).first()
    assert (r.user_age, r.user_gender, r.user_level, r.user_matched) == (0, None, None, False)


def test_latest_user_version_replaces_the_whole_row(spark):
    # A made-up user with three versions.
    root = write_tables(spark, {"user_info": [
        {"id": "u1", "login_name": "Ann", "birthday": "1990-01-01", "gender": "F", "arrival_ts": at(0), "seq": 5},
        {"id": "u1", "login_name": "ann", "birthday": None, "gender": "F", "arrival_ts": at(9), "seq": 7},
        {"id": "u1", "login_name": "old", "birthday": "1980-01-01", "gender": "M", "arrival_ts": at(20), "seq": 6},
    ]})
    r = sales.user_latest(spark, root).first()
    assert (r.login_name, r.birthday, r.seq) == ("ann", None, 7)
    message = json.loads(sales.rows_to_json(spark, root).first().value)
    assert message == {"id": "u1", "login_name": "ann", "gender": "F"}


def test_keyword_matching(spark):
    df = spark.createDataFrame([("red widget",)], "t string").withColumn("k", text_tokens("t"))
    got = []
    for kw in ["WIDGET red", "red bolt", "wid", "  ", ""]:
        toks = keyword_tokens(kw)
        r = df.select(match_all(F.col("k"), toks).alias("a"), match_any(F.col("k"), toks).alias("b")).first()
        got.append((r.a, r.b))
    assert got == [(True, True), (False, True), (False, False), (False, False), (False, False)]


def _sales_root(spark, n_hits: int, ages=None, genders=None):
    orders, lines, users = [], [], []
    for i in range(n_hits):
        orders.append({"id": f"o{i}", "user_id": f"u{i}", "create_time": "2026-03-08 10:00:00",
                       "arrival_ts": at(i), "seq": i})
        lines.append({"id": f"l{i:03d}", "order_id": f"o{i}", "sku_name": "red widget", "order_price": "1.00",
                      "sku_id": "s1", "arrival_ts": at(i), "seq": 1000 + i})
        users.append({"id": f"u{i}", "gender": (genders or {}).get(i, "F"),
                      "birthday": None if ages is None else
                      (dt.date(2026, 3, 15) - dt.timedelta(days=365 * ages[i] + 1)).isoformat(),
                      "arrival_ts": at(0), "seq": i})
    return write_tables(spark, {"order_info": orders, "order_detail": lines, "user_info": users})


def test_age_bands_follow_the_report_arithmetic(spark):
    root = _sales_root(spark, 4, ages=[19, 20, 30, 31])
    r = search.age_band_share(spark, root).first()
    assert (r.under_20, r.over_30, r["20_to_30"]) == (25.0, 25.0, 50.0)
    root = _sales_root(spark, 16, ages=[19] + [31] * 15)
    r = search.age_band_share(spark, root).first()
    assert (r.under_20, r.over_30, r["20_to_30"]) == (6.3, 93.8, -0.1)


def test_shares_without_hits(spark):
    root = _sales_root(spark, 2)
    r = search.age_band_share(spark, root, keyword="bolt").first()
    assert (r.under_20, r.over_30, r["20_to_30"]) == (0.0, 0.0, 100.0)
    g = search.gender_share(spark, root, keyword="bolt").first()
    assert (g.male, g.female) == (0.0, 100.0)


def test_gender_share_rounds_ties_up(spark):
    root = _sales_root(spark, 80, genders={i: "M" for i in range(23)})
    g = search.gender_share(spark, root).first()
    assert (g.male, g.female) == (28.8, 71.2)


def test_pages_partition_the_hits(spark):
    root = _sales_root(spark, 12)
    sizes = [search.search_page(spark, root, page=p, size=5).count() for p in (1, 2, 3, 4)]
    assert sizes == [5, 5, 2, 0]
    seen = [r.order_detail_id for p in (1, 2, 3)
            for r in search.search_page(spark, root, page=p, size=5).orderBy("pos").collect()]
    assert seen == sorted(seen) and len(set(seen)) == 12
    report = search.sale_search_report(spark, root, page=3, size=5).first()
    assert report.total == 12 and len(report.detail) == 2


def test_match_all_is_a_subset_of_match_any(spark, medium):
    all_ids = search.search_match_all(spark, medium, keyword="quillo widget")
    any_ids = search.search_match_any(spark, medium, keyword="quillo widget")
    assert all_ids.join(any_ids, "order_detail_id", "left_anti").count() == 0


def test_routing_matrix(spark):
    # Made-up change entries: every operation on each routed table and one other.
    entries = []
    seq = 0
    for table in ["order_info", "order_detail", "user_info", "sku_info"]:
        for op in ["INSERT", "UPDATE", "DELETE"]:
            seq += 1
            entries.append({"database": "shop", "table_name": table, "entry_type": "ROWDATA", "event_type": op,
                            "data": [{"id": str(seq), "note": None}], "arrival_ts": at(seq), "seq": seq})
    entries.append({"database": "shop", "table_name": "order_info", "entry_type": "TRANSACTIONBEGIN",
                    "data": [], "arrival_ts": at(50), "seq": 50})
    entries.append({"database": "shop_archive", "table_name": "order_info", "entry_type": "ROWDATA",
                    "event_type": "INSERT", "data": [{"id": "x"}], "arrival_ts": at(51), "seq": 51})
    root = write_tables(spark, {"change_log": entries})
    assert cdc.cdc_route(spark, root).count() == 4
    assert cdc.cdc_route_legacy(spark, root).count() == 7
    assert cdc.cdc_filter(spark, root).count() == 12
    sink = cdc.topic_sink(spark, root)
    assert {json.loads(r.value)["id"] for r in sink.collect()} == {"1", "4", "7", "8"}
    assert all("note" not in json.loads(r.value) for r in sink.collect())


def test_search_over_the_stored_table_equals_search_over_raw_tables(spark, small, tmp_path):
    from tests.conftest import assert_same_rows, rows_of_spark

    table = str(tmp_path / "sales")
    sales.sale_detail_batch_repair(spark, small, out=table)
    for fn in (search.search_page, search.facet_age, search.search_match_all):
        assert_same_rows(rows_of_spark(fn(spark, small, table=table)), rows_of_spark(fn(spark, small)))
    plan = search.search_match_all(spark, small, table=table)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dt" in plan


def test_shares_without_a_known_gender(spark):
    from storepulse.plans import search

    order = {"id": "o1", "user_id": "nobody", "create_time": "2026-03-01 00:00:10", "arrival_ts": at(0), "seq": 1}
    line = {"id": "l1", "order_id": "o1", "sku_name": "widget", "order_price": "3", "arrival_ts": at(0), "seq": 2}
    root = write_tables(spark, {"order_info": [order], "order_detail": [line], "user_info": []})
    assert [(r.male, r.female) for r in search.gender_share(spark, root).collect()] == [(0.0, 100.0)]
    assert [(r.n, r.c, r.share, r.rest) for r in search.percent_one_decimal(spark, root).collect()] == [(1, 0, 0.0, 100.0)]


def test_an_impossible_clock_counts_nowhere(spark):
    from storepulse.plans import activity
    from tests.tables import launch, ms

    rows = [launch("d1", 2**63 - 1, 1), launch("d1", -(2**63), 2), launch("d2", ms(5), 3)]
    root = write_tables(spark, {"launch_log": rows})
    assert [r.dau for r in activity.dau_total(spark, root).collect()] == [1]


def test_money_text_ends_where_the_number_ends(spark):
    from storepulse.functions import money_from_text

    df = spark.createDataFrame([("12.5",), ("12.5\n",)], "t string").select(money_from_text("t").alias("m"))
    assert [r.m is None for r in df.collect()] == [False, True]
