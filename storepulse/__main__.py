"""Run one query or job from the command line.

    python -m storepulse list
    python -m storepulse compact --table dau --root /data/tables/dau --out /data/tables/dau_v2
    python -m storepulse dau_hourly --root /data/shop --show 20
    python -m storepulse hourly_comparison_chart --root /data/shop --param metric=order_amount \\
        --param d=2026-03-08 --out /data/reports/chart

``--out`` writes the result as Parquet (overwriting that folder); ``--show``
prints the first rows instead.  Parameters are passed as text.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from storepulse.catalog import runnable


def _params(pairs: list[str]) -> dict[str, object]:
    out: dict[str, object] = {}
    for pair in pairs:
        key, _, value = pair.partition("=")
        out[key] = int(value) if value.isdigit() else value
    return out


def _keyed_tables() -> dict:
    from storepulse.streaming import coupon_alerts, daily_devices, orders

    return {
        "dau": daily_devices.dau_table,
        "orders": orders.order_table,
        "users": orders.user_table,
        "sales": orders.sale_table,
        "alerts": coupon_alerts.alert_table,
    }


def main(argv: list[str] | None = None) -> int:
    catalog = runnable()
    parser = argparse.ArgumentParser(prog="storepulse", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("name", help="query or job name, or 'list'")
    parser.add_argument("--root", help="folder holding one Parquet dataset per raw table")
    parser.add_argument("--param", action="append", default=[], help="key=value, repeatable")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is absent")
    parser.add_argument("--table", choices=sorted(_keyed_tables()), help="keyed table kind, for 'compact'")
    args = parser.parse_args(argv)
    if args.name == "compact":
        if not (args.table and args.root and args.out):
            parser.error("compact needs --table, --root (the table folder) and --out (a new folder)")
        spark = SparkSession.builder.appName("storepulse-compact").getOrCreate()
        _keyed_tables()[args.table](args.root).compact(spark, args.out)
        return 0
    if args.name == "list":
        for name in sorted(catalog):
            doc = (catalog[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.name not in catalog or not args.root:
        parser.error("give a known name (see 'list') and --root")
    spark = SparkSession.builder.appName(f"storepulse-{args.name}").getOrCreate()
    df = catalog[args.name](spark, args.root, **_params(args.param))
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
