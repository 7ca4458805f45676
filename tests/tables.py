"""Write small hand-built raw tables to a folder, as the readers expect."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from storepulse.sources import SCHEMAS

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
T0_MS = int(T0.timestamp() * 1000)


def at(seconds: float) -> dt.datetime:
    """An arrival time ``seconds`` after 2026-03-01 00:00 UTC."""
    return T0 + dt.timedelta(seconds=seconds)


def ms(seconds: float) -> int:
    """Epoch ms ``seconds`` after 2026-03-01 00:00 UTC."""
    return T0_MS + int(seconds * 1000)


def write_tables(spark, tables: dict[str, list[dict]]) -> str:
    """Write each table's rows (dicts; missing fields are null) and return the root."""
    root = tempfile.mkdtemp(prefix="storepulse-case-")
    for name, rows in tables.items():
        schema = SCHEMAS[name]
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def launch(mid, ts, seq, uid=None, arrival=None, **kw):
    row = {"mid": mid, "uid": uid, "ts": ts, "seq": seq, "type": "startup",
           "arrival_ts": arrival or at(0)}
    row.update(kw)
    return row


def action(mid, uid, evid, ts_s, seq, itemid=None, arrival_s=None):
    return {"mid": mid, "uid": uid, "evid": evid, "itemid": itemid, "ts": ms(ts_s), "seq": seq,
            "type": "event", "arrival_ts": at(ts_s if arrival_s is None else arrival_s)}
