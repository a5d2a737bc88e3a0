"""Order-free comparison of a Spark result with rows from DuckDB or Python."""

from __future__ import annotations

import datetime as dt
import json
import math


def canonical(value):
    """A JSON-able form: nested rows as dicts, timestamps as UTC text, floats rounded."""
    if hasattr(value, "asDict"):
        value = value.asDict(recursive=True)
    if isinstance(value, dict):
        return {k: canonical(v) for k, v in value.items()}
    if isinstance(value, (list, tuple)):
        return [canonical(v) for v in value]
    if hasattr(value, "tolist") and not isinstance(value, (str, bytes)):
        return canonical(value.tolist())
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat(sep=" ")
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 9)
    if isinstance(value, bool) or value is None or isinstance(value, (int, str)):
        return value
    return str(value)


def spark_rows(df) -> list[str]:
    return sorted(json.dumps(canonical(r.asDict(recursive=True)), sort_keys=True, ensure_ascii=False)
                  for r in df.collect())


def duck_rows(con, sql: str, columns: list[str]) -> list[str]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    out = []
    for row in cur.fetchall():
        rec = dict(zip(names, row))
        out.append(json.dumps(canonical({c: rec[c] for c in columns}), sort_keys=True, ensure_ascii=False))
    return sorted(out)


def diff(left: list[str], right: list[str], limit: int = 5) -> str:
    ls, rs = set(left), set(right)
    only_l = sorted(ls - rs)[:limit]
    only_r = sorted(rs - ls)[:limit]
    return f"{len(left)} vs {len(right)} rows; only left: {only_l}; only right: {only_r}"
