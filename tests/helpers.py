"""Small builders for test inputs."""

from __future__ import annotations

import datetime as dt
import math

from gustline.model import LANDED_SCHEMA, READING_SCHEMA


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def readings(spark, rows):
    """Landed readings from tuples (timestamp text, turbine, speed, direction, power, file, landed_at text)."""
    out = []
    for r in rows:
        t, tid, ws, wd, po, fn, la = r
        out.append((ts(t) if t else None, tid, ws, wd, po, fn, ts(la) if la else None))
    return spark.createDataFrame(out, LANDED_SCHEMA)


def raw(spark, rows):
    out = [(ts(r[0]) if r[0] else None, *r[1:]) for r in rows]
    return spark.createDataFrame(out, READING_SCHEMA)


def canon(rows):
    """Rows as sortable tuples; NaN compares equal to NaN, floats rounded."""

    def norm(v):
        if isinstance(v, float):
            return "NaN" if math.isnan(v) else round(v, 9)
        return v

    return sorted((tuple(norm(v) for v in r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))
