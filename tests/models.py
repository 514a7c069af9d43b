"""Row-by-row Python models of jobs whose result has no plain SQL statement.

Each model replays the input in arrival order with ordinary Python state, which
is the definition the distributed jobs must reproduce.
"""

from __future__ import annotations

import json
import math
import os
import re
from collections import defaultdict
from fractions import Fraction

import pyarrow.parquet as pq


def load(base_dir: str, table: str, cols: list[str]) -> list[dict]:
    t = pq.read_table(os.path.join(base_dir, f"{table}.parquet"), columns=cols)
    return t.to_pylist()


def is_nan(v) -> bool:
    return isinstance(v, float) and math.isnan(v)


def java_split(text: str, sep: str) -> list[str]:
    if text == "":
        return [""]
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def mean_changelog(rows: list[dict]) -> list[tuple]:
    out = []
    acc: dict = {}
    for r in sorted(rows, key=lambda r: r["seq"]):
        if r["temp"] is None:
            continue
        s, c, nan = acc.get(r["id"], (Fraction(0), 0, 0))
        prev = None if c == 0 else (math.nan if nan else s / c)
        if is_nan(r["temp"]):
            nan += 1
        else:
            s += Fraction(repr(r["temp"]))
        c += 1
        acc[r["id"]] = (s, c, nan)
        new = math.nan if nan else s / c
        if prev is None:
            out.append((r["seq"], True, r["id"], float(new)))
        elif not ((is_nan(prev) and is_nan(new)) or (not is_nan(prev) and not is_nan(new) and prev == new)):
            out.append((r["seq"], False, r["id"], float(prev)))
            out.append((r["seq"], True, r["id"], float(new)))
    return out


def top2_changelog(rows: list[dict]) -> list[tuple]:
    out = []
    lists: dict = defaultdict(list)
    for r in sorted(rows, key=lambda r: r["seq"]):
        t = r["temp"]
        if t is None or is_nan(t):
            continue
        old = lists[r["id"]]
        for rank, v in enumerate(old, 1):
            out.append((r["seq"], r["id"], False, rank, v))
        new = sorted(old + [t], reverse=True)[:2]
        lists[r["id"]] = new
        for rank, v in enumerate(new, 1):
            out.append((r["seq"], r["id"], True, rank, v))
    return out


def no_drop_alerts(rows: list[dict], delay_us: int = 10_000_000) -> list[tuple]:
    """Alerts as (id, alert epoch microseconds)."""
    by_id = defaultdict(list)
    for r in rows:
        if r["temp"] is not None:
            by_id[r["id"]].append(r)
    out = []
    for key, rs in by_id.items():
        last, deadline = None, None
        for r in sorted(rs, key=lambda r: r["seq"]):
            now = r["pt_us"]
            if deadline is not None and deadline <= now:
                out.append((key, deadline))
                deadline = None
            if deadline is None:
                deadline = now + delay_us
            elif last is not None and r["temp"] < last:
                deadline = now + delay_us
            last = r["temp"]
        if deadline is not None:
            out.append((key, deadline))
    return out


def event_deadlines(rows: list[dict], seconds: int = 10, delay: int = 2) -> list[tuple]:
    """(id, seq, deadline seconds, outcome) by global replay in seq order."""
    timed = sorted((r for r in rows if r["ts"] is not None), key=lambda r: r["seq"])
    pending: dict = {}
    out = {}
    max_ts = None
    for r in timed:
        wm = None if max_ts is None else max_ts - delay
        prev = pending.get(r["id"])
        if prev is not None:
            fired = wm is not None and wm >= prev[1]
            out[prev[0]] = (r["id"], prev[0], prev[1], "fired" if fired else "cancelled")
        pending[r["id"]] = (r["seq"], r["ts"] + seconds)
        max_ts = r["ts"] if max_ts is None else max(max_ts, r["ts"])
    for key, (seq, dl) in pending.items():
        out[seq] = (key, seq, dl, "fired")
    return list(out.values())


def double_text(v: float) -> str:
    if math.isnan(v):
        return "NaN"
    return repr(v)


def latest_text(rows: list[dict]) -> dict:
    best = {}
    for r in rows:
        if r["temp"] is None:
            continue
        if r["id"] not in best or r["seq"] > best[r["id"]][0]:
            best[r["id"]] = (r["seq"], r["temp"])
    return {k: double_text(v[1]) for k, v in best.items()}


TS_RE = re.compile(r"-?[0-9]+")
TEMP_RE = re.compile(r"(?:[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?|NaN)")


def _ts(text: str | None, spaces: bool):
    if text is None:
        return None
    t = text.strip(" ") if spaces else text
    if not TS_RE.fullmatch(t):
        return None
    v = int(t)
    return v if -(1 << 63) <= v < (1 << 63) else None


def _temp(text: str | None):
    if text is None:
        return None
    t = text.strip(" ")
    return float(t) if TEMP_RE.fullmatch(t) else None


def parse_csv(payload: str | None):
    """(id, ts, temp) or None when rejected."""
    if payload is None:
        return None
    f = java_split(payload, ",")
    if len(f) < 3:
        return None
    ts, temp = _ts(f[1], False), _temp(f[2])
    if ts is None or temp is None:
        return None
    return f[0], ts, temp


def _json_text(v):
    if v is None:
        return None
    if isinstance(v, bool) or isinstance(v, (dict, list)):
        return json.dumps(v)
    if isinstance(v, str):
        return v
    return repr(v) if isinstance(v, float) else str(v)


def parse_json(payload: str | None, require_all: bool):
    """(id, ts, temp) or None when rejected; missing fields are None unless required."""
    if payload is None:
        return None
    try:
        obj = json.loads(payload)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    vals = {k: _json_text(obj.get(k)) for k in ("id", "ts", "temp")}
    if require_all and any(v is None for v in vals.values()):
        return None
    ts = _ts(vals["ts"], True)
    temp = _temp(vals["temp"])
    if (vals["ts"] is not None and ts is None) or (vals["temp"] is not None and temp is None):
        return None
    return vals["id"], ts, temp
