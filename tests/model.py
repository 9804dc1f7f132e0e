"""A brute-force model of the reports, in plain Python, to check the Spark results against.

It reads the Parquet tables with pyarrow, parses every payload with Python's
``json`` module and computes each report with loops and dictionaries.  It is
deliberately naive and shares no code with the library.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

UTC = dt.timezone.utc
# Surrounding white space is ASCII white space only.
AMOUNT = re.compile(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$", re.ASCII)
STRICT = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})Z\Z", re.ASCII)
LENIENT = re.compile(
    r"^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(\.\d{1,9})?)?)?(Z|[+-]\d{2}(?::?\d{2})?)?\Z",
    re.ASCII,
)
CHANNELS = {1000: "chip", 1001: "qr", 2000: "mail_order", 2001: "virtual_card"}


class Raw(str):
    """The text of a JSON number as written."""


def rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def _reject(name):
    raise ValueError(f"{name} is not JSON")


def load_payload(value: bytes | None):
    """(state, object or None)."""
    if value is None or len(value) == 0:
        return "missing_payload", None
    try:
        obj = json.loads(value.decode("utf-8"), parse_float=Raw, parse_int=Raw, parse_constant=_reject)
    except (ValueError, UnicodeDecodeError):
        return "malformed_payload", None
    if not isinstance(obj, dict):
        return "malformed_payload", None
    return "object", obj


def text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, Raw):
        return str(v)
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def integer(v):
    if isinstance(v, Raw) and re.fullmatch(r"-?\d+", v) and -(2**31) <= int(v) < 2**31:
        return int(v)
    return None


def amount(s):
    if s is None or not AMOUNT.match(s):
        return None
    return float(s.strip(" \t\n\r\f\v"))


def strict_time(s):
    m = STRICT.match(s) if isinstance(s, str) else None
    if not m:
        return None
    try:
        return dt.datetime(*map(int, m.groups()), tzinfo=UTC)
    except ValueError:
        return None


def lenient_time(s):
    m = LENIENT.match(s) if isinstance(s, str) else None
    if not m:
        return None
    y, mo, d, h, mi, sec, frac, zone = m.groups()
    try:
        micro = int((frac or ".0")[1:].ljust(6, "0")[:6])
        t = dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(sec or 0), micro)
    except ValueError:
        return None
    if zone in (None, "Z"):
        offset = dt.timedelta(0)
    else:
        digits = zone[1:].replace(":", "")
        offset = dt.timedelta(hours=int(digits[:2]), minutes=int(digits[2:4] or 0))
        offset = offset if zone[0] == "+" else -offset
    return (t - offset).replace(tzinfo=UTC)


def sub(obj, key, field):
    inner = obj.get(key) if obj else None
    return inner.get(field) if isinstance(inner, dict) else None


def decode_transfer(m: dict) -> dict:
    state, obj = load_payload(m["value"])
    o = obj or {}
    balance = text(o.get("balance"))
    return {
        "partition": m["partition"],
        "offset": m["offset"],
        "pid": text(o.get("pid")),
        "event_time": strict_time(text(o.get("timestamp"))),
        "timestamp": text(o.get("timestamp")),
        "ptype": text(o.get("ptype")),
        "sender_oid": text(sub(o, "account", "oid")),
        "sender_name": text(sub(o, "account", "name")),
        "sender_iban": text(sub(o, "account", "iban")),
        "receiver_name": text(sub(o, "info", "name")),
        "receiver_iban": text(sub(o, "info", "iban")),
        "receiver_bank": text(sub(o, "info", "bank")),
        "balance": balance,
        "btype": text(o.get("btype")),
        "amount": amount(balance),
        "state": state,
    }


def decode_payment(m: dict) -> dict:
    state, obj = load_payload(m["value"])
    o = obj or {}
    balance = text(o.get("balance"))
    return {
        "partition": m["partition"],
        "offset": m["offset"],
        "pid": text(o.get("pid")),
        "event_time": lenient_time(text(o.get("timestamp"))),
        "oid": text(o.get("oid")),
        "name": text(o.get("name")),
        "balance": balance,
        "btype": text(o.get("btype")),
        "ptype": integer(o.get("ptype")),
        "amount": amount(balance),
        "state": state,
    }


def transfers(folder):
    return [decode_transfer(m) for m in rows(folder, "transfer_messages")]


def payments(folder):
    return [decode_payment(m) for m in rows(folder, "payment_messages")]


def fsum(values):
    vals = [v for v in values if v is not None]
    return math.fsum(vals) if vals else None


def bank_totals(decoded):
    groups = defaultdict(list)
    for r in decoded:
        groups[r["receiver_bank"]].append(r)
    return {
        b: (fsum(r["amount"] for r in rs), sum(r["pid"] is not None for r in rs)) for b, rs in groups.items()
    }


def utc_day(t):
    return t.astimezone(UTC).date() if t else None


def previous_week(as_of: dt.date):
    monday = as_of - dt.timedelta(days=as_of.weekday() + 7)
    return monday, monday + dt.timedelta(days=6)


def usage(decoded, known_only=False):
    matrix = {}
    for r in decoded:
        if known_only and r["oid"] is None:
            continue
        row = matrix.setdefault((r["oid"], r["name"]), Counter())
        if r["ptype"] in CHANNELS:
            row[CHANNELS[r["ptype"]]] += 1
    return {k: tuple(c[n] for n in CHANNELS.values()) for k, c in matrix.items()}


def input_counts(decoded, extra=()):
    state = Counter(r["state"] for r in decoded)
    ok = [r for r in decoded if r["state"] == "object"]
    out = {
        "messages": len(decoded),
        "missing_payload": state["missing_payload"],
        "malformed_payload": state["malformed_payload"],
        "decoded": len(ok),
    }
    for c in ("pid", "event_time", "amount", *extra):
        out[f"null_{c}"] = sum(r[c] is None for r in ok)
    return out
