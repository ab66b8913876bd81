"""Plain-Python models of the jobs, record by record, for comparisons on
small inputs. They follow the jobs' documented rules directly."""

from __future__ import annotations

import collections
import datetime as dt
import json
import re
from decimal import Decimal, InvalidOperation

from tests.logs import UTC, distinct, text

ALLOWED = ("blue", "green", "red")
TIME_RE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?")


def split(s: str, sep: str) -> list[str]:
    """Split keeping leading and inner empty tokens, dropping trailing ones."""
    if s == "":
        return [""]
    t = s.rstrip(sep)
    return [] if t == "" else t.split(sep)


def arrival(rows):
    return sorted(distinct(rows), key=lambda r: (r["ts"], r["partition"], r["offset"]))


def words(rows):
    """(counts, changelog {(partition, offset, pos): (word, cnt)})."""
    counts, log = collections.Counter(), {}
    for r in arrival(rows):
        if r["value"] is None:
            continue
        for i, w in enumerate(split(text(r["value"]).lower(), " ")):
            counts[w] += 1
            log[(r["partition"], r["offset"], i)] = (w, counts[w])
    return dict(counts), log


def classify(value):
    if value is None:
        return "rejected", "null_value", None, None
    s = text(value)
    f = split(s, ",")
    if "," in s and len(f) < 2:
        return "rejected", "missing_field", None, None
    if "," not in s:
        return "ignored", None, None, None
    u, c = f[0].lower(), f[1].lower()
    return ("accepted", None, u, c) if c in ALLOWED else ("ignored", None, None, None)


def choices(rows):
    """(current {user: colour}, counts {colour: n}, changelog, rejects, pairs)."""
    cur, cnt, named, log, rej, pairs = {}, collections.Counter(), set(), {}, {}, {}
    for r in arrival(rows):
        st, reason, u, c = classify(r["value"])
        rid = (r["partition"], r["offset"])
        if st == "rejected":
            rej[rid] = reason
        if st != "accepted":
            continue
        pairs[rid] = (u, c)
        named.add(c)
        if u in cur:
            cnt[cur[u]] -= 1
            log[rid + (-1,)] = (cur[u], cnt[cur[u]])
        cur[u] = c
        cnt[c] += 1
        log[rid + (1,)] = (c, cnt[c])
    return cur, {c: cnt[c] for c in named}, log, rej, pairs


def upserts(rows):
    """(table {user: colour}, deltas {(partition, offset, delta): colour}, counts)."""
    by_key = collections.defaultdict(list)
    for r in distinct(rows):
        if r["key"] is not None:
            by_key[text(r["key"])].append((r["offset"], r["partition"], text(r["value"])))
    table, deltas, held = {}, {}, set()
    for k, recs in by_key.items():
        cur = None
        for o, p, v in sorted(recs):
            if cur is not None:
                deltas[(p, o, -1)] = cur
            if v is not None:
                deltas[(p, o, 1)] = v
                held.add(v)
            cur = v
        if cur is not None:
            table[k] = cur
    n = collections.Counter(table.values())
    return table, deltas, {v: n.get(v, 0) for v in held}


def parse_time(t):
    if not isinstance(t, str) or not TIME_RE.fullmatch(t):
        return None
    base, _, frac = t.partition(".")
    try:
        out = dt.datetime.strptime(base, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return out + dt.timedelta(microseconds=int((frac + "000000")[:6]) if frac else 0)


def parse_payload(value: str, ts: dt.datetime):
    """(reason, name, amount, time) of one JSON payload."""
    try:
        obj = json.loads(value, parse_float=Decimal, parse_int=Decimal)
    except ValueError:
        return "malformed", None, None, None
    if not isinstance(obj, dict):
        return "malformed", None, None, None
    a = obj.get("amount")
    if isinstance(a, str):
        try:
            a = Decimal(a)
        except InvalidOperation:
            a = None
    if not isinstance(a, Decimal) or not a.is_finite() or a != a.quantize(Decimal("0.01")) \
            or abs(a) >= Decimal(10) ** 26:
        return "bad_amount", None, None, None
    t = obj.get("time")
    if t is None:
        when = ts.astimezone(UTC).replace(tzinfo=None)
    else:
        when = parse_time(t)
        if when is None:
            return "bad_time", None, None, None
    name = obj.get("name")
    return None, name, a.quantize(Decimal("0.01")), when


def transactions(rows, before=None):
    """accepted {(p, o): (account, name, amount, time)}, rejects
    {(p, o): (account, value, reason)}, balances {account: (sum, last)},
    changelog {(p, o): (account, balance, time)}, low {account: (low, offset)}."""
    acc, rej, bal, log, low = {}, {}, {}, {}, {}
    for r in sorted(distinct(rows), key=lambda r: (r["partition"], r["offset"])):
        if r["key"] is None or r["value"] is None or (before and r["ts"] >= before):
            continue
        a, v = text(r["key"]), text(r["value"])
        rid = (r["partition"], r["offset"])
        reason, name, amount, when = parse_payload(v, r["ts"])
        if reason:
            rej[rid] = (a, v, reason)
            continue
        acc[rid] = (a, name, amount, when)
        total = bal.get(a, (Decimal(0), None))[0] + amount
        bal[a] = (total, when)
        log[rid] = (a, total, when)
        if a not in low or total < low[a][0]:
            low[a] = (total, r["offset"])
    return acc, rej, bal, log, low


def text_rows(rows):
    """{row_id: (name, status, amount, time)}."""
    out = {}
    for r in rows:
        a, status, amount, when = r["amount"], "ok", None, None
        if a is None or not re.fullmatch(r"[+-]?[0-9]+", a) or not -2 ** 63 <= int(a) < 2 ** 63:
            status = "bad_amount"
        else:
            when = parse_time(r["time"])
            status = "bad_time" if when is None else "ok"
        if status == "ok":
            amount = Decimal(int(a)).quantize(Decimal("0.01"))
        else:
            when = None
        out[r["row_id"]] = (r["name"], status, amount, when)
    return out
