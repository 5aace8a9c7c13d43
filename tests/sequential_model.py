"""A plain-Python, one-file-at-a-time model of the ingestion rules, used to check the Spark jobs.

It reads files with the standard ``csv`` and ``json`` modules, keeps the stored keys in Python
sets and judges files strictly in order, which is the simplest correct reading of the rules.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from tillroll.schemas import CSV_NULL_TOKENS, DRIFTED_HEADER_ALIASES, FEEDS, TEXT_LIMITS

TX_COLUMNS = FEEDS["transactions"]["columns"]
CU_COLUMNS = FEEDS["customers"]["columns"]
TIME = re.compile(r"^(\d{4}-\d{2}-\d{2})(?:[ T](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?)?(Z|([+-])(\d{2}):(\d{2}))?$")
NUMERIC = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
INFINITE = re.compile(r"^[+-]?(inf|infinity)$", re.IGNORECASE)


def ends_in_quotes(text: str) -> bool:
    """Whether a quoted field is still open at the end; a quote only opens a field as its first character."""
    quoted, start, i = False, True, 0
    while i < len(text):
        if quoted and text[i : i + 2] == '""':
            i += 1
        elif text[i] == '"' and (quoted or start):
            quoted = not quoted
        start = not quoted and text[i] in ",\n"
        i += 1
    return quoted


def read_csv(content: bytes):
    if not content:
        return None
    text = content.decode("utf-8")
    if text.startswith("﻿"):
        text = text[1:]
    if ends_in_quotes(text):
        return None
    recs = [r for r in csv.reader(io.StringIO(text, newline="")) if r != []]
    if not recs:
        return None
    header = [None if v in CSV_NULL_TOKENS else v for v in recs[0]]
    rows = []
    for r in recs[1:]:
        if len(r) > len(header):
            return None
        vals = [None if v in CSV_NULL_TOKENS else v for v in r]
        rows.append(vals + [None] * (len(header) - len(vals)))
    return header, rows


def read_json(content: bytes):
    if content.startswith(b"\xef\xbb\xbf"):
        return None
    try:
        data = json.loads(content.decode("utf-8"))
    except ValueError:
        return None
    if not isinstance(data, list) or not all(isinstance(e, dict) for e in data):
        return None
    keys = []
    for e in data:
        for k in e:
            if k not in keys:
                keys.append(k)

    def text(v):
        if v is None or isinstance(v, str):
            return v
        return json.dumps(v, separators=(",", ":"))
    return keys, [[text(e.get(k)) for k in keys] for e in data]


def parse_time(v):
    """(value, unparseable)."""
    if v is None:
        return None, False
    m = TIME.match(v)
    if not m:
        return None, True
    try:
        d = dt.date.fromisoformat(m.group(1))
        hh, mm, ss = int(m.group(2) or 0), int(m.group(3) or 0), int(m.group(4) or 0)
        frac = int((m.group(5) or "0").ljust(6, "0"))
        ts = dt.datetime(d.year, d.month, d.day, hh, mm, ss, frac)
    except ValueError:
        return None, True
    if m.group(6) and m.group(6) != "Z":
        sign = -1 if m.group(7) == "-" else 1
        ts -= sign * dt.timedelta(hours=int(m.group(8)), minutes=int(m.group(9)))
    return ts, False


def coerce(v):
    """(amount, overflow)."""
    if v is None:
        return None, False
    if INFINITE.match(v):
        return None, True
    if not NUMERIC.match(v):
        return None, False
    try:
        q = Decimal(v).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None, True
    if abs(q) >= 10 ** 8:
        return None, True
    return q, False


def too_long(v, n):
    return v is not None and len(v.rstrip(" ")) > n


def ingest(landing, merchants, customers, transactions, order="feeds", customers_first=False,
           ledger=None, aliases=False):
    """Outcome per feed file: {file_name: (feed, outcome, rows_loaded, reason)} plus appended rows."""
    merchant_ids = set(merchants)
    stored_cu = set(customers)
    stored_tx = set(transactions)
    run_keys = {"transactions": set(), "customers": set()}
    files = []
    for f in landing:
        name = f["file_name"]
        feed = ("transactions" if re.match(FEEDS["transactions"]["pattern"], name)
                else "customers" if re.match(FEEDS["customers"]["pattern"], name) else None)
        if feed:
            files.append((feed, name, f["modified_at"], f["content"]))
    if order == "arrival":
        files.sort(key=lambda x: (x[2], x[1]))
    else:
        feed_rank = {"customers": 0, "transactions": 1} if customers_first else {"transactions": 0, "customers": 1}
        files.sort(key=lambda x: (feed_rank[x[0]], x[1]))
    out, appended = {}, {"transactions": [], "customers": []}
    alias = DRIFTED_HEADER_ALIASES if aliases else {}
    for feed, name, _, content in files:
        if ledger is not None and name in ledger:
            out[name] = (feed, "already_loaded", 0, None)
            continue
        parsed = read_csv(content) if feed == "transactions" else read_json(content)
        if parsed is None:
            out[name] = (feed, "failed", 0, "unreadable")
            continue
        header, rows = parsed
        names = [alias.get(h, h) for h in header]
        contract = TX_COLUMNS if feed == "transactions" else CU_COLUMNS
        width_ok = len(header) == 7 or (feed == "transactions" and aliases and len(header) == 8
                                          and set(TX_COLUMNS + ["currency"]) <= set(names))
        reason = None
        if not width_ok:
            reason = "column_count"
        elif not rows:
            reason = "empty"
        elif any(r[0] is None for r in rows):
            reason = "null_key"
        if reason:
            out[name] = (feed, "skipped", 0, reason)
            continue
        if not set(contract) <= set(names):
            out[name] = (feed, "failed", 0, "missing_column")
            continue
        idx = {c: names.index(c) for c in names[::-1]}
        flags, clean = set(), []
        for r in rows:
            def get(c, r=r):
                return r[idx[c]] if c in idx else None
            if feed == "transactions":
                ts, bad = parse_time(get("transaction_date"))
                if bad:
                    flags.add("unparseable_time")
                amount, overflow = coerce(get("amount"))
                row = {"transaction_id": get("transaction_id"), "merchant_id": get("merchant_id"),
                       "customer_id": get("customer_id"), "amount": amount, "transaction_date": ts,
                       "status": get("status").lower().strip() if get("status") is not None else None,
                       "payment_method": (get("payment_method").lower().strip()
                                          if get("payment_method") is not None else None)}
                if len(header) == 8:
                    cur = get("currency")
                    row["currency"] = cur.upper().strip() if cur is not None else None
                else:
                    row["currency"] = "GBP"
                if row["transaction_id"] is None or row["merchant_id"] is None or (amount is None and not overflow):
                    continue
                if overflow:
                    flags.add("bad_value")
                for c, n in TEXT_LIMITS["transactions"].items():
                    if too_long(row.get(c), n):
                        flags.add("bad_value")
                clean.append(row)
            else:
                ts, bad = parse_time(get("created_at"))
                if bad:
                    flags.add("unparseable_time")
                def s(v):
                    return v.strip() if v is not None else None
                row = {"customer_id": get("customer_id"), "merchant_id": get("merchant_id"),
                       "email": s(get("email")), "first_name": s(get("first_name")),
                       "last_name": s(get("last_name")),
                       "country": get("country").upper().strip() if get("country") is not None else None,
                       "created_at": ts.date() if ts else None}
                for c, n in TEXT_LIMITS["customers"].items():
                    if too_long(row.get(c), n):
                        flags.add("bad_value")
                if row["customer_id"] is None:
                    flags.add("bad_value")
                clean.append(row)
        key = "transaction_id" if feed == "transactions" else "customer_id"
        keys = [r[key] for r in clean if r[key] is not None]
        if len(keys) != len(set(keys)):
            flags.add("repeated_key")
        stored = stored_tx if feed == "transactions" else stored_cu
        if any(k in stored for k in keys):
            flags.add("stored_key")
        if any(k in run_keys[feed] for k in keys):
            flags.add("clashing_file")
        for r in clean:
            if r["merchant_id"] is not None and r["merchant_id"] not in merchant_ids:
                flags.add("unknown_parent")
            if feed == "transactions" and r["customer_id"] is not None and r["customer_id"] not in (
                    stored_cu | run_keys["customers"]):
                flags.add("unknown_parent")
        order_of_reasons = ["unparseable_time", "bad_value", "repeated_key", "stored_key", "clashing_file",
                            "unknown_parent"]
        first = next((x for x in order_of_reasons if x in flags), None)
        if first:
            out[name] = (feed, "failed", 0, first)
            continue
        out[name] = (feed, "loaded", len(clean), None)
        run_keys[feed].update(keys)
        appended[feed].extend(clean)
    return out, appended
