"""Plain-Python, one-request-at-a-time replay of the till rules, used as a brute-force
reference for the Spark jobs on the sample tables."""

from __future__ import annotations

import json
import os
import re
import urllib.parse
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq

_WS = "\t\n\x0b\x0c\r \u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000\ufeff"
_EDGE = re.compile(f"^[{_WS}]+|[{_WS}]+$")
_NUMBER = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
_SCHEME = re.compile(r"^[A-Za-z][A-Za-z0-9+.\-]*:")


def strip(s: str | None) -> str:
    return "" if s is None else _EDGE.sub("", s)


def rows(root: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


def distinct_by(items: list[dict], key: str) -> list[dict]:
    seen = {}
    for r in items:
        seen.setdefault(r[key], r)
    return list(seen.values())


def _reject_constant(_):
    raise ValueError("not strict JSON")


def _js_truthy(v) -> bool:
    return not (v is None or v is False or v == "" or (isinstance(v, (int, float))
                                                        and not isinstance(v, bool) and v == 0))


def _js_text(v) -> str:
    if v is True:
        return "true"
    if isinstance(v, float) and v.is_integer():
        return str(int(v))
    return str(v)


def normalize(qr_text: str | None) -> tuple[str, str | None]:
    """(stripped, barcode) for one scan text."""
    raw = strip(qr_text)
    s = raw[5:] if raw.startswith("PROD:") else raw
    t = strip(s)
    if t == "":
        return s, None
    if t.startswith("PROD:"):
        return s, strip(t[5:])
    try:
        obj = json.loads(t, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        obj = None
    if isinstance(obj, dict):
        for key in ("barcode", "product_barcode"):
            if key in obj and _js_truthy(obj[key]):
                return s, strip(_js_text(obj[key]))
    if _SCHEME.match(t) and " " not in t:
        query = urllib.parse.urlsplit(t).query
        params = urllib.parse.parse_qs(query, keep_blank_values=True)
        for key in ("barcode", "product"):
            values = params.get(key)
            if values and values[0] != "":
                return s, strip(values[0])
    return s, t


def entered_amount(text: str | None) -> Decimal | None:
    s = strip(text)
    if text is None or s == "":
        return Decimal("0.00")
    if not _NUMBER.match(s):
        return None
    try:
        value = Decimal(s).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    if abs(value) >= Decimal(10) ** 10:
        return None
    return value


class Shop:
    """The sample tables of one folder, indexed for the replay."""

    def __init__(self, root: str):
        self.products = {p["id"]: p for p in rows(root, "products")}
        self.sessions = {s["id"]: s for s in rows(root, "pos_sessions")}
        self.staff = {s["id"]: s for s in rows(root, "staff")}
        self.admins = {i for i, s in self.staff.items() if s["role"] == "admin"}
        active = [p for p in self.products.values() if p["active"]]
        self.by_barcode = {p["barcode"]: p["id"] for p in active}
        self.by_payload: dict[str, int] = {}
        for p in active:
            if p["qr_payload"] is not None:
                cur = self.by_payload.get(p["qr_payload"])
                self.by_payload[p["qr_payload"]] = p["id"] if cur is None else min(cur, p["id"])
        self.scans = sorted(distinct_by(rows(root, "scan_requests"), "id"),
                            key=lambda r: (r["ts"], r["id"]))
        self.checkouts = sorted(distinct_by(rows(root, "checkout_requests"), "id"),
                                key=lambda r: (r["ts"], r["id"]))

    def admission(self, pos_id, actor_id) -> str | None:
        sess = self.sessions.get(pos_id)
        if sess is None or not sess["active"]:
            return "invalid_session"
        if actor_id is not None and actor_id != sess["employee_id"] and actor_id not in self.admins:
            return "not_owner"
        return None

    def resolve(self, stripped: str, barcode: str | None) -> tuple[int | None, str | None]:
        if barcode is not None and barcode in self.by_barcode:
            return self.by_barcode[barcode], "barcode"
        pid = self.by_payload.get(strip(stripped))
        return (pid, "payload") if pid is not None else (None, None)

    def scan_replay(self):
        """Carts, per-scan rejections and the stock-capped positions of admitted scans."""
        carts: dict[tuple, int] = defaultdict(int)
        counts: dict[tuple, int] = defaultdict(int)
        rejected, numbered = {}, {}
        for r in self.scans:
            stripped, barcode = normalize(r["qr_text"])
            reason = self.admission(r["pos_id"], r["actor_id"])
            pid = None
            if reason is None:
                pid, _ = self.resolve(stripped, barcode)
                if pid is None:
                    reason = "not_found"
            if reason is not None:
                rejected[r["id"]] = reason
                continue
            key = (r["pos_id"], pid)
            counts[key] += 1
            n = counts[key]
            passed = n <= self.products[pid]["stock"]
            numbered[r["id"]] = (r["pos_id"], pid, n, passed)
            if passed:
                carts[key] += 1
            else:
                rejected[r["id"]] = "no_stock"
        return dict(carts), rejected, numbered

    def tenders(self):
        out = []
        for r in self.checkouts:
            pm = r["payment_method"]
            method = "CASH" if pm is None or pm == "" else strip(pm)
            out.append({
                **r, "method": method, "discount_v": entered_amount(r["discount"]),
                "cash_v": entered_amount(r["cash_received"]),
                "confirmed": r["qr_confirmed"] == "1",
            })
        return out

    def checkout_replay(self, carts: dict[tuple, int], qr_configured: bool = True):
        """Serial checkout: price, validate and allocate one request at a time."""
        lines_by_pos: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for (pos, pid), qty in carts.items():
            if self.products[pid]["active"]:
                lines_by_pos[pos].append((pid, qty))
        remaining = {i: p["stock"] for i, p in self.products.items()}
        accepted_pos: set[int] = set()
        priced, validated, outcome = {}, {}, {}
        seq = 0
        for t in self.tenders():
            lines = lines_by_pos.get(t["pos_id"], [])
            subtotal = sum((self.products[p]["price"] * q for p, q in lines), Decimal("0.00"))
            short = any(self.products[p]["stock"] < q for p, q in lines)
            ok = t["discount_v"] is not None and t["cash_v"] is not None
            cash = t["method"] == "CASH"
            total = max(subtotal - t["discount_v"], Decimal(0)) if ok else None
            priced[t["id"]] = dict(
                line_count=len(lines), subtotal=subtotal, discount=t["discount_v"], total=total,
                cash_received=t["cash_v"] if ok and cash else None,
                paid_amount=(t["cash_v"] if cash else total) if ok else None,
                change_due=(max(t["cash_v"] - total, Decimal(0)) if cash else Decimal(0))
                if ok else None,
                short=short,
            )
            if not ok:
                reason = "invalid_amount"
            else:
                reason = self.admission(t["pos_id"], t["actor_id"])
            pay = None
            if cash and ok and t["cash_v"] < total:
                pay = "insufficient_cash"
            elif t["method"] == "QR" and not qr_configured:
                pay = "qr_not_configured"
            elif t["method"] == "QR" and not t["confirmed"]:
                pay = "qr_unconfirmed"
            elif t["method"] not in ("CASH", "CARD", "QR"):
                pay = "invalid_method"
            if reason is None and len(lines) == 0:
                reason = "empty_cart"
            v = reason
            if v is None and short:
                v = "no_stock"
            if v is None:
                v = pay
            validated[t["id"]] = v
            if reason is None:
                if t["pos_id"] in accepted_pos:
                    reason = "empty_cart"
                elif any(q > remaining[p] for p, q in lines):
                    reason = "no_stock"
                else:
                    reason = pay
            if reason is None:
                seq += 1
                accepted_pos.add(t["pos_id"])
                for p, q in lines:
                    remaining[p] -= q
                outcome[t["id"]] = (True, None, seq)
            else:
                outcome[t["id"]] = (False, reason, None)
        return priced, validated, outcome, remaining

    def serve(self, scans: list[tuple], qr_configured: bool = True, order: str = "ts"):
        """Scans (id, pos_id, product_id, time) and checkouts served one at a time in time order."""
        remaining = {i: p["stock"] for i, p in self.products.items()}
        carts: dict[int, dict[int, int]] = defaultdict(lambda: defaultdict(int))
        found = {}
        events = [(at, 0, i, (pos, pid)) for i, pos, pid, at in scans]
        events += [(t[order], 1, t["id"], t) for t in self.tenders()]
        for _, kind, request, what in sorted(events, key=lambda e: e[:3]):
            if kind == 0:
                pos, pid = what
                if remaining[pid] >= carts[pos][pid] + 1:
                    carts[pos][pid] += 1
                continue
            t, lines = what, {p: n for p, n in sorted(carts[what["pos_id"]].items()) if n}
            if t["discount_v"] is None or t["cash_v"] is None:
                reason = "invalid_amount"
            else:
                reason = self.admission(t["pos_id"], t["actor_id"])
                due = max(sum(self.products[p]["price"] * n for p, n in lines.items()) - t["discount_v"], Decimal(0))
                if reason is None and not lines:
                    reason = "empty_cart"
                elif reason is None and any(n > remaining[p] for p, n in lines.items()):
                    reason = "no_stock"
                elif reason is None and t["method"] == "CASH":
                    reason = "insufficient_cash" if t["cash_v"] < due else None
                elif reason is None and t["method"] == "QR":
                    reason = "qr_not_configured" if not qr_configured else None if t["confirmed"] else "qr_unconfirmed"
                elif reason is None and t["method"] != "CARD":
                    reason = "invalid_method"
            found[request] = (reason, tuple(lines.items()))
            if reason is None:
                for p, n in lines.items():
                    remaining[p] -= n
                carts[t["pos_id"]].clear()
        left = {(pos, p): n for pos, cart in carts.items() for p, n in cart.items() if n}
        return found, left, remaining
