"""Plain-Python statements of the ingest rules, for checking the Spark plans on small data."""

from __future__ import annotations

import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pandas as pd

NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
WHITE = " \t\n\r\f\v"
ORDER_CELLS = ["order_id", "order_date", "customer_name", "sales_region", "state", "city"]
DETAIL_CELLS = ["order_id", "amount", "profit", "qty", "product_id", "category", "sub_category"]
RAW = ["order_id", "order_date", "customer_id", "region", "amount", "profit", "quantity", "product_id",
       "category", "sub_category"]
ORDER_LEVEL = {"order_id", "order_date", "customer_id", "region"}


def normalize(h: str) -> str:
    return h.strip(WHITE).lower().replace(" ", "_")


def rule(n: str):
    if "order" in n and "date" in n:
        return "order_date"
    if n in ("order_id", "id"):
        return "order_id"
    if "customer" in n:
        return "customer_id"
    if "region" in n:
        return "region"
    if "amount" in n or "sales" in n:
        return "amount"
    if "profit" in n:
        return "profit"
    if "quantity" in n or "qty" in n:
        return "quantity"
    if "product" in n and "id" in n:
        return "product_id"
    if "category" in n and "sub" not in n:
        return "category"
    if "sub" in n and "category" in n:
        return "sub_category"
    return None


def number(text):
    if text is None:
        return None
    t = text.strip(WHITE)
    if not NUMBER.fullmatch(t):
        return None
    return Decimal(t)


def money(text):
    v = number(text)
    if v is None:
        return None
    try:
        q = v.quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return q if abs(q) < Decimal(10) ** 14 else None


def quantity(text):
    v = number(text)
    if v is None or abs(v) >= Decimal(10) ** 20:
        return 0
    i = int(v)
    return i if -(2**31) <= i < 2**31 else 0


def mappings(headers: pd.DataFrame, overrides=None):
    out = {}
    for f, g in headers.groupby("file_name"):
        targets, key = {}, None
        seen = defaultdict(int)
        for pos, h in zip(g["position"], g["header"]):
            n = normalize(h)
            if overrides and n in overrides:
                t = overrides[n]
                is_key = t == "order_id"
            else:
                t = rule(n)
                is_key = False
            if n == "order_id" and t == "order_id":
                is_key = True
            if t is not None:
                seen[t] += 1
                targets[t] = pos
                if is_key:
                    key = pos
        collides = any(c > 1 for c in seen.values())
        out[f] = (targets, key, collides)
    return out


def ingest(orders: pd.DataFrame, details: pd.DataFrame, headers: pd.DataFrame, overrides=None) -> list[tuple]:
    maps = mappings(headers, overrides)
    o = orders.drop_duplicates(["file_name", "line_no"])
    d = details.drop_duplicates(["file_name", "line_no"])

    def side(frame, cells):
        rows = []
        for rec in frame.to_dict("records"):
            targets, key, collides = maps.get(rec["file_name"], ({}, None, False))
            if collides:
                continue
            vals = [rec[c] for c in cells]

            def get(p, vals=vals):
                return vals[p - 1] if p is not None and 1 <= p <= len(vals) else None

            rows.append(({t: get(p) for t, p in targets.items()}, get(key)))
        return rows

    lines_by_key = defaultdict(list)
    for vals, key in side(d, DETAIL_CELLS):
        if key is not None:
            lines_by_key[key].append(vals)
    out = []
    for ovals, key in side(o, ORDER_CELLS):
        partners = lines_by_key.get(key, []) if key is not None else []
        for dvals in partners or [None]:
            row = {}
            for t in RAW:
                if dvals is not None and t not in ORDER_LEVEL and t in dvals:
                    row[t] = dvals[t]
                elif t in ovals:
                    row[t] = ovals[t]
                elif dvals is not None and t in dvals:
                    row[t] = dvals[t]
                else:
                    row[t] = None
            out.append(tuple(
                money(row[t]) if t in ("amount", "profit") else quantity(row[t]) if t == "quantity" else row[t]
                for t in RAW
            ))
    return out
