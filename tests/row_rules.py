"""A plain pandas/Python statement of the cleaning rules, row by row, used as a brute-force check.

It is deliberately written without Spark and without the library's helpers so
that the two implementations only agree if both follow the rules.
"""

from __future__ import annotations

import datetime as dt
import math
import re

import numpy as np
import pandas as pd

NULLS = {
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
}
DATA = [
    "transaction_id", "customer_id", "category", "item", "price_per_unit", "quantity", "total_spent",
    "payment_method", "location", "transaction_date", "discount_applied",
]
NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
DATE = re.compile(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})")
DAY_FIRST = re.compile(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})")


def ingest(raw: pd.DataFrame) -> pd.DataFrame:
    out = raw[["line_no", *DATA]].sort_values("line_no").reset_index(drop=True).astype(object)
    for c in DATA:
        out[c] = [None if (v is None or v in NULLS) else v for v in out[c]]
    return out


def dedup(rows: pd.DataFrame) -> pd.DataFrame:
    seen, keep = set(), []
    for tid in rows["transaction_id"]:
        k = ("null",) if tid is None else ("id", tid)
        keep.append(k not in seen)
        seen.add(k)
    return rows[keep].reset_index(drop=True)


def py_strip(v):
    return None if v is None else v.strip()


def py_title(v):
    if v is None:
        return None
    return re.sub(r"\bAnd\b", "and", v.strip().title())


def py_number(v):
    if v is None:
        return None
    s = v.strip()
    if not NUMBER.fullmatch(s):
        return None
    x = float(s)
    return None if math.isinf(x) or math.isnan(x) else x


def py_date(v, day_first=False):
    if v is None:
        return None
    m = (DAY_FIRST if day_first else DATE).fullmatch(v)
    if not m:
        return None
    y, mo, d = (int(m[3]), int(m[2]), int(m[1])) if day_first else (int(m[1]), int(m[2]), int(m[3]))
    try:
        return dt.date(y, mo, d)
    except ValueError:
        return None


def py_flag(v):
    if v is None:
        return "Unknown"
    return {"true": "Yes", "false": "No"}.get(v.lower(), "Unknown")


def standardize(rows: pd.DataFrame, label: bool, day_first: bool = False) -> pd.DataFrame:
    out = rows.copy()
    for c in ("transaction_id", "customer_id", "item"):
        out[c] = [py_strip(v) for v in out[c]]
    for c in ("category", "payment_method", "location"):
        out[c] = [py_title(v) for v in out[c]]
    for c in ("price_per_unit", "quantity", "total_spent"):
        out[c] = [py_number(v) for v in out[c]]
    out["transaction_date"] = [py_date(v, day_first) for v in out["transaction_date"]]
    if label:
        out["discount_applied"] = [py_flag(v) for v in out["discount_applied"]]
    return out


def _v(x):
    """None for any missing marker pandas may have put in a cell."""
    if x is None or (isinstance(x, float) and math.isnan(x)) or x is pd.NaT:
        return None
    return x


def lookups(std: pd.DataFrame):
    item_price, cat_item = {}, {}
    for r in std.sort_values("line_no").to_dict("records"):
        item, price = _v(r["item"]), _v(r["price_per_unit"])
        if item is None or price is None:
            continue
        item_price.setdefault(item, price)
        cat_item.setdefault((_v(r["category"]), round(price, 6)), item)
    return item_price, cat_item


def recover(std: pd.DataFrame) -> pd.DataFrame:
    item_price, cat_item = lookups(std)
    out = []
    for r in std.to_dict("records"):
        r = {k: _v(v) for k, v in r.items()}
        p, q, t = r["price_per_unit"], r["quantity"], r["total_spent"]
        if p is None and r["item"] is not None:
            p = item_price.get(r["item"])
        missing = [x is None for x in (p, q, t)]
        if sum(missing) == 1:
            if t is None:
                t = p * q
            elif q is None:
                q = t / p if p != 0 else None
            else:
                p = t / q if q != 0 else None
        item = r["item"]
        if item is None and p is not None:
            item = cat_item.get((r["category"], round(p, 6)))
        out.append({**r, "price_per_unit": p, "quantity": q, "total_spent": t, "item": item})
    return pd.DataFrame(out, columns=std.columns)


def clean(raw: pd.DataFrame, day_first: bool = False) -> pd.DataFrame:
    std = standardize(dedup(ingest(raw)), label=False, day_first=day_first)
    rec = recover(std)
    keep = [all(_v(x) is not None for x in t) for t in zip(rec["price_per_unit"], rec["quantity"], rec["total_spent"])]
    rec = rec[keep].copy()
    rec["discount_applied"] = [py_flag(v) for v in rec["discount_applied"]]
    rec["item"] = [_v(v) if _v(v) is not None else "Unknown Item" for v in rec["item"]]
    rec["quantity"] = np.rint(rec["quantity"].astype(float)).astype("int64")
    rec["total_spent"] = np.rint(rec["total_spent"].astype(float) * 100) / 100
    rec["price_per_unit"] = rec["price_per_unit"].astype(float)
    dates = [_v(d) for d in rec["transaction_date"]]
    rec["transaction_date"] = dates
    rec["year"] = [d.year if d else None for d in dates]
    rec["month"] = [d.month if d else None for d in dates]
    rec["year_month"] = [d.strftime("%Y-%m") if d else None for d in dates]
    cols = [c for c in DATA] + ["year", "month", "year_month"]
    return rec[["line_no", *cols]].reset_index(drop=True)


def clean_in_arrival_order(raw: pd.DataFrame) -> pd.DataFrame:
    """Cleaning where each lookup answer only uses earlier lines, and rule breakers are set aside.

    The first row (by line) that passes the other rules keeps a repeated trimmed id.
    """
    std = standardize(dedup(ingest(raw)), label=False).sort_values("line_no")
    item_price, cat_item = {}, {}
    out = []
    for r in std.to_dict("records"):
        r = {k: _v(v) for k, v in r.items()}
        p, q, t, item = r["price_per_unit"], r["quantity"], r["total_spent"], r["item"]
        if p is None and item is not None:
            p = item_price.get(item)
        missing = [x is None for x in (p, q, t)]
        if sum(missing) == 1:
            if t is None:
                t = p * q
            elif q is None:
                q = t / p if p != 0 else None
            else:
                p = t / q if q != 0 else None
        if item is None and p is not None:
            item = cat_item.get((r["category"], round(p, 6)))
        if r["item"] is not None and r["price_per_unit"] is not None:
            item_price.setdefault(r["item"], r["price_per_unit"])
            cat_item.setdefault((r["category"], round(r["price_per_unit"], 6)), r["item"])
        if p is None or q is None or t is None:
            continue
        d = r["transaction_date"]
        q2 = int(np.rint(q))
        t2 = float(np.rint(t * 100) / 100)
        row = {
            "line_no": r["line_no"],
            "transaction_id": r["transaction_id"],
            "customer_id": r["customer_id"],
            "category": r["category"],
            "item": item if item is not None else "Unknown Item",
            "price_per_unit": float(p),
            "quantity": q2,
            "total_spent": t2,
            "payment_method": r["payment_method"],
            "location": r["location"],
            "transaction_date": d,
            "discount_applied": py_flag(r["discount_applied"]),
            "year": d.year if d else None,
            "month": d.month if d else None,
            "year_month": d.strftime("%Y-%m") if d else None,
        }
        out.append(row)
    emitted, seen = [], set()
    for row in out:
        ok = (
            row["price_per_unit"] > 0
            and row["quantity"] > 0
            and row["total_spent"] > 0
            and abs(row["price_per_unit"] * row["quantity"] - row["total_spent"]) < 0.01
            and row["transaction_date"] is not None
            and all(v is not None for v in row.values())
        )
        if ok and row["transaction_id"] not in seen:
            seen.add(row["transaction_id"])
            emitted.append(row)
    return pd.DataFrame(emitted)
