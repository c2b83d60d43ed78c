"""A plain-Python loader of JSON-array files, used to check the Spark loader.

It follows the same rules with the standard json module: numbers are kept as
written, repeated keys keep their last value, and every element is judged
alone.
"""

from __future__ import annotations

import json
import math
import re

MARKERS = {"", "NULL", "NA"}
INT_TEXT = re.compile(r"[+-]?[0-9]+")
DECIMAL_TEXT = re.compile(r"\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*")
FIELDS = {"impressions": ("id", "app_id", "country_code", "advertiser_id"), "clicks": ("impression_id", "revenue")}


class Obj(dict):
    pass


def _reject_constant(name):
    raise ValueError(name)


def parse(text: str):
    return json.loads(text, parse_int=str, parse_float=str, parse_constant=_reject_constant,
                      object_pairs_hook=lambda pairs: Obj(pairs))


def problem(body: str) -> str | None:
    text = body[1:] if body.startswith("﻿") else body
    if re.fullmatch(r"\s*", text):
        return "empty"
    try:
        value = parse(text)
    except ValueError:
        return "malformed"
    return None if isinstance(value, list) else "not_array"


def _text(v):
    if v is None:
        return None
    if v is True:
        return "true"
    if v is False:
        return "false"
    return v


def _clean(v):
    return None if v is None or v.upper() in MARKERS else v


def _int(v):
    v = _clean(v)
    if v is None or not INT_TEXT.fullmatch(v):
        return None
    n = int(v)
    return n if -(2**31) <= n < 2**31 else None


def _decimal(v):
    if v is None or not DECIMAL_TEXT.fullmatch(v):
        return None
    x = float(v.strip())
    return x if math.isfinite(x) else None


def judge(element, kind):
    """(reason, typed values) of one element."""
    fields = FIELDS[kind]
    if not isinstance(element, Obj):
        return "not_object", None
    if any(k not in fields for k in element):
        return "unknown_field", None
    if any(isinstance(v, (list, dict)) for v in element.values()):
        return "non_scalar_field", None
    values = {f: _text(element.get(f)) for f in fields}
    if kind == "clicks":
        if any(f not in element for f in fields):
            return "missing_field", None
        if _clean(values["impression_id"]) is None:
            return "invalid_impression_id", None
        if _decimal(values["revenue"]) is None:
            return "invalid_revenue", None
        return None, (values["impression_id"], _decimal(values["revenue"]))
    return None, (_clean(values["id"]), _int(values["app_id"]), _clean(values["country_code"]), _int(values["advertiser_id"]))


def load(deliveries):
    """Latest delivery per path → (rows per kind, rejects, stats, invalid)."""
    latest = {}
    for path, kind, landed_at, body in deliveries:
        if path not in latest or landed_at > latest[path][1]:
            latest[path] = (kind, landed_at, body)
    rows = {"impressions": [], "clicks": []}
    rejects, stats, invalid = [], [], []
    for path, (kind, landed_at, body) in latest.items():
        p = problem(body)
        if p:
            invalid.append((path, kind, p))
            continue
        text = body[1:] if body.startswith("﻿") else body
        elements = parse(text)
        ok = bad = 0
        for i, element in enumerate(elements, start=1):
            reason, typed = judge(element, kind)
            if reason:
                bad += 1
                rejects.append((kind, path, i, reason))
            else:
                ok += 1
                rows[kind].append((path, i, *typed))
        stats.append((path, kind, len(elements), ok, bad))
    return rows, rejects, stats, invalid
