"""Plain-Python versions of the decoding and snapshot rules, for comparison."""

from __future__ import annotations

import json
import re

_NON_ALNUM = re.compile(r"[^a-z0-9]+")
INT_RANGE = {"int": (-(2**31), 2**31 - 1), "bigint": (-(2**63), 2**63 - 1)}


def canon(name: str) -> str:
    return _NON_ALNUM.sub("_", name.lower())


def decode(value: bytes | None, fields):
    """(values by field, reason or None) for one message body."""
    empty = {n: None for n, _ in fields}
    if value is None or len(value) == 0:
        return empty, "empty"
    try:
        obj = json.loads(bytes(value).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return empty, "not_json"
    if not isinstance(obj, dict):
        return empty, "not_json"
    by_key = {}
    for k, v in obj.items():
        by_key.setdefault(canon(k), v)
    out, bad = {}, False
    for name, kind in fields:
        v = by_key.get(canon(name))
        if v is None:
            out[name] = None
            continue
        if kind == "string":
            ok = isinstance(v, str)
        else:
            lo, hi = INT_RANGE[kind]
            ok = isinstance(v, int) and not isinstance(v, bool) and lo <= v <= hi
        out[name] = v if ok else None
        if not ok:
            bad = True
            if kind == "string":
                out[name] = "<open>"
    return out, ("bad_type" if bad else None)
