"""A brute-force, row-at-a-time event decoder used only to check the Spark decoder."""

from __future__ import annotations

import json
import re
from decimal import Decimal, InvalidOperation

NUMBER_TEXT = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")


class _Reject(ValueError):
    pass


def _no_constants(name):
    raise _Reject(name)


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Reject("duplicate key")
    return dict(pairs)


def _exact_int(v, lo, hi):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, str):
        if not NUMBER_TEXT.fullmatch(v):
            return None
        try:
            v = Decimal(v)
        except InvalidOperation:
            return None
    if isinstance(v, (int, Decimal)):
        d = Decimal(v)
        if d != d.to_integral_value() or not (lo <= d <= hi):
            return None
        return int(d)
    return None


def decode(payload: bytes | None):
    """(timestamp, key_name, key_value, value) or None when the message does not decode."""
    if payload is None:
        return None
    text = payload.decode("utf-8", errors="replace")
    try:
        obj = json.loads(
            text, parse_float=Decimal, parse_constant=_no_constants, object_pairs_hook=_no_duplicates
        )
    except (ValueError, RecursionError):
        return None
    if not isinstance(obj, dict):
        return None
    ts = _exact_int(obj.get("timestamp"), -(2**63), 2**63 - 1)
    value = _exact_int(obj.get("value"), -(2**31), 2**31 - 1)
    key = obj.get("key")
    if ts is None or value is None or not isinstance(key, dict):
        return None
    name, kval = key.get("key"), key.get("value")
    if not isinstance(name, str) or not isinstance(kval, str):
        return None
    return ts, name, kval, value
