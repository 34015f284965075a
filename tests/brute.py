"""Plain-Python statements of job rules, used as brute-force checks."""

from __future__ import annotations

import json


def java_hash(text: str) -> int:
    data = text.encode("utf-16-be")
    h = 0
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i:i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


def partition(key, n: int = 4) -> int:
    if key is None:
        return 0
    return (java_hash(key) & 0x7FFFFFFF) % n


def load_object(text):
    if text is None:
        return None
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def is_int(value) -> bool:
    return isinstance(value, int) and not isinstance(value, bool)


def value_text(value):
    """JSON value as text: strings unquoted, booleans true/false, integers as digits,
    other numbers in shortest round-trip form, objects and arrays as compact JSON."""
    if value is None:
        return None
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, str):
        return value
    if isinstance(value, int):
        return str(value)
    if isinstance(value, float):
        return repr(value)
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def decode_metric(text):
    """The decoded metric object, or None when the record does not decode."""
    obj = load_object(text)
    if obj is None:
        return None
    name = obj.get("name")
    if not isinstance(name, str) or name == "":
        return None
    for member in ("fields", "tags"):
        if member in obj and not isinstance(obj[member], dict):
            return None
    ts = obj.get("timestamp")
    if ts is not None and not is_int(ts):
        return None
    return obj
