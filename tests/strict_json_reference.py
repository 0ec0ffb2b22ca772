"""Plain-Python statement of the raw-line rules, used to check the Spark parser row by row."""

from __future__ import annotations

import decimal
import json
import math
import re

_INT = re.compile(r"[+-]?[0-9]+")
_LONG = (-(2 ** 63), 2 ** 63 - 1)
_INT32 = (-(2 ** 31), 2 ** 31 - 1)


class _Rejected(ValueError):
    pass


def _no_repeated_keys(pairs):
    keys = [k for k, _ in pairs]
    if len(set(keys)) != len(keys):
        raise _Rejected("repeated key")
    return dict(pairs)


def _no_constant(name):
    raise _Rejected(name)


def parse_object(line: str):
    text = line.strip(" \t\n\r\x0b\x0c")
    try:
        obj = json.loads(text, object_pairs_hook=_no_repeated_keys, parse_float=decimal.Decimal,
                         parse_constant=_no_constant)
    except (ValueError, RecursionError):
        return None
    return obj if isinstance(obj, dict) else None


def integer(value, bounds):
    if value is None or isinstance(value, bool):
        return None
    if isinstance(value, int):
        v = value
    elif isinstance(value, decimal.Decimal):
        if not value.is_finite():
            return None
        v = int(value)
    elif isinstance(value, float):
        if not math.isfinite(value):
            return None
        v = int(value)
    elif isinstance(value, str) and _INT.fullmatch(value):
        v = int(value)
    else:
        return None
    return v if bounds[0] <= v <= bounds[1] else None


def string(value):
    return value if isinstance(value, str) else None


def parse_line(line: str) -> dict:
    """The nine typed fields plus ``reason`` (None when valid) for one raw line."""
    obj = parse_object(line)
    if obj is None:
        row = dict.fromkeys(["id", "timestamp_ms", "text", "user_id", "user_name", "followers_count",
                             "is_retweet", "retweet_count", "hashtags"])
        row["reason"] = "not_json"
        return row
    user = obj.get("user")
    user_obj = user if isinstance(user, dict) else {}
    entities = obj.get("entities")
    items = entities.get("hashtags") if isinstance(entities, dict) else None
    tags = [e["text"] for e in items if isinstance(e, dict) and isinstance(e.get("text"), str)] \
        if isinstance(items, list) else []
    row = {
        "id": integer(obj.get("id"), _LONG),
        "timestamp_ms": integer(obj.get("timestamp_ms"), _LONG),
        "text": string(obj.get("text")),
        "user_id": integer(user_obj.get("id"), _LONG),
        "user_name": string(user_obj.get("name")),
        "followers_count": integer(user_obj.get("followers_count"), _INT32),
        "is_retweet": isinstance(obj.get("retweeted_status"), dict),
        "retweet_count": integer(obj.get("retweet_count"), _INT32),
        "hashtags": tags,
    }
    checks = [
        ("id", row["id"] is None),
        ("timestamp_ms", row["timestamp_ms"] is None or row["timestamp_ms"] < 0),
        ("text", row["text"] is None),
        ("user", not isinstance(user, dict)),
        ("user.name", row["user_name"] is None),
        ("user.id", row["user_id"] is None),
        ("user.followers_count", row["followers_count"] is None),
        ("retweet_count", row["retweet_count"] is None),
    ]
    row["reason"] = next((name for name, failed in checks if failed), None)
    return row
