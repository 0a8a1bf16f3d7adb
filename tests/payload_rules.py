"""A plain-Python statement of the payload rules, used as a brute-force check.

It parses one body at a time with the standard library, so it is slow and
only meant for test-sized inputs.
"""

from __future__ import annotations

import json

_MIN, _MAX = -(2 ** 63), 2 ** 63 - 1
_WS = " \t\r\n"


class _Members(list):
    """Object members in document order, duplicates kept."""


def _reject_constant(name):
    raise ValueError(name)


_DECODER = json.JSONDecoder(object_pairs_hook=_Members, parse_constant=_reject_constant)


def _compact(value) -> str:
    if isinstance(value, _Members):
        inner = ",".join(f"{json.dumps(k, ensure_ascii=False)}:{_compact(v)}" for k, v in value)
        return "{" + inner + "}"
    if isinstance(value, list):
        return "[" + ",".join(_compact(v) for v in value) + "]"
    return json.dumps(value, ensure_ascii=False)


def decode_body(value: bytes | None):
    """Top-level JSON value of a body, or a marker for null/unparseable."""
    if value is None:
        return "null_body", None
    text = bytes(value).decode("utf-8", errors="replace").lstrip(_WS)
    try:
        parsed, end = _DECODER.raw_decode(text)
    except (ValueError, RecursionError):
        return "unparseable", None
    if text[end:end + 1].isalnum():  # 123abc is one broken word, not a number and more text
        return "unparseable", None
    return "json", parsed


def last_member(members: _Members, name: str):
    found = [v for k, v in members if k == name]
    return (True, found[-1]) if found else (False, None)


def parse_body(value: bytes | None) -> tuple[int | None, str | None]:
    kind, parsed = decode_body(value)
    if kind != "json" or not isinstance(parsed, _Members):
        return None, None
    _, raw_id = last_member(parsed, "id")
    ident = raw_id if isinstance(raw_id, int) and not isinstance(raw_id, bool) else None
    if ident is not None and not (_MIN <= ident <= _MAX):
        ident = None
    _, raw_action = last_member(parsed, "action")
    if raw_action is None or isinstance(raw_action, str):
        action = raw_action
    else:
        action = _compact(raw_action)
    return ident, action


_CODE_CHARS = set("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789")


def body_shape(value: bytes | None) -> str:
    kind, parsed = decode_body(value)
    if kind == "null_body":
        return "null"
    if kind == "unparseable":
        return "unparseable"
    if isinstance(parsed, _Members):
        return ",".join(sorted({k for k, _ in parsed}))
    return "not_object"


def rejection_reason(value: bytes | None) -> str | None:
    kind, parsed = decode_body(value)
    if kind == "null_body":
        return "null_body"
    if kind != "json" or not isinstance(parsed, _Members):
        return "not_json"
    ident, _ = parse_body(value)
    if ident is None:
        return "bad_id"
    _, raw_action = last_member(parsed, "action")
    if not (isinstance(raw_action, str) and len(raw_action) == 20
            and set(raw_action) <= _CODE_CHARS):
        return "bad_action"
    return None
