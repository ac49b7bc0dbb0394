"""Plain-Python statements of the two decoding rules, used as test oracles.

They work one row at a time and are only meant for checking small tables.
"""

from __future__ import annotations

import json
import math
import re
from decimal import Decimal, InvalidOperation

INT64 = (-(2 ** 63), 2 ** 63 - 1)
INT32 = (-(2 ** 31), 2 ** 31 - 1)
JS_SPACE = "\t\n\v\f\r \u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000\ufeff"
LEADING_INT = re.compile(r"^[" + JS_SPACE + r"]*([+-]?[0-9]+)")


class _Dup(ValueError):
    pass


def _no_dups(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Dup()
    return dict(pairs)


def _reject_constant(name):
    raise ValueError(name)


def strict_object(body):
    if body is None:
        return None
    try:
        obj = json.loads(body, object_pairs_hook=_no_dups, parse_float=Decimal,
                         parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return None
    return obj if isinstance(obj, dict) else None


def reduce_int(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        n = v
    elif isinstance(v, Decimal):
        n = int(v)
    elif isinstance(v, str):
        m = LEADING_INT.match(v)
        if not m:
            return None
        n = int(m.group(1))
    else:
        return None
    return n if INT64[0] <= n <= INT64[1] else None


def validate(body):
    """(organization_id, value, valid) of a submission body."""
    obj = strict_object(body)
    if obj is None:
        return None, None, False
    org, val = reduce_int(obj.get("organizationId")), reduce_int(obj.get("value"))
    return org, val, bool(org and val)


# --- relaxed messages -------------------------------------------------------

class _Relaxed:
    """A small relaxed-JSON reader: unquoted or single-quoted names, single-
    quoted strings, NaN/Infinity tokens, last repeated name wins."""

    def __init__(self, text):
        self.s, self.i = text, 0

    def ws(self):
        while self.i < len(self.s) and self.s[self.i] in " \t\r\n":
            self.i += 1

    def value(self):
        self.ws()
        c = self.s[self.i]
        if c == "{":
            return self.obj()
        if c == "[":
            return self.arr()
        if c in "\"'":
            return ("str", self.string())
        for lit, v in (("true", ("bool", True)), ("false", ("bool", False)), ("null", ("null", None)),
                       ("NaN", ("num", "NaN")), ("Infinity", ("num", "Infinity")),
                       ("-Infinity", ("num", "-Infinity"))):
            if self.s.startswith(lit, self.i):
                self.i += len(lit)
                return v
        m = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?").match(self.s, self.i)
        if not m or m.end() == self.i:
            raise ValueError("bad value")
        self.i = m.end()
        return ("num", m.group(0))

    def string(self):
        q = self.s[self.i]
        self.i += 1
        out = []
        while True:
            c = self.s[self.i]
            if c == q:
                self.i += 1
                return "".join(out)
            if c == "\\":
                nxt = self.s[self.i + 1]
                if nxt == "u":
                    out.append(chr(int(self.s[self.i + 2:self.i + 6], 16)))
                    self.i += 6
                    continue
                out.append({"n": "\n", "t": "\t", "r": "\r", "b": "\b", "f": "\f"}.get(nxt, nxt))
                self.i += 2
                continue
            out.append(c)
            self.i += 1

    def name(self):
        self.ws()
        if self.s[self.i] in "\"'":
            return self.string()
        m = re.compile(r"[A-Za-z_$][A-Za-z0-9_$]*").match(self.s, self.i)
        if not m:
            raise ValueError("bad name")
        self.i = m.end()
        return m.group(0)

    def obj(self):
        self.i += 1
        out = {}
        self.ws()
        if self.s[self.i] == "}":
            self.i += 1
            return ("obj", out)
        while True:
            k = self.name()
            self.ws()
            if self.s[self.i] != ":":
                raise ValueError("colon")
            self.i += 1
            out[k] = self.value()
            self.ws()
            c = self.s[self.i]
            self.i += 1
            if c == "}":
                return ("obj", out)
            if c != ",":
                raise ValueError("comma")

    def arr(self):
        self.i += 1
        out = []
        self.ws()
        if self.s[self.i] == "]":
            self.i += 1
            return ("arr", out)
        while True:
            out.append(self.value())
            self.ws()
            c = self.s[self.i]
            self.i += 1
            if c == "]":
                return ("arr", out)
            if c != ",":
                raise ValueError("comma")


DECIMAL_TEXT = re.compile(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")


def _number(field):
    kind, v = field
    if kind not in ("num", "str") or not DECIMAL_TEXT.match(v):
        return None
    try:
        return Decimal(v.strip())
    except InvalidOperation:
        return None


def decode(message):
    """(organization_id, value) of an accepted message, or None."""
    if message is None:
        return None
    text = message.strip(" \t\r\n")
    if not (text.startswith("{") and text.endswith("}")):
        return None
    try:
        r = _Relaxed(text)
        kind, obj = r.value()
        r.ws()
        if r.i != len(text):
            return None
    except (ValueError, IndexError):
        return None
    if "organizationId" not in obj or "value" not in obj:
        return None
    org, val = _number(obj["organizationId"]), _number(obj["value"])
    if org is None or val is None:
        return None
    org_i = int(org)
    value = float(val)
    if not (INT32[0] <= org_i <= INT32[1]) or math.isinf(value) or math.isnan(value):
        return None
    return org_i, value
