"""Plain-Python statement of the token rules, used as a brute-force check."""

from __future__ import annotations

import base64
import binascii
import hashlib
import hmac
import json
import re

_SEG = re.compile(r"^[A-Za-z0-9_-]*$")


def b64url(seg: str):
    if not _SEG.match(seg) or len(seg) % 4 == 1:
        return None
    try:
        return base64.urlsafe_b64decode(seg + "=" * (-len(seg) % 4))
    except (binascii.Error, ValueError):
        return None


def obj(raw):
    if raw is None:
        return None
    try:
        v = json.loads(raw.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    return v if isinstance(v, dict) else None


def decode(token: str, key: str):
    parts = token.split(".")
    if len(parts) != 3:
        return None, False
    h, p, s = (b64url(x) for x in parts)
    header, payload = obj(h), obj(p)
    if header is None or payload is None or s is None:
        return None, False
    mac = hmac.new(key.encode(), f"{parts[0]}.{parts[1]}".encode(), hashlib.sha256).digest()
    return payload, hmac.compare_digest(mac, s)


def is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def local_verdict(token: str, now_epoch: float, key: str):
    payload, signed = decode(token, key)
    if payload is None:
        return "malformed", None
    if not signed:
        return "bad_signature", None
    if payload.get("type") != "access":
        return "wrong_type", None
    exp = payload.get("exp")
    if not is_number(exp):
        return "no_exp", None
    if now_epoch > exp:
        return "expired", None
    sub = payload.get("sub")
    return "valid", (None if sub is None else str(sub))
