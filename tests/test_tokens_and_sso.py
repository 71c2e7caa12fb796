"""Token and single sign-on rules against plain-Python statements of the same rules."""

from __future__ import annotations

import base64
import hashlib
import hmac
import json

import pyarrow.parquet as pq
import pytest

from staffgrid.operators import sessions, sso
from staffgrid.schemas import TABLE_DDL
from tests.conftest import data_dir
from tests.token_rules import local_verdict

# Made-up signing key for the hand-built tokens below; not a secret of anything.
TEST_KEY = "made-up-test-key"


def _b64(raw: bytes) -> str:
    return base64.urlsafe_b64encode(raw).rstrip(b"=").decode()


def _token(payload, key=TEST_KEY, header=None, tamper=False) -> str:
    h = _b64(json.dumps(header or {"alg": "HS256", "typ": "JWT"}).encode())
    p = _b64(json.dumps(payload).encode() if not isinstance(payload, bytes) else payload)
    sig = hmac.new(key.encode(), f"{h}.{p}".encode(), hashlib.sha256).digest()
    if tamper:
        sig = bytes([sig[0] ^ 1]) + sig[1:]
    return f"{h}.{p}.{_b64(sig)}"


def _log_rows(tokens):
    import datetime as dt
    ts = dt.datetime(2024, 1, 10, 12, 0, 0, tzinfo=dt.timezone.utc)
    return [(i, ts, ts, "10.0.0.1", "GET", "/api/v1/users/me", 200, 5, None, tok, None)
            for i, tok in enumerate(tokens)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_audit_local_tokens_matches_python(spark, scale):
    base = data_dir(scale)
    got = {r.request_id: (r.verdict, r.subject)
           for r in sessions.audit_local_tokens(spark.read.parquet(f"{base}/request_log.parquet"),
                                                sessions.SAMPLE_SIGNING_KEY).collect()}
    want = {}
    for r in pq.read_table(f"{base}/request_log.parquet").to_pylist():
        if r["bearer_token"] is not None:
            want[r["request_id"]] = local_verdict(r["bearer_token"], r["ts"].timestamp(),
                                                  sessions.SAMPLE_SIGNING_KEY)
    assert got == want


def test_hand_built_tokens(spark):
    now = 1704888000  # 2024-01-10 12:00:00 UTC
    tokens = [
        _token({"sub": "u1", "type": "access", "exp": now + 60}),            # valid
        _token({"sub": "u1", "type": "access", "exp": now - 1}),             # expired
        _token({"sub": "u1", "type": "access", "exp": now}),                 # not after exp: valid
        _token({"sub": "u1", "type": "refresh", "exp": now + 60}),           # wrong type
        _token({"sub": "u1", "type": "access"}),                             # no exp
        _token({"sub": "u1", "type": "access", "exp": "soon"}),              # exp not a number
        _token({"sub": "u1", "type": "access", "exp": now + 60}, tamper=True),
        _token({"sub": "u1", "type": "access", "exp": now + 60}, key="other-made-up-key"),
        _token(b"[1, 2]"),                                                   # payload not an object
        "only.two",
        "a.b.c.d",
        _token({"sub": "u1", "type": "access", "exp": now + 60}) + "=",      # padded signature
    ]
    log = spark.createDataFrame(_log_rows(tokens), TABLE_DDL["request_log"])
    got = [r.verdict for r in sessions.audit_local_tokens(log, TEST_KEY).orderBy("request_id").collect()]
    assert got == ["valid", "expired", "valid", "wrong_type", "no_exp", "no_exp", "bad_signature",
                   "bad_signature", "malformed", "malformed", "malformed", "malformed"]


def _first_word(name: str) -> str:
    return name.split(" ")[0]


def _python_identity(channel: str, claims_text):
    try:
        claims = json.loads(claims_text) if claims_text is not None else None
    except ValueError:
        claims = None
    if not isinstance(claims, dict):
        return None, "", ""

    def s(k):
        v = claims.get(k)
        return v if isinstance(v, str) else None

    email = (s("email") or None) or (s("preferred_username") or None)
    if channel == "sso_id_token":
        name = s("name")
        first = "" if not name else (s("given_name") or _first_word(name))
        last = s("family_name") if s("family_name") is not None else ""
    else:
        name = s("name") or ""
        first = s("given_name") or (name.split(" ")[0] if name else "")
        last = s("family_name") or (name.split(" ")[1] if " " in name else "")
    return email, first, last


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_identity_extraction_matches_python(spark, scale):
    base = data_dir(scale)
    attempts = spark.read.parquet(f"{base}/login_attempts.parquet")
    got = {r.attempt_id: (r.email, r.first_name, r.last_name)
           for df in (sso.identity_from_id_token(attempts), sso.identity_from_auth_code(attempts))
           for r in df.collect()}
    want = {r["attempt_id"]: _python_identity(r["channel"], r["id_claims"])
            for r in pq.read_table(f"{base}/login_attempts.parquet").to_pylist()
            if r["channel"] in ("sso_id_token", "sso_code")}
    assert got == want


def test_provisioning_creates_once_per_email(spark, base):
    attempts = spark.read.parquet(f"{base}/login_attempts.parquet")
    users = spark.read.parquet(f"{base}/users.parquet")
    prov = sso.provision_sso_users(attempts, users)
    rows = prov.collect()
    assert len(rows) == len({r.attempt_id for r in rows})
    created = [r for r in rows if r.verdict == "created"]
    assert len({r.users_id for r in created}) == len(created)
    assert all(r.users_id is None for r in rows if r.verdict == "blocked_inactive")
    batch = sso.sso_login_batch(attempts, users).collect()
    assert len(batch) == attempts.filter("channel in ('sso_id_token', 'sso_code')").count()
    for r in batch:
        assert (r.access_expires_at is not None) == (r.verdict in ("existing", "created"))


def _tables(base):
    def rows(name):
        return pq.read_table(f"{base}/{name}.parquet").to_pylist()
    return {n: rows(n) for n in ("request_log", "refresh_tokens", "users", "user_roles", "roles")}


def _roles_by_user(t):
    active_roles = {r["roles_id"]: r["name"] for r in t["roles"] if r["is_active"] is True}
    names = {}
    for g in t["user_roles"]:
        if g["is_active"] is True and g["roles_id"] in active_roles:
            names.setdefault(g["users_id"], []).append(active_roles[g["roles_id"]])
    return {u: (",".join(sorted(v)), any("admin" in n.lower() for n in v)) for u, v in names.items()}


def _refresh_ok(token, now, t, revoked=frozenset()):
    payload, signed = sessions_rules_decode(token)
    if payload is None or not signed or payload.get("type") != "refresh":
        return None
    exp, sub = payload.get("exp"), payload.get("sub")
    if not (isinstance(exp, (int, float)) and not isinstance(exp, bool)) or exp < now or not isinstance(sub, str):
        return None
    h = hashlib.sha256(token.encode()).hexdigest()
    if h in revoked:
        return None
    stored = any(r["token_hash"] == h and r["user_id"] == sub and r["is_revoked"] is False
                 and r["expires_at"].timestamp() > now for r in t["refresh_tokens"])
    active = any(u["users_id"] == sub and u["is_active"] is True for u in t["users"])
    return sub if stored and active else None


def sessions_rules_decode(token):
    from tests.token_rules import decode
    return decode(token, sessions.SAMPLE_SIGNING_KEY)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_refresh_rules_match_python(spark, scale):
    base = data_dir(scale)
    t = _tables(base)
    roles = _roles_by_user(t)
    reqs = {r["request_id"]: r for r in t["request_log"]
            if r["path"] == "/api/v1/auth/refresh" and r["refresh_token"] is not None}
    want = {}
    for rid, r in reqs.items():
        sub = _refresh_ok(r["refresh_token"], r["ts"].timestamp(), t)
        role_names, admin = roles.get(sub, (None, False))
        want[rid] = (True, sub, role_names, admin) if sub else (False, None, None, None)
    tb = {n: spark.read.parquet(f"{base}/{n}.parquet") for n in t}
    got = {r.request_id: (r.valid, r.users_id, r.roles, r.is_admin)
           for r in sessions.valid_refresh_tokens(tb["request_log"], tb["refresh_tokens"], tb["users"],
                                                  tb["user_roles"], tb["roles"], sessions.SAMPLE_SIGNING_KEY).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_refresh_and_logout_replay_matches_python(spark, scale):
    base = data_dir(scale)
    t = _tables(base)
    reqs = {r["request_id"]: r for r in t["request_log"]
            if r["path"] in ("/api/v1/auth/refresh", "/api/v1/auth/logout") and r["refresh_token"] is not None}
    open_hashes = {r["token_hash"] for r in t["refresh_tokens"] if r["is_revoked"] is not True}
    revoked, want = set(), {}
    for rid, r in sorted(reqs.items(), key=lambda kv: (kv[1]["ts"], kv[0])):
        h = hashlib.sha256(r["refresh_token"].encode()).hexdigest()
        if r["path"].endswith("logout"):
            want[rid] = ("logout", "revoked" if h in open_hashes and h not in revoked else "no_change", None)
            revoked.add(h)
        else:
            sub = _refresh_ok(r["refresh_token"], r["ts"].timestamp(), t, frozenset(revoked))
            want[rid] = ("refresh", "valid" if sub else "invalid", sub)
    tb = {n: spark.read.parquet(f"{base}/{n}.parquet") for n in t}
    got = {r.request_id: (r.kind, r.verdict, r.users_id)
           for r in sessions.refresh_and_logout(tb["request_log"], tb["refresh_tokens"], tb["users"],
                                                tb["user_roles"], tb["roles"], sessions.SAMPLE_SIGNING_KEY).collect()}
    assert got == want


def test_principals_match_python(spark, base):
    t = _tables(base)
    roles_ids = {r["roles_id"] for r in t["roles"]}
    with_role = {g["users_id"] for g in t["user_roles"] if g["roles_id"] in roles_ids}
    active = {u["users_id"] for u in t["users"] if u["is_active"] is True}
    want = {}
    for r in t["request_log"]:
        if r["bearer_token"] is None:
            continue
        verdict, subject = local_verdict(r["bearer_token"], r["ts"].timestamp(), sessions.SAMPLE_SIGNING_KEY)
        if verdict != "valid":
            want[r["request_id"]] = (None, "invalid_token")
        elif subject in with_role and subject in active:
            want[r["request_id"]] = (subject, "ok")
        else:
            want[r["request_id"]] = (None, "unknown_user")
    tb = {n: spark.read.parquet(f"{base}/{n}.parquet") for n in t}
    got = {r.request_id: (r.users_id, r.verdict)
           for r in sessions.resolve_principals(tb["request_log"], tb["users"], tb["user_roles"], tb["roles"],
                                                sessions.SAMPLE_SIGNING_KEY).collect()}
    assert got == want


def _fold(text):
    import unicodedata
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFD", text.rstrip(" "))
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch)).casefold()


def _claims_verdict(claims_text, ts):
    try:
        claims = json.loads(claims_text) if claims_text is not None else None
    except ValueError:
        claims = None
    if not isinstance(claims, dict):
        return "bad_header"
    if claims.get("kid") not in sso.SAMPLE_KNOWN_KIDS or not isinstance(claims.get("kid"), str):
        return "unknown_kid"
    exp = claims.get("exp")
    if isinstance(exp, (int, float)) and not isinstance(exp, bool) and ts.timestamp() > exp:
        return "expired"
    if claims.get("aud") != sso.SAMPLE_AUDIENCE:
        return "wrong_audience"
    if claims.get("iss") != sso.SAMPLE_ISSUER:
        return "wrong_issuer"
    return "claims_ok"


def _uuid(text):
    h = hashlib.sha256(text.encode()).hexdigest()
    return f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:32]}"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_provisioning_matches_python(spark, scale):
    base = data_dir(scale)
    attempts = pq.read_table(f"{base}/login_attempts.parquet").to_pylist()
    users = pq.read_table(f"{base}/users.parquet").to_pylist()
    keys = {}
    for u in users:
        for k in {_fold(u["email"]), _fold(u["username"])} - {None}:
            keys.setdefault(k, []).append(u)
    want, created = {}, {}
    sso_rows = [a for a in attempts if a["channel"] in ("sso_id_token", "sso_code")]
    for a in sorted(sso_rows, key=lambda a: (a["ts"], a["attempt_id"])):
        if _claims_verdict(a["id_claims"], a["ts"]) != "claims_ok":
            continue
        email = _python_identity(a["channel"], a["id_claims"])[0]
        if email is None:
            continue
        k = _fold(email)
        matches = keys.get(k, [])
        active = sorted(u["users_id"] for u in matches if u["is_active"] is True)
        if active:
            want[a["attempt_id"]] = ("existing", active[0])
        elif matches:
            want[a["attempt_id"]] = ("blocked_inactive", None)
        elif k in created:
            want[a["attempt_id"]] = ("existing", created[k])
        else:
            created[k] = _uuid("users|" + email.strip().lower())
            want[a["attempt_id"]] = ("created", created[k])
    got = {r.attempt_id: (r.verdict, r.users_id)
           for r in sso.provision_sso_users(spark.read.parquet(f"{base}/login_attempts.parquet"),
                                            spark.read.parquet(f"{base}/users.parquet")).collect()}
    assert got == want


def test_auth_audit_is_dated_and_free_of_token_material(spark):
    import os
    from staffgrid.plans.lake import latest_published
    base = data_dir("sf0.001")
    out = sessions.run_request_auth_audit(spark, base)
    assert "bearer_token" not in out.columns and "refresh_token" not in out.columns
    text = " ".join(str(v) for r in out.collect() for v in r)
    assert sessions.SAMPLE_SIGNING_KEY not in text and "eyJ" not in text
    path = latest_published(spark, "request_auth_audit")
    assert any(name.startswith("event_date=") for name in os.listdir(os.path.join(path, "audit")))
