"""Inputs that look almost right: trailing text, repeated keys, folders, other time zones."""

from __future__ import annotations

import base64
import hashlib
import hmac
import os

import pytest
from pyspark.sql import functions as F

from staffgrid.functions.text import email_is_valid, utc_date
from staffgrid.functions.tokens import base64url_decode, strict_json, with_decoded_token, with_json_object
from staffgrid.operators import changes, sessions, sync
from staffgrid.session import lake_root
from staffgrid.sources.tables import read_table
from staffgrid.streaming import logs
from tests.conftest import data_dir, rows_of_spark


@pytest.mark.parametrize("text, good", [
    ('{"a":true}', True), ('{"a":1,"a":2}', True), (" [1] ", True), ('"x"', True), ("null", True),
    ('{"a":true} x', False), ("{'a':true}", False), ("1],[2", False), ("1,2", False), ('1,"w":2', False), ("", False), (None, False)])
def test_json_is_the_whole_text(spark, text, good):
    df = with_json_object(spark.createDataFrame([(text,)], "t string"), "t", "o")
    assert df.select(strict_json(F.col("t")).isNotNull()).first()[0] == good


def test_emails_and_tokens_do_not_end_in_a_line_break(spark):
    df = spark.createDataFrame([("a@b.co",), ("a@b.co\n",)], "e string")
    assert [r[0] for r in df.select(email_is_valid(df.e)).collect()] == [True, False]
    # A token signed with a key made up for the test.
    part = lambda b: base64.urlsafe_b64encode(b).rstrip(b"=").decode()
    def token(payload):
        signed = f"{part(b'{}')}.{part(payload)}"
        return f"{signed}.{part(hmac.new(b'k', signed.encode(), hashlib.sha256).digest())}"
    good = token(b'{"sub":"u"}')
    tokens = spark.createDataFrame([(0, good), (1, good + "\n"), (2, token(b'{"sub":"u"} x'))], "i int, t string")
    got = {r.i: (r.tok.well_formed, r.tok.well_signed) for r in with_decoded_token(tokens, "t", "k").collect()}
    assert got == {0: (True, True), 1: (False, False), 2: (False, False)}


@pytest.mark.parametrize("segment, data", [
    ("", b""), ("QQ", b"A"), ("QR", b"A"), ("QUI", b"AB"), ("QUJD", b"ABC"), ("-_-_", b"\xfb\xff\xbf"), ("__8", b"\xff\xff"),
    ("Q", None), ("QUJDR", None), ("QQ==", None), ("+/+/", None), ("QU JD", None), ("QUJD\n", None), ("QUJ\u00e9", None), (None, None)])
def test_base64url_segments_are_whole_and_unpadded(spark, segment, data):
    assert spark.createDataFrame([(segment,)], "s string").select(base64url_decode(F.col("s"))).first()[0] == data


def test_permissions_take_the_last_of_repeated_keys(spark):
    roles = [("a", '{"b":true,"a":false,"b":false}'), ("b", '{"a":"true"}'), ("c", "{}"), ("d", '{"a":{"b":true}}'), ("e", None),
             ("f", '{"a":true} x'), ("g", "[true]"), ("h", '{"a":null}'), ("i", "[" * 2000), ("j", '{"\\ud800":true}')]
    got = {r.roles_id: tuple(r)[1:] for r in sync.role_permissions(spark.createDataFrame(roles, "roles_id string, permissions string")).collect()}
    assert got["a"] == (True, '{"a":false,"b":false}', 0, 2) and got["c"] == (True, "{}", 0, 0)
    assert all(got[k] == (False, None, None, None) for k in "bdefghi") and len(got) == 10


def test_streams_read_files_and_folders_alike(spark, tmp_path):
    base = data_dir("sf0.001")
    for table in ("request_log", "login_attempts", "users"):
        spark.read.parquet(f"{base}/{table}.parquet").repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    for job in (logs.run_rate_limit_stream, logs.run_request_log_ingest, logs.run_last_login_stream):
        got = rows_of_spark(job(spark, str(tmp_path)))
        assert got and got == rows_of_spark(job(spark, base))


def test_no_written_table_holds_a_password(spark):
    base = data_dir("sf0.001")
    plain = {r[0] for r in read_table(spark, base, "user_changes").select("password").collect() if r[0]}
    for job in (changes.run_register_users, changes.run_user_admin_batch):
        assert job(spark, base).count()
    for name in ("register_users", "user_admin_batch"):
        runs = f"{lake_root(spark)}/{name}/runs"
        for run in os.listdir(runs):
            for table in os.listdir(f"{runs}/{run}"):
                df = spark.read.parquet(f"{runs}/{run}/{table}")
                assert "password" not in df.columns
                texts = [c for c, kind in df.dtypes if kind == "string" and c.startswith("password")]
                assert not plain & {r[0] for c in texts for r in df.select(c).collect()}


def test_append_follows_a_changed_source(spark, tmp_path):
    base = data_dir("sf0.001")
    for table in ("login_attempts", "users"):
        spark.read.parquet(f"{base}/{table}.parquet").write.parquet(f"{tmp_path}/{table}.parquet")
    tokens = read_table(spark, base, "refresh_tokens")
    for part in (tokens, tokens.filter("id % 2 = 0")):
        part.write.mode("overwrite").parquet(f"{tmp_path}/refresh_tokens.parquet")
        batch = sessions.store_refresh_tokens(*(read_table(spark, str(tmp_path), t) for t in ("login_attempts", "users", "refresh_tokens")), sessions.SAMPLE_SIGNING_KEY)
        for _ in range(2):
            assert sessions.run_bulk_append(spark, str(tmp_path)).count() == part.count() + batch.count()


def test_dates_are_utc_in_any_session(spark):
    df = spark.sql("SELECT timestamp_micros(1704074400000000) AS ts")  # 2024-01-01 02:00 UTC
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert str(df.select(utc_date("ts")).first()[0]) == "2024-01-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
