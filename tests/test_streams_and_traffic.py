"""Streams restarted from checkpoints agree with batch results; sketches stay in bounds."""

from __future__ import annotations

import math
import pathlib
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from staffgrid.operators import traffic
from staffgrid.streaming import logs
from tests.conftest import data_dir, duck, rows_of_duck, rows_of_spark


def _split_log(table: str, base: str, parts: int) -> str:
    """Copy a log into several files in arrival (received_at) order, one per micro-batch."""
    folder = tempfile.mkdtemp(prefix="staffgrid-test-stream-")
    t = pq.read_table(f"{base}/{table}.parquet").sort_by("received_at")
    step = math.ceil(t.num_rows / parts)
    for i in range(parts):
        pq.write_table(t.slice(i * step, step), f"{folder}/{table}-{i:03d}.parquet")
    return folder


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rate_limit_stream_survives_restart(spark, scale):
    base = data_dir(scale)
    src = _split_log("request_log", base, 5)
    work = tempfile.mkdtemp(prefix="staffgrid-test-rl-")
    logs.rate_limit_stream(spark, src, f"{work}/out", f"{work}/ck", stop_after_batches=2, batch_bytes=1)
    logs.rate_limit_stream(spark, src, f"{work}/out", f"{work}/ck", batch_bytes=1)
    windows = logs.closed_windows(spark, f"{work}/out").unionByName(logs.open_windows(spark, f"{work}/ck"))
    got = rows_of_spark(windows.select("client_addr", "window_start", "requests"))
    verdicts = traffic.rate_limit_verdicts(spark.read.parquet(f"{base}/request_log.parquet"))
    want = rows_of_spark(verdicts.groupBy("client_addr", "window_start").count()
                         .filter("count > 10").select("client_addr", "window_start", "count"))
    assert got == want


def test_over_limit_windows_leave_the_stream_once_when_final(spark, base):
    files = sorted(pathlib.Path(_split_log("request_log", base, 5)).iterdir())
    work = tempfile.mkdtemp(prefix="staffgrid-test-once-")
    src = tempfile.mkdtemp(prefix="staffgrid-test-arriving-")
    for file in files[:3]:
        shutil.copy(file, src)
    logs.rate_limit_stream(spark, src, f"{work}/out", f"{work}/ck", lateness="10 days", batch_bytes=1)
    for file in files[3:]:
        shutil.copy(file, src)
    early = rows_of_spark(logs.closed_windows(spark, f"{work}/out"))
    logs.rate_limit_stream(spark, src, f"{work}/out", f"{work}/ck", lateness="10 days", batch_bytes=1)
    closed = rows_of_spark(logs.closed_windows(spark, f"{work}/out"))
    still_open = rows_of_spark(logs.open_windows(spark, f"{work}/ck"))
    assert early and set(early) < set(closed) and still_open
    everything = closed + still_open
    assert len({row[:2] for row in everything}) == len(everything)
    assert sorted(everything, key=repr) == rows_of_duck(duck(base), logs.RATE_LIMIT_STREAM_SQL)
    logs.rate_limit_stream(spark, src, f"{work}/out", f"{work}/ck", lateness="10 days", batch_bytes=1)
    assert rows_of_spark(logs.closed_windows(spark, f"{work}/out")) == closed


def test_request_log_ingest_survives_restart(spark):
    base = data_dir("odd")
    src = _split_log("request_log", base, 4)
    work = tempfile.mkdtemp(prefix="staffgrid-test-ingest-")
    logs.request_log_ingest(spark, src, f"{work}/table", f"{work}/ck", stop_after_batches=1, batch_bytes=1)
    logs.request_log_ingest(spark, src, f"{work}/table", f"{work}/ck", batch_bytes=1)
    landed = logs.landed_requests(spark, f"{work}/table")
    raw = spark.read.parquet(f"{base}/request_log.parquet")
    assert landed.count() == raw.select("request_id").distinct().count()
    assert landed.select("request_id").distinct().count() == landed.count()


def test_last_login_stream_survives_restart(spark):
    base = data_dir("sf0.01")
    src = _split_log("login_attempts", base, 4)
    work = tempfile.mkdtemp(prefix="staffgrid-test-logins-")
    users = spark.read.parquet(f"{base}/users.parquet")
    logs.last_login_stream(spark, src, users, f"{work}/out", f"{work}/ck", stop_after_batches=2, batch_bytes=1)
    logs.last_login_stream(spark, src, users, f"{work}/out", f"{work}/ck", batch_bytes=1)
    got = rows_of_spark(logs.latest_logins(spark, f"{work}/out"))
    from staffgrid.operators.sessions import successful_logins
    batch = successful_logins(spark.read.parquet(f"{base}/login_attempts.parquet"), users) \
        .groupBy("users_id").agg({"ts": "max", "*": "count"})
    want = rows_of_spark(batch.select("users_id", "max(ts)", "count(1)"))
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_distinct_clients_within_bound(spark, scale):
    log = spark.read.parquet(f"{data_dir(scale)}/request_log.parquet")
    got = {r.day: (r.requests, r.clients) for r in traffic.approx_distinct_clients(log).collect()}
    exact = {r.day: (r.requests, r.clients) for r in log.dropDuplicates(["request_id"])
             .selectExpr("to_date(ts) AS day", "client_addr", "request_id")
             .groupBy("day").agg(F.count("*").alias("requests"), F.countDistinct("client_addr").alias("clients"))
             .collect()}
    assert set(got) == set(exact)
    for day, (n, c) in exact.items():
        assert got[day][0] == n
        if c <= 100:
            assert got[day][1] == c
        else:
            assert abs(got[day][1] - c) <= 0.05 * c


def test_latency_quantiles_rank_rule(spark):
    base = data_dir("sf0.01")
    log = spark.read.parquet(f"{base}/request_log.parquet")
    got = {r.route: r for r in traffic.latency_quantiles(log).collect()}
    rows = {}
    for r in pq.read_table(f"{base}/request_log.parquet").to_pylist():
        rows[r["request_id"]] = r
    per_route: dict[str, list[int]] = {}
    for r in rows.values():
        p = r["path"]
        rest = p[len("/api/v1/users/"):] if p.startswith("/api/v1/users/") else None
        route = "/api/v1/users/{id}" if rest not in (None, "", "me") else p
        per_route.setdefault(route, []).append(r["latency_ms"])
    assert set(got) == set(per_route)
    for route, lat in per_route.items():
        lat.sort()
        n = len(lat)
        assert got[route].requests == n
        for q, value in ((0.5, got[route].p50), (0.95, got[route].p95), (0.99, got[route].p99)):
            if n <= 100:
                assert value == lat[math.ceil(q * n) - 1]
            else:
                lo, hi = lat[max(0, math.floor(q * n - 0.01 * n) - 1)], lat[min(n - 1, math.ceil(q * n + 0.01 * n) - 1)]
                assert lo * 0.95 <= value <= hi * 1.05


def test_rate_limit_ranks_a_flooded_minute_exactly(spark):
    import datetime as dt
    import random
    from staffgrid.schemas import TABLE_DDL
    # Made-up log: one client floods a single minute, with timestamp ties and repeated deliveries.
    rng = random.Random(7)
    t0 = dt.datetime(2024, 1, 3, 10, 15, tzinfo=dt.timezone.utc)
    rows = []
    for rid in range(3000):
        ts = t0 + dt.timedelta(microseconds=rng.randrange(0, 60_000_000, 1000))
        rows.append((rid, ts, ts, "203.0.113.9", "GET", "/api/v1/health", 200, 3, None, None, None))
    rows += rows[:50]
    rows.append((99999, t0 + dt.timedelta(seconds=61), t0, "203.0.113.9", "GET", "/api/v1/health", 200, 3,
                 None, None, None))
    log = spark.createDataFrame(rows, TABLE_DDL["request_log"])
    got = {r.request_id: (r.rank, r.verdict) for r in traffic.rate_limit_verdicts(log).collect()}
    first_minute = sorted({(r[1], r[0]) for r in rows if r[0] != 99999})
    want = {rid: (i + 1, "allowed" if i < 10 else "throttled") for i, (_, rid) in enumerate(first_minute)}
    want[99999] = (1, "allowed")
    assert got == want
