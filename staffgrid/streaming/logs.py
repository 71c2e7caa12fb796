"""Structured Streaming jobs over the request and login logs.

Sources are folders of Parquet files read with a declared schema, taken in
arrival (file) order in micro-batches of bounded size. Every job keeps its state and progress in
a checkpoint folder. Results leave through the file sink, or through ``foreachBatch``
into folders keyed by the batch id or de-duplicated against what has already landed. A
restart after a stop thus replays unfinished batches without losing or doubling rows,
and no job ever removes files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from staffgrid.operators.sessions import login_index
from staffgrid.functions.text import folded, utc_date
from staffgrid.operators.traffic import HEALTH_PATH, LIMIT_PER_WINDOW, WINDOW_SECONDS
from staffgrid.schemas import TABLE_DDL
from staffgrid.session import lake_root
from staffgrid.sources.tables import read_table

LATENESS = "4 hours"
BATCH_BYTES = 16 << 30  # of compressed files in a micro-batch


def read_log_stream(spark: SparkSession, source_dir: str, table: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Stream the Parquet files of ``table`` found in ``source_dir`` in file order.

    ``<table>*.parquet`` may be single files or folders of part files; new files are
    picked up as they land. A micro-batch takes files up to ``batch_bytes``, one at least.
    """
    return (spark.readStream.schema(TABLE_DDL[table])
            .option("maxBytesPerTrigger", batch_bytes)
            .parquet(f"{source_dir.rstrip('/')}/{table}*.parquet"))


def _existing(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _run(query_builder, checkpoint: str, stop_after_batches: int | None = None) -> None:
    """Start a query that drains what is available; optionally stop it early (for restarts)."""
    writer = query_builder.option("checkpointLocation", checkpoint)
    if stop_after_batches is None:
        writer.trigger(availableNow=True).start().awaitTermination()
        return
    q = writer.trigger(processingTime="0 seconds").start()
    try:
        while True:
            progress = q.recentProgress
            done = sum(1 for p in progress if p.get("numInputRows", 0) > 0)
            if done >= stop_after_batches or not q.isActive:
                break
            q.awaitTermination(0.2)
    finally:
        q.stop()


# Rate limits --------------------------------------------------------------------------------

WINDOWS = "client_addr string, window_start timestamp, window_end timestamp, requests bigint, excess bigint"


def _over_limit(counts: DataFrame, limit: int) -> DataFrame:
    """Windows (window, client_addr, requests) with more than ``limit`` requests."""
    return (counts.filter(F.col("requests") > limit)
            .select("client_addr", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                    "requests", (F.col("requests") - limit).alias("excess")))


def rate_limit_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                      path: str | None = HEALTH_PATH, limit: int = LIMIT_PER_WINDOW,
                      seconds: int = WINDOW_SECONDS, lateness: str = LATENESS,
                      stop_after_batches: int | None = None, batch_bytes: int = BATCH_BYTES) -> None:
    """Write every (client, window) with more than ``limit`` distinct requests to ``out_dir``, once.

    A window is written when it closes, that is when it ends more than ``lateness`` before
    the newest event time; later requests of it are ignored. Repeated deliveries are dropped
    by (request_id, ts). The file sink records which files belong to finished batches, so
    a restart neither loses nor repeats a window.
    """
    log = read_log_stream(spark, source_dir, "request_log", batch_bytes)
    if path is not None:
        log = log.filter(F.col("path") == path)
    counts = (log.withWatermark("ts", lateness)
              .dropDuplicates(["request_id", "ts"])
              .groupBy(F.window("ts", f"{seconds} seconds"), "client_addr")
              .agg(F.count("*").alias("requests")))
    _run(_over_limit(counts, limit).writeStream.outputMode("append").format("parquet").option("path", out_dir),
         checkpoint, stop_after_batches)


def closed_windows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The over-limit windows that the stream has written."""
    return spark.read.schema(WINDOWS).parquet(out_dir)


def open_windows(spark: SparkSession, checkpoint: str, limit: int = LIMIT_PER_WINDOW) -> DataFrame:
    """The over-limit windows that may still grow, read from the state of the stopped stream."""
    operators = spark.read.format("state-metadata").load(checkpoint)
    counting = operators.filter(F.col("operatorName") == "stateStoreSave").first()["operatorId"]
    state = spark.read.format("statestore").option("operatorId", counting).load(checkpoint)
    return _over_limit(state.select("key.*", F.col("value.count").alias("requests")), limit)


# Landing the request log ------------------------------------------------------------------------

def request_log_ingest(spark: SparkSession, source_dir: str, table_dir: str, checkpoint: str,
                       stop_after_batches: int | None = None, batch_bytes: int = BATCH_BYTES) -> None:
    """Land the at-least-once request log as a de-duplicated table partitioned by event date.

    Each batch drops copies within itself, then anti-joins on (event_date,
    request_id) against the rows already landed, which prunes the landed table to
    the batch's dates. A copy arriving hours or days later, or a replayed batch,
    therefore adds nothing, and late rows still land in their event date.
    """
    cols = [c.split(" ")[0] for c in TABLE_DDL["request_log"].split(", ")]
    log = read_log_stream(spark, source_dir, "request_log", batch_bytes)

    def sink(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.dropDuplicates(["request_id"]).withColumn("event_date", utc_date("ts"))
        try:
            landed = landed_requests(spark, table_dir)
        except AnalysisException:
            landed = None
        if landed is not None:
            # Only the partitions of the dates present in this batch can hold copies;
            # the set of dates in one batch is small, so it is read on the driver
            # and used as a partition filter on the landed table.
            dates = [r["event_date"] for r in fresh.select("event_date").distinct().collect()]
            seen = landed.filter(F.col("event_date").isin(dates)).select("event_date", "request_id")
            fresh = fresh.join(seen, ["event_date", "request_id"], "left_anti")
        fresh.select(*cols, "event_date").write.mode("append").partitionBy("event_date").parquet(table_dir)

    _run(log.writeStream.foreachBatch(sink), checkpoint, stop_after_batches)


def landed_requests(spark: SparkSession, table_dir: str) -> DataFrame:
    schema = TABLE_DDL["request_log"] + ", event_date date"
    return spark.read.schema(schema).parquet(table_dir)


# Last logins ------------------------------------------------------------------------------------

def last_login_stream(spark: SparkSession, source_dir: str, users: DataFrame, out_dir: str,
                      checkpoint: str, stop_after_batches: int | None = None,
                      batch_bytes: int = BATCH_BYTES) -> None:
    """Per user: latest successful password login and number of successes.

    The login stream joins the (static) index of active users' folded usernames
    and emails; the per-user aggregate lives in the checkpointed state store.
    Each batch appends the users it updated to its own ``batch_id=N`` folder; a
    replayed batch appends identical rows, which readers collapse.
    """
    attempts = read_log_stream(spark, source_dir, "login_attempts", batch_bytes)
    ok = attempts.filter((F.col("channel") == "password") & (F.col("password_ok") == F.lit(True)))
    idx = login_index(users)
    resolved = ok.join(idx, folded(ok["identifier"]) == idx["k"]).select("users_id", "ts")
    agg = resolved.groupBy("users_id").agg(F.max("ts").alias("last_login"), F.count("*").alias("logins"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id)).write.mode("append").parquet(f"{out_dir}/batch_id={batch_id}")

    _run(agg.writeStream.outputMode("update").foreachBatch(sink), checkpoint, stop_after_batches)


def latest_logins(spark: SparkSession, out_dir: str) -> DataFrame:
    written = _existing(spark, out_dir)
    if written is None:
        return spark.createDataFrame([], "users_id string, last_login timestamp, logins bigint")
    latest = written.groupBy("users_id").agg(F.max("batch").alias("batch"))
    return written.join(latest, ["users_id", "batch"]).select("users_id", "last_login", "logins").distinct()


# Jobs over a folder of tables -------------------------------------------------------------

def _stream_dirs(spark: SparkSession, job: str) -> tuple[str, str]:
    from staffgrid.plans.lake import new_run_id
    base = f"{lake_root(spark)}/{job}/{new_run_id()}"
    return f"{base}/out", f"{base}/checkpoint"


def run_rate_limit_stream(spark, base_dir: str) -> DataFrame:
    out, ck = _stream_dirs(spark, "rate_limit_stream")
    rate_limit_stream(spark, base_dir, out, ck)
    return closed_windows(spark, out).unionByName(open_windows(spark, ck))


def run_request_log_ingest(spark, base_dir: str) -> DataFrame:
    out, ck = _stream_dirs(spark, "request_log_ingest")
    request_log_ingest(spark, base_dir, out, ck)
    return landed_requests(spark, out)


def run_last_login_stream(spark, base_dir: str) -> DataFrame:
    out, ck = _stream_dirs(spark, "last_login_stream")
    last_login_stream(spark, base_dir, read_table(spark, base_dir, "users"), out, ck)
    return latest_logins(spark, out)


# DuckDB statements over the same tables, used by the tests as independent oracles.

RATE_LIMIT_STREAM_SQL = """
WITH r AS (
    SELECT DISTINCT request_id, ts, client_addr FROM request_log WHERE path = '/api/v1/health'
)
SELECT client_addr, make_timestamptz(epoch_us(ts) - epoch_us(ts) % 60000000) AS window_start,
       make_timestamptz(epoch_us(ts) - epoch_us(ts) % 60000000 + 60000000) AS window_end,
       count(*) AS requests, count(*) - 10 AS excess
FROM r GROUP BY ALL HAVING count(*) > 10
"""

REQUEST_LOG_INGEST_SQL = """
SELECT DISTINCT *, CAST(ts AS DATE) AS event_date FROM request_log
"""

LAST_LOGIN_STREAM_SQL = """
WITH idx AS (
    SELECT k, min(users_id) AS users_id FROM (
        SELECT lower(strip_accents(rtrim(username))) AS k, users_id FROM users WHERE is_active
        UNION ALL
        SELECT lower(strip_accents(rtrim(email))) AS k, users_id FROM users WHERE is_active
    ) GROUP BY k
)
SELECT idx.users_id, max(a.ts) AS last_login, count(*) AS logins
FROM login_attempts a JOIN idx ON idx.k = lower(strip_accents(rtrim(a.identifier)))
WHERE a.channel = 'password' AND a.password_ok
GROUP BY idx.users_id
"""
