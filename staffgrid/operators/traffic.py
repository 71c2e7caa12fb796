"""Request-log analytics: rate-limit verdicts, busiest clients, distinct clients, latency.

All jobs first drop repeated deliveries (copies share ``request_id``) after any
row filter, so the de-duplicating shuffle only carries the rows it needs.
Windows are epoch-aligned on event time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffgrid.functions.text import utc_date
from staffgrid.operators.sessions import distinct_requests
from staffgrid.sources.tables import Tables

HEALTH_PATH = "/api/v1/health"
LIMIT_PER_WINDOW = 10
WINDOW_SECONDS = 60
# Time slices per rate-limit window used to rank requests without sorting a whole
# window in one task (60 ms slices for one-minute windows).
SUB_BUCKETS = 1000
TOP_CLIENTS = 20
# DataSketches HLL with 2^14 registers: about 0.8% standard error, exact in its
# list and set modes for small cardinalities.
HLL_LG_K = 14
QUANTILES = (0.5, 0.95, 0.99)
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
USER_ROUTE_PREFIX = "/api/v1/users/"


def window_start(ts: Column, seconds: int = WINDOW_SECONDS) -> Column:
    """Start of the epoch-aligned window of ``seconds`` containing ``ts``."""
    micros = F.unix_micros(ts)
    width = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, width))


def rate_limit_verdicts(log: DataFrame, path: str | None = HEALTH_PATH, limit: int = LIMIT_PER_WINDOW,
                        seconds: int = WINDOW_SECONDS, sub_buckets: int = SUB_BUCKETS) -> DataFrame:
    """Rank requests per (client, window) by (ts, request_id); over the limit is throttled.

    Each window is cut into ``sub_buckets`` equal time slices. Rows are shuffled
    once on (client, window, slice), which also serves the de-duplication
    (copies of a request share its slice) and numbers rows inside each slice. A
    running sum over the per-slice counts (at most ``sub_buckets`` rows per
    window) gives each slice its offset, so the exact rank never needs one task
    to sort a whole window, even for a client flooding a single minute.
    """
    reqs = log if path is None else log.filter(F.col("path") == path)
    micros = F.unix_micros("ts")
    width = seconds * 1_000_000
    start = micros - F.pmod(micros, F.lit(width))
    keys = ["client_addr", "window_start", "slice"]
    keyed = (reqs.select("request_id", "ts", "client_addr",
                         F.timestamp_micros(start).alias("window_start"),
                         F.floor((micros - start) * sub_buckets / width).cast("int").alias("slice"))
             .repartition(*keys)
             .dropDuplicates([*keys, "request_id"]))
    local = keyed.withColumn("local_rank", F.row_number().over(
        Window.partitionBy(*keys).orderBy("ts", "request_id")))
    counts = keyed.groupBy(*keys).agg(F.count("*").alias("n"))
    running = Window.partitionBy("client_addr", "window_start").orderBy("slice") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = counts.select(*keys, (F.sum("n").over(running) - F.col("n")).alias("offset"))
    ranked = local.join(offsets, keys).withColumn("rank", (F.col("offset") + F.col("local_rank")).cast("bigint"))
    return ranked.select("request_id", "client_addr", "window_start", "rank",
                         F.when(F.col("rank") <= limit, "allowed").otherwise("throttled").alias("verdict"))


def top_clients(log: DataFrame, n: int = TOP_CLIENTS, limit: int = LIMIT_PER_WINDOW) -> DataFrame:
    """The ``n`` busiest client addresses with their throttled counts (all paths).

    What a window holds beyond ``limit`` is throttled, so windows are counted, not ranked.
    """
    reqs = distinct_requests(log.select("request_id", "client_addr", window_start(F.col("ts")).alias("window_start")))
    per_client = (reqs.groupBy("client_addr", "window_start").agg(F.count("*").alias("n"))
                  .groupBy("client_addr").agg(F.sum("n").alias("requests"),
                                              F.sum(F.greatest(F.col("n") - limit, F.lit(0))).alias("throttled")))
    order = [F.col("requests").desc(), F.col("client_addr").asc()]
    top = per_client.orderBy(*order).limit(n)
    # The window numbers at most ``n`` rows.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "client_addr", "requests", "throttled")


def approx_distinct_clients(log: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Requests per UTC day and a sketch estimate of distinct client addresses.

    Sketches are built per partition and merged, so no task ever holds a day's
    set of addresses.
    """
    reqs = distinct_requests(log.select("request_id", "ts", "client_addr"))
    return (reqs.groupBy(utc_date("ts").alias("day"))
            .agg(F.count("*").alias("requests"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("client_addr", lg_k)).cast("double").alias("clients")))


def route_of(path: Column) -> Column:
    """Path with a user id segment replaced by '{id}' ('/api/v1/users/me' stays)."""
    rest = F.substring(path, len(USER_ROUTE_PREFIX) + 1, 1 << 20)
    is_user = path.startswith(USER_ROUTE_PREFIX) & (rest != "me") & (F.length(rest) > 0)
    return F.when(is_user, F.lit(USER_ROUTE_PREFIX + "{id}")).otherwise(path)


def latency_quantiles(log: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate p50, p95 and p99 latency per route from mergeable quantile summaries."""
    reqs = distinct_requests(log.select("request_id", "path", "latency_ms"))
    q = F.percentile_approx("latency_ms", list(QUANTILES), accuracy)
    return (reqs.groupBy(route_of(F.col("path")).alias("route"))
            .agg(F.count("*").alias("requests"), q.alias("q"))
            .select("route", "requests", F.col("q")[0].cast("double").alias("p50"),
                    F.col("q")[1].cast("double").alias("p95"), F.col("q")[2].cast("double").alias("p99")))


# Jobs over a folder of tables -------------------------------------------------------------

def run_rate_limit_verdicts(spark, base_dir: str) -> DataFrame:
    return rate_limit_verdicts(Tables(spark, base_dir).request_log)


def run_top_clients(spark, base_dir: str) -> DataFrame:
    return top_clients(Tables(spark, base_dir).request_log)


def run_approx_distinct_clients(spark, base_dir: str) -> DataFrame:
    return approx_distinct_clients(Tables(spark, base_dir).request_log)


def run_latency_quantiles(spark, base_dir: str) -> DataFrame:
    return latency_quantiles(Tables(spark, base_dir).request_log)


# DuckDB statements over the same tables, used by the tests as independent oracles.

RATE_LIMIT_VERDICTS_SQL = """
WITH r AS (
    SELECT DISTINCT request_id, ts, client_addr FROM request_log WHERE path = '/api/v1/health'
), w AS (
    SELECT request_id, client_addr,
           make_timestamptz(epoch_us(ts) - epoch_us(ts) % 60000000) AS window_start, ts
    FROM r
)
SELECT request_id, client_addr, window_start,
       row_number() OVER (PARTITION BY client_addr, window_start ORDER BY ts, request_id) AS rank,
       CASE WHEN row_number() OVER (PARTITION BY client_addr, window_start ORDER BY ts, request_id) <= 10
            THEN 'allowed' ELSE 'throttled' END AS verdict
FROM w
"""

TOP_CLIENTS_SQL = """
WITH r AS (
    SELECT DISTINCT request_id, ts, client_addr FROM request_log
), v AS (
    SELECT client_addr, row_number() OVER (
        PARTITION BY client_addr, epoch_us(ts) - epoch_us(ts) % 60000000 ORDER BY ts, request_id) AS rk
    FROM r
), c AS (
    SELECT client_addr, count(*) AS requests, count(*) FILTER (WHERE rk > 10) AS throttled
    FROM v GROUP BY client_addr
)
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY requests DESC, client_addr) AS INTEGER) AS rank,
           client_addr, requests, throttled
    FROM c
) WHERE rank <= 20
"""
