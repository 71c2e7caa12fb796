"""Mixing sources to target weights by entropy balancing.

Each source gets a target number of words. Among all document rates that meet the targets,
the ones closest to taking every document once (least relative entropy) are an exponential
function of document size with one multiplier per source. The multipliers solve a convex
dual problem by Newton steps; each step is one aggregation over all documents. The rates
are then rounded to whole copies, with one threshold per source that meets the target.

Only a few numbers per source are kept on the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffgrid.llm.common import WORD, attached, read, saved, unit_hash

WEIGHTS = (5, 2, 1)  # of the sources in order, repeating
TOTAL = 1.5  # of all words
MOST = 2  # copies of a document at most
STEPS = 40
CLOSE = 1e-6  # of a target
BINS = 256
LEVELS = 3  # of bins within bins when the rounding threshold is searched
SMALL = 0.5  # of the mean size: these documents are rounded last, to fill what large ones left open

SOURCE = "source string, source_size long, target double, scale double, tilt double, cut double, small_cut double"


def size_of(text: Column) -> Column:
    """Number of words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Target of each source: its weighted share of TOTAL, at most MOST times its size.

    What a source can't take is dealt out again by weight among the others.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: WEIGHTS[i % len(WEIGHTS)] for i, s in enumerate(order)}
    left, free, out = TOTAL * sum(sizes.values()), set(order), {}
    while free:
        unit = left / sum(weight[s] for s in free)
        full = {s for s in free if unit * weight[s] > MOST * sizes[s]}
        if not full:
            return out | {s: unit * weight[s] for s in free}
        out |= {s: float(MOST * sizes[s]) for s in full}
        left -= sum(MOST * sizes[s] for s in full)
        free -= full
    return out


@dataclass
class Source:
    size: int
    target: float
    scale: float  # mean document size
    tilt: float = 0.0
    low: float = -math.inf
    high: float = math.inf
    cut: float = 1.0
    small_cut: float = 1.0


def rate(size: Column) -> Column:
    """Expected copies of a document, from the tilt of its source."""
    return F.least(F.lit(float(MOST)), F.exp(F.least(F.col("tilt") * size / F.col("scale"), F.lit(50.0))))


def urge(doc: Column, size: Column) -> Column:
    """In [0, 1): a document gets one copy more than the whole part of its rate if this lies below the cut.

    At a cut of 0.5 each document gets it with the probability that its rate asks for.
    """
    part = rate(size) - F.floor(rate(size))
    chance = unit_hash(doc, 6)
    return F.when(part > 0, chance / (chance + part)).otherwise(1.0)


def table(spark: SparkSession, sources: dict[str | None, Source]) -> DataFrame:
    return spark.createDataFrame([(k, s.size, s.target, s.scale, s.tilt, s.cut, s.small_cut) for k, s in sources.items()],
                                 SOURCE).withColumnRenamed("source", "of_source")


def joined(docs: DataFrame, spark: SparkSession, sources: dict[str | None, Source], source: str = "source") -> DataFrame:
    return attached(docs, table(spark, sources), len(sources), F.col(source).eqNullSafe(F.col("of_source"))).drop("of_source")


def balance(sized: DataFrame) -> dict[str | None, Source]:
    """Fit targets, tilts and cuts on (doc_id, source, size), which is read once per step."""
    spark = sized.sparkSession
    totals = {r.source: (r.words, r.docs) for r in sized.groupBy("source").agg(
        F.sum("size").alias("words"), F.count(F.when(F.col("size") > 0, 1)).alias("docs")).collect()}
    goal = targets({k: w for k, (w, _) in totals.items()})
    sources = {k: Source(w, goal[k], w / max(n, 1) or 1.0) for k, (w, n) in totals.items()}
    for s in sources.values():
        if s.target >= MOST * s.size * (1 - CLOSE):
            s.tilt = math.inf if s.size else 0.0  # every document as often as allowed
    open_ones = {k: s for k, s in sources.items() if s.size and s.tilt == 0}
    for _ in range(STEPS):
        if not open_ones:
            break
        r, x = rate(F.col("size")), F.col("size") / F.col("scale")
        got = joined(sized, spark, open_ones).filter(F.col("target").isNotNull()).groupBy("source").agg(
            F.sum(r * F.col("size")).alias("words"), F.sum(F.when(r < MOST, r * x * F.col("size")).otherwise(0.0)).alias("slope")).collect()
        for row in got:
            s = open_ones[row.source]
            if abs(row.words - s.target) <= CLOSE * s.target:
                del open_ones[row.source]
                continue
            if row.words < s.target:
                s.low = s.tilt
            else:
                s.high = s.tilt
            step = (s.target - row.words) / row.slope if row.slope else math.copysign(1.0, s.target - row.words)
            new = s.tilt + max(-2.0, min(2.0, step))
            # A Newton step that leaves the known bounds is replaced by their middle.
            s.tilt = new if s.low < new < s.high else (s.low + s.high) / 2
    for s in sources.values():
        s.tilt = min(s.tilt, 1e9)
    place_cuts(sized, sources)
    return sources


def place_cuts(sized: DataFrame, sources: dict[str | None, Source]) -> None:
    """Set each source's cuts so that the words taken come as near to its target as single documents allow."""
    size = F.col("size")
    part = saved(joined(sized, sized.sparkSession, sources).select(
        "source", "size", (F.floor(rate(size)) * size).alias("sure"), urge(F.col("doc_id"), size).alias("urge"),
        (size <= SMALL * F.col("scale")).alias("small")))
    sure = F.sum("sure").alias("words")
    for k, cut in nearest_cuts(part, sums(part.groupBy("source").agg(sure)), sources).items():
        sources[k].cut = sources[k].small_cut = cut
    large = joined(part, sized.sparkSession, sources).groupBy("source").agg(
        F.sum(F.col("sure") + F.when(~F.col("small") & (F.col("urge") < F.col("cut")), size).otherwise(0)).alias("words"))
    for k, cut in nearest_cuts(part.filter("small"), sums(large), sources).items():
        sources[k].small_cut = cut


def sums(per_source: DataFrame) -> dict[str | None, float]:
    return {r.source: float(r.words) for r in per_source.collect()}


def nearest_cuts(part: DataFrame, taken: dict[str | None, float], sources: dict[str | None, Source]) -> dict[str | None, float]:
    """For each source the cut below which the sizes in ``part``, with ``taken``, add up nearest to its target."""
    cuts, ranges = {k: 1.0 for k in taken}, {k: (0.0, 1.0) for k in taken}
    for _ in range(LEVELS):
        if not ranges:
            break
        edges = part.sparkSession.createDataFrame([(k, *r) for k, r in ranges.items()], "of_source string, low double, high double")
        at = F.floor((F.col("urge") - F.col("low")) / (F.col("high") - F.col("low")) * BINS)
        counted = (attached(part, edges, len(ranges), F.col("source").eqNullSafe(F.col("of_source"))).filter("urge >= low and urge < high")
                   .groupBy("source", F.least(at, F.lit(BINS - 1)).alias("bin")).agg(F.sum("size").alias("words")).collect())
        crossing: dict[str | None, tuple[float, float]] = {}
        for r in sorted(counted, key=lambda r: r.bin):
            k = r.source
            if k in crossing:
                continue
            if taken[k] + r.words <= sources[k].target:
                taken[k] += r.words
                continue
            low, width = ranges[k][0], (ranges[k][1] - ranges[k][0]) / BINS
            crossing[k] = (low + r.bin * width, low + (r.bin + 1) * width)
            # Unless the bin is looked into next, the side nearer to the target counts.
            cuts[k] = crossing[k][taken[k] + r.words - sources[k].target < sources[k].target - taken[k]]
        ranges = crossing
    return cuts


def copies(doc: Column, size: Column) -> Column:
    """Whole number of copies, between 0 and MOST."""
    cut = F.when(size <= SMALL * F.col("scale"), F.col("small_cut")).otherwise(F.col("cut"))
    return F.least(F.lit(MOST), F.floor(rate(size)) + (urge(doc, size) < cut).cast("long")).cast("int")


def mixed(docs: DataFrame, source: str = "source") -> DataFrame:
    """One row per document: doc_id, size, source_size, target and taken (words, repeats counted).

    Null sources form a source of their own. The result depends on the rows only, not on
    their order; rows with the same doc_id and size share their fate.
    """
    sized = saved(docs.select("doc_id", F.col(source).alias("source"), size_of(F.col("text")).alias("size")))
    return joined(sized, docs.sparkSession, balance(sized)).select(
        "doc_id", "size", "source_size", "target", (copies(F.col("doc_id"), F.col("size")) * F.col("size")).alias("taken"))


def mixture(docs: DataFrame, source: str = "source") -> DataFrame:
    """The mixed corpus itself: every document as often as it is taken, with all its columns."""
    held = docs.select(F.struct("*").alias("doc"), size_of(F.col("text")).alias("size"))
    sources = balance(saved(docs.select("doc_id", F.col(source).alias("source"), size_of(F.col("text")).alias("size"))))
    times = copies(F.col("doc.doc_id"), F.col("size"))
    return (joined(held.withColumn("source", F.col(f"doc.`{source}`")), docs.sparkSession, sources)
            .filter(F.col("size") > 0).select("doc", F.explode(F.array_repeat(F.lit(True), times))).select("doc.*"))


def run_mixing(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much the mix takes of every document."""
    return mixed(read(spark, base_dir, "documents"))
