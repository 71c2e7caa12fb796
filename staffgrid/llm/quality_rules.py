"""Rule-based quality filter that also judges the host a document came from.

Each document is measured and checked against fixed rules. Failures are summed per
host, and a host's failure rate is shrunk towards the rate of all hosts with a beta
prior fitted to the hosts themselves, so that a host with three documents isn't
condemned by two bad ones. The verdict of the host is joined back to its documents.

Everything is an expression over columns; documents are never moved as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffgrid.llm.common import attached, let, read, saved, words

SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 50
# Shares of all words: repeated three-word windows, symbols; and of all lines: repeated lines.
MAX_REPEATED = 0.5
MAX_SYMBOLS = 0.1
MAX_DUP_LINES = 0.3
# A host is refused when its shrunk failure rate lies more than this part of the way from the
# rate of all documents to 1; below TRUSTED a document that fails only a softer rule may stay.
REFUSED = 0.5
TRUSTED = 0.01


def words_in_repeated_windows(w: Column) -> Column:
    """Words covered by three-word windows that occur twice or more in the word array ``w``.

    The leading bits of each window's hash are sorted together with its position; windows
    next to each other there are compared again by their whole 64-bit hash. The cost grows
    as n log n.
    """
    n = F.size(w)
    window = lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))

    def covered(starts: Column) -> Column:
        gaps = F.transform(starts, lambda s, j: F.least(F.lit(3), F.coalesce(F.get(starts, j + 1) - s, F.lit(3))))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda a, g: a + g)

    def repeated(room: Column) -> Column:
        place = lambda key: key.bitwiseAND(room - 1).cast("int")
        keys = F.sort_array(F.transform(F.sequence(F.lit(0), n - 3), lambda i: window(i).bitwiseAND(F.lit((1 << 63) - 1) - room + 1) + i))
        likely = let(keys, lambda k: F.filter(k, lambda x, j: (F.get(k, j + 1) - x < room) | (x - F.get(k, j - 1) < room)))
        exact = let(F.sort_array(F.transform(likely, lambda k: F.struct(window(place(k)).alias("h"), place(k).alias("i")))),
                    lambda p: F.filter(p, lambda x, j: (x["h"] == F.get(p, j + 1)["h"]) | (x["h"] == F.get(p, j - 1)["h"])))
        return let(F.sort_array(F.transform(exact, lambda x: x["i"])), covered)

    # A power of two above every position: the low bits of a key hold the position.
    room = F.pow(F.lit(2.0), F.ceil(F.log2(n + 1.0))).cast("long")
    return F.when(n < 3, F.lit(0).cast("long")).otherwise(let(room, repeated))


def measures(text: Column) -> Column:
    """Struct of the counts that the rules use; all zero for a null or empty text."""
    def of(t: Column) -> Column:
        lines = F.filter(F.split(t, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
        distinct = let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("d")))
        return let(F.struct(words(t).alias("w"), distinct.alias("l")), lambda x: F.struct(
            F.size(x["w"]).cast("long").alias("n_words"),
            F.length(F.array_join(x["w"], "")).cast("long").alias("word_chars"),
            F.regexp_count(t, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            (x["l"]["n"] - x["l"]["d"]).cast("long").alias("n_dup_lines"),
            words_in_repeated_windows(x["w"]).alias("n_repeat_words"),
            x["l"]["n"].cast("long").alias("n_lines")))
    return let(F.coalesce(text, F.lit("")), of)


def base_failed(m: Column) -> Column:
    """Too short, or mostly made of repeated word sequences."""
    return (m["n_words"] < MIN_WORDS) | (m["n_repeat_words"] > MAX_REPEATED * m["n_words"])


def soft_failed(m: Column) -> Column:
    """Many symbols or many repeated lines."""
    return (m["n_symbols"] > MAX_SYMBOLS * m["n_words"]) | (
        (m["n_dup_lines"] > 2) & (m["n_dup_lines"] > MAX_DUP_LINES * m["n_lines"]))


def host_rates(checked: DataFrame) -> DataFrame:
    """(host, docs, failed, host_rate, host_limit): rates shrunk by a beta prior fitted to all hosts.

    ``checked`` has the columns host and failed, one row per document. The prior comes
    from the mean and variance of the hosts' own rates; with fewer than two hosts, or
    hosts that all agree, it weighs as much as ten documents.
    """
    hosts = checked.groupBy("host").agg(
        F.count(F.lit(1)).alias("docs"), F.sum(F.col("failed").cast("long")).alias("failed"))
    raw = F.col("failed") / F.col("docs")
    got = hosts.agg(F.sum("failed") / F.sum("docs"), F.var_samp(raw), F.avg(1 / F.col("docs"))).first()
    mean, spread = got[0] or 0.0, got[1] or 0.0
    room = mean * (1 - mean)
    between = spread - room * (got[2] or 0.0)  # without what chance alone adds in small hosts
    weight = min(max(room / between - 1, 1.0), 1000.0) if between > 0 and room > 0 else 10.0
    return (hosts.withColumn("host_rate", (F.col("failed") + mean * weight) / (F.col("docs") + weight))
            .withColumn("host_limit", F.lit(mean + REFUSED * (1 - mean))))


def judged(docs: DataFrame, host: str = "source") -> DataFrame:
    """One row per document: doc_id, the measures, base_failed, host_rate and kept.

    A null host is a host of its own. Repeated rows are judged one by one.
    """
    m = F.col("m")
    checked = saved(docs.select("doc_id", F.col(host).alias("host"), measures(F.col("text")).alias("m"))
                    .select("doc_id", "host", "m", base_failed(m).alias("base_failed"),
                            soft_failed(m).alias("soft_failed"))
                    .withColumn("failed", F.col("base_failed") | F.col("soft_failed")))
    rates = host_rates(checked).select(F.col("host").alias("of_host"), "host_rate", "host_limit")
    return (checked.join(rates, F.col("host").eqNullSafe(F.col("of_host")), "left")
            .select("doc_id", "m.*", "base_failed", "host_rate",
                    keeps(F.col("base_failed"), F.col("soft_failed"), F.col("host_rate"), F.col("host_limit")).alias("kept")))


def keeps(base: Column, soft: Column, rate: Column, limit: Column) -> Column:
    """One condition that can't be split: its parts would be pushed down and measure each text again."""
    return F.when(base | (rate > limit), False).otherwise(~soft | (rate < TRUSTED))


def kept_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """The documents that pass, with all their columns; null and empty texts are too short to pass.

    Documents are read twice and only shuffled if there are more than SMALL_TABLE hosts.
    """
    held = docs.select(F.struct("*").alias("doc"), measures(F.col("text")).alias("m"))
    flagged = held.select("doc", base_failed(F.col("m")).alias("base"), soft_failed(F.col("m")).alias("soft"))
    rates = host_rates(flagged.select(F.col(f"doc.`{host}`").alias("host"),
                                      (F.col("base") | F.col("soft")).alias("failed")))
    limits = saved(rates.select(F.col("host").alias("of_host"), "host_rate", "host_limit"))
    return (attached(flagged, limits, limits.count(), F.col(f"doc.`{host}`").eqNullSafe(F.col("of_host")))
            .filter(keeps(F.col("base"), F.col("soft"), F.col("host_rate"), F.col("host_limit"))).select("doc.*"))


def run_quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    rows = judged(read(spark, base_dir, "documents"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return rows.select(*first, "host_rate")
