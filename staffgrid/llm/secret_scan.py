"""Search for leaked credentials in every version of every text, each content once.

Texts are addressed by their SHA-256, as a version store does. A ledger table keeps the
findings per content and rule set; a run scans only contents that the ledger lacks under
the current rules, appends them, and joins the findings back to every document (or path
and version) that holds the content. The rule set's own hash is its version, so changed
rules lead to new scans and old findings stay readable.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffgrid.llm.common import fresh_folder, let, read

LEDGER = "blob binary, rules string, spans array<struct<start:int,rule:int,end:int>>"


@dataclass(frozen=True)
class Rule:
    """``pattern`` finds candidates from left to right without overlaps; those whose
    ``group`` has fewer than ``least`` characters are dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule("assign", r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    # Maximal runs of at least this length are what the plain runs [A-Z0-9]+ and [0-9a-f]+ leave after the length check.
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)


def rules_version(rules: tuple[Rule, ...] = RULES) -> str:
    return hashlib.sha256(repr(rules).encode()).hexdigest()


def rule_spans(text: Column, number: int, rule: Rule) -> Column:
    """Spans (start, rule number, end) of one rule, counted in characters, end exclusive.

    The text between two matches comes from splitting at the same pattern, so positions
    are running sums of lengths; texts without a match are read once only.
    """
    empty = F.array().cast("array<struct<start:int,rule:int,end:int>>")

    def placed(x: Column) -> Column:
        def add(acc: Column, i: Column) -> Column:
            start = acc["at"] + F.length(F.get(x["gaps"], i))
            end = start + F.length(F.get(x["hits"], i))
            span = F.struct(start.alias("start"), F.lit(number).alias("rule"), end.alias("end"))
            long_enough = F.length(F.get(x["checked"], i)) >= rule.least
            return F.struct(end.alias("at"),
                            F.when(long_enough, F.array_append(acc["spans"], span)).otherwise(acc["spans"]).alias("spans"))
        start = F.struct(F.lit(0).alias("at"), empty.alias("spans"))
        return F.aggregate(F.sequence(F.lit(0), F.size(x["hits"]) - 1), start, add, lambda acc: acc["spans"])

    def located(hits: Column) -> Column:
        checked = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)) if rule.group else hits
        return F.when(F.size(hits) == 0, empty).otherwise(
            let(F.struct(hits.alias("hits"), checked.alias("checked"), F.split(text, rule.pattern).alias("gaps")), placed))

    return let(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)), located)


def all_spans(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Spans of all rules by start, then by the order of the rules."""
    return let(text, lambda t: F.sort_array(F.concat(*[rule_spans(t, i, r) for i, r in enumerate(rules)])))


def scan(texts: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan what the ledger lacks and return the input's other columns with blob and spans.

    ``texts`` has a column text (null counts as empty) and any keys, such as path and
    version. One run at a time may write to a ledger; a run that fails halfway adds
    nothing, and the next one scans those contents again.
    """
    spark, version = texts.sparkSession, rules_version(rules)
    spark.createDataFrame([], LEDGER).write.mode("ignore").parquet(ledger)
    text = F.coalesce(F.col("text"), F.lit(""))
    blob = F.unhex(F.sha2(text, 256))
    seen = spark.read.schema(LEDGER).parquet(ledger).filter(F.col("rules") == version)
    unseen = (texts.select(blob.alias("blob"), text.alias("text"))
              .join(seen.select("blob"), "blob", "left_anti").groupBy("blob").agg(F.first("text").alias("text")))
    (unseen.select("blob", F.lit(version).alias("rules"), all_spans(F.col("text"), rules).alias("spans"))
     .write.mode("append").parquet(ledger))
    found = (spark.read.schema(LEDGER).parquet(ledger)
             .filter((F.col("rules") == version) & (F.size("spans") > 0)).select(F.col("blob").alias("_blob"), "spans"))
    keys = texts.select(F.struct(*[F.col(f"`{c}`") for c in texts.columns if c != "text"]).alias("key"), blob.alias("blob"))
    return keys.join(found, F.col("blob") == F.col("_blob"), "left").select(
        "key.*", "blob", F.coalesce("spans", F.array().cast("array<struct<start:int,rule:int,end:int>>")).alias("spans"))


def span_text(spans: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["rule"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def run_secret_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document, with a ledger that starts empty."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    found = scan(docs, fresh_folder(spark, "secret-ledger"))
    count = lambda i: F.size(F.filter("spans", lambda s: s["rule"] == i)).cast("long")
    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(span_text(F.filter("spans", lambda s: s["rule"] < 3)), 256).alias("base_sha256"),
        span_text(F.col("spans")).alias("spans"))
