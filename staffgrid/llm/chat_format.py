"""Training examples from conversations: one for every assistant turn.

An example holds all turns before the reply as context and ends with the reply, which is
the only part that is trained on. A conversation whose last turn isn't a reply gets one
more row with nothing to train on, so that the written table holds every turn.

Template: ``### role: text</turn>`` and a line break per turn. The two control strings
and the backslash are escaped inside texts, which can be undone exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffgrid.llm.common import let

OPEN, CLOSE = "### ", "</turn>\n"
# What is replaced inside texts, in this order; undone in the opposite order.
ESCAPES = (("\\", "\\b"), ("###", "\\h"), ("</turn>", "\\t"))
# Roles also lose the colon that ends them in the template.
ROLE_ESCAPES = (*ESCAPES, (":", "\\c"))


def escaped(text: Column, escapes=ESCAPES) -> Column:
    for plain, code in escapes:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescaped(text: Column, escapes=ESCAPES) -> Column:
    for plain, code in reversed(escapes):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def examples(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Rows (conv_id, example, text, loss_start, loss_end, last), counted in characters.

    ``turns`` has conv_id, turn, role and text. Turns are ordered by turn, null first;
    equal ones by role and text, and repeated rows stay. Null roles and texts count as
    empty. ``last`` marks the one row of a conversation that holds all of its turns.
    """
    head = F.concat(F.lit(OPEN), escaped(F.coalesce("role", F.lit("")), ROLE_ESCAPES), F.lit(": "))
    body = escaped(F.coalesce("text", F.lit("")))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), head.alias("head"), body.alias("body")))).alias("turns"))

    # Split by reply before any text is built, so that a row never holds more than one example.
    t, i = F.col("turns"), F.col("example")
    ends_here = lambda t, last: F.filter(F.sequence(F.lit(0), last), lambda i: (F.get(t, i)["role"] == trained_role) | (i == last))
    rows = (grouped.withColumn("example", F.explode(ends_here(t, F.size(t) - 1)))
            .select("conv_id", "example", (i == F.size(t) - 1).alias("last"), F.get(t, i).alias("this"),
                    F.array_join(F.transform(F.slice(t, F.lit(1), i), lambda y: F.concat(y["head"], y["body"], F.lit(CLOSE))), "").alias("context")))
    start = F.length("context") + F.length("this.head")
    return rows.select("conv_id", "example", F.concat("context", "this.head", "this.body", F.lit(CLOSE)).alias("text"), start.alias("loss_start"),
                       (start + F.when(F.col("this.role") == trained_role, F.length("this.body")).otherwise(0)).alias("loss_end"), "last")


def turns_of(text: Column) -> Column:
    """The turns (role, text) that a formatted text holds, unescaped."""
    parts = F.filter(F.split(text, CLOSE), lambda x: x != "")
    def turn(x: Column) -> Column:
        colon = F.locate(": ", x)
        return F.struct(unescaped(F.substring(x, F.lit(len(OPEN) + 1), colon - len(OPEN) - 1), ROLE_ESCAPES).alias("role"),
                        unescaped(F.substring(x, colon + 2, F.length(x))).alias("text"))
    return F.transform(parts, turn)


def digests(formatted: DataFrame) -> DataFrame:
    """One row per conversation of an examples table: counts and hashes of what it holds.

    turns_sha256 covers all turns, loss_sha256 all trained text in order, both unescaped.
    """
    trained = unescaped(F.substring(F.col("text"), F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")))
    per_turn = F.transform(turns_of(F.col("text")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    whole = F.when(F.col("last"), let(per_turn, lambda t: F.struct(
        F.size(t).cast("long").alias("n"), F.sha2(F.array_join(t, ""), 256).alias("sha"))))
    joined = F.array_join(F.transform(F.sort_array("replies"), lambda r: r["text"]), "")
    return (formatted.select("conv_id", F.struct("example", trained.alias("text")).alias("reply"),
                             whole.alias("whole"), F.length("text").cast("long").alias("chars"))
            .groupBy("conv_id").agg(F.collect_list("reply").alias("replies"), F.max("whole").alias("whole"),
                                    F.sum("chars").alias("formatted_chars"))
            .select("conv_id", F.col("whole.n").alias("n_turns"), F.col("whole.sha").alias("turns_sha256"),
                    let(joined, lambda t: F.struct(F.length(t).cast("long").alias("n"), F.sha2(t, 256).alias("sha"))).alias("loss"),
                    "formatted_chars")
            .select("conv_id", "n_turns", "turns_sha256", F.col("loss.n").alias("loss_chars"),
                    F.col("loss.sha").alias("loss_sha256"), "formatted_chars"))
