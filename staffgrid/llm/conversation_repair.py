"""Least changes that give a conversation the order it should have.

Turns should come as an optional system turn and then pairs of user and assistant turns.
Turns may be kept, given another role, deleted or inserted, each at a cost; empty and
repeated turns must go. A dynamic program finds the least cost of what follows every point
of a conversation. Among equally cheap repairs the one whose audit, a letter for each edit,
comes first in order is taken: the edits on cheapest paths are ranked by the next one, two,
four and more letters of their audits, with pointers that double in length each time, and
the path of the edit with the lowest rank is read through these pointers.

Turns are put in order by Spark and turned into one letter each before anything looks at a
conversation as a whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffgrid.llm.common import saved

RETYPED, DELETED, INSERTED, UNFINISHED = 1, 2, 5, 5  # costs; the last one for keeping a turn cut off in the middle
BLOCK = 12  # bits: turns that are first put together
LAYERS = 4096  # turns whose edits are ranked at once
TOGETHER = 10_000  # repaired turns that are handed on at once

# A turn's kind: four times the place of its role's initial here, plus the place of its state.
INITIALS, STATES = ("", "s", "u", "a"), ("sound", "truncated", "blank", "duplicate")
END = len(INITIALS) * len(STATES)
KINDS = "".join(chr(65 + k) for k in range(END + 1))
# What came last: nothing, the system, the user, the assistant. What may follow, and what an edit makes follow.
FOLLOWS = ({1: 1, 2: 2}, {2: 2}, {3: 3}, {2: 2})
MADE = (2, 2, 3, 2)
COMPLETE = (0, 3)
# Edits in the order of their letters. "\n" ends a conversation.
AUDIT = np.frombuffer(b"DIKR\n", np.uint8)
DELETE, INSERT, KEEP, RETYPE = range(4)


@lru_cache(maxsize=None)
def step(kind: int, after: tuple[int, ...]) -> tuple[tuple[int, ...], np.ndarray]:
    """Cheapest ways on from before a turn, for each thing that came last, and which edits they begin with.

    ``after`` holds the costs from after the turn. At the end of a conversation the only
    edits are inserting a turn and stopping, which takes the place of deleting.
    """
    options = [[float("inf")] * 4 for _ in after]
    for last, ways in enumerate(options):
        if kind == END:
            if last in COMPLETE:
                ways[DELETE] = after[0]
            continue
        initial, state = divmod(kind, len(STATES))
        ways[DELETE] = DELETED + after[last]
        if state < 2:
            flaw = UNFINISHED * state
            ways[RETYPE] = RETYPED + flaw + after[MADE[last]]
            if initial in FOLLOWS[last]:
                ways[KEEP] = flaw + after[FOLLOWS[last][initial]]
    least = [min(ways) for ways in options]
    for _ in options:  # inserted turns may follow each other
        for last, ways in enumerate(options):
            ways[INSERT] = INSERTED + least[MADE[last]]
            least[last] = min(ways)
    return tuple(least), np.array([[cost == low for cost in ways] for ways, low in zip(options, least)])


TARGETS = np.array([[[last if kind < END else 0, MADE[last], FOLLOWS[last].get(kind // len(STATES), 0), MADE[last]]
                     for last in range(4)] for kind in range(END + 1)])


def least_path(kinds: np.ndarray, cheapest: np.ndarray, last: int) -> tuple[np.ndarray, int]:
    """The cheapest edits from the first turn on whose letters come first, and what came last after them.

    ``cheapest[i, last]`` marks the edits that cheapest paths take before turn i.
    """
    turn, came, edit = np.nonzero(cheapest)
    count, target = len(turn), TARGETS[kinds[turn], came, edit]
    follows = np.full(4 * (len(kinds) + 1), count)  # first edit after each point; ``count`` stands for no more
    follows[(4 * turn + came)[::-1]] = np.arange(count)[::-1]
    pointer = np.append(follows[4 * (turn + (edit != INSERT)) + target], count)
    letter = np.where((kinds[turn] == END) & (edit == DELETE), 4, edit)
    rank, pointers = np.append(AUDIT[letter], 0).astype(np.int64), []
    while True:
        pointers.append(pointer)
        rank = np.unique(rank * (count + 256) + rank[pointer], return_inverse=True)[1]
        if (pointer == count).all():
            break
        pointer = pointer[pointer]
    first = np.flatnonzero((turn == 0) & (came == last))
    path = first[np.argmin(rank[first])][None]
    for pointer in reversed(pointers):
        path = np.stack([path, pointer[path]], axis=1).ravel()
    path = path[path < count]
    return AUDIT[letter[path]], int(target[path[-1]])


def plan(conversations: list[str]) -> tuple[list[int], list[str]]:
    """Cost and audit of the repair of each conversation, given as one letter of KINDS per turn.

    All are laid end to end, so that many short ones cost no more than a long one.
    """
    kinds = np.frombuffer((KINDS[END].join(conversations) + KINDS[END]).encode(), np.uint8) - 65
    after, cost, ahead, known, ways = (0, 0, 0, 0), [], 0, {}, np.empty(len(kinds), np.int32)
    for i, kind in zip(range(len(kinds) - 1, -1, -1), kinds[::-1].tolist()):
        if kind == END:
            cost.append(ahead + after[0])
            ahead, after = 0, (0, 0, 0, 0)
        after, cheapest = step(kind, after)
        ways[i] = known.setdefault((kind, after, cheapest.tobytes()), len(known))
        low = min(after)
        ahead, after = ahead + low, tuple(a - low for a in after)
    cost.append(ahead + after[0])
    tables = np.stack([np.frombuffer(c, bool).reshape(4, 4) for _, _, c in known])
    letters, last = [], 0
    for at in range(0, len(kinds), LAYERS):
        part, last = least_path(kinds[at:at + LAYERS], tables[ways[at:at + LAYERS]], last)
        letters.append(part)
    return cost[:0:-1], np.concatenate(letters).tobytes().decode().split("\n")[:-1]


def ordered(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, place): place rises with turn within a conversation, null turns first.

    Turns with equal numbers are ordered by role and text. Null roles and texts count as
    empty. A long conversation is spread over several tasks.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    key = ["conv_id", "turn", "role"]
    return saved(rows.repartitionByRange(*key, F.substring("text", 1, 32)).sortWithinPartitions(*key, "text").withColumn("place", F.monotonically_increasing_id()))


def state(text: Column, fresh: Column) -> Column:
    """Place in STATES of the first fault that applies."""
    return (F.when(~text.rlike(r"[^\x20\x09-\x0D]"), 2).when(~fresh, 3)
            .when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), 1).otherwise(0))


def plans(placed: DataFrame) -> DataFrame:
    """One row per conversation of an ordered table: its faults, the cost of its repair and the audit.

    gaps counts turn numbers missing between the lowest and the highest; illegal counts
    neighbours whose roles may not follow each other; kinds, starts and sizes say which
    turns the letters of the audit are about.
    """
    same = F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256)
    first = placed.groupBy("conv_id", same.alias("same")).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("fresh"))
    initial = F.array_position(F.array(*map(F.lit, INITIALS[1:])), F.substring("role", 1, 1)).cast("int")
    kind = F.substring(F.lit(KINDS), 1 + len(STATES) * initial + F.col("state"), F.lit(1))
    rows = (placed.select("conv_id", "turn", "role", "text", "place").join(first, "place", "left")
            .withColumn("state", state(F.col("text"), F.coalesce("fresh", F.lit(False))))
            .select("conv_id", "turn", "place", kind.alias("kind")))
    blocks = (rows.groupBy("conv_id", F.shiftright("place", BLOCK)).agg(F.sort_array(F.collect_list(F.struct("place", "kind"))).alias("t"))
              .select("conv_id", F.struct(F.col("t")[0]["place"].alias("start"), F.array_join(F.col("t.kind"), "").alias("kinds")).alias("b")))
    whole = (blocks.groupBy("conv_id").agg(F.sort_array(F.collect_list("b")).alias("b"))
             .select("conv_id", F.array_join(F.col("b.kinds"), "").alias("kinds"), F.col("b.start").alias("starts"),
                     F.transform("b.kinds", F.length).alias("sizes")))
    span = (F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps")
    gaps = placed.groupBy("conv_id").agg(span).select(F.col("conv_id").alias("of"), F.coalesce("gaps", F.lit(0)).cast("long").alias("gaps"))

    @F.pandas_udf("cost long, audit string")
    def repaired(kinds: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(dict(zip(("cost", "audit"), plan(list(kinds)) if len(kinds) else ([], []))))

    in_state = lambda s: F.regexp_count("kinds", F.lit("[%s]" % KINDS[s:END:len(STATES)])).cast("long")
    role = lambda i: "[%s]" % KINDS[4 * i:4 * i + 4]
    # Each match is one turn that the next one may follow.
    legal = "|".join(f"{role(a)}(?={role(b)})" for a, b in ((1, 2), (2, 3), (3, 2)))
    return saved(whole.join(gaps, F.col("conv_id").eqNullSafe(F.col("of"))).withColumn("r", repaired("kinds")).select(
        "conv_id", "gaps", in_state(2).alias("blank"), in_state(3).alias("duplicate"), in_state(1).alias("truncated"),
        (F.length("kinds") - 1 - F.regexp_count("kinds", F.lit(legal))).cast("long").alias("illegal"),
        "r.cost", "r.audit", "kinds", "starts", "sizes"))


def applied(placed: DataFrame, planned: DataFrame) -> DataFrame:
    """The repaired turns: conv_id, turn (counted from 0), role and text."""
    conv_type = placed.schema["conv_id"].dataType.simpleString()

    def frame(held: list[tuple]) -> pd.DataFrame:
        ids, turns, places, given = zip(*held)
        return pd.DataFrame({"conv_id": np.repeat(np.array(ids, object), list(map(len, turns))), "turn": np.concatenate(turns),
                             "place": np.concatenate(places), "given": np.concatenate(given)})

    def edits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for b in batches:
            for conv_id, kinds, starts, sizes, audit in zip(b.conv_id, b.kinds, b.starts, b.sizes, b.audit):
                letters = np.frombuffer(audit.encode(), np.uint8)
                places = np.concatenate([np.arange(s, s + n) for s, n in zip(starts, sizes)])
                of = np.cumsum(letters != ord("I")) - 1
                there = letters != ord("D")
                letters, of = letters[there], of[there]
                system = len(of) and letters[0] == ord("K") and ord(kinds[of[0]]) - 65 in range(4, 8)
                user = (np.arange(len(of)) - bool(system)) % 2 == 0
                near = places[np.maximum(of, 0)] if len(of) else of
                # Inserted turns have no place of their own; a negative one finds no text.
                place = np.where(letters == ord("I"), ~near, near)
                given = np.where(letters == ord("K"), None, np.where(user, "user", "assistant"))
                for at in range(0, len(of), TOGETHER):
                    cut = slice(at, at + TOGETHER)
                    held.append((None if pd.isna(conv_id) else conv_id, np.arange(len(of))[cut], place[cut], given[cut]))
                    size += len(place[cut])
                    if size >= TOGETHER:
                        yield frame(held)
                        held, size = [], 0
        if held:
            yield frame(held)

    made = planned.select("conv_id", "kinds", "starts", "sizes", "audit").mapInPandas(
        edits, f"conv_id {conv_type}, turn long, place long, given string")
    return made.join(placed.select("place", "role", "text"), "place", "left").select(
        "conv_id", "turn", F.coalesce("given", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def digests(repaired: DataFrame) -> DataFrame:
    """conv_id and SHA-256 of its turns, written as role:text and joined by line breaks.

    Turns stream through in order, so that long conversations need no more memory.
    """
    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, code = None, None
        for b in batches:
            done = []
            for conv_id, turn, line in zip(b.conv_id.astype(object), b.turn, b.line):
                if turn == 0:
                    if code:
                        done.append((now, code.hexdigest()))
                    now, code = None if pd.isna(conv_id) else conv_id, hashlib.sha256()
                code.update(line.encode())
            yield pd.DataFrame(done, columns=["conv_id", "repaired_sha256"])
        if code:
            yield pd.DataFrame([(now, code.hexdigest())], columns=["conv_id", "repaired_sha256"])
    line = F.concat(F.when(F.col("turn") > 0, "\n").otherwise(""), "role", F.lit(":"), "text")
    return (repaired.select("conv_id", "turn", line.alias("line")).repartition("conv_id").sortWithinPartitions("conv_id", "turn")
            .mapInPandas(hashed, f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string"))


def repaired(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Faults, cost and audit of every conversation, and the repaired turns."""
    placed = ordered(turns)
    planned = plans(placed)
    return planned.drop("kinds", "starts", "sizes"), applied(placed, planned)
