"""Proofs of backups and name suggestions against plain comparisons of small tables."""

import random

from pyspark.sql import functions as F

from staffgrid.operators import suggestions
from staffgrid.sources import proof


def test_one_changed_value_is_traced_to_its_range(spark):
    before = spark.range(5000).selectExpr("id", "if(id % 7 = 0, null, 'x') as a", "if(id % 7 = 0, 'x', null) as b")
    swapped = before.withColumns({c: F.when(F.col("id") == 14, F.col(o)).otherwise(F.col(c)) for c, o in (("a", "b"), ("b", "a"))})
    same = proof.differing_ranges(proof.proof(before, "id"), proof.proof(before.orderBy(F.desc("id")), "id"))
    assert same.count() == 0
    ranges = proof.differing_ranges(proof.proof(before, "id"), proof.proof(swapped, "id"))
    assert [r.range for r in ranges.collect()] == [spark.range(14, 15).select(proof.key_range("id")).first()[0]]
    assert [tuple(r) for r in proof.changed_rows(before, swapped, "id", ranges).collect()] == [("14", "changed")]
    fewer = before.filter("id <> 3")
    for a, b, change in ((before, fewer, "removed"), (fewer, before, "added")):
        ranges = proof.differing_ranges(proof.proof(a, "id"), proof.proof(b, "id"))
        assert [tuple(r) for r in proof.changed_rows(a, b, "id", ranges).collect()] == [("3", change)]


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_suggestions_equal_a_comparison_of_all_pairs(spark):
    pick = random.Random(4)
    word = lambda: "".join(pick.choices("abé😀 ", k=pick.randint(0, 6)))
    typed = [word() for _ in range(60)] + ["", "a", None]
    users = [(f"u{i}", pick.choice([word().upper(), f" {word()} ", None]), word(), pick.choice([True, True, False, None])) for i in range(80)]
    got = suggestions.suggestions(spark.createDataFrame([(t,) for t in typed], "typed string"),
                                  spark.createDataFrame(users, "users_id string, username string, email string, is_active boolean"))
    want = set()
    for t in set(typed) - {None}:
        for u, *names, active in users:
            near = min((edits(t, n.lower().strip(" ")) for n in names if n is not None), default=9)
            if active and near <= 2:
                want.add((t, u, near))
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(want) and set(rows) == want


def test_pieces_of_names_are_never_sent_whole_to_every_task(spark):
    users = spark.range(300).selectExpr("cast(id as string) users_id", "concat('person.number', id) username",
                                        "concat('person.number', id, '@example.com') email", "true is_active")
    found = suggestions.suggestions(users.selectExpr("concat('x', username) typed"), users)
    assert found.filter("distance = 1").count() == 300
    joins = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Join" in line and "piece" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)
