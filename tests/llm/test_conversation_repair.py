"""Repairs against a search of all edits, on made-up conversations."""

import hashlib
import random
import re
from functools import lru_cache

from staffgrid.llm import conversation_repair

ORDER = re.compile(r"(s?(ua)+)?")
USER, ASSISTANT = conversation_repair.KINDS[8], conversation_repair.KINDS[12]  # turns without a fault
SPACE = " \t\n\x0b\x0c\r"


def faults(rows):
    seen = set()
    for role, text in rows:
        bare = text.rstrip(SPACE)
        yield "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None
        seen.add((role, text))


def plain_repair(rows):
    """(cost, audit, repaired turns), by trying every edit at every point; the least of all."""
    found = tuple(faults(rows))

    @lru_cache(maxsize=None)
    def best(i, last, inserted):
        """Least (cost, audit, roles) from turn i on, after a role of initial ``last``."""
        options = [(0, "", ())] if i == len(rows) and last in ("", "a") else []
        follow = {"": "us", "s": "u", "u": "a", "a": "u"}[last]
        for role in ("user", "assistant"):
            if role[0] in follow and inserted < 3:
                c, a, t = best(i, role[0], inserted + 1)
                options.append((c + 5, "I" + a, ((role, ""), *t)))
        if i < len(rows):
            c, a, t = best(i + 1, last, 0)
            options.append((c + 2, "D" + a, t))
            if found[i] not in ("blank", "duplicate"):
                for letter, price, role in (("K", 0, rows[i][0]), ("R", 1, "user"), ("R", 1, "assistant")):
                    if role[:1] and role[0] in follow and not (letter == "R" and role[0] == "s"):
                        c, a, t = best(i + 1, role[0], 0)
                        options.append((c + price + 5 * (found[i] == "truncated"), letter + a, ((role, rows[i][1]), *t)))
        return min(options, default=(1 << 30, "", ()))
    return best(0, "", 0)


def compare(spark, conversations):
    """``conversations``: {conv_id: [(turn, role, text)]}."""
    rows = [(c, t, r, x, "extra") for c, turns in conversations.items() for t, r, x in turns]
    random.Random(1).shuffle(rows)
    found, repaired = conversation_repair.repaired(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string"))
    got = {r.conv_id: r for r in found.collect()}
    turns = {}
    for r in sorted(repaired.collect(), key=lambda r: r.turn):
        turns.setdefault(r.conv_id, []).append((r.role, r.text))
    hashes = {r.conv_id: r.repaired_sha256 for r in conversation_repair.digests(repaired).collect()}
    assert set(got) == set(conversations) and set(turns) == set(hashes)
    for conv_id, given in conversations.items():
        given = sorted(((t, r or "", x or "") for t, r, x in given), key=lambda g: (g[0] is not None, g[0], g[1]))
        plain = [(r, x) for _, r, x in given]
        r, flaws, numbers = got[conv_id], list(faults(plain)), {t for t, _, _ in given if t is not None}
        cost, audit, want = plain_repair(tuple(plain))
        assert (r.cost, r.audit, turns.get(conv_id, [])) == (cost, audit, list(want)), given
        assert ORDER.fullmatch("".join(role[0] for role, _ in want))
        assert [r.blank, r.duplicate, r.truncated] == [flaws.count(f) for f in ("blank", "duplicate", "truncated")]
        assert r.illegal == sum(a[:1] + b[:1] not in ("su", "ua", "au") for (a, _), (b, _) in zip(plain, plain[1:]))
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        if want:
            assert hashes[conv_id] == hashlib.sha256("\n".join(f"{a}:{b}" for a, b in want).encode()).hexdigest()


def made_up(pick, length):
    """Turns of any role, some empty, cut off or repeated; made up to need repair."""
    turns = []
    for t in range(length):
        role = pick.choice(["user", "assistant", "user", "assistant", "system", "tool", None])
        text = pick.choice([f"Text {t}.", f"Text {t}. ", f"Text {t}", f"Text {t}?\n", "Same.", "", " \t", None])
        turns.append((pick.choice([t, t, t, t + 2]) if pick.random() < 0.95 else None, role, text))
    # Equal turn numbers are ordered by role and text; keep one of each role here.
    return list({(t, r or ""): (t, r, x) for t, r, x in turns}.values())


def test_repairs_equal_a_full_search(spark):
    pick = random.Random(7)
    conversations = {i: made_up(pick, pick.choice([1, 2, 3, 4, 5, 6, 9, 14])) for i in range(600)}
    conversations[-1] = [(0, "user", "Same."), (0, "user", "Same."), (1, "assistant", "Yes!")]
    compare(spark, conversations)


def test_conversations_in_many_pieces(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "BLOCK", 3)
    monkeypatch.setattr(conversation_repair, "LAYERS", 5)
    pick = random.Random(8)
    compare(spark, {i: made_up(pick, n) for i, n in enumerate([150, 3, 90, 1, 40])})


def test_empty_table(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    found, repaired = conversation_repair.repaired(empty)
    assert found.count() == repaired.count() == conversation_repair.digests(repaired).count() == 0


def test_a_very_long_conversation():
    cost, audits = conversation_repair.plan([(USER + ASSISTANT) * 100_000, "", ASSISTANT])
    assert cost == [0, 0, 2] and audits == ["K" * 200_000, "", "D"]
