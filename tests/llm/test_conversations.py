"""Conversation repair against a plain search over all edits. All conversations here are made up for the tests."""

import hashlib
import random
import re
from functools import lru_cache

from viaduct.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string"
WHITE = " \t\n\v\f\r"


def cheapest(rows):
    """Cost, audit and repaired lines of one conversation, by trying every edit at every place."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "", r[2] is not None, r[2] or ""))
    seen, faults = set(), []
    for _, role, text in rows:
        kept = (text or "").rstrip(WHITE)
        faults.append("blank" if not kept.strip(WHITE) else "duplicate" if (role, text) in seen else "truncated" if kept[-1] not in ".!?" else None)
        seen.add((role, text))

    @lru_cache(None)
    def search(i, said, inserted):
        """Least (cost, audit, lines) from row i on, after the roles ``said`` (only the last one and whether any was said matter)."""
        found = [(0, "", ())] if i == len(rows) and said in ("", "a") else []

        def step(cost, initial, line, following):
            if following is not None:
                found.append((cost + following[0], initial + following[1], (() if line is None else (line,)) + following[2]))

        def after(role):
            fits = role == "a" if said == "u" else role == "u" or (role == "s" and said == "")
            return role if fits else None

        for name in ("user", "assistant"):
            if after(name[0]) and inserted < 3:
                step(3, "I", name + ":", search(i, name[0], inserted + 1))
        if i < len(rows):
            _, role, text = rows[i]
            step(4, "D", None, search(i + 1, said, 0))
            if faults[i] in (None, "truncated"):
                extra = 3 if faults[i] else 0
                if role and after(role[0]):
                    step(extra, "K", f"{role}:{text}", search(i + 1, role[0], 0))
                for name in ("user", "assistant"):
                    if after(name[0]):
                        step(3 + extra, "R", f"{name}:{text}", search(i + 1, name[0], 0))
        return min(found, default=None)

    cost, audit, lines = search(0, "", 0)
    initials = [(r[1] or " ")[0] if r[1] != "" else " " for r in rows]
    turns = {r[0] for r in rows if r[0] is not None}
    return {
        "gaps": max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        **{f: faults.count(f) for f in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "cost": cost,
        "audit": audit,
        "repaired_sha256": hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    }


def repaired(spark, rows, **options):
    edits, report = conversations.repair(spark.createDataFrame(rows, SCHEMA), **options)
    found = {r["conv_id"]: r.asDict() for r in report.collect()}
    for r in conversations.digests(edits).collect():
        found[r["conv_id"]] |= r.asDict()
    return {key: {k: v for k, v in row.items() if k != "conv_id"} for key, row in found.items()}, edits


def invented(seed, conversations, turns):
    pick = random.Random(seed).choice
    texts = ["Yes.", "No!", "Why?  ", "Because", "", " \t", None, "One. Two", "Fine.\n", "\u00a0"]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    return [(c, pick([t, t, t, t + 1, None]), pick(roles), pick(texts) if pick((0, 1)) else f"{pick(range(99))}.") for c in range(conversations) for t in range(pick(range(turns + 1)))]


def test_repairs_are_the_cheapest_and_first_ones(spark):
    rows = invented(1, 300, 9)
    found, _ = repaired(spark, rows)
    by_id = {}
    for conv_id, *row in rows:
        by_id.setdefault(conv_id, []).append(tuple(row))
    assert found == {c: cheapest(r) for c, r in by_id.items()}


def test_long_conversations_are_repaired_block_by_block(spark):
    rows = [(None if i % 2 else 7, *r[1:]) for i, r in enumerate(invented(2, 60, 12))]
    found, edits = repaired(spark, rows, least_block=4)
    assert found == {c: cheapest([r[1:] for r in rows if r[0] == c]) for c in (7, None)}
    roles = "".join(r["role"][0] for r in edits.where("conv_id = 7 and edit != 'D'").orderBy("place", "step").collect())
    assert re.fullmatch("s?(ua)+", roles)


def test_a_conversation_of_copies_keeps_one(spark):
    found, _ = repaired(spark, [(1, 0, "user", "Hello.")] * 500 + [(1, 1, "assistant", "Hi.")])
    assert found[1]["duplicate"] == 499 and found[1]["cost"] == 4 * 499 and found[1]["audit"] == "K" + "D" * 499 + "K"


def test_no_turns_give_no_rows(spark):
    edits, report = conversations.repair(spark.createDataFrame([], SCHEMA))
    assert report.count() == edits.count() == conversations.digests(edits).count() == 0
