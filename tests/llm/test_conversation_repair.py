"""Conversation repair against all possible edits; every conversation here is made up."""

import hashlib
import itertools
import random
import re

from panelspark.llm import conversation_repair
from panelspark.llm.conversation_repair import repair_conversations, repaired_turns

PATTERN = re.compile(r"(s?(ua)+)?")
FAULTS = ["blank", "duplicate", "truncated"]


def fault(turns, i):
    role, text = turns[i]
    if not text.strip(" \t\n\v\f\r"):
        return "blank"
    if (role, text) in turns[:i]:
        return "duplicate"
    return None if text.rstrip(" \t\n\v\f\r")[-1] in ".!?" else "truncated"


def cheapest_by_brute_force(turns, inserts=2):
    """(cost, audit, text) over every way to keep, re-role, delete and insert turns."""
    best = None
    choices = []
    for i, (role, text) in enumerate(turns):
        extra = 5 * (fault(turns, i) == "truncated")
        edits = [(2, "D", None)]
        if fault(turns, i) not in ("blank", "duplicate"):
            edits += [(extra, "K", (role, text)), (1 + extra, "R", ("user", text)),
                      (1 + extra, "R", ("assistant", text))]
        choices.append(edits)
    new = [(5, "I", ("user", "")), (5, "I", ("assistant", ""))]
    for n in range(inserts + 1):
        for at in itertools.combinations_with_replacement(range(len(turns) + 1), n):
            slots = []
            for i in range(len(turns) + 1):
                slots += [new] * at.count(i) + choices[i:i + 1]
            for edits in itertools.product(*slots):
                left = [e[2] for e in edits if e[2]]
                if PATTERN.fullmatch("".join(role[:1] or "-" for role, _ in left)):
                    found = (sum(e[0] for e in edits), "".join(e[1] for e in edits),
                             "\n".join(f"{role}:{text}" for role, text in left))
                    best = min(best or found, found)
    return best


def made_up_turns(rng, n):
    texts = ["Yes.", "No!", "Why?", "and then", " \n", "", "Fine. "]
    return [(rng.choice(["system", "user", "assistant", "user", "assistant", "", "tool"]),
             rng.choice(texts)) for _ in range(n)]


def test_cheapest_edits_equal_brute_force(spark):
    rng = random.Random(13)
    conversations = {i: made_up_turns(rng, rng.randint(1, 5)) for i in range(70)}
    rows = [(i, 3 * t, role, text, "x") for i, turns in conversations.items()
            for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, seen string")
    repairs = repair_conversations(turns).cache()
    texts = {}
    for r in sorted(repaired_turns(turns, repairs).collect(), key=lambda r: (r.conv_id, r.position)):
        texts.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    got = {r.conv_id: r for r in repairs.collect()}
    assert set(got) == set(conversations)
    for i, turns in conversations.items():
        cost, audit, text = cheapest_by_brute_force(turns)
        r = got[i]
        assert (r.cost, r.audit) == (cost, audit), turns
        assert r.repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert "\n".join(texts.get(i, [])) == text
        faults = [fault(turns, j) for j in range(len(turns))]
        assert [r.blank, r.duplicate, r.truncated] == [faults.count(f) for f in FAULTS]
        initials = [role[:1] for role, _ in turns]
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert r.gaps == 2 * (len(turns) - 1)


def test_stretches_do_not_change_the_edits(monkeypatch):
    rng = random.Random(17)
    for _ in range(60):
        turns = made_up_turns(rng, 40)
        results = []
        for stretch in (256, 7):
            monkeypatch.setattr(conversation_repair, "STRETCH", stretch)
            monkeypatch.setattr(conversation_repair, "COST", 1 << (2 * stretch + 4))
            repair = conversation_repair.Repair()
            for i, (role, text) in enumerate(turns):
                repair.add(role, text, fault(turns, i) in FAULTS[:2], fault(turns, i) == "truncated")
            results.append(repair.result())
        assert results[0] == results[1] and len(results[0][1]) == 40


def test_odd_rows(spark):
    """Null columns, repeated rows, equal turns, and conversations without any turn."""
    rows = [(1, None, "user", "Hi."), (1, None, "user", "Hi."), (1, 4, "assistant", "Hello."),
            (1, 4, "assistant", None), (1, 7, None, "So."), (None, None, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(1,), (9,), (9,)], "conv_id long")
    got = {r.conv_id: r for r in repair_conversations(turns, ids).collect()}
    assert len(got) == 3
    r = got[1]  # by turn, role and text: Hi, Hi, blank, Hello, So
    assert (r.gaps, r.blank, r.duplicate, r.truncated, r.cost, r.audit) == (2, 1, 1, 0, 6, "KDDKD")
    nothing = hashlib.sha256(b"").hexdigest()
    assert tuple(got[9]) == (9, 0, 0, 0, 0, 0, 0, "", nothing)
    assert tuple(got[None]) == (None, 0, 1, 0, 0, 0, 2, "D", nothing)
    assert repair_conversations(turns.filter("turn < 0")).count() == 0
