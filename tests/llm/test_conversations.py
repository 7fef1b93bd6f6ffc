"""Conversation repair against a plain search over all edits."""

import hashlib
import re

import numpy as np

from churnlens.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, code int, place string"
DUE = {"": "user", "system": "user", "user": "assistant", "assistant": "user"}


def searched(messages):
    """Counts, cost, audit and digest of one conversation, by keeping the best way into each state."""
    messages = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in messages), key=lambda m: (m[0] is not None, m[0] or 0, m[1], m[2]))
    seen, counts, codes = set(), [0] * 4, []
    for turn, role, text in messages:
        solid = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = 1 if not solid else 2 if (role, text) in seen else 3 if solid[-1] not in ".!?" else 0
        seen.add((role, text))
        counts[fault] += 1
        codes.append(fault)
    ways = {"": (0, "", [])}

    def better(ways, state, way):
        if state not in ways or way[:2] < ways[state][:2]:
            ways[state] = way

    def with_inserts(ways):
        for _ in range(4):
            for state, (cost, audit, out) in list(ways.items()):
                better(ways, DUE[state], (cost + 5, audit + "I", [*out, DUE[state] + ":"]))
        return ways

    for fault, (_, role, text) in zip(codes, messages):
        after = {}
        for state, (cost, audit, out) in with_inserts(ways).items():
            better(after, state, (cost + 2, audit + "D", out))
            if fault in (0, 3):
                more = 5 * (fault == 3)
                better(after, DUE[state], (cost + more + 1, audit + "R", [*out, f"{DUE[state]}:{text}"]))
                speaker = next((s for s in ("system", "user", "assistant") if s[0] == role[:1]), None)
                if speaker == DUE[state] or (speaker == "system" and state == ""):
                    better(after, speaker, (cost + more, audit + "K", [*out, f"{role}:{text}"]))
        ways = after
    cost, audit, out = min((w for s, w in with_inserts(ways).items() if s in ("", "assistant")), key=lambda w: w[:2])
    turns = [t for t, _, _ in messages if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    initials = [r[:1] for _, r, _ in messages]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return gaps, *counts[1:], illegal, cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest()


def check(spark, rows, partitions):
    table = spark.createDataFrame([(*r, 7, "x") for r in rows], SCHEMA).repartition(partitions)
    got = {r[0]: tuple(r)[1:] for r in conversations.repaired(table).collect()}
    by_id = {}
    for conversation, *message in rows:
        by_id.setdefault(conversation, []).append(message)
    assert got == {c: searched(m) for c, m in by_id.items()}


def test_repairs_match_a_search(spark):
    rng = np.random.default_rng(8)
    # Made-up messages, damaged in every way.
    roles, texts = ["system", "user", "assistant", "tool", None, "", "u"], ["Yes.", "No!", "and then", "", " \n", None, "a. \t", "Why?\n", "　"]
    rows = []
    for c in range(150):
        for t in range(rng.integers(1, 9)):
            turn = None if rng.random() < 0.1 else int(t + rng.integers(0, 2))
            role = roles[rng.choice(7, p=[0.1, 0.35, 0.35, 0.05, 0.05, 0.05, 0.05])]
            row = (None if c == 3 else c, turn, role, f"{rng.integers(0, 9)} " * (rng.random() < 0.6) + (texts[rng.integers(0, 9)] or ""))
            rows += [row] * (2 if rng.random() < 0.1 else 1)
    rows += [(999, 1, r, x) for r in roles for x in texts]
    check(spark, rows, 4)


def test_a_conversation_longer_than_a_segment_is_repaired_as_a_whole(spark):
    rng = np.random.default_rng(9)
    rows = [(5, int(t), ["user", "assistant"][int(t + (rng.random() < 0.2)) % 2], f"m{t}" + ".x"[rng.integers(0, 2)]) for t in range(9_000)]
    rows += [(5, 9_000, "user", "again and again.")] * 5_000 + [(c, 0, "user", "Hi.") for c in (4, 6)]
    check(spark, rows, 3)


def test_named_conversations_without_messages_are_reported(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert conversations.repaired(none).count() == 0
    row = conversations.repaired(none, spark.createDataFrame([(1,), (1,)], "conv_id long")).collect()
    assert [tuple(r) for r in row] == [(1, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())]
