"""Repairs against an exhaustive search. All turns here are made up for the tests."""

import heapq
import random

import pytest

from ridelens.llm import conversations as conv

SCHEMA = "conv_id long, turn long, role string, text string, blank string"


def searched(rows):
    """The cheapest audit that comes first in ASCII order, and its repair, by trying edits in order of cost and audit."""
    queue, done = [(0, "", 0, ())], set()
    while queue:
        cost, audit, at, out = heapq.heappop(queue)
        initials = "".join((role or "?")[0] for role, _ in out)
        rest = initials[1:] if initials[:1] == "s" else initials
        if at == len(rows) and (not initials or (rest and rest == "ua" * (len(rest) // 2))):
            return cost, audit, list(out)
        if rest != ("ua" * len(rest))[: len(rest)] or (at, initials[-1:]) in done:
            continue
        done.add((at, initials[-1:]))
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 2, audit + "I", at, (*out, (role, ""))))
        if at < len(rows):
            role, text = rows[at]
            heapq.heappush(queue, (cost + 3, audit + "D", at + 1, out))
            if text.strip() and rows[at] not in rows[:at]:
                more = cost + (text.strip()[-1] not in ".!?")
                heapq.heappush(queue, (more, audit + "K", at + 1, (*out, (role, text))))
                for other in ("user", "assistant"):
                    heapq.heappush(queue, (more + 2, audit + "R", at + 1, (*out, (other, text))))


def made_up(n, turns, seed):
    rng = random.Random(seed)
    roles = ["user", "assistant"] * 5 + ["system", "", "tool"]
    texts = ["a.", "b", "c!", "d?", "e. ", " \n", "", "f", "g.", "h."]
    return [(c, t, rng.choice(roles), rng.choice(texts) + (str(t) + "." if rng.random() < 0.7 else ""), "x") for c in range(n) for t in range(rng.randint(1, turns))]


def whole(rows):
    """Puts pieces together: per conversation, cost, audit and turns."""
    out = {}
    for r in sorted(rows, key=lambda r: (r.conv_id, r.piece)):
        cost, audit, turns = out.get(r.conv_id, (0, "", []))
        out[r.conv_id] = cost + r.cost, audit + r.audit, turns + [tuple(t) for t in r.repaired]
    return out


@pytest.mark.parametrize("piece_turns", [1024, 2])
def test_repairs_are_the_cheapest(spark, monkeypatch, piece_turns):
    monkeypatch.setattr(conv, "PIECE_TURNS", piece_turns)
    rows = made_up(60, 8, 5)
    given = {}
    for c, _, role, text, _ in rows:
        given.setdefault(c, []).append((role, text))
    found = conv.repaired_conversations(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert whole(found) == {c: searched(turns) for c, turns in given.items()}


@pytest.mark.parametrize("piece_turns", [1024, 3])
def test_faults_of_long_and_short_conversations(spark, monkeypatch, piece_turns):
    monkeypatch.setattr(conv, "PIECE_TURNS", piece_turns)
    rows = [(1, None, None, None, "x"), (1, 2, "user", "Hi.", "x"), (1, 2, "user", "Hi.", "x"), (1, 5, "assistant", "Yes", "x"), (1, 9, "user", "Hi.", "x"), (1, 9, "user", "Oh?", "x")]
    found = conv.repaired_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    names = ["blank", "duplicate", "truncated", "illegal", "gaps"]
    assert [sum(r[n] for r in found) for n in names] == [1, 2, 1, 3, 5]
    assert whole(found) == {1: (12, "DKDKDKI", [("user", "Hi."), ("assistant", "Yes"), ("user", "Oh?"), ("assistant", "")])}


def test_no_turns(spark):
    assert conv.repaired_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
