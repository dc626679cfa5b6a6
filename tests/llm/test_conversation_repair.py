"""Conversation repair against a plain dynamic program; all turns are made up for the test."""

import random

import pytest

from demandlab.llm.conversation_repair import conversation_digests, re_pair, repair_conversations

SPACE = " \t\n\x0b\f\r"


def faults(turns):
    """The first fault of each (role, text)."""
    seen, found = set(), []
    for turn in turns:
        text = turn[1].strip(SPACE)
        found.append("blank" if not text else "duplicate" if turn in seen else "truncated" if text[-1] not in ".!?" else "")
        seen.add(turn)
    return found


def cheapest_repair(turns, found):
    """Cost, edits and turns of the cheapest repair, of equal ones that whose edits sort first."""
    after = {("", "s"): "s", **{(x, "u"): "u" for x in ("", "s", "a")}, ("u", "a"): "a"}
    names = {"u": "user", "a": "assistant"}

    def inserted(reached):
        for _ in range(3):
            for state, (cost, audit, turns) in list(reached.items()):
                for role in "ua":
                    if (state, role) in after:
                        offer(reached, role, (cost + 3, audit + "I", turns + ((names[role], ""),)))
        return reached

    def offer(reached, state, way):
        if state not in reached or way[:2] < reached[state][:2]:
            reached[state] = way

    reached = inserted({"": (0, "", ())})
    for (role, text), fault in zip(turns, found):
        new = {}
        for state, (cost, audit, done) in reached.items():
            offer(new, state, (cost + 4, audit + "D", done))
            if fault in ("blank", "duplicate"):
                continue
            more = 3 if fault else 0
            if (state, role[:1]) in after:
                offer(new, after[state, role[:1]], (cost + more, audit + "K", done + ((role, text),)))
            for to in "ua":
                if (state, to) in after:
                    offer(new, to, (cost + more + 3, audit + "R", done + ((names[to], text),)))
        reached = inserted(new)
    return min((way for state, way in reached.items() if state in ("", "a")), key=lambda x: x[:2])


def repaired(turns):
    report, left = repair_conversations(turns)
    out = {r.conv_id: [r, []] for r in report.collect()}
    for r in sorted(left.collect(), key=lambda r: r.place):
        out[r.conv_id][1].append((r.role, r.text))
        assert len(out[r.conv_id][1]) == r.place
    return out


@pytest.mark.parametrize("piece", [3, 4096])
def test_repairs_cost_the_least(spark, monkeypatch, piece):
    monkeypatch.setattr("demandlab.llm.conversation_repair.PIECE", piece)
    rnd = random.Random(5)
    said = ["Yes.", "No!", "Why? ", "I think", "", " \t", "Go on.\n", "Well."]
    rows = {k: [(t, rnd.choice(["user", "assistant", "user", "assistant", "system", "tool"]), rnd.choice(said) + (str(t) + "." if t % 2 else ""))
                for t in range(rnd.randint(1, 12))] for k in range(150)}
    turns = spark.createDataFrame([(k, *turn, "x") for k, own in rows.items() for turn in own], "conv_id long, turn long, role string, text string, place string")
    got = repaired(turns.repartition(5))
    assert set(got) == set(rows)
    for k, own in rows.items():
        report, left = got[k]
        found = faults([x[1:] for x in own])
        cost, audit, want = cheapest_repair([x[1:] for x in own], found)
        assert (report.cost, report.audit, left) == (cost, audit, list(want))
        assert (report.blank, report.duplicate, report.truncated, report.gaps) == (*map(found.count, ("blank", "duplicate", "truncated")), 0)


def test_missing_values_and_repeated_turns(spark):
    turns = spark.createDataFrame(
        [(1, 5, "user", "Hi."), (1, 5, "user", "Hi."), (1, 2, None, "Hello."), (1, None, "system", "Be kind."),
         (2, None, None, None), (None, 0, "user", "Hi."), (None, 1, "assistant", "Ho.")], "conv_id long, turn long, role string, text string")
    got = repaired(turns)
    assert {k: (r.gaps, r.blank, r.duplicate, r.illegal, r.cost, r.audit) for k, (r, _) in got.items()} == {
        1: (2, 0, 1, 3, 10, "KRRD"), 2: (0, 1, 0, 0, 4, "D"), None: (0, 0, 0, 0, 0, "KK")}
    assert got[2][1] == [] and got[None][1] == [("user", "Hi."), ("assistant", "Ho.")]
    for result in repair_conversations(turns.limit(0)):
        assert result.count() == 0
    assert conversation_digests(repair_conversations(turns)[1]).count() == 2


def test_rules_stand_for_the_pairs_they_replaced():
    rnd = random.Random(3)
    sequences = ["".join(rnd.choices("uaUx", k=rnd.randint(0, 40))) for _ in range(50)] + ["uuuuuuu", "ua" * 64]
    forms, rules = re_pair(sequences)

    def spelled(symbol):
        return symbol if isinstance(symbol, str) else "".join(map(spelled, rules[symbol]))
    assert ["".join(map(spelled, form)) for form in forms] == sequences
    pairs = [pair for form in forms for pair in zip(form, form[1:])]
    assert max(map(pairs.count, pairs), default=0) <= 2 and len(forms[-1]) < 8
