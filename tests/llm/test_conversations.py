"""Conversation repair against every possible sequence of edits.  All turns are made up for the tests."""

from __future__ import annotations

import itertools
import random
import re

from wardflow.llm.conversations import cheapest_repair, repair_conversations


def all_repairs(codes: str, longest: int):
    """Cost and edits of everything that can be done to ``codes`` with at most ``longest`` edits."""
    for n in range(longest + 1):
        for audit in itertools.product("DIKR", repeat=n):
            if sum(e != "I" for e in audit) != len(codes):
                continue
            turns, cost, written = iter(codes), 0, []
            for edit in audit:
                code = next(turns) if edit != "I" else ""
                if edit in "KR" and code == "x":
                    break
                cost += {"D": 4, "I": 3, "K": 0, "R": 3}[edit] + (3 if edit in "KR" and code.isupper() else 0)
                written += [{"D": "", "K": code.lower()}.get(edit, "[ua]")]
            else:
                m = sum(map(bool, written))
                legal = "s" * (m % 2) + "ua" * (m // 2)
                if m != 1 and re.fullmatch("".join(written), legal):
                    yield cost, "".join(audit)


def test_repairs_are_the_cheapest_of_all():
    rng = random.Random(7)
    cases = {"", "s", "u", "x", "uu", "su", "sss", "Ua", "oo", "aXa".lower(), "uAu"}
    cases |= {"".join(rng.choices("xsuaoSUA", k=rng.randint(1, 4))) for _ in range(60)}
    for codes in sorted(cases):
        assert cheapest_repair(codes) == min(all_repairs(codes, len(codes) + 3)), codes


def test_long_conversation_is_solved():
    cost, audit = cheapest_repair("s" + "uaUauxa" * 3_000)
    assert len(audit) >= 21_001 and cost == 3_000 * (3 + 4)


def test_conversations_with_odd_turns(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi?"), (1, 3, "assistant", "Hello."),
        (2, 0, "user", "One."), (2, 1, "user", "One."), (2, 2, "assistant", " \t"), (2, 2, "assistant", "Two, \n"),
        (3, None, "user", "A."), (3, None, None, "B."), (4, 5, "", None), (None, 1, "user", "Q."), (None, 2, "assistant", "R.")]
    turns = spark.createDataFrame([(*r, "x", 0) for r in rows],
                                  "conv_id bigint, turn int, role string, text string, cost string, place int")
    found = {r.conv_id: r for r in repair_conversations(turns).collect()}
    assert found[1][1:8] == (1, 0, 0, 0, 0, 0, "KKK")
    assert [tuple(t) for t in found[1].repaired] == [("system", "Be brief."), ("user", "Hi?"), ("assistant", "Hello.")]
    # One user turn is repeated, one answer is blank and one is cut off.
    assert found[2][1:8] == (0, 1, 1, 1, 2, 11, "KDDK")
    # The unknown role sorts first and becomes the user's; the one after it, the assistant's.
    assert found[3][1:8] == (0, 0, 0, 0, 1, 6, "RR") and [t.role for t in found[3].repaired] == ["user", "assistant"]
    assert found[4][1:] == (0, 1, 0, 0, 0, 4, "D", [])
    assert found[None].audit == "KK" and len(found) == 5
    assert repair_conversations(turns.limit(0)).count() == 0
