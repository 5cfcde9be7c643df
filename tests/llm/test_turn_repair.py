"""Repair of conversations against a search over what each edit may follow."""

import hashlib
import random

import pytest

from lakeloom.llm import turn_repair

TURNS = "conv_id long, turn long, role string, text string"
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def least_edits(codes):
    """Cost and edits from each turn on, by the role that came last."""

    def with_inserts(best):
        for _ in range(4):
            for last, roles in NEXT.items():
                for role in roles.replace("s", ""):
                    if role in best:
                        found = (best[role][0] + 2, "I" + best[role][1])
                        best[last] = min(best.get(last, found), found)
        return best

    best = with_inserts({"": (0, ""), "a": (0, "")})
    for code in reversed(codes):
        new = {}
        for last, roles in NEXT.items():
            found = [(best[last][0] + 3, "D" + best[last][1])] if last in best else []
            for role in roles if code != "d" else "":
                if role in best and (role == code.lower() or role != "s"):
                    kept = role == code.lower()
                    found.append((best[role][0] + code.isupper() + (0 if kept else 2), "RK"[kept] + best[role][1]))
            if found:
                new[last] = min(found)
        best = with_inserts(new)
    return best[""]


def test_cheapest_edits():
    rng = random.Random(1)
    for k in range(3000):
        codes = "".join(rng.choices(("suaxdSUAX", "uauauadU")[k % 2], k=rng.randrange(12)))
        assert turn_repair.cheapest_edits(codes) == least_edits(codes), codes
    long = "s" + "".join(rng.choice("uad") if rng.random() < 0.2 else "ua"[i % 2] for i in range(900))
    assert turn_repair.cheapest_edits(long) == least_edits(long)


# Made-up chat turns.
CHATS = {
    1: ([(1, "system", "Be kind."), (2, "user", "Hello!"), (3, "assistant", "Hi.")], (0, 0, 0, 0, 0, 0, "KKK"), ["system:Be kind.", "user:Hello!", "assistant:Hi."]),
    2: ([(1, "user", "One?"), (2, "user", "Two?"), (5, "assistant", "Yes.")], (2, 0, 0, 0, 1, 2, "KIKK"), None),
    3: ([(None, "assistant", "Cut off"), (1, "tool", " \n"), (2, "tool", " \n")], (0, 2, 0, 1, 2, 9, "DDD"), []),
    4: ([(1, "user", "Same."), (1, "user", "Same."), (2, "assistant", "So it is")], (0, 0, 1, 1, 1, 4, "KDK"), ["user:Same.", "assistant:So it is"]),
    5: ([(7, None, None)], (0, 1, 0, 0, 0, 3, "D"), []),
    None: ([(1, "user", "No id.")], (0, 0, 0, 0, 0, 2, "KI"), ["user:No id.", "assistant:"]),
}


def test_conversations(spark):
    rows = [(conv, *turn) for conv, (turns, _, _) in CHATS.items() for turn in turns]
    random.Random(2).shuffle(rows)
    table = spark.createDataFrame([(*row, "x") for row in rows], TURNS + ", audit string")
    audits, repaired = turn_repair.repair_conversations(table)
    found = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for r in audits.collect()}
    codes = {2: "uua", 3: "Add"}
    for conv, (_, want, _) in CHATS.items():
        assert found[conv] == (want if conv not in codes else (*want[:5], *least_edits(codes[conv]))), conv
    lines = {conv: [f"{r.role}:{r.text}" for r in sorted(repaired.collect(), key=lambda r: r.turn) if r.conv_id == conv] for conv in CHATS}
    digests = {r.conv_id: r.sha256 for r in turn_repair.conversation_digests(repaired).collect()}
    for conv, (_, _, want) in CHATS.items():
        assert want is None or lines[conv] == want
        assert digests.get(conv, hashlib.sha256().hexdigest()) == hashlib.sha256("\n".join(lines[conv]).encode()).hexdigest()


@pytest.mark.parametrize("rows", [[], [(1, 1, "user", None)]])
def test_nothing_to_keep(spark, rows):
    audits, repaired = turn_repair.repair_conversations(spark.createDataFrame(rows, TURNS))
    assert audits.count() == len(rows) and repaired.count() == 0 and turn_repair.conversation_digests(repaired).count() == 0
