"""Conversation repair against trying every edit. All chat turns are made up."""

import itertools
import random
import re

from ledgerloom.llm import conversation_repair as repair

SOUND = re.compile("(s?(ua)+)?")


def cheapest(turns):
    """Every combination of keeping, renaming and deleting, and of up to one inserted turn."""
    best = None
    for edits in itertools.product("DKR", repeat=len(turns)):
        if any(e != "D" and fault in (repair.BLANK, repair.DUPLICATE) for e, (_, fault) in zip(edits, turns)):
            continue
        price = repair.cost_of(turns, list(edits))
        # A renamed turn may become either role.
        stays = [[initial] if e == "K" else ["u", "a"] for e, (initial, _) in zip(edits, turns) if e != "D"]
        for roles in itertools.product(*stays):
            plain = "".join(roles)
            more = [plain[:k] + new + plain[k:] for k in range(len(plain) + 1) for new in "ua"]
            for extra, found in [(0, plain), *[(5, m) for m in more]]:
                if SOUND.fullmatch(found) and (best is None or (price + extra, "".join(edits)) < best):
                    best = price + extra, "".join(edits)
    return best


def test_edits_are_the_cheapest_and_first_among_equals():
    pick = random.Random(1)
    for _ in range(400):
        turns = [(pick.choice("ssuuuaaa?"), pick.choice([0, 0, 0, 0, 1, 2, 3])) for _ in range(pick.randint(0, 6))]
        edits = repair.cheapest_edits(turns)
        assert (repair.cost_of(turns, edits), "".join(edits)) == cheapest(turns), turns


def test_long_conversations_stay_sound():
    turns = [("s", 0)] + [("ua"[k % 2], 3 if k % 1000 == 7 else 0) for k in range(20_000)]
    edits = repair.cheapest_edits(turns)
    assert edits.count("D") == 40 and edits.count("R") == 0 and repair.cost_of(turns, edits) == 80


def test_odd_turns(spark):
    rows = [
        (1, 0, "system", "Be brief.", 1), (1, 1, "user", "Hi?", 1), (1, 3, "user", "Hello.", 1),
        (2, None, None, None, 1), (2, 4, "user", " \n", 1),
        (3, 7, "user", "Same.", 1), (3, 7, "user", "Same.", 1), (3, 8, "assistant", "cut off", 1), (3, 9, "assistant", "Done! ", 1),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, digest int")
    audits = repair.audited(turns)
    assert {r.conv_id: tuple(r)[1:] for r in audits.collect()} == {
        1: (1, 0, 0, 0, 1, 1, "KKR"), 2: (0, 2, 0, 0, 1, 4, "DD"), 3: (0, 0, 1, 1, 2, 4, "KDDK")}
    kept = repair.repaired(turns, audits)
    assert [(r.role, r.text) for r in kept.collect() if r.conv_id == 1] == [("system", "Be brief."), ("user", "Hi?"), ("assistant", "Hello.")]
    assert {r.conv_id for r in repair.conversation_digests(kept).collect()} == {1, 3}
    none = turns.limit(0)
    assert repair.repaired(none, repair.audited(none)).collect() == []
