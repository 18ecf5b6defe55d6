"""Conversation repair against every possible list of edits.  All turns are made up for the tests."""

import hashlib
import itertools
import random
import re

from cargolens.llm.turn_repair import cheapest, code, repair_conversations

INSERTED = [[], *([x] for x in "ua"), *([x, y] for x in "ua" for y in "ua")]
LEGAL = re.compile("(s?(ua)+)?")


def _every_repair(turns):
    """(cost, audit, repaired turns) of all edits with at most two insertions in a row; turns are (role, text, fault)."""
    def edits(role, text, fault):
        yield 4, "D", []
        if fault not in ("blank", "duplicate"):
            extra = 3 * (fault == "truncated")
            yield extra, "K", [(role, text)]
            yield from ((3 + extra, "R", [(new, text)]) for new in ("user", "assistant"))

    names = {"u": ("user", ""), "a": ("assistant", "")}
    gaps = [(3 * len(x), "I" * len(x), [names[i] for i in x]) for x in INSERTED]
    steps = [gaps]
    for turn in turns:
        steps += [list(edits(*turn)), gaps]
    for chosen in itertools.product(*steps):
        rows = [row for _, _, part in chosen for row in part]
        if LEGAL.fullmatch("".join(role[:1] or "x" for role, _ in rows)):
            yield sum(c for c, _, _ in chosen), "".join(a for _, a, _ in chosen), rows


def test_best_repair_equals_all_repairs():
    rng = random.Random(5)
    for n in (0, 1, 1, 1, 2, 2, 2, 2, 2, 2, 2, 3, 3):
        turns = [(rng.choice(["system", "user", "assistant", "tool", ""]), "t",
                  rng.choice(["", "", "", "blank", "duplicate", "truncated"])) for _ in range(n)]
        best = min((cost, audit) for cost, audit, _ in _every_repair(turns))
        assert cheapest("".join(code(role[:1], fault) for role, _, fault in turns)) == best, turns


def test_repaired_conversations(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello."),
            (2, 0, "user", "Hi."), (2, 3, "user", "Hi."), (2, 3, "user", "And"), (2, 9, "assistant", " \n"),
            (3, None, None, None), (3, 4, "tool", "Out!"), (4, 0, "assistant", "First.\n"), (None, 1, "user", "Who?")]
    table = spark.createDataFrame([(*r, 7) for r in rows], "conv_id long, turn int, role string, text string, kind int")
    lost = spark.createDataFrame([(5,), (1,)], "conv_id long")
    got = {r.conv_id: r for r in repair_conversations(table.repartition(5), lost).collect()}
    assert got.keys() == {1, 2, 3, 4, 5, None}
    faults = {k: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal) for k, r in got.items()}
    assert faults == {1: (0, 0, 0, 0, 0), 2: (7, 1, 1, 1, 3 - 1), 3: (0, 1, 0, 0, 1), 4: (0, 0, 0, 0, 0),
                      5: (0, 0, 0, 0, 0), None: (0, 0, 0, 0, 0)}
    marked = {1: [("system", "Be kind.", ""), ("user", "Hi.", ""), ("assistant", "Hello.", "")],
              2: [("user", "Hi.", ""), ("user", "And", "truncated"), ("user", "Hi.", "duplicate"), ("assistant", " \n", "blank")],
              3: [(" ", " ", "blank"), ("tool", "Out!", "")], 4: [("assistant", "First.\n", "")], 5: [],
              None: [("user", "Who?", "")]}
    for conversation, turns in marked.items():
        if len(turns) < 4:
            cost, audit, repaired = min(_every_repair(turns))
            text = "\n".join(f"{role}:{text}" for role, text in repaired)
            assert (got[conversation].cost, got[conversation].audit) == (cost, audit)
            assert got[conversation].repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert (got[2].cost, got[2].audit) == (14, "KRDD")  # "And" becomes the answer, cut off as it is
    assert repair_conversations(table.where("false")).count() == 0


def test_long_conversations(spark):
    """Turns alternate over many batches; every tenth is lost and comes back as an empty one."""
    n = 30_000
    rows = spark.range(n).where("id % 10 <> 4").selectExpr(
        "7L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat('turn ', id, '.') text")
    got = repair_conversations(rows).collect()
    assert len(got) == 1 and got[0].gaps == n // 10 and got[0].illegal == n // 10 and got[0].cost == 3 * n // 10
    want = "\n".join(f"{'user' if i % 2 == 0 else 'assistant'}:{'' if i % 10 == 4 else f'turn {i}.'}" for i in range(n))
    assert got[0].audit == "KKKKIKKKKK" * (n // 10)
    assert got[0].repaired_sha256 == hashlib.sha256(want.encode()).hexdigest()
