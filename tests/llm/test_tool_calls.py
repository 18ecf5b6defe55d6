"""Tool-call linking against a plain walk through each conversation.  All turns are made up for the tests."""

import json
import random

from cargolens.llm.tool_calls import TOO_DEEP, link_tool_calls

SCHEMA = {"add": {"type": "object", "required": ["x"], "properties": {"n": {"type": "integer"}}}}
TURNS = "conv_id long, turn long, role string, text string"


def _call(i, **arguments):
    return {"id": i, "name": "add", "arguments": arguments}


def _turn(conversation, n, role, body):
    return (conversation, n, role, body if isinstance(body, str) or body is None else json.dumps(body))


def test_linked_ordered_and_checked(spark):
    rows = [_turn(1, 0, "user", "hi"), _turn(1, 1, "assistant", {"calls": [_call("b", x={"$result": "a"}), _call("a", x=1)]}),
            _turn(1, 2, "tool", {"call_id": "a", "content": {"z": 1, "b": "é"}}), _turn(1, 3, "assistant", "not json"),
            _turn(1, 4, "assistant", {"calls": [_call("c", x={"$result": "d"}), _call("d", x={"$result": "c"}), _call("a", x=5)]}),
            _turn(1, 5, "assistant", {"calls": [_call("e")]}), _turn(1, 6, "assistant", None)]
    got = {(r["call_id"], r["use"]): r for r in link_tool_calls(spark.createDataFrame(rows, TURNS), SCHEMA).collect()}
    assert {i: (r["step"], r["answered"], r["problem"]) for i, r in got.items()} == {
        ("a", 1): (0, True, None), ("a", 2): (0, False, None), ("b", 1): (1, False, None), ("c", 1): (None, False, None),
        ("d", 1): (None, False, None), ("e", 1): (0, False, "arguments.x: missing")}
    assert got["a", 1]["record"] == '{"arguments":{"x":1},"id":"a","name":"add","result":{"b":"é","z":1}}'


def _walk(turns):
    """(id, use) -> (step, result) of one conversation, turn by turn."""
    events = []
    for n, role, body in turns:
        if role == "assistant":
            events += [(n, i, c) for i, c in enumerate(body["calls"])]
    uses, calls = {}, {}
    for n, i, c in events:
        uses.setdefault(c["id"], []).append((n, i))
        calls[c["id"], len(uses[c["id"]])] = (n, i, c)
    latest = lambda ident, before: max(1, sum(place < before for place in uses.get(ident, [])))
    results = {}
    for n, role, body in turns:
        if role == "tool":
            results.setdefault((body["call_id"], latest(body["call_id"], (n, 99))), body["content"])
    waits = {key: {(r, latest(r, (n, i))) for r in [v["$result"] for v in c["arguments"].values() if isinstance(v, dict)]}
             for key, (n, i, c) in calls.items()}
    steps = {}
    for _ in calls:
        for key, other in waits.items():
            if all(o in steps for o in other):
                steps[key] = max((steps[o] + 1 for o in other), default=0)
    return {key: (steps.get(key), results.get(key)) for key in calls}


def test_reused_identifiers_keep_every_call(spark):
    rng, rows, want = random.Random(3), [], {}
    for conversation in range(40):
        turns = []
        for n in range(rng.randrange(1, 9)):
            if rng.random() < 0.6:
                calls = [_call(rng.choice("abc"), x=n, y=i, **({"z": {"$result": rng.choice("abcd")}} if rng.random() < 0.5 else {}))
                         for i in range(rng.randrange(1, 4))]
                turns.append((n, "assistant", {"calls": calls}))
            else:
                turns.append((n, "tool", {"call_id": rng.choice("abc"), "content": f"{n}"}))
        rows += [_turn(conversation, *t) for t in turns]
        want |= {(conversation, *key): value for key, value in _walk(turns).items()}
    table = spark.createDataFrame(rows + rows[:20], TURNS).repartition(5)  # some rows occur twice
    got = {(r.conv_id, r.call_id, r.use): (r.step, json.loads(r.record)["result"]) for r in link_tool_calls(table, SCHEMA).collect()}
    assert got == want


def test_odd_texts_give_rows_with_a_problem(spark):
    deep = lambda n: '{"calls": [{"id": "deep", "name": "add", "arguments": {"x": ' + "[" * n + "]" * n + "}}]}"
    rows = [(1, 0, "assistant", '{"calls": [{"id": "big", "name": "add", "arguments": {"x": 1, "n": 1e999}}]}'),
            (2, 0, "assistant", '{"calls": [{"id": "cut \\ud83d", "name": "add", "arguments": {"x": "\\ud83d"}}]}'),
            (3, 0, "assistant", deep(1500)), (4, 0, "assistant", deep(300_000)), (None, None, "assistant", json.dumps({"calls": [_call("n", x=1)]})),
            (5, 0, "tool", '{"call_id": "lost", "content": ' + "[" * 1500 + "]" * 1500 + "}"), (6, 1, None, None)]
    table = spark.createDataFrame([(*r, "extra") for r in rows], TURNS + ", use string")
    got = {r.conv_id: r for r in link_tool_calls(table, SCHEMA).collect()}
    assert got.keys() == {1, 2, 3, 4, None}
    assert got[1].problem == "arguments.n: not of type integer" and '"n":"1e999"' in got[1].record
    assert got[2].call_id == "cut �" and got[2].problem is None
    assert got[3].problem in (None, TOO_DEEP) and got[4].problem == TOO_DEEP
    assert all(json.loads(got[k].record) for k in (1, 2, 4, None))
    assert link_tool_calls(table.where("false"), SCHEMA).count() == 0
