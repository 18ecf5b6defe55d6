"""Repair of conversations whose turns are blank, repeated, cut off, missing or of the wrong role.

A repaired conversation is empty or an optional system turn, then user and assistant turns in turn.  That
language has the states start, after system, after user and after assistant.  The repair grammar has one
nonterminal for each pair of states (p, r), with the rules (p, r) -> (p, q) (q, r) and, for single turns, one
rule for each edit.  A cell holds the cheapest (cost, audit) of every nonterminal over a span of turns, with
insertions before, between and after them.  Cells are joined bottom-up by span length.  Every nonterminal can
be split at any turn, so halves suffice, and long conversations take n log n steps.

The audit names the edits in order: Delete, Insert, Keep, Rerole.
"""

from __future__ import annotations

import hashlib
import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, Window, functions as F

from cargolens.llm.scratch import Scratch

SPACE = " \t\n\v\f\r"
STATES = range(4)  # start, after system, after user, after assistant
STEP = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
NONE = (math.inf, "")
_FAULTS = ("", "blank", "duplicate", "truncated")


def _join(left: tuple, right: tuple) -> tuple:
    """Cell of two neighbouring spans."""
    def best(p, r):
        found = NONE
        for q in STATES:
            cost = left[p][q][0] + right[q][r][0]
            if cost <= found[0] and cost < math.inf:
                found = min(found, (cost, left[p][q][1] + right[q][r][1]))
        return found
    return tuple(tuple(best(p, r) for r in STATES) for p in STATES)


def _insertions() -> tuple:
    """The cell of no turns at all: the cheapest insertions from each state to each other."""
    one = [[(0, "") if p == r else NONE for r in STATES] for p in STATES]
    for (p, initial), r in STEP.items():
        if initial != "s":
            one[p][r] = min(one[p][r], (INSERT, "I"))
    closed = _join(one, one)
    return _join(closed, closed)


NOTHING = _insertions()


@lru_cache(None)
def _turn(code: str) -> tuple:
    """Cell of one turn.  The code is its initial (s, u, a, or x for others), raised by its fault."""
    fault, initial = divmod("suaxSUAX1234".index(code), 4)
    cell = [[(DELETE, "D") if p == r else NONE for r in STATES] for p in STATES]
    if fault != 1:
        extra = CUT_OFF if fault == 2 else 0
        for (p, to), r in STEP.items():
            if to != "s":
                cell[p][r] = min(cell[p][r], (REROLE + extra, "R"))
            if to == "suax"[initial]:
                cell[p][r] = min(cell[p][r], (extra, "K"))
    return _join(_join(NOTHING, cell), NOTHING)


@lru_cache(1 << 16)
def _short(codes: str) -> tuple:
    return _turn(codes) if len(codes) == 1 else _halves(codes)


def _halves(codes: str) -> tuple:
    half = 1 << (len(codes) - 1).bit_length() - 1
    return _join(parse(codes[:half]), parse(codes[half:]))


def parse(codes: str) -> tuple:
    """Cell of a span of turns, each given by its code; short spans that occur again are remembered."""
    return _short(codes) if len(codes) <= 16 else _halves(codes)


def code(initial: str, fault: str) -> str:
    """Code of a turn for ``parse``: blank and repeated turns must go, cut-off ones cost more."""
    must = {"blank": 1, "duplicate": 1, "truncated": 2}.get(fault, 0)
    return "suaxSUAX1234"[4 * must + ("sua".find(initial) if initial and initial in "sua" else 3)]


def cheapest(codes: str) -> tuple[int, str]:
    """Cost and audit of the best repair of a conversation."""
    cell = parse(codes) if codes else NOTHING
    return min(cell[0][0], cell[0][3])


class _Reader:
    """Runs of equal conv_id in sorted batches; the last run of a batch may go on in the next."""

    def __init__(self, start, add, end):
        self.start, self.add, self.end = start, add, end

    def rows(self, batches):
        ident, state = None, None
        for batch in batches:
            out = []
            ids = batch.column(0)
            codes = np.asarray(ids.dictionary_encode().indices.fill_null(-1))
            cuts = np.flatnonzero(np.diff(codes, prepend=codes[:1] - 1)) if len(codes) else []
            for a, b in zip(cuts, [*cuts[1:], len(codes)]):
                one = ids[int(a)].as_py()
                if state is None or one != ident:
                    if state is not None:
                        out.append(self.end(ident, state))
                    ident, state = one, self.start()
                self.add(state, batch.slice(int(a), int(b - a)))
            yield out
        if state is not None:
            yield [self.end(ident, state)]


def _mark_faults(turns: DataFrame) -> DataFrame:
    """Turns with their first fault; null roles and texts become one space."""
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    trimmed = F.rtrim("text", F.lit(SPACE))
    return (turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                         *(F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")))
            .withColumn("again", F.row_number().over(same) > 1)
            .select("conv_id", "turn", "role", "text",
                    F.when(trimmed == "", 1).when(F.col("again"), 2)
                    .when(~F.substring(trimmed, -1, 1).isin(".", "!", "?"), 3).otherwise(0).alias("fault")))


def _in_order(rows: DataFrame, *columns: str) -> DataFrame:
    """Each conversation's rows in one task, in order; the row without a turn of its own (kind 0) comes first."""
    return (rows.repartition("conv_id")
            .sortWithinPartitions("conv_id", "kind", F.col("turn").asc_nulls_first(), "role", "text").select(*columns))


def _statistics() -> _Reader:
    def start():
        return {"codes": [], "faults": np.zeros(4, np.int64), "illegal": 0, "last": None, "turns": 0, "low": None, "high": None}

    def add(state, rows):
        rows = rows.filter(pa.compute.equal(rows["kind"], 1))
        faults = np.asarray(rows["fault"])
        state["faults"] += np.bincount(faults, minlength=4)
        initials = rows["initial"].to_pylist()
        for initial, fault in zip(initials, faults.tolist()):
            state["codes"].append(code(initial, _FAULTS[fault]))
            state["illegal"] += state["last"] is not None and state["last"] + initial not in ("su", "ua", "au")
            state["last"] = initial
        turns = rows["turn"].drop_null().to_numpy()
        if len(turns):
            new = np.count_nonzero(np.diff(turns)) + (state["high"] is None or turns[0] != state["high"])
            state["turns"] += int(new)
            state["low"] = int(turns[0]) if state["low"] is None else state["low"]
            state["high"] = int(turns[-1])

    def end(ident, state):
        cost, audit = cheapest("".join(state["codes"]))
        gaps = state["high"] - state["low"] + 1 - state["turns"] if state["turns"] else 0
        return {"conv_id": ident, "gaps": gaps, **dict(zip(_FAULTS[1:], state["faults"][1:].tolist())),
                "illegal": state["illegal"], "cost": cost, "audit": audit}

    return _Reader(start, add, end)


def _repaired() -> _Reader:
    def start():
        return {"sum": hashlib.sha256(), "audit": "", "at": 0, "placed": 0, "system": 0}

    def place(state, role, text):
        if role is None:
            role = ("user", "assistant")[(state["placed"] - state["system"]) % 2]
        state["sum"].update(("\n" if state["placed"] else "").encode() + f"{role}:{text}".encode())
        state["placed"] += 1

    def insertions(state):
        while state["audit"][state["at"]:state["at"] + 1] == "I":
            place(state, None, "")
            state["at"] += 1

    def add(state, rows):
        for kind, role, text in zip(*(rows[c].to_pylist() for c in ("kind", "role", "text"))):
            if kind == 0:
                state["audit"], state["system"] = text, (len(text) - text.count("D")) % 2
                continue
            insertions(state)
            edit = state["audit"][state["at"]]
            state["at"] += 1
            if edit != "D":
                place(state, role if edit == "K" else None, text)

    def end(ident, state):
        insertions(state)
        return {"conv_id": ident, "repaired_sha256": state["sum"].hexdigest()}

    return _Reader(start, add, end)


def _stream(rows: DataFrame, reader, schema: str) -> DataFrame:
    """One row per conversation.  Rows pass in batches; of a conversation only a byte per turn is kept."""
    arrow = rows.sparkSession.createDataFrame([], schema).schema

    def run(batches):
        from pyspark.sql.pandas.types import to_arrow_schema

        for found in reader().rows(batches):
            yield pa.RecordBatch.from_pylist(found, to_arrow_schema(arrow))

    return rows.mapInArrow(run, schema)


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The cheapest repair of every conversation, and what was wrong with it.

    ``turns`` has conv_id, turn, role and text; turns are taken by number, those without one first, and equal
    numbers by role and text.  ``conversations`` may list further conv_ids, whose turns are all lost.

    A turn's first fault counts: ``blank`` text, ``duplicate`` of an earlier turn (role and text), ``truncated``
    (no end mark).  ``gaps`` counts missing turn numbers, ``illegal`` neighbouring roles that cannot follow each
    other.  ``audit`` has an initial per edit, the first in the alphabet among equally cheap ones.
    ``repaired_sha256`` is the hash of the repaired turns as lines ``role:text``.  A conversation without turns
    gives zeros, an empty audit and the hash of nothing; one with a null conv_id is a conversation too.

    All turns of a conversation pass through one task in order, as the hash needs, but are never held there.
    """
    scratch = Scratch(turns.sparkSession, "turn-repair")
    ident = turns.schema["conv_id"].dataType.simpleString()
    marked = scratch.save(_mark_faults(turns).withColumn("kind", F.lit(1)))
    every = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    heads = every.distinct().withColumn("kind", F.lit(0))
    rows = marked.unionByName(heads, allowMissingColumns=True).withColumn("initial", F.substring("role", 1, 1))
    counts = ", ".join(f"{c} long" for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"))
    parsed = scratch.save(_stream(_in_order(rows, "conv_id", "kind", "turn", "initial", "fault"), _statistics,
                                  f"conv_id {ident}, {counts}, audit string"))
    heads = parsed.select("conv_id", F.lit(0).alias("kind"), F.col("audit").alias("text"))
    rows = marked.drop("fault").unionByName(heads, allowMissingColumns=True)
    hashed = _stream(_in_order(rows, "conv_id", "kind", "role", "text"), _repaired, f"conv_id {ident}, repaired_sha256 string")
    hashed = hashed.withColumnRenamed("conv_id", "id")
    return scratch.finish(parsed.join(hashed, F.col("conv_id").eqNullSafe(F.col("id"))).drop("id"))
