"""Tool calls in conversations: linked to their results, checked, ordered and serialised.

Calls and results meet by conversation and call identifier.  An identifier may be used again: its uses are
numbered in order, and results and references belong to the latest use before them.  A call may use the
results of others, so calls are ordered in steps: each runs after all those that it waits for.
"""

from __future__ import annotations

import json
import math

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from cargolens.llm.scratch import Scratch

TYPES = {"string": str, "boolean": bool, "object": dict, "array": list, "null": type(None)}
PARSED = ("conv_id long, turn long, at int, call_id string, name string, arguments string, waits_for array<string>, "
          "problem string, result string")
TOO_DEEP = "arguments: nested too deeply"


def _whole(text: str) -> str:
    """Text without halves of surrogate pairs, which cut emojis leave and no file can hold."""
    return text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def canonical(value) -> str:
    """JSON with sorted keys and no blanks, so that equal values have equal texts."""
    return _whole(json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False))


def _number(text: str):
    """A number, or its text if it is too large for one, which then fits no number type."""
    value = float(text)
    return text if math.isinf(value) else value


def problem_with(value, schema: dict, path: str = "arguments") -> str | None:
    """The first way in which a value breaks a JSON schema (type, enum, bounds, properties, items)."""
    kind = schema.get("type")
    if kind in ("integer", "number"):
        fits = isinstance(value, (int, float)) and not isinstance(value, bool) and (kind == "number" or value == int(value))
    else:
        fits = kind is None or isinstance(value, TYPES[kind])
    if not fits:
        return f"{path}: not of type {kind}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{path}: not one of the allowed values"
    if kind in ("integer", "number") and not schema.get("minimum", value) <= value <= schema.get("maximum", value):
        return f"{path}: out of bounds"
    if isinstance(value, dict):
        for key in schema.get("required", []):
            if key not in value:
                return f"{path}.{key}: missing"
        known = schema.get("properties", {})
        for key in sorted(value):
            if key not in known and schema.get("additionalProperties", True) is False:
                return f"{path}.{key}: unknown"
            if key in known and (found := problem_with(value[key], known[key], f"{path}.{key}")):
                return found
    if isinstance(value, list) and "items" in schema:
        return next(filter(None, (problem_with(v, schema["items"], f"{path}[{i}]") for i, v in enumerate(value))), None)
    return None


def _references(value) -> set[str]:
    """Identifiers of calls whose results an argument asks for, written as {"$result": id}."""
    if isinstance(value, dict):
        own = {value["$result"]} if isinstance(value.get("$result"), str) else set()
        return own.union(*map(_references, value.values()))
    return set().union(*map(_references, value)) if isinstance(value, list) else set()


def _call(call: dict, schemas: dict[str, dict]) -> dict:
    name, arguments = call.get("name"), call.get("arguments")
    out = {"call_id": _whole(call["id"]), "name": _whole(name) if isinstance(name, str) else None}
    try:
        problem = problem_with(arguments, schemas[name]) if isinstance(name, str) and name in schemas else "unknown tool"
        return out | {"arguments": canonical(arguments), "waits_for": sorted(map(_whole, _references(arguments))),
                      "problem": problem and _whole(problem)}
    except RecursionError:
        return out | {"arguments": "null", "waits_for": [], "problem": TOO_DEEP}


def _parse(role: str, text: str, schemas: dict[str, dict]) -> list[dict]:
    try:
        body = json.loads(text, parse_constant=lambda name: name, parse_float=_number)
    except ValueError:
        return []
    except RecursionError:  # not even the identifiers can be read
        return [{"arguments": "null", "waits_for": [], "problem": TOO_DEEP}] if role == "assistant" else []
    if not isinstance(body, dict):
        return []
    if role == "tool":
        if not isinstance(body.get("call_id"), str):
            return []
        try:
            result = canonical(body.get("content"))
        except RecursionError:
            result = "null"
        return [{"call_id": _whole(body["call_id"]), "result": result}]
    calls = body["calls"] if isinstance(body.get("calls"), list) else []
    return [_call(call, schemas) for call in calls if isinstance(call, dict) and isinstance(call.get("id"), str)]


def _same(left: str, right: str, columns: list[str]) -> list:
    return [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in columns]


def link_tool_calls(turns: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row per tool call: conv_id, step, turn, call_id, use, problem, answered, and record (JSON).

    ``turns`` has conv_id, turn, role and text.  Assistant turns hold {"calls": [{id, name,
    arguments}]}, tool turns {"call_id", "content"}; any other text holds no calls.  ``schemas`` has a
    JSON schema for the arguments of each tool.

    ``use`` numbers the calls with the same identifier in a conversation.  A result belongs to the latest call
    before it (one that comes too early, to the first), and the first result of a call counts.  ``step`` is 0 for
    calls that wait for none, else one more than the latest call waited for; it is null for calls that wait for
    each other in a circle, or for one that does not exist.

    Rows that occur twice, with the same turn and text, count once.  A null conv_id is a conversation too, and
    turns without a number come first.  Numbers too large for a double keep their text.  Arguments that are
    nested too deeply to be read give a call with that problem, if need be without an identifier.
    """
    scratch = Scratch(turns.sparkSession, "tool-calls")
    fields = ["call_id", "name", "arguments", "waits_for", "problem", "result"]
    kinds = [pa.string(), pa.string(), pa.string(), pa.list_(pa.string()), pa.string(), pa.string()]

    def parse(batches):
        for batch in batches:
            rows = [(i, at, r) for i, (role, text) in enumerate(zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()))
                    if text and role in ("assistant", "tool") for at, r in enumerate(_parse(role, text, schemas))]
            source = pa.array([i for i, _, _ in rows], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(source), batch.column(1).take(source), pa.array([at for _, at, _ in rows], pa.int32()),
                 *(pa.array([r.get(f) for *_, r in rows], k) for f, k in zip(fields, kinds))], ["conv_id", "turn", "at", *fields])

    parsed = scratch.save(turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
                          .mapInArrow(parse, PARSED).distinct())
    # references (0), calls (1) and results (2) of an identifier, in order, each with the number of calls so far
    calls = parsed.where("result is null")
    place = ["conv_id", "turn", "at"]
    told = (calls.select(*place, F.explode("waits_for").alias("ident"), F.lit(0).alias("kind"), F.col("call_id").alias("by"),
                         "name", "arguments")
            .unionByName(calls.select(*place, F.col("call_id").alias("ident"), F.lit(1).alias("kind"), "name", "arguments",
                                      "waits_for", "problem"), allowMissingColumns=True)
            .unionByName(parsed.where("result is not null").select(*place, F.col("call_id").alias("ident"), F.lit(2).alias("kind"),
                                                                   "result"), allowMissingColumns=True))
    order = Window.partitionBy("conv_id", "ident").orderBy(
        F.col("turn").asc_nulls_first(), F.col("kind") == 2, "at", "kind", "name", "arguments", "result")
    so_far = F.sum(F.when(F.col("kind") == 1, 1).otherwise(0)).over(order.rowsBetween(Window.unboundedPreceding, 0))
    told = scratch.save(told.withColumn("use", F.greatest(so_far, F.lit(1)).cast("long")).withColumn("nth", F.row_number().over(order)))

    key = ["conv_id", "ident", "use"]
    results = told.where("kind = 2").groupBy(*key).agg(F.min_by("result", "nth").alias("result"))
    linked = scratch.save(told.where("kind = 1").drop("result").alias("c").join(results.alias("r"), _same("c", "r", key), "left")
                          .select("c.*", "r.result"))
    # a reference names its call by place, since the identifier alone may stand for several
    waits = scratch.save(told.where("kind = 0").alias("w").join(linked.alias("c"), [
        *_same("w", "c", [*place, "name", "arguments"]), F.col("w.by").eqNullSafe(F.col("c.ident"))]).select(
            "c.conv_id", "c.ident", "c.use", F.struct(F.col("w.ident").alias("ident"), F.col("w.use").alias("use")).alias("other")))
    steps = scratch.save(linked.where(F.size("waits_for") == 0).select(*key, F.lit(0).alias("step")))
    done = steps
    while True:  # one pass per step of the longest chain
        ready = (waits.alias("w").join(done.alias("d"), [F.col("w.conv_id").eqNullSafe(F.col("d.conv_id")),
                                                        F.col("w.other.ident") == F.col("d.ident"),
                                                        F.col("w.other.use") == F.col("d.use")], "left")
                 .groupBy("w.conv_id", "w.ident", "w.use").agg((F.max("d.step") + 1).alias("step"),
                                                              F.count_if(F.col("d.step").isNull()).alias("open"))
                 .where("open = 0").drop("open"))
        new = scratch.save(steps.union(ready))
        if new.count() == done.count():
            break
        done = new
    record = F.concat(
        F.lit('{"arguments":'), "arguments", F.lit(',"id":'), F.coalesce(_quoted("l.ident"), F.lit("null")), F.lit(',"name":'),
        F.coalesce(_quoted("name"), F.lit("null")), F.lit(',"result":'), F.coalesce("result", F.lit("null")), F.lit("}"))
    return scratch.finish(linked.alias("l").join(done.alias("s"), _same("l", "s", key), "left").select(
        "l.conv_id", "s.step", "turn", F.col("l.ident").alias("call_id"), "l.use", "problem",
        F.col("result").isNotNull().alias("answered"), record.alias("record")))


def _quoted(column: str):
    """A string column as JSON text, written as the one element of an array without its brackets."""
    text = F.to_json(F.array(column))
    return F.when(F.col(column).isNotNull(), F.substring(text, F.lit(2), F.length(text) - 2))
