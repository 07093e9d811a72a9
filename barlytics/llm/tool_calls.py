"""Chat transcripts with tool calls, linked, ordered and written as JSON.

Assistants call tools, and the results come back as messages of their own that
name the call.  Transcripts lose results, repeat ids and log calls out of
order.  Here each call is joined with its result by id, its arguments are
checked against the tool's JSON Schema, and everything is put in an order in
which each call follows the calls whose results it uses.

Lines stay rows of a table, also those of one conversation, so that a very long
conversation is spread like many short ones.
"""

import json
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from fractions import Fraction
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.llm.storage import stored
from barlytics.session import run_folder

REFERENCE = r'"\$result:([^"]+)"'
"""How arguments name the call whose result they use."""
KEY = ["conv_id", "call_id"]
TASK_NEEDS = 100_000
"""Uses of results in a conversation that one task orders, in about 50 MB."""
DEPTHS = "conv_id long, call_id string, ready long, depth int"
DEPTH_NAMES, DEPTH_TYPES = ["conv_id", "call_id", "ready", "depth"], [pa.int64(), pa.string(), pa.int64(), pa.int32()]
LINES = "conv_id long, turn long, depth int, part int, call_id string, problem string, line string"

TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict, "null": type(None)}


SINGLE, LISTED, NAMED = {"items", "additionalProperties", "not"}, {"anyOf", "oneOf", "allOf"}, {"properties", "$defs", "definitions"}
"""Keywords that hold one schema, a list of schemas, and schemas by name."""
CHECKED = {
    "type", "enum", "const", "minimum", "maximum", "exclusiveMinimum", "exclusiveMaximum", "multipleOf", "minLength", "maxLength", "pattern",
    "minItems", "maxItems", "uniqueItems", "required", "minProperties", "maxProperties", "$ref",
}
REMARKS = {"title", "description", "default", "examples", "format", "deprecated", "readOnly", "writeOnly", "$schema", "$id", "$comment"}
"""Keywords that restrict nothing."""


def fault(value: object, schema: dict, at: str = "arguments") -> str | None:
    """The first place where ``value`` breaks the JSON Schema, or None.

    A schema with a keyword that is not known here is itself a fault.  A
    ``$result:`` reference stands for a value that is not known yet and fits
    everywhere.
    """
    try:
        return _unsupported(schema, schema) or _fault(value, schema, at, schema)
    except RecursionError:
        return f"{at} or the schema is nested too deeply"
    except (AttributeError, TypeError, ZeroDivisionError):
        return "the schema has a keyword with a value of the wrong type"


def _unsupported(schema: object, root: object) -> str | None:
    """What in the schema, or in one inside it, cannot be checked."""
    if isinstance(schema, bool):
        return None
    if not isinstance(schema, dict):
        return "the schema has a part that is no schema"
    if unknown := sorted(schema.keys() - CHECKED - REMARKS - SINGLE - LISTED - NAMED):
        return f"the schema has an unsupported {unknown[0]}"
    if unknown := [kind for kind in _kinds(schema) if kind not in TYPES]:
        return f"the schema has an unsupported type {unknown[0]}"
    try:
        re.compile(schema.get("pattern", ""))
        _referred(schema.get("$ref", "#"), root)
    except (re.error, LookupError, TypeError):
        return "the schema has an unsupported pattern or $ref"
    inner = [schema[k] for k in SINGLE & schema.keys()] + [s for k in sorted(LISTED & schema.keys()) for s in schema[k]]
    inner += [s for k in sorted(NAMED & schema.keys()) for s in schema[k].values()]
    return next((f for s in inner if (f := _unsupported(s, root))), None)


def _kinds(schema: dict) -> list[str]:
    kinds = schema.get("type", [])
    return [kinds] if isinstance(kinds, str) else kinds


def _referred(path: str, root: object) -> object:
    """The schema inside ``root`` that a ``$ref`` such as #/$defs/name means."""
    start, *names = path.split("/")
    if start != "#":
        raise LookupError(path)
    for name in names:
        name = name.replace("~1", "/").replace("~0", "~")
        root = root[int(name) if isinstance(root, list) and name.isdigit() else name]
    return root


def _is(value: object, kind: str) -> bool:
    if isinstance(value, bool):
        return kind == "boolean"
    return isinstance(value, TYPES[kind]) or kind == "integer" and isinstance(value, float) and value.is_integer()


def _same(a: object, b: object) -> bool:
    return a == b and isinstance(a, bool) == isinstance(b, bool)


def _fault(value: object, schema: dict | bool, at: str, root: dict) -> str | None:
    if isinstance(value, str) and value.startswith("$result:") or schema is True:
        return None
    if schema is False:
        return f"{at} is not allowed"
    kinds = _kinds(schema)
    if kinds and not any(_is(value, kind) for kind in kinds):
        return f"{at} is not of type {' or '.join(kinds)}"
    if "enum" in schema and not any(_same(value, other) for other in schema["enum"]) or "const" in schema and not _same(value, schema["const"]):
        return f"{at} is not one of the allowed values"
    if "$ref" in schema and (f := _fault(value, _referred(schema["$ref"], root), at, root)):
        return f
    if f := next((f for other in schema.get("allOf", []) if (f := _fault(value, other, at, root))), None):
        return f
    known = '"$result:' not in json.dumps(value)
    fits = {k: sum(_fault(value, other, at, root) is None for other in schema[k]) for k in ("anyOf", "oneOf") if k in schema}
    if 0 in fits.values() or known and fits.get("oneOf", 1) > 1:
        return f"{at} fits {'none' if 0 in fits.values() else 'several'} of the schemas to choose from"
    if "not" in schema and known and _fault(value, schema["not"], at, root) is None:
        return f"{at} fits a schema that it must not fit"
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        low, high = schema.get("exclusiveMinimum", -math.inf), schema.get("exclusiveMaximum", math.inf)
        if not (schema.get("minimum", value) <= value <= schema.get("maximum", value) and low < value < high):
            return f"{at} is out of range"
        if "multipleOf" in schema and Fraction(str(value)) % Fraction(str(schema["multipleOf"])):
            return f"{at} is not a multiple of {schema['multipleOf']}"
    for kind, least, most in ((str, "minLength", "maxLength"), (list, "minItems", "maxItems"), (dict, "minProperties", "maxProperties")):
        if isinstance(value, kind) and not schema.get(least, 0) <= len(value) <= schema.get(most, math.inf):
            return f"{at} is too {'short' if len(value) < schema.get(least, 0) else 'long'}"
    if isinstance(value, str) and not re.search(schema.get("pattern", ""), value):
        return f"{at} does not match the pattern"
    if isinstance(value, list):
        if schema.get("uniqueItems") and known and len(set(map(canonical, value))) < len(value):
            return f"{at} has an item twice"
        return next((f for n, item in enumerate(value) if (f := _fault(item, schema.get("items", True), f"{at}[{n}]", root))), None)
    if isinstance(value, dict):
        named, others = schema.get("properties", {}), schema.get("additionalProperties", True)
        if missing := [name for name in schema.get("required", []) if name not in value]:
            return f"{at} lacks {missing[0]}"
        if others is False and (extra := sorted(value.keys() - named.keys())):
            return f"{at} has an unknown {extra[0]}"
        return next((f for name in sorted(value) if (f := _fault(value[name], named.get(name, others), f"{at}.{name}", root))), None)
    return None


def canonical(value: object) -> str:
    """JSON with sorted keys and no spare spaces: equal values, equal text."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def _line(row: dict) -> dict:
    problem = row["problem"]
    if row["part"] == 0:
        body = {"role": row["role"], "content": row["text"]}
    elif row["part"] == 2:
        body = {"role": "tool", "call_id": row["call_id"], "content": row["text"]}
    else:
        arguments = row["arguments"]
        try:
            arguments = json.loads(arguments or "{}")
            canonical(arguments)
            problem = problem or (fault(arguments, json.loads(row["parameters"])) if row["parameters"] else "unknown tool")
        except ValueError:
            problem = problem or "arguments are not JSON"
        body = {"role": "assistant", "call": {"id": row["call_id"], "name": row["name"], "arguments": arguments}}
    return {name: row[name] for name in ("conv_id", "turn", "depth", "part", "call_id")} | {"problem": problem, "line": canonical(body)}


def _depths(calls: DataFrame, task_needs: int) -> DataFrame:
    """conv_id, call_id, ready and depth of each call that can be ordered.

    ``depth`` counts the calls in the longest chain of results that a call
    waits for; ``ready`` is the last turn in that chain.  Calls that wait for
    each other in a circle are left out, and so are those that wait for them.

    Only ids and turns are ordered, a whole conversation in one task.  One with
    more than ``task_needs`` uses of results is ordered by joins instead.
    """
    used = F.array_distinct(F.regexp_extract_all(F.coalesce("arguments", F.lit("")), F.lit(REFERENCE), F.lit(1)))
    single = stored(calls.groupBy(*KEY).agg(F.min("turn").alias("turn"), F.max(used).alias("used")), "tool_calls")
    needs = single.select(*KEY, "turn", F.explode("used").alias("need"))
    known = single.select("conv_id", F.col("call_id").alias("need"), F.col("turn").alias("need_turn"))
    waits = stored(needs.join(known, ["conv_id", "need"]), "tool_call_needs")  # what no call gives is not waited for
    free = single.join(waits, KEY, "left_anti").select(*KEY, F.col("turn").alias("ready"), F.lit(0).alias("depth"))

    large = stored(waits.groupBy("conv_id").count().where(F.col("count") > task_needs).select("conv_id"), "large_conversations")
    small = waits.join(large, "conv_id", "left_anti").select("conv_id", "call_id", "turn", "need", "need_turn")
    ordered = free.union(small.repartition("conv_id").sortWithinPartitions("conv_id").mapInArrow(_ordered, DEPTHS))
    if large.isEmpty():
        return ordered
    return ordered.union(_ordered_by_joins(waits.join(large, "conv_id", "left_semi"), free.join(large, "conv_id", "left_semi")))


def _ordered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Depths of the calls that wait for others, conversation by conversation."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    columns = [[], [], [], []]
    for conversation, waits in groupby(rows, key=itemgetter(0)):
        for column, values in zip(columns, zip(*((conversation, *call) for call in chain_depths([w[1:] for w in waits])))):
            column.extend(values)
        if len(columns[0]) > 10_000:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns, DEPTH_TYPES)), DEPTH_NAMES)
            columns = [[], [], [], []]
    yield pa.RecordBatch.from_arrays(list(map(pa.array, columns, DEPTH_TYPES)), DEPTH_NAMES)


def chain_depths(waits: list[tuple[str, int | None, str, int | None]]) -> list[tuple[str, int | None, int]]:
    """Call, last turn and length of the longest chain before each call, from
    rows of a call, its turn, a call that it waits for, and that one's turn."""
    ready, depth, open_needs, users = {}, defaultdict(int), Counter(), defaultdict(list)
    for call, turn, need, need_turn in waits:
        ready[call], ready[need] = turn, need_turn
        open_needs[call] += 1
        users[need].append(call)
    done = [call for call in ready if call not in open_needs]
    for call in done:  # grows as calls get all that they wait for
        for user in users[call]:
            ready[user] = max((t for t in (ready[user], ready[call]) if t is not None), default=None)
            depth[user] = max(depth[user], depth[call] + 1)
            open_needs[user] -= 1
            if not open_needs[user]:
                done.append(user)
    return [(call, ready[call], depth[call]) for call in done if call in open_needs]


def _ordered_by_joins(waits: DataFrame, free: DataFrame) -> DataFrame:
    """Depths of the calls that wait for others, one round for each call in the
    longest chain.  Every round adds a part to one stored table."""
    spark, folder = waits.sparkSession, run_folder(waits.sparkSession, "ordered_calls")
    free.write.parquet(f"{folder}/0")
    done, parts = spark.read.schema(DEPTHS).option("recursiveFileLookup", True), 1
    while True:
        given = done.parquet(folder)
        needed = given.select("conv_id", F.col("call_id").alias("need"), "ready", "depth")
        open_calls = waits.join(given, KEY, "left_anti").join(needed, ["conv_id", "need"], "left")
        next_ones = open_calls.groupBy(*KEY).agg(
            F.greatest(F.max("turn"), F.max("ready")).alias("ready"), (F.max("depth") + 1).alias("depth"), (F.count("depth") == F.count("*")).alias("free")
        )
        next_ones.where("free").drop("free").write.parquet(f"{folder}/{parts}")
        if done.parquet(f"{folder}/{parts}").isEmpty():
            return given.where("depth > 0")
        parts += 1


def linked_lines(messages: DataFrame, tools: DataFrame, task_needs: int = TASK_NEEDS) -> DataFrame:
    """One row per message, call and result, ready to be written in order of
    conv_id, turn, depth, call_id and part.

    ``messages``: conv_id, turn, role, text, calls (id, name and arguments
    of each), and call_id where the message is a result.  ``tools``: name and
    parameters, a JSON Schema.

    ``problem`` names what is wrong with a row, if anything: a call id given
    twice, calls waiting in a circle, an unknown tool, arguments that are not
    JSON or break the schema, a call without a result, or a result without a
    call.  Nothing is dropped but rows whose conv_id is null.  Repeated rows
    are repeated ids.  Of several schemas for one tool the first in text order
    holds.  Other columns are ignored.  Texts of any length are written whole,
    and empty tables give no rows.  ``task_needs`` bounds what one task orders.
    """
    messages = messages.where(F.col("conv_id").isNotNull())
    each = messages.select("conv_id", "turn", F.explode("calls").alias("call"))
    calls = stored(each.select("conv_id", "turn", F.coalesce("call.id", F.lit("")).alias("call_id"), "call.name", "call.arguments"), "tool_calls")
    results = messages.where(F.col("call_id").isNotNull()).select("conv_id", "turn", "call_id", "text")

    answered = results.groupBy(*KEY).agg(F.count("*").alias("answers"))
    used = calls.groupBy(*KEY).agg(F.count("*").alias("times"))
    placed = stored(used.join(_depths(calls, task_needs), KEY, "left").join(answered, KEY, "left"), "placed_calls")
    schemas = tools.groupBy("name").agg(F.min("parameters").alias("parameters"))

    call_problem = F.when(F.col("times") > 1, "call id given twice").when(F.col("depth").isNull(), "calls wait for each other").when(F.col("answers").isNull(), "no result")
    result_problem = F.when(F.col("times").isNull(), "no such call").when(F.col("answers") > 1, "several results")
    in_order = [F.coalesce("ready", "turn").alias("turn"), F.coalesce("depth", F.lit(0)).alias("depth")]
    none = F.lit(None).cast("string")
    plain = messages.where(F.col("call_id").isNull() & (F.col("text").isNotNull() | F.col("calls").isNull())).select(
        "conv_id", "turn", F.lit(-1).alias("depth"), F.lit(0).alias("part"), none.alias("call_id"), "role", "text", none.alias("name"), none.alias("arguments"), none.alias("parameters"), none.alias("problem")
    )
    asked = calls.join(placed, KEY).join(schemas, "name", "left").select(
        "conv_id", *in_order, F.lit(1).alias("part"), "call_id", none.alias("role"), none.alias("text"), "name", "arguments", "parameters", call_problem.alias("problem")
    )
    given = results.join(placed, KEY, "left").select(
        "conv_id", *in_order, F.lit(2).alias("part"), "call_id", none.alias("role"), "text", none.alias("name"), none.alias("arguments"), none.alias("parameters"), result_problem.alias("problem")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist([_line(row) for row in batch.to_pylist()], schema)

    longs = [("conv_id", pa.int64()), ("turn", pa.int64()), ("depth", pa.int32()), ("part", pa.int32())]
    schema = pa.schema([*longs, ("call_id", pa.string()), ("problem", pa.string()), ("line", pa.string())])
    return plain.union(asked).union(given).mapInArrow(write, LINES)
