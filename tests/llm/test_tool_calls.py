"""Linking, ordering and checking of tool calls, on made-up transcripts."""

import json
import random

from barlytics.llm.tool_calls import canonical, fault, linked_lines

SCHEMA = '{"type":"object","required":["n"],"properties":{"n":{"type":"integer"}}}'
MESSAGES = "conv_id long, turn long, role string, text string, calls array<struct<id:string,name:string,arguments:string>>, call_id string, name string"


def lines(spark, messages, **options):
    tools = spark.createDataFrame([("add", SCHEMA)], "name string, parameters string")
    out = linked_lines(spark.createDataFrame([(*m, "extra") for m in messages], MESSAGES), tools, **options)
    return out.orderBy("conv_id", "turn", "depth", "call_id", "part").collect()


def test_calls_follow_what_they_use(spark):
    # Made-up transcript: logged in an order in which it cannot have run.
    got = lines(spark, [
        (1, 0, "user", "Add.", None, None),
        (1, 1, "assistant", None, [("c", "add", '{"n":"$result:b"}'), ("b", "add", '{ "n": "$result:a", "m": 1.50}')], None),
        (1, 2, "assistant", None, [("a", "add", '{"n": 1}')], None),
        (1, 3, "tool", "3", None, "c"), (1, 3, "tool", "2", None, "b"), (1, 3, "tool", "1", None, "a"),
    ])
    assert [(r.part, r.call_id) for r in got] == [(0, None), (1, "a"), (2, "a"), (1, "b"), (2, "b"), (1, "c"), (2, "c")]
    assert [r.problem for r in got] == [None] * 7
    assert got[3].line == '{"call":{"arguments":{"m":1.5,"n":"$result:a"},"id":"b","name":"add"},"role":"assistant"}'


def test_order_matches_a_plain_search_of_chains(spark):
    # Made-up transcripts: calls use up to three others, some in circles, and one chain is very long.
    rng = random.Random(9)
    used = {(c, f"{n}"): {f"{rng.randrange(25)}" for _ in range(rng.choice([0, 0, 1, 1, 2, 3])) if c or rng.random() < 0.9} for c in range(4) for n in range(25)}
    used |= {(4, f"{n}"): {f"{m}" for m in (rng.randrange(n), rng.randrange(n))} if n else set() for n in range(25)}
    turns = {key: rng.randrange(50) for key in used}

    def place(key, above=()):
        if key in above:
            return None
        before = [place((key[0], need), (*above, key)) for need in used[key]]
        return None if None in before else (max([turns[key], *(b[0] for b in before)]), max([0, *(b[1] + 1 for b in before)]))

    messages = [(c, turns[c, i], "assistant", None, [(i, "add", json.dumps({"n": 1, "of": [f"$result:{u}" for u in sorted(needs)]}))], None) for (c, i), needs in used.items()]
    expected = {key: place(key) for key in used}
    assert len({value is None for value in expected.values()}) == 2
    for task_needs in (1000, 20):
        got = {(r.conv_id, r.call_id): None if r.problem == "calls wait for each other" else (r.turn, r.depth) for r in lines(spark, messages, task_needs=task_needs)}
        assert got == expected

    chain = [(1, 0, "assistant", None, [(f"{n}", "add", f'{{"n":"$result:{n - 1}"}}')], None) for n in range(500)]
    assert sorted(r.depth for r in lines(spark, chain)) == list(range(500))


def test_problems_are_named(spark):
    got = lines(spark, [
        (2, 0, "assistant", "Text.", [("x", "add", '{"n":"one"}'), ("y", "add", "{n"), ("z", "sub", "{}"), ("q", "add", '{"n":1}')], None),
        (2, 1, "assistant", None, [("r", "add", '{"n":1}'), ("r", "add", '{"n":1}'), ("s", "add", '{"n":"$result:t"}'), ("t", "add", '{"n":"$result:s"}')], None),
        *[(2, 2, "tool", "1", None, i) for i in "xyzrst"], (2, 3, "tool", "1", None, "lost"), (None, 0, "user", "No id.", None, None), (3, None, None, None, None, None),
    ])
    problems = {(r.call_id, r.problem) for r in got if r.part == 1}
    assert problems == {("x", "arguments.n is not of type integer"), ("y", "arguments are not JSON"), ("z", "unknown tool"), ("q", "no result"), ("r", "call id given twice"), ("s", "calls wait for each other"), ("t", "calls wait for each other")}
    assert [r.problem for r in got if r.part == 2 and r.call_id == "lost"] == ["no such call"]
    assert sum(r.part == 0 for r in got) == 2 and all(json.loads(r.line) for r in got)
    assert lines(spark, []) == []


def test_schema_faults():
    schema = {"type": "object", "additionalProperties": False, "properties": {"a": {"type": "array", "items": {"enum": [1, 2]}}, "b": {"type": "number", "maximum": 5}}}
    assert fault({"a": [1, 2], "b": 5}, schema) is None
    assert fault({"a": [1, 3]}, schema) == "arguments.a[1] is not one of the allowed values"
    assert fault({"b": 6}, schema) == "arguments.b is out of range"
    assert fault({"b": True}, schema) == "arguments.b is not of type number"
    assert fault({"c": 1}, schema) == "arguments has an unknown c"
    assert canonical({"b": 1, "a": "é"}) == '{"a":"é","b":1}'


def test_every_keyword_is_checked_or_reported():
    assert fault(None, {"type": ["string", "null"]}) is None
    assert fault(1, {"type": ["string", "null"]}) == "arguments is not of type string or null"
    word = {"$defs": {"word": {"type": "string", "maxLength": 3}}, "properties": {"a": {"$ref": "#/$defs/word"}}}
    assert fault({"a": "abc"}, word) is None and fault({"a": "abcd"}, word) == "arguments.a is too long"
    breaches = [
        ("b", {"pattern": "^a"}), ("", {"minLength": 1}), ([1, 2], {"maxItems": 1}), (True, {"const": 1}), (1, {"anyOf": [{"type": "string"}, {"minimum": 2}]}),
        (1, {"oneOf": [{"minimum": 0}, {"minimum": 1}]}), (1, {"not": {"type": "integer"}}), (1, {"exclusiveMinimum": 1}), (0.35, {"multipleOf": 0.1}),
        ([1, 1], {"uniqueItems": True}), ({"a": 1}, {"additionalProperties": {"type": "string"}}), (1, {"allOf": [{"maximum": 0}]}),
    ]
    assert [schema for value, schema in breaches if fault(value, schema) is None] == []
    assert fault({}, {"properties": {"a": {"contains": {}}}}) == "the schema has an unsupported contains"
    assert fault(1, {"type": "text"}) == "the schema has an unsupported type text"
    assert fault(1, {"$ref": "#"}) == "arguments or the schema is nested too deeply"
    assert fault({}, {"properties": None}) == "the schema has a keyword with a value of the wrong type"
    assert fault(1e300, {"multipleOf": 0.1}) is None
