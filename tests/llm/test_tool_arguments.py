import json
import random

from pyspark.sql import functions as F

from churnlens.llm import tool_calls

# Invented tools whose schemas nest, leave types out or allow several.
SCHEMAS = {
    "book": {
        "type": "object", "required": ["place", "day"], "additionalProperties": False,
        "properties": {
            "place": {"type": "object", "required": ["city"], "additionalProperties": False,
                      "properties": {"city": {"type": "string"}, "it's": {"type": ["integer", "null"]}}},
            "day": {}, "tags": {"type": "array", "items": {"type": "string", "enum": ["a", "b"]}},
        },
    },
    "count": {"properties": {
        "n": {"type": "integer"}, "by": {"enum": [1, "1", None, True, [1, "x"]]}, "x": {"type": ["number", "string"]},
        "rows": {"type": "array", "items": {"type": "array", "items": {"required": ["k"], "properties": {"k": {"type": "integer"}}}}},
    }},
    "free": {},
}


def is_type(value, name):
    number = isinstance(value, (int, float)) and not isinstance(value, bool)
    return {
        "string": isinstance(value, str), "integer": number and value == int(value), "number": number, "null": value is None,
        "boolean": isinstance(value, bool), "array": isinstance(value, list), "object": isinstance(value, dict),
    }[name]


def same(a, b):
    return a == b and isinstance(a, bool) == isinstance(b, bool)


def problems(value, rule, path=""):
    types = rule.get("type", [])
    types = [types] if isinstance(types, str) else types
    if types and not any(is_type(value, t) for t in types):
        yield f"{path}: not {' or '.join(types)}"
    if "enum" in rule and not any(same(value, x) for x in rule["enum"]):
        yield f"{path}: not allowed"
    inner = path + "." if path else ""
    if isinstance(value, dict):
        yield from (f"{inner}{k}: missing" for k in rule.get("required", []) if k not in value)
        for k, v in value.items():
            if k in rule.get("properties", {}):
                yield from problems(v, rule["properties"][k], inner + k)
            elif not rule.get("additionalProperties", True):
                yield f"{inner}{k}: unknown"
    if isinstance(value, list):
        for item in value:
            yield from problems(item, rule.get("items", {}), path + "[]")


def drawn(draw, depth=0):
    """A random JSON value made of the names and values that the schemas speak of."""
    kind = draw.randrange(10 if depth < 4 else 7)
    if kind < 7:
        return draw.choice([1, 1.0, 1.5, 1e300, -3, 12345678901234567890, "1", "a", "b", "c", None, True, False, ""])
    if kind == 7:
        return [drawn(draw, depth + 1) for _ in range(draw.randrange(4))]
    return fields(draw, depth + 1)


def fields(draw, depth=0):
    names = ["place", "day", "tags", "n", "by", "x", "rows", "city", "it's", "k"]
    return {k: drawn(draw, depth) for k in draw.sample(names, draw.randrange(6))}


def test_argument_errors_equal_a_plain_check(spark):
    draw = random.Random(6)
    calls = [(i, name, json.dumps(fields(draw))) for i in range(1500) for name in SCHEMAS]
    calls += [(-1, "book", json.dumps({"place": {"city": "x", "it's": 2.0}, "day": 1, "tags": ["a", "b"]}))]
    calls += [(-2, "count", json.dumps({"by": [1, "x"], "rows": [[{"k": 1}, {"k": 1.5}, {}], [[]], 3]}))]
    table = spark.createDataFrame(calls, "i int, name string, arguments string")
    errors = tool_calls.argument_errors(F.col("name"), F.col("arguments"), SCHEMAS)
    got = {(r["i"], r["name"]): r["errors"] for r in table.select("i", "name", errors.alias("errors")).collect()}
    for i, name, text in calls:
        assert got[i, name] == sorted(set(problems(json.loads(text), SCHEMAS[name]))), text
    assert got[-1, "book"] == [] and len(got[-2, "count"]) == 3
