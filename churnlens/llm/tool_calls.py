"""Tool calls of chat logs, linked to their results and written as canonical JSON.

Calls and results arrive as separate events, in any order and possibly more than once. They are
joined by identifier, ordered so that every call comes after the call it builds on, checked
against the schemas of the tools and written as JSON with sorted keys and no white space. All of
it runs in built-in functions.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, functions as F

from churnlens.llm.common import stored

#: Names of JSON types, and how the types of parsed values begin.
JSON_TYPES = {
    "string": "STRING", "number": "BIGINT|DECIMAL|DOUBLE|FLOAT", "boolean": "BOOLEAN", "array": "ARRAY", "object": "OBJECT",
    "null": "VOID",
}
KEY = ["conv_id", "call_id"]


def _is_type(value: Column, name: str) -> Column:
    """Whether a parsed value has the JSON type; a number without fraction, such as 1.0, is an integer too."""
    if name != "integer":
        return F.schema_of_variant(value).rlike(f"^({JSON_TYPES[name]})")
    text, number = F.try_variant_get(value, "$", "string"), F.try_variant_get(value, "$", "double")
    whole = text.rlike(r"^-?[0-9]+(\.0*)?$") | (F.schema_of_variant(value).rlike("^(DOUBLE|FLOAT)") & (number == F.rint(number)))
    return _is_type(value, "number") & whole


def _is_one_of(value: Column, allowed: list) -> Column:
    """Whether a parsed value equals one of the ``allowed`` ones; numbers are compared by value."""
    numbers = [float(x) for x in allowed if isinstance(x, (int, float)) and not isinstance(x, bool)]
    texts = [x for x in allowed if isinstance(x, str)]
    others = [json.dumps(x, sort_keys=True, separators=(",", ":"), ensure_ascii=False) for x in allowed if x is None or isinstance(x, (bool, list, dict))]
    return (
        (_is_type(value, "number") & F.try_variant_get(value, "$", "double").isin(numbers))
        | (_is_type(value, "string") & F.try_variant_get(value, "$", "string").isin(texts)) | F.to_json(value).isin(others)
    )


def _problems(value: Column, rule: dict, path: str) -> Column:
    """What is wrong with a parsed value and all that it contains, as an array of texts; a missing value has no problems."""
    name, none = path or "arguments", F.array().cast("array<string>")
    found, lists = [], []
    types = [rule["type"]] if isinstance(rule.get("type"), str) else rule.get("type", [])
    if types:
        fits = F.lit(False)
        for one in types:
            fits = fits | _is_type(value, one)
        found.append(F.when(~fits, f"{name}: not {' or '.join(types)}"))
    if "enum" in rule:
        found.append(F.when(~_is_one_of(value, rule["enum"]), f"{name}: not allowed"))
    inner, known = f"{path}." if path else "", rule.get("properties", {})
    fields = F.when(_is_type(value, "object"), F.try_variant_get(value, "$", "map<string,variant>"))
    for field in rule.get("required", []):
        found.append(F.when(~F.map_contains_key(fields, field), f"{inner}{field}: missing"))
    for field, nested in known.items():
        lists.append(_problems(F.try_element_at(fields, F.lit(field)), nested, inner + field))
    if rule.get("additionalProperties", True) is False:
        more = F.array_except(F.map_keys(fields), F.array(*[F.lit(x) for x in known]).cast("array<string>"))
        lists.append(F.transform(more, lambda field: F.concat(F.lit(inner), field, F.lit(": unknown"))))
    if rule.get("items"):
        items = F.when(_is_type(value, "array"), F.try_variant_get(value, "$", "array<variant>"))
        lists.append(F.flatten(F.transform(items, lambda item: _problems(item, rule["items"], f"{name}[]"))))
    whole = F.concat(F.array_compact(F.array(*found)) if found else none, *[F.coalesce(x, none) for x in lists])
    return F.when(value.isNotNull(), whole).otherwise(none)


def argument_errors(name: Column, arguments: Column, schemas: dict[str, dict]) -> Column:
    """What is wrong with a call's arguments, as a sorted array of short texts; empty if they are valid.

    ``schemas`` has a JSON schema for each tool. Of it and of the schemas inside it, ``type`` (a name or
    a list of names), ``enum``, ``properties``, ``required``, ``items`` and ``additionalProperties: false`` are
    checked; other rules are not. Problems of nested fields are named like ``place.city``, those of items like ``tags[]``.
    """
    value, errors = F.try_parse_json(arguments), F.array(F.lit("unknown tool"))
    for tool, schema in schemas.items():
        errors = F.when(name == tool, F.array_sort(F.array_distinct(_problems(value, schema, "")))).otherwise(errors)
    is_object = F.coalesce(F.schema_of_variant(value).startswith("OBJECT"), F.lit(False))
    return F.when(is_object, F.coalesce(errors, F.array(F.lit("unknown tool")))).otherwise(F.array(F.lit("not a JSON object")))


def call_depths(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, depth): how many calls a call builds on, one after another; null for calls in or behind a circle.

    A parent that isn't among the calls of the conversation counts as none. Each round doubles the
    steps that every call has looked back, so a chain of n calls takes log2(n) rounds.
    """
    known = calls.select(*KEY, "parent_id")
    parents = known.select("conv_id", F.col("call_id").alias("parent_id"), F.lit(True).alias("found"))
    nodes = stored(
        known.join(parents, ["conv_id", "parent_id"], "left")
        .select(*KEY, F.when(F.col("found"), F.col("parent_id")).alias("up"))
        .withColumn("depth", F.col("up").isNotNull().cast("long"))
    )
    steps, longest = 1, nodes.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    while steps <= longest and not nodes.where("up is not null").isEmpty():
        above = nodes.select("conv_id", F.col("call_id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"))
        nodes = stored(
            nodes.join(above, ["conv_id", "up"], "left")
            .select(*KEY, F.col("next").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"))
        )
        steps *= 2
    return nodes.select(*KEY, F.when(F.col("up").isNull(), F.col("depth")).alias("depth"))


def linked_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """Link calls (conv_id, call_id, parent_id, name, arguments) with results (conv_id, call_id, content).

    Returns a row per identifier: conv_id, call_id, depth, status, errors and json. Sorted by
    depth and call_id, the calls of a conversation are in topological order. Repeated events
    with one identifier count once, the least of them. status is the first that holds of:
    ``no call`` (a result alone), ``circular``, ``invalid`` (see errors), ``no result`` and
    ``linked``. json has arguments, call_id, name and result, as far as they are known;
    arguments that aren't JSON are left out. Events without conv_id or call_id can't be linked and
    are left out.
    """
    named = "conv_id is not null and call_id is not null"
    event = F.struct("name", "arguments", "parent_id")
    once = stored(calls.where(named).groupBy(*KEY).agg(F.min(event).alias("event")).select(*KEY, "event.*"))
    answers = results.where(named).groupBy(*KEY).agg(
        F.min("content").alias("result"), F.lit(True).alias("answered")
    )
    joined = once.withColumn("called", F.lit(True)).join(call_depths(once), KEY).join(answers.hint("shuffle_hash"), KEY, "full_outer")
    errors = F.when(F.col("called"), argument_errors(F.col("name"), F.col("arguments"), schemas))
    status = (
        F.when(F.col("called").isNull(), "no call").when(F.col("depth").isNull(), "circular")
        .when(F.size("errors") > 0, "invalid").when(F.col("answered").isNull(), "no result").otherwise("linked")
    )
    whole = F.struct(F.try_parse_json("arguments").alias("arguments"), F.col("call_id"), F.col("name"), F.col("result"))
    return joined.withColumn("errors", errors).select(*KEY, "depth", status.alias("status"), "errors", F.to_json(whole).alias("json"))
