"""Link, order, validate and canonicalise tool-calling chats for training.

Calls and results are deduplicated to one row per id, then hash-joined on conversation and call id.
Each message receives only the links it references. No step collects a whole conversation, so
conversations may have any number of messages.
"""

import heapq
import json
from collections.abc import Iterator, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from vitalstream.llm.columns import NULL_ID_RANK, PassthroughColumns
from vitalstream.llm.json_values import (
    Schema,
    canonical,
    check_schema,
    parse,
    iter_violations,
)
from vitalstream.llm.staging import materialize
from vitalstream.session import register_pickle_by_value

TOOL_CALLS_TYPE = "ARRAY<STRUCT<id: STRING, name: STRING, arguments: STRING, depends_on: ARRAY<STRING>>>"

# Tool schemas are broadcast, so their combined size is capped.
MAX_SCHEMA_BYTES = 32 << 20

_CONTENT_COLUMNS = ("role", "text", "tool_calls", "tool_call_id")
_STRING_LIST_TYPE = pa.list_(pa.string())
_ADDED_COLUMNS = {
    "json": pa.string(),
    "call_order": _STRING_LIST_TYPE,
    "problems": _STRING_LIST_TYPE,
}


def format_tool_chats(messages: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """Add each message's canonical ``json``, its ``call_order`` and its ``problems``.

    A message has ``conv_id``, an integer ``turn``, ``role`` and ``text``. It may contain
    ``tool_calls`` (see ``TOOL_CALLS_TYPE``) or be the result of the call ``tool_call_id``.
    ``tools`` maps each tool name to the JSON Schema for its arguments.

    ``json`` is an array of messages; concatenating these arrays in turn order gives the full
    conversation. A message's calls are sorted topologically, with ties in input order, and their
    results are inlined after it in the same order. An inlined result's own row has an empty array.
    No rows are dropped: each validation error adds ``"<call id>: <error>"`` to ``problems``.

    When calls or results share an id, the earliest by turn and then by message hash is used. Later
    ones are flagged ``duplicate_id`` or ``duplicate_result``. Calls in or downstream of a ``cycle``
    come last. Null call ids never match, null turns sort last, and rows with a null ``conv_id``
    form one conversation. Null arguments become ``{}``, null calls are skipped, and other nulls
    are preserved. Texts may be empty or of any length. Duplicate rows get identical results, and
    empty input produces empty output.
    """
    for schema in tools.values():
        check_schema(schema)
    schemas_json = json.dumps(dict(tools))
    if len(schemas_json) > MAX_SCHEMA_BYTES:
        raise ValueError(
            f"The tools' schemas take more than {MAX_SCHEMA_BYTES:,} bytes"
        )
    register_pickle_by_value()
    broadcast_schemas = messages.sparkSession.sparkContext.broadcast(
        parse(schemas_json)
    )

    @arrow_udf("json STRING, call_order ARRAY<STRING>, problems ARRAY<STRING>")
    def render(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for rows in batches:
            for start in range(0, len(rows), 1_000):
                chunk = rows[start : start + 1_000].to_pylist()
                yield pa.array(
                    [_render_message(row, broadcast_schemas.value) for row in chunk],
                    pa.struct(_ADDED_COLUMNS),
                )

    passthrough = PassthroughColumns(messages, "conv_id", "turn", *_CONTENT_COLUMNS)
    turn = coalesce(col("turn").cast("long"), lit(NULL_ID_RANK)).alias("turn")
    message_key = struct(
        turn, xxhash64(to_json(struct(*_CONTENT_COLUMNS))).alias("tag")
    )
    # Wrap the id in a struct to make the join key null-safe.
    keyed = passthrough.rows.withColumns(
        {"conversation": struct("conv_id"), "place": message_key}
    )
    linked = keyed.join(
        materialize(_links_by_message(keyed)), ["conversation", "place"], "left"
    )
    rendered = linked.withColumn(
        "rendered", render(struct("place", *_CONTENT_COLUMNS, "links"))
    )
    return passthrough.restore(rendered.select("*", "rendered.*"), *_ADDED_COLUMNS)


def _links_by_message(messages: DataFrame) -> DataFrame:
    """Look up the first call and first result for each call id that a message references."""
    join_keys = ["conversation", "id"]
    calls = messages.select(
        "conversation", "place", explode("tool_calls.id").alias("id")
    )
    first_calls = calls.groupBy(join_keys).agg(F.min("place").alias("called_at"))
    results = messages.withColumnRenamed("tool_call_id", "id").filter("id IS NOT NULL")
    first_results = results.groupBy(join_keys).agg(
        F.min(struct("place", "text")).alias("result")
    )
    # Materialize because Spark only splits a skewed join key if neither side is an aggregation.
    links = materialize(
        first_calls.join(first_results.hint("shuffle_hash"), join_keys, "left")
    )

    dependency_ids = flatten(array_compact("tool_calls.depends_on"))
    referenced_ids = flatten(
        array_compact(array("tool_calls.id", dependency_ids, array("tool_call_id")))
    )
    # Only the calling message needs a result's text.
    text = when(col("place") == col("called_at"), col("result.text")).alias("text")
    link = struct("id", "called_at", col("result.place").alias("answered_at"), text)
    return (
        messages.select(
            "conversation", "place", explode(array_distinct(referenced_ids)).alias("id")
        )
        .join(links, join_keys)
        .groupBy("conversation", "place")
        .agg(collect_set(link).alias("links"))
    )


def _render_message(
    row: dict[str, Any], tools: Mapping[str, Schema]
) -> tuple[str, list[str], list[str]]:
    links = {link["id"]: link for link in row["links"] or ()}
    calls = [call for call in row["tool_calls"] or () if call is not None]
    first_indices = {call["id"]: i for i, call in reversed(list(enumerate(calls)))}
    index_by_id = {
        call_id: i for call_id, i in first_indices.items() if call_id is not None
    }
    order = _topological_order(calls, index_by_id)
    blocked_by_cycle = sorted(set(range(len(calls))) - set(order))
    problems = [(calls[i]["id"], "cycle") for i in blocked_by_cycle]

    message = {"role": row["role"], "content": row["text"]}
    results = []
    for i in order + blocked_by_cycle:
        call, link = calls[i], links.get(calls[i]["id"])
        arguments, errors = _validate_arguments(call, tools)
        for dep_id in call["depends_on"] or ():
            called_earlier = (
                dep_id in links
                and links[dep_id]["called_at"]["turn"] < row["place"]["turn"]
            )
            if dep_id not in index_by_id and not called_earlier:
                errors.append(f"unknown_dependency {dep_id}")
        if link is None:
            errors.append("missing_id")
        elif link["called_at"] != row["place"] or index_by_id[call["id"]] != i:
            errors.append("duplicate_id")
        elif link["answered_at"] is None:
            errors.append("missing_result")
        else:
            results.append(
                {"role": "tool", "tool_call_id": call["id"], "content": link["text"]}
            )
            if link["answered_at"]["turn"] < row["place"]["turn"]:
                errors.append("result_before_call")
        rendered_call = {"id": call["id"], "name": call["name"], "arguments": arguments}
        message.setdefault("tool_calls", []).append(rendered_call)
        problems += [(call["id"], error) for error in errors]

    output_messages = [message, *results]
    if (tool_call_id := row["tool_call_id"]) is not None:
        message["tool_call_id"] = tool_call_id
        if tool_call_id not in links:
            problems.append((tool_call_id, "orphan_result"))
        elif links[tool_call_id]["answered_at"] != row["place"]:
            problems.append((tool_call_id, "duplicate_result"))
        elif not calls:
            output_messages = []
    call_order = [calls[i]["id"] for i in order + blocked_by_cycle]
    return (
        canonical(output_messages),
        call_order,
        [f"{call_id or ''}: {error}" for call_id, error in problems],
    )


def _topological_order(calls: list[dict], index_by_id: Mapping[str, int]) -> list[int]:
    """Sort call indices topologically, with ties in input order. Omit calls blocked by a cycle."""
    dependencies = [
        {
            index_by_id[dep_id]
            for dep_id in call["depends_on"] or ()
            if dep_id in index_by_id
        }
        for call in calls
    ]
    dependents: list[list[int]] = [[] for _ in calls]
    for i, deps in enumerate(dependencies):
        for dep_index in deps:
            dependents[dep_index].append(i)
    ready = [i for i, deps in enumerate(dependencies) if not deps]
    order = []
    while ready:
        order.append(heapq.heappop(ready))
        for i in dependents[order[-1]]:
            dependencies[i].remove(order[-1])
            if not dependencies[i]:
                heapq.heappush(ready, i)
    return order


def _validate_arguments(
    call: dict, tools: Mapping[str, Schema]
) -> tuple[Any, list[str]]:
    """Return a call's parsed arguments (raw if parsing fails) and any validation errors."""
    errors = [] if call["name"] in tools else ["unknown_tool"]
    try:
        arguments = {} if call["arguments"] is None else parse(call["arguments"])
    except ValueError:
        return call["arguments"], [*errors, "unreadable_arguments"]
    violations = iter_violations(arguments, tools.get(call["name"], True))
    return arguments, [
        *errors,
        *(f"invalid_arguments {violation}" for violation in violations),
    ]
