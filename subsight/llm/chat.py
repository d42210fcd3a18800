"""Convert conversation logs with tool calls into ordered, validated, canonical JSON messages.

Logs store tool results in arrival order. Training data needs each result right after its call, and
each call after its dependencies. Calls and results are linked by a hash join on the call id. Calls
are only collected per message, so conversations can be arbitrarily long. Linking and ordering use
only the keys; texts and arguments are shuffled once, at the end.
"""

from collections.abc import Mapping
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subsight.llm.columns import fingerprint
from subsight.llm.tool_calls import Schema, canonical_json, check_schema, prepare_calls
from subsight.operators.core.joins import null_safe_join
from subsight.operators.core.scan import ChunkedTimeline, running_sum
from subsight.session import enable_skew_join_optimization
from subsight.sources.scratch import keep, materialize, scratch_scope

_OPTIONAL_COLUMNS = {
    "tool_calls": "array<struct<id: string, name: string, arguments: string>>",
    "tool_call_id": "string",
}
_CALL_KEYS = ["conv_id", "call_id"]
_MESSAGE_KEYS = ["conv_id", "message"]


def format_conversations(messages: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """Order, validate and serialize the messages of each conversation.

    Returns one row per message with ``conv_id``, a zero-based ``position``, ``turn``, ``role``,
    ``json`` and ``errors``.

    ``messages`` requires ``conv_id``, ``turn``, ``role`` and ``text``. Optional columns are
    ``tool_calls``, an array of ``id``, ``name`` and JSON ``arguments``, and ``tool_call_id``, which
    marks a message without calls as a tool result. ``tools`` maps each tool name to the JSON Schema
    of its arguments.

    Invalid messages are kept and flagged in ``errors``. The error codes for calls are
    ``unknown_tool``, ``malformed_arguments`` (kept as a string), ``invalid_arguments``,
    ``missing_id``, ``duplicate_id``, ``missing_result``, ``dependency_cycle`` and
    ``unmet_dependency`` (the required call was not made in an earlier turn). A result flagged as
    ``orphan_result`` or ``duplicate_result`` stays at its original turn.

    Input rows are deduplicated. A null conversation id is treated as a regular id, null turns sort
    first, and ties within a turn are broken by a hash. Null roles and texts become JSON nulls,
    missing arguments become an empty object, and texts are never truncated. Empty input produces an
    empty result.
    """
    for schema in tools.values():
        check_schema(schema)
    enable_skew_join_optimization(messages.sparkSession)
    keyed = _add_message_key(messages)
    with scratch_scope(messages.sparkSession):
        keys = materialize(
            keyed.select(*_MESSAGE_KEYS, "call_id").distinct(), "messages"
        )
        calls = keep(materialize(_validate_tool_calls(keyed, tools), "calls"))
        links = keep(materialize(_link_calls_to_results(calls, keys), "links"))
        sort_keys = materialize(_add_sort_keys(keys, links), "placed")
        timeline = ChunkedTimeline.of(sort_keys, ["conv_id"], ["follows", "rank"])
        ordered = timeline.scan({"earlier": running_sum(F.lit(1))})
        ordered = keep(
            materialize(ordered.select(*_MESSAGE_KEYS, "earlier", "errors"), "ordered")
        )

    return _assemble_messages(
        keyed.drop("tool_calls"),
        calls.select(
            *_MESSAGE_KEYS, F.struct("rank", "json").alias("ranked_call"), "errors"
        ),
        _find_link_errors(calls, links),
        ordered,
    )


def _add_message_key(messages: DataFrame) -> DataFrame:
    """Normalize the input columns and add ``message``, a key that sorts by turn."""
    missing = _OPTIONAL_COLUMNS.keys() - set(messages.columns)
    df = messages.withColumns(
        {n: F.lit(None).cast(_OPTIONAL_COLUMNS[n]) for n in missing}
    )
    calls = F.transform(
        F.array_compact("tool_calls"),
        lambda call: F.struct(
            *[call[name].alias(name) for name in ("id", "name", "arguments")]
        ),
    )
    content = F.to_json(F.struct("role", "text", "tool_calls", "tool_call_id"))
    return df.withColumn("tool_calls", F.when(F.size(calls) > 0, calls)).select(
        "conv_id",
        F.struct("turn", fingerprint(content).alias("digest")).alias("message"),
        "role",
        "text",
        "tool_calls",
        F.when(F.col("tool_calls").isNull(), F.col("tool_call_id")).alias("call_id"),
    )


def _validate_tool_calls(messages: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """Validate calls and return one row per call, with its topological ``rank`` in its message."""

    @F.arrow_udf(
        "array<struct<call_id: string, json: string, needs: array<string>, errors: array<string>>>"
    )
    def prepare(batch: pa.Array) -> pa.Array:
        string = pa.string()
        strings = pa.list_(pa.string())
        dtype = pa.struct(
            {"call_id": string, "json": string, "needs": strings, "errors": strings}
        )
        return pa.array(
            [prepare_calls(row, tools) for row in batch.to_pylist()], pa.list_(dtype)
        )

    return (
        messages.filter(F.col("tool_calls").isNotNull())
        .select(
            *_MESSAGE_KEYS, F.posexplode(prepare("tool_calls")).alias("rank", "call")
        )
        .select(*_MESSAGE_KEYS, "rank", "call.*")
    )


def _link_calls_to_results(calls: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the first ``call`` and the first ``result``, if any, for each call id."""
    has_id = F.col("call_id").isNotNull()
    first_call = F.min(F.struct("message", "rank")).alias("call")
    results = (
        messages.filter(has_id)
        .groupBy(*_CALL_KEYS)
        .agg(F.min("message").alias("result"))
    )
    unique_calls = calls.filter(has_id).groupBy(*_CALL_KEYS).agg(first_call)
    return null_safe_join(
        unique_calls, results.hint("shuffle_hash"), _CALL_KEYS, "left"
    )


def _add_sort_keys(messages: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``follows`` and ``rank`` to sort linked results after their calls, in call order."""
    is_linked = F.col("result") == F.col("message")
    is_orphan = F.col("call_id").isNotNull() & F.col("call").isNull()
    error = F.when(is_orphan, "orphan_result").when(~is_linked, "duplicate_result")
    return null_safe_join(messages, links, _CALL_KEYS, "left").select(
        *_MESSAGE_KEYS,
        F.when(is_linked, F.col("call.message"))
        .otherwise(F.col("message"))
        .alias("follows"),
        F.when(is_linked, F.col("call.rank")).otherwise(-1).alias("rank"),
        F.array(error).alias("errors"),
    )


def _find_link_errors(calls: DataFrame, links: DataFrame) -> DataFrame:
    """Return a row with ``errors`` for each unlinked call or unmet dependency."""
    error = (
        F.when(F.col("call_id").isNull(), "missing_id")
        .when(F.col("call") != F.struct("message", "rank"), "duplicate_id")
        .when(F.col("result").isNull(), "missing_result")
    )
    unlinked = (
        null_safe_join(calls, links, _CALL_KEYS, "left")
        .filter(error.isNotNull())
        .select(*_MESSAGE_KEYS, F.array(error).alias("errors"))
    )
    dependencies = calls.select(*_MESSAGE_KEYS, F.explode("needs").alias("call_id"))
    is_met = F.coalesce(
        F.col("call.message.turn") < F.col("message.turn"), F.lit(False)
    )
    unmet = (
        null_safe_join(dependencies, links, _CALL_KEYS, "left")
        .filter(~is_met)
        .select(*_MESSAGE_KEYS, F.lit(["unmet_dependency"]).alias("errors"))
    )
    return unlinked.unionByName(unmet)


def _assemble_messages(*dfs: DataFrame) -> DataFrame:
    """Union the inputs, aggregate to one deduplicated row per message, and serialize to JSON."""
    sorted_calls = F.sort_array(F.collect_set("ranked_call"))["json"]
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
        .groupBy(*_MESSAGE_KEYS)
        .agg(
            *[
                F.max(name).alias(name)
                for name in ("earlier", "role", "text", "call_id")
            ],
            F.when(F.count("ranked_call") > 0, F.array_join(sorted_calls, ",")).alias(
                "calls_json"
            ),
            F.array_compact(F.flatten(F.collect_set("errors"))).alias("errors"),
        )
        .select(
            "conv_id",
            F.coalesce("earlier", F.lit(0)).alias("position"),
            "message.turn",
            "role",
            _serialize_messages("role", "text", "call_id", "calls_json").alias("json"),
            F.array_sort(F.array_distinct("errors")).alias("errors"),
        )
    )


def _serialize_messages(*columns: str) -> Column:
    @F.arrow_udf("string")
    def serialize(
        role: pa.Array, text: pa.Array, call_id: pa.Array, calls: pa.Array
    ) -> pa.Array:
        fields = (column.to_pylist() for column in (role, text, call_id, calls))
        return pa.array(map(_message_to_json, *fields), pa.string())

    return serialize(*columns)


def _message_to_json(
    role: str | None, text: str | None, call_id: str | None, calls: str | None
) -> str:
    fields = {"content": canonical_json(text), "role": canonical_json(role)}
    if call_id is not None:
        fields["tool_call_id"] = canonical_json(call_id)
    if calls is not None:
        fields["tool_calls"] = f"[{calls}]"
    return (
        "{"
        + ",".join(f'"{name}":{value}' for name, value in sorted(fields.items()))
        + "}"
    )
