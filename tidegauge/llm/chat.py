"""Link, order and validate chat logs with tool calls, and serialise them as canonical JSON.

The input has one row per message: ``conv_id``, ``turn``, ``role`` and ``text``. An assistant
message may contain tool calls, and a ``tool`` message contains the result of one call::

    <tool_call>{"id": "b", "name": "add", "arguments": {"x": 1}, "depends_on": ["a"]}</tool_call>
    {"tool_call_id": "b", "content": 2}

Results are hash-joined to their calls by id. The calls in a message are sorted topologically by
dependency, and their results follow the message in that order, regardless of where they were
logged. Only ids and results go through that join, so message text is shuffled only once, when
grouping by conversation. This module uses only built-in Spark functions.

Invalid messages are not dropped. Validation errors are listed in the ``problems`` column:

- ``malformed_call``, ``malformed_result``: invalid JSON, or a missing id or name. The raw text
  stays in the content.
- ``unknown_tool``, or ``invalid_arguments <path>: <keyword>`` for a violation of the tool's schema.
- ``repeated_call_id``, ``repeated_result``: only the first call and result per id are linked.
- ``unanswered_call``, ``orphan_result``: no matching result or call. Orphans keep their position.
- ``unknown_dependency``, ``later_dependency``: the dependency is missing or is in a later turn.
- ``dependency_cycle``: calls in a cycle and their dependents come last, in their original order.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_size,
    array_union,
    arrays_overlap,
    btrim,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    conv,
    explode,
    expr,
    flatten,
    length,
    lit,
    md5,
    pmod,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    unhex,
    when,
)

from tidegauge.llm.frames import (
    sanitise_utf8,
    with_fields,
    with_group_aggregates,
    materialise,
)
from tidegauge.llm.json_schema import find_violations
from tidegauge.session import broadcast_if_small, checkpoint

Tools = Mapping[str, Mapping[str, Any]]

_OPEN, _CLOSE = "<tool_call>", "</tool_call>"
_CALL_JOIN_KEYS = ["conversation", "call_id"]


def link_messages(turns: DataFrame, tools: Tools) -> DataFrame:
    """Return one row per message with conv_id, place, role, json, n_calls and problems.

    ``tools`` maps each tool name to the JSON Schema of its arguments. ``place`` is the sort key
    within a conversation. ``json`` has sorted keys, no whitespace and no null fields.

    Rows that match on all four input columns are treated as one message and produce identical
    output rows. Distinct messages in a turn are ordered by hash, and null turns sort first. Rows
    with a null ``conv_id`` form one conversation. Other columns are ignored.
    """
    messages, call_errors = _resolve_tool_calls(turns, tools)
    message_errors = call_errors.groupBy("place").agg(
        flatten(collect_set("problems")).alias("of_calls")
    )
    problems = sort_array(array_union("problems", coalesce("of_calls", array())))
    return messages.join(message_errors, "place", "left").select(
        "conv_id", "place", "role", "json", "n_calls", problems.alias("problems")
    )


def format_conversations(
    turns: DataFrame, tools: Tools, segment_turns: int = 1024
) -> DataFrame:
    """Serialise conversations as ``{"messages":[...]}``, with n_messages, n_calls and problems.

    To bound task memory, each conversation is split into one row per ``segment_turns`` turn
    numbers, identified by ``first_turn``. A segment with more than ``4 * segment_turns`` messages
    is split by turn instead, and each turn into numbered ``part``s. Sorting the rows by
    ``first_turn`` and ``part`` gives the same order as ``link_messages``. Its other rules also
    apply, except that identical rows are deduplicated.
    """
    if segment_turns < 1:
        raise ValueError("A segment needs at least one turn.")
    max_messages = 4 * segment_turns
    turn = col("place.turn")
    first_turn = turn - pmod(turn, lit(segment_turns))
    segment_key = struct("conv_id", first_turn.alias("turn")).alias("segment")
    turn_key = struct("conv_id", turn.alias("turn")).alias("own_turn")
    messages, call_errors = _resolve_tool_calls(turns, tools)
    turn_counts = checkpoint(messages.groupBy(segment_key, turn_key).count())
    with_segment_size = with_group_aggregates(
        turn_counts, ["segment"], F.sum("count").alias("size")
    )
    turns_to_split = checkpoint(
        with_segment_size.filter(f"size > {max_messages}").select("own_turn", "count")
    )
    # Bucket on the leading bytes of the message hash, so splitting a turn preserves its order.
    hash_prefix = conv(F.hex(substring("place.message", 1, 4)), 16, 10).cast("bigint")
    part = shiftright(hash_prefix * ceil(col("count") / max_messages), 32)
    entry = when(col("n_calls").isNotNull(), struct("place", "json", "n_calls"))
    return (
        messages.unionByName(call_errors, allowMissingColumns=True)
        .select("*", turn_key)
        .join(broadcast_if_small(turns_to_split), "own_turn", "left")
        .groupBy(
            "conv_id",
            when(part.isNull(), first_turn).otherwise(turn).alias("first_turn"),
            coalesce(part, lit(0)).alias("part"),
        )
        .agg(
            sort_array(collect_set(entry)).alias("messages"),
            flatten(collect_set("problems")).alias("problems"),
        )
        .selectExpr(
            "conv_id",
            "first_turn",
            "part",
            """concat('{"messages":[', array_join(messages.json, ','), ']}') AS json""",
            "bigint(size(messages)) AS n_messages",
            "aggregate(messages.n_calls, 0L, (total, more) -> total + more) AS n_calls",
            "sort_array(array_distinct(problems)) AS problems",
        )
    )


def _resolve_tool_calls(turns: DataFrame, tools: Tools) -> tuple[DataFrame, DataFrame]:
    """Return the serialised messages and a DataFrame of call ``problems`` keyed by ``place``."""
    messages = materialise(_parse_turns(turns))
    calls = messages.selectExpr(
        "conversation", "place", "posexplode(calls) AS (slot, call)"
    )
    calls = calls.selectExpr("* EXCEPT (call)", "call.*")
    validated_refs = materialise(
        _validate_call_references(_get_call_references(messages, calls))
    )
    results = validated_refs.filter("kind = 'result'").withColumn("role", lit("tool"))
    all_messages = messages.filter("call_id IS NULL").unionByName(
        results, allowMissingColumns=True
    )
    error_columns = ("conversation.conv_id", "place", "problems")
    invalid_calls = (
        _validate_calls(calls, tools)
        .filter("size(problems) > 0")
        .select(*error_columns)
    )
    return _serialise_messages(all_messages), validated_refs.filter(
        "kind != 'result'"
    ).select(*error_columns).union(invalid_calls)


def _get_call_references(messages: DataFrame, calls: DataFrame) -> DataFrame:
    """Return each ``call_id`` reference with its ``kind``: call, result or need (dependency)."""
    call_refs = calls.selectExpr(
        *_CALL_JOIN_KEYS, "place", "'call' AS kind", "slot", "name"
    )
    result_refs = messages.selectExpr(
        *_CALL_JOIN_KEYS, "place", "'result' AS kind", "content"
    )
    dependencies = calls.withColumn("call_id", explode("needs"))
    dependency_refs = dependencies.selectExpr(
        *_CALL_JOIN_KEYS, "place", "'need' AS kind"
    )
    calls_and_results = call_refs.unionByName(
        result_refs.dropna(subset="call_id"), allowMissingColumns=True
    )
    return calls_and_results.unionByName(dependency_refs, allowMissingColumns=True)


def _validate_call_references(references: DataFrame) -> DataFrame:
    """Return all results and invalid references. A call's first result inherits its ``place``."""
    current_call_sql = "struct(place.turn, place.message, slot, name)"
    first_occurrences = (
        references.filter("kind != 'need'")
        .groupBy(_CALL_JOIN_KEYS)
        .agg(
            expr(f"min({current_call_sql}) FILTER (WHERE kind = 'call') AS call"),
            expr("min(place) FILTER (WHERE kind = 'result')")["message"].alias(
                "result"
            ),
        )
    )
    problems = _get_matching_check_names(
        later_dependency=expr("kind = 'need' AND call.turn > place.turn"),
        orphan_result=expr("kind = 'result' AND call IS NULL"),
        repeated_call_id=expr(f"kind = 'call' AND call != {current_call_sql}"),
        repeated_result=expr("kind = 'result' AND result != place.message"),
        unanswered_call=expr("kind = 'call' AND result IS NULL"),
        unknown_dependency=expr("kind = 'need' AND call IS NULL"),
    )
    matched_call = expr("IF(kind = 'result' AND result = place.message, call, NULL)")
    return (
        references.join(
            checkpoint(first_occurrences).hint("shuffle_hash"), _CALL_JOIN_KEYS, "left"
        )
        .select(
            *_CALL_JOIN_KEYS,
            "kind",
            "content",
            matched_call["name"].alias("name"),
            coalesce(matched_call.dropFields("name"), "place").alias("place"),
            problems.alias("problems"),
        )
        .filter("kind = 'result' OR size(problems) > 0")
    )


def _serialise_messages(messages: DataFrame) -> DataFrame:
    def canonicalise_call(call: Column) -> Column:
        return struct(
            try_parse_json(call["arguments"]).alias("arguments"),
            when(size(call["needs"]) > 0, call["needs"]).alias("depends_on"),
            call["call_id"].alias("id"),
            call["name"].alias("name"),
        )

    n_calls = coalesce(array_size("calls"), lit(0))
    tool_calls = when(n_calls > 0, transform("calls", canonicalise_call)).alias(
        "tool_calls"
    )
    body = struct(
        "content", "name", "role", col("call_id").alias("tool_call_id"), tool_calls
    )
    return messages.select(
        "conversation.conv_id",
        "place",
        "role",
        to_json(body, {"ignoreNullFields": "true"}).alias("json"),
        n_calls.alias("n_calls"),
        "problems",
    )


def _parse_turns(turns: DataFrame) -> DataFrame:
    """Parse each message into ``content`` and its sorted ``calls`` or the ``call_id`` it answers.

    At this stage, ``problems`` contains only parse errors.
    """
    messages = turns.select(
        "conv_id",
        col("turn").cast("bigint"),
        col("role").cast("string"),
        sanitise_utf8().alias("text"),
    )
    role, text = col("role"), col("text")
    fragments = transform(split(text, f"(?={_OPEN})|(?<={_CLOSE})"), _parse_fragment)
    messages = messages.withColumn("message", unhex(md5(to_json(struct("*")))))
    parsed_fields = struct(
        when((role == "assistant") & text.contains(_OPEN), fragments).alias("pieces"),
        when(role == "tool", try_parse_json(text)).alias("result"),
    )
    calls = F.filter("pieces", _is_call)
    plain_text = array_join(
        F.filter("pieces", lambda piece: ~_is_call(piece))["text"], ""
    )
    call_id = try_variant_get("result", "$.tool_call_id", "string")
    result_content = try_variant_get("result", "$.content", "string")
    content = (
        when(call_id.isNotNull(), result_content)
        .when(size(calls) > 0, btrim(plain_text, lit(" \t\r\n")))
        .otherwise(text)
    )
    problems = _get_matching_check_names(
        malformed_call=plain_text.contains(_OPEN),
        malformed_result=(role == "tool") & call_id.isNull(),
    )
    return with_fields(messages, parsed_fields).select(
        struct("conv_id").alias("conversation"),
        struct("turn", "message", lit(-1).alias("slot")).alias("place"),
        "role",
        content.alias("content"),
        _sort_topologically(coalesce(calls, array())).alias("calls"),
        call_id.alias("call_id"),
        problems.alias("problems"),
    )


def _parse_fragment(text: Column) -> Column:
    """Parse a fragment of an assistant message into its text and any tool call fields."""
    payload = text.substr(lit(len(_OPEN) + 1), length(text) - len(_OPEN) - len(_CLOSE))
    call = when(text.startswith(_OPEN) & text.endswith(_CLOSE), try_parse_json(payload))

    def extract_fields(call: Column) -> Column:
        raw_arguments = try_variant_get(call, "$.arguments", "variant")
        # Some logs store the arguments as a JSON-encoded string.
        arguments = coalesce(
            try_parse_json(raw_arguments.try_cast("string")), raw_arguments
        )
        dependencies = coalesce(
            try_variant_get(call, "$.depends_on", "array<string>"),
            array(try_variant_get(call, "$.depends_on", "string")),
        )
        return struct(
            text.alias("text"),
            try_variant_get(call, "$.id", "string").alias("call_id"),
            try_variant_get(call, "$.name", "string").alias("name"),
            coalesce(to_json(arguments), lit("{}")).alias("arguments"),
            sort_array(array_distinct(array_compact(dependencies))).alias("needs"),
        )

    # Bind the parsed call to a lambda variable to avoid re-parsing it for every field.
    return transform(array(call), extract_fields)[0]


def _is_call(piece: Column) -> Column:
    return piece["call_id"].isNotNull() & piece["name"].isNotNull()


def _validate_calls(calls: DataFrame, tools: Tools) -> DataFrame:
    """Add ``problems`` to each call for the checks that do not depend on other messages."""
    calls = with_fields(calls, struct(try_parse_json("arguments").alias("value")))
    violations = lit(["unknown_tool"])
    for name, schema in tools.items():
        argument_errors = transform(
            find_violations(col("value"), schema),
            lambda error: concat(lit("invalid_arguments "), error),
        )
        violations = when(col("name") == name, argument_errors).otherwise(violations)
    problems = concat(
        violations, _get_matching_check_names(dependency_cycle=col("stuck"))
    )
    return with_fields(calls, struct(problems.alias("problems")))


def _sort_topologically(calls: Column) -> Column:
    """Sort calls with Kahn's algorithm, repeatedly emitting those with no pending dependencies."""

    def emit_ready_calls(state: Column, _: Column) -> Column:
        pending = state["waiting"]

        def is_blocked(call: Column) -> Column:
            return arrays_overlap(call["needs"], state["ids"])

        ready = F.filter(pending, lambda call: ~is_blocked(call))
        blocked = F.filter(pending, is_blocked)
        return build_state(concat(state["done"], ready), blocked)

    def build_state(sorted_calls: Column, pending: Column) -> Column:
        pending_ids = pending["call_id"].alias("ids")
        return struct(sorted_calls.alias("done"), pending.alias("waiting"), pending_ids)

    def with_cycle_flag(call_array: Column, has_cycle: bool) -> Column:
        return transform(
            call_array,
            lambda c: c.withField("stuck", lit(has_cycle)).dropFields("text"),
        )

    return aggregate(
        calls,
        build_state(F.slice(calls, 1, 0), calls),
        emit_ready_calls,
        lambda state: concat(
            with_cycle_flag(state["done"], False),
            with_cycle_flag(state["waiting"], True),
        ),
    )


def _get_matching_check_names(**checks: Column) -> Column:
    """Return an array of the names of the checks that evaluate to true."""
    return array_compact(array(*(when(check, name) for name, check in checks.items())))
