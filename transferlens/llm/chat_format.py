"""Format conversations with tool calls as canonical JSON, using only DataFrame operations.

Each message is identified by ``place``, a sort key that gives the conversation order. Linking calls and
splitting long conversations use these keys instead of the message text, so the text is shuffled only
once, directly to its output part.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_position,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    flatten,
    inline,
    isnull,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_parse_json,
    when,
    xxhash64,
)

from transferlens.llm.corpus import store
from transferlens.llm.expressions import any_of, let, record
from transferlens.llm.json_schema import canonical_json, conforms_to_schema
from transferlens.scaling.joins import join_lookup, broadcast_snapshot_if_small
from transferlens.scaling.ordering import with_running_total

MESSAGE_TYPES = {
    "turn": "long",
    "role": "string",
    "text": "string",
    "tool_calls": "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>",
    "tool_call_id": "string",
}

# Tie-break order for messages with the same turn. Unlisted roles sort first.
ROLE_ORDER = ("system", "user", "assistant", "tool")

MESSAGES_PER_PART = 1000

MESSAGE_KEY = ["conv_id", "place"]
PART_KEY = ["conv_id", "part"]
CALL_KEY = ["conv_id", "id"]


def format_chats(
    messages_df: DataFrame,
    tools: Mapping[str, Mapping],
    part_messages: int = MESSAGES_PER_PART,
) -> DataFrame:
    """Link tool calls to their results, order and validate them, and serialize each conversation as JSON.

    ``messages_df`` has ``conv_id`` and the columns in ``MESSAGE_TYPES``; missing ones are treated as null.
    A tool result has the role "tool" and its call's id in ``tool_call_id``. ``tools`` maps each tool name
    to the JSON Schema of its arguments. Messages are ordered by turn, calls within a message come after
    their dependencies, and results are moved directly after the calling message, in call order.

    Returns ``conv_id``, ``part``, ``json``, ``n_messages``, ``n_calls`` and ``problems``. The JSON is compact
    and has sorted keys, including inside arguments. Null message and call fields are omitted. Conversations
    are split into parts of ``part_messages`` input messages, and a result always stays with its call.
    Invalid records are kept and reported in ``problems``, with the call ``id`` and one of these as ``kind``:

    - unknown_tool, malformed_arguments (kept as ``raw_arguments``), invalid_arguments;
    - missing_id, duplicate_id (the first call with an id gets the first result), missing_result;
    - unmet_dependency (on a call that is missing or in a later message), cyclic_dependency;
    - orphan_result (the result keeps its original position).

    Identical rows are deduplicated. Rows with a null ``conv_id`` form one conversation, null turns sort
    last, and ties are broken by ``ROLE_ORDER`` and then by a content hash. Other columns are ignored, and
    empty input produces empty output.
    """
    positioned_df = _assign_positions(messages_df)
    calls_df = store(_validate_tool_calls(_link_tool_calls(positioned_df), tools)).rows
    entries_df = _serialize_messages(
        _join_messages_with_calls(
            positioned_df,
            calls_df,
            _assign_overflow_parts(positioned_df, calls_df, part_messages),
        )
    )
    parts_df = entries_df.groupBy(*PART_KEY).agg(
        expr(
            "sort_array(collect_list(struct(place, rank, json, tools, problems))) AS entries"
        )
    )
    called_tools = flatten("entries.tools")
    tool_definitions = (
        when(
            array_contains(called_tools, name),
            canonical_json({"name": name, "parameters": tools[name]}),
        )
        for name in sorted(tools)
    )
    chat_json = _json_object(
        messages=_json_array(col("entries.json")),
        tools=_json_array(array(*tool_definitions)),
    )
    return parts_df.select(
        "conv_id",
        "part",
        chat_json.alias("json"),
        size("entries").alias("n_messages"),
        size(called_tools).alias("n_calls"),
        flatten("entries.problems").alias("problems"),
    )


def _assign_positions(messages_df: DataFrame) -> DataFrame:
    """Cast messages to ``MESSAGE_TYPES`` and add the ``place`` sort key. Identical rows get the same key."""
    typed_cols = (
        (col(name) if name in messages_df.columns else lit(None))
        .cast(data_type)
        .alias(name)
        for name, data_type in MESSAGE_TYPES.items()
    )
    sort_key = record(
        is_unnumbered=isnull("turn"),
        turn=coalesce("turn", lit(0)),
        role=array_position(lit(list(ROLE_ORDER)), coalesce("role", lit(""))),
        digest=xxhash64(to_json(struct(*MESSAGE_TYPES))),
    )
    return messages_df.select("conv_id", *typed_cols).withColumn("place", sort_key)


def _link_tool_calls(positioned_df: DataFrame) -> DataFrame:
    """Return one row per call, with its ``rank`` in the message and the sort key of the first ``result`` for its id."""
    call_messages_df = (
        positioned_df.where("size(tool_calls) > 0")
        .select(*MESSAGE_KEY, "tool_calls")
        .distinct()
    )
    ranked_df = call_messages_df.select(
        *MESSAGE_KEY, inline(_topological_sort(col("tool_calls")))
    )
    calls_df = store(ranked_df.select(*MESSAGE_KEY, "rank", "is_cyclic", "call.*")).rows
    first_calls_df = (
        calls_df.where("id IS NOT NULL")
        .groupBy(*CALL_KEY)
        .agg(expr("min(struct(place, rank)) AS first"))
    )
    results_df = positioned_df.where(
        "role = 'tool' AND tool_call_id IS NOT NULL"
    ).withColumnRenamed("tool_call_id", "id")
    first_results_df = results_df.groupBy(*CALL_KEY).agg(F.min("place").alias("result"))
    dependencies_df = calls_df.selectExpr(
        *MESSAGE_KEY, "rank", "explode(array_compact(depends_on)) AS id"
    )
    unmet_df = (
        join_lookup(
            dependencies_df, first_calls_df.hint("shuffle_hash"), CALL_KEY, "left"
        )
        .where("first IS NULL OR first.place > place")
        .selectExpr(*MESSAGE_KEY, "rank", "true AS is_unmet")
        .distinct()
    )
    linked_df = join_lookup(
        calls_df,
        broadcast_snapshot_if_small(store(unmet_df)),
        [*MESSAGE_KEY, "rank"],
        "left",
    )
    for lookup_df in (first_calls_df, first_results_df):
        linked_df = join_lookup(
            linked_df, lookup_df.hint("shuffle_hash"), CALL_KEY, "left"
        )
    return linked_df.withColumn("is_first", expr("first = struct(place, rank)"))


def _validate_tool_calls(
    calls_df: DataFrame, tools: Mapping[str, Mapping]
) -> DataFrame:
    """Add ``json`` and ``problems`` to each linked call. Only the first call with a given id keeps its ``result``."""
    name = col("name")
    parsed_args = col("parsed")
    is_first = col("is_first")
    error_conditions = {
        "unknown_tool": ~name.isin(*tools).eqNullSafe(True),
        "malformed_arguments": parsed_args.isNull(),
        "invalid_arguments": any_of(
            (name == tool) & ~conforms_to_schema(parsed_args, schema)
            for tool, schema in tools.items()
        ),
        "missing_id": isnull("id"),
        "duplicate_id": ~is_first,
        "missing_result": is_first & isnull("result"),
        "unmet_dependency": col("is_unmet"),
        "cyclic_dependency": col("is_cyclic"),
    }
    dependency_ids = sort_array(array_distinct(array_compact("depends_on")))
    call_json = _json_object(
        arguments=to_json(parsed_args),
        depends_on=when(size(dependency_ids) > 0, to_json(dependency_ids)),
        id=_json_value("id"),
        name=_json_value("name"),
        raw_arguments=when(parsed_args.isNull(), _json_value("arguments")),
    )
    return calls_df.withColumn("parsed", try_parse_json("arguments")).select(
        *MESSAGE_KEY,
        "rank",
        "name",
        when(is_first, col("result")).alias("result"),
        call_json.alias("json"),
        _build_error_array(col("id"), error_conditions).alias("problems"),
    )


def _assign_overflow_parts(
    positioned_df: DataFrame, calls_df: DataFrame, part_messages: int
) -> DataFrame:
    """Return the ``part`` of each message outside the first part, without loading a whole conversation in one task."""
    long_convs_df = (
        positioned_df.groupBy("conv_id")
        .count()
        .where(col("count") > part_messages)
        .select("conv_id")
    )
    message_keys_df = (
        join_lookup(
            positioned_df,
            broadcast_snapshot_if_small(store(long_convs_df)),
            ["conv_id"],
        )
        .select(*MESSAGE_KEY)
        .distinct()
    )
    numbered_df = with_running_total(message_keys_df, ["conv_id"], ["place"], lit(1))
    turn_parts = store(
        numbered_df.selectExpr(
            *MESSAGE_KEY, f"(running - 1) DIV {part_messages} AS part"
        )
    )
    matched_calls_df = join_lookup(
        calls_df.where("result IS NOT NULL"),
        broadcast_snapshot_if_small(turn_parts),
        MESSAGE_KEY,
    )
    result_parts_df = matched_calls_df.selectExpr(
        "conv_id", "result AS place", "part AS part_of_call"
    )
    parts_df = join_lookup(
        turn_parts.rows, result_parts_df, MESSAGE_KEY, "left"
    ).selectExpr(*MESSAGE_KEY, "coalesce(part_of_call, part) AS part")
    return broadcast_snapshot_if_small(store(parts_df.where("part > 0"), [turn_parts]))


def _join_messages_with_calls(
    positioned_df: DataFrame, calls_df: DataFrame, overflow_parts_df: DataFrame
) -> DataFrame:
    """Deduplicate messages, partition them by part, and attach their ``calls`` and the call each result ``follows``."""
    message_structs_df = positioned_df.selectExpr(
        *MESSAGE_KEY, "struct(role, text, tool_call_id) AS message"
    )
    call_structs_df = calls_df.selectExpr(
        *MESSAGE_KEY, "struct(rank, name, json, problems) AS call"
    )
    result_links_df = calls_df.dropna(subset="result").selectExpr(
        "conv_id", "result AS place", "struct(place, rank) AS follows"
    )
    combined_df = message_structs_df.unionByName(
        call_structs_df, allowMissingColumns=True
    ).unionByName(result_links_df, allowMissingColumns=True)
    # collect_set deduplicates map-side, so even heavily duplicated rows do not inflate the shuffle.
    grouped_df = (
        join_lookup(combined_df, overflow_parts_df, MESSAGE_KEY, "left")
        .fillna({"part": 0})
        .groupBy(*PART_KEY)
        .agg(expr("collect_set(struct(place, message, call, follows)) AS facts"))
    )
    return (
        grouped_df.select(*PART_KEY, inline("facts"))
        .groupBy(*PART_KEY, "place")
        .agg(
            collect_list("message").alias("messages"),
            sort_array(collect_list("call")).alias("calls"),
            F.max("follows").alias("follows"),
        )
        .select(*PART_KEY, "place", "calls", "follows", inline("messages"))
    )


def _serialize_messages(joined_df: DataFrame) -> DataFrame:
    """Serialize each message to ``json``, with sort keys ``place`` and ``rank``. A linked result uses its call's keys."""
    message_json = _json_object(
        content=_json_value("text"),
        role=_json_value("role"),
        tool_call_id=_json_value("tool_call_id"),
        tool_calls=when(size("calls") > 0, _json_array(col("calls.json"))),
    )
    result_errors = _build_error_array(
        col("tool_call_id"),
        {"orphan_result": expr("role = 'tool' AND follows IS NULL")},
    )
    return joined_df.select(
        *PART_KEY,
        coalesce("follows.place", "place").alias("place"),
        coalesce("follows.rank", lit(0)).alias("rank"),
        message_json.alias("json"),
        col("calls.name").alias("tools"),
        concat(flatten("calls.problems"), result_errors).alias("problems"),
    )


def _build_error_array(
    call_id: Column, error_conditions: Mapping[str, Column]
) -> Column:
    errors = (
        when(condition, record(id=call_id, kind=lit(kind)))
        for kind, condition in error_conditions.items()
    )
    return array_compact(array(*errors))


def _topological_sort(calls: Column) -> Column:
    """Sort a non-empty array of calls by dependency into structs of ``call``, 1-based ``rank`` and ``is_cyclic``.

    Each iteration emits, in input order, all calls with no pending dependencies (Kahn, "Topological
    Sorting of Large Networks", 1962). Calls in or downstream of a cycle are flagged and sorted last.
    """

    def step(state: Column, _: Column) -> Column:
        def find_ready(ids: Column) -> Column:
            return F.filter(
                state.waiting,
                lambda index: ~arrays_overlap(calls[index].depends_on, ids).eqNullSafe(
                    True
                ),
            )

        def mark_done(ready: Column) -> Column:
            pending = array_except(state.waiting, ready)
            return record(
                done=concat(state.done, ready), waiting=pending, stuck=size(ready) == 0
            )

        pending_ids = transform(state.waiting, lambda index: calls[index].id)
        return when(state.stuck, state).otherwise(
            let(let(pending_ids, find_ready), mark_done)
        )

    def assign_ranks(state: Column) -> Column:
        order = concat(state.done, state.waiting)
        return transform(
            order,
            lambda index, i: record(
                call=calls[index], rank=i + 1, is_cyclic=i >= size(state.done)
            ),
        )

    indices = sequence(lit(0), size(calls) - 1)
    initial_state = record(
        done=array().cast("array<int>"), waiting=indices, stuck=lit(False)
    )
    return aggregate(indices, initial_state, step, assign_ranks)


def _json_value(column: str) -> Column:
    return to_json(col(column).cast("variant"))


def _json_array(items: Column) -> Column:
    return concat(lit("["), array_join(items, ","), lit("]"))


def _json_object(**members: Column) -> Column:
    """Build a JSON object from already serialized values, sorting keys and omitting nulls."""
    pairs = (concat(lit(f'"{name}":'), members[name]) for name in sorted(members))
    return concat(lit("{"), concat_ws(",", *pairs), lit("}"))
