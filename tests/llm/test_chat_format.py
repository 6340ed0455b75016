import json

import pytest
from pyspark.sql.functions import col, parse_json

from tests.comparison import get_final_plan
from tests.llm.samples import table, with_conflicting_columns
from transferlens.llm.chat_format import MESSAGE_TYPES, format_chats
from transferlens.llm.json_schema import canonical_json, conforms_to_schema

# The tools and chat turns in this file are synthetic test data.
TOOLS = {
    "weather": {
        "type": "object",
        "properties": {"city": {"type": "string"}},
        "required": ["city"],
    },
    "note": {"description": "Takes anything; it's ${free} \\ form"},
}
SCHEMA = "conv_id long, " + ", ".join(
    f"{name} {data_type}" for name, data_type in MESSAGE_TYPES.items()
)


def make_tool_call(call_id, *depends_on, name="note", arguments="{}"):
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": list(depends_on) or None,
    }


def text_message(conv_id, turn, role, text):
    return conv_id, turn, role, text, None, None


def tool_call_message(conv_id, turn, *tool_calls):
    return conv_id, turn, "assistant", None, list(tool_calls), None


def tool_result_message(conv_id, turn, call_id, text="done"):
    return conv_id, turn, "tool", text, None, call_id


@pytest.fixture(scope="module")
def chats(spark):
    rows = [
        text_message(1, 0, "user", 'Is it "cold" in Zürich?\n'),
        tool_result_message(1, 1, "n", "noted"),
        tool_call_message(
            1,
            2,
            make_tool_call(
                "n", "w", arguments='{"z": [1.50, {"b": null, "a": true}], "a": 1}'
            ),
            make_tool_call(
                "w", name="weather", arguments='{ "city" : "Z\\u00fcrich" }'
            ),
        ),
        text_message(1, 3, "assistant", "Yes."),
        tool_result_message(1, 4, "w", "-3"),
        tool_call_message(
            2,
            0,
            make_tool_call("d", "b", "c"),
            make_tool_call("c", "a"),
            make_tool_call("b", "c"),
            make_tool_call("a"),
            make_tool_call("e"),
        ),
        tool_call_message(2, 1, make_tool_call("f", "d")),
        *(
            tool_result_message(2, 2 + index, call_id)
            for index, call_id in enumerate("fedcba")
        ),
        tool_call_message(
            3,
            0,
            make_tool_call("x", "y"),
            make_tool_call("y", "x"),
            make_tool_call("early", "late"),
            make_tool_call("lost", "nowhere"),
            make_tool_call("self", "self"),
        ),
        tool_call_message(
            3,
            1,
            make_tool_call("late"),
            make_tool_call("x"),
            make_tool_call(None),
            make_tool_call("silent"),
        ),
        tool_call_message(
            3,
            2,
            make_tool_call("who", name="other"),
            make_tool_call("cut", arguments='{"a":'),
            make_tool_call("bad", name="weather", arguments='{"city": 5}'),
        ),
        *(
            tool_result_message(3, 3, call_id)
            for call_id in (
                "x",
                "y",
                "early",
                "lost",
                "self",
                "late",
                "who",
                "cut",
                "bad",
                "w",
            )
        ),
        tool_result_message(3, 4, "late", "again"),
        text_message(None, None, "user", "last"),
        text_message(None, 5, "assistant", "tied"),
        text_message(None, 5, "user", ""),
        text_message(None, 5, "user", ""),
        text_message(None, 1, None, None),
        text_message(4, 0, "user", "long " * 200_000),
        tool_call_message(4, 1),
        tool_call_message(4, 2, None),
    ]
    input_df = with_conflicting_columns(
        table(spark, rows[::-1], SCHEMA), "number rank json id part problems running"
    )
    return {row.conv_id: row for row in format_chats(input_df, TOOLS).collect()}


def test_places_tool_results_after_their_calls(chats):
    assert json.loads(chats[1].json) == {
        "messages": [
            {"role": "user", "content": 'Is it "cold" in Zürich?\n'},
            {
                "role": "assistant",
                "tool_calls": [
                    {"id": "w", "name": "weather", "arguments": {"city": "Zürich"}},
                    {
                        "id": "n",
                        "name": "note",
                        "arguments": {"a": 1, "z": [1.5, {"a": True, "b": None}]},
                        "depends_on": ["w"],
                    },
                ],
            },
            {"role": "tool", "tool_call_id": "w", "content": "-3"},
            {"role": "tool", "tool_call_id": "n", "content": "noted"},
            {"role": "assistant", "content": "Yes."},
        ],
        "tools": [
            {"name": name, "parameters": TOOLS[name]} for name in ("note", "weather")
        ],
    }
    assert (chats[1].n_messages, chats[1].n_calls, chats[1].problems) == (5, 2, [])


def test_outputs_canonical_json(chats):
    assert all(
        row.json == canonical_json(json.loads(row.json)) for row in chats.values()
    )


def test_sorts_calls_and_results_topologically(chats):
    messages = json.loads(chats[2].json)["messages"]
    order = [
        message.get("tool_call_id") or [call["id"] for call in message["tool_calls"]]
        for message in messages
    ]
    assert (order, chats[2].problems) == ([list("aecbd"), *"aecbd", ["f"], "f"], [])


def test_reports_all_validation_errors_without_dropping_messages(chats):
    assert sorted((problem.kind, problem.id) for problem in chats[3].problems) == [
        *(("cyclic_dependency", call_id) for call_id in ("self", "x", "y")),
        ("duplicate_id", "x"),
        ("invalid_arguments", "bad"),
        ("malformed_arguments", "cut"),
        ("missing_id", None),
        ("missing_result", "silent"),
        ("orphan_result", "late"),
        ("orphan_result", "w"),
        ("unknown_tool", "who"),
        ("unmet_dependency", "early"),
        ("unmet_dependency", "lost"),
    ]
    assert (chats[3].n_messages, chats[3].n_calls) == (14, 12)
    assert '"raw_arguments":"{\\"a\\":"' in chats[3].json


def test_handles_nulls_ties_duplicates_and_long_texts(chats):
    assert json.loads(chats[None].json)["messages"] == [
        {},
        {"role": "user", "content": ""},
        {"role": "assistant", "content": "tied"},
        {"role": "user", "content": "last"},
    ]
    assert json.loads(chats[4].json)["messages"] == [
        {"role": "user", "content": "long " * 200_000},
        {"role": "assistant"},
        {"role": "assistant", "tool_calls": [{}]},
    ]


def test_splits_long_conversation_without_tool_columns_into_parts(spark):
    turns_df = spark.range(2500).selectExpr(
        "7L AS conv_id", "id * id AS turn", "'user' AS role", "string(id) AS text"
    )
    formatted_df = format_chats(turns_df.repartition(5), {})
    parts = [json.loads(row.json)["messages"] for row in sorted(formatted_df.collect())]
    assert list(map(len, parts)) == [1000, 1000, 500]
    assert [int(message["content"]) for part in parts for message in part] == list(
        range(2500)
    )
    assert not any(
        operator in get_final_plan(formatted_df)
        for operator in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


def test_matches_results_to_calls_across_parts_and_excludes_duplicates_from_part_size(
    spark,
):
    rows = [
        tool_call_message(1, 0, make_tool_call("early")),
        tool_result_message(1, 1, "late"),
        *[text_message(1, 2, "user", "again")] * 50,
        tool_call_message(1, 3, make_tool_call("late", "early")),
        tool_result_message(1, 4, "early"),
        text_message(1, 5, "user", "end"),
        *[text_message(2, 0, "user", "alone")] * 3,
    ]
    parts = {
        (row.conv_id, row.part): [
            message.get("tool_call_id") or message.get("content")
            for message in json.loads(row.json)["messages"]
        ]
        for row in format_chats(
            table(spark, rows, SCHEMA), TOOLS, part_messages=2
        ).collect()
    }
    assert parts == {
        (1, 0): [None, "early"],
        (1, 1): ["again", None, "late"],
        (1, 2): ["end"],
        (2, 0): ["alone"],
    }


def test_texts_are_shuffled_once(spark):
    rows = [
        text_message(1, 0, "user", "Hello"),
        tool_call_message(1, 1, make_tool_call("a")),
        tool_result_message(1, 2, "a"),
    ]
    plan = get_final_plan(format_chats(table(spark, rows, SCHEMA), TOOLS))
    assert plan.count("ENSURE_REQUIREMENTS") == 1


def test_empty_input_returns_no_rows(spark):
    assert format_chats(table(spark, [], SCHEMA), TOOLS).collect() == []


@pytest.mark.parametrize(
    ("schema", "valid", "invalid"),
    [
        (
            {"type": "integer", "minimum": 1, "exclusiveMaximum": 5},
            [1, 4.0],
            [0, 5, 1.5, "2", True, None],
        ),
        (
            {"type": ["string", "null"], "maxLength": 2, "pattern": "^\\w+$"},
            ["ab", None],
            ["abc", "a-", 1],
        ),
        (
            {"enum": ["a", 1, {"x": [None]}]},
            ["a", 1.0, {"x": [None]}],
            ["1", {"x": []}],
        ),
        (
            {"items": {"items": {"type": "boolean"}}, "minItems": 1},
            [[[True]], [3], "text"],
            [[], [[None]]],
        ),
        (
            {"properties": {"a": {"required": ["b"]}}, "additionalProperties": False},
            [{}, {"a": {"b": None}}],
            [{"a": {}}, {"c": 1}],
        ),
        (
            {
                "properties": {"a": {"type": "string"}},
                "additionalProperties": {"const": 2},
            },
            [{"a": "", "b": 2}],
            [{"a": None}, {"b": 3}],
        ),
        (
            {
                "anyOf": [
                    {"type": "array"},
                    {"allOf": [{"type": "number"}, {"maximum": -1}]},
                ]
            },
            [[], -1.5],
            [0, {}],
        ),
    ],
)
def test_validates_json_schema_keywords(spark, schema, valid, invalid):
    values_df = table(
        spark, [(json.dumps(value),) for value in (*valid, *invalid)], "value string"
    )
    results = [
        row[0]
        for row in values_df.select(
            conforms_to_schema(parse_json("value"), schema)
        ).collect()
    ]
    assert results == [True] * len(valid) + [False] * len(invalid)


def test_rejects_unsupported_json_schema_keyword(spark):
    with pytest.raises(ValueError, match="not supported"):
        conforms_to_schema(col("value"), {"$ref": "#/other"})
