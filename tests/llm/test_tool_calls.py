import json

from ledgerlens.llm import tool_calls as C

CALLS = "conversation bigint, turn bigint, call_id string, after string, name string, arguments string"
RESULTS = "conversation bigint, turn bigint, call_id string, content string"
SCHEMAS = "name string, parameter string, type string, required boolean"


def link(spark, calls, results, schemas=(("find", "q", "string", True), ("find", "n", "integer", False), ("find", "x", "number", None))):
    frames = [spark.createDataFrame(list(rows), schema) for rows, schema in ((calls, CALLS), (results, RESULTS), (schemas, SCHEMAS))]
    return C.link_tool_calls(*frames).collect()


def test_calls_results_and_faults(spark):
    # The calls are made up for this test, many of them wrong on purpose.
    calls = [
        (1, 0, "a", None, "find", '{"q": "Zoë", "n": 3, "x": 1.5}'),
        (1, 2, "b", "a", "find", '{ "n":"3",  "q":"y", "zz":{"b":1,"a":[1,2]} }'),
        (1, 4, "c", "b", "find", "[1]"),
        (1, 6, "c", None, "find", '{"q": ""}'),
        (1, 8, None, None, "nothing", None),
        (2, 0, "a", "b", "find", '{"q": "1"}'),
        (2, 1, "b", "a", "find", '{"n": 1}'),
        (2, 2, "d", "gone", "find", '{"q": null}'),
    ]
    results = [(1, 1, "a", "found\n"), (1, 3, "b", None), (2, 9, "zz", "lost"), (2, 5, "d", "late"), (2, 4, "d", "early"), (None, 1, "a", "?")]
    got = {(r.conversation, r.turn): r for r in link(spark, calls, results)}
    assert {k: (r.level, r.faults) for k, r in got.items()} == {
        (1, 0): (0, []),
        (1, 2): (1, ["not integer: n", "unknown zz"]),
        (1, 4): (2, ["arguments are not a JSON object", "no result"]),
        (1, 6): (None, ["null or repeated call_id"]),
        (1, 8): (None, ["unknown tool", "null or repeated call_id"]),
        (2, 0): (None, ["circular reference", "no result"]),
        (2, 1): (None, ["missing q", "circular reference", "no result"]),
        (2, 2): (0, ["not string: q"]),
        (2, 9): (None, ["result without a call"]),
        (2, 5): (None, ["result without a call"]),
        (None, 1): (None, ["result without a call"]),
    }
    assert got[1, 0].record == '{"arguments":{"n":3,"q":"Zoë","x":1.5},"call_id":"a","name":"find","result":"found\\n"}'
    assert got[1, 2].record == '{"arguments":{"n":"3","q":"y","zz":{"a":[1,2],"b":1}},"call_id":"b","name":"find"}'
    assert json.loads(got[2, 2].record)["result"] == "early"


def test_levels_of_long_chains(spark):
    calls = [(7, i, f"c{i}", f"c{i - 1}" if i else None, "find", "{}") for i in range(75)]
    assert {r.turn: r.level for r in link(spark, calls, [])} == {i: i for i in range(75)}
    assert link(spark, [], []) == []
