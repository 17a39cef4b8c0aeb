"""Link the tool calls of conversations to their results and write them as canonical JSON.

Calls and results meet in a hash join on conversation and call identifier. A
call may name an earlier call whose result it uses; from these references
every call gets its *level*, the number of calls it waits for, so ordering by
level, turn and identifier puts each call after what it depends on. Levels are
found by doubling: in each round a call that waits for another jumps to what
that one waits for, so a chain of n calls takes about log2(n) rounds.
Arguments are checked against the parameters that each tool declares.

All steps are joins, groupings and column expressions inside the JVM; no
conversation is gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens import config

#: How Spark names the type of a JSON value, by the name that tool schemas use.
JSON_TYPES = {
    "string": "STRING",
    "integer": "BIGINT|DECIMAL\\(\\d+,0\\)",
    "number": "BIGINT|DOUBLE|DECIMAL\\(.*",
    "boolean": "BOOLEAN",
    "array": "ARRAY<.*",
    "object": "OBJECT<.*",
}
KEY = ["conversation", "call_id"]


def call_levels(calls: DataFrame) -> DataFrame:
    """``(conversation, call_id, level)`` from unique calls with the call they come ``after``.

    A reference to a call that does not exist counts as none. Calls that wait
    for each other in a circle, and those behind them, have level null.
    """
    other = calls.select(*(F.col(c).alias(f"{c}_") for c in KEY))
    state = calls.join(other, (F.col("conversation") == F.col("conversation_")) & (F.col("after") == F.col("call_id_")), "left") \
        .select(*KEY, F.col("call_id_").alias("next"), F.when(F.col("call_id_").isNull(), 0).otherwise(1).cast("bigint").alias("level"))
    state = config.materialize(state)
    reach, total = 1, state.count()
    while reach <= total and not state.where("next is not null").isEmpty():
        ahead = state.select(F.col("conversation").alias("conversation_"), F.col("call_id").alias("call_id_"),
                             F.col("next").alias("next_"), F.col("level").alias("level_"))
        state = state.join(ahead, (F.col("conversation") == F.col("conversation_")) & (F.col("next") == F.col("call_id_")), "left") \
            .select(*KEY, F.col("next_").alias("next"), (F.col("level") + F.coalesce("level_", F.lit(0))).alias("level"))
        state, reach = config.materialize(state), 2 * reach
    return state.select(*KEY, F.when(F.col("next").isNull(), F.col("level")).alias("level"))


def argument_faults(arguments: Column, parameters: Column) -> Column:
    """What is wrong with the arguments: missing, unknown and mistyped ones, in order of their names.

    ``arguments`` is a map from name to value, ``parameters`` an array of
    structs with ``parameter``, ``type`` and ``required``.
    """

    def fault(p: Column) -> Column:
        value = F.element_at(arguments, p["parameter"])
        fits = F.lit(False)
        for name, pattern in JSON_TYPES.items():
            fits = fits | ((p["type"] == name) & F.schema_of_variant(value).rlike(f"^({pattern})$"))
        return F.when(~F.map_contains_key(arguments, p["parameter"]), F.when(p["required"], F.concat(F.lit("missing "), p["parameter"]))) \
            .when(~F.coalesce(fits, F.lit(False)), F.concat(F.lit("not "), p["type"], F.lit(": "), p["parameter"]))

    unknown = F.array_except(F.map_keys(arguments), F.transform(parameters, lambda p: p["parameter"]))
    return F.array_sort(F.concat(F.array_compact(F.transform(parameters, fault)),
                                 F.transform(unknown, lambda k: F.concat(F.lit("unknown "), k))))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per call and per result that belongs to no call.

    ``calls`` has ``conversation, turn, call_id, after, name, arguments``,
    ``results`` has ``conversation, turn, call_id, content``, and ``schemas``
    has ``name, parameter, type, required``; other columns are not read.

    Returns ``conversation, level, turn, call_id, name, faults, record``.
    ``record`` is canonical JSON (keys in order, no white space) of the call
    with its arguments and result. ``faults`` lists what is wrong: bad
    arguments, an unknown tool, a missing result, a circular reference, or an
    identifier that is null or was used before in the conversation. Of repeated
    identifiers, the call (or result) of the earliest turn is linked; the
    others are returned unlinked.
    """
    calls = config.materialize(calls.select("conversation", "turn", "call_id", "after", "name", "arguments")
                               .withColumn("row", F.monotonically_increasing_id()))
    results = config.materialize(results.select("conversation", "turn", "call_id", "content")
                                 .withColumn("row", F.monotonically_increasing_id()))
    firsts, linked = [], []
    for rows in (calls, results):
        named = rows.where("conversation is not null and call_id is not null")
        first = named.groupBy(*KEY).agg(F.min(F.struct("turn", "row"))["row"].alias("row"))
        firsts.append(first.select("row"))
        linked.append(rows.join(first.select("row"), "row"))
    own, answers = linked
    levels = call_levels(own)
    answers = config.materialize(answers.select(*KEY, "content", F.lit(True).alias("answered"), F.col("row").alias("result_row")))

    tools = schemas.where("name is not null and parameter is not null").groupBy("name") \
        .agg(F.collect_set(F.struct("parameter", "type", F.coalesce("required", F.lit(False)).alias("required"))).alias("parameters"))
    placed = own.join(levels, KEY).join(answers, KEY, "left") \
        .unionByName(calls.join(firsts[0], "row", "left_anti").withColumn("repeated", F.lit(True)), allowMissingColumns=True) \
        .join(tools, "name", "left")
    parsed = placed.withColumn("given", F.try_parse_json("arguments")) \
        .withColumn("values", F.when(F.schema_of_variant("given").startswith("OBJECT"), F.from_json("arguments", "map<string,variant>")))
    faults = F.concat(
        F.when(F.col("parameters").isNull(), F.array(F.lit("unknown tool")))
        .when(F.col("values").isNull(), F.array(F.lit("arguments are not a JSON object")))
        .otherwise(argument_faults(F.col("values"), F.col("parameters"))),
        F.array_compact(F.array(
            F.when(F.col("repeated"), "null or repeated call_id"),
            F.when(F.col("repeated").isNull() & F.col("level").isNull(), "circular reference"),
            F.when(F.col("repeated").isNull() & F.col("answered").isNull(), "no result"))))
    record = F.to_json(F.struct(F.col("given").alias("arguments"), "call_id", "name", F.col("content").alias("result")))
    done = parsed.select("conversation", "level", "turn", "call_id", "name", faults.alias("faults"), record.alias("record"))

    lone = results.join(answers.join(own.select(*KEY), KEY, "left_semi").select(F.col("result_row").alias("row")), "row", "left_anti")
    return done.unionByName(lone.select(
        "conversation", F.lit(None).cast("bigint").alias("level"), "turn", "call_id", F.lit(None).cast("string").alias("name"),
        F.array(F.lit("result without a call")).alias("faults"),
        F.to_json(F.struct("call_id", F.col("content").alias("result"))).alias("record")))
