"""Tool calls of chats linked to their results, ordered, checked and written
as canonical JSON, all with built-in Spark functions.

An argument of the form ``"$ID"`` takes the result of the call ID, so that
call must come first.  Rows carry an order instead of being gathered by
conversation: sorting by ``conv_id, place`` reads each conversation with every
call behind the calls it needs and every result right behind its call.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklake.session import ensure_checkpoint_dir


def _problems(arguments: Column, name: Column, tools: Mapping[str, Mapping[str, tuple[str, bool]]]) -> Column:
    """What is wrong with a call's parsed arguments, by the tool's parameters."""
    known = F.when(arguments.isNull(), F.array(F.lit("arguments are not valid JSON")))
    for tool, parameters in tools.items():
        checks = []
        for parameter, (kind, required) in parameters.items():
            value = F.try_variant_get(arguments, f"$.{parameter}", "variant")
            missing = value.isNull() | F.is_variant_null(value)
            wrong = ~F.schema_of_variant(value).rlike({"string": "^STRING$", "integer": "^BIGINT$", "number": "^(BIGINT|DOUBLE|DECIMAL.*)$", "boolean": "^BOOLEAN$"}[kind])
            checks.append(F.when(missing, F.lit(f"{parameter} is missing") if required else None).when(wrong, F.lit(f"{parameter} is not of type {kind}")))
        known = known.when(name == tool, F.array_compact(F.array(*checks)) if checks else F.array().cast("array<string>"))
    return known.otherwise(F.array(F.lit("unknown tool")))


def link_tool_calls(messages: DataFrame, tools: Mapping[str, Mapping[str, tuple[str, bool]]]) -> DataFrame:
    """One row per message, call and result: ``conv_id``, ``place``, ``kind``,
    ``call_id``, ``status``, ``problems`` and ``json`` (keys sorted, no spaces).

    ``messages`` has ``conv_id``, ``turn``, ``role``, ``text``, ``tool_calls``
    (array of id, name, arguments as JSON text) and, on results,
    ``tool_call_id``.  ``tools`` gives each tool's parameters as (type,
    required), types being string, integer, number and boolean.

    Status of a call: ``linked``, ``no result``, or ``circular`` if it needs
    itself through others (it keeps its own turn).  Status of a result:
    ``linked``, ``repeated`` (a later one for its call) or ``no call`` (both of
    these keep their own turn).  Messages have none.  Of calls that repeat an
    id in a conversation the first counts.  Null ids link with nothing; null
    texts give a JSON null.  An empty table gives no rows.
    """
    ensure_checkpoint_dir(messages.sparkSession)
    messages = messages.select("conv_id", "turn", "role", "text", "tool_calls", "tool_call_id")
    calls = (messages.select("conv_id", "turn", F.posexplode("tool_calls").alias("number", "call"))
             .select("conv_id", F.col("call.id").alias("call_id"), "turn", "number", F.col("call.name").alias("name"), F.col("call.arguments").alias("raw")))
    first = calls.where("call_id is not null").groupBy("conv_id", "call_id").agg(F.min(F.struct("turn", "number", "name", "raw")).alias("c")).select("conv_id", "call_id", "c.*")
    needs = first.select("conv_id", "call_id", "turn", "number", F.explode(F.array_distinct(F.regexp_extract_all("raw", F.lit(r':\s*"\$([^"]+)"')))).alias("needed"))
    needs = needs.join(first.select("conv_id", F.col("call_id").alias("needed")), ["conv_id", "needed"]).checkpoint()

    # Calls without needs are placed at once; then, level by level, those whose needs are all placed.
    placed = first.join(needs.select("conv_id", "call_id").distinct(), ["conv_id", "call_id"], "left_anti").select("conv_id", "call_id", F.col("turn").alias("at"), F.lit(0).alias("level")).checkpoint()
    newest, level = placed, 0
    waiting = needs.withColumn("ready", F.lit(None).cast(dict(messages.dtypes)["turn"]))
    while not newest.isEmpty() and not waiting.isEmpty():
        level += 1
        now = newest.select("conv_id", F.col("call_id").alias("needed"), "at")
        waiting = waiting.join(now, ["conv_id", "needed"], "left").withColumn("ready", F.coalesce("ready", "at")).drop("at").checkpoint()
        done = waiting.groupBy("conv_id", "call_id").agg(F.max("turn").alias("turn"), F.max("ready").alias("ready"), F.count("*").alias("n"), F.count("ready").alias("r")).where("n = r")
        newest = done.select("conv_id", "call_id", F.greatest("turn", "ready").alias("at"), F.lit(level).alias("level")).checkpoint()
        waiting = waiting.join(newest.select("conv_id", "call_id"), ["conv_id", "call_id"], "left_anti")
        placed = placed.union(newest)

    results = messages.where("role = 'tool'").select("conv_id", F.col("tool_call_id").alias("call_id"), "turn", "text")
    answers = results.where("call_id is not null").groupBy("conv_id", "call_id").agg(F.min("turn").alias("answered"))
    linked = first.join(placed, ["conv_id", "call_id"], "left").join(answers, ["conv_id", "call_id"], "left").select(
        "*", F.struct(F.coalesce("at", "turn").cast("long").alias("turn"), F.coalesce("level", F.lit(0)).alias("level"), F.col("turn").cast("long").alias("sent"), (F.col("number") + 1).alias("number"), F.lit(0).alias("part")).alias("place")).checkpoint()
    arguments = F.try_parse_json("raw")
    call_rows = linked.select(
        "conv_id", "place", F.lit("call").alias("kind"), "call_id",
        F.when(F.col("at").isNull(), "circular").when(F.col("answered").isNull(), "no result").otherwise("linked").alias("status"),
        _problems(arguments, F.col("name"), tools).alias("problems"),
        F.concat(F.lit('{"arguments":'), F.coalesce(F.to_json(arguments), F.lit("null")), F.lit(',"id":'), _text("call_id"), F.lit(',"name":'), _text("name"), F.lit("}")).alias("json"))

    def own_place(part: int) -> Column:
        return F.struct(F.col("turn").cast("long").alias("turn"), F.lit(0).alias("level"), F.col("turn").cast("long").alias("sent"), F.lit(0).alias("number"), F.lit(part).alias("part"))

    known = linked.select("conv_id", "call_id", "answered", F.col("place").alias("of"))
    joined = results.join(known, ["conv_id", "call_id"], "left")
    is_first = F.col("turn") == F.col("answered")
    result_rows = joined.select(
        "conv_id", F.when(is_first, F.col("of").withField("part", F.lit(1))).otherwise(own_place(1)).alias("place"), F.lit("result").alias("kind"), "call_id",
        F.when(F.col("of").isNull(), "no call").when(is_first, "linked").otherwise("repeated").alias("status"), F.array().cast("array<string>").alias("problems"),
        F.concat(F.lit('{"content":'), _text("text"), F.lit(',"role":"tool","tool_call_id":'), _text("call_id"), F.lit("}")).alias("json"))
    plain = messages.where("role is null or role != 'tool'").select(
        "conv_id", own_place(0).alias("place"), F.lit("message").alias("kind"), F.lit(None).cast("string").alias("call_id"), F.lit(None).cast("string").alias("status"), F.array().cast("array<string>").alias("problems"),
        F.concat(F.lit('{"content":'), _text("text"), F.lit(',"role":'), _text("role"), F.lit("}")).alias("json"))
    return plain.unionByName(call_rows).unionByName(result_rows)


def _text(column: str) -> Column:
    """A string as a JSON value."""
    quoted = F.to_json(F.struct(F.col(column).cast("string").alias("v")))
    return F.when(F.col(column).isNull(), "null").otherwise(F.substring(quoted, F.lit(6), F.length(quoted) - 6))
