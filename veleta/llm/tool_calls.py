"""Link, order, validate and serialise tool-calling conversations using only Spark SQL.

Logs list a turn's calls in arbitrary order, and results arrive in completion order. For training,
each call must come after its dependencies and be immediately followed by its result.

Rows are never grouped by conversation, so conversations can be of any length. Calls and results are
joined on the call id, and the text of ordinary messages is never shuffled.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veleta.llm.corpus import bind_once
from veleta.llm.json_schema import find_violations
from veleta.operators.skew import lookup_join
from veleta.session import materialize

_CALLS_DDL = (
    "array<struct<id string, name string, arguments string, depends_on array<string>>>"
)
_CALL_KEY = ["conv_id", "call_id"]


def link_tool_calls(messages: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Return a row per message, call and result with its canonical JSON, position and errors.

    ``messages`` has ``conv_id``, ``turn``, ``role``, ``text``, ``tool_calls`` and ``tool_call_id``.
    ``tool_calls`` is a JSON array of ``{id, name, arguments, depends_on}``, with the arguments as
    an object or a JSON-encoded string. A result has the role ``tool`` and references its call in
    ``tool_call_id``. ``tools`` maps each tool's name to the JSON Schema of its arguments.

    Returns ``conv_id``, ``turn``, ``step``, ``kind``, ``call_id``, ``problems`` and ``json``.
    Sorting by the first three gives conversation order; a result inherits the turn of its call.
    ``json`` has sorted keys, no whitespace and no null fields except inside arguments.

    No rows are dropped or deduplicated. ``problems`` lists any of these validation errors:

    - for a message: ``missing_conversation``, ``missing_turn``, ``missing_role``,
      ``malformed_calls``;
    - for a call: ``missing_id``, ``duplicate_id``, ``no_result``, ``dependency_cycle``,
      ``unknown_dependency`` (not a call in the same or an earlier turn), ``unknown_tool``,
      ``malformed_arguments``, and each schema violation;
    - for a result: ``no_call``, ``duplicate_id``, ``duplicate_result``, ``precedes_call``. A result
      that does not match exactly one call keeps its original turn.
    """
    messages = messages.select(
        "conv_id", "turn", "role", "text", "tool_calls", "tool_call_id"
    )
    is_result = F.col("role").eqNullSafe("tool")
    chat_messages = messages.filter(~is_result).withColumn(
        "calls", F.from_json("tool_calls", _CALLS_DDL)
    )
    results = messages.filter(is_result).selectExpr(
        "conv_id", "turn", "tool_call_id AS call_id", "text"
    )
    calls = materialize(_sort_calls_topologically(chat_messages))
    links = materialize(_links(calls, results))
    return (
        _build_message_rows(chat_messages)
        .unionByName(_build_call_rows(calls, links, tools))
        .unionByName(_build_result_rows(results, links))
    )


def _sort_calls_topologically(chat_messages: DataFrame) -> DataFrame:
    """Return one row per call, with odd ``step`` values assigned in topological order.

    Calls from earlier turns have already completed, so sorting is only needed within a message.
    Kahn's algorithm processes the calls layer by layer, breaking ties by input order. Calls in or
    downstream of a cycle come last.
    """
    calls = F.col("calls")
    indices = F.transform(calls, lambda _, i: i)

    def append_next_layer(acc: Column, _: Column) -> Column:
        def find_ready(pending: Column) -> Column:
            def filter_unblocked(pending_ids: Column) -> Column:
                return F.filter(
                    pending,
                    lambda i: ~F.arrays_overlap(
                        _get_dependencies(calls[i]), pending_ids
                    ),
                )

            return bind_once(
                _drop_nulls(F.transform(pending, lambda i: calls[i]["id"])),
                filter_unblocked,
            )

        return F.concat(acc, bind_once(F.array_except(indices, acc), find_ready))

    acyclic = F.aggregate(
        indices, F.array().cast("array<int>"), append_next_layer
    ).alias("acyclic")
    with_order = chat_messages.filter(F.isnotnull("tool_calls")).select(
        "conv_id", "turn", calls, acyclic
    )
    call = calls[F.col("place")]
    return with_order.select(
        "*", F.posexplode(F.array_union("acyclic", indices)).alias("rank", "place")
    ).select(
        "conv_id",
        "turn",
        (2 * F.col("rank") + 1).alias("step"),
        call["id"].alias("call_id"),
        call["name"].alias("name"),
        call["arguments"].alias("arguments"),
        F.sort_array(F.array_distinct(_get_dependencies(call))).alias("depends_on"),
        F.array_except(_get_dependencies(call), calls["id"]).alias("needs_earlier"),
        (F.col("rank") >= F.size("acyclic")).alias("cyclic"),
    )


def _drop_nulls(values: Column) -> Column:
    return F.filter(values, lambda value: value.isNotNull())


def _get_dependencies(call: Column) -> Column:
    return _drop_nulls(F.coalesce(call["depends_on"], F.array()))


def _links(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Return one row per call key. Both sides are pre-aggregated, so duplicates cannot fan out."""
    first_call = F.min(F.struct("turn", "step", "name")).alias("call")
    keyed_calls = calls.dropna(subset=_CALL_KEY)
    call_stats = keyed_calls.groupBy(_CALL_KEY).agg(
        first_call, F.count("*").alias("n_calls")
    )
    result_counts = results.groupBy(_CALL_KEY).agg(F.count("*").alias("n_results"))
    # A task holds its hash tables until it ends, so isolate the join in its own stage.
    return call_stats.join(result_counts.hint("shuffle_hash"), _CALL_KEY, "left").hint(
        "rebalance"
    )


def _collect_flags(**conditions: Column) -> Column:
    return _drop_nulls(
        F.array(*[F.when(condition, name) for name, condition in conditions.items()])
    )


def _format_rows(
    df: DataFrame, kind: str, problems: Column, **fields: Column
) -> DataFrame:
    fields["type"] = F.lit(kind)
    payload = F.struct(*[fields[name].alias(name) for name in sorted(fields)])
    return df.select(
        "conv_id",
        "turn",
        "step",
        F.lit(kind).alias("kind"),
        "call_id",
        problems.alias("problems"),
        F.to_json(payload, {"ignoreNullFields": "true"}).alias("json"),
    )


def _parse_json_or_text(text: Column) -> Column:
    """Parse text as a VARIANT, which serialises with sorted keys. Invalid JSON becomes a string."""
    return F.coalesce(F.try_parse_json(text), text.cast("variant"))


def _build_message_rows(chat_messages: DataFrame) -> DataFrame:
    problems = _collect_flags(
        missing_conversation=F.isnull("conv_id"),
        missing_turn=F.isnull("turn"),
        missing_role=F.isnull("role"),
        malformed_calls=F.isnotnull("tool_calls") & F.isnull("calls"),
    )
    rows = chat_messages.withColumns(
        {"step": F.lit(0), "call_id": F.lit(None).cast("string")}
    )
    return _format_rows(
        rows, "message", problems, role=F.col("role"), content=F.col("text")
    )


def _build_call_rows(
    calls: DataFrame, links: DataFrame, tools: Mapping[str, Mapping]
) -> DataFrame:
    dependencies = calls.selectExpr(
        "conv_id", "turn", "call_id AS caller", "explode(needs_earlier) AS call_id"
    )
    unresolved = (
        lookup_join(dependencies, links, _CALL_KEY)
        .filter(~(F.col("call.turn") < F.col("turn")).eqNullSafe(True))
        .select("conv_id", F.col("caller").alias("call_id"), F.lit(True).alias("unmet"))
        .distinct()
    )
    call_status = materialize(links.drop("call").join(unresolved, _CALL_KEY, "left"))
    rows = lookup_join(calls, call_status, _CALL_KEY).withColumn(
        "parsed", F.try_parse_json(F.coalesce("arguments", F.lit("{}")))
    )
    violations = [
        F.when(F.col("name") == name, find_violations(F.col("parsed"), schema))
        for name, schema in tools.items()
    ]
    problems = _collect_flags(
        missing_id=F.isnull("call_id"),
        duplicate_id=F.col("n_calls") > 1,
        no_result=F.isnull("n_results"),
        dependency_cycle=F.col("cyclic"),
        unknown_dependency=F.col("unmet"),
        malformed_arguments=F.isnull("parsed"),
    )
    return _format_rows(
        rows,
        "call",
        F.concat(problems, F.coalesce(*violations, F.array(F.lit("unknown_tool")))),
        id=F.col("call_id"),
        name=F.col("name"),
        arguments=F.coalesce("parsed", F.col("arguments").cast("variant")),
        depends_on=F.when(F.size("depends_on") > 0, F.col("depends_on")),
    )


def _build_result_rows(results: DataFrame, links: DataFrame) -> DataFrame:
    matched_call = F.when(F.col("n_calls") == 1, F.col("call"))
    problems = _collect_flags(
        no_call=F.isnull("n_calls"),
        duplicate_id=F.col("n_calls") > 1,
        duplicate_result=F.col("n_results") > 1,
        precedes_call=F.col("turn") < F.col("call.turn"),
    )
    key_counts = links.filter(F.col("n_results") > 1).withColumnRenamed(
        "n_results", "count"
    )
    rows = lookup_join(results, links, _CALL_KEY, sizes=key_counts).withColumns(
        {
            "problems": problems,
            "turn": F.coalesce(matched_call["turn"], "turn"),
            "step": F.coalesce(matched_call["step"] + 1, F.lit(0)),
        }
    )
    return _format_rows(
        rows,
        "result",
        F.col("problems"),
        id=F.col("call_id"),
        name=matched_call["name"],
        content=_parse_json_or_text(F.col("text")),
    )
