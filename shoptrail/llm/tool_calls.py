"""Chat transcripts with linked, ordered and validated tool calls, by built-in functions only.

A conversation is rows of (conv_id, turn, role, text). An assistant's text may hold blocks

    <tool_call>{"id": "a", "name": "search", "arguments": {...}, "depends_on": ["b"]}</tool_call>

and the text of a turn with the role ``tool`` may hold blocks

    <tool_result>{"id": "a", "content": ...}</tool_result>

Nothing is gathered per conversation. Calls meet their results by (conv_id, id), so a conversation
of any size spreads over all tasks, and plain turns are not shuffled at all.
"""

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_max,
    array_position,
    bool_or,
    coalesce,
    col,
    concat,
    contains,
    element_at,
    explode,
    forall,
    from_json,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
    zip_with,
)

from shoptrail.llm.json_schema import (
    RULES_TYPE,
    Schema,
    json_type,
    compile_rules,
    find_violations,
)
from shoptrail.llm.tables import store
from shoptrail.sources.tables import create_local_table

_CALL_PATTERN = r"(?s)<tool_call>(.*?)(?:</tool_call>|\z)"
_RESULT_PATTERN = r"(?s)<tool_result>(.*?)(?:</tool_result>|\z)"


def _get_field(block: Column, name: str, kind: str = "variant") -> Column:
    return try_variant_get(block, f"$.{name}", kind)


def _parse_block(raw: Column, block: Column) -> Column:
    """A block's fields. ``body`` is the canonical JSON of its arguments or its content."""
    given = _get_field(block, "arguments")
    # Arguments often come as JSON inside a string.
    inner = when(json_type(given) == "string", try_parse_json(given.try_cast("string")))
    arguments = coalesce(to_json(coalesce(inner, given)), lit("{}"))
    readable = json_type(block) == "object"
    body = (
        when(~readable, to_json(raw.cast("variant")))
        .when(col("role") == "assistant", arguments)
        .otherwise(to_json(_get_field(block, "content")))
    )
    needs = coalesce(
        array_compact(_get_field(block, "depends_on", "array<string>")), array()
    )
    return struct(
        readable.alias("readable"),
        _get_field(block, "id", "string").alias("id"),
        _get_field(block, "name", "string").alias("name"),
        sort_array(array_distinct(needs)).alias("depends_on"),
        body.alias("body"),
    )


def _dependency_levels(needs: Column) -> Column:
    """The length of the longest chain of needs behind each call; null in or behind a cycle.

    ``needs`` lists, for each call, the positions from 1 of the calls it waits for. Each step
    places the calls whose needs have been placed, until a step changes nothing.
    """

    def state(levels: Column, settled: Column) -> Column:
        return struct(levels.alias("levels"), settled.alias("settled"))

    def step(before: Column, _: Column) -> Column:
        def level(positions: Column) -> Column:
            behind = transform(positions, lambda at: element_at(before["levels"], at))
            deepest = coalesce(array_max(behind), lit(-1))
            return when(forall(behind, isnotnull), deepest + 1)

        after = transform(needs, level)
        return when(before["settled"], before).otherwise(
            state(after, after == before["levels"])
        )

    unplaced = transform(needs, lambda _: lit(None).cast("int"))
    return aggregate(needs, state(unplaced, lit(False)), step)["levels"]


def _extract_blocks(turns: DataFrame) -> DataFrame:
    """The distinct calls and results, each with its ``place`` in its conversation."""
    is_call = col("role") == "assistant"
    raw = when(is_call, regexp_extract_all("text", lit(_CALL_PATTERN))).otherwise(
        regexp_extract_all("text", lit(_RESULT_PATTERN))
    )

    def positions(block: Column) -> Column:
        found = transform(block["depends_on"], lambda need: array_position("ids", need))
        return F.filter(found, lambda position: is_call & (position > 0)).cast(
            "array<int>"
        )

    def ranked(level: Column, index: Column) -> Column:
        return struct(
            level.isNull().alias("cyclic"), level.alias("level"), index.alias("index")
        )

    needs = transform("blocks", positions)
    place = struct(isnull("turn").alias("last"), "turn", "digest", "index")
    return (
        turns.where(
            col("role").isin("assistant", "tool") & contains("text", lit("<tool_"))
        )
        .select(
            "conv_id",
            "turn",
            "role",
            xxhash64("text").alias("digest"),
            raw.alias("raw"),
        )
        .distinct()
        .withColumn(
            "blocks", zip_with("raw", transform("raw", try_parse_json), _parse_block)
        )
        .withColumn("ids", col("blocks.id"))
        .withColumn("needs", needs)
        .select(
            "*",
            posexplode(sort_array(transform(_dependency_levels(col("needs")), ranked))),
        )
        .select("*", "col.*", get("blocks", col("col.index")).alias("block"))
        .select(
            "conv_id",
            "turn",
            is_call.alias("is_call"),
            col("pos").alias("rank"),
            "cyclic",
            place.alias("place"),
            "block.*",
        )
    )


def _call_join_key(call_id: Column) -> Column:
    return struct("conv_id", call_id.alias("id")).alias("link")


def _get_first_occurrences(blocks: DataFrame) -> DataFrame:
    """For each id in a conversation: where its first call and first result are, and that result."""
    result_place = when(~col("is_call"), col("place"))
    return (
        blocks.where("id IS NOT NULL")
        .groupBy(_call_join_key(col("id")))
        .agg(
            F.min(when(col("is_call"), col("place"))).alias("first_call"),
            F.min(result_place).alias("first_result"),
            min_by("body", result_place).alias("result"),
        )
    )


def _join_first_occurrences(
    rows: DataFrame, call_id: Column, firsts: DataFrame
) -> DataFrame:
    linked = rows.withColumn("link", _call_join_key(call_id))
    return linked.join(firsts.hint("shuffle_hash"), "link", "left").drop("link")


def _error_array(**conditions: Column) -> Column:
    return array_compact(
        array(*(when(holds, name) for name, holds in conditions.items()))
    )


def _build_message(
    step: Column, role: Column, call_id: Column, errors: Column, **more: Column
) -> Column:
    """A row of the result, whose JSON has sorted keys and no spare whitespace."""
    fields = sorted({**more, "role": role}.items())
    record = struct(*(value.alias(name) for name, value in fields))
    return struct(
        step.alias("step"),
        role.alias("role"),
        call_id.alias("call_id"),
        to_json(record, {"ignoreNullFields": "false"}).alias("message"),
        errors.cast("array<string>").alias("errors"),
    )


def _build_text_messages(turns: DataFrame) -> DataFrame:
    """What each turn says outside its blocks. A turn of blocks alone says nothing."""
    role, text = col("role"), col("text")
    rest = (
        when(role == "assistant", regexp_replace(text, _CALL_PATTERN, ""))
        .when(role == "tool", regexp_replace(text, _RESULT_PATTERN, ""))
        .otherwise(text)
    )
    no_id = lit(None).cast("string")
    message = _build_message(lit(0), role, no_id, array(), content=col("rest"))
    has_prose = col("rest").eqNullSafe(text) | col("rest").rlike(r"\S")
    return turns.withColumn("rest", rest).select(
        "conv_id", "turn", inline(when(has_prose, array(message)))
    )


def _with_dependency_errors(calls: DataFrame, firsts: DataFrame) -> DataFrame:
    needs = calls.select("conv_id", "place", explode("depends_on").alias("need"))
    whereabouts = struct("conv_id", "place").alias("whereabouts")
    comes_later = col("first_call").dropFields("index") > col("place").dropFields(
        "index"
    )
    faults = (
        _join_first_occurrences(needs, col("need"), firsts)
        .where(isnull("first_call") | comes_later)
        .groupBy(whereabouts)
        .agg(
            bool_or(isnull("first_call")).alias("needs_unknown"),
            bool_or(comes_later).alias("needs_later"),
        )
    )
    return calls.withColumn("whereabouts", whereabouts).join(
        faults, "whereabouts", "left"
    )


def _build_call_messages(
    calls: DataFrame, firsts: DataFrame, tools: Mapping[str, Schema]
) -> DataFrame:
    """Each call, followed by its result if it has one."""
    rules = {name: compile_rules(schema) for name, schema in tools.items()}
    depth = max(
        (path.count("/") for each in rules.values() for path in each), default=0
    )
    catalogue = create_local_table(
        calls.sparkSession,
        [(name, json.dumps(each)) for name, each in rules.items()],
        "name string, rules string",
    ).withColumn("rules", from_json("rules", RULES_TYPE))

    call_id = col("id")
    readable = col("readable")
    arguments = try_parse_json("body")
    is_first = col("place") == col("first_call")
    answered = is_first & (col("first_result") > col("place"))
    errors = _error_array(
        invalid_json=~readable,
        missing_id=readable & call_id.isNull(),
        duplicate_id=~is_first,
        unknown_tool=readable & isnull("rules"),
        unknown_dependency=col("needs_unknown"),
        later_dependency=col("needs_later"),
        dependency_cycle=col("cyclic"),
        missing_result=is_first & ~answered.eqNullSafe(True),
    )
    call = _build_message(
        2 * col("rank") + 1,
        lit("assistant"),
        call_id,
        concat(errors, find_violations(arguments, col("rules"), depth)),
        tool_call=struct(arguments.alias("arguments"), "depends_on", "id", "name"),
    )
    result = _build_message(
        2 * col("rank") + 2,
        lit("tool"),
        call_id,
        array(),
        content=try_parse_json("result"),
        tool_call_id=call_id,
    )
    messages = when(answered, array(call, result)).otherwise(array(call))
    return (
        _join_first_occurrences(_with_dependency_errors(calls, firsts), call_id, firsts)
        .join(catalogue, "name", "left")
        .select("conv_id", "turn", inline(messages))
    )


def _build_orphan_results(results: DataFrame, firsts: DataFrame) -> DataFrame:
    """The results that answer no call, where they stood."""
    call_id = col("id")
    readable = col("readable")
    place = col("place")
    errors = _error_array(
        invalid_json=~readable,
        missing_id=readable & call_id.isNull(),
        duplicate_result=place != col("first_result"),
        unknown_call=call_id.isNotNull() & isnull("first_call"),
        result_before_call=place < col("first_call"),
    )
    message = _build_message(
        col("rank") + 1,
        lit("tool"),
        call_id,
        errors,
        content=try_parse_json("body"),
        tool_call_id=call_id,
    )
    return (
        _join_first_occurrences(results, call_id, firsts)
        .where(size(errors) > 0)
        .select("conv_id", "turn", inline(array(message)))
    )


def link_tool_calls(turns: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """One row (conv_id, turn, step, role, call_id, message, errors) per message, as canonical JSON.

    ``tools`` maps each tool's name to the JSON Schema of its arguments. Sorting by turn and step
    gives the transcript: a turn's prose, then its calls in topological order with ties as
    written, each followed by its result. Calls in or behind a cycle come last.

    Nothing is dropped for being faulty; ``errors`` says what is wrong with it. An id belongs to
    the first call and the first result that bear it in a conversation, and the result must come
    after the call. A block that is not a JSON object, or has a key twice, is kept as a string.

    A null role or text is serialised as null. Null conv_ids form one conversation, null turns
    come last, and a hash of the text orders rows that share a turn. A repeated row repeats its
    prose, but its blocks count once. Other columns are ignored, and no turns give no messages.
    """
    turns = turns.select(
        "conv_id", "turn", *(col(name).cast("string") for name in ("role", "text"))
    )
    blocks = store(_extract_blocks(turns))
    firsts = store(_get_first_occurrences(blocks))
    return (
        _build_text_messages(turns)
        .union(_build_call_messages(blocks.where("is_call"), firsts, tools))
        .union(_build_orphan_results(blocks.where("NOT is_call"), firsts))
    )
