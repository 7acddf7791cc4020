"""Format tool-use conversations: link calls to results, then order, validate and canonicalize.

A conversation consists of ``conv_id``, ``turn``, ``role``, ``text`` rows. Two roles contain JSON::

    tool_call    {"id": "b", "name": "fetch", "arguments": {"page": 2}, "depends_on": ["a"]}
    tool_result  {"id": "b", "content": <any JSON>}

Every step is a DataFrame operation, and none collects a whole conversation in one task. Message
text is materialized once and shuffled once; linking and ordering don't need it.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_sort,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    parse_json,
    schema_of_variant,
    size,
    sort_array,
    struct,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from weftmart.llm.frames import stored_steps
from weftmart.llm.json_schema import find_schema_violations
from weftmart.operators.joins import salted_lookup
from weftmart.operators.ordering import nulls_last, add_row_numbers
from weftmart.sources.scratch import checkpoint, materialize

CALL, RESULT = "tool_call", "tool_result"
MESSAGES_PER_PART = 256

_TURN_COLUMNS = ["conv_id", "turn", "role"]
_CALL_KEY = ["first_row", "call_id"]


def link_tool_calls(turns: DataFrame, tool_schemas: Mapping[str, Mapping]) -> DataFrame:
    """Link tool calls to their results, then order and validate the messages.

    Returns ``conv_id``, ``position``, ``turn``, ``role``, ``call_id``, ``errors`` and ``message``
    for each input row. ``tool_schemas`` maps each tool to the JSON Schema of its arguments.
    ``position`` is zero-based and follows turn order, except that calls come after their
    dependencies and results follow their call. ``message`` is compact JSON with sorted keys and no
    null fields.

    No rows are dropped. ``errors`` lists schema violations and any of ``malformed`` (the raw text
    is kept as content), ``unknown_tool``, ``duplicate``, ``no_result``, ``no_call``,
    ``unknown_dependency`` and ``cyclic_dependency``; calls in or downstream of a cycle are not
    reordered. If calls or results share an id, including duplicate rows, the first is used. Null
    turns sort last, ties are broken by role and text hash, and rows with a null ``conv_id`` form
    one conversation. Text is never truncated, other columns are ignored, and empty input produces
    empty output.
    """
    parsed = _parse_turns(turns, tool_schemas).withColumn(
        "row_id", monotonically_increasing_id()
    )
    parsed = materialize(parsed)
    with stored_steps(turns.sparkSession):
        positions = checkpoint(_resolve_positions(_add_row_numbers(parsed)))
    return parsed.join(positions, "row_id").select(
        *("conv_id", "position", "turn", "role", "call_id"),
        concat("link_errors", "faults").alias("errors"),
        _build_message_column().alias("message"),
    )


def render_conversations(
    messages: DataFrame, per_part: int = MESSAGES_PER_PART
) -> DataFrame:
    """Render ``{"messages":[...]}`` as ``json`` with a ``valid`` flag per ``conv_id`` and ``part``.

    Conversations with more than ``per_part`` messages are split into multiple parts.
    """
    sorted_messages = sort_array(collect_list(struct("position", "message")))["message"]
    payload = concat(lit('{"messages":['), array_join(sorted_messages, ","), lit("]}"))
    return messages.groupBy(
        "conv_id", expr(f"position DIV {per_part}").alias("part")
    ).agg(payload.alias("json"), bool_and(size("errors") == 0).alias("valid"))


def _parse_turns(turns: DataFrame, tool_schemas: Mapping[str, Mapping]) -> DataFrame:
    """Parse each turn's JSON fields and record argument validation errors in ``faults``."""
    is_call = col("role") == CALL
    is_result = col("role") == RESULT

    # Wrap in brackets so that trailing content after the JSON value is rejected, not ignored.
    bracketed = try_parse_json(concat(lit("["), "text", lit("]")))
    values = when(
        is_call | is_result, try_variant_get(bracketed, "$", "array<variant>")
    )
    body = when(size("values") == 1, get("values", 0))

    def get_field(name: str, data_type: str) -> Column:
        return try_variant_get(body, f"$.{name}", data_type)

    # Some services send the arguments as a JSON-encoded string.
    raw_args = get_field("arguments", "variant")
    encoded_args = when(
        schema_of_variant(raw_args) == "STRING", get_field("arguments", "string")
    )
    arguments = coalesce(try_parse_json(encoded_args), raw_args, parse_json(lit("{}")))
    errors = array(lit("unknown_tool"))
    for name, schema in tool_schemas.items():
        errors = when(
            col("name") == name, find_schema_violations(col("given"), schema)
        ).otherwise(errors)

    has_id = isnotnull("call_id")
    dependencies = array_sort(
        array_distinct(array_compact(get_field("depends_on", "array<string>")))
    )
    return (
        turns.select(*_TURN_COLUMNS, "text", values.alias("values"))
        .withColumn("call_id", get_field("id", "string"))
        .withColumn("name", when(has_id & is_call, get_field("name", "string")))
        .withColumn("given", when(has_id & is_call, arguments))
        .select(
            *(*_TURN_COLUMNS, "call_id", "name"),
            xxhash64("text").alias("text_hash"),
            when(~has_id, col("text")).alias("text"),
            to_json("given").alias("arguments"),
            when(has_id & is_result, to_json(get_field("content", "variant"))).alias(
                "content"
            ),
            when(has_id & is_call & (size(dependencies) > 0), dependencies).alias(
                "depends_on"
            ),
            when(has_id & is_call, errors).otherwise(array()).alias("faults"),
        )
    )


def _add_row_numbers(parsed: DataFrame) -> DataFrame:
    """Add a global ``row_no`` in turn order, and the ``first_row`` of each row's conversation."""
    projected = parsed.select(
        *_TURN_COLUMNS, "text_hash", "row_id", "call_id", "name", "depends_on"
    )
    rows = add_row_numbers(
        projected, nulls_last(*_TURN_COLUMNS, "text_hash", "row_id"), "row_no"
    )
    first_rows = rows.groupBy("conv_id").agg(F.min("row_no").alias("first_row"))
    return materialize(
        salted_lookup(rows.drop("text_hash"), first_rows, ["conv_id"], "row_no")
    )


def _resolve_positions(rows: DataFrame) -> DataFrame:
    """Return the ``position``, called ``tool`` and ``link_errors`` for each ``row_id``."""
    links = _match_calls_to_results(rows)
    dependencies = _build_dependency_edges(rows, links)
    unknown_deps = dependencies.filter(isnull("needed")).select(
        "call_row", lit(True).alias("unknown")
    )
    dependency_status = _compute_topological_order(dependencies).join(
        unknown_deps.distinct(), "call_row", "full"
    )
    calls_with_status = links.dropna(subset="call_row").join(
        dependency_status, "call_row", "left"
    )
    orphan_results = links.filter(isnull("call_row"))
    calls = materialize(
        calls_with_status.unionByName(orphan_results, allowMissingColumns=True)
    )

    base_row = coalesce("call_row", "row_no")
    topological_key = coalesce("place", base_row), coalesce("depth", lit(0))
    sort_key = struct(
        *topological_key, base_row, col("row_no") != base_row, "row_no"
    ).alias("order")
    joined = salted_lookup(rows, calls, _CALL_KEY, "row_no")
    annotated = joined.select(
        "row_id",
        "first_row",
        "tool",
        _build_errors_column().alias("link_errors"),
        sort_key,
    )
    numbered = add_row_numbers(materialize(annotated), ["order"], "position")
    return numbered.selectExpr(
        "row_id", "position - first_row AS position", "tool", "link_errors"
    )


def _match_calls_to_results(rows: DataFrame) -> DataFrame:
    """Join the first call and first result for each id; both sides are unique on the join key."""
    rows_with_id = rows.filter(isnotnull("call_id"))
    calls = (
        rows_with_id.filter(col("role") == CALL)
        .groupBy(*_CALL_KEY)
        .agg(F.min("row_no").alias("call_row"), min_by("name", "row_no").alias("tool"))
    )
    results = (
        rows_with_id.filter(col("role") == RESULT)
        .groupBy(*_CALL_KEY)
        .agg(F.min("row_no").alias("result_row"))
    )
    return materialize(calls.join(results.hint("shuffle_hash"), _CALL_KEY, "full"))


def _build_dependency_edges(rows: DataFrame, links: DataFrame) -> DataFrame:
    """Build edges from each ``call_row`` to its dependency's row, ``needed`` (null if unknown)."""
    dependencies = materialize(
        rows.select("first_row", col("row_no").alias("call_row"), "depends_on")
        .join(links.select("call_row"), "call_row", "left_semi")
        .select("first_row", "call_row", explode("depends_on").alias("call_id"))
    )
    call_lookup = links.select(*_CALL_KEY, col("call_row").alias("needed"))
    return materialize(
        salted_lookup(dependencies, call_lookup, _CALL_KEY, "call_row").drop("call_id")
    )


def _compute_topological_order(dependencies: DataFrame) -> DataFrame:
    """Return ``place``, ``depth`` and ``cyclic`` for each ``call_row`` that may need reordering.

    ``place`` is the latest row among the call and its transitive dependencies, and ``depth`` is the
    length of its longest dependency chain; sorting by both gives a topological order. Conversations
    in which every call already follows its dependencies are skipped. In the others, edges are
    resolved iteratively, and any that remain open are in or downstream of a cycle.
    """
    known_deps = dependencies.filter(isnotnull("needed"))
    out_of_order = (
        known_deps.filter("needed >= call_row").select("first_row").distinct()
    )
    edges = materialize(
        salted_lookup(
            known_deps, out_of_order, ["first_row"], "call_row", how="inner"
        ).selectExpr(
            *("call_row", "needed", "greatest(call_row, needed) AS place"),
            *("1L AS depth", "1L AS hops", "true AS open"),
        )
    )
    n_edges = edges.count()
    n_open, prev_n_open = n_edges, None
    while n_open not in (0, prev_n_open):
        edges = materialize(
            _advance(edges, n_edges).unionByName(edges.filter("NOT open"))
        )
        n_open, prev_n_open = edges.filter("open").count(), n_open
    is_cyclic = bool_or("open")
    order_columns = (
        when(~is_cyclic, F.max(name)).alias(name) for name in ("place", "depth")
    )
    return edges.groupBy("call_row").agg(*order_columns, is_cyclic.alias("cyclic"))


def _advance(edges: DataFrame, most_hops: int) -> DataFrame:
    """Advance the open edges by one iteration. Each represents a path of ``hops`` dependencies.

    As in Kahn's algorithm, an edge is resolved once its target has no pending dependencies. If the
    target has exactly one, the edge skips to it (pointer jumping), so each iteration halves a chain.
    """
    pending_dep = when(col("open"), col("needed"))
    targets = edges.groupBy("call_row").agg(
        F.max("place").alias("its_place"),
        F.max("depth").alias("its_depth"),
        bool_or("open").alias("waiting"),
        when(F.min(pending_dep) == F.max(pending_dep), F.min(pending_dep)).alias(
            "onward"
        ),
        F.max(when(col("open"), col("hops"))).alias("its_hops"),
    )
    targets = targets.withColumnRenamed("call_row", "needed")
    return salted_lookup(
        edges.filter("open"), targets, ["needed"], "call_row"
    ).selectExpr(
        "call_row",
        "nvl(onward, needed) AS needed",
        "greatest(place, its_place) AS place",
        "greatest(depth, hops + its_depth) AS depth",
        # Cap hops to prevent overflow; only a path around a cycle can exceed the edge count.
        f"least(hops + nvl2(onward, its_hops, 0), {most_hops}L) AS hops",
        "nvl(waiting, false) AS open",
    )


def _build_errors_column() -> Column:
    is_call = col("role") == CALL
    is_result = col("role") == RESULT
    is_first_call = col("row_no") == col("call_row")
    is_first_result = col("row_no") == col("result_row")
    conditions = {
        "malformed": (is_call | is_result) & isnull("call_id"),
        "duplicate": (is_call & ~is_first_call) | (is_result & ~is_first_result),
        "no_result": is_first_call & isnull("result_row"),
        "no_call": isnotnull("result_row") & isnull("call_row"),
        "unknown_dependency": is_first_call & col("unknown"),
        "cyclic_dependency": is_first_call & col("cyclic"),
    }
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )


def _build_message_column() -> Column:
    """Serialize the message to JSON with fields in name order; variants already sort their keys."""
    fields = struct(
        parse_json("arguments").alias("arguments"),
        coalesce(parse_json("content"), col("text").cast("variant")).alias("content"),
        "depends_on",
        col("call_id").alias("id"),
        when(col("role") == RESULT, col("tool")).otherwise(col("name")).alias("name"),
        "role",
    )
    return to_json(fields, {"ignoreNullFields": "true"})
