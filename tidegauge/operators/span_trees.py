"""Resolve span trees, computing each span's depth and root span.

Both strategies use pointer doubling. Every span points to an ancestor, and each iteration replaces
that pointer with the ancestor's pointer, so a chain of depth ``d`` takes ``log2(d)`` iterations.
Small traces are resolved with array functions in a single row. Large traces use iterative self-joins.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.columns import with_column_computed_once
from tidegauge.functions.text import null_if_empty
from tidegauge.scratch import materialize

# Traces with at most this many spans are collected and resolved in a single row.
MAX_ROWS_OF_SMALL_TRACE = 4096

MAX_BROADCAST_TRACE_IDS = 1_000_000


def span_depths(
    spans: DataFrame, small_trace_rows: int = MAX_ROWS_OF_SMALL_TRACE
) -> DataFrame:
    """Return one row per trace and span ID, with ``depth``, ``top_span_id`` and ``orphaned``.

    A root span has no parent in its trace; its tree is orphaned if it references a missing parent.
    A span with multiple parent IDs uses the minimum. Spans in or below a cycle get nulls.
    """
    edges = spans.select(
        "trace_id", "span_id", null_if_empty(F.col("parent_span_id")).alias("parent")
    )
    large_traces = (
        edges.groupBy("trace_id").count().filter(F.col("count") > small_trace_rows)
    )
    large_traces = materialize(large_traces.select("trace_id"), "large-traces")
    large_trace_count = large_traces.count()
    if large_trace_count <= MAX_BROADCAST_TRACE_IDS:
        large_traces = F.broadcast(large_traces)
    small_trace_edges = edges.join(large_traces, "trace_id", "left_anti").repartition(
        "trace_id"
    )
    resolved = _resolve_within_rows(_parent_links(small_trace_edges))
    if large_trace_count == 0:
        return resolved
    large_trace_links = _parent_links(edges).join(large_traces, "trace_id", "left_semi")
    return resolved.unionByName(_resolve_by_joins(large_trace_links))


def _parent_links(edges: DataFrame) -> DataFrame:
    return edges.groupBy("trace_id", "span_id").agg(F.min("parent").alias("parent"))


def _resolve_within_rows(links: DataFrame) -> DataFrame:
    """Resolve traces known to fit in a single row, using array indices as pointers."""
    spans = F.col("spans")

    def make_pointer(ancestor_idx: Column, depth: Column) -> Column:
        return F.struct(ancestor_idx.alias("up"), depth.alias("depth"))

    def init_pointer(parent: Column, idx: Column) -> Column:
        return F.when(parent >= 0, make_pointer(parent, F.lit(1))).otherwise(
            make_pointer(idx, F.lit(0))
        )

    def advance_pointers(pointers: Column, _: Column) -> Column:
        ancestors = F.transform(
            pointers, lambda pointer: F.get(pointers, pointer["up"])
        )
        return F.zip_with(
            pointers,
            ancestors,
            lambda a, b: make_pointer(b["up"], a["depth"] + b["depth"]),
        )

    def resolve_span(span: Column, pointer: Column) -> Column:
        root = F.get(spans, pointer["up"])
        # Only root spans keep depth 0. A pointer that ends at any other span indicates a cycle.
        reaches_root = F.get("pointers", pointer["up"])["depth"] == 0
        return F.struct(
            span["span_id"].alias("span_id"),
            F.when(reaches_root, pointer["depth"]).alias("depth"),
            F.when(reaches_root, root["span_id"]).alias("top_span_id"),
            F.when(reaches_root, root["parent"].isNotNull()).alias("orphaned"),
        )

    def find_span_index(span_id: Column) -> Column:
        """Binary search the sorted spans for an ID; return its index, or null if not found."""

        def advance(idx: Column, stride: Column) -> Column:
            can_advance = F.get(spans, idx + stride)["span_id"] <= span_id
            return F.when(can_advance, idx + stride).otherwise(idx)

        def check_match(idx: Column) -> Column:
            return F.when(F.get(spans, idx)["span_id"] == span_id, idx)

        return F.aggregate("strides", F.lit(0), advance, check_match)

    exponents = F.sequence(F.floor(F.log2(F.size(spans))), F.lit(0))
    strides = F.transform(exponents, lambda exponent: F.pow(2, exponent).cast("int"))
    parent_indices = F.transform(spans["parent"], find_span_index)
    pointers = F.aggregate(
        "strides", F.transform(parent_indices, init_pointer), advance_pointers
    )
    sorted_spans = F.sort_array(F.collect_list(F.struct("span_id", "parent"))).alias(
        "spans"
    )
    traces = with_column_computed_once(
        links.groupBy("trace_id").agg(sorted_spans), "strides", strides
    )
    traces = with_column_computed_once(traces, "pointers", pointers)
    return traces.select(
        "trace_id", F.inline(F.zip_with(spans, "pointers", resolve_span))
    )


def _resolve_by_joins(links: DataFrame) -> DataFrame:
    """Resolve traces of any size with iterative self-joins.

    Each span tracks its highest known ancestor and uses that ancestor's ``parent`` as the next
    join key. ``orphaned`` stays null until the span is resolved.
    """
    initial_columns = {
        "top_span_id": F.col("span_id"),
        "depth": F.lit(0).cast("long"),
        "orphaned": F.when(F.col("parent").isNull(), False),
    }
    state, unresolved_count = _checkpoint_pass(links.withColumns(initial_columns))
    # Each iteration resolves the shallowest unresolved span, so no progress means only cycles remain.
    previous_count = None
    while unresolved_count not in (0, previous_count):
        previous_count = unresolved_count
        state, unresolved_count = _checkpoint_pass(_double_pointers(state))
    is_resolved = F.col("orphaned").isNotNull()
    return state.select(
        "trace_id",
        "span_id",
        F.when(is_resolved, F.col("depth")).cast("int").alias("depth"),
        F.when(is_resolved, F.col("top_span_id")).alias("top_span_id"),
        "orphaned",
    )


def _double_pointers(state: DataFrame) -> DataFrame:
    """Run one iteration. Both join sides are read from files, so AQE can split a skewed parent key."""
    unresolved = state.filter(F.col("orphaned").isNull()).alias("own")
    ancestors = state.alias("above")
    join_condition = [
        F.col("own.trace_id") == F.col("above.trace_id"),
        F.col("own.parent") == F.col("above.span_id"),
    ]
    is_parent_missing = F.col("above.span_id").isNull()
    updated = unresolved.join(ancestors, join_condition, "left").select(
        "own.trace_id",
        "own.span_id",
        "above.parent",
        F.coalesce("above.top_span_id", "own.top_span_id").alias("top_span_id"),
        (F.col("own.depth") + F.coalesce(F.col("above.depth") + 1, F.lit(0))).alias(
            "depth"
        ),
        F.when(is_parent_missing, True)
        .otherwise(F.col("above.orphaned"))
        .alias("orphaned"),
    )
    return updated.unionByName(state.filter(F.col("orphaned").isNotNull()))


def _checkpoint_pass(state: DataFrame) -> tuple[DataFrame, int]:
    checkpointed = materialize(state, "span-pointers")
    return checkpointed, checkpointed.filter(F.col("orphaned").isNull()).count()
