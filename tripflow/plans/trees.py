"""Helpers that flatten each SQL execution's final plan into a table of nodes and traverse it.

The required parts of the plan text are extracted before the latest version is selected, so the full
text is never shuffled. That single shuffle co-locates each plan's nodes, and every window in this
module is scoped to one plan.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    desc,
    explode,
    inline,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    row_number,
    sequence,
    struct,
    transform,
    when,
)

from tripflow.diagnostics.common import EXECUTION_KEY
from tripflow.functions.columns import alias_columns
from tripflow.plans import text


def select_from_last_plan(
    plans_df: DataFrame, exprs: Mapping[str, Column]
) -> DataFrame:
    """Return one row per SQL execution with ``exprs`` evaluated on its final plan."""
    # Without the explode, Spark would sort the full plan texts before evaluating the expressions.
    projected_df = plans_df.withColumn(
        "reduced", explode(array(struct(*alias_columns(exprs))))
    )
    final_plans_df = projected_df.groupBy(*EXECUTION_KEY).agg(
        max_by("reduced", "plan_version").alias("last")
    )
    return final_plans_df.select(*EXECUTION_KEY, "last.*")


def last_plan_nodes(
    plans_df: DataFrame, containing: str = "", **detail_patterns: str
) -> DataFrame:
    """Return the nodes of final plans whose active tree includes ``containing``, with a preorder ``index``.

    Each extra keyword argument maps an output column name to a pattern for :func:`text.extract_details`.
    """
    detail_exprs = {
        name: text.extract_details("plan_text", pattern)
        for name, pattern in detail_patterns.items()
    }
    final_plans_df = select_from_last_plan(
        plans_df, {"tree": text.extract_active_tree("plan_text"), **detail_exprs}
    )
    trees_df = final_plans_df.filter(col("tree").contains(containing))
    if not detail_patterns:
        return trees_df.select(*EXECUTION_KEY, inline(text.nodes("tree")))

    # Explode nodes and details into one table and match them with a window on node ID to avoid a join.
    def make_entry_builder(entry_type: str) -> Callable[[Column], Column]:
        return lambda item: struct(
            item["node_id"].alias("id"),
            *[
                (item if field == entry_type else lit(None)).alias(field)
                for field in ("node", *detail_patterns)
            ],
        )

    entries = [
        transform(text.nodes("tree"), make_entry_builder("node")),
        *[transform(name, make_entry_builder(name)) for name in detail_patterns],
    ]
    node_window = Window.partitionBy(*EXECUTION_KEY, "id")
    node_details = {
        name: F.max(f"{name}.detail").over(node_window) for name in detail_patterns
    }
    entries_df = trees_df.select(*EXECUTION_KEY, inline(concat(*entries))).withColumns(
        node_details
    )
    return entries_df.filter(col("node").isNotNull()).select(
        *EXECUTION_KEY, "node.*", *detail_patterns
    )


def with_parents(nodes_df: DataFrame, *columns: str) -> DataFrame:
    """Add a ``parent`` struct with the ``index`` and given columns of the nearest preceding, less indented node.

    When the indent increases, the previous line becomes the parent for every indent level in between. That
    parent is forward-filled within each level until a later increase replaces it.
    """
    indent = col("indent")
    previous = col("before")
    lagged_df = nodes_df.withColumn(
        "before", lag(struct("index", "indent", *columns)).over(preorder_window())
    )
    first_level = least(indent, previous["indent"] + 1)
    levels_df = lagged_df.withColumn("level", explode(sequence(first_level, indent)))
    parent = last(when(previous["indent"] < indent, previous), ignorenulls=True).over(
        preorder_window("level")
    )
    return (
        levels_df.withColumn("parent", parent)
        .filter(col("level") == indent)
        .drop("before", "level")
    )


def with_chain_boundaries(nodes_df: DataFrame, is_target: Column) -> DataFrame:
    """Mark the boundaries of single-child chains: target nodes, nodes with multiple children, and leaves.

    Expects the output of :func:`with_parents`. Adds ``is_stop``, ``follows_stop``, ``has_one_child`` and
    ``side``, the node's 1-based position among its siblings.
    """
    sibling_window = preorder_window("parent.index")
    is_only_child = (
        lag("index").over(sibling_window).isNull()
        & lead("index").over(sibling_window).isNull()
    )
    ranked_df = nodes_df.withColumns(
        {"side": row_number().over(sibling_window), "is_only_child": is_only_child}
    )
    parent_of_next = lead(when(col("is_only_child"), col("parent.index"))).over(
        preorder_window()
    )
    with_child_flag_df = ranked_df.withColumn(
        "has_one_child", parent_of_next.eqNullSafe(col("index"))
    )
    with_boundaries_df = with_child_flag_df.withColumn(
        "is_stop", is_target | ~col("has_one_child")
    )
    return with_boundaries_df.withColumn(
        "follows_stop", lag("is_stop").over(preorder_window())
    )


def value_at_boundary_below(column: str) -> Column:
    """Return a column's value at the nearest chain boundary at or below each node.

    Relies on an only child immediately following its parent in preorder.
    """
    bottom_up_window = Window.partitionBy(*EXECUTION_KEY).orderBy(desc("index"))
    return last(when(col("is_stop"), struct(column)), ignorenulls=True).over(
        bottom_up_window
    )[column]


def value_at_boundary_above(column: str) -> Column:
    """Return a column's value at the nearest chain boundary above each node. It must be a field of ``parent``."""
    return last(
        when(col("follows_stop"), struct(f"parent.{column}")), ignorenulls=True
    ).over(preorder_window())[column]


def preorder_window(*partition_cols: str) -> WindowSpec:
    """Return a window over each plan's nodes in preorder, further partitioned by ``partition_cols``."""
    return Window.partitionBy(*EXECUTION_KEY, *partition_cols).orderBy("index")
