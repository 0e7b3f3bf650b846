"""Reports on join strategies, shuffles and run-to-run changes in logged physical plans."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    lead,
    least,
    lit,
    max_by,
    min_by,
    regexp_extract,
    regexp_replace,
    size,
    stack,
    when,
)

from tripflow.diagnostics.common import (
    EXECUTION_KEY,
    STAGE_KEY,
    STAGE_ATTEMPT_KEY,
    join_rows_to_run_pairs,
    map_stages_to_jobs,
    succeeded,
    with_previous_run,
)
from tripflow.diagnostics.shapes import classify_stages
from tripflow.functions.columns import alias_columns
from tripflow.functions.numbers import safe_divide, total
from tripflow.operators.filters import union_all
from tripflow.operators.hot_keys import NO_HOT_KEYS
from tripflow.plans import text
from tripflow.plans.trees import (
    value_at_boundary_above,
    value_at_boundary_below,
    select_from_last_plan,
    last_plan_nodes,
    preorder_window,
    with_parents,
    with_chain_boundaries,
)
from tripflow.runtime import materialize
from tripflow.sources.datasets import load

IGNORE_UNKNOWN_SIZES_CONF = "spark.tripflow.ignoreUnknownPlanSizes"

# Spark's default for spark.sql.autoBroadcastJoinThreshold.
SMALL_SIDE_BYTES = 10 * 1024 * 1024

# Captures the whole-stage codegen ID from a stage's scope name.
CODEGEN_SCOPE_PATTERN = r"\AWholeStageCodegen \(([0-9]+)\)\z"

OPERATOR_CATEGORIES = {
    "scans": ("Scan",),
    "exchanges": ("Exchange",),
    "broadcast_exchanges": ("BroadcastExchange",),
    "reused_exchanges": ("ReusedExchange",),
    "sort_merge_joins": ("SortMergeJoin",),
    "broadcast_hash_joins": ("BroadcastHashJoin",),
    "shuffled_hash_joins": ("ShuffledHashJoin",),
    "nested_loop_joins": ("BroadcastNestedLoopJoin", "CartesianProduct"),
}


def load_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the SQL plans, applying :func:`strip_unknown_sizes` if enabled in the session config."""
    plans_df = load(spark, data_dir, "sql_plans")
    return (
        strip_unknown_sizes(plans_df)
        if spark.conf.get(IGNORE_UNKNOWN_SIZES_CONF, "false") == "true"
        else plans_df
    )


def plan_versions(plans_df: DataFrame) -> DataFrame:
    """Return one row per plan version, unpivoting any ``first_plan_text`` into its own row as version 0."""
    versions = stack(
        lit(2),
        lit(True),
        "plan_version",
        "plan_text",
        lit(False),
        lit(0),
        "first_plan_text",
    )
    unpivoted_df = plans_df.select(
        *EXECUTION_KEY, versions.alias("is_stored", "plan_version", "plan_text")
    )
    versions_df = unpivoted_df.filter(
        col("is_stored") | col("plan_text").isNotNull()
    ).drop("is_stored")
    return versions_df.withColumn("first_plan_text", lit(None).cast("string"))


def strip_unknown_sizes(plans_df: DataFrame) -> DataFrame:
    """Remove statistics with PiB or EiB sizes, which would otherwise prevent a line from parsing as a node."""
    text_cols = ("plan_text", "first_plan_text")
    return plans_df.withColumns(
        {
            name: regexp_replace(name, text.UNKNOWN_SIZE_PATTERN, "")
            for name in text_cols
        }
    )


def plan_census(plans_df: DataFrame) -> DataFrame:
    """Count scans, exchanges and joins in each execution's final plan, and sort-merge joins in its initial plan."""
    operators = text.operators(text.extract_active_tree("plan_text")).alias("operators")
    operators_df = plan_versions(plans_df).select(
        *EXECUTION_KEY, "plan_version", operators
    )

    def count_operators(names: tuple[str, ...]) -> Column:
        return size(F.filter("operators", lambda operator: operator.isin(*names))).cast(
            "bigint"
        )

    counts_df = operators_df.withColumns(
        {
            category: count_operators(names)
            for category, names in OPERATOR_CATEGORIES.items()
        }
    )
    summary_df = counts_df.groupBy(*EXECUTION_KEY).agg(
        F.max("plan_version").alias("last_version"),
        *[
            max_by(category, "plan_version").alias(category)
            for category in OPERATOR_CATEGORIES
        ],
        min_by("sort_merge_joins", "plan_version").alias("planned_sort_merge_joins"),
    )
    return summary_df.withColumnRenamed("last_version", "plan_version")


def missed_broadcasts(
    plans_df: DataFrame, threshold_bytes: int = SMALL_SIDE_BYTES
) -> DataFrame:
    """Return both input sizes of every sort-merge join and which side, if any, could have been broadcast.

    A node without statistics inherits the size of its only child; with multiple children its size is unknown.
    """
    join_operator = "SortMergeJoin"
    nodes_df = with_parents(
        last_plan_nodes(plans_df, containing=join_operator), "operator", "node_id"
    )
    sized_df = with_chain_boundaries(
        nodes_df, col("size_bytes").isNotNull()
    ).withColumn("size_bytes", value_at_boundary_below("size_bytes"))
    # Emit each node under its parent's key and under its own as side 0, so that childless joins are included.
    parent_and_self = stack(
        lit(2),
        *("parent.index", "parent.operator", "parent.node_id", "side"),
        *("index", "operator", "node_id", lit(0)),
    )
    inputs_df = sized_df.select(
        *EXECUTION_KEY,
        parent_and_self.alias("index", "operator", "node_id", "side"),
        "size_bytes",
    )
    left_bytes, right_bytes = (
        F.max(when(col("side") == side, col("size_bytes"))) for side in (1, 2)
    )
    grouped_by_join = inputs_df.filter(col("operator") == join_operator).groupBy(
        *EXECUTION_KEY, "index", "node_id"
    )
    joins_df = grouped_by_join.agg(
        left_bytes.alias("left_bytes"), right_bytes.alias("right_bytes")
    ).drop("index")
    min_bytes = least("left_bytes", "right_bytes")
    side = when(min_bytes == col("right_bytes"), "right").otherwise("left")
    return joins_df.withColumn(
        "small_side", when(min_bytes <= threshold_bytes, side).otherwise("none")
    )


def exchange_inventory(plans_df: DataFrame) -> DataFrame:
    """List every shuffle in the final plans with its scheme, keys, partition count, size and bytes per partition."""
    nodes_df = with_parents(
        last_plan_nodes(
            plans_df, "Exchange", arguments=text.EXCHANGE_ARGUMENTS_PATTERN
        ),
        "size_bytes",
    )
    exchanges_df = nodes_df.filter(col("operator") == "Exchange")
    partitioning_df = exchanges_df.select(
        *EXECUTION_KEY,
        "node_id",
        *alias_columns(text.parse_partitioning("arguments")),
        "parent.size_bytes",
    )
    return partitioning_df.withColumn(
        "bytes_per_partition", safe_divide(col("size_bytes"), col("partition_count"))
    )


def stage_operators(
    jobs_df: DataFrame, stages_df: DataFrame, plans_df: DataFrame
) -> DataFrame:
    """Return the plan nodes executed by each stage, joined on the whole-stage codegen ID."""
    nodes_df = last_plan_nodes(
        plans_df, unit=text.CODEGEN_ID_PATTERN
    ).withColumnRenamed("operator", "operator_name")
    joined_df = _stage_codegen_units(jobs_df, stages_df).join(
        nodes_df, [*EXECUTION_KEY, "unit"]
    )
    return joined_df.select(
        *STAGE_KEY, "execution_id", "node_id", "operator_name"
    ).distinct()


def shuffle_inputs(
    jobs_df: DataFrame, stages_df: DataFrame, tasks_df: DataFrame, plans_df: DataFrame
) -> DataFrame:
    """Return each stage attempt's shuffle inputs and task shape, to trace skew or spill to its shuffle keys.

    A shuffle's writer is the stage that ran the nearest codegen unit below the exchange on the same branch.
    Its readers are the stage that ran the nearest unit above and any stage that lists the writer as a parent.
    Parent IDs alone are insufficient: under adaptive query execution they refer to skipped placeholder stages.
    """
    units_df = _stage_codegen_units(jobs_df, stages_df).distinct()
    writer_units_df = units_df.withColumnsRenamed(
        {"stage_id": "writer_stage_id", "unit": "below"}
    )
    shuffle_writes_df = materialize(
        _exchanges_between_codegen_units(plans_df).join(
            writer_units_df, [*EXECUTION_KEY, "below"]
        )
    )
    child_stages_df = stages_df.select(
        *STAGE_KEY, explode("parent_ids").alias("writer_stage_id")
    )
    reader_dfs = [
        shuffle_writes_df.join(
            units_df.withColumnRenamed("unit", "above"), [*EXECUTION_KEY, "above"]
        ),
        shuffle_writes_df.join(child_stages_df, ["app_id", "writer_stage_id"]),
    ]
    shuffle_id_cols = ["writer_stage_id", "execution_id", "node_id"]
    dependencies_df = (
        union_all(reader_dfs)
        .filter(col("writer_stage_id") < col("stage_id"))
        .distinct()
    )
    attempts_df = dependencies_df.join(stages_df, STAGE_KEY).join(
        classify_stages(tasks_df), STAGE_ATTEMPT_KEY, "left"
    )
    return attempts_df.select(
        *STAGE_ATTEMPT_KEY,
        *shuffle_id_cols,
        *alias_columns(text.parse_partitioning("arguments")),
        "shape",
    )


def plan_changes(runs_df: DataFrame, plans_df: DataFrame) -> DataFrame:
    """Return operators whose count changed since the workload's previous successful run with logged plans."""
    runs_with_plans_df = runs_df.filter(succeeded()).join(
        plans_df.select("app_id").distinct(), "app_id", "left_semi"
    )
    final_plans_df = select_from_last_plan(
        plans_df, {"operators": text.operators(text.extract_active_tree("plan_text"))}
    )
    nodes_df = final_plans_df.select(
        "app_id", explode("operators").alias("operator_name")
    )
    counts_df = nodes_df.groupBy("app_id", "operator_name").count()
    # Each run has only one row per operator type, so there are no hot keys.
    paired_counts_df = join_rows_to_run_pairs(
        with_previous_run(runs_with_plans_df.drop("settings")), counts_df, NO_HOT_KEYS
    )
    comparison_df = paired_counts_df.groupBy(
        "app_id", "previous_app_id", "operator_name"
    ).agg(
        total(when(~col("is_later"), col("count"))).alias("previous_count"),
        total(when(col("is_later"), col("count"))).alias("new_count"),
    )
    return comparison_df.filter(col("previous_count") != col("new_count"))


def _exchanges_between_codegen_units(plans_df: DataFrame) -> DataFrame:
    """Return each exchange with its ``arguments`` and the nearest codegen units ``below`` and ``above`` it."""
    nodes_df = last_plan_nodes(
        plans_df,
        "Exchange",
        arguments=text.EXCHANGE_ARGUMENTS_PATTERN,
        unit=text.CODEGEN_ID_PATTERN,
    )
    with_boundaries_df = with_chain_boundaries(
        with_parents(nodes_df, "unit"),
        col("unit").isNotNull() | col("operator").endswith("Exchange"),
    )
    with_units_df = with_boundaries_df.withColumns(
        {
            "below": value_at_boundary_below("unit"),
            "above": value_at_boundary_above("unit"),
        }
    )
    child_unit = when(col("has_one_child"), lead("below").over(preorder_window()))
    exchanges_df = with_units_df.withColumn("below", child_unit).filter(
        col("operator") == "Exchange"
    )
    return exchanges_df.select(*EXECUTION_KEY, "node_id", "arguments", "below", "above")


def _stage_codegen_units(jobs_df: DataFrame, stages_df: DataFrame) -> DataFrame:
    """Return each codegen ``unit`` in a stage attempt's scopes, with the stage's SQL execution ID."""
    scopes_df = stages_df.select(
        *STAGE_KEY, explode(array_distinct("scopes")).alias("scope")
    )
    units_df = scopes_df.select(
        *STAGE_KEY, regexp_extract("scope", CODEGEN_SCOPE_PATTERN, 1).alias("unit")
    ).filter(col("unit") != "")
    return units_df.join(
        map_stages_to_jobs(jobs_df, "execution_id").drop("job_id"), STAGE_KEY
    )
