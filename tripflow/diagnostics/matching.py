"""Match stages between two runs whose plans differ.

Stages are matched in passes with progressively looser signatures. Stages that share a signature
are paired in execution order, which avoids an all-pairs comparison.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_join,
    array_union,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    min_by,
    regexp_extract,
    size,
    sort_array,
    stack,
    struct,
    substring_index,
    transform,
    when,
)

from tripflow.diagnostics.common import (
    SIDES,
    STAGE_KEY,
    elapsed_ms,
    left_join_fill_zero,
    find_large_runs,
    value_for_side,
    join_rows_to_run_pairs,
    map_stages_to_jobs,
    succeeded,
    with_previous_run,
)
from tripflow.functions.numbers import total
from tripflow.operators.filters import all_not_null, union_all
from tripflow.operators.ordered import with_row_number
from tripflow.plans.reports import stage_operators
from tripflow.runtime import materialize

RUN_PAIR_KEY = ["app_id", "previous_app_id"]

# Generic operators that do not help identify a stage.
IGNORED_OPERATORS = [
    "WholeStageCodegen",
    "AQEShuffleRead",
    "ColumnarToRow",
    "Project",
    "Execute",
]

# Extracts the logical operation from a physical operator name, e.g. Join from SortMergeJoin.
CORE_OPERATOR_PATTERN = "(Join|Aggregate|Window|Write|Scan)(?:Files)?$"


def match_stages(
    runs: DataFrame,
    jobs: DataFrame,
    stages: DataFrame,
    tasks: DataFrame,
    plans: DataFrame,
) -> DataFrame:
    """Match the stages of each successful run to those of the previous run.

    For matched stages, ``relation`` is ``same`` or ``changed``, and ``matched_on`` names the matching pass.
    An unmatched stage is ``merged`` into, or ``split`` from, an adjacent stage's counterpart if that performs
    its operations in the other run, as when a broadcast moves a join into the scan stage. Otherwise it is
    ``removed`` or ``added``.
    """
    features = materialize(_build_stage_features(jobs, stages, tasks, plans))
    runs_with_stages = (
        runs.filter(succeeded())
        .drop("settings")
        .join(features.select("app_id").distinct(), "app_id", "left_semi")
    )
    large_runs = find_large_runs(features)
    unmatched = join_rows_to_run_pairs(
        with_previous_run(runs_with_stages), features, large_runs
    )
    matches = []
    for pass_name, signature in _build_match_signatures().items():
        pass_results = materialize(
            _match_by_signature(unmatched, signature, split=bool(large_runs))
        )
        is_matched = all_not_null("before", "after")
        matches.append(
            pass_results.filter(is_matched).withColumn("matched_on", lit(pass_name))
        )
        unmatched_stage = coalesce("after", "before").alias("stage")
        unmatched = pass_results.filter(~is_matched).select(
            *RUN_PAIR_KEY, col("after").isNotNull().alias("is_later"), unmatched_stage
        )

    pairs = union_all(matches)
    relation = when(
        col("before.operators") == col("after.operators"), "same"
    ).otherwise("changed")
    return union_all(
        [pairs.withColumn("relation", relation), _classify_unmatched(unmatched, pairs)]
    ).select(
        "app_id",
        col("previous_app_id").alias("before_app_id"),
        *_before_and_after("stage_id"),
        "relation",
        "matched_on",
        array_join(array_except("before.operators", "after.operators"), ",").alias(
            "operators_lost"
        ),
        array_join(array_except("after.operators", "before.operators"), ",").alias(
            "operators_gained"
        ),
        *_before_and_after("wall_ms"),
        *_before_and_after("task_ms"),
    )


def _before_and_after(field: str) -> list[Column]:
    return [col(f"{side}.{field}").alias(f"{side}_{field}") for side in SIDES]


def _build_match_signatures() -> dict[str, Column]:
    """Build the signature to match on in each pass. Stages with a null signature are not matched in that pass."""
    description, call_site, sources, operators, output = (
        col("stage")[field]
        for field in ("description", "call_site", "sources", "operators", "output")
    )
    return {
        "everything": struct(description, call_site, sources, operators),
        "source": when(size(sources) > 0, struct(description, sources)),
        "output": when(output != "exchange", struct(description, output)),
        "work": struct(sources, output, _extract_core_operators(operators)),
    }


def _extract_core_operators(operators: Column) -> Column:
    operator_types = transform(
        operators, lambda operator: regexp_extract(operator, CORE_OPERATOR_PATTERN, 1)
    )
    return sort_array(array_except(operator_types, lit([""])))


def _build_stage_features(
    jobs: DataFrame, stages: DataFrame, tasks: DataFrame, plans: DataFrame
) -> DataFrame:
    """Build one row per stage, with a ``stage`` struct of the features used to match it across runs."""
    per_stage = stages.groupBy(*STAGE_KEY).agg(
        min_by(struct("name", "parent_ids", "scopes"), "stage_attempt").alias("first"),
        total(elapsed_ms()).alias("wall_ms"),
    )
    plan_nodes = stage_operators(jobs, stages, plans)
    compiled_operators = plan_nodes.groupBy(*STAGE_KEY).agg(
        collect_set("operator_name").alias("compiled")
    )
    stage_details = per_stage.join(
        map_stages_to_jobs(jobs, "description"), STAGE_KEY, "left"
    ).join(compiled_operators, STAGE_KEY, "left")
    stages_with_metrics = left_join_fill_zero(
        stage_details,
        tasks.groupBy(*STAGE_KEY).agg(F.sum("duration_ms").alias("task_ms")),
        STAGE_KEY,
    )

    scopes = array_compact(coalesce("first.scopes", array()))
    scope_names = transform(scopes, lambda scope: substring_index(scope, " ", 1))
    operators = array_except(
        array_union(scope_names, coalesce("compiled", array())), lit(IGNORED_OPERATORS)
    )
    output = (
        when(array_contains(scope_names, "WriteFiles"), "files")
        .when(
            arrays_overlap(scope_names, lit(["Exchange", "BroadcastExchange"])),
            "exchange",
        )
        .otherwise("result")
    )
    stage = struct(
        "stage_id",
        "description",
        col("first.name").alias("call_site"),
        sort_array(F.filter(scopes, lambda scope: scope.startswith("Scan "))).alias(
            "sources"
        ),
        sort_array(operators).alias("operators"),
        output.alias("output"),
        "first.parent_ids",
        "wall_ms",
        "task_ms",
    )
    return stages_with_metrics.select("app_id", stage.alias("stage"))


def _match_by_signature(
    candidates: DataFrame, signature: Column, split: bool
) -> DataFrame:
    """Pair the n-th stage with a given signature in one run with the n-th such stage in the other."""
    side_if_null = when(signature.isNull(), col("is_later"))
    with_signature = candidates.withColumn(
        "signature", struct(signature.alias("shared"), side_if_null.alias("own"))
    )
    numbered_stages = with_row_number(
        with_signature,
        [*RUN_PAIR_KEY, "is_later", "signature"],
        ["stage.stage_id"],
        "slot",
        split,
    )
    match_groups = numbered_stages.groupBy(*RUN_PAIR_KEY, "signature", "slot")
    return match_groups.agg(
        *[value_for_side(side, "stage").alias(side) for side in SIDES]
    ).drop("signature", "slot")


def _classify_unmatched(unmatched: DataFrame, pairs: DataFrame) -> DataFrame:
    """Classify each unmatched stage by whether a parent's or child's counterpart performs its operations."""
    sides = stack(lit(2), lit(False), "before", "after", lit(True), "after", "before")
    neighbours = pairs.select(
        *RUN_PAIR_KEY, sides.alias("is_later", "neighbour", "partner")
    )
    neighbours = neighbours.withColumn(
        "extra_work",
        _extract_core_operators(
            array_except("partner.operators", "neighbour.operators")
        ),
    )
    neighbours = neighbours.filter(size("extra_work") > 0)
    run_key = [*RUN_PAIR_KEY, "is_later"]
    edge_keys = [
        (explode("stage.parent_ids"), col("neighbour.stage_id")),
        (col("stage.stage_id"), explode("neighbour.parent_ids")),
    ]
    adjacent = union_all(
        unmatched.withColumn("parent", left_key).join(
            neighbours.withColumn("parent", right_key), [*run_key, "parent"]
        )
        for left_key, right_key in edge_keys
    )
    candidates = adjacent.filter(
        arrays_overlap("extra_work", _extract_core_operators(col("stage.operators")))
    )
    selected_partners = candidates.groupBy(
        *run_key, col("stage.stage_id").alias("stage_id")
    ).agg(F.min("partner").alias("partner"))
    with_partner = unmatched.withColumn("stage_id", col("stage.stage_id")).join(
        selected_partners, [*run_key, "stage_id"], "left"
    )

    is_later = col("is_later")
    stage = col("stage")
    partner = col("partner")
    split_or_merged = when(is_later, "split").otherwise("merged")
    return with_partner.select(
        *RUN_PAIR_KEY,
        when(is_later, partner).otherwise(stage).alias("before"),
        when(is_later, stage).otherwise(partner).alias("after"),
        when(partner.isNotNull(), split_or_merged)
        .when(is_later, "added")
        .otherwise("removed")
        .alias("relation"),
    )
