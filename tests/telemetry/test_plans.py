from tests.support import assert_rows_equal, frame, physical_plan
from tripflow.plans.reports import (
    exchange_inventory,
    missed_broadcasts,
    plan_census,
    strip_unknown_sizes,
)

BRANCHES = 4000


def make_wide_plan() -> str:
    """Build a synthetic plan that unions many joins. The left side of join n has n bytes and n partitions."""
    tree_lines = ["== Physical Plan ==", "Union (0)"]
    detail_blocks = []
    for branch in range(1, BRANCHES + 1):
        join, stage, exchange, scan = range(4 * branch, 4 * branch + 4)
        tree_lines += [
            f":- * SortMergeJoin Inner ({join})",
            f":  :- ShuffleQueryStage ({stage}), Statistics(sizeInBytes={branch}.0 B)",
            f":  :  +- Exchange ({exchange})",
            f":  +- Scan parquet lookup ({scan}), Statistics(sizeInBytes=8.0 TiB)",
        ]
        detail_blocks.append(
            f"({exchange}) Exchange\nInput [1]: [a#1]\nArguments: hashpartitioning(a#1, {branch}), X"
        )
    return "\n".join(tree_lines) + "\n\n\n" + "\n\n".join(detail_blocks)


def test_large_plan_is_fully_parsed_with_one_shuffle(spark):
    plans = frame(
        spark, "sql_plans", [("a", 0, 0, "", None), ("a", 0, 1, make_wide_plan(), None)]
    )
    joins = missed_broadcasts(plans).select("left_bytes", "right_bytes", "small_side")
    assert_rows_equal(
        joins, [(float(branch), 2.0**43, "left") for branch in range(1, BRANCHES + 1)]
    )
    exchanges = exchange_inventory(plans).select(
        "partition_count", "bytes_per_partition"
    )
    assert physical_plan(exchanges).count("Exchange hashpartitioning") == 1
    assert_rows_equal(exchanges, [(branch, 1.0) for branch in range(1, BRANCHES + 1)])


def test_node_with_unknown_size_is_parsed_only_after_stripping_size(spark):
    plan_text = "== Physical Plan ==\nScan a (1), Statistics(sizeInBytes=8.0 EiB)\n+- Scan b (2)"
    plans = frame(spark, "sql_plans", [("a", 0, 0, plan_text, None)])
    assert [
        plan_census(df).first().scans for df in (plans, strip_unknown_sizes(plans))
    ] == [1, 2]
