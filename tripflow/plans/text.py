"""Column expressions that parse physical plans printed by ``explain("formatted")``.

The text starts with the active tree, one node per line. In an adaptive plan, the initial tree comes
next. The trees are followed by a detail block for each node.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    substring_index,
    transform,
    when,
)

SIZE_UNITS = ("B", "KiB", "MiB", "GiB", "TiB")

# Spark prints an unknown size as 8.0 EiB, and estimates derived from it in PiB.
UNKNOWN_SIZE_PATTERN = r", Statistics\(sizeInBytes=\S+ [PE]iB[^)\n]*\)"

# Matches a tree line. Capture groups: indent, operator, node ID, size and size unit.
NODE_PATTERN = (
    r"(?md)^(?!.*==)([ :+-]*+)(?:\* )?([A-Za-z]++).*? \(([0-9]+)\)"
    rf"(?:, Statistics\(sizeInBytes=([0-9.]+(?:E[+-]?[0-9]+)?) ({'|'.join(SIZE_UNITS)})(?:, [^)\n]*)?\))?$"
)

# These match the start of a detail block. Capture groups: node ID and the detail to extract.
CODEGEN_ID_PATTERN = r"(?d)\n\n\(([0-9]+)\) .*\[codegen id : ([0-9]+)\]"
EXCHANGE_ARGUMENTS_PATTERN = (
    r"(?d)\n\n\(([0-9]+)\) Exchange\b.*\n(?:(?!Arguments: ).+\n)*+Arguments: (.*)"
)


def extract_active_tree(plan_col: str) -> Column:
    """Extract the active tree. It is a small part of the plan text, so call this before any shuffle."""
    first_paragraph = when(col(plan_col).startswith("\n"), "").otherwise(
        substring_index(plan_col, "\n\n", 1)
    )
    return regexp_replace(first_paragraph, "(?s)== Initial Plan ==.*", "==")


def operators(tree: Column | str) -> Column:
    """Extract the operator name of every node in a tree, in preorder."""
    return regexp_extract_all(tree, lit(NODE_PATTERN), 2)


def nodes(tree: Column | str) -> Column:
    """Parse a tree into structs of preorder ``index``, ``indent``, ``operator``, ``node_id`` and ``size_bytes``."""

    def parse_node(groups: Column, index: Column) -> Column:
        indent, operator, node_id, size, unit = (groups[group] for group in range(5))
        scale = F.pow(lit(1024), array_position(lit(list(SIZE_UNITS)), unit) - 1)
        return struct(
            index.alias("index"),
            length(indent).alias("indent"),
            operator.alias("operator"),
            node_id.try_cast("int").alias("node_id"),
            (size.try_cast("double") * scale).alias("size_bytes"),
        )

    return transform(_extract_match_groups(tree, NODE_PATTERN, groups=5), parse_node)


def extract_details(plan_col: str, pattern: str) -> Column:
    """Extract ``node_id`` and ``detail`` from every matching detail block.

    ``pattern`` is :data:`CODEGEN_ID_PATTERN` or :data:`EXCHANGE_ARGUMENTS_PATTERN`.
    """
    return transform(
        _extract_match_groups(plan_col, pattern, groups=2),
        lambda groups: struct(
            groups[0].try_cast("int").alias("node_id"), groups[1].alias("detail")
        ),
    )


def parse_partitioning(arguments_col: str) -> dict[str, Column]:
    """Parse exchange arguments into ``scheme``, ``shuffle_keys`` and ``partition_count``; null if unrecognized."""
    scheme, keys, count = (
        nullif(
            regexp_extract(
                arguments_col, r"^(hash|range)partitioning\((.*), ([0-9]+)\)", group
            ),
            lit(""),
        )
        for group in (1, 2, 3)
    )
    round_robin_count = nullif(
        regexp_extract(arguments_col, r"^RoundRobinPartitioning\(([0-9]+)\)", 1),
        lit(""),
    )
    is_single_partition = col(arguments_col).startswith("SinglePartition")
    key_names = transform(
        split(keys, r", (?![^(]*\))"), lambda key: substring_index(key, "#", 1)
    )
    return {
        "scheme": when(is_single_partition, "single")
        .when(round_robin_count.isNotNull(), "round_robin")
        .otherwise(scheme),
        "shuffle_keys": array_join(key_names, ","),
        "partition_count": when(is_single_partition, 1).otherwise(
            coalesce(round_robin_count, count).try_cast("int")
        ),
    }


def _extract_match_groups(text: Column | str, pattern: str, groups: int) -> Column:
    """Return an array of capture groups for each match of a pattern. Groups must not contain newlines."""
    replacement = "\n".join(f"${group + 1}" for group in range(groups))
    matches = regexp_extract_all(text, lit(pattern), 0)
    return transform(
        matches, lambda match: split(regexp_replace(match, pattern, replacement), "\n")
    )
