"""Upserts into plain Parquet tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from tripflow.operators.diff import diff_results
from tripflow.operators.joins import broadcast_if_small, prefilter_by_keys
from tripflow.sources.files import exists, is_file
from tripflow.sources.tables import append_rows, publish, read_table, stage


def merge_rows(offered: DataFrame, path: str, keys: Sequence[str]) -> DataFrame:
    """Upsert distinct rows, replacing all existing rows with matching keys, and return the updated table.

    If no existing row needs to be removed, only new rows are appended. Otherwise the table is overwritten, all
    or nothing. Changes are computed against the current table, so rerunning an interrupted merge is idempotent.
    """
    spark = offered.sparkSession
    if not exists(spark, path):
        return publish(offered, path)
    offered = stage(offered, "offered-rows")
    target = read_table(spark, path, schema=offered.schema)
    source_keys = broadcast_if_small(offered.select(*keys))
    matched = (
        prefilter_by_keys(target, offered, keys)
        .join(source_keys, list(keys), "left_semi")
        .select(*offered.columns)
    )
    changes = stage(
        diff_results(matched, offered, ("stored_count", "offered_count")),
        "changed-rows",
    )
    changed_count, stale_count = changes.agg(
        count("*"), count_if(col("stored_count") > 0)
    ).first()
    if stale_count or (changed_count and is_file(spark, path)):
        return publish(
            offered.unionByName(target.join(source_keys, list(keys), "left_anti")), path
        )
    if changed_count:
        append_rows(changes.select(*offered.columns), path)
    return read_table(spark, path, schema=offered.schema)
