"""Joins between a large table and a lookup table that handle skew and respect executor memory limits."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    to_json,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from tripflow.functions.columns import column, unique_column_name
from tripflow.functions.hashing import fingerprint, row_salt
from tripflow.functions.numbers import total
from tripflow.operators.hot_keys import (
    MIN_SHARE,
    HotKeys,
    find_dominant_keys,
    max_group_rows,
)
from tripflow.operators.layout import shuffle_partition_count

JoinStrategy = Literal["broadcast", "merge", "salted"]

MAX_BROADCAST_BYTES_CONF = "spark.tripflow.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 64 * 1024 * 1024
BROADCAST_ROW_OVERHEAD = 32

SALT_BUCKETS = 8192
STREAM_SALTS = 16
FILTER_WORDS = 1 << 20


def fits_broadcast(df: DataFrame) -> bool:
    """Measure a DataFrame and return whether it is small enough to broadcast."""
    max_bytes = int(
        df.sparkSession.conf.get(
            MAX_BROADCAST_BYTES_CONF, str(DEFAULT_MAX_BROADCAST_BYTES)
        )
    )
    row_bytes = sum(map(_value_bytes, df.schema), lit(BROADCAST_ROW_OVERHEAD))
    return df.agg(total(row_bytes)).first()[0] <= max_bytes


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame is small enough; otherwise return it unchanged for a shuffle join."""
    return broadcast(df) if fits_broadcast(df) else df


def _value_bytes(field: StructField) -> Column:
    value = column(field.name)
    if isinstance(field.dataType, (ArrayType, MapType, StructType, VariantType)):
        value = to_json(value)
    elif not isinstance(field.dataType, (StringType, BinaryType)):
        return lit(8)
    return coalesce(octet_length(value), lit(0)) + 8


def replicate(df: DataFrame, num_copies: int | Column, name: str) -> DataFrame:
    """Replicate every row ``num_copies`` times, numbering the copies from 0 in a new column."""
    return df.withColumn(
        name, explode(sequence(lit(0).cast("bigint"), lit(num_copies) - 1))
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    buckets: int = SALT_BUCKETS,
    hot: HotKeys | None = None,
    hint: str | None = None,
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Left or inner join ``facts`` to a lookup table of any size, salting the hot join keys.

    By default, a key is hot if it would fill a quarter of a shuffle partition on its own. Hot keys share
    ``buckets`` salts in proportion to their sizes, but each gets enough salts, up to ``buckets``, to bring
    its rows per salt down to :func:`max_group_rows`. Only their lookup rows are replicated, once per salt.
    The result is the same as for an unsalted join. Spark picks the join algorithm unless ``hint`` is given.
    See :func:`row_salt` for ``salt_by``.

    A stream cannot be counted in advance, so unless ``hot`` is given, all its keys get :data:`STREAM_SALTS` salts.
    """
    if how not in ("left", "inner"):
        raise ValueError(
            f"A salted join is left or inner; a {how} join would repeat unmatched lookup rows"
        )
    size_col, salt = (
        unique_column_name(name, facts, lookup) for name in ("key_rows", "salt")
    )

    def join(left: DataFrame, right: DataFrame, *extra_keys: str) -> DataFrame:
        return left.join(
            right.hint(hint) if hint else right, [*on, *extra_keys], how
        ).drop(*extra_keys)

    if hot is None and facts.isStreaming:
        copies = min(buckets, STREAM_SALTS)
        return join(
            facts.withColumn(salt, row_salt(facts, copies, salt_by)),
            replicate(lookup, copies, salt),
            salt,
        )
    if hot is None:
        hot = find_dominant_keys(
            facts,
            on,
            min_share=max(
                0.25 / shuffle_partition_count(facts.sparkSession), MIN_SHARE
            ),
        )
    if not hot:
        return join(facts, lookup)
    rows_per_salt = min(
        sum(hot.sizes.values()) / buckets, max_group_rows(facts.sparkSession)
    )
    num_salts = least(
        coalesce(ceil(col(size_col) / rows_per_salt), lit(1)), lit(buckets)
    )
    salted_facts = (
        hot.with_size(facts, size_col)
        .withColumn(salt, row_salt(facts, num_salts, salt_by))
        .drop(size_col)
    )
    replicated_lookup = replicate(
        hot.with_size(lookup, size_col), num_salts, salt
    ).drop(size_col)
    return join(salted_facts, replicated_lookup, salt)


def enrich(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    strategy: JoinStrategy = "broadcast",
) -> DataFrame:
    """Add a lookup table's columns to ``facts``. Every strategy returns the same rows.

    ``broadcast`` avoids shuffling the facts if the lookup is small enough, and otherwise falls back to a salted
    join. ``merge`` uses a sort-merge join. ``salted`` uses a sort-merge join with the hot keys salted.
    """
    if strategy == "merge":
        return facts.join(lookup.hint("merge"), list(on), how)
    if strategy == "salted":
        return salted_join(facts, lookup, on, how, hint="merge")
    if strategy != "broadcast":
        raise ValueError(f"Unknown join strategy {strategy!r}")
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), list(on), how)
    return salted_join(facts, lookup, on, how)


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop rows whose key is not in ``keys_df`` ahead of a shuffle. Null keys are treated as equal.

    This is only an optimization: all matching rows are kept, but false positives are possible. The keys
    are stored in a Bloom filter of at most :data:`FILTER_WORDS` rows, so the broadcast size is bounded
    regardless of the key count. Beyond about ten million keys, the false positive rate simply rises.
    """
    hash_col, slot, word = (
        unique_column_name(name, df) for name in ("fingerprint", "slot", "word")
    )
    index = pmod(shiftright(hash_col, 18), lit(FILTER_WORDS))
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_col}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    cast_df = keys_df.select(
        *[column(key).try_cast(df.schema[key].dataType).alias(key) for key in keys]
    )
    bloom = (
        cast_df.select(fingerprint(*keys).alias(hash_col))
        .groupBy(index.alias(slot))
        .agg(bit_or(mask).alias(word))
    )
    might_contain = (index == col(slot)) & (col(word).bitwiseAND(mask) == mask)
    return (
        df.withColumn(hash_col, fingerprint(*keys))
        .join(broadcast(bloom), might_contain, "left_semi")
        .drop(hash_col)
    )
