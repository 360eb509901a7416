"""Join helpers with the null handling and gap filling that reports need.

Location, people and target tables all grow with the business, so none of them gets a broadcast hint. Spark chooses the
join strategy from runtime statistics and splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from trowel.operators.reshape import fill_nulls_with_zero

FEW_KEYS = 500_000
SIEVE_WORDS = 1 << 19


def broadcast_if_small(keys_df: DataFrame, limit: int = FEW_KEYS) -> DataFrame:
    """Add a broadcast hint to a checkpointed DataFrame of keys if it has at most ``limit`` rows.

    Spark has no size statistics for a checkpoint, and would start shuffling the other side before learning its size.
    """
    return broadcast(keys_df) if keys_df.count() <= limit else keys_df


def prefilter_by_keys(
    rows: DataFrame, keys_df: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Return the ``rows`` that may match ``keys_df`` (or the rest, with "left_anti") without shuffling them.

    Use this before an exact join when there are too many keys to broadcast. The Bloom filter has a fixed size of
    ``SIEVE_WORDS`` longs, so more keys only raise the false positive rate. Key column types must match on both sides.
    """
    key_hash = f"xxhash64({', '.join(keys_df.columns)})"
    word_index = f"pmod({key_hash}, {SIEVE_WORDS})"
    bitmask = " | ".join(
        f"shiftleft(1L, INT(shiftright({key_hash}, {shift}) & 63))"
        for shift in (40, 46, 52)
    )
    bloom_filter = keys_df.groupBy(expr(word_index).alias("_word")).agg(
        expr(f"bit_or({bitmask})").alias("_bits")
    )
    return rows.join(
        broadcast(bloom_filter),
        expr(f"{word_index} = _word AND (({bitmask}) & ~_bits) = 0"),
        how,
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti join using null-safe equality, so that null keys match each other."""
    return _join_with_comparisons(left, right, keys, how, "<=>")


def _join_with_comparisons(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, *operators: str
) -> DataFrame:
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"`{key}` {op} `{alias}`"
        for op in operators
        for key, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), expr(condition), how
    ).drop(*right_aliases.values())


def join_aggregate(
    rows: DataFrame, aggregated_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a DataFrame that has been aggregated by ``keys``.

    A plain join would reuse the aggregate's partitioning, but adaptive query execution can only split a skewed
    partition when both sides come directly from a shuffle. Null-safe keys hash differently, which forces a shuffle on
    both sides. The keys are also compared with ``=``, so null keys never match and Spark can infer that each row has
    at most one match. This lets it eliminate a left join whose columns are unused.
    """
    return _join_with_comparisons(rows, aggregated_df, keys, how, "<=>", "=")


def fill_gaps(spine: DataFrame, keys: Sequence[str], *actuals: DataFrame) -> DataFrame:
    """Left join the sparse ``actuals`` to ``spine`` and fill missing measures with 0."""
    for df in actuals:
        spine = spine.join(df, list(keys), "left")
    return fill_nulls_with_zero(
        spine, [column for df in actuals for column in df.columns if column not in keys]
    )
