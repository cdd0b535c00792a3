"""Equi-join helpers for dimension loading, with size-aware broadcasting."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, upper, xxhash64

from landfall.runtime.sizes import estimate_size_bytes

MAX_BROADCAST_BYTES = 32 * 1024 * 1024


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the estimated size of `rows` is within the broadcast threshold."""
    return estimate_size_bytes(rows) <= MAX_BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to `rows` if it passes `is_broadcastable`.

    Broadcasting avoids shuffling the other side of the join, including its hot keys. Larger
    DataFrames use a shuffle join, where adaptive query execution splits skewed partitions.
    """
    return broadcast(rows) if is_broadcastable(rows) else rows


def join_lookup(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large DataFrame to a typically small lookup table on columns of the same name.

    A small lookup is broadcast and probed by a hash of the join key, then the key itself is
    compared. Spark looks up a single long about three times faster than a string or composite key.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_types_match = all(
        rows.schema[key].dataType == lookup.schema[key].dataType for key in keys
    )
    if not (key_types_match and is_broadcastable(lookup)):
        return _join(
            rows, lookup, keys, [col(key) == _right_key(key) for key in keys], how
        )
    hashes_match = xxhash64(*keys) == xxhash64(*map(_right_key, keys))
    # Use `between` because Spark would add an equality predicate back into the probe key.
    keys_match = [col(key).between(_right_key(key), _right_key(key)) for key in keys]
    return _join(rows, broadcast(lookup), keys, [hashes_match, *keys_match], how)


def join_single_partition(
    left: DataFrame, right: DataFrame, on: str | Column, how: str = "inner"
) -> DataFrame:
    """Join two small, lookup-sized tables in a single task without triggering an extra job.

    Spark still shuffles them if it estimates either above `spark.sql.maxSinglePartitionBytes`.
    """
    return left.coalesce(1).join(right.coalesce(1).hint("merge"), on, how)


def join_null_safe(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on columns of the same name using null-safe equality."""
    return _join(
        rows, other, keys, [col(key).eqNullSafe(_right_key(key)) for key in keys], how
    )


def join_case_insensitive(
    rows: DataFrame, other: DataFrame, on: Mapping[str, str], how: str = "inner"
) -> DataFrame:
    """Join on strings, ignoring case but not whitespace. `on` maps `rows` keys to `other` keys."""
    conditions = [upper(left) == upper(_right_key(right)) for left, right in on.items()]
    return _join(rows, other, on.values(), conditions, how)


def _right_key(key: str) -> Column:
    return col(f"_their_{key}")


def _join(
    rows: DataFrame,
    other: DataFrame,
    keys: Iterable[str],
    conditions: list[Column],
    how: str,
) -> DataFrame:
    """Run an inner or left join, returning the columns of `rows`, then `other` minus its keys."""
    aliases = {key: f"_their_{key}" for key in keys}
    return rows.join(other.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
