"""Idempotent, insert-only merges into stored tables. Assumes a single writer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    concat_ws,
    lit,
    nullif,
    row_number,
    struct,
    when,
)

from landfall.operators.joins import is_broadcastable, join_null_safe
from landfall.operators.numbering import number_rows
from landfall.operators.ranking import lowest_per_key
from landfall.operators.shaping import union_all
from landfall.runtime.concurrency import run_concurrently
from landfall.sources.tables import Table


def find_new_rows(
    candidates: DataFrame,
    existing: DataFrame,
    keys: Sequence[str],
    priority_cols: Sequence[str] = (),
    in_one_task: bool = False,
) -> DataFrame:
    """Return one candidate per key missing from `existing`, deduplicated with `lowest_per_key`.

    Existing keys go through the same aggregation and sort before every candidate, so one shuffle
    both deduplicates and excludes them. For lookup-sized tables, `in_one_task` skips the shuffle.
    """
    combined = union_all(
        [
            candidates.withColumn("_is_new", lit(True)),
            existing.select(*keys, lit(False).alias("_is_new")),
        ]
    )
    if in_one_task:
        combined = combined.coalesce(1)
    return (
        lowest_per_key(combined, keys, ["_is_new", *priority_cols])
        .filter("_is_new")
        .drop("_is_new")
    )


def insert_if_absent(table: Table, candidates: DataFrame, keys: Sequence[str]) -> None:
    """Insert one row per new key, leaving existing rows unchanged. Null keys compare equal.

    For a small batch, only the existing keys that also appear in the batch are shuffled.
    """
    existing = table.read()
    candidate_keys = candidates.select(*keys)
    if is_broadcastable(candidate_keys):
        existing = join_null_safe(
            existing, broadcast(candidate_keys), keys, "left_semi"
        )
    table.append(find_new_rows(candidates, existing, keys))


def append_with_ids(
    table: Table, df: DataFrame, order_by: Sequence[str], scratch_dir: str | None = None
) -> DataFrame:
    """Append a DataFrame of any size, assigning surrogate keys in `order_by` order.

    Keys continue from the table's current maximum. Returns the rows with their keys, including
    any columns that the table does not store.
    """
    id_col = table.spec.primary_key
    (numbered, row_count), (max_id,) = run_concurrently(
        table.spark,
        [
            lambda: number_rows(df, order_by, id_col, scratch_dir),
            table.read().agg(F.max(id_col)).first,
        ],
    )
    new_rows = numbered.withColumn(id_col, col(id_col) + (max_id or 0))
    if row_count:
        table.append(new_rows)
    return new_rows


def assign_keys_to_new_rows(
    table: Table,
    candidates: DataFrame,
    keys: Sequence[str],
    priority_cols: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Return the new rows for a lookup-sized table, as in `find_new_rows`, with surrogate keys.

    Keys continue from the table's current maximum, ordered by `priority_cols` and then `order_by`.
    Runs in a single task; use `append_with_ids` for tables that grow with data volume.
    """
    id_col = table.spec.primary_key
    table_tag = lit(table.spec.name).alias("_table")
    existing = table.read().select(
        *keys, id_col, lit(False).alias("_is_new"), table_tag
    )
    combined = union_all(
        [candidates.select("*", lit(True).alias("_is_new"), table_tag), existing]
    )
    window = Window.partitionBy("_table")
    combined = combined.coalesce(1).withColumn(id_col, F.max(id_col).over(window))
    new_rows = lowest_per_key(combined, keys, ["_is_new", *priority_cols]).filter(
        "_is_new"
    )
    row_num = row_number().over(
        window.orderBy(*map(asc_nulls_last, (*priority_cols, *order_by)))
    )
    return new_rows.withColumn(id_col, coalesce(id_col, lit(0)) + row_num).drop(
        "_is_new", "_table"
    )


def compare_versions(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Preview what an insert-only merge would insert or ignore, with one row per key in `new`.

    `status` is new, unchanged or changed, and `changed_columns` lists the differences. Both sides
    are first deduplicated the same way as in a merge. Rows with a null key are excluded.
    """
    attributes = [name for name in new.columns if name not in keys]

    def deduplicate_to_struct(df: DataFrame, alias: str) -> DataFrame:
        deduplicated = lowest_per_key(df.dropna(subset=list(keys)), keys)
        return deduplicated.select(*keys, struct(*attributes).alias(alias))

    before, after = col("_old"), col("_new")
    changed_cols = [
        when(~before[name].eqNullSafe(after[name]), name) for name in attributes
    ]
    changes = nullif(concat_ws(",", *changed_cols), lit(""))
    status = (
        when(before.isNull(), "new")
        .when(changes.isNull(), "unchanged")
        .otherwise("changed")
    )
    joined = deduplicate_to_struct(new, "_new").join(
        deduplicate_to_struct(old, "_old"), list(keys), "left"
    )
    return joined.select(
        *keys,
        status.alias("status"),
        when(before.isNotNull(), changes).alias("changed_columns")
    )
