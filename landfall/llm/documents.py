"""Shared column expressions and filtering helpers for document DataFrames.

A document DataFrame has an integer `doc_id`, a `text` column, and any other columns. Operators work
on narrow projections keyed by id and text hash, so that documents with duplicate or null ids can
still be distinguished.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from landfall.operators.joins import broadcast_if_small
from landfall.runtime.scratch import materialize


def text() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def text_bytes() -> Column:
    """Return `text` as UTF-8 bytes."""
    return text().cast("binary")


def doc_id() -> Column:
    """Return the `doc_id` column cast to bigint."""
    return col("doc_id").cast("bigint").alias("doc_id")


def key_columns() -> list[Column]:
    """Return the columns of a document's composite key: `doc_id` and `text_hash`."""
    return [doc_id(), xxhash64(text()).alias("text_hash")]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it does not collide with a column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join `docs` against `excluded` on `key_columns`, leaving the remaining rows unchanged.

    The excluded keys are materialized and broadcast if small enough. Otherwise both sides are
    shuffled.
    """
    key = unique_column_name(docs, "dropped")
    keys = materialize(excluded.select(struct("doc_id", "text_hash").alias(key)))
    return docs.join(
        broadcast_if_small(keys), struct(*key_columns()) == col(key), "left_anti"
    )
