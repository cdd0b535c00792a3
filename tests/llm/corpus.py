"""Small test corpora. All texts and addresses are synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import data_dir, create_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"

# Column names that the operators use internally, plus one that needs quoting.
COLLIDING_COLUMNS = (
    "digest heavy place row count kept keep_id text_hash fingerprint component dropped identity "
    "rule copy size draw weight target key class offset part position host path a.b"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate text made of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    syllables = "th er on an re he in ed nd ha at en es of or".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Build rows with nulls in each column, empty and long texts, and duplicate texts, IDs and rows."""
    return [
        *[
            (doc_id, generate_text(doc_id, 60), f"s{doc_id % 3}")
            for doc_id in range(1, 21)
        ],
        *[(21, generate_text(1, 60), "s1")] * 2,
        (22, generate_text(22, 60), "s1"),
        (22, generate_text(23, 60), None),
        (23, None, "s0"),
        (24, "", None),
        (25, " \t\r\n", "blank"),
        (26, generate_text(26, 1000) * 600, "s2"),
        (None, generate_text(27, 60), "s0"),
        (None, generate_text(2, 60), "s0"),
        (-(2**63), "Ünï cödé 日本語 \x00 😀", "é"),
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a three-partition documents DataFrame from `rows`, with `COLLIDING_COLUMNS` added."""
    return with_colliding_columns(
        create_df(spark, DOCUMENTS_SCHEMA, rows).repartition(3)
    )


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add `COLLIDING_COLUMNS`, each with its own name as a literal value."""
    return df.select("*", *(lit(name).alias(name) for name in COLLIDING_COLUMNS))


def check_and_drop_colliding_columns(
    result_df: DataFrame, source_df: DataFrame
) -> list[tuple]:
    """Assert the schema and `COLLIDING_COLUMNS` are intact; return sorted rows without those columns."""
    assert result_df.dtypes == source_df.dtypes
    rows = result_df.collect()
    num_data_columns = len(result_df.columns) - len(COLLIDING_COLUMNS)
    assert all(list(row[num_data_columns:]) == COLLIDING_COLUMNS for row in rows)
    return sorted((row[:num_data_columns] for row in rows), key=repr)


def read_sample_rows(table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as a list of tuples."""
    table = pq.read_table(
        f"{data_dir('sf0.01')}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*(column.to_pylist() for column in table.columns)))
