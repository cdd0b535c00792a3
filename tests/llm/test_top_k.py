"""Tests for top-k search against a brute-force reference."""

import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from landfall.llm import top_k
from tests.llm.corpus import with_colliding_columns
from tests.support import INF, NAN, assert_rows, create_df


def vectors(spark, rows):
    return with_colliding_columns(
        create_df(spark, "vec_id bigint, vector array<bigint>", rows).repartition(3)
    )


def brute_force_top_k(queries, candidates, k, skip_own_id=True):
    def drop_nulls(rows):
        return [row for row in rows if None not in row and None not in row[1]]

    for query_id, query in drop_nulls(queries):
        scored = [
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in drop_nulls(candidates)
            if vec_id != query_id or not skip_own_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scored)[:k], start=1):
            yield query_id, rank, vec_id, -score


@pytest.mark.parametrize(
    ("slices", "block_bytes"), [(1, 2**20), (2, 2**20), (5, 15_000)]
)
def test_search_handles_ties_and_skew(spark, slices, block_bytes):
    rng = random.Random(slices)
    rows = [
        (vec_id, [2] * 7 if vec_id % 3 == 0 else [rng.randint(-3, 3) for _ in range(7)])
        for vec_id in range(1200)
    ]
    queries = rows[::4] + [(-1, [0] * 7)]
    tables = vectors(spark, queries), vectors(spark, rows)
    result = top_k.search(*tables, 5, slices=slices, block_bytes=block_bytes)
    assert_rows(result, brute_force_top_k(queries, rows, 5))


@pytest.mark.parametrize(("k", "skip_own_id"), [(2, True), (50, True), (50, False)])
def test_edge_case_vectors(spark, k, skip_own_id):
    rows = [
        (1, [1, -2, 3]),
        (1, [1, -2, 3]),
        (2, [-5]),
        (3, []),
        (4, None),
        (5, [1, None]),
    ]
    rows += [
        (None, [9, 9, 9]),
        (6, [-1, 2, -3, 4]),
        (7, [2**29 + 1, 3]),
        (8, [2**29 - 1, 1]),
    ]
    result = top_k.search(vectors(spark, rows), vectors(spark, rows), k, skip_own_id)
    assert_rows(result, brute_force_top_k(rows, rows, k, skip_own_id))


def test_empty_tables(spark):
    df = vectors(spark, [(1, [1])])
    empty_df = vectors(spark, [])
    assert (
        top_k.search(df, empty_df, 1).isEmpty()
        and top_k.search(empty_df, df, 1).isEmpty()
    )


def test_raises_if_scores_could_overflow(spark):
    df = vectors(spark, [(1, [2**40]), (2, [2**40])])
    with pytest.raises(PySparkException, match="too large"):
        top_k.search(df, df, 1)


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    df = create_df(
        spark, "e array<float>", [([0.5, -0.001, NAN, INF, -INF, None],), (None,)]
    )
    quantized = df.select(top_k.quantize(col("e"), 256)).collect()
    assert [row[0] for row in quantized] == [[128, -1, None, None, None, None], None]
