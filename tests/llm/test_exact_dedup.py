"""Tests that exact deduplication gives the same result on the broadcast and shuffle paths."""

import hashlib
import random
from collections import Counter

import pytest

from landfall.llm import exact_dedup
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    check_and_drop_colliding_columns,
)
from tests.support import assert_rows, create_df, get_physical_plan

SKEWED_ROWS = [
    (doc_id, "a text with many copies", "hot") for doc_id in [*range(100, 140), 139]
]


def get_expected_survivors(rows: list[tuple]) -> dict[str, tuple]:
    sorted_rows = sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0))
    return {row[1] or "": row for row in sorted_rows}


@pytest.mark.parametrize("counters", [2, None])
def test_keeps_one_row_per_text(spark, counters):
    rows = make_edge_case_rows() + SKEWED_ROWS
    docs = documents(spark, rows)
    survivors = get_expected_survivors(rows)
    counts = Counter(r[1] or "" for r in rows)
    unmatched, expected = dict(survivors), []
    for row in rows:
        text = row[1] or ""
        is_kept = unmatched.get(text) == row and bool(unmatched.pop(text))
        digest = hashlib.sha256(text.encode()).digest()
        expected.append((row[0], survivors[text][0], counts[text], is_kept, digest))
    assert_rows(exact_dedup.mark_duplicates(docs, counters), expected)

    deduped = exact_dedup.drop_duplicates(docs, counters)
    assert check_and_drop_colliding_columns(deduped, docs) == sorted(
        survivors.values(), key=repr
    )
    assert "BroadcastHashJoin LeftAnti" in get_physical_plan(
        deduped
    ) and "Python" not in get_physical_plan(deduped)


def test_misra_gries_error_bound_holds_across_merges(spark):
    rng, counters = random.Random(1), 7
    values = [rng.choice([1, 1, 2, *rng.sample(range(3, 900), 3)]) for _ in range(3000)]
    digests = create_df(spark, "row bigint, digest bigint", list(enumerate(values)))
    summary = dict(exact_dedup.misra_gries(digests, len(values), counters).collect())
    assert {1, 2} <= summary.keys() and len(summary) <= counters
    for value, count in Counter(values).items():
        assert count - len(values) / (counters + 1) <= summary.get(value, 0) <= count


def test_empty_table(spark):
    docs = documents(spark, [])
    assert exact_dedup.mark_duplicates(docs).isEmpty()
