"""Tests that source mixing targets match a reference implementation and samples meet them."""

import re
from collections import defaultdict
from fractions import Fraction
from itertools import cycle

import pytest

from landfall.llm import mixing, queries
from tests.llm.corpus import (
    read_sample_rows,
    documents,
    make_edge_case_rows,
    check_and_drop_colliding_columns,
)
from tests.support import assert_rows, data_dir, create_df, collect_sorted


def count_words(text: str | None) -> int:
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def compute_reference_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda name: (name is None, name or ""))
    weights, capped = dict(zip(sorted_sources, cycle([5, 2, 1]))), {}
    while True:
        budget = Fraction(sum(sizes.values()) - sum(capped.values()))
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        targets = {
            name: budget * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        newly_capped = {
            name: 3 * sizes[name]
            for name in uncapped
            if targets[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def test_sample_sources_meet_targets(spark):
    doc_sizes, sizes_by_source = {}, defaultdict(list)
    for doc_id, text, source in read_sample_rows(
        "documents", "doc_id", "text", "source"
    ):
        doc_sizes[doc_id] = count_words(text)
        sizes_by_source[source].append(doc_sizes[doc_id])
    targets = compute_reference_targets(
        {source: sum(sizes) for source, sizes in sizes_by_source.items()}
    )
    rows = queries.source_mix(spark, data_dir("sf0.01")).collect()
    assert {row.doc_id: row.size for row in rows} == doc_sizes and len(rows) == len(
        doc_sizes
    )
    for source, sizes in sizes_by_source.items():
        group = [row for row in rows if row.source == source]
        assert {row.source_size for row in group} == {sum(sizes)}
        assert [row.target for row in group] == pytest.approx(
            [float(targets[source])] * len(group)
        )
        assert abs(sum(row.taken for row in group) - targets[source]) <= max(sizes) / 2
        assert max(row.repeats for row in group) <= min(
            3, min(row.repeats for row in group) + 1
        )


@pytest.mark.parametrize(
    ("share", "expected"),
    [
        (1.0, [3.0, 60.0, 58.0, 0.0, 0.0]),
        (9.0, [3.0, 60.0, 270.0, 0.0, 0.0]),
        (0.0, [0.0] * 5),
    ],
)
def test_water_fill_redistributes_excess_within_caps(spark, share, expected):
    rows = [(0, 1, 10.0), (1, 20, 2.0), (2, 90, 1.0), (3, 0, 5.0), (4, 10, 0.0)]
    sources = create_df(spark, "source int, source_size bigint, weight double", rows)
    targets = mixing.water_fill(sources, share, 3)
    assert_rows(targets.select("source", "target"), enumerate(expected))


def test_edge_case_rows_match_planned_repeat_counts(spark):
    rows = make_edge_case_rows()
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += count_words(text)
    docs = documents(spark, rows)
    mix = mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, (5, 2, 1)))
    targets = [
        (source, float(target))
        for source, target in compute_reference_targets(sizes).items()
    ]
    assert_rows(mix.sources.select("source", "target"), targets)

    sampled = [
        (row[0], row[2], count_words(row[1]))
        for row in check_and_drop_colliding_columns(mix.apply(docs), docs)
    ]
    planned = [row[:3] for row in mix.decisions().collect() for _ in range(row.repeats)]
    assert sorted(sampled, key=repr) == sorted(planned, key=repr)
    assert sampled.count((21, "s1", 60)) == 6 and all(
        row[1] != "blank" for row in sampled
    )


def test_sampling_depends_on_seed_not_partitioning(spark):
    docs = documents(spark, [(doc_id, "two words", "s") for doc_id in range(1000)])
    weights = create_df(spark, "source string, weight int", [("s", 1), ("absent", 9)])

    def sample_ids(df, seed):
        return collect_sorted(
            mixing.plan_mix(df, weights, 0.3, seed=seed).apply(df).select("doc_id")
        )

    baseline = sample_ids(docs, 0)
    assert len(baseline) == 300 and baseline == sample_ids(
        docs.repartition(7), 0
    ) != sample_ids(docs, 1)
