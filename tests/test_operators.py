"""Compare generic operators with brute-force implementations on nulls, ties and hot keys."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit, spark_partition_id

from landfall.operators import joins, merging, quantiles, ranking
from landfall.operators.graphs import connected_components, follow_pointers
from landfall.operators.numbering import number_rows
from landfall.operators.queries import sample_arrivals_by_port
from landfall.operators.sampling import stratified_sample, with_random_draws
from landfall.operators.spelling import fuzzy_match
from landfall.quality.queries import suggest_city_matches
from landfall.schemas import INT, RAW_ARRIVALS, TEXT, schema_of
from landfall.sources.tables import Table, TableSpec
from tests.support import (
    assert_rows,
    create_df,
    get_physical_plan,
    collect_sorted,
    run_sql,
    write_inputs,
    write_rows,
)


@pytest.fixture(params=["broadcast", "shuffle"])
def join_method(request, monkeypatch, setting):
    """Run a test once with default settings and once with broadcast joins disabled."""
    if request.param == "shuffle":
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
        setting("spark.sql.autoBroadcastJoinThreshold", "-1")
        setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return request.param


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("their_type", ["int", "bigint"])
def test_lookup_join_matches_builtin_join(spark, join_method, how, their_type):
    df = create_df(
        spark, "a string, b int", [("x", 1), ("x", 1), ("x", None), (None, 1), ("", 2)]
    )
    lookup_df = create_df(
        spark,
        f"a string, b {their_type}, v int",
        [("x", 1, 5), ("x", None, 6), (None, 1, 7)],
    )
    joined_df = joins.join_lookup(df, lookup_df, ["a", "b"], how)
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == (
        join_method == "broadcast"
    )
    assert_rows(joined_df, collect_sorted(df.join(lookup_df, ["a", "b"], how)))


def test_case_insensitive_join_ignores_case_but_not_whitespace(spark):
    left_df = create_df(spark, "name string", [("élan",), ("élan ",), (None,)])
    right_df = create_df(spark, "name string, v int", [("ÉLAN", 1), (None, 2)])
    joined_df = joins.join_case_insensitive(left_df, right_df, {"name": "name"}, "left")
    assert_rows(joined_df, [("élan", 1), ("élan ", None), (None, None)])


@pytest.mark.parametrize("hot_key", [None, "hot"])
def test_ranking_and_latest_per_key_handle_hot_key(spark, join_method, hot_key):
    rng = random.Random(1)
    rows = [(f"k{rng.randrange(60)}", rng.randrange(6)) for _ in range(400)]
    rows += [(hot_key, rng.randrange(0, 40, 2)) for _ in range(200)]
    readings_df = create_df(spark, "key string, t int", rows)
    expected_ranks = [
        (k, t, 1 + len({u for j, u in rows if j == k and u > t})) for k, t in rows
    ]
    assert_rows(ranking.find_hot_keys(readings_df, ["key"]), [(hot_key,)])
    assert_rows(ranking.rank_newest_first(readings_df, ["key"], "t"), expected_ranks)
    expected_latest = [(key, t) for key, t, rank in expected_ranks if rank == 1]
    assert_rows(ranking.latest_per_key(readings_df, ["key"], "t"), expected_latest)


def test_top_k_breaks_ties_by_key_with_nulls_last(spark):
    counts_df = create_df(
        spark, "name string, n int", [(None, 5), ("b", 5), ("a", 5), ("z", 6)]
    )
    top_rows = ranking.top_k(counts_df, "n", ["name"], 3).collect()
    assert [row.name for row in top_rows] == ["z", "a", "b"]


def test_insert_if_absent_keeps_first_version_per_composite_key(spark, tmp_path):
    spec = TableSpec("merged", schema_of(a=TEXT, b=TEXT, v=INT))
    table = Table(spark, str(tmp_path), spec).create_if_missing()
    first_batch = [("x", None, None), ("x", None, 9), ("x", None, 3)]
    second_batch = [("x", None, 1), (None, "x", None), ("x", "", 2)]
    for rows in (first_batch, second_batch, second_batch):
        merging.insert_if_absent(
            table, create_df(spark, "a string, b string, v int", rows), ["a", "b"]
        )
    assert_rows(table.read(), [("x", None, 3), (None, "x", None), ("x", "", 2)])


@pytest.mark.parametrize("partitions", [1, 2, 7])
def test_row_numbers_are_consecutive_across_partitions(spark, setting, partitions):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    keys = random.Random(2).sample(range(10**6), 3000)
    df = create_df(spark, "key int", [(key,) for key in [None, *keys]]).repartition(
        partitions
    )
    numbered_df, row_count = number_rows(df, ["key"], "n")
    assert row_count == 3001
    # Spark sorts a single partition without a shuffle; any other input is range-partitioned.
    assert (len(numbered_df.inputFiles()) > 1) == (partitions > 1)
    assert_rows(
        numbered_df, [(key, n) for n, key in enumerate([*sorted(keys), None], start=1)]
    )


def test_quantiles_ignore_nulls_and_are_exact(spark):
    rows = [("even", v) for v in (1, 1, 4, 9, None)] + [("odd", v) for v in (2, 7, 8)]
    df = create_df(spark, "key string, v int", [*rows, (None, None)])
    cumulative_df = quantiles.with_cumulative_counts(
        quantiles.histogram(df, ["key"], "v"), ["key"], "v"
    )
    summary_df = cumulative_df.groupBy("key").agg(
        quantiles.median("v"),
        quantiles.percentile("v", 50),
        quantiles.percentile("v", 75),
    )
    assert_rows(
        summary_df, [("even", 2.5, 1, 4), ("odd", 7.0, 7, 8), (None, None, None, None)]
    )


def test_connected_components_on_chain_star_and_random_graphs(spark, join_method):
    rng = random.Random(3)
    edges = [(n, n + 1) for n in range(700)] + [(1000, n) for n in range(1001, 1400)]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(200)
    ]
    component_by_node = {}
    for left, right in edges:
        merged = component_by_node.get(left, {left}) | component_by_node.get(
            right, {right}
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    nodes_by_label = {}
    edges_df = create_df(
        spark, "a int, b int", [*edges, *edges[:9], (5000, 5000), (5001, None)]
    )
    for node, label in connected_components(edges_df).collect():
        nodes_by_label.setdefault(label, []).append(node)
    expected = {
        tuple(sorted(nodes)) for nodes in component_by_node.values() if len(nodes) > 1
    }
    assert {tuple(sorted(nodes)) for nodes in nodes_by_label.values()} == expected


def test_follow_pointers_resolves_to_root_or_null(spark, join_method):
    chain = [(n, n - 1 if n else None) for n in range(70)]
    cycles = [(100, 101), (101, 102), (102, 100), (103, 103), (104, 100), (105, 104)]
    dangling = [(n, n + 1) for n in range(200, 210)]
    pointers_df = create_df(spark, "node int, next int", chain + cycles + dangling)
    unresolved = [(node, None, None) for node, _ in cycles + dangling]
    assert_rows(
        follow_pointers(pointers_df), [(n, 0, n) for n in range(70)] + unresolved
    )


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def find_nearest_match(query: str, candidates: set[str]) -> tuple[str, int]:
    distance, name = min((edit_distance(query, name), name) for name in candidates)
    return name, distance


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_fuzzy_match_finds_every_nearest_match_within_max_distance(spark, max_distance):
    rng = random.Random(max_distance)
    alphabet = "abé \U0001f6eb"

    def apply_random_edits(text: str) -> str:
        for _ in range(rng.randrange(5)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", "", *alphabet])
                + text[pos + rng.randrange(2) :]
            )
        return text

    candidates = {
        "".join(rng.choices(alphabet, k=rng.randrange(2, 16))) for _ in range(80)
    }
    queries = {"", "a"} | {apply_random_edits(name) for name in sorted(candidates) * 4}
    matches_df = fuzzy_match(
        create_df(spark, "text string", [(query,) for query in [*queries, None]]),
        create_df(spark, "text string", [(name,) for name in [*candidates, None]]),
        max_distance,
    )
    nearest_matches = [
        (query, *find_nearest_match(query, candidates)) for query in queries
    ]
    assert_rows(
        matches_df, [match for match in nearest_matches if match[2] <= max_distance]
    )


@pytest.mark.parametrize("inputs", ["delivered", "awkward"])
def test_city_suggestions_match_brute_force_search(spark, folders, inputs):
    known_cities_sql = """
        SELECT DISTINCT city FROM city_temperatures
        WHERE country = 'United States' AND average_temperature IS NOT NULL AND city IS NOT NULL
    """
    candidates = {
        city.upper()
        for (city,) in collect_sorted(run_sql(known_cities_sql, folders[inputs]))
    }
    ports = run_sql(
        "SELECT port_code, city FROM ports WHERE city IS NOT NULL", folders[inputs]
    )
    nearest_matches = [
        (code, city, *find_nearest_match(city.upper(), candidates))
        for code, city in collect_sorted(ports)
    ]
    expected = [match for match in nearest_matches if 0 < match[3] <= 2]
    assert expected
    assert_rows(suggest_city_matches(spark, folders[inputs]), expected)


@pytest.mark.parametrize("margin", [8.0, 0.01])
def test_sample_selects_lowest_draws_per_stratum_regardless_of_margin(spark, margin):
    rng = random.Random(4)
    stratum_sizes = {"hot": 9000, None: 41, "twenty": 20, "one": 1}
    draws = {
        key: [rng.randrange(-(2**63), 2**63) for _ in range(n)]
        for key, n in stratum_sizes.items()
    }
    rows = [(key, draw, draw) for key in stratum_sizes for draw in draws[key]]
    draws_df = create_df(spark, "key string, id bigint, draw bigint", rows)
    sample_sizes = {key: math.ceil(size / 10) for key, size in stratum_sizes.items()}
    expected = [
        (key, draw, stratum_sizes[key] / sample_sizes[key])
        for key in stratum_sizes
        for draw in sorted(draws[key])[: sample_sizes[key]]
    ]
    assert_rows(stratified_sample(draws_df, ["key"], "draw", 10, margin), expected)


def test_duplicate_arrivals_are_sampled_as_separate_rows(spark, tmp_path, setting):
    duplicate_rows = [{"i94port": "AAA", "i94mon": 1}] * 20_000
    distinct_rows = [
        {"i94port": "AAA", "i94mon": 2, "admnum": n} for n in range(20_000)
    ]
    input_dir = write_inputs(
        tmp_path, raw_arrivals=[*duplicate_rows, *distinct_rows, {"i94mon": 3}]
    )
    sample_df = sample_arrivals_by_port(spark, input_dir)
    monthly_counts = Counter(row.i94mon for row in sample_df.collect())
    assert (
        monthly_counts[1] + monthly_counts[2] == 400
        and 160 < monthly_counts[1] < 240
        and monthly_counts[3] == 1
    )
    assert sample_df.agg(F.sum("weight")).first()[0] == pytest.approx(40_001)

    setting("spark.sql.shuffle.partitions", "3")
    assert collect_sorted(sample_arrivals_by_port(spark, input_dir)) == collect_sorted(
        sample_df
    )
    assert collect_sorted(
        sample_arrivals_by_port(spark, input_dir, seed=1)
    ) != collect_sorted(sample_df)


def test_sample_is_independent_of_file_layout_and_row_order(spark, tmp_path):
    rows = [{"i94port": "AB"[i % 2], "admnum": i % 700} for i in range(3000)]
    for part in range(3):
        path = tmp_path / "split" / "raw_arrivals.parquet" / f"{part}.parquet"
        write_rows(path, RAW_ARRIVALS, rows[::-1][part::3])
    expected_df = sample_arrivals_by_port(
        spark, write_inputs(tmp_path / "whole", raw_arrivals=rows)
    )
    assert collect_sorted(
        sample_arrivals_by_port(spark, str(tmp_path / "split"))
    ) == collect_sorted(expected_df)


def test_random_draws_for_heavily_duplicated_row_span_multiple_tasks(spark):
    draws_df = with_random_draws(
        spark.range(450_001).select(lit("same").alias("value")), 0, "draw"
    )
    tasks_df = draws_df.withColumn("task", spark_partition_id())
    distinct_draws, task_count = tasks_df.agg(
        count_distinct("draw"), count_distinct("task")
    ).first()
    assert distinct_draws == 450_001 and task_count > 1
