"""Tests for the built-in queries against their reference SQL, and end-to-end pipeline tests."""

import shutil
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from landfall.crosscheck import has_sql, load_sql
from landfall.llm import queries
from landfall.llm.simhash import fingerprint
from landfall.runtime.concurrency import run_concurrently
from landfall.runtime.scratch import materialize
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    check_and_drop_colliding_columns,
)
from tests.support import assert_rows, data_dir, collect_sorted

TABLES = ("documents", "labels", "pages", "embeddings")
QUERIES = [
    queries.exact_duplicates,
    queries.page_languages,
    queries.bpe_round_trip,
    queries.nearest_vectors,
    queries.document_quality,
    queries.near_duplicates,
    queries.source_mix,
    queries.url_verdicts,
    queries.document_shards,
    queries.stored_tokens,
]


@pytest.fixture(scope="module")
def empty_tables(tmp_path_factory) -> str:
    input_dir = tmp_path_factory.mktemp("empty_corpus")
    for name in TABLES:
        schema = pq.read_schema(f"{data_dir('sf0.001')}/{name}.parquet")
        pq.write_table(schema.empty_table(), input_dir / f"{name}.parquet")
    return str(input_dir)


def run_stages(spark, docs, input_dir: str) -> list:
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], input_dir)))
    return results


@pytest.mark.parametrize(
    "query", list(filter(has_sql, QUERIES)), ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(spark, query):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir('sf0.01')}/{name}.parquet").to_view(
                name
            )
        expected = connection.sql(load_sql(query)).to_arrow_table()
    result = query(spark, data_dir("sf0.01")).toArrow()
    assert result.schema.names == expected.schema.names
    assert result.schema.types == expected.schema.types
    assert_rows(result, collect_sorted(expected))


def test_empty_tables_give_empty_results(spark, empty_tables):
    def make_empty_check(query):
        return lambda: query(spark, empty_tables).isEmpty()

    assert all(
        run_concurrently(spark, map(make_empty_check, [corpus_pipeline.run, *QUERIES]))
    )


def test_each_pipeline_stage_produces_expected_output(spark):
    input_dir = data_dir("sf0.01")
    results = run_stages(
        spark, queries.read_table(spark, input_dir, "documents"), input_dir
    )
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    raw, filtered, exact_deduped, near_deduped, mixed, encoded = (
        result.collect() for result in results
    )

    labels = dict(
        queries.read_table(spark, input_dir, "labels")
        .select("doc_id", "quality")
        .collect()
    )
    kept_ids = {row.doc_id for row in filtered}
    num_correct = sum(
        (doc_id in kept_ids) == bool(label) for doc_id, label in labels.items()
    )
    assert set(filtered) < set(raw) and num_correct > 0.99 * len(labels)
    assert sorted(row.text for row in exact_deduped) == sorted(
        {row.text for row in filtered}
    )
    fingerprints = [fingerprint(row.text.encode()) for row in near_deduped]
    assert set(near_deduped) < set(exact_deduped)
    assert all(
        (a ^ b).bit_count() > 4
        for n, a in enumerate(fingerprints)
        for b in fingerprints[:n]
    )
    assert set(mixed) < set(near_deduped) and 1 < max(Counter(mixed).values()) <= 3
    assert Counter(row.doc_id for row in encoded) == Counter(
        row.doc_id for row in mixed
    )
    assert all(
        row.n_tokens == len(row.token_ids) == len(row.decoded.split(" "))
        for row in encoded
    )


def test_pipeline_resumes_after_failure_and_reruns_on_input_change(
    spark, tmp_path, monkeypatch
):
    for name in ("documents", "labels"):
        shutil.copyfile(
            f"{data_dir('sf0.001')}/{name}.parquet", tmp_path / f"{name}.parquet"
        )
    ids = pq.read_table(tmp_path / "documents.parquet")["doc_id"].to_pylist()
    calls = []
    conditions = {"even": "doc_id % 2 = 0", "late": "raise_error('stopped') IS NULL"}

    def make_stage(name):
        return name, lambda _, docs, __: calls.append(name) or docs.filter(
            conditions[name]
        )

    def run_pipeline():
        return corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).select(
            "doc_id"
        )

    monkeypatch.setattr(corpus_pipeline, "STAGES", list(map(make_stage, conditions)))
    with pytest.raises(Exception, match="stopped"):
        run_pipeline()
    conditions["late"] = "doc_id > 50"
    for _ in range(2):
        assert_rows(
            run_pipeline(),
            [(doc_id,) for doc_id in ids if doc_id % 2 == 0 and doc_id > 50],
        )
    assert calls == ["even", "late", "late"]

    pq.write_table(
        pq.read_table(tmp_path / "labels.parquet")[:1], tmp_path / "labels.parquet"
    )
    run_pipeline()
    assert calls[3:] == ["even", "late"]


def test_all_stages_handle_edge_case_rows(spark, empty_tables):
    docs = documents(spark, make_edge_case_rows())
    *_, near_deduped, mixed, encoded = run_stages(spark, docs, empty_tables)
    unique_rows = check_and_drop_colliding_columns(near_deduped, docs)
    mixed_rows = check_and_drop_colliding_columns(mixed, docs)
    texts = {text for _, text, _ in make_edge_case_rows() if (text or "").strip()}
    assert sorted(row[1] for row in unique_rows) == sorted(texts)
    # The very long text puts its source far above its target, so all others hit the repeat cap.
    assert all(mixed_rows.count(row) == 3 for row in unique_rows if row[2] != "s2")
    assert set(mixed_rows) < set(unique_rows)
    assert_rows(encoded.select("doc_id"), [row[:1] for row in mixed_rows])
