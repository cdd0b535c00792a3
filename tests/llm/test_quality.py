"""Tests for importance resampling: held-out accuracy, sampling distribution and edge cases."""

import math

import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, lit

from landfall.llm import ngrams, quality
from landfall.llm.queries import read_table
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    check_and_drop_colliding_columns,
    generate_text,
)
from tests.support import data_dir, create_df

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_held_out_documents_are_classified_correctly(spark):
    docs, labels = (
        read_table(spark, data_dir("sf0.1"), name) for name in ("documents", "labels")
    )
    scored = quality.score_quality(
        docs, labels.filter("doc_id % 2 = 0"), max_examples=1000
    )
    held_out = scored.join(labels.filter("doc_id % 2 = 1"), "doc_id")
    keep_rates = dict(
        held_out.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert (
        keep_rates[1] > 0.99 and keep_rates[0] < 0.05 and scored.count() == docs.count()
    )


def test_rows_are_sampled_in_proportion_to_their_weights(spark):
    weighted = spark.range(40_000).select(
        col("id").alias("doc_id"),
        lit(0).alias("text_hash"),
        (col("id") % 2 * math.log(3)).alias("log_weight"),
    )
    sample = quality.gumbel_top_k(weighted, 1000).filter("kept").collect()
    assert len(sample) == 1000 and 700 < sum(row.doc_id % 2 for row in sample) < 800
    assert quality.gumbel_top_k(weighted, 0).filter("kept").isEmpty()
    assert quality.gumbel_top_k(weighted, 10**6).filter("NOT kept").isEmpty()


@pytest.mark.parametrize("extract", [ngrams.token_ngrams, ngrams.letter_trigrams])
def test_ngrams_are_independent_of_other_texts_in_batch(extract):
    texts = ["", "one two", "two", "two, two!", " ", "é", "", "x"]
    buckets, offsets = extract(pa.array(texts), 16)
    for text, start, end in zip(texts, offsets, offsets[1:]):
        assert buckets[start:end].tolist() == extract(pa.array([text]), 16)[0].tolist()
        assert (end > start) == bool(text.strip())


def test_edge_case_rows_and_labels(spark):
    # These texts are deliberately corrupted for the test.
    spam = [
        (100 + n, generate_text(n, 1) + " ### spam spam spam" * 3000, "s")
        for n in range(30)
    ]
    docs = documents(
        spark,
        [*make_edge_case_rows(), *spam, (None, spam[0][1], "s"), (22, spam[1][1], "s")],
    )
    labels = [(26, 1), (1, 1), (-(2**63), 1), (100, 0)]
    labels += [(2, None), (None, 0), (999, 1), (101, 0), (101, 1)]
    filtered = quality.drop_low_quality(docs, create_df(spark, LABELS_SCHEMA, labels))
    expected = [row for row in make_edge_case_rows() if (row[1] or "").strip()]
    assert check_and_drop_colliding_columns(filtered, docs) == sorted(
        expected, key=repr
    )


def test_keeps_all_non_empty_texts_without_labels(spark):
    docs = documents(spark, [(1, "some text", "s"), (2, "more", "s"), (3, None, "s")])
    scored = quality.score_quality(docs, create_df(spark, LABELS_SCHEMA, []))
    assert {row.doc_id: row.kept for row in scored.collect()} == {
        1: True,
        2: True,
        3: False,
    }
