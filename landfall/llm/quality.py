"""Quality filtering by importance resampling.

Two generative bag-of-n-grams models are fitted, one on target text and one on the full raw corpus.
A document's importance weight is its likelihood ratio under the two models. Taking the k documents
with the highest log weight plus Gumbel noise samples without replacement in proportion to those
weights (Xie et al., "Data selection for language models via importance resampling", 2023).

A text that is null or has no tokens gets a null weight and is always dropped. The noise depends
only on the seed, id and text, so results are deterministic, null ids are treated like any other id,
and duplicate rows are kept or dropped together. Empty input produces an empty result, and other
columns do not affect scoring.
"""

from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    floor,
    lit,
    log,
    shiftrightunsigned,
    xxhash64,
)

from landfall.llm import buffers, documents
from landfall.llm.ngrams import count_ngrams, token_ngrams
from landfall.operators.joins import broadcast_if_small
from landfall.operators.numbering import number_rows
from landfall.runtime.concurrency import run_concurrently
from landfall.runtime.scratch import materialize
from landfall.runtime.tasks import Batches, map_batches

BUCKET_BITS = 14
SEED = 0
# Keeps the target document ids small enough to broadcast, which avoids shuffling text in the join.
MAX_EXAMPLES = 1_000_000
# Log weights are normalised to a passage of this many n-grams to avoid length bias.
PASSAGE_NGRAMS = 256
# Average pseudo-count per bucket used to smooth the target model towards the raw model.
_SMOOTHING = 1.0


@dataclass(frozen=True, eq=False)
class ImportanceModel:
    """The log ratio of target probability to raw probability for each n-gram hash bucket."""

    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls, target: DataFrame, raw: DataFrame, bits: int = BUCKET_BITS
    ) -> "ImportanceModel":
        """Fit both models on the `text` column. Without target text, all weights are equal."""
        count_jobs = [partial(_bucket_counts, docs, bits) for docs in (target, raw)]
        target_counts, raw_counts = run_concurrently(raw.sparkSession, count_jobs)
        raw_probs = (raw_counts + 1) / (raw_counts + 1).sum()
        smoothed = target_counts + _SMOOTHING * len(raw_probs) * raw_probs
        return cls(np.log(smoothed / smoothed.sum() / raw_probs))

    def weigh(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `text_hash` and the `log_weight` of the full text for each row."""
        texts = docs.select(
            *documents.key_columns(), documents.text_bytes().alias("text")
        )
        return map_batches(
            texts, self._weigh, "doc_id long, text_hash long, log_weight double"
        )

    def _weigh(self, batches: Batches) -> Batches:
        for batch in buffers.slices(batches, "text"):
            buckets, offsets = token_ngrams(
                batch["text"], len(self.log_ratios).bit_length() - 1
            )
            num_ngrams = np.diff(offsets)
            means = buffers.row_sums(self.log_ratios[buckets], offsets) / np.maximum(
                num_ngrams, 1
            )
            log_weights = pa.array(PASSAGE_NGRAMS * means, mask=num_ngrams == 0)
            yield batch.drop_columns("text").append_column("log_weight", log_weights)


def gumbel_top_k(scored: DataFrame, k: int, seed: int = SEED) -> DataFrame:
    """Add a Gumbel-perturbed `key` to the output of `weigh`, and flag the top `k` as `kept`.

    The k-th key is found with a range-partitioned sort, so `k` can cover most of the corpus.
    """
    noise = -log(-log(_uniform(seed, "doc_id", "text_hash")))
    perturbed = scored.withColumn("key", col("log_weight") + noise)
    ranked, count = number_rows(perturbed.select("key").dropna(), ["key"], "place")
    threshold = (
        ranked.filter(col("place") == max(1, count - k + 1))
        .agg(F.min("key"))
        .first()[0]
    )
    return perturbed.withColumn(
        "kept", coalesce(col("key") >= lit(threshold), lit(False))
    )


def choose_sample_size(scored: DataFrame, labels: DataFrame) -> int:
    """Count the rows above the weight threshold that best separates good and bad `labels`.

    If no scored row is labelled bad, all scored rows are counted. The threshold is chosen from a
    histogram of log weights with unit-width bins. Log ratios are bounded, so there are at most
    about ten thousand bins.
    """
    labelled = scored.dropna(subset="log_weight").join(
        _aggregate_labels(labels), "doc_id", "left"
    )
    histogram = labelled.groupBy(floor("log_weight").alias("bin")).agg(
        F.count("*").alias("rows"),
        (count_if(~col("good")) - count_if("good")).alias("gain"),
    )
    bins = sorted(histogram.collect())
    cumulative_gains = list(accumulate((row.gain for row in bins), initial=0))
    max_gain = max(cumulative_gains)
    if max_gain == 0:
        return sum(row.rows for row in bins)
    # Place the threshold between the last dropped bin and the next bin with mostly good labels.
    # Bias it towards the former, since good documents unseen by the target model score lower.
    num_dropped = cumulative_gains.index(max_gain)
    next_good = next(
        (row for row in bins[num_dropped:] if row.gain < 0), bins[num_dropped - 1]
    )
    threshold = (3 * bins[num_dropped - 1].bin + next_good.bin) / 4
    return sum(row.rows for row in bins if row.bin > threshold)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    seed: int = SEED,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `log_weight`, `key` and a `kept` flag for each row.

    `labels` assigns a `quality` of 1 or 0 to a subset of documents. Null labels are ignored, and
    the minimum is used if an id has several. The target model is fitted on the good documents,
    randomly downsampled to about `max_examples` if there are more. The raw model and the weights
    cover all documents. `k` documents are sampled, defaulting to `choose_sample_size`.
    """
    good_ids = materialize(_aggregate_labels(labels).filter("good").select("doc_id"))
    target_ids = materialize(
        good_ids.filter(_uniform(seed, "doc_id") * good_ids.count() < max_examples)
    )
    target = docs.select("doc_id", "text").join(
        broadcast_if_small(target_ids), "doc_id", "left_semi"
    )
    scored = materialize(ImportanceModel.fit(target, docs).weigh(docs))
    return gumbel_top_k(
        scored, choose_sample_size(scored, labels) if k is None else k, seed
    )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, k: int | None = None, seed: int = SEED
) -> DataFrame:
    """Return the rows of `docs` that `score_quality` keeps, preserving all columns."""
    rejected = score_quality(docs, labels, k, seed).filter(~col("kept"))
    return documents.exclude_documents(docs, rejected)


def _uniform(seed: int, *columns: str) -> Column:
    return (shiftrightunsigned(xxhash64(lit(seed), *columns), 12) + 0.5) / 2**52


def _aggregate_labels(labels: DataFrame) -> DataFrame:
    return labels.groupBy("doc_id").agg((F.min("quality") > 0).alias("good"))


def _bucket_counts(docs: DataFrame, bits: int) -> np.ndarray:
    texts = docs.select(documents.text_bytes().alias("text"), lit(0).alias("class"))
    return count_ngrams(texts, token_ngrams, bits)[0]
