"""Language identification for web pages, using Bayesian fusion of four signals.

    P(language | page) ∝ P(text | language) · P(declared | language) · P(language | host)

The text likelihood comes from a letter trigram model. The reliability of a declared language is
estimated from how often it agrees with the text across the corpus. Priors are smoothed
hierarchically: host towards domain, domain towards top-level domain (TLD), and TLD towards a blend
of the corpus distribution and the language of the TLD's country. Each level excludes the pages of
the level below it, so a page does not contribute to its own prior. The text likelihood dominates
for long texts; the other signals disambiguate short ones.

Missing signals are ignored: a null or empty page has no text or declared language, and a null or
malformed URL has no host. Ties go to the language that sorts first. Duplicate rows each get a
prediction. If the model has no languages, all predictions are null. Empty input produces an empty
result, and other columns are ignored.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    greatest,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    substring_index,
    transform,
    when,
    zip_with,
)

from landfall.llm import buffers, documents
from landfall.llm.ngrams import count_ngrams, letter_trigrams
from landfall.llm.url_filter import extract_host
from landfall.runtime.scratch import materialize, materialize_all
from landfall.runtime.tasks import Batches, map_batches

BUCKET_BITS = 15
# Limits the broadcast model to 32 MB.
MAX_LANGUAGES = 256
# Strength of each level's prior, as a pseudo-count of pages.
PRIOR_PAGES = 5.0
# Prior probability that a page is in the language indicated by its declaration or country-code
# TLD, respectively, before any evidence from the corpus is applied.
DECLARED_TRUST, SUFFIX_TRUST = 0.9, 0.7

# Country-code TLDs, grouped by the majority language of their pages.
COUNTRY_SUFFIXES = {
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "sv": ("se",),
    "tr": ("tr",),
    "zh": ("cn", "tw"),
}

# Each byte appears in three trigrams, so trigrams are strongly correlated.
_TRIGRAM_OVERLAP = 3
# Interpolation weight of the mean over all languages, so one rare word cannot rule a language out.
_SMOOTHING_MASS = 0.01
# Matches HTML comments, boilerplate elements, all remaining tags, and character references.
_MARKUP_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)"
    r"|<(script|style|nav|aside|footer)\b.*?(?:</\1\s*>|\z)"
    r"|<[^<>]*>|&#?\w{1,32};"
)
_HTML_LANG_PATTERN = r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])"""
_CREDENTIALS_AND_PORT_PATTERN = r"^.*@|\.?(:\d*)?$"
# Matches the last two labels of a host, or three under a second-level domain such as `co.uk`.
_DOMAIN_PATTERN = r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))$"


@dataclass(frozen=True, eq=False)
class TextModel:
    """Log probabilities of trigram hash buckets, with one row per language in sorted order."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, bits: int = BUCKET_BITS) -> "TextModel":
        """Fit the model on the `text` of all rows that have a `lang` label."""
        labelled = docs.select(
            documents.text_bytes().alias("text"), lower("lang").alias("lang")
        )
        labelled = labelled.filter(col("lang") != "")
        language_rows = (
            labelled.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
        )
        if len(language_rows) > MAX_LANGUAGES:
            raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
        languages = tuple(sorted(row.lang for row in language_rows))
        if not languages:
            return cls((), np.zeros((0, 1 << bits), np.float32))
        position = array_position(lit(list(languages)), col("lang"))
        indexed = labelled.withColumn("class", position - 1)
        counts = count_ngrams(indexed, letter_trigrams, bits, len(languages)) + 0.01
        probs = counts / counts.sum(axis=1, keepdims=True)
        smoothed = (1 - _SMOOTHING_MASS) * probs + _SMOOTHING_MASS * probs.mean(axis=0)
        return cls(languages, np.log(smoothed).astype(np.float32))


def identify_languages(pages: DataFrame, model: TextModel) -> DataFrame:
    """Predict the language of each row of `pages`, which needs `page_id`, `url` and `html`.

    Returns `page_id`, `host`, the `declared` language, the `text_language` predicted from the text
    alone, and the fused `language` with its posterior `probability`.
    """
    features = _extract_page_features(pages)
    if not model.languages:
        column_types = {
            "text_language": "string",
            "language": "string",
            "probability": "double",
        }
        null_columns = {
            name: lit(None).cast(dtype) for name, dtype in column_types.items()
        }
        return features.drop("text").withColumns(null_columns)

    tables = pages.sparkSession.sparkContext.broadcast(model.log_probabilities)
    schema = "page_id long, host string, declared string, by_text array<double>, has_text boolean"
    scored = materialize(
        map_batches(features, partial(_score_texts, tables=tables), schema)
    )
    scored = scored.withColumn(
        "votes", _array_scale(col("by_text"), col("has_text").cast("double"))
    )
    vote_totals = materialize(_sum_votes(scored, model, "host", "declared"))
    corpus_prior, declaration_probs = _estimate_declaration_model(vote_totals, model)
    scored = scored.join(
        _compute_host_priors(vote_totals, model, corpus_prior), "host", "left"
    )

    languages = lit(list(model.languages))
    host_prior = _posterior_mean(
        _array_subtract_clipped(col("host_votes"), col("votes")), col("domain_prior")
    )
    declared_index = array_position(languages, coalesce("declared", lit(""))).cast(
        "int"
    )
    declared_likelihood = array(*map(_array_literal, declaration_probs))[declared_index]
    prior = coalesce(host_prior, _array_literal(corpus_prior))
    joint = _array_multiply(col("by_text"), _array_multiply(declared_likelihood, prior))
    return scored.withColumn("joint", joint).select(
        "page_id",
        "host",
        "declared",
        when(col("has_text"), languages[_array_argmax(col("by_text"))]).alias(
            "text_language"
        ),
        languages[_array_argmax(col("joint"))].alias("language"),
        (array_max("joint") / _array_sum(col("joint"))).alias("probability"),
    )


def _extract_page_features(pages: DataFrame) -> DataFrame:
    html = coalesce("html", lit(""))
    empty = lit("")
    host = regexp_replace(extract_host(col("url")), _CREDENTIALS_AND_PORT_PATTERN, "")
    return pages.select(
        col("page_id").cast("bigint"),
        nullif(host, empty).alias("host"),
        nullif(lower(regexp_extract(html, _HTML_LANG_PATTERN, 1)), empty).alias(
            "declared"
        ),
        regexp_replace(html, _MARKUP_PATTERN, " ").cast("binary").alias("text"),
    )


def _score_texts(batches: Batches, tables: Broadcast) -> Batches:
    """Replace each text with its per-language likelihoods, normalised to sum to one."""
    num_languages, num_buckets = tables.value.shape
    for batch in buffers.slices(batches, "text"):
        buckets, offsets = letter_trigrams(batch["text"], num_buckets.bit_length() - 1)
        log_probs = np.column_stack(
            [buffers.row_sums(row[buckets], offsets) for row in tables.value]
        )
        likelihoods = np.exp(
            (log_probs - log_probs.max(axis=1, keepdims=True)) / _TRIGRAM_OVERLAP
        )
        likelihoods /= likelihoods.sum(axis=1, keepdims=True)
        text_scores = buffers.to_list_array(
            likelihoods.ravel(), num_languages * np.arange(len(batch) + 1)
        )
        scored = batch.drop_columns("text").append_column("by_text", text_scores)
        yield scored.append_column("has_text", np.diff(offsets) > 0)


def _sum_votes(df: DataFrame, model: TextModel, *keys: str | Column) -> DataFrame:
    """Group by `keys` and sum the per-language `votes` arrays element-wise."""
    sums = [F.sum(col("votes")[index]) for index in range(len(model.languages))]
    return df.groupBy(*keys).agg(array(*sums).alias("votes"))


def _estimate_declaration_model(
    vote_totals: DataFrame, model: TextModel
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the corpus P(language), and P(declared | language) with one row per declaration.

    The first row is all ones and applies to pages that declare none of the model's languages.
    """
    num_languages = len(model.languages)
    position = array_position(lit(list(model.languages)), coalesce("declared", lit("")))
    votes = np.zeros((num_languages + 1, num_languages))
    for declared_index, sums in _sum_votes(vote_totals, model, position).collect():
        votes[declared_index] = sums
    prior = (
        DECLARED_TRUST * np.eye(num_languages) + (1 - DECLARED_TRUST) / num_languages
    )
    smoothed = votes[1:] + PRIOR_PAGES * prior
    totals = votes.sum(axis=0) + 1
    return totals / totals.sum(), np.vstack(
        [np.ones(num_languages), smoothed / smoothed.sum(axis=0)]
    )


def _compute_host_priors(
    vote_totals: DataFrame, model: TextModel, corpus_prior: np.ndarray
) -> DataFrame:
    """Return each `host` with its `host_votes` and a `domain_prior` estimated from other hosts."""
    domain = coalesce(
        nullif(regexp_extract("host", _DOMAIN_PATTERN, 1), lit("")), "host"
    )
    hosts = _sum_votes(vote_totals.dropna(subset="host"), model, "host")
    hosts = hosts.withColumns(
        {"domain": domain, "suffix": substring_index("host", ".", -1)}
    )
    hosts = materialize(hosts)
    domains, suffixes = materialize_all(
        _sum_votes(hosts, model, "domain").toDF("domain", "domain_votes"),
        _sum_votes(hosts, model, "suffix").toDF("suffix", "suffix_votes"),
    )
    country_cases = [
        when(
            col("suffix").isin(*COUNTRY_SUFFIXES[language]),
            _array_literal(SUFFIX_TRUST * one_hot + (1 - SUFFIX_TRUST) * corpus_prior),
        )
        for language, one_hot in zip(model.languages, np.eye(len(corpus_prior)))
        if language in COUNTRY_SUFFIXES
    ]
    suffix_votes = col("suffix_votes")
    domain_votes = col("domain_votes")
    host_votes = col("votes")
    country_prior = coalesce(*country_cases, _array_literal(corpus_prior))
    suffix_prior = _posterior_mean(
        _array_subtract_clipped(suffix_votes, domain_votes), country_prior
    )
    domain_prior = _posterior_mean(
        _array_subtract_clipped(domain_votes, host_votes), suffix_prior
    ).alias("domain_prior")
    joined = hosts.join(domains, "domain").join(suffixes, "suffix")
    return materialize(
        joined.select("host", host_votes.alias("host_votes"), domain_prior)
    )


def _posterior_mean(votes: Column, prior: Column) -> Column:
    """Return the Dirichlet posterior mean given `votes` and a prior of strength `PRIOR_PAGES`."""
    counts = zip_with(votes, prior, lambda vote, prob: vote + PRIOR_PAGES * prob)
    return _array_scale(counts, 1 / (_array_sum(votes) + PRIOR_PAGES))


def _array_scale(values: Column, factor: Column) -> Column:
    """Multiply each element of `values` by `factor`.

    Passing `factor` as the initial value of `aggregate` evaluates it once per row, not per element.
    """
    return aggregate(
        array(),
        factor,
        lambda acc, _: acc,
        lambda acc: transform(values, lambda x: x * acc),
    )


def _array_subtract_clipped(left: Column, right: Column) -> Column:
    return zip_with(left, right, lambda x, y: greatest(x - y, lit(0.0)))


def _array_multiply(left: Column, right: Column) -> Column:
    return zip_with(left, right, lambda x, y: x * y)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _array_argmax(values: Column) -> Column:
    return (array_position(values, array_max(values)) - 1).cast("int")


def _array_literal(values: np.ndarray) -> Column:
    return lit(values.astype(np.float64))
