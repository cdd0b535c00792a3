"""URL filtering against allowlists and blocklists of any size, using equi-joins.

A rule has a `host`, a `path` and a `verdict`. It matches URLs on that host or its subdomains whose
path starts with the rule's path. Each URL is expanded into the expressions (host suffix plus path
prefix) that could match a rule. The join key is the first four bytes of the expression's SHA-256,
which keeps the lookup side small even with millions of rules. The few hits are then verified
against the full 32-byte digest.

The longest matching rule takes precedence, with ties going to the longer host and then to `block`.
A URL that is null or has no `://` gets an empty host and path, and matches no rule. Rules with a
null or empty host are ignored, and a null path matches all paths. Duplicate pages are each
classified, while duplicate rules count once. Empty input produces an empty result. Other columns
are ignored.
"""

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_set,
    concat,
    conv,
    count,
    explode,
    left,
    length,
    lit,
    raise_error,
    regexp_extract,
    replace,
    sequence,
    sha2,
    struct,
    substring,
    substring_index,
    translate,
    unhex,
    when,
)

from landfall.llm.documents import unique_column_name
from landfall.operators.joins import broadcast_if_small
from landfall.operators.shaping import create_literal_df, union_all
from landfall.runtime.scratch import materialize
from landfall.schemas import TEXT, schema_of

ALLOW, BLOCK = "allow", "block"
PREFIX_BYTES = 4

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def extract_host(url: Column) -> Column:
    """Extract the host, from the first `://` up to `/`, `?` or `#`, lowercasing A-Z only."""
    return _ascii_lower(regexp_extract(coalesce(url, lit("")), _HOST_PATH_PATTERN, 1))


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`."""
    return regexp_extract(coalesce(url, lit("")), _HOST_PATH_PATTERN, 2)


def create_rules_df(spark: SparkSession, rules: Iterable[tuple[str, str]]) -> DataFrame:
    """Create a rules DataFrame from tuples such as `("block", "example.com/ads/")`."""
    parsed_rules = [(verdict, *rule.partition("/")) for verdict, rule in rules]
    rows = [
        (host, slash + path, verdict) for verdict, host, slash, path in parsed_rules
    ]
    return create_literal_df(spark, rows, schema_of(host=TEXT, path=TEXT, verdict=TEXT))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    prefix_bytes: int = PREFIX_BYTES,
) -> DataFrame:
    """Return `page_id`, `host`, `path`, the best matching `rule` and the `verdict` for each page.

    Pages are combined with their matching rules in one aggregation by page id to avoid host skew.
    """
    urls = pages.select("page_id", *_host_path_columns())
    urls_and_matches = [
        urls.withColumn("copy", lit(1)),
        _match_rules(urls, rules, prefix_bytes),
    ]
    classified = union_all(urls_and_matches).groupBy(*urls.columns)
    classified = classified.agg(
        count("copy").alias("copies"), F.max("precedence").alias("winner")
    )
    classified = classified.withColumn("copy", explode(sequence(lit(1), "copies")))
    verdict = coalesce("winner.verdict", lit(default)).alias("verdict")
    return classified.select(*urls.columns, "winner.rule", verdict)


def drop_blocked(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """Filter `pages` to rows whose `url` is allowed, preserving all columns.

    URLs whose verdict differs from `default` are materialized so Spark knows their size and can
    either broadcast them or split skewed partitions in the join.
    """
    matches = _match_rules(pages.select(*_host_path_columns()), rules, PREFIX_BYTES)
    best_matches = matches.groupBy("host", "path").agg(
        F.max("precedence").alias("winner")
    )
    join_key = unique_column_name(pages, "exception")
    overrides = best_matches.filter(col("winner.verdict") != default)
    overrides = materialize(overrides.select(struct("host", "path").alias(join_key)))
    join_type = "left_anti" if default == ALLOW else "left_semi"
    return pages.join(
        overrides, struct(*_host_path_columns()) == col(join_key), join_type
    )


def _host_path_columns() -> list[Column]:
    return [
        extract_host(col("url")).alias("host"),
        extract_path(col("url")).alias("path"),
    ]


def _match_rules(urls: DataFrame, rules: DataFrame, prefix_bytes: int) -> DataFrame:
    """Return one row per URL and matching rule, with that rule's `precedence`."""
    rules = _hash_rules(rules)
    prefix = conv(F.hex(substring("digest", 1, prefix_bytes)), 16, 10).cast("bigint")
    prefixes = materialize(rules.select(prefix.alias("prefix")).distinct())
    expressions = _expand_url_expressions(urls, rules).withColumn("prefix", prefix)
    prefix_matches = expressions.join(
        broadcast_if_small(prefixes), "prefix", "left_semi"
    )
    matches = prefix_matches.join(
        broadcast_if_small(rules.select("digest", "precedence")), "digest"
    )
    return matches.select(*urls.columns, "precedence")


def _hash_rules(rules: DataFrame) -> DataFrame:
    host = _ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    rule = concat(host, path)
    verdict_error = raise_error(
        concat(lit("neither allow nor block is the verdict of "), rule)
    )
    verdict = when(col("verdict").isin(ALLOW, BLOCK), col("verdict")).otherwise(
        verdict_error
    )
    precedence = struct(
        length(rule).alias("length"),
        length(host).alias("host_length"),
        (verdict == BLOCK).alias("blocks"),
        rule.alias("rule"),
        verdict.alias("verdict"),
    )
    return materialize(
        rules.filter(col("host") != "").select(
            _digest(host, path).alias("digest"),
            precedence.alias("precedence"),
            _count_host_labels(host).alias("labels"),
            length(path).alias("path_length"),
            path.endswith("/").alias("is_folder"),
        )
    )


def _expand_url_expressions(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Explode each URL into one `digest` per host suffix and path prefix that could match a rule.

    Only host label counts and path lengths that occur in the rules are used. Those lists are
    bounded by the length of the longest rule, regardless of URL length.
    """
    label_counts, dir_lengths, other_lengths = rules.agg(
        collect_set("labels"),
        collect_set(when(col("is_folder"), col("path_length"))),
        collect_set(when(~col("is_folder"), col("path_length"))),
    ).first()
    host, path = col("host"), col("path")
    suffixes = [
        when(_count_host_labels(host) >= n, substring_index(host, ".", -n))
        for n in label_counts
    ]
    dir_ends = F.filter(
        _int_array_literal(dir_lengths), lambda n: path.substr(n, lit(1)) == "/"
    )
    other_ends = F.filter(
        _int_array_literal(other_lengths), lambda n: n <= length(path)
    )
    expanded = urls.withColumn("end", explode(array_union(dir_ends, other_ends)))
    expanded = expanded.withColumn(
        "suffix", explode(array(*suffixes).cast("array<string>"))
    )
    digest = _digest(col("suffix"), left(path, "end")).alias("digest")
    return expanded.filter(col("suffix") != "").select(*urls.columns, digest)


def _digest(host: Column, path: Column) -> Column:
    """Hash the host and path with SHA-256, delimited by `#`, which cannot appear in a URL host."""
    return unhex(sha2(concat(host, lit("#"), path), 256))


def _count_host_labels(host: Column) -> Column:
    return length(host) - length(replace(host, lit("."))) + 1


def _int_array_literal(values: list[int]) -> Column:
    return lit(values).cast("array<int>")


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
