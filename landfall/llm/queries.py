"""Queries that run each operator on its full input table with production settings."""

import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower, lpad, sha2

from landfall.llm import (
    bpe,
    buffers,
    exact_dedup,
    language_id,
    mixing,
    quality,
    sharding,
    simhash,
    top_k,
    url_filter,
)
from landfall.llm.token_store import TokenStore
from landfall.llm.tokenizer_files import tokenizer_path
from landfall.runtime.scratch import create_scratch_dir
from landfall.runtime.tasks import Batches, map_batches

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_ID = 0
SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 40
NEIGHBOURS, QUERY_EVERY, VECTOR_SCALE = 5, 50, 256
URL_RULES = (
    (url_filter.BLOCK, "net/"),
    (url_filter.ALLOW, "example.net/en/"),
    (url_filter.BLOCK, "example.com/de/"),
    (url_filter.ALLOW, "org/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with identical text."""
    marked = exact_dedup.mark_duplicates(read_table(spark, data_dir, "documents"))
    return marked.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each page's language using a text model trained on the labelled documents."""
    model = language_id.TextModel.fit(read_table(spark, data_dir, "documents"))
    return language_id.identify_languages(read_table(spark, data_dir, "pages"), model)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return bpe.round_trip(
        docs, tokenizer_path(WORD_TOKENIZER, tokenizer_dir), packed=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours of every 50th embedding by quantized inner product."""
    vector = top_k.quantize(col("embedding"), VECTOR_SCALE).alias("vector")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    return top_k.search(
        vectors.filter(col("vec_id") % QUERY_EVERY == 0), vectors, NEIGHBOURS
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute importance weights against the high-quality documents and flag the sampled rows."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return quality.score_quality(docs, labels).select(
        "doc_id", "log_weight", "key", "kept"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its connected component."""
    groups = simhash.group_near_duplicates(read_table(spark, data_dir, "documents"))
    fingerprint = lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return groups.select("doc_id", fingerprint, "component_id", "kept")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix the size of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    mix = mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    sampled_words = (col("size") * col("repeats")).alias("taken")
    columns = (
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "repeats",
    )
    return mix.decisions().select(*columns)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL by its best matching rule. Unmatched URLs are allowed."""
    rules = url_filter.create_rules_df(spark, URL_RULES)
    return url_filter.classify_urls(read_table(spark, data_dir, "pages"), rules)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards balanced by byte size. `slot` is the position in the shard."""
    store = sharding.SlotMapStore(spark, create_scratch_dir(spark, "slot-map"))
    return sharding.assign_shards(
        read_table(spark, data_dir, "documents"), store, SHARDS
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize and store all documents, then read back their offsets, lengths and checksums."""
    docs = read_table(spark, data_dir, "documents")
    store = TokenStore(spark, create_scratch_dir(spark, "tokens"))
    stored = store.write(
        docs, tokenizer_path(BYTE_TOKENIZER, tokenizer_dir), END_ID
    ).documents()
    return map_batches(
        stored,
        _checksum_batches,
        "doc_id long, start long, n_tokens long, ids_crc32 long",
    )


def _checksum_batches(batches: Batches) -> Batches:
    for batch in batches:
        ids, offsets = buffers.flatten(batch["token_ids"])
        checksums = [
            zlib.crc32(ids[start:end]) for start, end in zip(offsets, offsets[1:])
        ]
        yield batch.drop_columns("token_ids").append_column(
            "ids_crc32", pa.array(checksums, pa.int64())
        )
