"""From raw documents to a deduplicated, mixed and tokenized training corpus.

Each stage consumes the output of the previous one. Stage outputs are checkpointed as Parquet in a
shared directory, so losing an executor recomputes at most part of one stage, and an interrupted
run can be resumed. A stage's temporary tables are deleted as soon as its output is written.
Every stage except the last preserves its input columns, whatever their names, and empty input
produces empty output.
"""

import argparse
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64

from landfall.llm import bpe, exact_dedup, mixing, quality, simhash
from landfall.llm.queries import SOURCE_WEIGHTS, WORD_TOKENIZER, read_table
from landfall.llm.tokenizer_files import tokenizer_path
from landfall.runtime import storage
from landfall.runtime.scratch import create_scratch_dir, working_tables
from landfall.runtime.session import build_session

log = logging.getLogger(__name__)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by resampling towards those labelled as high quality.

    Null and empty texts are dropped. Duplicates of a row are either all kept or all dropped.
    """
    return quality.drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping one row with the largest id. Null and empty texts are equal."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop SimHash near-duplicates, keeping one row with the smallest id per cluster.

    Texts with no words form a single cluster.
    """
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to match the source weights, emitting each document up to three times with its id.

    A null source is treated as a separate source, and a null text counts as zero words.
    """
    return mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    ).apply(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, adding `token_ids`, the round-tripped `decoded` text and `n_tokens`.

    A null or empty text has no tokens.
    """
    return bpe.round_trip(docs, tokenizer_path(WORD_TOKENIZER))


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage writes to a new directory under `<out>/<stage>`, in scratch space by default. Reusing
    the `out` of an interrupted run skips completed stages, unless the document or label files have
    changed. Use a new `out` after changing a stage or the tokenizer.
    """
    out = (out or create_scratch_dir(spark, "corpus")).rstrip("/")
    docs = read_table(spark, sf_dir, "documents")
    version = _input_fingerprint(spark, sf_dir)
    for name, stage in STAGES:
        marker = f"_MADE_FROM_{version}"
        existing_markers = storage.glob_paths(spark, f"{out}/{name}/*/{marker}")
        version = (
            existing_markers[0].split("/")[-2] if existing_markers else uuid.uuid4().hex
        )
        stage_dir = f"{out}/{name}/{version}"
        if not existing_markers:
            with working_tables(spark, name):
                stage(spark, docs, sf_dir).write.parquet(stage_dir)
            storage.touch(spark, f"{stage_dir}/{marker}")
        log.info("%s: %s %s", name, "found" if existing_markers else "wrote", stage_dir)
        docs = spark.read.parquet(stage_dir)
    return docs


def _input_fingerprint(spark: SparkSession, sf_dir: str) -> str:
    """Hash the path, size and mtime of the document and label files without opening them."""
    paths = [f"{sf_dir.rstrip('/')}/{name}.parquet" for name in ("documents", "labels")]
    files = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    fingerprint = bit_xor(xxhash64("path", "length", "modificationTime"))
    return files.agg(F.hex(fingerprint)).first()[0]


def main() -> None:
    """Run the pipeline on the directories given on the command line."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "inputs", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "out", help="the folder for the results; name it again to resume"
    )
    args = parser.parse_args()
    logging.basicConfig(format="%(message)s")
    log.setLevel(logging.INFO)
    run(build_session(), args.inputs, args.out)


if __name__ == "__main__":
    main()
