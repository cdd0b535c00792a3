"""Token id storage in Parquet list columns, optimized for selective reads.

`<folder>/tokens` holds the documents in numbered partitions, sorted by ascending `doc_id`. Token
ids are dictionary encoded, which bit-packs them to the width the vocabulary needs, and the
ascending `doc_id` and `offset` are delta encoded. Row groups and pages are small and every column
has a page index, so document or token range scans read few pages and metadata queries read no
token ids. `<folder>/parts` holds each partition's starting token offset. It is written last and
commits the store.

Null text is treated as empty and encodes to just the end token id. Null document ids sort last.
Rows that share an id are ordered by text hash, and duplicate rows are all stored. Empty input
produces an empty store. Other columns are ignored.
"""

import json
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, greatest, least, lit, xxhash64
from tokenizers import Tokenizer

from landfall.llm import buffers, documents
from landfall.llm.pieces import PieceEncoder
from landfall.llm.tokenizer_files import TokenizerFile
from landfall.operators.joins import broadcast_if_small
from landfall.runtime.tasks import Batches, map_batches

_TOKENS_SCHEMA = (
    "part int, doc_id long, offset long, n_tokens long, token_ids array<int>"
)
_PARTS_SCHEMA = "part int, first_token long, tokens long"
# Each piece is looked up once per slice. With no decoding step, there is memory for larger slices.
_SLICE_BYTES = 2 * buffers.SLICE_LENGTH


@dataclass(frozen=True)
class StorageLayout:
    """Parquet size and encoding settings. If `dictionary` is false, token ids are delta encoded."""

    row_group_bytes: int = 16 * 1024 * 1024
    page_bytes: int = 256 * 1024
    page_rows: int = 128
    dictionary: bool = True

    def options(self) -> dict[str, str]:
        """Return the Parquet writer options."""
        return {
            "compression": "zstd",
            "parquet.compression.codec.zstd.level": "1",
            # The v2 writer delta encodes integer columns that are not dictionary encoded.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": "false",
            "parquet.enable.dictionary#token_ids.list.element": str(
                self.dictionary
            ).lower(),
            "parquet.dictionary.page.size": str(4 * 1024 * 1024),
            "parquet.block.size": str(self.row_group_bytes),
            "parquet.page.size": str(self.page_bytes),
            "parquet.page.row.count.limit": str(self.page_rows),
            # Row sizes vary widely, so the writer must check page sizes frequently.
            "parquet.page.size.row.check.min": "1",
            "parquet.page.size.row.check.max": "16",
        }


class TokenStore:
    """A tokenized corpus stored in `folder`. A document's `start` is its global token offset."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.tokens_path = f"{folder.rstrip('/')}/tokens"
        self.parts_path = f"{folder.rstrip('/')}/parts"

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        end_id: int,
        layout: StorageLayout = StorageLayout(),
    ) -> "TokenStore":
        """Encode `docs` with the `tokenizers` library, append `end_id` to each, and write them.

        Fails if the store already contains tokens. Texts are sorted before encoding because
        range partitioning evaluates its input twice.
        """
        texts = docs.select(documents.doc_id(), documents.text_bytes().alias("text"))
        sorted_texts = texts.orderBy(asc_nulls_last("doc_id"), xxhash64("text"))
        file = TokenizerFile.read(self.spark, tokenizer_path)
        encoded = map_batches(
            sorted_texts,
            partial(_encode_part, file=file, end_id=end_id),
            _TOKENS_SCHEMA,
        )
        encoded.write.options(**layout.options()).parquet(self.tokens_path)

        # The unpartitioned window is cheap because it covers only one row per write task.
        parts = self._tokens().groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
        first_token = F.sum("tokens").over(Window.orderBy("part")) - col("tokens")
        parts.withColumn("first_token", first_token).write.parquet(self.parts_path)
        return self

    def documents(self) -> DataFrame:
        """Read `doc_id`, `start`, `n_tokens` and `token_ids`. Filters on `doc_id` skip pages."""
        return self._with_start(self._tokens(), self._parts())

    def metadata(self) -> DataFrame:
        """Read `doc_id`, `start` and `n_tokens` without scanning the token ids."""
        return self.documents().drop("token_ids")

    def span(self, start: int, end: int) -> DataFrame:
        """Read the global token range `[start, end)`, with the same schema as `documents`.

        The first and last documents are trimmed to the range.
        """
        first_token = col("first_token")
        token_count = col("tokens")
        parts = self._parts().filter(
            (first_token < end) & (first_token + token_count > start)
        )
        bounds = parts.agg(
            F.min("part"), F.max("part"), F.min(first_token), F.max(first_token)
        ).first()
        if bounds[0] is None or end <= start:
            return self.documents().limit(0)
        first_part, last_part, first_base, last_base = bounds
        part, offset = col("part"), col("offset")
        preceding_docs = self._tokens().filter(
            (part == first_part) & (offset <= start - first_base)
        )
        first_offset = preceding_docs.agg(F.max(offset)).first()[0]
        start_filter = (part > first_part) | (part == first_part) & (
            offset >= first_offset
        )
        end_filter = (part < last_part) | (part == last_part) & (
            offset < end - last_base
        )
        docs = self._with_start(self._tokens().filter(start_filter & end_filter), parts)

        slice_start = greatest("start", lit(start))
        slice_length = least(col("start") + col("n_tokens"), lit(end)) - slice_start
        ids = F.slice(
            "token_ids",
            (slice_start - col("start") + 1).cast("int"),
            slice_length.cast("int"),
        )
        return docs.withColumns(
            {"start": slice_start, "n_tokens": slice_length, "token_ids": ids}
        )

    def _tokens(self) -> DataFrame:
        return self.spark.read.schema(_TOKENS_SCHEMA).parquet(self.tokens_path)

    def _parts(self) -> DataFrame:
        return self.spark.read.schema(_PARTS_SCHEMA).parquet(self.parts_path)

    @staticmethod
    def _with_start(tokens: DataFrame, parts: DataFrame) -> DataFrame:
        start = (col("first_token") + col("offset")).alias("start")
        joined = tokens.join(broadcast_if_small(parts), "part")
        return joined.select("doc_id", start, "n_tokens", "token_ids")


def library_encoder(content: str) -> PieceEncoder:
    """Build an encoder that delegates uncached pieces to the `tokenizers` library."""
    tokenizer = Tokenizer.from_str(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenize = tokenizer.model.tokenize
    return PieceEncoder(
        json.loads(content),
        lambda word: [token.id for token in tokenize(word)],
        lambda text: tokenizer.encode(text, add_special_tokens=False).ids,
    )


def _encode_part(batches: Batches, file: TokenizerFile, end_id: int) -> Batches:
    partition_id = TaskContext.get().partitionId()
    tokens_written = 0
    for batch in buffers.slices(batches, "text", _SLICE_BYTES):
        ids, offsets = file.build(library_encoder).encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        yield pa.record_batch(
            {
                "part": np.full(len(batch), partition_id, np.int32),
                "doc_id": batch["doc_id"],
                "offset": tokens_written + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "token_ids": buffers.to_list_array(ids, offsets),
            }
        )
        tokens_written += len(ids)
