"""Byte-level BPE encoding and decoding of documents.

Output matches the `tokenizers` library without added special tokens, truncation or padding. That
library is used only for normalization and pre-tokenization, as configured in the tokenizer file.
Merging is handled by `backtracking`, and decoding gathers bytes through an offset table.

Rows are processed independently with no shuffle, so null ids and duplicate rows pass through. Null
text is treated as an empty string, and a null id list as an empty list. Out-of-vocabulary ids are
skipped when decoding. Empty input produces empty output, and other columns are ignored.
"""

import json
import re
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, col, octet_length, size
from tokenizers import Tokenizer

from landfall.llm import buffers, documents
from landfall.llm.backtracking import BacktrackingEncoder
from landfall.llm.pieces import ID_TYPE, BYTE_TO_CHAR, PieceEncoder, get_tokenizer_steps
from landfall.llm.tokenizer_files import TokenizerFile
from landfall.runtime.tasks import Batches, map_batches

_CHAR_TO_BYTE = {char: byte for byte, char in enumerate(BYTE_TO_CHAR)}
# End-of-word characters are separate tokens, so shift their code points out of the byte alphabet.
_WORD_END_SHIFT = 0x200


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize the full text of each row, returning `doc_id` and `token_ids`."""
    file = TokenizerFile.read(docs.sparkSession, tokenizer_path)
    encode_fn = partial(_encode_batches, file=file, packed=False, decoded=False)
    return map_batches(
        _select_texts(docs), encode_fn, "doc_id long, token_ids array<int>"
    )


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode the `token_ids` of each row, returning `doc_id` and `text`."""
    file = TokenizerFile.read(encoded.sparkSession, tokenizer_path)
    ids = array_compact(col("token_ids").cast("array<int>")).alias("token_ids")
    df = encoded.select(documents.doc_id(), ids)
    return map_batches(
        df, partial(_decode_batches, file=file), "doc_id long, text string"
    )


def round_trip(docs: DataFrame, tokenizer_path: str, packed: bool = False) -> DataFrame:
    """Encode and decode in one pass, returning `doc_id`, `token_ids`, `decoded` and `n_tokens`.

    If `packed` is true, each row's ids are a single binary value of little-endian 32-bit integers.
    """
    file = TokenizerFile.read(docs.sparkSession, tokenizer_path)
    encode_fn = partial(_encode_batches, file=file, packed=packed, decoded=True)
    schema = (
        f"doc_id long, token_ids {'binary' if packed else 'array<int>'}, decoded string"
    )
    count = (
        octet_length("token_ids") / ID_TYPE.itemsize if packed else size("token_ids")
    )
    return map_batches(_select_texts(docs), encode_fn, schema).withColumn(
        "n_tokens", count.cast("bigint")
    )


class Codec:
    """A BPE encoder and decoder built from the contents of a tokenizer file."""

    def __init__(self, content: str):
        spec = json.loads(content)
        _check_supported(spec)
        vocab = spec["model"]["vocab"]
        suffix = spec["model"].get("end_of_word_suffix")
        self._shift = _WORD_END_SHIFT if suffix else 0
        base_vocab = {char: vocab[char] for char in _CHAR_TO_BYTE}
        base_vocab |= {
            self._last(char): vocab[char + (suffix or "")] for char in base_vocab
        }
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        )
        merges = ((vocab[a], vocab[b], vocab[a + b]) for a, b in pairs)
        self._words = BacktrackingEncoder(base_vocab, merges)

        empty_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        tokenizer = Tokenizer.from_str(json.dumps(spec | empty_model))
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        added_patterns = sorted(map(re.escape, self._added), key=len, reverse=True)
        self._around_added = re.compile(f"({'|'.join(added_patterns) or '(?!)'})")
        self._pieces = PieceEncoder(spec, self._encode_word, self._encode_text)

        # Without a decoder, the raw vocabulary strings are joined with spaces.
        self._gap = b"" if spec.get("decoder") else b" "
        id_to_text = {token: text for text, token in (vocab | self._added).items()}
        token_bytes = [
            self._spell(id_to_text.get(token)) for token in range(max(id_to_text) + 2)
        ]
        self._offsets = buffers.lengths_to_offsets(
            np.fromiter(map(len, token_bytes), np.int64)
        )
        self._bytes = np.frombuffer(b"".join(token_bytes), np.uint8)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode `texts` into a flat array of token ids and the offsets delimiting each text."""
        return self._pieces.encode(texts)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode `ids` into one string per pair of consecutive `offsets`."""
        lookup = buffers.to_binary_array(self._bytes, self._offsets)
        unknown_id = len(lookup) - 1
        data, ends = buffers.flatten(
            lookup.take(np.minimum(ids.view(np.uint32), unknown_id))
        )
        texts = buffers.to_binary_array(data, ends[offsets])
        return [
            text.as_py().removesuffix(self._gap).decode(errors="replace")
            for text in texts
        ]

    def _encode_text(self, text: str) -> list[int]:
        ids = []
        for part in self._around_added.split(text):
            if part in self._added:
                ids.append(self._added[part])
                continue
            for word, _ in self._split(self._normalize(part)):
                ids += self._encode_word(word)
        return ids

    def _encode_word(self, word: str) -> list[int]:
        return self._words.encode(word[:-1] + self._last(word[-1]))

    def _last(self, char: str) -> str:
        return chr(ord(char) + self._shift)

    def _spell(self, token: str | None) -> bytes:
        if token is None:
            return b""
        if self._gap or not _CHAR_TO_BYTE.keys() >= set(token):
            return token.encode() + self._gap
        return bytes(map(_CHAR_TO_BYTE.get, token))


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    steps = get_tokenizer_steps(spec, "pre_tokenizer")
    if model.get("type") != "BPE" or not any(
        step["type"] == "ByteLevel" for step in steps
    ):
        raise ValueError("the tokenizer is not a byte-level BPE")
    options = [
        n
        for n in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(n)
    ]
    flags = ["lstrip", "rstrip", "single_word"] + ["normalized"] * bool(
        spec.get("normalizer")
    )
    options += [
        flag for flag in flags if any(token[flag] for token in spec["added_tokens"])
    ]
    if spec.get("decoder") and spec["decoder"]["type"] != "ByteLevel":
        options.append(f"a {spec['decoder']['type']} decoder")
    if options:
        raise ValueError(
            f"the tokenizer uses {', '.join(options)}, which is not supported"
        )


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(documents.doc_id(), documents.text_bytes().alias("text"))


def _encode_batches(
    batches: Batches, file: TokenizerFile, packed: bool, decoded: bool
) -> Batches:
    for batch in buffers.slices(batches, "text"):
        codec = file.build(Codec)
        ids, offsets = codec.encode(batch["text"])
        columns = {
            "doc_id": batch["doc_id"],
            "token_ids": buffers.to_list_array(ids, offsets),
        }
        if packed:
            columns["token_ids"] = buffers.to_binary_array(
                ids, offsets * ids.itemsize
            ).cast(pa.binary())
        if decoded:
            columns["decoded"] = pa.array(codec.decode(ids, offsets), pa.string())
        yield pa.record_batch(columns)


def _decode_batches(batches: Batches, file: TokenizerFile) -> Batches:
    for batch in buffers.slices(batches, "token_ids"):
        texts = file.build(Codec).decode(*buffers.flatten(batch["token_ids"]))
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "text": pa.array(texts, pa.string())}
        )
