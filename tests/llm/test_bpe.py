"""Tests for BPE encoding and decoding against naive merging and the `tokenizers` library."""

import hashlib
import json
import random
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from landfall.llm import bpe, buffers, queries
from landfall.llm.backtracking import BacktrackingEncoder
from landfall.llm.pieces import PieceEncoder
from landfall.llm.token_store import library_encoder
from landfall.llm.tokenizer_files import tokenizer_path
from tests.llm.corpus import (
    read_sample_rows,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows, data_dir, create_df, get_physical_plan

FRAGMENTS = [
    *" \n\t\r'.!<|>_09aBzßÉΣİ×\x00\x1c\x85\xa0\u0301\u0338\u2003\u3000한😀",
    *[
        "  ",
        "'s",
        "'LL",
        "the",
        " the",
        "<|endoftext|>",
        "<|startoftext|>",
        "</w>",
        "=",
    ],
    *["ΟΔΟΣ", "é", "\n", ".\n"],
]
tricky_texts = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=25
).map("".join)
both_tokenizers = pytest.mark.parametrize(
    "name", [queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER]
)


@cache
def loaded(name: str) -> tuple[Tokenizer, bpe.Codec, PieceEncoder]:
    content = Path(tokenizer_path(name)).read_text("utf-8")
    return Tokenizer.from_str(content), bpe.Codec(content), library_encoder(content)


def encode_with_reference(
    name: str, texts: list[str | None]
) -> list[tuple[list[int], str]]:
    tokenizer = loaded(name)[0]
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [
        (enc.ids, tokenizer.decode(enc.ids, skip_special_tokens=False))
        for enc in encodings
    ]


@pytest.mark.parametrize("seed", range(25))
def test_backtracking_matches_merging_by_rank(seed):
    rng = random.Random(seed)
    vocab = {"a": 0, "b": 1, "c": 2}
    merges = []
    while len(merges) < 40:
        left, right = rng.choices([token for token in vocab if len(token) < 4], k=2)
        if left + right not in vocab:
            vocab[left + right] = len(vocab)
            merges.append((left, right))
    merge_ids = [
        (vocab[left], vocab[right], vocab[left + right]) for left, right in merges
    ]
    encoder = BacktrackingEncoder({"a": 0, "b": 1, "c": 2}, merge_ids)
    for _ in range(100):
        word = "".join(rng.choices("aaabbc", k=rng.randrange(1, 30)))
        tokens = list(word)
        while candidates := [
            (merges.index(pair), pos)
            for pos, pair in enumerate(zip(tokens, tokens[1:]))
            if pair in merges
        ]:
            pos = min(candidates)[1]
            tokens[pos : pos + 2] = [tokens[pos] + tokens[pos + 1]]
        assert encoder.encode(word) == [vocab[token] for token in tokens]


@both_tokenizers
@settings(database=None, deadline=None, max_examples=600)
@given(texts=st.lists(tricky_texts, min_size=1, max_size=6))
def test_encode_and_decode_match_reference(name, texts):
    _, codec, cached_encoder = loaded(name)
    ids, offsets = codec.encode(pa.array(texts))
    id_lists = buffers.to_list_array(ids, offsets).to_pylist()
    assert list(zip(id_lists, codec.decode(ids, offsets))) == encode_with_reference(
        name, texts
    )
    assert (
        buffers.to_list_array(*cached_encoder.encode(pa.array(texts))).to_pylist()
        == id_lists
    )


@both_tokenizers
def test_very_long_words(name):
    texts = ["a" * 100_000, generate_text(1, 20_000).replace(" ", ""), "=-" * 20_000]
    ids = buffers.to_list_array(*loaded(name)[1].encode(pa.array(texts))).to_pylist()
    assert ids == [expected for expected, _ in encode_with_reference(name, texts)]


def test_full_cache_does_not_change_token_ids():
    spec = json.loads(loaded(queries.BYTE_TOKENIZER)[0].to_str())
    encoder = PieceEncoder(
        spec, lambda word: [len(word)], lambda _: [0], cache_bytes=2000
    )
    for seed in range(5):
        ids, _ = encoder.encode(pa.array([" " + generate_text(seed, 50)]))
        assert ids.tolist() == [
            len(word) + 1 for word in generate_text(seed, 50).split()
        ]


def test_unsupported_tokenizer_falls_back_to_full_text_or_raises():
    spec = json.loads(loaded(queries.BYTE_TOKENIZER)[0].to_str())
    encoder = PieceEncoder(
        spec | {"normalizer": {"type": "Strip"}}, None, lambda t: [len(t)]
    )
    assert encoder.encode(pa.array(["two words", "one"]))[0].tolist() == [9, 3]
    with pytest.raises(ValueError, match="dropout"):
        bpe.Codec(json.dumps(spec | {"model": spec["model"] | {"dropout": 0.1}}))


def test_edge_case_rows_round_trip(spark):
    path = tokenizer_path(queries.BYTE_TOKENIZER)
    rows = make_edge_case_rows()
    decoded = bpe.decode(bpe.encode(documents(spark, rows), path), path)
    assert_rows(decoded, [(doc_id, text or "") for doc_id, text, _ in rows])
    assert bpe.decode(bpe.encode(documents(spark, []), path), path).isEmpty()


def test_decode_skips_null_and_unknown_ids(spark):
    rows = [(1, None), (2, [64, None, 10**6, -1, 65]), (3, [127])]
    encoded = create_df(spark, "doc_id bigint, token_ids array<int>", rows)
    decoded = bpe.decode(encoded, tokenizer_path(queries.BYTE_TOKENIZER))
    assert_rows(decoded, [(1, ""), (2, "ab"), (3, "\ufffd")])


def test_sample_document_digests_match_reference(spark):
    doc_ids, texts = zip(*read_sample_rows("documents", "doc_id", "text"))
    expected = [
        (
            doc_id,
            len(ids),
            hashlib.sha256(np.array(ids, "<u4")).hexdigest(),
            hashlib.sha256(decoded.encode()).hexdigest(),
        )
        for doc_id, (ids, decoded) in zip(
            doc_ids, encode_with_reference(queries.WORD_TOKENIZER, texts)
        )
    ]
    result = queries.bpe_round_trip(spark, data_dir("sf0.01"))
    assert "Exchange" not in get_physical_plan(result)
    assert_rows(result, expected)
