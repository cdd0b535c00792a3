"""Tests for the token store: exact contents, file layout and selective reads."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from landfall.llm import queries
from landfall.llm.token_store import StorageLayout, TokenStore
from landfall.llm.tokenizer_files import tokenizer_path
from tests.llm.corpus import (
    read_sample_rows,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows, data_dir, data_files, get_physical_plan

EOS_TOKEN_ID = 50256


@pytest.fixture(scope="module")
def path() -> str:
    return tokenizer_path(queries.BYTE_TOKENIZER)


def collect_sorted_by_start(df) -> list:
    return sorted(df.collect(), key=lambda row: row.start)


def test_stored_sample_documents_match_reference_encoding(spark, path):
    doc_ids, texts = zip(*sorted(read_sample_rows("documents", "doc_id", "text")))
    encodings = Tokenizer.from_file(path).encode_batch(
        list(texts), add_special_tokens=False
    )
    ids = [np.array([*enc.ids, 0], "<u4") for enc in encodings]
    starts = accumulate(map(len, ids), initial=0)
    expected = zip(doc_ids, starts, map(len, ids), map(zlib.crc32, ids))
    assert_rows(queries.stored_tokens(spark, data_dir("sf0.01")), expected)


def test_edge_case_rows_are_all_stored_in_order(spark, path, tmp_path):
    store = TokenStore(spark, str(tmp_path))
    store.write(
        documents(spark, make_edge_case_rows()),
        path,
        EOS_TOKEN_ID,
        StorageLayout(dictionary=False),
    )
    rows = collect_sorted_by_start(store.documents())
    tokenizer = Tokenizer.from_file(path)
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]
    non_null_ids = sorted(row[0] for row in make_edge_case_rows() if row[0] is not None)
    assert [row.doc_id for row in rows] == [*non_null_ids, None, None]
    assert {row.token_ids[-1] for row in rows} == {EOS_TOKEN_ID}
    decoded = [(row.doc_id, tokenizer.decode(row.token_ids[:-1])) for row in rows]
    assert sorted(decoded, key=repr) == sorted(
        [(r[0], r[1] or "") for r in make_edge_case_rows()], key=repr
    )
    with pytest.raises(AnalysisException, match="already exists"):
        store.write(documents(spark, []), path, EOS_TOKEN_ID)


def test_empty_table_gives_empty_store(spark, path, tmp_path):
    store = TokenStore(spark, str(tmp_path)).write(
        documents(spark, []), path, EOS_TOKEN_ID
    )
    assert store.documents().isEmpty() and store.span(0, 10).isEmpty()


def test_layout_supports_selective_reads(spark, path, tmp_path, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs = documents(spark, [(i, generate_text(i, 600), "s") for i in range(800)])
    layout = StorageLayout(row_group_bytes=40_000, page_rows=8)
    store = TokenStore(spark, str(tmp_path)).write(docs, path, EOS_TOKEN_ID, layout)

    footers = [pq.read_metadata(file) for file in data_files(store.tokens_path)]
    assert len(footers) > 1 and max(footer.num_row_groups for footer in footers) > 1
    _, doc_id_col, offset_col, _, token_ids_col = map(
        footers[0].row_group(0).column, range(5)
    )
    assert (
        "RLE_DICTIONARY" in token_ids_col.encodings and token_ids_col.has_offset_index
    )
    for column in (doc_id_col, offset_col):
        assert "DELTA_BINARY_PACKED" in column.encodings and column.has_column_index
    assert "token_ids" not in get_physical_plan(store.metadata())
    assert "EqualTo(doc_id,7)" in get_physical_plan(
        store.documents().filter("doc_id = 7")
    )

    rows = collect_sorted_by_start(store.documents())
    token_stream = [token for row in rows for token in row.token_ids]
    for start, end in [
        (0, 1),
        (rows[3].start, rows[5].start),
        (1234, 200_001),
        (300_000, 10**9),
    ]:
        span = collect_sorted_by_start(store.span(start, end))
        assert [token for row in span for token in row.token_ids] == token_stream[
            start:end
        ]
