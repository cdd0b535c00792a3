"""Exact top-k inner product search using the three-phase uniform threshold (TPUT) algorithm.

The dimensions are split into m slices. Each slice produces a list of partial scores per query, and
a row's score is the sum across those lists (Cao and Wang, "Efficient top-k query calculation in
distributed networks", 2004).

1. Each task selects the top k candidates from each of its lists. The k-th best total score among
   all candidates becomes the cutoff, a lower bound on the true k-th best score.
2. The cutoffs are broadcast. A row that meets its cutoff must score at least cutoff / m in some
   list, so only those entries are collected. Rows whose score upper bound is below the cutoff
   are pruned.
3. The missing partial scores of the remaining rows are computed, and the top k are returned.

All slices of a row are in the same partition, so each task resolves its entries locally. Only k
rows per query and task are shuffled, regardless of ties. Queries run in blocks of bounded size.

Vectors contain integers, so scores are exact. Shorter vectors are zero-padded. Rows with a null id,
vector or vector component are ignored. Ties are broken by ascending id. Duplicate rows count as
separate candidates or queries. Empty input produces an empty result. Other columns are ignored.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    forall,
    isnotnull,
    row_number,
    size,
    transform,
    when,
)

from landfall.llm import buffers
from landfall.operators.numbering import number_rows
from landfall.runtime.scratch import create_scratch_dir
from landfall.runtime.tasks import Batches, map_batches

SLICES = 2
# Maximum size of a query block, which is collected to the driver and broadcast.
BLOCK_BYTES = 32 * 1024 * 1024

_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score long"
_QUERIES_AT_ONCE, _ROWS_AT_ONCE = 256, 4096
# No score reaches this magnitude, so it is an overflow-safe sentinel for a missing score or cutoff.
_SCORE_LIMIT = 2**61


def quantize(embedding: Column, scale: int) -> Column:
    """Quantize each component to `floor(scale * x)`. Null or non-finite components become null."""

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return when(F.abs(scaled) < float("inf"), floor(scaled))

    return transform(embedding, quantize_component)


def search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own_id: bool = True,
    slices: int = SLICES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the top `k` candidates per query as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `vector` columns. If `skip_own_id` is set, candidates with the
    query's id are excluded. Fails if the vectors are large enough that a score could exceed 2**61.
    """
    if k < 1 or slices < 1:
        raise ValueError("k and slices must be at least 1")
    spark = candidates.sparkSession
    candidates = _filter_valid_vectors(candidates)
    queries, num_queries = number_rows(
        _filter_valid_vectors(queries), ["vec_id"], "number"
    )
    dim = queries.agg(F.max(size("vector"))).first()[0] or 0
    block_size = max(1, block_bytes // (8 * (dim + 2)))
    output_dir = create_scratch_dir(spark, "neighbours")
    for start in range(1, num_queries + 1, block_size):
        rows = queries.filter(
            col("number").between(start, start + block_size - 1)
        ).toArrow()
        vectors = _to_matrix(rows["vector"].combine_chunks(), dim)
        block = _QueryBlock(rows["vec_id"].to_numpy(), vectors, k, slices, skip_own_id)
        _search_query_block(block, candidates, output_dir)
    return spark.read.schema(_RESULT_SCHEMA).parquet(output_dir)


@dataclass(frozen=True)
class _QueryBlock:
    ids: np.ndarray
    vectors: np.ndarray
    k: int
    slices: int
    skip_own_id: bool


def _search_query_block(
    block: _QueryBlock, candidates: DataFrame, output_dir: str
) -> None:
    """Run all three phases for one query block and append the results to `output_dir`."""
    sc = candidates.sparkSession.sparkContext
    queries = sc.broadcast(block)
    initial_top_k = _rank_candidates(candidates, queries, _select_candidates)
    kth_scores = (
        initial_top_k.filter(col("rank") == block.k).select("query", "score").toArrow()
    )
    lower_bounds = np.full(len(block.ids), -_SCORE_LIMIT)
    lower_bounds[kth_scores["query"].to_numpy()] = kth_scores["score"].to_numpy()

    cutoffs = sc.broadcast(lower_bounds)
    top_k = _rank_candidates(
        candidates, queries, partial(_collect_and_resolve, cutoffs=cutoffs)
    )
    top_k.select("query_id", "rank", "vec_id", "score").write.mode("append").parquet(
        output_dir
    )
    queries.destroy()
    cutoffs.destroy()


def _rank_candidates(
    candidates: DataFrame, queries: Broadcast, phase: Callable
) -> DataFrame:
    """Run `phase` on every partition and return each query's top k rows with their `rank`."""
    scan = partial(_scan_tiles, queries=queries, phase=phase)
    scored = map_batches(
        candidates, scan, "query long, query_id long, vec_id long, score long"
    )
    rank_window = Window.partitionBy("query").orderBy(desc("score"), "vec_id")
    ranked = scored.withColumn("rank", row_number().over(rank_window))
    return ranked.filter(col("rank") <= queries.value.k)


class _Tile:
    """Scores a chunk of a block's queries, starting at index `first`, against a chunk of rows."""

    def __init__(
        self, block: _QueryBlock, first: int, ids: np.ndarray, rows: np.ndarray
    ):
        self.span = slice(first, first + _QUERIES_AT_ONCE)
        self.block = replace(
            block, ids=block.ids[self.span], vectors=block.vectors[self.span]
        )
        self.ids = ids
        score_bound = _max_norm(self.block.vectors) * _max_norm(rows)
        if score_bound >= _SCORE_LIMIT:
            raise OverflowError("the vectors are too large for 64-bit scores")
        # float64 multiplication is much faster, and is exact as long as no sum exceeds 2**53.
        dtype = np.float64 if score_bound < 2**52 else np.int64
        self.query_slices = np.array_split(
            self.block.vectors.astype(dtype), block.slices, axis=1
        )
        self.row_slices = np.array_split(rows.astype(dtype), block.slices, axis=1)

    def score_list(self, slice_idx: int) -> np.ndarray:
        """Return one slice's query-by-row partial scores. Excluded rows score below any cutoff."""
        scores = (self.query_slices[slice_idx] @ self.row_slices[slice_idx].T).astype(
            np.int64
        )
        if self.block.skip_own_id:
            scores[self.block.ids[:, None] == self.ids] = -_SCORE_LIMIT - 1
        return scores

    def look_up(
        self, slice_idx: int, queries: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Compute one slice's partial scores for the given (query, row) index pairs."""
        scores = np.empty(len(rows), np.int64)
        for start in range(0, len(rows), _ROWS_AT_ONCE):
            chunk = slice(start, start + _ROWS_AT_ONCE)
            query_slice = self.query_slices[slice_idx]
            row_slice = self.row_slices[slice_idx]
            scores[chunk] = np.einsum(
                "ij,ij->i", query_slice[queries[chunk]], row_slice[rows[chunk]]
            )
        return scores


def _select_candidates(tile: _Tile) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Phase 1: return the query indices, row indices and total scores of each list's top k."""
    is_candidate = np.zeros((len(tile.block.ids), len(tile.ids)), bool)
    k = min(tile.block.k, len(tile.ids))
    query_indices = np.arange(len(is_candidate))[:, None]
    for slice_idx in range(tile.block.slices):
        scores = tile.score_list(slice_idx)
        top_rows = np.argpartition(scores, -k, axis=1)[:, -k:]
        is_candidate[query_indices, top_rows] = (
            scores[query_indices, top_rows] >= -_SCORE_LIMIT
        )
    queries, rows = np.nonzero(is_candidate)
    return (
        queries,
        rows,
        sum(tile.look_up(i, queries, rows) for i in range(tile.block.slices)),
    )


def _collect_and_resolve(
    tile: _Tile, cutoffs: Broadcast
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Phases 2 and 3: return query indices, row indices and total scores that meet the cutoff."""
    cutoff = cutoffs.value[tile.span]
    num_slices = tile.block.slices
    threshold = -(-cutoff // num_slices)
    entries = []
    for slice_idx in range(num_slices):
        scores = tile.score_list(slice_idx)
        cells = np.flatnonzero(scores >= threshold[:, None])
        entries.append((cells, scores.ravel()[cells]))

    candidate_cells = np.unique(np.concatenate([cells for cells, _ in entries]))
    queries, rows = np.divmod(candidate_cells, len(tile.ids))
    sums = np.zeros(len(candidate_cells), np.int64)
    missing = np.ones((num_slices, len(candidate_cells)), bool)
    for slice_idx, (cells, scores) in enumerate(entries):
        positions = np.searchsorted(candidate_cells, cells)
        sums[positions] += scores
        missing[slice_idx, positions] = False
    can_meet_cutoff = (
        sums + missing.sum(axis=0) * (threshold[queries] - 1) >= cutoff[queries]
    )

    for slice_idx in range(num_slices):
        unresolved = np.flatnonzero(missing[slice_idx] & can_meet_cutoff)
        sums[unresolved] += tile.look_up(
            slice_idx, queries[unresolved], rows[unresolved]
        )
    meets_cutoff = can_meet_cutoff & (sums >= cutoff[queries])
    return queries[meets_cutoff], rows[meets_cutoff], sums[meets_cutoff]


def _scan_tiles(batches: Batches, queries: Broadcast, phase: Callable) -> Batches:
    """Apply `phase` to every tile in a partition, keeping only the top k rows per query."""
    block = queries.value
    query_offsets = range(0, len(block.ids), _QUERIES_AT_ONCE)
    dim = block.vectors.shape[1]
    top_k = {query_offset: np.empty((3, 0), np.int64) for query_offset in query_offsets}
    for batch in batches:
        for start in range(0, len(batch), _ROWS_AT_ONCE):
            chunk = batch.slice(start, _ROWS_AT_ONCE)
            ids = chunk["vec_id"].to_numpy()
            vectors = _to_matrix(chunk["vector"], dim)
            for query_offset in query_offsets:
                query, row, score = phase(_Tile(block, query_offset, ids, vectors))
                candidates = np.hstack(
                    [top_k[query_offset], [query + query_offset, ids[row], score]]
                )
                top_k[query_offset] = _top_k_per_query(candidates, block.k)
    for query, vec_id, score in top_k.values():
        names = ["query", "query_id", "vec_id", "score"]
        yield pa.record_batch([query, block.ids[query], vec_id, score], names)


def _top_k_per_query(candidates: np.ndarray, k: int) -> np.ndarray:
    """Select the top `k` per query from a matrix with one (query, id, score) triple per column."""
    query, vec_id, score = candidates
    order = np.lexsort((vec_id, -score, query))
    rank = np.arange(len(order)) - np.searchsorted(query[order], query[order])
    return candidates[:, order[rank < k]]


def _to_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Convert the vectors to matrix rows, zero-padded or truncated to `dim` components.

    Truncation is safe because the extra components would only be multiplied by zeros.
    """
    values, offsets = buffers.flatten(vectors)
    lengths = np.diff(offsets)
    if np.all(lengths == dim):
        return values.reshape(len(lengths), dim)
    rows = np.repeat(np.arange(len(lengths)), lengths)
    columns = np.arange(len(values)) - offsets[rows]
    matrix = np.zeros((len(lengths), dim), np.int64)
    in_bounds = columns < dim
    matrix[rows[in_bounds], columns[in_bounds]] = values[in_bounds]
    return matrix


def _max_norm(vectors: np.ndarray) -> float:
    """Return the largest L2 norm, to bound full and partial inner products (Cauchy-Schwarz)."""
    return np.linalg.norm(vectors.astype(np.float64), axis=1).max()


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    typed = rows.select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    )
    return typed.filter(col("vec_id").isNotNull() & forall("vector", isnotnull))
