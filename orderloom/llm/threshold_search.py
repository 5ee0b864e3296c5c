"""Exact top-k search by inner product, using the threshold algorithm of Fagin, Lotem and Naor (PODS 2001).

Queries and candidates are partitioned into blocks of bounded size, and each block pair is one unit of work. Within
a pair, candidates are sorted along each dimension and scanned best-first. A candidate is fully scored when first seen.
The values at the current depth give an upper bound on the scores of unseen candidates, and a query stops once its
k-th best score exceeds that bound. Only k rows per query and block are shuffled for the final ranking.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.tables import deduplicate_by_key

_MAX_EXACT_DOUBLE_INT = 2**53
_LONG_LIMIT = 2**63


def quantize_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and ``vector``, quantizing each component ``x`` of ``embedding`` to ``floor(scale * x)``.

    Embeddings that are null or contain a null or non-finite component are dropped. The integer values are stored as
    doubles to avoid overflow.
    """

    def quantize_component(component: Column) -> Column:
        value = component.cast("double") * scale
        return F.when(
            F.abs(value) < _MAX_EXACT_DOUBLE_INT, F.floor(value).cast("double")
        ).otherwise(value)

    vectors_df = embeddings.select(
        F.col("vec_id").cast("long"),
        F.transform("embedding", quantize_component).alias("vector"),
    )
    return vectors_df.filter(F.forall("vector", lambda value: F.abs(value) < math.inf))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    query_block_rows: int = 1024,
    candidate_block_rows: int = 4096,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs must come from :func:`quantize_embeddings`. Self-matches are excluded, ties go to the smaller
    ``vec_id``, and a query with fewer than ``k`` candidates gets all of them. Shorter vectors are zero-padded. Scores
    are exact; pairs whose score overflows 64 bits are excluded. Rows with a null id are dropped, and duplicate ids
    keep the greatest vector. If either input is empty, so is the result. Other columns are not read.
    """
    if k < 1:
        raise ValueError("k must be positive.")
    queries = deduplicate_by_key(queries.select("vec_id", "vector"), "vec_id", "vector")
    candidates = deduplicate_by_key(
        candidates.select("vec_id", "vector"), "vec_id", "vector"
    )
    n_query_blocks = max(1, math.ceil(queries.count() / query_block_rows))
    n_candidate_blocks = max(1, math.ceil(candidates.count() / candidate_block_rows))

    def assign_block(n_blocks: int) -> Column:
        return F.pmod(F.hash("vec_id"), F.lit(n_blocks))

    def explode_blocks(n_blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))

    def search(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return _search_blocks(query_block, candidate_block.sort_by("vec_id"), k)

    query_blocks_df = queries.select(
        assign_block(n_query_blocks), explode_blocks(n_candidate_blocks), "*"
    ).toDF("row", "column", "query_id", "query")
    candidate_blocks_df = candidates.select(
        explode_blocks(n_query_blocks), assign_block(n_candidate_blocks), "*"
    ).toDF("row", "column", "vec_id", "vector")
    matches_df = (
        query_blocks_df.groupBy("row", "column")
        .cogroup(candidate_blocks_df.groupBy("row", "column"))
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def threshold_algorithm(
    queries: np.ndarray, candidates: np.ndarray, excluded_rows: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Search one block for a matrix of queries, each of which skips the candidate row given in ``excluded_rows``.

    Returns the top-k row indices and scores for each query, with a score of ``-inf`` in unfilled slots, and the number
    of scores computed. All queries scan the sorted lists in lockstep, so each step is one matrix multiplication.
    """
    ascending = np.argsort(candidates, axis=0)
    descending = ascending[::-1]
    dimensions = np.arange(candidates.shape[1])
    best_rows = np.zeros((len(queries), k), int)
    best_scores = np.full((len(queries), k), -np.inf, candidates.dtype)
    active = np.arange(len(queries))
    unseen = np.ones(len(candidates), bool)
    depth = n_scored = 0
    while len(active) and unseen.any():
        weights = queries[active]
        next_depth = min(len(candidates), 2 * depth + k)
        scanned_rows = [
            descending[depth:next_depth, (weights >= 0).any(axis=0)],
            ascending[depth:next_depth, (weights < 0).any(axis=0)],
        ]
        rows = np.unique(np.concatenate(scanned_rows, axis=1))
        rows, depth = rows[unseen[rows]], next_depth
        unseen[rows] = False
        scores = weights @ candidates[rows].T
        scores[excluded_rows[active, None] == rows] = -np.inf
        if scores.dtype == object:
            scores[(scores < -_LONG_LIMIT) | (scores >= _LONG_LIMIT)] = -np.inf
        n_scored += scores.size
        best_rows[active], best_scores[active] = _merge_top_k(
            best_rows[active], best_scores[active], rows, scores
        )

        highest, lowest = (
            candidates[order[depth - 1], dimensions]
            for order in (descending, ascending)
        )
        upper_bounds = (
            np.maximum(weights, 0) @ highest + np.minimum(weights, 0) @ lowest
        )
        # Continue on equality: an unseen candidate that matches the k-th score could still win the tie-break.
        active = active[best_scores[active, -1] <= upper_bounds]
    return best_rows, best_scores, n_scored


def _merge_top_k(
    best_rows: np.ndarray, best_scores: np.ndarray, rows: np.ndarray, scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge new ``rows`` into the current top k. They must be sorted ascending so that ties go to the lowest row."""
    k = best_rows.shape[1]
    query_indices = np.arange(len(scores))
    all_rows, all_scores = [best_rows], [best_scores]
    for _ in range(min(k, len(rows))):
        max_indices = scores.argmax(axis=1)
        all_rows.append(rows[max_indices])
        all_scores.append(scores[query_indices, max_indices])
        scores[query_indices, max_indices] = -np.inf
    all_rows = np.column_stack(all_rows)
    all_scores = np.column_stack(all_scores)
    order = np.lexsort((all_rows, -all_scores))[:, :k]
    return np.take_along_axis(all_rows, order, 1), np.take_along_axis(
        all_scores, order, 1
    )


def _search_blocks(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    query_ids = queries["query_id"].to_numpy()
    vec_ids = candidates["vec_id"].to_numpy()
    vectors = _to_matrix(
        pa.concat_arrays(
            [queries["query"].combine_chunks(), candidates["vector"].combine_chunks()]
        )
    )
    self_match_rows = np.where(
        np.isin(query_ids, vec_ids), np.searchsorted(vec_ids, query_ids), -1
    )
    rows, scores, _ = threshold_algorithm(
        vectors[: len(query_ids)], vectors[len(query_ids) :], self_match_rows, k
    )
    valid_mask = scores > -np.inf
    return pa.table(
        {
            "query_id": np.repeat(query_ids, valid_mask.sum(axis=1)),
            "vec_id": vec_ids[rows[valid_mask]],
            "score": scores[valid_mask].astype(np.int64),
        }
    )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Stack vectors as matrix rows, using doubles if all inner products stay exact and Python integers otherwise."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=1)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    if (
        int(np.abs(matrix).max(initial=0)) ** 2 * matrix.shape[1]
        < _MAX_EXACT_DOUBLE_INT
    ):
        return matrix
    return np.frompyfunc(int, 1, 1)(matrix)
