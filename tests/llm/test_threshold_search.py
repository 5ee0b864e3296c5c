import math
import random

import numpy as np
from pyspark.sql import functions as F

from orderloom.llm import duckdb_sql, queries
from orderloom.llm.threshold_search import (
    quantize_embeddings,
    threshold_algorithm,
    top_k,
)
from orderloom.sources.literals import create_literal_df
from tests.compare import assert_matches_sql, collect_sorted_rows


def make_quantized_vectors(spark, rows):
    embeddings_df = create_literal_df(
        spark, rows, "vec_id long, embedding array<double>"
    )
    return quantize_embeddings(
        embeddings_df.withColumns(dict.fromkeys(["vector", "score", "row"], F.lit("x")))
    )


def brute_force(rows, k):
    valid_vectors = {
        vec_id: [math.floor(256 * x) for x in vector]
        for vec_id, vector in rows
        if vec_id is not None
        and vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    result = []
    for query_id, query in sorted(valid_vectors.items()):
        scores = [
            (sum(a * b for a, b in zip(query, candidate)), i)
            for i, candidate in valid_vectors.items()
            if i != query_id
        ]
        neighbors = sorted(
            (-score, i) for score, i in scores if -(2**63) <= score < 2**63
        )[:k]
        result += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(neighbors, 1)
        ]
    return result


def test_ties_and_edge_case_vectors_across_blocks_match_brute_force(spark):
    rng = random.Random(8)
    rows = [(i, [rng.randint(-3, 3) / 300 for _ in range(3)]) for i in range(-20, 260)]
    rows += [(300 + i, [0.004, 0.004, 0.004]) for i in range(120)]
    edge_cases = [None, [], [0.5], [None, 1.0], [math.nan], [math.inf, 0.0], [0.0] * 3]
    edge_cases += [[1e7 + 0.1, -1e7, 3.0], [1e30, 0.0, 0.0]]
    rows += [*enumerate(edge_cases, 1000), (None, [1.0]), rows[0]]
    vectors_df = make_quantized_vectors(spark, rows)
    assert collect_sorted_rows(
        top_k(vectors_df, vectors_df, 5, query_block_rows=150, candidate_block_rows=90)
    ) == brute_force(rows, 5)


def test_threshold_algorithm_terminates_early_when_bound_allows():
    rng = np.random.default_rng(9)
    candidates = np.floor(
        rng.normal(size=(5000, 1)) * 100 + rng.normal(size=(5000, 4)) * 10
    )
    for query in (np.array([[3.0, 1, 2, 5]]), np.array([[-3.0, -1, 0, -5]])):
        top_indices, _, n_scored = threshold_algorithm(
            query, candidates, np.array([-1]), 5
        )
        assert (
            top_indices[0].tolist()
            == np.argsort(-candidates @ query[0], kind="stable")[:5].tolist()
        )
        assert n_scored < 250


def test_handles_fewer_than_k_candidates_and_empty_inputs(spark):
    vectors_df = make_quantized_vectors(spark, [(0, [1.0]), (1, [-0.001])])
    empty_df = make_quantized_vectors(spark, [])
    assert collect_sorted_rows(top_k(vectors_df, vectors_df, 5)) == [
        (0, 1, 1, -256),
        (1, 1, 0, -256),
    ]
    assert [
        top_k(*inputs, 5).collect()
        for inputs in (
            (vectors_df, empty_df),
            (empty_df, vectors_df),
            (empty_df, empty_df),
        )
    ] == [[], [], []]


def test_sample_embeddings_match_sql(spark, sample_folder):
    assert assert_matches_sql(
        queries.nearest_vectors(spark, sample_folder),
        duckdb_sql.NEAREST_VECTORS,
        sample_folder,
    )
