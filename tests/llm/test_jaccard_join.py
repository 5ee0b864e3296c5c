import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from orderloom.llm import duckdb_sql, jaccard_join, queries
from orderloom.sources.literals import create_literal_df
from tests.compare import assert_matches_sql, collect_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    folded,
    make_documents_df,
    prose,
    words_of,
)


def brute_force(texts, shingle_words=5, min_percent=75):
    shingle_sets = []
    for words in map(words_of, map(folded, texts)):
        shingle_sets.append(
            {
                tuple(words[i : i + shingle_words])
                for i in range(max(1, len(words) - shingle_words + 1))
            }
            - {()}
        )
    components = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if (
            overlap
            and components[a] != components[b]
            and 100 * overlap
            >= min_percent * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
        ):
            min_label, max_label = sorted((components[a], components[b]))
            components = [
                min_label if label == max_label else label for label in components
            ]
    return [(i, len(shingle_sets[i]), components[i]) for i in range(len(texts))]


def apply_random_edits(text, rng, n_edits):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_numbered_words(prefix, start, stop):
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


def test_transitive_chains_threshold_boundaries_and_edge_cases_match_brute_force(spark):
    rng = random.Random(5)
    texts = [
        apply_random_edits(prose(seed, 90), rng, rng.randint(0, 4))
        for seed in range(25)
        for _ in range(8)
    ]
    texts += [
        make_numbered_words("chain", 5 * step, 5 * step + 44) for step in range(40)
    ]
    # A Jaccard similarity of 3/4 is exactly at the threshold; 74/99 is just below it.
    texts += [
        make_numbered_words("a", 0, 7),
        make_numbered_words("a", 0, 8),
        make_numbered_words("b", 0, 78),
        make_numbered_words("b", 0, 103),
    ]
    texts += ["Two Words", "two\twords\n", "É", "é", *EDGE_CASE_TEXTS * 2]
    texts += [prose(77, 60_000), apply_random_edits(prose(77, 60_000), rng, 900)]
    rng.shuffle(texts)
    assert collect_sorted_rows(
        jaccard_join.find_near_duplicate_groups(make_documents_df(spark, texts))
    ) == brute_force(texts)


def test_dense_overlaps_in_tiled_posting_lists_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_TILE_ROWS", 16)
    rng = random.Random(6)
    texts = [
        " ".join(map(str, rng.sample(range(21), rng.randint(3, 13))))
        for _ in range(350)
    ]
    expected = brute_force(texts, 1, 62)
    assert 50 < len({row[2] for row in expected}) < 320
    assert (
        collect_sorted_rows(
            jaccard_join.find_near_duplicate_groups(
                make_documents_df(spark, texts), 1, 62
            )
        )
        == expected
    )


def test_similarity_join_returns_all_edges_between_distinct_sets(spark):
    rng = random.Random(8)
    sets = [frozenset(rng.sample(range(12), rng.randint(1, 9))) for _ in range(200)]
    texts = [" ".join(map(str, shingles)) for shingles in sets]
    edges_df, members_df = jaccard_join.similarity_join(
        make_documents_df(spark, texts), shingle_words=1
    )
    representative_ids = sorted({sets.index(shingles) for shingles in sets})
    scored_pairs = [
        (b, a, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(representative_ids, 2)
    ]
    assert collect_sorted_rows(edges_df) == sorted(
        pair for pair in scored_pairs if pair[2] >= 0.75
    )
    assert collect_sorted_rows(members_df) == [
        (i, sets.index(shingles)) for i, shingles in enumerate(sets)
    ]


def test_large_near_duplicate_group_verifies_few_candidate_pairs(spark, monkeypatch):
    pair_counts = []
    original_verify = jaccard_join._verified

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_verified", count_and_verify)
    rng = random.Random(7)
    texts = [
        apply_random_edits(prose(0, 150), rng, rng.randint(0, 3)) for _ in range(3000)
    ]
    groups_df = jaccard_join.find_near_duplicate_groups(make_documents_df(spark, texts))
    assert collect_rows(groups_df.groupBy("component_id").count()) == [(0, 3000)]
    assert sum(pair_counts) < 2 * len(texts)


def test_find_roots_spreads_children_of_one_node_across_tasks(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    edges_df = spark.range(1, 8001).selectExpr(
        "id AS label", "least(id - 1, 2) AS other_label"
    )
    roots_df = jaccard_join._find_roots(edges_df)
    assert collect_sorted_rows(roots_df) == [(label, 0) for label in range(1, 8001)]
    assert max(
        collect_rows(
            roots_df.select(F.input_file_name().alias("file")).groupBy("file").count(),
            "count",
        )
    ) < (4000,)


def test_adaptive_prefixes_extend_while_posting_lists_are_short(spark):
    def make_shared_shingles(frequencies):
        return [
            {"frequency": frequency, "shingle": i}
            for i, frequency in enumerate(frequencies)
        ]

    rows = [
        (0, 100, make_shared_shingles([5] * 100)),
        (1, 100, make_shared_shingles([2] * 28 + [9000] * 72)),
        (2, 100, make_shared_shingles([2] * 74)),
    ]
    shingle_sets_df = create_literal_df(
        spark,
        rows,
        "doc_id long, size long, shared array<struct<frequency long, shingle long>>",
    )
    prefixes_df = jaccard_join.with_adaptive_prefixes(shingle_sets_df, 75, 8)
    assert collect_sorted_rows(prefixes_df, "doc_id", "matches", "prefix_length") == [
        (0, 8, 33),
        (1, 3, 28),
    ]


def test_keeps_one_row_per_group_with_edge_case_ids_and_conflicting_columns(spark):
    text = prose(1, 80)
    rows = [
        (5, text),
        (5, text),
        (9, text + " more"),
        (None, text),
        (3, None),
        (4, None),
        (6, "a"),
        (6, "b"),
    ]
    extra_columns = dict.fromkeys(["component_id", "size", "_copy"], F.lit("x"))
    deduplicated_df = jaccard_join.drop_near_duplicates(
        documents(spark, rows).withColumns(extra_columns)
    )
    expected = [(None, text), (3, None), (4, None), (5, text), (6, "b")]
    assert collect_sorted_rows(deduplicated_df) == [
        (*row, "x", "x", "x") for row in expected
    ]


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert (
        jaccard_join.find_near_duplicate_groups(make_documents_df(spark, [])).collect()
        == []
    )
    with pytest.raises(ValueError):
        jaccard_join.find_near_duplicate_groups(
            make_documents_df(spark, []), min_percent=0
        )


def test_sample_corpus_matches_sql(spark, sample_folder):
    groups_df = queries.near_duplicate_groups(spark, sample_folder)
    assert_matches_sql(groups_df, duckdb_sql.NEAR_DUPLICATE_GROUPS, sample_folder)
