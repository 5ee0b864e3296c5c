import random

from pyspark.sql import functions as F

from orderloom.llm import duckdb_sql, line_dedup, queries
from tests.compare import (
    assert_matches_sql,
    get_physical_plan,
    collect_rows,
    collect_sorted_rows,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    folded,
    make_documents_df,
    has_efficient_native_plan,
)


def brute_force(rows):
    def normalize(line):
        return folded(line.strip(" \t\n\x0b\x0c\r"))

    first_doc_by_line = {}
    for doc_id, text in sorted(row for row in rows if None not in row):
        for line in text.split("\n"):
            first_doc_by_line.setdefault(normalize(line), doc_id)
    result = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if doc_id is None
            or len(normalize(line)) < 10
            or first_doc_by_line[normalize(line)] == doc_id
        ]
        result.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return sorted(result, key=repr)


def test_duplicate_lines_are_retained_only_in_first_document(spark):
    rows = [
        (7, "Accept Cookies\nown line of seven\n accept cookies\r"),
        (3, "ACCEPT COOKIES\nshort\naccept cookies"),
    ]
    assert collect_sorted_rows(
        line_dedup.drop_repeated_lines(documents(spark, [*rows, (9, "short")]))
    ) == [
        (3, "ACCEPT COOKIES\nshort\naccept cookies", 3, 0),
        (7, "own line of seven", 3, 2),
        (9, "short", 1, 0),
    ]


def test_edge_cases_hot_key_and_long_text_match_brute_force(spark):
    rng = random.Random(1)
    line_pool = [
        "Émile was here",
        "émile was here",
        "ÉMILE WAS HERE",
        "123456789",
        "😀" * 9,
        "😀" * 10,
        " padded line",
    ]
    line_pool += [f"line number {i}" for i in range(300)]
    rows = [
        (i, "\n".join(["the footer of every page", *rng.choices(line_pool, k=4)]))
        for i in range(-5, 600)
    ]
    rows += [(1000 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, rows[0][1]),
        rows[9],
        (9, rows[0][1]),
    ]
    rows += [
        (
            2**62,
            "\n".join(
                rng.choice(line_pool) if i % 1000 < 70 else f"own line {i}"
                for i in range(50_000)
            ),
        )
    ]
    assert sorted(
        collect_rows(line_dedup.drop_repeated_lines(documents(spark, rows))), key=repr
    ) == brute_force(rows)


def test_bitmaps_omit_fully_set_words_and_unchanged_documents(spark):
    texts = ["a shared line", "\n".join(["x"] * 191 + ["a shared line"])]
    bitmaps_df = line_dedup.build_keep_bitmaps(make_documents_df(spark, texts))
    assert collect_rows(bitmaps_df, "doc_id", "keep") == [
        (1, [{"word": 2, "bits": 2**63 - 1}])
    ]
    assert "rangepartitioning(key_high" in get_physical_plan(bitmaps_df)


def test_handles_empty_input_and_conflicting_columns(spark):
    assert line_dedup.drop_repeated_lines(make_documents_df(spark, [])).count() == 0
    extra_columns = dict.fromkeys(
        ["n_lines", "keep", "_bitmap", "text_hash", "line"], F.lit("x")
    )
    result = line_dedup.drop_repeated_lines(
        make_documents_df(spark, ["a shared line"] * 2).withColumns(extra_columns)
    )
    assert collect_sorted_rows(result)[1] == (1, "", 1, "x", "x", "x", "x", 1)
    assert has_efficient_native_plan(result)


def test_sample_corpus_matches_sql(spark, sample_folder):
    assert_matches_sql(
        queries.deduplicated_lines(spark, sample_folder),
        duckdb_sql.DEDUPLICATED_LINES,
        sample_folder,
    )
