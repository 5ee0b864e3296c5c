"""Exact near-duplicate grouping using a Jaccard self-join on shingle sets with adaptive prefix filtering.

When all sets are sorted by ascending global shingle frequency, two similar sets share a shingle within short prefixes
of both, and share ``m`` shingles within prefixes that are ``m - 1`` longer. Each document uses the ``m`` that minimizes
the estimated cost of filtering and verifying candidates (Wang, Li and Feng, "Can we beat the prefix filtering?", SIGMOD
2012). A candidate pair is generated from its first common shingle, and verified only if its prefix overlap reaches the
smaller ``m`` of the two documents.

Duplicate groups are never expanded into all pairs. Identical sets are deduplicated before the search. The documents in
each shingle's posting list are first compared with the list's leader, and only documents that are still in different
groups are then compared pairwise.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.columns import let, unique_column_name, total
from orderloom.llm.shingles import build_shingle_sets
from orderloom.llm.tables import (
    deduplicate_by_key,
    materialize_to_disk,
    skew_join_totals,
)
from orderloom.operators.components import connected_components
from orderloom.operators.joins import detect_hot_keys, salted_join

_TILE_ROWS = 512
_SALTS = 256
# Leader passes stop once the remaining pairs cost no more than a pass, or two consecutive passes make little progress.
_COMPARISONS_PER_ENTRY = 10
_IDLE_PASSES = 2
_ENTRY = ("label", "rarity", "doc_id", "size", "reach")


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 75,
    max_matches: int = 8,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its group.

    Text is split on ASCII whitespace and A-Z is lowercased. Two documents are linked when their sets of
    ``shingle_words``-word shingles have a Jaccard similarity of at least ``min_percent`` percent, and groups are the
    connected components. ``max_matches`` caps the prefix extension, which affects performance but never the result.

    A text with fewer than ``shingle_words`` words forms a single shingle. A null or wordless text has no shingles and
    matches nothing. Long texts are not truncated. Rows with a null id are dropped, and duplicate ids are deduplicated
    by keeping the greatest text. Empty input returns an empty DataFrame. Other columns are not read.
    """
    shingle_sets, representatives, ranked_sets = _prepare_shingle_sets(
        documents, shingle_words, min_percent, max_matches
    )
    components = _find_connected_components(ranked_sets, min_percent).withColumnRenamed(
        "doc_id", "original"
    )
    components_by_digest = representatives.join(components, "original", "left")
    return skew_join_totals(
        shingle_sets, components_by_digest, "digest", "copies"
    ).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "original", "doc_id").alias("component_id"),
    )


def similarity_join(
    documents: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 75,
    max_matches: int = 8,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and a mapping from documents to set representatives.

    Each set is represented by its smallest document id. The first DataFrame has ``doc_id``, a smaller ``other_id`` and
    their ``jaccard`` similarity. The second maps each ``doc_id`` to its ``representative_id``. Tokenization and edge
    cases follow :func:`find_near_duplicate_groups`. Prefer that function for large near-duplicate groups, where the
    number of similar pairs is close to quadratic.
    """
    shingle_sets, representatives, ranked_sets = _prepare_shingle_sets(
        documents, shingle_words, min_percent, max_matches
    )
    postings = materialize_to_disk(
        _find_unresolved_posting_lists(
            materialize_to_disk(_build_prefix_postings(ranked_sets, min_percent))
        )
    )
    edges = _verified(
        _generate_remaining_pairs(postings), ranked_sets, min_percent
    ).toDF("doc_id", "other_id", "jaccard")
    members = skew_join_totals(shingle_sets, representatives, "digest", "copies")
    return edges, members.select(
        "doc_id", F.coalesce("original", "doc_id").alias("representative_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, min_percent: int = 75
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`find_near_duplicate_groups` group, with all its columns.

    Rows with a null id are never compared and are always kept.
    """
    unique_documents = deduplicate_by_key(documents, "doc_id", "text")
    groups = find_near_duplicate_groups(unique_documents, shingle_words, min_percent)
    duplicate_id_col = unique_column_name(documents, "copy")
    duplicate_ids = materialize_to_disk(
        groups.filter(F.col("doc_id") != F.col("component_id")).select(
            F.col("doc_id").alias(duplicate_id_col)
        )
    )
    representatives = unique_documents.join(
        duplicate_ids, F.col("doc_id") == F.col(duplicate_id_col), "left_anti"
    )
    return representatives.unionByName(documents.filter(F.col("doc_id").isNull()))


def with_adaptive_prefixes(
    shingle_sets: DataFrame, min_percent: int, max_matches: int
) -> DataFrame:
    """Choose the lowest-cost ``matches`` and ``prefix_length`` per set, and drop sets whose prefix cannot match.

    ``shared`` holds the ``(frequency, shingle)`` entries that also occur in other sets, by ascending frequency. The
    rest of the set's ``size`` shingles are unique to it and sort first. In the cost model, candidates come from the
    posting lists of the shortest prefix, and filtering each one costs the prefix length. A candidate that passes
    accounts for ``matches`` of the prefix's postings and costs ``size`` to verify.
    """
    size, shared = F.col("size"), F.col("shared")
    min_prefix_length = (F.size(shared) - _ceil_div(min_percent * size, 100) + 1).cast(
        "int"
    )

    def count_other_postings(start: Column, length: Column) -> Column:
        return (
            total(F.slice(shared, start, length)["frequency"]).cast("double") - length
        )

    def choose_match_count(n_candidates: Column) -> Column:
        def estimate_cost(matches: Column) -> Column:
            n_passing = (
                n_candidates + count_other_postings(min_prefix_length + 1, matches - 1)
            ) / matches
            return n_candidates * (min_prefix_length + matches - 1) + n_passing * size

        match_counts = F.sequence(
            F.lit(1),
            F.least(F.lit(max_matches), F.size(shared) - min_prefix_length + 1),
        )
        return let(
            F.transform(match_counts, estimate_cost),
            lambda costs: F.array_position(costs, F.array_min(costs)).cast("int"),
        )

    return (
        shingle_sets.filter(min_prefix_length >= 1)
        .withColumn(
            "matches",
            let(count_other_postings(F.lit(1), min_prefix_length), choose_match_count),
        )
        .select(
            "doc_id",
            "size",
            "matches",
            (min_prefix_length + F.col("matches") - 1).alias("prefix_length"),
            (size / total(shared["frequency"])).alias("rarity"),
            shared["shingle"].alias("shingles"),
        )
    )


def _prepare_shingle_sets(
    documents: DataFrame, shingle_words: int, min_percent: int, max_matches: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all shingle sets, each candidate set's representative (``original``), and those sets with prefixes."""
    if not (1 <= min_percent <= 100 and shingle_words >= 1 and max_matches >= 1):
        raise ValueError(
            "min_percent must be from 1 to 100, and shingle_words and max_matches must be positive."
        )
    texts = deduplicate_by_key(documents.select("doc_id", "text"), "doc_id", "text")
    shingle_sets = build_shingle_sets(texts, shingle_words, min_percent)
    candidate_sets = shingle_sets.filter(F.col("shingles").isNotNull())
    representatives = materialize_to_disk(
        candidate_sets.groupBy("digest").agg(
            F.min("doc_id").alias("original"), F.count("*").alias("copies")
        )
    )
    distinct_sets = materialize_to_disk(
        candidate_sets.join(
            representatives.select(F.col("original").alias("doc_id")),
            "doc_id",
            "left_semi",
        )
    )
    return (
        shingle_sets,
        representatives,
        materialize_to_disk(
            with_adaptive_prefixes(
                _sort_shingles_by_frequency(distinct_sets), min_percent, max_matches
            )
        ),
    )


def _sort_shingles_by_frequency(shingle_sets: DataFrame) -> DataFrame:
    postings = shingle_sets.select(
        "doc_id", "size", F.explode("shingles").alias("shingle")
    )
    frequencies = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("frequency"))
        .filter("frequency > 1")
    )
    return (
        skew_join_totals(postings, frequencies, "shingle", "frequency")
        .filter(F.col("frequency").isNotNull())
        .repartition("doc_id")
        .groupBy("doc_id", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("frequency", "shingle"))).alias(
                "shared"
            )
        )
    )


def _find_connected_components(ranked_sets: DataFrame, min_percent: int) -> DataFrame:
    """Return ``doc_id`` and ``component_id``. In every pass, documents sharing a ``label`` are known to be connected."""
    labels = ranked_sets.select("doc_id", F.col("doc_id").alias("label"))
    postings = materialize_to_disk(_build_prefix_postings(ranked_sets, min_percent))
    # The initial leaders are the documents with the most frequent shingles, since duplicates tend to derive from them.
    priority = F.col("rarity")
    n_passes = 0
    idle_passes = 0
    pending_comparisons = float("inf")
    comparison_budget = _COMPARISONS_PER_ENTRY * postings.count()
    while pending_comparisons > comparison_budget and idle_passes < _IDLE_PASSES:
        merges = _find_roots(
            _verified(
                _generate_leader_pairs(postings, priority), ranked_sets, min_percent
            )
        )
        labels = materialize_to_disk(_apply_label_merges(labels, merges))
        postings = materialize_to_disk(
            _find_unresolved_posting_lists(
                _apply_label_merges(postings.select("shingle", *_ENTRY), merges)
            )
        )
        previous_pending = pending_comparisons
        pending_comparisons = postings.agg(F.sum("outsiders")).first()[0] or 0
        n_passes = n_passes + 1
        idle_passes = (
            idle_passes + 1 if pending_comparisons > 0.75 * previous_pending else 0
        )
        priority = F.xxhash64("label", F.lit(n_passes))
    if pending_comparisons:
        edges = _verified(_generate_remaining_pairs(postings), ranked_sets, min_percent)
        labels = materialize_to_disk(
            _apply_label_merges(labels, connected_components(edges.drop("jaccard")))
        )
    components = labels.groupBy("label").agg(
        F.min("doc_id").alias("component_id"), F.count("*").alias("members")
    )
    return skew_join_totals(labels, components, "label", "members").select(
        "doc_id", "component_id"
    )


def _build_prefix_postings(ranked_sets: DataFrame, min_percent: int) -> DataFrame:
    """Build postings for the shingles that could be the first common shingle of a similar pair.

    The pair's overlap is bounded by the number of shingles from that position onward, which caps the other set's
    size at ``reach``.
    """
    prefix = F.slice("shingles", 1, F.col("prefix_length") - F.col("matches") + 1)
    postings = ranked_sets.select(
        "doc_id",
        "size",
        "rarity",
        F.size("shingles").alias("count"),
        prefix.alias("prefix"),
    )
    max_overlap = (F.col("count") - F.col("position")).cast("long")
    max_other_size = F.call_function(
        "div", (100 + min_percent) * max_overlap, F.lit(min_percent)
    ) - F.col("size")
    postings = (
        postings.select(
            "doc_id",
            "size",
            "rarity",
            "count",
            F.posexplode("prefix").alias("position", "shingle"),
        )
        .withColumns({"label": F.col("doc_id"), "reach": max_other_size})
        .select("shingle", *_ENTRY)
    )
    list_stats = postings.groupBy("shingle").agg(
        F.min("size").alias("smallest"), F.count("*").alias("length")
    )
    postings_with_stats = skew_join_totals(
        postings, list_stats.filter("length > 1"), "shingle", "length"
    )
    return postings_with_stats.filter(F.col("reach") >= F.col("smallest")).select(
        postings.columns
    )


def _passes_positional_filter() -> Column:
    """Check that a posting and an ``other`` posting in its list both have enough remaining shingles to match."""
    return (F.col("size") <= F.col("other.reach")) & (
        F.col("other.size") <= F.col("reach")
    )


def _generate_leader_pairs(postings: DataFrame, priority: Column) -> DataFrame:
    """Pair each document with up to two leaders of other labels: the first by priority and the most frequent."""
    top_posting = F.min(F.struct(priority.alias("priority"), *_ENTRY))
    leaders = postings.groupBy("shingle").agg(
        top_posting.alias("other"), F.count("*").alias("length")
    )
    leader = F.struct(
        "other.priority",
        F.expr("other.label AS other_label"),
        F.expr("other.doc_id AS other_id"),
    )
    return (
        skew_join_totals(
            postings.select("shingle", *_ENTRY), leaders, "shingle", "length"
        )
        .filter((F.col("label") != F.col("other.label")) & _passes_positional_filter())
        .groupBy("doc_id", "label", leader.alias("leader"))
        .count()
        .groupBy("doc_id", "label")
        .agg(
            F.array(
                F.min("leader"), F.max(F.struct("count", "leader"))["leader"]
            ).alias("leaders")
        )
        .select("doc_id", "label", F.inline(F.array_distinct("leaders")))
        .drop("priority")
    )


def _find_unresolved_posting_lists(postings: DataFrame) -> DataFrame:
    """Keep multi-label posting lists, adding their length, most frequent label and count of other-label postings."""
    list_stats = (
        postings.groupBy("shingle", "label")
        .count()
        .groupBy("shingle")
        .agg(
            F.sum("count").alias("length"),
            F.max(F.struct("count", "label")).alias("main"),
        )
        .select(
            "shingle",
            "length",
            F.col("main.label").alias("main_label"),
            F.expr("length - main.count outsiders"),
        )
    )
    return skew_join_totals(
        postings, list_stats.filter("outsiders > 0"), "shingle", "length"
    ).filter("outsiders > 0")


def _generate_remaining_pairs(postings: DataFrame) -> DataFrame:
    """Generate all candidate pairs with different labels. Long posting lists are tiled to spread them across tasks."""

    def count_tiles(count_col: str) -> Column:
        return _ceil_div(F.col(count_col), _TILE_ROWS)

    def assign_tile(count_col: str) -> Column:
        return F.pmod(F.xxhash64("doc_id"), count_tiles(count_col))

    def explode_tiles(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), count_tiles(count_col) - 1))

    minority_postings = postings.filter(F.col("label") != F.col("main_label"))
    tile_rows = minority_postings.select(
        "*",
        assign_tile("outsiders").alias("row"),
        explode_tiles("length").alias("column"),
    )
    tile_columns = postings.select(
        "shingle",
        F.struct(*_ENTRY).alias("other"),
        explode_tiles("outsiders").alias("row"),
        assign_tile("length").alias("column"),
    )
    is_canonical_pair = (F.col("other.label") == F.col("main_label")) | (
        F.col("other.label") < F.col("label")
    )
    # Either document may have a minority label in a given list, so order each pair before deduplicating.
    sides = (F.struct("doc_id", "label"), F.struct("other.doc_id", "other.label"))
    return (
        tile_rows.join(tile_columns, ["shingle", "row", "column"])
        .filter(is_canonical_pair & _passes_positional_filter())
        .select(F.greatest(*sides).alias("later"), F.least(*sides).alias("earlier"))
        .select("later.*", "earlier.*")
        .toDF("doc_id", "label", "other_id", "other_label")
        .distinct()
    )


def _verified(pairs: DataFrame, ranked_sets: DataFrame, min_percent: int) -> DataFrame:
    """Return both labels and ``jaccard`` for pairs that pass the prefix filter and meet the similarity threshold."""
    prefixes = ranked_sets.select(
        "doc_id",
        "matches",
        F.slice("shingles", 1, F.col("prefix_length")).alias("shingles"),
    )
    overlap = F.size(F.array_intersect("one.shingles", "other.shingles")).cast("long")
    candidates = _join_pair_documents(pairs, prefixes).filter(
        overlap >= F.least("one.matches", "other.matches")
    )
    combined_size = F.col("one.size") + F.col("other.size")
    return (
        _join_pair_documents(
            candidates.select(pairs.columns),
            ranked_sets.select("doc_id", "size", "shingles"),
        )
        .filter((100 + min_percent) * overlap >= min_percent * combined_size)
        .select(
            "label",
            "other_label",
            (overlap / (combined_size - overlap)).alias("jaccard"),
        )
    )


def _join_pair_documents(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """Join both documents onto each pair as the structs ``one`` and ``other``.

    A leader is a hot key on the ``other`` side, so pairs are salted and its row is replicated once per salt in use.
    """
    pairs = materialize_to_disk(
        pairs.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(_SALTS)))
    )
    document_structs = documents.select("doc_id", F.struct("*").alias("one"))
    salted_others = (
        pairs.select("other_id", "salt")
        .distinct()
        .join(document_structs.toDF("other_id", "other"), "other_id")
    )
    return pairs.join(document_structs, "doc_id").join(
        salted_others.hint("rebalance"), ["other_id", "salt"]
    )


def _find_roots(edges: DataFrame) -> DataFrame:
    """Find each label's root by pointer doubling. Edges always point earlier in priority order, so there are no cycles."""
    parents = materialize_to_disk(
        edges.groupBy("label").agg(F.min("other_label").alias("parent"))
    )
    while True:
        hot_keys = detect_hot_keys(parents, "parent", parents)
        with_grandparents = salted_join(
            parents,
            parents.toDF("parent", "grandparent"),
            "parent",
            hot_keys,
            "left",
            spread_by="label",
        )
        updated_parents = materialize_to_disk(
            with_grandparents.select(
                "label",
                F.coalesce("grandparent", "parent").alias("parent"),
                "grandparent",
            )
        )
        parents = updated_parents.drop("grandparent")
        if not updated_parents.filter(F.col("grandparent").isNotNull()).count():
            return parents


def _apply_label_merges(rows: DataFrame, merges: DataFrame) -> DataFrame:
    hot_keys = detect_hot_keys(rows, "label", merges)
    joined = salted_join(
        rows,
        merges.toDF("label", "merged"),
        "label",
        hot_keys,
        "left",
        spread_by="doc_id",
    )
    return joined.withColumn("label", F.coalesce("merged", "label")).select(
        rows.columns
    )


def _ceil_div(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend + divisor - 1, F.lit(divisor))
