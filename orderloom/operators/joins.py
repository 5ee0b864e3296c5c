"""Join helpers that minimize shuffling and let adaptive query execution (AQE) split skewed keys."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.session import materialize, get_shuffle_partitions

# A key is hot if it exceeds this fraction of the sampled rows, so there are at most 200 hot keys.
_HOT_SHARE = 0.005
_SAMPLE_FRACTION = 0.01
_MAX_SALTS = 1024

# Maximum number of 64-bit words in a prefilter bitset, which bounds its broadcast size.
_SCREEN_WORDS = 1 << 20


def join_aggregate(
    rows: DataFrame, agg_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate on the aggregate's grouping key.

    Spark would reuse the aggregate's partitioning, but skew join optimization only applies when both sides come
    directly from a shuffle. Rebalancing the aggregate, which is the smaller side, adds that shuffle.
    """
    return rows.join(
        agg_df.hint("rebalance"), on if isinstance(on, str) else list(on), how
    )


def matching(rows: DataFrame, right_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``right_df``, which may be heavily skewed.

    Spark cannot split the right side of a semi join, so its keys are deduplicated before the shuffle.
    """
    return rows.join(right_df.select(*key).distinct(), list(key), "left_semi")


def absent_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the non-null keys in ``rows`` that are missing from ``keys``, materialized so Spark knows their size."""
    return materialize(
        rows.select(keys.columns)
        .dropna()
        .distinct()
        .join(keys, keys.columns, "left_anti")
    )


def build_key_range_filter(rows: DataFrame, key: str) -> Column:
    """Build a predicate that restricts the other side of a join to the min/max key range of ``rows``.

    The bounds are computed eagerly and pushed down to the file scan as literals. When ids increase over time,
    joining recent rows to the full history then shuffles little of that history and can skip whole files.
    """
    min_key, max_key = rows.agg(F.min(key), F.max(key)).first()
    return F.col(key).between(min_key, max_key)


def build_key_prefilter(keys: DataFrame, key: str) -> Callable[[DataFrame], DataFrame]:
    """Return a function that drops most rows whose integer ``key`` is not in ``keys``, without a shuffle.

    The filter allows false positives but no false negatives, so an exact join must follow. It is a no-op if
    ``keys`` is small enough for that join to broadcast.
    """
    if is_broadcastable(keys):
        return lambda rows: rows
    bitset, might_match = _build_key_bitset(keys, key)
    return lambda rows: rows.join(bitset, might_match, "left_semi")


def with_presence(
    rows: DataFrame,
    keys: DataFrame,
    flag: str,
    is_hot_key: Column | None = None,
    spread_by: Column | str = "order_id",
) -> DataFrame:
    """Add a boolean ``flag`` column indicating whether the row's key is in ``keys``, which must be unique."""
    flagged = salted_join(
        rows,
        keys.withColumn(flag, F.lit(True)),
        keys.columns,
        is_hot_key,
        "left",
        spread_by,
    )
    return flagged.select(*rows.columns, F.col(flag).isNotNull().alias(flag))


def with_sparse_presence(
    rows: DataFrame, keys_by_flag: Mapping[str, DataFrame]
) -> DataFrame:
    """Add a :func:`with_presence` flag for each key set, optimized for when few rows match.

    Key sets too large to broadcast get a bitset prefilter on their first column, which must be an integer. Only
    rows that pass a prefilter are shuffled for the exact join. In that case ``rows`` is read twice.
    """
    large_key_sets = {
        flag: keys for flag, keys in keys_by_flag.items() if not is_broadcastable(keys)
    }
    flagged = rows
    if large_key_sets:
        probed = rows.withColumn("_suspect", F.lit(False))
        is_candidate = F.col("_suspect")
        for keys in large_key_sets.values():
            probed = probed.join(*_build_key_bitset(keys, keys.columns[0]), "left")
            probed = probed.select(
                *rows.columns, (is_candidate | F.isnotnull("_word")).alias("_suspect")
            )
        candidates = probed.filter(is_candidate)
        row_struct = F.struct(*rows.columns)
        for flag, keys in large_key_sets.items():
            candidates = with_presence(
                candidates,
                keys,
                flag,
                detect_hot_keys(rows, keys.columns[0], keys),
                row_struct,
            )
        flagged = (
            probed.filter(~is_candidate)
            .withColumns(dict.fromkeys(large_key_sets, F.lit(False)))
            .unionByName(candidates)
        )
    for flag, keys in keys_by_flag.items():
        if flag not in large_key_sets:
            flagged = with_presence(flagged, keys, flag)
    return flagged.select(*rows.columns, *keys_by_flag)


def salted_join(
    rows: DataFrame,
    right_df: DataFrame,
    on: str | Sequence[str],
    is_hot_key: Column | None,
    how: str = "inner",
    spread_by: Column | str = "order_id",
) -> DataFrame:
    """Join with hot keys salted across tasks, replicating their ``right_df`` rows for each salt value.

    AQE detects skew by compressed size, so it misses hot keys whose rows compress well.
    ``how`` can be any join type that does not keep unmatched rows from ``right_df``.
    """
    on = [on] if isinstance(on, str) else list(on)
    if is_hot_key is None:
        return rows.join(right_df, on, how)
    num_salts = F.when(
        is_hot_key, min(get_shuffle_partitions(rows.sparkSession), _MAX_SALTS)
    ).otherwise(1)
    replicated = right_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        rows.withColumn("_salt", F.pmod(F.hash(spread_by), num_salts))
        .join(replicated, [*on, "_salt"], how)
        .drop("_salt")
    )


def detect_hot_keys(rows: DataFrame, key: str, right_df: DataFrame) -> Column | None:
    """Sample ``rows`` and return a predicate matching the hot keys that :func:`salted_join` should salt.

    Returns None if there are no hot keys or ``right_df`` is small enough to broadcast. The sample covers every
    file, because a sorted table clusters the rows of a hot key together. Only the key column is read.
    """
    if is_broadcastable(right_df):
        return None
    sample = (
        rows.select(F.col(key).alias("key")).dropna().sample(_SAMPLE_FRACTION, seed=0)
    )
    counts = dict(
        sample.rollup("key")
        .count()
        .orderBy(F.desc("count"))
        .take(round(1 / _HOT_SHARE) + 1)
    )
    sample_size = counts.pop(None, 0)
    hot_keys = [
        value
        for value, count in counts.items()
        if count > max(1, _HOT_SHARE * sample_size)
    ]
    return F.col(key).isin(hot_keys) if hot_keys else None


def optional_join(
    rows: DataFrame, right_df: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left join on a nullable key. Null-key rows never match and are distributed by ``spread_by`` to avoid skew."""
    join_key = F.coalesce(key, F.xxhash64(spread_by))
    join_condition = (join_key == F.col("_other_key")) & F.col(key).isNotNull()
    return rows.join(
        right_df.withColumnRenamed(key, "_other_key"), join_condition, "left"
    ).drop("_other_key")


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether Spark would broadcast ``rows`` in a join, avoiding a shuffle of the other side."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= threshold
    )


def _build_key_bitset(keys: DataFrame, key: str) -> tuple[DataFrame, Column]:
    """Return a size-bounded bitset of the keys and a join condition that tests whether a row's key might be in it."""
    word_index = F.pmod(
        F.xxhash64(F.shiftright(F.col(key).cast("bigint"), 6)), _SCREEN_WORDS
    )
    bit_mask = F.expr(f"shiftleft(1L, int(`{key}` & 63))")
    bitset = F.broadcast(
        materialize(
            keys.groupBy(word_index.alias("_word")).agg(
                F.bit_or(bit_mask).alias("_bits")
            )
        )
    )
    return bitset, (word_index == F.col("_word")) & (
        bit_mask.bitwiseAND(F.col("_bits")) != 0
    )
