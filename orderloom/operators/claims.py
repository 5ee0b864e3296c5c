"""First-come, first-served key allocation: each claimant is granted all of its requested keys or none."""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.components import connected_components
from orderloom.operators.joins import join_aggregate
from orderloom.session import checkpoint, get_shuffle_partitions

# Parallel rounds continue while each leaves at most this fraction of the pending claims unresolved.
_MAX_REMAINING_RATIO = 0.9
_WINNERS_PER_BATCH = 10_000


def grant_in_order(
    claims: DataFrame, claimant_col: str, key_cols: Sequence[str]
) -> DataFrame:
    """Return the claimants that succeed when processed in ascending order, as the integer column ``claimant_col``.

    A claimant is rejected if an earlier successful claimant holds any of its keys, and then acquires no keys.
    Each round grants, in parallel, the claimants that come first for all their keys and drops those they block,
    which resolves even a hot key at once. When a round makes little progress, the remaining claims form dependency
    chains. Each conflict group is then resolved sequentially; groups share no keys, so they run in parallel.
    """
    pending_claims = checkpoint(
        claims.select(F.col(claimant_col).cast("bigint").alias("_claimant"), *key_cols)
    )
    granted = [pending_claims.select("_claimant").limit(0)]
    pending_count = pending_claims.count()
    while pending_count:
        granted.append(checkpoint(_find_unblocked_claimants(pending_claims, key_cols)))
        granted_keys = pending_claims.join(
            granted[-1], "_claimant", "left_semi"
        ).select(*key_cols)
        resolved = (
            pending_claims.join(granted_keys, list(key_cols), "left_semi")
            .select("_claimant")
            .distinct()
        )
        pending_claims = checkpoint(
            join_aggregate(pending_claims, resolved, "_claimant", "left_anti")
        )
        prev_count = pending_count
        pending_count = pending_claims.count()
        if pending_count > _MAX_REMAINING_RATIO * prev_count:
            granted.append(
                checkpoint(
                    _partition_by_conflict_group(pending_claims, key_cols).mapInArrow(
                        _make_claim_resolver(), "_claimant bigint"
                    )
                )
            )
            break
    return reduce(DataFrame.union, granted).toDF(claimant_col)


def _with_first_claimant(claims: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    return join_aggregate(
        claims,
        claims.groupBy(*key_cols).agg(F.min("_claimant").alias("_first")),
        key_cols,
    )


def _find_unblocked_claimants(claims: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    earliest = (
        _with_first_claimant(claims, key_cols)
        .groupBy("_claimant")
        .agg(F.min("_first").alias("_first"))
    )
    return earliest.filter(F.col("_first") == F.col("_claimant")).select("_claimant")


def _partition_by_conflict_group(
    claims: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Repartition claims by conflict group (claimants connected by shared keys) and sort each group by claimant."""
    components = connected_components(
        _with_first_claimant(claims, key_cols).select("_claimant", "_first")
    )
    labelled = claims.join(components.toDF("_claimant", "_chain"), "_claimant", "left")
    grouped_claims = labelled.select(
        F.coalesce("_chain", "_claimant").alias("_chain"), "_claimant", *key_cols
    )
    partitioned = grouped_claims.repartition(
        get_shuffle_partitions(claims.sparkSession), "_chain"
    )
    return partitioned.sortWithinPartitions("_chain", "_claimant")


def _make_claim_resolver() -> (
    Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
):
    """Build the ``mapInArrow`` function that resolves each conflict group sequentially.

    The closure is serialised with the job, so executors do not need this package installed.
    """

    def iter_granted_claimants(batches: Iterator[pa.RecordBatch]) -> Iterator[int]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for _, conflict_group in groupby(rows, itemgetter(0)):
            granted_keys = set()
            for claimant, claims in groupby(conflict_group, itemgetter(1)):
                keys = {claim[2:] for claim in claims}
                if granted_keys.isdisjoint(keys):
                    granted_keys |= keys
                    yield claimant

    def resolve_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        granted = iter_granted_claimants(batches)
        while chunk := list(islice(granted, _WINNERS_PER_BATCH)):
            yield pa.record_batch({"_claimant": chunk})

    return resolve_partition
