"""Connected components by randomised contraction.

In each pass, every node merges into its leader: the node with the smallest hash among itself and its neighbours.
The graph shrinks by a constant factor regardless of shape, so even a long chain needs only a logarithmic number of
passes. See Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.session import checkpoint, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph, given as a two-column edge list.

    Returns ``node`` and ``component``, which is the id of one of the component's nodes. Nodes with no
    edge to another node are omitted.
    """
    # Materialise edges to Parquet. A checkpoint would inherit the size estimate of the upstream joins, which
    # multiplies with each pass until computing the estimate itself stalls the planner.
    edges = materialize(_normalize_edges(edges.toDF("node", "neighbour")))
    labels = edges.select("node", F.col("neighbour").alias("leader")).limit(0)
    leader_maps = []
    while not edges.isEmpty():
        leaders = checkpoint(_select_leaders(edges, seed=len(leader_maps)))
        # Pointer jumping: a leader often has its own leader, and skipping to it contracts chains much faster.
        leader_maps.append(_replace_with_leader(leaders, "leader", leaders))
        contracted = _replace_with_leader(
            _replace_with_leader(edges, "node", leader_maps[-1]),
            "neighbour",
            leader_maps[-1],
        )
        edges = materialize(_normalize_edges(contracted))
    for leaders in reversed(leader_maps):
        labels = _replace_with_leader(leaders, "leader", labels)
    return labels.withColumnRenamed("leader", "component")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    endpoint_cols = ("node", "neighbour")
    ordered = edges.select(
        F.least(*endpoint_cols).alias("node"),
        F.greatest(*endpoint_cols).alias("neighbour"),
    )
    return ordered.filter(F.col("node") != F.col("neighbour")).distinct()


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    symmetric_edges = edges.union(edges.select("neighbour", "node"))
    candidates = symmetric_edges.groupBy("node").agg(
        F.min_by("neighbour", F.xxhash64("neighbour", F.lit(seed))).alias("best")
    )
    has_lower_hash = F.xxhash64("best", F.lit(seed)) < F.xxhash64("node", F.lit(seed))
    return candidates.select(
        "node",
        F.when(has_lower_hash, F.col("best")).otherwise(F.col("node")).alias("leader"),
    )


def _replace_with_leader(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace the node in ``column`` with its leader, if it has one."""
    joined = df.join(leaders.toDF(column, "_leader"), column, "left")
    return joined.withColumn(column, F.coalesce("_leader", column)).select(df.columns)
