"""Session sizing that keeps the data per task bounded as a job's input grows.

A session has a fixed number of shuffle partitions, so per-task sorts and hash tables grow with the data until
they spill. Large jobs therefore run in a separate session on the same cluster, with partitions scaled to the row
count. Unlike an explicit repartition, this preserves partial aggregation and skew join optimization. The caller's
configuration is never modified, so other threads are not affected.
"""

import math
import uuid

from pyspark.sql import DataFrame, SparkSession

from orderloom.session import materialize, get_shuffle_partitions

ROWS_PER_TASK = 500_000

# Maximum input per task, in compressed bytes. The same data can be tens of times larger in a hash table.
_BYTES_PER_TASK = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 8 << 20,
    "spark.sql.files.maxPartitionBytes": 32 << 20,
}


def get_sized_session(spark: SparkSession, row_count: int) -> SparkSession:
    """Return a session with partitions sized for ``row_count``, reusing ``spark`` if its settings suffice."""
    if row_count <= ROWS_PER_TASK:
        return spark
    to_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    overrides = {
        key: str(limit)
        for key, limit in _BYTES_PER_TASK.items()
        if to_bytes(spark.conf.get(key)) > limit
    }
    if (
        num_partitions := math.ceil(row_count / ROWS_PER_TASK)
    ) > get_shuffle_partitions(spark):
        overrides["spark.sql.shuffle.partitions"] = str(num_partitions)
    if not overrides:
        return spark
    session = spark.newSession()
    for key, value in (
        spark.conf.getAll | overrides
    ).items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def rebind_to_session(rows: DataFrame, spark: SparkSession) -> DataFrame:
    """Rebind ``rows`` to ``spark`` so it is evaluated with that session's settings. No data is copied."""
    if rows.sparkSession is spark:
        return rows
    view_name = f"orderloom_{uuid.uuid4().hex}"
    # Dropping a view uncaches its plan. The no-op filter prevents this from evicting the caller's cached DataFrame.
    rows.filter("true").createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def materialize_to_session(rows: DataFrame, spark: SparkSession) -> DataFrame:
    """If ``rows`` belongs to another session, materialize it there and rebind the result to ``spark``."""
    return (
        rows
        if rows.sparkSession is spark
        else rebind_to_session(materialize(rows), spark)
    )
