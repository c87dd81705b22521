"""Starting streaming queries with a checkpoint and either a processing-time or an available-now trigger."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def prefer_rocksdb(df: DataFrame) -> None:
    """Keep streaming state in RocksDB, which spills to local disk instead of executor memory.

    Applies only while the session uses the default HDFS-backed provider, which keeps all state
    in memory; any other provider chosen for the cluster is left as it is. The choice is recorded in a query's checkpoint at its first
    start.
    """
    spark = df.sparkSession
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None) or "HDFSBackedStateStoreProvider" in (spark.conf.get(key, None) or ""):
        spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def start(df: DataFrame, checkpoint: str, every: str | None = None, output_mode: str = "append",
          foreach_batch: Callable[[DataFrame, int], None] | None = None, path: str | None = None,
          name: str | None = None) -> StreamingQuery:
    """Start a query: ``every`` is a processing-time interval such as ``'30 seconds'``; without it the
    query processes everything available now and stops. Output goes to ``foreach_batch`` or, in
    append mode, to a Parquet file sink at ``path`` whose log makes it exactly-once.
    """
    w = df.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if name:
        w = w.queryName(name)
    w = w.trigger(processingTime=every) if every else w.trigger(availableNow=True)
    if foreach_batch is not None:
        w = w.foreachBatch(foreach_batch)
    else:
        w = w.format("parquet").option("path", path)
    return w.start()


def run_to_end(df: DataFrame, checkpoint: str, **kwargs) -> None:
    """Process all available input and wait for the query to finish, raising its error if any."""
    q = start(df, checkpoint, **kwargs)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
