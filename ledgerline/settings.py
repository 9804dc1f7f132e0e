"""Session settings for running the jobs on a large cluster.

The library never builds a session; these are the settings a job launcher
passes to ``SparkSession.builder`` (or ``spark-submit --conf``) for inputs of
many terabytes.  ``spark.checkpoint.dir`` must name storage shared by all
executors; stored intermediates and stream checkpoints go below it.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

LARGE_INPUT = {
    # Adaptive execution: coalesce small shuffle partitions, split skewed ones.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Enough shuffle partitions for the largest aggregation (customers x channels);
    # adaptive execution merges them down where the data is small.
    "spark.sql.shuffle.partitions": "4000",
    # Scan splits of 256 MB keep the task count of a 100 TB scan near 400,000.
    "spark.sql.files.maxPartitionBytes": "256m",
    # Streaming state per customer lives in RocksDB rather than the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Let Spark delete the checkpoint files of materialised intermediates once
    # nothing references them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Calendar reports are in UTC; the decoders are correct in any zone, but
    # timestamps shown to people read best in the zone they are reported in.
    "spark.sql.session.timeZone": "UTC",
}


def configure(builder: SparkSession.Builder, checkpoint_dir: str, **overrides: str) -> SparkSession.Builder:
    """``builder`` with :data:`LARGE_INPUT`, the shared checkpoint folder and any overrides."""
    for key, value in {**LARGE_INPUT, "spark.checkpoint.dir": checkpoint_dir, **overrides}.items():
        builder = builder.config(key, value)
    return builder
