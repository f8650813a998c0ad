"""Session settings sized for the data a run reads.

Shuffle partitions start high enough that no partition of the largest exchange exceeds the
advisory size, and adaptive execution coalesces small ones and splits skewed ones at run time.
Broadcasts stay behind a measured size threshold; nothing else is hinted.
"""

from __future__ import annotations

MB = 1024 * 1024


def cluster_settings(
    input_bytes: int,
    executors: int,
    cores_per_executor: int,
    partition_bytes: int = 256 * MB,
    broadcast_bytes: int = 64 * MB,
    shuffled_share: float = 0.1,
) -> dict[str, str]:
    """Spark settings for a run that reads ``input_bytes`` on the given cluster.

    ``shuffled_share`` is the part of the input that the largest exchange carries; the jobs read
    few of the columns and aggregate before they exchange.
    """
    slots = max(1, executors * cores_per_executor)
    partitions = max(3 * slots, -(-int(input_bytes * shuffled_share) // partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(broadcast_bytes),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(broadcast_bytes),
        "spark.sql.session.timeZone": "UTC",
        # Streaming state (de-duplication of every edge ever seen, per-line document sets) is
        # kept on local disk in RocksDB rather than on the executor heap.
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }
