"""Compact exchange of many small numeric records between tasks.

A task packs its records by bucket into one binary value each, so that Spark moves a few large rows
instead of many small ones. All records of a bucket then meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text whose records share a bucket; records take about as much room as their text.
BUCKET_BYTES = 48 << 20


def bucket_count(docs: DataFrame) -> int:
    """Buckets that keep each one's records within a task's memory, at least one for each partition."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(-(-size // BUCKET_BYTES), int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def pack(keys: np.ndarray, records: np.ndarray, buckets: int) -> Iterator[tuple[int, bytes]]:
    """Records by bucket of their key."""
    bucket = (keys >> np.uint64(17)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    records, bucket = records[order], bucket[order]
    cuts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])) if len(bucket) else np.zeros(0, np.int64)
    for a, b in zip(cuts, np.append(cuts[1:], len(bucket))):
        yield int(bucket[a]), records[a:b].tobytes()


def unpack(values: list[bytes], kind: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(values), dtype=kind)
