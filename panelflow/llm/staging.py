"""Intermediate tables that outlive a lost executor."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.sources.sinks import output_root


#: Largest table of ids that every task gets whole.
FEW_BYTES = 16 << 20


def stage(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as Parquet in the shared folder, under a new name each time, and reads it back.

    Later steps start from the files instead of computing ``df`` again.
    """
    path = f"{output_root(df.sparkSession)}/_staging/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"{name}_"
    return name


def join_few(docs: DataFrame, few: DataFrame, on: str, how: str) -> DataFrame:
    """Joins a staged table of numbers. If its measured size is small, the texts stay where they are."""
    size = few.count() * 16 * (len(few.columns) + 1)
    return docs.join(F.broadcast(few) if size <= FEW_BYTES else few, on, how)
