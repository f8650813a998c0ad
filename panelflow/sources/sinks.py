"""Result-table writers.

Results go to a shared folder that the cluster names: the ``spark.panelflow.output.dir`` setting if
present, else ``spark.checkpoint.dir``, else the SQL warehouse. Writes replace the previous run
through Spark's commit protocol: task output is staged and only a committed job becomes visible,
so a rerun after a stop always leaves whole tables.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OUTPUT_DIR_SETTING = "spark.panelflow.output.dir"


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session was started with, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def output_root(spark: SparkSession) -> str:
    """The shared folder under which named result tables are written."""
    value = spark.conf.get(OUTPUT_DIR_SETTING, None)
    if value:
        return value.rstrip("/")
    root = checkpoint_root(spark)
    if root:
        return root.rstrip("/") + "/panelflow-results"
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/panelflow-results"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Makes ``DataFrame.checkpoint`` usable, keeping any folder the cluster already set."""
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc.setCheckpointDir(configured or output_root(spark) + "/_checkpoints")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Writes ``df`` as Parquet at ``path``, replacing what a previous run left there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


#: How CSV files are written and read so that nothing is lost: quotes are doubled, spaces and line
#: breaks stay, NULL is an empty field and an empty text a quoted one.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Writes ``df`` as CSV with a header at ``path``, replacing what a previous run left there."""
    df.write.mode("overwrite").options(**CSV_OPTIONS, nullValue="", emptyValue='""').csv(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Reads back what ``write_csv`` wrote. An empty field is NULL; no text looks like the marker here."""
    options = {"multiLine": True, "nullValue": "\u0001null", "emptyValue": "", "maxCharsPerColumn": -1}
    return spark.read.schema(schema).options(**CSV_OPTIONS, **options).csv(path)


def write_partition(df: DataFrame, path: str, column: str, value: str) -> None:
    """Replaces one partition of the table at ``path``, also when ``df`` has no rows; others stay."""
    write_table(df.drop(column), f"{path}/{column}={value}")


def publish_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> DataFrame:
    """Writes each named table to ``<folder>/<name>`` and returns what was written.

    Each table replaces the previous run's. The returned rows count each table as read back
    from the folder, so they describe committed output, not the plan that produced it.
    """
    folder = folder.rstrip("/")
    counts = []
    for name, df in tables.items():
        write_table(df, f"{folder}/{name}")
        counts.append(
            spark.read.parquet(f"{folder}/{name}").agg(
                F.lit(name).alias("name"), F.count(F.lit(1)).alias("rows_written")
            )
        )
    result = counts[0]
    for other in counts[1:]:
        result = result.unionByName(other)
    return result
