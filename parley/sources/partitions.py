"""Replace partitions of a stored Parquet table so that a stop half-way loses nothing.

Spark's dynamic overwrite removes the old partitions just before it moves the new ones in. The new rows are
therefore stored whole and noted first; whoever writes to the table next completes a replacement that stopped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

NOTES_SCHEMA = "folder STRING, staging STRING, done BOOLEAN, noted_at TIMESTAMP"


def stage(rows: DataFrame, root: str, partition_column: str) -> str:
    """Store ``rows`` in a new folder below ``root`` and return it."""
    staging = f"{root.rstrip('/')}/_staged/{uuid.uuid4().hex}"
    rows.write.mode("errorifexists").partitionBy(partition_column).parquet(staging)
    return staging


def _note(spark: SparkSession, root: str, folder: str, staging: str, done: bool) -> None:
    row = spark.createDataFrame([(folder, staging, done)], "folder STRING, staging STRING, done BOOLEAN")
    row.withColumn("noted_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/_replacements")


def swap_in(spark: SparkSession, staging: str, folder: str, partition_column: str, schema: StructType | str) -> None:
    """Replace those partitions of the table in ``folder`` that ``staging`` holds."""
    (spark.read.schema(schema).parquet(staging).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_column).parquet(folder))


def replace_partitions(spark: SparkSession, staging: str, folder: str, partition_column: str, schema: StructType | str, root: str) -> None:
    """Replace partitions of ``folder`` by staged ones, with notes below ``root``."""
    _note(spark, root, folder, staging, done=False)
    swap_in(spark, staging, folder, partition_column, schema)
    _note(spark, root, folder, staging, done=True)


def finish_replacement(spark: SparkSession, folder: str, partition_column: str, schema: StructType | str, root: str) -> None:
    """Complete the last replacement in ``folder`` if it stopped half-way."""
    try:
        notes = spark.read.schema(NOTES_SCHEMA).parquet(f"{root.rstrip('/')}/_replacements")
    except AnalysisException:
        return
    last = notes.agg(F.max_by(F.struct("folder", "staging", "done"), "noted_at").alias("n")).first()["n"]
    if last is not None and not last["done"] and last["folder"] == folder:
        replace_partitions(spark, last["staging"], folder, partition_column, schema, root)
