"""Read silver tables stored as Parquet under a folder, one ``<name>.parquet`` per table.

Silver tables are append-only. Each row carries lineage: ``_ingested_at`` (when it was
ingested), ``_source_file`` (landing file) and ``_batch_id`` (export batch, the table version).
Reads go through ``spark.read.parquet`` so column pruning and filters reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRANSCRIPTS = "conversationtranscript"
USERS = "systemuser"
LANDED_FILES = "export_files"
MANIFESTS = "cdm_manifests"
BASELINES = "load_baselines"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of the folder, read lazily (nothing is scanned until an action)."""
    return spark.read.parquet(table_path(tables_dir, name))


def transcripts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transcript table.

    Parquet splits at row-group boundaries, so the row groups set how many tasks parse documents.
    """
    return read_table(spark, tables_dir, TRANSCRIPTS)


def users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, USERS)


def landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LANDED_FILES)


def manifests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, MANIFESTS)


def baselines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, BASELINES)
