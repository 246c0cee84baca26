"""Names for stored tables, so that SQL finds silver and gold in the session's catalog.

A named table is external: the catalog knows the folder, and the stores in this package keep
writing it. A full load or re-ingest moves a table to a new folder; naming it again points the same
name there in one step, so readers see the earlier rows or the new ones.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType


def ensure_schema(spark: SparkSession, schema: str, location: str | None = None) -> None:
    """Create a schema if the catalog doesn't have it yet."""
    where = "" if location is None else f" LOCATION '{location}'"
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}{where}")


def name_table(spark: SparkSession, name: str, folder: str, columns: StructType) -> None:
    """Make ``name`` (``schema.table``) the Parquet table stored in ``folder``.

    An existing name is pointed to the folder and gains the columns it lacks; nothing stored is removed.
    """
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path=folder, source="parquet", schema=columns)
        return
    known = {field.name.lower() for field in spark.table(name).schema.fields}
    added = StructType([field for field in columns.fields if field.name.lower() not in known])
    if added.fields:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({added.toDDL()})")
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(name)
