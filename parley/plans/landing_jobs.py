"""Jobs over the landing zone (bronze): manifests and the export files as they landed.

The landing table holds one row per file version seen: ``file_path``, ``entity``,
``landed_at`` and the full ``body``. An incremental ingest tracks files as seen or unseen, so
records appended to a file after it was first processed are never read until a full
re-ingest; these jobs make both facts visible.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.functions.csv_records import csv_record_count
from parley.sources import manifest as mf
from parley.sources import silver

INGESTED_ENTITIES = ("conversationtranscript", "systemuser")


def file_versions(landed: DataFrame) -> DataFrame:
    """Per path: entity, first and last landing time, first and last body, versions seen."""
    distinct = landed.dropDuplicates(["file_path", "landed_at"])
    return distinct.groupBy("file_path").agg(
        F.first("entity").alias("entity"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        F.min_by("body", "landed_at").alias("first_body"),
        F.max_by("body", "landed_at").alias("last_body"),
        F.count(F.lit(1)).alias("versions"),
    )


def unseen_files(landed: DataFrame, processed_until: dt.datetime,
                 entities: tuple[str, ...] = INGESTED_ENTITIES) -> DataFrame:
    """Files an incremental ingest would pick up after processing everything up to a cut-off.

    Candidates are ``.csv`` paths of the ingested entities; a path first seen at or before the
    cut-off counts as processed even if its body grew later.
    """
    versions = file_versions(landed.where(F.col("entity").isin(*entities) & F.col("file_path").endswith(".csv")))
    fresh = versions.where(F.col("first_landed_at") > F.lit(processed_until))
    return fresh.select("entity", "file_path", "first_landed_at",
                        csv_record_count(F.col("last_body")).alias("record_count"))


def grown_files(landed: DataFrame) -> DataFrame:
    """Files that landed again with a longer body, and how many records were added."""
    versions = file_versions(landed).where(F.col("versions") > 1)
    first = csv_record_count(F.col("first_body"))
    last = csv_record_count(F.col("last_body"))
    return versions.select(
        "file_path", "entity", "first_landed_at", "last_landed_at",
        first.alias("records_first"), last.alias("records_last"), (last - first).alias("added_records"),
        F.col("last_body").startswith(F.col("first_body")).alias("prefix_kept"),
    )


def unseen_export_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files not yet ingested when progress covers everything landed up to 2026-02-15."""
    cutoff = dt.datetime(2026, 2, 15, tzinfo=dt.timezone.utc)
    return unseen_files(silver.landed_files(spark, tables_dir), cutoff)


def appended_file_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files that grew after first being seen."""
    return grown_files(silver.landed_files(spark, tables_dir))


def manifest_entity_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every manifest version's typed, ordered column list per entity."""
    return mf.attribute_rows(silver.manifests(spark, tables_dir))


def manifest_entity_check(spark: SparkSession, tables_dir: str,
                          request: str = "conversationtranscript, systemuser ,account,") -> DataFrame:
    """Requested entities checked against the newest manifest."""
    return mf.check_entities(silver.manifests(spark, tables_dir), mf.split_entity_list(request))


# DuckDB statement of the unseen-files job, over the tables registered as views under their
# names: records are counted after replacing each quoted section with one character.
UNSEEN_EXPORT_FILES_SQL = """
WITH versions AS (
  SELECT file_path, first(entity) AS entity, min(landed_at) AS first_landed_at,
         arg_max(body, landed_at) AS last_body
  FROM export_files
  WHERE entity IN ('conversationtranscript', 'systemuser') AND suffix(file_path, '.csv')
  GROUP BY file_path
)
SELECT entity, file_path, first_landed_at,
       CAST(len(list_filter(string_split_regex(regexp_replace(last_body, '"[^"]*"', 'q', 'g'), '\\r\\n|\\r|\\n'),
                            lambda x: length(x) > 0)) AS BIGINT) AS record_count
FROM versions
WHERE first_landed_at > TIMESTAMPTZ '2026-02-15 00:00:00+00'
"""


def _record_count_sql(body: str) -> str:
    return (f"CAST(len(list_filter(string_split_regex(regexp_replace({body}, '\"[^\"]*\"', 'q', 'g'), "
            f"'\\r\\n|\\r|\\n'), lambda x: length(x) > 0)) AS BIGINT)")


APPENDED_FILE_DETECTION_SQL = f"""
WITH d AS (SELECT DISTINCT ON (file_path, landed_at) * FROM export_files),
v AS (
  SELECT file_path, first(entity) AS entity, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
         arg_min(body, landed_at) AS fb, arg_max(body, landed_at) AS lb, count(*) AS n
  FROM d GROUP BY file_path
)
SELECT file_path, entity, first_landed_at, last_landed_at, {_record_count_sql('fb')} AS records_first,
       {_record_count_sql('lb')} AS records_last, {_record_count_sql('lb')} - {_record_count_sql('fb')} AS added_records,
       starts_with(lb, fb) AS prefix_kept
FROM v WHERE n > 1
"""

MANIFEST_ENTITY_SCHEMA_SQL = """
WITH m AS (
  SELECT manifest_id,
         json_transform(body, '{"entities":[{"name":"VARCHAR","attributes":[{"name":"VARCHAR","dataType":"VARCHAR"}]}]}')
             AS j
  FROM cdm_manifests
),
e AS (SELECT manifest_id, unnest(j.entities) AS ent FROM m),
a AS (SELECT manifest_id, ent.name AS entity, unnest(range(len(ent.attributes))) AS position,
             unnest(ent.attributes) AS attr FROM e)
SELECT manifest_id, entity, CAST(position AS INTEGER) AS position, attr.name AS column_name,
       CASE lower(attr.dataType)
            WHEN 'guid' THEN 'string' WHEN 'string' THEN 'string' WHEN 'time' THEN 'string'
            WHEN 'int64' THEN 'bigint' WHEN 'int32' THEN 'int' WHEN 'smallinteger' THEN 'smallint'
            WHEN 'decimal' THEN 'decimal(18,6)' WHEN 'double' THEN 'double' WHEN 'float' THEN 'float'
            WHEN 'boolean' THEN 'boolean' WHEN 'datetime' THEN 'timestamp' WHEN 'datetimeoffset' THEN 'timestamp'
            WHEN 'date' THEN 'date' WHEN 'binary' THEN 'binary' ELSE 'string' END AS spark_type
FROM a
"""

MANIFEST_ENTITY_CHECK_SQL = """
WITH av AS (
  SELECT list_transform(json_transform(arg_max(body, manifest_id), '{"entities":[{"name":"VARCHAR"}]}').entities,
                        lambda x: x.name) AS available
  FROM cdm_manifests
)
SELECT r AS requested, list_contains(available, r) AS found, available
FROM av, (SELECT unnest(['conversationtranscript', 'systemuser', 'account']) AS r)
"""
