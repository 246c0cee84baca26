"""Pick up what changed in export files after they were read, without a full re-ingest.

The log of silver writes holds every file as it was when it was read. A file that looks different now
is read again and compared with the rows that silver has from it: records it gained become a new
version, which the next incremental gold load takes, and records it lost leave their versions. All
other rows, and all other files, stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from parley.session import scratch_path
from parley.sources.export_csv import CSV_FILES, LOST_COLUMN, entity_folder, source_path
from parley.streaming.ingest import FILE_SCHEMA, EntityIngest, SilverStore, planned

FILE_STATE = ["path", "length", "modificationTime"]


def changed_files(spark: SparkSession, job: EntityIngest) -> DataFrame:
    """The state of each landed file that the log of writes doesn't have as it is now."""
    try:
        files = spark.read.format("binaryFile").schema(FILE_SCHEMA).option("pathGlobFilter", CSV_FILES)
        landed = files.load(entity_folder(job.export_root, job.entity)).select(*FILE_STATE)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], FILE_SCHEMA).select(*FILE_STATE)
    read = job.store.writes(spark, job.entity).select("version", F.explode("files").alias("f"))
    last = read.groupBy("f.path").agg(F.max_by("f", "version").alias("f")).select("f.*")
    return landed.join(last, FILE_STATE, "left_anti")


def _take_out(spark: SparkSession, job: EntityIngest, stored: DataFrame, sources: DataFrame, lost: DataFrame, data: list[str]) -> None:
    """Rewrite the versions that hold ``lost (record, copies)`` of the files ``sources`` without them."""
    record = F.struct(*data)
    own = stored.join(sources, "_source_file", "left_semi").withColumn("record", record).join(lost, "record", "left")
    copy = F.row_number().over(Window.partitionBy("record").orderBy(F.col("_batch_id").desc()))
    own = own.withColumn("_gone", copy <= F.coalesce("copies", F.lit(0)))
    hit = [row["_batch_id"] for row in own.where("_gone").select("_batch_id").distinct().collect()]
    kept = own.where(~F.col("_gone")).select(*stored.columns).unionByName(stored.join(sources, "_source_file", "left_anti"))
    job.store.replace_versions(spark, job.entity, kept, hit, job.run)


def reconcile(spark: SparkSession, job: EntityIngest, files: list[Row]) -> None:
    """Make silver hold exactly the records that ``files`` have now."""
    now = job.records(spark, files)
    data = [field.name for field in job.schema.fields] + [LOST_COLUMN, "_source_file"]
    stored = job.store.rows(spark, job.entity)
    if stored is None:
        job.write(spark, now, files)
        return
    for field in job.schema.fields:
        if field.name.lower() not in {name.lower() for name in stored.columns}:
            stored = stored.withColumn(field.name, F.lit(None).cast(field.dataType))
    path = F.col("path")
    sources = spark.createDataFrame([(f["path"],) for f in files], "path STRING").select(
        source_path(job.export_root, job.logical_root, path).alias("_source_file"))
    before = stored.join(sources, "_source_file", "left_semi")
    # Differences count equal records, so that repeated ones stay as often as they landed.
    gone = before.select(*data).exceptAll(now.select(*data))
    lost_path = scratch_path(spark, "lost-records")
    gone.groupBy(F.struct(*data).alias("record")).agg(F.count(F.lit(1)).alias("copies")).write.parquet(lost_path)
    lost = spark.read.parquet(lost_path)
    added = now.select(*data).exceptAll(before.select(*data)).withColumn("_ingested_at", F.current_timestamp())
    staged = scratch_path(spark, "added-records")
    added.write.parquet(staged)
    if not lost.isEmpty():
        _take_out(spark, job, stored, sources, lost, data)
    job.write(spark, spark.read.schema(added.schema).parquet(staged), files)


def ingest_changes(spark: SparkSession, export_root: str, entities: list[str], store: SilverStore, logical_root: str | None = None,
                   max_files: int = 10_000, run: str | None = None, **options: str) -> dict[str, int]:
    """Bring silver up to date with files that changed since they were read; new files are taken as well.

    Checks the entities and columns as :func:`parley.streaming.ingest.ingest` does, which should run first.
    ``max_files`` bounds the files of one version. Returns the number of versions that each table gained.
    """
    jobs = planned(spark, export_root, entities, store, logical_root, run, options)
    for job in jobs.values():
        store.finish_replacement(spark, job.entity)
        files = changed_files(spark, job).collect()  # one row per changed file
        for start in range(0, len(files), max_files):
            reconcile(spark, job, files[start : start + max_files])
    return {entity: len(job.done) for entity, job in jobs.items()}
