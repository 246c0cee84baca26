"""Transforms over the silver user directory: current directory, merges and history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DIRECTORY_COLUMNS = [
    "id",
    "azureactivedirectoryobjectid",
    "fullname",
    "internalemailaddress",
    "isdisabled",
    "title",
    "versionnumber",
    "_batch_id",
]


def current_directory(users: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per user id: the row with the largest ``(_batch_id, versionnumber)``.

    Values are copied unchanged. ``max_by`` pre-aggregates on each map task, so a user
    exported many times costs one row per task before the shuffle on ``id``.
    """
    columns = columns or DIRECTORY_COLUMNS
    payload = [c for c in columns if c != "id"]
    chosen = F.max_by(F.struct(*payload), F.struct("_batch_id", "versionnumber"))
    return users.groupBy("id").agg(chosen.alias("_row")).select(
        "id", *[F.col(f"_row.{c}").alias(c) for c in payload]
    )


def merge_directory(directory: DataFrame, batch_rows: DataFrame) -> DataFrame:
    """Merge new silver user rows into a current directory (upsert by id, nothing deleted).

    A row replaces the stored row of its id when its ``(_batch_id, versionnumber)`` is larger;
    new ids are inserted. Merging several batches at once gives the same result as merging
    them one by one, and re-merging a batch changes nothing.
    """
    both = directory.select(*DIRECTORY_COLUMNS).unionByName(batch_rows.select(*DIRECTORY_COLUMNS))
    return current_directory(both)


def directory_duplicates(users: DataFrame) -> DataFrame:
    """Directory ids held by more than one user row, with how the rows differ."""
    trimmed = F.regexp_replace(F.col("fullname"), r"^(?U)\s+|(?U)\s+$", "")
    keyed = users.where(F.col("azureactivedirectoryobjectid").isNotNull())
    return keyed.groupBy("azureactivedirectoryobjectid").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id").alias("user_ids"),
        F.count_distinct("fullname").alias("names"),
        F.count_distinct(trimmed).alias("trimmed_names"),
    ).where(F.col("rows") > 1)


def name_history(users: DataFrame) -> DataFrame:
    """Versions of each user's display name across exports, with validity in batches.

    A version starts at a user's first row and wherever ``fullname`` differs from the previous
    row's (rows ordered by ``_batch_id``, then ``fullname``). The window holds one user's
    exports, which stay few however large the directory grows.
    """
    w = Window.partitionBy("id").orderBy("_batch_id", "fullname")
    prev = F.lag("fullname").over(w)
    first = F.row_number().over(w) == 1
    starts = users.select("id", "fullname", "_batch_id", (first | ~prev.eqNullSafe(F.col("fullname"))).alias("_start"))
    versions = starts.where("_start").select("id", "fullname", F.col("_batch_id").alias("valid_from_batch"))
    vw = Window.partitionBy("id").orderBy("valid_from_batch", "fullname")
    nxt = F.lead("valid_from_batch").over(vw)
    return versions.select(
        "id", "fullname", "valid_from_batch",
        (nxt - 1).alias("valid_to_batch"),
        F.lead("valid_from_batch").over(vw).isNull().alias("is_current"),
    )


class DirectoryStore:
    """A current user directory kept as versioned snapshots ``<path>/version=<n>``.

    Each merge writes the next snapshot from the previous one and the new rows; nothing is
    rewritten in place, so a merge interrupted half-way leaves the last snapshot intact.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def _all(self, spark):
        from pyspark.sql.utils import AnalysisException

        try:
            return spark.read.parquet(self.path)
        except AnalysisException:
            return None

    def version(self, spark) -> int:
        df = self._all(spark)
        if df is None:
            return -1
        value = df.agg(F.max("version")).first()[0]
        return -1 if value is None else int(value)

    def current(self, spark) -> DataFrame | None:
        df = self._all(spark)
        if df is None:
            return None
        return df.where(F.col("version") == self.version(spark)).drop("version")

    def merge(self, spark, rows: DataFrame) -> int:
        """Merge silver user rows into the directory; returns the new snapshot's version."""
        now = self.current(spark)
        merged = current_directory(rows.select(*DIRECTORY_COLUMNS)) if now is None else merge_directory(now, rows)
        nxt = self.version(spark) + 1
        merged.write.mode("overwrite").parquet(f"{self.path}/version={nxt}")
        return nxt
