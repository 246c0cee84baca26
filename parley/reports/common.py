"""Shared building blocks of the report jobs: message views and a skew-safe top-k."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parley.operators import activities as acts
from parley.operators import gold as gold_ops
from parley.operators.transcripts import latest_versions
from parley.session import ensure_utc
from parley.sources import silver

HOURS = -4


def dedup_view(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    """Gold collapsed to one row per message, over all silver rows and the whole directory.

    Holds ``id``, ``part_index`` and the given columns. All of them are shuffled, so a report names
    only those it reads.
    """
    ensure_utc(spark)
    return gold_ops.deduplicated_gold(
        silver.transcripts(spark, tables_dir), silver.users(spark, tables_dir), HOURS, columns)


def current_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages (no user lookup) of each transcript's latest exported version."""
    ensure_utc(spark)
    # Choosing current versions shuffles by id, which already spreads the documents to parse.
    current = latest_versions(silver.transcripts(spark, tables_dir))
    return acts.messages(current, HOURS)


def all_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages (no user lookup) of every transcript row, repeats kept."""
    ensure_utc(spark)
    return acts.messages(silver.transcripts(spark, tables_dir), HOURS)


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    rank_name: str = "rank", spread: int = 64) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, with their rank (1..k).

    A hot group would otherwise be sorted by one task. Rows are first spread over ``spread``
    sub-groups by a hash of the whole row and cut to ``k`` within each, so the final ranking
    of a group sees at most ``spread * k`` rows.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(spread))
    local = Window.partitionBy(*group, "_spread").orderBy(*order)
    cut = (df.withColumn("_spread", salt)
           .withColumn("_local", F.row_number().over(local))
           .where(F.col("_local") <= k)
           .drop("_local", "_spread"))
    final = Window.partitionBy(*group).orderBy(*order)
    return cut.withColumn(rank_name, F.row_number().over(final)).where(F.col(rank_name) <= k)


def ranked_top(df: DataFrame, order: list[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows overall with their rank; planned as a bounded top-k, not a full sort."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))
