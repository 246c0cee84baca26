"""Whether people come back: weekly cohorts of new users and how many write again later."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parley.operators.gold import user_dimension
from parley.plans.message_sql import GOLD_SQL
from parley.reports.common import all_messages
from parley.sources import silver


def _monday(day: str):
    return F.date_trunc("week", day).cast("date")


def retention(active_weeks: DataFrame) -> DataFrame:
    """Cohorts of ``active_weeks (userid, week)``, one row per user and active week.

    A user belongs to the cohort of their first week. ``retention`` is the share of a cohort that was
    active ``weeks_later``.
    """
    # A window holds one user's weeks, so it is bounded by the time span, not by their messages.
    first = F.min("week").over(Window.partitionBy("userid"))
    later = active_weeks.withColumn("cohort_week", first)
    active = later.groupBy(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    ).agg(F.count(F.lit(1)).alias("active_users"))
    # One row per cohort and week; every user is active in the cohort's own week.
    users = F.max(F.when(F.col("weeks_later") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_week"))
    return active.withColumn("cohort_users", users).select(
        "cohort_week", "weeks_later", "cohort_users", "active_users",
        (F.col("active_users") / F.col("cohort_users")).alias("retention"))


def user_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per week of new users, the share that wrote to any agent again in each later week."""
    written = all_messages(spark, tables_dir).where(
        (F.col("from_role") == 1) & F.col("from_aadObjectId").isNotNull() & F.col("conversation_startdate").isNotNull())
    # Distinct before the directory join: a busy user costs one row per week there.
    weeks = written.select("from_aadObjectId", _monday("conversation_startdate").alias("week")).distinct()
    people = user_dimension(silver.users(spark, tables_dir)).select("userid", "userentraid").distinct()
    joined = weeks.join(people, F.col("from_aadObjectId") == F.col("userentraid"))
    return retention(joined.select("userid", "week").distinct())


# DuckDB statement of the same report.
USER_RETENTION_COHORTS_SQL = f"""
WITH a AS (
  SELECT DISTINCT userid, CAST(date_trunc('week', conversation_startdate) AS DATE) AS week
  FROM ({GOLD_SQL}) WHERE from_role = 1 AND userid IS NOT NULL AND conversation_startdate IS NOT NULL
),
f AS (SELECT userid, min(week) AS cohort_week FROM a GROUP BY userid),
n AS (SELECT cohort_week, count(*) AS cohort_users FROM f GROUP BY cohort_week)
SELECT cohort_week, CAST(date_diff('day', cohort_week, week) / 7 AS INTEGER) AS weeks_later, cohort_users,
       count(*) AS active_users, count(*) / cohort_users AS retention
FROM a JOIN f USING (userid) JOIN n USING (cohort_week)
GROUP BY cohort_week, week, cohort_users
"""
