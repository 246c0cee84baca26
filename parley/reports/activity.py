"""Analytics over chat messages: agent workload, conversation shape, timing and users.

Most jobs read the deduplicated gold view (one row per message), so re-exported transcripts
and duplicated directory entries do not inflate counts. Per-conversation facts are computed
by a first aggregation on ``(agent, id)``, and per-agent totals by a second one, instead of
distinct aggregates over the raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parley.functions.text import code_points, contains_ignoring_case
from parley.functions.times import shift_hours
from parley.operators.transcripts import latest_versions
from parley.operators.users import current_directory
from parley.reports.common import all_messages, current_messages, dedup_view, ranked_top
from parley.sources import silver

AGENT = "bot_conversationtranscriptId"


def _user_role():
    return F.col("from_role") == 1


def _agent_role():
    return F.col("from_role") == 0


# What _per_conversation reads.
CONVERSATION_FACTS = [AGENT, "from_role", "from_aadObjectId", "conversation_part_starttime"]


def _per_conversation(dedup: DataFrame) -> DataFrame:
    return dedup.groupBy(AGENT, "id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(_user_role()).alias("user_messages"),
        F.count_if(_user_role() & F.col("from_aadObjectId").isNotNull()).alias("known_user_messages"),
        F.min("conversation_part_starttime").alias("first_at"),
        F.max("conversation_part_starttime").alias("last_at"),
    )


def agent_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per agent: names used, conversations, messages, users reached, anonymous conversations."""
    dedup = dedup_view(spark, tables_dir, [*CONVERSATION_FACTS, "bot_conversationtranscriptidname", "userid"])
    convs = _per_conversation(dedup).groupBy(AGENT).agg(
        F.count(F.lit(1)).alias("conversations"),
        F.sum("messages").alias("messages"),
        F.sum("user_messages").alias("user_messages"),
        F.count_if((F.col("user_messages") > 0) & (F.col("known_user_messages") == 0))
        .alias("anonymous_conversations"),
    )
    names = dedup.groupBy(AGENT).agg(
        F.array_sort(F.collect_set("bot_conversationtranscriptidname")).alias("agent_names"),
        F.count_distinct("userid").alias("resolved_users"),
    )
    # Null-safe: transcripts without an agent id form their own group.
    joined = convs.alias("c").join(names.alias("n"), F.col(f"c.{AGENT}").eqNullSafe(F.col(f"n.{AGENT}")))
    return joined.select(
        F.col(f"c.{AGENT}").alias("bot_conversationtranscriptid"), "agent_names", "conversations",
        F.col("messages").cast("bigint"), F.col("user_messages").cast("bigint"),
        "resolved_users", "anonymous_conversations",
    )


def agent_response_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per agent: how quickly user messages get the agent's next reply.

    Among a conversation's agent and user messages in document order, a user message's reply
    is the next one when it is the agent's. Latency is the difference of the epoch times when
    both exist and it is not negative.
    """
    dedup = dedup_view(spark, tables_dir, [AGENT, "from_role", "conversation_part_timestamp"])
    turns = dedup.where(F.col("from_role").isin(0, 1))
    w = Window.partitionBy("id").orderBy("part_index")
    paired = turns.select(
        AGENT, "from_role", "conversation_part_timestamp",
        F.lead("from_role").over(w).alias("next_role"),
        F.lead("conversation_part_timestamp").over(w).alias("next_ts"),
    ).where(_user_role())
    latency = F.col("next_ts") - F.col("conversation_part_timestamp")
    answered = F.col("next_role") == 0
    measured = F.when(answered & latency.isNotNull() & (latency >= 0), latency)
    return paired.groupBy(AGENT).agg(
        F.count(measured).alias("replies"),
        F.avg(measured).alias("avg_latency_s"),
        F.max(measured).alias("max_latency_s"),
        F.count_if(~F.coalesce(answered, F.lit(False))).alias("unanswered"),
    ).withColumnRenamed(AGENT, "bot_conversationtranscriptid")


def conversation_duration_by_agent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per agent: conversation durations from first to last timed message (seconds)."""
    dedup = dedup_view(spark, tables_dir, CONVERSATION_FACTS)
    convs = _per_conversation(dedup).where(F.col("first_at").isNotNull())
    seconds = (F.unix_seconds(F.col("last_at").cast("timestamp"))
               - F.unix_seconds(F.col("first_at").cast("timestamp")))
    durations = convs.select(AGENT, seconds.alias("duration_s"))
    return durations.groupBy(AGENT).agg(
        F.count(F.lit(1)).alias("conversations"),
        F.min("duration_s").alias("min_s"),
        F.max("duration_s").alias("max_s"),
        F.avg("duration_s").alias("avg_s"),
        # Lower median: the value at position ceil(n/2). The aggregate keeps value counts, so
        # it merges partial results and never sorts a whole agent's rows in one task.
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY duration_s)").cast("bigint").alias("median_s"),
    ).withColumnRenamed(AGENT, "bot_conversationtranscriptid")


LENGTH_BUCKETS = [(1, 1, "1"), (2, 3, "2-3"), (4, 7, "4-7"), (8, 15, "8-15"), (16, 31, "16-31")]


def conversation_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per agent: conversations and messages by conversation length bucket."""
    convs = _per_conversation(dedup_view(spark, tables_dir, CONVERSATION_FACTS))
    n = F.col("messages")
    bucket = F.lit("32+")
    for lo, hi, label in reversed(LENGTH_BUCKETS):
        bucket = F.when(n.between(lo, hi), F.lit(label)).otherwise(bucket)
    return convs.groupBy(F.col(AGENT).alias("bot_conversationtranscriptid"), bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("conversations"), F.sum("messages").cast("bigint").alias("messages"),
    )


def hourly_load_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message volume by local ISO weekday (1 = Monday) and hour."""
    dedup = dedup_view(spark, tables_dir, ["conversation_part_starttime", "from_role"]).where(
        F.col("conversation_part_starttime").isNotNull())
    t = F.col("conversation_part_starttime")
    return dedup.groupBy(
        (F.weekday(t) + 1).alias("weekday"), F.hour(t).alias("hour")
    ).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(_user_role()).alias("user_messages"),
        F.count_distinct("id").alias("conversations"),
    )


def channel_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month and channel: messages, conversations and the channel's share of messages."""
    dedup = dedup_view(spark, tables_dir, ["conversation_startdate", "channelId"])
    month = F.trunc(F.col("conversation_startdate"), "month")
    per = dedup.groupBy(month.alias("month"), "channelId").agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("id").alias("conversations"),
    )
    # The window spans one month's channel rows: a handful of aggregated rows.
    total = F.sum("messages").over(Window.partitionBy("month"))
    return per.withColumn("message_share", F.col("messages") / total)


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per local day: distinct resolved users and directory ids writing, anonymous messages."""
    dedup = dedup_view(
        spark, tables_dir, ["from_role", "conversation_part_starttime", "userid", "from_aadObjectId"]
    ).where(_user_role() & F.col("conversation_part_starttime").isNotNull())
    return dedup.groupBy(F.to_date("conversation_part_starttime").alias("day")).agg(
        F.count_distinct("userid").alias("active_users"),
        F.count_distinct("from_aadObjectId").alias("active_directory_ids"),
        F.count_if(F.col("from_aadObjectId").isNull()).alias("anonymous_messages"),
    )


def top_users_by_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 users sending the most messages, with the agents and conversations they used."""
    dedup = dedup_view(spark, tables_dir, ["from_role", "userid", AGENT]).where(
        _user_role() & F.col("userid").isNotNull())
    per_user = dedup.groupBy("userid").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("id").alias("conversations"),
        F.count_distinct(AGENT).alias("agents"),
    )
    top = ranked_top(per_user, [F.col("messages").desc(), F.col("userid").asc()], 20)
    names = current_directory(silver.users(spark, tables_dir)).select(
        F.col("id").alias("userid"), F.col("fullname").alias("userfullname"))
    # The top list has at most 20 rows: broadcast its ids to cut the directory down to them.
    wanted = names.join(F.broadcast(top.select("userid")), "userid", "left_semi")
    joined = top.join(wanted, "userid", "left")
    return joined.select("rank", "userid", "userfullname", "messages", "conversations", "agents")


def message_length_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per agent and sender role: message counts, NULL and empty texts, average and longest."""
    dedup = dedup_view(spark, tables_dir, [AGENT, "from_role", "text"])
    length = code_points(F.col("text"))
    return dedup.groupBy(F.col(AGENT).alias("bot_conversationtranscriptid"), "from_role").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("text").isNull()).alias("null_texts"),
        F.count_if(F.col("text") == "").alias("empty_texts"),
        F.avg(length).alias("avg_length"),
        F.max(length).cast("int").alias("max_length"),
    )


def user_conversation_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each resolved user: their conversations, numbered by start, with agent and counts."""
    dedup = dedup_view(spark, tables_dir, ["from_role", "userid"]).where(_user_role() & F.col("userid").isNotNull())
    pairs = dedup.groupBy("userid", "id").agg(F.count(F.lit(1)).alias("user_messages"))
    current = latest_versions(silver.transcripts(spark, tables_dir),
                              ["bot_conversationtranscriptidname", "conversationstarttime"])
    info = current.select(
        "id", F.col("bot_conversationtranscriptidname").alias("agent"),
        shift_hours(F.col("conversationstarttime"), -4).alias("conversation_starttime"),
    )
    joined = pairs.join(info, "id", "left")
    numbered = number_in_order(joined, "userid", F.col("conversation_starttime"), "id", "conversation_no")
    return numbered.select("userid", "id", "conversation_no", "agent", "conversation_starttime", "user_messages")


def number_in_order(df: DataFrame, group: str, time, tie: str, name: str) -> DataFrame:
    """Number each group's rows from 1 by ``time`` (NULL last), then ``tie``.

    A group is not sorted by one task: rows are numbered within (group, day) windows, and a
    window over each group's days (bounded by the time span) gives each day's offset.
    """
    day = F.coalesce(F.datediff(F.to_date(time), F.lit("1970-01-01")), F.lit(1 << 30))
    tagged = df.withColumn("_day", day).withColumn("_time", time)
    local_w = Window.partitionBy(group, "_day").orderBy(F.col("_time").asc_nulls_last(), F.col(tie))
    local = tagged.withColumn("_local", F.row_number().over(local_w))
    days = local.groupBy(group, "_day").agg(F.count(F.lit(1)).alias("_n"))
    day_w = Window.partitionBy(group).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = days.withColumn("_offset", F.coalesce(F.sum("_n").over(day_w), F.lit(0))).drop("_n")
    numbered = local.join(offsets, [group, "_day"])
    return numbered.withColumn(name, (F.col("_offset") + F.col("_local")).cast("int")).drop(
        "_day", "_time", "_local", "_offset")


def message_text_search(spark: SparkSession, tables_dir: str, term: str = "password") -> DataFrame:
    """Messages whose text mentions ``term``, ignoring case."""
    dedup = dedup_view(spark, tables_dir, ["from", "from_role", "conversation_part_starttime", "text"])
    hits = dedup.where(contains_ignoring_case(F.col("text"), term))
    return hits.select("id", "part_index", "from", "from_role", "conversation_part_starttime", "text")


def abandoned_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversations where the agent spoke and no user wrote, from current transcript versions."""
    msgs = current_messages(spark, tables_dir)
    per = msgs.groupBy("id").agg(
        F.first(AGENT).alias("bot_conversationtranscriptid"),
        F.first("conversation_starttime").alias("conversation_starttime"),
        F.count_if(_agent_role()).alias("agent_messages"),
        F.count_if(_user_role()).alias("user_messages"),
    )
    return per.where((F.col("agent_messages") > 0) & (F.col("user_messages") == 0)).drop("user_messages")


def first_user_message(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each conversation's opening user utterance (first non-blank user text)."""
    msgs = current_messages(spark, tables_dir).where(
        _user_role() & F.col("text").isNotNull() & F.col("text").rlike(r"(?U)\S")
    )
    first = msgs.groupBy("id").agg(
        F.min_by(F.struct("part_index", "conversation_part_starttime", "text"), F.col("part_index")).alias("m")
    )
    return first.select("id", "m.part_index", "m.conversation_part_starttime", "m.text")


def question_answer_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user message whose next message is the agent's, with both texts."""
    msgs = current_messages(spark, tables_dir)
    w = Window.partitionBy("id").orderBy("part_index")
    nxt = msgs.select(
        "id", "part_index", "from_role", "text",
        F.lead("part_index").over(w).alias("answer_index"),
        F.lead("from_role").over(w).alias("next_role"),
        F.lead("text").over(w).alias("answer"),
    )
    return nxt.where(_user_role() & (F.col("next_role") == 0)).select(
        "id", F.col("part_index").alias("question_index"), "answer_index",
        F.col("text").alias("question"), "answer",
    )


def approx_distinct_users_per_agent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct directory ids writing to each agent per month (HyperLogLog++)."""
    msgs = all_messages(spark, tables_dir).where(_user_role() & F.col("from_aadObjectId").isNotNull())
    return msgs.groupBy(
        F.col(AGENT).alias("bot_conversationtranscriptid"),
        F.trunc(F.col("conversation_startdate"), "month").alias("month"),
    ).agg(
        F.approx_count_distinct("from_aadObjectId", rsd=0.01).cast("double").alias("approx_users"),
        F.count(F.lit(1)).alias("messages"),
    )


def approx_message_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of user message length per agent."""
    msgs = current_messages(spark, tables_dir).where(_user_role() & F.col("text").isNotNull())
    q = F.percentile_approx(code_points(F.col("text")), [0.5, 0.9, 0.99], 10000)
    per = msgs.groupBy(F.col(AGENT).alias("bot_conversationtranscriptid")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("q"))
    return per.select(
        "bot_conversationtranscriptid", "n",
        F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def weekly_agent_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per agent and ISO week: conversations, the previous week's count and the change.

    Weeks without conversations between an agent's first and last week are listed with 0.
    """
    current = latest_versions(silver.transcripts(spark, tables_dir),
                              ["bot_conversationtranscriptid", "conversationstarttime"])
    rows = current.where(F.col("conversationstarttime").isNotNull())
    week = F.date_trunc("week", F.to_date("conversationstarttime")).cast("date")
    counts = rows.groupBy("bot_conversationtranscriptid", week.alias("week")).agg(
        F.count_distinct("id").alias("conversations"))
    span = counts.groupBy("bot_conversationtranscriptid").agg(
        F.min("week").alias("first"), F.max("week").alias("last"))
    weeks = span.select(
        "bot_conversationtranscriptid",
        F.explode(F.sequence("first", "last", F.expr("INTERVAL 7 DAYS"))).alias("week"))
    # Null-safe on the agent, so transcripts without an agent id keep their own series.
    w, c = weeks.alias("w"), counts.alias("c")
    cond = F.col("w.bot_conversationtranscriptid").eqNullSafe(F.col("c.bot_conversationtranscriptid")) & (
        F.col("w.week") == F.col("c.week"))
    filled = w.join(c, cond, "left").select(
        F.col("w.bot_conversationtranscriptid").alias("bot_conversationtranscriptid"), F.col("w.week").alias("week"),
        F.coalesce(F.col("c.conversations"), F.lit(0)).alias("conversations"))
    w = Window.partitionBy("bot_conversationtranscriptid").orderBy("week")
    prev = F.lag("conversations").over(w)
    return filled.select("bot_conversationtranscriptid", "week", "conversations",
                         prev.alias("prev_conversations"),
                         (F.col("conversations") - prev).alias("change"))
