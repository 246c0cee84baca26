"""DuckDB statements of what the report and analytics jobs return.

They run over the tables registered as views under their names and restate each result with
DuckDB's own JSON functions, windows and aggregates, so tests can compare the Spark jobs with
them. ``DEDUP_SQL`` is gold collapsed to one row per message; ``LATEST_SQL`` is the current
version of each transcript and ``LATEST_MESSAGES_SQL`` its messages.
"""

from __future__ import annotations

from parley.plans.message_sql import GOLD_SQL, messages_sql, parts_sql

DEDUP_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, count(*) OVER (PARTITION BY id, part_index) AS copies,
         row_number() OVER (PARTITION BY id, part_index
                            ORDER BY _batch_id DESC, userid ASC NULLS LAST, userfullname ASC NULLS LAST,
                                     versionnumber DESC NULLS LAST, _ingested_at DESC) AS rn
  FROM ({GOLD_SQL})
) WHERE rn = 1
"""

LATEST_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, count(*) OVER (PARTITION BY id) AS copies,
         row_number() OVER (PARTITION BY id ORDER BY _batch_id DESC, versionnumber DESC NULLS LAST,
                                                 _ingested_at DESC) AS rn
  FROM conversationtranscript
) WHERE rn = 1
"""

LATEST_MESSAGES_SQL = messages_sql(f"({LATEST_SQL})")

TRANSCRIPT_LATEST_VERSION_SQL = f"""
SELECT id, content, conversationstarttime, bot_conversationtranscriptidname, bot_conversationtranscriptid,
       versionnumber, _batch_id, copies
FROM ({LATEST_SQL})
"""

HOURLY_LOAD_PROFILE_SQL = f"""
SELECT CAST(isodow(conversation_part_starttime) AS INTEGER) AS weekday,
       CAST(hour(conversation_part_starttime) AS INTEGER) AS hour,
       count(*) AS messages, count(*) FILTER (WHERE from_role = 1) AS user_messages,
       count(DISTINCT id) AS conversations
FROM ({DEDUP_SQL}) WHERE conversation_part_starttime IS NOT NULL
GROUP BY ALL
"""

DAILY_ACTIVE_USERS_SQL = f"""
SELECT CAST(conversation_part_starttime AS DATE) AS day, count(DISTINCT userid) AS active_users,
       count(DISTINCT from_aadObjectId) AS active_directory_ids,
       count(*) FILTER (WHERE from_aadObjectId IS NULL) AS anonymous_messages
FROM ({DEDUP_SQL}) WHERE from_role = 1 AND conversation_part_starttime IS NOT NULL
GROUP BY ALL
"""

CHANNEL_MIX_SQL = f"""
SELECT month, channelId, messages, conversations,
       messages / sum(messages) OVER (PARTITION BY month) AS message_share
FROM (
  SELECT CAST(date_trunc('month', conversation_startdate) AS DATE) AS month, channelId,
         count(*) AS messages, count(DISTINCT id) AS conversations
  FROM ({DEDUP_SQL}) GROUP BY ALL
)
"""

MESSAGE_LENGTH_STATS_SQL = f"""
SELECT bot_conversationtranscriptId AS bot_conversationtranscriptid, from_role, count(*) AS messages,
       count(*) FILTER (WHERE text IS NULL) AS null_texts, count(*) FILTER (WHERE text = '') AS empty_texts,
       avg(length(text)) AS avg_length, CAST(max(length(text)) AS INTEGER) AS max_length
FROM ({DEDUP_SQL}) GROUP BY ALL
"""

CONVERSATION_LENGTH_HISTOGRAM_SQL = f"""
SELECT bot_conversationtranscriptId AS bot_conversationtranscriptid,
       CASE WHEN n = 1 THEN '1' WHEN n <= 3 THEN '2-3' WHEN n <= 7 THEN '4-7' WHEN n <= 15 THEN '8-15'
            WHEN n <= 31 THEN '16-31' ELSE '32+' END AS bucket,
       count(*) AS conversations, sum(n) AS messages
FROM (SELECT bot_conversationtranscriptId, id, count(*) AS n FROM ({DEDUP_SQL}) GROUP BY ALL)
GROUP BY ALL
"""

AGENT_ACTIVITY_SUMMARY_SQL = f"""
WITH d AS ({DEDUP_SQL}),
conv AS (
  SELECT bot_conversationtranscriptId AS a, id,
         count(*) FILTER (WHERE from_role = 1) AS um,
         count(*) FILTER (WHERE from_role = 1 AND from_aadObjectId IS NOT NULL) AS kum
  FROM d GROUP BY ALL
),
anon AS (SELECT a, count(*) FILTER (WHERE um > 0 AND kum = 0) AS anonymous_conversations FROM conv GROUP BY a)
SELECT d.bot_conversationtranscriptId AS bot_conversationtranscriptid,
       list_sort(list_distinct(list(d.bot_conversationtranscriptidname))) AS agent_names,
       count(DISTINCT d.id) AS conversations, count(*) AS messages,
       count(*) FILTER (WHERE d.from_role = 1) AS user_messages, count(DISTINCT d.userid) AS resolved_users,
       any_value(anon.anonymous_conversations) AS anonymous_conversations
FROM d JOIN anon ON anon.a IS NOT DISTINCT FROM d.bot_conversationtranscriptId
GROUP BY d.bot_conversationtranscriptId
"""

AGENT_RESPONSE_LATENCY_SQL = f"""
SELECT a AS bot_conversationtranscriptid,
       count(lat) AS replies, avg(lat) AS avg_latency_s, max(lat) AS max_latency_s,
       count(*) FILTER (WHERE next_role IS DISTINCT FROM 0) AS unanswered
FROM (
  SELECT bot_conversationtranscriptId AS a, next_role,
         CASE WHEN next_role = 0 AND next_ts - conversation_part_timestamp >= 0
              THEN next_ts - conversation_part_timestamp END AS lat
  FROM (
    SELECT *, lead(from_role) OVER w AS next_role, lead(conversation_part_timestamp) OVER w AS next_ts
    FROM ({DEDUP_SQL}) WHERE from_role IN (0, 1)
    WINDOW w AS (PARTITION BY id ORDER BY part_index)
  ) WHERE from_role = 1
) GROUP BY a
"""

CONVERSATION_DURATION_BY_AGENT_SQL = f"""
SELECT a AS bot_conversationtranscriptid, count(*) AS conversations, min(d) AS min_s, max(d) AS max_s,
       avg(d) AS avg_s, quantile_disc(d, 0.5) AS median_s
FROM (
  SELECT bot_conversationtranscriptId AS a, id,
         CAST(epoch(max(conversation_part_starttime)) - epoch(min(conversation_part_starttime)) AS BIGINT) AS d
  FROM ({DEDUP_SQL}) WHERE conversation_part_starttime IS NOT NULL GROUP BY ALL
) GROUP BY a
"""

ABANDONED_CONVERSATIONS_SQL = f"""
SELECT id, any_value(bot_conversationtranscriptId) AS bot_conversationtranscriptid,
       any_value(conversation_starttime) AS conversation_starttime,
       count(*) FILTER (WHERE from_role = 0) AS agent_messages
FROM ({LATEST_MESSAGES_SQL})
GROUP BY id
HAVING count(*) FILTER (WHERE from_role = 0) > 0 AND count(*) FILTER (WHERE from_role = 1) = 0
"""

FIRST_USER_MESSAGE_SQL = f"""
SELECT id, min(part_index) AS part_index,
       arg_min_null(conversation_part_starttime, part_index) AS conversation_part_starttime,
       arg_min_null(text, part_index) AS text
FROM ({LATEST_MESSAGES_SQL})
WHERE from_role = 1 AND text IS NOT NULL AND regexp_matches(text, '\\S')
GROUP BY id
"""

QUESTION_ANSWER_PAIRS_SQL = f"""
SELECT id, part_index AS question_index, next_index AS answer_index, text AS question, next_text AS answer
FROM (
  SELECT *, lead(part_index) OVER w AS next_index, lead(from_role) OVER w AS next_role,
         lead(text) OVER w AS next_text
  FROM ({LATEST_MESSAGES_SQL})
  WINDOW w AS (PARTITION BY id ORDER BY part_index)
) WHERE from_role = 1 AND next_role = 0
"""

FREQUENT_QUESTIONS_SQL = f"""
SELECT a AS bot_conversationtranscriptid, CAST(rk AS INTEGER) AS rank, normalized, messages, conversations
FROM (
  SELECT *, row_number() OVER (PARTITION BY a ORDER BY messages DESC, normalized ASC) AS rk
  FROM (
    SELECT bot_conversationtranscriptId AS a, normalized, count(*) AS messages, count(DISTINCT id) AS conversations
    FROM (SELECT *, trim(regexp_replace(lower(text), '\\s+', ' ', 'g')) AS normalized
          FROM ({LATEST_MESSAGES_SQL}) WHERE from_role = 1 AND text IS NOT NULL)
    WHERE normalized <> ''
    GROUP BY ALL
  )
) WHERE rk <= 10
"""

QUESTION_RECOGNITION_SCORES_SQL = f"""
WITH parts AS (
  SELECT id, bot_conversationtranscriptid, part_index, el, json_extract_string(el, '$.type') AS kind
  FROM ({parts_sql(f"({LATEST_SQL})")})
), questions AS (
  SELECT id, bot_conversationtranscriptid, part_index,
         trim(regexp_replace(lower(json_extract_string(el, '$.text')), '\\s+', ' ', 'g')) AS normalized,
         (SELECT min(m.part_index) FROM parts m
          WHERE m.id = q.id AND m.part_index > q.part_index AND m.kind = 'message') AS next_message,
         (SELECT min(t.part_index) FROM parts t
          WHERE t.id = q.id AND t.part_index > q.part_index AND t.kind = 'trace'
            AND json_extract_string(t.el, '$.valueType') = 'IntentRecognition') AS next_trace
  FROM parts q WHERE kind = 'message' AND json_extract_string(el, '$.from.role') = '1'
)
SELECT q.bot_conversationtranscriptid, normalized, count(*) AS questions, count(DISTINCT q.id) AS conversations,
       avg(CAST(json_extract(p.el, '$.value.score') AS DOUBLE)) AS avg_score,
       min(CAST(json_extract(p.el, '$.value.score') AS DOUBLE)) AS min_score
FROM questions q JOIN parts p ON p.id = q.id AND p.part_index = q.next_trace
WHERE (next_message IS NULL OR next_message > next_trace) AND normalized <> ''
  AND json_type(p.el, '$.value.score') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
GROUP BY ALL
"""

MESSAGE_TERM_COUNTS_SQL = f"""
SELECT term, count(*) AS occurrences, count(DISTINCT (id, part_index)) AS messages,
       count(DISTINCT id) AS conversations
FROM (
  SELECT id, part_index, unnest(regexp_extract_all(lower(text), '[\\pL\\p{{Nd}}]+')) AS term
  FROM ({LATEST_MESSAGES_SQL}) WHERE from_role = 1 AND text IS NOT NULL
)
GROUP BY term
ORDER BY occurrences DESC, term ASC
LIMIT 100
"""

WEEKLY_AGENT_TREND_SQL = f"""
WITH c AS (
  SELECT bot_conversationtranscriptid AS a,
         CAST(date_trunc('week', CAST(conversationstarttime AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS week,
         count(DISTINCT id) AS n
  FROM ({LATEST_SQL}) WHERE conversationstarttime IS NOT NULL GROUP BY ALL
),
s AS (SELECT a, min(week) AS f, max(week) AS l FROM c GROUP BY a),
w AS (SELECT a, CAST(unnest(generate_series(f, l, INTERVAL 7 DAY)) AS DATE) AS week FROM s)
SELECT w.a AS bot_conversationtranscriptid, w.week, coalesce(c.n, 0) AS conversations,
       lag(coalesce(c.n, 0)) OVER (PARTITION BY w.a ORDER BY w.week) AS prev_conversations,
       coalesce(c.n, 0) - lag(coalesce(c.n, 0)) OVER (PARTITION BY w.a ORDER BY w.week) AS change
FROM w LEFT JOIN c ON c.a IS NOT DISTINCT FROM w.a AND c.week = w.week
"""

MESSAGE_TEXT_SEARCH_SQL = f"""
SELECT id, part_index, "from", from_role, conversation_part_starttime, text
FROM ({DEDUP_SQL}) WHERE contains(lower(text), 'password')
"""

NEWEST_MESSAGES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY conversation_part_starttime DESC NULLS LAST, id, part_index) AS INTEGER)
           AS rank, id, part_index, conversation_part_starttime, "from", text
FROM ({DEDUP_SQL})
ORDER BY rank LIMIT 50
"""

DUPLICATE_TRANSCRIPT_EXPORTS_SQL = """
SELECT id, count(*) AS copies, count(DISTINCT _batch_id) AS batches,
       count(DISTINCT content) + max(CASE WHEN content IS NULL THEN 1 ELSE 0 END) AS distinct_contents,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM conversationtranscript c2 WHERE c2.id = c.id))
           AS exact_repeats,
       min(_batch_id) AS first_batch, max(_batch_id) AS last_batch
FROM conversationtranscript c
GROUP BY id HAVING count(*) > 1
"""

USER_NAME_HISTORY_SQL = """
SELECT id, fullname, valid_from_batch,
       lead(valid_from_batch) OVER w - 1 AS valid_to_batch,
       lead(valid_from_batch) OVER w IS NULL AS is_current
FROM (
  SELECT id, fullname, _batch_id AS valid_from_batch FROM (
    SELECT *, lag(fullname) OVER (PARTITION BY id ORDER BY _batch_id, fullname) AS prev,
           row_number() OVER (PARTITION BY id ORDER BY _batch_id, fullname) AS rn
    FROM systemuser
  ) WHERE rn = 1 OR prev IS DISTINCT FROM fullname
)
WINDOW w AS (PARTITION BY id ORDER BY valid_from_batch, fullname)
"""

AGENT_DRILL_THROUGH_SQL = f"""
WITH top AS (
  SELECT bot_conversationtranscriptid AS a FROM conversationtranscript
  GROUP BY 1 ORDER BY count(*) DESC, a ASC NULLS LAST LIMIT 1
)
SELECT id, min(conversation_starttime) AS conversation_starttime,
       min(conversation_part_starttime) AS first_message_at, max(conversation_part_starttime) AS last_message_at,
       count(*) AS messages, count(*) FILTER (WHERE from_role = 1) AS user_messages,
       min(userfullname) AS user_name
FROM ({GOLD_SQL}) g
WHERE g.bot_conversationtranscriptId IS NOT DISTINCT FROM (SELECT a FROM top)
GROUP BY id
"""

CONVERSATION_DETAIL_SQL = f"""
WITH g AS ({GOLD_SQL}),
top AS (SELECT id FROM g GROUP BY id ORDER BY count(*) DESC, id ASC LIMIT 1)
SELECT CAST(row_number() OVER (ORDER BY conversation_part_starttime ASC NULLS LAST, part_index ASC,
                                        "from" ASC NULLS FIRST, text ASC NULLS FIRST) AS INTEGER) AS seq,
       conversation_part_starttime, "from", from_icon, text, part_index
FROM g WHERE id = (SELECT id FROM top)
"""

NEWEST_TRANSCRIPTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY start DESC NULLS LAST, id ASC) AS INTEGER) AS rank, id, start, agent
FROM (
  SELECT id, max(conversationstarttime) AS start,
         first(bot_conversationtranscriptidname ORDER BY _batch_id DESC, bot_conversationtranscriptidname ASC NULLS LAST)
             AS agent
  FROM conversationtranscript GROUP BY id
)
ORDER BY rank LIMIT 100
"""

LATEST_INGESTED_ROWS_SQL = """
SELECT entity, CAST(rk AS INTEGER) AS rank, id, _ingested_at, _source_file FROM (
  SELECT *, row_number() OVER (PARTITION BY entity ORDER BY _ingested_at DESC, id ASC, _source_file ASC) AS rk
  FROM (SELECT 'conversationtranscript' AS entity, id, _ingested_at, _source_file FROM conversationtranscript
        UNION ALL SELECT 'systemuser', id, _ingested_at, _source_file FROM systemuser)
) WHERE rk <= 10
"""

USER_CONVERSATION_HISTORY_SQL = f"""
WITH p AS (
  SELECT userid, id, count(*) AS user_messages FROM ({DEDUP_SQL})
  WHERE from_role = 1 AND userid IS NOT NULL GROUP BY ALL
),
l AS (
  SELECT id, bot_conversationtranscriptidname AS agent,
         (conversationstarttime AT TIME ZONE 'UTC') - INTERVAL 4 HOUR AS conversation_starttime
  FROM ({LATEST_SQL})
)
SELECT p.userid, p.id,
       CAST(row_number() OVER (PARTITION BY p.userid ORDER BY l.conversation_starttime ASC NULLS LAST, p.id)
            AS INTEGER) AS conversation_no,
       l.agent, l.conversation_starttime, p.user_messages
FROM p LEFT JOIN l ON l.id = p.id
"""

CURRENT_DIRECTORY_SQL = """
SELECT id, azureactivedirectoryobjectid, fullname, internalemailaddress, isdisabled, title, versionnumber, _batch_id
FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY _batch_id DESC, versionnumber DESC NULLS LAST) AS rn
  FROM systemuser
) WHERE rn = 1
"""

TOP_USERS_BY_MESSAGES_SQL = f"""
WITH per AS (
  SELECT userid, count(*) AS messages, count(DISTINCT id) AS conversations,
         count(DISTINCT bot_conversationtranscriptId) AS agents
  FROM ({DEDUP_SQL}) WHERE from_role = 1 AND userid IS NOT NULL GROUP BY userid
),
top AS (SELECT *, row_number() OVER (ORDER BY messages DESC, userid ASC) AS rk FROM per QUALIFY rk <= 20)
SELECT CAST(top.rk AS INTEGER) AS rank, top.userid, d.fullname AS userfullname, top.messages,
       top.conversations, top.agents
FROM top LEFT JOIN ({CURRENT_DIRECTORY_SQL}) d ON d.id = top.userid
"""

USER_SESSIONS_SQL = f"""
SELECT userid, CAST(session_no AS INTEGER) AS session_no, min(ts) AS session_start, max(ts) AS session_end,
       count(*) AS messages, count(DISTINCT id) AS conversations, count(DISTINCT agent) AS agents
FROM (
  SELECT *, sum(CASE WHEN gap IS NULL OR gap > 1800 THEN 1 ELSE 0 END)
              OVER (PARTITION BY userid ORDER BY ts, id, part_index ROWS UNBOUNDED PRECEDING) AS session_no
  FROM (
    SELECT userid, id, part_index, bot_conversationtranscriptId AS agent, conversation_part_starttime AS ts,
           epoch(conversation_part_starttime)
             - lag(epoch(conversation_part_starttime)) OVER (PARTITION BY userid ORDER BY conversation_part_starttime,
                                                                                  id, part_index) AS gap
    FROM ({DEDUP_SQL})
    WHERE from_role = 1 AND userid IS NOT NULL AND conversation_part_starttime IS NOT NULL
  )
)
GROUP BY userid, session_no
"""
