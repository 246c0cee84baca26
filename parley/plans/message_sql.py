"""DuckDB statements of what the message-pipeline jobs return.

They run over the tables registered as views under their names and state each result
independently of the Spark code (DuckDB's own JSON functions, joins and windows), so tests
can compare the jobs with them. ``MESSAGES_SQL`` is the shared message extraction with the
-4 hour shift; ``GOLD_SQL`` adds the sender lookup.
"""

from __future__ import annotations


def documents_sql(source: str = "conversationtranscript") -> str:
    """Transcript rows of ``source`` (a table or a parenthesised query) with the unwrapped document."""
    return f"""
SELECT t.*,
       CASE WHEN length(content) >= 2 AND starts_with(content, '"') AND ends_with(content, '"')
            THEN replace(content[2:length(content) - 1], '""', '"') ELSE content END AS document,
       coalesce(length(content) >= 2 AND starts_with(content, '"') AND ends_with(content, '"'), false)
           AS was_wrapped
FROM {source} t
"""


def valid_documents_sql(source: str = "conversationtranscript") -> str:
    """Documents that parse, NULL otherwise: JSON functions are only applied to valid text."""
    return f"""
SELECT *, CASE WHEN json_valid(document) THEN document END AS valid_document
FROM ({documents_sql(source)})
"""


def parts_sql(source: str = "conversationtranscript") -> str:
    """One row per activity element ``el`` with its ``part_index``."""
    return f"""
SELECT d.*,
       unnest(range(CAST(json_array_length(d.valid_document, '$.activities') AS BIGINT))) AS part_index,
       unnest(json_extract(d.valid_document, '$.activities[*]')) AS el
FROM ({valid_documents_sql(source)}) d
WHERE json_type(d.valid_document) = 'OBJECT' AND json_type(d.valid_document, '$.activities') = 'ARRAY'
"""


def messages_sql(source: str = "conversationtranscript") -> str:
    """Chat messages of ``source`` with the gold message columns, shifted by -4 hours."""
    return f"""
SELECT *,
       CASE WHEN conversation_part_timestamp IS NOT NULL
                 AND trunc(conversation_part_timestamp) BETWEEN -62135596800 + 14400 AND 253402300799
            THEN make_timestamp(CAST(trunc(conversation_part_timestamp) AS BIGINT) * 1000000) - INTERVAL 4 HOUR
       END AS conversation_part_starttime
FROM (
  SELECT id, _batch_id, versionnumber, _ingested_at,
         (conversationstarttime AT TIME ZONE 'UTC') - INTERVAL 4 HOUR AS conversation_starttime,
         CAST(conversationstarttime AT TIME ZONE 'UTC' AS DATE) AS conversation_startdate,
         bot_conversationtranscriptidname,
         bot_conversationtranscriptid AS bot_conversationtranscriptId,
         json_extract_string(el, '$.channelId') AS channelId,
         json_extract_string(el, '$.text') AS text,
         CASE WHEN json_type(el, '$.timestamp') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                   THEN CAST(json_extract_string(el, '$.timestamp') AS DOUBLE)
              WHEN json_type(el, '$.timestamp') = 'VARCHAR'
                   AND regexp_matches(json_extract_string(el, '$.timestamp'),
                                      '^\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*$')
                   THEN CAST(trim(json_extract_string(el, '$.timestamp')) AS DOUBLE)
         END AS conversation_part_timestamp,
         json_extract_string(el, '$.from.aadObjectId') AS from_aadObjectId,
         json_extract_string(el, '$.from.id') AS from_id,
         CASE WHEN json_type(el, '$.from.role') IN ('BIGINT', 'UBIGINT')
              THEN CAST(json_extract_string(el, '$.from.role') AS BIGINT) END AS from_role,
         CAST(part_index AS INTEGER) AS part_index
  FROM ({parts_sql(source)})
  WHERE json_extract_string(el, '$.type') = 'message' AND json_type(el, '$.type') = 'VARCHAR'
)
"""


DOCUMENTS_SQL = documents_sql()
VALID_DOCUMENTS_SQL = valid_documents_sql()
PARTS_SQL = parts_sql()
MESSAGES_SQL = messages_sql()


def gold_sql(source: str = "conversationtranscript") -> str:
    """Gold rows (plus the transcript row's version columns) of ``source``."""
    return f"""
SELECT m.id, m.conversation_starttime, m.conversation_startdate, m.bot_conversationtranscriptidname,
       m.bot_conversationtranscriptId, m.channelId, m.text, m.conversation_part_timestamp,
       m.from_aadObjectId, m.from_id, m.from_role, m.conversation_part_starttime,
       u.id AS userid, u.azureactivedirectoryobjectid AS userentraid, u.fullname AS userfullname,
       u.internalemailaddress AS useremailaddress,
       CASE m.from_role WHEN 0 THEN m.bot_conversationtranscriptidname WHEN 1 THEN u.fullname END AS "from",
       CASE m.from_role WHEN 0 THEN '🤖' WHEN 1 THEN '👤' ELSE '' END AS from_icon,
       m.part_index, m._batch_id, m.versionnumber, m._ingested_at
FROM ({messages_sql(source)}) m
LEFT JOIN systemuser u
  ON u.azureactivedirectoryobjectid IS NOT NULL AND u.azureactivedirectoryobjectid = m.from_aadObjectId
"""


GOLD_SQL = gold_sql()

GOLD_COLUMNS_SQL = (
    'id, conversation_starttime, conversation_startdate, bot_conversationtranscriptidname, '
    'bot_conversationtranscriptId, channelId, text, conversation_part_timestamp, from_aadObjectId, '
    'from_id, from_role, conversation_part_starttime, userid, userentraid, userfullname, '
    'useremailaddress, "from", from_icon, part_index'
)

GOLD_ROWS_SQL = f"SELECT {GOLD_COLUMNS_SQL} FROM ({GOLD_SQL})"


def gold_rows_sql(source: str = "conversationtranscript") -> str:
    """The gold columns of ``source``'s messages, resolved against the directory."""
    return f"SELECT {GOLD_COLUMNS_SQL} FROM ({gold_sql(source)})"


# Gold as one load per batch leaves it: each message sees the directory rows up to its own batch.
GOLD_RESTORE_AS_LOADED_SQL = f"""
SELECT m.id, m.conversation_starttime, m.conversation_startdate, m.bot_conversationtranscriptidname,
       m.bot_conversationtranscriptId, m.channelId, m.text, m.conversation_part_timestamp,
       m.from_aadObjectId, m.from_id, m.from_role, m.conversation_part_starttime,
       u.id AS userid, u.azureactivedirectoryobjectid AS userentraid, u.fullname AS userfullname,
       u.internalemailaddress AS useremailaddress,
       CASE m.from_role WHEN 0 THEN m.bot_conversationtranscriptidname WHEN 1 THEN u.fullname END AS "from",
       CASE m.from_role WHEN 0 THEN '🤖' WHEN 1 THEN '👤' ELSE '' END AS from_icon,
       m.part_index, m._batch_id AS loaded_batch
FROM ({MESSAGES_SQL}) m
LEFT JOIN systemuser u ON u.azureactivedirectoryobjectid = m.from_aadObjectId AND u._batch_id <= m._batch_id
"""

CONVERSATION_SUMMARY_FILTERED_SQL = f"""
SELECT conversation_startdate, bot_conversationtranscriptidname, channelId,
       count(DISTINCT id) AS conversations, count(*) AS messages,
       count(*) FILTER (WHERE from_role = 0) AS bot_messages, count(*) FILTER (WHERE from_role = 1) AS user_messages,
       count(DISTINCT from_aadObjectId) AS distinct_users
FROM ({GOLD_SQL})
WHERE conversation_startdate BETWEEN DATE '2026-01-15' AND DATE '2026-03-15' AND channelId = 'msteams'
  AND bot_conversationtranscriptId = (
    SELECT bot_conversationtranscriptid FROM conversationtranscript
    WHERE bot_conversationtranscriptid IS NOT NULL
    GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
GROUP BY 1, 2, 3
"""

ACTIVITY_EXPLODE_SQL = f"""
SELECT id, _batch_id, CAST(part_index AS INTEGER) AS part_index,
       json_extract_string(el, '$.type') AS type, json_extract_string(el, '$.channelId') AS channelId,
       json_extract_string(el, '$.from.id') AS from_id,
       CASE WHEN json_type(el, '$.from.role') IN ('BIGINT', 'UBIGINT')
            THEN CAST(json_extract_string(el, '$.from.role') AS BIGINT) END AS from_role,
       CASE json_type(el, '$.timestamp')
            WHEN 'VARCHAR' THEN json_extract_string(el, '$.timestamp')
            WHEN 'NULL' THEN NULL
            WHEN 'DOUBLE' THEN regexp_replace(regexp_replace(CAST(json_extract(el, '$.timestamp') AS VARCHAR),
                                                             '(\\.[0-9]*?)0+$', '\\1'), '\\.$', '')
            ELSE CAST(json_extract(el, '$.timestamp') AS VARCHAR) END AS timestamp_text
FROM ({PARTS_SQL})
"""

MESSAGE_FILTER_SQL = f"""
SELECT bot_conversationtranscriptid,
       count(*) FILTER (WHERE json_extract_string(el, '$.type') = 'message') AS kept,
       count(*) FILTER (WHERE json_extract_string(el, '$.type') <> 'message') AS dropped_other_type,
       count(*) FILTER (WHERE json_extract_string(el, '$.type') IS NULL) AS dropped_no_type
FROM ({PARTS_SQL})
GROUP BY bot_conversationtranscriptid
"""

CONTENT_QUARANTINE_SQL = f"""
SELECT id, _batch_id, _source_file, reason, was_wrapped, content FROM (
  SELECT *,
         CASE WHEN content IS NULL THEN 'null_content'
              WHEN valid_document IS NULL OR json_type(valid_document) <> 'OBJECT' THEN 'invalid_json'
              WHEN json_type(valid_document, '$.activities') IS DISTINCT FROM 'ARRAY' THEN 'no_activities'
              WHEN json_array_length(valid_document, '$.activities') = 0 THEN 'empty_activities'
              WHEN len(list_filter(json_extract(safe, '$.activities[*].type'),
                                   lambda x: json_type(x) = 'VARCHAR' AND x->>'$' = 'message')) = 0
                   THEN 'no_messages'
         END AS reason
  FROM (
    SELECT *, CASE WHEN json_type(valid_document) = 'OBJECT' AND json_type(valid_document, '$.activities') = 'ARRAY'
                   THEN valid_document ELSE '{{"activities": []}}' END AS safe
    FROM ({VALID_DOCUMENTS_SQL})
  )
) WHERE reason IS NOT NULL
"""

MESSAGE_FIELDS_SQL = f"""
SELECT id, part_index, channelId, text, conversation_part_timestamp, from_aadObjectId, from_id, from_role
FROM ({MESSAGES_SQL})
"""

MESSAGE_TIME_SHIFT_SQL = f"""
SELECT id, part_index, conversation_starttime, conversation_startdate, conversation_part_starttime
FROM ({MESSAGES_SQL})
"""

SENDER_LOOKUP_SQL = f"""
SELECT id, part_index, from_aadObjectId, from_role, userid, userentraid, userfullname, useremailaddress,
       "from", from_icon
FROM ({GOLD_SQL})
"""

CONTENT_UNWRAP_SQL = f"SELECT id, _batch_id, was_wrapped, document FROM ({DOCUMENTS_SQL})"

CONTENT_PARSE_FLATTEN_SQL = f"""
SELECT id, bot_conversationtranscriptid, _batch_id,
       CASE WHEN ok THEN CAST(json_array_length(safe, '$.activities') AS INTEGER) END AS activity_count,
       CASE WHEN ok THEN CAST(len(list_filter(json_extract(safe, '$.activities[*].type'),
                                              lambda x: json_type(x) = 'VARCHAR' AND x->>'$' = 'message'))
                              AS INTEGER) END AS message_count
FROM (
  SELECT *, CASE WHEN ok THEN valid_document ELSE '{{"activities": []}}' END AS safe
  FROM (
    SELECT *, coalesce(json_type(valid_document) = 'OBJECT'
                       AND json_type(valid_document, '$.activities') = 'ARRAY', false) AS ok
    FROM ({VALID_DOCUMENTS_SQL})
  )
)
"""

TRANSCRIPT_HEADERS_SQL = """
SELECT id, conversationstarttime AS conversation_starttime,
       CAST(conversationstarttime AT TIME ZONE 'UTC' AS DATE) AS conversation_startdate,
       bot_conversationtranscriptidname, bot_conversationtranscriptid, content
FROM conversationtranscript
"""

USER_DIMENSION_SQL = """
SELECT id AS userid, azureactivedirectoryobjectid AS userentraid, fullname AS userfullname,
       internalemailaddress AS useremailaddress
FROM systemuser WHERE azureactivedirectoryobjectid IS NOT NULL
"""

GOLD_MESSAGE_DEDUP_SQL = f"""
SELECT id, part_index, bot_conversationtranscriptId, bot_conversationtranscriptidname, conversation_startdate,
       conversation_part_starttime, channelId, text, from_role, userid, "from", from_icon, copies
FROM (
  SELECT *, count(*) OVER (PARTITION BY id, part_index) AS copies,
         row_number() OVER (PARTITION BY id, part_index
                            ORDER BY _batch_id DESC, userid ASC NULLS LAST, userfullname ASC NULLS LAST,
                                     versionnumber DESC NULLS LAST, _ingested_at DESC) AS rn
  FROM ({GOLD_SQL})
) WHERE rn = 1
"""

CONVERSATION_SUMMARY_SQL = f"""
SELECT conversation_startdate, bot_conversationtranscriptidname, channelId,
       count(DISTINCT id) AS conversations, count(*) AS messages,
       count(*) FILTER (WHERE from_role = 0) AS bot_messages,
       count(*) FILTER (WHERE from_role = 1) AS user_messages,
       count(DISTINCT from_aadObjectId) AS distinct_users
FROM ({GOLD_SQL})
WHERE conversation_startdate BETWEEN DATE '2026-01-15' AND DATE '2026-03-15'
GROUP BY ALL
"""

BAD_PART_TIMESTAMPS_SQL = f"""
SELECT bot_conversationtranscriptid, reason, count(*) AS messages FROM (
  SELECT bot_conversationtranscriptid,
         CASE WHEN json_type(el, '$.timestamp') IS NULL OR json_type(el, '$.timestamp') = 'NULL' THEN 'missing'
              WHEN NOT (json_type(el, '$.timestamp') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                        OR regexp_matches(json_extract_string(el, '$.timestamp'),
                                          '^\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*$'))
                   THEN 'not_numeric'
              WHEN NOT (CAST(trim(json_extract_string(el, '$.timestamp')) AS DOUBLE) > -62135596801
                        AND CAST(trim(json_extract_string(el, '$.timestamp')) AS DOUBLE) < 253402300800)
                   THEN 'out_of_range'
         END AS reason
  FROM ({PARTS_SQL})
  WHERE json_extract_string(el, '$.type') = 'message' AND json_type(el, '$.type') = 'VARCHAR'
) WHERE reason IS NOT NULL
GROUP BY ALL
"""

START_DATE_MISMATCH_SQL = """
SELECT id, CAST(s AT TIME ZONE 'UTC' AS DATE) AS conversation_startdate,
       CAST((s AT TIME ZONE 'UTC') - INTERVAL 4 HOUR AS DATE) AS shifted_date
FROM (SELECT id, min(conversationstarttime) AS s FROM conversationtranscript
      WHERE conversationstarttime IS NOT NULL GROUP BY id)
WHERE CAST(s AT TIME ZONE 'UTC' AS DATE) <> CAST((s AT TIME ZONE 'UTC') - INTERVAL 4 HOUR AS DATE)
"""

_LOWER_ASCII = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

UNRESOLVED_SENDERS_SQL = f"""
SELECT m.from_aadObjectId, count(*) AS messages, count(DISTINCT m.id) AS conversations,
       bool_or({_LOWER_ASCII.format('m.from_aadObjectId')} IN (
         SELECT {_LOWER_ASCII.format('azureactivedirectoryobjectid')} FROM systemuser WHERE azureactivedirectoryobjectid IS NOT NULL)) AS case_only_match,
       max(m.conversation_part_starttime) AS last_seen
FROM ({MESSAGES_SQL}) m
WHERE m.from_role = 1 AND m.from_aadObjectId IS NOT NULL
  AND m.from_aadObjectId NOT IN (SELECT azureactivedirectoryobjectid FROM systemuser
                                 WHERE azureactivedirectoryobjectid IS NOT NULL)
GROUP BY m.from_aadObjectId
"""

GOLD_SENDER_REFRESH_SQL = f"""
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY _batch_id DESC, versionnumber DESC NULLS LAST) AS rn
    FROM systemuser
  ) WHERE rn = 1 AND azureactivedirectoryobjectid IS NOT NULL
),
dir AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY azureactivedirectoryobjectid
                                 ORDER BY _batch_id DESC, versionnumber DESC NULLS LAST, id DESC) AS rk
    FROM cur
  ) WHERE rk = 1
)
SELECT m.id, m.part_index, m.conversation_part_starttime, m.from_role, m.from_aadObjectId,
       d.id AS userid, d.fullname AS userfullname, d.internalemailaddress AS useremailaddress,
       CASE m.from_role WHEN 0 THEN m.bot_conversationtranscriptidname WHEN 1 THEN d.fullname END AS "from",
       CASE m.from_role WHEN 0 THEN '🤖' WHEN 1 THEN '👤' ELSE '' END AS from_icon
FROM ({MESSAGES_SQL}) m LEFT JOIN dir d ON d.azureactivedirectoryobjectid = m.from_aadObjectId
"""

CONTENT_FIELD_PATHS_SQL = f"""
WITH RECURSIVE docs AS (
  SELECT row_number() OVER () AS doc_id, CAST(valid_document AS JSON) AS v
  FROM ({VALID_DOCUMENTS_SQL}) WHERE json_type(valid_document) = 'OBJECT'
),
walk(doc_id, path, v) AS (
  SELECT doc_id, '' AS path, v FROM docs
  UNION ALL
  SELECT doc_id, c.path, c.v FROM (
    SELECT doc_id, unnest(CASE json_type(v)
        WHEN 'OBJECT' THEN list_transform(json_keys(v), lambda k: {{'path': CASE WHEN path = '' THEN k ELSE path || '.' || k END,
                                                                    'v': json_extract(v, '$."' || k || '"')}})
        WHEN 'ARRAY' THEN list_transform(json_extract(v, '$[*]'), lambda e: {{'path': path || '[]', 'v': e}})
        END) AS c
    FROM walk WHERE json_type(v) IN ('OBJECT', 'ARRAY')
  )
)
SELECT path, count(DISTINCT doc_id) AS documents, count(*) AS occurrences,
       list_sort(list_distinct(list(kind))) AS kinds
FROM (
  SELECT doc_id, path,
         CASE json_type(v) WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
                           WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS kind
  FROM walk WHERE path <> ''
)
GROUP BY path
"""
