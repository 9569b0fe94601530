"""Reference SQL (DuckDB dialect) for the transcript and envelope jobs, used by tests.

Each statement runs over views named after the input tables and states what
the job of the same name in chat returns.
"""

_WS = (r"\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
       r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}")

_MESSAGES = ("SELECT * FROM chat_messages "
             "QUALIFY row_number() OVER (PARTITION BY conv_id, turn) = 1")

LABEL_CONVERSATION_ROUTES_SQL = f"""
WITH x AS (
  SELECT conv_id, turn, name, lower(coalesce(content, '')) AS l,
         lower(coalesce(first_value(content) OVER (PARTITION BY conv_id ORDER BY turn
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING), '')) AS f,
         CAST(sum(CASE WHEN name = 'information_node' THEN 1 ELSE 0 END)
              OVER (PARTITION BY conv_id ORDER BY turn
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS info_calls,
         CAST(sum(CASE WHEN name = 'booking_node' THEN 1 ELSE 0 END)
              OVER (PARTITION BY conv_id ORDER BY turn
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS booking_calls
  FROM ({_MESSAGES})),
r AS (
  SELECT *, CAST(CASE
    WHEN info_calls + booking_calls >= 6 THEN 1
    WHEN name = 'information_node' AND (contains(l, 'available') OR contains(l, 'slot'))
         AND NOT (contains(l, 'no available') OR contains(l, 'not available')) THEN 2
    WHEN name = 'information_node'
         AND (contains(l, 'no available') OR contains(l, 'not available')) THEN 3
    WHEN name = 'information_node' AND contains(f, 'check') AND contains(f, 'book')
         AND booking_calls = 0 THEN 4
    WHEN name = 'information_node' THEN 5
    WHEN name = 'booking_node' THEN 6
    WHEN info_calls = 0 AND booking_calls = 0 AND (contains(f, 'check') OR contains(f, 'available'))
      THEN 7
    WHEN info_calls = 0 AND booking_calls = 0 AND (contains(f, 'book') OR contains(f, 'appointment'))
      THEN 8
    WHEN info_calls = 0 AND booking_calls = 0 THEN 9
    ELSE 10 END AS INTEGER) AS rule
  FROM x)
SELECT conv_id, turn, info_calls, booking_calls,
       CASE WHEN rule IN (2, 4, 8) THEN 'booking_node' WHEN rule = 7 THEN 'information_node'
            ELSE 'FINISH' END AS next_node, rule
FROM r
"""

_TIME = f"'(?i)([0-9]{{1,2}}):([0-9]{{2}})[{_WS}]*(AM|PM)'"

EXTRACT_BOOKING_DETAILS_SQL = f"""
WITH src AS (
  SELECT conv_id, coalesce(arg_max(coalesce(content, ''), turn)
                           FILTER (WHERE name = 'information_node'), '') AS s
  FROM ({_MESSAGES}) GROUP BY conv_id),
f AS (
  SELECT conv_id,
         lower(regexp_replace(regexp_extract(s, 'Dr\\.[{_WS}]+([A-Za-z{_WS}]+)', 1),
                              '^[{_WS}]+|[{_WS}]+$', '', 'g')) AS doctor_name,
         regexp_extract(s, '([0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}})', 1) AS date,
         regexp_extract(s, {_TIME}, 1) AS h, regexp_extract(s, {_TIME}, 2) AS m,
         upper(regexp_extract(s, {_TIME}, 3)) AS p
  FROM src),
t AS (
  SELECT *, CASE WHEN h = '' THEN NULL
                 WHEN p = 'PM' AND CAST(h AS INTEGER) <> 12 THEN CAST(h AS INTEGER) + 12
                 WHEN p = 'AM' AND CAST(h AS INTEGER) = 12 THEN 0
                 ELSE CAST(h AS INTEGER) END AS h24
  FROM f)
SELECT conv_id, doctor_name, date,
       CASE WHEN h = '' THEN '' ELSE
            CASE WHEN h24 < 10 THEN '0' ELSE '' END || CAST(h24 AS VARCHAR) || ':' || m END
         AS time,
       doctor_name <> '' AND date <> '' AND h <> '' AS complete
FROM t
"""

DECISIONS_WITHOUT_MESSAGE_SQL = """
SELECT d.conv_id, d.turn, d.next_node FROM route_decisions d
WHERE NOT EXISTS (SELECT 1 FROM chat_messages m WHERE m.conv_id = d.conv_id AND m.turn = d.turn)
"""

REPEATED_ENVELOPE_BODIES_SQL = """
SELECT min(envelope_id) AS first_envelope_id, count(*) AS copies,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM chat_envelopes WHERE body IS NOT NULL GROUP BY body HAVING count(*) >= 2
"""

CONVERSATION_SUMMARY_SQL = f"""
WITH m AS ({_MESSAGES}), l AS ({LABEL_CONVERSATION_ROUTES_SQL})
SELECT conv_id, arg_min(id_number, turn) AS id_number, count(*) AS messages,
       count(*) FILTER (WHERE name IS NULL) AS user_messages,
       count(*) FILTER (WHERE name = 'information_node') AS info_replies,
       count(*) FILTER (WHERE name = 'booking_node') AS booking_replies,
       max(turn) AS last_turn,
       count(*) FILTER (WHERE name IN ('information_node', 'booking_node')) >= 6 AS capped,
       (SELECT arg_max(next_node, turn) FROM l WHERE l.conv_id = m.conv_id) AS final_next
FROM m GROUP BY conv_id
"""

COMPACT_TRANSCRIPT_TURNS_SQL = f"""
SELECT conv_id, turn, row_number() OVER (PARTITION BY conv_id ORDER BY turn) - 1 AS new_turn,
       id_number, name, content, sent_at
FROM ({_MESSAGES})
"""

ROUTER_RULE_AGREEMENT_SQL = f"""
WITH l AS ({LABEL_CONVERSATION_ROUTES_SQL}),
d AS (SELECT * FROM route_decisions QUALIFY row_number() OVER (PARTITION BY conv_id, turn) = 1)
SELECT rule, count(*) AS decisions, count(*) FILTER (WHERE l.next_node = d.next_node) AS agree,
       CAST(count(*) FILTER (WHERE l.next_node = d.next_node) AS DOUBLE) / count(*) AS agreement
FROM l JOIN d USING (conv_id, turn) GROUP BY rule
"""

TRANSCRIPT_GAPS_AND_REPEATS_SQL = """
SELECT conv_id, max(turn) + 1 - count(DISTINCT turn) AS missing_turns,
       count(*) - count(DISTINCT turn) AS repeated_rows,
       NOT coalesce(bool_or(turn = 0), false) AS no_opening
FROM chat_messages GROUP BY conv_id
HAVING max(turn) + 1 - count(DISTINCT turn) > 0 OR count(*) - count(DISTINCT turn) > 0
       OR NOT coalesce(bool_or(turn = 0), false)
"""

DOCTOR_MENTIONS_SQL = f"""
WITH m AS ({_MESSAGES}),
n AS (SELECT conv_id, lower(regexp_replace(x, '^[{_WS}]+|[{_WS}]+$', '', 'g')) AS doctor_name
      FROM (SELECT conv_id, unnest(regexp_extract_all(content,
                   'Dr\\.[{_WS}]+([A-Za-z{_WS}]+)', 1)) AS x
            FROM m WHERE name = 'information_node' AND content IS NOT NULL))
SELECT doctor_name, count(*) AS mentions, count(DISTINCT conv_id) AS conversations
FROM n WHERE doctor_name <> '' GROUP BY doctor_name
"""

INVALID_EXTRACTED_TIMES_SQL = f"""
SELECT conv_id, doctor_name, date, time, time_ok, date_ok FROM (
  SELECT *, coalesce(TRY_CAST(split_part(time, ':', 1) AS INTEGER) <= 23
                     AND TRY_CAST(split_part(time, ':', 2) AS INTEGER) <= 59, false) AS time_ok,
            try_strptime(date, '%d-%m-%Y') IS NOT NULL AS date_ok
  FROM ({EXTRACT_BOOKING_DETAILS_SQL}) WHERE complete)
WHERE NOT time_ok OR NOT date_ok
"""

INGEST_CHAT_ENVELOPES_SQL = r"""
WITH e AS (
  SELECT envelope_id, body,
         json_valid(body) AS ok,
         CASE WHEN json_valid(body) THEN json_type(body) END AS kind,
         CASE WHEN json_valid(body) THEN json_type(body, '$.id_number') END AS id_kind,
         CASE WHEN json_valid(body) THEN json_extract_string(body, '$.id_number') END AS id_text,
         CASE WHEN json_valid(body) THEN json_type(body, '$.messages') END AS msg_kind,
         CASE WHEN json_valid(body) THEN json_extract_string(body, '$.messages') END AS msg
  FROM chat_envelopes),
i AS (
  SELECT *, CASE
      WHEN id_kind IN ('BIGINT', 'UBIGINT', 'INTEGER') THEN TRY_CAST(id_text AS BIGINT)
      WHEN id_kind = 'VARCHAR' AND regexp_full_match(id_text, '[+-]?[0-9]+')
        THEN TRY_CAST(id_text AS BIGINT)
      WHEN id_kind IN ('DOUBLE', 'HUGEINT', 'UHUGEINT')
           AND TRY_CAST(id_text AS DOUBLE) = floor(TRY_CAST(id_text AS DOUBLE))
        THEN TRY_CAST(TRY_CAST(id_text AS DOUBLE) AS BIGINT)
    END AS id_value
  FROM e),
s AS (
  SELECT *, CASE WHEN body IS NULL THEN 'no_body'
                 WHEN NOT ok OR kind <> 'OBJECT' THEN 'bad_json'
                 WHEN id_value IS NULL THEN 'bad_id'
                 WHEN msg_kind IS NULL OR msg_kind <> 'VARCHAR' THEN 'bad_messages'
                 ELSE 'accepted' END AS status
  FROM i)
SELECT envelope_id, status,
       CASE WHEN status = 'accepted' THEN id_value END AS id_number,
       CASE WHEN status = 'accepted' THEN msg END AS content,
       CASE WHEN status = 'accepted' THEN CAST(0 AS BIGINT) END AS turn,
       CAST(NULL AS VARCHAR) AS name
FROM s
"""

ENVELOPE_REJECTS_SUMMARY_SQL = f"""
SELECT status, count(*) AS envelopes, CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share
FROM ({INGEST_CHAT_ENVELOPES_SQL}) GROUP BY status
"""

ENVELOPES_WITHOUT_TRANSCRIPT_SQL = f"""
WITH p AS (SELECT envelope_id AS id, status FROM ({INGEST_CHAT_ENVELOPES_SQL})),
c AS (SELECT DISTINCT conv_id AS id FROM chat_messages)
SELECT id, CASE WHEN p.status IS NULL THEN 'no_envelope'
                WHEN p.status = 'accepted' AND c.id IS NULL THEN 'no_transcript'
                ELSE 'rejected_envelope' END AS problem
FROM p FULL JOIN c USING (id)
WHERE p.status IS NULL OR (p.status = 'accepted' AND c.id IS NULL)
      OR (p.status <> 'accepted' AND c.id IS NOT NULL)
"""
