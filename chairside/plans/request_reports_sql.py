"""Reference SQL (DuckDB dialect) for the request-log reports, used by tests.

Each statement runs over views named after the input tables and states what
the job of the same name in request_reports returns.
"""

from chairside.operators.validate import VALIDATED_REQUESTS_SQL

_DISTINCT = "SELECT * FROM booking_requests QUALIFY row_number() OVER (PARTITION BY seq) = 1"

REQUEST_REJECTION_SUMMARY_SQL = f"""
SELECT op, status, count(*) AS requests FROM ({VALIDATED_REQUESTS_SQL}) GROUP BY op, status
"""

PATIENT_REQUEST_ACTIVITY_SQL = f"""
SELECT id_number, count(*) AS requests,
       count(*) FILTER (WHERE op IN ('by_doctor', 'by_specialization')) AS lookups,
       count(*) FILTER (WHERE op = 'book') AS books,
       count(*) FILTER (WHERE op = 'cancel') AS cancels,
       count(*) FILTER (WHERE op = 'reschedule') AS reschedules,
       count(*) FILTER (WHERE status <> 'valid') AS invalid
FROM ({VALIDATED_REQUESTS_SQL}) WHERE id_number IS NOT NULL GROUP BY id_number
"""

HOURLY_REQUEST_VOLUME_SQL = f"""
SELECT date_trunc('hour', received_at) AS hour, op, count(*) AS requests
FROM ({_DISTINCT}) GROUP BY ALL
"""

REPEATED_REQUEST_DELIVERIES_SQL = """
SELECT seq, any_value(op) AS op, count(*) AS copies FROM booking_requests
GROUP BY seq HAVING count(*) >= 2
"""

OUT_OF_ORDER_REQUESTS_SQL = f"""
SELECT seq, received_at,
       CAST(floor(date_diff('microsecond', received_at, prior_max) / 1e6) AS BIGINT) AS lag_seconds
FROM (SELECT seq, received_at,
             max(received_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS prior_max
      FROM ({_DISTINCT}))
WHERE date_diff('microsecond', received_at, prior_max) > 3600 * 1e6
"""

PATIENT_REQUEST_SESSIONS_SQL = f"""
WITH r AS (SELECT seq, received_at, op, id_number FROM ({_DISTINCT}) WHERE id_number IS NOT NULL),
g AS (SELECT *, lag(received_at) OVER (PARTITION BY id_number ORDER BY received_at, seq) AS prev
      FROM r),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR date_diff('microsecond', prev, received_at) > 1800 * 1e6
                         THEN 1 ELSE 0 END)
                  OVER (PARTITION BY id_number ORDER BY received_at, seq) AS sid FROM g)
SELECT id_number, min(received_at) AS session_start, max(received_at) AS session_end,
       count(*) AS requests, list_sort(list_distinct(list(op))) AS ops
FROM s GROUP BY id_number, sid
"""

SPECIALIZATION_DEMAND_BY_WEEKDAY_SQL = f"""
SELECT specialization, CAST(isodow(d) AS INTEGER) AS weekday, count(*) AS requests
FROM (SELECT specialization, try_strptime(slot, '%d-%m-%Y') AS d
      FROM ({VALIDATED_REQUESTS_SQL})
      WHERE op = 'by_specialization' AND status = 'valid')
WHERE d IS NOT NULL GROUP BY ALL
"""

CLEAN_REQUEST_LOG_SQL = f"""
SELECT seq, received_at, CAST(received_at AS DATE) AS received_date, op, doctor_name,
       specialization, slot, new_slot, id_number FROM ({_DISTINCT})
"""
