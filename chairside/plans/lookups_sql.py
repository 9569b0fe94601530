"""Reference SQL (DuckDB dialect) for the availability lookups, used by tests.

Each statement runs over views named after the input tables and states what
the job of the same name in lookups returns.
"""

from chairside.operators.validate import VALIDATED_REQUESTS_SQL
from chairside.plans.slot_reports_sql import _D, SLOTS_SQL

# Upper-case the first letter of each space-separated word, lower-case the rest.
_TITLE = ("array_to_string(list_transform(string_split({0}, ' '), "
          "lambda w: upper(w[1:1]) || lower(w[2:])), ' ')")
_NL = "chr(10)"

DOCTOR_DAY_STATUS_SQL = f"""
SELECT doctor_name, date_only AS date,
       CASE WHEN bool_or(coalesce(is_available, false) AND time_only IS NULL) THEN 'error'
            WHEN bool_or(coalesce(is_available, false)) THEN 'available'
            ELSE 'fully_booked' END AS status,
       CASE WHEN NOT bool_or(coalesce(is_available, false) AND time_only IS NULL)
                 AND bool_or(coalesce(is_available, false))
            THEN list(time_only ORDER BY slot_seq) FILTER (WHERE is_available) END AS times
FROM ({SLOTS_SQL}) GROUP BY doctor_name, date_only
"""

ANSWER_DOCTOR_AVAILABILITY_SQL = f"""
WITH v AS ({VALIDATED_REQUESTS_SQL}), ds AS ({DOCTOR_DAY_STATUS_SQL}),
a AS (
  SELECT v.seq,
         CASE WHEN v.status <> 'valid' THEN v.status
              ELSE coalesce(ds.status, 'no_schedule') END AS status,
         CASE WHEN v.status = 'valid' THEN v.doctor END AS doctor_name,
         CASE WHEN v.status = 'valid' THEN v.slot END AS date,
         CASE WHEN v.status = 'valid' THEN ds.times END AS times
  FROM v LEFT JOIN ds ON v.status = 'valid' AND ds.doctor_name = v.doctor AND ds.date = v.slot
  WHERE v.op = 'by_doctor')
SELECT *, CASE status
  WHEN 'available' THEN 'Availability for Dr. ' || {_TITLE.format('doctor_name')} || ' on ' || date
       || ':' || {_NL} || 'Available slots: ' || array_to_string(times, ', ')
  WHEN 'fully_booked' THEN 'Dr. ' || {_TITLE.format('doctor_name')} || ' has no available slots on '
       || date || '. All slots are booked.'
  WHEN 'no_schedule' THEN 'Dr. ' || {_TITLE.format('doctor_name')} || ' is not available on '
       || date || '.'
  END AS reply
FROM a
"""

_TWELVE = ("CAST((CAST(split_part({0}, ':', 1) AS BIGINT) + 11) % 12 + 1 AS VARCHAR) || ':' || "
           "CASE WHEN CAST(split_part({0}, ':', 2) AS BIGINT) < 10 THEN '0' ELSE '' END || "
           "CAST(CAST(split_part({0}, ':', 2) AS BIGINT) AS VARCHAR) || "
           "CASE WHEN CAST(split_part({0}, ':', 1) AS BIGINT) < 12 THEN ' AM' ELSE ' PM' END")

SPECIALIZATION_CALENDAR_SQL = f"""
WITH s AS (SELECT * FROM ({SLOTS_SQL}) WHERE specialization IS NOT NULL),
flags AS (
  SELECT specialization, date_only,
         bool_or(coalesce(is_available, false)
                 AND NOT coalesce(regexp_full_match(time_only, '[0-9]{{1,9}}:[0-9]{{1,9}}'), false))
           AS err,
         bool_or(coalesce(is_available, false)) AS any_open
  FROM s GROUP BY ALL),
per_doctor AS (
  SELECT specialization, date_only, doctor_name, list(t ORDER BY slot_seq) AS times
  FROM (SELECT *, CASE WHEN regexp_full_match(time_only, '[0-9]{{1,9}}:[0-9]{{1,9}}')
                       THEN {_TWELVE.format('time_only')} END AS t
        FROM s WHERE is_available AND doctor_name IS NOT NULL)
  GROUP BY ALL),
docs AS (
  SELECT specialization, date_only,
         list(struct_pack(doctor_name := doctor_name, times := times) ORDER BY doctor_name)
           AS doctors
  FROM per_doctor GROUP BY ALL)
SELECT f.specialization, f.date_only AS date,
       CASE WHEN err THEN 'error' WHEN any_open THEN 'available' ELSE 'fully_booked' END
         AS status,
       CASE WHEN NOT err AND any_open THEN coalesce(d.doctors, []) END AS doctors
FROM flags f LEFT JOIN docs d USING (specialization, date_only)
"""

ANSWER_SPECIALIZATION_AVAILABILITY_SQL = f"""
WITH v AS ({VALIDATED_REQUESTS_SQL}), cal AS ({SPECIALIZATION_CALENDAR_SQL})
SELECT v.seq,
       CASE WHEN v.status <> 'valid' THEN v.status
            ELSE coalesce(cal.status, 'no_schedule') END AS status,
       CASE WHEN v.status = 'valid' THEN v.specialization END AS specialization,
       CASE WHEN v.status = 'valid' THEN v.slot END AS date,
       CASE WHEN v.status = 'valid' THEN cal.doctors END AS doctors
FROM v LEFT JOIN cal ON v.status = 'valid' AND cal.specialization = v.specialization
                     AND cal.date = v.slot
WHERE v.op = 'by_specialization'
"""

RENDER_SPECIALIZATION_REPLIES_SQL = f"""
SELECT seq, status, CASE status
  WHEN 'available' THEN 'Available ' || replace(specialization, '_', ' ') || ' appointments on '
       || date || ':' || {_NL} || {_NL} || array_to_string(list_transform(doctors,
          lambda d: 'Dr. ' || {_TITLE.format('d.doctor_name')} || ':' || {_NL}
               || array_to_string(d.times, ', ')), {_NL} || {_NL})
  WHEN 'fully_booked' THEN 'No available slots for ' || replace(specialization, '_', ' ')
       || ' on ' || date || '. All slots are booked.'
  WHEN 'no_schedule' THEN 'No ' || replace(specialization, '_', ' ')
       || ' appointments available on ' || date || '. Please try another date.'
  END AS reply
FROM ({ANSWER_SPECIALIZATION_AVAILABILITY_SQL})
"""

AVAILABILITY_CALENDAR_SQL = SPECIALIZATION_CALENDAR_SQL

SUGGEST_NEXT_OPEN_DATE_SQL = f"""
WITH a AS ({ANSWER_DOCTOR_AVAILABILITY_SQL}),
m AS (SELECT seq, doctor_name, date,
             CASE WHEN regexp_full_match(date, {_D})
                  THEN CAST(try_strptime(date, '%d-%m-%Y') AS DATE) END AS d
      FROM a WHERE status IN ('fully_booked', 'no_schedule')),
o AS (SELECT doctor_name, CAST(try_strptime(date_only, '%d-%m-%Y') AS DATE) AS d,
             count(*) AS open_slots
      FROM ({SLOTS_SQL})
      WHERE is_available AND regexp_full_match(date_only, {_D})
        AND try_strptime(date_only, '%d-%m-%Y') IS NOT NULL
      GROUP BY ALL),
n AS (SELECT m.seq, min(o.d) AS nd FROM m JOIN o ON o.doctor_name = m.doctor_name AND o.d > m.d
      GROUP BY m.seq)
SELECT m.seq, m.doctor_name, m.date, strftime(n.nd, '%d-%m-%Y') AS next_date,
       coalesce(o.open_slots, 0) AS open_slots
FROM m LEFT JOIN n USING (seq) LEFT JOIN o ON o.doctor_name = m.doctor_name AND o.d = n.nd
"""

UNSERVED_DEMAND_SQL = f"""
WITH v AS ({VALIDATED_REQUESTS_SQL}), a AS ({ANSWER_DOCTOR_AVAILABILITY_SQL})
SELECT a.doctor_name, a.date, count(*) FILTER (WHERE a.status = 'fully_booked') AS fully_booked,
       count(*) FILTER (WHERE a.status = 'no_schedule') AS no_schedule,
       count(DISTINCT v.id_number) AS patients
FROM a JOIN v USING (seq) WHERE a.status IN ('fully_booked', 'no_schedule')
GROUP BY a.doctor_name, a.date
"""

LOOKUP_TO_BOOKING_CONVERSION_SQL = f"""
WITH v AS ({VALIDATED_REQUESTS_SQL}),
a AS (SELECT seq, status FROM ({ANSWER_DOCTOR_AVAILABILITY_SQL})
      UNION ALL SELECT seq, status FROM ({ANSWER_SPECIALIZATION_AVAILABILITY_SQL})),
l AS (SELECT a.seq, v.op, v.id_number, v.received_at FROM a JOIN v USING (seq)
      WHERE a.status = 'available' AND v.id_number IS NOT NULL),
b AS (SELECT seq, id_number, received_at FROM v WHERE op = 'book' AND status = 'valid'),
c AS (SELECT l.op, l.seq, bool_or(b.seq IS NOT NULL) AS conv
      FROM l LEFT JOIN b ON b.id_number = l.id_number AND b.seq > l.seq
                        AND b.received_at >= l.received_at
                        AND b.received_at <= l.received_at + INTERVAL 3600 SECOND
      GROUP BY l.op, l.seq)
SELECT op, count(*) AS lookups, count(*) FILTER (WHERE conv) AS converted,
       CAST(count(*) FILTER (WHERE conv) AS DOUBLE) / count(*) AS rate
FROM c GROUP BY op
"""

LOOKUP_STATUSES_SQL = f"""
SELECT seq, 'by_doctor' AS op, status FROM ({ANSWER_DOCTOR_AVAILABILITY_SQL})
UNION ALL
SELECT seq, 'by_specialization' AS op, status FROM ({ANSWER_SPECIALIZATION_AVAILABILITY_SQL})
"""
