"""Reference SQL (DuckDB dialect) for the slot-table reports, used by tests.

Each statement runs over views named after the input tables and states what
the job of the same name in slot_reports (or lookups) returns.
"""

from chairside.operators.validate import VALIDATED_REQUESTS_SQL

# The working slot table: whole-number patient id and the two halves of date_slot.
SLOTS_SQL = """
SELECT slot_seq, date_slot, specialization, doctor_name, is_available, patient_to_attend,
       CASE WHEN d = floor(d) AND abs(d) < 9.2e18 THEN CAST(d AS BIGINT) END AS patient_id,
       split_part(date_slot, ' ', 1) AS date_only, str_split(date_slot, ' ')[2] AS time_only
FROM (SELECT *, TRY_CAST(trim(patient_to_attend) AS DOUBLE) AS d FROM appointment_slots)
"""

_DT = "'[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}'"
_D = "'[0-9]{2}-[0-9]{2}-[0-9]{4}'"

INGEST_SLOT_FILE_SQL = f"""
SELECT slot_seq, date_slot, specialization, doctor_name, is_available, patient_id,
       date_only, time_only FROM ({SLOTS_SQL})
"""

DOCTOR_DAY_UTILIZATION_SQL = f"""
SELECT doctor_name, date_only, count(*) AS slots,
       count(*) FILTER (WHERE is_available) AS open,
       count(*) FILTER (WHERE NOT is_available) AS taken,
       count(*) FILTER (WHERE is_available IS NULL) AS unknown,
       CAST(count(*) FILTER (WHERE NOT is_available) AS DOUBLE) / count(*) AS taken_share
FROM ({SLOTS_SQL}) GROUP BY doctor_name, date_only
"""

SPECIALIZATION_DAY_CAPACITY_SQL = f"""
SELECT specialization, date_only, count(*) AS slots,
       count(*) FILTER (WHERE is_available) AS open_slots,
       count(DISTINCT doctor_name) AS doctors,
       count(DISTINCT doctor_name) FILTER (WHERE is_available) AS doctors_with_open
FROM ({SLOTS_SQL}) WHERE specialization IS NOT NULL GROUP BY specialization, date_only
"""

OPEN_SHARE_BY_TIME_OF_DAY_SQL = f"""
SELECT specialization, substr(date_slot, 12, 5) AS time, count(*) AS slots,
       count(*) FILTER (WHERE is_available) AS open,
       CAST(count(*) FILTER (WHERE is_available) AS DOUBLE) / count(*) AS open_share
FROM appointment_slots
WHERE specialization IS NOT NULL AND regexp_full_match(date_slot, {_DT})
GROUP BY ALL
"""

SLOT_KEY_DUPLICATES_SQL = f"""
SELECT doctor_name, date_slot, count(*) AS copies,
       count(*) FILTER (WHERE is_available) AS open_copies, min(slot_seq) AS first_slot_seq,
       count(DISTINCT coalesce(CAST(is_available AS VARCHAR), '-') || '/'
             || coalesce(CAST(patient_id AS VARCHAR), '-')) > 1 AS conflicting
FROM ({SLOTS_SQL}) GROUP BY doctor_name, date_slot HAVING count(*) >= 2
"""

SLOT_TABLE_QUALITY_REPORT_SQL = f"""
WITH s AS (SELECT x.*, count(*) OVER (PARTITION BY doctor_name, date_slot) AS copies,
                  x.doctor_name IN (SELECT doctor_name FROM doctor_roster) AS known
           FROM ({SLOTS_SQL}) x),
c AS (SELECT
  count(*) FILTER (WHERE NOT contains(date_slot, ' ')) AS no_time,
  count(*) FILTER (WHERE NOT regexp_full_match(date_slot, {_DT})
                   OR try_strptime(date_slot, '%d-%m-%Y %H:%M') IS NULL) AS bad_datetime,
  count(*) FILTER (WHERE NOT coalesce(known, false)) AS unknown_doctor,
  count(*) FILTER (WHERE specialization IS NULL) AS null_specialization,
  count(*) FILTER (WHERE is_available IS NULL) AS null_availability,
  count(*) FILTER (WHERE is_available AND patient_id IS NOT NULL) AS open_with_patient,
  count(*) FILTER (WHERE NOT is_available AND patient_id IS NULL) AS taken_without_patient,
  count(*) FILTER (WHERE patient_to_attend IS NOT NULL AND patient_to_attend <> ''
                   AND patient_id IS NULL) AS unreadable_patient,
  count(*) FILTER (WHERE copies > 1) AS repeated_key
  FROM s)
SELECT rule, rows FROM c UNPIVOT (rows FOR rule IN (no_time, bad_datetime, unknown_doctor,
  null_specialization, null_availability, open_with_patient, taken_without_patient,
  unreadable_patient, repeated_key))
"""

SLOT_ROSTER_MISMATCHES_SQL = """
SELECT slot_seq, doctor_name, specialization,
       CASE WHEN NOT EXISTS (SELECT 1 FROM doctor_roster r WHERE r.doctor_name = s.doctor_name)
            THEN 'unknown_doctor' ELSE 'specialization_mismatch' END AS problem
FROM appointment_slots s
WHERE NOT EXISTS (SELECT 1 FROM doctor_roster r WHERE r.doctor_name = s.doctor_name
                  AND r.specialization = s.specialization)
"""

DOCTOR_SCHEDULE_SPAN_SQL = f"""
WITH per AS (
  SELECT doctor_name, count(*) AS slots, count(*) FILTER (WHERE is_available) AS open,
         count(DISTINCT date_only) AS days,
         min(CASE WHEN regexp_full_match(date_only, {_D})
                  THEN CAST(try_strptime(date_only, '%d-%m-%Y') AS DATE) END) AS first_date,
         max(CASE WHEN regexp_full_match(date_only, {_D})
                  THEN CAST(try_strptime(date_only, '%d-%m-%Y') AS DATE) END) AS last_date
  FROM ({SLOTS_SQL}) GROUP BY doctor_name)
SELECT n.doctor_name, coalesce(slots, 0) AS slots, coalesce(open, 0) AS open,
       coalesce(days, 0) AS days, first_date, last_date
FROM (SELECT DISTINCT doctor_name FROM doctor_roster) n LEFT JOIN per USING (doctor_name)
"""

FIRST_OPEN_SLOT_BY_DOCTOR_SQL = f"""
WITH c AS (
  SELECT doctor_name, date_slot, slot_seq, try_strptime(date_slot, '%d-%m-%Y %H:%M') AS ts
  FROM appointment_slots WHERE is_available AND regexp_full_match(date_slot, {_DT})),
best AS (SELECT doctor_name, arg_min(date_slot, struct_pack(a := ts, b := slot_seq)) AS date_slot,
                arg_min(slot_seq, struct_pack(a := ts, b := slot_seq)) AS slot_seq
         FROM c WHERE ts IS NOT NULL GROUP BY doctor_name)
SELECT n.doctor_name, date_slot, slot_seq
FROM (SELECT DISTINCT doctor_name FROM doctor_roster) n LEFT JOIN best USING (doctor_name)
"""

DOUBLE_BOOKED_PATIENTS_SQL = f"""
SELECT patient_id, date_slot, list_sort(list_distinct(list(doctor_name))) AS doctors,
       count(*) AS rows
FROM ({SLOTS_SQL}) WHERE is_available = false AND patient_id IS NOT NULL
GROUP BY patient_id, date_slot HAVING count(DISTINCT doctor_name) >= 2
"""

CAPACITY_VS_DEMAND_SQL = f"""
WITH supply AS (
  SELECT specialization, date_only AS date, count(*) AS open_slots FROM ({SLOTS_SQL})
  WHERE is_available AND specialization IS NOT NULL GROUP BY ALL),
demand AS (
  SELECT r.specialization, substr(v.slot, 1, 10) AS date, count(*) AS demand
  FROM ({VALIDATED_REQUESTS_SQL}) v
  JOIN (SELECT DISTINCT doctor_name, specialization FROM doctor_roster) r
    ON r.doctor_name = v.doctor_name
  WHERE v.op = 'book' AND v.status = 'valid' GROUP BY ALL)
SELECT specialization, date, coalesce(open_slots, 0) AS open_slots,
       coalesce(demand, 0) AS demand, coalesce(demand, 0) - coalesce(open_slots, 0) AS gap
FROM supply FULL JOIN demand USING (specialization, date)
"""

EXPORT_SLOT_FILE_SQL = f"""
SELECT slot_seq, coalesce(date_slot, '') AS date_slot,
       coalesce(specialization, '') AS specialization, coalesce(doctor_name, '') AS doctor_name,
       CASE WHEN is_available THEN 'True' WHEN NOT is_available THEN 'False' ELSE '' END
         AS is_available,
       coalesce(CAST(patient_id AS VARCHAR) || '.0', '') AS patient_to_attend
FROM ({SLOTS_SQL})
"""
