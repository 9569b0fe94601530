"""Reference SQL (DuckDB dialect) for the order-independent booking jobs, used by tests.

Each statement runs over views named after the input tables and states what
the job of the same name in booking returns.
"""

from chairside.operators.validate import VALIDATED_REQUESTS_SQL
from chairside.plans.slot_reports_sql import SLOTS_SQL

BOOK_REQUESTS_SQL = f"""
WITH v AS ({VALIDATED_REQUESTS_SQL}), b AS (SELECT * FROM v WHERE op = 'book'),
s AS ({SLOTS_SQL}),
k AS (SELECT doctor_name, date_slot, bool_or(coalesce(is_available, false)) AS any_open
      FROM s GROUP BY ALL),
w AS (SELECT doctor_name, slot, min(seq) AS win FROM b WHERE status = 'valid' GROUP BY ALL)
SELECT b.seq, CASE WHEN b.status <> 'valid' THEN b.status
                   WHEN k.any_open IS NULL THEN 'no_slot'
                   WHEN k.any_open AND b.seq = w.win THEN 'booked'
                   ELSE 'already_booked' END AS status
FROM b LEFT JOIN w ON w.doctor_name = b.doctor_name AND w.slot = b.slot
       LEFT JOIN k ON k.doctor_name = b.doctor_name AND k.date_slot = b.slot
"""

CANCEL_REQUESTS_SQL = f"""
WITH v AS ({VALIDATED_REQUESTS_SQL}), c AS (SELECT * FROM v WHERE op = 'cancel'),
s AS ({SLOTS_SQL}),
h AS (SELECT DISTINCT doctor_name, date_slot, patient_id FROM s WHERE patient_id IS NOT NULL),
f AS (SELECT doctor_name, slot, id_number, min(seq) AS first FROM c WHERE status = 'valid'
      GROUP BY ALL)
SELECT c.seq, CASE WHEN c.status <> 'valid' THEN c.status
                   WHEN h.patient_id IS NOT NULL AND c.seq = f.first THEN 'cancelled'
                   ELSE 'not_found' END AS status
FROM c LEFT JOIN f ON f.doctor_name = c.doctor_name AND f.slot = c.slot
                  AND f.id_number = c.id_number
       LEFT JOIN h ON h.doctor_name = c.doctor_name AND h.date_slot = c.slot
                  AND h.patient_id = c.id_number
"""

CHECK_AND_BOOK_BY_SPECIALIZATION_SQL = f"""
WITH v AS ({VALIDATED_REQUESTS_SQL}), r AS (SELECT * FROM v WHERE op = 'by_specialization'),
good AS (SELECT seq, specialization, slot,
                row_number() OVER (PARTITION BY specialization, slot ORDER BY seq) AS n
         FROM r WHERE status = 'valid' AND id_number BETWEEN 1000000 AND 99999999),
s AS ({SLOTS_SQL}),
ok AS (SELECT specialization, date_only, doctor_name, date_slot, min(slot_seq) AS fs
       FROM s WHERE is_available AND doctor_name IS NOT NULL AND specialization IS NOT NULL
       GROUP BY ALL),
okr AS (SELECT *, row_number() OVER (PARTITION BY specialization, date_only
                                     ORDER BY doctor_name, fs) AS n FROM ok),
pres AS (SELECT DISTINCT specialization, date_only FROM s WHERE specialization IS NOT NULL)
SELECT r.seq,
       CASE WHEN r.status <> 'valid' THEN r.status
            WHEN NOT coalesce(r.id_number BETWEEN 1000000 AND 99999999, false) THEN 'invalid_id'
            WHEN okr.date_slot IS NOT NULL THEN 'booked'
            WHEN pres.date_only IS NOT NULL THEN 'fully_booked'
            ELSE 'no_schedule' END AS status,
       okr.doctor_name, okr.date_slot
FROM r LEFT JOIN good USING (seq)
       LEFT JOIN okr ON okr.specialization = good.specialization AND okr.date_only = good.slot
                    AND okr.n = good.n
       LEFT JOIN pres ON pres.specialization = good.specialization AND pres.date_only = good.slot
"""
