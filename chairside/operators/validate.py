"""Argument checks of the five booking functions, over a whole request log.

Each request gets the first failing check, in the order the functions run
them, or 'valid':

    op                  checks, in order
    by_doctor           doctor (lower-cased, stripped) on the roster; slot is a date
    by_specialization   specialization in the domain, exact; slot is a date
    book, cancel        doctor on the roster, exact; slot is a date-time; id
    reschedule          doctor, exact; slot; new_slot; id

A null required field fails its check. An operation not spelled exactly as
one of the five gets 'invalid_op'. Dates are checked for shape only, so
'31-02-2025' is valid and simply matches no slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chairside.functions import text
from chairside.operators.sizing import broadcast_if_small
from chairside.schemas import ALL_OPS

STATUSES = ("valid", "invalid_op", "invalid_doctor", "invalid_specialization",
            "invalid_date", "invalid_id")


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per seq.

    Rows sharing a seq are whole-row copies, so a plain distinct is the same
    as keeping one row per seq; it plans as a hash aggregate with a map-side
    combine, where keeping the first row per key would sort.
    """
    return requests.distinct()


def validate_requests(requests: DataFrame, roster: DataFrame,
                      specialties: DataFrame, match_time: bool = False) -> DataFrame:
    """Add ``status`` and ``doctor`` (the name the request is matched with).

    ``requests`` should already be one row per seq. ``doctor`` is the
    normalized name for by_doctor and the name as given for other operations.
    With ``match_time`` by_specialization requests name a date-time, not a date.
    """
    names = broadcast_if_small(
        roster.select(F.col("doctor_name").alias("_roster_name")).dropDuplicates(), bound=roster)
    codes = broadcast_if_small(
        specialties.select(F.col("specialization").alias("_spec_code")).dropDuplicates(),
        bound=specialties)

    op = F.col("op")
    doctor = F.when(op == "by_doctor", text.normalize_name(F.col("doctor_name"))) \
        .otherwise(F.col("doctor_name"))
    df = (requests.withColumn("doctor", doctor)
          .join(names, F.col("doctor") == F.col("_roster_name"), "left")
          .join(codes, F.col("specialization") == F.col("_spec_code"), "left"))

    doctor_ok = F.col("_roster_name").isNotNull()
    spec_ok = F.col("_spec_code").isNotNull()
    date_ok = text.is_date_text(F.col("slot"))
    slot_ok = text.is_datetime_text(F.col("slot"))
    new_ok = text.is_datetime_text(F.col("new_slot"))
    id_ok = text.is_patient_id(F.col("id_number"))
    change = op.isin("book", "cancel", "reschedule")

    status = (
        F.when(~F.coalesce(op.isin(*ALL_OPS), F.lit(False)), "invalid_op")
        .when((op == "by_doctor") & ~doctor_ok, "invalid_doctor")
        .when((op == "by_doctor") & ~date_ok, "invalid_date")
        .when((op == "by_specialization") & ~spec_ok, "invalid_specialization")
        .when((op == "by_specialization") & ~(slot_ok if match_time else date_ok), "invalid_date")
        .when(change & ~doctor_ok, "invalid_doctor")
        .when(change & ~slot_ok, "invalid_date")
        .when((op == "reschedule") & ~new_ok, "invalid_date")
        .when(change & ~id_ok, "invalid_id")
        .otherwise("valid")
    )
    return df.withColumn("status", status).drop("_roster_name", "_spec_code")


# The same checks in SQL (DuckDB dialect), over a view named booking_requests
# plus doctor_roster and specialties. It states what validate_requests
# returns, for tests; other statements embed it as a common table expression.
_SQL_WS = (r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
           r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")

VALIDATED_REQUESTS_SQL = rf"""
SELECT r.*, CASE
    WHEN r.op IS NULL OR r.op NOT IN ('by_doctor','by_specialization','book','cancel','reschedule')
      THEN 'invalid_op'
    WHEN r.op = 'by_doctor' AND ro.n IS NULL THEN 'invalid_doctor'
    WHEN r.op = 'by_doctor' AND NOT coalesce(regexp_full_match(r.slot, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}'), false)
      THEN 'invalid_date'
    WHEN r.op = 'by_specialization' AND sp.s IS NULL THEN 'invalid_specialization'
    WHEN r.op = 'by_specialization' AND NOT coalesce(regexp_full_match(r.slot, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}'), false)
      THEN 'invalid_date'
    WHEN r.op IN ('by_doctor', 'by_specialization') THEN 'valid'
    WHEN ro.n IS NULL THEN 'invalid_doctor'
    WHEN NOT coalesce(regexp_full_match(r.slot, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}'), false)
      THEN 'invalid_date'
    WHEN r.op = 'reschedule' AND NOT coalesce(regexp_full_match(r.new_slot, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}'), false)
      THEN 'invalid_date'
    WHEN NOT coalesce(r.id_number BETWEEN 1000000 AND 99999999, false) THEN 'invalid_id'
    ELSE 'valid' END AS status
FROM (SELECT *, CASE WHEN op = 'by_doctor'
                     THEN lower(regexp_replace(doctor_name, '^{_SQL_WS}+|{_SQL_WS}+$', '', 'g'))
                     ELSE doctor_name END AS doctor
      FROM (SELECT * FROM booking_requests QUALIFY row_number() OVER (PARTITION BY seq) = 1)) r
LEFT JOIN (SELECT DISTINCT doctor_name AS n FROM doctor_roster) ro ON ro.n = r.doctor
LEFT JOIN (SELECT DISTINCT specialization AS s FROM specialties) sp ON sp.s = r.specialization
"""

VALIDATE_REQUESTS_SQL = f"SELECT seq, op, status FROM ({VALIDATED_REQUESTS_SQL})"
