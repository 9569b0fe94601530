"""Keeps the availability file fit for use: repairs it, and opens new appointments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chairside.functions import text
from chairside.functions.dates import parse_slot
from chairside.operators.ranking import rank_within
from chairside.session import stage

COLUMNS = ["slot_seq", "date_slot", "specialization", "doctor_name", "is_available", "patient_id"]

# New appointments repeat the last four weeks of the file, so weekdays stay the same.
PATTERN_DAYS = 28


def repair_slots(slots: DataFrame, roster: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One consistent row per doctor and appointment time, and the rows set aside.

    Names and times lose white space around them, and names their capitals. Rows are
    set aside, with a ``reason``, if nobody on the roster has that name
    ('unknown_doctor') or if the time is none ('bad_datetime'). Of the rest, copies
    become one row, in the place of the first. It is open only if all copies are,
    so no copy reopens a taken slot. Its patient is that of the first copy which is
    not open and names one; copies that name somebody else are set aside as well
    ('other_patient'). The roster decides a doctor's specialization, unless it has
    several for the name.

    ``slots`` is a working slot table. Repairing the result changes nothing.
    """
    named = roster.groupBy("doctor_name").agg(
        F.count_distinct("specialization").alias("_known"), F.min("specialization").alias("_special"))
    rows = slots.select(*COLUMNS).withColumns({
        "doctor_name": text.normalize_name(F.col("doctor_name")), "date_slot": text.strip_ws(F.col("date_slot"))})
    # Reading names and times costs more than all that follows, so it is done once.
    rows = stage(rows.join(named, "doctor_name", "left").withColumn("reason", F.when(
        F.col("_known").isNull(), "unknown_doctor").when(parse_slot(F.col("date_slot")).isNull(), "bad_datetime")), "read-slots")
    usable = rows.filter("reason is null")
    taken = ~F.coalesce("is_available", F.lit(False)) & F.col("patient_id").isNotNull()

    def first(column: str, where: Column) -> Column:
        return F.min_by(F.when(where, F.col(column)), F.when(where, F.col("slot_seq")))

    is_open = F.bool_and(F.coalesce("is_available", F.lit(False)))
    repaired = usable.groupBy("doctor_name", "date_slot").agg(
        F.min("slot_seq").alias("slot_seq"), is_open.alias("is_available"), first("patient_id", taken).alias("patient_id"),
        F.when(F.first("_known") == 1, F.first("_special")).otherwise(
            first("specialization", F.col("specialization").isNotNull())).alias("specialization")).select(COLUMNS)
    others = usable.filter(taken).join(
        repaired.select("doctor_name", "date_slot", F.col("patient_id").alias("_patient")), ["doctor_name", "date_slot"]
    ).filter("patient_id != _patient").select(*COLUMNS, F.lit("other_patient").alias("reason"))
    return repaired, rows.filter("reason is not null").select(*COLUMNS, "reason").unionByName(others)


def new_slots(slots: DataFrame, last_seq: int | None) -> DataFrame:
    """Open appointments for the four weeks after the last day of ``slots`` (a repaired table).

    Each row of the last four weeks gives one, four weeks later. They are numbered
    on from ``last_seq`` by date and time, then doctor.
    """
    at = parse_slot(F.col("date_slot"))
    last = slots.agg(F.max(F.to_date(at))).first()[0]
    later = slots.withColumn("_at", at + F.make_interval(days=F.lit(PATTERN_DAYS))).filter(
        F.to_date(at) > F.date_sub(F.lit(last).cast("date"), PATTERN_DAYS))
    numbered = rank_within(later, [], ["_at", "doctor_name"], name="_number")
    return numbered.select(
        (F.col("_number") + F.lit(-1 if last_seq is None else last_seq)).alias("slot_seq"),
        F.date_format("_at", "dd-MM-yyyy HH:mm").alias("date_slot"), "specialization", "doctor_name",
        F.lit(True).alias("is_available"), F.lit(None).cast("bigint").alias("patient_id"))


def clear_closure(slots: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Where each appointment from ``first_day`` to ``last_day`` (YYYY-MM-DD) moves.

    Patients stay with their doctor: the n-th appointment takes the n-th slot that is
    open after the closure. Returns doctor_name, date_slot, patient_id and
    ``new_slot``, null if the doctor has no slot left. ``slots`` is a repaired table.
    """
    dated = slots.withColumn("_at", parse_slot(F.col("date_slot")))
    day = F.to_date("_at")
    moved = dated.filter(day.between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))
                         & ~F.col("is_available") & F.col("patient_id").isNotNull())
    free = dated.filter((day > F.lit(last_day).cast("date")) & F.col("is_available"))
    # A doctor's slots are bounded by the calendar, so each doctor is one window.
    order = Window.partitionBy("doctor_name").orderBy("_at")
    place = F.row_number().over(order).alias("_place")
    free = free.select("doctor_name", F.col("date_slot").alias("new_slot"), place)
    return moved.select("doctor_name", "date_slot", "patient_id", place).join(
        free, ["doctor_name", "_place"], "left").drop("_place")
