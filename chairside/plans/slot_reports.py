"""Reports over the slot table: utilization, capacity, data quality, roster checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.functions import text
from chairside.functions.dates import parse_day, parse_slot
from chairside.operators.sizing import broadcast_if_small
from chairside.plans import inputs
from chairside.sources.tables import read_table

QUALITY_RULES = ("no_time", "bad_datetime", "unknown_doctor", "null_specialization",
                 "null_availability", "open_with_patient", "taken_without_patient",
                 "unreadable_patient", "repeated_key")


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, True))


def _is(value) -> F.Column:
    return F.col("is_available").eqNullSafe(F.lit(value))


def doctor_day_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open, taken and unknown rows per (doctor, day), and the share taken."""
    s = inputs.slots(spark, data_dir)
    agg = s.groupBy("doctor_name", "date_only").agg(
        F.count(F.lit(1)).alias("slots"), _count_if(_is(True)).alias("open"),
        _count_if(_is(False)).alias("taken"),
        _count_if(F.col("is_available").isNull()).alias("unknown"))
    return agg.withColumn("taken_share", F.col("taken") / F.col("slots"))


def specialization_day_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open slots and doctors with openings per (specialization, day)."""
    s = inputs.slots(spark, data_dir).filter(F.col("specialization").isNotNull())
    return s.groupBy("specialization", "date_only").agg(
        F.count(F.lit(1)).alias("slots"), _count_if(_is(True)).alias("open_slots"),
        F.count_distinct("doctor_name").alias("doctors"),
        F.count_distinct(F.when(_is(True), F.col("doctor_name"))).alias("doctors_with_open"))


def open_share_by_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slots and open share per (specialization, HH:MM) over well-formed slots."""
    s = inputs.slots(spark, data_dir).filter(
        F.col("specialization").isNotNull() & text.is_datetime_text(F.col("date_slot")))
    agg = s.groupBy("specialization", F.substring("date_slot", 12, 5).alias("time")).agg(
        F.count(F.lit(1)).alias("slots"), _count_if(_is(True)).alias("open"))
    return agg.withColumn("open_share", F.col("open") / F.col("slots"))


def _state_text() -> F.Column:
    """(is_available, patient_id) as text, null kept distinct from values."""
    return F.concat_ws("/", F.coalesce(F.col("is_available").cast("string"), F.lit("-")),
                       F.coalesce(F.col("patient_id").cast("string"), F.lit("-")))


def slot_key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys (doctor, date-time) on more than one row, and whether copies disagree."""
    s = inputs.slots(spark, data_dir)
    return (s.groupBy("doctor_name", "date_slot").agg(
        F.count(F.lit(1)).alias("copies"), _count_if(_is(True)).alias("open_copies"),
        F.min("slot_seq").alias("first_slot_seq"),
        (F.count_distinct(_state_text()) > 1).alias("conflicting"))
        .filter(F.col("copies") >= 2))


def _roster_names(spark: SparkSession, data_dir: str) -> DataFrame:
    roster = read_table(spark, data_dir, "doctor_roster")
    return broadcast_if_small(
        roster.select(F.col("doctor_name").alias("_roster_name")).dropDuplicates(), bound=roster)


def slot_table_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking each data-quality rule the booking functions rely on."""
    raw = read_table(spark, data_dir, "appointment_slots")
    s = raw.select("*", text.whole_number(F.col("patient_to_attend")).alias("patient_id"))
    keyed = s.join(s.groupBy("doctor_name", "date_slot").agg(F.count(F.lit(1)).alias("_copies")),
                   ["doctor_name", "date_slot"])
    names = _roster_names(spark, data_dir)
    checked = keyed.join(names, F.col("doctor_name") == F.col("_roster_name"), "left")
    pid = F.col("patient_id")
    counts = checked.agg(
        _count_if(~F.col("date_slot").contains(" ")).alias("no_time"),
        _count_if(parse_slot(F.col("date_slot")).isNull()).alias("bad_datetime"),
        _count_if(F.col("_roster_name").isNull()).alias("unknown_doctor"),
        _count_if(F.col("specialization").isNull()).alias("null_specialization"),
        _count_if(F.col("is_available").isNull()).alias("null_availability"),
        _count_if(_is(True) & pid.isNotNull()).alias("open_with_patient"),
        _count_if(_is(False) & pid.isNull()).alias("taken_without_patient"),
        _count_if(F.col("patient_to_attend").isNotNull() & (F.col("patient_to_attend") != "")
                  & pid.isNull()).alias("unreadable_patient"),
        _count_if(F.col("_copies") > 1).alias("repeated_key"))
    pairs = ", ".join(f"'{r}', {r}" for r in QUALITY_RULES)
    return counts.selectExpr(f"stack({len(QUALITY_RULES)}, {pairs}) as (rule, rows)")


def slot_roster_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slot rows whose doctor is unknown or whose specialization disagrees with the roster."""
    s = read_table(spark, data_dir, "appointment_slots") \
        .select("slot_seq", "doctor_name", "specialization")
    roster = read_table(spark, data_dir, "doctor_roster")
    pairs = broadcast_if_small(roster.select(
        F.col("doctor_name").alias("_pn"), F.col("specialization").alias("_ps")).dropDuplicates())
    names = _roster_names(spark, data_dir)
    checked = (s.join(names, F.col("doctor_name") == F.col("_roster_name"), "left")
               .join(pairs, (F.col("doctor_name") == F.col("_pn"))
                     & (F.col("specialization") == F.col("_ps")), "left"))
    problem = (F.when(F.col("_roster_name").isNull(), "unknown_doctor")
               .when(F.col("_pn").isNull(), "specialization_mismatch"))
    return checked.select("slot_seq", "doctor_name", "specialization", problem.alias("problem")) \
        .filter(F.col("problem").isNotNull())


def doctor_schedule_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per roster doctor: slot rows, open rows, days and the first and last real date."""
    s = inputs.slots(spark, data_dir)
    day = parse_day(F.col("date_only"))
    per = s.groupBy("doctor_name").agg(
        F.count(F.lit(1)).alias("slots"), _count_if(_is(True)).alias("open"),
        F.count_distinct("date_only").alias("days"),
        F.min(day).alias("first_date"), F.max(day).alias("last_date"))
    names = read_table(spark, data_dir, "doctor_roster").select("doctor_name").dropDuplicates()
    joined = names.join(per, "doctor_name", "left")
    return joined.select(
        "doctor_name", F.coalesce("slots", F.lit(0)).alias("slots"),
        F.coalesce("open", F.lit(0)).alias("open"), F.coalesce("days", F.lit(0)).alias("days"),
        "first_date", "last_date")


def first_open_slot_by_doctor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per roster doctor, the earliest open appointment in calendar order."""
    s = inputs.slots(spark, data_dir)
    at = parse_slot(F.col("date_slot"))
    cand = s.filter(_is(True) & at.isNotNull()).groupBy("doctor_name").agg(
        F.min(F.struct(at.alias("at"), F.col("slot_seq"), F.col("date_slot"))).alias("_m"))
    names = read_table(spark, data_dir, "doctor_roster").select("doctor_name").dropDuplicates()
    return names.join(cand, "doctor_name", "left").select(
        "doctor_name", F.col("_m.date_slot").alias("date_slot"),
        F.col("_m.slot_seq").alias("slot_seq"))


def double_booked_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients holding taken rows of two or more doctors at the same date-time."""
    s = inputs.slots(spark, data_dir).filter(_is(False) & F.col("patient_id").isNotNull())
    return (s.groupBy(F.col("patient_id"), "date_slot").agg(
        F.sort_array(F.collect_set("doctor_name")).alias("doctors"),
        F.count(F.lit(1)).alias("rows"))
        .filter(F.size("doctors") >= 2))


def capacity_vs_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open slots against valid book requests per (specialization, day)."""
    s = inputs.slots(spark, data_dir).filter(_is(True) & F.col("specialization").isNotNull())
    supply = s.groupBy("specialization", F.col("date_only").alias("date")) \
        .agg(F.count(F.lit(1)).alias("open_slots"))
    books = inputs.validated(spark, data_dir, []).filter(
        (F.col("op") == "book") & (F.col("status") == "valid"))
    specs = broadcast_if_small(read_table(spark, data_dir, "doctor_roster")
                               .select("doctor_name", "specialization").dropDuplicates())
    demand = (books.select("doctor_name", F.substring("slot", 1, 10).alias("date"))
              .join(specs, "doctor_name")
              .groupBy("specialization", "date").agg(F.count(F.lit(1)).alias("demand")))
    both = supply.join(demand, ["specialization", "date"], "full")
    return both.select(
        "specialization", "date", F.coalesce("open_slots", F.lit(0)).alias("open_slots"),
        F.coalesce("demand", F.lit(0)).alias("demand"),
        (F.coalesce("demand", F.lit(0)) - F.coalesce("open_slots", F.lit(0))).alias("gap"))
