"""Jobs that maintain the clinic's schedule: repair, new weeks, the night job, closures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.functions import text
from chairside.operators import availability, replies, schedule
from chairside.plans import booking, inputs
from chairside.plans.lookups import write_calendar
from chairside.session import new_work_dir, stage
from chairside.sources import slot_file
from chairside.sources.tables import read_table

# The clinic's holiday closure, both days included.
CLOSED_FROM, CLOSED_UNTIL = "2024-12-23", "2025-01-05"


def _repaired(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """The repaired slot table, written to ``out`` beside the rows set aside."""
    slots, set_aside = schedule.repair_slots(inputs.slots(spark, data_dir), read_table(spark, data_dir, "doctor_roster"))
    slots.write.parquet(f"{out}/repaired")
    set_aside.write.parquet(f"{out}/set-aside")
    return spark.read.parquet(f"{out}/repaired")


def _new_slots(spark: SparkSession, data_dir: str, slots: DataFrame) -> DataFrame:
    last = read_table(spark, data_dir, "appointment_slots").agg(F.max("slot_seq")).first()[0]
    return schedule.new_slots(slots, last)


def repair_slot_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One consistent row per doctor and appointment time; other rows are set aside with a reason."""
    return _repaired(spark, data_dir, new_work_dir(spark, "slot-repair"))


def extend_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open the next four weeks from the last four weeks' pattern; write the longer slot table."""
    out = new_work_dir(spark, "longer-schedule")
    slots = _repaired(spark, data_dir, out)
    added = stage(_new_slots(spark, data_dir, slots), "new-slots")
    slots.unionByName(added).write.parquet(f"{out}/slots")
    return added


def nightly_schedule_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the slot table, apply the request log, open new weeks, and publish the result.

    Writes the rows set aside, the outcomes, the final table, the booking
    application's file and the availability calendar, all to a new folder.
    """
    out = new_work_dir(spark, "nightly")
    repaired = _repaired(spark, data_dir, out)
    parts = {"date_only": text.date_part(F.col("date_slot")), "time_only": text.time_part(F.col("date_slot"))}
    done = booking.run_log(repaired.withColumns(parts), inputs.validated(spark, data_dir))
    done.outcomes.write.parquet(f"{out}/outcomes")
    added = _new_slots(spark, data_dir, repaired)
    done.slots.select(schedule.COLUMNS).unionByName(added).write.parquet(f"{out}/slots")
    final = spark.read.parquet(f"{out}/slots")
    raw = final.withColumn("patient_to_attend", F.col("patient_id").cast("string"))
    slot_file.write_slot_file(slot_file.slot_file_text(raw), f"{out}/slot-file")
    write_calendar(availability.specialization_calendar(final.withColumns(parts)), f"{out}/calendar")
    return final


def reschedule_holiday_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move every appointment in the holiday closure to the doctor's next open slot, with a notice."""
    out = new_work_dir(spark, "closure")
    slots = _repaired(spark, data_dir, out)
    moves = stage(schedule.clear_closure(slots, CLOSED_FROM, CLOSED_UNTIL), "moves")
    status = F.when(F.col("new_slot").isNotNull(), "rescheduled").otherwise("unplaced")
    notices = moves.withColumn("status", status).withColumn("reply", F.when(
        F.col("status") == "rescheduled", replies.booking_reply(
            F.col("status"), F.col("doctor_name"), F.col("date_slot"), F.col("new_slot"), F.col("patient_id"))))
    _after_closure(slots, moves).write.parquet(f"{out}/slots")
    return notices


def _after_closure(slots: DataFrame, moves: DataFrame) -> DataFrame:
    """The slot table once patients have moved; nothing is open during the closure."""
    from chairside.functions.dates import parse_slot

    moved = moves.filter("new_slot is not null")
    taken = moved.select("doctor_name", F.col("new_slot").alias("date_slot"), F.col("patient_id").alias("_new"))
    left = moved.select("doctor_name", "date_slot", F.lit(True).alias("_left"))
    closed = F.to_date(parse_slot(F.col("date_slot"))).between(F.lit(CLOSED_FROM).cast("date"), F.lit(CLOSED_UNTIL).cast("date"))
    key = ["doctor_name", "date_slot"]
    return slots.join(taken, key, "left").join(left, key, "left").withColumns({
        "is_available": F.col("is_available") & F.col("_new").isNull() & ~closed,
        "patient_id": F.when(F.col("_left").isNull(), F.coalesce("_new", "patient_id"))}).select(schedule.COLUMNS)
