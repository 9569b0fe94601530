"""Jobs for request validation, slot ingest and availability lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.operators import availability, replies
from chairside.plans import inputs
from chairside.session import new_work_dir, stage
from chairside.sources import slot_file
from chairside.sources.tables import read_table, table_path


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct request with its first failing check, or 'valid'.

    Invalid requests are written, whole and with their status, to a
    quarantine folder.
    """
    checked = stage(inputs.validated(spark, data_dir), "validated-requests")
    checked.filter(F.col("status") != "valid").drop("doctor") \
        .write.parquet(new_work_dir(spark, "request-quarantine"))
    return checked.select("seq", "op", "status")


def ingest_slot_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the raw availability file and write the working slot table.

    The raw file is read with a declared schema (missing required columns
    fail), normalized, written to a new folder and read back from there.
    """
    raw = slot_file.read_slot_file(spark, table_path(data_dir, "appointment_slots"))
    out = new_work_dir(spark, "slots")
    slot_file.write_slots(slot_file.normalize_slots(raw), out)
    return spark.read.parquet(out)


def export_slot_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the slot table back as the booking application's delimited file."""
    rows = slot_file.slot_file_text(read_table(spark, data_dir, "appointment_slots"))
    slot_file.write_slot_file(rows, new_work_dir(spark, "slot-file"))
    return rows.sort("slot_seq")


def doctor_day_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """The by-doctor answer for every (doctor, day) in the slot table."""
    return availability.doctor_day_status(inputs.slots(spark, data_dir))


def write_calendar(calendar: DataFrame, path: str, replace_months: bool = False) -> None:
    """Write a calendar partitioned by month (YYYY-MM of the date).

    Later lookups then read only the months they ask about. Each month gets a
    file per specialization at most. With ``replace_months`` the months of ``calendar``
    take the place of those at ``path``, and all others stay.
    """
    month = F.concat_ws("-", F.substring("date", 7, 4), F.substring("date", 4, 2))
    writer = calendar.withColumn("month", month).repartition("month", "specialization").write.partitionBy("month")
    if replace_months:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def availability_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The by-specialization answer for every (specialization, day) present, written by month."""
    out = new_work_dir(spark, "calendar")
    write_calendar(availability.specialization_calendar(inputs.slots(spark, data_dir)), out)
    return spark.read.parquet(out).select("specialization", "date", "status", "doctors")


def answer_doctor_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every by_doctor request, with the reply sentence."""
    ans = availability.answer_by_doctor(
        inputs.validated(spark, data_dir, []),
        availability.doctor_day_status(inputs.slots(spark, data_dir)))
    return ans.select("seq", "status", "doctor_name", "date", "times", replies.doctor_reply(
        F.col("status"), F.col("doctor_name"), F.col("date"), F.col("times")).alias("reply"))


def answer_specialization_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every by_specialization request with the per-doctor listing."""
    return availability.answer_by_specialization(
        inputs.validated(spark, data_dir, []),
        availability.specialization_calendar(inputs.slots(spark, data_dir)))


def render_specialization_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reply sentence of every by_specialization answer."""
    ans = answer_specialization_availability(spark, data_dir)
    return ans.select("seq", "status", replies.specialization_reply(
        F.col("status"), F.col("specialization"), F.col("date"),
        F.col("doctors")).alias("reply"))
