"""Reports built on availability answers: conversion, next open date, unserved demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chairside.functions.dates import parse_day
from chairside.operators import availability
from chairside.operators.ranking import running
from chairside.plans import inputs

CONVERSION_WINDOW_SECONDS = 3600


def _answers(spark: SparkSession, data_dir: str):
    validated = inputs.validated(spark, data_dir, ["received_at"])
    slots = inputs.slots(spark, data_dir)
    by_doctor = availability.answer_by_doctor(validated, availability.doctor_day_status(slots))
    by_spec = availability.answer_by_specialization(
        validated, availability.specialization_calendar(slots))
    return validated, by_doctor, by_spec


def lookup_to_booking_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of successful lookups followed within an hour by the patient's valid booking.

    A booking counts when it has a larger seq and a client time between the
    lookup's and one hour later. Events are bucketed by hour of client time
    and each booking is also copied into the previous hour's bucket, so a
    range window within (patient, hour) sees every booking that can qualify;
    no group spans more than two hours of one patient's traffic.
    """
    validated, by_doctor, by_spec = _answers(spark, data_dir)
    found = (by_doctor.select("seq", "status").unionByName(by_spec.select("seq", "status"))
             .filter(F.col("status") == "available"))
    req = validated.select("seq", "op", "id_number", "received_at")
    lookups = found.join(req, "seq").filter(F.col("id_number").isNotNull())
    books = req.join(validated.filter((F.col("op") == "book") & (F.col("status") == "valid"))
                     .select("seq"), "seq")
    micros = F.unix_micros(F.col("received_at"))
    hour = F.floor(micros / F.lit(CONVERSION_WINDOW_SECONDS * 1_000_000))
    probe = lookups.select("id_number", micros.alias("_t"), hour.alias("_b"), "seq", "op",
                           F.lit(None).cast("bigint").alias("_book_seq"))
    own = books.select("id_number", micros.alias("_t"), hour.alias("_b"),
                       F.lit(None).cast("bigint").alias("seq"), F.lit(None).cast("string").alias("op"),
                       F.col("seq").alias("_book_seq"))
    carried = own.withColumn("_b", F.col("_b") - 1)
    events = probe.unionByName(own).unionByName(carried)
    w = Window.partitionBy("id_number", "_b").orderBy("_t") \
        .rangeBetween(0, CONVERSION_WINDOW_SECONDS * 1_000_000)
    scored = events.withColumn("_later", F.max("_book_seq").over(w)).filter(F.col("op").isNotNull())
    converted = F.coalesce(F.col("_later") > F.col("seq"), F.lit(False))
    agg = scored.groupBy("op").agg(
        F.count(F.lit(1)).alias("lookups"), F.count(F.when(converted, True)).alias("converted"))
    return agg.withColumn("rate", F.col("converted") / F.col("lookups"))


def suggest_next_open_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """For by-doctor lookups with nothing open, the doctor's next later day with an opening.

    Open days come from slot rows with is_available true whose date_only is a
    real DD-MM-YYYY date. Open days and requests of a doctor are put in one
    descending-day order (requests before openings on the same day); a
    parallel running maximum of minus the open day gives each request the
    nearest strictly later opening, whose open-row count is then joined on.
    """
    _, by_doctor, _ = _answers(spark, data_dir)
    slots = inputs.slots(spark, data_dir)
    open_days = (slots.filter(F.coalesce(F.col("is_available"), F.lit(False)))
                 .select("doctor_name", parse_day(F.col("date_only")).alias("_d"))
                 .filter(F.col("_d").isNotNull())
                 .groupBy("doctor_name", "_d").agg(F.count(F.lit(1)).alias("open_slots")))
    misses = by_doctor.filter(F.col("status").isin("fully_booked", "no_schedule")) \
        .select("seq", "doctor_name", "date", parse_day(F.col("date")).alias("_d"))
    epoch = F.datediff(F.col("_d"), F.lit("1970-01-01").cast("date")).cast("bigint")
    events = misses.filter(F.col("_d").isNotNull()).select(
        "doctor_name", (-epoch).alias("_k"), F.lit(0).alias("_kind"), "seq",
        F.lit(None).cast("bigint").alias("_v")).unionByName(
        open_days.select("doctor_name", (-epoch).alias("_k"), F.lit(1).alias("_kind"),
                         F.lit(None).cast("bigint").alias("seq"), (-epoch).alias("_v")))
    scanned = running(events, ["doctor_name"], ["_k", "_kind", "seq"], "_v", "max", "_next",
                      inclusive=False).filter(F.col("_kind") == 0)
    next_day = F.date_add(F.lit("1970-01-01").cast("date"), (-F.col("_next")).cast("int"))
    found = scanned.select("seq", "doctor_name", next_day.alias("_nd")) \
        .filter(F.col("_nd").isNotNull())
    counts = open_days.withColumnRenamed("_d", "_nd")
    found = found.join(counts, ["doctor_name", "_nd"], "left").select("seq", "_nd", "open_slots")
    out = misses.join(found, "seq", "left")
    return out.select(
        "seq", "doctor_name", "date",
        F.date_format(F.col("_nd"), "dd-MM-yyyy").alias("next_date"),
        F.coalesce(F.col("open_slots"), F.lit(0)).cast("bigint").alias("open_slots"))


def unserved_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Doctor-days that lookups ask about but that offer nothing open, with their demand."""
    _, by_doctor, _ = _answers(spark, data_dir)
    misses = by_doctor.filter(F.col("status").isin("fully_booked", "no_schedule"))
    return misses.groupBy("doctor_name", "date").agg(
        F.count(F.when(F.col("status") == "fully_booked", True)).alias("fully_booked"),
        F.count(F.when(F.col("status") == "no_schedule", True)).alias("no_schedule"),
        F.count_distinct("id_number").alias("patients"))
