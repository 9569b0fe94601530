"""Reports over a replayed booking log: outcomes, contention, races, holdings, merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chairside.functions.dates import parse_day
from chairside.operators.ranking import running
from chairside.plans import booking, inputs
from chairside.session import new_work_dir, stage


def request_outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcomes per (op, status) and their share of the op's outcomes."""
    o = booking.booking_log(spark, data_dir).outcomes
    counts = o.groupBy("op", "status").agg(F.count(F.lit(1)).alias("requests"))
    # The window runs over the small aggregated table (ops x statuses).
    share = F.col("requests") / F.sum("requests").over(Window.partitionBy("op"))
    return counts.withColumn("share", share)


def doctor_contention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per doctor, how valid book requests fared after the replay."""
    o = booking.booking_log(spark, data_dir).outcomes.filter(
        (F.col("op") == "book") & ~F.col("status").startswith("invalid"))

    def n(status):
        return F.count(F.when(F.col("status") == status, True))

    return o.groupBy("doctor_name").agg(
        F.count(F.lit(1)).alias("requests"), n("booked").alias("booked"),
        n("already_booked").alias("already_booked"), n("no_slot").alias("no_slot"),
        F.count_distinct("slot").alias("distinct_slots"))


def lost_booking_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book requests refused only because earlier requests took a slot open at the start.

    Winners (booked, or rescheduled onto the key) and losers of each key are
    put in one seq order; a parallel running count of winners gives each
    loser the number of earlier winners.
    """
    o = booking.booking_log(spark, data_dir).outcomes
    open_keys = inputs.slots(spark, data_dir).filter("is_available").select(
        "doctor_name", F.col("date_slot").alias("_key")).distinct()
    lost = (F.col("op") == "book") & (F.col("status") == "already_booked")
    both = o.filter(lost | F.col("status").isin("booked", "rescheduled")).select(
        "seq", "doctor_name", F.when(F.col("status") == "rescheduled", F.col("new_slot")).otherwise(F.col("slot")).alias("_key"),
        F.when(lost, 0).otherwise(1).cast("bigint").alias("_win"), lost.alias("_lost"))
    # Ordering the rows reads them twice.
    both = stage(both.join(open_keys, ["doctor_name", "_key"], "left_semi"), "races")
    scanned = running(both, ["doctor_name", "_key"], ["seq"], "_win", "sum", "_earlier",
                      inclusive=False)
    return scanned.filter(F.col("_lost")).select(
        "seq", "doctor_name", F.col("_key").alias("slot"),
        F.col("_earlier").alias("earlier_winners"))


def slot_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows whose availability or patient differ between two versions (null-safe)."""
    b = before.select("slot_seq", F.col("is_available").alias("before_available"),
                      F.col("patient_id").alias("before_patient"))
    a = after.select("slot_seq", F.col("is_available").alias("after_available"),
                     F.col("patient_id").alias("after_patient"))
    j = b.join(a, "slot_seq")
    return j.filter(~F.col("before_available").eqNullSafe(F.col("after_available"))
                    | ~F.col("before_patient").eqNullSafe(F.col("after_patient")))


def merge_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply a change set to a stored slot table by slot_seq; idempotent."""
    c = changes.select(F.col("slot_seq").alias("_seq"), "after_available", "after_patient",
                       F.lit(True).alias("_hit"))
    j = stored.join(c, F.col("slot_seq") == F.col("_seq"), "left")
    cols = []
    for name in stored.columns:
        if name == "is_available":
            cols.append(F.when(F.col("_hit"), F.col("after_available"))
                        .otherwise(F.col("is_available")).alias(name))
        elif name == "patient_id":
            cols.append(F.when(F.col("_hit"), F.col("after_patient"))
                        .otherwise(F.col("patient_id")).alias(name))
        else:
            cols.append(F.col(name))
    return j.select(*cols)


def slot_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change set the replayed log makes to the slot table, and its merge.

    The stored table is written once, and merging the change set writes its new
    version. Merging again would change nothing.
    """
    initial = inputs.slots(spark, data_dir)
    result = booking.booking_log(spark, data_dir)
    out = new_work_dir(spark, "change-set")
    initial.write.parquet(f"{out}/v0")
    changes = slot_changes(initial, result.slots)
    changes.write.parquet(f"{out}/changes")
    changes = spark.read.parquet(f"{out}/changes")
    merge_changes(spark.read.parquet(f"{out}/v0"), changes).write.parquet(f"{out}/v1")
    return changes


def patient_holdings_after_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per patient: taken rows, distinct keys and doctors held after the replay."""
    s = booking.booking_log(spark, data_dir).slots.filter(
        F.col("is_available").eqNullSafe(F.lit(False)) & F.col("patient_id").isNotNull())
    return s.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("doctor_name", "date_slot").alias("keys"),
        F.count_distinct("doctor_name").alias("doctors"))


def daily_booking_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcomes per client day, op and status."""
    o = booking.booking_log(spark, data_dir).outcomes
    return o.groupBy(F.to_date("received_at").alias("day"), "op", "status") \
        .agg(F.count(F.lit(1)).alias("requests"))


def booking_lead_time_by_specialization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between request and appointment for successful bookings, per specialization.

    Leads are counted per (specialization, lead) first; the median comes from
    that small histogram, so no group's values are gathered in one place.
    """
    o = booking.booking_log(spark, data_dir).outcomes.filter(
        (F.col("op") == "book") & (F.col("status") == "booked"))
    slots = inputs.slots(spark, data_dir)
    spec = (slots.join(o.select("doctor_name", F.col("slot").alias("date_slot")).dropDuplicates(),
                       ["doctor_name", "date_slot"], "left_semi")
            .groupBy("doctor_name", "date_slot")
            .agg(F.min_by("specialization", "slot_seq").alias("specialization")))
    lead = F.datediff(parse_day(F.substring("slot", 1, 10)), F.to_date("received_at"))
    rows = (o.join(spec.withColumnRenamed("date_slot", "slot"), ["doctor_name", "slot"], "left")
            .select("specialization", lead.alias("lead")).filter(F.col("lead").isNotNull()))
    hist = rows.groupBy("specialization", "lead").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("specialization").orderBy("lead") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tot = Window.partitionBy("specialization")
    hist = hist.withColumn("_cum", F.sum("_n").over(w)).withColumn("_tot", F.sum("_n").over(tot))
    return hist.groupBy("specialization").agg(
        F.sum("_n").alias("bookings"),
        (F.sum(F.col("lead") * F.col("_n")) / F.sum("_n")).alias("mean_days"),
        F.min(F.when(F.col("_cum") * 2 >= F.col("_tot"), F.col("lead"))).alias("median_days"),
        F.min("lead").alias("min_days"), F.max("lead").alias("max_days"))
