"""Reports over the request log: traffic, rejections, patients, sessions, repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.functions.dates import parse_day
from chairside.operators.ranking import rank_within, running
from chairside.plans import inputs
from chairside.session import new_work_dir
from chairside.sources.tables import read_table

SESSION_GAP_SECONDS = 1800
LATE_AFTER_SECONDS = 3600


def request_rejection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per (op as stored, validation status)."""
    return inputs.validated(spark, data_dir, []).groupBy("op", "status") \
        .agg(F.count(F.lit(1)).alias("requests"))


def patient_request_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per patient id: requests by kind and how many failed validation."""
    v = inputs.validated(spark, data_dir, []).filter(F.col("id_number").isNotNull())

    def n(cond):
        return F.count(F.when(cond, True))

    return v.groupBy("id_number").agg(
        F.count(F.lit(1)).alias("requests"),
        n(F.col("op").isin("by_doctor", "by_specialization")).alias("lookups"),
        n(F.col("op") == "book").alias("books"),
        n(F.col("op") == "cancel").alias("cancels"),
        n(F.col("op") == "reschedule").alias("reschedules"),
        n(F.col("status") != "valid").alias("invalid"))


def hourly_request_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per hour of client time and op; late rows count in their own hour."""
    r = inputs.requests(spark, data_dir, ["received_at", "op"])
    return r.groupBy(F.date_trunc("hour", "received_at").alias("hour"), "op") \
        .agg(F.count(F.lit(1)).alias("requests"))


def repeated_request_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seqs delivered more than once, with the number of copies."""
    raw = read_table(spark, data_dir, "booking_requests")
    return (raw.groupBy("seq").agg(F.count(F.lit(1)).alias("copies"), F.any_value("op").alias("op"))
            .filter(F.col("copies") >= 2).select("seq", "op", "copies"))


def out_of_order_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests whose client time is more than an hour behind an earlier request.

    The running maximum of received_at over smaller seqs is an ordered scan
    over the whole log, computed in parallel (operators.ranking.running).
    """
    r = inputs.requests(spark, data_dir, ["received_at"])
    scanned = running(r, [], ["seq"], "received_at", "max", "_prior", inclusive=False)
    lag = F.col("_prior").cast("double") - F.col("received_at").cast("double")
    return scanned.filter(lag > LATE_AFTER_SECONDS).select(
        "seq", "received_at", F.floor(lag).cast("bigint").alias("lag_seconds"))


def patient_request_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of each patient's requests, split by more than 30 minutes of silence.

    Each request is numbered within its patient (by received_at, seq); joining
    row n to row n-1 gives the gap; a running count of session starts names
    the session. All steps are joins on (patient, number) or parallel scans.
    """
    r = inputs.requests(spark, data_dir, ["received_at", "op", "id_number"]) \
        .filter(F.col("id_number").isNotNull())
    ranked = rank_within(r, ["id_number"], ["received_at", "seq"], name="_n")
    prev = ranked.select(F.col("id_number").alias("_pid"), (F.col("_n") + 1).alias("_pn"),
                         F.col("received_at").alias("_prev_at"))
    with_prev = ranked.join(prev, (F.col("id_number") == F.col("_pid"))
                            & (F.col("_n") == F.col("_pn")), "left")
    gap = F.col("received_at").cast("double") - F.col("_prev_at").cast("double")
    starts = with_prev.select(
        "seq", "received_at", "op", "id_number", "_n",
        F.when(F.col("_prev_at").isNull() | (gap > SESSION_GAP_SECONDS), 1).otherwise(0)
        .cast("bigint").alias("_start"))
    sessions = running(starts, ["id_number"], ["_n"], "_start", "sum", "_session")
    return sessions.groupBy("id_number", "_session").agg(
        F.min("received_at").alias("session_start"),
        F.max("received_at").alias("session_end"),
        F.count(F.lit(1)).alias("requests"),
        F.sort_array(F.collect_set("op")).alias("ops"),
    ).drop("_session")


def specialization_demand_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid by-specialization lookups per specialization and ISO weekday asked about."""
    v = inputs.validated(spark, data_dir, []).filter(
        (F.col("op") == "by_specialization") & (F.col("status") == "valid"))
    day = parse_day(F.col("slot"))
    return (v.withColumn("_day", day).filter(F.col("_day").isNotNull())
            .groupBy("specialization", ((F.dayofweek("_day") + 5) % 7 + 1).alias("weekday"))
            .agg(F.count(F.lit(1)).alias("requests")))


def clean_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log with repeated deliveries dropped, written by received date in seq order.

    The job writes with dynamic partition overwrite, so a rerun replaces the
    dates it writes instead of adding copies.
    """
    r = inputs.requests(spark, data_dir).withColumn("received_date", F.to_date("received_at"))
    cols = ["seq", "received_at", "received_date", "op", "doctor_name", "specialization",
            "slot", "new_slot", "id_number"]
    out = new_work_dir(spark, "clean-requests")
    write_clean_log(r.select(*cols), out)
    return spark.read.parquet(out).select(*cols)


def write_clean_log(log: DataFrame, path: str) -> None:
    """Write partitioned by received_date, sorted by seq within each file.

    Range partitioning on (received_date, seq) spreads a busy day over
    several tasks and files instead of one.
    """
    (log.repartitionByRange("received_date", "seq").sortWithinPartitions("received_date", "seq")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("received_date").parquet(path))
