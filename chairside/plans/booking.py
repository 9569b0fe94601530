"""Jobs that change the slot table: book, cancel, reschedule, replay, check-and-book.

Outcomes always cover every distinct request of the operations concerned;
requests that fail validation keep their validation status and change
nothing. Updated slot tables are written to a fresh folder under the session's
checkpoint root, never over the input.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.functions import text
from chairside.operators import replay, replies, updates
from chairside.plans import inputs
from chairside.schemas import CHANGE_OPS
from chairside.session import new_work_dir, stage

REQUEST_COLUMNS = ["seq", "received_at", "op", "doctor_name", "slot", "new_slot", "id_number"]


@dataclass
class LogResult:
    """Outcomes (request columns + status), the updated slot table and how it came about."""
    outcomes: DataFrame
    slots: DataFrame
    history: DataFrame


def _split(validated: DataFrame, ops) -> tuple[DataFrame, DataFrame]:
    reqs = validated.filter(F.col("op").isin(*ops))
    valid = reqs.filter(F.col("status") == "valid").select(*REQUEST_COLUMNS)
    invalid = reqs.filter(F.col("status") != "valid").select(*REQUEST_COLUMNS, "status")
    return valid, invalid


def run_log(slots: DataFrame, validated: DataFrame, ops=CHANGE_OPS) -> LogResult:
    """Replay the valid requests of ``ops`` in seq order (see operators.replay).

    The requests of ``ops`` are staged once: validation is then not
    repeated by the several passes of the replay.
    """
    reqs = stage(validated.filter(F.col("op").isin(*ops)).select(*REQUEST_COLUMNS, "status"),
                 "log-requests")
    valid, invalid = _split(reqs, ops)
    # Cutting date_slot again is cheaper than shuffling its parts.
    parts = {"date_only": text.date_part(F.col("date_slot")), "time_only": text.time_part(F.col("date_slot"))}
    done = replay.replay(slots.drop(*parts), valid)
    return LogResult(done.outcomes.unionByName(invalid), done.slots.withColumns(parts).select(slots.columns), done.history)


def booking_log(spark: SparkSession, data_dir: str, ops=CHANGE_OPS) -> LogResult:
    return run_log(inputs.slots(spark, data_dir), inputs.validated(spark, data_dir), ops)


def _write(result: LogResult, spark: SparkSession, name: str) -> str:
    out = new_work_dir(spark, name)
    result.slots.write.parquet(f"{out}/slots")
    result.outcomes.write.parquet(f"{out}/outcomes")
    return out


def apply_booking_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all book, cancel and reschedule requests; write table and outcomes."""
    out = _write(booking_log(spark, data_dir), spark, "booking-log")
    return spark.read.parquet(f"{out}/outcomes").select("seq", "op", "status")


def book_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only the book requests: the earliest valid request per open key wins."""
    validated = stage(inputs.validated(spark, data_dir).filter(F.col("op") == "book")
                      .select(*REQUEST_COLUMNS, "status"), "book-requests")
    valid, invalid = _split(validated, ["book"])
    statuses, updated = updates.book_first_wins(inputs.slots(spark, data_dir), valid)
    updated.write.parquet(new_work_dir(spark, "book-slots"))
    return statuses.unionByName(invalid.select("seq", "status"))


def cancel_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only the cancel requests: free slots held by the named patient."""
    validated = stage(inputs.validated(spark, data_dir).filter(F.col("op") == "cancel")
                      .select(*REQUEST_COLUMNS, "status"), "cancel-requests")
    valid, invalid = _split(validated, ["cancel"])
    statuses, updated = updates.cancel_first_wins(inputs.slots(spark, data_dir), valid)
    updated.write.parquet(new_work_dir(spark, "cancel-slots"))
    return statuses.unionByName(invalid.select("seq", "status"))


def reschedule_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only the reschedule requests, in seq order."""
    result = booking_log(spark, data_dir, ["reschedule"])
    result.slots.write.parquet(new_work_dir(spark, "reschedule-slots"))
    return result.outcomes.select("seq", "status")


def check_and_book_by_specialization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book the n-th open slot of a specialization-day for its n-th request."""
    lookups = stage(inputs.validated(spark, data_dir, []).filter(F.col("op") == "by_specialization")
                    .select("seq", "status", "specialization", "slot", "id_number"),
                    "check-and-book-requests")
    outcomes, updated = updates.check_and_book(inputs.slots(spark, data_dir), lookups)
    updated.write.parquet(new_work_dir(spark, "check-and-book-slots"))
    return outcomes


def render_booking_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reply sentence of every book, cancel and reschedule outcome."""
    o = booking_log(spark, data_dir).outcomes
    return o.select("seq", "status", replies.booking_reply(
        F.col("status"), F.col("doctor_name"), F.col("slot"), F.col("new_slot"),
        F.col("id_number")).alias("reply"))


def _median_change_seq(changes: DataFrame) -> int | None:
    """Lower median of the distinct seq values (one row reaches the driver)."""
    n = changes.count()
    if n == 0:
        return None
    k = (n - 1) // 2
    # percentile over a sorted column is exact for the k-th value; Spark's
    # percentile_disc sorts inside one aggregate, so use a ranked filter.
    from chairside.operators.ranking import rank_within
    ranked = rank_within(changes.select("seq"), [], ["seq"], name="_r")
    return ranked.filter(F.col("_r") == k + 1).first()["seq"]


def apply_booking_log_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log in two runs, as after a stop, and union the outcomes.

    Run 1 applies change requests with seq up to the median and writes its
    slot table and the seqs it applied; run 2 starts from that written table
    and skips requests run 1 recorded.
    """
    validated = inputs.validated(spark, data_dir)
    changes = stage(validated.filter(F.col("op").isin(*CHANGE_OPS)).select(*REQUEST_COLUMNS, "status"), "change-requests")
    split = _median_change_seq(changes)
    out = new_work_dir(spark, "incremental")
    first = run_log(inputs.slots(spark, data_dir), changes.filter(F.col("seq") <= split))
    first.slots.write.parquet(f"{out}/run1/slots")
    first.outcomes.write.parquet(f"{out}/run1/outcomes")
    applied = spark.read.parquet(f"{out}/run1/outcomes").select("seq")
    remaining = changes.join(applied, "seq", "left_anti")
    second = run_log(spark.read.parquet(f"{out}/run1/slots"), remaining)
    second.slots.write.parquet(f"{out}/run2/slots")
    second.outcomes.write.parquet(f"{out}/run2/outcomes")
    both = spark.read.parquet(f"{out}/run1/outcomes").unionByName(
        spark.read.parquet(f"{out}/run2/outcomes"))
    return both.select("seq", "op", "status")


AS_OF_CUTOFF = "2025-01-01 00:00:00"


def slot_state_as_of(spark: SparkSession, data_dir: str,
                     cutoff: str = AS_OF_CUTOFF) -> DataFrame:
    """The slot table just after the last change request received before ``cutoff``."""
    validated = inputs.validated(spark, data_dir)
    changes = validated.filter(F.col("op").isin(*CHANGE_OPS))
    as_of = changes.filter(F.col("received_at") < F.lit(cutoff).cast("timestamp")) \
        .agg(F.max("seq")).first()[0]
    upto = changes.filter(F.col("seq") <= F.lit(as_of)) if as_of is not None \
        else changes.filter(F.lit(False))
    result = run_log(inputs.slots(spark, data_dir), upto)
    return result.slots.select("slot_seq", "date_slot", "doctor_name", "is_available", "patient_id")


def waitlist_rollover_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve by-specialization requests in seq order with the earliest open key on or after their date."""
    from chairside.functions.dates import parse_day
    from chairside.functions.text import is_patient_id
    from chairside.operators import waitlist

    v = inputs.validated(spark, data_dir, []).filter(F.col("op") == "by_specialization")
    day = F.datediff(parse_day(F.col("slot")), F.lit("1970-01-01").cast("date")).cast("int")
    pre = (F.when(F.col("status") != "valid", F.col("status"))
           .when(~is_patient_id(F.col("id_number")), "invalid_id")
           .when(day.isNull(), "invalid_date"))
    checked = stage(v.select("seq", "specialization", "id_number", day.alias("lb"),
                             pre.alias("_pre")), "waitlist-requests")
    good = checked.filter(F.col("_pre").isNull())
    slots = inputs.slots(spark, data_dir)
    result = stage(waitlist.assign(slots, good), "waitlist-result")
    won = (result.filter(F.col("date_slot").isNotNull())
           .groupBy(F.col("doctor_name").alias("_d"), F.col("date_slot").alias("_s"))
           .agg(F.min_by("id_number", "seq").alias("_win_id")))
    joined = slots.join(won, (slots["doctor_name"] == won["_d"]) & (slots["date_slot"] == won["_s"]),
                        "left")
    hit = F.col("_win_id").isNotNull() & F.coalesce(F.col("is_available"), F.lit(False))
    updated = joined.select(*[
        F.when(hit, F.lit(False)).otherwise(F.col("is_available")).alias(c) if c == "is_available"
        else F.when(hit, F.col("_win_id")).otherwise(F.col("patient_id")).alias(c)
        if c == "patient_id" else slots[c]
        for c in slots.columns])
    updated.write.parquet(new_work_dir(spark, "waitlist-slots"))
    done = result.select("seq", F.when(F.col("date_slot").isNotNull(), "assigned")
                         .otherwise("unassigned").alias("status"), "doctor_name", "date_slot")
    bad = checked.filter(F.col("_pre").isNotNull()).select(
        "seq", F.col("_pre").alias("status"), F.lit(None).cast("string").alias("doctor_name"),
        F.lit(None).cast("string").alias("date_slot"))
    return done.unionByName(bad)
