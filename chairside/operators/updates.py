"""Keyed updates that need no sequential replay.

When a log holds only book requests, or only cancel requests, the outcome of
a request depends only on the initial slot table and on whether an earlier
request named the same key, so the whole batch is a few aggregations and
joins: the smallest seq per key wins. These give the same results as
``replay.replay`` on such logs, without Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chairside.functions import text
from chairside.operators.ranking import rank_within


def _open() -> F.Column:
    return F.coalesce(F.col("is_available"), F.lit(False))


def book_first_wins(slots: DataFrame, books: DataFrame,
                    order: str = "seq") -> tuple[DataFrame, DataFrame]:
    """Apply valid book requests (seq, doctor_name, slot, id_number).

    Per key the first request by ``order`` (a unique, sortable column, seq by
    default) wins when a matching row is open; later requests for the key get
    'already_booked', as do all requests when rows match but none is open;
    no matching row gives 'no_slot'. Every open row of a won key becomes
    (false, winner id). Outcomes carry ``seq`` and ``status``.
    """
    winners = books.groupBy("doctor_name", "slot").agg(
        F.min(order).alias("_win_seq"), F.min_by("id_number", order).alias("_win_id"))
    key_state = (slots.join(winners.select(F.col("doctor_name"), F.col("slot").alias("date_slot")),
                            ["doctor_name", "date_slot"], "left_semi")
                 .groupBy("doctor_name", "date_slot")
                 .agg(F.max(_open().cast("int")).alias("_any_open")))
    keyed = winners.join(key_state.withColumnRenamed("date_slot", "slot"),
                         ["doctor_name", "slot"], "left")
    outcomes = books.join(keyed, ["doctor_name", "slot"], "left").select(
        "seq",
        F.when(F.col("_any_open").isNull(), "no_slot")
        .when((F.col("_any_open") == 1) & (F.col(order) == F.col("_win_seq")), "booked")
        .otherwise("already_booked").alias("status"))
    won = keyed.filter(F.col("_any_open") == 1).select(
        F.col("doctor_name").alias("_d"), F.col("slot").alias("_s"), "_win_id")
    joined = slots.join(won, (slots["doctor_name"] == won["_d"]) & (slots["date_slot"] == won["_s"]),
                        "left")
    hit = F.col("_win_id").isNotNull() & _open()
    updated = joined.select(*[
        F.when(hit, F.lit(False)).otherwise(F.col("is_available")).alias(c) if c == "is_available"
        else F.when(hit, F.col("_win_id")).otherwise(F.col("patient_id")).alias(c)
        if c == "patient_id" else slots[c]
        for c in slots.columns])
    return outcomes, updated


def cancel_first_wins(slots: DataFrame, cancels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply valid cancel requests (seq, doctor_name, slot, id_number).

    A key is (doctor, slot, patient). The smallest seq of a key that has rows
    held by the patient gets 'cancelled' and frees them (availability is not
    consulted); later requests for the key and keys without rows get
    'not_found'.
    """
    firsts = cancels.groupBy("doctor_name", "slot", "id_number").agg(F.min("seq").alias("_first"))
    held = (slots.filter(F.col("patient_id").isNotNull())
            .select("doctor_name", F.col("date_slot").alias("slot"),
                    F.col("patient_id").alias("id_number"))
            .join(firsts.select("doctor_name", "slot", "id_number"),
                  ["doctor_name", "slot", "id_number"], "left_semi")
            .dropDuplicates().withColumn("_held", F.lit(True)))
    keyed = firsts.join(held, ["doctor_name", "slot", "id_number"], "left")
    outcomes = cancels.join(keyed, ["doctor_name", "slot", "id_number"], "left").select(
        "seq",
        F.when(F.col("_held") & (F.col("seq") == F.col("_first")), "cancelled")
        .otherwise("not_found").alias("status"))
    freed = keyed.filter(F.col("_held")).select(
        F.col("doctor_name").alias("_d"), F.col("slot").alias("_s"),
        F.col("id_number").alias("_p"), F.lit(True).alias("_hit"))
    joined = slots.join(freed, (slots["doctor_name"] == freed["_d"])
                        & (slots["date_slot"] == freed["_s"])
                        & (slots["patient_id"] == freed["_p"]), "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    updated = joined.select(*[
        F.when(hit, F.lit(True)).otherwise(F.col("is_available")).alias(c) if c == "is_available"
        else F.when(hit, F.lit(None).cast("bigint")).otherwise(F.col("patient_id")).alias(c)
        if c == "patient_id" else slots[c]
        for c in slots.columns])
    return outcomes, updated


def check_and_book(slots: DataFrame, lookups: DataFrame,
                   match_time: bool = False) -> tuple[DataFrame, DataFrame]:
    """Give by-specialization requests the open slots listed for their day, in order.

    ``lookups`` holds (seq, status, specialization, slot, id_number) with the
    validation status. For each (specialization, date) the open list is the
    distinct (doctor_name, date_slot) keys with an open row, ordered by doctor
    name and then smallest slot_seq; the n-th valid request (by seq) takes the
    n-th key and books every open row of it. Leftovers get 'fully_booked' when
    rows exist for the day, else 'no_schedule'. With ``match_time`` each ``slot``
    is a date-time, and only keys and rows at that time count. Ranks are computed with
    ``rank_within``, so one crowded day does not become one task.
    """
    pre = F.when(F.col("status") != "valid", F.col("status")) \
        .when(~text.is_patient_id(F.col("id_number")), "invalid_id")
    req = lookups.withColumn("_pre", pre)
    good = req.filter(F.col("_pre").isNull()).select("seq", "specialization", "slot", "id_number")
    good = rank_within(good, ["specialization", "slot"], ["seq"], name="_n")

    when = "date_slot" if match_time else "date_only"
    days = good.select(F.col("specialization"), F.col("slot").alias("_when")).dropDuplicates()
    day_slots = slots.withColumn("_when", F.col(when)).join(days, ["specialization", "_when"], "left_semi")
    open_keys = (day_slots.filter(_open() & F.col("doctor_name").isNotNull())
                 .groupBy("specialization", "_when", "doctor_name", "date_slot")
                 .agg(F.min("slot_seq").alias("_first_seq")))
    open_keys = rank_within(open_keys, ["specialization", "_when"],
                            ["doctor_name", "_first_seq"], name="_n")
    present = day_slots.select("specialization", "_when").dropDuplicates() \
        .withColumn("_present", F.lit(True))

    matched = good.join(
        open_keys.select(F.col("specialization"), F.col("_when").alias("slot"), "_n",
                         "doctor_name", "date_slot"),
        ["specialization", "slot", "_n"], "left")
    matched = matched.join(present.withColumnRenamed("_when", "slot"),
                           ["specialization", "slot"], "left")
    done = matched.select(
        "seq",
        F.when(F.col("date_slot").isNotNull(), "booked")
        .when(F.col("_present"), "fully_booked").otherwise("no_schedule").alias("status"),
        "doctor_name", "date_slot", "id_number")
    bad = req.filter(F.col("_pre").isNotNull()).select(
        "seq", F.col("_pre").alias("status"), F.lit(None).cast("string").alias("doctor_name"),
        F.lit(None).cast("string").alias("date_slot"), F.lit(None).cast("bigint").alias("id_number"))
    outcomes = done.unionByName(bad)

    # A key listed under two specializations (a dirty row) goes to the
    # earliest request that drew it.
    won = (done.filter(F.col("status") == "booked")
           .groupBy(F.col("doctor_name").alias("_d"), F.col("date_slot").alias("_s"))
           .agg(F.min_by("id_number", "seq").alias("_win_id")))
    joined = slots.join(won, (slots["doctor_name"] == won["_d"]) & (slots["date_slot"] == won["_s"]),
                        "left")
    hit = F.col("_win_id").isNotNull() & _open()
    updated = joined.select(*[
        F.when(hit, F.lit(False)).otherwise(F.col("is_available")).alias(c) if c == "is_available"
        else F.when(hit, F.col("_win_id")).otherwise(F.col("patient_id")).alias(c)
        if c == "patient_id" else slots[c]
        for c in slots.columns])
    return outcomes.drop("id_number"), updated
