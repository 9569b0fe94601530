"""Jobs over the chat entry point and the stored transcripts."""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chairside.functions import text
from chairside.functions.dates import parse_day
from chairside.operators import request_text, routing_model, transcripts, updates
from chairside.operators.sizing import broadcast_if_small
from chairside.plans import inputs
from chairside.session import new_work_dir
from chairside.sources import envelopes as env
from chairside.sources.tables import read_table


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return transcripts.distinct_messages(read_table(spark, data_dir, "chat_messages"))


def _parsed_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    return env.parse_envelopes(read_table(spark, data_dir, "chat_envelopes"))


def ingest_chat_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept well-typed envelopes as opening messages; quarantine the rest.

    Accepted rows are written as transcript rows and rejected rows, with
    their status and body, to a quarantine folder.
    """
    parsed = _parsed_envelopes(spark, data_dir)
    out = new_work_dir(spark, "envelopes")
    parsed.write.parquet(f"{out}/parsed")
    parsed = spark.read.parquet(f"{out}/parsed")
    env.opening_messages(parsed).write.parquet(f"{out}/messages")
    env.quarantine(parsed).write.parquet(f"{out}/quarantine")
    return parsed.select("envelope_id", "status", "id_number", "content", "turn", "name")


def envelope_rejects_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Envelopes per ingest status and their share of all envelopes."""
    counts = _parsed_envelopes(spark, data_dir).groupBy("status") \
        .agg(F.count(F.lit(1)).alias("envelopes"))
    # The window spans the few status rows of the aggregate, not the envelopes.
    total = F.sum("envelopes").over(Window.partitionBy())
    return counts.select("status", "envelopes", (F.col("envelopes") / total).alias("share"))


def repeated_envelope_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bodies posted more than once (exact text), such as client retries."""
    e = read_table(spark, data_dir, "chat_envelopes").filter(F.col("body").isNotNull())
    return (e.groupBy("body").agg(
        F.min("envelope_id").alias("first_envelope_id"), F.count(F.lit(1)).alias("copies"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"))
        .filter(F.col("copies") >= 2).drop("body"))


def envelopes_without_transcript(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted envelopes lacking a transcript, and transcripts lacking an accepted envelope."""
    parsed = _parsed_envelopes(spark, data_dir).select(
        F.col("envelope_id").alias("id"), "status")
    convs = read_table(spark, data_dir, "chat_messages").select(F.col("conv_id").alias("id")) \
        .dropDuplicates().withColumn("_has", F.lit(True))
    j = parsed.join(convs, "id", "full")
    problem = (F.when(F.col("status").isNull(), "no_envelope")
               .when((F.col("status") == "accepted") & F.col("_has").isNull(), "no_transcript")
               .when((F.col("status") != "accepted") & F.col("_has"), "rejected_envelope"))
    return j.select("id", problem.alias("problem")).filter(F.col("problem").isNotNull())


def label_conversation_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyword routing rules' next step and rule number after every message."""
    return transcripts.label_routes(_messages(spark, data_dir))


def extract_booking_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Doctor, date and 24-hour time from each conversation's latest information reply."""
    return transcripts.booking_details(_messages(spark, data_dir))


def compact_transcript_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each conversation as a gap-free sequence; written to a new folder."""
    compacted = transcripts.compact_turns(_messages(spark, data_dir))
    out = new_work_dir(spark, "transcripts")
    compacted.write.parquet(out)
    return spark.read.parquet(out)


def conversation_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One document per conversation with its ordered messages, written as JSON lines."""
    m = _messages(spark, data_dir)
    docs = m.groupBy("conv_id").agg(
        F.min_by("id_number", "turn").alias("id_number"),
        F.min("sent_at").alias("started_at"),
        F.sort_array(F.collect_list(F.struct("turn", "name", "content"))).alias("messages"))
    out = new_work_dir(spark, "documents")
    docs.write.option("ignoreNullFields", "false").json(out)
    return docs


def conversation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per conversation: message counts by speaker, cap reached, final routing decision."""
    m = _messages(spark, data_dir)
    labels = transcripts.label_routes(m)
    final = labels.groupBy("conv_id").agg(F.max_by("next_node", "turn").alias("final_next"))

    def n(cond):
        return F.count(F.when(cond, True))

    per = m.groupBy("conv_id").agg(
        F.min_by("id_number", "turn").alias("id_number"),
        F.count(F.lit(1)).alias("messages"),
        n(F.col("name").isNull()).alias("user_messages"),
        n(F.col("name") == transcripts.INFO).alias("info_replies"),
        n(F.col("name") == transcripts.BOOKING).alias("booking_replies"),
        F.max("turn").alias("last_turn"))
    return per.join(final, "conv_id").select(
        "conv_id", "id_number", "messages", "user_messages", "info_replies", "booking_replies",
        "last_turn",
        ((F.col("info_replies") + F.col("booking_replies")) >= transcripts.STEP_CAP).alias("capped"),
        "final_next")


def decisions_without_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded routing decisions whose message is not in the transcript store."""
    d = read_table(spark, data_dir, "route_decisions")
    m = read_table(spark, data_dir, "chat_messages").select("conv_id", "turn")
    return d.join(m, ["conv_id", "turn"], "left_anti").select("conv_id", "turn", "next_node")


def doctor_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each name after 'Dr.' appears in information replies."""
    return transcripts.doctor_mentions(_messages(spark, data_dir))


def invalid_extracted_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete extractions whose time or date cannot be a real appointment."""
    d = transcripts.booking_details(_messages(spark, data_dir)).filter(F.col("complete"))
    hour = F.get(F.split("time", ":"), 0).try_cast("int")
    minute = F.get(F.split("time", ":"), 1).try_cast("int")
    time_ok = F.coalesce((hour <= 23) & (minute <= 59), F.lit(False))
    date_ok = parse_day(F.col("date")).isNotNull()
    return d.select("conv_id", "doctor_name", "date", "time", time_ok.alias("time_ok"),
                    date_ok.alias("date_ok")).filter(~F.col("time_ok") | ~F.col("date_ok"))


def router_rule_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agreement of recorded decisions with the keyword rules, per rule."""
    labels = transcripts.label_routes(_messages(spark, data_dir))
    d = read_table(spark, data_dir, "route_decisions").dropDuplicates(["conv_id", "turn"]) \
        .select("conv_id", "turn", F.col("next_node").alias("_recorded"))
    j = labels.join(d, ["conv_id", "turn"])
    agg = j.groupBy("rule").agg(
        F.count(F.lit(1)).alias("decisions"),
        F.count(F.when(F.col("next_node") == F.col("_recorded"), True)).alias("agree"))
    return agg.withColumn("agreement", F.col("agree") / F.col("decisions"))


def transcript_gaps_and_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversations with lost turns, twice-written rows, or no turn 0.

    missing_turns = (highest turn + 1) - distinct turns; repeated_rows =
    rows - distinct (conv_id, turn) pairs; no_opening = no row with turn 0.
    """
    raw = read_table(spark, data_dir, "chat_messages")
    per = raw.groupBy("conv_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct("turn").alias("_turns"),
        F.max("turn").alias("_last"),
        F.max((F.col("turn") == 0).cast("int")).alias("_zero"))
    out = per.select(
        "conv_id",
        (F.col("_last") + 1 - F.col("_turns")).alias("missing_turns"),
        (F.col("_rows") - F.col("_turns")).alias("repeated_rows"),
        (F.coalesce(F.col("_zero"), F.lit(0)) == 0).alias("no_opening"))
    return out.filter((F.col("missing_turns") > 0) | (F.col("repeated_rows") > 0)
                      | F.col("no_opening"))


def book_from_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book what each conversation that reached the booking step asked for.

    Conversations are served in the order of their first booking reply
    (sent_at, then conv_id); per slot key the first gets it if it is open.
    """
    m = _messages(spark, data_dir)
    reached = m.filter(F.col("name") == transcripts.BOOKING).groupBy("conv_id").agg(
        F.min(F.struct("sent_at", "conv_id")).alias("_order"))
    who = m.groupBy("conv_id").agg(F.min_by("id_number", "turn").alias("id_number"))
    details = transcripts.booking_details(m).join(reached, "conv_id").join(who, "conv_id")
    names = broadcast_if_small(read_table(spark, data_dir, "doctor_roster")
                               .select(F.col("doctor_name").alias("_roster")).dropDuplicates())
    req = details.withColumn(
        "slot", F.when(F.col("complete"), F.concat_ws(" ", "date", "time"))) \
        .join(names, F.col("doctor_name") == F.col("_roster"), "left")
    pre = (F.when(~F.col("complete"), "incomplete")
           .when(F.col("_roster").isNull(), "invalid_doctor")
           .when(~text.is_datetime_text(F.col("slot")), "invalid_date")
           .when(~text.is_patient_id(F.col("id_number")), "invalid_id"))
    req = req.withColumn("_pre", pre)
    valid = req.filter(F.col("_pre").isNull()).select(
        F.col("conv_id").alias("seq"), "doctor_name", "slot", "id_number", "_order")
    outcomes, updated = updates.book_first_wins(inputs.slots(spark, data_dir), valid,
                                                order="_order")
    updated.write.parquet(new_work_dir(spark, "transcript-bookings"))
    booked = outcomes.select(F.col("seq").alias("conv_id"), F.col("status").alias("_st"))
    return req.join(booked, "conv_id", "left").select(
        "conv_id", "doctor_name",
        F.when(F.col("complete"), F.col("slot")).alias("date_slot"),
        F.coalesce(F.col("_pre"), F.col("_st")).alias("status"))


def route_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a router on recorded decisions and predict the held-out conversations.

    Conversations with conv_id % 10 = 0 are held out. The model and the test
    accuracy (with the keyword rules' accuracy on the same rows) are written
    to a fresh folder.
    """
    m = _messages(spark, data_dir)
    feats = routing_model.route_features(m)
    d = read_table(spark, data_dir, "route_decisions").dropDuplicates(["conv_id", "turn"]) \
        .select("conv_id", "turn", F.col("next_node").alias("label_text"))
    examples = feats.join(d, ["conv_id", "turn"])
    held_out = (F.col("conv_id") % 10) == 0
    out = new_work_dir(spark, "router")
    examples.write.parquet(f"{out}/examples")
    examples = spark.read.parquet(f"{out}/examples")
    model = routing_model.train_router(examples.filter(~held_out))
    model.write().save(f"{out}/model")
    scored = routing_model.predict_routes(model, examples.filter(held_out))
    result = scored.select("conv_id", "turn", "predicted", "label_text", "next_node")
    result.write.parquet(f"{out}/predictions")
    result = spark.read.parquet(f"{out}/predictions")
    acc = result.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("predicted") == F.col("label_text")).cast("double")).alias("model"),
        F.avg((F.col("next_node") == F.col("label_text")).cast("double")).alias("rules"),
    ).first()
    metrics = {"test_rows": acc["rows"], "model_accuracy": acc["model"],
               "rules_accuracy": acc["rules"]}
    spark.createDataFrame([(json.dumps(metrics),)], "value string") \
        .write.text(f"{out}/metrics")
    logging.getLogger(__name__).info("router test accuracy %s (model saved to %s/model)",
                                     metrics, out)
    return result.select("conv_id", "turn", "predicted")


def audit_booking_confirmations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message that told a patient they were booked, compared with the slot table.

    The doctor, date and time are read back from the message. 'confirmed' means
    that the slot is taken by this patient; the other statuses say what is
    there instead.
    """
    said = _messages(spark, data_dir).filter(
        (F.col("name") == transcripts.BOOKING) & F.lower("content").contains("booked!"))
    date, time = (F.get(found(F.col("content")), 0) for found in (request_text.all_dates, request_text.all_times))
    said = said.select("conv_id", "turn", "id_number", request_text.first_doctor(F.col("content")).alias("doctor_name"),
                       date.alias("_date"), time.alias("_time")).withColumn(
        "slot", F.nullif(F.concat_ws(" ", "_date", "_time"), F.lit("")))
    # One row per slot, with all patients that its copies name.
    taken = ~F.col("is_available") & F.col("patient_id").isNotNull()
    table = inputs.slots(spark, data_dir).groupBy("doctor_name", F.col("date_slot").alias("slot")).agg(
        F.coalesce(F.bool_or("is_available"), F.lit(False)).alias("_open"),
        F.collect_set(F.when(taken, F.col("patient_id"))).alias("_patients"))
    status = (F.when(F.col("doctor_name").isNull() | F.col("_date").isNull() | F.col("_time").isNull(), "unclear")
              .when(F.array_contains("_patients", F.col("id_number")), "confirmed")
              .when(F.col("_open"), "still_open").when(F.col("_open").isNotNull(), "not_theirs").otherwise("no_slot"))
    return said.join(table, ["doctor_name", "slot"], "left").select(
        "conv_id", "turn", "id_number", "doctor_name", "slot", status.alias("status"))


def audit_offered_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every appointment time that an information reply offered, compared with the slot table.

    'open' means that the slot was open, 'taken' that it exists but was not, and
    'no_slot' that there is none. Replies that say nothing is available offer nothing.
    """
    said = F.lower("content")
    given = _messages(spark, data_dir).filter(
        (F.col("name") == transcripts.INFO) & ~said.contains("no available") & ~said.contains("not available"))
    table = inputs.slots(spark, data_dir).groupBy("doctor_name", "date_slot").agg(
        F.coalesce(F.bool_or("is_available"), F.lit(False)).alias("_open"))
    status = F.when(F.col("_open"), "open").when(F.col("_open").isNotNull(), "taken").otherwise("no_slot")
    return request_text.offers(given).join(table, ["doctor_name", "date_slot"], "left").select(
        "conv_id", "turn", "doctor_name", "date_slot", status.alias("status"))
