"""Streams: a stop and restart from the checkpoint neither loses nor repeats rows."""

import datetime
import uuid

import pytest
from pyspark.sql import functions as F

from chairside.plans import chat, inputs, lookups, request_reports
from chairside.session import checkpoint_root
from chairside.sources.tables import read_table
from chairside.streaming.lookups import answer_lookup_stream


def _arrivals(spark, data_dir):
    """The request log in two arrivals (by seq); the second re-sends some earlier rows."""
    root = f"{checkpoint_root(spark)}/test-landing-{uuid.uuid4().hex[:8]}"
    log = read_table(spark, data_dir, "booking_requests")
    cut = log.agg(F.percentile_approx("seq", 0.5)).first()[0]
    first = log.filter(F.col("seq") <= cut)
    second = log.filter(F.col("seq") > cut).unionByName(first.filter(F.col("seq") % 7 == 0))
    # However late its client time is, a request counts.
    late = F.col("received_at") - F.expr("interval 40 days")
    second = second.withColumn("received_at", F.when(F.col("seq") % 5 == 0, late).otherwise(F.col("received_at")))
    return root, first, second


def _land(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def test_lookup_stream_restart(spark, sf_small):
    root, first, second = _arrivals(spark, sf_small)
    args = (inputs.slots(spark, sf_small), read_table(spark, sf_small, "doctor_roster"),
            read_table(spark, sf_small, "specialties"), f"{root}/sink", f"{root}/cp")
    _land(first, f"{root}/in")
    answer_lookup_stream(spark, f"{root}/in", "*.parquet", *args)
    # Stopped; more files land; the query resumes from the same checkpoint.
    _land(second, f"{root}/in")
    got = answer_lookup_stream(spark, f"{root}/in", "*.parquet", *args)
    assert got.count() == got.select("seq").distinct().count()
    a1 = lookups.answer_doctor_availability(spark, sf_small).select("seq", "status")
    a2 = lookups.answer_specialization_availability(spark, sf_small).select("seq", "status")
    want = {r.seq: r.status for r in a1.unionByName(a2).collect()}
    assert {r.seq: r.status for r in got.collect()} == want


def test_route_label_stream_restart(spark, sf_small):
    from chairside.plans import chat
    from chairside.streaming.routes import label_route_stream

    root = f"{checkpoint_root(spark)}/test-routes-{uuid.uuid4().hex[:8]}"
    msgs = read_table(spark, sf_small, "chat_messages")
    cut = msgs.agg(F.percentile_approx("sent_at", 0.5)).first()[0]
    first = msgs.filter(F.col("sent_at") <= F.lit(cut))
    second = msgs.filter(F.col("sent_at") > F.lit(cut)).unionByName(
        first.filter(F.col("conv_id") % 5 == 0))
    _land(first, f"{root}/in")
    label_route_stream(spark, f"{root}/in", "*.parquet", f"{root}/sink", f"{root}/cp")
    _land(second, f"{root}/in")
    got = label_route_stream(spark, f"{root}/in", "*.parquet", f"{root}/sink", f"{root}/cp")
    want = chat.label_conversation_routes(spark, sf_small)
    cols = want.columns
    assert got.count() == want.count()
    assert got.select(*cols).exceptAll(want).count() == 0


def test_envelope_stream_restart(spark, sf_small):
    from chairside.plans import chat
    from chairside.streaming.envelopes import ingest_envelope_stream

    root = f"{checkpoint_root(spark)}/test-envelopes-{uuid.uuid4().hex[:8]}"
    env = read_table(spark, sf_small, "chat_envelopes")
    cut = env.agg(F.percentile_approx("envelope_id", 0.5)).first()[0]
    _land(env.filter(F.col("envelope_id") <= cut), f"{root}/in")
    ingest_envelope_stream(spark, f"{root}/in", "*.parquet", f"{root}/out", f"{root}/cp")
    _land(env.filter(F.col("envelope_id") > cut), f"{root}/in")
    got = ingest_envelope_stream(spark, f"{root}/in", "*.parquet", f"{root}/out", f"{root}/cp")
    want = chat.ingest_chat_envelopes(spark, sf_small)
    cols = want.columns
    assert got.count() == want.count()
    assert got.select(*cols).exceptAll(want).count() == 0
    messages = spark.read.parquet(f"{root}/out/messages")
    quarantine = spark.read.parquet(f"{root}/out/quarantine")
    accepted = want.filter(F.col("status") == "accepted")
    assert messages.count() == accepted.count() == messages.select("conv_id").distinct().count()
    assert quarantine.count() == want.count() - accepted.count()


def test_request_count_stream_updates_late_windows(spark, sf_small):
    from chairside.plans import request_reports
    from chairside.streaming.request_counts import count_request_windows

    root = f"{checkpoint_root(spark)}/test-counts-{uuid.uuid4().hex[:8]}"
    log = read_table(spark, sf_small, "booking_requests")
    cut = log.agg(F.percentile_approx("seq", 0.5)).first()[0]
    _land(log.filter(F.col("seq") <= cut), f"{root}/in")
    count_request_windows(spark, f"{root}/in", "*.parquet", f"{root}/sink", f"{root}/cp")
    # The second arrival carries later rows, late rows for early hours and re-sent copies.
    _land(log.filter(F.col("seq") > cut).unionByName(log.filter(F.col("seq") % 11 == 0)),
          f"{root}/in")
    got = count_request_windows(spark, f"{root}/in", "*.parquet", f"{root}/sink", f"{root}/cp")
    want = request_reports.hourly_request_volume(spark, sf_small)
    assert got.count() == want.count()
    assert got.select(*want.columns).exceptAll(want).count() == 0


@pytest.fixture(scope="module")
def many_files(spark, sf_small, tmp_path_factory):
    """The tables as folders of several files each."""
    root = tmp_path_factory.mktemp("many-files")
    for name in ("booking_requests", "chat_envelopes", "chat_messages", "appointment_slots", "doctor_roster",
                 "specialties"):
        read_table(spark, sf_small, name).repartition(3).write.parquet(f"{root}/{name}.parquet")
    return str(root)


def _same_rows(got, want):
    assert got.count() == want.count() > 0
    assert got.select(want.columns).exceptAll(want).isEmpty()
