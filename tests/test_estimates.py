"""Sketch-based estimates stay within their allowed error of the exact values."""

from pyspark.sql import functions as F
from chairside.plans import estimates
from chairside.sources.tables import read_table


def _within(est, exact):
    return abs(est - exact) <= 1 if exact < 100 else abs(est - exact) <= 0.05 * exact


def test_distinct_patients(spark, odd_dir):
    raw = read_table(spark, odd_dir, "booking_requests").filter(F.col("id_number").isNotNull())
    exact = {r.day: r.n for r in raw.groupBy(F.to_date("received_at").alias("day"))
             .agg(F.count_distinct("id_number").alias("n")).collect()}
    got = {r.day: r.patients_est for r in
           estimates.approx_daily_distinct_requesters(spark, odd_dir).collect()}
    assert set(got) == set(exact)
    assert all(_within(got[d], exact[d]) for d in exact)
    by_doc = raw.filter(F.col("doctor_name").isNotNull())
    exact = {r.doctor_name: r.n for r in by_doc.groupBy("doctor_name")
             .agg(F.count_distinct("id_number").alias("n")).collect()}
    got = {r.doctor_name: r.patients_est for r in
           estimates.approx_distinct_patients_by_doctor(spark, odd_dir).collect()}
    assert set(got) == set(exact)
    assert all(_within(got[d], exact[d]) for d in exact)
