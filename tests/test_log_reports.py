"""Reports over the replayed log against direct computations from its outcomes."""

import datetime

from pyspark.sql import functions as F
from chairside.plans import booking, inputs, log_reports


def test_lost_races_and_lead_times(spark, sf_small):
    result = booking.booking_log(spark, sf_small)
    outcomes = [r.asDict() for r in result.outcomes.collect()]
    slots = [r.asDict() for r in inputs.slots(spark, sf_small).collect()]
    open_keys = {(s["doctor_name"], s["date_slot"]) for s in slots if s["is_available"] is True}

    winners = []
    for o in outcomes:
        if o["status"] == "booked":
            winners.append((o["doctor_name"], o["slot"], o["seq"]))
        elif o["status"] == "rescheduled":
            winners.append((o["doctor_name"], o["new_slot"], o["seq"]))
    want = {}
    for o in outcomes:
        if o["op"] == "book" and o["status"] == "already_booked" \
                and (o["doctor_name"], o["slot"]) in open_keys:
            want[o["seq"]] = sum(1 for d, s, q in winners
                                 if d == o["doctor_name"] and s == o["slot"] and q < o["seq"])
    got = {r.seq: r.earlier_winners for r in
           log_reports.lost_booking_races(spark, sf_small).collect()}
    assert got == want

    spec_of = {}
    for s in sorted(slots, key=lambda s: s["slot_seq"]):
        spec_of.setdefault((s["doctor_name"], s["date_slot"]), s["specialization"])
    leads = {}
    for o in outcomes:
        if o["op"] == "book" and o["status"] == "booked":
            day = datetime.datetime.strptime(o["slot"][:10], "%d-%m-%Y").date()
            lead = (day - o["received_at"].date()).days
            leads.setdefault(spec_of.get((o["doctor_name"], o["slot"])), []).append(lead)
    got = {r.specialization: r for r in
           log_reports.booking_lead_time_by_specialization(spark, sf_small).collect()}
    assert set(got) == set(leads)
    for spec, values in leads.items():
        values.sort()
        median = next(v for v in values if 2 * sum(1 for x in values if x <= v) >= len(values))
        r = got[spec]
        assert (r.bookings, r.median_days, r.min_days, r.max_days) == \
            (len(values), median, values[0], values[-1])
        assert abs(r.mean_days - sum(values) / len(values)) < 1e-9


def test_change_set_merge_is_idempotent(spark, sf_small):
    initial = inputs.slots(spark, sf_small)
    after = booking.booking_log(spark, sf_small).slots
    changes = log_reports.slot_changes(initial, after)
    once = log_reports.merge_changes(initial, changes)
    twice = log_reports.merge_changes(once, changes)
    cols = ["slot_seq", "is_available", "patient_id"]
    assert once.select(*cols).exceptAll(after.select(*cols)).count() == 0
    assert twice.select(*cols).exceptAll(once.select(*cols)).count() == 0
    assert changes.filter(F.col("before_available").eqNullSafe(F.col("after_available"))
                          & F.col("before_patient").eqNullSafe(F.col("after_patient"))).count() == 0
