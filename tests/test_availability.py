"""Availability answers and bookings from them, on a few made-up slots."""

from chairside.operators import  updates
from chairside.operators.validate import validate_requests
from chairside.sources.slot_file import normalize_slots
from tests.conftest import make_requests, make_slots

DAY = "14-03-2025"


def _ask(spark, roster, specialties, op, who, days=(DAY,), ids=None, match_time=False):
    named = (who, None) if op == "by_doctor" else (None, who)
    rows = [(i, op, *named, day, None, ids and ids + i) for i, day in enumerate(days)]
    return validate_requests(make_requests(spark, rows), roster, specialties, match_time)


SURGEONS = [("cy marsh", f"{DAY} 11:00", True, None), ("bo lindqvist", f"{DAY} 15:00", True, None),
            ("bo lindqvist", f"{DAY} 11:00", True, None), ("cy marsh", f"{DAY} 16:00", False, "3000009.0")]


def _check_and_book(spark, roster, specialties, wishes, match_time=False):
    asked = _ask(spark, roster, specialties, "by_specialization", "oral_surgeon", wishes, 3_000_100, match_time)
    outcomes, table = updates.check_and_book(
        normalize_slots(make_slots(spark, SURGEONS)),
        asked.select("seq", "status", "specialization", "slot", "id_number"), match_time)
    return ({r.seq: r.date_slot and f"{r.doctor_name} {r.date_slot[11:]}" or r.status for r in outcomes.collect()},
            {r.slot_seq: r.patient_id for r in table.collect() if r.is_available is False})


def test_each_request_books_the_next_slot_listed(spark, roster, specialties):
    outcomes, held = _check_and_book(spark, roster, specialties, [DAY] * 4 + ["15-03-2025"])
    assert outcomes == {0: "bo lindqvist 15:00", 1: "bo lindqvist 11:00", 2: "cy marsh 11:00",
                        3: "fully_booked", 4: "no_schedule"}
    assert held == {1: 3_000_100, 2: 3_000_101, 0: 3_000_102, 3: 3_000_009}


def test_requests_for_a_time(spark, roster, specialties):
    wishes = [f"{DAY} {t}" for t in ("11:00", "16:00", "11:00", "11:00", "07:00")] + [DAY]
    outcomes, held = _check_and_book(spark, roster, specialties, wishes, match_time=True)
    assert outcomes == {0: "bo lindqvist 11:00", 1: "fully_booked", 2: "cy marsh 11:00", 3: "fully_booked",
                        4: "no_schedule", 5: "invalid_date"}
    assert held == {2: 3_000_100, 0: 3_000_102, 3: 3_000_009}
