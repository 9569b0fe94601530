"""Repairing and extending the schedule, the night job and the closure, on made-up slots."""

import pytest

from chairside.operators import schedule
from chairside.plans import schedule as jobs
from chairside.sources.slot_file import normalize_slots
from tests.conftest import make_requests, make_roster, make_slots, write_tables

ANN, BEN = "3000001.0", "3000002"


def _repair(spark, roster, rows):
    repaired, aside = schedule.repair_slots(normalize_slots(make_slots(spark, rows)), roster)
    return ({(r.slot_seq, r.doctor_name, r.date_slot, r.is_available, r.patient_id) for r in repaired.collect()},
            {(r.slot_seq, r.reason) for r in aside.collect()}, repaired)


def test_repair(spark, roster):
    at, late = "14-03-2025 09:00", "14-03-2025 16:00"
    rows, aside, repaired = _repair(spark, roster, [
        (" Ada Finch", at, True, None),           # 0: a copy below is taken
        ("ada finch", at + " ", False, ANN),  # 1
        ("ada finch", at, None, BEN),             # 2: names somebody else
        ("ada finch", at, True, BEN),             # 3: open, so its patient does not count
        ("bo lindqvist", at, True, ANN),          # 4
        ("cy marsh", at, False, None),            # 5
        ("who", at, True, None), ("cy marsh", "14-03-2025", True, None), ("cy marsh", "31-02-2025 09:00", True, None),
        ("cy marsh", "14-03-2025 24:00", True, None), ("who", "soon", True, None),
        ("cy marsh", late, True, None), ("cy marsh", late, True, None)])
    assert rows == {(0, "ada finch", at, False, 3_000_001), (4, "bo lindqvist", at, True, None),
                    (5, "cy marsh", at, False, None), (11, "cy marsh", late, True, None)}
    assert aside == {(2, "other_patient"), (6, "unknown_doctor"), (7, "bad_datetime"), (8, "bad_datetime"),
                     (9, "bad_datetime"), (10, "unknown_doctor")}
    again, nothing = schedule.repair_slots(repaired, roster)
    assert again.exceptAll(repaired).isEmpty() and again.count() == 4 and nothing.isEmpty()


def test_rows_are_read_and_checked_once(spark, roster):
    slots = normalize_slots(make_slots(spark, [(" Ada Finch", "14-03-2025 09:00", True, None)]))
    for table in schedule.repair_slots(slots, roster):
        plan = table._jdf.queryExecution().optimizedPlan().toString()
        assert "to_timestamp" not in plan and "lower(" not in plan and "regexp" not in plan


def test_the_roster_decides_the_specialization_unless_it_has_two(spark):
    roster = make_roster(spark, {"ada finch": "oral_surgeon", "bo lindqvist": "oral_surgeon"}).unionByName(
        make_roster(spark, {"bo lindqvist": "orthodontist"}))
    rows = [("ada finch", "14-03-2025 09:00", True, None), ("bo lindqvist", "14-03-2025 09:00", True, None)]
    repaired, _ = schedule.repair_slots(normalize_slots(make_slots(spark, rows)), roster)
    assert {r.doctor_name: r.specialization for r in repaired.collect()} == {
        "ada finch": "oral_surgeon", "bo lindqvist": "oral_surgeon"}


@pytest.fixture(scope="module")
def clinic(spark, roster, specialties, tmp_path_factory):
    slots = [("ada finch", "02-12-2024 09:00", True, None), ("ada finch", "24-12-2024 10:00", False, ANN),
             ("ada finch", "24-12-2024 09:00", False, BEN), ("ada finch", "05-01-2025 09:00", True, None),
             ("ada finch", "06-01-2025 11:00", True, None), ("Ada Finch", "06-01-2025 08:30", True, None),
             ("bo lindqvist", "23-12-2024 09:00", False, ANN), ("bo lindqvist", "06-01-2025 08:30", False, None)]
    log = [(1, "book", "ada finch", None, "06-01-2025 08:30", None, 3_000_003),
           (2, "book", "ada finch", None, "03-02-2025 08:30", None, 3_000_003)]
    return write_tables(tmp_path_factory.mktemp("clinic"), doctor_roster=roster, specialties=specialties,
                        appointment_slots=make_slots(spark, slots), booking_requests=make_requests(spark, log * 2))


# Four weeks after the last four weeks of the clinic above, which end on 06-01-2025.
NEW = [(8, "20-01-2025 09:00", "bo lindqvist"), (9, "21-01-2025 09:00", "ada finch"), (10, "21-01-2025 10:00", "ada finch"),
       (11, "02-02-2025 09:00", "ada finch"), (12, "03-02-2025 08:30", "ada finch"), (13, "03-02-2025 08:30", "bo lindqvist"),
       (14, "03-02-2025 11:00", "ada finch")]


def test_new_weeks(spark, clinic):
    table = jobs.extend_schedule(spark, clinic)
    added = table.sort("slot_seq").collect()
    assert [(r.slot_seq, r.date_slot, r.doctor_name) for r in added] == NEW
    assert all(r.is_available and r.patient_id is None for r in added)
    assert schedule.new_slots(table.limit(0), None).count() == 0


def test_the_night_job(spark, clinic):
    final = {r.slot_seq: (r.doctor_name, r.is_available, r.patient_id)
             for r in jobs.nightly_schedule_update(spark, clinic).collect()}
    assert len(final) == 8 + len(NEW)
    # Booked by its mended name; no request can take a slot that this run adds.
    assert final[5] == ("ada finch", False, 3_000_003) and final[12] == ("ada finch", True, None)


def test_the_closure(spark, clinic):
    moves = {(r.doctor_name, r.date_slot): (r.new_slot, r.status, r.reply)
             for r in jobs.reschedule_holiday_closure(spark, clinic).collect()}
    first, second = "06-01-2025 08:30", "06-01-2025 11:00"
    reply = "✓ Appointment successfully rescheduled from 24-12-2024 {} to {} with Dr. Ada Finch"
    assert moves == {("ada finch", "24-12-2024 09:00"): (first, "rescheduled", reply.format("09:00", first)),
                     ("ada finch", "24-12-2024 10:00"): (second, "rescheduled", reply.format("10:00", second)),
                     ("bo lindqvist", "23-12-2024 09:00"): (None, "unplaced", None)}
