"""Reports over a small booking log and a few chat turns, with results worked out by hand."""

import datetime

import pytest

from chairside import schemas
from chairside.plans import booking, chat, estimates, log_reports
from tests.conftest import make_requests, make_slots, write_tables

NINE, TEN, LATE = "14-03-2025 09:00", "14-03-2025 10:00", "14-03-2025 17:00"
ANN, BEN = 3_000_001, 3_000_002
SLOTS = [("ada finch", NINE, True, None), ("ada finch", TEN, False, f"{BEN}.0"), ("cy marsh", LATE, True, None)]

# One request a minute from 07:00 on 3 March 2025, and its outcome.
LOG = [("book", "ada finch", NINE, None, ANN, "booked"),
       ("book", "ada finch", NINE, None, BEN, "already_booked"),
       ("reschedule", "ada finch", TEN, NINE, BEN, "new_slot_unavailable"),
       ("cancel", "ada finch", NINE, None, ANN, "cancelled"),
       ("reschedule", "ada finch", TEN, NINE, BEN, "rescheduled"),
       ("cancel", "cy marsh", LATE, None, ANN, "not_found"),
       ("reschedule", "cy marsh", TEN, LATE, ANN, "not_found"),
       ("book", "cy marsh", TEN, None, ANN, "no_slot"),
       ("book", "Cy Marsh", LATE, None, ANN, "invalid_doctor"),
       ("book", "cy marsh", LATE, None, 12, "invalid_id")]

# Chat turns made up for the test: two conversations want the same appointment,
# one names no time, and one never reaches the booking step.
AT = datetime.datetime(2025, 3, 4, 12, 0)
OFFER = "How about Dr. Cy Marsh, 14-03-2025, 5:00 PM?"
MESSAGES = [(conv_id, turn, 3_000_010 + conv_id, name, content, AT + datetime.timedelta(minutes=minute))
            for conv_id, turn, name, content, minute in [
                (1, 0, None, "Ein Termin, bitte – danke", 0), (1, 1, "information_node", OFFER, 1),
                (1, 2, "booking_node", "done", 9),
                (2, 0, None, None, 0), (2, 1, "information_node", OFFER, 2), (2, 2, "booking_node", "done", 3),
                (2, 2, "booking_node", "done", 3),
                (3, 1, "information_node", "Dr. Cy Marsh, 14-03-2025", 1), (3, 2, "booking_node", "done", 2),
                (4, 0, None, "where are you?", 0)]]


@pytest.fixture(scope="module")
def log_dir(spark, roster, specialties, tmp_path_factory):
    requests = make_requests(spark, [(i, op, doctor, None, slot, new, patient)
                                     for i, (op, doctor, slot, new, patient, _) in enumerate(LOG)])
    return write_tables(tmp_path_factory.mktemp("log"), appointment_slots=make_slots(spark, SLOTS), doctor_roster=roster,
                        specialties=specialties, booking_requests=requests,
                        chat_messages=spark.createDataFrame(MESSAGES, schemas.CHAT_MESSAGES))


def _rows(df):
    return {tuple(r) for r in df.collect()}


def test_outcomes(spark, log_dir):
    assert _rows(booking.apply_booking_log(spark, log_dir)) == {(i, r[0], r[5]) for i, r in enumerate(LOG)}
    counts = {("book", s, 1, 0.2) for s in ("booked", "already_booked", "no_slot", "invalid_doctor", "invalid_id")}
    counts |= {("cancel", s, 1, 0.5) for s in ("cancelled", "not_found")}
    counts |= {("reschedule", s, 1, 1 / 3) for s in ("new_slot_unavailable", "rescheduled", "not_found")}
    assert _rows(log_reports.request_outcome_summary(spark, log_dir)) == counts
    assert _rows(log_reports.daily_booking_outcomes(spark, log_dir)) == {
        (datetime.date(2025, 3, 3), op, status, n) for op, status, n, _ in counts}


def test_contention_counts_valid_bookings_only(spark, log_dir):
    assert _rows(log_reports.doctor_contention(spark, log_dir)) == {
        ("ada finch", 2, 1, 1, 0, 1), ("cy marsh", 1, 0, 0, 1, 1)}


def test_holdings_after_the_log(spark, log_dir):
    assert _rows(log_reports.patient_holdings_after_log(spark, log_dir)) == {(BEN, 1, 1, 1)}


def test_slots_as_of_a_moment(spark, log_dir):
    # Until then only the first three requests had come in.
    state = booking.slot_state_as_of(spark, log_dir, cutoff="2025-03-03 07:02:30")
    assert {r.slot_seq: r.patient_id for r in state.collect()} == {0: ANN, 1: BEN, 2: None}


def test_reschedules_alone(spark, log_dir):
    # Without the bookings the slot at nine is open for the first request.
    assert _rows(booking.reschedule_requests(spark, log_dir)) == {
        (2, "rescheduled"), (4, "new_slot_unavailable"), (6, "not_found")}


def test_booking_replies(spark, log_dir):
    ada, cy = "Dr. Ada Finch", "Dr. Cy Marsh"
    assert [r.reply for r in booking.render_booking_replies(spark, log_dir).sort("seq").collect()] == [
        f"✓ Appointment successfully booked!\nDoctor: {ada}\nDate & Time: {NINE}\nPatient ID: {ANN}",
        f"The slot at {NINE} with {ada} is already booked.",
        f"{ada} is not available at {NINE}. Please choose another time slot.",
        f"✓ Appointment successfully cancelled for patient ID {ANN} with {ada} on {NINE}",
        f"✓ Appointment successfully rescheduled from {TEN} to {NINE} with {ada}",
        f"No appointment found for patient ID {ANN} with {cy} on {LATE}",
        f"No appointment found for patient ID {ANN} with {cy} on {TEN}",
        f"No appointment slot exists for {cy} at {TEN}. Please check availability first.", None, None]


def test_most_requested_doctors(spark, log_dir):
    assert _rows(estimates.approx_top_requested_doctors(spark, log_dir)) == {("ada finch", 5.0), ("cy marsh", 5.0)}


def test_conversations_book_in_the_order_they_reached_booking(spark, log_dir):
    assert {r.conv_id: (r.date_slot, r.status) for r in chat.book_from_transcripts(spark, log_dir).collect()} == {
        1: (LATE, "already_booked"), 2: (LATE, "booked"), 3: (None, "incomplete")}


def test_conversation_documents(spark, log_dir):
    got = {r.conv_id: r for r in chat.conversation_documents(spark, log_dir).collect()}
    assert set(got) == {1, 2, 3, 4} and (got[2].id_number, got[2].started_at) == (3_000_012, AT)
    assert [tuple(m) for m in got[2].messages] == [(0, None, None), (1, "information_node", OFFER), (2, "booking_node", "done")]
    assert got[1].messages[0].content == "Ein Termin, bitte – danke"
