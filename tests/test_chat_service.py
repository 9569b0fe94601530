"""The chat service and the confirmations it gives, on made-up messages."""

import datetime
import json

import pytest

from chairside import schemas
from chairside.plans.chat import audit_booking_confirmations, audit_offered_times
from tests.conftest import make_slots, write_tables

DAY = "14-03-2025"
AT = datetime.datetime(2025, 3, 3, 8, 0)

# Both surgeons at eleven, one of them also in the evening.
SLOTS = [("cy marsh", f"{DAY} 11:00", True, None), ("bo lindqvist", f"{DAY} 11:00", True, None),
         ("cy marsh", f"{DAY} 18:30", True, None), ("ada finch", f"{DAY} 09:00", True, None)]


def test_confirmations_against_the_slot_table(spark, roster, tmp_path):
    said = {  # by turn
        1: (f"Booked! Dr. Ada Finch on {DAY} 09:00", "booking_node"),
        2: (f"You are BOOKED! dr. cy marsh, 14th March 2025 at 11:00 am", "booking_node"),
        3: (f"booked! Dr. Bo Lindqvist {DAY} 11:00", "booking_node"),
        4: (f"booked! Dr. Bo Lindqvist {DAY} 12:00", "booking_node"),
        5: (f"booked! Dr. Bo Lindqvist {DAY}", "booking_node"),
        6: ("booked!", "booking_node"),
        7: (f"Dr. Ada Finch is booked on {DAY} 09:00", "booking_node"),
        8: (f"booked! Dr. Ada Finch on {DAY} 09:00", "information_node"), 9: (None, "booking_node")}
    rows = [(1, turn, 3_000_001, name, text, AT) for turn, (text, name) in said.items()]
    slots = [("ada finch", f"{DAY} 09:00", False, "3000001.0"), ("cy marsh", f"{DAY} 11:00", False, "3000002"),
             ("bo lindqvist", f"{DAY} 11:00", True, None)]
    data_dir = write_tables(tmp_path, appointment_slots=make_slots(spark, slots), doctor_roster=roster,
                            chat_messages=spark.createDataFrame(rows + rows[:1], schemas.CHAT_MESSAGES))
    got = {r.turn: (r.slot, r.status) for r in audit_booking_confirmations(spark, data_dir).collect()}
    assert got == {1: (f"{DAY} 09:00", "confirmed"), 2: (f"{DAY} 11:00", "not_theirs"), 3: (f"{DAY} 11:00", "still_open"),
                   4: (f"{DAY} 12:00", "no_slot"), 5: (DAY, "unclear"), 6: (None, "unclear")}


def test_offers_against_the_slot_table(spark, tmp_path):
    info = "information_node"
    said = [  # by turn
        (f"Oral surgeons available on {DAY}:\n\nDr. Bo Lindqvist:\n11:00 AM, 11:00 am\n\nDr. Cy Marsh:\n11:00 AM, 6:30 PM", info),
        (f"14 March 2025: Dr. Ada Finch 09:00, 25:15; 15-03-2025: 9 am", info),
        (f"At 08:00 Dr. Ada Finch is in at 09:00 on {DAY}", info), ("Dr. Ada Finch has time at 09:00", info),
        (f"Dr. Ada Finch is NOT available on {DAY} at 09:00", info), (f"Dr. Ada Finch {DAY} 09:00", "booking_node"), (None, info)]
    rows = [(1, turn, 3_000_001, name, text, AT) for turn, (text, name) in enumerate(said)]
    slots = [("ada finch", f"{DAY} 09:00", True, None), ("ada finch", f"{DAY} 09:00", False, "3000002"),
             ("bo lindqvist", f"{DAY} 11:00", None, None), ("cy marsh", f"{DAY} 18:30", False, "3000002")]
    data_dir = write_tables(tmp_path, appointment_slots=make_slots(spark, slots),
                            chat_messages=spark.createDataFrame(rows + rows[:1], schemas.CHAT_MESSAGES))
    got = sorted((r.turn, r.doctor_name, r.date_slot, r.status) for r in audit_offered_times(spark, data_dir).collect())
    assert got == [
        (0, "bo lindqvist", f"{DAY} 11:00", "taken"), (0, "cy marsh", f"{DAY} 11:00", "no_slot"),
        (0, "cy marsh", f"{DAY} 18:30", "taken"), (1, "ada finch", f"{DAY} 09:00", "open"),
        (1, "ada finch", f"{DAY} 25:15", "no_slot"), (1, "ada finch", "15-03-2025 09:00", "no_slot"),
        (2, "ada finch", f"{DAY} 09:00", "open")]
