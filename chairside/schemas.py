"""Declared schemas of the input tables. Readers bind columns by name."""

from pyspark.sql import types as T

SPECIALTIES = T.StructType([
    T.StructField("specialization", T.StringType()),
    T.StructField("label", T.StringType()),
])

DOCTOR_ROSTER = T.StructType([
    T.StructField("doctor_id", T.LongType()),
    T.StructField("doctor_name", T.StringType()),
    T.StructField("specialization", T.StringType()),
])

# The availability file as the booking application stores it: patient ids are
# text because the file round-trips through a float column ("1234567.0").
APPOINTMENT_SLOTS = T.StructType([
    T.StructField("slot_seq", T.LongType()),
    T.StructField("date_slot", T.StringType()),
    T.StructField("specialization", T.StringType()),
    T.StructField("doctor_name", T.StringType()),
    T.StructField("is_available", T.BooleanType()),
    T.StructField("patient_to_attend", T.StringType()),
])

# The working slot table produced by ingest (see sources.slot_file).
SLOTS = T.StructType([
    T.StructField("slot_seq", T.LongType()),
    T.StructField("date_slot", T.StringType()),
    T.StructField("specialization", T.StringType()),
    T.StructField("doctor_name", T.StringType()),
    T.StructField("is_available", T.BooleanType()),
    T.StructField("patient_id", T.LongType()),
    T.StructField("date_only", T.StringType()),
    T.StructField("time_only", T.StringType()),
])

BOOKING_REQUESTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("op", T.StringType()),
    T.StructField("doctor_name", T.StringType()),
    T.StructField("specialization", T.StringType()),
    T.StructField("slot", T.StringType()),
    T.StructField("new_slot", T.StringType()),
    T.StructField("id_number", T.LongType()),
])

CHAT_ENVELOPES = T.StructType([
    T.StructField("envelope_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

CHAT_MESSAGES = T.StructType([
    T.StructField("conv_id", T.LongType()),
    T.StructField("turn", T.LongType()),
    T.StructField("id_number", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
])

ROUTE_DECISIONS = T.StructType([
    T.StructField("conv_id", T.LongType()),
    T.StructField("turn", T.LongType()),
    T.StructField("next_node", T.StringType()),
    T.StructField("reasoning", T.StringType()),
    T.StructField("decided_at", T.TimestampType()),
])

TABLES = {
    "specialties": SPECIALTIES,
    "doctor_roster": DOCTOR_ROSTER,
    "appointment_slots": APPOINTMENT_SLOTS,
    "booking_requests": BOOKING_REQUESTS,
    "chat_envelopes": CHAT_ENVELOPES,
    "chat_messages": CHAT_MESSAGES,
    "route_decisions": ROUTE_DECISIONS,
}

# Request operations the booking functions accept, spelled exactly.
LOOKUP_OPS = ("by_doctor", "by_specialization")
CHANGE_OPS = ("book", "cancel", "reschedule")
ALL_OPS = LOOKUP_OPS + CHANGE_OPS
