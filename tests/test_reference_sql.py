"""Jobs against reference SQL run by DuckDB over the same Parquet tables."""

import decimal

import duckdb
import pytest

from chairside.operators.validate import VALIDATE_REQUESTS_SQL
from chairside.plans import (booking, booking_sql, chat, chat_sql, lookup_reports, lookups,
                             lookups_sql,
                             request_reports, request_reports_sql, slot_reports,
                             slot_reports_sql)

TABLES = ["specialties", "doctor_roster", "appointment_slots", "booking_requests",
          "chat_envelopes", "chat_messages", "route_decisions"]

CASES = {
    "validate_requests": (lookups.validate_requests, VALIDATE_REQUESTS_SQL),
    "ingest_slot_file": (lookups.ingest_slot_file, slot_reports_sql.INGEST_SLOT_FILE_SQL),
    "export_slot_file": (lookups.export_slot_file, slot_reports_sql.EXPORT_SLOT_FILE_SQL),
    "doctor_day_status": (lookups.doctor_day_status, lookups_sql.DOCTOR_DAY_STATUS_SQL),
    "answer_doctor_availability": (lookups.answer_doctor_availability,
                                   lookups_sql.ANSWER_DOCTOR_AVAILABILITY_SQL),
    "answer_specialization_availability": (lookups.answer_specialization_availability,
                                           lookups_sql.ANSWER_SPECIALIZATION_AVAILABILITY_SQL),
    "render_specialization_replies": (lookups.render_specialization_replies,
                                      lookups_sql.RENDER_SPECIALIZATION_REPLIES_SQL),
    "request_rejection_summary": (request_reports.request_rejection_summary,
                                  request_reports_sql.REQUEST_REJECTION_SUMMARY_SQL),
    "patient_request_activity": (request_reports.patient_request_activity,
                                 request_reports_sql.PATIENT_REQUEST_ACTIVITY_SQL),
    "hourly_request_volume": (request_reports.hourly_request_volume,
                              request_reports_sql.HOURLY_REQUEST_VOLUME_SQL),
    "repeated_request_deliveries": (request_reports.repeated_request_deliveries,
                                    request_reports_sql.REPEATED_REQUEST_DELIVERIES_SQL),
    "out_of_order_requests": (request_reports.out_of_order_requests,
                              request_reports_sql.OUT_OF_ORDER_REQUESTS_SQL),
    "patient_request_sessions": (request_reports.patient_request_sessions,
                                 request_reports_sql.PATIENT_REQUEST_SESSIONS_SQL),
    "specialization_demand_by_weekday": (
        request_reports.specialization_demand_by_weekday,
        request_reports_sql.SPECIALIZATION_DEMAND_BY_WEEKDAY_SQL),
    "clean_request_log": (request_reports.clean_request_log,
                          request_reports_sql.CLEAN_REQUEST_LOG_SQL),
    "doctor_day_utilization": (slot_reports.doctor_day_utilization,
                               slot_reports_sql.DOCTOR_DAY_UTILIZATION_SQL),
    "specialization_day_capacity": (slot_reports.specialization_day_capacity,
                                    slot_reports_sql.SPECIALIZATION_DAY_CAPACITY_SQL),
    "open_share_by_time_of_day": (slot_reports.open_share_by_time_of_day,
                                  slot_reports_sql.OPEN_SHARE_BY_TIME_OF_DAY_SQL),
    "slot_key_duplicates": (slot_reports.slot_key_duplicates,
                            slot_reports_sql.SLOT_KEY_DUPLICATES_SQL),
    "slot_table_quality_report": (slot_reports.slot_table_quality_report,
                                  slot_reports_sql.SLOT_TABLE_QUALITY_REPORT_SQL),
    "slot_roster_mismatches": (slot_reports.slot_roster_mismatches,
                               slot_reports_sql.SLOT_ROSTER_MISMATCHES_SQL),
    "doctor_schedule_span": (slot_reports.doctor_schedule_span,
                             slot_reports_sql.DOCTOR_SCHEDULE_SPAN_SQL),
    "first_open_slot_by_doctor": (slot_reports.first_open_slot_by_doctor,
                                  slot_reports_sql.FIRST_OPEN_SLOT_BY_DOCTOR_SQL),
    "double_booked_patients": (slot_reports.double_booked_patients,
                               slot_reports_sql.DOUBLE_BOOKED_PATIENTS_SQL),
    "capacity_vs_demand": (slot_reports.capacity_vs_demand,
                           slot_reports_sql.CAPACITY_VS_DEMAND_SQL),
    "label_conversation_routes": (chat.label_conversation_routes,
                                  chat_sql.LABEL_CONVERSATION_ROUTES_SQL),
    "extract_booking_details": (chat.extract_booking_details,
                                chat_sql.EXTRACT_BOOKING_DETAILS_SQL),
    "decisions_without_message": (chat.decisions_without_message,
                                  chat_sql.DECISIONS_WITHOUT_MESSAGE_SQL),
    "repeated_envelope_bodies": (chat.repeated_envelope_bodies,
                                 chat_sql.REPEATED_ENVELOPE_BODIES_SQL),
    "conversation_summary": (chat.conversation_summary, chat_sql.CONVERSATION_SUMMARY_SQL),
    "compact_transcript_turns": (chat.compact_transcript_turns,
                                 chat_sql.COMPACT_TRANSCRIPT_TURNS_SQL),
    "router_rule_agreement": (chat.router_rule_agreement, chat_sql.ROUTER_RULE_AGREEMENT_SQL),
    "transcript_gaps_and_repeats": (chat.transcript_gaps_and_repeats,
                                    chat_sql.TRANSCRIPT_GAPS_AND_REPEATS_SQL),
    "suggest_next_open_date": (lookup_reports.suggest_next_open_date,
                               lookups_sql.SUGGEST_NEXT_OPEN_DATE_SQL),
    "unserved_demand": (lookup_reports.unserved_demand, lookups_sql.UNSERVED_DEMAND_SQL),
    "availability_calendar": (lookups.availability_calendar,
                              lookups_sql.AVAILABILITY_CALENDAR_SQL),
    "lookup_to_booking_conversion": (lookup_reports.lookup_to_booking_conversion,
                                     lookups_sql.LOOKUP_TO_BOOKING_CONVERSION_SQL),
    "book_requests": (booking.book_requests, booking_sql.BOOK_REQUESTS_SQL),
    "cancel_requests": (booking.cancel_requests, booking_sql.CANCEL_REQUESTS_SQL),
    "check_and_book_by_specialization": (booking.check_and_book_by_specialization,
                                         booking_sql.CHECK_AND_BOOK_BY_SPECIALIZATION_SQL),
    "doctor_mentions": (chat.doctor_mentions, chat_sql.DOCTOR_MENTIONS_SQL),
    "invalid_extracted_times": (chat.invalid_extracted_times,
                                chat_sql.INVALID_EXTRACTED_TIMES_SQL),
    "ingest_chat_envelopes": (chat.ingest_chat_envelopes, chat_sql.INGEST_CHAT_ENVELOPES_SQL),
    "envelope_rejects_summary": (chat.envelope_rejects_summary,
                                 chat_sql.ENVELOPE_REJECTS_SUMMARY_SQL),
    "envelopes_without_transcript": (chat.envelopes_without_transcript,
                                     chat_sql.ENVELOPES_WITHOUT_TRANSCRIPT_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    return v


@pytest.fixture(scope="module")
def duck(request):
    cons = {}

    def connect(data_dir):
        if data_dir not in cons:
            con = duckdb.connect()
            for t in TABLES:
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
            cons[data_dir] = con
        return cons[data_dir]
    return connect


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["odd_dir"])
def test_job_equals_reference_sql(spark, duck, request, name, which):
    data_dir = request.getfixturevalue(which)
    job, sql = CASES[name]
    df = job(spark, data_dir)
    cols = df.columns
    got = sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=repr)
    rel = duck(data_dir).execute(sql)
    names = [d[0] for d in rel.description]
    want = sorted((tuple(_norm(dict(zip(names, r))[c]) for c in cols) for r in rel.fetchall()),
                  key=repr)
    assert got == want
