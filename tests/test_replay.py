"""Replaying a booking log: hand-worked cases, and agreement with serving requests one by one."""

import random

import pytest
from pyspark.sql import functions as F

from chairside.operators import updates
from chairside.operators.replay import replay
from chairside.plans import booking, inputs
from chairside.sources.slot_file import normalize_slots
from tests.brute_force import replay_rows
from tests.conftest import make_requests, make_slots

NINE, TEN, LATE = "14-03-2025 09:00", "14-03-2025 10:00", "14-03-2025 23:45"
ANN, BEN = 3_000_001, 3_000_002


def _state(slots):
    return {r.slot_seq: (r.is_available, r.patient_id) for r in slots.collect()}


def _run(spark, slots, requests):
    """Statuses in order, and (is_available, patient_id) of each slot row."""
    rows = [(i, op, "ada finch", None, slot, new, patient) for i, (op, patient, slot, new) in enumerate(requests)]
    done = replay(normalize_slots(make_slots(spark, slots)), make_requests(spark, rows))
    return [r.status for r in done.outcomes.sort("seq").collect()], [s for _, s in sorted(_state(done.slots).items())]


def test_a_slot_changes_hands(spark):
    statuses, rows = _run(spark, [("ada finch", NINE, True, None)], [
        ("book", ANN, NINE, None), ("book", BEN, NINE, None), ("cancel", BEN, NINE, None),
        ("cancel", ANN, NINE, None), ("cancel", ANN, NINE, None), ("book", BEN, NINE, None), ("book", BEN, LATE, None)])
    assert statuses == ["booked", "already_booked", "not_found", "cancelled", "not_found", "booked", "no_slot"]
    assert rows == [(False, BEN)]


def test_moving_appointments(spark):
    slots = [("ada finch", NINE, False, f"{ANN}.0"), ("ada finch", TEN, False, str(BEN)), ("ada finch", LATE, True, None)]
    statuses, rows = _run(spark, slots, [
        ("reschedule", ANN, NINE, TEN),    # taken
        ("reschedule", BEN, NINE, LATE),   # not Ben's
        ("reschedule", BEN, TEN, LATE),
        ("reschedule", ANN, NINE, TEN),    # now free
        ("reschedule", ANN, TEN, TEN),     # onto itself
        ("reschedule", ANN, TEN, "15-03-2025 09:00")])
    assert statuses == ["new_slot_unavailable", "not_found", "rescheduled", "rescheduled",
                        "new_slot_unavailable", "new_slot_unavailable"]
    assert rows == [(True, None), (False, ANN), (False, BEN)]


def test_rows_that_share_a_key(spark):
    # A cancellation asks only who holds a row; a booking takes every open row.
    slots = [("ada finch", NINE, True, str(ANN)), ("ada finch", NINE, None, None), ("ada finch", NINE, True, None)]
    statuses, rows = _run(spark, slots, [("cancel", ANN, NINE, None), ("reschedule", BEN, TEN, NINE),
                                         ("book", BEN, NINE, None), ("book", ANN, NINE, None)])
    assert statuses == ["cancelled", "not_found", "booked", "already_booked"]
    assert rows == [(False, BEN), (None, None), (False, BEN)]


def _one_by_one(slots, requests):
    final = replay_rows([r.asDict() for r in slots.collect()], [r.asDict() for r in requests.collect()])
    return final[0], {r["slot_seq"]: (r["is_available"], r["patient_id"]) for r in final[1]}


@pytest.mark.parametrize("rows_at_once", [5, 100_000])
def test_a_busy_doctor(spark, rows_at_once):
    """Few slots, few patients and one doctor, so most requests depend on earlier ones."""
    pick = random.Random(7)
    times = [f"{d:02d}-03-2025 {h:02d}:00" for d in range(1, 11) for h in range(8, 18)]
    slots = normalize_slots(make_slots(spark, [
        ("ada finch", t, pick.choice([True, True, False, None]), pick.choice([None, "3000001", "3000002.0"]))
        for t in times + times[:20]]))
    def near(t):
        return times[min(len(times) - 1, times.index(t) + pick.randrange(3))]
    rows = []
    for seq in range(3_000):
        op, t = pick.choice(["book", "cancel", "reschedule"]), pick.choice(times)
        rows.append((seq, op, "ada finch", None, t, near(t) if op == "reschedule" else None, 3_000_001 + pick.randrange(4)))
    requests = make_requests(spark, rows)
    done = replay(slots, requests, rows_at_once)
    statuses, final = _one_by_one(slots, requests)
    assert {r.seq: r.status for r in done.outcomes.collect()} == statuses
    assert _state(done.slots) == final


def test_a_busy_doctor_fills_many_groups(spark):
    from chairside.operators.replay import _restless_keys

    days = [f"{d:02d}-{m:02d}-2025" for m in range(1, 11) for d in range(1, 21)]
    slots = normalize_slots(make_slots(spark, [("ada finch", f"{day} {h}:00", h == 11, None if h == 11 else str(ANN))
                                               for day in days for h in (10, 11)]))
    moves = make_requests(spark, [(i, "reschedule", "ada finch", None, f"{day} 10:00", f"{day} 11:00", ANN)
                                  for i, day in enumerate(days)])
    assert _restless_keys(slots, moves).select("root").distinct().count() == len(days)
    assert {r.status for r in replay(slots, moves).outcomes.collect()} == {"rescheduled"}


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_whole_logs(spark, request, which):
    data_dir = request.getfixturevalue(which)
    slots, checked = inputs.slots(spark, data_dir), inputs.validated(spark, data_dir)
    changes = checked.filter(F.col("op").isin(*booking.CHANGE_OPS))
    statuses, final = _one_by_one(slots, changes.filter("status = 'valid'"))
    statuses |= {r.seq: r.status for r in changes.filter("status != 'valid'").collect()}
    result = booking.run_log(slots, checked)
    assert {r.seq: r.status for r in result.outcomes.collect()} == statuses
    assert _state(result.slots) == final


def test_first_wins_shortcuts_equal_replay(spark, odd_dir):
    slots, v = inputs.slots(spark, odd_dir), inputs.validated(spark, odd_dir)
    for op, shortcut in (("book", updates.book_first_wins), ("cancel", updates.cancel_first_wins)):
        valid = v.filter((F.col("op") == op) & (F.col("status") == "valid")).select(*booking.REQUEST_COLUMNS)
        statuses, table = shortcut(slots, valid)
        full = replay(slots, valid)
        assert {r.seq: r.status for r in statuses.collect()} == {r.seq: r.status for r in full.outcomes.collect()}
        assert _state(table) == _state(full.slots)


def test_incremental_equals_single_run(spark, sf_small):
    whole = {r.seq: r.status for r in booking.apply_booking_log(spark, sf_small).collect()}
    twice = {r.seq: r.status for r in
             booking.apply_booking_log_incremental(spark, sf_small).collect()}
    assert whole == twice


def test_links_are_passed_on_before_all_are_read():
    import pyarrow as pa

    from chairside.operators.linked_keys import reduce_links

    read = []

    def batches():
        for i in range(100):
            read.append(i)
            yield pa.RecordBatch.from_pydict({"doctor_name": ["ada finch"] * 2, "key": [f"{i:03}a", f"{i:03}b"],
                                              "root": [f"{i:03}b", f"{i:03}c"]})

    out = reduce_links(batches(), keys_at_once=9)
    first = next(out).to_pylist()
    assert len(read) == 3 and len(first) == 9
    rest = [row for batch in out for row in batch.to_pylist()]
    assert {r["key"]: r["root"] for r in first + rest} == {f"{i:03}{k}": f"{i:03}a" for i in range(100) for k in "abc"}


def test_links_of_a_doctor_join_as_they_come():
    """Every task sends links for a busy doctor's keys, so only the keys are held."""
    import pyarrow as pa

    from chairside.operators.linked_keys import join_links

    links = [("b", "a"), ("c", "c"), ("d", "c"), ("c", "b")]
    batches = (pa.RecordBatch.from_pydict({"doctor_name": ["ada finch"], "key": [k], "root": [r]}) for k, r in links * 50)
    (out,) = join_links(batches)
    assert {r["key"]: r["root"] for r in out.to_pylist()} == dict.fromkeys("abcd", "a")


def test_a_group_is_served_as_its_requests_come():
    """However many requests a group has, its outcomes are passed on before all are read."""
    import pyarrow as pa

    from chairside.operators.replay import _serve

    columns = ["doctor_name", "root", "seq", "op", "slot", "new_slot", "id_number", "init_avail", "init_holder"]
    types = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.bool_(), pa.int64()]
    read = []

    def batches():
        rows = [("ada finch", NINE, None, None, NINE, None, None, True, None)]
        rows += [("ada finch", NINE, i, ("book", "cancel")[i % 2], NINE, None, ANN, None, None) for i in range(99)]
        for start in range(0, 100, 10):
            read.append(start)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows[start:start + 10]), types)], columns)

    out = _serve(batches(), 100_000)
    first = next(out).to_pylist()
    assert read == [0] and [r["status"] for r in first if r["status"]] == ["booked", "cancelled"] * 4 + ["booked"]
    rest = [r["status"] for batch in out for r in batch.to_pylist() if r["status"]]
    assert rest == ["cancelled", "booked"] * 45


def test_served_requests_keep_their_columns():
    """Outcomes need nothing more from the log, so requests aren't shuffled again to look it up."""
    import pyarrow as pa

    from chairside.operators.replay import _serve

    rows = pa.RecordBatch.from_pylist([
        {"doctor_name": "ada finch", "root": NINE, "slot": NINE, "init_avail": True},
        {"doctor_name": "ada finch", "root": NINE, "slot": NINE, "seq": 5, "received_at": 17, "op": "book", "id_number": ANN}],
        pa.schema([("seq", pa.int64()), ("received_at", pa.int64()), ("op", pa.string()), ("doctor_name", pa.string()),
                   ("slot", pa.string()), ("new_slot", pa.string()), ("id_number", pa.int64()), ("root", pa.string()),
                   ("init_avail", pa.bool_()), ("init_holder", pa.int64())]))
    asked, changed = [row for batch in _serve([rows], 100) for row in batch.to_pylist()]
    assert (asked["status"], asked["received_at"], asked["id_number"]) == ("booked", 17, ANN)
    assert (changed["status"], changed["cur_avail"], changed["cur_holder"]) == (None, False, ANN)
