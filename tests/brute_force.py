"""Row-by-row implementations of the definitions, used to check the Spark jobs.

They follow the booking functions literally: one request at a time over a
list of slot rows. They are for small test inputs only.
"""

from __future__ import annotations


def replay_rows(slots: list[dict], requests: list[dict]) -> tuple[dict, list[dict]]:
    """Apply valid change requests in seq order; return ({seq: status}, rows)."""
    rows = [dict(r) for r in slots]
    by_key: dict[tuple, list[dict]] = {}
    for r in rows:
        by_key.setdefault((r["doctor_name"], r["date_slot"]), []).append(r)
    out = {}
    for q in sorted(requests, key=lambda q: q["seq"]):
        d, pid = q["doctor_name"], q["id_number"]
        if q["op"] == "book":
            out[q["seq"]] = _book(by_key.get((d, q["slot"]), []), pid)
        elif q["op"] == "cancel":
            out[q["seq"]] = _cancel(by_key.get((d, q["slot"]), []), pid)
        else:
            new_rows = by_key.get((d, q["new_slot"]), [])
            old_rows = by_key.get((d, q["slot"]), [])
            if not any(r["is_available"] is True for r in new_rows):
                out[q["seq"]] = "new_slot_unavailable"
            elif not any(r["patient_id"] == pid for r in old_rows):
                out[q["seq"]] = "not_found"
            else:
                _cancel(old_rows, pid)
                _book(new_rows, pid)
                out[q["seq"]] = "rescheduled"
    return out, rows


def _book(rows, pid):
    open_rows = [r for r in rows if r["is_available"] is True]
    if open_rows:
        for r in open_rows:
            r["is_available"], r["patient_id"] = False, pid
        return "booked"
    return "already_booked" if rows else "no_slot"


def _cancel(rows, pid):
    held = [r for r in rows if r["patient_id"] == pid]
    if not held:
        return "not_found"
    for r in held:
        r["is_available"], r["patient_id"] = True, None
    return "cancelled"


def waitlist_rows(keys: list[tuple], requests: list[tuple]) -> dict:
    """keys: (specialization, day, doctor_name, first_seq, date_slot);
    requests: (seq, specialization, lb_day). Each request in seq order takes
    the first remaining key of its specialization on or after its day."""
    remaining = sorted(keys, key=lambda k: (k[0], k[1], k[2], k[3]))
    taken = set()
    out = {}
    for seq, spec, lb in sorted(requests):
        pick = None
        for k in remaining:
            if k[0] == spec and k[1] >= lb and k not in taken:
                pick = k
                break
        if pick is None:
            out[seq] = None
        else:
            taken.add(pick)
            out[seq] = (pick[2], pick[4])
    return out
