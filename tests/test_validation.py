"""Request validation: the first failing check decides."""

import pytest

from chairside.operators.validate import validate_requests
from tests.conftest import make_requests

DAY, SLOT, ADA = "14-03-2025", "14-03-2025 09:30", "ada finch"

CASES = {
    "valid": [("by_doctor", " Ada Finch\t", None, DAY, None, None),
              ("by_specialization", None, "orthodontist", "31-02-2025", None, None),
              ("book", ADA, None, SLOT, None, 1_000_000),
              ("cancel", ADA, None, "99-99-2025 77:77", None, 99_999_999),
              ("reschedule", ADA, None, SLOT, SLOT, 3_000_001)],
    "invalid_op": [("Book", ADA, None, SLOT, None, 3_000_001), (None, ADA, None, SLOT, None, 3_000_001),
                   (" cancel", ADA, None, SLOT, None, 3_000_001)],
    "invalid_doctor": [("by_doctor", "who", None, "tomorrow", None, None), ("book", "Ada Finch", None, SLOT, None, 1),
                       ("cancel", None, None, None, None, None)],
    "invalid_specialization": [("by_specialization", None, "Orthodontist", "tomorrow", None, None),
                               ("by_specialization", ADA, None, DAY, None, None)],
    "invalid_date": [("by_doctor", ADA, None, SLOT, None, None), ("by_doctor", ADA, None, "4-3-2025", None, None),
                     ("by_specialization", None, "oral_surgeon", DAY + "\n", None, None),
                     ("book", ADA, None, DAY, None, 1), ("reschedule", ADA, None, SLOT, None, 3_000_001)],
    "invalid_id": [("book", ADA, None, SLOT, None, 999_999), ("book", ADA, None, SLOT, None, 100_000_000),
                   ("cancel", ADA, None, SLOT, None, None), ("reschedule", ADA, None, SLOT, SLOT, -3_000_001)],
}


@pytest.mark.parametrize("status", CASES)
def test_first_failing_check(spark, roster, specialties, status):
    requests = make_requests(spark, [(i, *case) for i, case in enumerate(CASES[status])])
    assert {r.status for r in validate_requests(requests, roster, specialties).collect()} == {status}
