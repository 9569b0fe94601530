"""The slot file round trip: write as delimited text, read back in order."""

import uuid

from chairside.session import checkpoint_root
from chairside.sources import slot_file


def test_csv_round_trip_keeps_rows_and_order(spark):
    from chairside import schemas
    # Rows with commas, quotes, trailing spaces and nulls (made up for the test).
    rows = [(i, f"0{i % 9 + 1}-08-2024 {8 + i % 12:02d}:00" + (" " if i % 5 == 0 else ""),
             None if i % 7 == 0 else "general_dentist",
             'marsh, "cy" ' if i % 11 == 0 else "ada finch",
             None if i % 13 == 0 else bool(i % 2), None if i % 2 else f"{1000000 + i}.0")
            for i in range(400)]
    raw = spark.createDataFrame(rows, schemas.APPOINTMENT_SLOTS).repartition(7)
    text_rows = slot_file.slot_file_text(raw)
    path = f"{checkpoint_root(spark)}/test-slot-file-{uuid.uuid4().hex[:8]}"
    slot_file.write_slot_file(text_rows, path)
    back = slot_file.read_slot_file(spark, path, "csv")
    want = [tuple(r)[1:] for r in text_rows.orderBy("slot_seq").collect()]
    got = [(r.date_slot or "", r.specialization or "", r.doctor_name or "",
            {True: "True", False: "False", None: ""}[r.is_available], r.patient_to_attend or "")
           for r in back.orderBy("slot_seq").collect()]
    assert got == want
    assert [r.slot_seq for r in back.orderBy("slot_seq").collect()] == list(range(400))
