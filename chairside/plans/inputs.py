"""Shared inputs of the jobs: normalized slots and validated requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chairside.operators.validate import distinct_requests, validate_requests
from chairside.sources.slot_file import normalize_slots
from chairside.sources.tables import read_table


def slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The working slot table (see sources.slot_file.normalize_slots)."""
    return normalize_slots(read_table(spark, data_dir, "appointment_slots"))


# Columns validation reads; seq keeps rows of different requests apart.
VALIDATION_COLUMNS = ["seq", "op", "doctor_name", "specialization", "slot", "new_slot", "id_number"]


def requests(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The request log, one row per seq, optionally only some columns.

    Copies of a seq are whole-row copies, so de-duplicating a projection that
    keeps seq still leaves one row per seq, and the scan reads only the
    projected columns.
    """
    table = read_table(spark, data_dir, "booking_requests")
    if columns is not None:
        table = table.select(*dict.fromkeys(["seq", *columns]))
    return distinct_requests(table)


def validated(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Distinct requests with their validation ``status`` and matched ``doctor``.

    ``columns`` adds request columns beyond those validation needs (for
    example received_at); by default every column is kept.
    """
    cols = None if columns is None else [*VALIDATION_COLUMNS, *columns]
    return validate_requests(requests(spark, data_dir, cols),
                             read_table(spark, data_dir, "doctor_roster"),
                             read_table(spark, data_dir, "specialties"))
