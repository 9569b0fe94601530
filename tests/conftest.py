"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from chairside.session import build_session

def _data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return Path(root)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "chairside-tests", master="local[8]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.default.parallelism": "8",
              "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
    yield session


@pytest.fixture(scope="session")
def sf_small() -> str:
    return str(_data_root() / "sf0.001")


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return str(_data_root() / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return str(_data_root() / "odd")


# A made-up clinic for tests that need no more: one orthodontist, two oral surgeons.
CLINIC = {"ada finch": "orthodontist", "bo lindqvist": "oral_surgeon", "cy marsh": "oral_surgeon"}


def make_roster(spark, doctors: dict[str, str]):
    """A roster from {doctor_name: specialization}."""
    return spark.createDataFrame([(i, *d) for i, d in enumerate(doctors.items())],
                                 "doctor_id bigint, doctor_name string, specialization string")


def make_slots(spark, rows):
    """A raw availability file from (doctor_name, date_slot, is_available, patient_to_attend), in file order."""
    from chairside import schemas
    return spark.createDataFrame([(i, slot, CLINIC.get(doctor.strip().lower()), doctor, is_open, patient)
                                  for i, (doctor, slot, is_open, patient) in enumerate(rows)], schemas.APPOINTMENT_SLOTS)


def make_requests(spark, rows):
    """Requests, a minute apart, from (seq, op, doctor_name, specialization, slot, new_slot, id_number)."""
    import datetime

    from chairside import schemas
    start = datetime.datetime(2025, 3, 3, 7, 0)
    return spark.createDataFrame([(r[0], start + datetime.timedelta(minutes=r[0]), *r[1:]) for r in rows],
                                 schemas.BOOKING_REQUESTS)


def write_tables(folder, **tables) -> str:
    """Write tables as a data folder that jobs can read; returns its path."""
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="session")
def roster(spark):
    return make_roster(spark, CLINIC)


@pytest.fixture(scope="session")
def specialties(spark):
    return spark.createDataFrame([("orthodontist", "Orthodontist"), ("oral_surgeon", "Oral surgeon")],
                                 "specialization string, label string")
