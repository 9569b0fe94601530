"""Availability lookups answered as they stream in, against a fixed slot snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside import schemas
from chairside.operators import availability
from chairside.operators.validate import validate_requests
from chairside.streaming.common import (batch_folder_writer, file_stream, first_deliveries,
                                        run_until_caught_up)


def answer_lookup_stream(spark: SparkSession, source_dir: str, pattern: str, slots: DataFrame,
                         roster: DataFrame, specialties: DataFrame, sink: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Answer by_doctor and by_specialization requests arriving in ``source_dir``.

    The per-day answers of the snapshot are computed once and cached; each
    micro-batch is validated and joined to them. Seqs delivered twice are
    dropped however late they are (state kept in the checkpoint). The
    query runs until it has caught up with the files present, and can be run
    again later with the same checkpoint to pick up new files.
    """
    day_status = availability.doctor_day_status(slots).cache()
    calendar = availability.specialization_calendar(slots).cache()
    requests = file_stream(
        spark, source_dir, pattern, schemas.BOOKING_REQUESTS, max_files_per_trigger)
    stream = first_deliveries(requests.filter(F.col("op").isin(*schemas.LOOKUP_OPS)))

    def answer(batch: DataFrame, batch_id: int) -> DataFrame:
        v = validate_requests(batch, roster, specialties)
        by_doctor = availability.answer_by_doctor(v, day_status) \
            .select("seq", F.lit("by_doctor").alias("op"), "status")
        by_spec = availability.answer_by_specialization(v, calendar) \
            .select("seq", F.lit("by_specialization").alias("op"), "status")
        return by_doctor.unionByName(by_spec)

    query = (stream.writeStream.foreachBatch(batch_folder_writer(sink, answer))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    try:
        run_until_caught_up(query)
    finally:
        day_status.unpersist()
        calendar.unpersist()
    return spark.read.parquet(sink)
