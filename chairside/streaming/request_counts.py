"""Requests per one-hour window of client time and operation, over the request stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside import schemas
from chairside.streaming.common import (batch_folder_writer, file_stream, first_deliveries,
                                        run_until_caught_up)


def count_request_windows(spark: SparkSession, source_dir: str, pattern: str, sink: str,
                          checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Windowed counts in update mode: each batch writes the windows it changed.

    Late rows update their own window, however late they are. The sink is an
    upsert log of (window, op, requests, batch_id); the current count of a
    window is its row from the latest batch.
    """
    stream = first_deliveries(file_stream(
        spark, source_dir, pattern, schemas.BOOKING_REQUESTS, max_files_per_trigger))
    counts = stream.groupBy(F.window("received_at", "1 hour"), "op") \
        .agg(F.count(F.lit(1)).alias("requests"))
    flat = counts.select(F.col("window.start").alias("hour"), "op", "requests")
    query = (flat.writeStream.outputMode("update")
             .foreachBatch(batch_folder_writer(sink))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_until_caught_up(query)
    return latest_counts(spark.read.parquet(sink))


def latest_counts(log: DataFrame) -> DataFrame:
    """The most recent count of each (hour, op) in the upsert log."""
    return log.groupBy("hour", "op").agg(F.max_by("requests", "batch_id").alias("requests"))



