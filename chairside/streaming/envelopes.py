"""Chat envelopes ingested as a stream: opening messages out, rejects quarantined."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chairside import schemas
from chairside.sources import envelopes as env
from chairside.streaming.common import file_stream, run_until_caught_up


def ingest_envelope_stream(spark: SparkSession, source_dir: str, pattern: str, out_dir: str,
                           checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parse arriving envelopes; write all statuses, messages and quarantine per batch.

    Each batch is written to its own folder under ``out_dir/{parsed,messages,
    quarantine}`` and overwritten if replayed, so a restart from the
    checkpoint neither loses nor repeats envelopes.
    """
    stream = file_stream(spark, source_dir, pattern, schemas.CHAT_ENVELOPES,
                         max_files_per_trigger)
    parsed = env.parse_envelopes(stream)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch.write.mode("overwrite").parquet(f"{out_dir}/parsed/batch_id={batch_id}")
            env.opening_messages(batch).write.mode("overwrite") \
                .parquet(f"{out_dir}/messages/batch_id={batch_id}")
            env.quarantine(batch).write.mode("overwrite") \
                .parquet(f"{out_dir}/quarantine/batch_id={batch_id}")
        finally:
            batch.unpersist()

    query = (parsed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    run_until_caught_up(query)
    return spark.read.parquet(f"{out_dir}/parsed")
