"""Routing labels for transcript messages as they arrive, with per-conversation state.

State per conversation (kept in the checkpoint) is each message's turn, sender and
the routing keywords of its text. A batch labels the conversations it adds to with
the keyword routing rules (operators.transcripts.label_routes). Conversations can
resume at any time, so their state is kept. Repeated deliveries of a (conv_id, turn)
are recognised by the state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside import schemas
from chairside.operators.transcripts import label_routes, route_keywords
from chairside.streaming.common import (batch_folder_writer, file_stream, keep_state_on_disk,
                                        run_until_caught_up)


def _label(conversations: DataFrame, batch_id: int) -> DataFrame:
    return label_routes(conversations.select("conv_id", F.inline("messages")))


def label_route_stream(spark: SparkSession, source_dir: str, pattern: str, sink: str,
                       checkpoint: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Label arriving messages, each (conv_id, turn) once.

    The sink is an upsert log: a batch writes the labels of every conversation it
    adds to. The current label of a message is its row from the latest batch.
    """
    keep_state_on_disk(spark)
    stream = file_stream(spark, source_dir, pattern, schemas.CHAT_MESSAGES, max_files_per_trigger)
    message = F.struct("turn", "name", route_keywords(F.col("content")).alias("content"))
    conversations = stream.groupBy("conv_id").agg(F.collect_set(message).alias("messages"))
    query = (conversations.writeStream.outputMode("update")
             .foreachBatch(batch_folder_writer(sink, _label))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_until_caught_up(query)
    return latest_labels(spark.read.parquet(sink))


def latest_labels(log: DataFrame) -> DataFrame:
    """The most recent label of each (conv_id, turn) in the upsert log."""
    label = ["info_calls", "booking_calls", "next_node", "rule"]
    latest = log.groupBy("conv_id", "turn").agg(F.max_by(F.struct(*label), "batch_id").alias("label"))
    return latest.select("conv_id", "turn", "label.*")
