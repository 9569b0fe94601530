"""A learned router: predict the recorded next step from the conversation so far.

Features are what the keyword rules look at (who wrote the message, worker
reply counts, keywords of the first and the current message) plus the rule
that fires; a decision tree learns where recorded decisions depart from the
rules. Training and scoring are Spark ML jobs, distributed like any other.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chairside.operators.transcripts import BOOKING, INFO, label_routes

LAST_WORDS = ("available", "slot", "no available", "not available", "booked", "cancel")
FIRST_WORDS = ("check", "book", "available", "appointment", "cancel", "move")
FEATURES = ["rule_vec", "speaker_vec", "info_calls", "booking_calls"] + \
    [f"last_{i}" for i in range(len(LAST_WORDS))] + [f"first_{i}" for i in range(len(FIRST_WORDS))]


def route_features(messages: DataFrame) -> DataFrame:
    """One feature row per distinct message (conv_id, turn)."""
    labels = label_routes(messages)
    conv = Window.partitionBy("conv_id")
    text = messages.select(
        "conv_id", "turn",
        F.coalesce(F.col("name"), F.lit("user")).alias("speaker"),
        F.lower(F.coalesce(F.col("content"), F.lit(""))).alias("_last"),
        F.lower(F.coalesce(F.min_by("content", "turn").over(conv), F.lit(""))).alias("_first"))
    flags = [F.col("_last").contains(w).cast("double").alias(f"last_{i}")
             for i, w in enumerate(LAST_WORDS)]
    flags += [F.col("_first").contains(w).cast("double").alias(f"first_{i}")
              for i, w in enumerate(FIRST_WORDS)]
    feats = text.select("conv_id", "turn", "speaker", *flags)
    return feats.join(labels, ["conv_id", "turn"]).select(
        "conv_id", "turn", "speaker", "next_node", F.col("rule").cast("double").alias("rule"),
        F.col("info_calls").cast("double").alias("info_calls"),
        F.col("booking_calls").cast("double").alias("booking_calls"),
        *[f"last_{i}" for i in range(len(LAST_WORDS))],
        *[f"first_{i}" for i in range(len(FIRST_WORDS))])


def route_pipeline() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="label_text", outputCol="label", handleInvalid="keep"),
        StringIndexer(inputCol="speaker", outputCol="speaker_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["rule", "speaker_idx"], outputCols=["rule_vec", "speaker_vec"],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        DecisionTreeClassifier(labelCol="label", featuresCol="features", maxDepth=12,
                               minInstancesPerNode=5, seed=7),
    ])


def train_router(examples: DataFrame) -> PipelineModel:
    """Fit on rows with ``label_text`` (the recorded next step)."""
    return route_pipeline().fit(examples)


def predict_routes(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``predicted`` (a next-step name) to feature rows."""
    labels = model.stages[0].labelsArray[0]
    scored = model.transform(rows)
    back = IndexToString(inputCol="prediction", outputCol="predicted", labels=list(labels))
    return back.transform(scored)


__all__ = ["route_features", "train_router", "predict_routes", "INFO", "BOOKING"]
