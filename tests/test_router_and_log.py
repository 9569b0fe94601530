"""Held-out router accuracy, and the clean request log's rerun law."""

import uuid

from pyspark.sql import functions as F

from chairside.plans import chat, inputs
from chairside.plans.request_reports import write_clean_log
from chairside.session import checkpoint_root
from chairside.sources.tables import read_table


def test_router_accuracy_not_below_rules(spark, odd_dir):
    pred = chat.route_classifier(spark, odd_dir)
    truth = read_table(spark, odd_dir, "route_decisions").dropDuplicates(["conv_id", "turn"]) \
        .select("conv_id", "turn", F.col("next_node").alias("recorded"))
    rules = chat.label_conversation_routes(spark, odd_dir).select("conv_id", "turn", "next_node")
    j = pred.join(truth, ["conv_id", "turn"]).join(rules, ["conv_id", "turn"])
    acc = j.agg(F.avg((F.col("predicted") == F.col("recorded")).cast("double")).alias("m"),
                F.avg((F.col("next_node") == F.col("recorded")).cast("double")).alias("r"),
                F.count(F.lit(1)).alias("n")).first()
    assert acc["n"] > 0
    assert all(r.conv_id % 10 == 0 for r in pred.select("conv_id").distinct().collect())
    assert acc["m"] >= acc["r"] - 0.03


def test_clean_log_rerun_replaces(spark, sf_small):
    path = f"{checkpoint_root(spark)}/test-clean-{uuid.uuid4().hex[:8]}"
    log = inputs.requests(spark, sf_small).withColumn("received_date", F.to_date("received_at"))
    write_clean_log(log, path)
    write_clean_log(spark.read.parquet(path), path + "-again")
    write_clean_log(log, path)
    first = spark.read.parquet(path)
    assert first.count() == log.select("seq").distinct().count()
    again = spark.read.parquet(path + "-again")
    cols = sorted(first.columns)
    assert first.select(*cols).exceptAll(again.select(*cols)).count() == 0


def test_clean_log_files_are_in_seq_order(spark, sf_small):
    path = f"{checkpoint_root(spark)}/test-order-{uuid.uuid4().hex[:8]}"
    log = inputs.requests(spark, sf_small).withColumn("received_date", F.to_date("received_at"))
    write_clean_log(log, path)
    rows = spark.read.parquet(path).select("seq", F.input_file_name().alias("file"),
                                           F.col("_metadata.row_index").alias("place")).collect()
    by_file = {}
    for r in sorted(rows, key=lambda r: (r.file, r.place)):
        by_file.setdefault(r.file, []).append(r.seq)
    assert len(by_file) > 1 and all(seqs == sorted(seqs) for seqs in by_file.values())
