"""Approximate reports: distinct patients, lead-time quantiles, most requested doctors.

Sketches bound the state of each group (HyperLogLog registers, quantile
summaries), so these aggregates merge map-side and never gather a
group's values in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.functions import text
from chairside.functions.dates import parse_day
from chairside.plans import inputs
from chairside.sources.tables import read_table

# Distinct-count sketches have 2^14 registers: a standard error of about 0.7 %,
# and practically none for small counts, which they list instead.
DISTINCT_LOG_REGISTERS = 14
# Quantile summary accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
TOP_DOCTORS = 20


def distinct_estimate(df: DataFrame, group: F.Column, value: str, name: str) -> DataFrame:
    """Estimated number of distinct ``value`` per group, in one pass over ``df``."""
    sketch = F.hll_sketch_agg(value, F.lit(DISTINCT_LOG_REGISTERS))
    return df.groupBy(group.alias("_group")).agg(
        F.hll_sketch_estimate(sketch).cast("double").alias(name))


def approx_daily_distinct_requesters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct patient ids per client day."""
    r = read_table(spark, data_dir, "booking_requests").filter(F.col("id_number").isNotNull())
    return distinct_estimate(r, F.to_date("received_at"), "id_number", "patients_est") \
        .withColumnRenamed("_group", "day")


def approx_distinct_patients_by_doctor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct patients per doctor name as stored."""
    r = read_table(spark, data_dir, "booking_requests").filter(
        F.col("doctor_name").isNotNull() & F.col("id_number").isNotNull())
    return distinct_estimate(r, F.col("doctor_name"), "id_number", "patients_est") \
        .withColumnRenamed("_group", "doctor_name")


def approx_lead_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per op, the count and approximate 50/90/99th percentiles of days asked ahead."""
    v = inputs.validated(spark, data_dir, ["received_at"]).filter(F.col("status") == "valid")
    day = parse_day(F.substring("slot", 1, 10))
    lead = F.datediff(day, F.to_date("received_at"))
    leads = v.select("op", lead.alias("lead")).filter(F.col("lead").isNotNull())
    q = F.percentile_approx("lead", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = leads.groupBy("op").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("op", "n", F.col("_q")[0].cast("int").alias("p50"),
                      F.col("_q")[1].cast("int").alias("p90"),
                      F.col("_q")[2].cast("int").alias("p99"))


def approx_top_requested_doctors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most requested doctors (normalized names), with their request counts.

    Counting per doctor is an ordinary map-side-combined aggregate, so the
    counts are exact; the report keeps the top entries.
    """
    r = inputs.requests(spark, data_dir, ["doctor_name"]).filter(F.col("doctor_name").isNotNull())
    counts = r.groupBy(text.normalize_name(F.col("doctor_name")).alias("doctor_name")) \
        .agg(F.count(F.lit(1)).cast("double").alias("requests_est"))
    return counts.orderBy(F.desc("requests_est"), "doctor_name").limit(TOP_DOCTORS)
