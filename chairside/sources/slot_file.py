"""The availability file: read, normalize, write back.

The booking application keeps one delimited file with a header and the
columns date_slot, specialization, doctor_name, is_available and
patient_to_attend. Row position matters (availability lists keep file order),
so the working table carries it explicitly as ``slot_seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chairside import schemas
from chairside.functions import text
from chairside.operators.ranking import rank_within

FILE_COLUMNS = ["date_slot", "specialization", "doctor_name", "is_available",
                "patient_to_attend"]
REQUIRED_COLUMNS = FILE_COLUMNS

# CSV options matching a plain RFC 4180 file: quotes doubled, nothing trimmed
# (Spark trims on write by default), empty text written as "".
CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}
CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def normalize_slots(raw: DataFrame) -> DataFrame:
    """Raw slot rows to the working table.

    Text columns stay byte for byte. date_only and time_only are the first
    and second pieces of date_slot split at each single space; patient_id is
    patient_to_attend read as a whole number (junk gives null).
    """
    return raw.select(
        "slot_seq", "date_slot", "specialization", "doctor_name", "is_available",
        text.whole_number(F.col("patient_to_attend").cast("string")).alias("patient_id"),
        text.date_part(F.col("date_slot")).alias("date_only"),
        text.time_part(F.col("date_slot")).alias("time_only"),
    )


def read_slot_file(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a slot file with the raw schema, columns bound by name.

    Parquet input must carry ``slot_seq``. Delimited text is read as strings,
    selected by header name and cast; ``slot_seq`` is then the row position
    (part files in name order, rows in file order). A missing required column
    is an error rather than a column of nulls.
    """
    if fmt == "parquet":
        from chairside.sources.tables import require_columns
        require_columns(spark, path, ["slot_seq"] + REQUIRED_COLUMNS)
        return spark.read.schema(schemas.APPOINTMENT_SLOTS).parquet(path)
    if fmt != "csv":
        raise ValueError(f"unsupported slot file format: {fmt}")
    header = spark.read.options(**CSV_READ_OPTIONS).csv(path).columns
    missing = [c for c in REQUIRED_COLUMNS if c not in header]
    if missing:
        raise ValueError(f"{path} lacks required columns: {', '.join(missing)}")
    raw = (spark.read.options(**CSV_READ_OPTIONS)
           .schema(T.StructType([T.StructField(c, T.StringType()) for c in header]))
           .csv(path)
           .select("*", F.col("_metadata.file_name").alias("_file"),
                   F.monotonically_increasing_id().alias("_pos")))
    cols = [F.col(c) if c in header else F.lit(None).cast("string").alias(c)
            for c in FILE_COLUMNS]
    typed = raw.select(
        "_file", "_pos", *cols,
    ).withColumn("is_available",
                 F.when(F.col("is_available") == "True", True)
                 .when(F.col("is_available") == "False", False))
    numbered = rank_within(typed, [], ["_file", "_pos"], name="_row")
    return numbered.select((F.col("_row") - 1).alias("slot_seq"), *FILE_COLUMNS)


def slot_file_text(raw: DataFrame) -> DataFrame:
    """Slot rows as the text the booking application writes.

    Nulls become '', booleans 'True'/'False', patient ids '<n>.0'.
    """
    pid = text.whole_number(F.col("patient_to_attend").cast("string"))
    return raw.select(
        "slot_seq",
        F.coalesce(F.col("date_slot"), F.lit("")).alias("date_slot"),
        F.coalesce(F.col("specialization"), F.lit("")).alias("specialization"),
        F.coalesce(F.col("doctor_name"), F.lit("")).alias("doctor_name"),
        F.when(F.col("is_available"), "True").when(~F.col("is_available"), "False")
        .otherwise("").alias("is_available"),
        F.when(pid.isNotNull(), F.concat(pid.cast("string"), F.lit(".0")))
        .otherwise("").alias("patient_to_attend"),
    )


def write_slot_file(rows: DataFrame, path: str) -> None:
    """Write text rows (from slot_file_text) as delimited files in slot_seq order.

    A global sort gives part files whose name order is the row order, so the
    file set reads back in sequence. ``path`` must be a new folder.
    """
    (rows.repartitionByRange("slot_seq").sortWithinPartitions("slot_seq")
     .select(*FILE_COLUMNS)
     .write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path))


def write_slots(slots: DataFrame, path: str) -> None:
    """Write the working slot table as Parquet to a new folder."""
    slots.write.mode("errorifexists").parquet(path)
