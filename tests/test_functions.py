"""Column helpers: stripping, shapes, whole numbers, 12-hour times, calendar dates."""

from pyspark.sql import functions as F

from chairside.functions import text


def _one(spark, expr, value, ddl="x string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("x")).alias("y")).first()["y"]


def test_strip_removes_unicode_space(spark):
    # Names with tabs, no-break spaces and newlines around them (made up).
    assert _one(spark, text.normalize_name, "\t Joren Dahl \n") == "joren dahl"
    assert _one(spark, text.normalize_name, "ada  finch") == "ada  finch"


def test_date_shapes(spark):
    assert _one(spark, text.is_date_text, "14-03-2025")
    assert not _one(spark, text.is_date_text, "14-03-2025\n")
    assert not _one(spark, text.is_date_text, "4-3-2025")
    assert _one(spark, text.is_date_text, "31-02-2025")
    assert not _one(spark, text.is_date_text, None)
    assert _one(spark, text.is_datetime_text, "14-03-2025 20:00")
    assert not _one(spark, text.is_datetime_text, "14-03-2025 20:00:00")


def test_whole_number(spark):
    cases = {"1234567.0": 1234567, "1234567": 1234567, "n/a": None, "": None,
             "12.5": None, "1234567.00000000001": None, "1234567.": 1234567, "-5": -5, "99999999999999999999": None, None: None, "1e6": 1000000,
             "9007199254740993": 9007199254740993, "1234567d": None}
    for raw, want in cases.items():
        assert _one(spark, text.whole_number, raw) == want, raw


def test_twelve_hour(spark):
    cases = {"00:30": "12:30 AM", "12:00": "12:00 PM", "20:00": "8:00 PM", "08:00": "8:00 AM",
             "25:00": "1:00 PM", "ab": None, None: None}
    for raw, want in cases.items():
        assert _one(spark, text.to_12_hour, raw) == want, raw


def test_split_pieces(spark):
    assert _one(spark, text.date_part, "d t ") == "d"
    assert _one(spark, text.time_part, "d t ") == "t"
    assert _one(spark, text.time_part, "d ") == ""
    assert _one(spark, text.time_part, "d") is None
