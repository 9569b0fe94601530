"""Text rules of the booking functions, as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() removes: ASCII controls 9-13 and 28-31,
# space, NEL, no-break space and the Unicode space separators.
WS_CLASS = (r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
             r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")
STRIP_PATTERN = rf"\A{WS_CLASS}+|{WS_CLASS}+\z"

# Argument shapes: a date is DD-MM-YYYY and a slot DD-MM-YYYY HH:MM, ASCII
# digits, nothing before or after (a trailing newline is rejected).
DATE_SHAPE = r"\A[0-9]{2}-[0-9]{2}-[0-9]{4}\z"
DATETIME_SHAPE = r"\A[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}\z"

# Patient ids are whole numbers of 7 or 8 digits.
MIN_PATIENT_ID = 1_000_000
MAX_PATIENT_ID = 99_999_999


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(c, STRIP_PATTERN, "")


def normalize_name(c: Column) -> Column:
    """Lower-case and strip a doctor name, as the by-doctor lookup does."""
    return F.lower(strip_ws(c))


def title_words(c: Column) -> Column:
    """Upper-case the first letter of each space-separated word."""
    return F.initcap(c)


def is_date_text(c: Column) -> Column:
    return F.coalesce(c.rlike(DATE_SHAPE), F.lit(False))


def is_datetime_text(c: Column) -> Column:
    return F.coalesce(c.rlike(DATETIME_SHAPE), F.lit(False))


def is_patient_id(c: Column) -> Column:
    return F.coalesce(c.between(MIN_PATIENT_ID, MAX_PATIENT_ID), F.lit(False))


def whole_number(c: Column) -> Column:
    """Read text as a whole number: '1234567.0' and '1234567' give 1234567.

    Empty text, 'n/a', fractions and values outside the bigint range give null.
    """
    whole = F.regexp_extract(F.trim(c), r"\A([+-]?[0-9]+)(?:\.0*)?\z", 1)
    # '1e6' and the like are rare and small.
    power = F.when(F.trim(c).rlike("[eE]"), F.trim(c).try_cast("decimal(38,18)"))
    return F.when(whole != "", whole.try_cast("bigint")).when(power == F.floor(power), power.try_cast("bigint"))


def date_part(date_slot: Column) -> Column:
    """Text before the first space of a slot, or all of it."""
    return F.get(F.split(date_slot, " "), 0)


def time_part(date_slot: Column) -> Column:
    """Second space-separated piece of a slot; null when there is none."""
    return F.get(F.split(date_slot, " "), 1)


def to_12_hour(time_only: Column) -> Column:
    """'HH:MM' as 'H:MM AM/PM' (00:30 gives '12:30 AM'); null when unreadable."""
    ok = F.coalesce(time_only.rlike(r"\A[0-9]{1,9}:[0-9]{1,9}\z"), F.lit(False))
    h = F.get(F.split(time_only, ":"), 0).try_cast("bigint")
    m = F.get(F.split(time_only, ":"), 1).try_cast("bigint")
    return F.when(ok, F.format_string(
        "%d:%02d %s", (h + 11) % 12 + 1, m, F.when(h < 12, "AM").otherwise("PM")))


def readable_time(time_only: Column) -> Column:
    """True when the time is two integers joined by one ':'."""
    return F.coalesce(time_only.rlike(r"\A[0-9]{1,9}:[0-9]{1,9}\z"), F.lit(False))
