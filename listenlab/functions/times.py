"""Time parsing and localisation as built-in column expressions.

Every expression here gives the same result whatever ``spark.sql.session.timeZone``
is: instants are moved to wall clocks through explicit zone names, never through
casts that read the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_TZ = "Europe/London"

# Poll responses carry UTC text: four-digit year, other fields of one or two
# digits, an optional fraction of one to six digits, and a literal Z.
UTC_TEXT_PATTERN = (
    r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})T([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})"
    r"(?:\.([0-9]{1,6}))?Z$"
)

# Legacy snapshots carry local text: day/month/year - hour:minute:second.
LOCAL_TEXT_PATTERN = (
    r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) - ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$"
)

# Day-first local text written into snapshot documents.
SNAPSHOT_TIME_FORMAT = "dd/MM/yyyy - HH:mm:ss"

_EPOCH_NTZ = "1970-01-01 00:00:00"


def _epoch_ntz() -> Column:
    return F.lit(_EPOCH_NTZ).cast("timestamp_ntz")


def _group(text: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(text, pattern, idx)


def parse_utc_text(text: Column) -> Column:
    """UTC text such as ``2024-12-02T18:04:11.532Z`` to a TIMESTAMP; null when invalid.

    Offsets other than ``Z``, seven fraction digits, two-digit years and impossible
    dates or times (2024-02-30, 24:00, second 60) give null.
    """
    p = UTC_TEXT_PATTERN
    frac = _group(text, p, 7)
    seconds = F.concat(
        _group(text, p, 6), F.lit("."), F.when(frac == "", F.lit("0")).otherwise(frac)
    ).cast("decimal(16,6)")
    parsed = F.try_make_timestamp(
        _group(text, p, 1).cast("int"),
        _group(text, p, 2).cast("int"),
        _group(text, p, 3).cast("int"),
        _group(text, p, 4).cast("int"),
        _group(text, p, 5).cast("int"),
        seconds,
        F.lit("UTC"),
    )
    valid = text.rlike(p) & (_group(text, p, 6).cast("int") < 60)
    return F.when(valid, parsed)


def utc_time_reason(text: Column, parsed: Column) -> Column:
    """Reject reason of a poll time: 'missing', 'bad_time' or null when accepted."""
    return (
        F.when(text.isNull() | (text == ""), F.lit("missing"))
        .when(parsed.isNull(), F.lit("bad_time"))
    )


def parse_local_text(text: Column) -> Column:
    """Snapshot text ``d/M/yyyy - H:m:s`` to a TIMESTAMP_NTZ wall clock; null when invalid.

    The wall clock is kept as written, so a time inside a skipped spring hour stays
    as it is. Padded and unpadded spellings give the same value.
    """
    p = LOCAL_TEXT_PATTERN
    parsed = F.try_make_timestamp_ntz(
        _group(text, p, 3).cast("int"),
        _group(text, p, 2).cast("int"),
        _group(text, p, 1).cast("int"),
        _group(text, p, 4).cast("int"),
        _group(text, p, 5).cast("int"),
        _group(text, p, 6).cast("int"),
    )
    valid = text.rlike(p) & (_group(text, p, 6).cast("int") < 60)
    return F.when(valid, parsed)


def utc_wall_clock(instant: Column) -> Column:
    """The UTC wall clock of an instant as TIMESTAMP_NTZ, independent of the session zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), _epoch_ntz())


def local_wall_clock(instant: Column, tz: Column) -> Column:
    """The wall clock of an instant in zone ``tz`` (TIMESTAMP_NTZ, fraction kept)."""
    return F.convert_timezone(F.lit("UTC"), tz, utc_wall_clock(instant))


def play_key(instant: Column, tz: Column) -> Column:
    """The play key: the local wall clock cut to the second.

    Two instants an hour apart in an autumn repeated hour give the same key.
    """
    return F.date_trunc("second", local_wall_clock(instant, tz)).cast("timestamp_ntz")


def instant_of_local(wall_clock: Column, tz: Column) -> Column:
    """The instant a local wall clock names in ``tz``.

    In a repeated hour the earlier instant is taken; a wall clock in a skipped hour
    moves forward by the length of the gap.
    """
    # Built from its parts: a difference of wall clocks would be taken in the session zone.
    utc = F.convert_timezone(tz, F.lit("UTC"), wall_clock)
    return F.make_timestamp(F.year(utc), F.month(utc), F.dayofmonth(utc), F.hour(utc), F.minute(utc),
                            F.extract(F.lit("SECOND"), utc), F.lit("UTC"))


def calendar_columns(wall_clock: str = "played_at") -> dict[str, Column]:
    """Local date, hour and English weekday name of a TIMESTAMP_NTZ wall clock."""
    c = F.col(wall_clock)
    return {
        "played_at_date": c.cast("date"),
        "played_at_hour": F.hour(c),
        "played_at_weekday": F.date_format(c, "EEEE"),
    }


def snapshot_time_text(wall_clock: Column) -> Column:
    """Zero-padded day-first text of a local wall clock, as stored in snapshots."""
    return F.date_format(wall_clock, SNAPSHOT_TIME_FORMAT)


def month_start(day: Column) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(day, "month")
