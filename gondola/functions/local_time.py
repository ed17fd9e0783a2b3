"""Date and timestamp functions in the shops' time zone, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    isnotnull,
    lit,
    regexp_replace,
    replace,
    struct,
    to_csv,
    trunc,
    unix_seconds,
    when,
)

LOCAL_ZONE = "America/Asuncion"

# Format of the save timestamp in snapshot file names.
FILE_TIMESTAMP_FORMAT = "yyyy-MM-dd_HH-mm-ss"

_SECONDS_PER_DAY = 86_400
_ISO_DATE_AND_MINUTE = r"(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d"
_ISO_SECONDS = r"(?::\d\d(?:\.\d+)?)?"
_ISO_OFFSET = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def local_date(instant: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Return the date of ``instant`` in ``zone``."""
    local_seconds = unix_seconds(from_utc_timestamp(instant, zone))
    return date_from_unix_date(floor(local_seconds / _SECONDS_PER_DAY).cast("int"))


def local_week(instant: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Return the Monday of the local week."""
    return trunc(local_date(instant, zone), "week")


def local_month(instant: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Return the first day of the local month."""
    return trunc(local_date(instant, zone), "month")


def format_local(instant: Column | str, pattern: str, zone: str = LOCAL_ZONE) -> Column:
    """Like ``date_format``, but in ``zone`` instead of the session time zone. ``pattern`` must not contain commas."""
    text = to_csv(struct(instant), {"timeZone": zone, "timestampFormat": pattern})
    return when(isnotnull(instant), text)


def iso_timestamp(instant: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Format as ISO 8601 local time with its UTC offset, omitting microseconds if they are zero."""
    text = format_local(instant, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxxxx", zone)
    return replace(text, lit(".000000"), lit(""))


def parse_iso_timestamp(text: Column, zone: str | None = LOCAL_ZONE) -> Column:
    """Parse an ISO 8601 date and time; null if invalid.

    Text without an offset is interpreted in ``zone``, and an ambiguous DST hour resolves to its first
    occurrence. With ``zone=None`` the offset is required.
    """
    datetime_pattern = f"^{_ISO_DATE_AND_MINUTE}{_ISO_SECONDS}"
    with_seconds = regexp_replace(text, r"^(.{16})(?!:)", "$1:00")
    with_zone = when(text.rlike(rf"{datetime_pattern}{_ISO_OFFSET}\z"), with_seconds)
    if zone:
        with_zone = with_zone.when(
            text.rlike(rf"{datetime_pattern}\z"), concat(with_seconds, lit(f" {zone}"))
        )
    return with_zone.try_cast("timestamp")


def parse_file_stamp(stamp: Column, zone: str = LOCAL_ZONE) -> Column:
    """Parse a ``FILE_TIMESTAMP_FORMAT`` string; null if it is not a valid local time in ``zone``."""
    iso_text = regexp_replace(
        stamp, r"^(?!0000)(.{10})_(..)-(..)-(..)\z", f"$1 $2:$3:$4 {zone}"
    )
    instant = iso_text.try_cast("timestamp")
    return when(format_local(instant, FILE_TIMESTAMP_FORMAT, zone) == stamp, instant)
