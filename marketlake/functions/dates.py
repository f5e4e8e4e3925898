"""Date and time parsing for landed text, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Snapshot objects are named raw/<UTC yyyy-MM-dd_HH-mm-ss>.csv.
SNAPSHOT_NAME_PATTERN = r"^raw/([0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2}-[0-9]{2})\.csv$"
SNAPSHOT_STAMP_FORMAT = "yyyy-MM-dd_HH-mm-ss"


def _fail_unless_parsed(text: Column, parsed: Column, result_type: str, what: str) -> Column:
    """``parsed``, or a job failure when non-null text did not parse.

    ``coalesce`` evaluates the parse once; the failure branch runs only on null.
    """
    message = F.concat(F.lit(f"cannot parse {what}: '"), text, F.lit("'"))
    return F.coalesce(parsed, F.when(text.isNotNull(), F.raise_error(message).cast(result_type)))


def utc_date(text: Column | str) -> Column:
    """The UTC calendar date of a landed bar date.

    The text is read as an instant using its offset where present and UTC
    otherwise, then cut to the UTC date, so '2025-03-04 00:00:00+09:00' gives
    2025-03-03. Null stays null; text that does not parse fails the job.
    """
    text = F.col(text) if isinstance(text, str) else text
    instant = text.try_cast("timestamp")
    # Epoch days of the instant: this does not depend on the session time zone.
    from_offset = F.date_from_unix_date(F.floor(F.unix_seconds(instant) / F.lit(86400)).cast("int"))
    # A zone-less parse ignores an offset, so it is only used when there is none.
    no_offset = F.to_date(text.try_cast("timestamp_ntz"))
    parsed = F.when(has_utc_offset(text), from_offset).otherwise(no_offset)
    return _fail_unless_parsed(text, parsed, "date", "bar date")


def has_utc_offset(text: Column) -> Column:
    """Whether a date-time text ends in an offset ('+09:00', '-0500') or 'Z'.

    After the ten characters of the date, '+' or '-' can only start an offset;
    plain character tests are much cheaper than a regular expression per row.
    """
    tail = F.substring(text, 11, 64)
    return tail.contains("+") | tail.contains("-") | tail.endswith("Z")


def naive_timestamp(text: Column | str) -> Column:
    """Text as a timestamp without time zone, keeping its wall time; bad text fails."""
    text = F.col(text) if isinstance(text, str) else text
    return _fail_unless_parsed(text, text.try_cast("timestamp_ntz"), "timestamp_ntz", "timestamp")


def local_date(text: Column | str) -> Column:
    """The calendar date written in the first ten characters of the text."""
    text = F.col(text) if isinstance(text, str) else text
    return F.to_date(F.substring(text, 1, 10))


def utc_offset_label(text: Column | str) -> Column:
    """What follows the time of day ('-05:00', '+09:00'), or 'none' for a plain date."""
    text = F.col(text) if isinstance(text, str) else text
    has_time = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}")
    after_time = F.regexp_extract(text, r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(.*)$", 3)
    return F.when(has_time, after_time).otherwise(F.lit("none"))


def snapshot_stamp_text(path: Column | str) -> Column:
    """The 'yyyy-MM-dd_HH-mm-ss' part of a snapshot object name, or '' if it is not one."""
    path = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(path, SNAPSHOT_NAME_PATTERN, 1)


def snapshot_stamp(path: Column | str) -> Column:
    """The UTC instant in a snapshot name; null unless the name is a valid snapshot name."""
    stamp = snapshot_stamp_text(path)
    parsed = F.try_to_timestamp(F.concat(stamp, F.lit("+00:00")), F.lit(SNAPSHOT_STAMP_FORMAT + "XXX"))
    return F.when(stamp != F.lit(""), parsed)
