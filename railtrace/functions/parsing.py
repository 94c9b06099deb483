"""Lenient parsing of the feed's text fields into typed columns.

The feed and the timetable carry numbers and clocks as text, and both are
dirty. Every parser here is a plain Spark expression that yields null for
text it cannot read, so a single bad value never fails a job under ANSI mode.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A whole number: an optional minus sign and ASCII digits, nothing else.
WHOLE_NUMBER = r"\A-?[0-9]+\z"
#: Digits only, as used where a negative value makes no sense.
DIGITS_ONLY = r"\A[0-9]+\z"
#: A service clock: H:MM:SS or HH:MM:SS; hours may pass 23.
CLOCK = r"\A([0-9]{1,2}):([0-5][0-9]):([0-5][0-9])\z"
#: Latest instant a timestamp column can hold (9999-12-31 23:59:59 UTC).
MAX_EPOCH_SECONDS = 253402300799
SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number(c: Column | str, type_name: str = "int") -> Column:
    """Text trimmed of spaces, read as a whole number of ``type_name``.

    Anything else (``7.0``, ``x``, ``''``, ``+3``, out of range) gives null.
    """
    text = F.trim(_col(c))
    return F.when(text.rlike(WHOLE_NUMBER), text.try_cast(type_name))


def is_json_object(value: Column) -> Column:
    """True when binary ``value`` is UTF-8 text holding one JSON object and nothing else.

    The parser stops after the first complete value. Text after it is noticed
    because the value is put in a list, before a mark that must then be the list's
    second item. The mark is a digest of the value, so no value can hold its own.
    """
    text, mark = value.cast("string"), F.md5(value)
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')))
    alone = F.try_variant_get(listed, "$[1]", "string") == mark
    return F.coalesce(F.is_valid_utf8(text) & text.rlike(r"\A[ \t\r\n]*\{") & alone, F.lit(False))


def seconds_to_timestamp(seconds: Column) -> Column:
    """Epoch seconds to a timestamp; null outside the representable range."""
    return F.when(
        seconds.between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS), F.timestamp_seconds(seconds)
    )


def epoch_text_to_timestamp(c: Column | str) -> Column:
    """Epoch seconds written as whole-number text, as a timestamp."""
    return seconds_to_timestamp(whole_number(c, "bigint"))


def truncated_timestamp(c: Column | str) -> Column:
    """Fractional epoch seconds truncated toward zero to a whole-second timestamp."""
    return seconds_to_timestamp(_col(c).try_cast("bigint"))


def clock_seconds(c: Column | str) -> Column:
    """Seconds after midnight of a service clock; null unless it is a valid clock."""
    text = F.trim(_col(c))
    hours = F.regexp_extract(text, CLOCK, 1).try_cast("int")
    minutes = F.regexp_extract(text, CLOCK, 2).try_cast("int")
    seconds = F.regexp_extract(text, CLOCK, 3).try_cast("int")
    return F.when(text.rlike(CLOCK), (hours * 3600 + minutes * 60 + seconds).cast("bigint"))


def service_day_start(c: Column | str) -> Column:
    """Epoch seconds of a ``yyyyMMdd`` service date at 00:00 UTC, null if malformed."""
    text = _col(c)
    day = F.try_to_timestamp(text, F.lit("yyyyMMdd"))
    return F.when(text.rlike(r"\A[0-9]{8}\z"), F.unix_seconds(day))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole seconds from ``earlier`` to ``later`` (both timestamps)."""
    return F.unix_seconds(_col(later)) - F.unix_seconds(_col(earlier))


def epoch_digits_to_timestamp(c: Column | str) -> Column:
    """Epoch seconds written as trimmed digits (no sign), as a timestamp."""
    text = F.trim(_col(c))
    return seconds_to_timestamp(F.when(text.rlike(DIGITS_ONLY), text.try_cast("bigint")))


def local_hour(ts: Column | str, offset_seconds: int) -> Column:
    """Hour of day (0-23) of an instant on a clock ``offset_seconds`` east of UTC."""
    return (F.pmod(F.unix_seconds(_col(ts)) + F.lit(offset_seconds), F.lit(SECONDS_PER_DAY)) / 3600).cast("int")


def utc_instant(value: dt.datetime | str) -> Column:
    """A timestamp literal: aware datetimes by their instant; naive ones and text as wall time in the session zone (UTC)."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        value = value.isoformat(sep=" ")
    return F.lit(value).cast("timestamp")
