"""Date and time parsing for the legacy exports.

Each accepted form is recognised by a whole-value regular expression, turned
into a canonical ISO text and read with ``try_cast``, which rejects
impossible calendar dates (``02/30/2020``) and times.  No session time zone is
involved: creation dates are ``DATE`` and donation times ``TIMESTAMP_NTZ``
(wall-clock digits as written).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from benefactor.functions.text import clean_text

# English month names, January first; the first three letters are the abbreviations.
MONTH_NAMES = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)

# Creation-date forms, tried in this order.
ABBREV_MONTH_FORM = r"^([A-Za-z]{3}) ([0-9]{1,2}), ([0-9]{4})$"
FULL_MONTH_FORM = r"^([A-Za-z]+) ([0-9]{1,2}), ([0-9]{4})$"
MONTH_FIRST_FORM = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})(?: ([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?)?$"
ISO_DATE_FORM = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})(?: ([0-9]{2}):([0-9]{2}):([0-9]{2}))?$"
DAY_FIRST_FORM = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"

# Donation-time forms.
ISO_TIME_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2})?$"
SLASH_DATE_FORM = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"

_MICROS_PER_DAY = 86_400_000_000


def _month_lookup(names: tuple[str, ...]) -> Column:
    pairs = []
    for i, name in enumerate(names, start=1):
        pairs += [F.lit(name), F.lit(i)]
    return F.create_map(*pairs)


def _group(v: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(v, pattern, idx)


def _iso_text(year: Column, month: Column, day: Column) -> Column:
    # concat, not concat_ws: a missing part must make the whole text null.
    return F.concat(
        year,
        F.lit("-"),
        F.lpad(month.cast("string"), 2, "0"),
        F.lit("-"),
        F.lpad(day.cast("string"), 2, "0"),
    )


def _date_of(year: Column, month: Column, day: Column) -> Column:
    return _iso_text(year, month, day).try_cast("date")


def _named_month_date(v: Column, pattern: str, names: tuple[str, ...]) -> Column:
    month = F.try_element_at(_month_lookup(names), F.lower(_group(v, pattern, 1)))
    return F.when(
        v.rlike(pattern),
        _date_of(_group(v, pattern, 3), month, _group(v, pattern, 2)),
    )


def _with_time(date_text: Column, hour: Column, minute: Column, second: Column) -> Column:
    """Timestamp text; a missing time part means midnight."""
    sec = F.when(second == "", F.lit("00")).otherwise(second)
    return F.when(hour == "", F.concat(date_text, F.lit(" 00:00:00"))).otherwise(
        F.concat(date_text, F.lit(" "), F.lpad(hour, 2, "0"), F.lit(":"), minute, F.lit(":"), sec)
    )


def parse_created_date(c: Column | str) -> Column:
    """Creation date from the mixed export formats; the time of day is dropped.

    Forms, first match wins: ``Jan 9, 2020``; ``January 9, 2020``;
    month-first ``1/9/2020`` with an optional ``H:mm`` or ``H:mm:ss``;
    ISO ``2020-01-09`` with an optional `` HH:mm:ss``; day-first ``13/02/2020``.
    A form applies only when the value names a real date (and time).
    """
    v = clean_text(c)
    abbrev = _named_month_date(v, ABBREV_MONTH_FORM, tuple(n[:3] for n in MONTH_NAMES))
    full = _named_month_date(v, FULL_MONTH_FORM, MONTH_NAMES)
    p = MONTH_FIRST_FORM
    month_first = F.when(
        v.rlike(p),
        _with_time(
            _iso_text(_group(v, p, 3), _group(v, p, 1), _group(v, p, 2)),
            _group(v, p, 4),
            _group(v, p, 5),
            _group(v, p, 6),
        )
        .try_cast("timestamp_ntz")
        .cast("date"),
    )
    iso = F.when(
        v.rlike(ISO_DATE_FORM),
        F.when(F.length(v) == 10, F.concat(v, F.lit(" 00:00:00")))
        .otherwise(v)
        .try_cast("timestamp_ntz")
        .cast("date"),
    )
    p = DAY_FIRST_FORM
    day_first = F.when(v.rlike(p), _date_of(_group(v, p, 3), _group(v, p, 2), _group(v, p, 1)))
    return F.coalesce(abbrev, full, month_first, iso, day_first)


def parse_donation_time(c: Column | str) -> Column:
    """Donation wall-clock time (``TIMESTAMP_NTZ``) or null.

    Accepts ISO ``yyyy-MM-dd`` (midnight), the same followed by a space or
    ``T`` and ``HH:mm:ss``, and month-first ``M/d/yyyy`` (midnight).
    """
    v = clean_text(c)
    iso = F.when(
        v.rlike(ISO_TIME_FORM),
        F.when(F.length(v) == 10, F.concat(v, F.lit(" 00:00:00")))
        .otherwise(F.translate(v, "T", " "))
        .try_cast("timestamp_ntz"),
    )
    p = SLASH_DATE_FORM
    slash = F.when(
        v.rlike(p),
        F.concat(_iso_text(_group(v, p, 3), _group(v, p, 1), _group(v, p, 2)), F.lit(" 00:00:00"))
        .try_cast("timestamp_ntz"),
    )
    return F.coalesce(iso, slash)


def format_timestamp(c: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text of a wall-clock time; null stays null."""
    return F.date_format(F.col(c) if isinstance(c, str) else c, "yyyy-MM-dd HH:mm:ss")


def format_created_at(c: Column | str) -> Column:
    """'yyyy-MM-dd 00:00:00' text of a date; null stays null."""
    d = F.col(c) if isinstance(c, str) else c
    return F.concat(d.cast("string"), F.lit(" 00:00:00"))


def utc_date(c: Column | str) -> Column:
    """UTC calendar date of an instant (``TIMESTAMP``), whatever the session zone."""
    ts = F.col(c) if isinstance(c, str) else c
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def ntz_epoch_seconds(c: Column | str) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a wall-clock time read as UTC."""
    ts = F.col(c) if isinstance(c, str) else c
    day = F.unix_date(ts.cast("date")).cast("long")
    return (
        day * 86400
        + F.hour(ts).cast("long") * 3600
        + F.minute(ts).cast("long") * 60
        + F.second(ts).cast("long")
    )
