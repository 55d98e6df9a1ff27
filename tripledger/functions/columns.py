"""Scalar column expressions of the trips domain.

Every function here builds a native Spark ``Column``: nothing runs in Python
per row, so all of it stays inside whole-stage code generation. Timestamps are
``TIMESTAMP_NTZ`` wall-clock values, so none of these results depends on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripledger.schema import (
    MAX_DURATION_SEC,
    MIN_DURATION_SEC,
    SEASON_COLOURS,
    SEASON_MONTHS,
)

MICROS_PER_SECOND = 1_000_000

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def season_of(month: ColumnOrName) -> Column:
    """Season name of a calendar month number; NULL for anything else."""
    m = _col(month)
    expr = None
    for season, months in SEASON_MONTHS.items():
        cond = m.isin(*months)
        expr = F.when(cond, F.lit(season)) if expr is None else expr.when(cond, F.lit(season))
    return expr


def season_colour(season: ColumnOrName) -> Column:
    """Chart colour of a season; NULL when the season is NULL or unknown."""
    pairs = []
    for name, colour in SEASON_COLOURS.items():
        pairs += [F.lit(name), F.lit(colour)]
    return F.try_element_at(F.create_map(*pairs), _col(season))


def season_rank(season: ColumnOrName, order: list[str]) -> Column:
    """1-based position of a season in ``order``; 0 when absent."""
    return F.array_position(F.array(*[F.lit(s) for s in order]), _col(season)).cast("int")


def duration_micros(started_at: ColumnOrName = "started_at", ended_at: ColumnOrName = "ended_at") -> Column:
    """Signed trip duration in whole microseconds (exact, wall-clock).

    Subtracting two TIMESTAMP_NTZ values gives a day-time interval; casting it
    to a decimal of seconds is exact, unlike a float Julian-day difference,
    and ignores daylight-saving shifts.
    """
    seconds = (_col(ended_at) - _col(started_at)).cast("decimal(18,6)")
    return (seconds * F.lit(MICROS_PER_SECOND)).cast("long")


def duration_seconds(started_at: ColumnOrName = "started_at", ended_at: ColumnOrName = "ended_at") -> Column:
    """Signed trip duration in seconds as a double, exact to the microsecond."""
    return duration_micros(started_at, ended_at).cast("double") / F.lit(float(MICROS_PER_SECOND))


def is_plausible_duration(
    started_at: ColumnOrName = "started_at",
    ended_at: ColumnOrName = "ended_at",
    lo_sec: int = MIN_DURATION_SEC,
    hi_sec: int = MAX_DURATION_SEC,
) -> Column:
    """True when the duration lies in [lo_sec, hi_sec], both bounds included."""
    us = duration_micros(started_at, ended_at)
    return us.between(F.lit(lo_sec * MICROS_PER_SECOND), F.lit(hi_sec * MICROS_PER_SECOND))


def micros_sum_parts(micros: ColumnOrName) -> tuple[Column, Column]:
    """Aggregates: the sum of a microsecond column as (whole seconds, remainder).

    Both parts are long sums, cheaper than a decimal sum per row, and neither
    can overflow on realistic row counts: the seconds part grows by at most a
    trip's length per row, the remainder by less than a million.
    """
    c = _col(micros)
    return F.sum(F.floor(c / F.lit(MICROS_PER_SECOND)).cast("long")), F.sum(F.pmod(c, F.lit(MICROS_PER_SECOND)))


def mean_seconds_from_parts(seconds_sum: ColumnOrName, remainder_sum: ColumnOrName, n: ColumnOrName) -> Column:
    """Mean in seconds from summed parts: exact total, one conversion to double."""
    total = _col(seconds_sum).cast("decimal(38,0)") * F.lit(MICROS_PER_SECOND) + _col(remainder_sum).cast("decimal(38,0)")
    return total.cast("double") / F.lit(float(MICROS_PER_SECOND)) / _col(n).cast("double")


def mean_seconds_from_micros(micros: ColumnOrName) -> Column:
    """Aggregate: mean of a microsecond column, in seconds, from an exact sum."""
    secs, rem = micros_sum_parts(micros)
    return mean_seconds_from_parts(secs, rem, F.count(_col(micros)))


# The characters with the Unicode White_Space property: tab to carriage
# return, space, next line, no-break space, ogham space mark, en quad to hair
# space, line and paragraph separators, narrow no-break space, medium
# mathematical space and ideographic space.
UNICODE_WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def normalise_rider_type(member_casual: ColumnOrName = "member_casual") -> Column:
    """Lower-case, then strip leading and trailing Unicode white space.

    NULL stays NULL and the empty string stays empty. ``F.trim`` would only
    remove spaces, so ``btrim`` is given the full white-space set.
    """
    return F.btrim(F.lower(_col(member_casual)), F.lit(UNICODE_WHITE_SPACE))


def year_month_label(year: ColumnOrName = "year", month: ColumnOrName = "month") -> Column:
    """'YYYY-MM' with a zero-padded month."""
    return F.format_string("%d-%02d", _col(year), _col(month))


def month_start(year: ColumnOrName = "year", month: ColumnOrName = "month") -> Column:
    """First day of the month as a DATE."""
    return F.make_date(_col(year), _col(month), F.lit(1))


def to_minutes(seconds: ColumnOrName) -> Column:
    return _col(seconds) / F.lit(60.0)


def to_thousands(n: ColumnOrName) -> Column:
    """Whole thousands, rounded toward zero."""
    c = _col(n).cast("long")
    return ((c - c % F.lit(1000)) / F.lit(1000)).cast("long")


def format_minutes(x: ColumnOrName) -> Column:
    """Label with exactly one decimal place; NULL stays NULL."""
    c = _col(x)
    return F.when(c.isNotNull(), F.format_string("%.1f", c))


def base_name(path: ColumnOrName) -> Column:
    """Last segment of a slash-separated path or object key."""
    return F.substring_index(_col(path), "/", -1)


def archive_uri(base: str, key: ColumnOrName) -> Column:
    """The base address followed by the full key, with no separator added."""
    return F.concat(F.lit(base), _col(key))


# Accepted timestamp texts (after trimming):
#   yyyy-MM-dd, optionally followed by ' ' or 'T' and HH:mm, HH:mm:ss or
#   HH:mm:ss.f with one to six fraction digits;
#   M/d/yyyy H:mm or M/d/yyyy H:mm:ss.
ISO_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)?$"
US_TIMESTAMP_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})(:(\d{2}))?$"


def parse_trip_timestamp(text: ColumnOrName) -> Column:
    """Parse trip time text into TIMESTAMP_NTZ; anything else becomes NULL.

    The text must match one of the accepted layouts exactly; ``try_cast`` then
    rejects impossible dates and times (day 31 of a 30-day month, hour 25).
    A bare year, which ``try_cast`` alone would accept, is NULL here.
    """
    t = F.btrim(_col(text), F.lit(UNICODE_WHITE_SPACE))
    us_parts = [F.regexp_extract(t, US_TIMESTAMP_PATTERN, i) for i in range(1, 8)]
    seconds = F.when(us_parts[6] == "", F.lit("00")).otherwise(us_parts[6])
    us_iso = F.format_string(
        "%s-%02d-%02d %02d:%s:%s",
        us_parts[2],
        us_parts[0].cast("int"),
        us_parts[1].cast("int"),
        us_parts[3].cast("int"),
        us_parts[4],
        seconds,
    )
    return (
        F.when(t.rlike(ISO_TIMESTAMP_PATTERN), t.try_cast("timestamp_ntz"))
        .when(t.rlike(US_TIMESTAMP_PATTERN), us_iso.try_cast("timestamp_ntz"))
    )


def parse_decimal_number(text: ColumnOrName) -> Column:
    """A cell read as a decimal number (double); NULL when it is not one."""
    t = F.btrim(_col(text), F.lit(UNICODE_WHITE_SPACE))
    return F.when(
        t.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), t.try_cast("double")
    )
