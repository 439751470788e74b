"""Date and timestamp expressions.

Strict variants fail the job on input that does not convert, whatever the session's
ANSI setting, by raising from inside the expression; lenient variants give NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_FOUR_DIGITS = r"^[0-9]{4}$"
_ISO_DATE_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?$"
_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _strict(value: Column, source: Column, strict: bool, what: str) -> Column:
    """Raise when ``source`` is not NULL but ``value`` is, in strict mode."""
    if not strict:
        return value
    message = F.concat(F.lit(f"cannot convert to {what}: "), source.cast("string"))
    return F.when(source.isNotNull() & value.isNull(), F.raise_error(message)).otherwise(value)


def year_to_date(c: Column | str, strict: bool = True) -> Column:
    """1 January of a year given as an integer or as exactly four digits of text.

    Other text, such as ``2019Q1``, fails in strict mode and gives NULL otherwise.
    """
    text = _col(c).cast("string")
    value = F.when(
        text.rlike(_FOUR_DIGITS), F.make_date(text.cast("int"), F.lit(1), F.lit(1))
    )
    return _strict(value, text, strict, "a year")


def parse_date(c: Column | str, strict: bool = True) -> Column:
    """The calendar date written at the start of ISO date or timestamp text.

    Only the first ten characters (``yyyy-MM-dd``) are read; the time and zone are
    not applied.
    """
    text = _col(c)
    value = F.when(
        text.rlike(_ISO_DATE_PREFIX),
        F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"),
    )
    return _strict(value, text, strict, "an ISO date")


def date_from_parts(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """The date year-month-day, where a month or day of 0 means unknown and counts as 1.

    Any NULL part gives NULL.  Parts that form no calendar date (month 13,
    30 February) fail the job.
    """
    y, m, d = _col(year), _col(month), _col(day)
    m1 = F.when(m == 0, F.lit(1)).otherwise(m).cast("int")
    d1 = F.when(d == 0, F.lit(1)).otherwise(d).cast("int")
    value = F.make_date(y.cast("int"), m1, d1)
    all_parts = y.isNotNull() & m.isNotNull() & d.isNotNull()
    message = F.concat_ws(
        "-", F.lit("not a calendar date:"), y.cast("string"), m.cast("string"), d.cast("string")
    )
    return F.when(all_parts & value.isNull(), F.raise_error(message)).otherwise(value)


_INSTANT = r"^\s*\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?\s?(Z|[+-]\d{2}(:?\d{2})?)\s*$"


def normalize_timestamp(c: Column | str, strict: bool = True) -> Column:
    """Wall-clock time in UTC, without zone, of ISO text carrying a UTC offset or ``Z``.

    ``2023-02-21T10:00:00+03:00`` gives ``2023-02-21 07:00:00``; fractional seconds
    are kept.  The result does not depend on the session time zone.  Text without a full
    date, a time and an offset does not parse.
    """
    text = _col(c)
    instant = F.when(text.rlike(_INSTANT), text.try_cast("timestamp"))
    wall_clock = F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.expr(_EPOCH_NTZ))
    value = F.when(instant.isNotNull(), wall_clock)
    return _strict(value, text, strict, "a timestamp")
