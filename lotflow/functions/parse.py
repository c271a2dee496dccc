"""Readers that turn landing text into warehouse types.

Each one returns NULL for text it cannot read, so a bad value never aborts a
load; :mod:`lotflow.plans.reports` lists such values for review.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotflow.functions.text import _col

# Text read as true or false, after trimming spaces and ignoring case.
TRUE_WORDS = ("true", "t", "yes", "y", "on", "1")
FALSE_WORDS = ("false", "f", "no", "n", "off", "0")

# Miles per kilometre, applied to every odometer unit but miles and hours.
MILES_PER_UNIT = Decimal("0.621371")
MILE_UNITS = ("mi", "hr")

# Matching-only stand-ins for NULL in the published listing key.
TEXT_SENTINEL = ""
TIMESTAMP_SENTINEL = dt.datetime(2020, 1, 1, 0, 0, 0)

_US_DATE = r"^\d{1,2}/\d{1,2}/\d{4}\z"
_ISO_TS = r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?)(?:Z|[+-]\d{2}(?::?\d{2})?)?)?\z"
_US_TS = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}:\d{2}:\d{2})\z"
_INTEGER = r"^ *[+-]?\d+ *\z"
_DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)\z"


def parse_us_date(c: Column | str) -> Column:
    """Month/day/year text (one or two digit month and day) to a date."""
    t = F.trim(_col(c))
    return F.when(t.rlike(_US_DATE), F.try_to_date(t, "M/d/yyyy"))


def parse_timestamp(c: Column | str) -> Column:
    """ISO date or date-time text to a local timestamp; an offset is dropped.

    Also reads ``M/d/yyyy H:mm:ss``.  A date alone gives midnight.
    """
    t = F.trim(_col(c))
    day = F.regexp_extract(t, _ISO_TS, 1)
    clock = F.regexp_extract(t, _ISO_TS, 2)
    iso = F.concat(day, F.lit(" "), F.when(clock == "", F.lit("00:00:00")).otherwise(clock))
    us = F.regexp_replace(t, _US_TS, "$3-$1-$2 $4").try_cast("timestamp_ntz")
    return (F.when(t.rlike(_ISO_TS), iso.try_cast("timestamp_ntz"))
            .when(t.rlike(_US_TS), us))


def parse_integer(c: Column | str, bits: int = 32) -> Column:
    """Optional sign and digits (spaces around allowed) to INT or BIGINT."""
    c = _col(c)
    target = "int" if bits == 32 else "bigint"
    return F.when(c.rlike(_INTEGER), F.trim(c).try_cast(target))


def parse_boolean(c: Column | str) -> Column:
    """true/t/yes/y/on/1 and false/f/no/n/off/0, trimmed, any case."""
    t = F.lower(F.trim(_col(c)))
    return F.when(t.isin(*TRUE_WORDS), F.lit(True)).when(t.isin(*FALSE_WORDS), F.lit(False))


def parse_money(c: Column | str) -> Column:
    """A plain decimal number rounded half away from zero to cents."""
    t = F.trim(_col(c))
    return F.when(t.rlike(_DECIMAL), t.try_cast("decimal(19,2)"))


def odometer_miles(mileage: Column | str, unit: Column | str) -> Column:
    """Reading in miles: kept for ``mi``, ``hr`` or no unit, else converted.

    Every other unit, ``MI`` and ``km`` included, is multiplied by
    0.621371 and rounded half up to a whole number.
    """
    m = parse_integer(mileage, bits=64)
    u = _col(unit)
    converted = F.round(m.cast("decimal(20,0)") * F.lit(MILES_PER_UNIT), 0).cast("bigint")
    return F.when(u.isNull() | F.trim(u).isin(*MILE_UNITS), m).otherwise(converted)


def flag_to_date(c: Column | str, run_date: dt.date, true_tokens: Iterable[str] = ("1",)) -> Column:
    """The run date when the trimmed text is a true token, else NULL."""
    return F.when(F.trim(_col(c)).isin(*true_tokens), F.lit(run_date))


def boolean_to_date(c: Column | str, run_date: dt.date) -> Column:
    """The run date when the text reads as true, else NULL."""
    return F.when(parse_boolean(c), F.lit(run_date))


def flag_to_boolean(c: Column | str, true_tokens: Iterable[str] = ("1",)) -> Column:
    """True only when the trimmed text is a true token; NULL gives false."""
    return F.coalesce(F.trim(_col(c)).isin(*true_tokens), F.lit(False))


def local_timestamp(value: dt.datetime) -> Column:
    """A timestamp literal without time zone, independent of the session's zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def sentinel_text(c: Column | str) -> Column:
    return F.coalesce(_col(c), F.lit(TEXT_SENTINEL))


def sentinel_timestamp(c: Column | str) -> Column:
    return F.coalesce(_col(c), local_timestamp(TIMESTAMP_SENTINEL))
