"""Scalar rules of the cleaning and intake jobs, as Spark column expressions.

Every parser here yields null for text it cannot read; none of them raises, so a
single bad cell never fails a job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Money is exact: two decimal places, wide enough for any single amount.
MONEY_TYPE = DecimalType(18, 2)

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# A plain decimal amount: optional minus, digits, optional dot and up to two digits.
_MONEY_SHAPE = r"^-?[0-9]+(\.[0-9]{0,2})?\z"
_WHOLE_NUMBER = r"^[+-]?[0-9]+\z"
_DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Outer white space in Unicode terms (spaces, tabs, no-break spaces, line breaks).
_OUTER_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"
_HAS_NON_SPACE = r"[^\s\p{Z}]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_outer_space(c: str | Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(_col(c), _OUTER_SPACE, "")


def parse_time(c: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text naming a real instant -> timestamp without zone.

    Anything else (ISO ``T`` form, impossible dates, zeros, empty, junk) is null.
    Columns that already hold timestamps are converted, not parsed.
    """
    c = _col(c)
    fmt = F.lit(TIME_FORMAT)
    valid = c.rlike(_TIME_SHAPE) & F.try_to_timestamp(c, fmt).isNotNull()
    return F.when(valid, F.to_timestamp_ntz(c, fmt))


def parse_money(c: str | Column, money_type: DecimalType = MONEY_TYPE) -> Column:
    """Plain decimal text -> exact decimal; ``12,50``, ``1.234,56``, ``n/a`` -> null."""
    c = _col(c)
    return F.when(c.rlike(_MONEY_SHAPE), c.try_cast(money_type))


def parse_score(c: str | Column) -> Column:
    """Whole-number text, outer white space ignored -> int; ``4.0``, ``five`` -> null."""
    s = strip_outer_space(c)
    return F.when(s.rlike(_WHOLE_NUMBER), s.try_cast("int"))


def parse_int_text(c: str | Column, dtype: str = "bigint") -> Column:
    """Optional sign and digits only (outer white space ignored) -> integer type."""
    s = strip_outer_space(c)
    return F.when(s.rlike(_WHOLE_NUMBER), s.try_cast(dtype))


def parse_double_text(c: str | Column) -> Column:
    """Decimal number with optional sign and exponent (outer space ignored) -> double."""
    s = strip_outer_space(c)
    return F.when(s.rlike(_DECIMAL_NUMBER), s.try_cast("double"))


def blank_to_null(c: str | Column) -> Column:
    """Empty or white-space-only text -> null; any other text is kept untrimmed."""
    c = _col(c)
    return F.when(c.rlike(_HAS_NON_SPACE), c)


def normalise_city(c: str | Column) -> Column:
    """Trim spaces, lower-case by Unicode rules; accents are kept."""
    return F.lower(F.trim(_col(c)))


def normalise_state(c: str | Column) -> Column:
    """Trim spaces, upper-case."""
    return F.upper(F.trim(_col(c)))


def pad_zip(c: str | Column) -> Column:
    """Left-pad a zip prefix with zeros to five characters (longer text unchanged)."""
    c = _col(c)
    return F.when(F.length(c) < 5, F.lpad(c, 5, "0")).otherwise(c)


def seller_label(seller_id: str | Column, city: str | Column, state: str | Column) -> Column:
    """``id (city, state)`` with null parts shown as empty text."""
    def part(x: str | Column) -> Column:
        return F.coalesce(_col(x), F.lit(""))

    return F.concat(
        part(seller_id), F.lit(" ("), part(city), F.lit(", "), part(state), F.lit(")")
    )


EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance in km on a sphere of radius 6371 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def _second_of_day(ts: Column) -> Column:
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end`` for timestamps without zone.

    Worked out from calendar dates and seconds of day, so the session time
    zone (and its daylight-saving shifts) never enters.
    """
    s, e = _col(start), _col(end)
    days = F.datediff(F.to_date(e), F.to_date(s)).cast("bigint")
    return days * 86400 + (_second_of_day(e) - _second_of_day(s))


def pack_id(column: str) -> Column:
    """A text id as bytes, in half the space if it is lower-case hexadecimal. Packed ids
    are equal exactly where the ids are; their order means nothing."""
    c = F.col(column)
    is_hex = c.rlike(r"^[0-9a-f]+\z") & (F.length(c) % 2 == 0)
    return F.when(is_hex, F.concat(F.lit(b"\x01"), F.unhex(c))).otherwise(F.concat(F.lit(b"\x00"), c.cast("binary")))


def unpack_id(column: str) -> Column:
    """The text that ``pack_id`` packed."""
    c = F.col(column)
    rest = F.substring(c, 2, 2**31 - 1)
    return F.when(F.substring(c, 1, 1) == F.lit(b"\x01"), F.lower(F.hex(rest))).otherwise(rest.cast("string"))
