"""Reusable column expressions.

All helpers return ``Column`` objects built from Spark built-ins so they stay
inside whole-stage code generation.  Times are handled as epoch seconds or
explicit-zone conversions so results never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch seconds that a timestamp of 64-bit microseconds can hold.
MAX_EPOCH_S = 2 ** 63 // 10 ** 6 - 1
MIN_EPOCH_S = -MAX_EPOCH_S


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def integer_text(c: str | Column) -> Column:
    """Read a value (text or number) as a 64-bit integer; null if it is not one."""
    return _col(c).try_cast("bigint")


def epoch_to_timestamp(c: str | Column) -> Column:
    """Epoch seconds to a timestamp; null when null or out of range."""
    s = _col(c)
    return F.when(s.between(MIN_EPOCH_S, MAX_EPOCH_S), F.timestamp_seconds(s))


def speed_kmh(speed_mps: str | Column, digits: int = 2) -> Column:
    """m/s to km/h, rounded half away from zero on the product's decimal text."""
    return F.round(_col(speed_mps) * F.lit(3.6), digits)


def cell(c: str | Column, digits: int = 3) -> Column:
    """A coordinate binned to a map cell: rounded half away from zero."""
    return F.round(_col(c), digits)


def _utc_wall(ts: str | Column) -> Column:
    """A timestamp's UTC wall time, counted from the epoch so that neither the
    session zone nor its clock changes matter."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", F.unix_seconds(_col(ts)), epoch)


def hour_of_day(ts: str | Column, tz: str = "UTC") -> Column:
    """Hour 0-23 of a timestamp as seen in zone ``tz``, whatever the session zone."""
    return F.hour(F.convert_timezone(F.lit("UTC"), F.lit(tz), _utc_wall(ts)))


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return _utc_wall(ts).cast("date")


def is_complete_json(text: Column) -> Column:
    """True when the text is one JSON value and nothing else.

    The parser stops after the first value, so the text must be the only element of
    a list and the only member of an object.  Objects may repeat a key."""
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    member = F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}"))) == F.array(F.lit("v"))
    # the parser takes single quotes for double ones: allow them inside strings only
    outside = F.regexp_replace(text, r'"[^"\\]*+(?:\\.[^"\\]*+)*+"', "")
    quoted = F.when(text.contains("'"), ~outside.contains("'")).otherwise(F.lit(True))
    return F.coalesce(alone & member & quoted, F.lit(False))


def utc_hour_start(epoch_s: str | Column) -> Column:
    """Epoch seconds truncated to the UTC hour, as a timestamp."""
    s = _col(epoch_s)
    return epoch_to_timestamp(F.try_subtract(s, F.pmod(s, F.lit(3600))))


# Speeds at or beyond this many km/h are not summed as exact hundredths (they
# cannot be garbage-free readings, and their hundredths would not be exact).
MAX_EXACT_KMH = 1e13


def cents(kmh: str | Column) -> Column:
    """A 2-decimal speed as an exact integer number of hundredths; null for
    NaN, infinite or absurdly large values."""
    x = _col(kmh)
    return F.when(F.abs(x) < MAX_EXACT_KMH, F.round(x * F.lit(100)).try_cast("bigint"))


def exact_mean_2dp(sum_cents: Column, n: Column) -> Column:
    """Mean of 2-decimal values from their exact integer sum, rounded half away
    from zero to 2 decimals; null when ``n`` is 0.

    Integer arithmetic makes the result independent of partitioning, unlike a
    floating-point average whose last bit depends on summation order.
    """
    # guarded so that doubling the sum cannot overflow; larger sums give null
    safe = sum_cents.between(-(2 ** 61), 2 ** 61)
    num = F.abs(sum_cents) * 2 + n
    den = n * 2
    quotient = (num - F.pmod(num, den)) / den
    return F.when((n > 0) & safe, F.signum(sum_cents) * quotient / F.lit(100.0))


def file_stamp_time(file_name: str | Column) -> Column:
    """The ``YYYYMMDD_HHMMSS`` stamp in a file name as a UTC timestamp; null if
    the name has no valid stamp."""
    m = F.regexp_extract(_col(file_name), r"(\d{8})_(\d{6})(?!.*\d{8}_\d{6})", 0)

    def part(pos: int, length: int) -> Column:
        return F.substring(m, pos, length).cast("int")

    return F.when(
        m != "",
        F.try_make_timestamp(part(1, 4), part(5, 2), part(7, 2), part(10, 2),
                             part(12, 2), part(14, 2).cast("decimal(16,6)"), F.lit("UTC")),
    )


def folder_of(file_name: str | Column) -> Column:
    """The second '/'-separated part of a storage path (the operator feed)."""
    return F.split(_col(file_name), "/").getItem(1)


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                radius_m: float = 6371000.0) -> Column:
    """Great-circle distance in metres between two positions in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * radius_m) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def descending(c: str | Column) -> Column:
    """An integer sort key that orders ``c`` descending without overflow
    (``~x`` is ``-x - 1``, defined for every 64-bit value)."""
    return F.bitwise_not(_col(c))
