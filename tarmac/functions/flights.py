"""Column expressions for flight data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def airline_code(flight_no: str | Column, width: int = 2) -> Column:
    """Carrier prefix of a flight number: trim spaces, keep the first ``width`` characters."""
    col = F.col(flight_no) if isinstance(flight_no, str) else flight_no
    return F.substring(F.trim(col), 1, width)


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km on a sphere of radius 6,371 km; inputs in degrees.

    NULL when any coordinate is NULL.
    """
    p1 = F.radians(lat1)
    p2 = F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def micros_between(start: Column, end: Column) -> Column:
    """Wall-clock microseconds from ``start`` to ``end``, independent of the session time zone."""
    return F.timestamp_diff("MICROSECOND", start, end)


def minutes_late(actual: str | Column, scheduled: str | Column) -> Column:
    """Whole minutes from scheduled to actual, rounded down; NULL when actual is NULL."""
    a = F.col(actual) if isinstance(actual, str) else actual
    s = F.col(scheduled) if isinstance(scheduled, str) else scheduled
    return F.floor(micros_between(s, a) / F.lit(60_000_000)).cast("bigint")


def is_late(actual: str | Column, scheduled: str | Column, minutes: int = 15) -> Column:
    """1 when actual is strictly more than ``minutes`` after scheduled, else 0 (NULL actual gives 0)."""
    a = F.col(actual) if isinstance(actual, str) else actual
    s = F.col(scheduled) if isinstance(scheduled, str) else scheduled
    late = micros_between(s, a) > F.lit(minutes * 60_000_000)
    return F.when(late, F.lit(1)).otherwise(F.lit(0)).cast("int")
