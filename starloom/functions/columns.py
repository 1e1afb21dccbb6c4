"""Scalar Column helpers.  Each is a built-in Spark expression, so it stays in
whole-stage code generation; none is a Python UDF."""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def flag(predicate: Column) -> Column:
    """``case when p then true else false end``: a NULL predicate is false, never NULL."""
    return F.when(predicate, F.lit(True)).otherwise(F.lit(False))


def calendar_days(end: Column | str, start: Column | str) -> Column:
    """Calendar days between the dates of two timestamps (23:59 -> 00:01 next day is 1).

    Counts date boundaries, not elapsed 24-hour periods; NULL if either side is NULL.
    """
    return F.datediff(F.to_date(_c(end)), F.to_date(_c(start))).cast("bigint")


def strictly_later(a: Column | str, b: Column | str) -> Column:
    """True when timestamp ``a`` is after ``b``; false when either is NULL."""
    return flag(_c(a) > _c(b))


def month_start(ts: Column | str) -> Column:
    """First day of the calendar month of a timestamp, as a date."""
    return F.trunc(F.to_date(_c(ts)), "MM")


def normalized_status(col: Column | str) -> Column:
    """Status text with surrounding spaces removed and in lower case."""
    return F.lower(F.trim(_c(col)))


def haversine_km(lat1: Column | str, lng1: Column | str, lat2: Column | str, lng2: Column | str) -> Column:
    """Great-circle distance in km on a sphere of radius 6371 km."""
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_c(lng2)) - F.radians(_c(lng1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


@cache
def _decomposed() -> tuple[str, str]:
    """Characters that are a base letter with marks, then the marks themselves, and the base letters of the former."""
    marked, bases, marks = [], [], []
    for code in range(0x110000):
        char = chr(code)
        if unicodedata.combining(char):
            marks.append(char)
        elif unicodedata.decomposition(char):
            base = "".join(x for x in unicodedata.normalize("NFD", char) if not unicodedata.combining(x))
            if len(base) == 1 and base != char:
                marked.append(char)
                bases.append(base)
    return "".join(marked + marks), "".join(bases)


def without_accents(col: str | Column) -> Column:
    """Text in canonical decomposition without its combining marks, in any script."""
    return F.translate(col, *_decomposed())
