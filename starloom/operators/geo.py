"""Geographic aggregates: centroids per key and distances to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def centroid(df: DataFrame, by: str, lat: str, lng: str, out_lat: str = "latitude", out_lng: str = "longitude") -> DataFrame:
    """Plain mean of latitude and longitude per ``by`` (a NULL key is its own group)."""
    return df.groupBy(by).agg(F.avg(lat).alias(out_lat), F.avg(lng).alias(out_lng))


def in_box(lat: str, lng: str, lat_lo: float, lat_hi: float, lng_lo: float, lng_hi: float):
    """Whether a point lies in a latitude/longitude box, bounds inclusive."""
    return F.col(lat).between(lat_lo, lat_hi) & F.col(lng).between(lng_lo, lng_hi)
