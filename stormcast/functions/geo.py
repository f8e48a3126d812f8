"""Spherical Lambert azimuthal equal-area projection as column expressions.

Centre ``(lat0, lon0)`` and radius ``R`` come from each catalog row's PROJ.4
text; angles are degrees at the interface and radians inside. Formulas are
the standard spherical ones (Snyder, Map Projections: A Working Manual, 1987):

* forward, with ``d = lon - lon0``:
  ``k = R sqrt(2 / (1 + sin lat0 sin lat + cos lat0 cos lat cos d))``,
  ``X = k cos lat sin d``, ``Y = k (cos lat0 sin lat - sin lat0 cos lat cos d)``;
* inverse, with ``u = X / R``, ``v = Y / R``, ``rho = hypot(u, v)`` and
  ``c = 2 asin(rho / 2)``: ``lat = asin(cos c sin lat0 + v sin c cos lat0 / rho)``,
  ``lon = lon0 + atan2(u sin c, rho cos lat0 cos c - v sin lat0 sin c)``,
  wrapped to [-180, 180); ``rho = 0`` is the centre.

Pixel coordinates subtract the projected lower-left corner and divide by the
pixel size (``width_m / size_x``, ``height_m / size_y``), with no half-pixel shift.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

_NUMBER = r"([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"


def proj_param(proj: Column, name: str) -> Column:
    """Signed decimal after ``+<name>=`` in a PROJ.4 string (NULL when absent)."""
    text = F.regexp_extract(proj, r"\+" + name + "=" + _NUMBER, 1)
    return F.when(text != "", text.cast("double"))


def forward(lat: Column, lon: Column, lat0: Column, lon0: Column, radius: Column) -> tuple[Column, Column]:
    """Projected metres ``(X, Y)`` of points in degrees."""
    phi, lam = F.radians(lat), F.radians(lon)
    phi0, lam0 = F.radians(lat0), F.radians(lon0)
    d = lam - lam0
    k = radius * F.sqrt(F.lit(2.0) / (1 + F.sin(phi0) * F.sin(phi) + F.cos(phi0) * F.cos(phi) * F.cos(d)))
    x = k * F.cos(phi) * F.sin(d)
    y = k * (F.cos(phi0) * F.sin(phi) - F.sin(phi0) * F.cos(phi) * F.cos(d))
    return x, y


def wrap_longitude(lon: Column) -> Column:
    """Longitude in degrees wrapped to [-180, 180)."""
    return F.pmod(lon + 180.0, F.lit(360.0)) - 180.0


def inverse(x: Column, y: Column, lat0: Column, lon0: Column, radius: Column) -> tuple[Column, Column]:
    """Degrees ``(lon, lat)`` of projected metres; the centre when ``rho = 0``."""
    u, v = x / radius, y / radius
    rho = F.hypot(u, v)
    c = 2 * F.asin(rho / 2)
    phi0 = F.radians(lat0)
    lat = F.asin(F.cos(c) * F.sin(phi0) + v * F.sin(c) * F.cos(phi0) / rho)
    dlon = F.atan2(u * F.sin(c), rho * F.cos(phi0) * F.cos(c) - v * F.sin(phi0) * F.sin(c))
    lon_deg = wrap_longitude(lon0 + F.degrees(dlon))
    lat_deg = F.degrees(lat)
    at_centre = rho == 0
    return (F.when(at_centre, wrap_longitude(lon0)).otherwise(lon_deg),
            F.when(at_centre, lat0).otherwise(lat_deg))


def with_projection(catalog: DataFrame) -> DataFrame:
    """Add ``lat0, lon0, radius, ref_x, ref_y, bin_x, bin_y`` to catalog rows."""
    out = catalog.select("*", proj_param(F.col("proj"), "lat_0").alias("lat0"),
                         proj_param(F.col("proj"), "lon_0").alias("lon0"),
                         proj_param(F.col("proj"), "a").alias("radius"))
    ref_x, ref_y = forward(F.col("llcrnrlat"), F.col("llcrnrlon"), F.col("lat0"), F.col("lon0"), F.col("radius"))
    return out.select("*", ref_x.alias("ref_x"), ref_y.alias("ref_y"),
                      (F.col("width_m") / F.col("size_x")).alias("bin_x"),
                      (F.col("height_m") / F.col("size_y")).alias("bin_y"))
