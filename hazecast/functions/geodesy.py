"""Coordinates and geodesic distances on the WGS-84 ellipsoid, in miles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# WGS-84 equatorial radius, flattening and maximum geodesic distance.
METRES_PER_MILE = 1609.344
EQUATOR_RADIUS_MILES = 6378137.0 / METRES_PER_MILE
FLATTENING = 1 / 298.257223563
POLE_TO_POLE_MILES = 20003931.4586 / METRES_PER_MILE

# Series terms from P. D. Thomas, "Spheroidal Geodesics, Reference Systems, and Local
# Geometry" (1970). Each term may reference earlier terms.
_SERIES_TERMS = {
    "_f": f"{FLATTENING!r}D",
    "_from": "atan2((1 - _f) * sin(radians({lat1})), cos(radians({lat1})))",
    "_to": "atan2((1 - _f) * sin(radians({lat2})), cos(radians({lat2})))",
    "_mid": "(_from + _to) / 2",
    "_half": "(_to - _from) / 2",
    "_across": "radians({lon2} - {lon1}) / 2",
    "_hav": "pow(sin(_half), 2) + cos(_from) * cos(_to) * pow(sin(_across), 2)",
    "_arc": "2 * asin(sqrt(_hav))",
    "_u": "try_divide(2 * pow(sin(_mid) * cos(_half), 2), 1 - _hav)",
    "_v": "try_divide(2 * pow(sin(_half) * cos(_mid), 2), _hav)",
    "_x": "_u + _v",
    "_y": "_u - _v",
    "_t": "try_divide(_arc, sin(_arc))",
    "_d": "4 * _t * _t",
    "_e": "2 * cos(_arc)",
    "_first": "_f / 4 * (_t * _x - _y)",
    "_second": (
        "_f * _f / 64 * (_x * (_d * _e + (_t - (_d - 1) * _e / 2) * _x)"
        " - _y * (2 * _d + _e * _y) + _d * _x * _y)"
    ),
    "_miles": f"{EQUATOR_RADIUS_MILES!r}D * sin(_arc) * (_t - _first + _second)",
}


def with_distance(
    df: DataFrame,
    start: tuple[str, str],
    end: tuple[str, str],
    output_col: str = "distance_mi",
) -> DataFrame:
    """Add the geodesic distance between two points, each given as (lat, lon) column names.

    A spherical approximation has up to 0.5% error, enough to push a station across a distance
    threshold. This series is second order in the flattening and needs no iteration. It is
    accurate to about seven significant digits, except for nearly antipodal points.
    """
    columns = dict(zip(("lat1", "lon1", "lat2", "lon2"), (*start, *end), strict=True))
    terms = [
        f"{formula.format(**columns)} AS {term}"
        for term, formula in _SERIES_TERMS.items()
    ]
    distance_expr = f"""
        CASE WHEN isnan(_hav) THEN NULL
             WHEN _hav <= 0 THEN 0D
             WHEN _hav >= 1 OR _miles > {POLE_TO_POLE_MILES!r}D THEN {POLE_TO_POLE_MILES!r}D
             ELSE _miles END AS {output_col}"""
    return df.selectExpr("*", *terms, distance_expr).drop(*_SERIES_TERMS)


def cartesian(lat: Column, lon: Column) -> list[Column]:
    """Return ECEF x, y and z in miles, which are continuous across the poles and antimeridian."""
    eccentricity_squared = FLATTENING * (2 - FLATTENING)
    phi, lam = F.radians(lat), F.radians(lon)
    radius = EQUATOR_RADIUS_MILES / F.sqrt(1 - F.sin(phi) ** 2 * eccentricity_squared)
    axis_distance = radius * F.cos(phi)
    return [
        axis_distance * F.cos(lam),
        axis_distance * F.sin(lam),
        radius * F.sin(phi) * (1 - eccentricity_squared),
    ]
