"""Equal-area projection for the contiguous United States (EPSG:5070).

Implements the ellipsoidal Albers projection from Snyder, Map Projections: A Working Manual (1987),
chapter 14. The inverse projection uses the authalic latitude series. No datum shift is applied.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    atan2,
    cos,
    radians,
    rint,
    signum,
    sin,
    sqrt,
    when,
)

# The GRS80 ellipsoid, and the projection's standard parallels and origin in degrees.
SEMI_MAJOR_AXIS_M = 6_378_137.0
FLATTENING = 1 / 298.257222101
STANDARD_PARALLELS = (29.5, 45.5)
ORIGIN_LATITUDE, ORIGIN_LONGITUDE = 23.0, -96.0

_E2 = FLATTENING * (2 - FLATTENING)
_E = math.sqrt(_E2)


def _authalic_q(sine, atanh=math.atanh):
    """Compute Snyder's q from a latitude's sine. It is proportional to the area from the equator to that latitude."""
    return (1 - _E2) * (sine / (1 - _E2 * sine * sine) + atanh(_E * sine) / _E)


def _cone_constants() -> tuple[float, float]:
    """Compute Snyder's n and C, which give true scale along both standard parallels."""
    sines = [math.sin(math.radians(latitude)) for latitude in STANDARD_PARALLELS]
    m1_squared, m2_squared = ((1 - sine**2) / (1 - _E2 * sine**2) for sine in sines)
    n = (m1_squared - m2_squared) / (_authalic_q(sines[1]) - _authalic_q(sines[0]))
    return n, m1_squared + n * _authalic_q(sines[0])


_N, _C = _cone_constants()
_RADIUS_SCALE = SEMI_MAJOR_AXIS_M / _N
_ORIGIN_RADIUS = _RADIUS_SCALE * math.sqrt(
    _C - _N * _authalic_q(math.sin(math.radians(ORIGIN_LATITUDE)))
)
_AUTHALIC_SERIES = {
    2: _E2 / 3 + 31 * _E2**2 / 180 + 517 * _E2**3 / 5040 + 120389 * _E2**4 / 1814400,
    4: 23 * _E2**2 / 360 + 251 * _E2**3 / 3780 + 102287 * _E2**4 / 1814400,
    6: 761 * _E2**3 / 45360 + 47561 * _E2**4 / 1814400,
    8: 6059 * _E2**4 / 1209600,
}
# The arcsine amplifies floating-point error at the poles, so a sine this close to 1 is snapped to the pole.
_POLE_SINE = 1 - 1e-15


def is_valid_coordinate(longitude: Column, latitude: Column) -> Column:
    """Check whether longitude and latitude are both numbers within their valid ranges."""
    return longitude.between(-180, 180) & latitude.between(-90, 90)


def _wrap_longitude(degrees: Column) -> Column:
    """Wrap an angle to [-180, 180], leaving both endpoints unchanged."""
    return degrees - 360 * rint(degrees / 360)


def project(longitude: Column, latitude: Column) -> tuple[Column, Column]:
    """Project longitude and latitude in degrees to x and y in metres."""
    radius = _RADIUS_SCALE * sqrt(
        _C - _N * _authalic_q(sin(radians(latitude)), F.atanh)
    )
    angle = _N * radians(_wrap_longitude(longitude - ORIGIN_LONGITUDE))
    return radius * sin(angle), _ORIGIN_RADIUS - radius * cos(angle)


def unproject(x: Column, y: Column) -> tuple[Column, Column]:
    """Convert x and y in metres back to longitude and latitude in degrees."""
    apex_dy = _ORIGIN_RADIUS - y
    sine = (_C - (x * x + apex_dy * apex_dy) / _RADIUS_SCALE**2) / (
        _N * _authalic_q(1.0)
    )
    authalic = asin(when(F.abs(sine) >= _POLE_SINE, signum(sine)).otherwise(sine))
    terms = (
        coefficient * sin(multiple * authalic)
        for multiple, coefficient in _AUTHALIC_SERIES.items()
    )
    return _wrap_longitude(
        ORIGIN_LONGITUDE + F.degrees(atan2(x, apex_dy)) / _N
    ), F.degrees(sum(terms, authalic))
