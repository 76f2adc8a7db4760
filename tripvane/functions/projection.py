"""Map projections as column expressions."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql import functions as F

US_FOOT = 0.3048006096012192
# The latitude's correction shrinks to under a hundredth with each step.
STEPS = 7


@dataclass(frozen=True)
class LambertConic:
    """Lambert's conformal conic projection with two standard parallels.

    Angles are in degrees, east and north positive; lengths, the false easting and
    northing included, in units of ``unit`` metres. ``axis`` is the ellipsoid's
    semi-major axis in metres.
    """

    parallels: tuple[float, float]
    origin: tuple[float, float]  # longitude and latitude
    false_easting: float = 0.0
    false_northing: float = 0.0
    unit: float = 1.0
    axis: float = 6378137.0
    inverse_flattening: float = 298.257222101

    @cached_property
    def eccentricity(self) -> float:
        flattening = 1 / self.inverse_flattening
        return math.sqrt(flattening * (2 - flattening))

    def _narrowing(self, latitude: float) -> float:
        """How far up the cone a latitude lies: 1 at the equator, 0 at the pole."""
        phi, e = math.radians(latitude), self.eccentricity
        return math.tan(math.pi / 4 - phi / 2) * math.exp(e * math.atanh(e * math.sin(phi)))

    @cached_property
    def cone(self) -> tuple[float, float, float]:
        """The cone's constant, and its radii at the equator and at the origin, in map units."""
        widths = [math.cos(phi) / math.sqrt(1 - (self.eccentricity * math.sin(phi)) ** 2) for phi in map(math.radians, self.parallels)]
        low, high = map(self._narrowing, self.parallels)
        constant = math.sin(math.radians(self.parallels[0])) if low == high else math.log(widths[0] / widths[1]) / math.log(low / high)
        equator = self.axis / self.unit * widths[0] / (constant * low ** constant)
        return constant, equator, equator * self._narrowing(self.origin[1]) ** constant

    def project(self, longitude: Column, latitude: Column) -> tuple[Column, Column]:
        """``x`` and ``y`` of a place."""
        (constant, equator, at_origin), e = self.cone, self.eccentricity
        phi = F.radians(latitude)
        narrowing = F.tan(math.pi / 4 - phi / 2) * F.exp(e * F.atanh(e * F.sin(phi)))
        radius = equator * F.pow(narrowing, F.lit(constant))
        angle = constant * F.radians(longitude - self.origin[0])
        return self.false_easting + radius * F.sin(angle), self.false_northing + at_origin - radius * F.cos(angle)

    def locate(self, x: Column, y: Column) -> tuple[Column, Column]:
        """Longitude and latitude of a point on the map; undoes :meth:`project`."""
        (constant, equator, at_origin), e = self.cone, self.eccentricity
        side = math.copysign(1.0, constant)
        east, south = side * (x - self.false_easting), side * (at_origin + self.false_northing - y)
        narrowing = F.pow(F.hypot(east, south) / abs(equator), F.lit(1 / constant))
        phi = math.pi / 2 - 2 * F.atan(narrowing)
        for _ in range(STEPS):
            phi = math.pi / 2 - 2 * F.atan(narrowing * F.exp(-e * F.atanh(e * F.sin(phi))))
        return self.origin[0] + F.degrees(F.atan2(east, south)) / constant, F.degrees(phi)


# The coordinate system of the zone shapes: state plane, Long Island zone, on the 1983 datum.
STATE_PLANE = LambertConic(parallels=(40.66666666666666, 41.03333333333333), origin=(-74.0, 40.16666666666666),
                           false_easting=984250.0, unit=US_FOOT)
